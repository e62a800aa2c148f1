"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from topicmill.clustering.course import ERROR_TYPES, STOP_RULES, Settings
from topicmill.clustering.scorer import METRICS
from topicmill.clustering.seeds import DEFAULT_SEED
from topicmill.clustering.topics import Topics
from topicmill.functions.text import Analyzer
from topicmill.operators.summaries import TOP_N
from topicmill.operators.vocabulary import MAX_TERMS
from topicmill.plans import features, ingest, sweep, topics
from topicmill.session import session_builder
from topicmill.sources import csv_files, feature_store
from topicmill.sources.runs import RunFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in ``argv``, which defaults to the process arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("topicmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    args.run(spark, args)


def _run_topics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster a CSV corpus for every k up to MAX_K; version 1 also describes the best k."""
    topics.cluster_corpus(
        spark,
        args.input,
        args.output,
        args.version,
        args.max_k,
        args.iterations,
        args.top_n,
    )


def _run_topics_from_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract and describe topics from JSON Lines dumps of posts and accounts."""
    k_values = range(args.min_k, args.max_k + 1)
    topics.cluster_dumps(
        spark,
        args.posts,
        args.accounts,
        args.output,
        k_values,
        _build_settings(args),
        args.top_n,
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join JSON Lines dumps of posts and accounts, and export them as CSV."""
    ingest.export_posts(
        spark,
        args.posts,
        args.accounts,
        args.output,
        args.single_file,
        args.infer_schema,
    )


def _run_featurize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the vocabulary and the unit vectors of a CSV corpus."""
    documents = csv_files.read_documents(spark, args.input, args.multiline)
    run = RunFolder(spark, args.output)
    features.featurize(
        documents, run, Analyzer.english(), args.max_terms, args.min_doc_count
    )


def _run_sweep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster stored vectors for a range of k. A rerun resumes from the last checkpoint."""
    vectors = feature_store.read_vectors(
        spark, args.vectors, id_column=args.id_column, vector_column=args.vector_column
    )
    run = RunFolder(spark, args.output)
    k_values = range(args.min_k, args.max_k + 1)
    sweep.resumable_sweep(
        vectors, run, k_values, _build_settings(args), args.seed, args.save_every
    )


def _run_describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the most frequent terms of each cluster, from CSV labels and a CSV corpus."""
    topics.describe_labels(
        spark,
        args.labels,
        args.input,
        args.output,
        args.top_n,
        multiline=args.multiline,
    )


def _run_label(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label a new CSV corpus with the topics from a previous run for a given k."""
    model = Topics.load(
        RunFolder(spark, args.run_folder), Analyzer.english(), args.k, args.metric
    )
    documents = csv_files.read_documents(spark, args.input, args.multiline)
    csv_files.write_labels(model.label(documents), args.output)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        args.metric, args.error, args.stop, args.tolerance, args.max_iterations
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topicmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    topics_cmd = add_command("topics", _run_topics, "input", "output")
    for name, default in (
        ("version", 1),
        ("max_k", 50),
        ("iterations", 1000),
        ("top_n", TOP_N),
    ):
        topics_cmd.add_argument(
            name, type=int, nargs="?", default=default, help=f"default {default}"
        )

    dumps_cmd = add_command(
        "topics-from-dumps", _run_topics_from_dumps, "posts", "accounts", "output"
    )

    ingest_cmd = add_command("ingest", _run_ingest, "posts", "accounts", "output")
    ingest_cmd.add_argument("--single-file", action="store_true")
    ingest_cmd.add_argument(
        "--infer-schema", action=argparse.BooleanOptionalAction, default=True
    )

    featurize_cmd = add_command("featurize", _run_featurize, "input", "output")
    featurize_cmd.add_argument("--max-terms", type=int, default=MAX_TERMS)
    featurize_cmd.add_argument("--min-doc-count", type=int, default=1)

    sweep_cmd = add_command("sweep", _run_sweep, "vectors", "output")
    sweep_cmd.add_argument("--id-column", default="doc_id")
    sweep_cmd.add_argument("--vector-column", default="features")
    sweep_cmd.add_argument("--seed", type=int, default=DEFAULT_SEED)
    sweep_cmd.add_argument(
        "--save-every", type=int, default=sweep.SAVE_EVERY, metavar="ITERATIONS"
    )

    describe_cmd = add_command("describe", _run_describe, "labels", "input", "output")

    label_cmd = add_command("label", _run_label, "run_folder", "input", "output")
    label_cmd.add_argument("--k", type=int, required=True)

    for subparser in (featurize_cmd, describe_cmd, label_cmd):
        subparser.add_argument(
            "--multiline", action="store_true", help="texts hold line breaks"
        )
    for subparser in (dumps_cmd, describe_cmd):
        subparser.add_argument("--top-n", type=int, default=TOP_N)
    for subparser in (dumps_cmd, sweep_cmd, label_cmd):
        subparser.add_argument("--metric", choices=METRICS, default=Settings.metric)
    for subparser in (dumps_cmd, sweep_cmd):
        subparser.add_argument("--min-k", type=int, default=2)
        subparser.add_argument("--max-k", type=int, required=True)
        subparser.add_argument("--error", choices=ERROR_TYPES, default=Settings.error)
        subparser.add_argument("--stop", choices=STOP_RULES, default=Settings.stop)
        subparser.add_argument("--tolerance", type=float, default=Settings.tolerance)
        subparser.add_argument(
            "--max-iterations", type=int, default=Settings.max_iterations
        )
    return parser
