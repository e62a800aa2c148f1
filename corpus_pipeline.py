"""Five-stage pipeline that filters, deduplicates and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables. All stages except
the last preserve the input schema. Null and empty texts are never flagged as toxic or
contaminated; they are treated as duplicates of each other, so only one is retained.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from topicmill.llm import byte_bpe, decontamination, repeats, simhash, toxicity
from topicmill.llm.queries import read_table, toxicity_labels
from topicmill.operators.partitioning import repartition_small_input
from topicmill.session import session_builder
from topicmill.sources.folders import IterationCheckpointer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a weakly supervised toxicity model on ``docs`` and drop the documents it flags."""
    docs = repartition_small_input(docs)
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity_model(docs, toxicity_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=3, max_distance=2)
    )


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings and drop documents that become empty."""
    return repeats.remove_duplicate_spans(docs, length=200)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or paraphrased."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a flag for whether decoding restores the text."""
    return byte_bpe.encode_and_verify(docs, byte_bpe.ByteBpe.from_rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_substrings),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the tokenized documents."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
