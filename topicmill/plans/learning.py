"""Training jobs that optimize model quality instead of using fixed rules and uniform random seeding.

A fit that reaches ``max_iterations`` without converging emits a ``ConvergenceWarning`` and still
returns its model.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.clustering.course import Settings
from topicmill.clustering.kmeans import fit
from topicmill.clustering.latent import fit_svd_components
from topicmill.clustering.mixtures import (
    fit_mixtures,
    term_weights,
    infer_topic_proportions,
)
from topicmill.clustering.model import Model
from topicmill.clustering.seeds import DEFAULT_SEED, seeded_uniform
from topicmill.clustering.spread import init_kmeans_parallel
from topicmill.clustering.topics import Topics
from topicmill.clustering.tree import fit_topic_tree
from topicmill.functions.text import Analyzer
from topicmill.functions.vectors import l2_normalize
from topicmill.operators.cluster_stats import (
    compute_cluster_means,
    compute_run_gains,
    aggregate_term_sums,
)
from topicmill.operators.term_counts import count_terms
from topicmill.operators.vector_forms import VECTOR_COLUMNS
from topicmill.operators.vectorize import Vectorizer
from topicmill.operators.vocabulary import build_vocabulary
from topicmill.sources.folders import materialize
from topicmill.sources.runs import RunFolder

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200
SAMPLES_PER_CLUSTER = 500

# A Euclidean fit converges once an iteration reduces the SSE by less than this per document.
_TOLERANCE_PER_DOCUMENT = 2e-5


def fit_clusters(
    vectors: DataFrame,
    run: RunFolder,
    k: int,
    baseline: Model | None,
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit at most ``k`` clusters by minimizing the full squared error, and label every document."""
    fits = fit(
        vectors,
        init_kmeans_parallel(vectors, k, seed),
        _euclidean_settings(vectors.count(), max_iterations),
    )
    return _save_model_and_label(vectors, fits.settled().model, run, baseline)


def fit_clusters_from_samples(
    vectors: DataFrame,
    run: RunFolder,
    k: int,
    baseline: Model | None,
    samples_per_cluster: int = SAMPLES_PER_CLUSTER,
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Like :func:`fit_clusters`, but sampled so the fitting cost does not grow with the dataset.

    Centroids are initialized on one random sample and refined on an independent one twice as large.
    """
    n_documents = vectors.count()
    sample_size = k * samples_per_cluster
    initial_model = init_kmeans_parallel(
        _sample_documents(vectors, sample_size, n_documents, seed), k, seed
    )
    training_sample = _sample_documents(vectors, 2 * sample_size, n_documents, ~seed)
    fits = fit(
        training_sample,
        initial_model,
        _euclidean_settings(min(n_documents, 2 * sample_size), max_iterations),
    )
    return _save_model_and_label(vectors, fits.settled().model, run, baseline)


def learn_topic_tree(
    vectors: DataFrame,
    run: RunFolder,
    n_leaves: int,
    baseline: Model | None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a topic tree, save every node's centroid, and return each document's ``leaf_path``."""
    tree, members = fit_topic_tree(vectors, n_leaves, max_iterations=max_iterations)
    run.save("tree", tree.centroids())
    _report_gain(members, run, baseline)
    return members.select("doc_id", "leaf_path")


def learn_classifier(examples: DataFrame, run: RunFolder, analyzer: Analyzer) -> Topics:
    """Train a nearest-centroid classifier on ``(text, cluster_id)`` examples.

    Each label's centroid is the mean of its unit vectors. The run that labelled the examples may
    have used dot product or cosine similarity, so the metric with the higher training accuracy is
    selected. Saves the vocabulary, the centroids and both accuracies.
    """
    examples = examples.select("text", F.col("cluster_id").alias("given"))
    vocabulary = run.save(
        "vocabulary", build_vocabulary(count_terms(examples, analyzer))
    )
    vectorizer = Vectorizer(vocabulary, analyzer)
    vectors = materialize(vectorizer.unit_vectors(examples))
    centroids = compute_cluster_means(
        aggregate_term_sums(vectors.withColumnRenamed("given", "cluster_id"))
    )
    model = Model.from_entries(run.save("centroids", centroids))

    dot_predictions = model.label(vectors, "dot").withColumn("metric", F.lit("dot"))
    cosine_predictions = model.label(vectors, "cosine").withColumn(
        "metric", F.lit("cosine")
    )
    accuracy = F.avg((F.col("cluster_id") == F.col("given")).cast("double")).alias(
        "accuracy"
    )
    accuracies = run.save(
        "accuracy",
        dot_predictions.union(cosine_predictions).groupBy("metric").agg(accuracy),
    )
    best = accuracies.orderBy(F.desc("accuracy"), F.desc("metric")).first()
    return Topics(vectorizer, model, best.metric if best else "dot")


def learn_mixtures(
    documents: DataFrame,
    run: RunFolder,
    n_topics: int,
    analyzer: Analyzer,
    tolerance: float = 1e-4,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a topic mixture model on ``(doc_id, text)`` rows and return their topic proportions.

    Saves each term's ``weight`` per topic to the run's ``topics`` table. A topic's weights and a
    document's proportions (``shares``) each sum to 1. Documents with no in-vocabulary terms get
    uniform proportions.
    """
    counts = count_terms(documents, analyzer)
    vocabulary = run.save("vocabulary", build_vocabulary(counts))
    vectors = materialize(
        Vectorizer(vocabulary, analyzer).count_vectors(documents).drop("text")
    )
    initial_model = init_kmeans_parallel(
        vectors.withColumn("weights", l2_normalize("weights")), n_topics
    )
    topics = fit_mixtures(vectors, initial_model, tolerance, max_iterations)
    terms = term_weights(topics).join(
        vocabulary.select("term_index", "term"), "term_index"
    )
    run.save("topics", terms.select("topic_id", "term", "weight"))
    return infer_topic_proportions(vectors, topics)


def learn_latent_space(
    vectors: DataFrame, run: RunFolder, n_components: int
) -> DataFrame:
    """Fit a truncated SVD and save its components (``directions``) and dense row ``coordinates``.

    Returns the components as ``(component, term_index, weight, energy)`` rows.
    """
    vectors = vectors.select("doc_id", *VECTOR_COLUMNS)
    model, energies = fit_svd_components(vectors, n_components)
    empty_scores = F.array().cast("array<double>")
    projected = (
        model.score_all(vectors)
        if energies
        else vectors.withColumn("scores", empty_scores)
    )
    run.save(
        "coordinates", projected.select("doc_id", F.col("scores").alias("coordinates"))
    )
    component = F.col("cluster_id").cast("int").alias("component")
    energy = F.get(F.lit(energies).cast("array<double>"), component).alias("energy")
    return run.save(
        "directions", model.entries().select(component, "term_index", "weight", energy)
    )


def _sample_documents(
    vectors: DataFrame, sample_size: int, n_documents: int, seed: int
) -> DataFrame:
    """Return a uniform random sample of approximately ``sample_size`` documents."""
    if sample_size >= n_documents:
        return vectors
    return materialize(
        vectors.filter(
            seeded_uniform(seed, "doc_id", "indices") < sample_size / n_documents
        )
    )


def _euclidean_settings(n_documents: int, max_iterations: int) -> Settings:
    tolerance = _TOLERANCE_PER_DOCUMENT * n_documents
    return Settings(
        "euclidean", "full", tolerance=tolerance, max_iterations=max_iterations
    )


def _save_model_and_label(
    vectors: DataFrame, model: Model, run: RunFolder, baseline: Model | None
) -> DataFrame:
    run.save("centroids", model.entries())
    _report_gain(model.label(vectors, "euclidean", keep_vectors=True), run, baseline)
    return model.label(vectors, "euclidean").select("doc_id", "cluster_id")


def _report_gain(members: DataFrame, run: RunFolder, baseline: Model | None) -> None:
    """Save and log the squared error explained by the clustering and by the baseline, if given."""
    assignments = members.select(
        F.lit("learned").alias("model"), "cluster_id", *VECTOR_COLUMNS
    )
    if baseline is not None:
        baseline_members = baseline.label(
            members.select(*VECTOR_COLUMNS), keep_vectors=True
        )
        assignments = assignments.union(
            baseline_members.select(F.lit("baseline"), "cluster_id", *VECTOR_COLUMNS)
        )
    gains = run.save("gain", compute_run_gains(assignments, ["model"]))
    log.info("gain by model: %s", dict(gains.collect()))
