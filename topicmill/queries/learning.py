"""Model training queries, evaluated on model quality rather than against an exact result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.clustering.spread import init_kmeans_parallel
from topicmill.functions.predicates import drop_nulls
from topicmill.operators.ranking import top_n_per_group
from topicmill.operators.vector_forms import deduplicate_vectors
from topicmill.plans import learning
from topicmill.queries.tables import Tables
from topicmill.sources.folders import materialize


def learn_spread_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize 12 well-separated centroids with k-means||, returning one row per vector entry."""
    return init_kmeans_parallel(Tables(spark, folder).vectors(), 12).entries()


def learn_euclidean_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 16 clusters that minimize the sum of squared errors and return each document's label."""
    tables = Tables(spark, folder)
    return learning.fit_clusters(
        _read_deduplicated_vectors(tables), tables.new_run(), 16, tables.model
    )


def learn_clusters_from_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 16 clusters on random samples and return each document's label."""
    tables = Tables(spark, folder)
    documents = _read_deduplicated_vectors(tables)
    run = tables.new_run()
    return learning.fit_clusters_from_samples(documents, run, 16, tables.model)


def learn_topic_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a binary topic tree with at most 16 leaves and return each document's path."""
    tables = Tables(spark, folder)
    return learning.learn_topic_tree(
        _read_deduplicated_vectors(tables), tables.new_run(), 16, tables.model
    )


def learn_label_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on labelled posts collected before October 2023 and classify all later posts.

    Posts are deduplicated by ID, keeping the earliest collected text and the lowest label.
    """
    tables = Tables(spark, folder)
    posts = _read_earliest_post_versions(tables)
    is_before_cutoff = F.col("collected_at") < F.lit("2023-10-01").cast("timestamp_ntz")
    training_posts = drop_nulls(posts.filter(is_before_cutoff), "cluster_id")
    classifier = learning.learn_classifier(
        training_posts, tables.new_run(), tables.analyzer
    )
    holdout_posts = posts.filter(~is_before_cutoff).select("post_id", "text")
    if not classifier.model.shapes:
        return holdout_posts.select(
            "post_id", F.lit(None).cast("long").alias("cluster_id")
        )
    return classifier.label(holdout_posts).drop("score")


def learn_topic_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a 12-topic mixture model and return one row per post plus one row per topic.

    Post rows hold the ``shares`` of topics 0 to 11 and the dominant ``topic_id``. Topic rows have a
    null ``post_id`` and list the five highest-weighted terms in ``topic_terms``.
    """
    tables = Tables(spark, folder)
    posts = tables.post_documents()
    run = tables.new_run()
    shares = learning.learn_mixtures(posts, run, 12, tables.analyzer.for_summaries())
    top_terms = top_n_per_group(
        run.table("topics"), ["topic_id"], 5, [F.desc("weight"), "term"], "rank"
    )
    ranked_term = F.struct(
        "rank", F.format_string("%s:%.4f", "term", "weight").alias("text")
    )
    formatted_terms = F.concat_ws(
        " ", F.sort_array(F.collect_list(ranked_term))["text"]
    )
    topic_terms = top_terms.groupBy("topic_id").agg(
        formatted_terms.alias("topic_terms")
    )
    post_shares = shares.withColumnRenamed("doc_id", "post_id")
    return post_shares.unionByName(topic_terms, allowMissingColumns=True)


def learn_latent_space(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 32 orthonormal components of the stored vectors, with their energies."""
    tables = Tables(spark, folder)
    return learning.learn_latent_space(tables.vectors(), tables.new_run(), 32)


def _read_earliest_post_versions(tables: Tables) -> DataFrame:
    earliest_version = F.min(F.struct("collected_at", "text")).alias("first")
    posts = drop_nulls(tables["posts"], "text").groupBy("post_id").agg(earliest_version)
    labels = (
        drop_nulls(tables["post_labels"])
        .groupBy(F.col("doc_id").alias("post_id"))
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    return materialize(
        posts.select("post_id", "first.*").join(labels, "post_id", "left")
    )


def _read_deduplicated_vectors(tables: Tables) -> DataFrame:
    return materialize(deduplicate_vectors(tables.vectors()))
