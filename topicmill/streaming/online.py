"""Online centroid updates that track topic drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicmill.clustering.model import Model
from topicmill.clustering.topics import Topics
from topicmill.functions.predicates import drop_nulls
from topicmill.operators.cluster_stats import aggregate_term_sums
from topicmill.streaming.files import current_table, for_each_batch

ONLINE_CENTROID_SCHEMA = (
    "cluster_id bigint, term_index bigint, weight double, mass double"
)


def update_topics_online(
    posts: DataFrame,
    topics: Topics,
    output_path: str,
    decay: float,
    initial_mass: float = 50.0,
) -> DataStreamWriter:
    """Initialize centroids from saved topics and update them after every batch of posts.

    A centroid is the weighted mean of its posts, whose weights are multiplied by ``decay`` with
    each new batch; ``mass`` is their total weight. A saved centroid counts as ``initial_mass``
    posts. Posts with no in-vocabulary terms carry no topic information and are skipped.
    """
    if not 0 <= decay <= 1:
        raise ValueError("decay must lie between 0 and 1")
    table = current_table(posts.sparkSession, output_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.notes.get("batch") == batch_id:
            return
        if (centroids := table.read()) is None:
            centroids = topics.model.entries().withColumn(
                "mass", F.lit(float(initial_mass))
            )
        vectors = topics.vectorizer.unit_vectors(batch_df)
        assignments = Model.from_entries(centroids).label(
            vectors, topics.metric, keep_vectors=True
        )
        term_sums = aggregate_term_sums(assignments.filter(F.size("indices") > 0))
        table.commit(
            update_centroids(centroids, term_sums, decay), notes={"batch": batch_id}
        )

    return for_each_batch(drop_nulls(posts.select("text")), output_path, process_batch)


def update_centroids(
    centroids: DataFrame, term_sums: DataFrame, decay: float
) -> DataFrame:
    """Update centroids and their ``mass`` from the :func:`aggregate_term_sums` of new members.

    If a cluster has no new members, its mass decays but its centroid is unchanged, so it can still
    match the topic if it recurs.
    """
    combined_df = centroids.unionByName(term_sums, allowMissingColumns=True)
    combined_df = combined_df.fillna(0, ["weight", "mass", "total", "n_first"])
    entries = combined_df.groupBy("cluster_id", "term_index").agg(
        *(F.sum(name).alias(name) for name in ("weight", "mass", "total", "n_first"))
    )
    window = Window.partitionBy("cluster_id")
    decayed_mass = decay * F.max("mass").over(window)
    batch_mass = F.sum("n_first").over(window)
    updated_weight = (decayed_mass * F.col("weight") + F.col("total")) / (
        decayed_mass + batch_mass
    )
    weight = F.when(batch_mass > 0, updated_weight).otherwise(F.col("weight"))
    return entries.select(
        "cluster_id",
        "term_index",
        weight.alias("weight"),
        (decayed_mass + batch_mass).alias("mass"),
    )
