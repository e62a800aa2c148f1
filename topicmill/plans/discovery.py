"""Topic discovery jobs: monthly tracking, new topics for poor matches, and cluster merging."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.clustering import seeds
from topicmill.clustering.course import Settings
from topicmill.clustering.kmeans import fit
from topicmill.clustering.model import Model
from topicmill.clustering.topics import Topics
from topicmill.functions.predicates import drop_nulls
from topicmill.functions.text import PRETOKENIZED_ANALYZER, Analyzer
from topicmill.operators.components import connected_components
from topicmill.operators.joins import join_lookup
from topicmill.operators.term_counts import count_terms
from topicmill.operators.vector_forms import VECTOR_COLUMNS, from_entries
from topicmill.operators.vectorize import Vectorizer
from topicmill.operators.vocabulary import build_vocabulary, extend_vocabulary
from topicmill.sources.folders import materialize
from topicmill.sources.runs import RunFolder
from topicmill.sources.small_tables import collect_setting, small_table

TRACK_SCHEMA = (
    "month_start date, cluster_id bigint, n_docs bigint, previous_cluster bigint, cosine double, "
    "first_month date"
)

# Round scores before comparing them to a threshold so floating-point error cannot flip the result.
_DECIMALS = 9


def track_topics(
    posts: DataFrame,
    run: RunFolder,
    analyzer: Analyzer,
    k: int,
    settings: Settings,
    min_cosine: float = 0.5,
) -> DataFrame:
    """Fit ``k`` topics per calendar month and link each to the previous month's nearest topic.

    A topic with cosine similarity of at least ``min_cosine`` continues that topic and inherits its
    ``first_month``; several may share a predecessor. All months use one vocabulary and are fitted
    together. Saves ``vocabulary``, ``centroids`` and ``labels``; returns ``TRACK_SCHEMA`` rows.
    """
    month = (F.year("created_at") * 12 + F.month("created_at") - 1).alias("month")
    posts = drop_nulls(posts, "text", "created_at").select("post_id", month, "text")
    tokenized = materialize(posts.withColumn("text", analyzer.terms("text")))
    vocabulary = run.save(
        "vocabulary", build_vocabulary(count_terms(tokenized, PRETOKENIZED_ANALYZER))
    )
    vectorizer = Vectorizer(vocabulary, PRETOKENIZED_ANALYZER)
    vectors = materialize(vectorizer.unit_vectors(tokenized))

    seed_df = seeds.sample_seeds_per_group(
        posts, "month", k, by="post_id", ties=["text"]
    )
    seed_df = vectorizer.unit_vectors(
        seed_df.withColumn("text", analyzer.terms("text"))
    )
    model = _fit_or_empty(vectors, Model.from_vectors(seed_df, "month"), settings)
    labels = model.label(vectors, settings.metric).select(
        "month", "post_id", "cluster_id"
    )
    labels = run.save("labels", _with_month_start(labels))
    centroids = run.save("centroids", _with_month_start(model.entries()))

    cluster_sizes = labels.groupBy("month", "cluster_id").agg(
        F.count("*").alias("n_docs")
    )
    nonempty = materialize(centroids.join(cluster_sizes, ["month", "cluster_id"]))
    topics = from_entries(
        nonempty.withColumnRenamed("cluster_id", "own"), "month", "own", "n_docs"
    )
    shifted_topics = topics.withColumn("month", F.col("month") - 1)
    nearest = Model.from_entries(nonempty, "month", hold=False).label(
        shifted_topics, "cosine"
    )
    links = nearest.select(
        (F.col("month") + 1).alias("month"), "own", "cluster_id", "score"
    )
    linked = topics.drop(*VECTOR_COLUMNS).join(links, ["month", "own"], "left")

    # Resolve on the driver: there are only k rows per month, each depending on the previous month.
    rows, first_months = [], {}
    for month, cluster_id, n_docs, previous_id, cosine in sorted(
        collect_setting(linked, "monthly topics")
    ):
        is_continuation = (
            previous_id is not None and round(cosine, _DECIMALS) >= min_cosine
        )
        month_start = date(month // 12, month % 12 + 1, 1)
        first_months[month, cluster_id] = (
            first_months[month - 1, previous_id] if is_continuation else month_start
        )
        rows.append(
            (
                month_start,
                cluster_id,
                n_docs,
                previous_id,
                cosine,
                first_months[month, cluster_id],
            )
        )
    return small_table(run.spark, rows, TRACK_SCHEMA)


def discover_topics(
    posts: DataFrame,
    topics: Topics,
    run: RunFolder,
    k: int,
    settings: Settings,
    min_score: float = 0.05,
) -> DataFrame:
    """Fit ``k`` new topics on outlier posts scoring below ``min_score``, then relabel all posts.

    New terms are added to the vocabulary first; existing indices and centroids are unchanged.
    Saves ``vocabulary``, ``centroids`` and ``labels``. Returns each cluster's ``is_new`` flag,
    its post counts before and after, and how many of its posts are no longer outliers.
    """
    analyzer = topics.vectorizer.analyzer
    posts = drop_nulls(posts.select("post_id", "text"), "text")
    tokenized = materialize(posts.withColumn("terms", analyzer.terms("text")))
    tokenized = tokenized.toDF("post_id", "written", "text")
    vocabulary = extend_vocabulary(
        topics.vectorizer.vocabulary, count_terms(tokenized, PRETOKENIZED_ANALYZER)
    )
    vectors = Vectorizer(
        run.save("vocabulary", vocabulary), PRETOKENIZED_ANALYZER
    ).unit_vectors(tokenized)

    is_outlier = (F.size("indices") > 0) & (F.round("score", _DECIMALS) < min_score)
    if topics.model.shapes:
        scored = topics.model.label(vectors, topics.metric, keep_vectors=True)
    else:
        scored = vectors.withColumns(
            {"cluster_id": F.lit(None).cast("long"), "score": F.lit(0.0)}
        )
    previous_id = F.col("cluster_id").alias("before")
    flagged = materialize(
        scored.select(*vectors.columns, previous_id, is_outlier.alias("was_poor"))
    )

    outliers = flagged.filter("was_poor")
    old_centroids = topics.model.entries()
    first_new_id = old_centroids.agg(
        F.coalesce(F.max("cluster_id") + 1, F.lit(0))
    ).first()[0]
    seed_df = seeds.sample_seeds(outliers, k, by="post_id", ties=["written"])
    initial_model = Model.from_vectors(
        seed_df.withColumn("cluster_id", F.col("cluster_id") + first_new_id)
    )
    centroids = run.save(
        "centroids",
        old_centroids.unionByName(
            _fit_or_empty(outliers, initial_model, settings).entries()
        ),
    )

    extended_model = Model.from_entries(centroids)
    relabelled = extended_model.label(
        flagged.drop("written"), topics.metric, keep_vectors=True
    )
    is_newly_matched = (F.col("was_poor") & ~is_outlier).alias("rescued")
    labels = run.save(
        "labels",
        relabelled.select("post_id", "cluster_id", "score", "before", is_newly_matched),
    )
    new_counts = labels.groupBy("cluster_id").agg(
        F.count("*").alias("n_docs"), F.count_if("rescued").alias("n_rescued")
    )
    old_counts = labels.groupBy("before").count().toDF("cluster_id", "n_before")
    clusters = centroids.select(
        "cluster_id", (F.col("cluster_id") >= first_new_id).alias("is_new")
    )
    report = (
        clusters.distinct()
        .join(old_counts, "cluster_id", "left")
        .join(new_counts, "cluster_id", "left")
    )
    return report.fillna(0)


def merge_fine_clusters(
    vectors: DataFrame,
    run: RunFolder,
    k: int,
    settings: Settings,
    min_cosine: float = 0.8,
) -> DataFrame:
    """Fit ``k`` fine-grained clusters and merge connected components of cosine-similar centroids.

    Each ``topic_id`` is the lowest cluster id in its component. Saves the ``centroids`` of
    non-empty clusters and the ``labels``, both with ``topic_id``, and returns the saved labels.
    """
    vectors = vectors.select("doc_id", *VECTOR_COLUMNS)
    model = _fit_or_empty(
        vectors, Model.from_vectors(seeds.sample_seeds(vectors, k)), settings
    )
    labels = materialize(
        model.label(vectors, settings.metric).select("doc_id", "cluster_id")
    )
    clusters = materialize(labels.select("cluster_id").distinct())
    centroids = materialize(join_lookup(model.entries(), clusters, ["cluster_id"]))

    # Score centroids as ordinary vectors and filter map-side, emitting only the few similar pairs.
    centroid_vectors = from_entries(centroids.withColumnRenamed("cluster_id", "a"), "a")
    scored = model.score_all(centroid_vectors, "cosine")
    min_unrounded_score = min_cosine - 0.5 * 10**-_DECIMALS
    neighbors = F.filter(
        "cluster_ids", lambda _, i: F.get("scores", i) >= min_unrounded_score
    )
    edges = scored.select("a", F.explode(neighbors).alias("b")).filter(
        F.col("a") < F.col("b")
    )
    edges = join_lookup(edges, clusters.toDF("b"), ["b"]).select("a", "b")
    components = materialize(connected_components(edges).toDF("cluster_id", "root"))
    topic_ids = components.groupBy("root").agg(F.min("cluster_id").alias("lowest"))
    topics = clusters.join(components.join(topic_ids, "root"), "cluster_id", "left")
    topics = topics.select(
        "cluster_id", F.coalesce("lowest", "cluster_id").alias("topic_id")
    )

    run.save("centroids", join_lookup(centroids, topics, ["cluster_id"]))
    labelled = join_lookup(labels, topics, ["cluster_id"])
    return run.save("labels", labelled.select("doc_id", "cluster_id", "topic_id"))


def _fit_or_empty(
    vectors: DataFrame, initial_model: Model, settings: Settings
) -> Model:
    """Fit the model, or return it unchanged if it has no seeds because the input is empty."""
    return (
        fit(vectors, initial_model, settings).model
        if initial_model.shapes
        else initial_model
    )


def _with_month_start(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "month_start", F.expr("make_date(month div 12, month % 12 + 1, 1)")
    )
