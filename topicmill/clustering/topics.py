"""Assign raw text to topics using a fitted vocabulary and centroids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.clustering.model import Model
from topicmill.functions.predicates import drop_nulls
from topicmill.functions.text import Analyzer
from topicmill.operators.joins import join_lookup
from topicmill.operators.ranking import top_n_per_group
from topicmill.operators.vectorize import Vectorizer
from topicmill.sources.runs import RunFolder


@dataclass(frozen=True)
class Topics:
    """A saved topic model for labelling DataFrames that have a ``text`` column."""

    vectorizer: Vectorizer
    model: Model
    metric: str = "dot"

    @classmethod
    def load(
        cls,
        run: RunFolder,
        analyzer: Analyzer,
        k: int | None = None,
        metric: str = "dot",
    ) -> "Topics":
        """Load topics from a run, or one ``k`` of a sweep. Use the run's analyzer and metric."""
        centroids = run.table("centroids")
        if "k" in centroids.columns:
            centroids = centroids.filter(F.col("k") == k)
        model = Model.from_entries(centroids)
        if not model.shapes:
            raise ValueError(f"{run.path} has no centroids for k = {k}")
        return cls(Vectorizer(run.table("vocabulary"), analyzer), model, metric)

    def label(self, documents: DataFrame, keep_text: bool = False) -> DataFrame:
        """Add ``cluster_id`` and ``score`` columns, dropping rows with null text.

        A text with no in-vocabulary terms ties across all clusters and gets the lowest cluster id.
        """
        vectors = self.vectorizer.unit_vectors(drop_nulls(documents, "text"), keep_text)
        return self.model.label(vectors, self.metric).drop("runner_up_score")

    def exemplars(self, documents: DataFrame, n: int) -> DataFrame:
        """Return each topic's top ``n`` distinct texts by score, each with its lowest id."""
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        scored = self.label(documents.select("doc_id", digest, "text"))
        deduplicated = scored.groupBy("cluster_id", "digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_copies"),
            F.max("score").alias("score"),
        )
        # Join the text back for the top-ranked rows only; it is the final tie-breaker.
        order = [F.round("score", 9).desc(), "doc_id"]
        rank = F.rank().over(Window.partitionBy("cluster_id").orderBy(order))
        top_ranked = deduplicated.withColumn("place", rank).filter(F.col("place") <= n)
        texts = join_lookup(
            documents.select(digest, "text"), top_ranked, ["digest"]
        ).distinct()
        exemplars = top_n_per_group(
            texts, ["cluster_id"], n, [*order, "text"], "exemplar_rank"
        )
        return exemplars.select(
            "cluster_id", "exemplar_rank", "doc_id", "text", "n_copies", "score"
        )
