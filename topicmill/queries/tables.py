"""Input tables for the queries, and the library objects built from them."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.clustering.model import CENTROID_SCHEMA, Model
from topicmill.clustering.topics import Topics
from topicmill.functions.predicates import drop_nulls
from topicmill.functions.text import Analyzer
from topicmill.operators.joins import join_distinct_labels
from topicmill.operators.partitioning import repartition_small_input
from topicmill.operators.vectorize import Vectorizer
from topicmill.operators.vocabulary import VOCABULARY_SCHEMA
from topicmill.sources.csv_files import DOCUMENT_SCHEMA, LABEL_SCHEMA
from topicmill.sources.folders import join_path, scratch_folder
from topicmill.sources.runs import RunFolder
from topicmill.sources.small_tables import collect_setting

_LINE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "posts": (
        "post_id bigint, created_at timestamp_ntz, user_id bigint, text string, "
        "collected_at timestamp_ntz"
    ),
    "accounts": "id bigint, name string",
    "post_labels": LABEL_SCHEMA,
    "post_lines": _LINE_SCHEMA,
    "account_lines": _LINE_SCHEMA,
    "corpus_lines": _LINE_SCHEMA,
    "feature_vectors": "doc_id bigint, width int, indices array<int>, weights array<double>",
    "vector_labels": f"k int, {LABEL_SCHEMA}",
    "saved_vocabulary": VOCABULARY_SCHEMA,
    "saved_centroids": CENTROID_SCHEMA,
    "stop_words": "word string",
    "documents": DOCUMENT_SCHEMA,
    "embeddings": "vec_id bigint, embedding array<float>",
}


@dataclass
class Tables:
    """Reader for a folder of ``<name>.parquet`` tables; columns not in ``SCHEMAS`` are ignored."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            join_path(self.folder, f"{name}.parquet")
        )

    def texts(self, *columns: str) -> DataFrame:
        """Select the given columns and ``text`` from posts with non-null text."""
        return repartition_small_input(
            drop_nulls(self["posts"], "text").select(*columns, "text")
        )

    def post_documents(self) -> DataFrame:
        """Return posts with non-null text as ``(doc_id, text)`` rows."""
        return self.texts("post_id").withColumnRenamed("post_id", "doc_id")

    def vectors(self) -> DataFrame:
        """Return the stored vectors as ``(doc_id, indices, weights)`` rows."""
        return self["feature_vectors"].drop("width")

    def labelled_posts(self, *columns: str) -> DataFrame:
        """Join posts with non-null text to their cluster labels from a previous run."""
        posts = drop_nulls(self["posts"], "text").select(
            F.col("post_id").alias("doc_id"), *columns
        )
        return join_distinct_labels(
            repartition_small_input(posts) if "text" in columns else posts,
            self["post_labels"],
        )

    def labelled_vectors(self) -> DataFrame:
        """Join the stored vectors to their cluster labels from every saved run."""
        return join_distinct_labels(self.vectors(), self["vector_labels"])

    def as_files(self, name: str) -> str:
        """Write a table of archived lines to a scratch folder as text files and return its path."""
        path = scratch_folder(self.spark, name)
        repartition_small_input(self[name].select("line")).write.text(path)
        return path

    def new_run(self) -> RunFolder:
        """Return an empty run folder for a job's output."""
        return RunFolder(self.spark, scratch_folder(self.spark, "run"))

    @cached_property
    def analyzer(self) -> Analyzer:
        """The text analyzer for clustering, configured with the saved stop words."""
        stop_word_rows = collect_setting(self["stop_words"], "stop words")
        return Analyzer(frozenset(row.word for row in stop_word_rows))

    @cached_property
    def vectorizer(self) -> Vectorizer:
        """The vectorizer built from the saved vocabulary."""
        return Vectorizer(self["saved_vocabulary"], self.analyzer)

    @cached_property
    def model(self) -> Model:
        """The clustering model built from the saved centroids."""
        return Model.from_entries(self["saved_centroids"])

    @cached_property
    def topics(self) -> Topics:
        """The topic model built from the saved vocabulary and centroids."""
        return Topics(self.vectorizer, self.model)
