"""Audits for rows that a join would drop or duplicate. They count rows without running the join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.predicates import drop_nulls


def audit_authors(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the post, account and joined row counts and a ``status`` for each author id.

    Posts without an author are grouped under a null id. Accounts without an id are ignored.
    """
    ids = posts.select("user_id", F.lit(True).alias("is_post")).union(
        drop_nulls(accounts, "id").select("id", F.lit(False))
    )
    counts = ids.groupBy("user_id").agg(
        F.count_if("is_post").alias("n_posts"),
        F.count_if(~F.col("is_post")).alias("n_accounts"),
    )
    n_posts = F.col("n_posts")
    n_accounts = F.col("n_accounts")
    status = (
        F.when(n_accounts == 0, "no_account")
        .when(n_posts == 0, "no_posts")
        .when(n_accounts > 1, "multiplied")
        .otherwise("ok")
    )
    return counts.withColumns({"n_joined": n_posts * n_accounts, "status": status})


def audit_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ids that do not have exactly one document and one label, each with its ``problem``."""
    ids = documents.select("doc_id").unionByName(
        drop_nulls(labels.select("doc_id", "cluster_id")), allowMissingColumns=True
    )
    is_label = F.col("cluster_id").isNotNull()
    counts = (
        ids.groupBy("doc_id", "cluster_id")
        .count()
        .groupBy("doc_id")
        .agg(
            F.sum(F.when(is_label, 0).otherwise(F.col("count"))).alias("n_documents"),
            F.sum(F.when(is_label, F.col("count")).otherwise(0)).alias("n_labels"),
            F.count_if(is_label).alias("n_clusters"),
        )
    )
    n_documents = F.col("n_documents")
    n_labels = F.col("n_labels")
    problem = (
        F.when(n_documents == 0, "no_document")
        .when(n_labels == 0, "no_label")
        .when(F.col("n_clusters") > 1, "conflict")
        .otherwise("repeated")
    )
    return counts.filter((n_documents != 1) | (n_labels != 1)).withColumn(
        "problem", problem
    )


def audit_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``n_rows``, distinct ``n_vectors`` and the ``vector``, if unique, per ``doc_id``."""
    vector = F.struct("width", "indices", "weights").alias("vector")
    counts = (
        vectors.groupBy("doc_id", vector)
        .count()
        .groupBy("doc_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_vectors"),
            F.any_value("vector").alias("vector"),
        )
    )
    return counts.withColumn("vector", F.when(F.col("n_vectors") == 1, F.col("vector")))
