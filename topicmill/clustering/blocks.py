"""Merge per-block scoring results for fits whose centroids are too large to broadcast at once.

Each merge function takes two structs with the output columns of the ``FitScores`` method of the
same name: ``lower`` from one block, and ``higher`` merged from all blocks with higher cluster ids.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicmill.clustering.scorer import SCORE_TOLERANCE
from topicmill.functions.vectors import squared_norm


def label(lower: Column, higher: Column) -> Column:
    """Select the best-scoring label, breaking ties within tolerance by lowest cluster id."""
    prefer_lower = lower["score"] >= max_label_score(higher) - SCORE_TOLERANCE

    def update_runner_up(selected: Column, other: Column) -> Column:
        return selected.withField(
            "runner_up_score",
            F.greatest(selected["runner_up_score"], max_label_score(other)),
        )

    return F.when(prefer_lower, update_runner_up(lower, higher)).otherwise(
        update_runner_up(higher, lower)
    )


def max_label_score(label_struct: Column) -> Column:
    """Return the highest score seen so far, which the next block's candidate must tie or beat."""
    return F.greatest(label_struct["score"], label_struct["runner_up_score"])


def score_all(lower: Column, higher: Column) -> Column:
    """Concatenate the cluster ids and scores of both blocks in ascending cluster id order."""
    return _concat_struct_fields(lower, higher, "cluster_ids", "scores")


def look_up(lower: Column, higher: Column) -> Column:
    """Concatenate the values of both blocks in ascending cluster id order."""
    return _concat_struct_fields(lower, higher, "values")


def measure(lower: Column, higher: Column) -> Column:
    """Merge the squared errors of both blocks.

    A block without the row's cluster reports the vector's squared norm, so that is subtracted.
    """
    error = lower["squared_error"] + higher["squared_error"] - squared_norm("weights")
    return F.struct(F.greatest(error, F.lit(0.0)).alias("squared_error"))


def _concat_struct_fields(lower: Column, higher: Column, *field_names: str) -> Column:
    return F.struct(
        *(F.concat(lower[name], higher[name]).alias(name) for name in field_names)
    )
