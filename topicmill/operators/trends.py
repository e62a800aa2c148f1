"""Topic trends by author and over time, computed from labelled posts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.periods import month_start
from topicmill.functions.predicates import drop_nulls
from topicmill.operators.joins import copies, join_lookup
from topicmill.sources.folders import materialize
from topicmill.sources.small_tables import collect_setting


def count_topics_by_author(members: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each author's post count and share per cluster, flagging the top one as ``is_main``.

    Accounts are deduplicated to the minimum name per id, so duplicates never inflate a count.
    """
    counts = (
        drop_nulls(members, "user_id")
        .groupBy("user_id", "cluster_id")
        .agg(F.sum(copies(members)).alias("n_posts"))
    )
    names = accounts.groupBy(F.col("id").alias("user_id")).agg(
        F.min("name").alias("name")
    )
    author_window = Window.partitionBy("user_id")
    rank = F.row_number().over(author_window.orderBy(F.desc("n_posts"), "cluster_id"))
    return counts.join(names, "user_id", "left").select(
        "user_id",
        "name",
        "cluster_id",
        "n_posts",
        (F.col("n_posts") / F.sum("n_posts").over(author_window)).alias("share"),
        (rank == 1).alias("is_main"),
    )


def compute_monthly_topic_shares(members: DataFrame) -> DataFrame:
    """Compute each cluster's current and previous-month share for every month with posts.

    ``previous_share`` is null if the previous calendar month has no posts at all.
    """
    counts = _count_posts(members, month_start("created_at").alias("month_start"))
    totals = dict(
        collect_setting(counts.groupBy("month_start").sum("n_posts"), "months")
    )
    months = [F.struct(F.lit(month), F.lit(total)) for month, total in totals.items()]
    months = F.array(*months).cast("array<struct<month_start: date, total: long>>")
    grid = counts.select("cluster_id").distinct().select(F.inline(months), "cluster_id")
    filled = grid.join(counts, ["month_start", "cluster_id"], "left").fillna(
        0, "n_posts"
    )

    window = Window.partitionBy("cluster_id").orderBy("month_start")
    share = F.col("n_posts") / F.col("total")
    is_consecutive = F.add_months(F.lag("month_start").over(window), 1) == F.col(
        "month_start"
    )
    previous_share = F.when(is_consecutive, F.lag(share).over(window))
    return filled.withColumns({"share": share, "previous_share": previous_share}).drop(
        "total"
    )


def detect_topic_bursts(
    members: DataFrame, min_z_score: float = 4.0, min_posts: int = 5
) -> DataFrame:
    """Find days on which a cluster has far more posts than expected from its overall share.

    ``z_score`` is the excess in binomial standard deviations. It overstates the significance of
    very small counts, so ``min_posts`` filters those out.
    """
    counts = daily = _count_posts(
        members, F.col("created_at").cast("date").alias("post_day")
    )
    for key, total_col in (("cluster_id", "in_cluster"), ("post_day", "on_day")):
        daily = join_lookup(
            daily, counts.groupBy(key).agg(F.sum("n_posts").alias(total_col)), [key]
        )
    share = F.col("in_cluster") / F.lit(counts.agg(F.sum("n_posts")).first()[0])
    expected = F.col("on_day") * share
    z_score = F.try_divide(F.col("n_posts") - expected, F.sqrt(expected * (1 - share)))
    daily = daily.select(
        *counts.columns, expected.alias("expected_posts"), z_score.alias("z_score")
    )
    return daily.filter(
        (F.col("z_score") >= min_z_score) & (F.col("n_posts") >= min_posts)
    )


def _count_posts(members: DataFrame, period: Column) -> DataFrame:
    grouped = drop_nulls(members, "created_at").groupBy(period, "cluster_id")
    return materialize(grouped.agg(F.sum(copies(members)).alias("n_posts")))
