"""Skew-resistant equi-joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.names import temp_column_name
from topicmill.functions.predicates import drop_nulls
from topicmill.session import auto_broadcast_bytes, get_shuffle_partitions
from topicmill.sources.folders import input_file_sizes
from topicmill.sources.small_tables import collect_if_small, small_table

# Minimum number of join output rows for a key to be considered for salting.
HOT_KEY_ROWS = 10_000
MAX_LOOKUP_ROWS = 100_000

# Split hot keys into chunks small enough that each shuffle task gets at least this many.
_PIECES_PER_TASK = 16
_MIN_ROWS_PER_SALT = 256


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], many_to_many: bool = False
) -> DataFrame:
    """Inner join on ``keys``, salting hot keys to distribute their output across tasks.

    Each hot key gets a two-dimensional salt grid. A left record is assigned one grid row and
    replicated across its columns, and a right record the reverse, so each pair joins exactly once.

    If the right side is small, skip key counting and let Spark broadcast it, unless the join is
    ``many_to_many``, where even a few input rows can produce enough output to overload a task.
    """
    if not many_to_many and _will_be_broadcast(right):
        return left.join(right, list(keys))
    left, right = _with_common_key_types(left, right, keys)
    if (grids := _plan_salt_grids(left, right, keys)) is None:
        return left.join(right, list(keys))
    hot_keys = F.broadcast(
        small_table(left.sparkSession, grids, "_key long, _lines int, _columns int")
    )
    salted_keys = [*keys, "_lines", "_columns"]

    def add_salts(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # Assign salts round-robin so that even exact duplicates are split. Sort first to keep
        # the assignment deterministic across task retries.
        sorted_df = df.withColumn("_turn", F.xxhash64("*")).sortWithinPartitions(
            "_turn"
        )
        row_index = F.monotonically_increasing_id() % (1 << 33) + F.spark_partition_id()
        n_salts = {name: F.coalesce(name, F.lit(1)) for name in (salt_col, replica_col)}
        indexed = sorted_df.withColumns({"_turn": row_index, "_key": F.xxhash64(*keys)})
        with_grid = indexed.join(hot_keys, "_key", "left")
        salted = with_grid.select(
            *df.columns,
            (F.col("_turn") % n_salts[salt_col]).cast("int").alias(salt_col),
            F.explode(F.sequence(F.lit(0), n_salts[replica_col] - 1)).alias(
                replica_col
            ),
        )
        # Repartition explicitly: AQE coalesces small input partitions regardless of output size.
        return salted.repartition(get_shuffle_partitions(df), *salted_keys)

    salted_left = add_salts(left, "_lines", "_columns")
    salted_right = add_salts(right, "_columns", "_lines")
    return salted_left.join(salted_right, salted_keys).drop("_lines", "_columns")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup that is unique on ``key`` and has each key's frequency in ``n_rows``.

    Keys with over a quarter of the average rows per task are salted by the hash of ``salt_by``.
    These hot keys are broadcast, as there are at most four per shuffle task.
    """
    n_tasks = get_shuffle_partitions(df)
    n_salts_col = temp_column_name()
    salt_col = temp_column_name()
    threshold = lookup.agg(F.sum("n_rows") / (4 * n_tasks)).scalar()
    frequent = lookup.filter(
        F.col("n_rows") > F.greatest(threshold, F.lit(_MIN_ROWS_PER_SALT))
    )
    uncapped_salts = F.ceil(F.col("n_rows") / _MIN_ROWS_PER_SALT).alias(n_salts_col)
    hot_keys = F.broadcast(frequent.select(key, uncapped_salts))
    n_salts = F.least(F.coalesce(n_salts_col, F.lit(1)), F.lit(n_tasks))
    salted = df.join(hot_keys, key, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), n_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated = lookup.join(hot_keys, key, "left").withColumn(salt_col, all_salts)
    return (
        salted.drop(n_salts_col)
        .join(replicated.drop(n_salts_col, "n_rows"), [key, salt_col], how)
        .drop(salt_col)
    )


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join to a lookup table with one narrow row per key, broadcasting it if it is small."""
    collected = collect_if_small(lookup, MAX_LOOKUP_ROWS)
    if collected is None:
        return join_skewed(df, lookup, keys)
    small_lookup = df.sparkSession.createDataFrame(collected, lookup.schema)
    return df.join(F.broadcast(small_lookup), list(keys))


def attach_authors(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join posts to accounts on ``user_id = id``, returning ``(created_at, text, user_id, name)``.

    Unmatched posts are dropped. Duplicate keys on either side yield one row per matching pair.
    """
    valid_posts = drop_nulls(posts, "user_id").select("created_at", "text", "user_id")
    names = drop_nulls(accounts, "id").select(F.col("id").alias("user_id"), "name")
    joined = join_skewed(valid_posts, names, ["user_id"], many_to_many=True)
    return joined.select("created_at", "text", "user_id", "name")


def join_distinct_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return cluster members by joining each row to the distinct labels of its ``doc_id``.

    Labels containing a null are ignored. Duplicate labels are collapsed and counted in ``copies``,
    so an id duplicated on both sides produces a weight instead of a join fan-out.
    """
    distinct_labels = (
        drop_nulls(labels).groupBy(*labels.columns).agg(F.count("*").alias("copies"))
    )
    return join_skewed(df, distinct_labels, ["doc_id"])


def join_all_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Like :func:`join_distinct_labels`, but keep every pair, for outputs that list each member."""
    return join_skewed(df, drop_nulls(labels), ["doc_id"], many_to_many=True)


def copies(members: DataFrame) -> Column:
    """Return each row's weight: the ``copies`` column if present, otherwise 1."""
    return F.col("copies") if "copies" in members.columns else F.lit(1).cast("long")


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[tuple] | None:
    """Return ``(key_hash, grid_rows, grid_columns)`` for each key to salt, using exact counts.

    A key's output size is the product of its counts. The number of keys exceeding the chunk size
    is bounded by the number of chunks, regardless of table size. Returns None if no key is hot.
    """
    hashed_key = F.xxhash64(*keys).alias("key")
    sides = [
        drop_nulls(df, *keys).select(hashed_key, F.lit(side == 0).alias("is_left"))
        for side, df in enumerate([left, right])
    ]
    is_left = F.col("is_left")
    counts = (
        DataFrame.union(*sides)
        .groupBy("key")
        .agg(F.count_if(is_left), F.count_if(~is_left))
    )
    output_rows = F.col("n_left").cast("double") * F.col("n_right")
    n_chunks = _PIECES_PER_TASK * get_shuffle_partitions(left)
    hot_keys = (
        counts.toDF("key", "n_left", "n_right")
        .filter(output_rows >= HOT_KEY_ROWS)
        .persist()
    )
    try:
        if (total_rows := hot_keys.agg(F.sum(output_rows)).first()[0]) is None:
            return None
        chunk_size = max(HOT_KEY_ROWS / 2, total_rows / n_chunks)
        keys_to_salt = hot_keys.filter(output_rows > chunk_size).collect()
    finally:
        hot_keys.unpersist()

    grids = []
    for key_hash, n_left, n_right in keys_to_salt:
        n_cells = math.ceil(n_left * n_right / chunk_size)
        # Square cells minimize row replication.
        grid_rows = min(n_cells, math.ceil(math.sqrt(n_cells * n_left / n_right)))
        grids.append((key_hash, grid_rows, math.ceil(n_cells / grid_rows)))
    return grids


def _will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the input files are well within Spark's auto-broadcast threshold."""
    file_sizes = input_file_sizes(df)
    return bool(file_sizes) and 2 * sum(file_sizes) <= auto_broadcast_bytes(
        df.sparkSession
    )


def _with_common_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast the join keys to common types, since equal int and long values hash differently."""
    key_schema = left.select(*keys).union(right.select(*keys)).schema
    casts = {field.name: F.col(field.name).cast(field.dataType) for field in key_schema}
    return left.withColumns(casts), right.withColumns(casts)
