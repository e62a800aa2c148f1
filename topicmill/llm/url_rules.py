"""Match URLs against allow and block rules with a sort-merge range join, using only SQL functions.

A sort key consists of a host with its labels reversed, a separator and a path. The keys prefixed by
a rule's key form an interval, and any two such intervals are nested or disjoint. A URL generates
one probe key for each parent domain with as many labels as some rule's host. Probes and interval
endpoints are sorted together and processed with a sweep line: a rule is pushed onto a stack at its
start and popped at its end, so the top of the stack at a probe is the rule with the longest path.

The sweep is range-partitioned by key. A rule is replicated to every partition its interval
overlaps, so partitions are independent and the rules are never broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.names import temp_column_name
from topicmill.llm.tables import search_sorted_right, compute_range_boundaries
from topicmill.llm.texts import flatten_struct
from topicmill.operators.joins import salted_join
from topicmill.session import get_shuffle_partitions
from topicmill.sources.folders import materialize, temporary_tables
from topicmill.sources.small_tables import collect_setting

RULE_SCHEMA = "verdict string, host string, path string"

# Neither byte occurs in UTF-8.
_SEPARATOR, _BEYOND = b"\xfe", b"\xff"


def parse_url(url: Column) -> Column:
    """Parse a URL into ``host`` (ASCII-lowercased) and ``path``; both are empty without ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return F.struct(_lower_ascii(host).alias("host"), path.alias("path"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the best matching ``rule`` and its ``verdict``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest ``host + path`` takes precedence; ties go to the longer
    host, then to ``block`` over ``allow``. If no rule matches, as for a null URL or one without
    ``://``, the rule is null and the verdict is ``default``. Rules without a host or a verdict are
    ignored, and a null path matches all paths.
    """
    address_col = temp_column_name()
    result_col = temp_column_name()
    parsed_pages = pages.withColumn(address_col, parse_url(F.col("url")))
    with temporary_tables() as store:
        addresses = store(
            parsed_pages.groupBy(address_col).count().toDF("address", "n_rows")
        )
        verdicts = materialize(
            _match_rules(addresses, rules, default).toDF(
                address_col, "n_rows", result_col
            )
        )
    return flatten_struct(
        salted_join(parsed_pages, verdicts, address_col, F.spark_partition_id()).drop(
            address_col
        ),
        result_col,
    )


def _match_rules(addresses: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """Append a struct of the :func:`apply_url_rules` output columns to each distinct address."""
    intervals = _build_rule_intervals(rules)
    depths = collect_setting(
        intervals.select("labels").distinct(), "depths of rule hosts"
    )
    probes = _build_probe_keys(addresses, [row.labels for row in depths])
    best_matches = (
        _match_probes_to_intervals(probes, intervals)
        .groupBy("address")
        .agg(F.max("rule").alias("rule"))
    )
    result = F.struct(
        "address.*",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
    )
    return addresses.join(best_matches, "address", "left").select(
        *addresses.columns, result
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reverse_host_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _build_sort_key(labels: Column, path: Column) -> Column:
    host = F.array_join(labels, ".")
    return F.concat(host.cast("binary"), F.lit(_SEPARATOR), path.cast("binary"))


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each distinct rule's start key, label count and a struct that sorts by precedence."""
    host, path = F.col("host"), F.col("path")
    distinct_rules = (
        rules.filter((host != "") & F.col("verdict").isNotNull())
        .groupBy(
            _lower_ascii(host).alias("host"), F.coalesce(path, F.lit("")).alias("path")
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    lengths = [
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("of_host"),
    ]
    return distinct_rules.select(
        _build_sort_key(_reverse_host_labels(host), path).alias("key"),
        F.size(_reverse_host_labels(host)).alias("labels"),
        F.struct(*lengths, "host", "path", "verdict").alias("rule"),
    )


def _build_probe_keys(addresses: DataFrame, depths: list[int]) -> DataFrame:
    """Build each address's probe keys. Many hosts can share a key, so a ``salt`` breaks ties."""
    labels = _reverse_host_labels(F.col("address.host"))
    valid_depths = F.filter(
        F.lit(depths).cast("array<int>"), lambda depth: depth <= F.size(labels)
    )
    key = _build_sort_key(F.slice(labels, 1, F.col("depth")), F.col("address.path"))
    salt = F.shiftrightunsigned(F.xxhash64("address"), 1)
    address_depths = addresses.select("address", F.explode(valid_depths).alias("depth"))
    return address_depths.select(key.alias("key"), salt.alias("salt"), "address")


def _match_probes_to_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return ``(address, rule)`` for the innermost interval containing each probe, if any."""
    boundaries = compute_range_boundaries(probes, F.struct("key", "salt"), F.lit(1))
    boundary_keys = [_salted_key(F.lit(key), F.lit(salt)) for key, salt in boundaries]

    def get_partition_id(key: Column, salt: Column) -> Column:
        return search_sorted_right(
            _salted_key(key, salt), F.array(*boundary_keys), len(boundary_keys)
        )

    start = F.col("key")
    end = F.concat("key", F.lit(_BEYOND))
    overlapping_partitions = F.sequence(
        get_partition_id(start, F.lit(-1)), get_partition_id(end, F.lit(-1))
    )
    endpoints = F.array(
        F.struct(start.alias("key"), F.lit(1).alias("step")),
        F.struct(end.alias("key"), F.lit(-1).alias("step")),
    )
    replicated_intervals = intervals.withColumn(
        "range", F.explode(overlapping_partitions)
    )
    probe_events = probes.select(
        get_partition_id(F.col("key"), F.col("salt")).alias("range"), "key", "address"
    )
    events = replicated_intervals.select(
        "range", "rule", F.inline(endpoints)
    ).unionByName(probe_events.withColumn("step", F.lit(0)), allowMissingColumns=True)

    # The top of the stack is the rule most recently pushed at the current stack height.
    running_window = Window.orderBy("key", F.desc("step")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_pushed_rule = F.last(
        F.when(F.col("step") == 1, F.col("rule")), ignorenulls=True
    )
    return (
        events.repartitionById(get_shuffle_partitions(events), "range")
        .withColumn("height", F.sum("step").over(running_window.partitionBy("range")))
        .filter(F.col("height") > 0)
        .withColumn(
            "rule", last_pushed_rule.over(running_window.partitionBy("range", "height"))
        )
        .filter(F.col("step") == 0)
        .select("address", "rule")
    )


def _salted_key(key: Column, salt: Column) -> Column:
    return F.struct(key.alias("key"), salt.cast("long").alias("salt"))
