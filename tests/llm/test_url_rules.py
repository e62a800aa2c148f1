"""Tests for URL rule matching against a brute-force scan of all rules. All URLs are synthetic."""

import random
import re

import duckdb
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from topicmill.llm import queries
from topicmill.llm.url_rules import RULE_SCHEMA, apply_url_rules
from topicmill.sources.small_tables import small_table


def evaluate_urls(spark, urls, rules, **options):
    pages = small_table(spark, enumerate(urls), "page_id long, url string")
    return apply_url_rules(pages, small_table(spark, rules, RULE_SCHEMA), **options)


def find_longest_matching_rule(host, path, rules):
    matches = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches)[2:] if matches else (None, "allow")


def test_nested_rules_across_range_partitions(spark, configure, capsys):
    configure("spark.sql.shuffle.partitions", 9)
    rng = random.Random(0)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("ab/é", k=rng.randint(0, 4)))

    rules = [(rng.choice(["allow", "block"]), *generate_address()) for _ in range(300)]
    addresses = [generate_address() for _ in range(2000)] + [("a.b", "/a")] * 1000
    verdicts_df = evaluate_urls(
        spark, [f"https://{host}{path}?x=/" for host, path in addresses], rules
    )
    expected = [
        (page_id, *address, *find_longest_matching_rule(*address, rules))
        for page_id, address in enumerate(addresses)
    ]
    assert_same_rows(verdicts_df.drop("url"), expected)
    verdicts_df.explain()
    assert not re.search("Python|NestedLoop|Cartesian", capsys.readouterr().out)


def test_edge_case_urls_and_rules(spark):
    long_path = "/" + "x" * 200_000
    cases = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "a.test/x": ("", "", None, "block"),
        "HTTP://WWW.A.Test/X#y": ("www.a.test", "/X", "a.test/", "allow"),
        "x://a.test?q=/y": ("a.test", "", None, "block"),
        "x://ba.test/": ("ba.test", "/", None, "block"),
        "x://a.test:80/": ("a.test:80", "/", None, "block"),
        "x://É.b.test": ("É.b.test", "", "b.test", "allow"),
        "x://tie.test/\n://a.test/": (
            "tie.test",
            "/\n://a.test/",
            "tie.test/",
            "block",
        ),
        f"x://a.test{long_path}": ("a.test", long_path, "a.test/", "allow"),
    }
    rules = [
        ("allow", "A.test", "/"),
        ("allow", "a.test", "/"),
        ("allow", "b.test", None),
    ]
    rules += [("allow", "tie.test", "/"), ("block", "tie.test", "/")]
    rules += [("allow", None, ""), ("allow", "", ""), (None, "test", "")]
    verdicts_df = evaluate_urls(spark, [*cases, *cases], rules, default="block").drop(
        "page_id"
    )
    assert_same_rows(
        verdicts_df, [(url, *expected) for url, expected in cases.items()] * 2
    )


def test_conflicting_column_names_and_empty_tables(spark):
    column_names = [*CONFLICTING_COLUMN_NAMES, "address", "host", "rule"]
    pages = spark.sql("SELECT 'x://a.test/' AS url").withColumns(
        dict.fromkeys(column_names, F.lit(7))
    )
    (row,) = apply_url_rules(pages, small_table(spark, [], RULE_SCHEMA)).collect()
    added_columns = {"host": "a.test", "path": "/", "rule": None, "verdict": "allow"}
    assert row.asDict() == {
        "url": "x://a.test/",
        **dict.fromkeys(column_names, 7),
        **added_columns,
    }
    assert evaluate_urls(spark, [], queries.URL_RULES).collect() == []


def test_url_verdicts(spark, given_folder):
    with duckdb.connect() as database:
        database.read_parquet(f"{given_folder}/pages.parquet").create_view("pages")
        expected = database.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert_same_rows(queries.url_verdicts(spark, given_folder), expected)
