"""Test helpers for building DataFrames and comparing results."""

import pytest

from topicmill.clustering.model import CENTROID_SCHEMA, Model
from topicmill.sources.small_tables import small_table


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(df, expected):
    """Assert that rows match in any order, with a tolerance for floating-point values only."""

    def sort_key(row):
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return exact_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    expected_rows = [
        tuple(map(approx_if_float, row)) for row in sorted(expected, key=sort_key)
    ]
    assert sorted(collect_rows(df), key=sort_key) == expected_rows


def make_vector_df(spark, vectors, **columns):
    """Build a DataFrame of ``{index: weight}`` vectors with 0-based IDs and extra bigint columns."""
    columns = {"doc_id": range(len(vectors)), **columns}
    rows = [
        (*values, sorted(vector), [float(vector[index]) for index in sorted(vector)])
        for vector, *values in zip(vectors, *columns.values())
    ]
    columns_ddl = "".join(f"{name} bigint, " for name in columns)
    return small_table(
        spark, rows, f"{columns_ddl}indices array<int>, weights array<double>"
    )


def make_model(spark, centroids):
    """Build a model from ``{cluster_id: {index: weight}}`` centroids."""
    rows = [
        (cluster_id, index, float(weight))
        for cluster_id, centroid in centroids.items()
        for index, weight in (centroid or {None: 0}).items()
    ]
    return Model.from_entries(small_table(spark, rows, CENTROID_SCHEMA))


def write_lines(directory, lines, filename="part-0"):
    directory.mkdir(parents=True, exist_ok=True)
    (directory / filename).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter
