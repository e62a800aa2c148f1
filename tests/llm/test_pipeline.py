"""Test the pipeline end to end on a synthetic corpus with a case injected for each stage."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import TextGenerator, collect_by_id, make_edge_case_documents
from topicmill.llm.byte_bpe import ByteBpe
from topicmill.llm.queries import SCHEMAS, read_table
from topicmill.sources.folders import materialize
from topicmill.sources.small_tables import small_table

CLEAN, TOXIC = range(100), range(100, 115)
COPY, NEAR_COPY, FIRST_HOST, SECOND_HOST, ONLY_PASSAGE, LEAK = range(115, 121)


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator()
    texts = [generator.text(150) for _ in CLEAN]
    texts += [
        generator.scatter(generator.text(150), ["idiot", "scum", "pathetic"])
        for _ in TOXIC
    ]
    passage = generator.text(60)
    item = generator.text(20)
    texts += [texts[0], texts[1].upper()]
    texts += [f"{generator.text(150)}!{passage}", f"{passage}?{generator.text(150)}"]
    return [*texts, passage, f"{generator.text(70)} {item} {generator.text(70)}", item]


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows_by_table = {
        "documents": [
            (n, text, "xx", None, len(text)) for n, text in enumerate(texts[:-1])
        ],
        "labels": [(n, 1, int(n in TOXIC)) for n in range(0, 115, 2)],
        "benchmark": [(0, texts[-1])],
    }
    for name, rows in rows_by_table.items():
        small_table(spark, rows, SCHEMAS[name]).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


def test_removes_injected_cases_and_keeps_clean_documents(spark, tables, texts):
    rows = collect_by_id(corpus_pipeline.run(spark, tables))
    expected = {n: texts[n] for n in CLEAN}
    expected |= {
        n: texts[n].replace(texts[ONLY_PASSAGE], "") for n in (FIRST_HOST, SECOND_HOST)
    }
    assert {n: row.text for n, row in rows.items()} == expected
    assert all(row.lossless and row.n_chars == len(row.text) for row in rows.values())
    decoded = ByteBpe.from_rank_file().decode(pa.array([rows[0].token_ids]))
    assert decoded.to_pylist() == [texts[0].encode()]


def test_stages_preserve_schema_for_edge_case_rows(spark, tables):
    docs = input_docs = make_edge_case_documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables))
        assert docs.dtypes == input_docs.dtypes
    rows = corpus_pipeline.tokenize(spark, docs, tables).collect()
    assert {row[: len(input_docs.columns)] for row in rows} <= set(
        map(tuple, input_docs.collect())
    )
    assert sorted(row.doc_id or 0 for row in rows) == [0, 1, 4, 5, 6]


def test_stages_accept_empty_input(spark, tables):
    empty_docs = read_table(spark, tables, "documents").limit(0)
    assert all(
        stage(spark, empty_docs, tables).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
