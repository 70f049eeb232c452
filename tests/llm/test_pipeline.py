"""Test the pipeline stages in sequence and compare queries with reference SQL. Injected texts are synthetic."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chargetally.llm import queries
from tests.builders import to_multiset
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

SQL_BY_QUERY = {
    queries.line_dedup: queries.KEPT_LINES_SQL,
    queries.substring_dedup: queries.KEPT_WORDS_SQL,
    queries.suffix_array_dedup: queries.KEPT_BYTES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_tables, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{sample_tables}/documents.parquet'"
        )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()

    result = query(spark, sample_tables)

    assert result.columns == expected.column_names and to_multiset(
        result
    ) == to_multiset(expected)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    benchmark_text = generate_text("item", 30, 30)
    original = generate_text("original", 3000, 3000)
    unique_text = generate_text("own", 60)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    injected_docs = {
        10: " ".join(f"{word}###" for word in generate_text("junk", 80).split()),
        11: generate_text(20, 60),
        12: original,
        13: f"{original} added",
        14: f"{generate_text(14, 60)} {benchmark_text}",
        40: f"{unique_text}\n{generate_text(21, 60)}",
    }
    clean_docs = [(n, generate_text(n, 60)) for n in range(20, 40)]
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_DOCS, *injected_docs.items(), *clean_docs])
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES

    dropped_ids = {}
    for name, stage in filter_stages:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        dropped_ids[name] = to_multiset(input_df.select("doc_id")) - to_multiset(
            docs_df.select("doc_id")
        )
        assert docs_df.dtypes == input_df.dtypes

    assert dropped_ids == {
        "quality_rules": to_multiset([(1,), (2,), (3,), (10,)]),
        "line_dedup": to_multiset([(5,), (20,), (2**63 - 1,)]),
        "simhash_near_dedup": to_multiset([(4,), (None,), (13,)]),
        "benchmark_decontamination": to_multiset([(14,)]),
    }
    assert docs_df.filter("doc_id = 40").first().text == unique_text
    assert to_multiset(
        pack(spark, docs_df, str(tmp_path)).filter("piece = 0").select("doc_id")
    ) == to_multiset(docs_df.select("doc_id"))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": ["a b c d"]}), tmp_path / "benchmark.parquet"
    )
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
