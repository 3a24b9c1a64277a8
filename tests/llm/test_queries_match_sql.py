"""Test corpus queries against their DuckDB SQL equivalents. The edge-case rows are synthetic."""

import duckdb
import pytest

from flowloom.llm import queries, queries_sql
from tests.llm.support import SCHEMAS, generate_text, write_corpus
from tests.support import assert_same_rows, data_dir

SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION_SQL,
}

PASSAGE = generate_text("passage", 20)
TEXTS = [
    None,
    "",
    "?!",
    PASSAGE.upper(),
    "Él, solo",
    "él solo",
    "x y " * 30,
    f"{generate_text(1, 900)} {PASSAGE}",
]
URLS = [
    None,
    "",
    "example.net/",
    "h://EXAMPLE.net",
    "h://a.example.net/en/?x#y",
    "h://xexample.com/de/",
    "h://org/fr/",
]
EDGE_CASE_TABLES = {
    "documents": [*enumerate(TEXTS), (None, PASSAGE)] * 2,
    "benchmark": [
        (2, PASSAGE),
        (10, PASSAGE),
        (10, "x y"),
        (None, "Él solo"),
        (3, None),
        (4, ""),
    ],
    "pages": [*enumerate(URLS), (None, "h://net/")] * 2,
}


@pytest.mark.parametrize(
    "tables", [None, EDGE_CASE_TABLES, {}], ids=["sample", "odd", "empty"]
)
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tmp_path, query, tables):
    corpus_dir = data_dir() if tables is None else write_corpus(tmp_path, **tables)
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
            )
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table().to_pylist()
    assert_same_rows(query(spark, corpus_dir), expected)
