"""Check that the index- and tree-based queries match brute-force all-pairs SQL in DuckDB."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from topicloom.llm import queries, queries_sql

SQL = {
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(SQL[query])
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
