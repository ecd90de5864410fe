"""Test the SQL-expressible parts of the corpus queries against DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from pinwatch.llm import queries, queries_sql
from tests.compare import assert_same_table

SQL_BY_QUERY = {
    queries.sharding: queries_sql.DOCUMENT_SIZES,
    queries.top_k_search: queries_sql.HIGHEST_INNER_PRODUCTS,
    queries.lm_scoring: queries_sql.TOKEN_COUNTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(sample_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert_same_table(query(spark, sample_dir).select(*expected.column_names), expected)
