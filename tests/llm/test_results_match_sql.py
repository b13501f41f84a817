import pytest

from martspark.llm import queries, sql
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    queries.near_duplicate_classes: sql.NEAR_DUPLICATE_CLASSES,
    queries.archived_pages: sql.ARCHIVED_PAGES,
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_on_sample_tables(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
