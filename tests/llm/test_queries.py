import pytest

from paytally.llm import queries, queries_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    queries.warc_round_trip: queries_sql.PAYLOAD_RECORDS,
    queries.exact_top_k: queries_sql.BEST_INNER_PRODUCTS,
    queries.substring_dedup: queries_sql.WORDS_OUTSIDE_REPEATS,
    queries.source_divergence: queries_sql.SOURCE_DIVERGENCES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)
