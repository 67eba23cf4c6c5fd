import pytest

from grainlens.plans import ingest, sql_market
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_market_matches_sql(spark, data_dir, scale):
    folder = data_dir / scale
    assert_same_rows(ingest.clean_market_job(spark, str(folder)), folder, sql_market.CLEAN_MARKET_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_canonical_state_matches_sql(spark, data_dir, scale):
    folder = data_dir / scale
    assert_same_rows(ingest.canonical_state(spark, str(folder)), folder, sql_market.CANONICAL_STATE_SQL)
