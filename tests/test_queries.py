"""Test each query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adtally.catalog import QUERIES
from adtally.crosscheck import has_sql, sql_for
from tests.support.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql(name)]

# Query the edge-case tables with settings that a cluster might use but a local session would not.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Santiago",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Yield a future per selected comparison, run concurrently since each uses only one core."""
    non_default_session = spark.newSession()
    for key, value in NON_DEFAULT_SPARK_CONF.items():
        non_default_session.conf.set(key, value)
    setups = {
        "sample": (spark, sample_dir),
        "odd": (non_default_session, odd_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name, tables):
        session, data_dir = setups[tables]
        assert_matches_sql(QUERIES[name](session, data_dir), sql_for(name), data_dir)

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = (item.callspec.params for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_runs_on_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert len(rows) == (8 if name == "sql_report_pack" else 0)
