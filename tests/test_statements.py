"""Compare each job's output with its reference DuckDB SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockflow.cli import discover_jobs
from stockflow.plans.statements import PLANS_DIR, load_statements
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql

STATEMENTS = load_statements(PLANS_DIR)


@pytest.fixture(scope="module")
def warehouses(spark, sample, awkward, empty):
    """Map names to (session, data dir). Edge cases run across partitions in a DST time zone."""
    cluster_session = spark.newSession()
    for key, value in (
        CLUSTER_LIKE_CONF | {"spark.sql.session.timeZone": "Europe/Berlin"}
    ).items():
        cluster_session.conf.set(key, value)
    return {
        "sample": (spark, sample),
        "awkward": (cluster_session, awkward),
        "empty": (spark, empty),
    }


@pytest.fixture(scope="module", params=STATEMENTS)
def comparisons(request, warehouses):
    """Compare one job with its SQL on all warehouses concurrently and return futures by name."""
    job = discover_jobs()[request.param]
    statement = STATEMENTS[request.param]

    def compare(session, data_dir):
        return assert_matches_sql(job(session, data_dir), statement, data_dir)

    with ThreadPoolExecutor() as pool:
        return {name: pool.submit(compare, *args) for name, args in warehouses.items()}


def test_matches_sql_on_sample_data(comparisons):
    assert comparisons["sample"].result() > 0


@pytest.mark.parametrize("warehouse", ["awkward", "empty"])
def test_matches_sql_on_edge_case_data(comparisons, warehouse):
    comparisons[warehouse].result()
