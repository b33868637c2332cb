"""Check that every query expressible in plain SQL returns the same rows as DuckDB."""

import pytest

from grantscope.queries import sql
from grantscope.queries.index import QUERIES
from tests.compare import assert_same_rows, run_duckdb_query

SQL_NAME_BY_QUERY = {
    **{name: name for name in QUERIES if name in sql.names()},
    "union_entities": "listing_entries",
    "normalize_services": "reported_services",
    "entity_audit": "entity_audit_details",
    "run_audit": "unused_access_audit",
    "notification_messages": "audit_notifications",
    "conformance_pack": "conformance_pack_run",
}
SAMPLE_DATA_QUERIES = [
    "unused_access_audit",
    "account_posture_scorecard",
    "least_privilege_policies",
    "service_bundles",
    "role_trust_cycles",
    "session_origins",
]


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_folder, side_by_side):
    return side_by_side(
        test_on_awkward_tables,
        lambda name: QUERIES[name](spark, awkward_folder).toArrow(),
    )


@pytest.fixture(scope="module")
def sample_results(spark, sample_folder, side_by_side):
    return side_by_side(
        test_on_sample_tables,
        lambda name: QUERIES[name](spark, sample_folder).toArrow(),
    )


@pytest.mark.parametrize("name", SQL_NAME_BY_QUERY)
def test_on_awkward_tables(awkward_results, awkward_folder, name):
    expected = run_duckdb_query(awkward_folder, sql.statement(SQL_NAME_BY_QUERY[name]))
    assert expected.num_rows > 0
    assert_same_rows(awkward_results[name].result(), expected)


@pytest.mark.parametrize("name", SAMPLE_DATA_QUERIES)
def test_on_sample_tables(sample_results, sample_folder, name):
    assert_same_rows(
        sample_results[name].result(),
        run_duckdb_query(sample_folder, sql.statement(name)),
    )
