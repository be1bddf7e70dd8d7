"""Tests that each query with reference SQL returns matching results and avoids plan nodes that scale poorly."""

import pytest

from brewline.plans.catalog import AREA_PACKAGES, discover_queries, load_sql_statements
from tests.support import assert_matches_sql, dirtiest_data_dir, make_df

QUERIES = discover_queries()
STATEMENTS = {
    name: sql
    for package in AREA_PACKAGES
    for name, sql in load_sql_statements(package).items()
}
RUN_TIME_COLUMNS = ["extracted_at", "ingested_at"]
FORBIDDEN_PLAN_NODES = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_reference_sql(spark, name):
    folder = dirtiest_data_dir()
    result = QUERIES[name](spark, folder).drop(*RUN_TIME_COLUMNS)
    assert_matches_sql(result, folder, STATEMENTS[name])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


@pytest.mark.parametrize(
    "wrong",
    [("b", 1.0), (None, 1.0), ("a", 1.000001), ("a", None), ("a", float("nan"))],
)
def test_sql_comparison_detects_value_mismatch(spark, wrong):
    result = make_df(spark, "name string, amount double", [wrong])
    with pytest.raises(AssertionError, match="instead of|is null"):
        assert_matches_sql(
            result, dirtiest_data_dir(), "SELECT 'a' AS name, 1::DOUBLE AS amount"
        )
