import pytest

from brewline.llm import queries
from brewline.plans.catalog import load_sql_statements
from tests.support import assert_matches_sql, data_dir, dirtiest_data_dir, read_records

STATEMENTS = load_sql_statements("brewline.llm")


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, name):
    input_dir = dirtiest_data_dir()
    assert_matches_sql(
        getattr(queries, name)(spark, input_dir), input_dir, STATEMENTS[name]
    )


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.simhash_groups, queries.ring_shards]
)
def test_query_returns_each_document_once(spark, query):
    input_dir = data_dir("sf0.001")
    expected = sorted(row["doc_id"] for row in read_records(input_dir, "documents"))
    assert sorted(row.doc_id for row in query(spark, input_dir).collect()) == expected
