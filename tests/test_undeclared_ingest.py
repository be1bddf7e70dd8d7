"""Tests for ingestion without a declared schema: type inference, new columns, type widening and failure recovery."""

import gzip
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from brewline.sources.column_types import common_type, infer_text_type
from brewline.sources.evolving import EvolvingTable
from brewline.sources.undeclared import MALFORMED_RECORD_COLUMN
from brewline.sources.warehouse import Warehouse
from brewline.streaming.ingest import ingest_files
from tests.support import evaluate, remove_last_commits, local, rows, stored_files, utc


@pytest.fixture
def landing(warehouse):
    folder = local(warehouse.landing("feed"))
    folder.mkdir(parents=True)
    return folder


def ingest(warehouse, file_format="csv", **options) -> EvolvingTable:
    landing_path = warehouse.landing("feed")
    target_path = warehouse.path("silver", "feed")
    return ingest_files(
        warehouse.spark, landing_path, file_format, None, target_path, **options
    )


def test_infer_text_type_returns_first_lossless_type(spark):
    texts_by_type = {
        "boolean": ["true", "FALSE"],
        "bigint": ["0", "-12", "9223372036854775807"],
        "double": ["0.5", "1.", "-1.5E-7", "NaN", "-Infinity"],
        "date": ["2024-02-29", "0001-01-01"],
        "timestamp": ["2026-01-01 10:00:00", "2026-01-01T10:00:00.123456+02:00"],
        "string": [
            "01234",
            "00.5",
            "+1555",
            "9" * 19,
            "1e999",
            " 1",
            "1\n",
            "1d",
            "yes",
            "2025-02-29",
            "2026-1-1",
        ],
    }
    texts = [text for samples in texts_by_type.values() for text in samples]
    inferred = evaluate(spark, "text string", texts, infer_text_type(col("text")))
    assert dict(zip(texts, inferred)) == {
        text: dtype for dtype, samples in texts_by_type.items() for text in samples
    }


def test_type_widening_is_commutative(spark):
    cases = [
        "int|bigint|bigint",
        "int|float|double",
        "date|timestamp|timestamp",
        "boolean|int|string",
    ]
    cases += [
        "void|date|date",
        "decimal(5,2)|int|decimal(12,2)",
        "decimal(38,30)|bigint|string",
    ]
    cases += [
        "array<int>|int|string",
        "array<int>|map<int,int>|string",
        "array<int>|array<float>|array<double>",
    ]
    cases += [
        "array<bigint>|array<double>|array<string>",
        "map<int,date>|map<bigint,timestamp>|map<bigint,timestamp>",
    ]
    for left, right, expected in (
        map(DataType.fromDDL, case.split("|")) for case in cases
    ):
        assert common_type(left, right) == common_type(right, left) == expected


def test_schema_evolution_preserves_existing_values_and_files(
    spark, warehouse, landing
):
    (landing / "a [1].csv").write_text(
        f"id,price,code,seen,huge,later,flag\n1,2,1.50,2026-01-02,{2**53 + 1},,TRUE\n2,3,7,,1,,false\n"
    )
    initial = ingest(warehouse)
    assert [
        dtype for _, dtype in initial.read().dtypes
    ] == "bigint bigint double date bigint string boolean".split()
    files_before = stored_files(initial.path)

    (landing / "b.csv").write_text(
        'a.b,FLAG,later,huge,seen,code,price,id\n"x\ny",?,5,0.5,2026-01-03 04:05:06,007,2.5,3\n'
    )
    (landing / "c.csv.gz").write_bytes(gzip.compress("\ufeffprice,id\n4,4\n".encode()))
    table = ingest(warehouse)
    expected = [
        (1, 2.0, "1.50", utc("2026-01-02"), str(2**53 + 1), None, "TRUE", None),
        (2, 3.0, "7", None, "1", None, "false", None),
        (3, 2.5, "007", utc("2026-01-03 04:05:06"), "0.5", 5, "?", "x\ny"),
        (4, 4.0, *[None] * 6),
    ]
    assert rows(table.read()) == expected and files_before < stored_files(table.path)
    profile = {row[0]: row[1:] for row in rows(table.profile())}
    assert (profile["a.b"], profile["later"]) == (
        ("text", 2, 4, 3, 1),
        ("integer", 1, 4, 3, 1),
    )

    ingest(warehouse, full_refresh=True)
    assert (
        rows(Warehouse(spark.newSession(), warehouse.location).read("silver", "feed"))
        == expected
    )


def test_failed_run_resumes_without_data_loss_or_duplicates(
    warehouse, landing, monkeypatch
):
    original_move = EvolvingTable._move

    def fail_before_batch_move(table, name, new_name):
        if "batch" in new_name:
            raise OSError("stopped")
        original_move(table, name, new_name)

    assert ingest(warehouse).profile().count() == 0
    (landing / "a.csv").write_text("id\n1\n1\n")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(EvolvingTable, "_move", fail_before_batch_move)
        ingest(warehouse)
    assert warehouse.read("silver", "feed").count() == 0
    ingest(warehouse)
    remove_last_commits(warehouse)
    (landing / "b.csv").write_text("id,new\n2,x\n")
    table = ingest(warehouse)
    assert rows(table.read()) == [(1, None), (1, None), (2, "x")]
    assert [field.metadata["first_run"] for field in table.schema] == [2, 3]


def test_parquet_ingest_preserves_types_and_discovers_partition_columns(
    warehouse, landing
):
    def write_parquet(folder, **columns):
        (landing / folder).mkdir(parents=True)
        pq.write_table(pa.table(columns), landing / folder / "part.parquet")

    write_parquet(
        "shop=7",
        n=pa.array([1], "int32"),
        cost=[Decimal("1.25")],
        at=[utc("2026-01-01 02:00")],
        tags=[["a"]],
    )
    write_parquet("shop=__HIVE_DEFAULT_PARTITION__", n=[2**40])
    dtypes = {
        "n": "bigint",
        "cost": "decimal(3,2)",
        "at": "timestamp",
        "tags": "array<string>",
        "shop": "bigint",
    }
    assert dict(ingest(warehouse, "parquet").read().dtypes) == dtypes
    write_parquet("resent/shop=007", n=[0.5], cost=[30], at=["noon"], tags=["b"])
    assert rows(ingest(warehouse, "parquet").read()) == [
        (0.5, Decimal(30), "noon", "b", "007"),
        (1.0, Decimal("1.25"), "2026-01-01T02:00:00.000000Z", '["a"]', "7"),
        (2.0**40, None, None, None, None),
    ]


def test_nested_schema_evolution_adds_fields_and_widens_types(warehouse, landing):
    def write_parquet(name, tills, baskets, prices, price_type):
        ids = [f"{name}{index}" for index in range(len(tills))]
        prices = pa.array(prices, pa.map_(pa.string(), price_type))
        pq.write_table(
            pa.table({"id": ids, "till": tills, "basket": baskets, "prices": prices}),
            landing / name,
        )

    till = {"no": 1, "since": date(2026, 1, 2)}
    write_parquet(
        "a",
        [till, None],
        [[{"n": 2**53 + 1}, None], None],
        [{"tea": 2}, None],
        pa.int32(),
    )
    files_before = stored_files(ingest(warehouse, "parquet").path)
    till = {"a.b": True, "SINCE": utc("2026-01-03 04:00"), "no": 2}
    write_parquet("b", [till], [[{"sku": "x", "n": 0.5}]], [{"tea": 2.5}], pa.float64())
    table = ingest(warehouse, "parquet")
    result = table.read().orderBy("id").toArrow().to_pydict()
    assert result["till"] == [
        {"no": 1, "since": utc("2026-01-02"), "a.b": None},
        None,
        {"no": 2, "since": utc("2026-01-03 04:00"), "a.b": True},
    ]
    assert result["basket"] == [
        [{"n": str(2**53 + 1), "sku": None}, None],
        None,
        [{"n": "0.5", "sku": "x"}],
    ]
    assert result["prices"] == [[("tea", 2.0)], None, [("tea", 2.5)]]
    assert files_before < stored_files(table.path)


def test_table_is_queryable_with_sql_from_another_session(spark, warehouse, landing):
    reopened = Warehouse(spark.newSession(), warehouse.location)
    for name, text, expected in [
        ("a", "id\n1\n", [(1,)]),
        ("b", "id,new\nx,2\n", [("1", None), ("x", 2)]),
    ]:
        (landing / f"{name}.csv").write_text(text)
        ingest(warehouse)
        assert (
            rows(
                reopened.spark.sql(
                    f"SELECT * FROM {reopened.resolve('silver', 'feed')}"
                )
            )
            == expected
        )


def test_sanitizes_invalid_headers_and_preserves_malformed_records(warehouse, landing):
    # The header and the second record are deliberately malformed.
    (landing / "a.csv").write_text("a,,A\n1,2,3\n4,5,6,7\n")
    (landing / "header only.csv").write_text("b\n")
    result_df = ingest(warehouse).read(with_malformed=True)
    assert result_df.columns == ["a", "column_2", "A_3", "b", MALFORMED_RECORD_COLUMN]
    valid, malformed = rows(result_df)
    assert (
        valid == (1, 2, 3, None, None)
        and malformed[:4] == (4, 5, 6, None)
        and malformed[4].strip() == "4,5,6,7"
    )
