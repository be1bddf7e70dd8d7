"""Helpers for building small test tables and comparing results."""

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brewline.sources.schemas import INPUT_SCHEMAS

# Force multiple tasks and shuffle joins, even for small inputs.
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def dirtiest_data_dir() -> str:
    """Return the path of the dataset with extra nulls and duplicates, falling back to the standard small dataset."""
    return data_dir("odd") if Path(data_dir("odd")).is_dir() else data_dir("sf0.01")


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _arrow_table(name: str, records: Sequence[Mapping]) -> pa.Table:
    schema = INPUT_SCHEMAS[name]
    assert all(set(record) <= set(schema.names) for record in records)
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def table(spark: SparkSession, name: str, records: Sequence[Mapping] = ()) -> DataFrame:
    """Create a DataFrame from dicts using the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(_arrow_table(name, records), INPUT_SCHEMAS[name])


def write_input_file(folder: Path | str, name: str, records: Sequence[Mapping]) -> None:
    """Write records of the named input table to a new Parquet file in ``folder``."""
    folder = Path(str(folder).removeprefix("file:"))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(name, records),
        folder / f"delivery-{len(list(folder.iterdir()))}.parquet",
    )


def create_data_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for name in INPUT_SCHEMAS:
        write_input_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def remove_last_commits(warehouse) -> None:
    """Delete each checkpoint's latest commit to simulate a stream stopping just before it commits its last batch."""
    for commits_dir in local(warehouse.location).rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def stored_files(folder: str) -> set[Path]:
    """Recursively list the Spark part files under a local folder."""
    return set(Path(folder.removeprefix("file:")).rglob("part-*"))


def read_records(folder: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_df(spark: SparkSession, schema: str, data: Sequence) -> DataFrame:
    """Create a DataFrame from tuples, or from plain values for a single-column schema."""
    struct_type = StructType.fromDDL(schema)
    records = [
        dict(zip(struct_type.names, value if isinstance(value, tuple) else (value,)))
        for value in data
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate(
    spark: SparkSession, schema: str, data: Sequence, expression: Column
) -> list:
    """Evaluate ``expression`` on the DataFrame built by ``make_df`` and return the values as a list."""
    return (
        make_df(spark, schema, data)
        .coalesce(1)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def ordered_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order, with timestamps in UTC."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    return sorted(
        ordered_rows(df), key=lambda row: [(value is None, value) for value in row]
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables of a data folder."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            path_glob = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path_glob}')")
        return pa.table(conn.sql(sql))


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def _sorted(result: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by floats cast to float32, so summation error does not affect the order."""
    float_cols = [
        field.name for field in result.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: result[name] for name in result.column_names if name not in float_cols
    }
    sort_keys |= {name: result[name].cast(pa.float32()) for name in float_cols}
    return result.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, ignoring row order and float summation error."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sorted(actual).columns, _sorted(expected).columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype.kind == "f":
            mismatches = ~(
                np.abs(actual_col - expected_col)
                <= 1e-9 * np.maximum(np.abs(expected_col), 1)
            )
        else:
            mismatches = actual_col != expected_col
        assert (
            not mismatches.any()
        ), f"{name} has {actual_col[mismatches][:3]} instead of {expected_col[mismatches][:3]}"


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
