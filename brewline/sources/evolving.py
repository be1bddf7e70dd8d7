"""An append-only table with schema inference and schema evolution.

    _LAYOUT-3             schema version 3, as JSON
    layout-3/batch-17/    Parquet files for a batch written under that schema version

Adding a column or widening a type creates a new layout (schema version). Existing data is never rewritten:
older layouts are upcast on read. When a parsed value does not round-trip to its raw text, as with ``1.50``,
the raw text is stored alongside it. Reads are therefore independent of how the input files were batched.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructField, StructType

from brewline.functions.columns import named
from brewline.sources.column_types import (
    MAX_SAFE_INTEGER,
    UNKNOWN_TYPE,
    common_type,
    get_type_category,
    parse_text,
    infer_text_type,
    widen,
)
from brewline.sources.folders import Folder
from brewline.sources.schemas import BIGINT, DOUBLE, STRING
from brewline.sources.undeclared import MALFORMED_RECORD_COLUMN, Delivery

LAYOUT_PREFIX = "_LAYOUT-"
RUNS = "_RUNS"
FIRST_RUN_COLUMN = "first_run"
RAW_TEXT_PREFIX = "_as_written_"


def _infer_column_types(
    delivery: Delivery, string_columns: set[str]
) -> dict[str, list[DataType]]:
    """Return the types observed in each column. Untyped columns not in ``string_columns`` are inferred in a single pass."""
    types = {
        field.name: [field.dataType]
        for field in delivery.rows.schema
        if field.name != MALFORMED_RECORD_COLUMN
    }
    if to_infer := [
        name for name in delivery.untyped if name.lower() not in string_columns
    ]:
        values_df = delivery.texts.select(
            posexplode(array(*map(named, to_infer))).alias("place", "text")
        ).dropna()
        inferred_types = dict(
            values_df.groupBy("place")
            .agg(collect_set(infer_text_type(col("text"))))
            .collect()
        )
        types |= {
            name: list(map(DataType.fromDDL, inferred_types.get(index, [])))
            for index, name in enumerate(to_infer)
        }
    return types


def _has_huge_integer(df: DataFrame, column: str) -> bool:
    return not df.filter(
        ~named(column).try_cast(BIGINT).between(-MAX_SAFE_INTEGER, MAX_SAFE_INTEGER)
    ).isEmpty()


def _align_to_schema(delivery: Delivery, schema: StructType) -> DataFrame:
    """Rename and cast a delivery's columns to match ``schema``, preserving raw text that would not round-trip."""
    fields = {field.name.lower(): field for field in schema}
    columns = []
    for source_field in delivery.rows.schema:
        value, field = named(source_field.name), fields.get(
            source_field.name.lower(), source_field
        )
        if field.dataType == UNKNOWN_TYPE:
            columns.append(value.cast(STRING).alias(field.name))
        elif source_field.name in delivery.untyped and field.dataType != STRING:
            parsed = parse_text(value, field.dataType)
            raw_text = when(value != widen(parsed, field.dataType, STRING), value)
            columns += [
                parsed.alias(field.name),
                raw_text.alias(RAW_TEXT_PREFIX + field.name),
            ]
        else:
            columns.append(
                widen(value, source_field.dataType, field.dataType).alias(field.name)
            )
    return delivery.rows.select(*columns)


def _value_counts(df: DataFrame) -> DataFrame:
    """Return one row per distinct value of each column, with ``place`` (the column index), ``is_null`` and ``count``.

    Columns of the same type are unpivoted in one scan and grouped by value, so the cost is linear in the
    number of cells. Multiple distinct aggregates would instead expand every cell into a full-width row.
    """
    columns_by_type: dict[str, dict[int, Column]] = defaultdict(dict)
    for index, (name, dtype) in enumerate(df.dtypes):
        # Spark cannot compare maps.
        columns_by_type[dtype][index] = (
            to_json(named(name)) if "map<" in dtype else named(name)
        )
    count_dfs = [df.sparkSession.range(0).select(*map(lit, (0, True)), "id")]
    for columns in columns_by_type.values():
        grouped_df = (
            df.select(posexplode(array(*columns.values())))
            .groupBy("pos", "col")
            .count()
        )
        count_dfs.append(
            grouped_df.select(get(lit(list(columns)), "pos"), isnull("col"), "count")
        )
    return reduce(DataFrame.union, count_dfs).toDF("place", "is_null", "count")


@dataclass(frozen=True)
class EvolvingTable:
    """A table at ``path`` with an evolving schema. Column names are case-insensitive and keep their first-seen casing."""

    spark: SparkSession
    path: str

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def layouts(self) -> list[StructType]:
        """Return all schema versions, oldest first."""
        folder = self._folder
        return [
            StructType.fromJson(json.loads(folder.read_text(f"{LAYOUT_PREFIX}{n}")))
            for n in folder.numbers(LAYOUT_PREFIX)
        ]

    @property
    def schema(self) -> StructType:
        """The current schema. Each field's metadata records the run that added it."""
        return (self.layouts() or [StructType()])[-1]

    @property
    def finished_runs(self) -> int:
        return int(self._folder.read_text(RUNS) or 0)

    def finish_run(self, run_number: int) -> None:
        self._folder.write_text(RUNS, str(run_number))

    def append(
        self, deliveries: Sequence[Delivery], batch_id: int, run_number: int
    ) -> None:
        """Append a micro-batch, evolving the schema as needed. Replaying a batch is idempotent.

        The schema and the data are each written to a hidden temporary path and then moved into place.
        """
        if not deliveries:
            return
        schema = self._schema_for(deliveries, run_number)
        if schema != self.schema:
            temp_name = f"_{uuid.uuid4().hex}"
            self._folder.write_text(temp_name, schema.json())
            self._move(temp_name, f"{LAYOUT_PREFIX}{len(self.layouts()) + 1}")
        batch_dir = f"layout-{len(self.layouts())}/batch-{batch_id}"
        temp_name = f"_{uuid.uuid4().hex}"
        if not self._folder.has(batch_dir):
            aligned_dfs = [
                _align_to_schema(delivery, schema) for delivery in deliveries
            ]
            batch_df = reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
                aligned_dfs,
            )
            batch_df.write.parquet(f"{self.path}/{temp_name}")
            self._move(temp_name, batch_dir)

    def read(self, with_malformed: bool = False) -> DataFrame:
        """Read all rows using the current schema.

        Missing columns are filled with nulls, and columns with no values yet are typed as strings.
        ``with_malformed`` adds the raw text of CSV records whose fields did not match their header.
        """
        layouts = self.layouts() or [StructType()]
        layout_dfs = [
            self._read_layout(version, layout, layouts[-1])
            for version, layout in enumerate(layouts, 1)
        ]
        df = reduce(DataFrame.union, layout_dfs)
        return df if with_malformed else df.drop(MALFORMED_RECORD_COLUMN)

    def profile(self) -> DataFrame:
        """Return each column's name, ``kind`` and ``first_run``, with its row, null and distinct counts."""
        stats_type = (
            "struct<column_name: string, kind: string, first_run: int, "
            "row_count: bigint, null_count: bigint, distinct_count: bigint>"
        )

        def build_stats(index: int, field: StructField) -> Column:
            in_column = col("place") == index
            is_null = col("is_null")
            totals = [
                zeroifnull(F.sum(when(condition, col("count"))))
                for condition in (in_column, in_column & is_null)
            ]
            metadata = map(
                lit,
                (
                    field.name,
                    get_type_category(field.dataType),
                    field.metadata[FIRST_RUN_COLUMN],
                ),
            )
            return struct(*metadata, *totals, count_if(in_column & ~is_null))

        stats = array(
            *[build_stats(*item).cast(stats_type) for item in enumerate(self.schema)]
        ).cast(f"array<{stats_type}>")
        return (
            _value_counts(self.read())
            .agg(stats.alias("entries"))
            .select(inline("entries"))
        )

    def _move(self, name: str, new_name: str) -> None:
        Folder(self.spark, f"{self.path}/{name}").move_into(
            Folder(self.spark, f"{self.path}/{new_name}")
        )

    def _schema_for(
        self, deliveries: Sequence[Delivery], run_number: int
    ) -> StructType:
        """Return the narrowest schema compatible with both the existing data and ``deliveries``."""
        fields = {field.name.lower(): field for field in self.schema}
        string_columns = {
            key for key, field in fields.items() if field.dataType == STRING
        }
        incoming_by_column: dict[str, list[tuple[DataType, DataFrame]]] = defaultdict(
            list
        )
        for delivery in deliveries:
            for name, types in _infer_column_types(delivery, string_columns).items():
                fields.setdefault(
                    name.lower(),
                    StructField(
                        name, UNKNOWN_TYPE, metadata={FIRST_RUN_COLUMN: run_number}
                    ),
                )
                incoming_by_column[name.lower()] += [
                    (dtype, delivery.rows) for dtype in types
                ]

        def widen_field(field: StructField) -> StructField:
            incoming = incoming_by_column[field.name.lower()]
            merged_type = reduce(
                common_type, [dtype for dtype, _ in incoming], field.dataType
            )
            if merged_type == DOUBLE:
                bigint_dfs = [df for dtype, df in incoming if dtype == BIGINT]
                bigint_dfs += [self.read()] if field.dataType == BIGINT else []
                merged_type = (
                    STRING
                    if any(_has_huge_integer(df, field.name) for df in bigint_dfs)
                    else merged_type
                )
            return StructField(field.name, merged_type, metadata=field.metadata)

        return StructType(list(map(widen_field, fields.values())))

    def _read_layout(
        self, version: int, layout: StructType, current_schema: StructType
    ) -> DataFrame:
        stored_types = {
            field.name: field.dataType
            for field in layout
            if field.dataType != UNKNOWN_TYPE
        }
        stringified = [
            name
            for name, dtype in stored_types.items()
            if dtype != current_schema[name].dataType == STRING
        ]

        def upcast_column(field: StructField) -> Column:
            if field.name not in stored_types:
                return lit(None).cast(
                    STRING if field.dataType == UNKNOWN_TYPE else field.dataType
                )
            value = widen(named(field.name), stored_types[field.name], field.dataType)
            return (
                coalesce(named(RAW_TEXT_PREFIX + field.name), value)
                if field.name in stringified
                else value
            )

        read_types = stored_types | dict.fromkeys(
            [
                MALFORMED_RECORD_COLUMN,
                *[RAW_TEXT_PREFIX + name for name in stringified],
            ],
            STRING,
        )
        reader = self.spark.read.schema(
            StructType([StructField(*column) for column in read_types.items()])
        )
        paths = (
            [f"{self.path}/layout-{version}"]
            if self._folder.has(f"layout-{version}")
            else []
        )
        df = reader.option("recursiveFileLookup", "true").parquet(*paths)
        return df.select(
            *[upcast_column(field).alias(field.name) for field in current_schema],
            MALFORMED_RECORD_COLUMN,
        )
