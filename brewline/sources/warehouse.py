"""Storage layout and catalog names for the landing directories and tables under one location.

Without a metastore, Spark's catalog is session-scoped. Each entry is therefore also persisted as JSON
under ``_catalog``, so that later sessions can restore it on first read.
"""

import json
import re
import zlib
from collections.abc import Mapping, Sequence
from types import MappingProxyType
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from brewline.sources.evolving import EvolvingTable
from brewline.sources.files import small_file_tuning
from brewline.sources.folders import Folder
from brewline.sources.scratch import new_scratch_path
from brewline.sources.tables import (
    PeriodPartitionedTable,
    AtomicSwapTable,
    Table,
    conform_to_schema,
)
from brewline.sources.versions import resolve_current_path

# Column comments or table properties, keyed by name.
Notes = Mapping[str, str]
NO_NOTES: Notes = MappingProxyType({})


def _quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Tables stored at ``location/layer/prefix+table`` and registered as ``name_layer.prefix+table``.

    ``name`` defaults to a hash of the location to avoid namespace collisions between warehouses.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prefix: str = "",
        name: str | None = None,
    ):
        if not location or not location.strip():
            raise ValueError("the warehouse location must not be empty")
        self.spark = spark
        self.location = Folder(spark, location).uri
        self.prefix = prefix
        self.name = name or f"brewline_{zlib.crc32(self.location.encode()):08x}"
        if not re.fullmatch(r"\w+", self.name + prefix, re.ASCII):
            raise ValueError(
                "the warehouse name and prefix may hold only letters, digits and underscores"
            )

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str | None = None,
        prefix: str = "",
        name: str | None = None,
    ) -> Self:
        """Return the warehouse at ``location``, or a new one in the cluster's shared scratch directory."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse") if location is None else location,
            prefix,
            name,
        )

    def path(self, layer: str, table_name: str) -> str:
        return f"{self.location}/{layer}/{self.prefix}{table_name}"

    def landing(self, feed: str) -> str:
        """Return the landing directory for ``feed``."""
        return self.path("bronze", feed)

    def table(self, layer: str, table_name: str, schema: StructType) -> Table:
        return Table(self.spark, self.path(layer, table_name), schema)

    def swapped_table(
        self, layer: str, table_name: str, schema: StructType
    ) -> AtomicSwapTable:
        return AtomicSwapTable(self.spark, self.path(layer, table_name), schema)

    def period_table(
        self, layer: str, table_name: str, schema: StructType, period: Column
    ) -> PeriodPartitionedTable:
        return PeriodPartitionedTable(
            self.spark, self.path(layer, table_name), schema, period
        )

    def sql_name(self, layer: str, table_name: str) -> str:
        return f"{self.name}_{layer}.{self.prefix}{table_name}"

    def register(
        self,
        layer: str,
        name: str,
        table: Table | PeriodPartitionedTable,
        comment: str = "",
        notes: Notes = NO_NOTES,
    ) -> None:
        """Register ``table`` in the catalog as ``name``, which may differ from its directory name.

        An existing entry is updated with the table's current location and any new columns. Its table
        ``comment`` and column comments (``notes``) are preserved unless new ones are given.
        """
        Folder(self.spark, table.path).create()
        existing_entry = self._entry(layer, name)
        entry = {
            "folder": table.path.removeprefix(f"{self.location}/"),
            "options": (
                {"recursiveFileLookup": "true"}
                if isinstance(table, PeriodPartitionedTable)
                else {}
            ),
            "schema": table.schema.toNullable().jsonValue(),
            "comment": comment or existing_entry.get("comment", ""),
            "notes": dict(notes) or existing_entry.get("notes", {}),
        }
        self._record(layer, name, entry)
        self._declare_table(layer, name, entry)

    def define_view(
        self,
        layer: str,
        name: str,
        query: str,
        comment: str,
        notes: Notes,
        properties: Notes,
    ) -> None:
        """Create or replace a view over ``query``, which references tables as ``{layer.table}``.

        ``notes`` maps each output column, in order, to its comment.
        """
        entry = {
            "query": query,
            "comment": comment,
            "notes": dict(notes),
            "properties": dict(properties),
        }
        self._declare_view(layer, name, entry)
        self._record(layer, name, entry)

    def has(self, layer: str, name: str) -> bool:
        """Return whether any session has registered this table or view."""
        return bool(self._entry(layer, name))

    def resolve(self, layer: str, name: str) -> str:
        """Return the SQL name of a table or view, restoring it to the session catalog if needed.

        Without a declared schema, column types can vary between files, which a catalog table cannot
        represent. Such a table resolves to a temporary view of its rows and columns at the time of the call.
        """
        sql_name = self._restore(layer, name)
        if (
            not self.spark.catalog.tableExists(sql_name)
            and (table := self._undeclared(layer, name)).layouts()
        ):
            sql_name = sql_name.replace(".", "__")
            table.read().createOrReplaceTempView(sql_name)
        return sql_name

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current contents of a table or view, including one written by another session."""
        sql_name = self._restore(layer, name)
        with small_file_tuning(self.spark):
            if not self.spark.catalog.tableExists(sql_name):
                table = self._undeclared(layer, name)
                return (
                    table.read()
                    if table.layouts()
                    else self.spark.read.parquet(table.path)
                )
            self.spark.catalog.refreshTable(sql_name)
            return self.spark.table(sql_name)

    def materialize(
        self, layer: str, name: str, df: DataFrame, cluster_by: Sequence[str] = ()
    ) -> DataFrame:
        """Atomically replace a table with ``df``, register it and return the written data."""
        table = self.swapped_table(layer, name, df.schema).replace(df, cluster_by)
        self.register(layer, name, table)
        return table.read()

    def load_table(
        self, layer: str, name: str, df: DataFrame, not_null: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a registered, typed table and return the written data.

        Parquet enforces no constraints, so the schema and the ``not_null`` columns are validated
        first. If validation fails, the existing data is left unchanged.
        """
        conformed_df = conform_to_schema(df, self.read(layer, name).schema)
        for column in not_null:
            if not conformed_df.filter(col(column).isNull()).isEmpty():
                raise ValueError(f"{name} does not take rows with a null {column}")
        return self.materialize(layer, name, conformed_df)

    def _restore(self, layer: str, name: str) -> str:
        sql_name = self.sql_name(layer, name)
        if not self.spark.catalog.tableExists(sql_name) and (
            entry := self._entry(layer, name)
        ):
            (self._declare_view if "query" in entry else self._declare_table)(
                layer, name, entry
            )
        return sql_name

    def _undeclared(self, layer: str, name: str) -> EvolvingTable:
        return EvolvingTable(
            self.spark, resolve_current_path(self.spark, self.path(layer, name))
        )

    def _entry(self, layer: str, name: str) -> dict:
        entry_json = Folder(self.spark, f"{self.location}/_catalog").read_text(
            f"{layer}.{self.prefix}{name}.json"
        )
        return json.loads(entry_json or "{}")

    def _record(self, layer: str, name: str, entry: dict) -> None:
        if entry != self._entry(layer, name):
            catalog_folder = Folder(self.spark, f"{self.location}/_catalog")
            catalog_folder.write_text(
                f"{layer}.{self.prefix}{name}.json", json.dumps(entry)
            )

    def _create_namespace(self, layer: str) -> None:
        quoted_location = _quote_sql_string(f"{self.location}/{layer}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name}_{layer} LOCATION {quoted_location}"
        )

    def _declare_table(self, layer: str, name: str, entry: dict) -> None:
        self._create_namespace(layer)
        sql_name = self.sql_name(layer, name)
        schema = StructType.fromJson(entry["schema"])
        column_comments = entry["notes"]
        is_absolute = entry["folder"].startswith("/") or ":/" in entry["folder"]
        path = entry["folder"] if is_absolute else f"{self.location}/{entry['folder']}"
        if not self.spark.catalog.tableExists(sql_name):
            metadata = {
                column: {"comment": comment}
                for column, comment in column_comments.items()
            }
            fields = [
                StructField(f.name, f.dataType, True, metadata.get(f.name, f.metadata))
                for f in schema
            ]
            with small_file_tuning(self.spark):
                self.spark.catalog.createTable(
                    sql_name,
                    path,
                    "parquet",
                    StructType(fields),
                    entry["comment"],
                    **entry["options"],
                )
            return
        self.spark.sql(f"ALTER TABLE {sql_name} SET LOCATION {_quote_sql_string(path)}")
        existing_comments = {
            field.name: field.metadata.get("comment")
            for field in self.read(layer, name).schema
        }
        if new_fields := [
            field for field in schema if field.name not in existing_comments
        ]:
            self.spark.sql(
                f"ALTER TABLE {sql_name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        for column, comment in column_comments.items() - existing_comments.items():
            self.spark.sql(
                f"ALTER TABLE {sql_name} ALTER COLUMN {column} COMMENT {_quote_sql_string(comment)}"
            )
        if entry["comment"]:
            self.spark.sql(
                f"ALTER TABLE {sql_name} SET TBLPROPERTIES (comment = {_quote_sql_string(entry['comment'])})"
            )

    def _declare_view(self, layer: str, name: str, entry: dict) -> None:
        self._create_namespace(layer)
        query = re.sub(
            r"\{(\w+)\.(\w+)\}",
            lambda match: self.resolve(*match.groups()),
            entry["query"],
        )
        columns = ", ".join(
            f"{column} COMMENT {_quote_sql_string(comment)}"
            for column, comment in entry["notes"].items()
        )
        properties = ", ".join(
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in entry["properties"].items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(layer, name)} ({columns}) "
            f"COMMENT {_quote_sql_string(entry['comment'])} {properties and f'TBLPROPERTIES ({properties})'} AS {query}"
        )
