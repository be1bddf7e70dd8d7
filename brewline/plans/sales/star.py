"""Load the five tables of the sales star schema from landing through silver to gold."""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from brewline.functions.money import line_amounts
from brewline.operators.frames import select_dimension_columns, union_with_label
from brewline.session import run_concurrently
from brewline.sources import schemas
from brewline.sources.file_ranges import write_file_ranges
from brewline.sources.files import save_table, small_file_tuning, write_partitioned
from brewline.sources.folders import Folder
from brewline.sources.receipts import Receipts
from brewline.sources.schemas import INPUT_SCHEMAS
from brewline.sources.tables import Table
from brewline.sources.warehouse import Warehouse
from brewline.streaming.ingest import ingest_files

FACT = "fact_coffee_sales"
DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_store": "store_key",
    "dim_product": "product_key",
    "dim_customer": "customer_key",
}

CLUSTERING_COLUMNS = ("store_key", "date_key")

# Larger backlogs are split into batches to limit query plan size and the work lost on interruption.
FILES_PER_DELIVERY = 10_000
# Marks a staged batch that is fully written but not yet fully moved to its landing folder.
READY_MARKER = "_READY"

SILVER_SCHEMAS = {
    FACT: schemas.FACT_COFFEE_SALES,
    "dim_product": schemas.DIM_PRODUCT,
    "dim_store": schemas.FLAT_STORE,
    "dim_date": schemas.DIM_DATE,
    "dim_customer": schemas.DIM_CUSTOMER,
}

GOLD_FACT = schemas.struct(
    date_key=schemas.BIGINT,
    store_key=schemas.BIGINT,
    product_key=schemas.BIGINT,
    customer_key=schemas.BIGINT,
    quantity_sold=schemas.INT,
    gross_revenue_usd=schemas.DOUBLE,
    net_revenue_usd=schemas.DOUBLE,
    vat_usd=schemas.DOUBLE,
    cost_of_goods_usd=schemas.DOUBLE,
)
GOLD_SCHEMAS = SILVER_SCHEMAS | {FACT: GOLD_FACT, "dim_store": schemas.STORE_REPORTING}


class Star(NamedTuple):
    """The sales fact table and its four dimensions, in any layer."""

    fact_coffee_sales: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame

    @classmethod
    def from_inputs(cls, spark: SparkSession, data_dir: str) -> "Star":
        tables = [
            spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
            for name in cls._fields
        ]
        return cls(*tables)

    @classmethod
    def from_gold(cls, warehouse: Warehouse) -> "Star":
        return cls(*(warehouse.read("gold", name) for name in cls._fields))


def enrich_sales(fact: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Build the gold fact table: inner join sales to products and stores, then add revenue, VAT and cost.

    No other cleaning is applied, so duplicate lines and negative quantities are included in totals.
    """
    prices = products.select("product_key", "list_price_usd", "cost_of_goods_usd")
    line_items = fact.join(prices, "product_key").join(
        stores.select("store_key", "tax_rate"), "store_key"
    )
    amounts = line_amounts(
        "list_price_usd", "cost_of_goods_usd", "tax_rate", "quantity_sold"
    )
    return line_items.withColumns(amounts).select(*GOLD_FACT.names)


def _landing_format(name: str) -> str:
    return "parquet" if name == FACT else "csv"


def _write_delivery(
    rows: DataFrame, name: str, path: str, mode: str = "overwrite"
) -> None:
    rows = rows.select(*SILVER_SCHEMAS[name].names)
    if name == FACT:
        write_partitioned(rows, path, ["store_key"], mode)
    else:
        save_table(rows, path, "csv", mode=mode)


def _relative_path_pattern(name: str) -> str:
    """Return a regex matching a file's path relative to its table folder, or its name for a single-file table."""
    return rf"(?<=/{name}\.parquet/).+|[^/]+$"


def _file_names(source: DataFrame, name: str) -> set[str]:
    return {
        re.search(_relative_path_pattern(name), path)[0] for path in source.inputFiles()
    }


def write_to_landing(
    warehouse: Warehouse, name: str, rows: DataFrame, mode: str = "overwrite"
) -> None:
    """Write rows to a table's landing folder: Parquet partitioned by store for the fact, CSV for dimensions."""
    _write_delivery(rows, name, warehouse.landing(name), mode)


def land_anew(warehouse: Warehouse, name: str, source: DataFrame) -> None:
    """Overwrite a table's landing folder with all rows of its source table."""
    staging = Folder(warehouse.spark, warehouse.path("staging", name))
    if staging.is_raised(READY_MARKER):
        staging.set_flag(READY_MARKER, raised=False)
    write_to_landing(warehouse, name, source)
    Receipts(warehouse.spark, warehouse.landing(name)).write(
        0, _file_names(source, name)
    )


def land_missing(
    warehouse: Warehouse,
    name: str,
    source: DataFrame,
    files_per_delivery: int = FILES_PER_DELIVERY,
) -> None:
    """Append rows from unprocessed source files to the landing folder, leaving existing data unchanged.

    Each batch is staged with its receipt before being moved to landing. After an interruption, the
    batch is either rewritten or its move is resumed, so no row is loaded twice.
    """
    if files_per_delivery < 1:
        raise ValueError("a delivery must take at least one file")
    spark = warehouse.spark
    staging_path = warehouse.path("staging", name)
    landing, staging, batch = (
        Folder(spark, path)
        for path in (warehouse.landing(name), staging_path, f"{staging_path}/delivery")
    )

    def commit_staged_batch() -> None:
        if staging.is_raised(READY_MARKER):
            batch.move_into(landing)
            staging.set_flag(READY_MARKER, raised=False)

    commit_staged_batch()
    receipts = Receipts(spark, warehouse.landing(name))
    source_files = _file_names(source, name)
    files_df = spark.createDataFrame(
        pa.table({"file": pa.array(source_files, pa.string())})
    )
    while pending_files := [
        row.file
        for row in receipts.lacking(files_df).orderBy("file").take(files_per_delivery)
    ]:
        relative_path = regexp_extract(
            "_metadata.file_path", _relative_path_pattern(name), 0
        )
        rows = (
            source
            if len(pending_files) == len(source_files)
            else source.filter(relative_path.isin(pending_files))
        )
        _write_delivery(rows, name, batch.uri)
        Receipts(spark, batch.uri).write(receipts.next_number(), pending_files)
        staging.set_flag(READY_MARKER)
        commit_staged_batch()
        files_df = files_df.filter(col("file") > pending_files[-1])


def ingest(
    warehouse: Warehouse, name: str, full_refresh: bool = False, run: int | None = None
) -> DataFrame:
    """Ingest new landing files into a silver table and return the table.

    Use ``full_refresh`` after the landing folder is overwritten, or the rewritten rows will be duplicated.
    Pass a ``run`` number to record which run added each row.
    """
    landing = warehouse.landing(name)
    target = warehouse.path("silver", name)
    silver = ingest_files(
        warehouse.spark,
        landing,
        _landing_format(name),
        SILVER_SCHEMAS[name],
        target,
        full_refresh,
        run,
    )
    warehouse.register("silver", name, silver.stored())
    return silver.read()


def ingest_with_inferred_schema(warehouse: Warehouse) -> DataFrame:
    """Append landing files to the ``inferred_NAME`` silver tables using schema inference, and return their profiles."""

    def ingest_and_profile(name: str) -> DataFrame:
        landing = warehouse.landing(name)
        target = warehouse.path("silver", f"inferred_{name}")
        return ingest_files(
            warehouse.spark, landing, _landing_format(name), schema=None, target=target
        ).profile()

    profiles = run_concurrently(
        warehouse.spark,
        {name: partial(ingest_and_profile, name) for name in Star._fields},
    )
    return union_with_label(profiles, "table_name")


def cluster_gold_fact(
    warehouse: Warehouse, line_items: DataFrame, columns: Sequence[str], files: int
) -> Table:
    """Overwrite the gold fact with ``line_items`` in at most ``files`` clustered files, and record per-file ranges."""
    table = warehouse.swapped_table("gold", FACT, GOLD_FACT).replace(
        line_items, columns, files
    )
    warehouse.register("gold", FACT, table)
    write_file_ranges(table, list(dict.fromkeys([*CLUSTERING_COLUMNS, *columns])))
    return table


def promote(
    warehouse: Warehouse, name: str, silver: Mapping[str, DataFrame]
) -> DataFrame:
    """Rebuild a gold table from the silver tables and return it."""
    if name == FACT:
        line_items = enrich_sales(
            silver[FACT], silver["dim_product"], silver["dim_store"]
        )
        return warehouse.materialize(
            "gold", name, line_items, cluster_by=CLUSTERING_COLUMNS
        )
    return warehouse.materialize(
        "gold", name, select_dimension_columns(silver[name], GOLD_SCHEMAS[name].names)
    )


def land_star(warehouse: Warehouse, inputs: Star, replace: bool = False) -> None:
    """Load the five input tables into landing incrementally, or overwrite all landing files if ``replace`` is set."""
    land_table = partial(land_anew if replace else land_missing, warehouse)
    run_concurrently(
        warehouse.spark,
        {name: partial(land_table, name, df) for name, df in inputs._asdict().items()},
    )


def build_star(warehouse: Warehouse, full_refresh: bool = False) -> Star:
    """Ingest landing files into silver and rebuild gold. Idempotent when there are no new files."""
    spark = warehouse.spark
    with small_file_tuning(spark):
        silver = run_concurrently(
            spark,
            {
                name: partial(ingest, warehouse, name, full_refresh)
                for name in Star._fields
            },
        )
    return Star(
        **run_concurrently(
            spark,
            {name: partial(promote, warehouse, name, silver) for name in Star._fields},
        )
    )


def load_or_build_star(warehouse: Warehouse, data_dir: str) -> Star:
    """Return the gold star schema, building only the missing tables from ``data_dir``."""
    spark = warehouse.spark

    def load_or_build_silver(name: str) -> DataFrame:
        if warehouse.has("silver", name):
            return warehouse.read("silver", name)
        source = spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
        land_missing(warehouse, name, source)
        return ingest(warehouse, name)

    if missing_tables := [
        name for name in Star._fields if not warehouse.has("gold", name)
    ]:
        silver = run_concurrently(
            spark, {name: partial(load_or_build_silver, name) for name in Star._fields}
        )
        run_concurrently(
            spark,
            {
                name: partial(promote, warehouse, name, silver)
                for name in missing_tables
            },
        )
    return Star.from_gold(warehouse)
