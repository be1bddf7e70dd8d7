"""Sales queries and jobs over a data directory.

Jobs write their tables under ``location``, defaulting to a new directory in the cluster's shared
scratch space. Queries given a ``location`` read the gold tables there, building them first if they
are missing. Without one, they compute line amounts from the data directory on the fly.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, regexp_extract

from brewline.functions.columns import exact_sum, round_six_decimals
from brewline.functions.draws import bucket_assign
from brewline.operators.assign import keyed_sample, tiered_assign
from brewline.operators.frames import expand_by_count, flag_top_n, update_where
from brewline.operators.metric_view import MetricView
from brewline.plans.sales import customers, quality, star
from brewline.plans.sales.metrics import build_sales_metric_view
from brewline.plans.sales.star import FACT, Star
from brewline.sources.files import read_files, small_file_tuning
from brewline.sources.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_COFFEE_SALES,
    INPUT_SCHEMAS,
)
from brewline.sources.scratch import snapshot
from brewline.sources.warehouse import Warehouse

GRAINS = {
    "total": [],
    "calendar": ["date_year", "date_season"],
    "store": ["store_type"],
    "product": ["product_category"],
    "customer": ["customer_loyalty_segment"],
}


def _load_metric_view(
    spark: SparkSession, data_dir: str, location: str | None
) -> MetricView:
    if location is None:
        return build_sales_metric_view(Star.from_inputs(spark, data_dir))
    return build_sales_metric_view(
        star.load_or_build_star(Warehouse(spark, location), data_dir)
    )


def sales_star_build(
    spark: SparkSession, data_dir: str, location: str | None = None, prefix: str = ""
) -> DataFrame:
    """Land new data for the five sales tables, load silver incrementally, rebuild gold and return its fact table."""
    warehouse = Warehouse.at(spark, location, prefix)
    star.land_star(warehouse, Star.from_inputs(spark, data_dir))
    return star.build_star(warehouse).fact_coffee_sales


def gold_fact_clustering(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    columns: Sequence[str] = star.CLUSTERING_COLUMNS,
    num_files: int = 64,
) -> DataFrame:
    """Cluster the gold fact table for data skipping by store or month; return totals and file number per store and day."""
    warehouse = Warehouse.at(spark, location)
    if warehouse.has("gold", FACT):
        lines = warehouse.read("gold", FACT)
    else:
        fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
            f"{data_dir}/fact_coffee_sales.parquet"
        )
        products = spark.read.schema(DIM_PRODUCT).parquet(
            f"{data_dir}/dim_product.parquet"
        )
        stores = spark.read.schema(DIM_STORE).parquet(f"{data_dir}/dim_store.parquet")
        lines = star.enrich_sales(fact, products, stores)
    clustered = star.cluster_gold_fact(warehouse, lines, columns, num_files).read()
    file_no = (
        regexp_extract(F.min("_metadata.file_name"), r"^part-(\d+)", 1).cast("int") + 1
    )
    return clustered.groupBy("store_key", "date_key").agg(
        count("*").alias("line_count"),
        round_six_decimals(exact_sum("gross_revenue_usd")).alias("gross_revenue_usd"),
        file_no.alias("file_no"),
    )


def sales_landing_write(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the fact table's landing data, partitioned by store, and summarize each partition."""
    warehouse = Warehouse.at(spark, location)
    fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
        f"{data_dir}/fact_coffee_sales.parquet"
    )
    star.land_anew(warehouse, FACT, fact)
    summary_aggs = (
        count("*").alias("line_count"),
        F.sum("quantity_sold").alias("quantity_sold"),
        F.min("landed_ts").alias("first_landed_ts"),
        F.max("landed_ts").alias("last_landed_ts"),
    )
    with small_file_tuning(spark):
        return snapshot(
            read_files(spark, warehouse.landing(FACT), fact.schema)
            .groupBy("store_key")
            .agg(*summary_aggs)
        )


def store_dimension_promote(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Promote the store dimension from landing CSV through silver to the 20-column gold reporting table."""
    warehouse = Warehouse.at(spark, location)
    table_name = "dim_store"
    raw_stores = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    star.land_anew(warehouse, table_name, raw_stores)
    return star.promote(
        warehouse,
        table_name,
        {table_name: star.ingest(warehouse, table_name, full_refresh=True)},
    )


def sales_line_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write valid and invalid sales lines to separate tables and return the invalid ones with their failed rules."""
    return quality.quarantine_lines(
        Star.from_inputs(spark, data_dir), Warehouse.at(spark, location)
    ).bad


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys (which would inflate sums), unused keys and unmatched fact rows for each dimension."""
    return quality.check_star_keys(Star.from_inputs(spark, data_dir))


def sales_head_patch(
    spark: SparkSession, data_dir: str, num_lines: int = 20, quantity: int = -1
) -> DataFrame:
    """Return the fact table with an invalid quantity injected into its earliest rows, for testing quality checks."""
    fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
        f"{data_dir}/fact_coffee_sales.parquet"
    )
    sort_cols = [
        "landed_ts",
        "store_key",
        "date_key",
        "txn_seq",
        "product_key",
        "customer_key",
        "quantity_sold",
    ]
    # Duplicate rows can only be distinguished by their file path and row index.
    row_id_cols = ["row_index", "file_path"]
    with_row_id = fact.select("*", *[f"_metadata.{name}" for name in row_id_cols])
    flagged = flag_top_n(
        with_row_id,
        num_lines,
        [asc_nulls_last(name) for name in sort_cols],
        row_id_cols,
        "patched",
    )
    return update_where(flagged, "patched", {"quantity_sold": quantity}).drop(
        *row_id_cols
    )


def sales_unit_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode sales lines into one numbered row per unit sold."""
    fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
        f"{data_dir}/fact_coffee_sales.parquet"
    )
    units = expand_by_count(fact, "quantity_sold", "unit_seq")
    return units.drop("quantity_sold", "landed_ts")


def sales_star_join(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return a denormalized table of every priced sales line with all 18 dimensions."""
    return _load_metric_view(spark, data_dir, location).star_join(
        amounts=["quantity_sold", "gross_revenue_usd"]
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per fiscal year for each store and for the whole chain."""
    fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
        f"{data_dir}/fact_coffee_sales.parquet"
    )
    dates = spark.read.schema(DIM_DATE).parquet(f"{data_dir}/dim_date.parquet")
    return customers.estimate_distinct_customers(fact, dates)


def customer_key_grid(
    spark: SparkSession, data_dir: str, block_size: int = 2000
) -> DataFrame:
    """Generate a block of reserved customer keys per store, each with its segment, channel and city."""
    stores = spark.read.schema(DIM_STORE).parquet(f"{data_dir}/dim_store.parquet")
    return customers.reserve_customer_keys(stores, block_size)


def keyed_customer_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return all sales lines for a deterministic sample of customers."""
    fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
        f"{data_dir}/fact_coffee_sales.parquet"
    )
    return keyed_sample(fact, "customer_key", fraction, seed)


def weighted_product_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one product offer per store and customer, weighted by the store's product mix."""
    fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
        f"{data_dir}/fact_coffee_sales.parquet"
    )
    stores = spark.read.schema(DIM_STORE).parquet(f"{data_dir}/dim_store.parquet")
    return customers.assign_product_offers(fact, stores)


def tiered_pool_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sales line to one of its store's 2,000 pool slots, with 65% of lines going to the first 80."""
    keys = ["store_key", "date_key", "txn_seq"]
    fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
        f"{data_dir}/fact_coffee_sales.parquet"
    )
    return tiered_assign(fact.select(*keys), "store_key", keys)


def customer_bucket_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five campaign buckets, weighted 80%, 15%, 4%, 0.5% and 0.5%."""
    dim_customer = spark.read.schema(DIM_CUSTOMER).parquet(
        f"{data_dir}/dim_customer.parquet"
    )
    customer_keys = dim_customer.select("customer_key").distinct()
    return customer_keys.withColumn("bucket", bucket_assign(["customer_key"]))
