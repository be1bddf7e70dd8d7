"""Customer key generation, segmentation, product offers and distinct counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from brewline.functions.calendar import fiscal_year
from brewline.operators.assign import build_key_grid, weighted_assign

# Fallback weights by product key for stores without their own product mix.
DEFAULT_MIX = {11001: 0.5, 12001: 0.3, 16001: 0.2}

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14


def segment_customers(
    df: DataFrame,
    loyalty_thresholds: tuple[int, int] = (80, 500),
    barista_threshold: int = 150,
) -> DataFrame:
    """Derive customer segment attributes from ``local_id`` and the store's ``is_online`` and ``city``."""
    local_id = col("local_id")
    is_online = col("is_online")
    max_loyalist_id, max_regular_id = loyalty_thresholds
    segment = when(local_id <= max_loyalist_id, "Loyalist").when(
        local_id <= max_regular_id, "Regular"
    )
    return df.withColumns(
        {
            "loyalty_segment": segment.otherwise("Occasional"),
            "channel_preference": when(is_online, "Online").otherwise("In-store"),
            "is_home_barista": is_online | (local_id <= barista_threshold),
            "city": when(is_online, "Various / Online").otherwise(col("city")),
        }
    )


def reserve_customer_keys(stores: DataFrame, block_size: int = 2000) -> DataFrame:
    """Generate ``block_size`` customer keys per store, with their segment attributes."""
    grid = build_key_grid(
        stores.select("store_key", "is_online", "city"),
        "store_key",
        "customer_key",
        block_size,
    )
    return segment_customers(grid).select(
        "store_key",
        "local_id",
        "customer_key",
        "loyalty_segment",
        "channel_preference",
        "is_home_barista",
        "city",
    )


def assign_product_offers(
    fact: DataFrame, stores: DataFrame, default_mix: Mapping[int, float] = DEFAULT_MIX
) -> DataFrame:
    """Assign one product offer per store and customer, weighted by the store's product mix."""
    store_customers = (
        fact.filter(col("customer_key").isNotNull())
        .select("store_key", "customer_key")
        .distinct()
    )
    mix = col("product_mix")
    store_mixes = stores.select(
        "store_key", mix["product_key"].alias("options"), mix["weight"].alias("weights")
    )
    return weighted_assign(
        store_customers,
        "store_key",
        store_mixes,
        default_mix,
        ["customer_key"],
        "offered_product_key",
    )


def estimate_distinct_customers(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Count lines and estimate distinct customers per fiscal year and store; a null store is the chain total.

    The chain-wide estimate merges the per-store HyperLogLog sketches, so the fact table is scanned only once.
    """
    fiscal_years = dates.select("date_key", fiscal_year("date").alias("fiscal_year"))
    store_sketches = (
        fact.dropna(subset=["store_key", "customer_key"])
        .join(fiscal_years, "date_key")
        .groupBy("fiscal_year", "store_key")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("customer_key", SKETCH_PRECISION).alias("sketch"),
        )
    )
    with_rollup_rows = store_sketches.withColumn(
        "store_key", explode(array("store_key", lit(None)))
    )
    return with_rollup_rows.groupBy("fiscal_year", "store_key").agg(
        F.sum("lines").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )
