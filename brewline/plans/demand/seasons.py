"""Per-store season weights, since demand peaks in different seasons at different stores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from brewline.functions.calendar import season
from brewline.functions.demand import SEASON_WEIGHTS
from brewline.operators.dates import filter_active_rows
from brewline.operators.frames import union_by_name
from brewline.plans.demand.planning import SEASON_SETTINGS, build_daily_plan, store_days
from brewline.sources.scratch import snapshot


def observed_season_weights(
    fact: DataFrame, stores: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return ``observed_days`` and ``season_weight`` per store and ``season``.

    The weight is the season's mean daily line count divided by the store's overall daily mean. Observed
    days are the store's open, non-holiday days from the chain's first sale to its last, including days
    with no sales. Seasons with no observed days and stores with no sales fall back to the default weight.
    """
    daily_counts = snapshot(
        fact.groupBy("store_key", "date_key").agg(count("*").alias("lines"))
    )
    first_sale, last_sale = (
        daily_counts.join(dates, "date_key").agg(F.min("date"), F.max("date")).first()
    )
    trading_days = dates.filter(
        col("date").between(first_sale, last_sale) & ~col("is_us_public_holiday")
    )

    group_columns = ["store_key", season("date").alias("season")]
    daily_sales = filter_active_rows(
        daily_counts.join(trading_days, "date_key").join(stores, "store_key"),
        "date",
        "open_date",
        "close_date",
    )
    default_weights = create_map(
        *[lit(value) for entry in SEASON_WEIGHTS.items() for value in entry]
    )
    dfs = [
        stores.select("store_key", explode(default_weights).alias("season", "default")),
        store_days(stores, trading_days).select(*group_columns, "date"),
        daily_sales.select(*group_columns, "lines"),
    ]
    season_totals = union_by_name(dfs).groupBy("store_key", "season")
    season_totals = season_totals.agg(
        count("date").alias("observed_days"),
        zeroifnull(F.sum("lines")).alias("lines"),
        F.max("default").alias("default"),
    )
    store_window = Window.partitionBy("store_key")
    store_mean = try_divide(
        F.sum("lines").over(store_window), F.sum("observed_days").over(store_window)
    )
    weight = coalesce(
        try_divide(try_divide("lines", "observed_days"), store_mean), "default"
    )
    return season_totals.select(
        "store_key", "season", "observed_days", weight.alias("season_weight")
    )


def with_season_weights(stores: DataFrame, weights: DataFrame) -> DataFrame:
    """Pivot ``season_weight`` by ``season`` and join it to ``stores`` on ``store_key``, replacing existing weights."""
    weight_columns = [
        F.max(when(col("season") == name, col("season_weight"))).alias(column)
        for name, column in SEASON_SETTINGS.items()
    ]
    return stores.drop(*SEASON_SETTINGS.values()).join(
        weights.groupBy("store_key").agg(*weight_columns), "store_key", "left"
    )


def plan_by_season(
    stores: DataFrame, dates: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return ``weights`` with the resulting ``planned_lines`` per store and season, summed over all years."""
    weights = snapshot(weights)
    daily_plan = build_daily_plan(with_season_weights(stores, weights), dates)
    by_season = daily_plan.groupBy("store_key", season("date").alias("season"))
    season_totals = by_season.agg(F.sum("planned_lines").alias("planned_lines"))
    return weights.join(season_totals, ["store_key", "season"], "left")
