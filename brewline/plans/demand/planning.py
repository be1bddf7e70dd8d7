"""Compute demand factors and planned line counts per store and day from the planning settings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from brewline.functions import demand
from brewline.functions.calendar import days_since, event_progress
from brewline.functions.draws import keyed_jitter
from brewline.operators.dates import explode_active_days, date_dimension, holiday_dates

# Holidays flagged in the date dimension.
PUBLIC_HOLIDAYS = (
    "New Year's Day",
    "Memorial Day",
    "Fourth of July",
    "Labor Day",
    "Thanksgiving",
    "Christmas",
)
# Optional store columns that override the default weight of each season.
SEASON_SETTINGS = {season: f"{season}_weight" for season in demand.SEASON_WEIGHTS}

PLAN_FACTORS = (
    "holiday_factor",
    "weekday_factor",
    "season_factor",
    "growth_factor",
    "launch_ramp_factor",
    "shock_factor",
)


def extend_calendar(
    dates: DataFrame, start: date, end: date, holidays: Sequence[str] = PUBLIC_HOLIDAYS
) -> DataFrame:
    """Return the rows missing from the date dimension between ``start`` and ``end``, with ``holidays`` flagged."""
    full_calendar = date_dimension(
        dates.sparkSession, start, end, holiday_dates(start.year, end.year, holidays)
    )
    return full_calendar.join(dates, "date", "left_anti").select(*full_calendar.columns)


def store_days(stores: DataFrame, dates: DataFrame) -> DataFrame:
    """Return one row per store and open day in the date dimension, with the columns of both dimensions."""
    min_date, max_date = (
        dates.agg(agg_func("date")).scalar() for agg_func in (F.min, F.max)
    )
    return explode_active_days(
        stores, "open_date", "close_date", min_date, max_date
    ).join(dates, "date")


def factor_columns() -> dict[str, Column]:
    """Return the factor and helper column expressions for a store day, based on that store's settings."""
    shock_start = demand.value_or_default("shock_start", demand.SHOCK_START)
    return {
        "holiday_factor": demand.holiday_factor("is_us_public_holiday"),
        "weekday_factor": demand.weekday_factor("date", "weekday_weights"),
        "season_factor": demand.season_factor("date", SEASON_SETTINGS),
        "growth_factor": demand.growth_factor("date", "monthly_growth_pct"),
        "launch_ramp_factor": demand.launch_ramp("date", "open_date", "ramp_months"),
        "days_since_shock": days_since("date", shock_start),
        "shock_progress": event_progress("date", shock_start, "shock_end"),
        "shock_factor": demand.shock_factor(
            "date",
            shock_start,
            "shock_depth",
            "shock_sigma",
            "recovery_start",
            "recovery_rate",
        ),
        "noise_factor": keyed_jitter(["store_key", "date_key"], "noise_stddev"),
    }


def demand_factors(stores: DataFrame, dates: DataFrame) -> DataFrame:
    """Return ``store_days`` with all factor and helper columns. Spark prunes those the caller does not select."""
    missing_columns = {
        name: lit(None)
        for name in SEASON_SETTINGS.values()
        if name not in stores.columns
    }
    return (
        store_days(stores, dates)
        .withColumns(missing_columns)
        .withColumns(factor_columns())
        .drop(*missing_columns)
    )


def drop_helper_columns(df: DataFrame) -> DataFrame:
    """Drop any of the ``factor_columns`` present in ``df``."""
    return df.drop(*factor_columns())


def planned_lines(factors: Sequence[str]) -> Column:
    """Return the planned line count for a store day using the given factors."""
    return demand.planned_volume("base_volume", demand.combine_factors(factors))


def build_daily_plan(
    stores: DataFrame, dates: DataFrame, factors: Sequence[str] = PLAN_FACTORS
) -> DataFrame:
    """Return ``store_days`` with ``total_factor`` and ``planned_lines`` added."""
    daily_factors = demand_factors(stores, dates).withColumn(
        "total_factor", demand.combine_factors(factors)
    )
    return drop_helper_columns(
        daily_factors.withColumn("planned_lines", planned_lines(["total_factor"]))
    )


def build_what_if_plans(
    stores: DataFrame, dates: DataFrame, excluded_factor: str
) -> DataFrame:
    """Return planned lines per store and year for three scenarios: baseline, with noise, and without one factor.

    Daily line counts are truncated to integers, so neither alternative can be derived from the baseline totals.
    """
    if excluded_factor not in PLAN_FACTORS:
        raise ValueError(
            f"unknown factor {excluded_factor!r}; choose from {', '.join(PLAN_FACTORS)}"
        )
    scenarios = {
        "planned_lines": PLAN_FACTORS,
        "lines_with_noise": [*PLAN_FACTORS, "noise_factor"],
        "lines_without_factor": [
            factor for factor in PLAN_FACTORS if factor != excluded_factor
        ],
    }
    by_store_year = demand_factors(stores, dates).groupBy(
        "store_key", col("year").alias("date_year")
    )
    return by_store_year.agg(
        *[
            F.sum(planned_lines(factors)).alias(name)
            for name, factors in scenarios.items()
        ]
    )


def plan_versus_actual(
    stores: DataFrame, dates: DataFrame, fact: DataFrame
) -> DataFrame:
    """Compare planned and actual line counts for each store and month that has either."""
    group_columns = [
        "store_key",
        col("year").alias("date_year"),
        col("month").alias("date_month"),
    ]
    daily_plan = build_daily_plan(stores, dates).select(*group_columns, "planned_lines")
    sales = fact.join(dates, "date_key").select(*group_columns, lit(True).alias("sold"))
    monthly_totals = (
        daily_plan.unionByName(sales, allowMissingColumns=True)
        .groupBy("store_key", "date_year", "date_month")
        .agg(
            F.sum("planned_lines").alias("planned_lines"),
            count("sold").alias("actual_lines"),
        )
    )
    planned = col("planned_lines")
    actual = col("actual_lines")
    variance_columns = {
        "difference": actual - planned,
        "attainment": try_divide(actual, planned),
    }
    return monthly_totals.join(stores.select("store_key"), "store_key").withColumns(
        variance_columns
    )
