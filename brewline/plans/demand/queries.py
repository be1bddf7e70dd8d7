"""Demand planning queries and jobs that read from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brewline.operators.dates import explode_active_days, add_calendar_features
from brewline.plans.demand import planning, seasons
from brewline.plans.demand.calibration import fit_demand_factors
from brewline.plans.demand.forecast import forecast_demand
from brewline.sources.schemas import DIM_DATE, DIM_STORE, FACT_COFFEE_SALES
from brewline.sources.warehouse import Warehouse


def _select_factors(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    stores = spark.read.schema(DIM_STORE).parquet(f"{data_dir}/dim_store.parquet")
    dates = spark.read.schema(DIM_DATE).parquet(f"{data_dir}/dim_date.parquet")
    daily_factors = planning.demand_factors(stores, dates)
    return daily_factors.select("store_key", *columns)


def calendar_extension(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2010, 1, 1),
    end: date = date(2030, 12, 31),
) -> DataFrame:
    """Return the rows needed to extend the date dimension to the given date range."""
    dates = spark.read.schema(DIM_DATE).parquet(f"{data_dir}/dim_date.parquet")
    return planning.extend_calendar(dates, start, end)


def store_day_spine(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2027, 1, 1),
    end: date = date(2027, 12, 31),
) -> DataFrame:
    """Build the planning date spine: one row per store and open day in the range, with calendar features."""
    stores = spark.read.schema(DIM_STORE).parquet(f"{data_dir}/dim_store.parquet")
    days = explode_active_days(stores, "open_date", "close_date", start, end)
    features = [
        "date_key",
        "calendar_week",
        "day_of_week",
        "is_weekend",
        "season",
        "fiscal_year",
    ]
    return add_calendar_features(days).select(
        "store_key", "date", *features, "months_since_start"
    )


def calendar_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holiday, weekday and season factors for each store day."""
    return _select_factors(
        spark, data_dir, "date", "holiday_factor", "weekday_factor", "season_factor"
    )


def growth_ramp_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compound growth and launch ramp factors for each store day."""
    return _select_factors(
        spark, data_dir, "date", "growth_factor", "launch_ramp_factor"
    )


def shock_demand_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand shock progress and the drop-and-recovery factor for each store day."""
    return _select_factors(
        spark, data_dir, "date", "days_since_shock", "shock_progress", "shock_factor"
    )


def keyed_demand_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, normally distributed noise factor for each store day."""
    return _select_factors(spark, data_dir, "date_key", "noise_factor")


def demand_plan(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    own_seasons: bool = False,
    season_weights: DataFrame | None = None,
) -> DataFrame:
    """Materialize and return the planned line count for each store day.

    Chain-wide season weights apply unless ``season_weights`` has a ``season_weight`` for the ``store_key``
    and ``season``. If ``own_seasons`` is set and no table is given, per-store weights are derived from sales.
    """
    stores = spark.read.schema(DIM_STORE).parquet(f"{data_dir}/dim_store.parquet")
    dates = spark.read.schema(DIM_DATE).parquet(f"{data_dir}/dim_date.parquet")
    if own_seasons and season_weights is None:
        fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
            f"{data_dir}/fact_coffee_sales.parquet"
        )
        season_weights = seasons.observed_season_weights(fact, stores, dates)
    if season_weights is not None:
        stores = seasons.with_season_weights(stores, season_weights)
    plan = planning.build_daily_plan(stores, dates).select(
        "store_key", "date_key", "total_factor", "planned_lines"
    )
    return Warehouse.at(spark, location).materialize("planning", "demand_plan", plan)


def store_season_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's four season weights, derived from its sales, and the resulting planned lines."""
    fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
        f"{data_dir}/fact_coffee_sales.parquet"
    )
    stores = spark.read.schema(DIM_STORE).parquet(f"{data_dir}/dim_store.parquet")
    dates = spark.read.schema(DIM_DATE).parquet(f"{data_dir}/dim_date.parquet")
    return seasons.plan_by_season(
        stores, dates, seasons.observed_season_weights(fact, stores, dates)
    )


def what_if_demand_plan(
    spark: SparkSession, data_dir: str, without: str = "shock_factor"
) -> DataFrame:
    """Compare each store's yearly plan with two scenarios: daily noise added, and one factor excluded."""
    stores = spark.read.schema(DIM_STORE).parquet(f"{data_dir}/dim_store.parquet")
    dates = spark.read.schema(DIM_DATE).parquet(f"{data_dir}/dim_date.parquet")
    return planning.build_what_if_plans(stores, dates, without)


def plan_versus_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual line counts per store and month."""
    stores = spark.read.schema(DIM_STORE).parquet(f"{data_dir}/dim_store.parquet")
    dates = spark.read.schema(DIM_DATE).parquet(f"{data_dir}/dim_date.parquet")
    fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
        f"{data_dir}/fact_coffee_sales.parquet"
    )
    return planning.plan_versus_actual(stores, dates, fact)


def demand_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base volume per store and weekday, season and year factors to the sales."""
    fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
        f"{data_dir}/fact_coffee_sales.parquet"
    )
    stores = spark.read.schema(DIM_STORE).parquet(f"{data_dir}/dim_store.parquet")
    dates = spark.read.schema(DIM_DATE).parquet(f"{data_dir}/dim_date.parquet")
    return fit_demand_factors(fact, stores, dates)


def store_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = date(2026, 5, 31),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each store's daily line count for ``horizon_days`` after ``cutoff_date``, the last day of history."""
    fact = spark.read.schema(FACT_COFFEE_SALES).parquet(
        f"{data_dir}/fact_coffee_sales.parquet"
    )
    stores = spark.read.schema(DIM_STORE).parquet(f"{data_dir}/dim_store.parquet")
    dates = spark.read.schema(DIM_DATE).parquet(f"{data_dir}/dim_date.parquet")
    tables = fact, stores, dates
    return forecast_demand(*tables, cutoff_date, horizon_days)
