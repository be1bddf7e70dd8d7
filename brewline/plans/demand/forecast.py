"""Forecast each store's daily line count from its sales history.

A single store's daily sales are too sparse to show weekly or seasonal patterns, so these are fitted
chain-wide with a Poisson regression of daily line counts on weekday, season, holiday and trend.
Only the level is estimated per store. It is the recency-weighted ratio of actual to expected lines,
shrunk toward the planned base volume when the history is short. Both estimates use the full sales
history, with weights that decay exponentially with age.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    exp,
    greatest,
    lit,
    log,
    nullifzero,
    try_divide,
    zeroifnull,
)

from brewline.functions.calendar import day_of_week, season
from brewline.functions.columns import round_six_decimals
from brewline.functions.demand import SEASON_WEIGHTS, launch_ramp
from brewline.operators.dates import explode_active_days, flag_holidays
from brewline.operators.learning import linear_score
from brewline.sources.scratch import checkpoint

# Recency weight half-lives for the store level and for the chain-wide pattern, which needs full years of history.
LEVEL_HALF_LIFE_DAYS = 120
PATTERN_HALF_LIFE_DAYS = 365
# Strength of the base volume prior, in equivalent days of typical sales.
PRIOR_DAYS = 7.0


def forecast_demand(
    fact: DataFrame,
    stores: DataFrame,
    dates: DataFrame,
    cutoff_date: date,
    horizon_days: int,
) -> DataFrame:
    """Return ``forecast_lines`` for each store's open days within ``horizon_days`` after ``cutoff_date``.

    Sales dated after ``cutoff_date`` are excluded from training.
    """
    forecast_start = cutoff_date + timedelta(days=1)
    training_dates = dates.filter(col("date") <= cutoff_date).select("date_key", "date")
    daily_sales = checkpoint(
        fact.join(training_dates, "date_key")
        .groupBy("store_key", "date")
        .agg(count("*").alias("lines"))
    )
    # Treat days before the first recorded sale as missing history, not as zero demand.
    first_sale = coalesce(daily_sales.agg(F.min("date")).scalar(), lit(forecast_start))
    history = _open_days(stores, dates, first_sale, cutoff_date).join(
        daily_sales, ["store_key", "date"], "left"
    )
    history = checkpoint(history.withColumn("lines", zeroifnull("lines")))

    expected = col("ramp") * _fit_chain_pattern(history, cutoff_date)
    weight = _recency_weight(cutoff_date, LEVEL_HALF_LIFE_DAYS)
    store_totals = history.groupBy("store_key", "base").agg(
        F.sum(weight * col("lines")).alias("sold"),
        F.sum(weight * expected).alias("expected"),
    )
    base_scale = store_totals.agg(
        try_divide(F.sum("sold"), F.sum(col("expected") * col("base")))
    ).scalar()
    prior = col("base") * coalesce(nullifzero(base_scale), lit(1.0))
    level = (zeroifnull("sold") + PRIOR_DAYS * prior) / (
        zeroifnull("expected") + PRIOR_DAYS
    )

    forecast_days = _open_days(
        stores, dates, forecast_start, cutoff_date + timedelta(days=horizon_days)
    )
    return forecast_days.join(store_totals.drop("base"), "store_key", "left").select(
        "store_key",
        "date",
        round_six_decimals(level * expected).alias("forecast_lines"),
    )


def _recency_weight(cutoff_date: date, half_life_days: int) -> Column:
    return F.pow(lit(0.5), datediff(lit(cutoff_date), "date") / half_life_days)


def _open_days(
    stores: DataFrame, dates: DataFrame, start: date | Column, end: date
) -> DataFrame:
    """Return one row per store and open day, with the features known in advance."""
    days = explode_active_days(stores, "open_date", "close_date", start, end).select(
        "store_key",
        "date",
        "is_online",
        launch_ramp("date", "open_date", "ramp_months").alias("ramp"),
        greatest("base_volume", lit(1)).alias("base"),
    )
    return flag_holidays(days, dates.filter(col("is_us_public_holiday")))


def _pattern_features(cutoff_date: date) -> list[Column]:
    is_holiday = col("is_holiday")
    is_online = col("is_online")
    flags = [
        *[day_of_week("date") == weekday for weekday in range(1, 8)],
        *[season("date") == name for name in SEASON_WEIGHTS],
        is_holiday & is_online,
        is_holiday & ~is_online,
    ]
    return [
        *[flag.cast("double") for flag in flags],
        datediff("date", lit(cutoff_date)) / 365,
    ]


def _fit_chain_pattern(history: DataFrame, cutoff_date: date) -> Column:
    """Fit the chain-wide regression and return each day's demand relative to an average day.

    The offset is the log of the baseline line count of the stores open on each day, so openings
    and closures are not mistaken for a trend.
    """
    weight = _recency_weight(cutoff_date, PATTERN_HALF_LIFE_DAYS)
    baseline = try_divide(F.sum(weight * col("lines")), F.sum(weight * col("ramp")))
    baseline = history.groupBy("store_key").agg(baseline.alias("usual"))
    daily_totals = checkpoint(
        history.join(baseline.filter(col("usual") > 0), "store_key")
        .groupBy("date", "is_online", "is_holiday")
        .agg(
            F.sum("lines").alias("label"),
            log(F.sum(col("usual") * col("ramp"))).alias("offset"),
        )
    )
    if daily_totals.isEmpty():
        return lit(1.0)
    features = _pattern_features(cutoff_date)
    regression = GeneralizedLinearRegression(
        family="poisson",
        offsetCol="offset",
        weightCol="weight",
        regParam=1e-3,
        tol=1e-4,
    )
    model = regression.fit(
        daily_totals.withColumns(
            {"features": array_to_vector(array(*features)), "weight": weight}
        )
    )
    return exp(linear_score(features, model.coefficients, model.intercept))
