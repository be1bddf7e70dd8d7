"""Fit the multiplicative demand model to sales.

A store's expected line count on a trading day is its store factor times one factor each for the
weekday, season and year. The Poisson likelihood is maximized exactly when fitted and actual totals
match for every level, and those totals are sufficient statistics. The fact table is therefore
scanned once, and the store-by-day grid is never materialized.

Given the calendar factors, a store's optimal factor is its line count divided by its exposure (the
total calendar weight of its open days). That leaves about twenty parameters regardless of the number
of stores. They are estimated with Newton's method, using one aggregation over the stores per iteration.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from brewline.sources.scratch import checkpoint

# Maps each kind of calendar factor to the date dimension column that holds its level.
FACTOR_COLUMNS = {"weekday": "day_of_week", "season": "season", "year": "year"}
RESULT_SCHEMA = "kind string, level string, line_count bigint, factor double"
# A level converges within this fraction of its own line count, plus the floating-point error of summing all lines.
TOLERANCE = 1e-10
FLOAT_EPSILON = 1e-13
MAX_ITERATIONS = 100


class Calendar(NamedTuple):
    """Sorted trading days. Days with the same weekday, season and year share a *day type*."""

    days: np.ndarray
    types: np.ndarray
    levels: list[tuple[str, str]]
    applies: np.ndarray

    def open_days(self, stores: pa.RecordBatch) -> np.ndarray:
        """Count each store's trading days by day type, from ``first`` to ``last`` inclusive."""
        one_hot = self.types[:, None] == np.arange(len(self.applies))
        cumulative_counts = np.vstack(
            [np.zeros(len(self.applies)), one_hot.cumsum(axis=0)]
        )
        end_idx = np.searchsorted(self.days, stores["last"].to_numpy(), side="right")
        return (
            cumulative_counts[end_idx]
            - cumulative_counts[np.searchsorted(self.days, stores["first"].to_numpy())]
        )

    def weights(self, factors: np.ndarray) -> np.ndarray:
        """Return the product of the calendar factors that apply to each day type."""
        return np.where(self.applies, factors, 1.0).prod(axis=1)


class Evaluation(NamedTuple):
    """Statistics summed over all stores for given calendar factors. Arrays are indexed by calendar level."""

    log_exposure: float
    open_days: np.ndarray
    fitted: np.ndarray
    curvature: np.ndarray


def fit_demand_factors(
    fact: DataFrame, stores: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return ``kind``, ``level``, actual ``line_count`` and fitted ``factor`` for every store and calendar level.

    Trading days run from the first to the last sale, excluding holidays. The factors of each calendar
    kind are normalized to a mean of 1, so a store's factor is its line count on a typical day.
    """
    spark = fact.sparkSession
    daily_counts = checkpoint(
        fact.groupBy("store_key", "date_key").agg(count("*").alias("lines"))
    )
    daily_sales = daily_counts.join(dates, "date_key")
    first_sale, last_sale = daily_sales.agg(F.min("date"), F.max("date")).first()
    is_trading_day = col("date").between(first_sale, last_sale) & ~col(
        "is_us_public_holiday"
    )
    calendar = _collect_calendar(dates.filter(is_trading_day))
    if not calendar.levels:
        return spark.createDataFrame([], RESULT_SCHEMA)

    open_ranges = stores.select(
        "store_key",
        unix_date(greatest("open_date", lit(first_sale))).alias("first"),
        unix_date(least("close_date", lit(last_sale))).alias("last"),
    ).filter(col("first") <= col("last"))
    is_open = unix_date("date").between(col("first"), col("last"))
    totals = checkpoint(
        _level_totals(
            daily_sales.join(open_ranges, "store_key").filter(is_trading_day & is_open)
        )
    )

    store_totals = totals.filter(col("kind") == "store").drop("kind")
    store_lines = open_ranges.withColumn("level", col("store_key").cast("string")).join(
        store_totals, "level", "left"
    )
    store_lines = checkpoint(
        store_lines.select("level", "first", "last", zeroifnull("lines").alias("lines"))
    )
    lines_by_level = {
        (kind, level): lines
        for kind, level, lines in totals.filter(col("kind") != "store").collect()
    }
    actual = np.array([lines_by_level.get(level, 0) for level in calendar.levels])

    factors, has_open_days = _solve(store_lines, calendar, actual)
    rows = [
        (*level, int(lines), float(factor))
        for level, lines, factor, is_observed in zip(
            calendar.levels, actual, factors, has_open_days
        )
        if is_observed
    ]
    return _store_factors(store_lines, calendar, factors).unionByName(
        spark.createDataFrame(rows, RESULT_SCHEMA)
    )


def _collect_calendar(days: DataFrame) -> Calendar:
    """Collect the days into a ``Calendar``. With one row per day, it is small enough to serialize with every task."""
    columns = [col(column).cast("string") for column in FACTOR_COLUMNS.values()]
    rows = sorted(days.select(unix_date("date"), *columns).collect())
    day_types = {
        day_type: index
        for index, day_type in enumerate(sorted({row[1:] for row in rows}))
    }
    levels = sorted(
        {level for day_type in day_types for level in zip(FACTOR_COLUMNS, day_type)}
    )
    return Calendar(
        days=np.array([row[0] for row in rows]),
        types=np.array([day_types[row[1:]] for row in rows]),
        levels=levels,
        applies=np.array(
            [
                [level in zip(FACTOR_COLUMNS, day_type) for level in levels]
                for day_type in day_types
            ],
            dtype=float,
        ),
    )


def _level_totals(daily_sales: DataFrame) -> DataFrame:
    """Sum the line counts for each store, weekday, season and year."""
    columns = [
        col(column).cast("string").alias(kind)
        for kind, column in ({"store": "store_key"} | FACTOR_COLUMNS).items()
    ]
    levels = daily_sales.unpivot("lines", columns, "kind", "level")
    return levels.groupBy("kind", "level").agg(F.sum("lines").alias("lines"))


def _evaluate(stores: DataFrame, calendar: Calendar, factors: np.ndarray) -> Evaluation:
    """Allocate each store's lines to its open days by calendar weight, and aggregate the fit statistics by level."""
    weights = calendar.weights(factors)
    design_matrix = calendar.applies
    num_levels = len(factors)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            day_counts = calendar.open_days(batch)
            has_sales = batch["lines"].to_numpy() > 0
            lines = batch["lines"].to_numpy()[has_sales]
            exposure = day_counts[has_sales] @ weights
            type_shares = day_counts[has_sales] * weights / exposure[:, None]
            level_shares = type_shares @ design_matrix
            fitted = lines @ type_shares
            hessian = (design_matrix.T * fitted) @ design_matrix - (
                level_shares.T * lines
            ) @ level_shares
            stats = Evaluation(
                lines @ np.log(exposure),
                day_counts.sum(axis=0) @ design_matrix,
                fitted @ design_matrix,
                hessian,
            )
            values = np.concatenate([np.ravel(stat) for stat in stats])
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    partial_sums = stores.mapInArrow(compute_partial_sums, "place bigint, value double")
    sums = np.zeros((num_levels + 1) ** 2)
    for index, value in partial_sums.groupBy("place").sum("value").collect():
        sums[index] = value
    log_exposure, open_days, fitted, hessian = np.split(
        sums, [1, 1 + num_levels, 1 + 2 * num_levels]
    )
    return Evaluation(
        log_exposure[0], open_days, fitted, hessian.reshape(num_levels, num_levels)
    )


def _solve(
    stores: DataFrame, calendar: Calendar, actual: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted calendar factors and a mask of levels with open days. Levels with no sales get factor 0."""
    has_sales = actual > 0

    def log_likelihood(factors: np.ndarray, stats: Evaluation) -> float:
        return actual[has_sales] @ np.log(factors[has_sales]) - stats.log_exposure

    factors = has_sales.astype(float)
    current_stats = _evaluate(stores, calendar, factors)
    trust_radius = 2.0
    for _ in range(MAX_ITERATIONS):
        if np.allclose(
            current_stats.fitted,
            actual,
            rtol=TOLERANCE,
            atol=FLOAT_EPSILON * actual.sum(),
        ):
            break
        # The scale of each factor kind is arbitrary, so the Hessian is singular; take the minimum-norm step.
        step = np.linalg.lstsq(
            current_stats.curvature[np.ix_(has_sales, has_sales)],
            (actual - current_stats.fitted)[has_sales],
            rcond=FLOAT_EPSILON,
        )[0]
        step_norm = np.abs(step).max()
        trial_factors = factors.copy()
        trial_factors[has_sales] *= np.exp(step * min(1.0, trust_radius / step_norm))
        trial_stats = _evaluate(stores, calendar, trial_factors)
        if (
            log_likelihood(trial_factors, trial_stats)
            >= log_likelihood(factors, current_stats) - TOLERANCE * actual.sum()
        ):
            factors, current_stats = trial_factors, trial_stats
        else:
            trust_radius = min(trust_radius, step_norm) / 2
    else:
        raise ArithmeticError(
            f"the demand factors did not settle in {MAX_ITERATIONS} steps"
        )

    has_open_days = current_stats.open_days > 0
    for kind in FACTOR_COLUMNS:
        kind_mask = has_open_days & np.array(
            [level[0] == kind for level in calendar.levels]
        )
        if factors[kind_mask].any():
            factors[kind_mask] /= factors[kind_mask].mean()
    return factors, has_open_days


def _store_factors(
    stores: DataFrame, calendar: Calendar, factors: np.ndarray
) -> DataFrame:
    """Return a result row with the fitted factor for each store that has at least one trading day."""
    weights = calendar.weights(factors)

    def compute_exposure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            day_counts = calendar.open_days(batch)
            with_exposure = batch.select(["level", "lines"]).append_column(
                "exposure", pa.array(day_counts @ weights)
            )
            yield with_exposure.filter(day_counts.any(axis=1))

    lines = col("lines")
    return stores.mapInArrow(
        compute_exposure, "level string, lines bigint, exposure double"
    ).select(
        lit("store").alias("kind"),
        "level",
        lines.alias("line_count"),
        when(lines > 0, lines / col("exposure")).otherwise(0.0).alias("factor"),
    )
