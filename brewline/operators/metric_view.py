"""Named dimensions and measures over a star schema, queryable at any grain.

A view only builds standard joins and aggregations. Measures are formulas over sums, so facts can
be pre-aggregated before joining a dimension table that grows with the business. That join then
processes one row per key and group instead of every fact, which also collapses skewed keys.
Fractional amounts are summed as decimals, so totals do not depend on data size or row order.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    desc,
    explode,
    grouping,
    lit,
    max_by,
    unix_date,
    when,
)

from brewline.functions.columns import EXACT_DECIMAL_TYPE, to_exact_decimal
from brewline.operators.frames import union_by_name
from brewline.operators.joins import hint_shuffle_hash, lookup_join
from brewline.operators.sizing import estimate_grouping_partitions
from brewline.sources.scratch import checkpoint

# Implicit amount available in every view: 1 for each fact row.
ROW_COUNT = "_rows"

# Maps a dimension name to a value, None for null, a list of values, or a column predicate.
Filters = Mapping[str, Any]


@dataclass(frozen=True)
class Field:
    """A queryable field and its display metadata."""

    name: str
    display_name: str = ""
    comment: str = ""
    format: str = ""
    synonyms: tuple[str, ...] = ()

    def describe(self, column: Column) -> Column:
        """Alias ``column`` to this field's name and attach its metadata."""
        metadata = {
            "comment": self.comment,
            "display_name": self.display_name,
            "format": self.format,
        }
        return column.alias(
            self.name, metadata={key: text for key, text in metadata.items() if text}
        )


@dataclass(frozen=True)
class Dimension(Field):
    """A fact or lookup column with this name, or a ``formula`` over the columns in ``inputs``."""

    inputs: tuple[str, ...] = ()
    formula: Callable[..., Column] | None = None

    @property
    def columns(self) -> set[str]:
        return set(self.inputs or [self.name])

    @property
    def value(self) -> Column:
        return self.formula(*map(col, self.inputs)) if self.formula else col(self.name)


class TrailingSum(NamedTuple):
    """An amount summed over the calendar days preceding each date.

    It is semi-additive: a group that spans several dates takes the value of its latest date.
    """

    amount: str
    days: int = 1

    def __str__(self) -> str:
        return f"_{self.amount}_trailing_{self.days}"


@dataclass(frozen=True)
class Measure(Field):
    """A ``formula`` over the totals of ``inputs``, defaulting to the total of its single input."""

    inputs: tuple[str | TrailingSum, ...] = ()
    formula: Callable[..., Column] | None = None

    @property
    def value(self) -> Column:
        totals = [col(str(total)) for total in self.inputs]
        return self.formula(*totals) if self.formula else totals[0]


@dataclass(frozen=True)
class Lookup:
    """A dimension table with one row per ``key``.

    A ``required`` lookup is inner-joined, dropping unmatched facts; others are left-joined only
    when a query needs them. A lookup that ``grows`` with the business is joined to pre-aggregated
    facts. A ``large`` one, such as customers, is also too big to broadcast.

    A lookup can add amounts. Each of its ``rates`` multiplies an existing amount by a factor from
    the lookup's own columns, which is also valid after aggregation. Other ``amounts`` are computed
    per fact, so only fixed-size lookups may define them.
    """

    table: DataFrame
    key: str
    required: bool = False
    grows: bool = True
    amounts: Mapping[str, Column] = field(default_factory=dict)
    rates: Mapping[str, tuple[str, Column]] = field(default_factory=dict)
    large: bool = False

    def __post_init__(self) -> None:
        if self.grows and self.amounts:
            raise ValueError(
                "a growing lookup meets summed facts, so it can only add amounts by rates"
            )

    @property
    def attributes(self) -> set[str]:
        return set(self.table.columns) - {self.key}

    def attach(self, df: DataFrame) -> DataFrame:
        return self.add_amounts(self.join(df))

    def join(self, df: DataFrame, by_hash: bool = False) -> DataFrame:
        table = hint_shuffle_hash(self.table) if by_hash else self.table
        how = "inner" if self.required else "left"
        return (
            lookup_join(df, table, self.key, how)
            if self.grows
            else df.join(table, self.key, how)
        )

    def add_amounts(self, joined: DataFrame) -> DataFrame:
        amount_cols = {
            **self.amounts,
            **{
                name: col(amount) * factor
                for name, (amount, factor) in self.rates.items()
            },
        }
        return joined.withColumns(amount_cols) if amount_cols else joined


def _filter_condition(column: Column, criterion: Any) -> Column:
    if isinstance(criterion, (list, tuple, set)):
        return column.isin(*criterion)
    if criterion is None:
        return column.isNull()
    return criterion(column) if callable(criterion) else column == criterion


def _resolve_field(fields: Iterable[Field], name: str, kind: str) -> Field:
    fields_by_name = {
        label.lower(): entry
        for entry in fields
        for label in (entry.name, *entry.synonyms)
    }
    if name.lower() not in fields_by_name:
        raise ValueError(
            f"unknown {kind} {name!r}; choose from {', '.join(fields_by_name)}"
        )
    return fields_by_name[name.lower()]


@dataclass(frozen=True)
class MetricView:
    """A fact table, its lookups, and the dimensions and measures defined on them.

    ``amounts`` are the additive columns, and ``time`` is the date dimension used by periods and
    trailing measures. Lookup keys can also be used as dimensions, to distinguish members that
    share a name.
    """

    facts: DataFrame
    amounts: tuple[str, ...]
    lookups: tuple[Lookup, ...]
    dimensions: tuple[Dimension, ...]
    measures: tuple[Measure, ...]
    time: str = "date"

    def dimension(self, name: str) -> Dimension:
        return _resolve_field(
            [*self.dimensions, *(Dimension(lookup.key) for lookup in self.lookups)],
            name,
            "dimension",
        )

    def measure(self, name: str) -> Measure:
        return _resolve_field(self.measures, name, "measure")

    def with_dimension(
        self, name: str, formula: Callable[..., Column], *inputs: str
    ) -> Self:
        """Return a view with an additional dimension derived from the dimensions named in ``inputs``."""
        input_dims = [self.dimension(input_name) for input_name in inputs]
        columns = tuple(sorted(set().union(*(d.columns for d in input_dims))))
        derived_dim = Dimension(
            name,
            inputs=columns,
            formula=lambda *_: formula(*(d.value for d in input_dims)),
        )
        return replace(self, dimensions=(*self.dimensions, derived_dim))

    def during(self, start_date: date, end_date: date) -> Self:
        """Return a view of the facts from ``start_date`` to ``end_date``, inclusive.

        The period's date keys, one per day, are pushed down to the scan to enable file skipping.
        """
        calendar = self._calendar()
        days = calendar.table.filter(col(self.time).between(start_date, end_date))
        date_keys = [row[0] for row in days.select(calendar.key).collect()]
        return replace(self, facts=self.facts.filter(col(calendar.key).isin(date_keys)))

    def summarize(
        self, dimensions: Sequence[str], where: Filters | None = None
    ) -> Self:
        """Return a view over materialized totals by ``dimensions``, so several queries share one scan.

        The view exposes these dimensions, plus those of each lookup whose key is among them.
        """
        group_dims = list(dict.fromkeys(map(self.dimension, dimensions)))
        totals = checkpoint(self._totals(group_dims, where))
        lookups = [
            Lookup(
                lookup.table.drop(*lookup.attributes.intersection(totals.columns)),
                lookup.key,
                grows=lookup.grows,
            )
            for lookup in self.lookups
            if lookup.key in totals.columns
        ]
        available_cols = set(totals.columns).union(
            *(lookup.attributes for lookup in lookups)
        )
        stored_dims = [replace(d, inputs=(), formula=None) for d in group_dims]
        derived_dims = [
            d
            for d in self.dimensions
            if d not in group_dims and d.columns <= available_cols
        ]
        return replace(
            self,
            facts=totals,
            lookups=tuple(lookups),
            dimensions=(*stored_dims, *derived_dims),
        )

    def star_join(
        self,
        dimensions: Sequence[str] | None = None,
        amounts: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return one row per fact with the given dimensions and amounts (all by default).

        The largest lookups are joined first, so the fact rows are shuffled while they are still narrow.
        """
        selected_dims = (
            self.dimensions
            if dimensions is None
            else [self.dimension(name) for name in dimensions]
        )
        df = self.facts
        lookups = self._lookups_for(selected_dims)
        for lookup in sorted(
            lookups, key=lambda lookup: (not lookup.large, not lookup.grows)
        ):
            df = lookup.join(df, by_hash=lookup.large)
        for lookup in lookups:
            df = lookup.add_amounts(df)
        return df.select(
            *[d.describe(d.value) for d in selected_dims],
            *(self.amounts if amounts is None else amounts),
        )

    def query(
        self,
        dimensions: Sequence[str],
        measures: Sequence[str],
        where: Filters | None = None,
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        """Compute ``measures`` grouped by ``dimensions``, or one grand total row if no dimensions are given.

        ``where`` filters the facts before aggregation, including for trailing measures.
        ``order_by`` names output fields, with a leading ``-`` for descending order.
        """
        group_dims = [self.dimension(name) for name in dimensions]
        measure_defs = [self.measure(name) for name in measures]
        trailing = {
            total
            for measure in measure_defs
            for total in measure.inputs
            if isinstance(total, TrailingSum)
        }
        totals = (
            self._trailing_totals(group_dims, where, trailing)
            if trailing
            else self._totals(group_dims, where)
        )
        result = self._present(totals, group_dims, measure_defs)
        sort_cols = [
            (desc if name.startswith("-") else asc)(
                _resolve_field(
                    group_dims + measure_defs, name.lstrip("-"), "sort field"
                ).name
            )
            for name in order_by
        ]
        return result.orderBy(*sort_cols) if sort_cols else result

    def query_grains(
        self,
        grains: Mapping[str, Sequence[str]],
        measures: Sequence[str],
        where: Filters | None = None,
    ) -> DataFrame:
        """Compute additive measures at several named grains; dimensions outside a row's ``grain`` are null.

        Grains that need the same growing lookups are computed as grouping sets in one pass over the facts.
        """
        measure_defs = [self.measure(name) for name in measures]
        grains_by_lookups: dict[tuple[str, ...], dict[str, list[Dimension]]] = {}
        for grain, names in grains.items():
            group_dims = [self.dimension(name) for name in names]
            lookup_keys = tuple(
                lookup.key for lookup in self._lookups_for(group_dims) if lookup.grows
            )
            grains_by_lookups.setdefault(lookup_keys, {})[grain] = group_dims

        totals = union_by_name(
            self._grain_totals(grain_batch, where)
            for grain_batch in grains_by_lookups.values()
        )
        dimensions = dict.fromkeys(
            self.dimension(name) for names in grains.values() for name in names
        )
        return self._present(totals, [Dimension("grain"), *dimensions], measure_defs)

    def fields(self) -> DataFrame:
        """Return the view's field definitions, one row per dimension or measure."""
        rows = [
            (
                type(f).__name__.lower(),
                f.name,
                f.display_name,
                f.comment,
                f.format,
                list(f.synonyms),
            )
            for f in (*self.dimensions, *self.measures)
        ]
        schema = "kind string, name string, display_name string, comment string, format string, synonyms array<string>"
        return self.facts.sparkSession.createDataFrame(rows, schema)

    def _calendar(self) -> Lookup:
        for lookup in self.lookups:
            if self.time in lookup.attributes:
                return lookup
        raise ValueError(
            f"periods and trailing measures need a lookup with the dimension {self.time!r}"
        )

    def _lookups_for(self, dimensions: Iterable[Dimension]) -> list[Lookup]:
        """Return the required lookups and those that ``dimensions`` need, fixed-size lookups first."""
        columns = set().union(*(d.columns for d in dimensions))
        lookups = [
            lookup
            for lookup in self.lookups
            if lookup.required or columns & lookup.attributes
        ]
        return sorted(lookups, key=lambda lookup: lookup.grows)

    def _sums(self, df: DataFrame) -> list[Column]:
        """Build an exact sum expression for each amount column in ``df``."""

        def sum_amount(name: str, dtype: str) -> Column:
            if dtype in ("double", "float"):
                return F.sum(to_exact_decimal(col(name))).cast(EXACT_DECIMAL_TYPE)
            return (
                F.sum(name).cast(EXACT_DECIMAL_TYPE)
                if dtype.startswith("decimal")
                else F.sum(name)
            )

        return [
            sum_amount(name, dtype).alias(name)
            for name, dtype in df.dtypes
            if name in (ROW_COUNT, *self.amounts)
        ]

    def _deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition a batch ``df`` by ``keys``, if any, scaling the partition count with the fact table's size."""
        return (
            df
            if df.isStreaming or not keys
            else df.repartition(estimate_grouping_partitions(self.facts), *keys)
        )

    def _totals(
        self,
        group_dims: Sequence[Dimension],
        where: Filters | None,
        series_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Sum every amount by ``group_dims``. Spark prunes the sums that no measure uses.

        Grouping by day and a growing lookup's key yields nearly one group per fact, too many for the scan
        tasks to hold in memory, so those facts are repartitioned first. The result is partitioned by ``series_keys``.
        """
        filters = {
            self.dimension(name): criterion for name, criterion in (where or {}).items()
        }
        used_dims = [*group_dims, *filters]
        lookups = self._lookups_for(used_dims)
        growing_lookups = [lookup for lookup in lookups if lookup.grows]

        df = (
            self.facts
            if ROW_COUNT in self.facts.columns
            else self.facts.withColumn(ROW_COUNT, lit(1))
        )
        for lookup in lookups:
            if not lookup.grows:
                df = lookup.attach(df)
        available_cols = set(df.columns)
        available_dims = [d for d in used_dims if d.columns <= available_cols]
        deferred_dims = [d for d in used_dims if d not in available_dims]
        df = self._settle(df, available_dims, filters)

        if growing_lookups:
            retained_cols = {d.name for d in available_dims if d in group_dims}.union(
                *(d.columns & available_cols for d in deferred_dims)
            )
            join_keys = {lookup.key for lookup in growing_lookups}
            keys = sorted(retained_cols | join_keys)
            df = (
                (self._deal(df, keys) if self.time in keys else df)
                .groupBy(*keys)
                .agg(*self._sums(df))
            )
            if join_keys == set(series_keys):
                # Repartition now so that the joins and the final aggregation share one shuffle.
                df, series_keys = self._deal(df, series_keys), ()
            for lookup in growing_lookups:
                df = lookup.attach(df)
            df = self._settle(df, deferred_dims, filters)
        return self._deal(
            df.groupBy(*[d.name for d in group_dims]).agg(*self._sums(df)), series_keys
        )

    def _grain_totals(
        self, grains: Mapping[str, Sequence[Dimension]], where: Filters | None
    ) -> DataFrame:
        """Compute ``_totals`` at each of the ``grains`` using grouping sets."""
        group_dims = list(
            dict.fromkeys(d for dimensions in grains.values() for d in dimensions)
        )
        names = [d.name for d in group_dims] or ["_everything"]
        grouping_sets = {
            grain: tuple(d.name for d in group_dims if d in dimensions)
            for grain, dimensions in grains.items()
        }
        # An all-null row ensures that the grand total is emitted even when there are no facts.
        null_row = self.facts.sparkSession.range(1, numPartitions=1).select(
            lit(None).alias(names[0])
        )
        df = self._totals(group_dims, where).unionByName(
            null_row, allowMissingColumns=True
        )

        grouped_by = array(*[grouping(name) == 0 for name in names])
        labels = [
            when(grouped_by == lit([name in keys for name in names]), grain)
            for grain, keys in grouping_sets.items()
        ]
        totals = df.groupingSets(
            [list(keys) for keys in dict.fromkeys(grouping_sets.values())], *names
        )
        totals = totals.agg(
            array_compact(array(*labels)).alias("grain"), *self._sums(df)
        )
        is_grand_total = col("grain").isin(
            [grain for grain, keys in grouping_sets.items() if not keys]
        )
        return totals.withColumn("grain", explode("grain")).filter(
            col(ROW_COUNT).isNotNull() | is_grand_total
        )

    @staticmethod
    def _settle(
        df: DataFrame, dimensions: Sequence[Dimension], filters: Mapping[Dimension, Any]
    ) -> DataFrame:
        """Compute the dimensions and apply their filters."""
        df = df.withColumns({d.name: d.value for d in dimensions if d.formula})
        for dimension, criterion in filters.items():
            if dimension in dimensions:
                df = df.filter(_filter_condition(col(dimension.name), criterion))
        return df

    def _trailing_totals(
        self,
        group_dims: Sequence[Dimension],
        where: Filters | None,
        trailing: Iterable[TrailingSum],
    ) -> DataFrame:
        """Compute ``_totals`` and add the trailing sums.

        The window runs over daily totals, so a window partition has at most one row per calendar
        day. It is not partitioned by calendar dimensions, as the first day of a month would then
        lose the preceding day.
        """
        date_dim = self.dimension(self.time)
        calendar_cols = set(self._calendar().table.columns)
        series_keys = [d.name for d in group_dims if not d.columns <= calendar_cols]
        daily = self._totals(
            list(dict.fromkeys([*group_dims, date_dim])), where, series_keys
        )
        date_window = Window.partitionBy(*series_keys).orderBy(unix_date(date_dim.name))
        trailing_cols = {}
        for total in trailing:
            window_sum = F.sum(total.amount).over(
                date_window.rangeBetween(-total.days, -1)
            )
            trailing_cols[str(total)] = when(
                date_dim.value.isNotNull(),
                window_sum.cast(daily.schema[total.amount].dataType),
            )
        daily = daily.withColumns(trailing_cols)
        if date_dim in group_dims:
            return daily
        latest_values = [
            max_by(name, date_dim.name).alias(name) for name in trailing_cols
        ]
        return daily.groupBy(*[d.name for d in group_dims]).agg(
            *self._sums(daily), *latest_values
        )

    @staticmethod
    def _present(
        totals: DataFrame, group_dims: Sequence[Dimension], measures: Sequence[Measure]
    ) -> DataFrame:
        """Select the output fields with metadata, casting decimals to doubles only after evaluating measure formulas."""
        dtypes = totals.select(*[m.value for m in measures]).dtypes
        values = [
            m.value.cast("double") if "decimal" in dtype else m.value
            for m, (_, dtype) in zip(measures, dtypes)
        ]
        return totals.select(
            *[d.describe(col(d.name)) for d in group_dims],
            *map(Measure.describe, measures, values),
        )
