"""Tests for multi-column clustering and the file skipping it enables."""

from collections import Counter
from datetime import date, timedelta
from itertools import pairwise, product
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, spark_partition_id

from brewline.operators.clustering import cluster_rows, with_hilbert_index
from brewline.plans.catalog import load_sql_statement
from brewline.plans.sales.queries import gold_fact_clustering
from brewline.plans.sales.star import FACT, GOLD_FACT
from brewline.sources.file_ranges import read_between
from tests.support import assert_matches_sql, data_dir, make_df, local, rows

GOLD_LINES = load_sql_statement("brewline.plans.sales", "sales_star_build")


@pytest.mark.parametrize("axes, bits", [("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, axes, bits):
    cells = list(product(range(2**bits), repeat=len(axes)))
    grid_df = make_df(
        spark, ", ".join(f"{axis} int" for axis in axes), cells
    ).withColumn("cell", array(*axes))
    positions, path = zip(
        *rows(
            with_hilbert_index(grid_df, list(axes), bits, "position").select(
                "position", "cell"
            )
        )
    )
    assert positions == tuple(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(*step)) == 1 for step in pairwise(path))


def test_clustering_handles_strings_dates_nulls_and_empty_input(spark):
    days = [None, *[date(2026, 1, 1) + timedelta(days=n) for n in range(31)]]
    data = [
        (name, day, None)
        for name in [None, "", *[f"é{n:02}" for n in range(30)]]
        for day in days
    ] * 2
    df = make_df(spark, "name string, day date, nothing int", data)
    clustered_rows = rows(
        cluster_rows(df, ["name", "day"], 16).withColumn("file", spark_partition_id())
    )
    assert Counter(row[:3] for row in clustered_rows) == Counter(data) and len(
        set(clustered_rows)
    ) == len(set(data))
    for col_index in (0, 1):
        assert len({(row[col_index], row[3]) for row in clustered_rows}) / 32 < 6
    assert cluster_rows(df, df.columns).count() == len(data)
    assert cluster_rows(df.limit(0), ["name", "day"], 4).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_store_and_month_filters_each_skip_most_gold_fact_data(spark, warehouse, scale):
    folder = data_dir(scale)
    result_df = gold_fact_clustering(spark, folder, warehouse.location)
    aggregates_sql = (
        "count(*) AS line_count, round(sum(gross_revenue_usd), 6) AS gross_revenue_usd"
    )
    expected_sql = (
        f"SELECT store_key, date_key, {aggregates_sql} FROM ({GOLD_LINES}) GROUP BY ALL"
    )
    assert_matches_sql(result_df.drop("file_no"), folder, expected_sql)

    table = warehouse.swapped_table("gold", FACT, GOLD_FACT).stored()
    row_groups = [
        pq.read_metadata(file).row_group(0)
        for file in sorted(local(table.path).glob("part-*"))
    ]
    row_counts = rows(result_df.groupBy("file_no").agg(F.sum("line_count")))
    assert len(row_groups) <= 64 and row_counts == [
        (i, group.num_rows) for i, group in enumerate(row_groups, 1)
    ]
    total_rows = sum(group.num_rows for group in row_groups)
    assert max(group.num_rows for group in row_groups) <= total_rows / 20

    for name, divisor in (("store_key", 1), ("date_key", 100)):
        ranges = [
            (group.column(GOLD_FACT.names.index(name)).statistics, group.num_rows)
            for group in row_groups
        ]
        ranges = [
            (stats.min // divisor, stats.max // divisor, count)
            for stats, count in ranges
            if stats.has_min_max
        ]
        values = {
            value // divisor
            for (value,) in result_df.select(name).dropna().distinct().collect()
        }
        avg_rows_scanned = fmean(
            sum(count for low, high, count in ranges if low <= value <= high)
            for value in values
        )
        assert avg_rows_scanned <= 0.3 * total_rows

    march_df = read_between(table, "date_key", 20250301, 20250331)
    assert 0 < len(march_df.inputFiles()) < len(row_groups) / 2
    assert rows(march_df) == rows(
        warehouse.read("gold", FACT).filter(col("date_key").between(20250301, 20250331))
    )
