"""Data quality checks to run before relying on aggregates from the sales star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, find_in_set, lit, when, zeroifnull

from brewline.operators.dates import is_active
from brewline.operators.frames import union_by_name, union_with_label
from brewline.operators.joins import flag_matches, hint_shuffle_hash
from brewline.operators.rules import (
    FAILED_RULES,
    AuditResult,
    Rules,
    count_violations,
    failed_rules,
)
from brewline.plans.sales.star import DIMENSION_KEYS, Star
from brewline.sources.tables import split_and_replace_tables
from brewline.sources.warehouse import Warehouse


def line_rules() -> Rules:
    """Return the validation rules for sales lines joined to their dimensions. Guest sales have a null customer key."""
    is_known_date = col("date").isNotNull()
    is_known_store = col("store_known").isNotNull()
    return {
        "bad_quantity": col("quantity_sold") >= 1,
        "unknown_date": is_known_date,
        "unknown_store": is_known_store,
        "unknown_product": col("product_known"),
        "unknown_customer": col("customer_key").isNull() | col("customer_known"),
        "store_inactive": ~(is_known_date & is_known_store)
        | is_active("date", "open_date", "close_date"),
    }


def validate_lines(star: Star) -> DataFrame:
    """Return every fact row with a ``failed_rules`` column, which is null for valid rows."""
    fact = star.fact_coffee_sales
    store_dates = star.dim_store.select(
        "store_key", "open_date", "close_date", lit(True).alias("store_known")
    )
    lines = flag_matches(
        fact, hint_shuffle_hash(star.dim_customer), "customer_key", "customer_known"
    )
    lines = lines.join(star.dim_date.select("date_key", "date"), "date_key", "left")
    lines = flag_matches(lines, star.dim_product, "product_key", "product_known")
    lines = lines.join(store_dates, "store_key", "left")
    return lines.select(*fact.columns, failed_rules(line_rules()))


def quarantine_lines(star: Star, warehouse: Warehouse) -> AuditResult:
    """Write the valid lines, the quarantined lines with their failed rules, and the violation count per rule."""
    validated = validate_lines(star)
    routed = validated.withColumn(
        "verdict", when(col(FAILED_RULES).isNull(), "clean").otherwise("quarantine")
    )
    schemas = {"clean": star.fact_coffee_sales.schema, "quarantine": validated.schema}
    tables = split_and_replace_tables(
        routed, warehouse.path("quality", "sales_lines"), "verdict", schemas
    )
    for name, table in tables.items():
        warehouse.register("quality", f"sales_lines_{name}", table)

    quarantined = tables["quarantine"].read()
    pass_conditions = {
        rule: find_in_set(lit(rule), FAILED_RULES) == 0 for rule in line_rules()
    }
    violation_counts = count_violations(quarantined, pass_conditions).select(
        "rule", "violations"
    )
    return AuditResult(
        tables["clean"].read(),
        quarantined,
        warehouse.materialize("quality", "sales_rule_violations", violation_counts),
    )


def check_dimension_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Summarize key uniqueness and referential integrity in one row, using per-key fact and dimension counts."""
    key_occurrences = union_by_name(
        [
            fact.select(key, lit(1).alias("lines"), lit(0).alias("rows")),
            dimension.select(key, lit(0).alias("lines"), lit(1).alias("rows")),
        ]
    )
    key_counts = key_occurrences.groupBy(key).agg(
        F.sum("lines").alias("lines"), F.sum("rows").alias("rows")
    )
    fact_count = col("lines")
    dim_count = col("rows")
    has_key = col(key).isNotNull()
    metrics = {
        "dimension_rows": F.sum(dim_count),
        "repeated_keys": count_if(has_key & (dim_count > 1)),
        "unused_keys": count_if(has_key & (fact_count == 0)),
        "null_key_lines": F.sum(when(~has_key, fact_count)),
        "unmatched_lines": F.sum(when(has_key & (dim_count == 0), fact_count)),
        "surplus_lines": F.sum(
            when(has_key & (dim_count > 1), fact_count * (dim_count - 1))
        ),
    }
    return key_counts.agg(
        *[zeroifnull(count).alias(name) for name, count in metrics.items()]
    )


def check_star_keys(star: Star) -> DataFrame:
    """Run ``check_dimension_keys`` for each of the four dimensions."""
    checks = {
        name: check_dimension_keys(star.fact_coffee_sales, getattr(star, name), key)
        for name, key in DIMENSION_KEYS.items()
    }
    return union_with_label(checks, "dimension")
