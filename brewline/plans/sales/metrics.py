"""Governed definitions of the sales dimensions and measures."""

from dataclasses import replace

from pyspark.sql.functions import col, zeroifnull

from brewline.functions.money import product_amounts, tax_factors
from brewline.operators.metric_view import (
    ROW_COUNT,
    Dimension,
    Lookup,
    Measure,
    MetricView,
    TrailingSum,
)
from brewline.plans.sales.star import DIMENSION_KEYS, FACT, Star
from brewline.sources.warehouse import Warehouse

QUANTITY = "quantity_sold"
GROSS = "gross_revenue_usd"
NET = "net_revenue_usd"
VAT, COST = "vat_usd", "cost_of_goods_usd"

AMOUNT_COMMENTS = {
    QUANTITY: "Units on the line",
    GROSS: "The line's list price times its quantity",
    NET: "The line's gross revenue with the store's tax taken out",
    VAT: "The store's tax rate times the line's gross revenue",
    COST: "The line's unit cost times its quantity",
}

# The published view's layer and name, and the key prefix for its measure description properties.
PUBLISHED_VIEW = ("metrics", "sales_metric_view")
MEASURE_PROPERTY = "measure."

# Patterns for format_number.
COUNT_FORMAT = "#,##0"
USD_FORMAT = "$#,##0.00"

# For each dimension table, maps source columns to the dimensions exposed by the view.
DIMENSIONS = {
    "dim_date": {
        "date": Dimension("date", "Date", "The day on which the line was sold"),
        "day_of_week": Dimension(
            "day_of_week", "Day of Week", "Monday is 1 and Sunday is 7"
        ),
        "day": Dimension("date_day", "Day", "Day of the month"),
        "month": Dimension("date_month", "Month", "Calendar month, 1 to 12"),
        "year": Dimension("date_year", "Year", "Calendar year, not the fiscal one"),
        "season": Dimension(
            "date_season", "Season", "Winter, spring, summer or autumn"
        ),
    },
    "dim_customer": {
        "city": Dimension(
            "customer_location", "Customer Location", "The city the customer lives in"
        ),
        "loyalty_segment": Dimension(
            "customer_loyalty_segment",
            "Customer Loyalty Segment",
            "Loyalist, Regular or Occasional",
        ),
        "channel_preference": Dimension(
            "customer_channel_preference",
            "Customer Channel Preference",
            "Where the customer prefers to buy",
        ),
    },
    "dim_product": {
        "product_name": Dimension(
            "product_name", "Product Name", "As on the menu; products can share one"
        ),
        "product_category": Dimension(
            "product_category", "Product Category", "Top level of the range"
        ),
        "product_subcategory": Dimension(
            "product_subcategory", "Product Subcategory", "Second level of the range"
        ),
    },
    "dim_store": {
        "store_name": Dimension(
            "store_name", "Store Name", "Trading name; stores can share one"
        ),
        "store_type": Dimension("store_type", "Store Type", "The store's format"),
        "city": Dimension("store_city", "Store City", "The city the store trades in"),
        "is_online": Dimension("store_online", "Store Online", "True for web shops"),
        "latitude": Dimension(
            "store_latitude", "Store Latitude", "Degrees north, for maps"
        ),
        "longitude": Dimension(
            "store_longitude", "Store Longitude", "Degrees east, for maps"
        ),
    },
}

MEASURES = (
    Measure(
        "total_orders",
        "Total Orders",
        "Lines sold; the fact has no order id",
        COUNT_FORMAT,
        inputs=(ROW_COUNT,),
        formula=zeroifnull,
    ),
    Measure(
        "total_quantity_sold",
        "Total Quantity Sold",
        "Units sold",
        COUNT_FORMAT,
        inputs=(QUANTITY,),
    ),
    Measure(
        "total_gross_revenue_usd",
        "Total Gross Revenue (USD)",
        "List price times quantity",
        USD_FORMAT,
        synonyms=("gross revenue",),
        inputs=(GROSS,),
    ),
    Measure(
        "total_net_revenue_usd",
        "Total Net Revenue (USD)",
        "Gross revenue with the store's tax taken out",
        USD_FORMAT,
        synonyms=("net revenue",),
        inputs=(NET,),
    ),
    Measure(
        "total_cost_of_goods_usd",
        "Total Cost of Goods Sold (USD)",
        "Unit cost times quantity",
        USD_FORMAT,
        inputs=(COST,),
    ),
    Measure(
        "total_profit_usd",
        "Total Profit (USD)",
        "Gross revenue less cost of goods and VAT, each summed on its own",
        USD_FORMAT,
        synonyms=("profit",),
        inputs=(GROSS, COST, VAT),
        formula=lambda gross, cost, vat: gross - cost - vat,
    ),
    Measure(
        "total_gross_revenue_usd_previous_day",
        "Previous Day Sales Amount (USD)",
        "Gross revenue on the calendar day before the group's last day",
        USD_FORMAT,
        inputs=(TrailingSum(GROSS, days=1),),
    ),
    Measure(
        "total_gross_revenue_usd_previous_day_diff",
        "Difference to Previous Day Sales Amount (USD)",
        "The group's gross revenue less that of the previous day",
        USD_FORMAT,
        inputs=(GROSS, TrailingSum(GROSS, days=1)),
        formula=lambda gross, previous: gross - previous,
    ),
)


def _build_lookup(star: Star, table: str, *extra_cols: str, **lookup_options) -> Lookup:
    """Build a lookup from a dimension table, aliasing its columns to their dimension names."""
    join_key = DIMENSION_KEYS[table]
    aliased_cols = [
        col(column).alias(dimension.name)
        for column, dimension in DIMENSIONS[table].items()
    ]
    return Lookup(
        getattr(star, table).select(join_key, *aliased_cols, *extra_cols),
        join_key,
        **lookup_options,
    )


def build_sales_metric_view(star: Star) -> MetricView:
    """Build the metric view over a raw, silver or gold star schema; all three give the same results.

    If the fact table has no amount columns yet, they are derived from the product and store joins.
    """
    if GROSS in star.fact_coffee_sales.columns:
        products = _build_lookup(star, "dim_product", grows=False)
        stores = _build_lookup(star, "dim_store")
    else:
        amount_exprs = product_amounts("list_price_usd", COST, QUANTITY)
        tax_rates = {
            name: (GROSS, factor) for name, factor in tax_factors("tax_rate").items()
        }
        products = _build_lookup(
            star,
            "dim_product",
            "list_price_usd",
            COST,
            required=True,
            grows=False,
            amounts=amount_exprs,
        )
        stores = _build_lookup(
            star, "dim_store", "tax_rate", required=True, rates=tax_rates
        )
    customers = _build_lookup(star, "dim_customer", large=True)
    customers = replace(customers, table=customers.table.distinct())
    return MetricView(
        facts=star.fact_coffee_sales,
        amounts=tuple(AMOUNT_COMMENTS),
        lookups=(
            _build_lookup(star, "dim_date", grows=False),
            products,
            stores,
            customers,
        ),
        dimensions=tuple(
            dimension for table in DIMENSIONS.values() for dimension in table.values()
        ),
        measures=MEASURES,
    )


def publish_metrics(warehouse: Warehouse) -> None:
    """Create ``sales_metric_view`` over the warehouse's gold star schema for SQL users.

    The view has one row per sales line and a commented column for each dimension, key and amount.
    Measures are aggregates rather than row-level values, so they are documented in the view's properties.
    As in ``MetricView.star_join``, customers are joined first, before other columns increase the shuffle size.
    """
    dimension_cols = {
        dim: f"{table}.{column}"
        for table, dimensions in DIMENSIONS.items()
        for column, dim in dimensions.items()
    }
    fact_comments = {
        key: f"The line's row in {table}" for table, key in DIMENSION_KEYS.items()
    } | AMOUNT_COMMENTS
    select_exprs = [
        *[f"{column} AS {dim.name}" for dim, column in dimension_cols.items()],
        *[f"line.{name}" for name in fact_comments],
    ]
    join_keys = {
        table: DIMENSION_KEYS[table] for table in ("dim_customer", "dim_store")
    } | DIMENSION_KEYS
    joins = [
        f"LEFT JOIN (SELECT DISTINCT * FROM {{gold.{table}}}) {table} ON {table}.{key} = line.{key}"
        for table, key in join_keys.items()
    ]
    from_clause = f"{{gold.{FACT}}} line {' '.join(joins)}"
    warehouse.define_view(
        *PUBLISHED_VIEW,
        query=f"SELECT /*+ SHUFFLE_HASH(dim_customer) */ {', '.join(select_exprs)} FROM {from_clause}",
        comment="Every priced sales line with the governed dimensions, and the amounts that the measures sum",
        notes={dim.name: dim.comment for dim in dimension_cols} | fact_comments,
        properties={
            MEASURE_PROPERTY + measure.name: measure.comment for measure in MEASURES
        },
    )
