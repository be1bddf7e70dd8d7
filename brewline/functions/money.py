"""Revenue, cost and tax amounts for a sales line.

Net revenue treats the price as tax-inclusive, while VAT is charged on top of the full price.
This follows the chain's reporting convention, so net plus VAT does not equal gross.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide

from brewline.functions.columns import ColumnOrLiteral, as_column


def product_amounts(
    price: ColumnOrLiteral, unit_cost: ColumnOrLiteral, quantity: ColumnOrLiteral
) -> dict[str, Column]:
    """Return gross revenue and cost of goods, keyed by column name."""
    quantity = as_column(quantity)
    return {
        "gross_revenue_usd": as_column(price) * quantity,
        "cost_of_goods_usd": as_column(unit_cost) * quantity,
    }


def tax_factors(tax_rate: ColumnOrLiteral) -> dict[str, Column]:
    """Net revenue and VAT per dollar of gross revenue, which also apply to a store's subtotal."""
    tax_rate = as_column(tax_rate)
    return {"net_revenue_usd": try_divide(lit(1.0), 1 + tax_rate), "vat_usd": tax_rate}


def line_amounts(
    price: ColumnOrLiteral,
    unit_cost: ColumnOrLiteral,
    tax_rate: ColumnOrLiteral,
    quantity: ColumnOrLiteral,
) -> dict[str, Column]:
    """Return a line's unrounded gross revenue, cost of goods, net revenue and VAT. Nulls propagate."""
    amounts = product_amounts(price, unit_cost, quantity)
    tax_rate = as_column(tax_rate)
    gross = amounts["gross_revenue_usd"]
    return amounts | {
        "net_revenue_usd": try_divide(gross, 1 + tax_rate),
        "vat_usd": gross * tax_rate,
    }
