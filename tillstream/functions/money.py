"""Amount and revenue expressions. Every event has an amount, but only purchases count as revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schema import PURCHASE


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN yields false because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def is_purchase() -> Column:
    return F.col("event_type") == PURCHASE


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places using half-even (banker's) rounding."""
    return F.bround(amount, 2)


def purchase_revenue() -> Column:
    """Sum purchase amounts without rounding, skipping NaN. Return 0 if there are none."""
    purchase_amount = F.when(is_purchase() & ~F.isnan("amount"), F.col("amount"))
    return F.coalesce(F.sum(purchase_amount), F.lit(0.0)).alias("purchase_revenue")
