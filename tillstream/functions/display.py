"""Number formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.money import is_finite


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``1,234,567``."""
    return F.format_number(count, 0)


def format_total(amount: Column) -> Column:
    """Format a dollar total with thousands separators, e.g. ``$1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_price(amount: Column) -> Column:
    """Format a price, e.g. ``$1234.50``, or return null if the amount is not finite."""
    return F.when(is_finite(amount), F.format_string("$%.2f", amount))
