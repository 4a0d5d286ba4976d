"""String formatting expressions for reports. A null number yields a null string."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, format_number, lit

from themetide.functions.numeric import as_column

# Korean for "won" and "cluster", as shown in reports.
CURRENCY_SUFFIX = "원"
CLUSTER_PREFIX = "클러스터 "


def price_text(price: Column | str) -> Column:
    """Format a price in won, e.g. 1234 as ``1,234원``."""
    return concat(format_number(price, 0), lit(CURRENCY_SUFFIX))


def percent_text(fraction: Column | str) -> Column:
    """Format a fraction as a percentage, e.g. 0.0625 as ``6.2%``.

    Uses a ``format_number`` pattern to round half to even; ``format_string`` would round half up.
    """
    return concat(
        call_function("format_number", as_column(fraction) * 100, lit("0.0")), lit("%")
    )


def stock_label(name: Column | str, ticker: Column | str) -> Column:
    """Format a stock label as ``name (ticker)``."""
    return concat(name, lit(" ("), ticker, lit(")"))


def cluster_label(cluster_id: Column | str) -> Column:
    return concat(lit(CLUSTER_PREFIX), as_column(cluster_id).cast("string"))
