"""Null marker handling for the feed and lookup tables, and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Placeholders that the feed uses for missing values.
FEED_NULL_MARKERS = ("NaN", "N/A")

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_known(col_name: str) -> Column:
    """Check that a feed value is not empty or a null marker. Null stays null, so filters drop it."""
    return ~col(col_name).isin("", *FEED_NULL_MARKERS)


def clean_feed_value(col_name: str) -> Column:
    """Replace empty strings and null markers in a feed column with null."""
    return when(is_known(col_name), col(col_name))


def clean_lookup_value(col_name: str) -> Column:
    r"""Replace empty strings and ``\N`` in a lookup column with null."""
    return F.expr(rf"if({col_name} IN ('', r'\N'), NULL, {col_name})")


def parse_decimal(col_name: str, data_type: str) -> Column:
    """Parse a string as ``float`` or ``double``, returning null unless it is a finite decimal.

    A plain cast would also accept ``NaN``, ``Infinity``, hexadecimal and suffixes such as ``1f``.
    """
    return when(
        F.expr(f"{col_name} RLIKE r'{_DECIMAL_PATTERN}'"),
        finite_or_null(f"try_cast({col_name} AS {data_type})"),
    )


def finite_or_null(expr: str) -> Column:
    """Replace infinities and NaN with null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"if(abs({expr}) < double('Infinity'), {expr}, NULL)")
