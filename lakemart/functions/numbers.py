"""Parse numbers from manually entered text and compute exact ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.model.conventions import MONEY


def read_amount(text: Column | str) -> Column:
    """Parse "$1,204.50" as 1204.50, rounding half up to cents.

    Returns null if the value is missing, malformed or too large. All characters except ASCII
    digits and dots are ignored, including a minus sign.
    """
    return F.regexp_replace(text, "[^0-9.]+", "").try_cast(MONEY)


def has_amount(text: Column | str) -> Column:
    """Check whether `read_amount` has anything to parse, even if malformed. Never returns null."""
    return F.coalesce(F.regexp_like(text, F.lit("[0-9.]")), F.lit(False))


def read_count(text: Column | str) -> Column:
    """Parse "2 pcs" as 2, using only ASCII digits; return null if missing or too large."""
    return F.regexp_replace(text, "[^0-9]+", "").try_cast("int")


def safe_divide(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round to `scale` decimals, ties away from zero; return null on division by zero.

    Casting the numerator makes Spark keep at least sixteen decimals of the quotient, which avoids
    double-rounding errors for values just below a tie.
    """
    return F.round(F.try_divide(numerator.cast("decimal(23,3)"), denominator), scale)


def mean(total: Column, count: Column) -> Column:
    """Compute the mean as a double from an exact total with up to four decimal places.

    Returns null if there are no values. Scaling to whole numbers before dividing ensures that
    equal means produce equal doubles, which rankings rely on.
    """
    return F.try_divide((total * 10_000).cast("double"), count.cast("double") * 10_000)
