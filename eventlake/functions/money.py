"""Parsing of reported damage amounts such as ``750``, ``.25K`` and ``2.5M``."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when

# Base-10 exponent for each suffix: thousand, million, billion.
SUFFIX_EXPONENTS = {"K": 3, "M": 6, "B": 9}

_AMOUNT = rf"^(?:\d++\.?\d*+|\.\d++)(?i:[{''.join(SUFFIX_EXPONENTS)}])?\z"


def dollars(amount: Column) -> Column:
    """Parse a trimmed amount as whole dollars, rounding half up; null on invalid input or overflow.

    The suffix is rewritten as an exponent, so the decimal cast rounds the exact value only once.
    """
    scientific = amount
    for suffix, exponent in SUFFIX_EXPONENTS.items():
        for letter in (suffix, suffix.lower()):
            scientific = replace(scientific, lit(letter), lit(f"e{exponent}"))
    return when(
        amount.rlike(_AMOUNT), scientific.try_cast("decimal(20,0)").try_cast("bigint")
    )
