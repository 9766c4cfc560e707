"""String cleaning and safe casts: unparseable values become null instead of raising an error.

Every cast is guarded by a regex. This defines the accepted syntax (by default, Spark accepts ``1f``
as a double and rejects ``12.0`` as an integer), and on dirty columns it avoids the cost of the
exception that ``try_cast`` throws and catches for each invalid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lpad, nullif, when

# The Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = (
    "\N{SPACE}"
    "\N{NO-BREAK SPACE}"
    "\N{OGHAM SPACE MARK}"
    "\N{EN QUAD}"
    "\N{EM QUAD}"
    "\N{EN SPACE}"
    "\N{EM SPACE}"
    "\N{THREE-PER-EM SPACE}"
    "\N{FOUR-PER-EM SPACE}"
    "\N{SIX-PER-EM SPACE}"
    "\N{FIGURE SPACE}"
    "\N{PUNCTUATION SPACE}"
    "\N{THIN SPACE}"
    "\N{HAIR SPACE}"
    "\N{NARROW NO-BREAK SPACE}"
    "\N{MEDIUM MATHEMATICAL SPACE}"
    "\N{IDEOGRAPHIC SPACE}"
)

_DECIMAL = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NUMBER = rf"^\s*+[+-]?{_DECIMAL}\s*+\z"
_NUMBER_OR_INFINITY = rf"^\s*+[+-]?(?:{_DECIMAL}|(?i:inf(?:inity)?))\s*+\z"
_NOT_A_NUMBER = r"^\s*+[+-]?(?i:nan)\s*+\z"


def clean_text(text: Column) -> Column:
    """Trim space separators from both ends and convert empty strings to null."""
    return nullif(btrim(text, lit(SPACE_SEPARATORS)), lit(""))


def is_blank(text: Column) -> Column:
    """Return true where ``clean_text`` would return null."""
    return text.isNull() | text.rlike(r"^\p{Zs}*+\z")


def to_hhmm(text: Column) -> Column:
    """Zero-pad a time to four characters (``930`` becomes ``0930``); longer values are truncated."""
    return lpad(clean_text(text), 4, "0")


def to_int(text: Column) -> Column:
    """Parse decimal or scientific notation, rounding half away from zero; null on 32-bit overflow."""
    return _to_integral(text, "int", digits_that_fit=9)


def to_bigint(text: Column) -> Column:
    """Parse decimal or scientific notation, rounding half away from zero; null on 64-bit overflow."""
    return _to_integral(text, "bigint", digits_that_fit=18)


def to_double(text: Column) -> Column:
    """Parse decimal or scientific notation, infinity or NaN as a double."""
    return when(text.rlike(_NUMBER_OR_INFINITY), text.cast("double")).when(
        text.rlike(_NOT_A_NUMBER), float("nan")
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def _to_integral(text: Column, sql_type: str, digits_that_fit: int) -> Column:
    # Check the magnitude first: the decimal cast rounds exactly, but would take minutes on
    # 1e-99999999 and raise on 1e2147483647.
    magnitude = F.abs(text.cast("double"))
    rounded = when(magnitude < 0.25, 0).when(
        magnitude < 1e19, text.try_cast("decimal(20,0)").try_cast(sql_type)
    )
    is_plain_integer = text.rlike(rf"^\d{{1,{digits_that_fit}}}\z")
    return when(is_plain_integer, text.cast(sql_type)).when(
        text.rlike(_NUMBER), rounded
    )
