"""Column expressions that turn spreadsheet text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.config import EXPENSE_LABEL, INCOME_LABEL

# Every Unicode white-space character, including U+3000 and U+00A0.
_WS = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# Characters the ledger deletes from an amount before reading it: the letters
# of the "NT" currency prefix, the dollar sign, thousands separators and white space.
_AMOUNT_NOISE = "NT$," + _WS
# An ASCII decimal number with optional sign, point and exponent.
_ASCII_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain decimal number (sign, digits, point), as the key-value sheets hold them.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# year/month/day with '/' or '-', optional ' HH:MM' or ' HH:MM:SS'.
_DATE = r"^([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?\z"


def strip_ws(c: Column) -> Column:
    """Remove surrounding Unicode white space (``trim`` only removes U+0020)."""
    return F.btrim(c, F.lit(_WS))


def amount_text(c: Column) -> Column:
    return F.translate(c, _AMOUNT_NOISE, "")


def amount_ok(c: Column, cleaned: bool = False) -> Column:
    """True when the cleaned amount text is an ASCII number that fits the money type."""
    t = c if cleaned else amount_text(c)
    return F.coalesce(t.rlike(_ASCII_NUMBER) & _amount_value(t).isNotNull(), F.lit(False))


def _amount_value(t: Column) -> Column:
    return F.bround(t.try_cast("decimal(38,18)"), 2).try_cast("decimal(18,2)")


def parse_amount(c: Column, cleaned: bool = False) -> Column:
    """Money as decimal(18,2), rounded half-even to cents; unreadable text is 0.

    Only ASCII numbers are accepted: Spark's own casts would read full-width
    digits, ``12d`` or ``nan``, which a spreadsheet user never meant as money.
    ``cleaned`` says ``c`` already went through ``amount_text``.
    """
    t = c if cleaned else amount_text(c)
    value = F.when(t.rlike(_ASCII_NUMBER), _amount_value(t))
    return F.coalesce(value, F.lit(0).cast("decimal(18,2)"))


def ts_from_text(stripped: Column) -> Column:
    """Timestamp (without time zone) of a stripped date text; impossible dates give NULL.

    The pattern check runs first, so the cast only sees well-formed text and has to reject no more
    than impossible dates and times; a failed cast costs far more than a good one. The text names no
    time zone, and none plays a part. The whole expression is cheap and code-generated, so it costs
    little even where the optimizer copies it into a pushed-down filter.
    """
    return F.when(stripped.rlike(_DATE), F.translate(stripped, "/", "-").try_cast("timestamp_ntz"))


def parse_ts(c: Column) -> Column:
    """Lenient date-time parse of a typed date (surrounding white space removed first)."""
    return ts_from_text(strip_ws(c))


def clean_category(c: Column) -> Column:
    """Category without surrounding white space; NULL becomes ''."""
    return F.coalesce(strip_ws(c), F.lit(""))


def txn_kind(c: Column) -> Column:
    """'expense', 'income' or 'other' from the exact type label (no trimming)."""
    return F.when(c == EXPENSE_LABEL, "expense").when(c == INCOME_LABEL, "income").otherwise("other")


def plain_number(c: Column) -> Column:
    """A sheet cell read as a plain decimal number (no separators), else NULL."""
    return F.when(c.rlike(_PLAIN_NUMBER), c.try_cast("double"))


def sci_number(c: Column) -> Column:
    """A sheet cell read as a decimal number with optional exponent, else NULL."""
    return F.when(c.rlike(_ASCII_NUMBER), c.try_cast("double"))


def percent_number(c: Column) -> Column:
    """'27.7%' reads as 0.277; a plain number as itself; anything else NULL."""
    body = F.regexp_replace(c, "%$", "")
    value = plain_number(body)
    return F.when(c.endswith("%"), value / 100.0).otherwise(value)


def ntz_literal(value) -> Column:
    """A timestamp-without-time-zone literal from a datetime, date or text.

    Going through text keeps the wall-clock value whatever the Python or
    session time zone (a Python datetime literal is read in the local zone).
    """
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """A date literal from a date, datetime or text, independent of any time zone."""
    return F.lit(str(value)[:10]).cast("date")
