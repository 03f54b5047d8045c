"""Typing of raw transaction text into fact-table values.

Unparsable values become null; nothing is trimmed or case-folded except the
label, whose spellings are compared case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: date, 'T' or a space, time, whole seconds.
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})\z"

# Accepted amount text: optional minus, digits, optionally one or two decimals.
AMOUNT_PATTERN = r"^-?\d+(\.\d{1,2})?\z"

# Label spellings, compared after lower-casing.
TRUE_LABELS = ["true", "1"]
FALSE_LABELS = ["false", "0"]

# Amounts must stay below this absolute value to fit DECIMAL(12,2).
AMOUNT_LIMIT = 10**10


def empty_to_null(text: Column) -> Column:
    """An empty string becomes null; any other text is kept exactly."""
    return F.nullif(text, F.lit(""))


# Positions (1-based start, length) of year, month, day, hour, minute and
# second in text that matches TIMESTAMP_PATTERN.
_TIMESTAMP_FIELDS = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]


def parse_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD[T ]HH:MM:SS`` naming a real date and time, as TIMESTAMP_NTZ.

    One regular-expression test; the fields then sit at fixed positions.
    """
    part = [F.substring(text, pos, length).try_cast("int") for pos, length in _TIMESTAMP_FIELDS]
    return F.when(text.rlike(TIMESTAMP_PATTERN) & (part[5] < 60), F.try_make_timestamp_ntz(*part))


def parse_amount(text: Column) -> Column:
    """Plain decimal text below 10^10 in absolute value, as DECIMAL(12,2)."""
    value = text.try_cast("decimal(38,2)")
    valid = text.rlike(AMOUNT_PATTERN) & (F.abs(value) < F.lit(AMOUNT_LIMIT))
    return F.when(valid, value.cast("decimal(12,2)"))


def amount_text_ok(text: Column) -> Column:
    """True when the text is a well-formed amount below the limit."""
    return parse_amount(text).isNotNull()


def parse_label(text: Column) -> Column:
    """true/false in any case, or 1/0, as a boolean; anything else null."""
    low = F.lower(text)
    return F.when(low.isin(TRUE_LABELS), F.lit(True)).when(low.isin(FALSE_LABELS), F.lit(False))
