"""Splitting of one CSV text line into fields, as a column expression.

Fields are separated by commas; a field may be enclosed in double quotes, with
inner quotes doubled. A line that does not follow these rules (a stray quote,
text after a closing quote) has no field list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: quoted with doubled inner quotes, or unquoted without commas and quotes.
# Possessive repeats keep no places to return to, so a field may have any length.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'

# A whole line, with a comma put in front so that every field follows a comma.
LINE_PATTERN = rf"^(?:,(?:{FIELD_PATTERN}))++\z"

# One field with the comma in front of it; group 1 is the field's raw text.
FIELD_MATCH_PATTERN = rf",({FIELD_PATTERN})"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """The raw field texts of a line, quotes included; null when malformed."""
    prefixed = F.concat(F.lit(","), line)
    return F.when(
        prefixed.rlike(LINE_PATTERN),
        F.regexp_extract_all(prefixed, F.lit(FIELD_MATCH_PATTERN), 1),
    )


def field_value(raw: Column) -> Column:
    """A raw field as a value: quoted text loses its quotes, empty unquoted is null."""
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.startswith('"'), inner).when(raw != "", raw)


def quote_field(value: Column) -> Column:
    """A text value as a CSV field: quoted when it holds a comma, a quote or a
    line break, starts or ends with a space, or is empty; null is an empty field."""
    needs_quotes = (
        value.rlike('[,"\r\n]') | value.startswith(" ") | value.endswith(" ") | (value == "")
    )
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(value)
