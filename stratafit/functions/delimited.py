"""Column expressions for comma-separated lines, with no quote handling or whitespace trimming.

Spark's CSV parser is more lenient than this format: it reads ``+4`` and non-ASCII digits as
numbers and pads short lines. These expressions treat every character literally.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    octet_length,
    replace,
    size,
    split,
    substring_index,
    when,
)

SEPARATOR = ","
MISSING = "NA"
# Nine digits always fit in a 32-bit integer.
INTEGER_PATTERN = "-?[0-9]{1,9}"


def extract_field_range(line: Column, first: int, last: int) -> Column:
    """Return the substring spanning fields ``first`` through ``last`` (zero-based, inclusive).

    Only valid for lines that have a field at index ``last``. Slicing bytes is several times
    cheaper than splitting a wide line into all its fields.
    """
    prefix = substring_index(line, SEPARATOR, last + 1)
    return substring_index(prefix, SEPARATOR, first - last - 1) if first else prefix


def has_field_count(line: Column, n_fields: int) -> Column:
    """Return whether the line has exactly ``n_fields`` fields."""
    if n_fields == 1:
        return ~line.contains(SEPARATOR)
    prefix_length = octet_length(substring_index(line, SEPARATOR, n_fields - 1))
    last_field_length = octet_length(substring_index(line, SEPARATOR, -1))
    return prefix_length + len(SEPARATOR) + last_field_length == octet_length(line)


def to_number(text: Column) -> Column:
    """Parse an optional minus sign and 1-9 ASCII digits as an integer; otherwise return null."""
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.cast("int"))


def to_text(text: Column) -> Column:
    """Return the field unchanged, or null if it is empty or the missing-value marker."""
    return when(~text.isin(MISSING, ""), text)


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR. A trailing line terminator does not add an empty line."""
    lines = split(_replace_each(text, ["\r\n", "\r"], "\n"), "\n")
    has_trailing_empty = (text == "") | text.endswith("\n") | text.endswith("\r")
    return F.slice(lines, 1, size(lines) - has_trailing_empty.cast("int"))


def replace_delimiters(text: Column) -> Column:
    """Replace each field separator, CR and LF with a space."""
    return _replace_each(text, [SEPARATOR, "\r", "\n"], " ")


def join_fields(values: Sequence[Column], separator: str = SEPARATOR) -> Column:
    """Join values into a delimited string, replacing nulls with the missing-value marker."""
    missing = lit(MISSING)
    return concat_ws(
        separator, *(coalesce(value.cast("string"), missing) for value in values)
    )


def _replace_each(text: Column, substrings: Sequence[str], replacement: str) -> Column:
    for substring in substrings:
        text = replace(text, lit(substring), lit(replacement))
    return text
