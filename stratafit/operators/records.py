"""Parse raw text in a ``line`` column into named, typed fields, and serialise it back.

A *record* is a non-header line whose field count matches the layout. Headers are identified by
their first field, so they are detected anywhere in a file.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    isnull,
    least,
    posexplode,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from stratafit.functions import delimited

HEADER = "header"
WRONG_WIDTH = "wrong_width"
BAD_NUMBER = "bad_number"
NO_LINE = "no_line"
VALID = "valid"


@dataclass(frozen=True)
class RecordLayout:
    """The ordered string and integer fields of a line, and the first field value of its header."""

    schema: StructType
    header_mark: str

    @property
    def names(self) -> list[str]:
        return self.schema.fieldNames()

    def is_text(self, name: str) -> bool:
        return isinstance(self.schema[name].dataType, StringType)

    def text(self, name: str) -> Column:
        """Extract the raw text of one field of a record."""
        position = self.names.index(name)
        return delimited.extract_field_range(col("line"), position, position)

    def is_header(self) -> Column:
        return self.text(self.names[0]) == self.header_mark

    def has_all_fields(self) -> Column:
        return delimited.has_field_count(col("line"), len(self.schema))

    def is_record(self) -> Column:
        return self.has_all_fields() & ~self.is_header()

    def status(self) -> Column:
        """Return ``valid`` or the rejection reason for each line.

        A record is valid if each of its integer fields is parseable or missing.
        """
        number_pattern = f"(?>{delimited.INTEGER_PATTERN}|{delimited.MISSING}|)"
        text_pattern = f"[^{delimited.SEPARATOR}]*+"
        pattern = delimited.SEPARATOR.join(
            text_pattern if self.is_text(n) else number_pattern for n in self.names
        )
        return (
            when(isnull("line"), NO_LINE)
            .when(self.is_header(), HEADER)
            .when(col("line").rlike(rf"\A{pattern}\z"), VALID)
            .when(self.has_all_fields(), BAD_NUMBER)
            .otherwise(WRONG_WIDTH)
        )


def with_fields(
    lines: DataFrame,
    layout: RecordLayout,
    literal: Sequence[str] = (),
    typed: Sequence[str] = (),
) -> DataFrame:
    """Add the selected fields as columns. Values are undefined for lines that are not records.

    ``literal`` fields keep their raw text. ``typed`` fields are cast to the layout's type and
    are null if missing or unparseable.
    """
    positions = {name: layout.names.index(name) for name in (*literal, *typed)}
    if not positions:
        return lines
    first = min(positions.values())
    last = max(positions.values())
    field_range = delimited.extract_field_range(col("line"), first, last)
    split_df = _evaluate_once(
        lines, {"_fields": split(field_range, delimited.SEPARATOR)}
    )
    values = {
        name: get("_fields", position - first) for name, position in positions.items()
    }
    for name in typed:
        convert = delimited.to_text if layout.is_text(name) else delimited.to_number
        values[name] = convert(values[name])
    return _evaluate_once(split_df, values).drop("_fields")


def filter_records(
    lines: DataFrame,
    layout: RecordLayout,
    literal: Sequence[str] = (),
    typed: Sequence[str] = (),
) -> DataFrame:
    """Filter the lines to records and add fields as in ``with_fields``."""
    return with_fields(lines.where(layout.is_record()), layout, literal, typed)


def parse(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add a ``status`` to every line, and parse valid lines into typed columns."""
    status_df = _evaluate_once(lines, {"status": layout.status()})
    raw_fields = when(col("status") == VALID, split("line", delimited.SEPARATOR))
    typed_fields = {
        field.name: _isolate_codegen(
            delimited.to_text(get("_fields", i)).cast(field.dataType)
        )
        for i, field in enumerate(layout.schema)
    }
    return (
        _evaluate_once(status_df, {"_fields": raw_fields})
        .withColumns(typed_fields)
        .drop("_fields")
    )


def explode_records(df: DataFrame, column: str, layout: RecordLayout) -> DataFrame:
    """Explode a multi-line text column into ``line_no`` and ``line``, with one row per record.

    ``line_no`` is 1-based and counts all lines of the text, including those that are not records.
    """
    other_cols = [name for name in df.columns if name != column]
    lines = posexplode(delimited.split_lines(col(column))).alias("line_no", "line")
    return (
        df.select(*other_cols, lines)
        .where(layout.is_record())
        .withColumn("line_no", col("line_no") + 1)
    )


def format_records(df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Serialise each row to a ``line``. Embedded delimiters become spaces to keep the field count."""
    values = [
        delimited.replace_delimiters(col(name)) if layout.is_text(name) else col(name)
        for name in layout.names
    ]
    return df.select(delimited.join_fields(values).alias("line"))


def _evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter on it, which would split a
    line again for each condition. Generator output is not inlined, so use a single-row generator.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(row)))


def _isolate_codegen(column: Column) -> Column:
    """Return the same value, referenced twice so that codegen compiles it into its own method.

    The JVM does not JIT-compile methods larger than 8 KB. A single method converting all fields
    of a wide record exceeds that limit and runs four times slower.
    """
    return least(column, column)
