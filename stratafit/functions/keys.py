"""Column expressions for grouping keys: display labels, hashes and partition folder names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    isnull,
    length,
    lit,
    pmod,
    sha2,
    unix_micros,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from stratafit.functions.delimited import join_fields

LABEL_SEPARATOR = "-"
MICROS_PER_DAY = 86_400_000_000

# Spark's path escaping can triple a name's length, which must stay below the usual 255-byte limit.
_MAX_FOLDER_NAME = 80
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_DIGEST_MARKER = "~"


def key_label(columns: Sequence[str], separator: str = LABEL_SEPARATOR) -> Column:
    """Format a composite key as a label, such as ``ORD-SEA``.

    Labels are for display only. Different keys can share a label, so group by the key columns.
    """
    return join_fields([col(name) for name in columns], separator)


def key_hash(columns: Sequence[str]) -> Column:
    """Hash a composite key to 64 bits, distinguishing ``(null, "A")`` from ``("A", null)``."""
    return xxhash64(*(part for name in columns for part in (isnull(name), col(name))))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def to_folder_name(key: Column) -> Column:
    """Encode any non-null string key as a short ASCII folder name.

    Keys are URL-encoded, which leaves alphanumeric codes unchanged. Empty keys, very long keys
    and Spark's null partition marker cannot be used in a path, so their digest is used instead.
    """
    encoded = url_encode(key)
    is_valid_name = length(encoded).between(1, _MAX_FOLDER_NAME) & (key != _NULL_FOLDER)
    return when(is_valid_name, encoded).otherwise(
        concat(lit(_DIGEST_MARKER), sha2(key, 256))
    )


def from_folder_name(name: Column, fallback_key: Column) -> Column:
    """Decode a folder name to its key, or return ``fallback_key`` if the name is a digest."""
    return when(name.startswith(_DIGEST_MARKER), fallback_key).otherwise(
        url_decode(name)
    )
