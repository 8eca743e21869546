"""UTF-8 decoding of raw message bytes, and digests of texts, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_text(value: Column) -> Column:
    """The bytes of ``value`` reinterpreted as a string, without checking them."""
    return value.cast("string")


def is_utf8(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8; NULL for a NULL value."""
    return F.is_valid_utf8(raw_text(value))


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each ill-formed sequence with U+FFFD.

    Well-formed text is returned exactly, a leading byte-order mark included.
    """
    return F.make_valid_utf8(raw_text(value))


def digest(text: Column) -> Column:
    """The first 16 bytes of the SHA-256 of ``text``: enough to tell any texts
    apart, and a quarter of what its hexadecimal form adds to a shuffle."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
