"""Name-based UUIDs (RFC 4122 version 5) computed as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The DNS namespace UUID 6ba7b810-9dad-11d1-80b4-00c04fd430c8, as 32 hex digits.
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def uuid5_dns(name: Column) -> Column:
    """UUIDv5 of the UTF-8 bytes of ``name`` in the DNS namespace.

    SHA-1 over namespace bytes + name bytes; keep 128 bits; set the version
    nibble to 5 and the variant bits to ``10``.  Null in, null out.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(DNS_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    ).alias("uuid5")


def cursor_id(value: Column, as_of: Column) -> Column:
    """Id of a cursor row: UUIDv5 of ``value-<as_of as yyyy-MM-dd HH:mm:ss+0000>``."""
    stamp = F.concat(F.date_format(as_of, "yyyy-MM-dd HH:mm:ss"), F.lit("+0000"))
    return uuid5_dns(F.concat(value, F.lit("-"), stamp))
