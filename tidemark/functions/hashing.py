"""Key and fingerprint expressions, all built from Spark built-in functions.

* ``alternate_key``: the 32-byte business key, SHA-256 over the UTF-16LE text
  ``<source system>~<natural key>``. The text is hashed as given: no trimming
  and no case folding, so ``C1`` and ``c1 `` are different keys.
* ``row_hash``: the 16-byte change fingerprint, MD5 over the UTF-8 text of the
  hashed columns joined by ``~`` with NULLs skipped. Dates render as
  ``yyyy-MM-dd`` and amounts with their two decimals.
* ``null_safe_hash``: an alternative fingerprint that cannot confuse a NULL
  moving between columns or a ``~`` inside a value, because every value is
  length-prefixed and NULL has its own marker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alternate_key(source_system: str | Column, natural_key: str | Column) -> Column:
    """SHA-256 (binary, 32 bytes) of UTF-16LE ``source_system~natural_key``."""
    text = F.concat_ws("~", _col(source_system), _col(natural_key))
    return F.unhex(F.sha2(F.encode(text, "UTF-16LE"), 256))


def canonical_key(natural_key: str | Column, source_system: str) -> Column:
    """The key a landed row gets: the loader's own source system and the natural key."""
    return alternate_key(F.lit(source_system), natural_key)


def hash_text(columns: Sequence[str | Column]) -> Column:
    """The text the default fingerprint hashes: values as text, ``~``-joined, NULLs skipped."""
    return F.concat_ws("~", *[_col(c).cast("string") for c in columns])


def row_hash(columns: Sequence[str | Column]) -> Column:
    """MD5 (binary, 16 bytes) of :func:`hash_text`."""
    return F.unhex(F.md5(hash_text(columns)))


def null_safe_hash(columns: Sequence[str | Column]) -> Column:
    """MD5 of an injective encoding: ``N`` for NULL, else ``V<length>:<text>`` per value."""
    parts = []
    for c in columns:
        s = _col(c).cast("string")
        parts.append(
            F.when(s.isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.length(s).cast("string"), F.lit(":"), s)
            )
        )
    return F.unhex(F.md5(F.concat(*parts)))


def fingerprint(columns: Sequence[str | Column], null_safe: bool = False) -> Column:
    """The change fingerprint an entity is configured for."""
    return null_safe_hash(columns) if null_safe else row_hash(columns)


def without_derived(value: str | Column, derived: Column) -> Column:
    """A binary value for storage or a shuffle: empty where it equals ``derived``, which follows from the row's other columns.

    Keys and fingerprints are random bytes, which do not compress; an empty value takes almost no room.
    """
    return F.when(_col(value).eqNullSafe(derived), F.lit(bytearray())).otherwise(_col(value))


def with_derived(value: str | Column, derived: Column) -> Column:
    """Undo :func:`without_derived`."""
    return F.when(F.length(_col(value)) == 0, derived).otherwise(_col(value))
