"""Column expressions: keys, fingerprints, lenient casts and validation."""

from tidemark.functions.casting import safe_date, safe_decimal
from tidemark.functions.hashing import (
    alternate_key,
    canonical_key,
    fingerprint,
    null_safe_hash,
    row_hash,
)
from tidemark.functions.validation import hold_reason, is_error

__all__ = [
    "alternate_key",
    "canonical_key",
    "fingerprint",
    "hold_reason",
    "is_error",
    "null_safe_hash",
    "row_hash",
    "safe_date",
    "safe_decimal",
]
