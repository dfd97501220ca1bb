"""Lenient typing of landed text: bad values become NULL instead of failing the load.

Dates: the text, trimmed of spaces, must be a valid calendar date in one of the
entity's layouts (``yyyy-MM-dd``, ``yyyyMMdd``, ``M/d/yyyy``, ``yyyy/MM/dd`` or
``yyyy-MM-dd HH:mm:ss`` with the time dropped). Empty text, a bare year,
``2024-02-30`` and trailing junk give NULL.

Amounts: the trimmed text must be an optional sign and digits with an optional
point (or a point and digits). It is rounded half away from zero to the scale;
values that overflow the precision, exponents, currency signs, thousands
separators and empty text give NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.spec import DEFAULT_DATE_FORMATS

# Shape of a plain decimal number after trimming: sign, digits, optional point.
# ``\\z`` is the very end: ``$`` would let a final line break through.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Shape of each date layout, so a layout is only parsed when the text can match it.
_LAYOUT_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "yyyyMMdd": r"^[0-9]{8}\z",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z",
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z",
}

# For the known layouts, text of the right shape is rewritten to ISO
# ``yyyy-M-d`` and cast: the cast rejects impossible calendar dates exactly
# like the pattern parser does, without a formatter call per value.
_ISO_TEXT = {
    "yyyy-MM-dd": lambda t: t,
    "yyyyMMdd": lambda t: F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2)),
    "M/d/yyyy": lambda t: F.regexp_replace(t, r"^([0-9]+)/([0-9]+)/([0-9]+)$", "$3-$1-$2"),
    "yyyy/MM/dd": lambda t: F.translate(t, "/", "-"),
    "yyyy-MM-dd HH:mm:ss": lambda t: F.substring(t, 1, 10),
}


def _parse_layout(text: Column, fmt: str) -> Column:
    iso = _ISO_TEXT.get(fmt)
    if iso is not None:
        return iso(text).try_cast("date")
    if "H" in fmt:
        return F.to_date(F.try_to_timestamp(text, F.lit(fmt)))
    return F.try_to_date(text, fmt)


def safe_date(c: str | Column, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Typed date of a landed text field, or NULL.

    Each layout is guarded by a pattern of its shape, so a value is parsed at
    most once instead of failing through every layout.
    """
    text = F.trim(_col(c))
    expr = None
    for fmt in formats:
        parsed = _parse_layout(text, fmt)
        shape = _LAYOUT_SHAPES.get(fmt)
        cond = text.rlike(shape) if shape else parsed.isNotNull()
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr


def safe_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Typed decimal of a landed text field, or NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(f"decimal({precision},{scale})"))
