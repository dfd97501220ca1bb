"""Row validation: which rows lack a required field, and why."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_error(required: Sequence[str]) -> Column:
    """True when any required column is NULL. Blank text counts as present."""
    return reduce(operator.or_, [F.col(c).isNull() for c in required])


def hold_reason(required: Sequence[str]) -> Column:
    """Each missing column followed by ``"; "``, in spec order; NULL on valid rows.

    For example ``"MemberID; ProviderID; "`` when both are missing.
    """
    parts = [F.when(F.col(c).isNull(), F.lit(f"{c}; ")) for c in required]
    return F.when(is_error(required), F.concat_ws("", *parts))
