"""Wall times as literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time(value: dt.datetime | str | None) -> Column:
    """A UTC wall time without zone; null for None.

    Passed as text: a ``datetime`` literal would be shifted by the time zone of
    the Python process.
    """
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")
