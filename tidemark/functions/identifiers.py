"""Identifiers as people mean them, whatever their spelling."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column) -> Column:
    """Text with a-z in upper case; other letters stay as they are."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def loose_id(column: str) -> Column:
    """An identifier without surrounding spaces and the case of A-Z."""
    return ascii_upper(F.trim(F.col(column)))
