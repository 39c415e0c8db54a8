"""Text-valued report fields: page normalisation, segments, frequency bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def page_of(url: Column) -> Column:
    """A URL cut before its first '?'; host, case and '#' fragment are kept."""
    return F.substring_index(url, "?", 1)


def loyalty_segment(session_number: Column, returning_label: str) -> Column:
    """'New' for the first session (number 1), else ``returning_label`` (NULL included)."""
    return F.when(session_number == 1, F.lit("New")).otherwise(F.lit(returning_label))


def frequency_band(ordinal: Column) -> Column:
    """'1' .. '9', then '10_over'."""
    return F.when(ordinal > 9, F.lit("10_over")).otherwise(ordinal.cast("string"))
