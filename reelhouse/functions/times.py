"""Epoch conversion and rounded means shared by the rating views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_to_timestamp(seconds) -> Column:
    """1970-01-01 00:00:00 plus ``seconds``, as a zone-free timestamp.

    NULL when the input is NULL or the result falls outside years 1 to 9999
    (millisecond values do).  Free of the session time zone.
    """
    s = _col(seconds)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
                  F.timestamp_add("SECOND", s, epoch))


def rounded_mean(x, digits: int = 2) -> Column:
    """Mean of the non-NULL values rounded half-up, NULL when there are none.

    Ratings are multiples of one half, so the double sum is exact and the
    correctly rounded quotient rounds like the exact mean.
    """
    return F.round(F.avg(_col(x)), digits)
