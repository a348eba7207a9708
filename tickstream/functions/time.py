"""Epoch numbers to instants and back, with the rounding the feed clients use.

Producers stamp messages with ``datetime.timestamp()``: fractional epoch seconds
(crypto) or that number times 1000 (stock). Reading a stamp back rounds the
fraction half-to-even to the microsecond, the way Python's datetime does, while
Spark's ``timestamp_seconds`` truncates. The price table keeps milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid epoch seconds: 0001-01-01T00:00:00Z inclusive to 10000-01-01T00:00:00Z exclusive.
MIN_EPOCH_SECONDS = -62135596800
END_EPOCH_SECONDS = 253402300800


def epoch_in_range(seconds: Column) -> Column:
    """True when a double number of epoch seconds lies in years 1 to 9999."""
    return (seconds >= F.lit(float(MIN_EPOCH_SECONDS))) & (
        seconds < F.lit(float(END_EPOCH_SECONDS))
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (double) to a timestamp, rounded half-even to the microsecond.

    The whole part is taken toward zero and the fraction, scaled by 1e6 in double
    arithmetic, is rounded half-to-even, which is what Python's
    ``datetime.fromtimestamp`` does. Out-of-range or non-finite input gives NULL.
    """
    whole = F.when(seconds >= 0, F.floor(seconds)).otherwise(F.ceil(seconds))
    micros_part = F.bround((seconds - whole) * F.lit(1e6), 0).cast("long")
    micros = whole * F.lit(1000000) + micros_part
    return F.when(epoch_in_range(seconds), F.timestamp_micros(micros))


def cut_to_millis(ts: Column) -> Column:
    """Truncate a timestamp to whole milliseconds, as the price table stores it."""
    return F.date_trunc("millisecond", ts)


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as fractional epoch seconds (double), exact to the microsecond."""
    return F.unix_micros(ts).cast("double") / F.lit(1e6)


def epoch_millis(ts: Column) -> Column:
    """A timestamp as fractional epoch milliseconds: epoch seconds times 1000 in doubles."""
    return epoch_seconds(ts) * F.lit(1000.0)


def stamp_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.ffffff`` in the session zone (UTC), without zone."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
