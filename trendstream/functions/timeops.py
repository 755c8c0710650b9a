"""Column helpers for the epoch-aligned time grid.

All arithmetic is on integer microseconds, so slot boundaries are exact and
independent of the session time zone.  ``slot = floor(ts / S)`` counted from
the Unix epoch; a window that ends at tick ``k`` closes slot ``k`` and ends at
``(k + 1) * S``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(ts)


def floor_div(x: Column, m: int) -> Column:
    """Exact floor division of a BIGINT column by a positive integer."""
    return F.call_function("div", x - F.pmod(x, F.lit(m)), F.lit(m))


def slot_of(ts: Column, slide_seconds: int) -> Column:
    """Index of the ``slide_seconds`` slot holding ``ts``, counted from the epoch."""
    return floor_div(micros(ts), slide_seconds * MICROS)


def slot_start(slot: Column, slide_seconds: int) -> Column:
    """Start TIMESTAMP of a slot index."""
    return F.timestamp_micros(slot * F.lit(slide_seconds * MICROS))


def slot_end(slot: Column, slide_seconds: int) -> Column:
    """End TIMESTAMP (exclusive) of a slot index: the window end of that tick."""
    return F.timestamp_micros((slot + F.lit(1)) * F.lit(slide_seconds * MICROS))


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``floor((ms(later) - ms(earlier)) / 1000)`` with both times truncated to ms."""
    return floor_div(F.unix_millis(later) - F.unix_millis(earlier), 1000).cast("int")


def ntz_as_utc(ts: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant (TIMESTAMP).

    Built from the value's fields so the result does not depend on the
    session time zone.
    """
    return F.make_timestamp(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.minute(ts),
        F.date_part(F.lit("SECOND"), ts),
        F.lit("UTC"),
    )
