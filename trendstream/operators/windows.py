"""Sliding and rolling window counts on the epoch-aligned slot grid.

A window of ``n`` slots ending at tick ``k`` covers slots ``k-n+1 .. k``.  We
count each (key, slot) pane once, then follow each key's sum as panes enter and
leave the window.  Counting panes first means each input row is touched once
whatever ``n`` is (``window()`` would copy every raw row ``n`` times), and the
partial aggregation before the shuffle collapses hot keys per task.

Zero rows: a key that leaves the window gets exactly one row with count 0 at
the first tick after it left.  A pane of slot ``k`` leaves at window ``k + n``,
and the sum falls to zero there only when nothing else of that key is in the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.functions.timeops import floor_div, slot_end, slot_of, slot_start, whole_seconds_between
from trendstream.operators.sequencing import nth_previous

# A key's sums are followed over so many window lengths in one piece.
BLOCK_WINDOWS = 100


def slots_for(length_seconds: int, slide_seconds: int, minimum: int = 2) -> int:
    """Number of slots of a window: ``length div slide`` (10 s by 3 s is 3 slots, really 9 s).

    Sliding windows need at least two slots; a plain slot counter needs one.
    """
    if slide_seconds <= 0 or length_seconds <= 0:
        raise ValueError("window length and slide must be positive")
    n = length_seconds // slide_seconds
    if n < minimum:
        raise ValueError(
            f"window of {length_seconds}s sliding by {slide_seconds}s has {n} slots; "
            f"at least {minimum} are required"
        )
    return n


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pane_counts(df: DataFrame, key: str, ts: str | Column, slide_seconds: int) -> DataFrame:
    """Rows per (key, slot) - the tumbling count.  Rows with a null time are skipped.

    Returns ``key, slot BIGINT, count BIGINT``.
    """
    t = _col(ts)
    return (
        df.where(t.isNotNull())
        .select(F.col(key), slot_of(t, slide_seconds).alias("slot"))
        .groupBy(key, "slot")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def window_sums(panes: DataFrame, key: str, n: int, with_expiry: bool) -> DataFrame:
    """Sum ``panes`` (key, slot, count) over ``n`` slots: ``tick, key, count`` for each window that holds the key.

    A pane raises the key's sum at its own slot and lowers it ``n`` slots later,
    and the sum holds from one change to the next.  A task so keeps two changes
    per pane, whatever ``n`` is.  Time is cut into blocks, so a frequent key
    spreads over tasks; a pane whose change falls into the next block counts there too.
    """
    width = BLOCK_WINDOWS * n
    slot, block, count = F.col("slot"), F.col("_block"), F.col("count")
    blocks = F.sequence(floor_div(slot, width), floor_div(slot + n, width))
    # Dealt to tasks before the changes are made, which are twice as many.
    dealt = panes.select(key, "slot", "count", F.explode(blocks).alias("_block")).repartition(key, "_block")
    rise = F.struct(F.greatest(slot, block * width).alias("tick"), count.alias("by"))
    fall = F.struct((slot + n).alias("tick"), (-count).alias("by"))
    both = F.when(floor_div(slot + n, width) == block, F.array(rise, fall)).otherwise(F.array(rise))
    changes = dealt.select(key, "_block", F.inline(both))
    own = Window.partitionBy(key, "_block").orderBy("tick")
    # Changes of one tick share their sum; only the last of them reaches up to the next tick.
    sums = changes.select(
        key,
        "tick",
        F.sum("by").over(own.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("count"),
        F.coalesce(F.lead("tick").over(own), (block + 1) * width).alias("_next"),
    ).where(F.col("_next") > F.col("tick"))
    last = F.when(count == 0, F.col("tick")).otherwise(F.col("_next") - 1)
    held = sums if with_expiry else sums.where(count > 0)
    return held.select(F.explode(F.sequence(F.col("tick"), last)).alias("tick"), key, "count")


def sliding_count(
    df: DataFrame,
    key: str,
    ts: str | Column,
    length_seconds: int,
    slide_seconds: int,
    with_expiry: bool = False,
) -> DataFrame:
    """Rows per key over the last ``n`` slots, reported at every slot end.

    Returns ``window_end TIMESTAMP, key, count BIGINT`` with one row per window
    holding the key.  With ``with_expiry`` a key also gets exactly one zero
    row at the first window end after it leaves, then nothing until it returns.
    """
    n = slots_for(length_seconds, slide_seconds)
    panes = pane_counts(df, key, ts, slide_seconds)
    sums = window_sums(panes, key, n, with_expiry)
    return sums.select(slot_end(F.col("tick"), slide_seconds).alias("window_end"), F.col(key), "count")


def rolling_count(
    df: DataFrame,
    key: str,
    ts: str | Column,
    length_seconds: int = 300,
    slide_seconds: int = 60,
    start: Column | None = None,
) -> DataFrame:
    """The rolling counter: sliding counts with expiry zeros and the actual window length.

    ``start`` is when counting began (a TIMESTAMP column or literal); by default
    the start of the slot holding the earliest counted row, found with a scalar
    subquery.  Rows before ``start`` are dropped.  ``actual_window_seconds`` is
    ``min(window_end - start, n * slide)``, shared by all keys of a window.
    Returns ``window_end, key, count, actual_window_seconds INT``.
    """
    n = slots_for(length_seconds, slide_seconds)
    t = _col(ts)
    timed = df.where(t.isNotNull())
    if start is None:
        first_slot = timed.select(F.min(slot_of(t, slide_seconds))).scalar()
        start = slot_start(first_slot, slide_seconds)
    else:
        timed = timed.where(t >= start)
    counts = sliding_count(timed, key, t, length_seconds, slide_seconds, with_expiry=True)
    actual = F.least(whole_seconds_between(F.col("window_end"), start), F.lit(n * slide_seconds))
    return counts.select("window_end", key, "count", actual.cast("int").alias("actual_window_seconds"))


def window_length_flags(windows: DataFrame, length_seconds: int) -> DataFrame:
    """Add ``flagged``: the window's actual length differs from the configured one.

    Catches warm-up windows, drift of uneven ticks and lengths that the slide
    does not divide.
    """
    return windows.withColumn(
        "flagged", F.col("actual_window_seconds") != F.lit(length_seconds)
    )


def nth_last_age(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    n: int = 3,
    start: Column | None = None,
) -> DataFrame:
    """Whole seconds since the oldest of the key's last ``n`` marks, at each mark.

    Each row is a mark; per key, rows are ordered by ``(ts, tiebreak)``.  The
    reference mark is the one ``n - 1`` rows earlier (the row itself when
    ``n = 1``), or ``start`` when fewer exist; ``start`` defaults to the
    earliest time.  Adds ``age_seconds INT``.  A hot key's rows spread over many
    tasks, also when they all fall into one second.
    """
    if n < 1:
        raise ValueError(f"the number of marks tracked must be at least 1, got {n}")
    timed = df.where(F.col(ts).isNotNull())
    if start is None:
        start = timed.select(F.min(ts)).scalar()
    marked = nth_previous(timed, [key], [ts, tiebreak], ts, n - 1, "_ref")
    age = whole_seconds_between(F.col(ts), F.coalesce(F.col("_ref"), start))
    return marked.withColumn("age_seconds", age).drop("_ref")
