"""Event time and window arithmetic.

Event times travel as zoneless text ``yyyy/MM/dd HH:mm:ss.SSS`` meant as UTC.
Windows are tumbling, epoch-aligned and half-open ``[start, end)``; a window is
named by its end, formatted ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC. All of this is
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_SHAPE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}$"
_EVENT_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss.SSSX"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def event_time(text: Column) -> Column:
    """The instant named by ``text``, or NULL unless it is exactly the event-time
    format and a real date and time (no 30 February, no second 60)."""
    return F.when(text.rlike(EVENT_TIME_SHAPE), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(_EVENT_TIME_FORMAT)))


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP column."""
    return F.unix_millis(ts)


def window_end_ms(ms: Column, width_ms: int) -> Column:
    """End of the epoch-aligned tumbling window of ``width_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(width_ms)) + F.lit(width_ms)


def label_ms(ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC.

    A zoneless time's own text has nothing to do with the session time zone, while formatting it
    would go through that zone.
    """
    rest = F.pmod(ms, F.lit(1000))
    seconds = F.timestamp_add("MILLISECOND", ms - rest, F.expr(_EPOCH_NTZ)).cast("string")
    return F.concat(seconds, F.lit("."), F.lpad(rest.cast("string"), 3, "0"))
