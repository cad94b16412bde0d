"""Time expressions that do not depend on the session time zone.

Feeds carry wall-clock text in UTC or with an explicit offset. Parsing appends
an explicit ``+0000`` and formatting renders the UTC wall clock, so results are
the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text as UTC; null when the text does not match ``fmt``."""
    if fmt == "yyyy-MM-dd HH:mm:ss":
        # The cast parser is much cheaper than a pattern formatter; the pattern check keeps it strict.
        text = _col(c)
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                      F.concat(text, F.lit("Z")).try_cast("timestamp"))
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(fmt + " Z"))


def format_utc(ts: str | Column, fmt: str) -> Column:
    """Render a timestamp as UTC wall-clock text."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), fmt)


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC buckets)."""
    secs = F.unix_micros(_col(ts))
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(secs - F.pmod(secs, width))


def epoch_millis(ts: str | Column) -> Column:
    return F.unix_millis(_col(ts))
