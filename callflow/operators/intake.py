"""Taking in raw file feeds: each record is checked once, bad ones are set aside, and files are summed up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callflow.functions.text import split_literal
from callflow.operators import cdr, traffic
from callflow.operators.sessions import LOG_TIME_FORMAT
from callflow.sources.tables import IN_PROGRESS_SUFFIX


def _with(reason: Callable[[Column], Column]) -> Callable[[DataFrame], DataFrame]:
    return lambda lines: lines.withColumn("error", F.when(F.col("line").isNull(), "null line").otherwise(reason(F.col("line"))))


def _log_error(line: Column) -> Column:
    time = F.try_to_timestamp(F.regexp_extract(line, r"\[([^\]]*)\]", 1), F.lit(LOG_TIME_FORMAT))
    return F.when(time.isNull(), "no readable time in brackets")


def _call_error(line: Column) -> Column:
    ends = split_literal(line, ",")
    return F.when((F.size(ends) < 2) | (F.get(ends, 0) == "") | (F.get(ends, 1) == ""), "caller or callee missing")


def _hotel_error(line: Column) -> Column:
    return F.when(F.size(split_literal(line, "|")) < 16, "fewer than 16 fields")


#: How each feed's records are marked with ``error``.
CHECKS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "traffic_feed": lambda lines: traffic.with_error(lines).drop("_f"),
    "web_log": _with(_log_error),
    "call_lines": _with(_call_error),
    "hotel_lines": _with(_hotel_error),
    "boss_cdr": lambda records: cdr.with_layout(records).drop("_L", "tag"),
}


def check_feed(records: DataFrame, feed: str) -> DataFrame:
    """(feed, file_name, line_no, error, record) of each record; the record itself only for bad ones."""
    payload = "record" if feed == "boss_cdr" else "line"
    marked = CHECKS[feed](records.select("file_name", "line_no", payload))
    bad = F.when(F.col("error").isNotNull(), F.col(payload).cast("binary"))
    return marked.select(F.lit(feed).alias("feed"), "file_name", "line_no", "error", bad.alias("record"))


def file_report(checked: DataFrame) -> DataFrame:
    """Good and bad records of each file, and its first bad line."""
    bad = F.col("error").isNotNull()
    counts = checked.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~bad).alias("good"), F.count_if(bad).alias("bad"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"))
    return counts.select("feed", "file_name", F.col("file_name").endswith(IN_PROGRESS_SUFFIX).alias("partial"), "records", "good", "bad",
                         "first_bad_line")
