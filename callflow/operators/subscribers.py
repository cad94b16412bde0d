"""Reports that follow each subscriber through the traffic feed: moves between areas, traffic by tariff plan.

Both look back from a record to an earlier one of the same subscriber. A single SIM may own a large share of
the feed, so the look back happens inside hours of a subscriber; what the hours before left behind
is one small row for each hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callflow.functions.timefmt import parse_utc
from callflow.operators.traffic import with_error

HOUR_MS = 3_600_000


def _field(i: int) -> Column:
    return F.get("_f", F.lit(i))


def _records(lines: DataFrame, **columns: Column) -> DataFrame:
    """Good lines as UTC ``day``, ``at`` (epoch milliseconds), ``hour`` (number since the epoch) and the given columns."""
    at = F.unix_millis(parse_utc(_field(1)))
    return with_error(lines).where(F.col("error").isNull()).select(
        F.substring(_field(1), 1, 10).cast("date").alias("day"), at.alias("at"), F.floor(at / HOUR_MS).alias("hour"),
        *[c.alias(name) for name, c in columns.items()])


def area_moves(lines: DataFrame) -> DataFrame:
    """Moves between location areas by day: (day, from_lac, to_lac, moves, subscribers).

    A move is two successive records of an imsi in different areas, however far apart; it counts on the later one's
    day. Records of equal time follow each other by file and line. Records without imsi or area are left out.
    """
    seen = _records(lines, file_name=F.col("file_name"), line_no=F.col("line_no"), imsi=_field(4), lac=_field(9)) \
        .where("imsi != '' AND lac != ''")
    order = ["at", "file_name", "line_no"]
    inside = seen.withColumn("from_lac", F.lag("lac").over(Window.partitionBy("imsi", "hour").orderBy(*order)))
    place = F.struct(*order, "day", "lac")
    hours = seen.groupBy("imsi", "hour").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .withColumn("from_lac", F.lag("last.lac").over(Window.partitionBy("imsi").orderBy("hour")))
    moves = inside.select("day", "from_lac", F.col("lac").alias("to_lac"), "imsi") \
        .union(hours.select("first.day", "from_lac", "first.lac", "imsi")).where("from_lac != to_lac")
    return moves.groupBy("day", "from_lac", "to_lac", "imsi").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("day", "from_lac", "to_lac").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("subscribers"))


def plan_versions(cells: DataFrame, changes: DataFrame, table: str = "subscriber_profile") -> DataFrame:
    """Every plan a subscriber had: (number, at, seq, plan); of equal times the greatest ``seq`` holds, null for stored cells."""
    plan = (F.col("family") == "info") & (F.col("qualifier") == "plan") & F.col("ts").isNotNull() & F.col("value").isNotNull()
    value = F.col("value").cast("string").alias("plan")
    stored = cells.where(plan).select(F.col("row_key").alias("number"), F.col("ts").alias("at"), F.lit(None).cast("bigint").alias("seq"), value)
    put = (F.col("op") == "put") & (F.col("target_table") == table)
    return stored.union(changes.where(plan & put).select("row_key", "ts", "seq", value))


def traffic_by_plan(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Traffic by day and the plan that the caller had at that moment: (day, plan, subscribers, lines, bytes).

    ``plan`` is null for records before a number's first plan and for numbers without one. Byte fields other than 1 to 18
    digits count as 0; records without a number count as lines, not as a subscriber.
    """
    size = lambda i: F.when(_field(i).rlike("^[0-9]{1,18}$"), _field(i).cast("bigint")).otherwise(0)
    records = _records(lines, number=_field(3), bytes=size(22) + size(23))
    known = versions.withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    events = known.select("number", "hour", "at", "seq", "plan", F.lit(False).alias("is_record")).unionByName(
        records.withColumn("is_record", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("number", "hour").orderBy("at", "is_record", F.asc_nulls_first("seq")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = events.withColumn("plan", F.last("plan", ignorenulls=True).over(so_far)).where("is_record") \
        .groupBy("number", "hour", "day", "plan").agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"))
    # hours in which no plan came before the record take the last plan of the hours before
    ends = known.groupBy("number", "hour").agg(F.max(F.struct("at", F.coalesce("seq", F.lit(-(1 << 63))).alias("seq"), "plan")).alias("last"))
    hours = ends.select("number", "hour", F.col("last.plan").alias("left")).unionByName(
        sums.where("plan IS NULL"), allowMissingColumns=True)
    before = Window.partitionBy("number").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    late = hours.withColumn("plan", F.last("left", ignorenulls=True).over(before)).where("lines IS NOT NULL")
    columns = ["number", "day", "plan", "lines", "bytes"]
    return sums.where("plan IS NOT NULL").select(*columns).union(late.select(*columns)) \
        .groupBy("day", "plan", "number").agg(F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes")) \
        .groupBy("day", "plan").agg(F.count_if(F.col("number") != "").alias("subscribers"), F.sum("lines").alias("lines"),
                                    F.sum("bytes").alias("bytes"))
