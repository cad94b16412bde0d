"""Mobile data traffic records and their five-minute KPIs.

The feed is a 36-field comma-separated record per data session. ``decode``
types it; the aggregates below compute per-bucket KPIs by area, radio type and
service group. All of them are built-in expressions and hash aggregates, so
partial aggregation runs before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callflow.functions.errors import apply_policy
from callflow.functions.text import number, split_literal
from callflow.functions.timefmt import floor_time, format_utc, parse_utc

# The 36 field names of the mobile data record, in field order 0-35.
FIELDS = [
    "create_time", "first_time", "end_time", "calling", "imsi", "user_ip",
    "imei", "mcc", "mnc", "lac", "rac", "cell_id",
    "sgsn_sg_ip", "ggsn_sg_ip", "sgsn_data_ip", "ggsn_data_ip", "apn", "rat",
    "service_type", "service_group", "up_packets", "down_packets", "up_bytes", "down_bytes",
    "up_speed", "down_speed", "trans_time", "is_end", "user_port", "proto_type",
    "dest_ip", "dest_port", "cdr_id", "service_type_sdk", "service_group_sdk", "is_http",
]
TIME_FIELDS = {"create_time", "first_time", "end_time"}
LONG_FIELDS = {"up_packets", "down_packets", "up_bytes", "down_bytes"}
DOUBLE_FIELDS = {"up_speed", "down_speed"}
TRANS_TIME_SCALE = 100000.0  # trans_time is recorded in units of 1/100,000 s
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
BUCKET_SECONDS = 300


def _fields(line: Column) -> Column:
    return split_literal(line, ",")


def _first_time(parts: Column, time_format: str) -> Column:
    return parse_utc(F.get(parts, 1), time_format)


def with_error(lines: DataFrame, line_col: str = "line", time_format: str = TIME_FORMAT) -> DataFrame:
    """Attach the split fields ``_f`` and an ``error`` reason (null for good lines)."""
    parts = _fields(F.col(line_col))
    df = lines.withColumn("_f", parts)
    first = _first_time(F.col("_f"), time_format)
    error = (
        F.when(F.col(line_col).isNull(), F.lit("null line"))
        .when(F.size("_f") < len(FIELDS), F.lit("too few fields"))
        .when(first.isNull(), F.lit("bad first_time"))
    )
    return df.withColumn("error", error)


def decode(lines: DataFrame, line_col: str = "line", time_format: str = TIME_FORMAT,
           bucket_seconds: int = BUCKET_SECONDS, keep: tuple[str, ...] = ("file_name", "line_no"),
           on_error: str = "drop") -> DataFrame:
    """Typed traffic records for the good lines, with ``bucket`` = first_time floored.

    Bytes and packets are bigint, speeds double, trans_time = field 26 / 100000;
    fields that are not numbers become null. ``on_error`` says what becomes of bad
    lines (see :mod:`callflow.functions.errors`); :func:`rejected` returns them alone.
    """
    df = apply_policy(with_error(lines, line_col, time_format), on_error)
    cols = [F.col(k) for k in (*keep, "error") if k in df.columns]
    for i, name in enumerate(FIELDS):
        raw = F.get(F.col("_f"), i)
        if name in TIME_FIELDS:
            value = _first_time(F.col("_f"), time_format) if name == "first_time" else parse_utc(raw, time_format)
        elif name in LONG_FIELDS:
            value = number(raw, "bigint")
        elif name in DOUBLE_FIELDS:
            value = number(raw, "double")
        elif name == "trans_time":
            value = number(raw, "double") / F.lit(TRANS_TIME_SCALE)
        else:
            value = raw
        cols.append(value.alias(name))
    out = df.select(*cols)
    return out.withColumn("bucket", floor_time("first_time", bucket_seconds))


def rejected(lines: DataFrame, line_col: str = "line", time_format: str = TIME_FORMAT) -> DataFrame:
    """The lines that :func:`decode` leaves out, with the reason."""
    return with_error(lines, line_col, time_format).where(F.col("error").isNotNull()).drop("_f")


def measures(lines: DataFrame, dims: dict[str, int], line_col: str = "line",
             bucket_seconds: int = BUCKET_SECONDS, extra: dict[str, Column] | None = None) -> DataFrame:
    """Only the columns the KPI aggregates need: bucket, chosen dims and the byte/time measures.

    Lighter than :func:`decode` -- the other 30 fields are never materialized.
    """
    df = with_error(lines, line_col).where(F.col("error").isNull())
    f = F.col("_f")
    cols = [floor_time(_first_time(f, TIME_FORMAT), bucket_seconds).alias("bucket")]
    cols += [F.get(f, i).alias(name) for name, i in dims.items()]
    cols += [
        number(F.get(f, 22), "bigint").alias("up"),
        number(F.get(f, 23), "bigint").alias("down"),
        number(F.get(f, 26), "double").alias("tt"),
    ]
    for name, expr in (extra or {}).items():
        cols.append(expr.alias(name))
    return df.select(*cols)


def rate_aggregate(m: DataFrame, keys: list[str]) -> DataFrame:
    g = m.groupBy(*keys).agg(
        F.sum("up").alias("up_bytes"),
        F.sum("down").alias("down_bytes"),
        F.sum("tt").alias("_tt"),
    )
    trans = (F.col("_tt") / F.lit(TRANS_TIME_SCALE))
    return g.select(
        *keys,
        "up_bytes",
        "down_bytes",
        trans.alias("trans_time"),
        (F.coalesce("up_bytes", F.lit(0)) + F.coalesce("down_bytes", F.lit(0))).alias("total_bytes"),
        F.try_divide(F.col("up_bytes"), F.when(trans != 0, trans)).alias("up_speed"),
        F.try_divide(F.col("down_bytes"), F.when(trans != 0, trans)).alias("down_speed"),
    )


def traffic_by_area(lines: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per (bucket, lac): byte sums, transfer time, total and ratio-of-sums speeds."""
    return rate_aggregate(measures(lines, {"lac": 9}, bucket_seconds=bucket_seconds), ["bucket", "lac"])


def traffic_by_radio_type(lines: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The same measures per (bucket, rat)."""
    return rate_aggregate(measures(lines, {"rat": 17}, bucket_seconds=bucket_seconds), ["bucket", "rat"])


def _service_base(lines: DataFrame, bucket_seconds: int) -> DataFrame:
    return measures(lines, {"lac": 9, "service_group": 19, "imsi": 4}, bucket_seconds=bucket_seconds)


def traffic_by_service(lines: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per (bucket, lac, service_group): bytes = sum(up) + sum(down), 0 when all are null."""
    m = measures(lines, {"lac": 9, "service_group": 19}, bucket_seconds=bucket_seconds)
    g = m.groupBy("bucket", "lac", "service_group").agg(F.sum("up").alias("u"), F.sum("down").alias("d"))
    return g.select("bucket", "lac", "service_group",
                    (F.coalesce("u", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("bytes"))


def _per_subscriber(lines: DataFrame, bucket_seconds: int) -> DataFrame:
    """Pre-aggregate to one row per (bucket, lac, group, imsi) before counting subscribers.

    Counting distinct subscribers this way is two plain hash aggregates (no
    Expand), and the first one collapses a hot subscriber's lines map-side.
    """
    m = _service_base(lines, bucket_seconds)
    sub = F.when(F.col("imsi") != "", F.col("imsi"))
    return m.groupBy("bucket", "lac", "service_group", sub.alias("sub")).agg(
        F.sum("up").alias("u"), F.sum("down").alias("d"))


def distinct_subscribers(lines: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Exact count of distinct non-empty IMSIs per (bucket, lac, service_group)."""
    m = _service_base(lines, bucket_seconds)
    sub = F.when(F.col("imsi") != "", F.col("imsi"))
    per = m.select("bucket", "lac", "service_group", sub.alias("sub")).distinct()
    return per.groupBy("bucket", "lac", "service_group").agg(F.count("sub").alias("subscribers"))


def service_traffic_share(lines: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Bytes, share of the bucket's bytes and distinct subscribers per (bucket, lac, group)."""
    per = _per_subscriber(lines, bucket_seconds)
    g = per.groupBy("bucket", "lac", "service_group").agg(
        F.sum("u").alias("u"), F.sum("d").alias("d"), F.count("sub").alias("subscribers"))
    g = g.select("bucket", "lac", "service_group",
                 (F.coalesce("u", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("bytes"), "subscribers")
    total = F.sum("bytes").over(Window.partitionBy("bucket"))
    return g.select("bucket", "lac", "service_group", "bytes",
                    F.try_divide(F.col("bytes").cast("double"), F.when(total != 0, total)).alias("share"),
                    "subscribers")


def configured_aggregate(lines: DataFrame, keys: list[tuple[str, int]],
                         long_field: tuple[str, int] = ("up_bytes", 22),
                         double_field: tuple[str, int] = ("trans_time", 26)) -> DataFrame:
    """Group by caller-chosen (name, field index) keys with a count, an integer sum and a double sum.

    Values that are not numbers are skipped; a sum is null when all are.
    """
    df = with_error(lines).where(F.col("error").isNull())
    f = F.col("_f")
    sel = [F.get(f, i).alias(name) for name, i in keys]
    sel += [number(F.get(f, long_field[1]), "bigint").alias("_l"),
            number(F.get(f, double_field[1]), "double").alias("_d")]
    names = [name for name, _ in keys]
    return df.select(*sel).groupBy(*names).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_l").alias(long_field[0]),
        F.sum("_d").alias(double_field[0]),
    )


def _fields_text(*parts: str | Column) -> Column:
    """Comma-joined texts; a null gives an empty field, so the others keep their places."""
    return F.concat_ws(",", *[F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("")) for p in parts])


def _cell(key: Column, value: Column) -> list[Column]:
    return [key.alias("row_key"), F.lit("f").alias("family"), F.lit("c").alias("qualifier"), value.alias("value")]


def area_kpi_cell() -> list[Column]:
    """An area KPI row's cell: key ``netLAC_<bucket>_<lac>``, value bucket,lac,up,down,time,down speed,up speed."""
    bucket = format_utc("bucket", "yyyy-MM-dd HH:mm")
    return _cell(F.concat(F.lit("netLAC_"), bucket, F.lit("_"), F.col("lac")),
                 _fields_text(bucket, "lac", "up_bytes", "down_bytes", "trans_time", "down_speed", "up_speed"))


def service_kpi_cell() -> list[Column]:
    """A service KPI row's cell: key ``busLAC_<bucket>_<lac>_<group>``, value bucket,lac+group,bytes,share,subscribers."""
    bucket = format_utc("bucket", "yyyy-MM-dd HH:mm")
    return _cell(F.concat(F.lit("busLAC_"), bucket, F.lit("_"), F.col("lac"), F.lit("_"), F.col("service_group")),
                 _fields_text(bucket, F.concat("lac", "service_group"), "bytes", "share", "subscribers"))


def area_kpi_cells(area: DataFrame) -> DataFrame:
    return area.select(*area_kpi_cell())


def service_kpi_cells(share: DataFrame) -> DataFrame:
    return share.select(*service_kpi_cell())


def busy_hours(lines: DataFrame) -> DataFrame:
    """Each area's hour with the most bytes on every day (the earliest of equals) and its share of the day's bytes.

    Hours are summed up first, so the choice is made among 24 rows for each area and day. Byte fields
    other than 1 to 18 digits count as 0.
    """
    df = with_error(lines).where(F.col("error").isNull())
    size = lambda i: F.when(F.get("_f", F.lit(i)).rlike("^[0-9]{1,18}$"), F.get("_f", F.lit(i)).cast("bigint")).otherwise(0)
    hours = df.select(F.substring(F.get("_f", F.lit(1)), 1, 10).cast("date").alias("day"), F.get("_f", F.lit(9)).alias("lac"),
                      floor_time(_first_time(F.col("_f"), TIME_FORMAT), 3600).alias("hour"), (size(22) + size(23)).alias("bytes")) \
        .groupBy("day", "lac", "hour").agg(F.sum("bytes").alias("bytes"))
    best = hours.groupBy("day", "lac").agg(F.min(F.struct((-F.col("bytes")).alias("less"), "hour")).alias("best"), F.sum("bytes").alias("day_bytes"))
    busy = -F.col("best.less")
    return best.select("day", "lac", F.col("best.hour").alias("busy_hour"), busy.alias("busy_bytes"), "day_bytes",
                       F.try_divide(busy.cast("double"), "day_bytes").alias("share"))
