"""Fixed-width billing records (CDRs) and delimited CDR messages.

A record is a line of bytes whose first two bytes are a type tag. The tag
selects a layout: a basic section (none for bills) followed by an extended
section. Each field is a byte slice decoded as GBK, padding kept; a character
cut by a field boundary becomes U+FFFD. Offsets are running sums of widths.

Decoding is one JVM-side ``transform`` over the chosen layout's (offset,
width) arrays, picked from a literal tag -> layout map, so the plan stays small
whatever the number of layouts and fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callflow.functions.errors import apply_policy
from callflow.functions.text import btrim_control, split_literal

CHARSET = "GBK"

# Section layouts: field name and width in bytes, in record order.
SECTIONS_TEXT = {
    "basic": """
EventFormatType:2 roll_flag:1 roll_count:2 file_id:10 exc_id:4 FileType:2 subno:64 IMSI:15 IMEI:15
start_time:14 special_flag:2 proc_time:14 event_id:20 Switch_flag:2 District:2 Brand:1 User_Type:2
Visit_Area:8 B_subno:32 Bill_type:2 ACCT_Mob:14 ACCT_Toll:14 ACCT_Inf:14 Mob_fee:8 Toll_fee:8 Inf_fee:8
Pay_mode:1 dis_id_1:32 dis_id_2:32 reserve:36 cbe_flag:1 period_flag:1 SubsID:14 A_pay_type:1 A_pay_subno:32
A_pay_switch_flag:2 A_pay_district:2 A_pay_brand:1 A_pay_user_type:2 A_AcctID:14 A_deducted:1
A_ACCT_BALANCE:12 A_ACCT_BALANCE_ID1:18 A_ACCT_BALANCE_AMT1:8 A_ACCT_BALANCE_ID2:18 A_ACCT_BALANCE_AMT2:8
A_ACCT_BALANCE_ID3:18 A_ACCT_BALANCE_AMT3:8 A_ACCT_BALANCE_ID4:18 A_ACCT_BALANCE_AMT4:8 B_pay_type:1
B_pay_subno:32 B_pay_switch_flag:2 B_pay_district:2 B_pay_brand:1 B_pay_user_type:2 B_AcctID:14 B_deducted:1
B_ACCT_BALANCE:12 B_ACCT_BALANCE_ID1:18 B_ACCT_BALANCE_AMT1:8 B_ACCT_BALANCE_ID2:18 B_ACCT_BALANCE_AMT2:8
B_ACCT_BALANCE_ID3:18 B_ACCT_BALANCE_AMT3:8
""",
    "legacy_basic": """
EventFormatType:2 roll_flag:1 roll_count:2 file_id:10 exc_id:4 FileType:2 subno:24 IMSI:15 IMEI:15
start_time:14 special_flag:2 proc_time:14 event_id:20 Switch_flag:2 District:2 Brand:1 User_Type:2
Visit_Area:8 B_subno:24 Bill_type:2 ACCT_Mob:14 ACCT_Toll:14 ACCT_Inf:14 Mob_fee:8 Toll_fee:8 Inf_fee:8
Pay_mode:1 dis_id_1:32 dis_id_2:32 reserve:36 cbe_flag:1 period_flag:1 SubsID:14 A_pay_type:1 A_pay_subno:24
A_pay_switch_flag:2 A_pay_district:2 A_pay_brand:1 A_pay_user_type:2 A_AcctID:14 A_deducted:1
A_ACCT_BALANCE:12 A_ACCT_BALANCE_ID1:18 A_ACCT_BALANCE_AMT1:8 A_ACCT_BALANCE_ID2:18 A_ACCT_BALANCE_AMT2:8
A_ACCT_BALANCE_ID3:18 A_ACCT_BALANCE_AMT3:8 A_ACCT_BALANCE_ID4:18 A_ACCT_BALANCE_AMT4:8 B_pay_type:1
B_pay_subno:24 B_pay_switch_flag:2 B_pay_district:2 B_pay_brand:1 B_pay_user_type:2 B_AcctID:14 B_deducted:1
B_ACCT_BALANCE:12 B_ACCT_BALANCE_ID1:18 B_ACCT_BALANCE_AMT1:8 B_ACCT_BALANCE_ID2:18 B_ACCT_BALANCE_AMT2:8
B_ACCT_BALANCE_ID3:18 B_ACCT_BALANCE_AMT3:8
""",
    "basic_group": """
EventFormatType:2 roll_flag:1 roll_count:2 file_id:10 exc_id:4 FileType:2 subno:24 IMSI:15 IMEI:15
start_time:14 group_flag_no:24 special_flag:2 proc_time:14 event_id:20 Switch_flag:2 District:2 Brand:1
User_Type:2 Visit_Area:8 B_subno:24 Bill_type:2 ACCT_Mob:14 ACCT_Toll:14 ACCT_Inf:14 Mob_fee:8 Toll_fee:8
Inf_fee:8 Pay_mode:1 dis_id:64 reserve:36 cbe_flag:1 period_flag:1 SubsID:14 A_pay_type:1 A_pay_subno:24
A_pay_switch_flag:2 A_pay_district:2 A_pay_brand:1 A_pay_user_type:2 A_AcctID:14 A_deducted:1
A_ACCT_BALANCE:12 A_ACCT_BALANCE_ID1:18 A_ACCT_BALANCE_AMT1:8 A_ACCT_BALANCE_ID2:18 A_ACCT_BALANCE_AMT2:8
A_ACCT_BALANCE_ID3:18 A_ACCT_BALANCE_AMT3:8 A_ACCT_BALANCE_ID4:18 A_ACCT_BALANCE_AMT4:8 B_pay_type:1
B_pay_subno:24 B_pay_switch_flag:2 B_pay_district:2 B_pay_brand:1 B_pay_user_type:2 B_AcctID:14 B_deducted:1
B_ACCT_BALANCE:12 B_ACCT_BALANCE_ID1:18 B_ACCT_BALANCE_AMT1:8 B_ACCT_BALANCE_ID2:18 B_ACCT_BALANCE_AMT2:8
B_ACCT_BALANCE_ID3:18 B_ACCT_BALANCE_AMT3:8
""",
    "voice": """
xd_type:1 bus_code:15 bus_type:2 subbus_type:2 rat_type:1 dis_code:32 direct_type:1 visit_switch_flag:2
roam_type:1 toll_type:1 carry_type:2 b_operator:2 b_switch_flag:2 b_brand:1 b_user_type:2 dis_dura:7
dis_fee:8 Reserve2:30 relation:2 duration:7 net_type:1 multi_call:1 call_type:2 call_flag:2 msisdnB:24
msisdnC:24 real_msisdn:24 msrn:11 msc_id:10 calling_lac:4 calling_cellid:8 called_lac:4 called_cellid:8
out_router:21 in_router:21 service_type:3 service_code:2 session_id:16 session_si:3 session_type:1 FCI:8
vpn_call_type:2 fee_one:8 fee_two:8 Reserve3:30
""",
    "voice_group": """
xd_type:1 bus_code:15 bus_type:2 subbus_type:2 rat_type:1 dis_code:32 direct_type:1 visit_switch_flag:2
roam_type:1 toll_type:1 carry_type:2 b_operator:2 b_switch_flag:2 b_brand:1 b_user_type:2 dis_dura:7
dis_fee:8 Reserve2:30 relation:2 duration:7 net_type:1 multi_call:1 call_type:2 call_flag:2 msisdnB:24
msisdnC:24 real_msisdn:24 msrn:11 msc_id:10 calling_lac:4 calling_cellid:8 called_lac:4 called_cellid:8
out_router:21 in_router:21 service_type:3 service_code:2 session_id:64 session_si:3 session_type:1 FCI:8
vpn_call_type:2 fee_one:8 fee_two:8 Reserve3:30
""",
    "sms": """
xd_type:1 bus_code:15 bus_type:2 subbus_type:2 rat_type:1 dis_code:32 direct_type:1 visit_switch_flag:2
roam_type:1 b_operator:2 b_switch_flag:2 b_brand:1 b_user_type:2 icp_stat:2 dis_dura:7 dis_fee:8 Reserve2:30
relation:2 msisdnB:24 real_msisdn:24 cdr_tag:2 srv_tag:2 direct_tag:1 vpmn_tag:1 sp_code:20 op_code:30
cdr_fee:8 chrg_type:2 duration:7 srv_type:10 channel_id:8 extend_one:2 extend_two:30 Reserve3:30
""",
    "sms_group": """
xd_type:1 bus_code:15 bus_type:2 subbus_type:2 rat_type:1 dis_code:32 direct_type:1 visit_switch_flag:2
roam_type:1 b_operator:2 b_switch_flag:2 b_brand:1 b_user_type:2 icp_stat:2 dis_dura:7 dis_fee:8 Reserve2:30
relation:2 msisdnB:24 real_msisdn:24 cdr_tag:2 srv_tag:2 direct_tag:1 vpmn_tag:1 sp_code:20 op_code:30
cdr_fee:8 chrg_type:2 duration:7 srv_type:10 channel_id:8 extend_one:2 extend_two:30 Reserve3:30
""",
    "gprs": """
xd_type:1 bus_code:15 bus_type:2 subbus_type:2 rat_type:1 dis_code:32 visit_switch_flag:2 roam_type:1
b_operator:2 dis_dura:12 dis_fee:8 Reserve2:30 apn_switch_flag:2 rg_code:10 dur_vol_flag:1 apn_type:1
top_flag_fee:1 charging_id:10 real_msisdn:24 apn_name_ni:64 ggsn_addr:32 sgsn_addr:32 duration:7 sequence:10
service_code:10 up_volume:11 down_volume:11 u_fee:8 net_type:1 visit_area_code:9 visited_carrier_cd:5
partial_typeid:1 Reserve3:30
""",
    "gprs_group": """
xd_type:1 bus_code:15 bus_type:2 subbus_type:2 rat_type:1 dis_code:32 visit_switch_flag:2 roam_type:1
b_operator:2 dis_dura:12 dis_fee:8 Reserve2:30 b_switch_flag:2 rg_code:10 dur_vol_flag:1 b_user_type:2
b_brand:1 top_flag_fee:1 charging_id:10 real_msisdn:24 apn_name_ni:64 ggsn_addr:32 sgsn_addr:32 duration:7
sequence:10 service_code:21 up_volume:11 down_volume:11 u_fee:8 net_type:1 visit_area_code:9
visited_carrier_cd:5 partial_typeid:1 Reserve3:30
""",
    "special": """
xd_type:1 bus_code:15 bus_type:2 subbus_type:2 rat_type:1 dis_code:32 direct_type:1 visit_switch_flag:2
roam_type:1 toll_type:1 carry_type:2 b_operator:2 b_switch_flag:2 b_brand:1 b_user_type:2 dis_dura:7
dis_fee:8 Reserve2:30 duration:7 msisdnA:24 msisdnB:24 msisdnC:24 real_msisdn:24 cdr_type:2 call_type:2
service_code:12 ServType:3 plan_mode:2 call_flag:1 roam_area:4 cdr_mob_fee:8 cdr_toll_fee:8 cdr_inf_fee:8
Reserve3:30
""",
    "wlan": """
xd_type:1 bus_code:15 bus_type:2 subbus_type:2 rat_type:1 dis_code:32 visit_switch_flag:2 roam_type:1
b_operator:2 dis_dura:7 dis_fee:8 Reserve2:30 area_id:9 dur_vol_flag:1 top_flag_fee:1 cdr_roam_type:2
real_msisdn:24 duration:7 up_volume:13 down_volume:13 hotspot_id:24 logic_port_no:64 cause_close:10
user_ip_type:1 user_ip:32 cooperator_no:30 basic_fee:8 Reserve3:30
""",
    "wlan_group": """
xd_type:1 bus_code:15 bus_type:2 subbus_type:2 rat_type:1 dis_code:32 visit_switch_flag:2 roam_type:1
b_operator:2 dis_dura:7 dis_fee:8 Reserve2:30 area_id:9 dur_vol_flag:1 top_flag_fee:1 cdr_roam_type:2
real_msisdn:24 duration:7 up_volume:13 down_volume:13 hotspot_id:24 logic_port_no:64 cause_close:10
user_ip_type:1 user_ip:32 cooperator_no:30 basic_fee:8 Reserve3:30
""",
    "fixed_bill": """
EventFormatType:2 roll_flag:1 roll_count:2 file_id:10 exc_id:4 subno:24 proc_time:14 Switch_flag:2 Brand:1
Bill_type:2 acctid:14 fee:12 acct_balance_b:12 Reserve:30 xd_type:1 Show_time:14 Begin_day:8 End_day:8
prodid:32 op_id:5 Reserve2:100
""",
    "other_bill": """
EventFormatType:2 roll_flag:1 roll_count:2 file_id:10 exc_id:4 subno:24 proc_time:14 Switch_flag:2 Brand:1
Bill_type:2 acctid:14 fee:12 acct_balance_b:12 Reserve:30 xd_type:1 bus_code:15 Show_time:14 Fee_type:4
pay_subno:24 pay_switch_flag:2 pay_brand:1 Dis_fee:1 Special_user:2 object:4 Special_subno:24 sp_code:20
multi_call:1 Reserve2:60
""",
}

# Tag -> (basic section or None, extended section, extended cell qualifier).
TAGS = {
    "01": ("basic", "voice", "CBE_voice"),
    "02": ("basic", "sms", "CBE_sms"),
    "03": ("basic", "gprs", "CBE_gprs"),
    "04": ("basic", "special", "CBE_special"),
    "05": ("basic", "wlan", "CBE_wlan"),
    "06": (None, "fixed_bill", "Fixed_Bill"),
    "07": (None, "other_bill", "Other_Bill"),
    "11": ("basic_group", "voice_group", "CBE_voice"),
    "12": ("basic_group", "sms_group", "CBE_sms"),
    "13": ("basic_group", "gprs_group", "CBE_gprs"),
    "15": ("basic_group", "wlan_group", "CBE_wlan"),
}
BILL_TAGS = ("06", "07")
CALLEE_TAGS = ("01", "02", "03", "04", "05")
COMMON_FIELDS = ["EventFormatType", "roll_flag", "roll_count", "file_id", "exc_id", "proc_time", "Switch_flag",
                 "Brand", "Bill_type"]
FAMILY = "Info"
# Byte windows of the caller and callee numbers used by the watch-list filter (0-based start, length).
CALLER_WINDOW = (21, 64)
CALLEE_WINDOW = (180, 32)


def section(name: str) -> list[tuple[str, int]]:
    return [(f.split(":")[0], int(f.split(":")[1])) for f in SECTIONS_TEXT[name].split()]


def layout(tag: str, legacy: bool = False) -> tuple[list[str], list[int], list[int], int, int]:
    """(names, offsets, widths, basic field count, total bytes) of a tag's layout."""
    basic, ext, _ = TAGS[tag]
    if legacy and basic == "basic":
        basic = "legacy_basic"
    fields = (section(basic) if basic else []) + section(ext)
    names, offs, widths, pos = [], [], [], 0
    for n, w in fields:
        names.append(n)
        offs.append(pos)
        widths.append(w)
        pos += w
    return names, offs, widths, len(section(basic)) if basic else 0, pos


def enable_charsets(spark: SparkSession) -> None:
    """Allow GBK in ``decode`` and replace malformed bytes with U+FFFD instead of failing."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


_LAYOUT_SCHEMA = ("tag string, names array<string>, offs array<int>, widths array<int>, n_basic int, total int, "
                  "ext_qualifier string, common_idx array<int>, caller_idx int, start_idx int, callee_idx int, "
                  "area_idx int")


def layout_table(spark: SparkSession, legacy: bool = False) -> DataFrame:
    """One row per tag: field names, offsets, widths and the positions of the key and Common fields.

    Eleven rows whatever the data, so it is broadcast to the decoders.
    """
    rows = []
    for tag, (_, _, qual) in TAGS.items():
        names, offs, widths, n_basic, total = layout(tag, legacy)
        pos = {n: i for i, n in enumerate(names)}
        common = COMMON_FIELDS + (["acct_balance_b"] if tag in BILL_TAGS else []) + ["xd_type"]
        start = "Show_time" if tag in BILL_TAGS else "start_time"
        callee = pos["B_subno"] if tag in CALLEE_TAGS else -1
        rows.append((tag, names, offs, widths, n_basic, total, qual, [pos[c] for c in common], pos["subno"],
                     pos[start], callee, pos["Switch_flag"]))
    return spark.createDataFrame(rows, _LAYOUT_SCHEMA)


def slice_text(record: Column, offset: int | Column, width: int | Column, charset: str = CHARSET) -> Column:
    """Decode the byte slice [offset, offset + width) of a record (shorter if the record ends)."""
    off = offset if isinstance(offset, Column) else F.lit(offset)
    w = width if isinstance(width, Column) else F.lit(width)
    return F.decode(F.substring(record, off + 1, w), charset)


def with_layout(records: DataFrame, record_col: str = "record", legacy: bool = False) -> DataFrame:
    """Attach ``tag``, the chosen layout ``_L`` and an ``error`` reason (null when decodable)."""
    spark = records.sparkSession
    enable_charsets(spark)
    rec = F.col(record_col)
    lay = layout_table(spark, legacy)
    lay = lay.select("tag", F.struct(*[c for c in lay.columns if c != "tag"]).alias("_L"))
    df = records.withColumn("tag", F.decode(F.substring(rec, 1, 2), "ISO-8859-1"))
    df = df.join(F.broadcast(lay), "tag", "left")
    err = (F.when(rec.isNull(), F.lit("null record"))
           .when(F.col("_L").isNull(), F.concat(F.lit("unknown tag "), F.col("tag")))
           .when(F.octet_length(rec) < F.col("_L.total"),
                 F.format_string("short record: %d of %d bytes", F.octet_length(rec), F.col("_L.total"))))
    return df.withColumn("error", err)


def decoded_values(record_col: str = "record") -> Column:
    """All field texts of the chosen layout, in order."""
    rec = F.col(record_col)
    return F.transform(F.arrays_zip(F.col("_L.offs").alias("o"), F.col("_L.widths").alias("w")),
                       lambda x: slice_text(rec, x["o"], x["w"]))


def decode_values(records: DataFrame, record_col: str = "record", legacy: bool = False,
                  keep: Sequence[str] = ("file_name", "line_no"), on_error: str = "drop") -> DataFrame:
    """Decodable records with ``tag``, the layout ``_L`` and ``_values`` (field texts in layout order).

    ``on_error`` says what becomes of the others (see :mod:`callflow.functions.errors`).
    """
    df = apply_policy(with_layout(records, record_col, legacy), on_error)
    kept = ["error"] if "error" in df.columns else []
    return df.select(*keep, "tag", "_L", decoded_values(record_col).alias("_values"), *kept)


def read_fields(records: DataFrame, names: Sequence[str], record_col: str = "record", legacy: bool = False) -> DataFrame:
    """``tag`` and the named fields of each decodable record, trimmed; null where its layout lacks a field.

    Only these fields are cut from the record and decoded.
    """
    spark = records.sparkSession
    enable_charsets(spark)
    rows = []
    for tag in TAGS:
        found, offs, widths, _, total = layout(tag, legacy)
        rows.append((tag, total, *[(offs[found.index(n)], widths[found.index(n)]) if n in found else None for n in names]))
    places = spark.createDataFrame(rows, "tag string, _total int, " + ", ".join(f"_{n} struct<o:int,w:int>" for n in names))
    tagged = records.select(record_col).withColumn("tag", F.decode(F.substring(record_col, 1, 2), "ISO-8859-1"))
    known = tagged.join(F.broadcast(places), "tag").where(F.octet_length(record_col) >= F.col("_total"))  # eleven rows
    return known.select("tag", *[
        F.when(F.col(f"_{n}").isNotNull(), btrim_control(slice_text(F.col(record_col), F.col(f"_{n}.o"), F.col(f"_{n}.w")))).alias(n)
        for n in names])


def monthly_usage(records: DataFrame) -> DataFrame:
    """Each subscriber's month: records, talk time, messages, data volume, charges and different people called.

    People called are counted by an aggregate over (subscriber, month, number) before the one over (subscriber, month). Numbers
    are digits with an optional minus; anything else counts as 0.
    """
    fees, volumes = ["Mob_fee", "Toll_fee", "Inf_fee", "fee"], ["up_volume", "down_volume"]
    df = read_fields(records, ["subno", "start_time", "Show_time", "B_subno", "duration", *volumes, *fees])
    value = lambda c: F.when(F.col(c).rlike("^-?[0-9]+$"), F.col(c).cast("bigint")).otherwise(0)
    of = lambda *tags: F.col("tag").isin(*tags)
    amounts = {"records": F.lit(1), "voice_seconds": F.when(of("01", "11"), value("duration")).otherwise(0),
               "messages": of("02", "12").cast("bigint"), "data_volume": F.when(of("03", "13"), value(volumes[0]) + value(volumes[1])).otherwise(0),
               "charges": value("Mob_fee") + value("Toll_fee") + value("Inf_fee") + value("fee")}  # bills have ``fee`` alone
    month = F.substring(F.coalesce("Show_time", "start_time"), 1, 6)
    df = df.select(F.col("subno").alias("subscriber"), month.alias("month"),
                   F.when(of("01", "11") & (F.col("B_subno") != ""), F.col("B_subno")).alias("contact"),
                   *[v.cast("bigint").alias(k) for k, v in amounts.items()]) \
        .where((F.col("subscriber") != "") & F.col("month").rlike("^[0-9]{6}$"))
    sums = [F.sum(k).alias(k) for k in amounts]
    return df.groupBy("subscriber", "month", "contact").agg(*sums).groupBy("subscriber", "month").agg(*sums, F.count("contact").alias("contacts"))


def call_pairs(lines: DataFrame, record_col: str = "record") -> DataFrame:
    """(src, dst) of every call, message and session in older-layout files, cut straight from the record's bytes.

    Header lines, bills, records that end before the callee and records without a caller or callee are left out.
    """
    enable_charsets(lines.sparkSession)
    names, offs, widths, _, _ = layout("01", legacy=True)
    number = {n: (offs[names.index(n)], widths[names.index(n)]) for n in ("subno", "B_subno")}
    cut = lambda n: btrim_control(slice_text(F.col(record_col), *number[n]))
    tag = F.decode(F.substring(record_col, 1, 2), "ISO-8859-1")
    used = (F.col("line_no") > 0) & tag.isin(*CALLEE_TAGS) & (F.octet_length(record_col) >= sum(number["B_subno"]))
    return lines.where(used).select(cut("subno").alias("src"), cut("B_subno").alias("dst")).where((F.col("src") != "") & (F.col("dst") != ""))


def decode(records: DataFrame, record_col: str = "record", legacy: bool = False,
           keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Decodable records as ``tag`` and ``fields`` (field name -> text)."""
    df = decode_values(records, record_col, legacy, keep)
    return df.select(*keep, "tag", F.map_from_arrays(F.col("_L.names"), F.col("_values")).alias("fields"))


def rejected(records: DataFrame, record_col: str = "record", legacy: bool = False) -> DataFrame:
    """Records that cannot be decoded, with the reason."""
    return with_layout(records, record_col, legacy).where(F.col("error").isNotNull()).drop("_L")


def line_offsets(lines: DataFrame, record_col: str = "record", newline_bytes: int = 1) -> DataFrame:
    """Add ``byte_offset``: total bytes of the earlier lines of the same file, each plus its newline.

    One window per file; files are the unit of upload, so a partition holds one
    file's lines.
    """
    w = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    size = F.octet_length(F.col(record_col)) + F.lit(newline_bytes)
    return lines.withColumn("byte_offset", F.coalesce(F.sum(size).over(w), F.lit(0)).cast("bigint"))


def with_offsets(chosen: DataFrame, lines: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``byte_offset`` to some of ``lines``; of the others only the length is read and moved."""
    w = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.select("file_name", "line_no", (F.octet_length(record_col) + 1).alias("size"))
    offsets = sizes.select("file_name", "line_no", F.coalesce(F.sum("size").over(w), F.lit(0)).cast("bigint").alias("byte_offset"))
    return chosen.join(offsets, ["file_name", "line_no"])


def keyed(decoded: DataFrame) -> DataFrame:
    """Add ``caller``, ``start`` and ``callee`` (empty for tags without one), padding kept.

    Takes the output of :func:`decode_values`; positions come from the layout row.
    """
    v = F.col("_values")
    return decoded.withColumn("caller", F.get(v, F.col("_L.caller_idx"))) \
        .withColumn("start", F.get(v, F.col("_L.start_idx"))) \
        .withColumn("callee", F.when(F.col("_L.callee_idx") >= 0, F.get(v, F.col("_L.callee_idx"))).otherwise(F.lit("")))


def to_cells(decoded_with_offsets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cells of each decoded record in family ``Info`` under caller|start|callee|tag|file|offset.

    Cells: EventFormatType (the tag), Area (Switch_flag), CBE_Basic (basic
    section, absent for bills), the tag's extended section and Common. Takes the
    output of :func:`decode_values` with ``byte_offset`` kept.
    """
    df = keyed(decoded_with_offsets)
    v = F.col("_values")
    n_basic = F.col("_L.n_basic")
    row_key = F.concat_ws("|", "caller", "start", "callee", "tag", "file_name",
                          F.format_string("%09d", F.col("byte_offset")))
    basic = F.concat_ws("|", F.slice(v, F.lit(1), n_basic))
    ext = F.concat_ws("|", F.slice(v, n_basic + 1, F.size(v) - n_basic))
    common = F.concat_ws("|", F.transform(F.col("_L.common_idx"), lambda i: F.get(v, i)))
    items = F.array(
        F.struct(F.lit("EventFormatType").alias("q"), F.col("tag").alias("v")),
        F.struct(F.lit("Area").alias("q"), F.get(v, F.col("_L.area_idx")).alias("v")),
        F.when(n_basic > 0, F.struct(F.lit("CBE_Basic").alias("q"), basic.alias("v"))),
        F.struct(F.col("_L.ext_qualifier").alias("q"), ext.alias("v")),
        F.struct(F.lit("Common").alias("q"), common.alias("v")),
    )
    out = df.select(*keep, row_key.alias("row_key"), F.explode(F.filter(items, lambda x: x.isNotNull())).alias("_c"))
    return out.select(*keep, "row_key", F.lit(FAMILY).alias("family"), F.col("_c.q").alias("qualifier"),
                      F.col("_c.v").alias("value"))


def month_table(file_name: str | Column, prefix: str = "cdr_") -> Column:
    """``prefix + yyyymm`` from the sixth dot-separated part of the file name, null unless six digits."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    part = F.split_part(c, F.lit("."), F.lit(6))
    return F.when(part.rlike(r"^\d{6}$"), F.concat(F.lit(prefix), part))


def file_id(file_name: str | Column) -> Column:
    """Third dot-separated part of the file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.split_part(c, F.lit("."), F.lit(3))


def trimmed_window(record: Column, start: int, length: int) -> Column:
    """Bytes [start, start + length) as text, trimmed of characters up to U+0020 at both ends."""
    return btrim_control(F.decode(F.substring(record, start + 1, length), "ISO-8859-1"))


def number_filter(records: DataFrame, numbers: DataFrame, record_col: str = "record",
                  number_col: str = "number") -> DataFrame:
    """Raw records whose caller or callee window equals a listed number.

    The list is deduplicated and joined twice (caller, callee) with equality
    keys, never with an OR condition; Spark broadcasts it if it is small.
    """
    nums = numbers.select(F.col(number_col).alias("_n")).distinct()
    rec = F.col(record_col)
    df = records.withColumn("_caller", trimmed_window(rec, *CALLER_WINDOW)) \
        .withColumn("_callee", trimmed_window(rec, *CALLEE_WINDOW))
    a = nums.select(F.col("_n").alias("_a"), F.lit(True).alias("_hit_a"))
    b = nums.select(F.col("_n").alias("_b"), F.lit(True).alias("_hit_b"))
    j = df.join(a, df["_caller"] == a["_a"], "left").join(b, df["_callee"] == b["_b"], "left")
    return j.where(F.col("_hit_a").isNotNull() | F.col("_hit_b").isNotNull()) \
        .drop("_caller", "_callee", "_a", "_b", "_hit_a", "_hit_b")


def delimited_filter(messages: DataFrame, numbers: DataFrame, value_col: str = "msg_value",
                     key_col: str = "msg_key", delimiter: str = "&", number_col: str = "number") -> DataFrame:
    """Delimited CDR messages to listed callees (field 24), re-keyed as f4 & f12 f13 & message key.

    A null message key gives an empty last key part.
    """
    nums = numbers.select(F.col(number_col).alias("_n")).distinct()
    f = split_literal(F.col(value_col), delimiter)
    df = messages.where(F.col(value_col).isNotNull()).withColumn("_f", f).where(F.size("_f") >= 25)
    df = df.withColumn("_callee", F.get(F.col("_f"), 24))
    j = df.join(nums, df["_callee"] == nums["_n"], "left_semi")
    row_key = F.concat(F.get(F.col("_f"), 4), F.lit(delimiter), F.get(F.col("_f"), 12), F.get(F.col("_f"), 13),
                       F.lit(delimiter), F.coalesce(F.col(key_col), F.lit("")))
    return j.withColumn("row_key", row_key).drop("_f", "_callee")


def duplicate_sequence(decoded: DataFrame) -> DataFrame:
    """Number accepted records (output of :func:`decode_values`) per file and within consecutive
    runs of equal (caller, start).

    row_key = caller|start|run index (4 digits)|file id|seq_no (9 digits).
    """
    df = keyed(decoded)
    w = Window.partitionBy("file_name").orderBy("line_no")
    prev = F.lag(F.struct("caller", "start")).over(w)
    df = df.withColumn("seq_no", (F.row_number().over(w) - 1).cast("bigint")) \
        .withColumn("_brk", F.when(prev.isNull() | (prev != F.struct("caller", "start")), 1).otherwise(0))
    df = df.withColumn("_run", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run_index = (F.row_number().over(Window.partitionBy("file_name", "_run").orderBy("line_no")) - 1).cast("int")
    df = df.withColumn("run_index", run_index)
    key = F.concat_ws("|", "caller", "start", F.format_string("%04d", F.col("run_index")), file_id("file_name"),
                      F.format_string("%09d", F.col("seq_no")))
    return df.select("file_name", "line_no", "seq_no", "run_index", key.alias("row_key"))


def decode_legacy(lines: DataFrame, record_col: str = "record", header_lines: int = 1) -> DataFrame:
    """Older-layout files: skip each file's header line(s), decode with 24-byte numbers, add the file id.

    ``line_no`` is the 0-based position in the file, so the header is a plain
    filter and needs no window.
    """
    body = lines.where(F.col("line_no") >= header_lines)
    out = decode(body, record_col, legacy=True)
    return out.select("file_name", "line_no", file_id("file_name").alias("file_id"), "tag", "fields")
