"""JSON upsert envelopes: validation and flattening.

An envelope is ``{"upsert": {"table": T, "cf": F, "kvs": [{"key": K, "values": {q: v}}]}}``.
Messages are parsed once into Spark's VARIANT type, which keeps JSON types, so a
number where a string is required, or an object where a value is expected,
rejects the message. Validation runs before anything is exploded: one bad
entry rejects the whole message. A number's value is its JSON text (``1.50``,
``1e5``), so values are read from a second form of the message whose numbers
are quoted. All of it is JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 18 fields of a hotel registration record, in order.
HOTEL_COLUMNS = [
    "LKDJBM", "QYJBQYMC", "LKDJXM", "XBDM", "LKDJCSRQ", "GJDM", "RYLXDM", "MZDM", "ZJLXDM",
    "LKDJZJHM", "DZQHDM", "LKDJZJXZ", "LKDJRZSJ", "LKDJRZFH", "LKDJCSSJ", "LKDJTFSJ", "GABMDM",
    "GABM_CLASS_LINK_MIXED_BM",
]
#: A bare number and what stands before it, strings included; each match begins where the last one ended.
BARE_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'
MESSAGE_KEYS = ["topic", "kpartition", "koffset"]


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(v: Column) -> Column:
    return F.coalesce(_type(v) == F.lit("STRING"), F.lit(False))


def _is_object(v: Column) -> Column:
    # A shallow cast: only objects become maps, without walking the whole value.
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def _is_scalar_text(v: Column) -> Column:
    """A string or a number."""
    t = _type(v)
    return F.coalesce(t.isin("STRING", "BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
                      | t.startswith("DECIMAL"), F.lit(False))


def parse(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``_u`` (the ``upsert`` member), ``_kvs`` (entries as variants), ``_texts`` (the same entries with
    numbers as text) and envelope checks."""
    v = F.try_parse_json(F.col(value_col))
    df = messages.withColumn("_v", v)
    u = F.variant_get(F.col("_v"), "$.upsert", "variant")
    df = df.withColumn("_u", u)
    ok = (
        F.col("_v").isNotNull() & _is_object(F.col("_v")) & _is_object(F.col("_u"))
        & _is_string(F.variant_get(F.col("_u"), "$.table", "variant"))
        & _is_string(F.variant_get(F.col("_u"), "$.cf", "variant"))
        & _is_array(F.variant_get(F.col("_u"), "$.kvs", "variant"))
    )
    kvs = F.when(ok, F.variant_get(F.col("_u"), "$.kvs", "array<variant>"))
    quoted = F.try_parse_json(F.regexp_replace(F.col(value_col), BARE_NUMBER, '$1"$2"'))
    return df.withColumn("_ok", ok).withColumn("_kvs", kvs) \
        .withColumn("_texts", F.when(ok, F.variant_get(quoted, "$.upsert.kvs", "array<variant>")))


def _entry_values(e: Column) -> Column:
    return F.variant_get(e, "$.values", "variant")


def _valid_cell_entry(e: Column) -> Column:
    vals = _entry_values(e)
    members = F.variant_get(vals, "$", "map<string,variant>")
    members_ok = F.forall(F.map_values(members), lambda m: m.isNull() | F.coalesce(_type(m) == "VOID", F.lit(False))
                          | _is_scalar_text(m))
    return _is_object(e) & _is_string(F.variant_get(e, "$.key", "variant")) & _is_object(vals) \
        & F.coalesce(members_ok, F.lit(False))


def _valid_row_entry(e: Column, columns: Sequence[str]) -> Column:
    vals = _entry_values(e)
    checks = _is_object(e) & _is_object(vals)
    for c in columns:
        checks = checks & _is_scalar_text(F.variant_get(vals, "$." + _path(c), "variant"))
    return checks


def _path(name: str) -> str:
    return name if name.replace("_", "").isalnum() else '["' + name.replace('"', '\\"') + '"]'


def validate_cells(parsed: DataFrame) -> DataFrame:
    """Mark each message ``valid`` when its envelope and every entry can become cells."""
    entries_ok = F.forall(F.col("_kvs"), _valid_cell_entry)
    return parsed.withColumn("valid", F.col("_ok") & F.coalesce(entries_ok, F.lit(False)))


def upsert_cells(messages: DataFrame, keep: Sequence[str] = ("topic", "kpartition", "koffset", "msg_time"),
                 value_col: str = "msg_value") -> DataFrame:
    """One row per cell of each valid message: kv_index, table_name, row_key, family, qualifier, value.

    Members holding JSON null give no cell. Invalid messages give nothing; see
    :func:`rejected_messages`.
    """
    keep = [k for k in keep if k in messages.columns]
    v = validate_cells(parse(messages, value_col)).where("valid")
    table = F.variant_get(F.col("_u"), "$.table", "string")
    family = F.variant_get(F.col("_u"), "$.cf", "string")
    entries = v.select(*keep, table.alias("table_name"), family.alias("family"),
                       F.posexplode("_texts").alias("kv_index", "_e"))
    members = F.variant_get(_entry_values(F.col("_e")), "$", "map<string,variant>")
    cells = entries.select(*keep, "kv_index", "table_name",
                           F.variant_get(F.col("_e"), "$.key", "string").alias("row_key"), "family",
                           F.posexplode(members).alias("_pos", "qualifier", "_m"))
    cells = cells.where(F.col("_m").isNotNull() & ~F.coalesce(_type(F.col("_m")) == "VOID", F.lit(False)))
    return cells.select(*keep, F.col("kv_index").cast("int"), "table_name", "row_key", "family", "qualifier",
                        F.variant_get(F.col("_m"), "$", "string").alias("value"), F.col("_pos").alias("value_index"))


def upsert_rows(messages: DataFrame, columns: Sequence[str] = HOTEL_COLUMNS,
                keep: Sequence[str] = ("topic", "kpartition", "koffset", "msg_time"),
                value_col: str = "msg_value") -> DataFrame:
    """One row per entry of each valid message, with the configured string columns.

    A message is valid when every entry's ``values`` holds every column as a
    string or number; ``key`` and extra members are ignored.
    """
    keep = [k for k in keep if k in messages.columns]
    parsed = parse(messages, value_col)
    entries_ok = F.forall(F.col("_kvs"), lambda e: _valid_row_entry(e, columns))
    v = parsed.where(F.col("_ok") & F.coalesce(entries_ok, F.lit(False)))
    table = F.variant_get(F.col("_u"), "$.table", "string")
    entries = v.select(*keep, table.alias("table_name"), F.posexplode("_texts").alias("kv_index", "_e"))
    vals = _entry_values(F.col("_e"))
    return entries.select(*keep, F.col("kv_index").cast("int"), "table_name",
                          *[F.variant_get(vals, "$." + _path(c), "string").alias(c) for c in columns])


def rejected_messages(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Messages whose envelope cannot become cells."""
    v = validate_cells(parse(messages, value_col))
    return v.where(~F.col("valid")).drop("_v", "_u", "_kvs", "_texts", "_ok", "valid")


def rejected_count(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """A one-row count of rejected messages."""
    return rejected_messages(messages, value_col).agg(F.count(F.lit(1)).alias("rejected"))
