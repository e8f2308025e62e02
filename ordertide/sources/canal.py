"""Decoding database change messages (Canal JSON) into typed changelogs.

A message carries ``type`` (INSERT, UPDATE, DELETE or a DDL type), ``data``
(an array of row objects, every value JSON text or null) and, for updates,
``old``: a parallel array holding only the changed columns' previous values.
A key present in ``old`` with a null value means the column *was* null; an
absent key means the column did not change.  Parsing both arrays as
``map<string,string>`` keeps that distinction.

Ordering columns are carried on every output row: ``kafka_partition``,
``kafka_offset`` and ``elem_pos`` (position in ``data``).  All changes of one
row key are assumed to live on one topic partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row columns of the two replicated tables, as (name, Spark type).
ORDER_COLUMNS = [
    ("order_code", "string"), ("shop_code", "string"), ("shop_name", "string"),
    ("shop_order_id", "string"), ("storehouse_name", "string"), ("buyer_nick", "string"),
    ("province", "string"), ("city", "string"), ("order_type", "int"),
    ("order_status", "int"), ("order_pay_amt", "decimal(20,2)"),
    ("order_received_amt", "decimal(20,2)"), ("create_time", "timestamp"),
    ("update_time", "timestamp"),
]
STATUS_COLUMNS = [
    ("status_id", "bigint"), ("order_code", "string"), ("order_type", "int"),
    ("order_status", "int"), ("handle_type", "int"), ("pay_time", "timestamp"),
]
ORDER_TABLE = "ec_oms_order"
STATUS_TABLE = "ec_oms_order_status"

# Explicit schema of the message envelope; unknown fields are ignored and a
# malformed payload lands in ``_corrupt``.
MESSAGE_SCHEMA = (
    "data array<map<string,string>>, old array<map<string,string>>, type string, "
    "table string, database string, isDdl boolean, es bigint, ts bigint, _corrupt string"
)
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
ROW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CHANGE_TYPES = ("INSERT", "UPDATE", "DELETE")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Attach the parsed envelope as column ``msg``; the raw columns stay."""
    return messages.withColumn("msg", F.from_json("payload", MESSAGE_SCHEMA, _PARSE_OPTIONS))


def typed_value(text: Column, spark_type: str) -> Column:
    """Convert one JSON text value to its column type; failures become null."""
    if spark_type == "string":
        return text
    if spark_type == "timestamp":
        return F.try_to_timestamp(text, F.lit(ROW_TIME_FORMAT))
    return text.try_cast(spark_type)


def image_columns(columns, new: Column, old: Column | None = None, use_old: Column | None = None):
    """Typed row columns from a ``data`` element, optionally overlaid by ``old``.

    When ``use_old`` is true a column present in ``old`` (even with null) takes
    its value from there; absent columns keep the ``data`` value.
    """
    out = []
    for name, typ in columns:
        raw = new[name]
        if old is not None:
            raw = F.when(use_old & F.coalesce(F.map_contains_key(old, F.lit(name)), F.lit(False)),
                         old[name]).otherwise(raw)
        out.append(typed_value(raw, typ).alias(name))
    return out


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not valid JSON, with their position."""
    return (parse_messages(messages)
            .where(F.col("msg._corrupt").isNotNull())
            .select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "payload"))


def _elements(messages: DataFrame, table, with_hash: bool) -> DataFrame:
    """One row per data element of valid, non-DDL change messages of
    ``table`` (a name or a list of names), tagged with the table."""
    tables = [table] if isinstance(table, str) else list(table)
    # The validity test sits inside the generator rather than in a filter, so
    # the payload is parsed once per message (a filter on the parsed struct
    # would be pushed below the projection and re-parse for each conjunct).
    usable = (F.col("msg._corrupt").isNull()
              & F.col("msg.table").isin(*tables)
              & F.col("msg.type").isin(*CHANGE_TYPES)
              & ~F.coalesce(F.col("msg.isDdl"), F.lit(False)))
    extra = [F.sha2("payload", 256).alias("payload_hash")] if with_hash else []
    return parse_messages(messages).select(
        "topic", "kafka_partition", "kafka_offset",
        F.col("msg.table").alias("tbl"),
        F.col("msg.type").alias("type"),
        F.timestamp_millis(F.col("msg.es")).alias("commit_ts"),
        F.col("msg.old").alias("old_rows"),
        F.posexplode(F.when(usable, F.col("msg.data"))).alias("elem_pos", "elem"),
        *extra)


def change_rows(messages: DataFrame, table: str, columns) -> DataFrame:
    """Typed changelog of one table, with a message's exact copies repeated.

    INSERT gives ``+I``, DELETE ``-D``; an UPDATE element gives ``-U`` with the
    previous row (the element overlaid with ``old`` at the same position) and
    ``+U`` with the element.
    """
    elems = _elements(messages, table, with_hash=False)
    ops = (F.when(F.col("type") == "UPDATE", F.array(F.lit("-U"), F.lit("+U")))
           .when(F.col("type") == "INSERT", F.array(F.lit("+I")))
           .otherwise(F.array(F.lit("-D"))))
    exploded = elems.select("*", F.explode(ops).alias("op"))
    old_elem = F.element_at(F.col("old_rows"), F.col("elem_pos") + 1)
    return exploded.select(
        *image_columns(columns, F.col("elem"), old_elem, F.col("op") == "-U"),
        "op", "kafka_partition", "kafka_offset",
        F.col("elem_pos").cast("int").alias("elem_pos"), "commit_ts", "topic")


def decode_changes(messages: DataFrame, table: str, columns) -> DataFrame:
    """``change_rows`` with exact copies of a message (same topic, partition
    and offset) read once; redeliveries under new offsets are kept."""
    return (change_rows(messages, table, columns)
            .dropDuplicates(["topic", "kafka_partition", "kafka_offset", "elem_pos", "op"])
            .drop("topic"))


def change_firsts(messages: DataFrame, table: str, columns, key: str, also: Sequence[str] = ()) -> DataFrame:
    """First occurrence of every distinct change: one row per (key, topic,
    partition, payload hash, element position) with its image and first
    offset.  Redeliveries collapse onto their first occurrence.  Rows from
    several batches of messages can be merged with ``merge_firsts``."""
    return multi_change_firsts(messages, {table: (columns, key)}, also).drop("tbl")


def multi_change_firsts(messages: DataFrame, specs: dict, also: Sequence[str] = ()) -> DataFrame:
    """``change_firsts`` for several tables from one parse of the messages.

    ``specs`` maps a table name to ``(columns, key)``.  The image carries the
    union of all tables' columns (absent ones are null) and the key is kept
    as text, so one aggregation serves every table; select a table's rows
    with ``tbl``.  ``also`` names message columns to carry in the image.
    """
    elems = _elements(messages, list(specs), with_hash=True)
    union_cols: dict = {}
    for cols, _ in specs.values():
        for n, t in cols:
            union_cols.setdefault(n, t)
    image = F.struct(
        F.when(F.col("type") == "DELETE", F.lit("-D")).otherwise(F.lit("+")).alias("op"),
        F.col("tbl").alias("tbl"), *also,
        *image_columns(list(union_cols.items()), F.col("elem")))
    key = None
    for tbl, (cols, k) in specs.items():
        typed = F.col("elem")[k].try_cast(dict(cols)[k]).cast("string")
        key = F.when(F.col("tbl") == tbl, typed) if key is None else key.when(F.col("tbl") == tbl, typed)
    changes = elems.select(
        "tbl", key.alias("_key"), "topic", "kafka_partition", "kafka_offset", "elem_pos", "payload_hash",
        image.alias("img"))
    return (changes.where(F.col("_key").isNotNull())
            .groupBy("tbl", "_key", "topic", "kafka_partition", "payload_hash", "elem_pos")
            .agg(F.min_by("img", "kafka_offset").alias("img"),
                 F.min("kafka_offset").alias("first_offset")))


def merge_firsts(firsts: DataFrame) -> DataFrame:
    """Merge first-occurrence rows computed over different message batches."""
    return (firsts.groupBy("_key", "topic", "kafka_partition", "payload_hash", "elem_pos")
            .agg(F.min_by("img", "first_offset").alias("img"),
                 F.min("first_offset").alias("first_offset")))


def current_from_firsts(firsts: DataFrame, columns) -> DataFrame:
    """Each key's last distinct change by (partition, first offset, element
    position); keys whose last change is a delete have no row."""
    last = (firsts.groupBy("_key")
            .agg(F.max_by("img", F.struct("kafka_partition", "first_offset", "elem_pos")).alias("img")))
    return last.where(F.col("img.op") != "-D").select(*[F.col("img." + c) for c, _ in columns])


def current_rows(messages: DataFrame, table: str, columns, key: str) -> DataFrame:
    """Present contents of a table rebuilt from its change messages.

    A message repeating an earlier message's payload on the same topic and
    partition is a redelivery and is ignored.  Redeliveries are collapsed onto
    the first occurrence of their payload, then each key keeps its last change
    by (partition, first offset, element position); a key whose last change is
    a delete has no row.  Both steps are hash aggregates, so many changes of
    one key are reduced map-side before they are shuffled.
    """
    return current_tables(messages, {table: (columns, key)})[table]


def current_tables(messages: DataFrame, specs: dict) -> dict:
    """Current rows of several tables from one parse of the messages.

    Every table's result is a filter over the same aggregation, so when the
    results are used together Spark computes the shared exchange once."""
    firsts = multi_change_firsts(messages, specs)
    last = (firsts.groupBy("tbl", "_key")
            .agg(F.max_by("img", F.struct("kafka_partition", "first_offset", "elem_pos")).alias("img")))
    live = last.where(F.col("img.op") != "-D")
    # Split on the table tag inside the aggregated image: a filter on the
    # grouping column would be pushed below the aggregation and give each
    # table its own scan and parse.
    return {tbl: live.where(F.col("img.tbl") == tbl).select(*[F.col("img." + c) for c, _ in cols])
            for tbl, (cols, _) in specs.items()}


def redelivery_free(messages: DataFrame) -> DataFrame:
    """Messages that are not redeliveries, once each.

    A message is a redelivery when an earlier offset on the same topic and
    partition carries exactly the same payload text.  Exact copies (same topic,
    partition and offset) collapse to one row.  Invalid and DDL payloads are
    kept unless repeated.

    First offsets are found from hashes alone, and messages are then looked up
    by their offset.  Only messages stored in several copies are sorted whole.
    """
    keyed = messages.withColumn("payload_hash", F.sha2("payload", 256))
    payload = ["topic", "kafka_partition", "payload_hash"]
    first = (keyed.groupBy(*payload, "kafka_offset").agg(F.count("*").alias("copies"))
             .groupBy(*payload).agg(F.min("kafka_offset").alias("kafka_offset"),
                                    F.min_by("copies", "kafka_offset").alias("copies")))

    def found(copies: Column) -> DataFrame:
        # The hash join keeps the short rows in memory and lets the messages pass unsorted.
        m, f = keyed.alias("m"), first.where(copies).hint("shuffle_hash").alias("f")
        same = [F.col(f"m.{c}").eqNullSafe(F.col(f"f.{c}")) for c in [*payload, "kafka_offset"]]
        return m.join(f, same, "left_semi")

    copied = (found(F.col("copies") > 1).groupBy(*payload, "kafka_offset")
              .agg(F.any_value(F.struct(*messages.columns)).alias("message")).select("message.*"))
    return found(F.col("copies") == 1).select(*messages.columns).unionByName(copied)
