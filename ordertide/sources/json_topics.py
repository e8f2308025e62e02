"""JSON topic records (Kafka-shaped rows) as typed tables.

Records arrive as ``topic, kafka_partition, kafka_offset, kafka_ts,
record_key, record_value``.  Values are parsed with explicit schemas whose
fields are read as text and then cast, so quoted numbers are read as numbers
and anything unparsable becomes null.  A value that is not a JSON object is
unusable and goes to a quarantine output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

META = ["kafka_partition", "kafka_offset", "kafka_ts"]
_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def parse_object(text: Column, fields: list[str]) -> Column:
    """Parse a JSON object into a struct of text fields plus ``_corrupt``
    (non-null when the text is not a JSON object)."""
    schema = ", ".join(f"`{f}` string" for f in fields) + ", _corrupt string"
    return F.from_json(text, schema, _OPTS)


def valid(parsed: Column, text: Column) -> Column:
    return text.isNotNull() & parsed.isNotNull() & parsed["_corrupt"].isNull()


def topic(records: DataFrame, name: str) -> DataFrame:
    """Records of one topic; exact copies (same topic, partition and offset)
    once.  On a stream the source's checkpoint already delivers each offset
    once, so no unbounded de-duplication state is kept there."""
    t = records.where(F.col("topic") == name)
    return t if t.isStreaming else t.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


# ------------------------------------------------------------ order log
ORDER_LOG_TIME = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def ingest_order_log(records: DataFrame, name: str = "app.order_log"):
    """Typed order-log rows and the quarantined records.

    Rows: ``user_id, order_amount, log_ts`` plus the source position.  A
    record whose value is not a JSON object is quarantined and dropped; one
    whose ``log_ts`` does not parse is kept with a null time and also
    quarantined for inspection.
    """
    return parse_order_log(topic(records, name))


def parse_order_log(records: DataFrame):
    """``ingest_order_log`` for records of that topic which are known to be distinct."""
    p = records.withColumn("_p", parse_object(F.col("record_value"), ["user_id", "order_amount", "log_ts"]))
    ok = valid(F.col("_p"), F.col("record_value"))
    rows = p.where(ok).select(
        F.col("_p.user_id").alias("user_id"),
        F.col("_p.order_amount").try_cast("double").alias("order_amount"),
        F.try_to_timestamp(F.col("_p.log_ts"), F.lit(ORDER_LOG_TIME)).alias("log_ts"),
        *META)
    bad_time = F.try_to_timestamp(F.col("_p.log_ts"), F.lit(ORDER_LOG_TIME)).isNull()
    quarantine = p.where(~ok | bad_time).select(
        "topic", *META, "record_value",
        F.when(~ok, F.lit("invalid_json")).otherwise(F.lit("bad_log_ts")).alias("reason"))
    return rows, quarantine


# ----------------------------------------------------------- upsert log
UPSERT_FIELDS = [("shop_name", "string"), ("order_status", "bigint"), ("pay_amt", "decimal(12,2)")]


def upsert_records(records: DataFrame, name: str = "oms.upsert_order"):
    """Keyed records: ``order_code`` from the JSON key, the value's row (or
    null for a delete), and the position; plus rejected records."""
    t = topic(records, name)
    p = t.withColumn("_k", parse_object(F.col("record_key"), ["order_code"])).withColumn(
        "_v", parse_object(F.col("record_value"), [n for n, _ in UPSERT_FIELDS]))
    key_ok = valid(F.col("_k"), F.col("record_key")) & F.col("_k.order_code").isNotNull()
    is_delete = F.col("record_value").isNull()
    row = F.when(~is_delete & valid(F.col("_v"), F.col("record_value")), F.struct(
        F.col("_k.order_code").alias("order_code"),
        *[F.col("_v." + n).try_cast(t_).alias(n) for n, t_ in UPSERT_FIELDS]))
    good = p.where(key_ok).select(F.col("_k.order_code").alias("order_code"), is_delete.alias("is_delete"),
                                  row.alias("row"), *META)
    # A non-null value that is not a JSON object cannot be applied either way.
    good = good.where(F.col("is_delete") | F.col("row").isNotNull())
    rejects = p.where(~key_ok | (~is_delete & row.isNull())).select("topic", *META, "record_key", "record_value")
    return good, rejects


def latest_json_per_key(records: DataFrame, name: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Newest parsed value per ``order_code`` of one topic, by (kafka_ts,
    partition, offset); values that are null or not JSON objects are skipped."""
    t = topic(records, name)
    p = t.withColumn("_v", parse_object(F.col("record_value"), ["order_code"] + [n for n, _ in fields]))
    ok = p.where(valid(F.col("_v"), F.col("record_value")) & F.col("_v.order_code").isNotNull())
    row = F.struct(*[F.col("_v." + n).try_cast(t_).alias(n) for n, t_ in fields])
    return (ok.groupBy(F.col("_v.order_code").alias("order_code"))
            .agg(F.max_by(row, F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("r"))
            .select("order_code", "r.*"))
