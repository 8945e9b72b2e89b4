"""Traffic log rows as topic messages: JSON encoding, decoding and quarantine.

Transport is kept apart from encoding. Messages are DataFrames with the columns
of a topic dump (``topic, kafka_partition, kafka_offset, kafka_ts, msg_key,
payload``); ``from_kafka_records`` adapts the records of Spark's Kafka source, and
``publish`` writes to Kafka when the connector is on the classpath, or to a
folder of JSON message files otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.columns import epoch_micros, parse_log_time, seconds_between
from roadflow.schemas import LOG_FIELDS, MEASURE_COLUMNS

TOPIC = "traffic-events"
ALERTS_TOPIC = "traffic-alerts"
AGGREGATES_TOPIC = "traffic-aggregated"


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the topic-dump layout."""
    return records.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def read_topic_stream(spark, bootstrap_servers: str, topic: str = TOPIC, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from the earliest offset, in the topic-dump layout
    (needs Spark's Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return from_kafka_records(reader.load())


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the nine decoded log fields and ``bad`` to every message.

    A message is bad when its payload is null, is not a JSON object, or has no
    timestamp of the form ``yyyy-MM-dd HH:mm:ss``. A field that is absent, null
    or not a JSON number decodes as null; unknown fields are ignored.
    """
    # The parser stops at the object's end; as the only item of an array, it has nothing after it.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit("]"))) == 1
    d = messages.withColumn("_j", F.when(alone, F.try_parse_json("payload")))

    def number(name: str, kind: str) -> Column:
        found = F.schema_of_variant(F.try_variant_get("_j", f"$.{name}", "variant"))
        return F.when(found.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get("_j", f"$.{name}", kind)).alias(name)

    decoded = [parse_log_time(F.try_variant_get("_j", "$.timestamp", "string")).alias("timestamp"), F.try_variant_get("_j", "$.camera_id", "string").alias("camera_id")]
    decoded += [number(c, "int") for c in MEASURE_COLUMNS] + [number("fps", "double")]
    out = d.select(*messages.columns, *decoded)
    return out.withColumn("bad", F.col("payload").isNull() | F.col("timestamp").isNull())


def good_rows(messages: DataFrame) -> DataFrame:
    """Decoded log rows of the good messages, nine columns."""
    return decode_messages(messages).filter(~F.col("bad")).select(*LOG_FIELDS)


def quarantine(messages: DataFrame) -> DataFrame:
    """Undecodable messages with their partition, offset, broker time and payload."""
    return (
        decode_messages(messages)
        .filter(F.col("bad"))
        .select(
            "kafka_partition",
            "kafka_offset",
            "kafka_ts",
            "payload",
            F.when(F.col("payload").isNull(), F.lit("null_payload"))
            .otherwise(F.lit("undecodable"))
            .alias("reason"),
        )
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Replayed messages dropped: one row per distinct nine-field record, nulls equal."""
    return rows.select(*LOG_FIELDS).dropDuplicates()


def consume(messages: DataFrame) -> DataFrame:
    """Decoded, deduplicated log rows of a batch of messages."""
    return distinct_rows(good_rows(messages))


def delivery_lag(messages: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per camera and payload date: messages, distinct rows, largest broker delay in
    seconds and the number of messages delayed more than ``late_after_s``."""
    d = decode_messages(messages).filter(~F.col("bad") & F.col("camera_id").isNotNull())
    lag = seconds_between(F.col("timestamp"), F.col("kafka_ts"))
    return d.groupBy("camera_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.struct(*LOG_FIELDS)).alias("distinct_rows"),
        F.max(lag).alias("max_lag_s"),
        F.count_if(lag > late_after_s).alias("late"),
    )


def encode_rows(rows: DataFrame, key: str | None = "camera_id") -> DataFrame:
    """``key`` and ``value`` columns: the nine fields as a JSON object, nulls written as
    null and the time as ``yyyy-MM-dd HH:mm:ss``."""
    value = F.to_json(
        F.struct(*[F.col(c) for c in LOG_FIELDS]),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"},
    )
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return rows.select(k.alias("key"), value.alias("value"))


def encode_json(rows: DataFrame, key: str | None = "camera_id") -> DataFrame:
    """Any rows as keyed JSON messages; timestamps written as ``yyyy-MM-dd HH:mm:ss``."""
    value = F.to_json(
        F.struct(*[F.col(c) for c in rows.columns]),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"},
    )
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return rows.select(k.alias("key"), value.alias("value"))


def publish(
    encoded: DataFrame,
    topic: str,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
    batch_id: int | str | None = None,
) -> None:
    """Write ``key``/``value`` messages to a Kafka topic; without brokers, write them as
    JSON lines under ``folder/topic=<topic>`` (one folder per micro-batch when
    ``batch_id`` is given, so a replayed batch replaces its earlier attempt)."""
    if bootstrap_servers:
        (
            encoded.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if not folder:
        raise ValueError("give bootstrap_servers or a folder")
    target = f"{folder.rstrip('/')}/topic={topic}"
    if batch_id is None:
        encoded.write.mode("append").json(target)
    else:
        encoded.write.mode("overwrite").json(f"{target}/batch={batch_id}")


def event_time(ts: str = "timestamp"):
    """A watermarkable event time whose epoch value equals the naive wall-clock time."""
    return F.timestamp_micros(epoch_micros(ts))


def wall_clock(event_ts):
    """Back from an event time made by ``event_time`` to a naive timestamp."""
    from roadflow.functions.columns import ntz

    return F.timestamp_add("MICROSECOND", F.unix_micros(event_ts), ntz("1970-01-01 00:00:00"))
