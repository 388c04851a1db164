"""Topics: the broker log the streaming ingest reads, and the producer that fills it.

A message is ``(topic, kafka_partition, kafka_offset, published_at, payload)``
with a UTF-8 JSON object as payload. The same envelope is read from Kafka
(``readStream.format('kafka')``) or from a Parquet copy of the log, so every
job downstream of the source is identical for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.contracts import CONTRACTS, Table
from orderlake.operators.gate import DEAD_REASON_MALFORMED, DEAD_REASON_MISSING, REQUIRED_FIELDS, passes_gate

TOPIC_PREFIX = "shop."
DEAD_LETTER_TOPIC = TOPIC_PREFIX + "dead_letter"

TOPIC_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])


def topic_of(table: str, prefix: str = TOPIC_PREFIX) -> str:
    return prefix + table


ENTITY_TOPICS = {name: topic_of(name) for name in CONTRACTS}


# Reading the log

def accept_repeated_keys(spark: SparkSession) -> None:
    """Let this session read JSON objects that name a key twice; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_log(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Batch-read a Parquet copy of the broker log (a file or a folder)."""
    accept_repeated_keys(spark)
    reader = spark.read.schema(TOPIC_LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path).select(*[f.name for f in TOPIC_LOG_SCHEMA.fields])


def read_log_stream(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Tail broker-log Parquet files as a stream, from the earliest file; folder may be a pattern."""
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(TOPIC_LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to Kafka topics from the earliest offset, tolerating data loss.

    Needs the Kafka connector on the classpath; the columns are renamed to the
    log envelope.
    """
    accept_repeated_keys(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("published_at"), F.col("value").alias("payload"))


# Decoding payloads

def parsed_payload(payload: Column) -> Column:
    """The payload as a VARIANT, null unless it is valid UTF-8 holding one JSON object."""
    text = payload.cast("string")
    return F.when(F.coalesce(F.is_valid_utf8(text), F.lit(False)), parsed_object(text))


def parsed_object(text: Column) -> Column:
    """The text as a VARIANT, null unless it is exactly one JSON object.

    The parser ignores what follows a value. Put into an array and into an object,
    a text with anything after its value breaks one of them.
    """
    v = F.try_parse_json(text)
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1)
    return F.when(F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & alone, F.lit(False)), v)


_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def decode_field(v: Column, name: str, dtype: T.DataType) -> Column:
    """A JSON field decoded by the contract type: strings only from JSON strings,
    integers only from JSON integers (3.0 gives null), doubles from any number."""
    path = "$." + name if name.isidentifier() else f"$['{name}']"
    raw = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(raw)
    if isinstance(dtype, T.IntegerType):
        return F.when(kind.isin(*_INTEGRAL), F.try_variant_get(raw, "$", "int"))
    if isinstance(dtype, T.DoubleType):
        return F.when(kind.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"),
                      F.try_variant_get(raw, "$", "double"))
    return F.when(kind == "STRING", F.try_variant_get(raw, "$", "string"))


def decode_columns(v: Column, contract: Table) -> list[Column]:
    """The contract's wire columns decoded from a parsed payload."""
    return [decode_field(v, c.name, c.dataType).alias(c.name) for c in contract.read_schema()]


def decode_topic(messages: DataFrame, table: str) -> DataFrame:
    """Bronze rows of one entity topic: decoded columns, lineage stamps, and a malformed flag.

    Rows with ``_malformed`` true are dead letters; the others are bronze rows.
    """
    contract = CONTRACTS[table]
    staged = messages.where(F.col("topic") == ENTITY_TOPICS[table]).withColumn("_v", parsed_payload(F.col("payload")))
    return staged.select(
        *decode_columns(F.col("_v"), contract),
        F.current_timestamp().alias("_ingested_at"),
        F.col("topic").alias("_source_topic"),
        F.col("_v").isNull().alias("_malformed"),
        "kafka_partition", "kafka_offset",
    )


def bronze_rows(messages: DataFrame, table: str) -> DataFrame:
    """Decoded rows of one entity topic with ``_ingested_at`` and ``_source_topic``."""
    decoded = decode_topic(messages, table)
    return decoded.where(~F.col("_malformed")).select(*CONTRACTS[table].schema.names, "_ingested_at",
                                                      "_source_topic")


DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("source_topic", T.StringType()),
    T.StructField("dead_reason", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages on the dead-letter topic, and malformed payloads of any topic.

    A malformed payload is attributed to its own topic with reason
    'malformed_json'; a dead letter keeps its _source_topic and _dead_reason.
    """
    v = parsed_payload(F.col("payload"))
    staged = messages.withColumn("_v", v)
    malformed = F.col("_v").isNull()
    kept = staged.where((F.col("topic") == DEAD_LETTER_TOPIC) | malformed)
    return kept.select(
        "topic", "kafka_partition", "kafka_offset",
        F.when(malformed, F.col("topic")).otherwise(decode_field(F.col("_v"), "_source_topic", T.StringType()))
        .alias("source_topic"),
        F.when(malformed, F.lit(DEAD_REASON_MALFORMED))
        .otherwise(decode_field(F.col("_v"), "_dead_reason", T.StringType())).alias("dead_reason"),
        "payload",
    )


# Publishing

def encode_payload(df: DataFrame, extra: dict[str, Column] | None = None) -> Column:
    """One UTF-8 JSON object per row holding every column, nulls (and NaN) as null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    for name, value in (extra or {}).items():
        cols.append(value.alias(name))
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")


def publish_frame(df: DataFrame, table: str) -> DataFrame:
    """(topic, source_topic, payload) messages of one export after the ingest gate.

    Passing rows go to the table's topic; failing rows go to the dead-letter
    topic with _dead_reason and _source_topic added.
    """
    topic = ENTITY_TOPICS[table]
    ok = passes_gate(df, REQUIRED_FIELDS[table])
    plain = encode_payload(df)
    dead = encode_payload(df, {"_dead_reason": F.lit(DEAD_REASON_MISSING), "_source_topic": F.lit(topic)})
    return df.select(
        F.when(ok, F.lit(topic)).otherwise(F.lit(DEAD_LETTER_TOPIC)).alias("topic"),
        F.lit(topic).alias("source_topic"),
        F.when(ok, plain).otherwise(dead).alias("payload"),
    )


def write_topics(messages: DataFrame, target: str, bootstrap_servers: str | None = None) -> None:
    """Publish (topic, payload) messages to Kafka, or append them to a file-backed topic folder."""
    if bootstrap_servers:
        (messages.select("topic", F.col("payload").alias("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("kafka.acks", "all")
         .option("kafka.enable.idempotence", "true").option("kafka.retries", "5").save())
        return
    messages.write.mode("append").partitionBy("topic").parquet(target)
