"""Lossless round trips: CSV exports, and publishing rows to topics then decoding them as bronze."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import diff, rows_of
from orderlake.contracts import CONTRACTS
from orderlake.operators.gate import gate
from orderlake.sources import topics
from orderlake.sources.exports import read_export


def test_csv_export_round_trip(spark, sf001, scratch_dir):
    # Review text holds quotes, commas, CR/LF and emoji: the CSV reader must keep each field whole.
    for name in ("reviews", "customers", "items"):
        original = read_export(spark, sf001, name)
        path = os.path.join(scratch_dir, f"shop_{name}.csv")
        (original.coalesce(1).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
        back = read_export(spark, scratch_dir, name, fmt="csv")
        assert back.schema == original.schema
        want, got = rows_of(original), rows_of(back)
        if name == "reviews":
            # CSV cannot tell an empty string from a missing value
            want = [tuple(None if v == "" else v for v in r) for r in want]
            got = [tuple(None if v == "" else v for v in r) for r in got]
        assert sorted(got, key=repr) == sorted(want, key=repr), diff(want, got)


def test_publish_then_decode_is_lossless(spark, sf001):
    for name, contract in CONTRACTS.items():
        export = read_export(spark, sf001, name)
        messages = topics.publish_frame(export, name)
        counts = messages.groupBy("topic").count().collect()
        total = sum(r["count"] for r in counts)
        assert total == export.count()
        log = messages.select("topic", F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
                              F.current_timestamp().alias("published_at"), "payload")
        decoded = topics.bronze_rows(log, name).select(*contract.schema.names)
        passing = gate(export, name)
        # NaN is published as null, as JSON has no NaN
        def no_nan(df):
            return df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if t in ("double", "float") else F.col(c)
                               for c, t in df.dtypes])
        want, got = rows_of(no_nan(passing)), rows_of(decoded)
        assert got == want, f"{name}: {diff(want, got)}"
        dead = topics.dead_letters(log).where(F.col("dead_reason") == "missing_required_fields")
        assert dead.count() == export.count() - passing.count()
        assert dead.where(F.col("source_topic") != topics.ENTITY_TOPICS[name]).count() == 0


def test_source_ingest_counts_only_its_own_run(spark, sf001, scratch_dir):
    from orderlake.plans import feed

    folder = os.path.join(scratch_dir, "topics")
    first = rows_of(feed.source_ingest(spark, sf001, topic_dir=folder))
    second = rows_of(feed.source_ingest(spark, sf001, topic_dir=folder))
    assert first == second
    for name, _, sent, dead in first:
        assert sent + dead == read_export(spark, sf001, name).count()
