"""The streaming lake over several micro-batches equals the batch transforms, and a restart adds nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of
from orderlake.contracts import CONTRACTS
from orderlake.operators import marts, silver
from orderlake.sources import topics
from orderlake.sources.exports import read_translation
from orderlake.streaming import lake as stream_lake
from orderlake.streaming import summaries


@pytest.fixture(scope="module")
def feed(spark, sf001, tmp_path_factory):
    """The whole sf0.001 broker log written as four files, so the stream sees four micro-batches."""
    folder = str(tmp_path_factory.mktemp("feed"))
    log = topics.read_log(spark, os.path.join(sf001, "topic_messages.parquet"))
    log.repartition(4).write.parquet(os.path.join(folder, "log"))
    return folder, log


def _stream(spark, folder):
    return topics.read_log_stream(spark, folder + "/log", max_files_per_trigger=1)


@pytest.fixture(scope="module")
def lake(spark, sf001, feed, tmp_path_factory):
    folder, _ = feed
    lake_dir = str(tmp_path_factory.mktemp("lake"))
    stream_lake.run_pipeline(spark, _stream(spark, folder), lake_dir, read_translation(spark, sf001))
    return lake_dir


def test_bronze_rows_plus_malformed_equal_messages(spark, feed, lake):
    _, log = feed
    sizes = {(r.layer, r.table_name): r.row_count for r in stream_lake.lake_sizes(spark, lake).collect()}
    dead = spark.read.parquet(f"{lake}/dead_letter/dead_letters")
    for table, topic in topics.ENTITY_TOPICS.items():
        messages = log.where(F.col("topic") == topic).count()
        malformed = dead.where((F.col("topic") == topic) & (F.col("dead_reason") == "malformed_json")).count()
        assert sizes[("bronze", table)] + malformed == messages


def test_stream_equals_batch(spark, sf001, feed, lake):
    _, log = feed
    bronze = {t: topics.bronze_rows(log, t) for t in CONTRACTS}
    translation = read_translation(spark, sf001)
    expected = {
        "delivery_kpis": marts.delivery_mart(silver.silver_orders(bronze["orders"], bronze["customers"])),
        "category_kpis": marts.category_mart(silver.silver_items(
            bronze["items"], bronze["products"], translation, bronze["sellers"])),
        "payment_kpis": marts.payment_mart(silver.silver_payments(bronze["payments"])),
        "review_kpis": marts.review_mart(silver.silver_reviews(bronze["reviews"])),
    }
    for gold, frame in expected.items():
        streamed = spark.read.parquet(f"{lake}/gold/{gold}").select(*frame.columns)
        want, got = rows_of(frame), rows_of(streamed)
        assert got == want, f"{gold}: {diff(want, got)}"


def test_late_reviews_are_kept(spark, feed, lake):
    _, log = feed
    decoded = topics.bronze_rows(log, "reviews").where(F.col("order_id").isNotNull() & F.col("review_score").isNotNull())
    assert spark.read.parquet(f"{lake}/silver/reviews").count() == decoded.count()


def test_restart_adds_no_rows(spark, sf001, feed, lake):
    folder, _ = feed
    before = rows_of(stream_lake.lake_sizes(spark, lake))
    stream_lake.run_pipeline(spark, _stream(spark, folder), lake, read_translation(spark, sf001))
    assert rows_of(stream_lake.lake_sizes(spark, lake)) == before


def test_summaries_follow_the_marts(spark, lake):
    stream_lake.await_completion(summaries.start_summaries(spark, lake))
    state = spark.read.parquet(summaries.summary_path(lake, "state_summary"))
    mart = spark.read.parquet(f"{lake}/gold/delivery_kpis")
    assert state.agg(F.sum("total_orders")).first()[0] == mart.where("customer_state IS NOT NULL").count()
    first = rows_of(state)
    stream_lake.await_completion(summaries.start_summaries(spark, lake))
    assert rows_of(spark.read.parquet(summaries.summary_path(lake, "state_summary"))) == first


def test_side_summaries_equal_batch_aggregates(spark, lake):
    from orderlake.operators import review_kpis

    stream_lake.await_completion(summaries.start_summaries(spark, lake))
    reviews = spark.read.parquet(f"{lake}/gold/review_kpis")
    overview = review_kpis.review_overview(reviews).first()
    review_summary = spark.read.parquet(summaries.summary_path(lake, "review_summary")).first()
    assert review_summary.avg_score == overview.avg_score
    assert review_summary.delivery_complaint_in_bad_pct == overview.complaint_pct_of_bad

    payments = spark.read.parquet(f"{lake}/gold/payment_kpis")
    want = {r.payment_type: r.pct for r in payments.where("payment_type IS NOT NULL").groupBy("payment_type")
            .agg((F.round(F.count_if(F.col("used_installments")) * 1000 / F.count(F.lit(1))) / 10).alias("pct"))
            .collect()}
    got = {r.payment_type: r.installment_pct
           for r in spark.read.parquet(summaries.summary_path(lake, "payment_summary")).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 0.051 for k in got)

    categories = spark.read.parquet(f"{lake}/gold/category_kpis")
    want_c = {r[0]: r[1] for r in categories.where("product_category_name_english IS NOT NULL")
              .groupBy("product_category_name_english").agg(F.count("order_id")).collect()}
    got_c = {r.product_category_name_english: r.total_orders
             for r in spark.read.parquet(summaries.summary_path(lake, "category_summary")).collect()}
    assert got_c == want_c


def test_summary_batches_add_up_and_retries_do_not_count_twice(spark, scratch_dir):
    def batch(*types):
        return spark.createDataFrame([(x, x == "card") for x in types], "payment_type string, used_installments boolean")

    def summary():
        return {r.payment_type: r.installment_pct
                for r in spark.read.parquet(summaries.summary_path(scratch_dir, "payment_summary")).collect()}

    def totals(batch_id):
        rows = spark.read.parquet(f"{scratch_dir}/summaries/_totals/payment_summary/batch_id={batch_id}").collect()
        return {r.payment_type: (r.n, r.inst) for r in rows}

    summaries.add_batch(batch("card", "cash", None), 0, scratch_dir, "payment_summary")
    summaries.add_batch(batch("card", "voucher"), 1, scratch_dir, "payment_summary")
    summaries.add_batch(batch("card", "voucher"), 1, scratch_dir, "payment_summary")
    assert totals(1) == {"card": (2, 2), "cash": (1, 0), "voucher": (1, 0)}
    summaries.add_batch(batch("cash"), 2, scratch_dir, "payment_summary")
    assert totals(2) == {"card": (2, 2), "cash": (2, 0), "voucher": (1, 0)}
    assert summary() == {"card": 100.0, "cash": 0.0, "voucher": 0.0}
