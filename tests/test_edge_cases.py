"""Hand-built rows with literal expected values: classifiers, durations, gates, rounding and KPI corners."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions import text
from orderlake.functions.dates import parse_text_timestamp
from orderlake.functions.numeric import round_ratio
from orderlake.operators import delivery_kpis, profiling, review_kpis, silver
from orderlake.plans.text import enrich_reviews

# Review messages made up for the test; titles are null.
CLASSIFIER_CASES = [
    # message, keyword sentiment, keyword complaint, lexicon sentiment, lexicon complaint
    ("Péssimo, não recebi", "neutral", False, "negative", True),
    ("entrega rapida", "neutral", True, "positive", True),
    ("otimo e perfeito, mas com defeito", "negative", False, "positive", False),
    ("nao chegou", "neutral", True, "positive", True),
    ("nao funcionou", "neutral", False, "neutral", False),
    ("bom bom bom ruim", "negative", False, "neutral", False),
    ("nao, recebi", "neutral", False, "neutral", False),
    ("nao recomendo", "positive", False, "positive", False),
    (None, "neutral", False, "neutral", False),
]


def test_classifiers(spark):
    df = spark.createDataFrame([(m,) for m, *_ in CLASSIFIER_CASES], "m string")
    t = text.review_text(F.lit(None).cast("string"), F.col("m"))
    out = df.select(
        text.keyword_sentiment(F.col("m")), text.keyword_complaint(F.col("m")),
        text.lexicon_sentiment(t), text.lexicon_complaint(t)).collect()
    assert [tuple(r) for r in out] == [tuple(c[1:]) for c in CLASSIFIER_CASES]


def test_normalize(spark):
    # Made-up review text: accents, emoji, no-break space, CR/LF, tab and punctuation.
    raw = ["  Ótimo!! Chegou rápido 👍\r\nvaleu\t", "", None, "ÇÃO-ñý", "a  b"]
    df = spark.createDataFrame([(r,) for r in raw], "m string")
    once = df.select(text.normalize_text(F.col("m")).alias("n"))
    twice = once.select(text.normalize_text(F.col("n")).alias("n2"), "n").collect()
    got = [r.n for r in twice]
    assert got == ["otimo   chegou rapido  \r\nvaleu", "", "", "cao", "a  b"]
    assert all(r.n == r.n2 for r in twice)


def test_lexicon_ignores_inner_whitespace_variants(spark):
    df = spark.createDataFrame([("Não  recebi",), ("NÃO RECEBI",)], "m string")
    t = text.review_text(F.lit(None).cast("string"), F.col("m"))
    assert [r[0] for r in df.select(text.lexicon_complaint(t)).collect()] == [False, True]


def test_display_label(spark):
    df = spark.createDataFrame([("credit_card",), ("not_defined",), ("",), ("pix-2x",)], "k string")
    assert [r[0] for r in df.select(text.display_label(F.col("k"))).collect()] == [
        "Credit Card", "Not Defined", "", "Pix-2x"]


def test_parse_text_timestamp(spark):
    raw = [" 2022-02-30 10:11:12", "2022-01-05", "2022-01-05T10:11:12.5", "0000-00-00 00:00:00",
           "31/12/2022 10:00", "2022-1-5", "2022-01-05 10:11:12+02:00", " 2023-03-01 23:59:59 ", "n/a", "", None]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    got = [r[0] for r in df.select(parse_text_timestamp(F.col("s"))).collect()]
    assert got == [None, dt.datetime(2022, 1, 5), dt.datetime(2022, 1, 5, 10, 11, 12, 500000), None, None, None,
                   None, dt.datetime(2023, 3, 1, 23, 59, 59), None, None, None]


def _orders(spark, rows):
    schema = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
              "order_approved_at string, order_delivered_carrier_date string, "
              "order_delivered_customer_date string, order_estimated_delivery_date string")
    return spark.createDataFrame(rows, schema)


def test_durations_and_lateness(spark):
    base = "2023-01-10 00:00:00"
    orders = _orders(spark, [
        ("early", "c1", "delivered", base, None, None, "2023-01-09 00:00:00", "2023-01-20 00:00:00"),
        ("edge_431", "c1", "delivered", base, None, None, "2023-01-20 00:07:11", "2023-01-20 00:00:00"),
        ("edge_432", "c1", "delivered", base, None, None, "2023-01-20 00:07:12", "2023-01-20 00:00:00"),
        ("no_estimate", "c1", "delivered", base, None, None, "2023-01-12 00:00:00", None),
        ("not_delivered", "c1", "shipped", base, None, None, "2023-01-12 00:00:00", "2023-01-20 00:00:00"),
        ("Delivered", "c1", "Delivered", base, None, None, "2023-01-12 00:00:00", "2023-01-20 00:00:00"),
        ("bad_date", "c1", "delivered", base, None, None, "2022-02-30 10:00:00", "2023-01-20 00:00:00"),
    ])
    customers = spark.createDataFrame([("c1", "u1", "00001", "x", "SP")],
                                      "customer_id string, customer_unique_id string, "
                                      "customer_zip_code_prefix string, customer_city string, customer_state string")
    rows = {r.order_id: r for r in silver.silver_orders(orders, customers).collect()}
    assert set(rows) == {"early", "edge_431", "edge_432", "no_estimate"}
    assert (rows["early"].delivery_days, rows["early"].delay_days, rows["early"].is_late) == (0.0, -11.0, False)
    assert (rows["edge_431"].delay_days, rows["edge_431"].is_late) == (0.0, False)
    assert (rows["edge_432"].delay_days, rows["edge_432"].is_late) == (0.01, True)
    assert rows["no_estimate"].delay_days is None and rows["no_estimate"].is_late is None
    mart = silver.silver_orders(orders, customers)
    overview = delivery_kpis.delivery_overview(mart.select("is_late", "delivery_days", "delay_days")).first()
    assert (overview.total_orders, overview.late_orders, overview.on_time_orders) == (4, 1, 3)


def test_payments_clamp(spark):
    df = spark.createDataFrame([("o", 1, "boleto", 1, -5.0), ("o", 2, "boleto", 3, None), ("o", 3, "pix", 0, 0.0)],
                               "order_id string, payment_sequential int, payment_type string, "
                               "payment_installments int, payment_value double")
    rows = silver.silver_payments(df).collect()
    assert [(r.payment_value, r.used_installments) for r in rows] == [(0.0, False), (0.0, False)]


def test_null_score_flags(spark):
    schema = ("review_id string, order_id string, review_score int, review_comment_title string, "
              "review_comment_message string, review_creation_date string, review_answer_timestamp string")
    df = spark.createDataFrame([("r1", "o1", None, None, "atraso", None, None)], schema)
    enriched = enrich_reviews(df).first()
    assert enriched.is_bad_review is False and enriched.delivery_complaint_in_bad_review is False
    flagged = silver.review_flags(df).first()
    assert flagged.is_bad_review is None


def test_date_range_excludes_rest_of_end_day(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 0, 0, 1),), (dt.datetime(2018, 12, 31),), (None,)],
                               "ts timestamp")
    kept = delivery_kpis.date_range(df, "ts", "2018-01-01", "2018-12-31").collect()
    assert [r.ts for r in kept] == [dt.datetime(2018, 12, 31)]


def test_trend_with_equal_timestamps_is_zero(spark):
    ts = dt.datetime(2023, 1, 1)
    df = spark.createDataFrame([(ts, True), (ts, False), (ts, True)], "order_purchase_timestamp timestamp, is_late boolean")
    r = delivery_kpis.late_rate_trend(df).first()
    assert (r.trend_pct, r.direction) == (0.0, "unchanged")
    one = delivery_kpis.late_rate_trend(df.limit(1)).first()
    assert one.trend_pct is None and one.earlier_late_pct is None


def test_histogram_single_value_and_empty(spark):
    df = spark.createDataFrame([(1.5,), (1.5,), (None,)], "delay_days double")
    rows = delivery_kpis.delay_histogram(df).collect()
    assert [(r.bin, r.orders, r.mean_positive_delay) for r in rows] == [(1, 2, 1.5)]
    empty = delivery_kpis.delay_histogram(df.where("delay_days > 5")).collect()
    assert empty == []


def test_histogram_edges(spark):
    values = [-2.0, -1.0, 0.0, 3.5, 38.0]
    df = spark.createDataFrame([(v,) for v in values], "delay_days double")
    rows = delivery_kpis.delay_histogram(df).orderBy("bin").collect()
    assert len(rows) == 40 and sum(r.orders for r in rows) == 5
    assert rows[0].orders == 1 and rows[-1].orders == 1
    assert rows[0].bin_start == -2.0 and rows[-1].bin_end == 38.0
    assert rows[0].mean_positive_delay == pytest.approx((3.5 + 38.0) / 2)


def test_review_overview_empty_and_no_bad(spark):
    schema = ("review_score int, is_bad_review boolean, delivery_complaint_in_bad_review boolean")
    empty = review_kpis.review_overview(spark.createDataFrame([], schema)).first()
    assert (empty.total_reviews, empty.avg_score, empty.complaint_pct_of_bad) == (0, None, None)
    good = review_kpis.review_overview(spark.createDataFrame([(5, False, False)], schema)).first()
    assert good.complaint_pct_of_bad == 0.0


def test_profile_single_value_std_is_null(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    row = profiling.column_profile(df, "t").first()
    assert (row.null_count, row.std, row.mean, row.median) == (2, None, 1.0, 1.0)


def _half_up(num: int, den: int, digits: int) -> float:
    q = (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    return float(q)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=20),
       st.integers(0, 3))
def test_round_ratio_matches_decimal(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), digits)).collect()]
    assert got == [_half_up(n, d, digits) for n, d in pairs]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**12)), min_size=1, max_size=20),
       st.integers(0, 2))
def test_round_count_ratio_matches_decimal(spark, pairs, digits):
    from orderlake.functions.numeric import round_count_ratio

    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_count_ratio(F.col("n"), F.col("d"), digits)).collect()]
    assert got == [_half_up(n, d, digits) for n, d in pairs]


def test_date_range_ignores_frames_without_the_column(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert delivery_kpis.date_range(df, "ts", "2018-01-01", "2018-12-31").count() == 1


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from compare import rows_of
    from orderlake.plans import kpis, quality

    jobs = [
        lambda: kpis.state_performance(spark, sf001, date_start="2022-01-01", date_end="2023-06-30"),
        lambda: kpis.late_rate_trend(spark, sf001),
        lambda: quality.rule_review_after_delivery(spark, sf001),
        lambda: quality.rule_order_dates(spark, sf001),
    ]
    utc = [rows_of(job()) for job in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        elsewhere = [rows_of(job()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert elsewhere == utc
