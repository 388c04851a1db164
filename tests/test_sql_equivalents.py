"""Each job with a DuckDB equivalent returns exactly the rows DuckDB computes, at sf0.01 and on odd rows."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_with_views, rows_of, sql_rows
from orderlake.plans import feed, kpis, layers, quality, text
from orderlake.plans import sql_equivalents as sql

CASES = {
    "silver_orders": (layers.silver_orders_frame, sql.SILVER_ORDERS),
    "delivery_mart": (layers.delivery_mart_frame, sql.DELIVERY_MART),
    "silver_payments": (layers.silver_payments_frame, sql.SILVER_PAYMENTS),
    "payment_mart": (layers.payment_mart_frame, sql.PAYMENT_MART),
    "silver_items": (layers.silver_items_frame, sql.SILVER_ITEMS),
    "category_mart": (layers.category_mart_frame, sql.CATEGORY_MART),
    "silver_reviews": (layers.silver_reviews_frame, sql.SILVER_REVIEWS),
    "review_mart": (layers.review_mart_frame, sql.REVIEW_MART),
    "delivery_overview": (kpis.delivery_overview, sql.DELIVERY_OVERVIEW),
    "state_performance": (kpis.state_performance, sql.STATE_PERFORMANCE),
    "top_states": (kpis.top_states, sql.TOP_STATES),
    "worst_state": (kpis.worst_state, sql.WORST_STATE),
    "distinct_states": (kpis.distinct_states, sql.DISTINCT_STATES),
    "late_rate_trend": (kpis.late_rate_trend, sql.LATE_RATE_TREND),
    "delay_histogram": (kpis.delay_histogram, sql.DELAY_HISTOGRAM),
    "review_overview": (kpis.review_overview, sql.REVIEW_OVERVIEW),
    "score_distribution": (kpis.score_distribution, sql.SCORE_DISTRIBUTION),
    "sentiment_distribution": (kpis.sentiment_distribution, sql.SENTIMENT_DISTRIBUTION),
    "complaint_indicators": (kpis.complaint_indicators, sql.COMPLAINT_INDICATORS),
    "payment_overview": (kpis.payment_overview, sql.PAYMENT_OVERVIEW),
    "payment_methods": (kpis.payment_methods, sql.PAYMENT_METHODS),
    "top_payment_method": (kpis.top_payment_method, sql.TOP_PAYMENT_METHOD),
    "category_overview": (kpis.category_overview, sql.CATEGORY_OVERVIEW),
    "category_performance": (kpis.category_performance, sql.CATEGORY_PERFORMANCE),
    "top_categories": (kpis.top_categories, sql.TOP_CATEGORIES),
    "high_freight_categories": (kpis.high_freight_categories, sql.HIGH_FREIGHT_CATEGORIES),
    "category_freight_bands": (kpis.category_freight_bands, sql.CATEGORY_FREIGHT_BANDS),
    "rule_order_dates": (quality.rule_order_dates, sql.RULE_ORDER_DATES),
    "rule_strictly_positive": (quality.rule_strictly_positive, sql.RULE_STRICTLY_POSITIVE),
    "rule_item_sequence": (quality.rule_item_sequence, sql.RULE_ITEM_SEQUENCE),
    "rule_payment_reconciliation": (quality.rule_payment_reconciliation, sql.RULE_PAYMENT_RECONCILIATION),
    "unreconciled_orders": (quality.unreconciled_orders, sql.UNRECONCILED_ORDERS),
    "rule_review_after_delivery": (quality.rule_review_after_delivery, sql.RULE_REVIEW_AFTER_DELIVERY),
    "recent_violations": (quality.recent_violations, sql.RECENT_VIOLATIONS),
    "feed_ingest_counts": (feed.feed_ingest_counts, sql.FEED_INGEST_COUNTS),
    "source_ingest": (feed.source_ingest, sql.SOURCE_INGEST),
    "bronze_stream": (feed.bronze_stream, sql.BRONZE_STREAM),
    "dead_letter_capture": (feed.dead_letter_capture, sql.DEAD_LETTER_CAPTURE),
    "silver_stream": (feed.silver_stream, sql.SILVER_STREAM),
    "gold_stream": (feed.gold_stream, sql.GOLD_STREAM),
    "gold_summaries": (feed.gold_summaries, sql.GOLD_SUMMARIES),
    "lake_end_to_end": (feed.lake_end_to_end, sql.LAKE_END_TO_END),
    "validate_bronze_feed": (feed.validate_bronze_feed, sql.VALIDATE_BRONZE_FEED),
    "repeat_customers": (kpis.repeat_customers, sql.REPEAT_CUSTOMERS),
    "monthly_delivery_trend": (kpis.monthly_delivery_trend, sql.MONTHLY_DELIVERY_TREND),
    "seller_performance": (kpis.seller_performance, sql.SELLER_PERFORMANCE),
    "late_delivery_causes": (kpis.late_delivery_causes, sql.LATE_DELIVERY_CAUSES),
    "late_delivery_impact": (kpis.late_delivery_impact, sql.LATE_DELIVERY_IMPACT),
    "column_profile": (quality.column_profile, sql.COLUMN_PROFILE),
    "least_complete_columns": (quality.least_complete_columns, sql.LEAST_COMPLETE_COLUMNS),
    "quality_report": (quality.quality_report, sql.QUALITY_REPORT),
    "validate_all_tables": (quality.validate_all_tables, sql.VALIDATE_ALL_TABLES),
    "delivery_tab": (kpis.delivery_tab, sql.DELIVERY_TAB),
    "review_tab": (kpis.review_tab, sql.REVIEW_TAB),
    "payment_tab": (kpis.payment_tab, sql.PAYMENT_TAB),
    "category_tab": (kpis.category_tab, sql.CATEGORY_TAB),
    "kpi_bands": (kpis.kpi_bands, sql.KPI_BANDS),
    "quality_tab": (quality.quality_tab, sql.QUALITY_TAB),
    "validation_summary": (quality.validation_summary, sql.VALIDATION_SUMMARY),
    "text_normalize": (text.text_normalize, sql.TEXT_NORMALIZE),
    "lexicon_sentiment": (text.lexicon_sentiment, sql.LEXICON_SENTIMENT),
    "lexicon_complaint": (text.lexicon_complaint, sql.LEXICON_COMPLAINT),
    "review_enrich": (text.review_enrich, sql.REVIEW_ENRICH),
    "review_mart_lexicon": (layers.review_mart_lexicon_frame, sql.REVIEW_MART_LEXICON),
    "merge_history": (feed.merge_history, sql.MERGE_HISTORY),
    "live_sales_by_hour": (feed.live_sales_by_hour, sql.LIVE_SALES_BY_HOUR),
    "broken_references": (quality.broken_references, sql.BROKEN_REFERENCES),
    "bought_together": (kpis.bought_together, sql.BOUGHT_TOGETHER),
    "order_facts": (feed.order_facts, sql.ORDER_FACTS),
    "feed_drift": (feed.feed_drift, sql.FEED_DRIFT),
    "classifier_agreement": (text.classifier_agreement, sql.CLASSIFIER_AGREEMENT),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duckdb_with_views(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, dataset, name):
    path, con = dataset
    job, query = CASES[name]
    cols, expected = sql_rows(con, query)
    df = job(spark, path)
    assert df.columns == cols
    actual = rows_of(df)
    assert actual == expected, diff(expected, actual)
