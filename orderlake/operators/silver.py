"""Silver layer: typed, cleaned and enriched facts.

Every function is a pure DataFrame -> DataFrame transform over wire-typed input
(dates as text), so the same code serves batch exports and streaming bronze.
Dimensions are joined as they are, not deduplicated: a repeated dimension row
repeats the fact row, as the data contracts specify.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import text
from orderlake.functions.dates import epoch_seconds, parse_text_timestamp
from orderlake.operators.gate import gate

ORDER_DATES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

SILVER_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", *ORDER_DATES,
    "delivery_days", "estimated_days", "delay_days", "is_late", "approval_hours",
    "customer_unique_id", "customer_state", "customer_city",
)

SILVER_ITEM_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
    "freight_value", "item_total_value", "product_category_name", "product_category_name_english",
    "seller_state", "seller_city",
)

SILVER_PAYMENT_COLUMNS = (
    "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    "used_installments",
)

SILVER_REVIEW_COLUMNS = (
    "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp", "is_bad_review", "is_delivery_complaint",
    "sentiment", "delivery_complaint_in_bad_review",
)


def hundredths_of(delta_seconds: Column, unit_seconds: int) -> Column:
    """round(delta / unit, 2) as an exact count of hundredths, halves away from zero.

    floor((|d| * 200 + u) / 2u) is exact in double arithmetic for any realistic
    duration: the quotient's distance to the next integer is at least 1/2u.
    """
    q = F.floor((F.abs(delta_seconds) * F.lit(200) + F.lit(unit_seconds)) / F.lit(2.0 * unit_seconds))
    return (F.signum(delta_seconds) * q).cast("long")


def with_order_durations(orders: DataFrame) -> DataFrame:
    """Add delivery_days, estimated_days, delay_days, is_late and approval_hours.

    Durations use whole epoch seconds and are rounded to 2 decimals; the delay is
    the difference of the rounded values, and only afterwards is a negative
    delivery time clamped to 0. The rounded values are staged as named columns
    so each is computed once per row.
    """
    purchase = epoch_seconds(F.col("order_purchase_timestamp"))
    staged = orders.withColumns({
        "_delivered_c": hundredths_of(epoch_seconds(F.col("order_delivered_customer_date")) - purchase, 86_400),
        "_estimated_c": hundredths_of(epoch_seconds(F.col("order_estimated_delivery_date")) - purchase, 86_400),
        "_approval_c": hundredths_of(epoch_seconds(F.col("order_approved_at")) - purchase, 3_600),
    })
    delivered_c, estimated_c = F.col("_delivered_c"), F.col("_estimated_c")
    delay_c = delivered_c - estimated_c
    return staged.withColumns({
        "delivery_days": F.when(delivered_c < 0, F.lit(0.0)).otherwise(delivered_c / F.lit(100.0)),
        "estimated_days": estimated_c / F.lit(100.0),
        "delay_days": delay_c / F.lit(100.0),
        "is_late": delay_c > 0,
        "approval_hours": F.col("_approval_c") / F.lit(100.0),
    }).drop("_delivered_c", "_estimated_c", "_approval_c")


def parse_order_dates(orders: DataFrame) -> DataFrame:
    return orders.withColumns({c: parse_text_timestamp(F.col(c)) for c in ORDER_DATES})


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Gated customers reduced to the columns silver orders adds."""
    return gate(customers, "customers").select(
        "customer_id", "customer_unique_id", "customer_state", "customer_city")


def silver_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with parsed dates, durations, lateness and the buyer's location.

    Keeps gated rows whose status is exactly 'delivered' and whose purchase and
    delivery dates parse. Customers are joined left on customer_id; the side is
    not hinted because customers grow with orders, so Spark (and AQE at run
    time) picks broadcast or sort-merge by measured size.
    """
    kept = (gate(orders, "orders")
            .filter(F.col("order_status") == "delivered")
            .transform(parse_order_dates)
            .filter(F.col("order_purchase_timestamp").isNotNull()
                    & F.col("order_delivered_customer_date").isNotNull())
            .transform(with_order_durations))
    return kept.join(customer_dimension(customers), "customer_id", "left").select(*SILVER_ORDER_COLUMNS)


def product_dimension(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Gated products with the English category name.

    The translation list is small as a rule; Spark broadcasts it then.
    """
    prods = gate(products, "products").select("product_id", "product_category_name")
    names = translation.select("product_category_name", "product_category_name_english")
    return prods.join(names, "product_category_name", "left")


def seller_dimension(sellers: DataFrame) -> DataFrame:
    return gate(sellers, "sellers").select("seller_id", "seller_state", "seller_city")


def silver_items(items: DataFrame, products: DataFrame, translation: DataFrame, sellers: DataFrame) -> DataFrame:
    """Order lines with line total, category in both languages and seller location.

    One seller can hold a large share of all lines; the seller join relies on
    AQE's skew-join splitting when it is planned as a sort-merge join.
    """
    lines = gate(items, "items").withColumn("item_total_value", F.col("price") + F.col("freight_value"))
    return (lines
            .join(product_dimension(products, translation), "product_id", "left")
            .join(seller_dimension(sellers), "seller_id", "left")
            .select(*SILVER_ITEM_COLUMNS))


def silver_payments(payments: DataFrame) -> DataFrame:
    """Gated payments; instalment flag; negative values clamped to 0 (null stays null)."""
    v = F.col("payment_value")
    return (gate(payments, "payments")
            .withColumns({
                "payment_value": F.when(v < 0, F.lit(0.0)).otherwise(v),
                "used_installments": F.col("payment_installments") > 1,
            })
            .select(*SILVER_PAYMENT_COLUMNS))


def review_flags(reviews: DataFrame, mode: str = "keyword") -> DataFrame:
    """Add is_bad_review, is_delivery_complaint, sentiment and their combination.

    ``keyword`` mode matches substrings of the lower-cased message only;
    ``lexicon`` mode scores the normalized title and message.
    """
    if mode == "keyword":
        complaint = text.keyword_complaint(F.col("review_comment_message"))
        sentiment = text.keyword_sentiment(F.col("review_comment_message"))
        staged = reviews
    elif mode == "lexicon":
        staged = reviews.withColumn(
            "_review_text", text.review_text(F.col("review_comment_title"), F.col("review_comment_message")))
        complaint = text.lexicon_complaint(F.col("_review_text"))
        sentiment = text.lexicon_sentiment(F.col("_review_text"))
    else:
        raise ValueError(f"unknown classifier mode {mode!r}")
    bad = F.col("review_score") <= 3
    out = staged.withColumns({
        "is_bad_review": bad,
        "is_delivery_complaint": complaint,
        "sentiment": sentiment,
    }).withColumn("delivery_complaint_in_bad_review", F.col("is_bad_review") & F.col("is_delivery_complaint"))
    return out.drop("_review_text")


def silver_reviews(reviews: DataFrame, mode: str = "keyword") -> DataFrame:
    """Gated reviews with a parsed creation date and classifier flags."""
    return (gate(reviews, "reviews")
            .withColumn("review_creation_date", parse_text_timestamp(F.col("review_creation_date")))
            .transform(lambda df: review_flags(df, mode))
            .select(*SILVER_REVIEW_COLUMNS))
