"""DuckDB SQL stating what the jobs return, used by the tests as an independent check.

Each constant is a complete query over the source tables registered as views
under their file names (shop_orders, shop_items, ...). Rounding is done on
exact integers (hundredths, cents, counts) so that halves go away from zero
exactly as the jobs define it.
"""

from __future__ import annotations

_DATE_RX = r"^\s*\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?\s*$"


def _parse(col: str) -> str:
    """Export date text to TIMESTAMP (UTC); malformed or impossible dates give NULL."""
    return (f"(CASE WHEN regexp_matches({col}, '{_DATE_RX}') "
            f"THEN TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS TIMESTAMP) END)")


def _secs(ts: str) -> str:
    return f"(epoch_us({ts}) // 1000000)"


def _hundredths(delta: str, unit: int) -> str:
    return f"((CASE WHEN ({delta}) < 0 THEN -1 ELSE 1 END) * ((abs({delta}) * 200 + {unit}) // {2 * unit}))"


def _rr(num: str, den: str, k: int) -> str:
    """round(num / den, k) halves away from zero, from integral num and den."""
    p = 10 ** k
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
            f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END) * "
            f"((2 * abs(({num})::HUGEINT) * {p} + abs(({den})::HUGEINT)) // (2 * abs(({den})::HUGEINT)))::DOUBLE / {p} END)")


def _cents(x: str) -> str:
    return f"(CAST(round(({x})::DECIMAL(20,2) * 100) AS HUGEINT))"


_SILVER_ORDERS_CTE = f"""
o AS (
  SELECT order_id, customer_id, order_status,
         {_parse('order_purchase_timestamp')} AS order_purchase_timestamp,
         {_parse('order_approved_at')} AS order_approved_at,
         {_parse('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {_parse('order_delivered_customer_date')} AS order_delivered_customer_date,
         {_parse('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM shop_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status = 'delivered'
),
k AS (
  SELECT *,
    {_hundredths(_secs('order_delivered_customer_date') + ' - ' + _secs('order_purchase_timestamp'), 86400)} AS dc,
    {_hundredths(_secs('order_estimated_delivery_date') + ' - ' + _secs('order_purchase_timestamp'), 86400)} AS ec,
    {_hundredths(_secs('order_approved_at') + ' - ' + _secs('order_purchase_timestamp'), 3600)} AS ac
  FROM o WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
),
cust AS (
  SELECT customer_id, customer_unique_id, customer_state, customer_city FROM shop_customers
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
),
silver_orders AS (
  SELECT k.order_id, k.customer_id, k.order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
         CASE WHEN dc < 0 THEN 0.0 ELSE dc / 100.0 END AS delivery_days,
         ec / 100.0 AS estimated_days, (dc - ec) / 100.0 AS delay_days, (dc - ec) > 0 AS is_late,
         ac / 100.0 AS approval_hours, cust.customer_unique_id, cust.customer_state, cust.customer_city
  FROM k LEFT JOIN cust ON k.customer_id = cust.customer_id
),
mart AS (
  SELECT order_id, customer_state, delivery_days, delay_days, is_late, estimated_days, order_purchase_timestamp
  FROM silver_orders
)"""

SILVER_ORDERS = f"WITH {_SILVER_ORDERS_CTE} SELECT * FROM silver_orders"
DELIVERY_MART = f"WITH {_SILVER_ORDERS_CTE} SELECT * FROM mart"

DELIVERY_OVERVIEW = f"""WITH {_SILVER_ORDERS_CTE},
a AS (
  SELECT count(*) AS total_orders, count(*) FILTER (WHERE is_late) AS late_orders,
         sum({_cents('delivery_days')}) AS dsum, count(delivery_days) AS dn,
         sum({_cents('delay_days')}) FILTER (WHERE delay_days > 0) AS psum,
         count(*) FILTER (WHERE delay_days > 0) AS pn
  FROM mart
)
SELECT total_orders, late_orders, total_orders - late_orders AS on_time_orders,
       {_rr('late_orders * 100', 'total_orders', 1)} AS late_pct,
       {_rr('dsum', 'dn * 100', 1)} AS avg_delivery_days,
       CASE WHEN total_orders = 0 THEN NULL WHEN pn = 0 THEN 0.0 ELSE {_rr('psum', 'pn * 100', 1)} END AS avg_delay_days
FROM a"""

_STATE_PERF = f"""
sp AS (
  SELECT customer_state, count(order_id) AS orders, count(*) FILTER (WHERE is_late) AS late,
         sum({_cents('delivery_days')}) AS dsum, count(delivery_days) AS dn
  FROM mart WHERE customer_state IS NOT NULL GROUP BY customer_state
),
perf AS (
  SELECT customer_state, orders, late, {_rr('dsum', 'dn * 100', 1)} AS avg_delivery_days,
         {_rr('late * 100', 'orders', 1)} AS late_pct FROM sp
),
top AS (
  SELECT customer_state, CAST(row_number() OVER (ORDER BY orders DESC, customer_state COLLATE "C") AS INTEGER) AS rank,
         orders, late, avg_delivery_days, late_pct FROM perf
  QUALIFY rank <= 12
)"""

STATE_PERFORMANCE = f"WITH {_SILVER_ORDERS_CTE}, {_STATE_PERF} SELECT * FROM perf"
TOP_STATES = f"WITH {_SILVER_ORDERS_CTE}, {_STATE_PERF} SELECT * FROM top"
WORST_STATE = f"""WITH {_SILVER_ORDERS_CTE}, {_STATE_PERF}
SELECT customer_state, orders, late, avg_delivery_days, late_pct FROM top
ORDER BY late_pct DESC NULLS LAST, orders DESC, customer_state COLLATE "C" LIMIT 1"""

DISTINCT_STATES = f"""WITH {_SILVER_ORDERS_CTE}
SELECT customer_state, CAST(row_number() OVER (ORDER BY customer_state COLLATE "C") AS INTEGER) AS rank
FROM (SELECT DISTINCT customer_state FROM mart WHERE customer_state IS NOT NULL)"""

LATE_RATE_TREND = f"""WITH {_SILVER_ORDERS_CTE},
b AS (SELECT min(epoch_us(order_purchase_timestamp)) AS lo, max(epoch_us(order_purchase_timestamp)) AS hi,
             count(order_purchase_timestamp) AS n FROM mart),
c AS (
  SELECT count(*) FILTER (WHERE 2 * epoch_us(t) < lo + hi) AS ne,
         count(*) FILTER (WHERE 2 * epoch_us(t) < lo + hi AND coalesce(is_late, false)) AS le,
         count(*) FILTER (WHERE 2 * epoch_us(t) >= lo + hi) AS nl,
         count(*) FILTER (WHERE 2 * epoch_us(t) >= lo + hi AND coalesce(is_late, false)) AS ll,
         any_value(n) AS n
  FROM (SELECT order_purchase_timestamp AS t, is_late FROM mart WHERE order_purchase_timestamp IS NOT NULL), b
),
r AS (
  SELECT n >= 2 AS ok,
         CASE WHEN ne > 0 THEN le / ne * 100 ELSE 0.0 END AS er,
         CASE WHEN nl > 0 THEN ll / nl * 100 ELSE 0.0 END AS lr,
         CASE WHEN le = 0 THEN 0.0 ELSE {_rr('(ll * ne - le * nl) * 100', 'le * nl', 1)} END AS tr
  FROM c
)
SELECT CASE WHEN ok THEN er END AS earlier_late_pct, CASE WHEN ok THEN lr END AS later_late_pct,
       CASE WHEN ok THEN tr END AS trend_pct,
       CASE WHEN NOT ok THEN NULL WHEN tr > 0 THEN 'worse' WHEN tr < 0 THEN 'better' ELSE 'unchanged' END AS direction
FROM r"""

DELAY_HISTOGRAM = f"""WITH {_SILVER_ORDERS_CTE},
v AS (SELECT delay_days AS v FROM mart WHERE delay_days IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(v) AS n,
             coalesce(CAST(sum({_cents('v')}) FILTER (WHERE v > 0) AS DOUBLE) / (count(*) FILTER (WHERE v > 0) * 100),
                      0.0) AS mp FROM v),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 40.0)) AS INTEGER) + 1, 40) END AS bin
  FROM v, s
),
c AS (SELECT bin, count(*) AS orders FROM binned GROUP BY bin),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41))
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 40.0) AS bin_start, lo + bins.bin * ((hi - lo) / 40.0) AS bin_end,
       coalesce(c.orders, 0) AS orders, mp AS mean_positive_delay
FROM bins CROSS JOIN s LEFT JOIN c ON bins.bin = c.bin
WHERE s.n > 0 AND (hi <> lo OR bins.bin = 1)"""

_REVIEWS_CTE = f"""
rv AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
         {_parse('review_creation_date')} AS review_creation_date, review_answer_timestamp,
         lower(coalesce(review_comment_message, '')) AS m
  FROM shop_reviews WHERE order_id IS NOT NULL AND review_score IS NOT NULL
),
silver_reviews AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
         review_answer_timestamp, review_score <= 3 AS is_bad_review,
         (contains(m, 'atraso') OR contains(m, 'atrasou') OR contains(m, 'nao recebi') OR contains(m, 'nao chegou')
          OR contains(m, 'demora') OR contains(m, 'demorou') OR contains(m, 'prazo') OR contains(m, 'entrega')
          OR contains(m, 'extraviado') OR contains(m, 'perdido')) AS is_delivery_complaint,
         CASE WHEN contains(m, 'pessimo') OR contains(m, 'horrivel') OR contains(m, 'problema') OR contains(m, 'defeito')
                   OR contains(m, 'quebrado') OR contains(m, 'ruim') OR contains(m, 'cancelado') THEN 'negative'
              WHEN contains(m, 'excelente') OR contains(m, 'otimo') OR contains(m, 'perfeito') OR contains(m, 'rapido')
                   OR contains(m, 'recomendo') OR contains(m, 'amei') OR contains(m, 'qualidade') THEN 'positive'
              ELSE 'neutral' END AS sentiment
  FROM rv
),
rmart AS (
  SELECT order_id, review_score, is_bad_review, is_delivery_complaint,
         is_bad_review AND is_delivery_complaint AS delivery_complaint_in_bad_review, sentiment,
         review_creation_date, review_comment_message IS NOT NULL AS has_comment
  FROM silver_reviews
)"""

SILVER_REVIEWS = f"""WITH {_REVIEWS_CTE}
SELECT *, is_bad_review AND is_delivery_complaint AS delivery_complaint_in_bad_review FROM silver_reviews"""
REVIEW_MART = f"WITH {_REVIEWS_CTE} SELECT * FROM rmart"

REVIEW_OVERVIEW = f"""WITH {_REVIEWS_CTE},
a AS (SELECT count(*) AS total_reviews, count(*) FILTER (WHERE is_bad_review) AS bad_reviews,
             count(*) FILTER (WHERE delivery_complaint_in_bad_review) AS complaints_in_bad,
             sum(review_score) AS ssum, count(review_score) AS sn FROM rmart)
SELECT total_reviews, bad_reviews, complaints_in_bad, {_rr('ssum', 'sn', 2)} AS avg_score,
       {_rr('bad_reviews * 100', 'total_reviews', 1)} AS bad_pct,
       CASE WHEN total_reviews = 0 THEN NULL WHEN bad_reviews = 0 THEN 0.0
            ELSE {_rr('complaints_in_bad * 100', 'bad_reviews', 1)} END AS complaint_pct_of_bad
FROM a"""

SCORE_DISTRIBUTION = f"""WITH {_REVIEWS_CTE}
SELECT review_score, count(*) AS reviews FROM rmart WHERE review_score IS NOT NULL GROUP BY review_score"""

SENTIMENT_DISTRIBUTION = f"WITH {_REVIEWS_CTE} SELECT sentiment, count(*) AS reviews FROM rmart GROUP BY sentiment"

COMPLAINT_INDICATORS = f"""WITH {_REVIEWS_CTE},
a AS (SELECT count(*) FILTER (WHERE is_delivery_complaint) AS c0, count(*) FILTER (WHERE is_bad_review) AS c1,
             count(*) FILTER (WHERE review_score <= 2) AS c2, count(*) FILTER (WHERE review_score = 3) AS c3,
             count(review_score) - count(*) FILTER (WHERE has_comment) AS c4 FROM rmart)
SELECT 'atraso/delay' AS keyword, c0 AS count FROM a UNION ALL SELECT 'bad review', c1 FROM a
UNION ALL SELECT 'low score (1-2★)', c2 FROM a UNION ALL SELECT 'score 3★', c3 FROM a
UNION ALL SELECT 'no comment', c4 FROM a"""

_PAYMENTS_CTE = """
silver_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments,
         CASE WHEN payment_value < 0 THEN 0.0 ELSE payment_value END AS payment_value,
         payment_installments > 1 AS used_installments
  FROM shop_payments
  WHERE order_id IS NOT NULL AND payment_type IS NOT NULL AND payment_value IS NOT NULL AND NOT isnan(payment_value)
),
pmart AS (SELECT order_id, payment_type, payment_value, payment_installments, used_installments FROM silver_payments)"""

SILVER_PAYMENTS = f"WITH {_PAYMENTS_CTE} SELECT * FROM silver_payments"
PAYMENT_MART = f"WITH {_PAYMENTS_CTE} SELECT * FROM pmart"

PAYMENT_OVERVIEW = f"""WITH {_PAYMENTS_CTE},
a AS (SELECT count(*) AS payments, sum({_cents('payment_value')}) AS vsum, count(payment_value) AS vn,
             count(*) FILTER (WHERE used_installments) AS inst FROM pmart)
SELECT payments, {_rr('vsum', '100', 0)} AS revenue, {_rr('vsum', 'vn * 100', 0)} AS avg_payment,
       {_rr('inst * 100', 'payments', 1)} AS installment_pct FROM a"""

_METHODS = f"""
g AS (SELECT payment_type, count(order_id) AS orders, sum({_cents('payment_value')}) AS vsum,
             count(payment_value) AS vn FROM pmart WHERE payment_type IS NOT NULL GROUP BY payment_type),
methods AS (
  SELECT payment_type,
         array_to_string(list_transform(string_split(replace(payment_type, '_', ' '), ' '),
                         lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS label,
         orders, {_rr('vsum', 'vn * 100', 0)} AS avg_value, {_rr('vsum', '100', 0)} AS total_value,
         {_rr('orders * 100', 'sum(orders) OVER ()', 1)} AS share_pct
  FROM g
)"""

PAYMENT_METHODS = f"WITH {_PAYMENTS_CTE}, {_METHODS} SELECT * FROM methods"
TOP_PAYMENT_METHOD = f"""WITH {_PAYMENTS_CTE}, {_METHODS}
SELECT payment_type, label, orders, avg_value, total_value FROM methods
ORDER BY avg_value DESC NULLS LAST, payment_type COLLATE "C" LIMIT 1"""

_ITEMS_CTE = """
lines AS (
  SELECT * FROM shop_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price IS NOT NULL
    AND NOT isnan(price)
),
prods AS (SELECT product_id, product_category_name FROM shop_products
          WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL),
sellers AS (SELECT seller_id, seller_state, seller_city FROM shop_sellers WHERE seller_id IS NOT NULL),
silver_items AS (
  SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value,
         l.price + l.freight_value AS item_total_value, p.product_category_name, t.product_category_name_english,
         s.seller_state, s.seller_city
  FROM lines l
  LEFT JOIN prods p ON l.product_id = p.product_id
  LEFT JOIN category_names t ON p.product_category_name = t.product_category_name
  LEFT JOIN sellers s ON l.seller_id = s.seller_id
),
cmart AS (SELECT order_id, product_category_name_english, price, freight_value, item_total_value FROM silver_items)"""

SILVER_ITEMS = f"WITH {_ITEMS_CTE} SELECT * FROM silver_items"
CATEGORY_MART = f"WITH {_ITEMS_CTE} SELECT * FROM cmart"

CATEGORY_OVERVIEW = f"""WITH {_ITEMS_CTE},
a AS (SELECT count(DISTINCT product_category_name_english) AS categories,
             sum({_cents('item_total_value')}) AS rev, sum({_cents('price')}) AS psum, count(price) AS pn,
             sum({_cents('freight_value')}) AS fsum, count(freight_value) AS fn
      FROM cmart WHERE product_category_name_english IS NOT NULL),
b AS (SELECT categories, {_rr('rev', '100', 0)} AS revenue, {_rr('psum', 'pn * 100', 0)} AS avg_price,
             {_rr('fsum', 'fn * 100', 0)} AS avg_freight FROM a)
SELECT *, CASE WHEN avg_price + avg_freight <= 0 THEN 0.0
               ELSE {_rr('CAST(avg_freight AS BIGINT) * 100', 'CAST(avg_price + avg_freight AS BIGINT)', 1)} END
          AS freight_ratio_pct FROM b"""

_CATEGORY_PERF = f"""
cg AS (SELECT product_category_name_english, count(order_id) AS orders, sum({_cents('item_total_value')}) AS rev,
              sum({_cents('price')}) AS psum, count(price) AS pn, sum({_cents('freight_value')}) AS fsum,
              count(freight_value) AS fn
       FROM cmart WHERE product_category_name_english IS NOT NULL GROUP BY product_category_name_english),
cb AS (SELECT product_category_name_english, orders, {_rr('rev', '100', 1)} AS revenue,
              {_rr('psum', 'pn * 100', 1)} AS avg_price, {_rr('fsum', 'fn * 100', 1)} AS avg_freight FROM cg),
perf AS (SELECT *, {_rr('CAST(round(avg_freight * 10) AS BIGINT) * 100',
                        'CAST(round(avg_price * 10) AS BIGINT) + CAST(round(avg_freight * 10) AS BIGINT)', 1)}
                   AS freight_ratio_pct FROM cb)"""

CATEGORY_PERFORMANCE = f"WITH {_ITEMS_CTE}, {_CATEGORY_PERF} SELECT * FROM perf"
TOP_CATEGORIES = f"""WITH {_ITEMS_CTE}, {_CATEGORY_PERF}
SELECT product_category_name_english,
       CAST(row_number() OVER (ORDER BY orders DESC, product_category_name_english COLLATE "C") AS INTEGER) AS rank,
       orders, revenue, avg_price, avg_freight, freight_ratio_pct
FROM perf QUALIFY rank <= 10"""
HIGH_FREIGHT_CATEGORIES = f"""WITH {_ITEMS_CTE}, {_CATEGORY_PERF}
SELECT product_category_name_english,
       CAST(row_number() OVER (ORDER BY orders DESC, product_category_name_english COLLATE "C") AS INTEGER) AS rank,
       orders, freight_ratio_pct
FROM perf WHERE freight_ratio_pct > 30 QUALIFY rank <= 3"""
CATEGORY_FREIGHT_BANDS = f"""WITH {_ITEMS_CTE}, {_CATEGORY_PERF}
SELECT product_category_name_english, orders, freight_ratio_pct,
       CASE WHEN freight_ratio_pct IS NULL THEN NULL WHEN freight_ratio_pct < 20 THEN 'green'
            WHEN freight_ratio_pct < 30 THEN 'orange' ELSE 'red' END AS freight_level
FROM perf"""

RULE_ORDER_DATES = f"""WITH p AS (
  SELECT {_parse('order_purchase_timestamp')} AS pt, {_parse('order_delivered_customer_date')} AS dt, order_status
  FROM shop_orders),
c AS (SELECT count(*) FILTER (WHERE dt < pt) AS a, count(*) FILTER (WHERE dt IS NOT NULL AND
             coalesce(order_status = 'delivered', false) = false) AS b FROM p)
SELECT 'orders' AS table_name, 'delivery_after_purchase' AS "check",
       CASE WHEN a > 0 THEN 'ERROR' ELSE 'PASSED' END AS severity, a AS affected_rows FROM c
UNION ALL
SELECT 'orders', 'delivery_date_only_when_delivered', CASE WHEN b > 0 THEN 'ERROR' ELSE 'PASSED' END, b FROM c"""

RULE_STRICTLY_POSITIVE = """WITH a AS (SELECT count(*) FILTER (WHERE payment_value <= 0) AS n FROM shop_payments),
b AS (SELECT count(*) FILTER (WHERE product_weight_g <= 0) AS n FROM shop_products)
SELECT 'payments' AS table_name, 'payment_value_positive' AS "check",
       CASE WHEN n > 0 THEN 'ERROR' ELSE 'PASSED' END AS severity, n AS affected_rows FROM a
UNION ALL SELECT 'products', 'product_weight_positive', CASE WHEN n > 0 THEN 'ERROR' ELSE 'PASSED' END, n FROM b"""

RULE_ITEM_SEQUENCE = """WITH g AS (
  SELECT order_id, list_sort(list(order_item_id)) AS ids, count(*) AS n FROM shop_items
  WHERE order_id IS NOT NULL GROUP BY order_id),
b AS (SELECT count(*) FILTER (WHERE ids IS DISTINCT FROM CAST(range(1, n + 1) AS INTEGER[])) AS n FROM g)
SELECT 'items' AS table_name, 'item_sequence' AS "check", CASE WHEN n > 0 THEN 'ERROR' ELSE 'PASSED' END AS severity,
       n AS affected_rows FROM b"""

_RECONCILE = f"""
paid AS (SELECT order_id, sum({_cents('payment_value')}) FILTER (WHERE payment_value IS NOT NULL AND NOT isnan(payment_value)) AS p
         FROM shop_payments WHERE order_id IS NOT NULL GROUP BY order_id),
due AS (SELECT order_id, sum(coalesce({_cents('price')}, 0) + coalesce({_cents('freight_value')}, 0)) AS d
        FROM shop_items WHERE order_id IS NOT NULL GROUP BY order_id),
both_sides AS (SELECT coalesce(paid.order_id, due.order_id) AS order_id, coalesce(p, 0) AS p, coalesce(d, 0) AS d
               FROM paid FULL OUTER JOIN due ON paid.order_id = due.order_id),
broken AS (SELECT * FROM both_sides WHERE abs(p - d) > 1)"""

RULE_PAYMENT_RECONCILIATION = f"""WITH {_RECONCILE}
SELECT 'payments' AS table_name, 'payment_reconciliation' AS "check",
       CASE WHEN count(*) > 0 THEN 'ERROR' ELSE 'PASSED' END AS severity, count(*) AS affected_rows FROM broken"""

UNRECONCILED_ORDERS = f"""WITH {_RECONCILE}
SELECT order_id, p / 100.0 AS paid, d / 100.0 AS due, (p - d) / 100.0 AS difference FROM broken"""

RULE_REVIEW_AFTER_DELIVERY = f"""WITH r AS (
  SELECT order_id, CAST({_parse('review_creation_date')} AS DATE) AS rd FROM shop_reviews WHERE order_id IS NOT NULL),
o AS (SELECT order_id, CAST({_parse('order_delivered_customer_date')} AS DATE) AS od FROM shop_orders
      WHERE order_id IS NOT NULL),
c AS (SELECT count(*) AS n FROM r JOIN o ON r.order_id = o.order_id WHERE rd < od)
SELECT 'reviews' AS table_name, 'review_after_delivery' AS "check",
       CASE WHEN n > 0 THEN 'ERROR' ELSE 'PASSED' END AS severity, n AS affected_rows FROM c"""

_ENTITY_TOPICS = ("shop.orders", "shop.items", "shop.customers", "shop.payments", "shop.reviews", "shop.products",
                  "shop.sellers")
_TOPICS_VALUES = ", ".join(f"('{t}')" for t in _ENTITY_TOPICS)

FEED_INGEST_COUNTS = f"""WITH t(source_topic) AS (VALUES {_TOPICS_VALUES}),
pub AS (SELECT topic, count(*) AS n FROM topic_messages GROUP BY topic),
dl AS (
  SELECT json_extract_string(p, '$._source_topic') AS st FROM (
    SELECT TRY_CAST(decode(payload) AS VARCHAR) AS p FROM topic_messages WHERE topic = 'shop.dead_letter')
  WHERE json_valid(p) AND json_type(p) = 'OBJECT' AND json_type(p, '$._source_topic') = 'VARCHAR'),
dead AS (SELECT st, count(*) AS n FROM dl GROUP BY st)
SELECT t.source_topic, coalesce(pub.n, 0) AS published, coalesce(dead.n, 0) AS dead_lettered,
       {_rr('coalesce(dead.n, 0) * 100', 'coalesce(pub.n, 0) + coalesce(dead.n, 0)', 1)} AS dead_pct
FROM t LEFT JOIN pub ON t.source_topic = pub.topic LEFT JOIN dead ON t.source_topic = dead.st"""

_GATES = {
    "orders": ("shop_orders", "order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL"),
    "items": ("shop_items", "order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL "
                            "AND price IS NOT NULL AND NOT isnan(price)"),
    "customers": ("shop_customers", "customer_id IS NOT NULL AND customer_unique_id IS NOT NULL"),
    "payments": ("shop_payments", "order_id IS NOT NULL AND payment_type IS NOT NULL AND payment_value IS NOT NULL "
                                  "AND NOT isnan(payment_value)"),
    "reviews": ("shop_reviews", "order_id IS NOT NULL AND review_score IS NOT NULL"),
    "products": ("shop_products", "product_id IS NOT NULL AND product_category_name IS NOT NULL"),
    "sellers": ("shop_sellers", "seller_id IS NOT NULL"),
}

SOURCE_INGEST = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, 'shop.{name}' AS topic, count(*) FILTER (WHERE coalesce({cond}, false)) AS sent, "
    f"count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS dead FROM {table}"
    for name, (table, cond) in _GATES.items())

RECENT_VIOLATIONS = """WITH tail AS (SELECT line_no, line FROM check_log ORDER BY line_no DESC LIMIT 20),
ok AS (SELECT line_no, line FROM tail
       WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.is_valid') = 'BOOLEAN'
         AND json_extract(line, '$.is_valid')::BOOLEAN = false),
v AS (SELECT line_no, json_extract_string(line, '$.table_name') AS table_name,
             unnest(json_extract(line, '$.violations[*]')) AS e FROM ok)
SELECT line_no, table_name, json_extract_string(e, '$.check') AS "check", json_extract_string(e, '$.details') AS details,
       TRY_CAST(json_extract(e, '$.affected_rows') AS BIGINT) AS affected_rows,
       json_extract_string(e, '$.severity') AS severity
FROM v"""

REPEAT_CUSTOMERS = f"""WITH o AS (SELECT order_id, customer_id FROM shop_orders
           WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL),
c AS (SELECT customer_id, customer_unique_id FROM shop_customers
      WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL),
p AS (SELECT customer_unique_id, count(DISTINCT order_id) AS orders FROM o JOIN c USING (customer_id)
      GROUP BY customer_unique_id),
a AS (SELECT count(*) AS persons, count(*) FILTER (WHERE orders > 1) AS repeat_persons, sum(orders) AS n FROM p)
SELECT persons, repeat_persons, {_rr('repeat_persons * 100', 'persons', 1)} AS repeat_pct,
       {_rr('n', 'persons', 2)} AS avg_orders_per_person FROM a"""


def _column_profile_sql() -> str:
    """Per column of every export: completeness and exact 2-decimal statistics."""
    from orderlake.contracts import CONTRACTS

    names = ["mean", "median", "std", "min", "max", "negative_count", "zero_count"]
    parts = []
    for table, contract in CONTRACTS.items():
        for pos, col in enumerate(contract.schema, 1):
            c = f'"{col.name}"'
            v = f"(CASE WHEN NOT isnan({c}) THEN {c} END)" if col.dataType.typeName() == "double" else c
            n = f"count({v})"
            nulls = f"(count(*) - {n})"
            if col.dataType.typeName() in ("integer", "double"):
                billionths = f"sum(CAST({v}::DECIMAL(38,9) * 1000000000 AS HUGEINT))"
                stats = [
                    f"CASE WHEN {n} > 0 THEN {_rr(billionths, f'{n} * 1000000000', 2)} END",
                    f"CAST(round(median({v}::DECIMAL(38,9)), 2) AS DOUBLE)",
                    f"round(stddev_samp({v}), 2)",
                    f"round(min({v})::DOUBLE, 2)",
                    f"round(max({v})::DOUBLE, 2)",
                    f"CASE WHEN {n} > 0 THEN count(*) FILTER (WHERE {v} < 0) END",
                    f"CASE WHEN {n} > 0 THEN count(*) FILTER (WHERE {v} = 0) END",
                ]
            else:
                stats = ["NULL::DOUBLE"] * 5 + ["NULL::BIGINT"] * 2
            parts.append(
                f"SELECT '{table}' AS table_name, '{col.name}' AS column_name, {pos} AS position, "
                f"{nulls} AS null_count, {_rr(f'{nulls} * 100', 'count(*)', 2)} AS null_pct, "
                f"{_rr(f'{n} * 100', 'count(*)', 2)} AS completeness_pct, "
                + ", ".join(f"{e} AS {a}" for e, a in zip(stats, names))
                + f" FROM shop_{table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE = _column_profile_sql()

LEAST_COMPLETE_COLUMNS = f"""WITH p AS ({COLUMN_PROFILE})
SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY completeness_pct, position) AS INTEGER)
       AS rank, column_name, completeness_pct
FROM p QUALIFY rank <= 3"""


def _quality_report_sql() -> str:
    from orderlake.contracts import CONTRACTS

    parts = []
    for table, contract in CONTRACTS.items():
        k = len(contract.schema)
        parts.append(
            f"SELECT '{table}' AS table_name, count(*) AS row_count, {k} AS column_count, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_{table})) AS full_duplicate_rows "
            f"FROM shop_{table}")
    sizes = "\nUNION ALL\n".join(parts)
    return f"""WITH p AS ({COLUMN_PROFILE}),
comp AS (SELECT table_name, sum(CAST(round(completeness_pct * 100) AS BIGINT)) AS csum FROM p GROUP BY table_name),
s AS ({sizes}),
d AS (SELECT s.*, csum, {_rr('full_duplicate_rows * 100', 'row_count', 2)} AS full_duplicate_pct FROM s JOIN comp USING (table_name))
SELECT table_name, row_count, column_count, full_duplicate_rows, full_duplicate_pct,
       row_count - full_duplicate_rows AS unique_rows,
       CASE WHEN row_count > 0 THEN least(greatest(
           {_rr('csum - column_count * CAST(round(full_duplicate_pct * 100) AS BIGINT)', 'column_count * 100', 2)},
           0.0), 100.0) END AS overall_score
FROM d"""


QUALITY_REPORT = _quality_report_sql()


def _validation_sql() -> str:
    """One row per contract check of every export, as contract validation defines them."""
    from orderlake.contracts import CONTRACTS

    rows = []
    for table, contract in CONTRACTS.items():
        src = f"shop_{table}"

        def check(name: str, count_sql: str, kind: str = "error") -> str:
            if kind == "error":
                sev = "CASE WHEN n > 0 THEN 'ERROR' ELSE 'PASSED' END"
                return (f"SELECT '{table}' AS table_name, '{name}' AS \"check\", {sev} AS severity, "
                        f"n AS affected_rows FROM (SELECT ({count_sql}) AS n)")
            return f"SELECT '{table}', '{name}', 'WARNING', n FROM (SELECT ({count_sql}) AS n) WHERE {kind}"

        rows.append(check("required_columns", "0"))
        for col in contract.schema:
            c = f'"{col.name}"'
            missing = f"({c} IS NULL OR isnan({c}))" if col.dataType.typeName() == "double" else f"{c} IS NULL"
            nulls = f"SELECT count(*) FILTER (WHERE {missing}) FROM {src}"
            if not col.nullable:
                rows.append(check(f"null_check_{col.name}", nulls))
            else:
                rows.append(check(f"high_null_{col.name}", nulls, f"n * 5 > (SELECT count(*) FROM {src}) * 4"))
            limits = {x.test: x.bound for x in contract.limits if x.column == col.name}
            if ">=" in limits:
                rows.append(check(f"min_value_{col.name}", f"SELECT count(*) FILTER (WHERE {c} < {limits['>=']!r}) FROM {src}"))
            if "<=" in limits:
                rows.append(check(f"max_value_{col.name}",
                                  f"SELECT count(*) FILTER (WHERE {c} > {limits['<=']!r} AND NOT ({missing})) FROM {src}"))
            if "in" in limits:
                values = ", ".join(f"'{v}'" for v in limits["in"])
                rows.append(check(f"allowed_values_{col.name}",
                                  f"SELECT count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({values})) FROM {src}"))
        pk = ", ".join(f'"{k}"' for k in contract.key)
        rows.append(check("primary_key_uniqueness",
                          f"SELECT (SELECT count(*) FROM {src}) - (SELECT count(*) FROM (SELECT DISTINCT {pk} FROM {src}))"))
        rows.append(check("duplicate_rows",
                          f"SELECT (SELECT count(*) FROM {src}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {src}))",
                          "n > 0"))
    return "\nUNION ALL\n".join(rows)


VALIDATE_ALL_TABLES = _validation_sql()

DELIVERY_TAB = f"""SELECT ov.*, tr.trend_pct, tr.direction,
       CASE WHEN ov.late_pct IS NULL THEN NULL WHEN ov.late_pct > 40 THEN 'danger'
            WHEN ov.late_pct > 20 THEN 'warning' ELSE 'success' END AS late_level,
       (SELECT customer_state FROM ({TOP_STATES}) WHERE rank = 1) AS busiest_state,
       (SELECT customer_state FROM ({WORST_STATE})) AS worst_state
FROM ({DELIVERY_OVERVIEW}) ov, ({LATE_RATE_TREND}) tr"""

REVIEW_TAB = f"""SELECT ov.*,
       CASE WHEN avg_score IS NULL THEN NULL WHEN avg_score >= 4 THEN 'green' WHEN avg_score >= 3 THEN 'orange'
            ELSE 'red' END AS score_level,
       CASE WHEN complaint_pct_of_bad IS NULL THEN NULL WHEN complaint_pct_of_bad >= 60 THEN 'danger'
            WHEN complaint_pct_of_bad >= 40 THEN 'warning' ELSE 'info' END AS complaint_level,
       (SELECT sentiment FROM ({SENTIMENT_DISTRIBUTION}) ORDER BY reviews DESC, sentiment COLLATE "C" LIMIT 1)
           AS top_sentiment
FROM ({REVIEW_OVERVIEW}) ov"""

PAYMENT_TAB = f"""SELECT ov.*,
       CASE WHEN installment_pct IS NULL THEN NULL WHEN installment_pct >= 45 THEN 'success' ELSE 'warning' END
           AS installment_level,
       CASE WHEN installment_pct IS NULL THEN NULL ELSE installment_pct BETWEEN 40 AND 60 END AS installment_on_target,
       (SELECT count(*) FROM ({PAYMENT_METHODS})) AS methods,
       (SELECT payment_type FROM ({TOP_PAYMENT_METHOD})) AS top_method
FROM ({PAYMENT_OVERVIEW}) ov"""

CATEGORY_TAB = f"""SELECT ov.*,
       CASE WHEN freight_ratio_pct IS NULL THEN NULL WHEN freight_ratio_pct > 30 THEN 'danger'
            WHEN freight_ratio_pct > 20 THEN 'warning' ELSE 'none' END AS freight_level,
       (SELECT product_category_name_english FROM ({TOP_CATEGORIES}) WHERE rank = 1) AS busiest_category,
       coalesce((SELECT list(product_category_name_english ORDER BY rank) FROM ({HIGH_FREIGHT_CATEGORIES})),
                []::VARCHAR[]) AS high_freight
FROM ({CATEGORY_OVERVIEW}) ov"""

KPI_BANDS = f"""WITH d AS ({DELIVERY_OVERVIEW}), r AS ({REVIEW_OVERVIEW}), p AS ({PAYMENT_OVERVIEW}),
c AS ({CATEGORY_OVERVIEW}), t AS ({LATE_RATE_TREND})
SELECT 'late_pct' AS metric, late_pct AS value, CASE WHEN late_pct IS NULL THEN NULL WHEN late_pct > 40 THEN 'danger'
       WHEN late_pct > 20 THEN 'warning' ELSE 'success' END AS level FROM d
UNION ALL SELECT 'complaint_pct_of_bad', complaint_pct_of_bad, CASE WHEN complaint_pct_of_bad IS NULL THEN NULL
       WHEN complaint_pct_of_bad >= 60 THEN 'danger' WHEN complaint_pct_of_bad >= 40 THEN 'warning' ELSE 'info' END FROM r
UNION ALL SELECT 'avg_score', avg_score, CASE WHEN avg_score IS NULL THEN NULL WHEN avg_score >= 4 THEN 'green'
       WHEN avg_score >= 3 THEN 'orange' ELSE 'red' END FROM r
UNION ALL SELECT 'installment_pct', installment_pct, CASE WHEN installment_pct IS NULL THEN NULL
       WHEN installment_pct >= 45 THEN 'success' ELSE 'warning' END FROM p
UNION ALL SELECT 'freight_ratio_pct', freight_ratio_pct, CASE WHEN freight_ratio_pct IS NULL THEN NULL
       WHEN freight_ratio_pct > 30 THEN 'danger' WHEN freight_ratio_pct > 20 THEN 'warning' ELSE 'none' END FROM c
UNION ALL SELECT 'late_trend_pct', trend_pct, CASE WHEN trend_pct IS NULL THEN NULL WHEN trend_pct > 0 THEN 'worse'
       WHEN trend_pct < 0 THEN 'better' ELSE 'unchanged' END FROM t"""

QUALITY_TAB = f"""WITH q AS ({QUALITY_REPORT}), v AS ({VALIDATE_ALL_TABLES}),
c AS (SELECT table_name, count(*) FILTER (WHERE severity = 'ERROR') AS errors,
             count(*) FILTER (WHERE severity = 'WARNING') AS warnings FROM v GROUP BY table_name)
SELECT q.table_name, overall_score,
       CASE WHEN overall_score IS NULL THEN NULL WHEN overall_score >= 90 THEN 'green'
            WHEN overall_score >= 70 THEN 'orange' ELSE 'red' END AS score_level,
       coalesce(errors, 0) AS errors, coalesce(warnings, 0) AS warnings
FROM q LEFT JOIN c USING (table_name)"""

VALIDATION_SUMMARY = f"""WITH v AS ({VALIDATE_ALL_TABLES}),
per AS (SELECT table_name, count(*) FILTER (WHERE severity = 'ERROR') AS violations,
               count(*) FILTER (WHERE severity = 'WARNING') AS warnings,
               count(*) FILTER (WHERE severity = 'PASSED') AS passed FROM v GROUP BY table_name)
SELECT *, CASE WHEN violations = 0 THEN 'PASSED' ELSE 'FAILED' END AS status FROM per
UNION ALL
SELECT 'ALL', sum(violations), sum(warnings), sum(passed),
       CASE WHEN sum(violations) = 0 THEN 'PASSED' ELSE 'FAILED' END FROM per"""

# Unicode whitespace as Java's (?U)\s sees it: ASCII controls \t \n \x0B \f \r, U+0085 and every Z separator.
_WS = r"\t\n\x0B\f\r\x{85}\p{Z}"


def _normalize(text: str) -> str:
    folded = f"translate(lower(coalesce({text}, '')), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc')"
    spaced = f"regexp_replace({folded}, '[^a-z0-9{_WS}]', ' ', 'g')"
    return f"regexp_replace({spaced}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _list(words) -> str:
    return "[" + ", ".join(f"'{w}'" for w in words) + "]"


def _lexicon_columns() -> str:
    from orderlake.functions import lexicon

    t = "t"
    tokens = f"list_distinct(string_split_regex({t}, '[{_WS}]+'))"
    pos = f"len(list_filter({tokens}, lambda w: list_contains({_list(lexicon.LEXICON_POSITIVE)}, w)))"
    neg = f"len(list_filter({tokens}, lambda w: list_contains({_list(lexicon.LEXICON_NEGATIVE)}, w)))"
    complaint = " OR ".join(f"contains({t}, '{w}')" for w in lexicon.LEXICON_COMPLAINT)
    return (f"CASE WHEN {neg} > {pos} THEN 'negative' WHEN {pos} > {neg} THEN 'positive' ELSE 'neutral' END "
            f"AS lex_sentiment, ({complaint}) AS lex_complaint")


_LEXICON_CTE = f"""
lx AS (
  SELECT *, {_lexicon_columns()}
  FROM (SELECT *, {_normalize("coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, '')")} AS t
        FROM shop_reviews)
)"""

TEXT_NORMALIZE = f"""SELECT review_id, review_comment_message, {_normalize('review_comment_message')} AS normalized
FROM shop_reviews"""

LEXICON_SENTIMENT = f"WITH {_LEXICON_CTE} SELECT review_id, lex_sentiment AS sentiment FROM lx"
LEXICON_COMPLAINT = f"WITH {_LEXICON_CTE} SELECT review_id, lex_complaint AS is_delivery_complaint FROM lx"

REVIEW_ENRICH = f"""WITH {_LEXICON_CTE}
SELECT review_id, order_id, review_score, lex_sentiment AS sentiment, lex_complaint AS is_delivery_complaint,
       coalesce(review_score <= 3, false) AS is_bad_review,
       coalesce(review_score <= 3, false) AND lex_complaint AS delivery_complaint_in_bad_review
FROM lx"""

REVIEW_MART_LEXICON = f"""WITH {_LEXICON_CTE}
SELECT order_id, review_score, review_score <= 3 AS is_bad_review, lex_complaint AS is_delivery_complaint,
       review_score <= 3 AND lex_complaint AS delivery_complaint_in_bad_review, lex_sentiment AS sentiment,
       {_parse('review_creation_date')} AS review_creation_date, review_comment_message IS NOT NULL AS has_comment
FROM lx WHERE order_id IS NOT NULL AND review_score IS NOT NULL"""

CLASSIFIER_AGREEMENT = f"""WITH {_LEXICON_CTE}
SELECT regex_sentiment, lexicon_sentiment, regex_complaint, lexicon_complaint, count(*) AS reviews
FROM (
  SELECT CASE WHEN contains(m, 'pessimo') OR contains(m, 'horrivel') OR contains(m, 'problema') OR contains(m, 'defeito')
                   OR contains(m, 'quebrado') OR contains(m, 'ruim') OR contains(m, 'cancelado') THEN 'negative'
              WHEN contains(m, 'excelente') OR contains(m, 'otimo') OR contains(m, 'perfeito') OR contains(m, 'rapido')
                   OR contains(m, 'recomendo') OR contains(m, 'amei') OR contains(m, 'qualidade') THEN 'positive'
              ELSE 'neutral' END AS regex_sentiment,
         lex_sentiment AS lexicon_sentiment,
         (contains(m, 'atraso') OR contains(m, 'atrasou') OR contains(m, 'nao recebi') OR contains(m, 'nao chegou')
          OR contains(m, 'demora') OR contains(m, 'demorou') OR contains(m, 'prazo') OR contains(m, 'entrega')
          OR contains(m, 'extraviado') OR contains(m, 'perdido')) AS regex_complaint,
         lex_complaint AS lexicon_complaint
  FROM (SELECT *, lower(coalesce(review_comment_message, '')) AS m FROM lx
        WHERE order_id IS NOT NULL AND review_score IS NOT NULL))
GROUP BY ALL"""


# The broker feed decoded as bronze rows: payloads that are UTF-8 JSON objects fill the contract
# columns by type (strings from JSON strings, integers from JSON integers, doubles from any number).

def _json_field(name: str, dtype: str) -> str:
    path = f"'$.{name}'"
    kind = f"json_type(p, {path})"
    if dtype == "integer":
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(p, {path}) AS INTEGER) END"
    if dtype == "double":
        return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN TRY_CAST(json_extract(p, {path}) AS DOUBLE) END")
    return f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(p, {path}) END"


def _feed_ctes(prefix: str) -> str:
    """CTEs ``feed`` (every message with its validity) and ``<prefix><table>`` (decoded rows per topic)."""
    from orderlake.contracts import CONTRACTS

    # p is the payload text when it is one JSON object and '{}' otherwise, so decoding never fails
    ctes = ["""feed AS (
  SELECT topic, kafka_partition, kafka_offset, published_at, payload, ok, CASE WHEN ok THEN txt ELSE '{}' END AS p
  FROM (SELECT *, coalesce(json_type(CASE WHEN json_valid(txt) THEN txt ELSE 'null' END) = 'OBJECT', false) AS ok
        FROM (SELECT *, TRY(decode(payload)) AS txt FROM topic_messages)))"""]
    for table, contract in CONTRACTS.items():
        cols = ", ".join(f"{_json_field(c.name, c.dataType.typeName())} AS {c.name}"
                         for c in contract.read_schema())
        ctes.append(f"{prefix}{table} AS (SELECT {cols} FROM feed WHERE topic = 'shop.{table}' AND ok)")
    return ",\n".join(ctes)


_ENTITY_VALUES = ", ".join(f"('shop.{t}')" for t in ("orders", "items", "customers", "payments", "reviews",
                                                     "products", "sellers"))

BRONZE_STREAM = f"""WITH {_feed_ctes('bronze_')},
t(topic) AS (VALUES {_ENTITY_VALUES}),
c AS (SELECT topic, count(*) AS messages, count(*) FILTER (WHERE ok) AS bronze_rows,
             count(*) FILTER (WHERE NOT ok) AS malformed FROM feed GROUP BY topic)
SELECT t.topic, coalesce(messages, 0) AS messages, coalesce(bronze_rows, 0) AS bronze_rows,
       coalesce(malformed, 0) AS malformed
FROM t LEFT JOIN c USING (topic)"""

DEAD_LETTER_CAPTURE = f"""WITH {_feed_ctes('bronze_')}
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN NOT ok THEN topic ELSE {_json_field('_source_topic', 'string')} END AS source_topic,
       CASE WHEN NOT ok THEN 'malformed_json' ELSE {_json_field('_dead_reason', 'string')} END AS dead_reason,
       payload
FROM feed WHERE topic = 'shop.dead_letter' OR NOT ok"""

_FEED_AS_EXPORTS = _feed_ctes("shop_")

SILVER_STREAM = f"WITH {_FEED_AS_EXPORTS}, {_SILVER_ORDERS_CTE} SELECT * FROM silver_orders"
GOLD_STREAM = f"WITH {_FEED_AS_EXPORTS}, {_SILVER_ORDERS_CTE} SELECT * FROM mart"

GOLD_SUMMARIES = f"""WITH {_FEED_AS_EXPORTS}, {_SILVER_ORDERS_CTE},
s AS (SELECT customer_state, count(order_id) AS total_orders, count(*) FILTER (WHERE is_late) AS late_orders,
             sum({_cents('delivery_days')}) AS dsum, count(delivery_days) AS dn
      FROM mart WHERE customer_state IS NOT NULL GROUP BY customer_state)
SELECT customer_state, total_orders, late_orders, {_rr('late_orders * 100', 'total_orders', 1)} AS late_pct,
       {_rr('dsum', 'dn * 100', 1)} AS avg_delivery_days FROM s"""

LAKE_END_TO_END = f"""WITH {_FEED_AS_EXPORTS}, {_SILVER_ORDERS_CTE}, {_ITEMS_CTE}, {_PAYMENTS_CTE}, {_REVIEWS_CTE}
SELECT 'bronze' AS layer, 'orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count
UNION ALL SELECT 'bronze', 'items', (SELECT count(*) FROM shop_items)
UNION ALL SELECT 'bronze', 'customers', (SELECT count(*) FROM shop_customers)
UNION ALL SELECT 'bronze', 'payments', (SELECT count(*) FROM shop_payments)
UNION ALL SELECT 'bronze', 'reviews', (SELECT count(*) FROM shop_reviews)
UNION ALL SELECT 'bronze', 'products', (SELECT count(*) FROM shop_products)
UNION ALL SELECT 'bronze', 'sellers', (SELECT count(*) FROM shop_sellers)
UNION ALL SELECT 'silver', 'orders', (SELECT count(*) FROM silver_orders)
UNION ALL SELECT 'silver', 'items', (SELECT count(*) FROM silver_items)
UNION ALL SELECT 'silver', 'payments', (SELECT count(*) FROM silver_payments)
UNION ALL SELECT 'silver', 'reviews', (SELECT count(*) FROM silver_reviews)
UNION ALL SELECT 'gold', 'delivery_kpis', (SELECT count(*) FROM mart)
UNION ALL SELECT 'gold', 'review_kpis', (SELECT count(*) FROM rmart)
UNION ALL SELECT 'gold', 'payment_kpis', (SELECT count(*) FROM pmart)
UNION ALL SELECT 'gold', 'category_kpis', (SELECT count(*) FROM cmart)
UNION ALL SELECT 'dead_letter', 'dead_letters', (SELECT count(*) FROM feed WHERE topic = 'shop.dead_letter' OR NOT ok)"""

VALIDATE_BRONZE_FEED = f"WITH {_FEED_AS_EXPORTS} {_validation_sql()}"


MONTHLY_DELIVERY_TREND = f"""WITH {_SILVER_ORDERS_CTE},
m AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(order_id) AS orders,
             count(*) FILTER (WHERE is_late) AS late, sum({_cents('delivery_days')}) AS dsum,
             count(delivery_days) AS dn
      FROM mart WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT month, orders, late, {_rr('late * 100', 'orders', 1)} AS late_pct,
       {_rr('dsum', 'dn * 100', 1)} AS avg_delivery_days FROM m"""


SELLER_PERFORMANCE = f"""WITH {_SILVER_ORDERS_CTE}, {_ITEMS_CTE},
lateness AS (SELECT order_id, max(coalesce(is_late, false)) AS order_late FROM mart
             WHERE order_id IS NOT NULL GROUP BY order_id),
j AS (SELECT i.*, l.order_late FROM silver_items i LEFT JOIN lateness l ON i.order_id = l.order_id
      WHERE i.seller_state IS NOT NULL),
g AS (SELECT seller_state, count(*) AS lines, count(order_late) AS delivered_lines,
             count(*) FILTER (WHERE order_late) AS late_lines,
             sum({_cents('price')}) AS psum, count(price) AS pn, sum({_cents('freight_value')}) AS fsum,
             count(freight_value) AS fn
      FROM j GROUP BY seller_state),
b AS (SELECT seller_state, lines, delivered_lines, late_lines,
             {_rr('late_lines * 100', 'delivered_lines', 1)} AS late_pct,
             {_rr('psum', 'pn * 100', 1)} AS avg_price, {_rr('fsum', 'fn * 100', 1)} AS avg_freight FROM g)
SELECT *, {_rr('CAST(round(avg_freight * 10) AS BIGINT) * 100',
               'CAST(round(avg_price * 10) AS BIGINT) + CAST(round(avg_freight * 10) AS BIGINT)', 1)}
       AS freight_ratio_pct FROM b"""


LATE_DELIVERY_CAUSES = f"""WITH {_SILVER_ORDERS_CTE},
late AS (SELECT DISTINCT order_id, customer_state, order_delivered_carrier_date AS handed FROM silver_orders
         WHERE is_late AND customer_state IS NOT NULL),
cause AS (SELECT customer_state,
                 CASE WHEN EXISTS (SELECT 1 FROM shop_items i WHERE i.order_id = late.order_id
                                   AND late.handed > {_parse('i.shipping_limit_date')}) THEN 'seller'
                      WHEN handed IS NOT NULL AND EXISTS (SELECT 1 FROM shop_items i WHERE i.order_id = late.order_id
                                   AND {_parse('i.shipping_limit_date')} IS NOT NULL) THEN 'carrier' END AS cause
          FROM late),
n AS (SELECT customer_state, count(*) AS late_orders, count(*) FILTER (WHERE cause = 'seller') AS seller_late,
             count(*) FILTER (WHERE cause = 'carrier') AS carrier_late,
             count(*) FILTER (WHERE cause IS NULL) AS unknown_cause FROM cause GROUP BY customer_state)
SELECT *, {_rr('seller_late * 100', '(seller_late + carrier_late)', 1)} AS seller_pct FROM n"""

LATE_DELIVERY_IMPACT = f"""WITH {_SILVER_ORDERS_CTE}, {_REVIEWS_CTE},
kinds AS (SELECT order_id, CASE WHEN bool_or(coalesce(is_late, false)) THEN 'late' ELSE 'on_time' END AS delivery
          FROM mart GROUP BY order_id),
n AS (SELECT d.delivery, (SELECT count(*) FROM kinds k WHERE k.delivery = d.delivery) AS orders,
             count(r.order_id) AS reviews, count(*) FILTER (WHERE r.is_bad_review) AS bad_reviews,
             count(*) FILTER (WHERE r.is_delivery_complaint) AS complaints,
             sum(r.review_score) AS score, count(r.review_score) AS scored
      FROM (VALUES ('late'), ('on_time')) d(delivery) LEFT JOIN kinds k ON k.delivery = d.delivery
           LEFT JOIN rmart r ON r.order_id = k.order_id GROUP BY d.delivery),
punctual AS (SELECT reviews AS o_reviews, bad_reviews AS o_bad FROM n WHERE delivery = 'on_time')
SELECT delivery, orders, reviews, bad_reviews, {_rr('bad_reviews * 100', 'reviews', 1)} AS bad_pct,
       {_rr('complaints * 100', 'reviews', 1)} AS complaint_pct, {_rr('score', 'scored', 2)} AS avg_score,
       {_rr('bad_reviews * o_reviews', '(reviews * o_bad)', 2)} AS bad_ratio FROM n, punctual"""


def _order_columns(*, fed: bool) -> str:
    from orderlake.contracts import CONTRACTS

    names = CONTRACTS["orders"].schema.names
    return ", ".join(f"{_json_field(x, 'string')} AS {x}" if fed else x for x in names)


MERGE_HISTORY = f"""WITH {_FEED_AS_EXPORTS.split('shop_orders AS')[0].rstrip().rstrip(',')},
versions AS (
  SELECT {_order_columns(fed=True)}, 'feed' AS origin, published_at, kafka_partition, kafka_offset
  FROM feed WHERE topic = 'shop.orders' AND ok
  UNION ALL SELECT {_order_columns(fed=False)}, 'export', NULL, NULL, NULL FROM shop_orders),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY origin DESC, published_at DESC, kafka_partition DESC, kafka_offset DESC,
         {', '.join(f'{x} DESC NULLS LAST' for x in _order_columns(fed=False).split(', '))}) AS place
  FROM versions WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL)
SELECT {_order_columns(fed=False)}, origin FROM ranked WHERE place = 1"""

LIVE_SALES_BY_HOUR = f"""WITH {_FEED_AS_EXPORTS.split('shop_orders AS')[0].rstrip().rstrip(',')},
o AS (SELECT min(published_at) AS t FROM feed
      WHERE topic = 'shop.orders' AND ok AND {_json_field('customer_id', 'string')} IS NOT NULL AND {_json_field('order_status', 'string')} IS NOT NULL
        AND {_json_field('order_id', 'string')} IS NOT NULL GROUP BY {_json_field('order_id', 'string')}),
p AS (SELECT min(published_at) AS t, any_value({_json_field('payment_value', 'double')}) AS v FROM feed
      WHERE topic = 'shop.payments' AND ok AND {_json_field('order_id', 'string')} IS NOT NULL AND {_json_field('payment_type', 'string')} IS NOT NULL
        AND {_json_field('payment_value', 'double')} IS NOT NULL GROUP BY payload),
u AS (SELECT t, 1 AS o, 0 AS p, 0 AS v FROM o UNION ALL SELECT t, 0, 1, CAST(greatest(v, 0)::DECIMAL(38,9) * 1000000000 AS HUGEINT) FROM p)
SELECT date_trunc('hour', t) AS hour, sum(o)::BIGINT AS orders, sum(p)::BIGINT AS payments, {_rr('sum(v)', '1000000000', 2)} AS revenue
FROM u GROUP BY 1"""


def _broken_reference(child: str, column: str, parent: str) -> str:
    views = {x: x if x == "category_names" else f"shop_{x}" for x in (child, parent)}
    lost = f"{column} NOT IN (SELECT {column} FROM {views[parent]} WHERE {column} IS NOT NULL)"
    return f"""SELECT '{child}' AS child_table, '{column}' AS column_name, '{parent}' AS parent_table, count({column}) AS child_rows,
  count(*) FILTER (WHERE {lost}) AS orphan_rows, count(DISTINCT {column}) FILTER (WHERE {lost}) AS orphan_values,
  (SELECT count(DISTINCT {column}) FROM {views[parent]} WHERE {column} NOT IN (SELECT {column} FROM {views[child]} WHERE {column} IS NOT NULL))
  AS unused_parents FROM {views[child]}"""


BROKEN_REFERENCES = " UNION ALL ".join(_broken_reference(*x) for x in (
    ("orders", "customer_id", "customers"), ("items", "order_id", "orders"), ("payments", "order_id", "orders"),
    ("reviews", "order_id", "orders"), ("items", "product_id", "products"), ("items", "seller_id", "sellers"),
    ("products", "product_category_name", "category_names")))


BOUGHT_TOGETHER = """WITH h AS (SELECT DISTINCT order_id, product_id FROM shop_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
c AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT p.*, c.n AS product_orders, o.n AS other_orders,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM h) / (c.n::DOUBLE * o.n) AS lift
FROM p JOIN c USING (product_id) JOIN c o ON o.product_id = p.other_product_id"""


def _passes_gate(table: str) -> str:
    from orderlake.contracts import CONTRACTS
    from orderlake.operators.gate import REQUIRED_FIELDS

    types = {x.name: x.dataType.typeName() for x in CONTRACTS[table].read_schema()}
    return " AND ".join(f"{x} IS NOT NULL" + (f" AND NOT isnan({x})" if types[x] == "double" else "") for x in REQUIRED_FIELDS[table])


def _merged_cte(table: str) -> str:
    """CTE ``m_<table>``: the current version of each row of the exports and the feed."""
    from orderlake.contracts import CONTRACTS

    schema, key = CONTRACTS[table].read_schema(), CONTRACTS[table].key
    columns = ", ".join(schema.names)
    fed = ", ".join(f"{_json_field(x.name, x.dataType.typeName())} AS {x.name}" for x in schema)
    alone = f"CASE WHEN {' OR '.join(f'{x} IS NULL' for x in key)} THEN row({columns}) END"
    return f"""m_{table} AS (SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(key)}, {alone} ORDER BY fed DESC, published_at DESC, kafka_partition DESC,
    kafka_offset DESC, {', '.join(f'{x} DESC NULLS LAST' for x in schema.names)}) AS place
  FROM (SELECT {fed}, 1 AS fed, published_at, kafka_partition, kafka_offset FROM feed WHERE topic = 'shop.{table}' AND ok
        UNION ALL SELECT {columns}, 0, NULL, NULL, NULL FROM shop_{table}) WHERE {_passes_gate(table)}) WHERE place = 1)"""


def _money(column: str) -> str:
    """The sum of a money column in billionths, null and NaN left out."""
    return f"coalesce(sum(CAST(({column})::DECIMAL(38,9) * 1000000000 AS HUGEINT)) FILTER (WHERE NOT isnan({column})), 0)"


_MERGED_TABLES = ("orders", "customers", "items", "payments", "reviews")
_FEED_CTE = _FEED_AS_EXPORTS.split("shop_orders AS")[0].rstrip().rstrip(",")

ORDER_FACTS = f"""WITH {_FEED_CTE}, {', '.join(_merged_cte(x) for x in _MERGED_TABLES)},
i AS (SELECT order_id, count(*) AS lines, count(DISTINCT seller_id) AS sellers, {_money('price')} AS iv, {_money('freight_value')} AS fv
      FROM m_items GROUP BY 1),
p AS (SELECT order_id, {_money('CASE WHEN payment_value < 0 THEN 0 ELSE payment_value END')} AS paid FROM m_payments GROUP BY 1),
r AS (SELECT order_id, count(*) AS reviews, sum(review_score) AS score, count(review_score) AS scored FROM m_reviews GROUP BY 1),
d AS (SELECT *, {_parse('order_purchase_timestamp')} AS bought, {_parse('order_delivered_customer_date')} AS arrived,
             {_parse('order_estimated_delivery_date')} AS promised FROM m_orders)
SELECT order_id, customer_unique_id, customer_state, order_status, bought AS purchased_at,
  CASE WHEN order_status = 'delivered' AND bought IS NOT NULL AND arrived IS NOT NULL THEN
    {_hundredths(_secs('arrived') + ' - ' + _secs('bought'), 86400)} > {_hundredths(_secs('promised') + ' - ' + _secs('bought'), 86400)} END AS is_late,
  coalesce(lines, 0) AS lines, coalesce(sellers, 0) AS sellers,
  {_rr('coalesce(iv, 0)', '1000000000', 2)} AS items_value, {_rr('coalesce(fv, 0)', '1000000000', 2)} AS freight_value,
  {_rr('coalesce(paid, 0)', '1000000000', 2)} AS paid, coalesce(reviews, 0) AS reviews, {_rr('score', 'scored', 2)} AS avg_score
FROM d LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id) LEFT JOIN m_customers USING (customer_id)"""


def _column_drift(table: str, column: str, dtype: str) -> str:
    from orderlake.operators.drift import CATEGORIES

    known = f"{column} IS NOT NULL" + (f" AND NOT isnan({column})" if dtype == "double" else "")
    sides = {x: f"(SELECT {column} AS v, {known} AS known FROM {x}_{table} WHERE {_passes_gate(table)})" for x in ("shop", "bronze")}
    counts = f"""(SELECT v, count(*) FILTER (WHERE side = 0) AS a, count(*) FILTER (WHERE side = 1) AS b FROM
      (SELECT v, 0 AS side FROM {sides['shop']} WHERE known UNION ALL SELECT v, 1 FROM {sides['bronze']} WHERE known) GROUP BY v)"""
    distance = "NULL"
    if column in CATEGORIES:
        distance = f"(SELECT CASE WHEN sum(a) > 0 AND sum(b) > 0 THEN 1 END * (SELECT sum(abs(a / ta - b / tb)) / 2 FROM {counts}, (SELECT sum(a) AS ta, sum(b) AS tb FROM {counts})) FROM {counts})"
    elif dtype != "string":
        distance = f"""(SELECT max(abs(ra / ta - rb / tb)) FROM (SELECT sum(a) OVER w AS ra, sum(b) OVER w AS rb, sum(a) OVER () AS ta, sum(b) OVER () AS tb
          FROM {counts} WINDOW w AS (ORDER BY v)) WHERE ta > 0 AND tb > 0)"""
    share = lambda x: f"(SELECT count(*) FILTER (WHERE NOT known) / nullif(count(*), 0) FROM {sides[x]})"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {share('shop')} AS export_null_share,
      {share('bronze')} AS feed_null_share, {distance}::DOUBLE AS distance"""


def _feed_drift_sql() -> str:
    from orderlake.contracts import CONTRACTS

    return f"WITH {_feed_ctes('bronze_')} " + " UNION ALL ".join(
        _column_drift(name, x.name, x.dataType.typeName()) for name, table in CONTRACTS.items() for x in table.read_schema())


FEED_DRIFT = _feed_drift_sql()
