"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each constant is one self-contained query over the raw tables registered as views under
their own names (``bronze_orders``, ``customer_extracts``, ...). They restate the rules
of the cleaners, the history and the marts independently of the Spark code (for example
the customer history here is a single islands query over all loads, while the Spark job
replays the archive and then applies the current extract), and the tests compare the
Spark queries with them.
"""

from __future__ import annotations

from bazaar.plans.checks import RELATIONSHIP_RULES, UNIQUE_RULES, warehouse_rules

RUN_TS = "TIMESTAMP '2018-11-01 03:00:00'"

TS_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
INT_TEXT = r"[+-]?[0-9]+(\.[0-9]*)?"
DEC_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _trim(c: str) -> str:
    return f"trim({c}, ' ')"


def _norm(c: str) -> str:
    return rf"regexp_replace(trim({c}, ' '), '[ \t\n\v\f\r]+', ' ', 'g')"


def _int(c: str) -> str:
    t = _trim(c)
    return (f"CASE WHEN regexp_full_match({t}, '{INT_TEXT}') "
            f"THEN try_cast(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def _dec(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '{DEC_TEXT}') THEN try_cast({t} AS DECIMAL(12,2)) END"


def _ts(c: str) -> str:
    t = _trim(c)
    return (f"CASE WHEN regexp_full_match({t}, '{TS_TEXT}') AND substr({t}, 18, 2) < '60' "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END")


def _lineage(table: str) -> str:
    return f"{RUN_TS} AS ingestion_timestamp, '{table}.parquet' AS source_file_name"


def _first(keys: str, order: str) -> str:
    return f"row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1"


def _asc(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


ORDERS_CTE = f"""
orders_typed AS (
  SELECT {_trim('order_id')} AS order_id, {_trim('customer_id')} AS customer_id,
         lower({_trim('order_status')}) AS order_status,
         {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
         {_ts('order_approved_at')} AS order_approved_at,
         {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
         {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date,
         {_lineage('bronze_orders')}
  FROM bronze_orders),
orders_c AS (
  SELECT * FROM orders_typed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  QUALIFY {_first('order_id', _asc('customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date'))})"""

ITEMS_CTE = f"""
items_typed AS (
  SELECT {_trim('order_id')} AS order_id, {_int('order_item_id')} AS order_item_id,
         {_trim('product_id')} AS product_id, {_trim('seller_id')} AS seller_id,
         {_ts('shipping_limit_date')} AS shipping_limit_date,
         {_dec('price')} AS price, {_dec('freight_value')} AS freight_value,
         {_lineage('bronze_order_items')}
  FROM bronze_order_items),
items_c AS (
  SELECT * FROM items_typed
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
    AND coalesce(price >= 0, true) AND coalesce(freight_value >= 0, true)
  QUALIFY {_first('order_id, order_item_id, product_id, seller_id', _asc('shipping_limit_date, price, freight_value'))})"""

PAYMENTS_CTE = f"""
payments_typed AS (
  SELECT {_trim('order_id')} AS order_id, {_int('payment_sequential')} AS payment_sequential,
         lower({_trim('payment_type')}) AS payment_type, {_int('payment_installments')} AS payment_installments,
         {_dec('payment_value')} AS payment_value, {_lineage('bronze_order_payments')}
  FROM bronze_order_payments),
payments_c AS (
  SELECT * FROM payments_typed
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    AND coalesce(payment_value >= 0, true) AND coalesce(payment_installments >= 0, true)
  QUALIFY {_first('order_id, payment_sequential', _asc('payment_type, payment_installments, payment_value'))})"""

REVIEWS_CTE = f"""
reviews_typed AS (
  SELECT {_trim('review_id')} AS review_id, {_trim('order_id')} AS order_id, {_int('review_score')} AS review_score,
         {_norm('review_comment_title')} AS review_comment_title,
         {_norm('review_comment_message')} AS review_comment_message,
         {_ts('review_creation_date')} AS review_creation_date,
         {_ts('review_answer_timestamp')} AS review_answer_timestamp, {_lineage('bronze_order_reviews')}
  FROM bronze_order_reviews),
reviews_c AS (
  SELECT * FROM reviews_typed
  WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score BETWEEN 1 AND 5
  QUALIFY {_first('review_id', _asc('order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp'))})"""

CUSTOMERS_CTE = f"""
customers_typed AS (
  SELECT {_trim('customer_id')} AS customer_id, {_trim('customer_unique_id')} AS customer_unique_id,
         {_trim('customer_zip_code_prefix')} AS customer_zip_code_prefix, {_norm('customer_city')} AS customer_city,
         upper({_trim('customer_state')}) AS customer_state, {_lineage('bronze_customers')}
  FROM bronze_customers),
customers_c AS (
  SELECT * FROM customers_typed WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
  QUALIFY {_first('customer_id', _asc('customer_unique_id, customer_zip_code_prefix, customer_city, customer_state'))})"""

MEASURES = ("product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
            "product_length_cm", "product_height_cm", "product_width_cm")

PRODUCTS_CTE = f"""
products_typed AS (
  SELECT {_trim('product_id')} AS product_id, {_norm('product_category_name')} AS product_category_name,
         {', '.join(f'{_int(m)} AS {m}' for m in MEASURES)}, {_lineage('bronze_products')}
  FROM bronze_products),
products_first AS (
  SELECT * FROM products_typed WHERE product_id IS NOT NULL
  QUALIFY {_first('product_id', _asc('product_category_name, ' + ', '.join(MEASURES)))}),
products_c AS (
  SELECT * FROM products_first WHERE {' AND '.join(f'coalesce({m} >= 0, true)' for m in MEASURES)})"""

SELLERS_CTE = f"""
sellers_typed AS (
  SELECT {_trim('seller_id')} AS seller_id, {_trim('seller_zip_code_prefix')} AS seller_zip_code_prefix,
         {_norm('seller_city')} AS seller_city, upper({_trim('seller_state')}) AS seller_state,
         {_lineage('bronze_sellers')}
  FROM bronze_sellers),
sellers_c AS (
  SELECT * FROM sellers_typed WHERE seller_id IS NOT NULL
  QUALIFY {_first('seller_id', _asc('seller_zip_code_prefix, seller_city, seller_state'))})"""

TRANSLATION_CTE = f"""
translation_typed AS (
  SELECT {_norm('product_category_name')} AS product_category_name,
         {_norm('product_category_name_english')} AS product_category_name_english,
         {_lineage('bronze_category_translation')}
  FROM bronze_category_translation),
translation_c AS (
  SELECT * FROM translation_typed WHERE product_category_name IS NOT NULL
  QUALIFY {_first('product_category_name', _asc('product_category_name_english'))})"""

ALL_CLEAN = ",".join([ORDERS_CTE, ITEMS_CTE, PAYMENTS_CTE, REVIEWS_CTE, CUSTOMERS_CTE, PRODUCTS_CTE, SELLERS_CTE,
                      TRANSLATION_CTE])


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CLEAN_ORDERS_SQL = f"{_with(ORDERS_CTE)} SELECT * FROM orders_c"
CLEAN_ORDER_ITEMS_SQL = f"{_with(ITEMS_CTE)} SELECT * FROM items_c"
CLEAN_ORDER_PAYMENTS_SQL = f"{_with(PAYMENTS_CTE)} SELECT * FROM payments_c"
CLEAN_ORDER_REVIEWS_SQL = f"{_with(REVIEWS_CTE)} SELECT * FROM reviews_c"
CLEAN_CUSTOMERS_SQL = f"{_with(CUSTOMERS_CTE)} SELECT * FROM customers_c"
CLEAN_PRODUCTS_SQL = f"{_with(PRODUCTS_CTE)} SELECT * FROM products_c"
CLEAN_SELLERS_SQL = f"{_with(SELLERS_CTE)} SELECT * FROM sellers_c"
CLEAN_CATEGORY_TRANSLATION_SQL = f"{_with(TRANSLATION_CTE)} SELECT * FROM translation_c"

ROW_COUNT_AUDIT_SQL = f"""{_with(ALL_CLEAN)}
SELECT 'customers' AS table_name, (SELECT count(*) FROM bronze_customers) AS raw_count, (SELECT count(*) FROM customers_c) AS clean_count
UNION ALL SELECT 'orders', (SELECT count(*) FROM bronze_orders), (SELECT count(*) FROM orders_c)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM bronze_order_items), (SELECT count(*) FROM items_c)
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM bronze_order_payments), (SELECT count(*) FROM payments_c)
UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM bronze_order_reviews), (SELECT count(*) FROM reviews_c)
UNION ALL SELECT 'products', (SELECT count(*) FROM bronze_products), (SELECT count(*) FROM products_c)
UNION ALL SELECT 'sellers', (SELECT count(*) FROM bronze_sellers), (SELECT count(*) FROM sellers_c)
UNION ALL SELECT 'product_category_name_translation', (SELECT count(*) FROM bronze_category_translation),
  (SELECT count(*) FROM translation_c)"""

ENRICH_PRODUCTS_CTE = """
products_en AS (
  SELECT p.product_id, p.product_category_name, t.product_category_name_english, p.product_name_lenght,
         p.product_description_lenght, p.product_photos_qty, p.product_weight_g, p.product_length_cm,
         p.product_height_cm, p.product_width_cm, p.ingestion_timestamp, p.source_file_name
  FROM products_c p LEFT JOIN translation_c t ON p.product_category_name = t.product_category_name)"""

LINES_CTE = """
lines AS (
  SELECT i.order_id, i.order_item_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         i.product_id, p.product_category_name, p.product_category_name_english,
         i.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
         i.shipping_limit_date, i.price, i.freight_value, i.price + i.freight_value AS total_item_value,
         i.ingestion_timestamp, i.source_file_name,
         p.product_id IS NOT NULL AS product_found, s.seller_id IS NOT NULL AS seller_found
  FROM items_c i
  LEFT JOIN orders_c o ON i.order_id = o.order_id
  LEFT JOIN products_en p ON i.product_id = p.product_id
  LEFT JOIN sellers_c s ON i.seller_id = s.seller_id)"""

ENRICH_PRODUCTS_SQL = f"{_with(PRODUCTS_CTE, TRANSLATION_CTE, ENRICH_PRODUCTS_CTE)} SELECT * FROM products_en"
ENRICH_ORDER_ITEMS_SQL = (f"{_with(ALL_CLEAN, ENRICH_PRODUCTS_CTE, LINES_CTE)} SELECT * EXCLUDE (product_found, "
                          f"seller_found) FROM lines")

# Customer history: every load (the archived runs, then the current extract) in one
# islands query. A version is a maximal run of consecutive loads with equal values.
HISTORY_TEMPLATE = f"""
ext_typed AS (
  SELECT {_trim('customer_id')} AS customer_id, {_trim('customer_unique_id')} AS customer_unique_id,
         {_trim('customer_zip_code_prefix')} AS customer_zip_code_prefix, {_norm('customer_city')} AS customer_city,
         upper({_trim('customer_state')}) AS customer_state, CAST(run_ts AS TIMESTAMP) AS ingestion_timestamp,
         source_file AS source_file_name
  FROM customer_extracts),
ext_loads AS (
  SELECT * FROM ext_typed WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, ingestion_timestamp ORDER BY source_file_name DESC NULLS LAST,
    {_asc('customer_unique_id, customer_zip_code_prefix, customer_city, customer_state')}) = 1),
all_loads AS (
  SELECT * FROM ext_loads
  CURRENT_EXTRACT),
runs AS (SELECT t, row_number() OVER (ORDER BY t) AS ix FROM (
  SELECT ingestion_timestamp AS t FROM all_loads UNION SELECT ingestion_timestamp FROM ext_typed WHERE ingestion_timestamp IS NOT NULL)),
marked AS (
  SELECT l.*, r.ix,
         CASE WHEN lag(r.ix) OVER w IS NULL OR lag(r.ix) OVER w <> r.ix - 1
                OR lag(customer_unique_id) OVER w IS DISTINCT FROM customer_unique_id
                OR lag(customer_zip_code_prefix) OVER w IS DISTINCT FROM customer_zip_code_prefix
                OR lag(customer_city) OVER w IS DISTINCT FROM customer_city
                OR lag(customer_state) OVER w IS DISTINCT FROM customer_state THEN 1 ELSE 0 END AS starts
  FROM all_loads l JOIN runs r ON l.ingestion_timestamp = r.t
  WINDOW w AS (PARTITION BY customer_id ORDER BY r.ix)),
versioned AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY ix ROWS UNBOUNDED PRECEDING) AS v FROM marked),
islands AS (
  SELECT customer_id, v, min(ix) AS first_ix, max(ix) AS last_ix FROM versioned GROUP BY customer_id, v),
history AS (
  SELECT f.customer_id, f.customer_unique_id, f.customer_zip_code_prefix, f.customer_city, f.customer_state,
         f.ingestion_timestamp, f.source_file_name, f.ingestion_timestamp AS valid_from, e.t AS valid_to
  FROM islands i JOIN versioned f ON f.customer_id = i.customer_id AND f.v = i.v AND f.ix = i.first_ix
  LEFT JOIN runs e ON e.ix = i.last_ix + 1),
dim_customers AS (
  SELECT md5(customer_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS customer_key, customer_id,
         customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
         valid_from AS effective_date, valid_to AS end_date, valid_to IS NULL AS is_current
  FROM history)"""

HISTORY_CTE = HISTORY_TEMPLATE.replace("CURRENT_EXTRACT", """UNION ALL SELECT customer_id, customer_unique_id,
    customer_zip_code_prefix, customer_city, customer_state, ingestion_timestamp, source_file_name FROM customers_c""")
ARCHIVE_HISTORY_CTE = HISTORY_TEMPLATE.replace("CURRENT_EXTRACT", "")

REPLAY_CUSTOMER_HISTORY_SQL = f"{_with(ARCHIVE_HISTORY_CTE)} SELECT * FROM history"

SNAPSHOT_CUSTOMERS_SQL = f"{_with(CUSTOMERS_CTE, HISTORY_CTE)} SELECT * FROM history"
DIM_CUSTOMERS_SQL = f"{_with(CUSTOMERS_CTE, HISTORY_CTE)} SELECT * FROM dim_customers"

DEDUPE_CUSTOMER_LOADS_SQL = f"""{_with(CUSTOMERS_CTE, HISTORY_CTE)}
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, ingestion_timestamp,
       CAST(ingestion_timestamp AS DATE) AS record_effective_date, source_file_name,
       md5(concat_ws('|', coalesce(customer_unique_id, ''), coalesce(customer_zip_code_prefix, ''),
                     coalesce(customer_city, ''), coalesce(customer_state, ''))) AS customer_attr_hash
FROM ext_loads"""

FACT_LINES_CTE = """
status_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY order_status) AS BIGINT) AS order_status_key, order_status
  FROM (SELECT DISTINCT order_status FROM orders_c WHERE order_status IS NOT NULL)),
fact_lines AS (
  SELECT l.*, c.customer_key, c.customer_unique_id AS current_unique_id, c.customer_state AS current_state,
         s.order_status_key
  FROM lines l
  LEFT JOIN (SELECT * FROM dim_customers WHERE is_current) c ON l.customer_id = c.customer_id
  LEFT JOIN status_dim s ON l.order_status = s.order_status)"""


def _date_key(c: str) -> str:
    return f"CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS INTEGER)"


FCT_ITEMS_BODY = f"""
SELECT md5(order_id || '-' || CAST(order_item_id AS VARCHAR)) AS order_item_fact_key, order_id, order_item_id,
       customer_key, CASE WHEN product_found THEN md5(product_id) END AS product_key,
       CASE WHEN seller_found THEN md5(seller_id) END AS seller_key, order_status_key,
       {_date_key('order_purchase_timestamp')} AS purchase_date_key,
       {_date_key('order_approved_at')} AS approved_date_key,
       {_date_key('shipping_limit_date')} AS shipping_limit_date_key,
       {_date_key('order_delivered_carrier_date')} AS delivered_carrier_date_key,
       {_date_key('order_delivered_customer_date')} AS delivered_customer_date_key,
       {_date_key('order_estimated_delivery_date')} AS estimated_delivery_date_key,
       price, freight_value, total_item_value, 1 AS item_count
FROM fact_lines"""

FCT_ORDER_ITEMS_SQL = f"{_with(ALL_CLEAN, ENRICH_PRODUCTS_CTE, LINES_CTE, HISTORY_CTE, FACT_LINES_CTE)} {FCT_ITEMS_BODY}"

REVENUE_BY_CATEGORY_YEAR_SQL = f"""{_with(ALL_CLEAN, ENRICH_PRODUCTS_CTE, LINES_CTE)}
SELECT product_category_name_english AS category_english, CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       count(*) AS items, CAST(sum(price) AS DECIMAL(22,2)) AS price_sum,
       CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight_sum, CAST(sum(total_item_value) AS DECIMAL(23,2)) AS total_sum
FROM lines GROUP BY 1, 2"""

CUSTOMER_PURCHASING_SQL = f"""{_with(ALL_CLEAN, ENRICH_PRODUCTS_CTE, LINES_CTE, HISTORY_CTE, FACT_LINES_CTE)}
SELECT current_unique_id AS customer_unique_id, count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(coalesce(sum(total_item_value), 0) AS DECIMAL(23,2)) AS spend,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM fact_lines WHERE customer_key IS NOT NULL GROUP BY 1"""

SELLER_PERFORMANCE_SQL = f"""{_with(ALL_CLEAN, ENRICH_PRODUCTS_CTE, LINES_CTE)}
SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue,
       count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late_handovers,
       CAST(count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS DOUBLE) / count(*) AS late_share
FROM lines WHERE seller_found GROUP BY seller_id"""

PAYMENT_METHOD_MIX_SQL = f"""{_with(PAYMENTS_CTE)},
per_type AS (SELECT payment_type, count(*) AS payments, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(22,2)) AS value_sum
             FROM payments_c GROUP BY payment_type)
SELECT payment_type, payments, value_sum,
       CAST(value_sum AS DOUBLE) / CAST(sum(value_sum) OVER () AS DOUBLE) AS value_share FROM per_type"""

ORDER_SUMMARY_SQL = f"""{_with(ORDERS_CTE, ITEMS_CTE, PAYMENTS_CTE, REVIEWS_CTE)},
i AS (SELECT order_id, count(*) AS item_lines, CAST(sum(price + freight_value) AS DECIMAL(23,2)) AS items_total
      FROM items_c GROUP BY order_id),
p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(22,2)) AS payments_total FROM payments_c GROUP BY order_id),
r AS (SELECT order_id, avg(review_score) AS avg_review_score FROM reviews_c GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, coalesce(i.item_lines, 0) AS item_lines,
       i.items_total, p.payments_total, r.avg_review_score,
       CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)
         AS delivery_days
FROM orders_c o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id)"""

ORDER_STATUS_BY_MONTH_SQL = f"""{_with(ORDERS_CTE)},
m AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, order_status, count(*) AS orders
      FROM orders_c WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT purchase_month, order_status, orders,
       CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY purchase_month) AS share FROM m"""

CHECK_ORDER_TIMELINES_SQL = f"""{_with(ORDERS_CTE)}
SELECT order_id, 'approved_before_purchase' AS rule FROM orders_c WHERE order_approved_at < order_purchase_timestamp
UNION ALL SELECT order_id, 'carrier_before_approval' FROM orders_c WHERE order_delivered_carrier_date < order_approved_at
UNION ALL SELECT order_id, 'delivered_before_carrier' FROM orders_c
  WHERE order_delivered_customer_date < order_delivered_carrier_date
UNION ALL SELECT order_id, 'delivered_without_date' FROM orders_c
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL"""

PAYMENT_ITEM_RECONCILIATION_SQL = f"""{_with(ITEMS_CTE, PAYMENTS_CTE)},
i AS (SELECT order_id, sum(price + freight_value) AS t FROM items_c GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS t FROM payments_c GROUP BY order_id),
b AS (SELECT coalesce(i.order_id, p.order_id) AS order_id, CAST(coalesce(i.t, 0) AS DECIMAL(23,2)) AS items_total,
             CAST(coalesce(p.t, 0) AS DECIMAL(22,2)) AS payments_total
      FROM i FULL OUTER JOIN p ON i.order_id = p.order_id)
SELECT order_id, items_total, payments_total, CAST(payments_total - items_total AS DECIMAL(24,2)) AS difference
FROM b WHERE payments_total - items_total <> 0"""

DIM_ORDER_STATUS_SQL = f"""{_with(ORDERS_CTE)}
SELECT CAST(row_number() OVER (ORDER BY order_status) AS BIGINT) AS order_status_key, order_status
FROM (SELECT DISTINCT order_status FROM orders_c WHERE order_status IS NOT NULL)"""

DIM_PAYMENT_TYPE_SQL = f"""{_with(PAYMENTS_CTE)}
SELECT CAST(row_number() OVER (ORDER BY payment_type) AS BIGINT) AS payment_type_key, payment_type
FROM (SELECT DISTINCT payment_type FROM payments_c WHERE payment_type IS NOT NULL)"""

CATEGORY_TRANSLATION_COVERAGE_SQL = f"""{_with(PRODUCTS_CTE, TRANSLATION_CTE, ENRICH_PRODUCTS_CTE)}
SELECT product_category_name, count(*) AS products, coalesce(bool_or(product_category_name_english IS NOT NULL), false)
       AS translated
FROM products_en GROUP BY product_category_name"""

REVIEW_RESPONSE_TIMES_SQL = f"""{_with(REVIEWS_CTE)},
h AS (SELECT review_score, date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0 AS hours
      FROM reviews_c WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL)
SELECT review_score, count(*) AS reviews, avg(hours) AS avg_response_hours, max(hours) AS max_response_hours,
       count(*) FILTER (WHERE hours <= 24) AS answered_within_day FROM h GROUP BY review_score"""

CUSTOMER_COHORT_RETENTION_SQL = f"""{_with(ORDERS_CTE, CUSTOMERS_CTE)},
a AS (SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
      FROM orders_c o JOIN customers_c c ON o.customer_id = c.customer_id WHERE o.order_purchase_timestamp IS NOT NULL),
coh AS (SELECT person, min(m) AS cohort_month FROM a GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month),
act AS (SELECT coh.cohort_month, CAST(date_diff('month', coh.cohort_month, a.m) AS INTEGER) AS months_since,
               count(*) AS active
        FROM a JOIN coh USING (person) GROUP BY 1, 2)
SELECT act.cohort_month, months_since, cohort_size, active, CAST(active AS DOUBLE) / cohort_size AS retention
FROM act JOIN sizes USING (cohort_month)"""



FULL = _with(ALL_CLEAN, ENRICH_PRODUCTS_CTE, LINES_CTE, HISTORY_CTE, FACT_LINES_CTE)

DIM_PRODUCTS_SQL = f"""{_with(PRODUCTS_CTE, TRANSLATION_CTE, ENRICH_PRODUCTS_CTE)}
SELECT md5(product_id) AS product_key, product_id, product_category_name, product_category_name_english,
       {', '.join(MEASURES)} FROM products_en"""

DIM_SELLERS_SQL = f"""{_with(SELLERS_CTE)}
SELECT md5(seller_id) AS seller_key, seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers_c"""

ORDER_HEADER_CTE = """
header AS (
  SELECT o.*, c.customer_key, s.order_status_key
  FROM orders_c o
  LEFT JOIN (SELECT * FROM dim_customers WHERE is_current) c ON o.customer_id = c.customer_id
  LEFT JOIN status_dim s ON o.order_status = s.order_status)"""

TYPE_DIM_CTE = """
type_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY payment_type) AS BIGINT) AS payment_type_key, payment_type
  FROM (SELECT DISTINCT payment_type FROM payments_c WHERE payment_type IS NOT NULL))"""

FCT_PAYMENTS_BODY = f"""
SELECT md5(p.order_id || '-' || CAST(p.payment_sequential AS VARCHAR)) AS order_payment_fact_key, p.order_id,
       p.payment_sequential, h.customer_key, h.order_status_key, t.payment_type_key,
       {_date_key('h.order_purchase_timestamp')} AS purchase_date_key,
       {_date_key('h.order_approved_at')} AS approved_date_key,
       p.payment_installments, p.payment_value, 1 AS payment_count
FROM payments_c p LEFT JOIN header h ON p.order_id = h.order_id
LEFT JOIN type_dim t ON p.payment_type = t.payment_type"""

FCT_ORDER_PAYMENTS_SQL = f"{FULL}, {ORDER_HEADER_CTE}, {TYPE_DIM_CTE} {FCT_PAYMENTS_BODY}"

FCT_REVIEWS_BODY = f"""
SELECT md5(r.review_id || '-' || r.order_id) AS order_review_fact_key, r.review_id, r.order_id, h.customer_key,
       h.order_status_key, {_date_key('h.order_purchase_timestamp')} AS purchase_date_key,
       {_date_key('h.order_delivered_customer_date')} AS delivered_customer_date_key,
       {_date_key('r.review_creation_date')} AS review_creation_date_key,
       {_date_key('r.review_answer_timestamp')} AS review_answer_date_key, r.review_score,
       coalesce(r.review_comment_title, '') <> '' OR coalesce(r.review_comment_message, '') <> '' AS has_review_comment
FROM reviews_c r LEFT JOIN header h ON r.order_id = h.order_id"""

FCT_ORDER_REVIEWS_SQL = f"{FULL}, {ORDER_HEADER_CTE} {FCT_REVIEWS_BODY}"

REVENUE_BY_PRODUCT_SQL = f"""{_with(ALL_CLEAN, ENRICH_PRODUCTS_CTE, LINES_CTE)}
SELECT CASE WHEN product_found THEN product_id END AS product_id,
       CASE WHEN product_found THEN product_category_name_english END AS category_english,
       count(*) AS items, count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(22,2)) AS price_sum,
       CAST(sum(total_item_value) AS DECIMAL(23,2)) AS total_sum
FROM lines GROUP BY 1, 2"""

MONTHLY_REVENUE_BY_STATE_SQL = f"""{FULL}
SELECT current_state AS customer_state, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
       count(DISTINCT order_id) AS orders, CAST(coalesce(sum(total_item_value), 0) AS DECIMAL(23,2)) AS revenue
FROM fact_lines GROUP BY 1, 2"""

FREIGHT_SHARE_BY_CATEGORY_SQL = f"""{_with(ALL_CLEAN, ENRICH_PRODUCTS_CTE, LINES_CTE)},
g AS (SELECT product_category_name_english AS category_english, count(*) AS items,
             CAST(sum(price) AS DECIMAL(22,2)) AS price_sum, CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight_sum,
             avg(CAST(freight_value AS DOUBLE)) AS avg_freight
      FROM lines WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1)
SELECT category_english, items, price_sum, freight_sum,
       CASE WHEN price_sum + freight_sum <> 0 THEN CAST(freight_sum AS DOUBLE) / CAST(price_sum + freight_sum AS DOUBLE)
       END AS freight_ratio, avg_freight
FROM g"""

TOP_SELLERS_PER_CATEGORY_SQL = f"""{_with(ALL_CLEAN, ENRICH_PRODUCTS_CTE, LINES_CTE)},
r AS (SELECT product_category_name_english AS category_english, seller_id, CAST(sum(price) AS DECIMAL(22,2)) AS revenue
      FROM lines WHERE product_category_name_english IS NOT NULL AND seller_found AND price IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_english ORDER BY revenue DESC, seller_id ASC) AS INTEGER)
             AS rank FROM r)
SELECT category_english, rank, seller_id, revenue FROM k WHERE rank <= 5"""

TOP_CATEGORIES_PER_STATE_SQL = f"""{FULL},
r AS (SELECT current_state AS customer_state, product_category_name_english AS category_english, count(*) AS items
      FROM fact_lines WHERE customer_key IS NOT NULL AND current_state IS NOT NULL
        AND product_category_name_english IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_state ORDER BY items DESC, category_english ASC)
             AS INTEGER) AS rank FROM r)
SELECT customer_state, rank, category_english, items FROM k WHERE rank <= 3"""

ON_TIME_DELIVERY_BY_MONTH_SQL = f"""{_with(ORDERS_CTE)},
d AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
             CAST(order_delivered_customer_date AS DATE) <= CAST(order_estimated_delivery_date AS DATE) AS on_time
      FROM orders_c WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
        AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
SELECT purchase_month, count(*) AS delivered_orders, count(*) FILTER (WHERE on_time) AS on_time_orders,
       CAST(count(*) FILTER (WHERE on_time) AS DOUBLE) / count(*) AS on_time_share FROM d GROUP BY 1"""

DELIVERY_VS_REVIEWS_SQL = f"""{_with(ORDERS_CTE, REVIEWS_CTE)}
SELECT CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE))
            AS INTEGER) AS days_late,
       count(*) AS reviews, avg(r.review_score) AS avg_score, avg(CASE WHEN r.review_score <= 2 THEN 1.0 ELSE 0.0 END)
       AS low_share
FROM reviews_c r LEFT JOIN orders_c o ON r.order_id = o.order_id GROUP BY 1"""

INSTALLMENTS_VS_ORDER_VALUE_SQL = f"""{_with(PAYMENTS_CTE)},
o AS (SELECT order_id, max(payment_installments) AS max_installments,
             CAST(coalesce(sum(payment_value), 0) AS DECIMAL(22,2)) AS order_value FROM payments_c GROUP BY order_id)
SELECT max_installments, count(*) AS orders, avg(CAST(order_value AS DOUBLE)) AS avg_order_value,
       CAST(sum(order_value) AS DECIMAL(32,2)) AS total_value FROM o GROUP BY 1"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""{_with(ALL_CLEAN, ENRICH_PRODUCTS_CTE, LINES_CTE)},
c AS (SELECT DISTINCT order_id, product_category_name_english AS category_english FROM lines
      WHERE product_category_name_english IS NOT NULL)
SELECT c.category_english, count(*) AS reviews, avg(r.review_score) AS avg_score,
       avg(CASE WHEN r.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM reviews_c r JOIN c ON r.order_id = c.order_id GROUP BY 1"""

SELLER_REVIEW_SCORES_SQL = f"""{_with(ITEMS_CTE, REVIEWS_CTE, SELLERS_CTE)},
t AS (SELECT DISTINCT i.order_id, i.seller_id FROM items_c i WHERE i.seller_id IN (SELECT seller_id FROM sellers_c))
SELECT t.seller_id, count(*) AS reviews, count(DISTINCT r.order_id) AS orders, avg(r.review_score) AS avg_score,
       avg(CASE WHEN r.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM reviews_c r JOIN t ON r.order_id = t.order_id GROUP BY 1"""

CUMULATIVE_DAILY_REVENUE_SQL = f"""{_with(ALL_CLEAN, ENRICH_PRODUCTS_CTE, LINES_CTE)},
d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date,
             CAST(coalesce(sum(total_item_value), 0) AS DECIMAL(23,2)) AS revenue
      FROM lines WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT purchase_date, revenue,
       CAST(sum(revenue) OVER (ORDER BY purchase_date ROWS UNBOUNDED PRECEDING) AS DECIMAL(33,2)) AS cumulative_revenue,
       CAST(sum(revenue) OVER (ORDER BY purchase_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
            AS DECIMAL(33,2)) AS trailing_7d_revenue
FROM d"""

DELIVERY_ROUTE_PERFORMANCE_SQL = f"""{FULL},
r AS (SELECT DISTINCT order_id, seller_state, current_state AS customer_state,
             date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days,
             coalesce(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE), false)
               AS late
      FROM fact_lines WHERE seller_state IS NOT NULL AND order_delivered_customer_date IS NOT NULL
        AND current_state IS NOT NULL)
SELECT seller_state, customer_state, count(*) AS orders, avg(CAST(days AS DOUBLE)) AS avg_delivery_days,
       avg(CASE WHEN late THEN 1.0 ELSE 0.0 END) AS late_share FROM r GROUP BY 1, 2"""

CUSTOMERS_AS_OF_SQL = f"""{_with(CUSTOMERS_CTE, HISTORY_CTE)}
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, valid_from
FROM history WHERE valid_from <= TIMESTAMP '2018-08-15 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2018-08-15 00:00:00')"""

CUSTOMER_HISTORY_CHANGES_SQL = f"""{_with(CUSTOMERS_CTE, HISTORY_CTE)},
t AS (SELECT valid_from AS run_ts FROM history UNION SELECT valid_to FROM history WHERE valid_to IS NOT NULL),
o AS (SELECT valid_from AS run_ts, customer_id FROM history),
c AS (SELECT valid_to AS run_ts, customer_id FROM history WHERE valid_to IS NOT NULL)
SELECT t.run_ts,
       (SELECT count(*) FROM o WHERE o.run_ts = t.run_ts) AS opened,
       (SELECT count(*) FROM c WHERE c.run_ts = t.run_ts) AS closed,
       (SELECT count(*) FROM history h WHERE h.valid_from <= t.run_ts AND (h.valid_to IS NULL OR h.valid_to > t.run_ts))
         AS open_after,
       (SELECT count(DISTINCT o.customer_id) FROM o JOIN c ON o.customer_id = c.customer_id AND o.run_ts = c.run_ts
        WHERE o.run_ts = t.run_ts) AS accounts_changed
FROM t"""

CHECK_HISTORY_INTEGRITY_SQL = f"""{_with(CUSTOMERS_CTE, HISTORY_CTE)},
v AS (SELECT customer_id, count(*) AS versions, count(*) FILTER (WHERE valid_to IS NULL) AS open_rows,
             count(*) FILTER (WHERE valid_to <= valid_from) AS empty_rows FROM history GROUP BY 1),
ov AS (SELECT DISTINCT a.customer_id FROM history a JOIN history b ON a.customer_id = b.customer_id
         AND (a.valid_from, a.valid_to) IS DISTINCT FROM (b.valid_from, b.valid_to)
       WHERE coalesce(a.valid_to, TIMESTAMP '9999-12-31') > a.valid_from
         AND coalesce(b.valid_to, TIMESTAMP '9999-12-31') > b.valid_from
         AND greatest(a.valid_from, b.valid_from) < least(coalesce(a.valid_to, TIMESTAMP '9999-12-31'),
                                                        coalesce(b.valid_to, TIMESTAMP '9999-12-31')))
SELECT customer_id, 'many_open' AS problem, versions FROM v WHERE open_rows > 1
UNION ALL SELECT customer_id, 'empty_interval', versions FROM v WHERE empty_rows > 0
UNION ALL SELECT v.customer_id, 'overlap', versions FROM v JOIN ov USING (customer_id)"""


STREAM_HOURLY_ORDER_COUNTS_SQL = f"""{_with(ORDERS_CTE)}
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start, count(DISTINCT order_id) AS orders
FROM orders_c WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""

STREAM_PAYMENT_TOTALS_BY_TYPE_SQL = f"""{_with(PAYMENTS_CTE)}
SELECT payment_type, count(*) AS payments, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(22,2)) AS value_sum
FROM payments_c GROUP BY payment_type"""

STREAM_LOW_SCORE_ALERTS_SQL = f"""{_with(ORDERS_CTE, REVIEWS_CTE)}
SELECT r.review_id, r.order_id, r.review_score,
       CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE))
            AS INTEGER) AS days_late
FROM reviews_c r JOIN orders_c o ON r.order_id = o.order_id
WHERE r.review_score <= 2 AND (o.order_delivered_customer_date IS NULL
  OR coalesce(CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE), false))"""


REJECTED_ROWS_REPORT_SQL = f"""{_with(ALL_CLEAN)},
counts AS (
  SELECT 'customers' AS table_name, 'required_null' AS reason,
         (SELECT count(*) FROM customers_typed WHERE customer_id IS NULL OR customer_unique_id IS NULL) AS n
  UNION ALL SELECT 'customers', 'duplicate_key', (SELECT count(*) FROM customers_typed
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL) - (SELECT count(*) FROM customers_c)
  UNION ALL SELECT 'orders', 'required_null',
    (SELECT count(*) FROM orders_typed WHERE order_id IS NULL OR customer_id IS NULL)
  UNION ALL SELECT 'orders', 'duplicate_key', (SELECT count(*) FROM orders_typed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) - (SELECT count(*) FROM orders_c)
  UNION ALL SELECT 'order_items', 'required_null', (SELECT count(*) FROM items_typed
    WHERE order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL)
  UNION ALL SELECT 'order_items', 'negative_value', (SELECT count(*) FROM items_typed
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
      AND NOT (coalesce(price >= 0, true) AND coalesce(freight_value >= 0, true)))
  UNION ALL SELECT 'order_items', 'duplicate_key', (SELECT count(*) FROM items_typed
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
      AND coalesce(price >= 0, true) AND coalesce(freight_value >= 0, true)) - (SELECT count(*) FROM items_c)
  UNION ALL SELECT 'order_payments', 'required_null', (SELECT count(*) FROM payments_typed
    WHERE order_id IS NULL OR payment_sequential IS NULL)
  UNION ALL SELECT 'order_payments', 'negative_value', (SELECT count(*) FROM payments_typed
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
      AND NOT (coalesce(payment_value >= 0, true) AND coalesce(payment_installments >= 0, true)))
  UNION ALL SELECT 'order_payments', 'duplicate_key', (SELECT count(*) FROM payments_typed
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
      AND coalesce(payment_value >= 0, true) AND coalesce(payment_installments >= 0, true))
    - (SELECT count(*) FROM payments_c)
  UNION ALL SELECT 'order_reviews', 'required_null', (SELECT count(*) FROM reviews_typed
    WHERE review_id IS NULL OR order_id IS NULL)
  UNION ALL SELECT 'order_reviews', 'score_out_of_range', (SELECT count(*) FROM reviews_typed
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND NOT coalesce(review_score BETWEEN 1 AND 5, false))
  UNION ALL SELECT 'order_reviews', 'duplicate_key', (SELECT count(*) FROM reviews_typed
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score BETWEEN 1 AND 5)
    - (SELECT count(*) FROM reviews_c)
  UNION ALL SELECT 'products', 'required_null', (SELECT count(*) FROM products_typed WHERE product_id IS NULL)
  UNION ALL SELECT 'products', 'duplicate_key', (SELECT count(*) FROM products_typed WHERE product_id IS NOT NULL)
    - (SELECT count(*) FROM products_first)
  UNION ALL SELECT 'products', 'negative_value', (SELECT count(*) FROM products_first)
    - (SELECT count(*) FROM products_c)
  UNION ALL SELECT 'sellers', 'required_null', (SELECT count(*) FROM sellers_typed WHERE seller_id IS NULL)
  UNION ALL SELECT 'sellers', 'duplicate_key', (SELECT count(*) FROM sellers_typed WHERE seller_id IS NOT NULL)
    - (SELECT count(*) FROM sellers_c)
  UNION ALL SELECT 'product_category_name_translation', 'required_null',
    (SELECT count(*) FROM translation_typed WHERE product_category_name IS NULL)
  UNION ALL SELECT 'product_category_name_translation', 'duplicate_key',
    (SELECT count(*) FROM translation_typed WHERE product_category_name IS NOT NULL)
    - (SELECT count(*) FROM translation_c))
SELECT table_name, reason, CAST(n AS BIGINT) AS rejected_rows FROM counts"""

TEXT_LIMITS = {
    "customers": ("customers_c", {"customer_id": 50, "customer_unique_id": 50, "customer_zip_code_prefix": 20,
                                  "customer_city": 100, "customer_state": 5, "source_file_name": 1000}),
    "orders": ("orders_c", {"order_id": 50, "customer_id": 50, "order_status": 30, "source_file_name": 1000}),
    "order_items": ("items_c", {"order_id": 50, "product_id": 50, "seller_id": 50, "source_file_name": 1000}),
    "order_payments": ("payments_c", {"order_id": 50, "payment_type": 50, "source_file_name": 1000}),
    "order_reviews": ("reviews_c", {"review_id": 50, "order_id": 50, "review_comment_title": 255,
                                    "review_comment_message": 2000, "source_file_name": 1000}),
    "products": ("products_c", {"product_id": 50, "product_category_name": 100, "source_file_name": 1000}),
    "sellers": ("sellers_c", {"seller_id": 50, "seller_zip_code_prefix": 20, "seller_city": 100, "seller_state": 5,
                              "source_file_name": 1000}),
    "product_category_name_translation": ("translation_c", {"product_category_name": 100,
                                                            "product_category_name_english": 100,
                                                            "source_file_name": 1000}),
}

CHECK_TEXT_LENGTHS_SQL = f"""{_with(ALL_CLEAN)}
SELECT * FROM (""" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS declared_length, "
    f"count(*) FILTER (WHERE length({c}) > {n}) AS overlong_rows, CAST(max(length({c})) AS INTEGER) AS max_length "
    f"FROM {cte}"
    for t, (cte, limits) in TEXT_LIMITS.items() for c, n in limits.items()) + ") WHERE overlong_rows > 0"


# ---- assertions -------------------------------------------------------------------

WAREHOUSE_CTE = f"""{FULL}, {ORDER_HEADER_CTE}, {TYPE_DIM_CTE},
int_customers_deduped AS (
  SELECT *, md5(concat_ws('|', coalesce(customer_unique_id, ''), coalesce(customer_zip_code_prefix, ''),
                          coalesce(customer_city, ''), coalesce(customer_state, ''))) AS customer_attr_hash
  FROM ext_loads),
dim_products AS (SELECT md5(product_id) AS product_key, * FROM products_en),
dim_sellers AS (SELECT md5(seller_id) AS seller_key, * FROM sellers_c),
dim_date AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date
             FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 DAY) t(d)),
fct_order_items AS ({FCT_ITEMS_BODY}),
fct_order_payments AS ({FCT_PAYMENTS_BODY}),
fct_order_reviews AS ({FCT_REVIEWS_BODY})"""

# One plain GROUP BY per subset of the three attributes.
DASHBOARD_ATTRIBUTES = ("purchase_month", "category_english", "customer_state")
DASHBOARD_TOTALS_SQL = f"""{WAREHOUSE_CTE},
sales AS (
  SELECT f.order_id, f.total_item_value, c.customer_unique_id, c.customer_state,
         make_date(f.purchase_date_key // 10000, f.purchase_date_key // 100 % 100, 1) AS purchase_month,
         p.product_category_name_english AS category_english
  FROM fct_order_items f LEFT JOIN dim_products p USING (product_key) LEFT JOIN dim_customers c USING (customer_key))
""" + "\nUNION ALL ".join(
    "SELECT " + ", ".join([*(str(bool(subset >> i & 1)) for i in range(3)),
                           *(name if subset >> i & 1 else "NULL" for i, name in enumerate(DASHBOARD_ATTRIBUTES))])
    + ", count(*), count(DISTINCT order_id), count(DISTINCT customer_unique_id), coalesce(sum(total_item_value), 0) FROM sales"
    + (" GROUP BY " + ", ".join(name for i, name in enumerate(DASHBOARD_ATTRIBUTES) if subset >> i & 1) if subset else " HAVING count(*) > 0")
    for subset in range(8))

# Model names of the assertions -> relations of WAREHOUSE_CTE.
MODEL_RELATION = {
    "stg_customers": "customers_c", "stg_orders": "orders_c", "stg_order_items": "items_c",
    "stg_order_payments": "payments_c", "stg_order_reviews": "reviews_c", "stg_products": "products_c",
    "stg_sellers": "sellers_c", "stg_product_category_translation": "translation_c",
    "int_customers_deduped": "int_customers_deduped", "int_products_enriched": "products_en",
    "int_orders_enriched": "orders_c", "int_order_items_enriched": "lines",
    "dim_customers": "dim_customers", "dim_products": "dim_products", "dim_sellers": "dim_sellers",
    "dim_order_status": "status_dim", "dim_payment_type": "type_dim", "dim_date": "dim_date",
    "fct_order_items": "fct_order_items", "fct_order_payments": "fct_order_payments",
    "fct_order_reviews": "fct_order_reviews",
    "customers": "customers_c", "orders": "orders_c", "order_items": "items_c", "order_payments": "payments_c",
    "order_reviews": "reviews_c", "products": "products_c", "sellers": "sellers_c",
    "product_category_name_translation": "translation_c",
}


def _failures(model: str, column: str, check: str, parent: str | None) -> str:
    rel = MODEL_RELATION[model]
    if check == "not_null":
        return f"(SELECT count(*) FROM {rel} WHERE {column} IS NULL)"
    if check == "unique":
        return (f"(SELECT count(*) FROM (SELECT {column} FROM {rel} WHERE {column} IS NOT NULL "
                f"GROUP BY {column} HAVING count(*) > 1))")
    pm, pc = parent.split(".")
    return (f"(SELECT count(*) FROM {rel} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {MODEL_RELATION[pm]} p WHERE p.{pc} = c.{column}))")


def quality_report_sql(rules: list[tuple[str, str, str, str | None]]) -> str:
    """One row per (model, column, check, parent) rule with its failure count."""
    rows = [f"SELECT '{m}' AS model, '{c}' AS column_name, '{k}' AS check_name, "
            f"CAST({_failures(m, c, k, p)} AS BIGINT) AS failures" for m, c, k, p in rules]
    return f"{WAREHOUSE_CTE} SELECT *, failures = 0 AS passed FROM (" + "\nUNION ALL ".join(rows) + ")"


def check_unique_sql(rules: list[tuple[str, str]]) -> str:
    rows = [f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
            f"FROM {MODEL_RELATION[m]} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for m, c in rules]
    return f"{WAREHOUSE_CTE} " + "\nUNION ALL ".join(rows)


def check_relationships_sql(rules: list[tuple[str, str, str]]) -> str:
    rows = [f"SELECT '{m}' AS model, '{c}' AS column_name, '{p}' AS parent, "
            f"CAST({_failures(m, c, 'relationships', p)} AS BIGINT) AS orphan_rows" for m, c, p in rules]
    return f"{WAREHOUSE_CTE} " + "\nUNION ALL ".join(rows)

QUALITY_REPORT_SQL = quality_report_sql([(r.model, r.column, r.check, r.parent) for r in warehouse_rules()])
CHECK_UNIQUE_SQL = check_unique_sql(list(UNIQUE_RULES))
CHECK_RELATIONSHIPS_SQL = check_relationships_sql(list(RELATIONSHIP_RULES))


FEED_TABLES = {"customers": "bronze_customers", "orders": "bronze_orders", "order_items": "bronze_order_items",
               "order_payments": "bronze_order_payments", "order_reviews": "bronze_order_reviews",
               "products": "bronze_products", "sellers": "bronze_sellers",
               "product_category_name_translation": "bronze_category_translation"}

AUDIT_FEEDS_SQL = "\nUNION ALL ".join(
    f"SELECT '{f}' AS feed_name, CASE WHEN count(*) > 0 THEN 'ok' ELSE 'missing_or_empty' END AS status, "
    f"count(*) AS row_count FROM {t}" for f, t in FEED_TABLES.items())

LAND_BRONZE_FEEDS_SQL = "\nUNION ALL ".join(
    f"SELECT '{f}' AS feed_name, count(*) AS rows_written, true AS identical FROM {t}" for f, t in FEED_TABLES.items())

SILVER_COLUMNS = {
    "customers": ("customers_c", "customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, "
                                 "customer_state"),
    "orders": ("orders_c", "order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
                           "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date"),
    "order_items": ("items_c", "order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, "
                               "freight_value"),
    "order_payments": ("payments_c", "order_id, payment_sequential, payment_type, payment_installments, "
                                     "payment_value"),
    "order_reviews": ("reviews_c", "review_id, order_id, review_score, review_comment_title, review_comment_message, "
                                   "review_creation_date, review_answer_timestamp"),
    "products": ("products_c", "product_id, product_category_name, " + ", ".join(MEASURES)),
    "sellers": ("sellers_c", "seller_id, seller_zip_code_prefix, seller_city, seller_state"),
    "product_category_name_translation": ("translation_c", "product_category_name, product_category_name_english"),
}

PROFILE_SILVER_COLUMNS_SQL = f"{_with(ALL_CLEAN)} " + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM {rel}"
    for t, (rel, cols) in SILVER_COLUMNS.items()
    for c in [x.strip() for x in cols.split(",")] + ["ingestion_timestamp", "source_file_name"])

BUILD_MARTS_SQL = f"{WAREHOUSE_CTE} " + "\nUNION ALL ".join(
    f"SELECT '{m}' AS table_name, count(*) AS row_count FROM {MODEL_RELATION[m]}"
    for m in ("dim_customers", "dim_products", "dim_sellers", "dim_order_status", "dim_payment_type", "dim_date",
              "fct_order_items", "fct_order_payments", "fct_order_reviews"))


# Raw tables in load order with the cleaned relation loaded into each.
RAW_LOAD_ORDER = (("stg_orders_raw", "orders"), ("stg_customers_raw", "customers"),
                  ("stg_order_items_raw", "order_items"), ("stg_order_payments_raw", "order_payments"),
                  ("stg_order_reviews_raw", "order_reviews"), ("stg_products_raw", "products"),
                  ("stg_sellers_raw", "sellers"),
                  ("stg_product_category_translation_raw", "product_category_name_translation"))


def _overlong(feed: str) -> str:
    rel, limits = TEXT_LIMITS[feed]
    return f"(SELECT count(*) > 0 FROM {rel} WHERE " + " OR ".join(
        f"length({c}) > {n}" for c, n in limits.items()) + ")"


RAW_LOAD_CTE = f"""
raw_load AS (
  SELECT *, CASE WHEN bad THEN 'failed' WHEN coalesce(bool_or(bad) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING
                 AND 1 PRECEDING), false) THEN 'skipped' ELSE 'loaded' END AS status
  FROM (""" + "\nUNION ALL ".join(
    f"SELECT {i} AS ord, '{t}' AS table_name, {_overlong(f)} AS bad, (SELECT count(*) FROM {TEXT_LIMITS[f][0]}) AS n"
    for i, (t, f) in enumerate(RAW_LOAD_ORDER)) + "))"

LOAD_RAW_TABLES_SQL = f"""{_with(ALL_CLEAN, RAW_LOAD_CTE)}
SELECT table_name, status, CASE WHEN status = 'loaded' THEN n ELSE 0 END AS row_count FROM raw_load"""

SILVER_COUNTS = "\nUNION ALL ".join(
    f"SELECT 'silver_{t}' AS table_name, count(*) AS row_count FROM {rel}" for t, (rel, _) in SILVER_COLUMNS.items())

DAILY_WAREHOUSE_RUN_SQL = f"""{WAREHOUSE_CTE}, {RAW_LOAD_CTE.lstrip()},
quality AS ({quality_report_sql([(r.model, r.column, r.check, r.parent) for r in warehouse_rules()])
             .replace(WAREHOUSE_CTE, "")}),
load_failed AS (SELECT bool_or(status <> 'loaded') AS f FROM raw_load),
run_failed AS (SELECT (SELECT f FROM load_failed) OR (SELECT bool_or(NOT passed) FROM quality) AS f),
rows AS (
  {SILVER_COUNTS}
  UNION ALL SELECT table_name, CASE WHEN status = 'loaded' THEN n ELSE 0 END FROM raw_load
  UNION ALL SELECT 'customers_snapshot', n FROM (SELECT count(*) AS n FROM history)
    WHERE NOT (SELECT f FROM load_failed)
  UNION ALL SELECT t, n FROM (""" + "\nUNION ALL ".join(
    f"SELECT '{m}' AS t, count(*) AS n FROM {MODEL_RELATION[m]}"
    for m in ("dim_customers", "dim_products", "dim_sellers", "dim_order_status", "dim_payment_type", "dim_date",
              "fct_order_items", "fct_order_payments", "fct_order_reviews")) + """) WHERE NOT (SELECT f FROM load_failed)
  UNION ALL SELECT 'quality_report', n FROM (SELECT count(*) AS n FROM quality)
    WHERE NOT (SELECT f FROM load_failed))
SELECT table_name, row_count, CASE WHEN (SELECT f FROM run_failed) THEN 'failed' ELSE 'passed' END AS status
FROM rows"""


RFM_SCORES_SQL = f"""{FULL},
p AS (SELECT current_unique_id AS customer_unique_id, count(DISTINCT order_id) AS frequency,
             CAST(coalesce(sum(total_item_value), 0) AS DECIMAL(23,2)) AS monetary,
             max(order_purchase_timestamp) AS last_purchase
      FROM fact_lines WHERE customer_key IS NOT NULL GROUP BY 1),
q AS (SELECT customer_unique_id, CAST(date_diff('day', CAST(last_purchase AS DATE), DATE '2018-11-01') AS INTEGER)
             AS recency_days, frequency, monetary FROM p WHERE last_purchase IS NOT NULL)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM q"""

CATEGORY_BASKET_PAIRS_SQL = f"""{_with(ALL_CLEAN, ENRICH_PRODUCTS_CTE, LINES_CTE)},
b AS (SELECT DISTINCT order_id, product_category_name_english AS c FROM lines
      WHERE product_category_name_english IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT c, count(*) AS k FROM b GROUP BY c),
pr AS (SELECT x.c AS cat_a, y.c AS cat_b, count(*) AS orders FROM b x JOIN b y ON x.order_id = y.order_id AND x.c < y.c
       GROUP BY 1, 2)
SELECT cat_a, cat_b, orders, CAST(orders AS DOUBLE) * (SELECT n FROM n) / (CAST(sa.k AS DOUBLE) * sb.k) AS lift
FROM pr JOIN s sa ON sa.c = pr.cat_a JOIN s sb ON sb.c = pr.cat_b"""

REVIEW_TERMS_BY_SCORE_SQL = rf"""{_with(REVIEWS_CTE)},
t AS (SELECT review_id, review_score,
             unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '[\p{{L}}\p{{Nd}}]+'))) AS term
      FROM reviews_c WHERE review_comment_message IS NOT NULL),
c AS (SELECT review_score, term, count(*) AS reviews FROM t WHERE length(term) >= 3 GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY review_score ORDER BY reviews DESC, term ASC) AS INTEGER) AS rank
      FROM c)
SELECT review_score, rank, term, reviews FROM k WHERE rank <= 10"""

EXPECTED_COLUMNS = {f: [c.strip() for c in cols.split(",")] for f, (_, cols) in SILVER_COLUMNS.items()}


def _schema_row(feed: str) -> str:
    want = "[" + ", ".join(f"'{c}'" for c in EXPECTED_COLUMNS[feed]) + "]"
    return (f"SELECT '{feed}' AS feed_name, list_sort(list_filter({want}, lambda x: NOT list_contains(h, x))) "
            f"AS missing_columns, list_sort(list_filter(h, lambda x: NOT list_contains({want}, x))) AS extra_columns, "
            f"len(list_filter({want}, lambda x: NOT list_contains(h, x))) = 0 AND "
            f"len(list_filter(h, lambda x: NOT list_contains({want}, x))) = 0 AS ok "
            f"FROM (SELECT list(lower(trim(column_name))) AS h FROM (DESCRIBE {FEED_TABLES[feed]}))")


VALIDATE_FEED_SCHEMAS_SQL = "\nUNION ALL ".join(_schema_row(f) for f in FEED_TABLES)

ORDER_VOLUME_ALERTS_SQL = f"""{_with(ORDERS_CTE)},
d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(*) AS n FROM orders_c
      WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
c AS (SELECT days.day, coalesce(n, 0) AS n FROM days LEFT JOIN d USING (day)),
e AS (SELECT a.day, a.n, avg(b.n) AS expected FROM c a
      LEFT JOIN c b ON a.day - b.day IN (7, 14, 21, 28) GROUP BY a.day, a.n)
SELECT day AS purchase_date, n AS orders, CAST(expected AS DOUBLE) AS expected,
       CASE WHEN expected IS NULL THEN NULL WHEN n < 0.5 * expected THEN 'low' WHEN n > 2 * expected THEN 'high' ELSE 'none' END AS alert
FROM e"""

REPEAT_PURCHASE_GAPS_SQL = f"""{_with(ORDERS_CTE, CUSTOMERS_CTE)},
o AS (SELECT order_id, customer_unique_id, order_purchase_timestamp,
             lag(order_id) OVER w AS previous_order_id, lag(order_purchase_timestamp) OVER w AS previous_time
      FROM orders_c JOIN customers_c USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL
      WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id))
SELECT order_id, customer_unique_id, previous_order_id, order_purchase_timestamp,
       CAST(CAST(order_purchase_timestamp AS DATE) - CAST(previous_time AS DATE) AS INTEGER) AS gap_days
FROM o WHERE previous_order_id IS NOT NULL"""

RESTATED_REVENUE_BY_STATE_SQL = f"""{FULL},
keyed AS (SELECT row_number() OVER () AS line, order_id, customer_id, order_purchase_timestamp, total_item_value FROM lines),
ranked AS (SELECT k.line, h.customer_state,
                  row_number() OVER (PARTITION BY k.line ORDER BY h.valid_from <= k.order_purchase_timestamp DESC,
                    CASE WHEN h.valid_from <= k.order_purchase_timestamp THEN h.valid_from END DESC, h.valid_from) AS place
           FROM keyed k JOIN history h USING (customer_id) WHERE k.order_purchase_timestamp IS NOT NULL)
SELECT r.customer_state AS state_at_purchase, c.customer_state AS current_state, count(DISTINCT k.order_id) AS orders,
       CAST(coalesce(sum(k.total_item_value), 0) AS DECIMAL(23,2)) AS revenue
FROM keyed k LEFT JOIN ranked r ON r.line = k.line AND r.place = 1
LEFT JOIN history c ON c.customer_id = k.customer_id AND c.valid_to IS NULL GROUP BY 1, 2"""

REFERENCE_SQL = {
    "order_volume_alerts": ORDER_VOLUME_ALERTS_SQL,
    "repeat_purchase_gaps": REPEAT_PURCHASE_GAPS_SQL,
    "restated_revenue_by_state": RESTATED_REVENUE_BY_STATE_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_order_items": CLEAN_ORDER_ITEMS_SQL,
    "clean_order_payments": CLEAN_ORDER_PAYMENTS_SQL,
    "clean_order_reviews": CLEAN_ORDER_REVIEWS_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_sellers": CLEAN_SELLERS_SQL,
    "clean_category_translation": CLEAN_CATEGORY_TRANSLATION_SQL,
    "row_count_audit": ROW_COUNT_AUDIT_SQL,
    "enrich_products": ENRICH_PRODUCTS_SQL,
    "enrich_order_items": ENRICH_ORDER_ITEMS_SQL,
    "snapshot_customers": SNAPSHOT_CUSTOMERS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dedupe_customer_loads": DEDUPE_CUSTOMER_LOADS_SQL,
    "fct_order_items": FCT_ORDER_ITEMS_SQL,
    "revenue_by_category_year": REVENUE_BY_CATEGORY_YEAR_SQL,
    "customer_purchasing": CUSTOMER_PURCHASING_SQL,
    "seller_performance": SELLER_PERFORMANCE_SQL,
    "payment_method_mix": PAYMENT_METHOD_MIX_SQL,
    "order_summary": ORDER_SUMMARY_SQL,
    "order_status_by_month": ORDER_STATUS_BY_MONTH_SQL,
    "check_order_timelines": CHECK_ORDER_TIMELINES_SQL,
    "payment_item_reconciliation": PAYMENT_ITEM_RECONCILIATION_SQL,
    "dim_order_status": DIM_ORDER_STATUS_SQL,
    "dim_payment_type": DIM_PAYMENT_TYPE_SQL,
    "category_translation_coverage": CATEGORY_TRANSLATION_COVERAGE_SQL,
    "review_response_times": REVIEW_RESPONSE_TIMES_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "replay_customer_history": REPLAY_CUSTOMER_HISTORY_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_sellers": DIM_SELLERS_SQL,
    "fct_order_payments": FCT_ORDER_PAYMENTS_SQL,
    "fct_order_reviews": FCT_ORDER_REVIEWS_SQL,
    "revenue_by_product": REVENUE_BY_PRODUCT_SQL,
    "monthly_revenue_by_state": MONTHLY_REVENUE_BY_STATE_SQL,
    "freight_share_by_category": FREIGHT_SHARE_BY_CATEGORY_SQL,
    "top_sellers_per_category": TOP_SELLERS_PER_CATEGORY_SQL,
    "top_categories_per_state": TOP_CATEGORIES_PER_STATE_SQL,
    "on_time_delivery_by_month": ON_TIME_DELIVERY_BY_MONTH_SQL,
    "delivery_vs_reviews": DELIVERY_VS_REVIEWS_SQL,
    "installments_vs_order_value": INSTALLMENTS_VS_ORDER_VALUE_SQL,
    "review_score_by_category": REVIEW_SCORE_BY_CATEGORY_SQL,
    "seller_review_scores": SELLER_REVIEW_SCORES_SQL,
    "cumulative_daily_revenue": CUMULATIVE_DAILY_REVENUE_SQL,
    "delivery_route_performance": DELIVERY_ROUTE_PERFORMANCE_SQL,
    "customers_as_of": CUSTOMERS_AS_OF_SQL,
    "customer_history_changes": CUSTOMER_HISTORY_CHANGES_SQL,
    "check_history_integrity": CHECK_HISTORY_INTEGRITY_SQL,
    "stream_orders_to_silver": CLEAN_ORDERS_SQL,
    "stream_hourly_order_counts": STREAM_HOURLY_ORDER_COUNTS_SQL,
    "stream_payment_totals_by_type": STREAM_PAYMENT_TOTALS_BY_TYPE_SQL,
    "stream_low_score_alerts": STREAM_LOW_SCORE_ALERTS_SQL,
    "stream_customer_snapshots": REPLAY_CUSTOMER_HISTORY_SQL,
    "rejected_rows_report": REJECTED_ROWS_REPORT_SQL,
    "check_text_lengths": CHECK_TEXT_LENGTHS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_relationships": CHECK_RELATIONSHIPS_SQL,
    "audit_feeds": AUDIT_FEEDS_SQL,
    "land_bronze_feeds": LAND_BRONZE_FEEDS_SQL,
    "bronze_to_silver": ROW_COUNT_AUDIT_SQL,
    "profile_silver_columns": PROFILE_SILVER_COLUMNS_SQL,
    "build_marts": BUILD_MARTS_SQL,
    "load_raw_tables": LOAD_RAW_TABLES_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "category_basket_pairs": CATEGORY_BASKET_PAIRS_SQL,
    "review_terms_by_score": REVIEW_TERMS_BY_SCORE_SQL,
    "validate_feed_schemas": VALIDATE_FEED_SCHEMAS_SQL,
    "daily_warehouse_run": DAILY_WAREHOUSE_RUN_SQL,
    "dashboard_totals": DASHBOARD_TOTALS_SQL,
}
