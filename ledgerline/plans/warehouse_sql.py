"""Independent SQL (DuckDB dialect) for the warehouse jobs.

Each constant states what one job returns, written independently of the
DataFrame code, over views named after the source tables.  The tests run
them in DuckDB and compare with the Spark results.  Surrogate keys follow
the same rule as ``assign_keys``: dense, in natural-key order.
"""


def _valid(c: str) -> str:
    return f"CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE)"


def _key(c: str) -> str:
    return f"coalesce(CAST(strftime({_valid(c)}, '%Y%m%d') AS INTEGER), -1)"


def _round(expr: str, n: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 9)), {n}) AS DOUBLE)"


_STATUS = ("CASE {c} WHEN 'delivered' THEN 1 WHEN 'shipped' THEN 2 WHEN 'canceled' THEN 3 "
           "WHEN 'unavailable' THEN 4 WHEN 'invoiced' THEN 5 WHEN 'processing' THEN 6 "
           "WHEN 'created' THEN 7 WHEN 'approved' THEN 8 ELSE 6 END")
_PAYMENT = ("CASE {c} WHEN 'credit_card' THEN 1 WHEN 'boleto' THEN 2 WHEN 'voucher' THEN 3 "
            "WHEN 'debit_card' THEN 4 WHEN 'not_defined' THEN 5 ELSE 5 END")

_DATES = ("SELECT {v} AS d FROM shop_orders".format(v=_valid("order_purchase_timestamp"))
          + "".join(f" UNION SELECT {_valid(c)} FROM shop_orders" for c in [
              "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
              "order_estimated_delivery_date"])
          + f" UNION SELECT {_valid('review_creation_date')} FROM order_reviews"
          + f" UNION SELECT {_valid('review_answer_timestamp')} FROM order_reviews"
          + f" UNION SELECT {_valid('shipping_limit_date')} FROM order_items")

WAREHOUSE_DATE_BOUNDS_SQL = f"""
WITH d AS ({_DATES}), b AS (SELECT min(d) AS min_date, max(d) AS max_date FROM d WHERE d IS NOT NULL)
SELECT min_date, max_date, CAST(date_trunc('month', min_date) AS DATE) AS calendar_start,
       CAST(date_trunc('month', max_date) + INTERVAL 1 MONTH AS DATE) AS calendar_end FROM b
"""

DIM_DATE_SQL = f"""
WITH b AS ({WAREHOUSE_DATE_BOUNDS_SQL}),
days AS (SELECT CAST(unnest(generate_series(CAST(calendar_start AS TIMESTAMP), CAST(calendar_end AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS d FROM b)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, strftime(d, '%Y-%m-%d') AS full_date,
       CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(week(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM days
UNION ALL SELECT -1, 'N/A', 0, 'N/A', 0, 0, 0, 'N/A', 0, 0, 0
"""

DIM_CUSTOMER_SQL = """
SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_id, customer_unique_id,
       customer_city, customer_state, customer_zip_code_prefix FROM shoppers
"""

DIM_SELLER_SQL = """
SELECT row_number() OVER (ORDER BY seller_id) AS seller_sk, seller_id, seller_city, seller_state,
       seller_zip_code_prefix FROM sellers
"""


def _pos(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = 0 THEN NULL ELSE CAST(trunc({c}) AS INTEGER) END"


DIM_PRODUCT_SQL = f"""
WITH names AS (SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
               FROM category_names GROUP BY 1)
SELECT row_number() OVER (ORDER BY p.product_id) AS product_sk, p.product_id, p.product_category_name,
       n.product_category_name_english,
       {_pos('p.product_name_lenght')} AS product_name_length,
       {_pos('p.product_description_lenght')} AS product_description_length,
       {_pos('p.product_photos_qty')} AS product_photos_qty,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p LEFT JOIN names n ON p.product_category_name = n.product_category_name
"""

ORDER_PAYMENT_ROLLUP_SQL = """
SELECT order_id, sum(payment_value) AS total_payment_value, count(*) AS num_payment_methods,
       max(payment_installments) AS max_installments
FROM order_payments GROUP BY order_id
"""

ORDER_ITEM_ROLLUP_SQL = """
SELECT order_id, sum(CAST(price AS DECIMAL(28, 8))) AS total_items_price, sum(CAST(freight_value AS DECIMAL(28, 8))) AS total_freight_value,
       count(*) AS num_items, count(DISTINCT seller_id) AS num_distinct_sellers
FROM order_items GROUP BY order_id
"""

PRIMARY_PAYMENT_TYPE_SQL = """
SELECT order_id, payment_type FROM (
  SELECT order_id, payment_type,
         row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC, payment_sequential ASC) AS rn
  FROM order_payments WHERE payment_value IS NOT NULL) WHERE rn = 1
"""

LATEST_REVIEW_PER_ORDER_SQL = """
SELECT order_id, review_score FROM (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC, review_score DESC) AS rn
  FROM order_reviews) WHERE rn = 1
"""

FACT_ORDERS_SQL = f"""
WITH pay AS ({ORDER_PAYMENT_ROLLUP_SQL}), prim AS ({PRIMARY_PAYMENT_TYPE_SQL}),
     itm AS ({ORDER_ITEM_ROLLUP_SQL}), rev AS ({LATEST_REVIEW_PER_ORDER_SQL}),
     cust AS ({DIM_CUSTOMER_SQL})
SELECT o.order_id, c.customer_sk,
       {_STATUS.format(c='o.order_status')} AS order_status_sk,
       {_PAYMENT.format(c='prim.payment_type')} AS primary_payment_type_sk,
       {_key('o.order_purchase_timestamp')} AS purchase_date_sk,
       {_key('o.order_approved_at')} AS approved_date_sk,
       {_key('o.order_delivered_carrier_date')} AS delivered_carrier_date_sk,
       {_key('o.order_delivered_customer_date')} AS delivered_customer_date_sk,
       {_key('o.order_estimated_delivery_date')} AS estimated_delivery_date_sk,
       CASE WHEN pay.order_id IS NULL THEN 0.0 ELSE pay.total_payment_value END AS total_payment_value,
       coalesce(pay.num_payment_methods, 0) AS num_payment_methods,
       CASE WHEN pay.order_id IS NULL THEN 0 ELSE pay.max_installments END AS max_installments,
       coalesce(itm.total_items_price, 0.0) AS total_items_price,
       coalesce(itm.total_freight_value, 0.0) AS total_freight_value,
       coalesce(itm.total_items_price, 0.0) + coalesce(itm.total_freight_value, 0.0) AS total_order_value,
       coalesce(itm.num_items, 0) AS num_items,
       coalesce(itm.num_distinct_sellers, 0) AS num_distinct_sellers,
       CAST(date_diff('day', {_valid('o.order_purchase_timestamp')}, {_valid('o.order_delivered_customer_date')}) AS INTEGER) AS shipping_days,
       CASE WHEN date_diff('day', {_valid('o.order_estimated_delivery_date')}, {_valid('o.order_delivered_customer_date')}) > 0 THEN 1 ELSE 0 END AS is_late_delivery,
       rev.review_score,
       CASE WHEN rev.order_id IS NULL THEN 0 ELSE 1 END AS has_review,
       1 AS order_count
FROM shop_orders o
LEFT JOIN pay ON pay.order_id = o.order_id
LEFT JOIN prim ON prim.order_id = o.order_id
LEFT JOIN itm ON itm.order_id = o.order_id
LEFT JOIN rev ON rev.order_id = o.order_id
LEFT JOIN cust c ON c.customer_id = o.customer_id
"""

FACT_ORDER_ITEMS_SQL = f"""
WITH cust AS ({DIM_CUSTOMER_SQL}), prod AS ({DIM_PRODUCT_SQL}), sel AS ({DIM_SELLER_SQL})
SELECT i.order_id, i.order_item_id, c.customer_sk, p.product_sk, s.seller_sk,
       {_STATUS.format(c='o.order_status')} AS order_status_sk,
       {_key('o.order_purchase_timestamp')} AS purchase_date_sk,
       {_key('i.shipping_limit_date')} AS shipping_limit_date_sk,
       i.price, i.freight_value, coalesce(i.price, 0) + coalesce(i.freight_value, 0) AS total_item_value,
       1 AS item_count
FROM order_items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN cust c ON c.customer_id = o.customer_id
LEFT JOIN prod p ON p.product_id = i.product_id
LEFT JOIN sel s ON s.seller_id = i.seller_id
"""

_FO = f"({FACT_ORDERS_SQL})"
_FI = f"({FACT_ORDER_ITEMS_SQL})"
_CAL = f"CAST(strptime(CAST(purchase_date_sk AS VARCHAR), '%Y%m%d') AS DATE)"

MONTHLY_SALES_SQL = f"""
SELECT CASE WHEN purchase_date_sk = -1 THEN 0 ELSE year({_CAL}) END AS year,
       CASE WHEN purchase_date_sk = -1 THEN 0 ELSE month({_CAL}) END AS month,
       CASE WHEN purchase_date_sk = -1 THEN 'N/A' ELSE monthname({_CAL}) END AS month_name,
       count(*) AS total_orders, CAST(sum(CAST(total_payment_value AS DECIMAL(28, 8))) AS DOUBLE) AS total_revenue,
       {_round('avg(CAST(total_payment_value AS DECIMAL(28, 8)))', 2)} AS avg_order_value, sum(num_items) AS total_items_sold
FROM {_FO} f WHERE order_status_sk <> 3 GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

QUARTERLY_GROWTH_SQL = f"""
WITH q AS (
  SELECT CASE WHEN purchase_date_sk = -1 THEN 0 ELSE year({_CAL}) END AS year,
         CASE WHEN purchase_date_sk = -1 THEN 0 ELSE quarter({_CAL}) END AS quarter,
         sum(CAST(total_payment_value AS DECIMAL(28, 8))) AS rev
  FROM {_FO} f WHERE order_status_sk <> 3 GROUP BY 1, 2),
g AS (SELECT year, quarter, rev, lag(rev) OVER (ORDER BY year, quarter) AS prev FROM q)
SELECT year, quarter, {_round('rev', 2)} AS revenue,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE {_round('(rev - prev) / prev * 100', 1)} END AS growth_pct
FROM g ORDER BY year, quarter
"""

WEEKEND_SALES_SQL = f"""
SELECT CASE WHEN purchase_date_sk <> -1 AND isodow({_CAL}) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS total_orders, {_round('sum(CAST(total_payment_value AS DECIMAL(28, 8)))', 2)} AS total_revenue,
       {_round('avg(CAST(total_payment_value AS DECIMAL(28, 8)))', 2)} AS avg_order_value
FROM {_FO} f WHERE order_status_sk <> 3 GROUP BY 1 ORDER BY 1
"""

_LIVE_CUST = f"""(SELECT f.*, c.customer_unique_id, c.customer_city, c.customer_state
  FROM {_FO} f JOIN ({DIM_CUSTOMER_SQL}) c ON c.customer_sk = f.customer_sk WHERE f.order_status_sk <> 3)"""

TOP_CUSTOMERS_SQL = f"""
SELECT customer_unique_id, customer_city, customer_state, count(*) AS num_orders,
       {_round('sum(CAST(total_payment_value AS DECIMAL(28, 8)))', 2)} AS total_spent, {_round('avg(review_score)', 1)} AS avg_review_score
FROM {_LIVE_CUST} x GROUP BY 1, 2, 3
ORDER BY sum(CAST(total_payment_value AS DECIMAL(28, 8))) DESC NULLS LAST, 1, 2, 3 LIMIT 20
"""

CUSTOMER_TIERS_SQL = f"""
WITH s AS (SELECT customer_unique_id, sum(CAST(total_payment_value AS DECIMAL(28, 8))) AS spend FROM {_LIVE_CUST} x GROUP BY 1)
SELECT CASE WHEN spend >= 1000 THEN 'High Value' WHEN spend >= 300 THEN 'Medium Value' ELSE 'Low Value' END AS customer_tier,
       count(*) AS num_customers, {_round('avg(spend)', 2)} AS avg_spending, {_round('sum(spend)', 2)} AS tier_total_revenue
FROM s GROUP BY 1 ORDER BY avg_spending DESC
"""

REVENUE_BY_STATE_SQL = f"""
SELECT customer_state, count(*) AS total_orders, {_round('sum(CAST(total_payment_value AS DECIMAL(28, 8)))', 2)} AS total_revenue,
       {_round('avg(CAST(total_payment_value AS DECIMAL(28, 8)))', 2)} AS avg_order_value
FROM {_LIVE_CUST} x GROUP BY 1 ORDER BY sum(CAST(total_payment_value AS DECIMAL(28, 8))) DESC, 1
"""

LATE_DELIVERY_BY_STATE_SQL = f"""
SELECT c.customer_state, count(*) AS total_orders, sum(is_late_delivery) AS late_deliveries,
       {_round('sum(is_late_delivery) * 100.0 / count(*)', 1)} AS late_pct,
       {_round('avg(shipping_days)', 1)} AS avg_shipping_days, {_round('avg(review_score)', 2)} AS avg_review_score
FROM {_FO} f JOIN ({DIM_CUSTOMER_SQL}) c ON c.customer_sk = f.customer_sk
WHERE f.order_status_sk = 1 GROUP BY 1 HAVING count(*) >= 50 ORDER BY late_pct DESC, 1
"""

LATENESS_VS_REVIEWS_SQL = f"""
SELECT CASE WHEN is_late_delivery = 1 THEN 'Late' ELSE 'On Time' END AS delivery_status, count(*) AS total_orders,
       {_round('avg(review_score)', 2)} AS avg_review_score, {_round('avg(shipping_days)', 1)} AS avg_shipping_days
FROM {_FO} f WHERE order_status_sk = 1 AND has_review = 1 GROUP BY 1 ORDER BY 1
"""

DELIVERY_BY_SELLER_STATE_SQL = f"""
SELECT s.seller_state, count(*) AS total_items, {_round('avg(f.shipping_days)', 1)} AS avg_shipping_days,
       {_round('avg(f.review_score)', 2)} AS avg_review_score
FROM {_FI} i JOIN ({DIM_SELLER_SQL}) s ON s.seller_sk = i.seller_sk
JOIN {_FO} f ON f.order_id = i.order_id
WHERE f.order_status_sk = 1 GROUP BY 1 ORDER BY avg(f.shipping_days) DESC NULLS LAST, 1
"""

_LIVE_CAT = f"""(SELECT i.*, p.product_category_name_english FROM {_FI} i
  JOIN ({DIM_PRODUCT_SQL}) p ON p.product_sk = i.product_sk
  WHERE i.order_status_sk <> 3 AND p.product_category_name_english IS NOT NULL)"""

TOP_CATEGORIES_SQL = f"""
SELECT product_category_name_english, count(*) AS items_sold, {_round('sum(CAST(price AS DECIMAL(28, 8)))', 2)} AS total_revenue,
       {_round('avg(CAST(price AS DECIMAL(28, 8)))', 2)} AS avg_price, {_round('sum(CAST(freight_value AS DECIMAL(28, 8)))', 2)} AS total_freight
FROM {_LIVE_CAT} x GROUP BY 1 ORDER BY sum(CAST(price AS DECIMAL(28, 8))) DESC, 1 LIMIT 15
"""

TOP_SELLERS_SQL = f"""
SELECT s.seller_id, s.seller_city, s.seller_state, count(*) AS items_sold, {_round('sum(CAST(price AS DECIMAL(28, 8)))', 2)} AS total_revenue,
       {_round('avg(CAST(price AS DECIMAL(28, 8)))', 2)} AS avg_item_price
FROM {_FI} i JOIN ({DIM_SELLER_SQL}) s ON s.seller_sk = i.seller_sk
WHERE i.order_status_sk <> 3 GROUP BY 1, 2, 3 ORDER BY sum(CAST(price AS DECIMAL(28, 8))) DESC, 1 LIMIT 10
"""

WORST_REVIEWED_CATEGORIES_SQL = f"""
SELECT x.product_category_name_english, count(*) AS items_sold, {_round('sum(CAST(x.price AS DECIMAL(28, 8)))', 2)} AS total_revenue,
       {_round('avg(f.review_score)', 2)} AS avg_review_score, {_round('avg(f.shipping_days)', 1)} AS avg_shipping_days
FROM {_LIVE_CAT} x JOIN {_FO} f ON f.order_id = x.order_id
WHERE f.has_review = 1 GROUP BY 1 HAVING count(*) >= 100 ORDER BY avg(f.review_score), 1 LIMIT 15
"""

PAYMENT_MIX_SQL = f"""
SELECT CASE primary_payment_type_sk WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Boleto Bancario' WHEN 3 THEN 'Voucher'
         WHEN 4 THEN 'Debit Card' ELSE 'Not Defined' END AS payment_type_description,
       count(*) AS total_orders, {_round('sum(CAST(total_payment_value AS DECIMAL(28, 8)))', 2)} AS total_revenue,
       {_round('avg(CAST(total_payment_value AS DECIMAL(28, 8)))', 2)} AS avg_order_value,
       {_round('avg(max_installments)', 1)} AS avg_max_installments
FROM {_FO} f WHERE order_status_sk <> 3 GROUP BY 1 ORDER BY sum(CAST(total_payment_value AS DECIMAL(28, 8))) DESC, 1
"""

SELLER_DELIVERY_TREND_SQL = f"""
SELECT s.seller_state,
       CASE WHEN f.purchase_date_sk = -1 THEN 0 ELSE year(CAST(strptime(CAST(f.purchase_date_sk AS VARCHAR), '%Y%m%d') AS DATE)) END AS year,
       CASE WHEN f.purchase_date_sk = -1 THEN 0 ELSE month(CAST(strptime(CAST(f.purchase_date_sk AS VARCHAR), '%Y%m%d') AS DATE)) END AS month,
       count(*) AS total_items, sum(f.is_late_delivery) AS late_items,
       {_round('sum(f.is_late_delivery) * 100.0 / count(*)', 1)} AS late_pct
FROM {_FI} i JOIN ({DIM_SELLER_SQL}) s ON s.seller_sk = i.seller_sk
JOIN {_FO} f ON f.order_id = i.order_id
WHERE f.order_status_sk = 1 GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

BUILD_WAREHOUSE_SQL = f"""
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'dim_customer', count(*) FROM shoppers
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_seller', count(*) FROM sellers
UNION ALL SELECT 'dim_payment_type', 5
UNION ALL SELECT 'dim_order_status', 8
UNION ALL SELECT 'fact_orders', count(*) FROM shop_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM order_items
"""

_CHECKS = {
    "purchase_date": (_FO, "purchase_date_sk = -1"),
    "no_payment": ("shop_orders", "order_id NOT IN (SELECT order_id FROM order_payments)"),
    "no_items": ("shop_orders", "order_id NOT IN (SELECT order_id FROM order_items)"),
    "no_review": ("shop_orders", "order_id NOT IN (SELECT order_id FROM order_reviews)"),
    "value_mismatch": (_FO, "abs(coalesce(total_payment_value, 0) - coalesce(total_order_value, 0)) > 0.005"),
    "status": ("shop_orders", "order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', "
                              "'processing', 'created', 'approved')"),
    "delivery_date": (f"(SELECT * FROM {_FO} JOIN (SELECT order_id, order_status FROM shop_orders) USING (order_id) "
                      "WHERE order_status = 'delivered')", "delivered_customer_date_sk = -1"),
    "payment_type": ("order_payments", "payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')"),
    "orphan_item": ("order_items", "order_id NOT IN (SELECT order_id FROM shop_orders)"),
    "unknown_product": ("order_items", "product_id NOT IN (SELECT product_id FROM products)"),
    "unknown_seller": ("order_items", "seller_id NOT IN (SELECT seller_id FROM sellers)"),
    "category": ("products", "coalesce(product_category_name, '') NOT IN (SELECT product_category_name FROM category_names)"),
}
WAREHOUSE_QUALITY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS checked, count(*) FILTER (WHERE {failed}) AS failed FROM {table} AS t"
    for name, (table, failed) in _CHECKS.items())

WAREHOUSE_ORACLES = {
    "warehouse_date_bounds": WAREHOUSE_DATE_BOUNDS_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_seller": DIM_SELLER_SQL,
    "order_payment_rollup": ORDER_PAYMENT_ROLLUP_SQL,
    "order_item_rollup": ORDER_ITEM_ROLLUP_SQL,
    "primary_payment_type": PRIMARY_PAYMENT_TYPE_SQL,
    "latest_review_per_order": LATEST_REVIEW_PER_ORDER_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "fact_order_items": FACT_ORDER_ITEMS_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "quarterly_growth": QUARTERLY_GROWTH_SQL,
    "weekend_sales": WEEKEND_SALES_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "customer_tiers": CUSTOMER_TIERS_SQL,
    "revenue_by_state": REVENUE_BY_STATE_SQL,
    "late_delivery_by_state": LATE_DELIVERY_BY_STATE_SQL,
    "lateness_vs_reviews": LATENESS_VS_REVIEWS_SQL,
    "delivery_by_seller_state": DELIVERY_BY_SELLER_STATE_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "top_sellers": TOP_SELLERS_SQL,
    "worst_reviewed_categories": WORST_REVIEWED_CATEGORIES_SQL,
    "payment_mix": PAYMENT_MIX_SQL,
    "seller_delivery_trend": SELLER_DELIVERY_TREND_SQL,
    "build_warehouse": BUILD_WAREHOUSE_SQL,
}
