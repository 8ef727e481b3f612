"""Reference SQL (DuckDB dialect) stating what several shop jobs return.

Each constant is a self-contained query over the shop tables registered as views
under their table names; the tests compare the Spark jobs with them.
"""

_REQUESTS = """
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM purchase_requests) WHERE rn = 1)
"""

_VALIDATION = _REQUESTS + """,
shape AS (
  SELECT request_id, customerid, prods, quantities,
    CASE
      WHEN customerid IS NULL OR customerid NOT IN (SELECT customerid FROM customers) THEN 'unknown_customer'
      WHEN prods IS NULL OR len(prods) = 0 THEN 'empty_basket'
      WHEN quantities IS NULL OR len(quantities) <> len(prods) THEN 'length_mismatch'
      WHEN list_bool_or(list_transform(quantities, lambda q: q IS NULL OR q <= 0)) THEN 'bad_quantity'
    END AS reason
  FROM r),
shaped_lines AS (
  SELECT request_id, unnest(range(1, len(prods) + 1)) AS line, unnest(prods) AS prod_id
  FROM shape WHERE reason IS NULL),
bad_lines AS (
  SELECT l.request_id, l.line, l.prod_id FROM shaped_lines l
  WHERE l.prod_id IS NULL OR l.prod_id NOT IN (SELECT prod_id FROM products WHERE price IS NOT NULL)),
first_bad AS (
  SELECT b.request_id, b.prod_id FROM bad_lines b
  JOIN (SELECT request_id, min(line) AS line FROM bad_lines GROUP BY request_id) m USING (request_id, line)),
rejections AS (
  SELECT request_id, reason, CAST(NULL AS BIGINT) AS prod_id FROM shape WHERE reason IS NOT NULL
  UNION ALL
  SELECT request_id, 'unknown_product', prod_id FROM first_bad),
valid AS (SELECT * FROM r WHERE request_id NOT IN (SELECT request_id FROM rejections)),
vlines AS (
  SELECT request_id, customerid, CAST(unnest(range(1, len(prods) + 1)) AS INTEGER) AS line,
         unnest(prods) AS prod_id, unnest(quantities) AS quantity
  FROM valid)
"""

_PROMOTIONS = """,
offer AS (
  SELECT CAST(row_number() OVER (ORDER BY i.quan_in_stock DESC, p.prod_id) AS INTEGER) AS rank,
         p.prod_id, i.quan_in_stock, p.price
  FROM products p JOIN inventory i USING (prod_id) WHERE p.price < 15.00
  ORDER BY i.quan_in_stock DESC, p.prod_id LIMIT 50),
spenders AS (
  SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS FIRST, customerid) AS INTEGER) AS rank,
         customerid, total_spent
  FROM (SELECT o.customerid, sum(o.totalamount) AS total_spent FROM shop_orders o
        WHERE o.customerid IN (SELECT customerid FROM customers WHERE age > 50) GROUP BY o.customerid)
  ORDER BY total_spent DESC NULLS FIRST, customerid LIMIT 1000),
sellers AS (
  SELECT CAST(row_number() OVER (ORDER BY sold DESC, prod_id) AS INTEGER) AS rank, prod_id, sold
  FROM (SELECT prod_id, CAST(sum(quantity) AS BIGINT) AS sold
        FROM (SELECT DISTINCT * FROM orderlines)
        WHERE orderdate >= DATE '2025-12-01' AND orderdate < DATE '2026-01-01' GROUP BY prod_id)
  ORDER BY sold DESC, prod_id LIMIT 50),
best AS (
  SELECT DISTINCT o.customerid FROM shop_orders o JOIN orderlines l USING (orderid)
  WHERE o.customerid IN (SELECT customerid FROM spenders) AND l.prod_id IN (SELECT prod_id FROM sellers)),
slowest AS (
  SELECT p.category, CAST(sum(i.sales) AS BIGINT) AS total_sales
  FROM products p JOIN inventory i USING (prod_id) GROUP BY p.category
  ORDER BY total_sales, p.category LIMIT 1),
history AS (
  SELECT DISTINCT o.customerid FROM shop_orders o WHERE o.orderid IN (SELECT orderid FROM orderlines)),
flags AS (
  SELECT request_id, customerid, customerid NOT IN (SELECT customerid FROM history) AS first_purchase
  FROM r WHERE customerid IS NOT NULL)
"""

_DISCOUNTS = """,
discounts AS (
  SELECT l.request_id, l.line, l.prod_id, l.quantity, p.price,
    CAST(CASE
      WHEN f.first_purchase AND l.prod_id IN (SELECT prod_id FROM offer) THEN 0.85
      WHEN NOT f.first_purchase AND l.customerid IN (SELECT customerid FROM best)
           AND p.category IN (SELECT category FROM slowest) THEN 0.80
      ELSE 1.00 END AS DECIMAL(3,2)) AS factor
  FROM vlines l JOIN flags f USING (request_id) JOIN products p ON p.prod_id = l.prod_id)
"""

BASKET_LINES_SQL = "WITH " + _REQUESTS + """
SELECT request_id, CAST(unnest(range(1, len(prods) + 1)) AS INTEGER) AS line,
       unnest(prods) AS prod_id,
       unnest(list_resize(coalesce(quantities, []), len(prods))) AS quantity
FROM r WHERE len(prods) > 0
"""

VALIDATE_REQUESTS_SQL = "WITH " + _VALIDATION + "SELECT * FROM rejections"

FIRST_PURCHASE_FLAGS_SQL = "WITH " + _VALIDATION + _PROMOTIONS + "SELECT * FROM flags"

OVERSTOCK_OFFER_SQL = "WITH " + _VALIDATION + _PROMOTIONS + "SELECT * FROM offer"

TOP_SPENDERS_SQL = "WITH " + _VALIDATION + _PROMOTIONS + "SELECT * FROM spenders"

MONTHLY_BEST_SELLERS_SQL = "WITH " + _VALIDATION + _PROMOTIONS + "SELECT * FROM sellers"

BEST_CUSTOMERS_SQL = "WITH " + _VALIDATION + _PROMOTIONS + "SELECT * FROM best"

SLOWEST_CATEGORY_SQL = "WITH " + _VALIDATION + _PROMOTIONS + "SELECT * FROM slowest"

LINE_DISCOUNTS_SQL = "WITH " + _VALIDATION + _PROMOTIONS + _DISCOUNTS + \
    "SELECT request_id, line, prod_id, factor FROM discounts"

LINE_DISCOUNTS_BY_POSITION_SQL = "WITH " + _VALIDATION + _PROMOTIONS + """
SELECT l.request_id, l.line, l.prod_id,
  CAST(CASE
    WHEN f.first_purchase AND EXISTS (SELECT 1 FROM offer o WHERE o.prod_id = l.prod_id AND o.rank = l.line) THEN 0.85
    WHEN f.first_purchase THEN 1.00
    WHEN l.customerid IN (SELECT customerid FROM best) AND p.category IN (SELECT category FROM slowest) THEN 0.80
    ELSE 1.00 END AS DECIMAL(3,2)) AS factor
FROM vlines l JOIN flags f USING (request_id) JOIN products p ON p.prod_id = l.prod_id
"""

STOCK_CHECK_SQL = "WITH " + _VALIDATION + """,
run AS (
  SELECT l.request_id, l.line,
    sum(l.quantity) OVER (PARTITION BY l.request_id, l.prod_id ORDER BY l.line) AS asked, i.quan_in_stock
  FROM vlines l LEFT JOIN inventory i USING (prod_id))
SELECT request_id, min(CASE WHEN asked > quan_in_stock THEN line END) IS NULL AS stock_ok,
       min(CASE WHEN asked > quan_in_stock THEN line END) AS first_short_line
FROM run GROUP BY request_id
"""

_TOTALS = """
SELECT request_id,
  CASE WHEN ok THEN CAST(net AS DECIMAL(12,2)) END AS netamount,
  CASE WHEN ok THEN CAST(tax AS DECIMAL(12,2)) END AS tax,
  CASE WHEN ok THEN CAST(net + tax AS DECIMAL(12,2)) END AS totalamount
FROM (SELECT request_id, net, round(net * 0.1212, 2) AS tax,
             coalesce(fits AND net <= 9999999999.99 AND net + round(net * 0.1212, 2) <= 9999999999.99, false) AS ok
      FROM nets)
"""

PRICE_BASKETS_UNIT_SQL = "WITH " + _VALIDATION + _PROMOTIONS + _DISCOUNTS + """,
nets AS (SELECT request_id, sum(round(price * factor, 2)) AS net, true AS fits FROM discounts GROUP BY request_id)
""" + _TOTALS

PRICE_BASKETS_EXTENDED_SQL = "WITH " + _VALIDATION + _PROMOTIONS + _DISCOUNTS + """,
nets AS (SELECT request_id, sum(round(price * factor * quantity, 2)) AS net, true AS fits
         FROM discounts GROUP BY request_id)
""" + _TOTALS

PRICE_BASKETS_COMPOUND_SQL = "WITH RECURSIVE " + _VALIDATION + _PROMOTIONS + _DISCOUNTS + """,
steps AS (
  SELECT request_id, 0 AS line, CAST(0 AS DECIMAL(38,2)) AS acc, true AS fits FROM valid
  UNION ALL
  SELECT s.request_id, s.line + 1,
         CAST(round((s.acc + d.price * d.factor) * d.quantity, 2) AS DECIMAL(38,2)),
         s.fits AND round((s.acc + d.price * d.factor) * d.quantity, 2) <= 9999999999.99
  FROM steps s JOIN discounts d ON d.request_id = s.request_id AND d.line = s.line + 1),
nets AS (
  SELECT s.request_id, s.acc AS net, s.fits FROM steps s
  JOIN (SELECT request_id, max(line) AS line FROM steps GROUP BY request_id) m USING (request_id, line))
""" + _TOTALS

_LOW = """
low AS (
  SELECT row_number() OVER (ORDER BY sales DESC, prod_id) AS rank, prod_id, quan_in_stock, sales
  FROM inventory
  WHERE CASE WHEN quan_in_stock + sales > 0 THEN 5 * quan_in_stock < quan_in_stock + sales
             WHEN quan_in_stock + sales < 0 THEN 5 * quan_in_stock > quan_in_stock + sales
             ELSE false END)
"""

LOW_STOCK_PRODUCTS_SQL = "WITH " + _LOW + "SELECT * FROM low"

_PLAN = _LOW + """,
n AS (SELECT count(*) // 3 AS t FROM low),
plan AS (
  SELECT prod_id, CAST(CASE WHEN rank <= t THEN 1 ELSE 2 END AS INTEGER) AS tier,
         DATE '2025-12-31' AS date_low, quan_in_stock AS quan_low, DATE '2026-01-01' AS date_reordered,
         CAST(round(CASE WHEN rank <= t THEN 1.5 ELSE 1.2 END * (quan_in_stock + sales)) AS BIGINT)
           AS quan_reordered,
         DATE '2026-01-08' AS date_expected,
         CASE WHEN rank <= t THEN 1.5 ELSE 1.2 END AS factor
  FROM low, n WHERE rank <= 2 * t)
"""

REORDER_PLAN_SQL = "WITH " + _PLAN + """
SELECT prod_id, tier, date_low, quan_low, date_reordered, quan_reordered, date_expected FROM plan
"""

REPLENISH_STORE_SQL = "WITH " + _PLAN + """
SELECT i.prod_id,
  CASE WHEN p.factor IS NULL THEN i.quan_in_stock
       ELSE CAST(round(i.quan_in_stock + p.factor * (i.quan_in_stock + i.sales)) AS BIGINT) END AS quan_in_stock,
  i.sales
FROM inventory i LEFT JOIN plan p USING (prod_id)
"""

CLUSTER_INVENTORY_BY_RATIO_SQL = """
SELECT prod_id, quan_in_stock, sales,
  CASE WHEN t <> 0 THEN CAST(sign(s) * sign(t) * ((2 * abs(s) * 1000000 + abs(t)) // (2 * abs(t))) AS DECIMAL(18,0))
                        * 0.000001 END::DECIMAL(20,6) AS stock_ratio
FROM (SELECT *, CAST(quan_in_stock AS HUGEINT) AS s, CAST(quan_in_stock + sales AS HUGEINT) AS t FROM inventory)
"""

DELETE_PRODUCTS_SQL = """
SELECT * FROM products WHERE prod_id NOT IN (SELECT prod_id FROM products WHERE price IS NULL)
"""

DEDUPE_REQUEST_REPLAYS_SQL = "WITH " + _REQUESTS + """
SELECT request_id, request_ts, received_ts, customerid, prods, quantities FROM r
"""

ALSO_BOUGHT_PRODUCTS_SQL = """
WITH held AS (SELECT DISTINCT orderid, prod_id FROM orderlines),
n AS (SELECT prod_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (
    SELECT a.prod_id, b.prod_id AS other_id, count(*) AS c
    FROM held a JOIN held b ON a.orderid = b.orderid AND a.prod_id <> b.prod_id GROUP BY 1, 2)
SELECT p.prod_id, row_number() OVER (PARTITION BY p.prod_id ORDER BY c / (x.n + y.n - c) DESC, other_id)::INT AS rank,
    other_id, c AS orders_together, c / (x.n + y.n - c) AS share
FROM pairs p JOIN n x ON x.prod_id = p.prod_id JOIN n y ON y.prod_id = p.other_id
QUALIFY rank <= 5
"""

AUDIT_SHOP_RECORDS_SQL = """
SELECT 'unknown_customer' AS problem, orderid AS record_id FROM shop_orders WHERE customerid NOT IN (SELECT customerid FROM customers)
UNION SELECT 'no_lines', orderid FROM shop_orders WHERE orderid NOT IN (SELECT orderid FROM orderlines)
UNION SELECT 'wrong_total', orderid FROM shop_orders WHERE totalamount IS DISTINCT FROM netamount + tax
UNION SELECT 'unknown_order', orderid FROM orderlines WHERE orderid NOT IN (SELECT orderid FROM shop_orders)
UNION SELECT 'repeated_line', orderid FROM orderlines GROUP BY orderid, orderlineid HAVING count(*) > 1
UNION SELECT 'unknown_product', prod_id FROM (SELECT prod_id FROM orderlines UNION SELECT prod_id FROM inventory)
  WHERE prod_id NOT IN (SELECT prod_id FROM products)
UNION SELECT 'no_price', prod_id FROM products WHERE price IS NULL
UNION SELECT 'no_inventory', prod_id FROM products WHERE prod_id NOT IN (SELECT prod_id FROM inventory)
UNION SELECT 'negative_stock', prod_id FROM inventory WHERE quan_in_stock < 0
"""

PURCHASE_HISTORY_SQL = """
SELECT o.customerid, l.orderid, l.prod_id
FROM (SELECT orderid, orderlineid, any_value(prod_id) AS prod_id FROM orderlines GROUP BY ALL) l JOIN shop_orders o USING (orderid)
"""

RETURNING_CUSTOMERS_SQL = """
WITH bought AS (
  SELECT DISTINCT customerid, date_trunc('month', orderdate)::DATE AS month
  FROM shop_orders WHERE orderid IN (SELECT orderid FROM orderlines)),
firsts AS (SELECT customerid, min(month) AS first_month FROM bought GROUP BY customerid),
sizes AS (SELECT first_month, count(*) AS everyone FROM firsts GROUP BY first_month)
SELECT first_month, date_diff('month', first_month, month)::INT AS months_later, count(*) AS customers,
  count(*) / any_value(everyone) AS share
FROM bought JOIN firsts USING (customerid) JOIN sizes USING (first_month)
GROUP BY first_month, months_later
"""
