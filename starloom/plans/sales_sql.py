"""Reference SQL (DuckDB dialect) for the sales-star OLAP questions."""

SALES_STAR = """
(SELECT CAST(o.o_orderdate AS DATE) AS day, o.o_orderdate, c.c_custkey, c.c_mktsegment,
        n.n_name, r.r_name, p.p_brand, l.l_extendedprice * (1 - l.l_discount) AS revenue
 FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
 JOIN customer c ON o.o_custkey = c.c_custkey
 JOIN nation n ON c.c_nationkey = n.n_nationkey
 JOIN region r ON n.n_regionkey = r.r_regionkey
 JOIN part p ON l.l_partkey = p.p_partkey)
"""

REVENUE_CUBOID_SQL = f"""
SELECT day, p_brand, n_name, SUM(revenue) AS revenue FROM {SALES_STAR}
GROUP BY day, p_brand, n_name
ORDER BY revenue DESC, day NULLS LAST, p_brand NULLS LAST, n_name NULLS LAST LIMIT 20
"""

REVENUE_SLICE_SQL = f"""
SELECT day, p_brand, n_name, SUM(revenue) AS revenue FROM {SALES_STAR}
WHERE c_mktsegment = 'BUILDING'
GROUP BY day, p_brand, n_name
ORDER BY revenue DESC, day NULLS LAST, p_brand NULLS LAST, n_name NULLS LAST LIMIT 20
"""

REVENUE_DICE_SQL = f"""
SELECT day, c_mktsegment, n_name, SUM(revenue) AS revenue FROM {SALES_STAR}
WHERE c_mktsegment IN ('BUILDING', 'MACHINERY') AND n_name IN ('NATION_1', 'NATION_2')
  AND day(o_orderdate) IN (1, 15, 30)
GROUP BY day, c_mktsegment, n_name
"""

REVENUE_ROLL_UP_SQL = f"""
SELECT day, p_brand, r_name, SUM(revenue) AS revenue FROM {SALES_STAR}
GROUP BY day, p_brand, r_name
"""

REVENUE_DRILL_DOWN_SQL = f"""
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, p_brand, n_name, c_custkey,
       SUM(revenue) AS revenue
FROM {SALES_STAR} GROUP BY 1, 2, 3, 4
"""

_LABELLED = f"""
(SELECT r_name, strftime(o_orderdate, '%Y-%m') AS month, revenue FROM {SALES_STAR})
"""

REVENUE_GROUPING_SETS_SQL = f"""
SELECT CASE GROUPING(r_name, month) WHEN 3 THEN 'total' WHEN 1 THEN 'region'
            WHEN 2 THEN 'month' ELSE 'region_month' END AS grouping,
       r_name, month, SUM(revenue) AS revenue
FROM {_LABELLED} GROUP BY GROUPING SETS ((), (r_name), (month), (r_name, month))
"""

REVENUE_CUBE_SQL = REVENUE_GROUPING_SETS_SQL

REVENUE_UNION_ALL_SQL = f"""
SELECT 'total' AS grouping, CAST(NULL AS VARCHAR) AS r_name, CAST(NULL AS VARCHAR) AS month,
       SUM(revenue) AS revenue FROM {_LABELLED}
UNION ALL SELECT 'region', r_name, NULL, SUM(revenue) FROM {_LABELLED} GROUP BY r_name
UNION ALL SELECT 'month', NULL, month, SUM(revenue) FROM {_LABELLED} GROUP BY month
UNION ALL SELECT 'region_month', r_name, month, SUM(revenue) FROM {_LABELLED}
          GROUP BY r_name, month
"""

CUBE_LOOKUP_SQL = f"""
SELECT r_name, SUM(revenue) AS revenue FROM {SALES_STAR} GROUP BY r_name
"""

TABLE_OVERVIEW_SQL = """
WITH t AS (
  SELECT 'region' AS table_name, COUNT(*) AS rows, CAST(NULL AS TIMESTAMP) AS first_time,
         CAST(NULL AS TIMESTAMP) AS last_time FROM region
  UNION ALL SELECT 'nation', COUNT(*), NULL, NULL FROM nation
  UNION ALL SELECT 'customer', COUNT(*), NULL, NULL FROM customer
  UNION ALL SELECT 'supplier', COUNT(*), NULL, NULL FROM supplier
  UNION ALL SELECT 'part', COUNT(*), NULL, NULL FROM part
  UNION ALL SELECT 'orders', COUNT(*), MIN(o_orderdate), MAX(o_orderdate) FROM orders
  UNION ALL SELECT 'lineitem', COUNT(*), MIN(l_shipdate), MAX(l_shipdate) FROM lineitem)
SELECT table_name, CAST(rows AS BIGINT) AS rows, first_time, last_time FROM t
UNION ALL SELECT 'total', CAST(SUM(rows) AS BIGINT), NULL, NULL FROM t
"""

ORDER_BRAND_LIST_SQL = """
SELECT l.l_orderkey, string_agg(DISTINCT p.p_brand, ', ' ORDER BY p.p_brand) AS brands
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey GROUP BY l.l_orderkey
"""
