"""Reference SQL (DuckDB dialect) for the jobs in :mod:`affinity.plans.insights`."""

from __future__ import annotations

from affinity.plans.event_sql import BRANDED, CLEAN
from affinity.plans.long_term_sql import RANKS, SCORES, TOP10

SIMILAR_BRANDS = """WITH visits AS (SELECT DISTINCT pcid, brd_id FROM cust_brand_daily WHERE pcid IS NOT NULL AND brd_id IS NOT NULL),
sizes AS (SELECT brd_id, count(*) AS n FROM visits GROUP BY brd_id),
shared AS (SELECT a.brd_id, b.brd_id AS other, count(*) AS shared FROM visits a JOIN visits b ON a.pcid = b.pcid AND a.brd_id <> b.brd_id GROUP BY ALL),
alike AS (SELECT s.brd_id, other, shared, shared / (x.n + y.n - shared) AS similarity
  FROM shared s JOIN sizes x ON s.brd_id = x.brd_id JOIN sizes y ON other = y.brd_id)
SELECT brd_id, CAST(row_number() OVER (PARTITION BY brd_id ORDER BY similarity DESC, other) AS INTEGER) AS rnk, other, shared, similarity
FROM alike QUALIFY rnk <= 10"""

DWELL_BEFORE_ORDER = f"""WITH {CLEAN}, {BRANDED},
orders AS (SELECT event_id, pcid, brd_id, event_ts FROM branded WHERE event_type = 'order' AND pcid IS NOT NULL),
seen AS (SELECT o.event_id, v.brd_id, count(*) AS views, round(sum(coalesce(v.dwell_sec, 0)), 3) AS dwell
  FROM orders o JOIN branded v ON v.pcid = o.pcid AND v.event_type = 'view' AND v.event_ts < o.event_ts AND v.event_ts >= o.event_ts - INTERVAL 168 HOURS
  GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY event_id ORDER BY dwell DESC) AS rnk FROM seen)
SELECT o.event_id, o.pcid, o.brd_id, o.event_ts, (SELECT count(*) FROM seen s WHERE s.event_id = o.event_id) AS brands,
  coalesce(r.views, 0) AS views, coalesce(r.dwell, 0.0) AS dwell_sec, r.rnk
FROM orders o LEFT JOIN ranked r ON r.event_id = o.event_id AND r.brd_id = o.brd_id"""

RECALL_BACKTEST = f"""WITH own AS (SELECT * FROM cust_brand_daily WHERE pcid IN (SELECT userid FROM target_users)),
past AS (SELECT * FROM own WHERE dt < '20241020'),
totals AS (SELECT pcid, brd_id, sum(view_cnt) AS view_cnt, sum(cart_cnt) + sum(ord_cnt) AS positive_cnt FROM past GROUP BY ALL),
{RANKS}, {SCORES}, {TOP10},
relevant AS (SELECT pcid, brd_id FROM own WHERE dt >= '20241020' AND brd_id IS NOT NULL AND pcid IN (SELECT pcid FROM past)
  GROUP BY ALL HAVING sum(coalesce(cart_cnt, 0)) + sum(coalesce(ord_cnt, 0)) > 0),
popular AS (SELECT brd_id, row_number() OVER (ORDER BY count(DISTINCT pcid) DESC, brd_id) AS rnk FROM past
  WHERE brd_id IS NOT NULL AND (cart_cnt > 0 OR ord_cnt > 0) GROUP BY brd_id QUALIFY rnk <= 10),
lists AS (SELECT 'recall' AS method, userid, brand, rnk FROM top WHERE rnk <= 10 AND score IS NOT NULL
  UNION ALL SELECT 'popular', pcid, popular.brd_id, rnk FROM popular, (SELECT DISTINCT pcid FROM relevant)),
each AS (SELECT m.method, k, r.pcid, count(*) AS size, count(l.rnk) AS found
  FROM (SELECT unnest(['recall', 'popular']) AS method) m, range(1, 11) ks(k), relevant r
  LEFT JOIN lists l ON l.method = m.method AND l.userid = r.pcid AND l.brand = r.brd_id AND l.rnk <= k GROUP BY ALL)
SELECT method, CAST(k AS INTEGER), count(*), avg(CAST(found > 0 AS INTEGER)), avg(found / size) FROM each GROUP BY ALL"""

STREAMING_RECENT_BRANDS = """WITH seen AS (SELECT pcid, brd_id, max(event_ts) AS last_view FROM shop_events JOIN product_master USING (prd_id)
  WHERE lower(trim(event_type, ' ' || chr(9))) = 'view' AND pcid IS NOT NULL AND brd_id IS NOT NULL GROUP BY ALL)
SELECT pcid, CAST(row_number() OVER (PARTITION BY pcid ORDER BY last_view DESC, brd_id) AS INTEGER) AS rnk, brd_id, last_view FROM seen QUALIFY rnk <= 10"""
