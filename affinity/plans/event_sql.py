"""Reference SQL (DuckDB dialect) for the event-log jobs in :mod:`affinity.plans.event_jobs` and the
streaming jobs in :mod:`affinity.plans.stream_jobs` (their final, drained results)."""

from __future__ import annotations

_TYPE = "lower(trim(event_type, ' ' || chr(9)))"

FIRST = """first_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, pcid NULLS FIRST,
      event_type NULLS FIRST, prd_id NULLS FIRST, sect_b_cd NULLS FIRST, event_ts NULLS FIRST,
      dwell_sec NULLS FIRST, order_amt NULLS FIRST) AS rn
    FROM shop_events)
  WHERE rn = 1)"""

CLEAN = f"""{FIRST},
clean AS (
  SELECT event_id, pcid, {_TYPE} AS event_type, prd_id, sect_b_cd, event_ts, ingest_ts, dwell_sec, order_amt,
         strftime(event_ts, '%Y%m%d') AS dt
  FROM first_rows WHERE {_TYPE} IN ('view', 'click', 'cart', 'order'))"""

BRANDED = """branded AS (
  SELECT e.*, p.brd_id FROM clean e JOIN product_master p ON e.prd_id = p.prd_id WHERE p.brd_id IS NOT NULL)"""

INGEST_SHOP_EVENTS = f"WITH {CLEAN} SELECT * FROM clean"

QUARANTINED_EVENTS = f"""WITH {FIRST}
SELECT *, 'event_type' AS reason FROM first_rows
WHERE {_TYPE} IS NULL OR {_TYPE} NOT IN ('view', 'click', 'cart', 'order')"""

_USER_BRAND = f"""WITH {CLEAN}, {BRANDED}
SELECT dt, pcid, brd_id,
  CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS view_cnt,
  CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart_cnt,
  CAST(count(*) FILTER (WHERE event_type = 'order') AS BIGINT) AS ord_cnt,
  sum(dwell_sec) FILTER (WHERE event_type = 'view') AS dwell_sec,
  CAST(sum(order_amt) FILTER (WHERE event_type = 'order') AS BIGINT) AS order_amt
FROM branded WHERE pcid IS NOT NULL AND event_type IN ('view', 'cart', 'order')
GROUP BY dt, pcid, brd_id"""

DAILY_USER_BRAND_ROLLUP = _USER_BRAND

DAILY_USER_CATEGORY_ROLLUP = f"""WITH {CLEAN}
SELECT dt, pcid, sect_b_cd, CAST(count(*) AS BIGINT) AS view_cnt FROM clean
WHERE event_type = 'click' AND pcid IS NOT NULL AND sect_b_cd IS NOT NULL
GROUP BY dt, pcid, sect_b_cd"""

DAILY_USER_PRODUCT_ROLLUP = f"""WITH {CLEAN}
SELECT dt, pcid, prd_id, CAST(count(*) AS BIGINT) AS view_cnt FROM clean
WHERE event_type = 'view' AND pcid IS NOT NULL AND prd_id IS NOT NULL
GROUP BY dt, pcid, prd_id"""


def _brand_activity(keys: str, where: str = "") -> str:
    lead = f"{keys}, " if keys else ""
    return f"""WITH {CLEAN}, {BRANDED}
SELECT {lead}brd_id,
  CAST(count(DISTINCT pcid) FILTER (WHERE event_type = 'order') AS BIGINT) AS buyers,
  CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart_adds,
  CAST(count(DISTINCT pcid) FILTER (WHERE event_type = 'view') AS BIGINT) AS viewers,
  CAST(count(*) FILTER (WHERE event_type = 'order') AS BIGINT) AS orders,
  CAST(coalesce(sum(order_amt) FILTER (WHERE event_type = 'order'), 0) AS BIGINT) AS order_amt
FROM branded {where}
GROUP BY {lead}brd_id"""


DAILY_BRAND_ROLLUP = _brand_activity("dt")
BRAND_STATISTICS = _brand_activity("")

# The day recomputed by default: 20241026.
DAILY_ROLLUP_DAY_RERUN = f"SELECT * FROM ({_USER_BRAND}) WHERE dt = '20241026'"

_DWELL = f"""{CLEAN}, {BRANDED},
dwell AS (
  SELECT pcid, brd_id, sum(dwell_sec) AS dwell_sec, CAST(count(*) AS BIGINT) AS views FROM branded
  WHERE event_type = 'view' AND pcid IS NOT NULL
    AND CAST(event_ts AS DATE) BETWEEN DATE '2024-10-20' AND DATE '2024-10-26'
  GROUP BY pcid, brd_id),
brands_ok AS (SELECT brd_id, CAST(count(*) AS BIGINT) AS visitors FROM dwell GROUP BY brd_id HAVING count(*) >= 1000),
users_ok AS (SELECT pcid, CAST(count(*) AS BIGINT) AS brands FROM dwell GROUP BY pcid HAVING count(*) >= 3)"""

SHORT_TERM_DWELL = f"WITH {_DWELL} SELECT pcid, brd_id, dwell_sec, views FROM dwell"
ELIGIBLE_BRANDS = f"WITH {_DWELL} SELECT brd_id, visitors FROM brands_ok"
ELIGIBLE_USERS = f"WITH {_DWELL} SELECT pcid, brands FROM users_ok"
SVDPP_TRAINING_MATRIX = f"""WITH {_DWELL}
SELECT pcid, brd_id, dwell_sec FROM dwell
WHERE dwell_sec IS NOT NULL AND brd_id IN (SELECT brd_id FROM brands_ok) AND pcid IN (SELECT pcid FROM users_ok)"""

COUNTER_LOG_RECONCILIATION = f"""WITH {CLEAN}, {BRANDED},
told AS (
  SELECT dt, brd_id, CAST(coalesce(sum(view_cnt), 0) AS BIGINT) AS v, CAST(coalesce(sum(cart_cnt), 0) AS BIGINT) AS c,
         CAST(coalesce(sum(ord_cnt), 0) AS BIGINT) AS o, count(*) - count(DISTINCT row(pcid, view_cnt, cart_cnt, ord_cnt)) AS repeats
  FROM cust_brand_daily WHERE brd_id IS NOT NULL GROUP BY dt, brd_id),
seen AS (
  SELECT dt, brd_id, count(*) FILTER (WHERE event_type = 'view') AS v, count(*) FILTER (WHERE event_type = 'cart') AS c,
         count(*) FILTER (WHERE event_type = 'order') AS o
  FROM branded WHERE event_type <> 'click' GROUP BY dt, brd_id)
SELECT coalesce(t.dt, s.dt), coalesce(t.brd_id, s.brd_id),
  CASE WHEN s.dt IS NULL THEN 'counters' WHEN t.dt IS NULL THEN 'log' ELSE 'both' END,
  t.v, s.v, t.c, s.c, t.o, s.o, coalesce(t.repeats, 0)
FROM told t FULL JOIN seen s ON t.dt = s.dt AND t.brd_id = s.brd_id"""

USER_BRAND_TOTALS_UPSERT = """SELECT pcid, brd_id, CAST(sum(view_cnt) AS BIGINT) AS view_cnt,
  CAST(sum(cart_cnt) AS BIGINT) AS cart_cnt, CAST(sum(ord_cnt) AS BIGINT) AS ord_cnt,
  CAST(count(DISTINCT dt) AS BIGINT) AS days
FROM cust_brand_daily WHERE pcid IS NOT NULL AND brd_id IS NOT NULL GROUP BY pcid, brd_id"""

STREAMING_EVENT_INGEST = INGEST_SHOP_EVENTS

# Days and windows are emitted once the latest arrival passes their limit.
STREAMING_DAILY_BRAND_VIEWS = f"""WITH {CLEAN}, {BRANDED}
SELECT CAST(event_ts AS DATE) AS dt, brd_id, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT pcid) AS BIGINT) AS viewers
FROM branded
WHERE event_type = 'view' AND ingest_ts < CAST(event_ts AS DATE) + INTERVAL 3 DAY
  AND CAST(event_ts AS DATE) + INTERVAL 3 DAY <= (SELECT max(ingest_ts) FROM clean)
GROUP BY 1, 2"""

STREAMING_WEEKLY_DWELL = f"""WITH {CLEAN}, {BRANDED},
starts AS (
  SELECT b.*, CAST(event_ts AS DATE) - CAST(o AS INTEGER) AS window_start
  FROM branded b, range(7) t(o) WHERE event_type = 'view' AND pcid IS NOT NULL)
SELECT window_start, window_start + 7 AS window_end, pcid, brd_id, sum(dwell_sec) AS dwell_sec,
       CAST(count(*) AS BIGINT) AS views
FROM starts
WHERE ingest_ts < window_start + INTERVAL 8 DAY
GROUP BY window_start, pcid, brd_id"""
