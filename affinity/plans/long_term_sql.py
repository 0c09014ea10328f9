"""Reference SQL (DuckDB dialect) for the long-term recall jobs in :mod:`affinity.plans.long_term`.

Each constant states what one job returns, over views named like the input tables. Tests run
them with DuckDB and compare with the Spark jobs. Full ties in rankings are broken by brand id,
as the jobs do.
"""

from __future__ import annotations


def _half_up(expr: str) -> str:
    """Two-decimal rounding, halves away from zero, on the shortest decimal form of a double."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


def _totals(where: str = "") -> str:
    return f"""totals AS (
  SELECT pcid, brd_id, CAST(sum(view_cnt) AS BIGINT) AS view_cnt,
         CAST(sum(cart_cnt) + sum(ord_cnt) AS BIGINT) AS positive_cnt
  FROM cust_brand_daily
  WHERE pcid IN (SELECT userid FROM target_users) {where}
  GROUP BY pcid, brd_id)"""


RANKS = f"""ranks AS (
  SELECT pcid, brd_id,
    {_half_up("percent_rank() OVER (PARTITION BY pcid ORDER BY view_cnt ASC NULLS FIRST)")} AS n_view,
    {_half_up("percent_rank() OVER (PARTITION BY pcid ORDER BY positive_cnt ASC NULLS FIRST)")} AS n_positive
  FROM totals)"""

_DENOMINATOR = "(n_view * n_positive + (1 - n_view) * (1 - n_positive))"
_SCORE = _half_up(f"n_view * n_positive / nullif({_DENOMINATOR}, 0)")

SCORES = f"""scores AS (
  SELECT pcid, brd_id, n_view, n_positive, {_SCORE} AS score FROM ranks)"""

SCORES_UNDEFINED_ZERO = f"""scores AS (
  SELECT pcid, brd_id, n_view, n_positive,
    CASE WHEN n_view IS NOT NULL AND n_positive IS NOT NULL AND {_DENOMINATOR} = 0 THEN 0.0
         ELSE {_SCORE} END AS score
  FROM ranks)"""

TOP10 = """top AS (
  SELECT pcid AS userid,
    CAST(row_number() OVER (PARTITION BY pcid ORDER BY score DESC NULLS LAST, n_view DESC NULLS LAST,
                                                     brd_id ASC NULLS LAST) AS INTEGER) AS rnk,
    brd_id AS brand, score
  FROM scores)"""

DIMENSION = """counts AS (SELECT brd_id, CAST(count(*) AS BIGINT) AS cnt FROM deal_item_extra GROUP BY brd_id),
names AS (SELECT DISTINCT brand_cd, brand_nm FROM brand_master
          WHERE brand_cd IS NOT NULL AND brand_nm IS NOT NULL),
dim AS (SELECT c.brd_id AS brand, n.brand_nm AS brd_nm, c.cnt FROM counts c JOIN names n ON c.brd_id = n.brand_cd)"""

NAMED = """named AS (
  SELECT t.userid, t.rnk, d.brd_nm, t.brand, t.score, d.cnt
  FROM top t JOIN dim d ON t.brand = d.brand
  WHERE t.rnk <= 10 AND t.score IS NOT NULL)"""

USER_BRAND_ACTIVITY_TOTALS = f"WITH {_totals()} SELECT pcid, brd_id, view_cnt, positive_cnt FROM totals"

USER_BRAND_PERCENT_RANKS = f"WITH {_totals()}, {RANKS} SELECT pcid, brd_id, n_view, n_positive FROM ranks"

USER_BRAND_PREFERENCE_SCORES = f"""WITH {_totals()}, {RANKS}, {SCORES}
SELECT pcid, brd_id, n_view, n_positive, score FROM scores"""

RECALL_TOP10 = f"""WITH {_totals()}, {RANKS}, {SCORES}, {TOP10}
SELECT userid, rnk, brand, score FROM top WHERE rnk <= 10"""

RECALL_UNDEFINED_SCORE_ZERO = f"""WITH {_totals()}, {RANKS}, {SCORES_UNDEFINED_ZERO}, {TOP10}
SELECT userid, rnk, brand, score FROM top WHERE rnk <= 10"""

# The seven daily partitions ending on 2024-10-26.
RECALL_TOP10_WINDOW = f"""WITH {_totals("AND dt >= '20241020' AND dt < '20241027'")}, {RANKS}, {SCORES}, {TOP10}
SELECT userid, rnk, brand, score FROM top WHERE rnk <= 10"""

BRAND_ITEM_COUNTS = "SELECT brd_id, CAST(count(*) AS BIGINT) AS cnt FROM deal_item_extra GROUP BY brd_id"

BRAND_NAMES = """SELECT DISTINCT brand_cd, brand_nm FROM brand_master
WHERE brand_cd IS NOT NULL AND brand_nm IS NOT NULL"""

BRAND_DIMENSION = f"WITH {DIMENSION} SELECT brand, brd_nm, cnt FROM dim"

RECALL_RANKED_NAMED = f"""WITH {_totals()}, {RANKS}, {SCORES}, {TOP10}, {DIMENSION}, {NAMED}
SELECT userid, rnk, brd_nm, brand, score, cnt FROM named"""

BRAND_RECALL_LIST = f"""WITH {_totals()}, {RANKS}, {SCORES}, {TOP10}, {DIMENSION}, {NAMED}
SELECT userid,
  string_agg(brand, ',' ORDER BY rnk, brd_nm) AS brand,
  string_agg(CAST(score AS VARCHAR), ',' ORDER BY rnk, brd_nm) AS score,
  string_agg(brd_nm, '^' ORDER BY rnk, brd_nm) AS brd_nm,
  string_agg(CAST(cnt AS VARCHAR), ',' ORDER BY rnk, brd_nm) AS cnt,
  '' AS prdid
FROM named GROUP BY userid"""

# The top ten as of every day, each day from all rows up to it; then days with the same brand at a rank are joined.
RECALL_LIST_HISTORY = f"""WITH days AS (SELECT DISTINCT dt AS day FROM cust_brand_daily),
totals AS (
  SELECT d.day || '|' || c.pcid AS pcid, c.brd_id, CAST(sum(c.view_cnt) AS BIGINT) AS view_cnt,
         CAST(sum(c.cart_cnt) + sum(c.ord_cnt) AS BIGINT) AS positive_cnt
  FROM cust_brand_daily c JOIN days d ON c.dt <= d.day
  WHERE c.pcid IN (SELECT userid FROM target_users)
  GROUP BY d.day, c.pcid, c.brd_id), {RANKS}, {SCORES}, {TOP10},
lists AS (
  SELECT substr(userid, instr(userid, '|') + 1) AS userid, split_part(userid, '|', 1) AS day, rnk, brand FROM top WHERE rnk <= 10),
marked AS (
  SELECT *, lag(day) OVER (PARTITION BY userid, rnk ORDER BY day) AS day_before,
         lag(brand) OVER (PARTITION BY userid, rnk ORDER BY day) AS brand_before FROM lists)
SELECT userid, rnk, day AS valid_from, lead(day) OVER (PARTITION BY userid, rnk ORDER BY day) AS valid_to, brand
FROM marked WHERE day_before IS NULL OR brand_before IS DISTINCT FROM brand"""
