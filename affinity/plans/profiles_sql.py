"""Reference SQL (DuckDB dialect) for the profile, example and reference-model jobs.

Covers :mod:`affinity.plans.profiles`, :mod:`affinity.plans.training` and
:mod:`affinity.plans.reranking`; stated over views named like the input tables.
"""

from __future__ import annotations

from affinity.plans.long_term_sql import DIMENSION, RANKS, RECALL_RANKED_NAMED, SCORES, TOP10, _totals


def _vocab(where: str = "") -> str:
    return f"""vocab AS (
  SELECT cate1, CAST(row_number() OVER (ORDER BY cate1) - 1 AS INTEGER) AS pos
  FROM (SELECT DISTINCT sect_b_cd AS cate1 FROM sect_view_daily WHERE sect_b_cd IS NOT NULL {where}))"""


VOCAB = _vocab()

USER_VIEWS = """user_views AS (
  SELECT pcid, sect_b_cd AS cate1, CAST(sum(view_cnt) AS BIGINT) AS view_cnt
  FROM sect_view_daily WHERE pcid IN (SELECT userid FROM target_users)
  GROUP BY pcid, sect_b_cd)"""

BRAND_VISITORS = """brand_visitors AS (
  SELECT p.brd_id, p.cate1, CAST(count(DISTINCT v.pcid) AS BIGINT) AS visitors
  FROM prd_view_daily v JOIN product_master p ON v.prd_id = p.prd_id
  WHERE p.brd_id IS NOT NULL AND p.cate1 IS NOT NULL
  GROUP BY p.brd_id, p.cate1)"""


def _shares(name: str, key: str, count: str, source: str) -> str:
    """Half-even two-decimal shares of vocabulary categories, zeros dropped."""
    return f"""{name} AS (
  SELECT {key}, cate1, pos, share FROM (
    SELECT s.{key}, s.cate1, v.pos,
      round_even(CAST(s.{count} AS DOUBLE)
                 / nullif(CAST(sum(s.{count}) OVER (PARTITION BY s.{key}) AS DOUBLE), 0) * 100, 0) / 100 AS share
    FROM {source} s JOIN vocab v ON s.cate1 = v.cate1
    WHERE s.{count} IS NOT NULL)
  WHERE share > 0)"""


USER_SHARES = _shares("user_shares", "pcid", "view_cnt", "user_views")
BRAND_SHARES = _shares("brand_shares", "brd_id", "visitors", "brand_visitors")


def _features(name: str, key: str, source: str, offset: str) -> str:
    return f"""{name} AS (
  SELECT {key},
    string_agg(CAST(pos + {offset} AS VARCHAR) || ':' || CAST(share AS VARCHAR), ' ' ORDER BY pos) AS feat1,
    coalesce(list(CAST(pos + 2 AS BIGINT) ORDER BY pos) FILTER (WHERE share >= 0.1), CAST([] AS BIGINT[])) AS feat2
  FROM {source} GROUP BY {key})"""


USER_FEATURES = _features("user_features", "pcid", "user_shares", "0")
BRAND_FEATURES = _features("brand_features", "brd_id", "brand_shares", "(SELECT count(*) FROM vocab)")
PROFILES = f"{VOCAB}, {USER_VIEWS}, {BRAND_VISITORS}, {USER_SHARES}, {BRAND_SHARES}, {USER_FEATURES}, {BRAND_FEATURES}"


def _vectors(name: str, pairs: str, user_key: str) -> str:
    """Pairs with both profiles, their match flag and joined feature text."""
    return f"""{name} AS (
  SELECT q.*, u.feat1 AS _uf, b.feat1 AS _bf,
    CAST(CASE WHEN len(list_intersect(u.feat2, b.feat2)) > 0 THEN 1 ELSE 0 END AS INTEGER) AS ismatch
  FROM {pairs} q JOIN user_features u ON q.{user_key} = u.pcid JOIN brand_features b ON q.brand = b.brd_id),
{name}_text AS (
  SELECT * EXCLUDE (_uf, _bf),
    _uf || ' ' || _bf || CASE WHEN ismatch = 1
      THEN ' ' || CAST(2 * (SELECT count(*) FROM vocab) + 1 AS VARCHAR) || ':1' ELSE '' END AS features
  FROM {name})"""


def _margin(features: str) -> str:
    """Exact decimal(18,6) margin of the formula-defined reference model (4 factors)."""
    entries = (f"list_transform(string_split({features}, ' '), lambda t: {{'i': CAST(split_part(t, ':', 1) AS BIGINT), "
               f"'x': CAST(round(CAST(split_part(t, ':', 2) AS DECIMAL(20,6)) * 100) AS BIGINT)}})")
    linear = f"list_sum(list_transform({entries}, lambda z: ((7 * z.i) % 11 - 5) * z.x))"
    pair_terms = []
    for f in range(4):
        v = f"(((3 * z.i + {5 * f}) % 7) - 3) * z.x"
        s = f"list_sum(list_transform({entries}, lambda z: {v}))"
        q = f"list_sum(list_transform({entries}, lambda z: ({v}) * ({v})))"
        pair_terms.append(f"(({s}) * ({s}) - ({q})) // 2")
    micro = f"(100000 + 1000 * {linear} + " + " + ".join(pair_terms) + ")"
    return f"CAST(CAST(CAST({micro} AS BIGINT) AS DECIMAL(24,6)) * 0.000001 AS DECIMAL(18,6))"


TOKENS = """tokens AS (SELECT userid, unnest(string_split(brand, ',')) AS brand FROM sterm_candidates)"""
LABELS = """labels AS (SELECT pcid, brand, is_prefer AS istarget FROM prefer_labels)"""

CATEGORY_VOCABULARY = f"WITH {VOCAB} SELECT cate1, pos FROM vocab"

FEATURE_LAYOUT = f"""WITH {VOCAB}
SELECT CAST(0 AS BIGINT) AS pcid_emb, CAST(count(*) AS BIGINT) AS brand_emb,
       CAST(2 * count(*) + 1 AS BIGINT) AS ismatch FROM vocab"""

CATEGORY_FEATURE_INDEX = CATEGORY_VOCABULARY

USER_CATEGORY_VIEWS = f"WITH {USER_VIEWS} SELECT pcid, cate1, view_cnt FROM user_views"

BRAND_CATEGORY_VISITORS = f"WITH {BRAND_VISITORS} SELECT brd_id, cate1, visitors FROM brand_visitors"

USER_CATEGORY_SHARES = f"WITH {VOCAB}, {USER_VIEWS}, {USER_SHARES} SELECT pcid, cate1, pos, share FROM user_shares"

BRAND_CATEGORY_SHARES = f"""WITH {VOCAB}, {BRAND_VISITORS}, {BRAND_SHARES}
SELECT brd_id, cate1, pos, share FROM brand_shares"""

USER_CATEGORY_FEATURES = f"WITH {PROFILES} SELECT pcid, feat1, feat2 FROM user_features"

BRAND_CATEGORY_FEATURES = f"WITH {PROFILES} SELECT brd_id, feat1, feat2 FROM brand_features"

# Vocabulary saved from the days before 20241020; later codes are dropped before totals.
USER_FEATURES_SAVED_VOCABULARY = f"""WITH {_vocab("AND dt < '20241020'")}, {USER_VIEWS}, {USER_SHARES},
{_features("user_features", "pcid", "user_shares", "0")}
SELECT pcid, feat1, feat2 FROM user_features"""

PREFERENCE_LABELS = """WITH sums AS (
  SELECT pcid, brd_id, sum(view_cnt) AS views FROM cust_brand_daily
  WHERE pcid IS NOT NULL AND brd_id IS NOT NULL GROUP BY pcid, brd_id)
SELECT pcid, brd_id AS brand,
  CAST(CASE WHEN percent_rank() OVER (PARTITION BY pcid ORDER BY views ASC NULLS FIRST) >= 0.5
       THEN 1 ELSE 0 END AS INTEGER) AS is_prefer
FROM sums"""

LABELLED_PAIRS = f"WITH {LABELS} SELECT pcid, brand, istarget FROM labels"

CANDIDATE_BRAND_TOKENS = f"WITH {TOKENS} SELECT userid, brand FROM tokens"

CANDIDATE_SCORING_VECTORS = f"""WITH {PROFILES}, {TOKENS}, {_vectors("vec", "tokens", "userid")}
SELECT userid, brand, ismatch, features FROM vec_text"""

FIXED_FM_MARGINS = f"""WITH {PROFILES}, {TOKENS}, {_vectors("vec", "tokens", "userid")}
SELECT userid, brand, {_margin("features")} AS margin FROM vec_text"""

FIXED_FM_PROBABILITIES = f"""WITH {PROFILES}, {LABELS}, {_vectors("ex", "labels", "pcid")}
SELECT pcid, brand, istarget AS label,
  1.0 / (1.0 + exp(-CAST({_margin("features")} AS DOUBLE))) AS probability
FROM ex_text"""

FIXED_FM_AUC = f"""WITH {PROFILES}, {LABELS}, {_vectors("ex", "labels", "pcid")},
per AS (
  SELECT {_margin("features")} AS s,
    sum(CASE WHEN istarget = 1 THEN 1 ELSE 0 END) AS pos,
    sum(CASE WHEN istarget = 0 THEN 1 ELSE 0 END) AS neg
  FROM ex_text GROUP BY 1),
w AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM per)
SELECT CASE WHEN coalesce(sum(pos), 0) > 0 AND coalesce(sum(neg), 0) > 0
            THEN CAST(sum(pos * (2 * below + neg)) AS DOUBLE) / CAST(2 * sum(pos) * sum(neg) AS DOUBLE) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg
FROM w"""


def _ranked_fixed(pairs_cte: str, pairs: str) -> str:
    return f"""WITH {PROFILES}, {DIMENSION}, {pairs_cte}, {_vectors("vec", pairs, "userid")},
scored AS (SELECT userid, brand, {_margin("features")} AS margin FROM vec_text),
ranked AS (
  SELECT s.userid, CAST(row_number() OVER (PARTITION BY s.userid ORDER BY s.margin DESC, s.brand, d.brd_nm)
                        AS INTEGER) AS rn,
         s.brand, s.margin, d.brd_nm, d.cnt
  FROM scored s JOIN dim d ON s.brand = d.brand)"""


RERANK_RANKED_FIXED_MODEL = _ranked_fixed(TOKENS, "tokens") + """
SELECT userid, rn, brand, margin, brd_nm, cnt FROM ranked WHERE rn <= 8"""

RERANKED_LIST_PRODUCTS = _ranked_fixed(TOKENS, "tokens") + """,
listed AS (SELECT DISTINCT brd_id, prd_id FROM deal_item_extra WHERE prd_id IS NOT NULL),
viewers AS (SELECT prd_id, count(DISTINCT pcid) AS viewers FROM prd_view_daily GROUP BY prd_id),
offers AS (
  SELECT r.userid, r.rn, r.brand, r.brd_nm, l.prd_id,
         row_number() OVER (PARTITION BY r.userid, r.rn
                            ORDER BY coalesce(s.share, 0) DESC, coalesce(v.viewers, 0) DESC, l.prd_id) AS place
  FROM ranked r JOIN listed l ON l.brd_id = r.brand LEFT JOIN product_master p ON p.prd_id = l.prd_id
  LEFT JOIN user_shares s ON s.pcid = r.userid AND s.cate1 = p.cate1 LEFT JOIN viewers v ON v.prd_id = l.prd_id
  WHERE r.rn <= 8)
SELECT userid, rn, brand, brd_nm, prd_id FROM offers WHERE place = 1"""

BRAND_RERANKED_LIST_FIXED_MODEL = _ranked_fixed(TOKENS, "tokens") + """
SELECT userid,
  string_agg(brand, ',' ORDER BY rn) AS brand,
  string_agg(CAST(margin AS VARCHAR), ',' ORDER BY rn) AS score,
  string_agg(brd_nm, '^' ORDER BY rn) AS brd_nm,
  string_agg(CAST(cnt AS VARCHAR), ',' ORDER BY rn) AS cnt,
  '' AS prdid
FROM ranked WHERE rn <= 8 GROUP BY userid"""

TOP_BRAND_FIXED_MODEL = _ranked_fixed(TOKENS, "tokens") + """
SELECT userid, brand, brd_nm, margin FROM ranked WHERE rn = 1"""

_RECALL_PAIRS = f"""{_totals()}, {RANKS}, {SCORES}, {TOP10},
recall_pairs AS (
  SELECT DISTINCT t.userid, t.brand FROM top t JOIN dim d ON t.brand = d.brand
  WHERE t.rnk <= 10 AND t.score IS NOT NULL)"""

RERANK_RECALL_LIST_FIXED_MODEL = _ranked_fixed(_RECALL_PAIRS, "recall_pairs") + """
SELECT userid, rn, brand, margin, brd_nm, cnt FROM ranked WHERE rn <= 8"""

CANDIDATE_SCORING_COVERAGE = f"""WITH {PROFILES}, {TOKENS}, {_vectors("vec", "tokens", "userid")}, {DIMENSION},
named_brands AS (SELECT DISTINCT brand FROM dim),
scored AS (
  SELECT v.userid, count(*) AS scorable, count(n.brand) AS named
  FROM vec_text v LEFT JOIN named_brands n ON v.brand = n.brand GROUP BY v.userid),
tok AS (SELECT userid, count(*) AS tokens FROM tokens GROUP BY userid)
SELECT t.userid, CAST(t.tokens AS BIGINT) AS tokens, CAST(coalesce(s.scorable, 0) AS BIGINT) AS scorable,
       CAST(coalesce(s.named, 0) AS BIGINT) AS named
FROM tok t LEFT JOIN scored s ON t.userid = s.userid"""

RECALL_RERANK_OVERLAP = f"""WITH r AS (SELECT DISTINCT userid, brand FROM ({RECALL_RANKED_NAMED})),
k AS (SELECT DISTINCT userid, brand FROM ({RERANK_RANKED_FIXED_MODEL}))
SELECT userid,
  CAST(count(r.brand) AS BIGINT) AS recall_brands,
  CAST(count(k.brand) AS BIGINT) AS reranked_brands,
  CAST(count(CASE WHEN r.brand IS NOT NULL AND k.brand IS NOT NULL THEN 1 END) AS BIGINT) AS shared
FROM r FULL OUTER JOIN k USING (userid, brand)
GROUP BY userid"""

# Profiles from the views before 20241020, today's candidates.
RERANK_FROM_SAVED_BUNDLE = RERANK_RANKED_FIXED_MODEL.replace("WITH ", """WITH
sect_view_daily AS (SELECT * FROM main.sect_view_daily WHERE dt < '20241020'),
prd_view_daily AS (SELECT * FROM main.prd_view_daily WHERE dt < '20241020'),
""", 1)
