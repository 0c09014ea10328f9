"""The raw event log: deduplication, type normalisation, quarantine and the rollups built on it.

Scale notes:

- Resent copies share ``event_id`` and content; the earliest ``ingest_ts`` wins. The dedup is a
  hash aggregate keyed on ``event_id`` (uniformly spread, no hot key).
- All rollups aggregate with map-side partial aggregation, so the hot crawler shopper (a large
  share of events) is collapsed inside each input task before the shuffle.
- Distinct-shopper counts per brand are computed in two levels, first per (brand, shopper), then
  per brand, which avoids the row-multiplying Expand plan of several COUNT(DISTINCT) and spreads a
  heavy brand over many tasks.
- The product dimension is joined by ``prd_id``; it does not grow with activity, so the
  optimizer's size check usually broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event types of a clean event, after trimming spaces and tabs and lower-casing.
EVENT_TYPES = ("view", "click", "cart", "order")
QUARANTINE_REASON = "event_type"
RAW_COLUMNS = ("event_id", "pcid", "event_type", "prd_id", "sect_b_cd", "event_ts", "ingest_ts",
               "dwell_sec", "order_amt")


def normalised_type(col: Column) -> Column:
    return F.lower(F.btrim(col, F.lit(" \t")))


def event_day(ts: Column) -> Column:
    """The event's date as ``yyyyMMdd``, from the stored (zone-less) timestamp."""
    return F.date_format(ts, "yyyyMMdd")


def first_arrivals(raw: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest ingest_ts (ties broken by content)."""
    rest = [c for c in RAW_COLUMNS if c not in ("event_id", "ingest_ts")]
    earliest = F.min(F.struct(F.col("ingest_ts"), *[F.col(c) for c in rest])).alias("r")
    # dealt out first, so that one sort serves the aggregate on both sides of the exchange
    deduped = raw.repartition("event_id").groupBy("event_id").agg(earliest)
    return deduped.select("event_id", *[F.col(f"r.{c}").alias(c) for c in RAW_COLUMNS if c != "event_id"]).select(
        *RAW_COLUMNS)


def is_clean(col: Column) -> Column:
    return F.coalesce(normalised_type(col).isin(*EVENT_TYPES), F.lit(False))


def clean(first: DataFrame) -> DataFrame:
    """Of deduplicated events, those with a known type; event_type normalised; ``dt`` = event day."""
    return first.where(is_clean(F.col("event_type"))).select(
        *[normalised_type(F.col(c)).alias(c) if c == "event_type" else F.col(c) for c in RAW_COLUMNS],
        event_day(F.col("event_ts")).alias("dt"))


def quarantined(first: DataFrame) -> DataFrame:
    """Of deduplicated events, those whose type is missing or unknown, as received, with a reason."""
    return first.where(~is_clean(F.col("event_type"))).select(*RAW_COLUMNS, F.lit(QUARANTINE_REASON).alias("reason"))


def with_brand(events: DataFrame, product: DataFrame) -> DataFrame:
    """Events whose product is known and branded, with ``brd_id`` attached."""
    branded = product.where(F.col("brd_id").isNotNull()).select("prd_id", "brd_id")
    return events.join(branded, on="prd_id", how="inner")


def _count_type(kind: str) -> Column:
    return F.count(F.when(F.col("event_type") == kind, F.lit(1)))


def _sum_of_type(kind: str, col: str) -> Column:
    return F.sum(F.when(F.col("event_type") == kind, F.col(col)))


def daily_user_brand(clean: DataFrame, product: DataFrame) -> DataFrame:
    events = with_brand(clean.where(F.col("event_type").isin("view", "cart", "order") & F.col("pcid").isNotNull()),
                        product)
    return events.groupBy("dt", "pcid", "brd_id").agg(
        _count_type("view").alias("view_cnt"), _count_type("cart").alias("cart_cnt"),
        _count_type("order").alias("ord_cnt"), _sum_of_type("view", "dwell_sec").alias("dwell_sec"),
        _sum_of_type("order", "order_amt").alias("order_amt"))


def daily_user_category(clean: DataFrame) -> DataFrame:
    clicks = clean.where((F.col("event_type") == "click") & F.col("pcid").isNotNull() & F.col("sect_b_cd").isNotNull())
    return clicks.groupBy("dt", "pcid", "sect_b_cd").agg(F.count(F.lit(1)).alias("view_cnt"))


def daily_user_product(clean: DataFrame) -> DataFrame:
    views = clean.where((F.col("event_type") == "view") & F.col("pcid").isNotNull() & F.col("prd_id").isNotNull())
    return views.groupBy("dt", "pcid", "prd_id").agg(F.count(F.lit(1)).alias("view_cnt"))


def brand_activity(clean: DataFrame, product: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` + brd_id: buyers, cart_adds, viewers, orders, order_amt.

    Level one collapses to (keys, brd_id, pcid) with a NULL shopper kept as its own group, so
    anonymous cart adds and orders still count; level two counts shoppers with flags.
    """
    events = with_brand(clean, product)
    per_shopper = events.groupBy(*keys, "brd_id", "pcid").agg(
        _count_type("order").alias("orders"), _count_type("cart").alias("carts"),
        _count_type("view").alias("views"), _sum_of_type("order", "order_amt").alias("amt"))
    known = F.col("pcid").isNotNull()
    return per_shopper.groupBy(*keys, "brd_id").agg(
        F.count(F.when(known & (F.col("orders") > 0), F.lit(1))).alias("buyers"),
        F.sum("carts").cast("bigint").alias("cart_adds"),
        F.count(F.when(known & (F.col("views") > 0), F.lit(1))).alias("viewers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("bigint").alias("order_amt"))


def since_day(clean: DataFrame, since: str | None) -> DataFrame:
    """Events on or after ``since`` (yyyy-MM-dd); all events when None."""
    if since is None:
        return clean
    return clean.where(F.col("event_ts") >= F.to_timestamp_ntz(F.lit(since)))


def user_purchase_profile(clean: DataFrame) -> DataFrame:
    """(pcid, orders, order_amt, clicks, click_share) for shoppers with a click or an order.

    click_share maps each section code to its share of the shopper's coded clicks, rounded half
    even to 2 places, zeros omitted. A shopper's map holds at most one entry per category.
    """
    events = clean.where(F.col("pcid").isNotNull() & F.col("event_type").isin("click", "order"))
    per_code = events.groupBy("pcid", "sect_b_cd").agg(
        F.count(F.when((F.col("event_type") == "click") & F.col("sect_b_cd").isNotNull(), F.lit(1))).alias("c"),
        _count_type("order").alias("o"),
        _sum_of_type("order", "order_amt").alias("amt"))
    per_user = per_code.groupBy("pcid").agg(
        F.sum("o").cast("bigint").alias("orders"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("bigint").alias("order_amt"),
        F.sum("c").cast("bigint").alias("clicks"),
        F.collect_list(F.when(F.col("c") > 0, F.struct(F.col("sect_b_cd").alias("k"), F.col("c").alias("n"))))
        .alias("codes"))
    def share(e: Column) -> Column:
        return F.rint(e["n"].cast("double") / F.col("clicks").cast("double") * 100.0) / 100.0

    entries = F.filter(F.transform("codes", lambda e: F.struct(e["k"].alias("key"), share(e).alias("value"))),
                       lambda e: e["value"] > 0)
    shares = F.when(F.col("clicks") > 0, F.map_from_entries(entries)).otherwise(
        F.create_map().cast("map<int,double>"))
    return per_user.select("pcid", "orders", "order_amt", "clicks", shares.alias("click_share"))


def window_views(clean: DataFrame, product: DataFrame, begin_day: str, end_day: str) -> DataFrame:
    """Branded views by known shoppers with begin_day <= dt < end_day."""
    views = clean.where((F.col("event_type") == "view") & F.col("pcid").isNotNull()
                        & (F.col("dt") >= F.lit(begin_day)) & (F.col("dt") < F.lit(end_day)))
    return with_brand(views, product)


def short_term_dwell(clean: DataFrame, product: DataFrame, begin_day: str, end_day: str) -> DataFrame:
    """(pcid, brd_id, dwell_sec, views) over views with begin_day <= dt < end_day."""
    return window_views(clean, product, begin_day, end_day).groupBy("pcid", "brd_id").agg(
        F.sum("dwell_sec").alias("dwell_sec"), F.count(F.lit(1)).alias("views"))


def eligible_brands(dwell: DataFrame, min_visitors: int = 1000) -> DataFrame:
    """Brands with at least ``min_visitors`` distinct shoppers (dwell has one row per pair)."""
    return (dwell.groupBy("brd_id").agg(F.count(F.lit(1)).alias("visitors"))
            .where(F.col("visitors") >= min_visitors))


def eligible_users(dwell: DataFrame, min_brands: int = 3) -> DataFrame:
    return (dwell.groupBy("pcid").agg(F.count(F.lit(1)).alias("brands"))
            .where(F.col("brands") >= min_brands))


def training_matrix(dwell: DataFrame, min_visitors: int = 1000, min_brands: int = 3) -> DataFrame:
    """(pcid, brd_id, dwell_sec) of eligible shoppers x eligible brands, both lists computed once
    on the unfiltered dwell; pairs with NULL dwell dropped."""
    brands = eligible_brands(dwell, min_visitors).select("brd_id")
    users = eligible_users(dwell, min_brands).select("pcid")
    return (dwell.where(F.col("dwell_sec").isNotNull())
            .join(brands, on="brd_id", how="left_semi").join(users, on="pcid", how="left_semi")
            .select("pcid", "brd_id", "dwell_sec"))


def counter_log_reconciliation(counters: DataFrame, clean: DataFrame, product: DataFrame) -> DataFrame:
    """Per day and brand, what the daily counters and the event log say, and where only one has the brand.

    ``repeats`` counts re-delivered counter rows: those beyond the first of rows that are equal in all columns.
    """
    kinds = {"views": ("view_cnt", "view"), "carts": ("cart_cnt", "cart"), "orders": ("ord_cnt", "order")}
    distinct = counters.where(F.col("brd_id").isNotNull()).groupBy(
        "dt", "brd_id", "pcid", *[c for c, _ in kinds.values()]).agg(F.count(F.lit(1)).alias("n"))
    told = distinct.groupBy("dt", "brd_id").agg(
        *[F.coalesce(F.sum(F.col(c) * F.col("n")), F.lit(0)).alias(f"counter_{k}") for k, (c, _) in kinds.items()],
        F.sum(F.col("n") - 1).alias("repeats"))
    seen = with_brand(clean.where(F.col("event_type").isin("view", "cart", "order")), product).groupBy("dt", "brd_id").agg(
        *[_count_type(kind).alias(f"log_{k}") for k, (_, kind) in kinds.items()])
    found_in = F.when(F.col("log_views").isNull(), "counters").when(F.col("counter_views").isNull(), "log").otherwise("both")
    return told.join(seen, ["dt", "brd_id"], "full").select(
        "dt", "brd_id", found_in.alias("found_in"), *[f"{side}_{k}" for k in kinds for side in ("counter", "log")],
        F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"))


def approx_eligible_brands(clean_views_window: DataFrame, min_visitors: int = 1000,
                           rsd: float = 0.01) -> DataFrame:
    """Brands whose HyperLogLog++ visitor estimate reaches ``min_visitors``."""
    est = clean_views_window.groupBy("brd_id").agg(
        F.approx_count_distinct("pcid", rsd).cast("double").alias("visitors_est"))
    return est.where(F.col("visitors_est") >= min_visitors)


def dwell_quantiles(clean: DataFrame, product: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(brd_id, views, dwell_p50, dwell_p90): exact view counts and approximate quantiles
    (rank error about 1/accuracy) of non-NULL dwell per brand, from mergeable sketches."""
    views = with_brand(clean.where((F.col("event_type") == "view") & F.col("dwell_sec").isNotNull()), product)
    q = F.percentile_approx("dwell_sec", [0.5, 0.9], accuracy)
    agg = views.groupBy("brd_id").agg(F.count(F.lit(1)).alias("views"), q.alias("q"))
    return agg.select("brd_id", "views", F.col("q")[0].alias("dwell_p50"), F.col("q")[1].alias("dwell_p90"))
