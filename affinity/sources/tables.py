"""Declared schemas of the input tables and a reader for a folder of Parquet tables.

Every column is nullable unless the source guarantees otherwise; readers never infer types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOP_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("pcid", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("prd_id", T.LongType()),
    T.StructField("sect_b_cd", T.IntegerType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
    T.StructField("dwell_sec", T.DoubleType()),
    T.StructField("order_amt", T.LongType()),
])

CUST_BRAND_DAILY = T.StructType([
    T.StructField("pcid", T.StringType()),
    T.StructField("brd_id", T.StringType()),
    T.StructField("view_cnt", T.LongType()),
    T.StructField("cart_cnt", T.LongType()),
    T.StructField("ord_cnt", T.LongType()),
    T.StructField("dt", T.StringType()),
])

SECT_VIEW_DAILY = T.StructType([
    T.StructField("pcid", T.StringType()),
    T.StructField("sect_b_cd", T.IntegerType()),
    T.StructField("view_cnt", T.LongType()),
    T.StructField("dt", T.StringType()),
])

PRD_VIEW_DAILY = T.StructType([
    T.StructField("pcid", T.StringType()),
    T.StructField("prd_id", T.LongType()),
    T.StructField("view_cnt", T.LongType()),
    T.StructField("dt", T.StringType()),
])

PRODUCT_MASTER = T.StructType([
    T.StructField("prd_id", T.LongType()),
    T.StructField("brd_id", T.StringType()),
    T.StructField("cate1", T.IntegerType()),
    T.StructField("prd_nm", T.StringType()),
])

BRAND_MASTER = T.StructType([
    T.StructField("brand_cd", T.StringType()),
    T.StructField("brand_nm", T.StringType()),
])

DEAL_ITEM_EXTRA = T.StructType([
    T.StructField("deal_id", T.LongType()),
    T.StructField("brd_id", T.StringType()),
    T.StructField("prd_id", T.LongType()),
    T.StructField("deal_start", T.TimestampNTZType()),
])

TARGET_USERS = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("seg_cd", T.StringType()),
])

STERM_CANDIDATES = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("brand", T.StringType()),
])

PREFER_LABELS = T.StructType([
    T.StructField("pcid", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("is_prefer", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "shop_events": SHOP_EVENTS,
    "cust_brand_daily": CUST_BRAND_DAILY,
    "sect_view_daily": SECT_VIEW_DAILY,
    "prd_view_daily": PRD_VIEW_DAILY,
    "product_master": PRODUCT_MASTER,
    "brand_master": BRAND_MASTER,
    "deal_item_extra": DEAL_ITEM_EXTRA,
    "target_users": TARGET_USERS,
    "sterm_candidates": STERM_CANDIDATES,
    "prefer_labels": PREFER_LABELS,
}


class SchemaMismatch(ValueError):
    """The stored columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str | list[str], schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``; raise :class:`SchemaMismatch` if the stored schema differs.

    The stored schema comes from file footers only, so the check costs no data scan.
    """
    stored = spark.read.format(fmt).load(path).schema
    if _shape(stored) != _shape(schema):
        raise SchemaMismatch(f"{path}: stored {stored.simpleString()} != declared {schema.simpleString()}")
    return spark.read.format(fmt).schema(schema).load(path)


@dataclass
class Tables:
    """Lazy access to the input tables stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str
    strict: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def replacing(self, **frames: DataFrame) -> Tables:
        """The same tables, with some of them given."""
        return Tables(self.spark, self.folder, self.strict, {**self._cache, **frames})

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            schema = SCHEMAS[name]
            if self.strict:
                df = read_declared(self.spark, self.path(name), schema)
            else:
                df = self.spark.read.schema(schema).parquet(self.path(name))
            self._cache[name] = df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)


def register_tables(spark: SparkSession, folder: str, database: str) -> None:
    """Makes the tables of a folder selectable as ``<database>.<name>``; the files stay where they are.

    A name that the database already holds keeps its table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    source = Tables(spark, folder)
    for name, schema in SCHEMAS.items():
        if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
            spark.catalog.createTable(f"`{database}`.`{name}`", path=source.path(name), source="parquet", schema=schema)


def catalog_tables(spark: SparkSession, database: str) -> Tables:
    """The input tables, read by name from a database of the session's catalog."""
    return Tables(spark, database).replacing(**{name: spark.table(f"`{database}`.`{name}`") for name in SCHEMAS})
