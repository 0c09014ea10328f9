"""Columnar sinks for published tables.

A table is a folder ``<root>/<name>`` of versions, ``version=<time>-<id>``. A write fills a new version and then
marks it as complete; readers take the newest complete one. So a reader never sees half a table, and what it has begun to
read stays until someone removes old versions. A version may also replace single partitions only, which is how
a day is recomputed without touching other days; the other partitions are then read from earlier versions.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Blanks stay, and null differs from the empty string.
_SCORE_OPTIONS = {"sep": "\t", "header": "false", "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false", "escape": '"'}
#: File that ends a version: a JSON list of the partitions it replaces, or null for the whole table.
_COMPLETE = "_complete"
#: Name of the folder that holds a partition's rows with a null key.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def new_version(root: str, name: str) -> str:
    """A folder for the next version of a table or bundle, which readers ignore until it is complete."""
    return f"{table_path(root, name)}/version={time.time_ns()}-{uuid.uuid4().hex[:8]}"


def _files(spark: SparkSession, path: str):
    """The store that holds a path, and the path in it."""
    own = spark._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark._jsc.hadoopConfiguration()), own


def complete_version(spark: SparkSession, folder: str, partitions: list[str] | None = None) -> str:
    """Makes a filled version the one that readers take, for the whole table or for some partitions (``column=value``)."""
    store, path = _files(spark, f"{folder}/{_COMPLETE}")
    out = store.create(path, True)
    out.write(bytearray(json.dumps(partitions).encode()))
    out.close()
    return folder


def _versions(spark: SparkSession, root: str, name: str) -> list[tuple[str, list[str] | None]]:
    """Complete versions, newest first, down to the newest that holds the whole table."""
    store, pattern = _files(spark, f"{table_path(root, name)}/version=*/{_COMPLETE}")
    found = []
    for path in sorted((status.getPath() for status in store.globStatus(pattern) or []), key=str, reverse=True):
        file = store.open(path)
        partitions = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        file.close()
        found.append((path.getParent().toString(), partitions))
        if partitions is None:
            break
    return found


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest complete version of a whole table or bundle, if there is one."""
    return next((folder for folder, partitions in _versions(spark, root, name) if partitions is None), None)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return bool(_versions(spark, root, name))


def write_table(df: DataFrame, root: str, name: str, fmt: str = "orc", partition_by: list[str] | None = None) -> str:
    """Replaces table ``name`` in full and returns the folder of the new version."""
    folder = new_version(root, name)
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    return complete_version(df.sparkSession, folder)


def replace_partitions(df: DataFrame, root: str, name: str, column: str, values: list[str | None], fmt: str = "parquet") -> str:
    """Replaces the partitions of ``column`` for ``values`` with the rows of ``df`` that belong to them, even if there are none."""
    folder = new_version(root, name)
    own = df.where(F.col(column).isin([v for v in values if v is not None]) | (F.col(column).isNull() if None in values else F.lit(False)))
    own.hint("rebalance", column).write.format(fmt).partitionBy(column).save(folder)
    return complete_version(df.sparkSession, folder, [f"{column}={_NULL_PARTITION if v is None else v}" for v in values])


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "orc", schema: T.StructType | None = None) -> DataFrame:
    """The table as its newest versions have it. Tables whose partitions were replaced singly need a ``schema``."""
    versions = _versions(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"no table {name} in {root}")
    reader = spark.read.format(fmt) if schema is None else spark.read.format(fmt).schema(schema)
    if len(versions) == 1 and versions[0][1] is None:
        stored = reader.load(versions[0][0])
        return stored if schema is None else stored.select(*schema.fieldNames())
    paths, seen = [], set()
    for folder, partitions in versions:
        store, pattern = _files(spark, f"{folder}/*=*")
        stored = {status.getPath().getName(): status.getPath().toString() for status in store.globStatus(pattern) or []}
        paths += [path for partition, path in stored.items() if partition not in seen and (partitions is None or partition in partitions)]
        seen.update(stored if partitions is None else partitions)
    if not paths:
        return spark.createDataFrame([], schema)
    return reader.option("basePath", table_path(root, name)).load(paths).select(*schema.fieldNames())


def publish_table(df: DataFrame, root: str, database: str, name: str, fmt: str = "orc") -> DataFrame:
    """Publishes ``df`` as the catalog table ``<database>.<name>``, replacing an older one, and returns it read by name.

    The rows go to a new folder under ``root`` first, and the name moves there once all are written:
    a failed write leaves the name as it was. Folders of replaced tables stay, so running readers finish.
    """
    spark, table = df.sparkSession, f"`{database}`.`{name}`"
    path = table_path(root, f"{name}-{uuid.uuid4().hex}")
    df.write.format(fmt).save(path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source=fmt, schema=df.schema)
    return spark.table(table)


def write_scores(scored: DataFrame, path: str) -> str:
    """Keyed scores as headerless tab-separated lines, one file set per run, in a new folder.

    Doubles print as their shortest round-tripping decimal, so reading them back with
    :func:`read_scores` and the same schema gives the same values.
    """
    scored.write.options(**_SCORE_OPTIONS).csv(path)
    return path


def read_scores(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads a score file written by :func:`write_scores` with a declared schema."""
    return spark.read.schema(schema).options(**_SCORE_OPTIONS).option("mode", "FAILFAST").csv(path)
