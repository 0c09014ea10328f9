"""Session construction and the folders a job writes to.

Jobs never pick a machine-local folder on their own. Published tables go under the session's
warehouse (or ``spark.affinity.output.dir`` when set); lineage cuts go to the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.affinity.output.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "affinity", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with AQE, skew-join handling, UTC and ANSI mode on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def output_root(spark: SparkSession, tables_dir: str | None = None) -> str:
    """Folder for the tables a job publishes.

    ``spark.affinity.output.dir`` wins; otherwise a folder in the warehouse. When a job reads a
    folder of input tables, its outputs go in a sub-folder named after that input folder so runs
    over different inputs never mix.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or (_warehouse(spark).rstrip("/") + "/affinity")
    if tables_dir is None:
        return root
    tag = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:8]
    return f"{root.rstrip('/')}/{tag}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder: the one already set, else ``spark.checkpoint.dir``.

    Only when neither is set in a local session is a folder in the warehouse used; on a cluster
    that folder might be local to one machine, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    folder = configured or (_warehouse(spark).rstrip("/") + "/_checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet in a new folder under the checkpoint folder and reads it back.

    For small results that several later steps read (a vocabulary, model parameters): they are
    computed once instead of once per reader, and the read-back plan carries real file sizes.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
