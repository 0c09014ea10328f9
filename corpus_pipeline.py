"""From raw documents to token ids of a training mix, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before it kept. All but
the last return the columns of ``documents``. ``run`` writes each stage's result as Parquet under
the checkpoint folder, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import bpe, mixing, quality, queries, simhash, toxicity
from affinity.session import scratch_table

BATCH_ROWS = 1_000
#: Entries of each of the tokenizer's caches: workers still hold memory of the stages before it.
TOKEN_CACHE = 50_000


def limit_batches(spark: SparkSession) -> None:
    """Hands texts to Python in batches of at most ``BATCH_ROWS`` rows, for the rest of the session.

    Texts are long, and each task holds a batch several times over. Results do not depend on it.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def free_name(docs: DataFrame) -> str:
    """A name that no column of ``docs`` has."""
    return max(docs.columns, key=len) + "_"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that score 0.3 or more for toxicity."""
    limit_batches(spark)
    model = queries.toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), model) < 0.3)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that fail the base rules or a rule proven on the labels."""
    limit_batches(spark)
    judged = quality.quality_verdicts(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), result_col=free_name(docs))
    return judged.where(F.col(free_name(docs))["kept"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Rows that share an id are one document and stay or go together. Rows without an id stay.
    """
    limit_batches(spark)
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats each document as often as the mix of sources takes it; documents taken zero times go."""
    copies = F.col(free_name(docs))["copies"]
    taken = mixing.mix_sources(docs, result_col=free_name(docs)).where(copies > 0)
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, four bytes an id, and whether they decode to its text."""
    limit_batches(spark)
    return docs.select("doc_id", "source", bpe.encode_and_check(F.col("text"), queries.vocabulary(), TOKEN_CACHE).alias("t")).select(
        "doc_id", "source", "t.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
