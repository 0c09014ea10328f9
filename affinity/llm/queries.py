"""Jobs over a folder of tables, one function ``(spark, tables_dir) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.session import scratch_table
from affinity.llm import bpe, chat, html_text, language, lexical, licenses, mixing, quality, repair, simhash, toxicity, voronoi, warc


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over 4-word shingles and its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and verdict, with cut-offs proven on the labelled documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality.quality_verdicts(docs, _table(spark, tables_dir, "labels")).select("doc_id", "quality.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of the whole corpus takes of each document, sources weighing 5, 2 and 1 in turn, three epochs at most."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mix = mixing.mix_sources(docs).select("doc_id", "mix.*")
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation reads back to: its turns and the text under the loss mask, as digests."""
    read = chat.format_conversations(turns).select(
        "conv_id", F.char_length("formatted").alias("formatted_chars"), chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("segments")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long").alias("formatted_chars"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others of the highest inner product, in units of 1/1024 a component."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.when(~odd, F.transform(x, lambda v: F.floor(v * 1024)))
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", whole.alias("vector"))
    found = voronoi.top_inner_products(vectors.where("vec_id % 100 = 0"), vectors)
    return found.select("query_id", "rank", "vec_id", "score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence sentences of every document and the licences they state."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    ``vocabulary_dir`` holds the vocabulary file and defaults to the folder that TOKENIZER_DIR names.
    """
    docs = _table(spark, tables_dir, "documents")
    return docs.select("doc_id", bpe.round_trip(F.col("text"), vocabulary(vocabulary_dir)).alias("t")).select("doc_id", "t.*")


def vocabulary(folder: str | None = None) -> str:
    return bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A lexicon learned from labelled documents outside the held-out quarter."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.learn(docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; at 0.3 and above it counts as toxic."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written to WARC archives and read back from them."""
    pages = _table(spark, tables_dir, "pages")
    records = warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages)))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.search(_table(spark, tables_dir, "benchmark"), _table(spark, tables_dir, "documents"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong in each conversation's turns, and its cheapest repair as an audit and a digest of the result.

    ``conversations``: conv_id; those without turns are listed too.
    """
    whole, rows = repair.repair(turns)
    rows = scratch_table(rows, "edited")
    counted = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.array_join(F.array_sort(F.collect_list(F.struct("place", "edits")))["edits"], "").alias("audit"))
    said = F.struct("place", "i", F.concat_ws(":", "role", "text").alias("line"))
    digests = repair.repaired_turns(rows).groupBy("conv_id").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(said))["line"], "\n"), 256).alias("repaired_sha256"))
    found = conversations.select("conv_id").distinct().alias("c")
    for part in (whole, counted, digests):
        found = found.join(part.withColumnRenamed("conv_id", "_own"), F.col("c.conv_id").eqNullSafe(F.col("_own")), "left").drop("_own")
    longs = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in longs], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.learn(docs.where(~apart).select("text", "lang"))
    return docs.select("doc_id", apart.alias("held_out"), language.identify(F.col("text"), model).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))
