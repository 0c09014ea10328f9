"""The nightly brand-preference run and its command line.

Stages, in order: long-term recall list, feature index and profiles, labelled examples, model
training, reranking of the short-term candidates. Each stage publishes its table; later stages
read the published profiles and model rather than recomputing them.

    python -m affinity.plans.nightly --tables /path/to/tables --target-date 2024-10-26

The target date sets the short-term window that is reported; the long-term stages read all
history.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import examples as EX
from affinity.operators import fm as FM
from affinity.operators import rerank as RR
from affinity.plans import learned, reranking
from affinity.plans.long_term import DEFAULT_TARGET_DATE, RECALL_TABLE, date_window, recall_list
from affinity.plans.profiles import build_profiles, publish_profiles
from affinity.plans.training import EXAMPLES_FOLDER, split_pairs
from affinity.session import build_session, output_root
from affinity.sources.sinks import complete_version, new_version, table_path, write_table
from affinity.sources.sparse_text import write_examples
from affinity.sources.tables import Tables


def run(spark: SparkSession, tables_dir: str, target_date: str = DEFAULT_TARGET_DATE) -> DataFrame:
    """Runs every stage; returns one row per published output with its row count."""
    t = Tables(spark, tables_dir)
    root = output_root(spark, tables_dir)
    begin, end = date_window(target_date)
    summary: list[tuple[str, str, int]] = []

    recall_path = write_table(recall_list(t), root, RECALL_TABLE)
    summary.append(("recall", recall_path, spark.read.orc(recall_path).count()))

    profiles = publish_profiles(spark, root, build_profiles(t))
    summary.append(("feature_index", table_path(root, "category_vocabulary"), profiles.size))
    summary.append(("user_features", table_path(root, "user_features"), profiles.users.count()))
    summary.append(("brand_features", table_path(root, "brand_features"), profiles.brands.count()))

    examples = EX.training_examples(split_pairs(t), profiles.users, profiles.brands, profiles.match_index)
    examples_path = complete_version(spark, write_examples(examples, new_version(root, EXAMPLES_FOLDER)))
    examples = FM.with_vectors(examples, profiles.width).persist()
    summary.append(("training_sets", examples_path, examples.count()))

    folder = learned.new_bundle(spark, tables_dir)
    publish_profiles(spark, folder, profiles)
    train = examples.where(F.col("split") == "train")
    model = FM.train(train, profiles.width)
    val_auc = FM.auc(model, examples.where(F.col("split") == "validate"), profiles.width)
    test_auc = FM.auc(model, examples.where(F.col("split") == "test"), profiles.width)
    learned.finish_bundle(spark, folder, model, [(FM.REFERENCE_SETTINGS.text(), val_auc, test_auc)])
    summary.append(("model", folder, train.count()))
    examples.unpersist()

    reranking.save_bundle(t, profiles)
    loaded = FM.load(spark, table_path(folder, "model"))
    ranked = learned.rank_candidates(t, loaded, profiles)
    reranked_path = write_table(RR.pack_reranked(ranked), root, learned.RERANKED_TABLE)
    summary.append(("rerank", reranked_path, spark.read.orc(reranked_path).count()))

    rows = [(stage, path, int(n), begin, end) for stage, path, n in summary]
    return spark.createDataFrame(rows, "stage string, output string, rows bigint, window_begin string, window_end string")


def nightly_brand_preference_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run(spark, tables_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Nightly brand preference run")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--target-date", default=DEFAULT_TARGET_DATE, help="yyyy-MM-dd")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("affinity-nightly", master=args.master)
    run(spark, args.tables, args.target_date).show(truncate=False)


if __name__ == "__main__":
    main()
