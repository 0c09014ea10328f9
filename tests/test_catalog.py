"""Results published as catalog tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from affinity.sources.sinks import publish_table


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS publishing")
    publish_table(spark.range(3), str(tmp_path), "publishing", "numbers")
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made up for the test")).cast("long"))
                                   .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made up"):
        publish_table(broken, str(tmp_path), "publishing", "numbers")
    assert spark.table("publishing.numbers").count() == 3
    with pytest.raises(Exception, match="made up"):
        publish_table(broken, str(tmp_path), "publishing", "never_there")
    assert not spark.catalog.tableExists("publishing.never_there")
