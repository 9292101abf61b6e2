"""Scratch folders and publish-once writes."""

import os

from tallystream import workspace


def test_new_folders_are_unique_under_the_shared_root(spark):
    a, b = workspace.new_folder(spark, "x"), workspace.new_folder(spark, "x")
    assert a != b and a.startswith(workspace.shared_root(spark))


def test_publish_once_writes_then_keeps_the_first_copy(spark, tmp_path):
    target = str(tmp_path / "out" / "batch_id=0")
    first = spark.createDataFrame([(1,)], "n int")
    second = spark.createDataFrame([(2,)], "n int")
    assert workspace.publish_once(spark, first.write.parquet, target) is True
    assert workspace.publish_once(spark, second.write.parquet, target) is False
    assert [r["n"] for r in spark.read.parquet(target).collect()] == [1]
    attempts = os.listdir(tmp_path / "out" / "_attempts")
    assert len(attempts) == 1
    assert [r["n"] for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [1]


def test_checkpoint_table_cuts_lineage(spark):
    df = spark.range(5).selectExpr("id * 2 AS x")
    saved = workspace.checkpoint_table(df, spark, "cut")
    assert sorted(r["x"] for r in saved.collect()) == [0, 2, 4, 6, 8]
    assert "Range" not in saved._jdf.queryExecution().optimizedPlan().toString()
