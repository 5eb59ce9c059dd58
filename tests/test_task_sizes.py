"""Tests that the task count scales with the row count while task size stays bounded."""

from pyspark.sql import functions as F
from tillsight.operators import totals


def test_window_totals_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(totals, "_TASK_ROWS", 500)
    df = spark.range(40_000).selectExpr("id div 4 AS customer_id", "id")
    numbered_df = totals.with_row_number(df, ["customer_id"], [F.col("id")], "place")
    actual = numbered_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (actual.place == actual.id % 4 + 1).all()
    assert actual.task.value_counts().max() < 1_000
