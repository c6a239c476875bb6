"""Training rows are dealt to tasks by their number."""

from pyspark.sql import functions as F

from contrail.plans.models import TRAINING_ROWS_PER_TASK, dealt_for_training


def test_one_file_is_dealt_to_several_training_tasks(spark):
    rows = spark.range(3 * TRAINING_ROWS_PER_TASK).withColumnRenamed("id", "flight_id").coalesce(1)
    held = [r["count"] for r in dealt_for_training(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 3 * TRAINING_ROWS_PER_TASK and max(held) < 1.1 * TRAINING_ROWS_PER_TASK


def test_few_rows_stay_together(spark):
    rows = spark.range(100).withColumnRenamed("id", "flight_id").coalesce(1)
    assert dealt_for_training(rows).select(F.spark_partition_id()).distinct().count() == 1
