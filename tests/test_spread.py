"""Work on the rows of a key is cut into tasks by the number of rows, not by their compressed size."""

from pyspark.sql import functions as F

from bankscope.functions.spread import spread
from bankscope.operators import quality


def test_tasks_have_a_bounded_number_of_rows(spark):
    rows = spark.range(10_000).withColumn("key", F.col("id") % 5000)
    tasks = spread(rows, "key", 10_000, task_rows=1000).groupBy("key").agg(F.count("*").alias("n")).groupBy(
        F.spark_partition_id()).agg(F.sum("n").alias("n")).collect()
    assert len(tasks) == 10 and max(t.n for t in tasks) < 1500
    assert spread(rows, "key", 10_000) is rows


def test_repeated_values_do_not_depend_on_the_number_of_tasks(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (3,), (3,), (3,)], "id long")
    for count in (8, 5_000_000):
        assert sorted(r.id for r in quality.repeated_values(rows, "id", count).collect()) == [1, 3]
