"""Row numbers over several ranges with payload columns."""

from pyspark.sql import functions as F

from vigil.functions.ordering import with_row_number


def test_numbers_follow_the_order_without_gaps(spark):
    rows = spark.range(100_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 50).alias("payload"))
    numbered = with_row_number(rows, [F.col("key")], "n", partitions=16)
    assert numbered.agg(F.countDistinct("n"), F.min("n"), F.max("n")).head() == (100_000, 1, 100_000)
    by_key = numbered.orderBy("key").limit(2_000).toPandas()
    assert by_key["n"].tolist() == list(range(1, 2_001))
