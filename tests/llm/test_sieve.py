from pyspark.sql import functions as F

from lakeshore.llm.sieve import sifted


def test_wanted_rows_pass_and_nearly_all_others_go(spark):
    rows = spark.range(20_000).select((F.col("id") - 10_000).alias("n"), F.lit("words").alias("text"))
    rows = rows.union(spark.sql("SELECT CAST(null AS bigint), 'words'"))
    wanted = spark.range(500).select((F.col("id") * 31 - 7_000).alias("k")).union(spark.sql("SELECT CAST(null AS bigint)"))
    found = sifted(rows, "n", wanted)
    assert found.columns == ["n", "text"]
    numbers = {r["n"] for r in found.collect()}
    assert numbers >= {i * 31 - 7_000 for i in range(500)}
    assert len(numbers) <= 505 and None not in numbers


def test_nothing_wanted(spark):
    assert sifted(spark.range(10), "id", spark.range(0)).count() == 0
