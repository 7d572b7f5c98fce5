import math

from pyspark.sql import functions as F

from estatelab.operators import text
from estatelab.operators.split import exact_test_split, weighted_split


def test_exact_split_size_and_stability(spark):
    df = spark.range(0, 1234).withColumnRenamed("id", "Id")
    a = exact_test_split(df, "Id", 0.1, seed=0)
    b = exact_test_split(df.union(df).repartition(7).orderBy(F.rand(3)), "Id", 0.1, seed=0)
    test_a = {r["Id"] for r in a.where("side = 'test'").collect()}
    test_b = {r["Id"] for r in b.where("side = 'test'").collect()}
    assert len(test_a) == math.ceil(123.4) and test_a == test_b
    assert a.count() == 1234
    other = {r["Id"] for r in exact_test_split(df, "Id", 0.1, seed=1).where("side = 'test'").collect()}
    assert other != test_a


def test_weighted_split_is_row_local(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "Id")
    whole = {r["Id"]: r["side"] for r in weighted_split(df, "Id").collect()}
    part = {r["Id"]: r["side"] for r in weighted_split(df.where("Id < 50").repartition(3), "Id").collect()}
    assert all(whole[k] == v for k, v in part.items())


def test_word_count_and_top_words(spark):
    df = spark.createDataFrame([("the cat  the",), ("",), ("   ",), ("The cat,",), (None,)], "value string")
    counts = {r["word"]: r["n"] for r in text.word_count(df, "value").collect()}
    assert counts == {"the": 2, "cat": 1, "": 2, "The": 1, "cat,": 1}
    top = [(r["rank"], r["word"], r["n"]) for r in text.top_words(text.word_count(df, "value"), 2).collect()]
    assert top == [(1, "", 2), (2, "the", 2)]
    toks = text.tokenize(df.withColumn("rid", F.monotonically_increasing_id()), "value", ["rid"])
    assert toks.count() == sum(counts.values())
