import duckdb
import pytest
from pyspark.sql import functions as F
from estatelab.functions.numbers import field_value
from estatelab.functions.stats import sample_skewness, skew_band
from estatelab.functions.tokens import line_tokens


def test_tokens_follow_single_space_split(spark):
    rows = [(" a  b  ",), ("",), ("  ",), ("  a  b  ",), ("a\tb c ,d",), ("x  \r",)]
    df = spark.createDataFrame(rows, "value string")
    got = [r[0] for r in df.select(line_tokens(F.col("value"))).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["", "", "a", "", "b"], ["a\tb c", ",d"], ["x", "", "\r"]]


@pytest.mark.parametrize(
    "text,value",
    [("1", 1.0), (" -2.5\t", -2.5), (".5", 0.5), ("3.", 3.0), ("1e3", 1000.0), ("+4E-1", 0.4),
     ("NA", None), ("NaN", None), ("", None), ("#VALUE!", None), ("1e999", None), ("1,0", None), ("0x1A", None)],
)
def test_field_value(spark, text, value):
    got = spark.createDataFrame([(text,)], "v string").select(field_value(F.col("v"))).first()[0]
    assert got == value


def test_skewness_bias_corrected(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    skew = df.agg(sample_skewness(F.col("x")).alias("s")).first()["s"]
    assert skew == pytest.approx(1.763633, abs=1e-6)
    const = spark.createDataFrame([(0.1,), (0.1,), (0.1,)], "x double").agg(sample_skewness(F.col("x"))).first()[0]
    assert const == 0.0
    two = spark.createDataFrame([(1.0,), (2.0,)], "x double").agg(sample_skewness(F.col("x"))).first()[0]
    assert two is None
    bands = spark.createDataFrame([(1.76,), (-0.5,), (0.49,), (None,)], "s double").select(skew_band(F.col("s"))).collect()
    assert [r[0] for r in bands] == ["high", "moderate", "symmetric", None]
