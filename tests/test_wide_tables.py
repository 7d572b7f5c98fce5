import glob
import math

import numpy as np
import pytest

from estatelab.operators.quantiles import exact_medians
from estatelab.plans import preparation
from estatelab.session import many_columns
from estatelab.sources.tables import distinct_wide_rows


def test_only_rows_of_repeated_keys_are_shuffled(spark):
    rows = [(i, f"t{i}") for i in range(50)] + [(3, "t3"), (4, "other"), (4, "t4"), (None, "x"), (None, "x"), (None, None)]
    df = spark.createDataFrame(rows, "Id long, note string")
    got = distinct_wide_rows(df)
    assert got.columns == df.columns
    assert sorted(got.collect(), key=str) == sorted(df.distinct().collect(), key=str)


def test_medians_of_any_doubles(spark):
    rng = np.random.default_rng(5)
    columns = [rng.normal(size=1001), np.round(rng.normal(size=1001), 1), 1e9 + rng.random(1001) / 1e3, -rng.integers(0, 9, 1001) / 1.0]
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns, strict=True)], "a double, b double, c double, d double")
    for part in (df, df.where("a > 0")):
        expected = part.toPandas().median()
        assert exact_medians(part, df.columns) == pytest.approx(dict(expected), rel=1e-15)
    odd = spark.createDataFrame([(None, -0.0, 1.0), (None, 0.0, math.inf), (None, None, math.nan)], "x double, y double, z double")
    assert exact_medians(odd, odd.columns) == {"x": None, "y": 0.0, "z": math.inf}


def test_medians_read_only_columns_that_are_not_settled(spark, monkeypatch):
    passes = []
    map_in_arrow = type(spark.range(1)).mapInArrow

    def noted(df, *args, **options):
        passes.append(df.columns)
        return map_in_arrow(df, *args, **options)

    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", noted)
    rows = [(2.0, -1500.0 - i, i / 7 + 1e6, None) for i in range(1000)] + [(None, None, math.nan, None)]
    df = spark.createDataFrame(rows, "same double, whole double, fraction double, none double").repartition(3)
    middle = 500 / 7 + 1e6
    assert exact_medians(df, df.columns) == {"same": 2.0, "whole": -1999.5, "fraction": middle, "none": None}
    assert passes == [["c0", "c1", "c2", "c3"], ["c1", "c2"], ["c2"]]
    passes.clear()
    assert exact_medians(df, ["same", "whole"]) == {"same": 2.0, "whole": -1999.5}
    assert len(passes) == 2
    assert exact_medians(df.limit(0), ["same", "none"]) == {"same": None, "none": None}
    assert exact_medians(df, []) == {}


def test_the_prepared_table_is_compressed(spark, small_dir, scratch):
    prepared = preparation.prepare_training_table(spark, small_dir, scratch)
    files = glob.glob(scratch + "/table/*.csv*")
    assert files and all(f.endswith(".csv.gz") for f in files)
    assert prepared.count() == spark.read.parquet(scratch + "/clean").count()


def test_settings_for_many_columns_end_with_the_block(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with many_columns(spark):
        assert spark.conf.get(name) == "8000"
    assert spark.conf.get(name) == before
