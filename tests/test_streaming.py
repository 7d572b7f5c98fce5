import os
import tempfile

import pytest
from pyspark.sql import functions as F

from estatelab.plans import preparation
from estatelab.sources.tables import clean_sales, read_table
from estatelab.streaming import ingest, monthly, scoring, words
from estatelab.streaming.sources import parquet_stream, run_to_end


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, one per slice of the key hash, into ``folder``."""
    sliced = df.withColumn("_part", F.abs(F.hash("Id" if "Id" in df.columns else "remark_id")) % parts)
    for i in range(parts):
        sliced.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_ingest_survives_restart(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "house_sales")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    staged = os.path.join(scratch, "staged")
    _split_into_files(raw, staged, 4)
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for batch in range(4):
        # a new file lands in the feed folder, then the query runs from its checkpoint
        src = os.path.join(staged, f"part{batch}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(feed, f"b{batch}-{name}"))
        stream = parquet_stream(spark, feed, raw.schema, max_files_per_trigger=1)
        run_to_end(ingest.start_ingest(stream, out, ckpt))
    got = spark.read.parquet(out)
    expected = clean_sales(raw)
    assert got.count() == expected.count() == raw.select("Id").distinct().count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # a second run over the same files adds nothing
    run_to_end(ingest.start_ingest(parquet_stream(spark, feed, raw.schema), out, ckpt))
    assert spark.read.parquet(out).count() == expected.count()


def test_stream_word_counts_equal_batch(spark, small_dir, scratch):
    from estatelab.operators.text import word_count

    lines = read_table(spark, small_dir, "listing_remarks")
    staged = os.path.join(scratch, "staged")
    _split_into_files(lines, staged, 3)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    for batch in range(3):
        src = os.path.join(staged, f"part{batch}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(feed, f"b{batch}-{name}"))
        run_to_end(words.start_word_counts(parquet_stream(spark, feed, lines.schema), out, ckpt))
    got = spark.read.parquet(out)
    expected = word_count(lines, "value")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_monthly_prices_count_each_sale_once(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "house_sales")
    feed = os.path.join(scratch, "feed")
    _split_into_files(raw.union(raw.limit(50)), feed, 2)
    files = os.path.join(feed, "*")
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    run_to_end(monthly.start_monthly_prices(parquet_stream(spark, files, raw.schema, 1), out, ckpt))
    got = spark.read.parquet(out)
    expected = monthly.monthly_neighborhood_prices(clean_sales(raw))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def _replace(df, folder, name):
    """Store ``df`` as the single file ``name`` of a data folder, in place of an earlier one."""
    staged = tempfile.mkdtemp(prefix="estatelab-case-")
    df.coalesce(1).write.mode("overwrite").parquet(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.replace(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def test_replaced_sales_and_new_models_reach_the_streams(spark, small_dir, scratch):
    sales = read_table(spark, small_dir, "house_sales")
    _replace(sales.where("Id % 2 = 0"), scratch, "house_sales")
    _replace(read_table(spark, small_dir, "pending_sales"), scratch, "pending_sales")

    def totals():
        streamed = scoring.stream_score_arrivals(spark, scratch)
        batch = preparation.score_pending_sales(spark, scratch)
        assert streamed.count() == batch.count() > 0
        return [df.agg(F.sum("predicted_log_price")).first()[0] for df in (streamed, batch)]

    half = ingest.sales_stream_ingest(spark, scratch).count()
    streamed, batch = totals()
    assert streamed == pytest.approx(batch, rel=1e-12)
    # a run without changes continues from the checkpoint and adds nothing
    assert ingest.sales_stream_ingest(spark, scratch).count() == half
    _replace(sales, scratch, "house_sales")
    assert ingest.sales_stream_ingest(spark, scratch).count() == sales.select("Id").distinct().count() > half
    renewed, fresh = totals()
    assert renewed == pytest.approx(fresh, rel=1e-12) and abs(renewed - streamed) > 1e-6
