"""Three-class jobs over the labelled measurement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelab.functions.hashing import weighted_side
from estatelab.operators import metrics
from estatelab.operators import models as M
from estatelab.plans.lines import classified_flower_lines, parsed_flower_rows
from estatelab.session import new_output_dir
from estatelab.sources.tables import CLASS_LABELS, read_table

MEASURES = ("f0", "f1", "f2", "f3")
SPLIT_SEED = 11


def _examples(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parsed measurement lines with label, side and feature vector, written once and read back."""
    out = out or new_output_dir(spark, "flower_examples")
    rows = parsed_flower_rows(classified_flower_lines(spark, data_dir))
    rows = rows.select("line_id", *MEASURES, F.col("label_id").cast("double").alias("label"), "label_id")
    rows = rows.withColumn("side", weighted_side(F.col("line_id"), SPLIT_SEED))
    rows.write.mode("overwrite").parquet(out)
    return M.vectors_from_columns(spark.read.parquet(out), MEASURES)


def fit_multiclass_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, label_id, prediction for the test side."""
    rows = _examples(spark, data_dir)
    model = M.multiclass_logistic().fit(rows.where(F.col("side") == "train"))
    return model.transform(rows.where(F.col("side") == "test")).select(
        "line_id", "label_id", F.col("prediction").cast("int").alias("prediction")
    )


def flower_classification(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """n_train, n_test, accuracy of the multinomial model; saves, reloads and checks it."""
    out = out or new_output_dir(spark, "flower_model")
    rows = _examples(spark, data_dir, out + "/examples")
    metrics.column_stats(rows, MEASURES).write.mode("overwrite").parquet(out + "/measure_stats")
    metrics.correlation(rows, MEASURES).write.mode("overwrite").parquet(out + "/measure_correlation")
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    model = M.multiclass_logistic().fit(train)
    path = M.save_model(model, out + "/model")
    M.check_reload(model, M.load_model("multiclass", path), test)
    scored = model.transform(rows)
    hit = (F.col("prediction") == F.col("label")).cast("long")
    summary = scored.agg(
        F.count_if(F.col("side") == "train").alias("n_train"),
        F.count_if(F.col("side") == "test").alias("n_test"),
        F.sum(F.when(F.col("side") == "test", hit)).alias("n_correct"),
    )
    summary.write.mode("overwrite").parquet(out + "/accuracy")
    return spark.read.parquet(out + "/accuracy").select(
        "n_train", "n_test", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy")
    )


def flower_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parsed_flower_rows(classified_flower_lines(spark, data_dir))
    return metrics.column_stats(rows, MEASURES)


def multiclass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, n_correct, accuracy of a fixed threshold rule on f2 (0 below 2.5, 1 below 4.8, else 2)."""
    rows = parsed_flower_rows(classified_flower_lines(spark, data_dir))
    rule = F.when(F.col("f2") < 2.5, 0).when(F.col("f2") < 4.8, 1).otherwise(2)
    return metrics.accuracy(rows.withColumn("prediction", rule), "prediction", "label_id")


def flower_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """true_label, predicted_label, n, n_true, share for every ordered pair of classes on the test side."""
    labels = read_table(spark, data_dir, CLASS_LABELS)
    # the class dictionary is fixed and tiny, so one window may hold it
    every = labels.withColumn("_all", F.collect_list(F.struct("label_id", "label_name")).over(Window.partitionBy()))
    pairs = every.select("label_id", F.col("label_name").alias("true_label"), F.explode("_all").alias("p")).select(
        "label_id", "true_label", F.col("p.label_id").alias("prediction"), F.col("p.label_name").alias("predicted_label")
    )
    counts = fit_multiclass_logistic(spark, data_dir).groupBy("label_id", "prediction").agg(F.count("*").alias("n"))
    filled = pairs.join(counts, ["label_id", "prediction"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return filled.withColumn("n_true", F.sum("n").over(Window.partitionBy("label_id"))).select(
        "true_label", "predicted_label", "n", "n_true", F.try_divide("n", "n_true").alias("share")
    )
