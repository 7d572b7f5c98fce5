"""Where the library writes tables, models and stream checkpoints.

Every job that persists something writes below one shared folder: the
checkpoint folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster that folder must be on shared storage (HDFS, object store), so
executors lost mid-job can be replaced and re-read what was written, and the
next application finds what this one left.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, the same in every application.

    Where the setting is missing, the checkpoint folder set in this session
    counts; a local run without either gets a scratch folder.
    """
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir")
    if named:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(named)
        return named.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="estatelab-"))
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for one named output below the shared folder; every run finds it again."""
    return "/".join([shared_dir(spark), *parts])


def new_output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder that no other run uses, for an output that the returned DataFrame reads."""
    return output_dir(spark, *parts, uuid.uuid4().hex)


# The JVM never compiles a longer method, so code generated for dozens of columns at once would be interpreted.
LONGEST_COMPILED_METHOD = "8000"


@contextmanager
def many_columns(spark: SparkSession) -> Iterator[None]:
    """Run the jobs inside with generated code that is cut into methods short enough to be compiled."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, LONGEST_COMPILED_METHOD)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so a lost executor costs no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
