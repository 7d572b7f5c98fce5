"""Streaming readers over stored tables and feed folders."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from estatelab.published import publish, published
from estatelab.session import new_output_dir
from estatelab.sources.tables import table_files, table_path


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching a table stored as one Parquet file or a folder of files.

    File streams need a pattern or a folder; the bracket makes a single
    file a one-element pattern.
    """
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder or a pattern) with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table; its schema is read from the stored files."""
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    return parquet_stream(spark, table_glob(data_dir, name), schema, max_files_per_trigger)


def stream_dir(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """Sink and checkpoint folder of one job reading one table.

    New files continue from the checkpoint.  A file stream never reads a path
    twice, so once a file it may have read was replaced or removed, the job
    starts anew in another folder.
    """
    name = f"stream-{job}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    files = table_files(spark, data_dir, table)
    folder, seen = json.loads(published(spark, name) or "[null, {}]")
    if folder is None or any(files.get(file) != state for file, state in seen.items()):
        folder, seen = new_output_dir(spark, "streams", job), {}
    if files != seen:
        publish(spark, name, json.dumps([folder, files]))
    return folder


def run_to_end(query) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
