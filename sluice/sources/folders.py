"""Whole folders of files, with the names and the empty files that Spark's readers hide.

The driver lists names only; tasks read and write the contents, through the file
systems that Arrow knows (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly in ``folder``; none if it does not exist."""
    system, path = _file_system(spark, folder)
    return [status.getPath().getName() for status in system.listStatus(path)] if system.exists(path) else []


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller itself has made in this run."""
    system, path = _file_system(spark, folder)
    system.delete(path, True)


def list_files(spark: SparkSession, folder: str, nested: bool = True) -> DataFrame:
    """``(name, length, modified)`` of every file under ``folder``, or directly in it.
    Names are relative to the folder, as stored."""
    system, path = _file_system(spark, folder)
    base = len(system.makeQualified(path).toUri().getPath().rstrip("/")) + 1
    found, files = [], system.listFiles(path, nested)
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toUri().getPath()[base:], file.getLen(), file.getModificationTime() / 1000))
    listed = spark.createDataFrame(found, "name string, length long, modified double")
    return listed.withColumn("modified", F.timestamp_seconds("modified"))


def arrow_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a folder, and the folder's path in it."""
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "/", folder).rstrip("/"))


def read_files(files: DataFrame, folder: str, skip_missing: bool = False) -> DataFrame:
    """``(name, content)`` of the files named in ``files (name)``, each as one text. A name
    without a file is an error, or is left out with ``skip_missing``."""

    def read(batches):
        system, base = arrow_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                if skip_missing and system.get_file_info(f"{base}/{name}").type != pafs.FileType.File:
                    continue
                with system.open_input_stream(f"{base}/{name}", compression=None) as file:
                    content = file.read().decode("utf-8", "replace")
                yield pa.RecordBatch.from_pydict({"name": [name], "content": [content]})

    spread = files.select("name").repartition(files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(read, "name string, content string")


def write_files(contents: DataFrame, folder: str, name: str, content: str) -> DataFrame:
    """Write each row's ``content`` to the file ``name`` under ``folder``, replacing it if
    it is there. The files are written as the returned rows, the same as given, are read."""

    def write(batches):
        system, base = arrow_folder(folder)
        for batch in batches:
            for path, text in zip(batch.column(name).to_pylist(), batch.column(content).to_pylist()):
                system.create_dir(f"{base}/{path}".rpartition("/")[0], recursive=True)
                with system.open_output_stream(f"{base}/{path}", compression=None) as file:
                    file.write(text.encode())
            yield batch

    return contents.mapInArrow(write, contents.schema)
