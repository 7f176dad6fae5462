"""Stored text objects read from a folder as ``(path, content)`` rows.

``path`` is the file's location relative to ``root`` (for a bucket folder:
``<bucket>/<object name>``), as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.lines import LINE_END, split_lines
from sluice.session import scratch_dir
from sluice.sources.arrivals import stream_arrivals
from sluice.sources.folders import list_files, read_files

#: File names, or folders on the way, that Spark's readers pass over.
HIDDEN = r"(^|/)[_.]"


def _after_root(full, root: str):
    """The part of ``full`` after the first occurrence of the root folder.
    Spark reports paths with a scheme (file:/..., s3a://...), so the root is
    matched without its scheme and leading slashes."""
    prefix = (root.rstrip("/") + "/").split(":", 1)[-1].lstrip("/")
    return F.substr(full, F.instr(full, prefix) + F.lit(len(prefix)))


def _relative(root: str):
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return _after_root(full, root)


def read_text_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as one row, whatever its name, empty ones included."""
    return read_files(list_files(spark, root), root).withColumnRenamed("name", "path")


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored files under ``root`` as ``(path, line)`` rows; large files are
    split across tasks. Lines end at LF, CR or CRLF. Files with names that Spark
    hides are read whole."""
    shown = (
        spark.read.option("recursiveFileLookup", True)
        .text(root)
        .select(_relative(root).alias("path"), F.col("value").alias("line"))
    )
    hidden = read_files(list_files(spark, root).where(F.col("name").rlike(HIDDEN)), root)
    return shown.unionByName(hidden.select(F.col("name").alias("path"), F.explode(split_lines("content", LINE_END)).alias("line")))


def named_text_objects(paths: DataFrame, root: str) -> DataFrame:
    """``(path, content)`` of those of the files in ``paths (path)`` that lie under
    ``root`` now. Only these files are opened."""
    names = paths.select(F.col("path").alias("name")).distinct()
    return read_files(names, root, skip_missing=True).withColumnRenamed("name", "path")


def new_text_objects(spark: SparkSession, root: str, seen: DataFrame) -> DataFrame:
    """The files under ``root`` that are not in ``seen (path)``, as ``(path, content)``."""
    fresh = list_files(spark, root).join(seen.select(F.col("path").alias("name")), "name", "left_anti")
    return read_files(fresh, root).withColumnRenamed("name", "path")


def stream_file_events(spark: SparkSession, root: str, log: str | None = None, files_per_trigger: int = 10_000) -> DataFrame:
    """One row per file arriving under ``root``: full path, object name relative to
    ``root``, size in bytes and modification time; contents are not read. A query that is
    to go on after a restart names the same ``log`` folder again."""
    return stream_arrivals(spark, root, log or scratch_dir(spark, "arrivals"), files_per_trigger)
