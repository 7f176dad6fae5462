"""Stored, numbered feeds as streams.

A feed is written once, with a consecutive number for each record. The stream over it
has record numbers as offsets: each micro-batch takes the next ``per_batch`` numbers,
whatever files they lie in and whatever times these carry. So one query replays the
whole feed in order, and a restarted one goes on after the last record it finished.

Each file holds one stretch of numbers, so a micro-batch opens only the files of its own
records, however long the feed is. Beside the rows lies an index of the lowest and highest
number in each file. Tasks read the files through Arrow's file systems (local, HDFS, S3,
GCS), a few thousand records at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

FORMAT = "numbered_feed"
#: Small row groups let a task skip most of a file.
ROW_GROUP_BYTES = 8 << 20
#: Numbers in one file, and in one task's share of a micro-batch at most.
TASK_NUMBERS = 20_000
#: Records that a task holds at a time.
READ_ROWS = 4096


class Share(InputPartition):
    """The records of one file with numbers above ``after`` and up to ``upto``."""

    def __init__(self, file: str, after: int, upto: int):
        self.file, self.after, self.upto = file, after, upto


class NumberedReader(DataSourceStreamReader):
    def __init__(self, schema, options):
        self.schema, self.number = schema, options["number"]
        self.path, self.per_batch = options["path"], int(options["per_batch"])
        self.done = 0
        self.files = None

    def index(self) -> list[tuple[str, int, int]]:
        if self.files is None:
            system, folder = pafs.FileSystem.from_uri(f"{self.path}/index")
            rows = ds.dataset(folder, filesystem=system, format="parquet").to_table().to_pylist()
            self.files = [(row["file"], row["low"], row["high"]) for row in rows]
        return self.files

    def initialOffset(self) -> dict:
        return {"done": 0}

    def latestOffset(self) -> dict:
        last = max((high for _, _, high in self.index()), default=0)
        return {"done": max(self.done, min(last, self.done + self.per_batch))}

    def partitions(self, start: dict, end: dict) -> list[Share]:
        self.done = max(self.done, end["done"])
        shares = []
        for file, low, high in self.index():
            first, last = max(start["done"], low - 1), min(end["done"], high)
            shares += [Share(file, at, min(at + TASK_NUMBERS, last)) for at in range(first, last, TASK_NUMBERS)]
        return shares

    def read(self, partition: Share) -> Iterator[pa.RecordBatch]:
        wanted = to_arrow_schema(self.schema)
        system, name = pafs.FileSystem.from_uri(partition.file)
        with system.open_input_file(name) as stored:
            file = pq.ParquetFile(stored)
            at = file.schema_arrow.get_field_index(self.number)
            groups = []
            for group in range(file.num_row_groups):
                known = file.metadata.row_group(group).column(at).statistics
                if known is None or not known.has_min_max or (known.min <= partition.upto and known.max > partition.after):
                    groups.append(group)
            columns = list(dict.fromkeys([*wanted.names, self.number]))
            for batch in file.iter_batches(batch_size=READ_ROWS, row_groups=groups, columns=columns, use_threads=False):
                number = batch.column(self.number)
                due = batch.filter(pc.and_(pc.greater(number, partition.after), pc.less_equal(number, partition.upto)))
                if due.num_rows:
                    yield due.select(wanted.names).cast(wanted)


class NumberedFeed(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def streamReader(self, schema) -> NumberedReader:
        return NumberedReader(schema, self.options)


def store_feed(records: DataFrame, number: str, path: str, per_file: int = TASK_NUMBERS) -> None:
    """Write records with their consecutive numbers, from 1, and the index of files."""
    rows = f"{path}/rows"
    # A task gets whole stretches of ``per_file`` numbers, so cutting its sorted rows
    # after every ``per_file``th one gives a file for each stretch.
    dealt = records.repartition(F.floor((F.col(number) - 1) / per_file)).sortWithinPartitions(number)
    dealt.write.options(**{"parquet.block.size": ROW_GROUP_BYTES, "maxRecordsPerFile": per_file}).parquet(rows)
    stored = records.sparkSession.read.schema(records.schema).parquet(rows)
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(number).alias("low"), F.max(number).alias("high"))
    files.write.parquet(f"{path}/index")


def read_feed(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/rows")


def batch_size(spark: SparkSession, path: str, most: int = 1_000_000, least_batches: int = 2) -> int:
    """Numbers a micro-batch for a replay: ``most``, or fewer so that there are at least
    so many batches and state passes between them."""
    last = spark.read.schema("high long").parquet(f"{path}/index").agg(F.max("high")).first()[0] or 0
    return max(1, min(most, -(-last // least_batches)))


def stream_feed(spark: SparkSession, path: str, schema, number: str, per_batch: int) -> DataFrame:
    """The stored feed as a stream, ``per_batch`` numbers a micro-batch."""
    spark.dataSource.register(NumberedFeed)
    reader = spark.readStream.format(FORMAT).schema(schema)
    where = path if ":/" in path else f"file://{path}"
    return reader.options(path=where, number=number, per_batch=per_batch).load()
