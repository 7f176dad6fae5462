"""Files arriving in a folder, as a stream of their names.

Spark's own file stream passes over names that start with ``_`` or ``.``. This source
lists the folder itself, so every file arrives once, empty ones included. What has
arrived is kept in a log beside the query's checkpoint: one small file for each group
of new names. The stream's offset is the number of logged groups, so a restart neither
repeats nor loses a file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sluice.sources.folders import arrow_folder

FORMAT = "folder_arrivals"
ARRIVAL = "path string, name string, length long, modified timestamp"
_ARRIVAL = pa.schema(
    [("path", pa.string()), ("name", pa.string()), ("length", pa.int64()), ("modified", pa.timestamp("us", "UTC"))]
)


class Group(InputPartition):
    def __init__(self, number: int):
        self.number = number


class ArrivalReader(DataSourceStreamReader):
    def __init__(self, options):
        self.folder, self.log = options["path"], options["log"]
        self.most = int(options["per_trigger"])
        self.seen: set[str] = set()
        self.groups = 0

    def _logged(self, number: int) -> list[dict]:
        system, log = arrow_folder(self.log)
        with system.open_input_stream(f"{log}/{number}.json", compression=None) as file:
            return json.loads(file.read())

    def _catch_up(self) -> None:
        """Learn the groups logged before this reader started."""
        system, log = arrow_folder(self.log)
        while system.get_file_info(f"{log}/{self.groups + 1}.json").type == pafs.FileType.File:
            self.groups += 1
            self.seen.update(row["name"] for row in self._logged(self.groups))

    def initialOffset(self) -> dict:
        return {"groups": 0}

    def latestOffset(self) -> dict:
        self._catch_up()
        system, base = arrow_folder(self.folder)
        files = system.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
        new = [file for file in files if file.type == pafs.FileType.File and file.path[len(base) + 1 :] not in self.seen]
        new.sort(key=lambda file: (file.mtime_ns or 0, file.path))
        if new:
            rows = [
                {"name": file.path[len(base) + 1 :], "length": file.size, "modified": (file.mtime_ns or 0) // 1000}
                for file in new[: self.most]
            ]
            log_system, log = arrow_folder(self.log)
            log_system.create_dir(log, recursive=True)
            with log_system.open_output_stream(f"{log}/next", compression=None) as file:
                file.write(json.dumps(rows).encode())
            log_system.move(f"{log}/next", f"{log}/{self.groups + 1}.json")
            self._catch_up()
        return {"groups": self.groups}

    def partitions(self, start: dict, end: dict) -> Sequence[Group]:
        return [Group(number) for number in range(start["groups"] + 1, end["groups"] + 1)]

    def read(self, partition: Group) -> Iterator[pa.RecordBatch]:
        rows = self._logged(partition.number)
        yield pa.RecordBatch.from_pylist([row | {"path": f"{self.folder.rstrip('/')}/{row['name']}"} for row in rows], _ARRIVAL)


class FolderArrivals(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return ARRIVAL

    def streamReader(self, schema) -> ArrivalReader:
        return ArrivalReader(self.options)


def stream_arrivals(spark: SparkSession, folder: str, log: str, per_trigger: int = 10_000) -> DataFrame:
    """``(path, name, length, modified)`` of every file under ``folder``, each once, at
    most ``per_trigger`` in a micro-batch. ``name`` is relative to the folder. ``log`` is a
    folder that belongs to the reading query, as its checkpoint does."""
    spark.dataSource.register(FolderArrivals)
    return spark.readStream.format(FORMAT).options(path=folder, log=log, per_trigger=per_trigger).load()
