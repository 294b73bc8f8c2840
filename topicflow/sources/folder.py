"""A folder of files as a stream that delivers every file, empty ones included.

Spark's own file sources skip files without content. This one lists the folder, and keeps
numbered lists of the files it found new; a stream's offset is the number of such lists.
So a restart reads the same files again for a batch that had not finished, and no others.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from topicflow.schemas import BINARY_FILE_SCHEMA
from topicflow.sources.files import load_file, open_store, save_file

#: A task reads files until they have so many bytes together.
TASK_BYTES = 64 << 20
#: What opening a file costs, in bytes that could be read instead.
OPEN_BYTES = 256 << 10
#: Files are handed over together until they have so many bytes.
BATCH_BYTES = 8 << 20
BATCH_TYPE = pa.schema([("path", pa.string()), ("modificationTime", pa.timestamp("us", "UTC")), ("length", pa.int64()), ("content", pa.binary())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(BATCH_TYPE.names, map(list, zip(*rows)))), BATCH_TYPE)


@dataclass
class Files(InputPartition):
    """Files that one task reads: name and modification time in microseconds."""

    found: list


class FolderReader(DataSourceStreamReader):
    def __init__(self, folder: str, lists: str) -> None:
        self.folder, self.lists = folder.rstrip("/"), lists.rstrip("/")
        self.known: set[str] = set()
        self.count = 0

    def _list(self, number: int) -> list:
        store, root = open_store(self.lists)
        return json.loads(load_file(store, f"{root}/{number}.json"))

    def _catch_up(self) -> None:
        """Take in the lists that earlier runs wrote."""
        store, root = open_store(self.lists)
        while load_file(store, f"{root}/{self.count + 1}.json") is not None:
            self.count += 1
            self.known.update(name for name, *_ in self._list(self.count))

    def initialOffset(self) -> dict:
        return {"lists": 0}

    def latestOffset(self) -> dict:
        self._catch_up()
        store, root = open_store(self.folder)
        present = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
        found = [
            (f.base_name, f.mtime_ns // 1000, f.size)
            for f in present
            if f.is_file and f.base_name[0] not in "._" and f.base_name not in self.known
        ]
        if found:
            lists, at = open_store(self.lists)
            lists.create_dir(at, recursive=True)
            save_file(lists, at, f"{self.count + 1}.json", json.dumps(sorted(found, key=lambda f: f[1])).encode())
            self._catch_up()
        return {"lists": self.count}

    def partitions(self, start: dict, end: dict) -> list[Files]:
        tasks, size = [], TASK_BYTES
        for number in range(start["lists"] + 1, end["lists"] + 1):
            for name, modified, length in self._list(number):
                if size >= TASK_BYTES:
                    tasks.append(Files([]))
                    size = 0
                tasks[-1].found.append((name, modified))
                size += length + OPEN_BYTES
        return tasks

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, root = open_store(self.folder)
        rows, size = [], 0
        for name, modified in partition.found:
            content = load_file(store, f"{root}/{name}")
            if content is None:
                raise FileNotFoundError(f"{self.folder}/{name} was listed but is gone")
            rows.append((f"{self.folder}/{name}", modified, len(content), content))
            size += len(content)
            if size >= BATCH_BYTES:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)


class FolderSource(DataSource):
    """Options: `path`, the folder to watch, and `lists`, where the lists of found files are kept."""

    @classmethod
    def name(cls) -> str:
        return "whole_files"

    def schema(self):
        return BINARY_FILE_SCHEMA

    def streamReader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"], self.options["lists"])


def register(spark: SparkSession) -> None:
    """Make the source known to a session."""
    spark.dataSource.register(FolderSource)
