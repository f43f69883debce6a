"""Per-partition writers: hand each partition's rows to a caller's writer.

``write_partitions`` is a Spark data source. It calls the caller's ``open_writer``
once per partition (one connection per partition, not per row), feeds it the rows,
and closes it; what ``close`` returns goes back to the driver, where ``commit`` gets
the receipts of all partitions once, after all have ended well. Tasks can run twice,
after a failure or side by side, but only one attempt's receipt counts. A store that
shows only committed receipts therefore holds every row exactly once.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from plover.session import ship_package


@dataclass
class Receipt(WriterCommitMessage):
    """What a partition's writer returned when it was closed."""

    value: object


class _PartitionWriter(DataSourceWriter):
    def __init__(self, open_writer: Callable[[int], object], commit: Callable[[list], None] | None):
        self.open_writer, self.publish = open_writer, commit

    def write(self, iterator: Iterator[Row]) -> Receipt:
        writer = self.open_writer(TaskContext.get().partitionId())
        try:
            for row in iterator:
                writer.write(row)
            return Receipt(writer.close())
        except BaseException:
            abort = getattr(writer, "abort", None)
            if abort:
                abort()
            raise

    def commit(self, messages: list[Receipt | None]) -> None:
        if self.publish:
            self.publish([m.value for m in messages if m is not None])


def write_partitions(df: DataFrame, open_writer: Callable[[int], object],
                     commit: Callable[[list], None] | None = None) -> None:
    """Run ``open_writer(pid)`` once per partition and pass it that partition's rows.

    The writer needs ``write(row)`` and ``close()``, and may have ``abort()`` for a
    failed attempt. ``commit`` gets the list of what the ``close`` calls returned.
    """
    spark = df.sparkSession
    ship_package(spark)
    source = f"partition-writer-{uuid.uuid4().hex}"

    class PartitionWriters(DataSource):
        @classmethod
        def name(cls) -> str:
            return source

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return _PartitionWriter(open_writer, commit)

    spark.dataSource.register(PartitionWriters)
    df.write.format(source).mode("append").save()


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (local, HDFS, S3, GCS) and its path there."""
    if ":" in folder.split("/")[0]:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


class FolderStore:
    """An external store made of JSON-lines files in a folder that all executors reach.

    Every attempt of a task writes a file of its own. ``commit`` writes the list of
    the files that count; until then the store shows what it held before. Each
    commit adds to the store.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, pid: int) -> "_JsonLines":
        return _JsonLines(self.folder, f"part-{pid:05d}-{uuid.uuid4().hex}.jsonl")

    def commit(self, names: list[str]) -> None:
        system, path = file_system(self.folder)
        system.create_dir(path, recursive=True)
        listed = f"{path}/files-{uuid.uuid4().hex}.json"
        # Readers look for this ending, so they never see half a list.
        with system.open_output_stream(f"{listed}.tmp") as out:
            out.write(json.dumps(names).encode())
        system.move(f"{listed}.tmp", listed)

    def files(self) -> list[str]:
        """The committed files."""
        system, path = file_system(self.folder)
        names = []
        for info in system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
            if info.base_name.startswith("files-") and info.base_name.endswith(".json"):
                with system.open_input_stream(info.path) as text:
                    names += json.loads(text.read())
        return [f"{self.folder}/{name}" for name in sorted(names)]


class _JsonLines:
    def __init__(self, folder: str, name: str):
        self.system, path = file_system(folder)
        self.system.create_dir(path, recursive=True)
        self.name, self.path = name, f"{path}/{name}"
        self.out = self.system.open_output_stream(self.path, compression=None)

    def write(self, row: Row) -> None:
        self.out.write((json.dumps(row.asDict(), default=_encode, ensure_ascii=False) + "\n").encode())

    def close(self) -> str:
        self.out.close()
        return self.name

    def abort(self) -> None:
        self.out.close()
        self.system.delete_file(self.path)


def _encode(value):
    # Rows hand timestamps over as naive local-time datetimes; store the UTC
    # instant with an explicit offset so any reader gets the same instant.
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    raise TypeError(f"cannot store {type(value).__name__}")
