"""A table store that takes appends whole or not at all: the data source ``append_store``.

A store is a folder on any file system that PyArrow can reach.  Tasks write their
rows, nested values included, to Arrow files of their own.  Only when all tasks are
done does one small file, moved into place in a single step, name the files of the
append.  Readers open the files so named, so an append that breaks off leaves
nothing to see and can be repeated.

Options: ``path``, the folder; and ``append_id``, a name for an append, so that
repeating one that was committed adds nothing.  The store must be registered in a
session before it is used: ``spark.dataSource.register(AppendStore)``.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

COMMITS, FILES = "appends", "files"


@dataclass
class WrittenFile(WriterCommitMessage):
    """The file that a task wrote, if it had rows."""

    name: str | None


@dataclass
class StoredFile(InputPartition):
    name: str


class Folder:
    """A store's folder and what it holds."""

    def __init__(self, path: str):
        # Hadoop writes local paths as file:/folder, PyArrow as file:///folder.
        self.fs, self.root = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))

    def path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))

    def commits(self) -> list[dict]:
        """What was appended, in order of time."""
        found = self.fs.get_file_info(fs.FileSelector(self.path(COMMITS), allow_not_found=True))
        names = sorted((x.mtime_ns, x.path) for x in found if x.path.endswith(".json"))
        return [json.loads(self.fs.open_input_stream(name).readall()) for _, name in names]

    def commit(self, append_id: str, entry: dict) -> None:
        self.fs.create_dir(self.path(COMMITS))
        draft = self.path(COMMITS, f"{uuid.uuid4().hex}.draft")
        with self.fs.open_output_stream(draft) as out:
            out.write(json.dumps(entry).encode())
        self.fs.move(draft, self.path(COMMITS, f"{append_id}.json"))

    def has(self, append_id: str) -> bool:
        return self.fs.get_file_info(self.path(COMMITS, f"{append_id}.json")).type != fs.FileType.NotFound


class StoreWriter(DataSourceArrowWriter):
    def __init__(self, path: str, append_id: str, schema: StructType):
        self.path, self.append_id, self.schema = path, append_id, schema.json()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        folder, name, writer = Folder(self.path), f"{uuid.uuid4().hex}.arrow", None
        folder.fs.create_dir(folder.path(FILES))
        try:
            for batch in iterator:
                if batch.num_rows:
                    writer = writer or pa.ipc.new_stream(folder.fs.open_output_stream(folder.path(FILES, name)), batch.schema)
                    writer.write_batch(batch)
        except BaseException:
            if writer:
                folder.fs.delete_file(folder.path(FILES, name))
            raise
        if writer:
            writer.close()
        return WrittenFile(name if writer else None)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        folder = Folder(self.path)
        names = [message.name for message in messages if message and message.name]
        if folder.has(self.append_id):
            self.abort(messages)
        else:
            folder.commit(self.append_id, {"schema": json.loads(self.schema), "files": names})

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Remove the files that the tasks of this append wrote."""
        folder = Folder(self.path)
        for message in messages:
            if message and message.name:
                folder.fs.delete_file(folder.path(FILES, message.name))


class StoreReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[StoredFile]:
        return [StoredFile(name) for commit in Folder(self.path).commits() for name in commit["files"]] or [StoredFile("")]

    def read(self, partition: StoredFile) -> Iterator[pa.RecordBatch]:
        if partition.name:
            folder = Folder(self.path)
            with folder.fs.open_input_stream(folder.path(FILES, partition.name)) as source:
                yield from pa.ipc.open_stream(source)


class AppendStore(DataSource):
    @classmethod
    def name(cls) -> str:
        return "append_store"

    def schema(self) -> StructType:
        commits = Folder(self.options["path"]).commits()
        if not commits:
            raise FileNotFoundError(f"{self.options['path']} holds no appended rows")
        return StructType.fromJson(commits[0]["schema"])

    def reader(self, schema: StructType) -> StoreReader:
        return StoreReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> StoreWriter:
        if overwrite:
            raise ValueError("an append_store only takes appends")
        return StoreWriter(self.options["path"], self.options.get("append_id", uuid.uuid4().hex), schema)
