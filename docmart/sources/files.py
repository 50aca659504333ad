"""Write one exact text file per row, which Spark's own text writer cannot.

Files are written by the tasks themselves, through pyarrow's file systems. The folder
must be shared storage that every executor reaches and that can rename folders.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

FORMAT = "exact_text_files"


@dataclass
class Written(WriterCommitMessage):
    """What one task wrote."""

    files: int


class TextFileWriter(DataSourceWriter):
    """Write rows of ``name, text`` into a folder that does not exist yet.

    Tasks fill a work folder, which takes its final name once all are done: readers see
    all files or none. Each file gets its name when it is complete, so a lost task leaves
    no half of one, and one that is run again writes the same files again.
    """

    def __init__(self, path: str):
        system, folder = fs.FileSystem.from_uri(path)
        if system.get_file_info(folder).type != fs.FileType.NotFound:
            raise ValueError(f"folder exists already: {path}")
        self.uri = path
        self.folder = folder.rstrip("/")
        self.work = f"{self.folder}.{uuid.uuid4().hex}"
        system.create_dir(f"{self.work}/complete")
        system.create_dir(f"{self.work}/begun")

    def system(self) -> fs.FileSystem:
        return fs.FileSystem.from_uri(self.uri)[0]

    def write(self, iterator: Iterator[Row]) -> Written:
        system = self.system()
        files = 0
        for name, text in iterator:
            begun = f"{self.work}/begun/{uuid.uuid4().hex}"
            with system.open_output_stream(begun, compression=None) as out:
                out.write(text.encode("utf-8"))
            system.move(begun, f"{self.work}/complete/{name}")
            files += 1
        return Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system = self.system()
        system.move(f"{self.work}/complete", self.folder)
        system.delete_dir(self.work)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self.system().delete_dir(self.work)


class ExactTextFiles(DataSource):
    """Sink for ``name, text`` rows: one UTF-8 file each, with nothing added."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: T.StructType, overwrite: bool) -> TextFileWriter:
        if schema.fieldNames() != ["name", "text"]:
            raise ValueError("expected the columns name and text")
        return TextFileWriter(self.options["path"])


def write_files(texts: DataFrame, path: str) -> None:
    """Write ``name, text`` rows, neither of them null and each name once, to the new folder ``path``."""
    texts.sparkSession.dataSource.register(ExactTextFiles)
    texts.select("name", "text").write.format(FORMAT).mode("append").save(path)


def file_digests(names: DataFrame, path: str) -> DataFrame:
    """``name, bytes, sha256`` of the named files of a folder. Spark's own readers leave
    out empty files, so each is opened by its name; one that is missing fails the job."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            rows = []
            for name in batch["name"]:
                with system.open_input_stream(f"{folder}/{name}", compression=None) as file:
                    content = file.read()
                rows.append((name, len(content), hashlib.sha256(content).hexdigest()))
            yield pd.DataFrame(rows, columns=["name", "bytes", "sha256"])

    return names.select(F.col("name")).mapInPandas(read, "name string, bytes long, sha256 string")
