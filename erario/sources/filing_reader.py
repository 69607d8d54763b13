"""A Spark data source that reads filings from a landing folder as streams.

Spark's binary-file reader puts a whole file into one row, at most 2 GiB. This source has
one partition for each member of an archive and for each plain file: a task opens the
file, goes to its member and reads that line by line. So a large archive is read by many
tasks, and none holds more than a chunk of lines. Planning reads only the names of the
files and the table of contents at the end of each archive.

Paths may have any scheme that pyarrow can open, such as `hdfs:`, `s3:` or `gs:`.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from erario.sources import archives

#: So many archives are asked for their contents at the same time.
LISTING_THREADS = 32
YEAR_FOLDER = re.compile("[0-9]{4}")


@dataclass
class Filing(InputPartition):
    """A plain file, a member of an archive (by its place there), or an archive that has none."""

    path: str
    year: int
    arrived_us: int
    place: int | None = None
    status: str | None = None


def open_folder(root: str) -> tuple[fs.FileSystem, str, str]:
    """The file system of a folder, its path there, and what Spark writes in front of such paths."""
    if root.startswith("/") or root.startswith("file:"):
        return fs.LocalFileSystem(), "/" + root.removeprefix("file:").strip("/"), "file:"
    system, path = fs.FileSystem.from_uri(root)
    return system, path.rstrip("/"), root.rstrip("/").removesuffix(path.strip("/"))


class FilingReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[Filing]:
        system, base, prefix = open_folder(self.root)
        files = []
        for info in system.get_file_info(fs.FileSelector(base, recursive=True)):
            folder, _, name = info.path.removeprefix(base).strip("/").rpartition("/")
            if info.is_file and folder and "/" not in folder and name.lower().endswith((".zip", ".csv")):
                if not YEAR_FOLDER.fullmatch(folder):
                    raise ValueError(f"filing outside a year folder: {prefix}{info.path}")
                files.append((info, int(folder)))
        if not files:
            raise ValueError(f"there are no filings in the year folders of {self.root}")

        def filings(file: tuple[fs.FileInfo, int]) -> list[Filing]:
            info, year = file
            about = prefix + info.path, year, info.mtime_ns // 1000
            if not info.path.lower().endswith(".zip"):
                return [Filing(*about)]
            with system.open_input_file(info.path) as data:
                status, places = archives.list_archive(data)
            return [Filing(*about, status=status)] if status else [Filing(*about, place=p) for p in places]

        with ThreadPoolExecutor(LISTING_THREADS) as threads:
            return list(chain.from_iterable(threads.map(filings, files)))

    def read(self, partition: Filing) -> Iterator[pa.RecordBatch]:
        system, base, prefix = open_folder(self.root)
        about = partition.path, partition.year, partition.arrived_us
        if partition.status:
            yield from archives.in_batches(iter([archives.status_row(*about, partition.status)]))
            return
        with io.BufferedReader(system.open_input_file(partition.path.removeprefix(prefix))) as data:
            if partition.place is None:
                rows = archives.plain_rows(*about, data)
            else:
                rows = archives.member_rows(*about, data, partition.place)
            yield from archives.in_batches(rows)


class FilingSource(DataSource):
    """`spark.read.format("filings").load(root)`, once registered."""

    @classmethod
    def name(cls) -> str:
        return "filings"

    def schema(self) -> str:
        return archives.MEMBERS_DDL

    def reader(self, schema) -> DataSourceReader:
        return FilingReader(self.options["path"])


def read_filings(spark: SparkSession, root: str) -> DataFrame:
    """The filings in the year folders of a landing root: their lines in chunks, as
    `landing.expanded` gives them. A root without filings is an error."""
    spark.dataSource.register(FilingSource)
    return spark.read.format("filings").load(root)


# Ship this module's code with the task, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
