"""Landing files to text lines inside Spark tasks.

Spark has no ZIP codec, so a small Python function run through `mapInArrow` opens
the files: a task decodes its plain CSV files and every `.csv` member of its archives
as ISO-8859-1 and yields their lines in chunks of bounded size, each with the filing's
header line. Each file is read once, whatever its kind. Nothing is extracted to disk
and nothing passes the driver. Splitting the lines into fields happens afterwards, in
the JVM.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle

from erario.schema import FILING_CHARSET, HEADER_LINE_NO

# Status markers for archive-level outcomes (member NULL, lines NULL).
UNREADABLE = "unreadable"
EMPTY = "empty"
NO_CSV = "no_csv"

MEMBERS_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("year", pa.int32()),
        ("arrived_us", pa.int64()),
        ("status", pa.string()),
        ("offset", pa.int32()),
        ("header", pa.string()),
        ("lines", pa.list_(pa.string())),
    ]
)
MEMBERS_DDL = (
    "path string, member string, year int, arrived_us bigint, status string, offset int, "
    "header string, lines array<string>"
)
# A row holds at most this many lines of a member, and a batch is flushed once it holds as many.
CHUNK_LINES = 10_000
# The end record alone: an archive without members.
NO_MEMBERS = b"PK\5\6" + bytes(18)
# What the reader raises for damaged, truncated, encrypted or unsupported archives and members.
DAMAGED = (
    zipfile.BadZipFile, zlib.error, RuntimeError, NotImplementedError, OSError, ValueError, EOFError,
)


def _text(line: bytes) -> str:
    """A line as text, without its LF and a CR just before it."""
    text = line.decode(FILING_CHARSET)
    return text.removesuffix("\n").removesuffix("\r") if text.endswith("\n") else text.removesuffix("\r")


def _chunks(data: IO[bytes]) -> Iterator[tuple]:
    """(offset, header, lines) of a filing, `CHUNK_LINES` lines at a time."""
    offset, header = 0, None
    while lines := [_text(line) for line in islice(data, CHUNK_LINES)]:
        if offset == 0 and len(lines) >= HEADER_LINE_NO:
            header = lines[HEADER_LINE_NO - 1]
        yield offset, header, lines
        offset += len(lines)
    if offset == 0:
        yield 0, None, []


def _member_chunks(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[tuple]:
    """The chunks of a member, which is read through once before: a damaged one gives
    an error here and not after some of its lines are out.
    """
    with archive.open(info) as data:
        while data.read(1 << 20):
            pass
    with archive.open(info) as data:
        yield from _chunks(data)


def status_row(path: str, year, arrived_us, status: str) -> tuple:
    return (path, None, year, arrived_us, status, None, None, None)


def list_archive(file: IO[bytes]) -> tuple[str | None, list[int]]:
    """What is wrong with an archive as a whole, or else the places of its CSV members."""
    # The reader looks for a second record before the end record, which not all files allow.
    if file.seek(0, io.SEEK_END) == len(NO_MEMBERS):
        file.seek(0)
        return (EMPTY if file.read() == NO_MEMBERS else UNREADABLE), []
    try:
        members = [(i, m) for i, m in enumerate(zipfile.ZipFile(file).infolist()) if not m.is_dir()]
    except DAMAGED:
        return UNREADABLE, []
    if not members:
        return EMPTY, []
    csvs = [i for i, m in members if m.filename.lower().endswith(".csv")]
    return (None, csvs) if csvs else (NO_CSV, [])


def member_rows(path: str, year, arrived_us, file: IO[bytes], place: int) -> Iterator[tuple]:
    """The rows of one CSV member, read as a stream; a damaged one gives a status row."""
    try:
        archive = zipfile.ZipFile(file)
        info = archive.infolist()[place]
        for chunk in _member_chunks(archive, info):
            yield (path, info.filename, year, arrived_us, None, *chunk)
    except DAMAGED:
        yield status_row(path, year, arrived_us, UNREADABLE)


def _archive_rows(path: str, year, arrived_us, content: bytes) -> Iterator[tuple]:
    status, places = list_archive(io.BytesIO(content))
    if status:
        yield status_row(path, year, arrived_us, status)
    for place in places:
        yield from member_rows(path, year, arrived_us, io.BytesIO(content), place)


def plain_rows(path: str, year, arrived_us, file: IO[bytes]) -> Iterator[tuple]:
    """The rows of a plain CSV file."""
    for chunk in _chunks(file):
        yield (path, None, year, arrived_us, None, *chunk)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    cols = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), type=f.type) for c, f in zip(cols, MEMBERS_SCHEMA)], schema=MEMBERS_SCHEMA
    )


def _file_rows(path: str, kind: str, year, arrived_us, content: bytes) -> Iterator[tuple]:
    if kind == "zip":
        yield from _archive_rows(path, year, arrived_us, content)
    else:
        yield from plain_rows(path, year, arrived_us, io.BytesIO(content))


def expand_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (path, kind, year, arrived_us, content) files -> rows of their filings."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            paths, kinds, years = (batch.column(c) for c in ("path", "kind", "year"))
            arrivals, contents = batch.column("arrived_us"), batch.column("content")
            for i in range(batch.num_rows):
                yield from _file_rows(
                    paths[i].as_py(), kinds[i].as_py(), years[i].as_py(), arrivals[i].as_py(),
                    contents[i].as_py() or b"",
                )

    return in_batches(rows())


def in_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about `CHUNK_LINES` lines."""
    pending: list[tuple] = []
    pending_lines = 0
    for row in rows:
        pending.append(row)
        pending_lines += len(row[-1] or ())
        if pending_lines >= CHUNK_LINES:
            yield _batch(pending)
            pending, pending_lines = [], 0
    if pending:
        yield _batch(pending)


# Ship this module's code with the task, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
