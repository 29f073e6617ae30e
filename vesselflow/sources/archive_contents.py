"""Daily archives held as rows of a table: path and the file's bytes in content.

Columns are found by the header, whatever its letter case and order. Each file is read
as a stream, so its decompressed text is never held whole. A damaged line is set apart
with its number and the rest of the file is read on; a compressed file that can't be read
to its end gives a single line that says so.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.archive_names import ARCHIVE_SUFFIX
from vesselflow.sources.archives import prefer_plain_files

CONTENT_FIELDS = [
    "mmsi", "base_date_time", "longitude", "latitude", "sog", "cog", "heading", "vessel_name", "call_sign", "transceiver",
]
UNREADABLE_FILE, BAD_LINE = "unreadable_file", "bad_line"
CHUNK = 1 << 20


def _opened(path: str, content: pa.Buffer) -> pa.NativeFile:
    reader = pa.BufferReader(content)
    return pa.CompressedInputStream(reader, "zstd") if path.endswith(ARCHIVE_SUFFIX) else reader


def _problem(path: str, content: pa.Buffer | None) -> str | None:
    """Why a file can't be read to its end, else None."""
    if path.endswith(ARCHIVE_SUFFIX) and not (content and content.size):
        return "no bytes"
    try:
        stream = _opened(path, content)
        while stream.read(CHUNK):
            pass
    except OSError as err:
        return str(err)
    return None


def _line_blocks(stream: pa.NativeFile) -> Iterator[list[bytes]]:
    """A stream's lines, without their ends, some at a time."""
    rest = [b""]
    while data := stream.read(CHUNK):
        data = bytes(data)
        if b"\n" in data:
            head, _, tail = data.rpartition(b"\n")
            yield b"".join((*rest, head)).split(b"\n")
            rest = [tail]
        else:
            rest.append(data)
    if last := b"".join(rest):
        yield [last]


def _quoted_fields(line: bytes, count: int) -> list[str] | None:
    """The fields of a line with quotation marks, or None if it is damaged."""
    try:
        fields = next(csv.reader([line.decode()], strict=True))
    except (csv.Error, UnicodeDecodeError):
        return None
    return fields if len(fields) == count else None


def _split_fields(lines: list[bytes], count: int) -> tuple[list[int], pa.Array, list[int]]:
    """The numbers of the intact lines, their fields one after the other, and the numbers of
    the damaged lines: not UTF-8, an unclosed quotation mark or another number of fields."""
    plain, texts, quoted, bad = [], [], [], []
    for i, line in enumerate(lines):
        if b'"' in line:
            fields = _quoted_fields(line, count)
            (bad if fields is None else quoted).append(i if fields is None else (i, fields))
        elif line.count(b",") == count - 1:
            plain.append(i)
            texts.append(line)
        else:
            bad.append(i)
    try:
        split = pc.split_pattern(pa.array(texts, pa.binary()).cast(pa.string()), ",").flatten()
    except pa.ArrowInvalid:  # some line isn't UTF-8
        kept = []
        for i, line in zip(plain, texts):
            try:
                kept.append((i, line.decode()))
            except UnicodeDecodeError:
                bad.append(i)
        plain = [i for i, _ in kept]
        split = pc.split_pattern(pa.array([line for _, line in kept], pa.string()), ",").flatten()
    more = pa.array([field for _, fields in quoted for field in fields], pa.string())
    return [*plain, *(i for i, _ in quoted)], pa.concat_arrays([split, more]), sorted(bad)


def _file_records(path: str, content: pa.Buffer, with_text: bool) -> Iterator[pa.RecordBatch]:
    """A readable file's lines behind its header."""
    names: list[str] = []
    number = 0
    for lines in _line_blocks(_opened(path, content)):
        lines = [line.removesuffix(b"\r") for line in lines]
        first, number = number + 1, number + len(lines)
        if not names:
            header = lines[0].decode("utf-8-sig", "replace")
            names = [name.strip().lower() for name in next(csv.reader([header]), [])] or [""]
            lines, first = lines[1:], first + 1
        numbers = [first + i for i, line in enumerate(lines) if line]
        lines = [line for line in lines if line]
        intact, fields, bad = _split_fields(lines, len(names))
        fields = pc.if_else(pc.equal(fields, ""), None, fields)
        order = [*intact, *bad]
        columns = []
        for name in CONTENT_FIELDS:
            if name in names and intact:
                own = fields.take(pa.array(range(names.index(name), len(fields), len(names)), pa.int64()))
            else:
                own = pa.nulls(len(intact), pa.string())
            columns.append(pa.concat_arrays([own, pa.nulls(len(bad), pa.string())]))
        texts = [lines[i].decode("utf-8", "replace") for i in order] if with_text else [None] * len(order)
        yield pa.RecordBatch.from_arrays([
            pa.array([path] * len(order), pa.string()), pa.array([numbers[i] for i in order], pa.int64()), pa.array(texts, pa.string()),
            pa.array([None] * len(intact) + [BAD_LINE] * len(bad), pa.string()), *columns,
        ], names=["path", "line_number", "line", "problem", *CONTENT_FIELDS])


def archive_content_records(files: DataFrame, with_text: bool = True) -> DataFrame:
    """path, line_number (the header is 1), line (its text, or NULL unless with_text), problem
    and the fields, as text, of every line that isn't empty; an empty or absent field is
    NULL. Of a day's two forms only the plain file is read.

    problem is NULL for intact lines, 'bad_line' for damaged ones, whose fields are NULL, and
    'unreadable_file' for the one row, with number 0, of a compressed file that can't be
    read to its end."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = content.as_buffer()
                if _problem(path, data) is None:
                    yield from _file_records(path, data or pa.py_buffer(b""), with_text)
                else:
                    row = [path, 0, None, UNREADABLE_FILE, *[None] * len(CONTENT_FIELDS)]
                    kinds = [pa.string(), pa.int64(), *[pa.string()] * (len(row) - 2)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([value], kind) for value, kind in zip(row, kinds)], names=["path", "line_number", "line", "problem", *CONTENT_FIELDS])

    chosen = prefer_plain_files(files.withColumnRenamed("path", "file_path")).select("file_path", "content")
    fields = ", ".join(f"{name} string" for name in CONTENT_FIELDS)
    return chosen.mapInArrow(records, f"path string, line_number bigint, line string, problem string, {fields}")


def archive_content_lines(files: DataFrame) -> DataFrame:
    """path and the fields of every intact line (see archive_content_records)."""
    return archive_content_records(files, with_text=False).where("problem IS NULL").select("path", *CONTENT_FIELDS)


def unreadable_contents(files: DataFrame) -> DataFrame:
    """path and problem of each compressed file that can't be read to its end."""

    def problems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column(0).to_pylist()
            found = [(p, why) for p, content in zip(paths, batch.column(1)) if (why := _problem(p, content.as_buffer()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], names=["path", "problem"])

    compressed = files.where(F.col("path").endswith(ARCHIVE_SUFFIX)).select("path", "content")
    return compressed.mapInArrow(problems, "path string, problem string")
