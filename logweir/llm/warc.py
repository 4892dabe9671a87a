"""Parse and format WARC records (ISO 28500), and read and write WARC archives with Spark.

A *WARC DataFrame* has one row per record, with the record's bytes in the binary column ``record``.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring
from pyspark.sql.pandas.types import from_arrow_schema

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]{1,10})\s*$", re.I | re.M)
_BATCH_BYTES = 2**22
_ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "position": pa.int64(), "record": pa.binary()}
)


class Message(NamedTuple):
    """A parsed WARC record or HTTP response: a start line, header fields and a body.

    ``fields`` preserves the original order, case and duplicates of the headers; ``values`` maps
    each lowercase header name to its first value.
    """

    first_line: str
    fields: list[tuple[str, str]]
    values: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header, *body = _BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = header.decode(errors="replace").split("\n")
        fields = []
        for line in lines:
            if fields and line.startswith((" ", "\t")):
                fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
            else:
                name, _, value = line.partition(":")
                fields.append((name.strip(), value.strip()))
        values = {name.lower(): value for name, value in reversed(fields)}
        return cls(first_line.strip(), fields, values, b"".join(body))


def parse_record(data: bytes) -> Message:
    """Parse a WARC record with its content block as the body. Raise ``ValueError`` if malformed."""
    record = Message.parse(data)
    if not record.first_line.startswith("WARC/"):
        raise ValueError("not a WARC record")
    length = record.values.get("content-length", "")
    if not re.fullmatch("[0-9]{1,10}", length):
        raise ValueError("no valid Content-Length")
    if int(length) > len(record.body):
        raise ValueError("the block is cut off")
    return record._replace(body=record.body[: int(length)])


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting None fields and percent-encoding line breaks in headers."""
    raw_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in raw_lines)
    header = "\r\n".join(("WARC/1.1", *lines, f"Content-Length: {len(block)}"))
    return b"".join((header.encode(), RECORD_END, block, RECORD_END))


def digest(data: bytes) -> str:
    """Compute a digest in the conventional WARC format: Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(declared: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a labelled Base32 or hex digest; None if missing or unsupported."""
    algorithm, _, value = (declared or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, each with its ``path`` and ``position``.

    A task holds one raw file in memory, which must be under 2 GB, and decompresses it record by
    record. Malformed sections are also emitted as rows, which :func:`parse_record` rejects. A
    truncated or corrupt gzip stream ends its file with a null record.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file_path.as_py(), position, record)
            for batch in batches
            for file_path, content in zip(batch["path"], batch["content"])
            for position, record in enumerate(_iter_records(content.as_py()))
        )
        return record_batches(rows, _ARCHIVE_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(extract_records, from_arrow_schema(_ARCHIVE_SCHEMA))


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null records to a new directory, as one archive per partition."""
    # The text sink writes bytes unchanged and restores each record's 4-byte terminator via lineSep.
    content = substring("record", 1, F.length("record") - len(RECORD_END)).cast(
        "string"
    )
    lines = records.where("record IS NOT NULL").select(content)
    lines.write.text(path, compression=compression, lineSep=RECORD_END.decode())


def record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow batches of a few megabytes. The last column must hold the record."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row[-1] or b"") + 256
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream = io.BytesIO(content)
    try:
        yield from _split_records(
            gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    lines = []
    while line := stream.readline():
        if lines and line.startswith(b"WARC/"):
            yield b"".join(lines)
            lines = [line]
        elif line.strip():
            lines.append(line)
        elif lines:
            header, lines = b"".join((*lines, line)), []
            length_match = header.startswith(b"WARC/") and _CONTENT_LENGTH.search(
                header
            )
            length = int(length_match[1]) if length_match else 0
            block = stream.read(length)
            yield header + block + RECORD_END * (len(block) == length)
    if lines:
        yield b"".join(lines)
