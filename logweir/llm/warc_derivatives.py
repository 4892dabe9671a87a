"""Derive metadata and plain-text records from the responses in a web archive.

These are the two derivatives that crawls publish as WAT and WET files. Each references its response
in ``WARC-Refers-To``, and the metadata record also references its conversion record. IDs are
derived deterministically from the response, so a retried task or a rerun writes the same bytes.
"""

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from logweir.llm.html_blocks import Page, parse_attributes
from logweir.llm.warc import (
    Message,
    digest,
    digest_matches,
    format_record,
    parse_record,
    record_batches,
)

MAX_DECOMPRESSED_BYTES = 2**28

_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s{0,2}([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\r\n]*)?\r?\n")
_SURROGATE = re.compile("[\ud800-\udfff]")


class Derivative(NamedTuple):
    """One output row: a derived record, or a rejection with its reason in ``problem``."""

    warc_type: str
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


_DERIVATIVE_SCHEMA = pa.schema(
    dict.fromkeys(Derivative._fields, pa.string()) | {"record": pa.binary()}
)


def build_derivatives(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Build a WARC DataFrame of :class:`Derivative` rows without a shuffle, ignoring other columns.

    Each response produces a ``metadata`` record. HTML and plain-text responses also produce a
    possibly empty ``conversion`` record with all visible text, one block per line. Responses are
    not deduplicated, and other record types are skipped. A null or malformed record produces one
    row of type ``rejected``. A digest mismatch, or a payload that cannot be decoded or decompresses
    to more than :data:`MAX_DECOMPRESSED_BYTES`, is reported in ``problem``.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (
            value.as_py() or b"" for batch in batches for value in batch.column(0)
        )
        return record_batches(
            (row for data in sources for row in _derive_records(data)),
            _DERIVATIVE_SCHEMA,
        )

    return records.select(record_column).mapInArrow(
        derive_partition, from_arrow_schema(_DERIVATIVE_SCHEMA)
    )


def _derive_records(data: bytes) -> Iterator[Derivative]:
    try:
        source = parse_record(data)
    except ValueError as error:
        yield Derivative("rejected", problem=str(error))
        return
    if source.values.get("warc-type", "").lower() != "response":
        return
    if not source.values.get("warc-record-id"):
        yield Derivative("rejected", problem="no WARC-Record-ID")
        return
    yield from _Response(source).derivatives()


class _Response:
    """A response record, parsed and validated against its digests."""

    def __init__(self, source: Message):
        self._source = source
        is_http = source.body.startswith(b"HTTP/")
        self._http = Message.parse(source.body) if is_http else None
        content = self._http or source
        self._digests = {
            "block": _check_digest(source.values.get("warc-block-digest"), source.body),
            "payload": _check_digest(
                source.values.get("warc-payload-digest"), content.body
            ),
        }
        mismatches = (
            part for part, result in self._digests.items() if result["valid"] is False
        )
        self._problems = [f"wrong {part} digest" for part in mismatches]
        self._page = self._text = None
        content_type = content.values.get("content-type", "")
        media_type = content_type.partition(";")[0].strip().lower()
        try:
            if media_type == "text/plain":
                self._text = _decode_text(_decode_http_body(content), content_type)
            elif media_type in _HTML_TYPES:
                self._page = Page(
                    _decode_text(_decode_http_body(content), content_type)
                )
                self._text = "\n".join(block.text for block in self._page.blocks)
        except ValueError as error:
            self._problems.append(str(error))

    def derivatives(self) -> Iterator[Derivative]:
        conversion = None
        if self._text is not None:
            conversion = self._record(
                "conversion", "text/plain; charset=utf-8", self._text
            )
        metadata = {
            "warc_headers": self._source.fields,
            "digests": self._digests,
            "http": self._http
            and {"status": self._http.first_line, "headers": self._http.fields},
            "html": self._page and _page_metadata(self._page),
            "conversion": conversion
            and {
                "record_id": conversion.record_id,
                "block_digest": conversion.block_digest,
            },
        }
        content = json.dumps(metadata, separators=(",", ":"))
        yield self._record("metadata", "application/json", content, conversion)
        if conversion:
            yield conversion

    def _record(
        self,
        kind: str,
        content_type: str,
        content: str,
        concurrent_to: Derivative | None = None,
    ) -> Derivative:
        headers = self._source.values
        block = content.encode()
        source_id = headers["warc-record-id"]
        target_uri = headers.get("warc-target-uri")
        block_digest = digest(block)
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id} {block_digest}').urn}>"
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Date": headers.get("warc-date"),
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to and concurrent_to.record_id,
            "WARC-Truncated": (
                headers.get("warc-truncated") if kind == "conversion" else None
            ),
            "WARC-Block-Digest": block_digest,
            "Content-Type": content_type,
        }
        return Derivative(
            kind,
            record_id,
            source_id,
            target_uri,
            block_digest,
            source_payload_digest=self._digests["payload"]["value"],
            problem="; ".join(self._problems) or None,
            record=format_record(fields, block),
        )


def _check_digest(declared: str | None, data: bytes) -> dict:
    """Return the declared digest and its validity, computing a digest if none was declared."""
    return {"value": declared or digest(data), "valid": digest_matches(declared, data)}


def _page_metadata(page: Page) -> dict:
    metas, links = [], []
    for tag, source in page.references:
        attributes = parse_attributes(source)
        if tag == "meta":
            metas.append(attributes)
        elif url := attributes.get("src" if tag == "img" else "href"):
            links.append({"tag": tag, "url": url})
    return {"title": page.title, "metas": metas, "links": links}


def _decode_http_body(response: Message) -> bytes:
    """Decode the body's transfer and content encodings."""
    body = response.body
    if "chunked" in response.values.get("transfer-encoding", "").lower():
        body = _join_chunks(body)
    encoding = response.values.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Servers send deflate both with and without the zlib wrapper.
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                payload = zlib.decompressobj(wbits).decompress(
                    body, MAX_DECOMPRESSED_BYTES + 1
                )
                if len(payload) > MAX_DECOMPRESSED_BYTES:
                    raise ValueError("the payload inflates beyond the limit")
                return payload
    raise ValueError(f"cannot decode the content encoding {encoding}")


def _join_chunks(body: bytes) -> bytes:
    """Decode chunked encoding if present; some crawlers dechunk the body but keep the header."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks else body


def _decode_text(payload: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to the page's declaration, then UTF-8."""
    for source in (content_type, payload[:1024].decode("latin-1")):
        if charset_match := _CHARSET.search(source):
            if charset_match[1].lower() == "utf-8":
                break
            with suppress(LookupError, UnicodeError):
                text = payload.decode(charset_match[1], "replace")
                return _SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)
    return payload.decode("utf-8-sig", "replace")
