"""Parse raw HTTP responses as stored by a crawler. Runs on executors."""

from __future__ import annotations

import codecs
import re
import zlib
from typing import NamedTuple

from trackloom.llm.warc import parse_header_fields

_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_HEADER_END = re.compile(rb"\n\r?\n|\Z")
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*|\r)?\n")
_CHARSET_PARAMETER = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# HTML must declare its charset within this many bytes.
_DECLARATION_BYTES = 1024
# zlib wbits values: auto-detect a gzip or zlib wrapper, or read raw deflate.
_WRAPPED, _BARE = 47, -15
# Guard against decompression bombs: bodies that reach this size raise an error instead of exhausting task memory.
_MAX_INFLATED_BYTES = 256 << 20


class UndecodableBody(ValueError):
    """Raised when the body's content encoding is unsupported or corrupt."""


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Many crawlers decode the body but keep the header, so a body with no chunks is returned unchanged.
    """
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(body[chunk_header.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes) -> bytes:
    for wbits in (_WRAPPED, _BARE):
        try:
            content = zlib.decompressobj(wbits).decompress(body, _MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if len(content) == _MAX_INFLATED_BYTES:
            raise UndecodableBody("body inflates without bound")
        return content
    raise UndecodableBody("damaged content encoding")


class Response(NamedTuple):
    status: int
    fields: list[tuple[str, str]]
    by_name: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, block: bytes) -> Response | None:
        """Parse a WARC record's content block, returning None if it is not an HTTP response."""
        if not (status_match := _STATUS_LINE.match(block)):
            return None
        header_end = _HEADER_END.search(block)
        headers = parse_header_fields(block[: header_end.start()].decode("latin-1"))
        headers_by_name = {name.lower(): value.lower() for name, value in headers}
        return cls(
            int(status_match[1]), headers, headers_by_name, block[header_end.end() :]
        )

    @property
    def media_type(self) -> str:
        """The media type from Content-Type. If missing, a body that starts with ``<`` is assumed to be HTML."""
        declared_type = self.by_name.get("content-type", "").partition(";")[0].strip()
        return declared_type or (
            "text/html" if self.body.lstrip().startswith(b"<") else ""
        )

    def _content(self) -> bytes:
        body = (
            _decode_chunked_body(self.body)
            if "chunked" in self.by_name.get("transfer-encoding", "")
            else self.body
        )
        encoding = self.by_name.get("content-encoding", "")
        if encoding in ("gzip", "x-gzip", "deflate"):
            return _decompress_body(body)
        if encoding not in ("", "identity"):
            raise UndecodableBody(f"unknown content encoding {encoding}")
        return body

    def text(self) -> str:
        """Decode the body using its BOM, Content-Type charset, in-document charset or UTF-8, in that order."""
        content = self._content()
        for bom, charset in _BYTE_ORDER_MARKS.items():
            if content.startswith(bom):
                return content.decode(charset, "replace")
        for charset_source in (
            self.by_name.get("content-type", ""),
            content[:_DECLARATION_BYTES].decode("latin-1"),
        ):
            if charset_match := _CHARSET_PARAMETER.search(charset_source):
                try:
                    return content.decode(charset_match[1], "replace")
                except (LookupError, UnicodeError):
                    continue
        return content.decode(errors="replace")
