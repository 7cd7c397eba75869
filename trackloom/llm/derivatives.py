"""Build crawl derivatives: a metadata record (WAT) and a plain-text record (WET) for each response.

Both reference their response in ``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``. Their ids are derived
from the response, so task retries and reruns produce identical records. Processing is one pass with no shuffle.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.llm.html_pages import (
    BLOCK_ELEMENTS,
    BREAKS,
    parse_attributes,
    plain,
    split_markup,
)
from trackloom.llm.http_responses import Response, UndecodableBody
from trackloom.llm.tasks import map_rows
from trackloom.llm.warc import (
    digest,
    header_field,
    make_header,
    parse_header_fields,
    read_warc,
    write_warc,
)

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_LINK_ATTRIBUTES = {"a": "href", "area": "href", "link": "href", "img": "src"}
_LINE_BREAK_ELEMENTS = BLOCK_ELEMENTS | BREAKS
_TITLE = re.compile(r"<title(?:\s[^<>]*+)?>([^<]*+)", re.IGNORECASE)
_SHA1_BASE32_DIGEST = re.compile(r"sha1:[A-Z2-7]{32}")


def _parse_html(html: str) -> tuple[str, dict]:
    """Extract the visible text (the title, then one line per block element) and a dict of the title and links."""
    parts = iter(split_markup(html))
    lines, links = [[next(parts)]], []
    for _, tag, attributes, text in zip(parts, parts, parts, parts):
        tag = tag.lower()
        if tag in _LINE_BREAK_ELEMENTS:
            if lines[-1]:
                lines.append([])
        elif (
            attributes
            and tag in _LINK_ATTRIBUTES
            and (url := parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]))
        ):
            links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            )
        if text:
            lines[-1].append(text)
    title = plain(title_match[1]) if (title_match := _TITLE.search(html)) else None
    text = "\n".join(filter(None, [title, *(plain("".join(line)) for line in lines)]))
    return text, {"Title": title, "Links": links}


def _describe_payload(response: Response) -> tuple[str | None, dict]:
    """Return a response's text and metadata. The text is None for non-text, undecodable or non-2xx responses."""
    metadata = {
        "HTTP-Response": {"Status": response.status, "Headers": response.fields}
    }
    if not (
        response.media_type in _HTML_TYPES or response.media_type.startswith("text/")
    ):
        return None, metadata
    try:
        text = response.text()
    except UndecodableBody as error:
        return None, {**metadata, "Problem": str(error)}
    if response.media_type in _HTML_TYPES:
        text, metadata["HTML"] = _parse_html(text)
    return text if 200 <= response.status < 300 else None, metadata


def _verify_digest(declared: str | None, data: bytes) -> dict:
    computed = digest(data)
    is_comparable = declared is not None and _SHA1_BASE32_DIGEST.fullmatch(declared)
    return {
        "Stated": declared,
        "Computed": computed,
        "Matches": declared == computed if is_comparable else None,
    }


def _derive_response_records(
    file: str | None, header: str, block: bytes
) -> Iterator[tuple[str, str, bytes]]:
    source_fields = parse_header_fields(header)
    source_headers = {name.lower(): value for name, value in reversed(source_fields)}
    digests = {"Block": _verify_digest(source_headers.get("warc-block-digest"), block)}
    text = None
    payload_metadata = {"Problem": "no HTTP response"}
    if response := Response.parse(block):
        digests["Payload"] = _verify_digest(
            source_headers.get("warc-payload-digest"), response.body
        )
        text, payload_metadata = _describe_payload(response)
    metadata = {
        "Source-File": file,
        "WARC-Headers": source_fields,
        "Digests": digests,
        **payload_metadata,
    }

    id_seed = f"{header}\n{digests['Block']['Computed']}"
    record_ids = {
        record_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_type + id_seed).urn}>"
        for record_type in ("metadata", "conversion")
    }

    def build_record(
        record_type: str, concurrent_type: str | None, content_type: str, content: bytes
    ) -> tuple[str, str, bytes]:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_ids[record_type],
            "WARC-Date": source_headers.get("warc-date"),
            "WARC-Target-URI": source_headers.get("warc-target-uri"),
            "WARC-Refers-To": source_headers.get("warc-record-id"),
            "WARC-Concurrent-To": record_ids.get(concurrent_type),
            "WARC-Source-Block-Digest": source_headers.get("warc-block-digest"),
            "WARC-Source-Payload-Digest": source_headers.get("warc-payload-digest"),
            "WARC-Block-Digest": digest(content),
            "Content-Type": content_type,
        }
        return record_type, make_header(fields, content), content

    metadata_json = json.dumps(metadata, separators=(",", ":")).encode()
    yield build_record(
        "metadata",
        None if text is None else "conversion",
        "application/json",
        metadata_json,
    )
    if text is not None:
        yield build_record(
            "conversion",
            "metadata",
            "text/plain; charset=utf-8",
            text.encode(errors="replace"),
        )


def _derive_partition(responses: Iterator[tuple]) -> Iterator[tuple]:
    for file, header, block in responses:
        yield from _derive_response_records(file, header, block or b"")


def derive_records(records: DataFrame) -> DataFrame:
    """Derive ``(record_type, header, block)`` rows from the response records returned by ``read_warc``.

    Every response produces a ``metadata`` record. Its JSON holds all WARC and HTTP headers in order, the declared
    and computed digests, and the title and links of an HTML page. A successful HTML or other text response also
    produces a ``conversion`` record with all its visible text, even if empty. Both records carry the response's
    date, target URI and declared digests; missing fields are omitted.

    A null block is treated as empty. A block that is not an HTTP response or cannot be decoded produces only
    metadata, with the error in ``Problem``. Duplicate responses produce duplicate records. Other record types, rows
    without a header and extra columns are ignored, and empty input produces no rows.
    """
    responses = records.filter(F.lower(F.trim(header_field("WARC-Type"))) == "response")
    schema = "record_type string, header string, block binary"
    return map_rows(
        responses.select("file", "header", "block"), _derive_partition, schema
    )


def build_derivatives(
    spark: SparkSession, crawl_path: str, output_dir: str
) -> DataFrame:
    """Convert the WARC files at ``crawl_path`` to ``.warc.wat.gz`` and ``.warc.wet.gz`` files in a new ``output_dir``.

    Return the index of written records from :func:`~trackloom.llm.warc.write_warc`.
    """
    suffix = F.when(F.col("record_type") == "metadata", "warc.wat").otherwise(
        "warc.wet"
    )
    return write_warc(
        derive_records(read_warc(spark, crawl_path)), output_dir, suffix=suffix
    )


def describe_derivatives(index: DataFrame) -> DataFrame:
    """Return one row per record in a derivatives index, with its references and digests as columns."""
    fields = {
        "record_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "refers_to": "WARC-Refers-To",
        "concurrent_to": "WARC-Concurrent-To",
        "target_uri": "WARC-Target-URI",
        "warc_date": "WARC-Date",
        "source_payload_digest": "WARC-Source-Payload-Digest",
        "block_digest": "WARC-Block-Digest",
    }
    content_length = header_field("Content-Length").cast("long").alias("content_length")
    header_columns = (
        header_field(field).alias(column) for column, field in fields.items()
    )
    return index.select(*header_columns, content_length, "file", "offset", "length")
