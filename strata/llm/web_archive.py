"""Derive metadata and plain-text conversion records from WARC response records.

Each HTML response gives two records that refer to it: ``metadata`` (title, language, links, the
source's HTTP headers) and ``conversion`` (the visible text). Both keep the identifier, target URI
and date of the response and carry digests of their own blocks and of the source payload. Where the source
states its payload's digest, that one is kept, so that records can be matched whatever its algorithm.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = "source_id string, record_type string, record_id string, refers_to string, target_uri string, date string, content_type string, payload_digest string, block_digest string, content_length long, source_headers map<string,string>, block string, record string"

_KINDS = pa.schema(
    [(n, pa.string()) for n in ("source_id", "record_type", "record_id", "refers_to", "target_uri", "date", "content_type", "payload_digest", "block_digest")]
    + [("content_length", pa.int64()), ("source_headers", pa.map_(pa.string(), pa.string())), ("block", pa.string()), ("record", pa.string())]
)

# What is never closed reaches to the end of the page, so that no part of a page is searched twice.
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*(?:>|\Z)(.*?)(?:</title\s*>|\Z)", re.S | re.I)
_PAGE_TAG = re.compile(r"<html\b[^>]*", re.I)
_LANG = re.compile(r"""\blang\s*=\s*["']?([\w-]+)""", re.I)
_LINK_TAG = re.compile(r"<a\b[^>]*", re.I)
_LINK = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|main|title|head|body|blockquote|pre|hr|dt|dd)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*(?:>|\Z)")
_CONTROL = re.compile(r"[\x00-\x1F\x7F]+")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")


def digest(data: bytes) -> str:
    """A labelled digest as WARC headers carry it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: str) -> tuple[dict[str, str], str]:
    """HTTP headers (names lower-cased, repeated ones joined by commas) and body of a response.

    A block that does not start with an HTTP status line is all body.
    """
    if not block.startswith("HTTP/"):
        return {}, block
    head, gap, body = block.partition("\r\n\r\n")
    if not gap:
        head, _, body = block.partition("\n\n")
    headers: dict[str, str] = {}
    for line in re.split(r"\r?\n", head)[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return headers, body


def visible_text(page: str) -> str:
    """Text of an HTML page as a reader sees it, one line per block element."""
    text = _TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub(" ", page)))
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(text))).strip()


def _metadata(page: str, uri: str, headers: dict[str, str]) -> str:
    """Metadata as ``application/warc-fields``, one ``name: value`` line each."""
    clean = lambda s: " ".join(html.unescape(s).split())
    fields = []
    if title := _TITLE.search(page):
        fields.append(("title", clean(_TAG.sub("", title[1]))))
    if (tag := _PAGE_TAG.search(page)) and (lang := _LANG.search(tag[0])):
        fields.append(("language", lang[1].lower()))
    fields += [(f"http-{name}", clean(value)) for name, value in headers.items()]
    for tag in _LINK_TAG.finditer(_UNSEEN.sub(" ", page)):
        if not (link := _LINK.search(tag[0])):
            continue
        target = html.unescape(next(g for g in link.groups() if g is not None)).strip()
        try:
            target = urljoin(uri, target)
        except ValueError:  # not a URL at all: kept as written
            pass
        fields.append(("outlink", clean(target)))
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def _record(kind: str, source: tuple, content_type: str, payload: str, headers: dict[str, str], block: str) -> tuple:
    source_id, uri, date = source
    data = block.encode("utf-8", "surrogatepass")
    own = f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((kind, *source, payload))).urn}>"
    lines = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", source_id), ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Source-Payload-Digest", payload), ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type), ("Content-Length", str(len(data)))]
    head = "WARC/1.1\r\n" + "".join(f"{n}: {_CONTROL.sub(' ', v)}\r\n" for n, v in lines if v is not None)
    return (source_id, kind, own, source_id, uri, date, content_type, payload, digest(data), len(data), list(headers.items()), block, f"{head}\r\n{block}\r\n\r\n")


def derive_records(responses: DataFrame, id_col: str = "record_id", uri_col: str = "target_uri", date_col: str = "date", block_col: str = "block", digest_col: str | None = None) -> DataFrame:
    """The metadata and the conversion record of every response.

    ``block`` of the input is the HTTP response as text, headers and body; ``digest_col`` names the column
    with the payload digests that the sources state, for want of which they are computed. Derived
    identifiers follow from the source's identifier, URI, date and payload digest, so a rerun gives the
    same records, and so does a repeated row. A response without a block or without an
    identifier has an empty payload or an empty reference; a null URI or date is left out of the
    record's headers, where control characters become spaces. ``record`` is the whole record, ready to be written to a WARC file.
    """

    def derive(batches):
        for batch in batches:
            rows = []
            for source_id, uri, date, block, stated in zip(*(c.to_pylist() for c in batch.columns)):
                headers, body = split_response(block or "")
                payload = stated or digest(body.encode("utf-8", "surrogatepass"))
                source = (source_id or "", uri, date)
                rows.append(_record("metadata", source, "application/warc-fields", payload, headers, _metadata(body, uri or "", headers)))
                rows.append(_record("conversion", source, "text/plain; charset=utf-8", payload, headers, visible_text(body)))
                if len(rows) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _KINDS)], schema=_KINDS)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _KINDS)], schema=_KINDS)

    columns = [responses[c].cast("string") for c in (id_col, uri_col, date_col, block_col)]
    stated = responses[digest_col].cast("string") if digest_col else F.lit(None).cast("string")
    return responses.select(*columns, stated).mapInArrow(derive, RECORDS)
