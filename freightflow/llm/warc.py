"""Derive metadata and plain-text records from WARC response records.

For every response two records are made that refer to it: a metadata record with
the response's own headers, HTTP status and headers, title and digests as JSON,
and a conversion record with the page's text. Ids are derived from the response's
id, so a rerun gives the same records.

Header fields are kept in a map from name to value. A field that is repeated has
all its values in one string, one per line, since a value has no line breaks.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.llm.dom import INLINE, SILENT

_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
_UNSEEN = re.compile(rf"<!--|<({'|'.join(sorted(SILENT - {'head'}))})\b", re.I)
_INLINE = re.compile(rf"</?(?:{'|'.join(sorted(INLINE - {'wbr'}))})\b[^>]*>", re.I)
_TAGS = re.compile(r"<[/!?a-zA-Z][^>]*>")
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
_NOT_TEXT = re.compile(rb"[\x00-\x08\x0e-\x1a]")
SCHEMA = (
    "struct<type: string, record_id: string, refers_to: string, target_uri: string, date: string, content_type: string, "
    "block_digest: string, source_headers: map<string, string>, content: binary, record: binary>"
)


def sha1(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(block: bytes) -> tuple[str, dict[str, str]]:
    """First line and fields of a header block; folded lines are joined."""
    lines = re.split(r"\r?\n", re.sub(r"\r?\n[ \t]+", " ", block.decode("utf-8", "replace")))
    fields: dict[str, list[str]] = {}
    for name, colon, value in (line.partition(":") for line in lines[1:]):
        if colon:
            fields.setdefault(name.strip(), []).append(value.strip())
    return lines[0], {k: "\n".join(v) for k, v in fields.items()}


def _values(fields: dict[str, str], name: str) -> list[str]:
    """All values of a field, whatever the case of its name."""
    return [x for k, v in fields.items() if k.lower() == name.lower() for x in v.split("\n")]


def _value(fields: dict[str, str], name: str) -> str:
    """The last value of a field, empty if there is none."""
    return (_values(fields, name) or [""])[-1]


def _split(data: bytes) -> tuple[bytes, bytes]:
    parts = re.split(rb"\r?\n\r?\n", data, maxsplit=1)
    return parts[0], parts[1] if len(parts) > 1 else b""


def write_record(kind: str, fields: dict[str, str], content: bytes) -> bytes:
    """One WARC/1.1 record with its length and the blank lines that end it."""
    fields = {"WARC-Type": kind, **fields, "Content-Length": str(len(content))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {x}\r\n" for k, v in fields.items() if v for x in v.split("\n")), "\r\n"]).encode() + content + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], bytes] | None:
    """Headers and content of one record; None if it isn't a WARC record. A length
    that is missing or too large means all there is."""
    head, rest = _split(record)
    version, fields = _headers(head)
    if not version.startswith("WARC/"):
        return None
    length = _value(fields, "Content-Length")
    return fields, rest[: int(length)] if length.isdigit() else rest.removesuffix(b"\r\n\r\n")


def _unchunked(body: bytes) -> bytes:
    """A chunked body in one piece. What doesn't look like a chunk stays as it is,
    and a chunk that is cut off counts as far as it goes."""
    out, at = [], 0
    while head := _CHUNK.match(body, at):
        end = head.end() + int(head[1], 16)
        if end == head.end():
            return b"".join(out)
        out.append(body[head.end() : end])
        at = end + (2 if body[end : end + 2] == b"\r\n" else body[end : end + 1] == b"\n")
    return b"".join([*out, body[at:]])


def _inflated(body: bytes) -> bytes | None:
    """Unpack gzip, zlib or bare deflate data; None if it is none of these. Damaged
    data is unpacked once more byte by byte, so all before the damage is there."""
    zipped, bare = zlib.MAX_WBITS | 32, -zlib.MAX_WBITS
    for form, piece in ((zipped, len(body)), (zipped, 1), (bare, len(body))):
        out, at = [], 0
        try:
            while at < len(body) and (form == zipped or not at):
                member = zlib.decompressobj(form)
                while at < len(body) and not member.eof:
                    out.append(member.decompress(body[at : at + piece]))
                    at += piece
                at = min(at, len(body)) - len(member.unused_data)
            return b"".join(out)
        except zlib.error:
            if piece == 1 and any(out):
                return b"".join(out)
    return None


def _uncoded(body: bytes, codings: list[str]) -> tuple[bytes, str | None]:
    """Undo the codings of a body, the last one first. Crawlers may store a body
    decoded and keep its header, so readable bytes are taken as they are. If a
    coding can't be undone, its name is returned with the bytes that it made."""
    for coding in reversed([c.strip().lower() for value in codings for c in value.split(",")]):
        if coding == "chunked":
            body = _unchunked(body)
        elif coding not in ("", "identity"):
            plain = _inflated(body) if coding in ("gzip", "x-gzip", "deflate") else None
            if plain is None and _NOT_TEXT.search(body):
                return body, coding
            body = body if plain is None else plain
    return body, None


def _decoded(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


class _Ends:
    """Finds where things end in a page. Questions come in page order, so each pattern
    passes over the page once, however often an end is missing."""

    def __init__(self, page: str):
        self.page = page
        self.found: dict[str, re.Match | None] = {}

    def after(self, pattern: str, at: int) -> re.Match | None:
        """The first match that starts at ``at`` or later."""
        last = self.found.get(pattern, ...)
        if last is ... or last is not None and last.start() < at:
            last = self.found[pattern] = re.compile(pattern, re.I).search(self.page, at)
        return last


def _without_unseen(page: str) -> str:
    """The page without comments, scripts and the like; one without an end stays."""
    ends, out, at = _Ends(page), [], 0
    for begin in _UNSEEN.finditer(page):
        if begin.start() < at:
            continue
        if begin[1] is None:
            end = ends.after("-->", begin.end())
        elif end := ends.after(">", begin.end()):
            end = ends.after(rf"</{begin[1].lower()}\s*>", end.end())
        if end:
            out.append(page[at : begin.start()])
            at = end.end()
    return " ".join([*out, page[at:]])


def _replaced(tags: re.Pattern, by: str, page: str) -> str:
    """Replace tags. Behind the last ``>`` there are none, and no search needs to go there."""
    end = page.rfind(">") + 1
    return tags.sub(by, page[:end]) + page[end:]


def visible_text(page: str) -> str:
    """All text of a page, menus included, with white space made single. Blocks are
    kept apart; inline elements don't split words."""
    return " ".join(html.unescape(_replaced(_TAGS, " ", _replaced(_INLINE, "", _without_unseen(page)))).split())


def title_of(page: str) -> str | None:
    """The content of the first title element."""
    ends = _Ends(page)
    begin = ends.after("<title", 0)
    begin = begin and ends.after(">", begin.end())
    end = begin and ends.after("</title>", begin.end())
    return " ".join(page[begin.end() : end.start()].split()) if end else None


def derive(record: bytes | None) -> list[dict]:
    """The two records derived from a response; none from anything else.

    Title and text come from the page without chunks and compression (gzip and
    deflate). A page in another coding, such as br, has neither, and its metadata
    name the coding as ``not_decoded``. The payload's length and digest are those
    of the body without chunks, still compressed.
    """
    read = read_record(record or b"")
    if read is None or _value(read[0], "WARC-Type").lower() != "response":
        return []
    fields, content = read
    head, body = _split(content)
    status, http = _headers(head)
    kind = _value(http, "Content-Type")
    payload, unknown = _uncoded(body, _values(http, "Transfer-Encoding"))
    if unknown is None:
        plain, unknown = _uncoded(payload, _values(http, "Content-Encoding"))
    page = _decoded(plain, kind) if unknown is None else ""
    if "html" in kind or not kind:
        text = visible_text(page)
    else:
        text = page if kind.startswith("text/") else ""
    digest = sha1(payload)
    about = {
        "warc": fields, "http_status": status, "http": http, "title": title_of(page),
        "payload_digest": digest, "payload_length": len(payload),
        # Some crawlers take the digest with the chunks.
        "payload_intact": (given := _value(fields, "WARC-Payload-Digest")) in ("", digest) or given == sha1(body),
    }
    if unknown is not None:
        about["not_decoded"] = unknown
    source, out = _value(fields, "WARC-Record-ID"), []
    for made, mime, data in (
        ("metadata", "application/json", json.dumps(about, ensure_ascii=False, sort_keys=True).encode()),
        ("conversion", "text/plain; charset=utf-8", text.encode()),
    ):
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {sha1(content)} {made}')}>"
        own = {
            "WARC-Record-ID": name, "WARC-Refers-To": source, "WARC-Target-URI": _value(fields, "WARC-Target-URI"),
            "WARC-Date": _value(fields, "WARC-Date"), "Content-Type": mime, "WARC-Block-Digest": sha1(data),
        }
        out.append({
            "type": made, "record_id": name, "refers_to": source, "target_uri": own["WARC-Target-URI"], "date": own["WARC-Date"], "content_type": mime,
            "block_digest": own["WARC-Block-Digest"], "source_headers": list(fields.items()), "content": data, "record": write_record(made, own, data),
        })
    return out


def derive_records(df: DataFrame, record: str = "record") -> DataFrame:
    """One row per derived record, with ``df``'s other columns and those of ``SCHEMA``.

    ``record`` holds one whole WARC record per row. Two records come from each
    response: ``metadata`` and ``conversion``. Null, broken and other records give
    none, and repeated rows give repeated records with equal ids. Columns of ``df``
    that are named like a derived one are replaced.
    """
    kinds = pa.struct([
        *((c, pa.string()) for c in ("type", "record_id", "refers_to", "target_uri", "date", "content_type", "block_digest")),
        ("source_headers", pa.map_(pa.string(), pa.string())), ("content", pa.binary()), ("record", pa.binary()),
    ])

    @F.arrow_udf(f"array<{SCHEMA}>")
    def derived(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in column:
            yield pa.array([derive(x.as_py()) for x in batch], pa.list_(kinds))

    new = [f.name for f in kinds]
    kept = [c for c in df.columns if c not in new]
    return df.select(*kept, F.explode(derived(F.col(record))).alias("_derived")).select(*kept, "_derived.*")
