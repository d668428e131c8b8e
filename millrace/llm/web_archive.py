"""Derivative records of archived web responses.

Each WARC response record gives a ``metadata`` record with what is known about the source (HTTP status
and headers, title size, digests) and, if its payload is text, a ``conversion`` record with the plain
text. Both name their source by ``WARC-Refers-To`` with its address and date, and carry digests of
their own blocks. Record ids follow from the source's id, so a repeated task or run writes the same
records, and a repeated source gives repeated derivatives.

A null value, a record of another type or bytes that are no WARC record give no derivatives. An empty
page gives an empty conversion record, and a payload in a coding that can't be undone gives metadata alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.files import open_folder
from millrace.llm.main_text import page_blocks

DERIVED = ("record_type string, record_id string, refers_to string, target_uri string, warc_date string, http_status int, "
           "content_type string, source_digest string, block_digest string, content_length long, record binary")
Headers = list[tuple[str, str]]


def digest(block: bytes) -> str:
    """SHA-1 in base 32, the customary form in web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def parse_headers(head: bytes) -> tuple[str, Headers]:
    """First line and the named fields that follow; a line that begins with white space goes on with the last one."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines() or [""]
    return first, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines) if name.strip()]


def field(headers: Headers, name: str) -> str | None:
    return next((value for own, value in headers if own.lower() == name.lower()), None)


def split_record(record: bytes) -> tuple[Headers, bytes] | None:
    """Header fields and block of a WARC record, or None if it is not one."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    first, headers = parse_headers(head)
    if not gap or not first.startswith("WARC/"):
        return None
    length = field(headers, "Content-Length") or ""
    return headers, rest[:int(length)] if re.fullmatch("[0-9]+", length) else rest.removesuffix(b"\r\n\r\n")


def build_record(kind: str, record_id: str, fields: Headers, content_type: str, block: bytes) -> bytes:
    own = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), *fields, ("WARC-Block-Digest", digest(block)),
           ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in own).encode() + b"\r\n" + block + b"\r\n\r\n"


def _unchunk(body: bytes) -> bytes:
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
        if not (length := int(size[1], 16)):
            break
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts or at else body


def _inflate(body: bytes, window: int) -> bytes:
    """All members of a compressed body, one after the other; one that is cut short gives what it has."""
    parts = []
    while body:
        unpack = zlib.decompressobj(window)
        try:
            parts.append(unpack.decompress(body) + unpack.flush())
        except zlib.error:
            if not parts:
                raise
            break  # padding after the last member
        body = unpack.unused_data
    return b"".join(parts)


def _is_text(body: bytes) -> bool:
    try:
        return "\0" not in body.decode()
    except UnicodeDecodeError:
        return False


def decode_payload(headers: Headers, body: bytes) -> bytes | None:
    """The payload without its transfer and content codings, or None if one of them is unknown or broken."""
    if (field(headers, "Transfer-Encoding") or "").lower() == "chunked":
        body = _unchunk(body)
    for coding in reversed((field(headers, "Content-Encoding") or "").lower().split(",")):
        coding = coding.strip()
        if coding in ("", "identity") or not body:
            continue
        if coding in ("gzip", "x-gzip"):
            windows = [31]
            if not body.startswith(b"\x1f\x8b") and _is_text(body):
                continue  # the header is wrong now and then: the payload stands as it is
        elif coding == "deflate":
            windows = [15, -15]  # with and without the header that the name stands for
        else:
            return None
        for window in windows:
            try:
                body = _inflate(body, window)
                break
            except zlib.error:
                continue
        else:
            return None
    return body


def payload_text(headers: Headers, body: bytes) -> str | None:
    """The payload as text in its declared character set, or None if it can't be decoded."""
    plain = decode_payload(headers, body)
    if plain is None:
        return None
    declared = re.search(r"charset=[\"']?([\w.:-]+)", field(headers, "Content-Type") or "", re.I)
    declared = declared or re.search(r"<meta[^>]{0,200}charset=[\"']?([\w.:-]+)", plain[:4096].decode("latin-1"), re.I)
    try:
        return plain.decode(declared[1] if declared else "utf-8", "replace")
    except LookupError:
        return plain.decode("utf-8", "replace")


def derive_records(record: bytes) -> list[dict]:
    """The derivative records of one response record."""
    found = split_record(record)
    if not found or (field(found[0], "WARC-Type") or "").lower() != "response":
        return []
    source, block = found
    head, _, body = block.partition(b"\r\n\r\n")
    status, http = parse_headers(head)
    code = re.match(r"HTTP/\S+ +([0-9]{3})", status)
    source_id = (field(source, "WARC-Record-ID") or digest(record)).strip("<>")
    uri, date = field(source, "WARC-Target-URI") or "", field(source, "WARC-Date") or ""
    payload_digest = field(source, "WARC-Payload-Digest") or digest(body)
    kind = (field(http, "Content-Type") or "text/html").partition(";")[0].strip().lower()
    linked = [("WARC-Date", date), ("WARC-Target-URI", uri), ("WARC-Refers-To", f"<{source_id}>"),
              ("WARC-Refers-To-Target-URI", uri), ("WARC-Refers-To-Date", date)]
    ids = {name: uuid.uuid5(uuid.NAMESPACE_URL, f"{source_id}#{name}").urn for name in ("metadata", "conversion")}
    notes = [("http-status-line", status), *((f"http-header-{name.lower()}", value) for name, value in http),
             ("source-payload-digest", payload_digest), ("source-payload-length", str(len(body)))]
    if block_digest := field(source, "WARC-Block-Digest"):
        notes.append(("source-block-digest", block_digest))
    blocks = {}
    if kind.startswith("text/") or kind == "application/xhtml+xml":
        text = payload_text(http, body)
        if text is not None:
            if "html" in kind:
                text = "\n".join(part.text for part in page_blocks(text))
            blocks["conversion"] = ("text/plain; charset=utf-8", text.encode())
            notes.append(("conversion-record", f"<{ids['conversion']}>"))
    blocks["metadata"] = ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in notes).encode())
    return [{"record_type": name, "record_id": ids[name], "refers_to": source_id, "target_uri": uri, "warc_date": date,
             "http_status": int(code[1]) if code else None, "content_type": content_type, "source_digest": payload_digest,
             "block_digest": digest(own), "content_length": len(own),
             "record": build_record(name, ids[name], linked, content_type, own)}
            for name, (content_type, own) in sorted(blocks.items(), reverse=True)]


def build_derivatives(df: DataFrame, record: str = "record") -> DataFrame:
    """The derivative records of all response records in the binary column ``record``."""
    schema = df.sparkSession.createDataFrame([], DERIVED).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    columns = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = batch.column(0).slice(start, 200).to_pylist()
                derived = [one for row in rows if row is not None for one in derive_records(row)]
                yield pa.RecordBatch.from_pylist(derived, columns)

    return df.select(record).mapInArrow(run, schema)


def write_archive(df: DataFrame, folder: str, record: str = "record") -> list[str]:
    """Write records as ``.warc.gz`` files, one for each partition and each record a gzip member; returns the files' names.

    Only the returned names belong to the archive: an attempt that failed may have left others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.column(0).to_pylist():
                    out.write(gzip.compress(row, mtime=0))
                    count += 1
        yield pa.RecordBatch.from_pylist([{"name": name, "records": count}])

    return [row.name for row in df.select(record).mapInArrow(run, "name string, records long").collect()]
