"""WARC 1.1 response and revisit records. The fields ``Page-Id`` and ``Refers-To-Page-Id`` are extensions."""

import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_HEADER = b"\r\n\r\n"


class Record(NamedTuple):
    record_type: str
    page_id: int | None
    refers_to: int | None
    payload: bytes


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 of a binary column as uppercase base32, converted 40 bits at a time."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32 = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        base32,
        (string.digits + string.ascii_uppercase)[:32],
        string.ascii_uppercase + "234567",
    )


def _make_record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Serialize a response record or, if ``refers_to`` is set, a revisit record containing only the HTTP header."""
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    is_revisit = refers_to is not None
    block = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(refers_to, digest, date) if is_revisit else None
        ),
        "Page-Id": page_id,
        "Refers-To-Page-Id": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), END_OF_HEADER, block, END_OF_HEADER])


def parse_record(record: bytes) -> Record:
    """Parse one WARC record. Raises ``ValueError`` if its content does not match the declared length."""
    header, _, body = record.partition(END_OF_HEADER)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(fields["Content-Length"]) :] != END_OF_HEADER
    ):
        raise ValueError(f"damaged WARC record {fields.get('WARC-Record-ID')}")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-Id", "Refers-To-Page-Id")
    )
    return Record(
        fields["WARC-Type"],
        page_id,
        refers_to,
        body[: -len(END_OF_HEADER)].partition(END_OF_HEADER)[2],
    )
