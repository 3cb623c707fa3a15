"""Tests for WARC archives and their index."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from clubstats.llm import jobs
from clubstats.llm.warc import archive as archives
from clubstats.llm.warc.archive import Archive
from clubstats.llm.warc.files import GzipMemberReader
from clubstats.llm.warc.index import search_part, to_surt_key, url_ranges
from clubstats.llm.warc.records import format_record, parse_record
from tests.llm.support import (
    assert_matches_sql,
    write_data_dir,
    make_page_table,
    pages,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import tuples

# One page contains a fake record boundary, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    (1, "http://a.test/", None),
    (2, None, ""),
    (3, "", "é\0😀"),
    (9, "http://a.test/", "same"),
    (4, "no url", "same"),
    (9, "http://a.test/", "same"),
    (None, "http://ü.test/ü?b&a", "same"),
    (None, None, "only"),
    (3, "//[::1", "other"),
    (5, "http://a.test/\r\nContent-Length: 0", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "x" * 50_000, generate_text(1, 200_000)),
]
DAY = datetime(2025, 1, 1, tzinfo=UTC)


def read_warc_sequentially(root):
    """Yield the headers and payload of each record, parsed as a standard WARC reader would."""
    for path in Path(root, "records").glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(headers["Content-Length"]))
                assert stream.read(4) == b"\r\n\r\n"
                yield headers, block.partition(b"\r\n\r\n")[2]


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    hosts = [
        "example.test",
        "www.example.test:8080",
        "a.example.test",
        "example2.test",
        "example-x.test",
        "test",
    ]
    rows = [(n, f"https://{hosts[n % 6]}/{n}", f"page {n % 400}") for n in range(600)]
    rows += [(n, "https://hot.test/", f"page {n}") for n in range(600, 900)]
    root = str(tmp_path_factory.mktemp("with space"))
    return root, Archive(spark, root).write(pages(spark, rows), lines_per_block=10)


def test_surt_key_reverses_host_and_canonicalizes_url():
    assert (
        to_surt_key("HTTPS://user@www.Example.com:443/a?y=1&x=2#top")
        == "com,example)/a?x=2&y=1"
    )
    assert to_surt_key("http://b.example.com:81") == "com,example,b:81)/"
    assert (
        to_surt_key(None) == ")/"
        and to_surt_key("http://a.test/é b") == "test,a)/%C3%A9%20b"
    )


def test_archive_pages_matches_sql_definition(spark, sample_dir, tmp_path):
    assert_matches_sql(jobs.archive_pages, spark, sample_dir, "pages")
    for rows in (EDGE_CASE_PAGES, []):
        assert_matches_sql(
            jobs.archive_pages,
            spark,
            write_data_dir(tmp_path, pages=make_page_table(rows)),
            "pages",
        )


def test_write_produces_valid_warc_and_is_idempotent(spark, out, monkeypatch):
    monkeypatch.setattr(archives, "FILE_RECORDS", 2)
    edge_case_pages = with_conflicting_columns(
        pages(spark, EDGE_CASE_PAGES), "payload content_id refers_to key file offset"
    ).coalesce(1)
    Archive(spark, out).write(edge_case_pages, DAY).write(edge_case_pages, DAY)
    written = list(read_warc_sequentially(out))
    assert (
        len(written) == len(EDGE_CASE_PAGES)
        and len(list(Path(out, "records").iterdir())) == 6
    )
    responses = {
        headers["WARC-Record-ID"]: payload
        for headers, payload in written
        if headers["WARC-Type"] == "response"
    }
    assert set(responses.values()) == {
        (html or "").encode() for _, _, html in EDGE_CASE_PAGES
    }
    for headers, payload in written:
        resolved_payload = (
            responses[headers["WARC-Refers-To"]]
            if headers["WARC-Type"] == "revisit" and not payload
            else payload
        )
        assert (
            headers["WARC-Payload-Digest"]
            == "sha1:"
            + base64.b32encode(hashlib.sha1(resolved_payload).digest()).decode()
        )


def test_lookups_by_url_and_by_domain(spark, crawl):
    archive = Archive(spark, crawl[0])
    urls = spark.createDataFrame(
        [("http://www.example.test/6#x",), ("https://example.test/6",), ("a.test",)],
        "url string",
    )
    fetched = archive.fetch(archive.captures_of_urls(urls))
    assert tuples(fetched) == [("https://example.test/6", "revisit", 6, 406, b"page 6")]
    domains = spark.createDataFrame(
        [("example.test",), ("a.example.test",), ("hot.test",)], "domain string"
    )
    expected = [(n,) for n in range(900) if n % 6 < 3 or n >= 600]
    assert tuples(archive.captures_of_domains(domains).select("page_id")) == expected


def test_lookup_reads_only_block_directory_and_one_block(crawl):
    root, archive = crawl
    reader = GzipMemberReader(Path(root, "index").as_uri())
    read_lengths = []
    original_read = reader.read
    reader.read = lambda name, offset, length: read_lengths.append(
        length
    ) or original_read(name, offset, length)
    [part] = [
        part
        for part in archive._parts()
        if part.first_key <= "test,example)/300" <= part.last_key
    ]
    [capture] = search_part(reader, part, url_ranges("https://example.test/300"))
    assert capture[1] == 300 and len(read_lengths) == 2
    assert sum(read_lengths) < Path(root, "index", part.file).stat().st_size / 5


def test_truncated_record_and_missing_archive_raise(spark, out):
    with pytest.raises(ValueError, match="damaged"):
        parse_record(
            format_record(
                1, "http://a.test/", b"payload", "DIGEST", None, "2025-01-01T00:00:00Z"
            )[:-6]
        )
    with pytest.raises(FileNotFoundError):
        Archive(spark, out).captures_of_urls(pages(spark, []))
