"""A two-level index of captures by URL.

Captures are sorted by SURT key, which begins with the reversed host so that a domain's pages are clustered.
Each task writes one part file: compressed blocks of lines, then a sparse index with one line per block.
A lookup finds its parts and then its blocks by binary search, and reads only those byte ranges.
"""

import json
import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from clubstats.llm.arrays import map_partitions
from clubstats.llm.warc.files import GzipMemberReader, GzipMemberWriter
from clubstats.operators.skew import get_shuffle_partitions

LINES_PER_BLOCK = 1000

# The locations of a capture's record and of the record storing its payload. They differ only for revisits.
CAPTURE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload_file": pa.string(),
        "payload_offset": pa.int64(),
        "payload_length": pa.int64(),
    }
)
REQUEST_SCHEMA = pa.schema(
    {"part": pa.int32(), "low": pa.string(), "high": pa.string()}
)

URL = re.compile(
    r"(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?(?P<host>\[[^\]/?#]*]|[^:/?#]*)(?P<port>[^/?#]*)"
    r"(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)

# A half-open key range: [low, high).
KeyRange = tuple[str, str]


class Extent(NamedTuple):
    """The key bounds of a block or part, and the byte range of the block or of the part's sparse index."""

    first_key: str
    last_key: str
    offset: int
    length: int
    file: str = ""


def _percent_encode(text: str) -> str:
    return quote(text, safe=string.punctuation)


def _reverse_host(host: str) -> str:
    return ",".join(reversed(host.lower().strip(".").removeprefix("www.").split(".")))


def to_surt_key(url: str | None) -> str:
    """The ASCII sort key of any text: ``https://www.Example.com/a?y=1&x=2#top`` gives ``com,example)/a?x=2&y=1``."""
    parts = URL.match((url or "").strip())
    port = "" if parts["port"] in (":80", ":443") else parts["port"]
    query = parts["query"] and "?" + "&".join(sorted(parts["query"].split("&")))
    return _percent_encode(
        f"{_reverse_host(parts['host'])}{port}){parts['path'] or '/'}{query}"
    )


def url_ranges(url: str | None) -> list[KeyRange]:
    """Return the range that matches only this URL's key."""
    return [(key := to_surt_key(url), key + " ")]


def domain_ranges(domain: str | None) -> list[KeyRange]:
    """Return the key ranges covering a host on any port and its subdomains."""
    host = _percent_encode(_reverse_host(domain or ""))
    return [(host + delimiter, host + chr(ord(delimiter) + 1)) for delimiter in "),:"]


def _find_overlapping_extents(extents: Sequence[Extent], low: str, high: str) -> range:
    return range(
        bisect_left(extents, low, key=itemgetter(1)),
        bisect_left(extents, high, key=itemgetter(0)),
    )


def write_index(
    captures: DataFrame, folder_uri: str, lines_per_block: int = LINES_PER_BLOCK
) -> list[Extent]:
    """Index rows with ``key`` and the ``CAPTURE_SCHEMA`` columns, and return the sorted parts, at most one per task.

    Captures with the same key are ordered by file and offset, so a hot key can span several parts.
    """

    def write_part(rows: Iterator[tuple]) -> Iterator[Extent]:
        writer, sparse_index = None, []
        while block := list(islice(rows, lines_per_block)):
            writer = writer or GzipMemberWriter(folder_uri, ".cdx.gz")
            lines = "".join(f"{key} {json.dumps(capture)}\n" for key, *capture in block)
            sparse_index.append(
                Extent(block[0][0], block[-1][0], *writer.add(lines.encode()))
            )
        if sparse_index:
            byte_range = writer.add(
                "".join(f"{json.dumps(extent)}\n" for extent in sparse_index).encode()
            )
            yield Extent(
                sparse_index[0].first_key,
                sparse_index[-1].last_key,
                *byte_range,
                writer.finish(),
            )

    sort_keys = ["key", "file", "offset"]
    sorted_captures = (
        captures.select("key", *CAPTURE_SCHEMA.names)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = pa.schema(
        zip(
            Extent._fields,
            (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()),
        )
    )
    return sorted(
        Extent(*row)
        for row in map_partitions(sorted_captures, write_part, schema).collect()
    )


def search_part(
    reader: GzipMemberReader, part: Extent, key_ranges: Iterator[KeyRange]
) -> Iterator[tuple]:
    """Yield the part's captures within ``key_ranges``, which must be in ascending order.

    Each capture is yielded once, and no block is read twice.
    """
    sparse_index = [
        Extent(*json.loads(line))
        for line in reader.read(part.file, part.offset, part.length).splitlines()
    ]
    cached_block_id, lines, scanned_up_to = None, [], ""
    for low, high in key_ranges:
        low, scanned_up_to = max(low, scanned_up_to), max(high, scanned_up_to)
        for block_id in (
            _find_overlapping_extents(sparse_index, low, high) if low < high else ()
        ):
            if block_id != cached_block_id:
                block = reader.read(
                    part.file,
                    sparse_index[block_id].offset,
                    sparse_index[block_id].length,
                )
                cached_block_id, lines = block_id, [
                    line.split(" ", 1) for line in block.decode().splitlines()
                ]
            start, end = (
                bisect_left(lines, key, key=itemgetter(0)) for key in (low, high)
            )
            yield from (tuple(json.loads(capture)) for _, capture in lines[start:end])


def search_index(
    queries: DataFrame,
    get_key_ranges: Callable[[str | None], list[KeyRange]],
    folder_uri: str,
    parts: Sequence[Extent],
) -> DataFrame:
    """Return the ``CAPTURE_SCHEMA`` rows within the key ranges of ``queries``, a DataFrame with one string column."""

    def route_to_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        key_ranges = (
            key_range for (value,) in rows for key_range in get_key_ranges(value)
        )
        return (
            (part_id, *key_range)
            for key_range in key_ranges
            for part_id in _find_overlapping_extents(parts, *key_range)
        )

    def search_partition(requests: Iterator[tuple]) -> Iterator[tuple]:
        with closing(GzipMemberReader(folder_uri)) as reader:
            for part_id, part_requests in groupby(requests, itemgetter(0)):
                yield from search_part(
                    reader, parts[part_id], (request[1:] for request in part_requests)
                )

    requests = map_partitions(
        queries.distinct(), route_to_parts, REQUEST_SCHEMA
    ).distinct()
    partitioned = requests.repartition(
        get_shuffle_partitions(queries.sparkSession), "part"
    ).sortWithinPartitions("part", "low")
    return map_partitions(partitioned, search_partition, CAPTURE_SCHEMA)
