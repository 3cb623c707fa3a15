"""Write pages to an indexed web archive and read them back by URL or domain."""

from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.llm.arrays import map_partitions
from clubstats.llm.corpus import null_to_empty, materialize
from clubstats.llm.warc import index
from clubstats.llm.warc.files import GzipMemberReader, GzipMemberWriter
from clubstats.llm.warc.index import to_surt_key
from clubstats.llm.warc.records import format_record, parse_record, payload_digest
from clubstats.operators.skew import lookup, get_shuffle_partitions
from clubstats.sources.folders import HadoopDirectory, Manifest

# Roll over to a new WARC file at either limit. A task buffers record locations until the file is closed.
FILE_BYTES = 1 << 30
FILE_RECORDS = 200_000

# Files are read in chunks of this size. One task reads a chunk's records in offset order.
CHUNK_BYTES = 1 << 20

WRITE_RESULT_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "content_id": pa.string(),
        "is_revisit": pa.bool_(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
FETCH_RESULT_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def _with_revisit_references(pages: DataFrame) -> DataFrame:
    """Set ``refers_to`` on each page that duplicates the payload of a page with a larger id.

    Only ids and hashes are aggregated. The result is joined back by page to avoid skew from duplicate payloads.
    """
    join_keys = ["page_id", "content_id"]
    ids = materialize(pages.select(*join_keys))
    originals = ids.groupBy("content_id").agg(F.max("page_id").alias("refers_to"))
    revisits = lookup(ids, originals, ["content_id"]).where(
        ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    )
    return lookup(pages, materialize(revisits.distinct()), join_keys)


def _write_records(pages: DataFrame, folder_uri: str, date: str) -> DataFrame:
    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            writer, captures = GzipMemberWriter(folder_uri, ".warc.gz"), []
            for page_id, url, payload, digest, refers_to, content_id in chain(
                [first_row], rows
            ):
                byte_range = writer.add(
                    format_record(page_id, url, payload, digest, refers_to, date)
                )
                captures.append(
                    (
                        to_surt_key(url),
                        url,
                        page_id,
                        content_id,
                        refers_to is not None,
                        *byte_range,
                    )
                )
                if writer.n_bytes >= FILE_BYTES or len(captures) >= FILE_RECORDS:
                    break
            file_name = writer.finish()
            yield from ((*capture, file_name) for capture in captures)

    digest = payload_digest(F.col("payload")).alias("digest")
    return map_partitions(
        pages.select("page_id", "url", "payload", digest, "refers_to", "content_id"),
        write_partition,
        WRITE_RESULT_SCHEMA,
    )


def _with_payload_locations(captures: DataFrame) -> DataFrame:
    record_location = F.struct(
        *(F.col(name).alias(f"payload_{name}") for name in ("file", "offset", "length"))
    )
    responses = (
        captures.where(~F.col("is_revisit"))
        .groupBy("content_id")
        .agg(F.min(record_location).alias("place"))
    )
    payload_location = F.when(F.col("is_revisit"), F.col("place")).otherwise(
        record_location
    )
    return (
        lookup(captures, responses, ["content_id"])
        .withColumn("place", payload_location)
        .select("*", "place.*")
        .drop("place")
    )


class Archive:
    """WARC files and their index under ``root``, which executors must be able to open through PyArrow.

    A write is committed only once its index is listed in the manifest, so an aborted job or a lost executor
    leaves the archive unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._manifest = Manifest(spark, root)
        self._records, self._index = (
            HadoopDirectory(spark, f"{root}/{name}").arrow_uri
            for name in ("records", "index")
        )

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        lines_per_block: int = index.LINES_PER_BLOCK,
    ) -> "Archive":
        """Overwrite the archive with one record per row of ``page_id``, ``url`` and ``html``.

        ``captured_at`` defaults to now. The payload is the full HTML in UTF-8, with null treated as empty.
        Among rows with identical payloads, the one with the largest id becomes a response record and the rest
        become revisit records. Null ids rank lowest; rows tied for the largest id are all responses. Null and
        malformed URLs are still indexed. Other columns are ignored, and empty input produces an empty archive.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        payload = null_to_empty("html").cast("binary")
        # Deduplicate payloads by SHA-256, since SHA-1 collisions can be crafted.
        pages = pages.select(
            "page_id",
            "url",
            payload.alias("payload"),
            F.sha2(payload, 256).alias("content_id"),
        )
        captures = materialize(
            _write_records(_with_revisit_references(pages), self._records, date)
        )
        parts = index.write_index(
            materialize(_with_payload_locations(captures)), self._index, lines_per_block
        )
        self._manifest.add({"parts": parts}, after=self._manifest.latest())
        return self

    def _parts(self) -> list[index.Extent]:
        latest_entry = self._manifest.latest()
        if latest_entry is None:
            raise FileNotFoundError(f"no archive has been written beside {self._index}")
        return [index.Extent(*part) for part in latest_entry["parts"]]

    def captures_of_urls(self, urls: DataFrame) -> DataFrame:
        """Return the index entries whose URL has the same ``index.to_surt_key`` as any given ``url``."""
        return index.search_index(
            urls.select("url"), index.url_ranges, self._index, self._parts()
        )

    def captures_of_domains(self, domains: DataFrame) -> DataFrame:
        """Return the index entries for each given ``domain`` and its subdomains."""
        return index.search_index(
            domains.select("domain"), index.domain_ranges, self._index, self._parts()
        )

    def fetch(self, captures: DataFrame) -> DataFrame:
        """Read ``url``, ``record_type``, ``page_id``, ``refers_to`` and the full ``payload`` for each index entry."""
        folder_uri = self._records

        def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            with closing(GzipMemberReader(folder_uri)) as record_reader, closing(
                GzipMemberReader(folder_uri)
            ) as payload_reader:
                for url, _, *locations in rows:
                    record = parse_record(record_reader.read(*locations[:3]))
                    if record.record_type == "revisit":
                        record = record._replace(
                            payload=parse_record(
                                payload_reader.read(*locations[3:])
                            ).payload
                        )
                    yield url, *record

        chunk_id = F.floor(F.col("offset") / CHUNK_BYTES)
        partitioned = captures.select(*index.CAPTURE_SCHEMA.names).repartition(
            get_shuffle_partitions(captures.sparkSession), "file", chunk_id
        )
        return map_partitions(
            partitioned.sortWithinPartitions("file", "offset"),
            read_partition,
            FETCH_RESULT_SCHEMA,
        )
