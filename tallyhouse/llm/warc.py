"""Write pages to a sharded WARC archive that is byte-for-byte reproducible across runs.

An archive is a directory of ``*.warc.gz`` files sorted by URL, plus a manifest. Tasks write each
file to a temporary path and rename it on completion. The manifest is written last, and readers
only open the files it lists, so executor loss or an aborted job cannot corrupt the archive.

Tasks use Arrow's filesystem API, which supports mounted directories, HDFS and object stores.
"""

import gzip
import hashlib
import json
import re
from base64 import b32encode
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import chain, groupby, islice
from math import ceil
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    ntile,
    nullif,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.rows import explode_copies, hash_uniform, with_struct_fields
from tallyhouse.llm.warc_records import (
    BLANK_LINE,
    CorruptArchiveError,
    WarcRecord,
    serialise_fields,
    parse_records,
    record_id,
    sha1_base32,
)
from tallyhouse.operators.joins import count_duplicates, skew_join
from tallyhouse.storage.files import Folder
from tallyhouse.storage.scratch import Scratch

MANIFEST_FILE = "manifest.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER_BYTES = 500

# Limits on the number of records sampled to compute range partition bounds.
SAMPLES_PER_RANGE = 32
MAX_SAMPLES = 1_000_000
MAX_LISTED_URL_CHARS = 128
ROWS_PER_BATCH = 256

# These columns form a unique key, so a range bound can fall anywhere, even between duplicate rows.
_SORT_COLUMNS = ("url", "page_id", "digest", "copy")

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Partitioning, file naming and metadata settings for an archive.

    Each task writes a URL range of about ``range_bytes`` uncompressed, with a minimum of
    ``min_ranges`` ranges. Files roll over before exceeding ``file_bytes``, so only a single-page
    file can be larger. Payloads of at least ``min_revisit_bytes`` are deduplicated. Records use
    ``captured_at`` (UTC) instead of the current time to keep the output deterministic.
    """

    prefix: str = "pages"
    file_bytes: int = 1_000_000_000
    range_bytes: int = 8 << 30
    min_ranges: int = 24
    min_revisit_bytes: int = 0
    captured_at: datetime = datetime(1970, 1, 1)


def write_archive(
    pages_df: DataFrame, target: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the manifest.

    For each distinct payload, the row with the lowest page ID (nulls last, ties broken by URL) is
    written as the response. The rest, including duplicate rows, become revisit records. Payloads
    are deduplicated within each batch and then shuffled once. Records with a skewed URL, ID or
    payload are spread across tasks. Raises ``FileExistsError`` if the target already has a
    manifest; partial output from an aborted run is completed.

    Null HTML becomes an empty payload. Null or empty URLs become ``about:blank``, and whitespace
    and control characters in URLs are percent-encoded. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    spark = pages_df.sparkSession
    folder = Folder(spark, target)
    if folder.modified_at(MANIFEST_FILE) is not None:
        raise FileExistsError(f"there already is an archive in {target}")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records_df = pages_df.select(
        coalesce(nullif("url", lit("")), lit("about:blank")).alias("url"),
        col("page_id").cast("bigint").alias("page_id"),
        unhex(sha2(payload, 256)).alias("digest"),
        payload.alias("payload"),
    )
    metadata_cols = {"size": length("payload"), "sha1": unhex(F.sha1("payload"))}
    with Scratch(spark) as scratch:
        counts_df = scratch.save(
            count_duplicates(records_df.withColumns(metadata_cols).drop("payload"))
        )
        metadata_df = explode_copies(counts_df.withColumn("row_key", col("digest")))
        bounds = _compute_range_bounds(metadata_df, layout)
        # Sort each revisit directly before its page's payload row to avoid joining the payloads.
        sorted_df = (
            _find_candidate_responses(records_df, layout)
            .unionByName(_find_revisits(metadata_df, layout), allowMissingColumns=True)
            .withColumn("range", _assign_range_partition(bounds))
            .repartitionById(len(bounds) + 1, "range")
            .sortWithinPartitions("range", *_SORT_COLUMNS, isnull("original"))
        )
        writer = _RangeWriter(folder.absolute(), layout)
        manifest = sorted_df.mapInArrow(
            writer.write, from_arrow_schema(_MANIFEST_SCHEMA)
        ).toArrow()
    entries = enumerate(manifest.sort_by("file").to_pylist())
    lines = (
        json.dumps({"number": number, **entry}) + "\n" for number, entry in entries
    )
    folder.create_text(MANIFEST_FILE, "".join(lines))
    return read_manifest(spark, target)


def read_manifest(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return one row per archive file, where ``number`` is its position in URL order."""
    schema = from_arrow_schema(_MANIFEST_SCHEMA).add("number", "integer")
    return spark.read.json(
        Folder(spark, archive_path) / MANIFEST_FILE, schema, mode="FAILFAST"
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read response and revisit records, streaming one file per task and verifying all digests.

    A revisit has a null ``payload``; its ``refers_to`` is the original response's ``record_id``.
    """
    location = Folder(spark, archive_path).absolute()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            _read_file(location, entry) for entry in _iter_rows(batches)
        )
        while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _RECORD_SCHEMA)

    manifest_df = read_manifest(spark, archive_path)
    files_df = manifest_df.repartitionById(max(manifest_df.count(), 1), "number")
    return files_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _find_candidate_responses(
    records_df: DataFrame, layout: ArchiveLayout
) -> DataFrame:
    """Deduplicate pages by payload within each batch, keeping any below the revisit threshold."""

    def is_first_for_digest(
        digests: pa.Array, page_ids: pa.Array, urls: pa.Array
    ) -> pa.Array:
        min_rank_by_digest = {}
        pages = zip(
            digests.to_pylist(), page_ids.to_pylist(), urls.to_pylist(), strict=True
        )
        for row_index, (digest, page_id, url) in enumerate(pages):
            rank = page_id is None, page_id or 0, url, row_index
            min_rank_by_digest[digest] = min(min_rank_by_digest.get(digest, rank), rank)
        first_indices = {rank[-1] for rank in min_rank_by_digest.values()}
        return pa.array(
            [row_index in first_indices for row_index in range(len(digests))],
            pa.bool_(),
        )

    is_small = length("payload") < layout.min_revisit_bytes
    is_needed = is_small | arrow_udf(is_first_for_digest, "boolean")(
        "digest", "page_id", "url"
    )
    flagged_df = with_struct_fields(
        records_df, struct(is_needed.alias("is_needed"), lit(0).alias("copy"))
    )
    return flagged_df.where("is_needed").drop("is_needed")


def _find_revisits(metadata_df: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return records with a duplicate payload, each with the ``original`` page that stores it."""
    page = struct(isnull("page_id").alias("unknown"), "page_id", "url")
    pages_df = metadata_df.where(col("size") >= layout.min_revisit_bytes).withColumn(
        "page", page
    )
    originals_df = (
        pages_df.groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
    )
    revisits_df = skew_join(pages_df, originals_df, "digest").where(
        "copy > 0 OR NOT page <=> original"
    )
    return revisits_df.select(
        "page.url", "page.page_id", "digest", "copy", "size", "sha1", "original"
    )


def _sort_key(url: str, page_id: int | None, digest: bytes, copy: int) -> tuple:
    return url, page_id is not None, page_id or 0, digest, copy


def _compute_range_bounds(metadata_df: DataFrame, layout: ArchiveLayout) -> list[tuple]:
    """Return boundary keys that split the records into ranges of roughly equal size in bytes.

    Spark's built-in range partitioning samples differently on each run. This uses deterministic
    hash-based sampling, weighted by page size.
    """
    size = col("size") + HEADER_BYTES
    total_bytes = metadata_df.agg(F.sum(size)).first()[0] or 0
    num_ranges = max(layout.min_ranges, ceil(total_bytes / layout.range_bytes))
    lower_bounds_df = (
        metadata_df.orderBy(hash_uniform(*_SORT_COLUMNS) / size, *_SORT_COLUMNS)
        .limit(min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES))
        .withColumn("range", ntile(num_ranges).over(Window.orderBy(*_SORT_COLUMNS)))
        .groupBy("range")
        .agg(F.min(struct(*_SORT_COLUMNS)).alias("start"))
    )
    return sorted(_sort_key(*row.start) for row in lower_bounds_df.collect())[1:]


def _assign_range_partition(bounds: list[tuple]) -> Column:
    def get_partition_ids(records: pa.Array) -> pa.Array:
        keys = (_sort_key(**record) for record in records.to_pylist())
        return pa.array([bisect_right(bounds, key) for key in keys], pa.int32())

    return arrow_udf(get_partition_ids, "int")(struct(*_SORT_COLUMNS))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(offset, ROWS_PER_BATCH).to_pylist()


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe=":/@"))


def _target_uri(url: str) -> str:
    return re.sub(r"[\s\x00-\x1F\x7F]", lambda match: quote(match[0]), url)


@dataclass(frozen=True)
class _RangeWriter:
    """Streams a task's sorted rows to WARC files, one record at a time."""

    location: str
    layout: ArchiveLayout

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, rows in groupby(_iter_rows(batches), itemgetter("range")):
            for file_index, members in groupby(
                self._rolled(self._records(rows)), itemgetter(0)
            ):
                entry = self._write_file(
                    f"{self.layout.prefix}-{range_id:06d}-{file_index:05d}", members
                )
                yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    def _records(self, rows: Iterable[dict]) -> Iterator[WarcRecord]:
        for _, group in groupby(rows, itemgetter(*_SORT_COLUMNS)):
            first_row = next(group)
            if first_row["original"]:
                yield self._revisit(first_row)
                continue
            yield self._response(first_row)
            if len(first_row["payload"]) < self.layout.min_revisit_bytes:
                yield from (
                    self._response(row | {"copy": n}) for n, row in enumerate(group, 1)
                )

    def _response(self, row: dict) -> WarcRecord:
        payload = row["payload"]
        fields, http_header = self._capture(
            "response", row, len(payload), sha1_base32(payload)
        )
        return WarcRecord(fields, http_header + payload)

    def _revisit(self, row: dict) -> WarcRecord:
        fields, http_header = self._capture(
            "revisit", row, row["size"], b32encode(row["sha1"]).decode()
        )
        url = row["original"]["url"]
        page_id = row["original"]["page_id"]
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(url, page_id, row["digest"], 0),
            "WARC-Refers-To-Target-URI": _target_uri(url),
            "WARC-Refers-To-Date": fields["WARC-Date"],
        }
        return WarcRecord(fields | revisit_fields, http_header)

    def _capture(
        self, record_type: str, row: dict, payload_size: int, sha1: str
    ) -> WarcRecord:
        """Build a page's record with its WARC and HTTP headers but no payload."""
        http_fields = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": payload_size,
        }
        fields = self._fields(
            record_type, record_id(*itemgetter(*_SORT_COLUMNS)(row))
        ) | {
            "WARC-Target-URI": _target_uri(row["url"]),
            "WARC-Page-ID": row["page_id"],
            "WARC-Payload-Digest": f"sha1:{sha1}",
            "Content-Type": "application/http; msgtype=response",
        }
        return WarcRecord(
            fields, b"HTTP/1.1 200 OK\r\n" + serialise_fields(http_fields) + BLANK_LINE
        )

    def _fields(self, record_type: str, warc_record_id: str) -> dict[str, str]:
        date = f"{self.layout.captured_at:%Y-%m-%dT%H:%M:%SZ}"
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": warc_record_id,
            "WARC-Date": date,
        }

    def _opening(self, first_record_id: str) -> bytes:
        """Build a file's leading warcinfo gzip member, uncompressed so its size is constant."""
        fields = self._fields("warcinfo", record_id("warcinfo", first_record_id))
        info_block = serialise_fields(
            {"software": "tallyhouse", "format": "WARC File Format 1.1"}
        )
        record = WarcRecord(
            fields | {"Content-Type": "application/warc-fields"}, info_block
        )
        return gzip.compress(record.serialise(), compresslevel=0, mtime=0)

    def _rolled(
        self, records: Iterable[WarcRecord]
    ) -> Iterator[tuple[int, WarcRecord, bytes]]:
        """Yield (file index, record, gzip member) tuples, rolling over at the file size limit."""
        capacity_bytes = self.layout.file_bytes - len(self._opening(""))
        file_index = used_bytes = 0
        for record in records:
            member = gzip.compress(record.serialise(), compresslevel=6, mtime=0)
            if used_bytes and used_bytes + len(member) > capacity_bytes:
                file_index, used_bytes = file_index + 1, 0
            used_bytes += len(member)
            yield file_index, record, member

    def _write_file(
        self, stem: str, members: Iterator[tuple[int, WarcRecord, bytes]]
    ) -> dict:
        """Write one file and return its manifest entry.

        The file name includes a content hash, so a retried task only overwrites an identical file.
        """
        fs, folder = _resolve_filesystem(self.location)
        fs.create_dir(folder)
        _, first_record, member = next(members)
        warcinfo = self._opening(first_record.fields["WARC-Record-ID"])
        temp_path = f"{folder}/.{stem}-{uuid4().hex}.open"
        digest = hashlib.sha256(warcinfo)
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            size = stream.write(warcinfo)
            for content in chain([member], map(itemgetter(2), members)):
                size += stream.write(content)
                digest.update(content)
                record_count += 1
        file_name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{folder}/{file_name}")
        first_url = first_record.fields["WARC-Target-URI"][:MAX_LISTED_URL_CHARS]
        entry = file_name, record_count, size, digest.hexdigest(), first_url
        return dict(zip(_MANIFEST_SCHEMA.names, entry, strict=True))


def _read_file(location: str, entry: dict) -> Iterator[dict]:
    fs, folder = _resolve_filesystem(location)
    record_count = 0
    with fs.open_input_stream(f"{folder}/{entry['file']}", None, 1 << 20) as stream:
        for fields, block in parse_records(gzip.GzipFile(fileobj=stream, mode="rb")):
            if fields["WARC-Type"] == "warcinfo":
                continue
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            is_response = fields["WARC-Type"] == "response"
            payload = block.partition(2 * BLANK_LINE)[2] if is_response else None
            if is_response and sha1_base32(payload) != digest:
                raise CorruptArchiveError(
                    f"record {fields['WARC-Record-ID']} has another payload"
                )
            record_count += 1
            yield {
                "file": entry["file"],
                "record_id": fields["WARC-Record-ID"],
                "record_type": fields["WARC-Type"],
                "page_id": (
                    int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
                ),
                "url": fields["WARC-Target-URI"],
                "refers_to": fields.get("WARC-Refers-To"),
                "payload_digest": digest,
                "payload": payload,
            }
    if record_count != entry["records"]:
        raise CorruptArchiveError(
            f"{entry['file']} has {record_count} of {entry['records']} records"
        )
