import base64
import gzip
import hashlib
import io
import random
import zlib

import pytest
from pyspark.errors import PythonException

from tallyhouse.llm import jobs
from tallyhouse.llm.warc import (
    MANIFEST_FILE,
    ArchiveLayout,
    read_archive,
    write_archive,
)
from tallyhouse.llm.warc_records import CorruptArchiveError, WarcRecord, parse_records
from tallyhouse.storage.files import Folder
from tests.llm.support import (
    generate_prose,
    records,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, collect_sorted

PAGE_SCHEMA = "page_id bigint, url string, html string"
SMALL_FILES = ArchiveLayout(file_bytes=6000, min_ranges=4)


@pytest.fixture(scope="module")
def crawl():
    """Generate pages where one third share a URL and another third share a payload."""
    rng = random.Random(9)
    hosts = ["é.example", "a.example", "￿.example", "😀.example"]
    return [
        (
            page_id,
            (
                f"http://{rng.choice(hosts)}/{rng.random()}"
                if page_id % 3
                else "http://hot.example/"
            ),
            (
                "<p>same</p>"
                if page_id % 3 == 1
                else generate_prose(rng, 60) + "\r\n\r\nWARC/1.1\r\n"
            ),
        )
        for page_id in range(150)
    ]


def read_files(folder):
    return {path.name: path.read_bytes() for path in folder.glob("[!.]*")}


def test_record_serialisation_follows_warc_spec():
    record = WarcRecord(
        {"WARC-Type": "resource", "Content-Length": "999", "Unset": None}, b"abc"
    )
    assert record.serialise() == (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n"
        b"WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n\r\nabc\r\n\r\n"
    )
    # Deliberately corrupt the record by altering its payload or truncating it.
    for corrupted in (
        record.serialise().replace(b"abc", b"abd"),
        record.serialise()[:30],
    ):
        with pytest.raises(CorruptArchiveError):
            list(parse_records(io.BytesIO(corrupted)))


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, crawl, tmp_path):
    pages_df = create_df(spark, PAGE_SCHEMA, *crawl)
    target = tmp_path / "an archive"
    manifest = records(write_archive(pages_df, str(target), SMALL_FILES), "number")
    assert {entry["file"] for entry in manifest} | {MANIFEST_FILE} == read_files(
        target
    ).keys()
    assert not list(target.glob("*.open"))

    page_ids, counts_by_range = [], {}
    for entry in manifest:
        content = (target / entry["file"]).read_bytes()
        assert len(content) == entry["bytes"] <= SMALL_FILES.file_bytes
        assert hashlib.sha256(content).hexdigest() == entry["sha256"]
        headers = []
        while content:
            decompressor = zlib.decompressobj(wbits=31)
            (record,) = parse_records(io.BytesIO(decompressor.decompress(content)))
            headers.append(record.fields)
            content = decompressor.unused_data
        assert headers[0]["WARC-Type"] == "warcinfo"
        page_ids += [int(fields["WARC-Page-ID"]) for fields in headers[1:]]
        counts_by_range.setdefault(entry["file"].split("-")[1], []).append(
            entry["records"]
        )
    assert page_ids == [
        page[0] for page in sorted(crawl, key=lambda page: (page[1], page[0]))
    ]
    assert len(counts_by_range) == 4
    assert all(
        len(counts) > 1 and sum(counts) < 50 for counts in counts_by_range.values()
    )


def test_payloads_round_trip_and_are_deduplicated(spark, crawl, tmp_path):
    write_archive(create_df(spark, PAGE_SCHEMA, *crawl), str(tmp_path), SMALL_FILES)
    actual = records(read_archive(spark, str(tmp_path)), "page_id")
    payloads_by_id = {row["record_id"]: row["payload"] for row in actual}
    assert [
        (
            row["page_id"],
            row["url"],
            payloads_by_id[row["refers_to"] or row["record_id"]].decode(),
        )
        for row in actual
    ] == crawl
    assert sum(row["record_type"] == "revisit" for row in actual) == 49


def test_retry_after_failed_write_produces_identical_files(
    spark, crawl, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    baseline_dir = tmp_path / "first"
    retry_dir = tmp_path / "second"
    write_archive(create_df(spark, PAGE_SCHEMA, *crawl), str(baseline_dir), SMALL_FILES)
    repartitioned_df = create_df(spark, PAGE_SCHEMA, *reversed(crawl)).repartition(3)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(Folder, "create_text", fail_write)
        write_archive(repartitioned_df, str(retry_dir), SMALL_FILES)
    assert MANIFEST_FILE not in read_files(retry_dir)

    write_archive(repartitioned_df, str(retry_dir), SMALL_FILES)
    assert read_files(retry_dir) == read_files(baseline_dir)
    with pytest.raises(FileExistsError):
        write_archive(repartitioned_df, str(retry_dir))


SKEWED_PAGE_GENERATORS = {
    "no id or URL": lambda n: (None, None, f"page {n}"),
    "a long common beginning": lambda n: (n, f"http://a/{'x' * 300}/{n}", f"page {n}"),
    "one row repeated": lambda n: (1, "http://a/", "page"),
}


@pytest.mark.parametrize(
    "page", SKEWED_PAGE_GENERATORS.values(), ids=SKEWED_PAGE_GENERATORS
)
def test_skewed_sort_keys_are_balanced_across_partitions(spark, tmp_path, page):
    pages = list(map(page, range(120)))
    manifest_df = write_archive(
        create_df(spark, PAGE_SCHEMA, *pages),
        str(tmp_path),
        ArchiveLayout(min_ranges=4),
    )
    assert [entry.records for entry in manifest_df.collect()] == [30] * 4
    actual = read_archive(spark, str(tmp_path)).collect()
    payloads_by_id = {row.record_id: row.payload for row in actual}
    assert len(payloads_by_id) == len(pages)
    payloads = (
        payloads_by_id[row.refers_to or row.record_id].decode() for row in actual
    )
    assert sorted(payloads) == sorted(html for _, _, html in pages)
    assert sum(row.record_type == "response" for row in actual) == len(
        {page[2] for page in pages}
    )


def test_read_rejects_file_with_missing_records(spark, tmp_path):
    write_archive(create_df(spark, PAGE_SCHEMA, (1, "http://a/", "x")), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(gzip.compress(b""))
    with pytest.raises(PythonException, match="has 0 of 1 records"):
        read_archive(spark, str(tmp_path)).collect()


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    small_pages = [(1, "u", "ab"), (1, "u", "ab"), (2, "u", "ab")]
    pages_df = create_df(
        spark, PAGE_SCHEMA, *small_pages, (3, "u", "abc"), (4, "u", "abc")
    )
    write_archive(pages_df, str(tmp_path), ArchiveLayout(min_revisit_bytes=3))
    actual = records(read_archive(spark, str(tmp_path)), "page_id")
    assert [row["record_type"] for row in actual] == ["response"] * 4 + ["revisit"]
    assert len({row["record_id"] for row in actual}) == 5


def test_job_handles_edge_case_pages(spark, tmp_path):
    long_html = "é" * 2_000_000
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        *[
            (4, None, None),
            (3, "", ""),
            (None, "http://a/", ""),
            (None, "http://b/", "alone"),
        ],
        *[(7, "http://a/ b\r\nWARC-Type: x", "twice")] * 2,
        *[(9, "http://a/" + "x" * 5000, long_html), (-2, "http://z/", long_html)],
    )
    corpus = write_corpus(
        tmp_path, pages=add_conflicting_columns(pages_df, "digest", "range", "payload")
    )

    def get_size_and_digest(text):
        return (
            len(text.encode()),
            base64.b32encode(hashlib.sha1(text.encode()).digest()).decode(),
        )

    assert collect_sorted(jobs.archived_pages(spark, corpus).drop("file")) == [
        (-2, *get_size_and_digest(long_html), "response", None),
        (3, *get_size_and_digest(""), "response", None),
        (4, *get_size_and_digest(""), "revisit", 3),
        (7, *get_size_and_digest("twice"), "response", None),
        (7, *get_size_and_digest("twice"), "revisit", 7),
        (9, *get_size_and_digest(long_html), "revisit", -2),
        (None, *get_size_and_digest(""), "revisit", 3),
        (None, *get_size_and_digest("alone"), "response", None),
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(create_df(spark, PAGE_SCHEMA), str(tmp_path)).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0
