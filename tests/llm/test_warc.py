"""Tests for WARC round trips, third-party archives and corruption handling.

All pages are synthetic, and the malformed archives are corrupted deliberately.
"""

import base64
import hashlib
import random
import struct
from collections import Counter

import pytest
import zstandard

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_sorted, uses_jobs
from wearcast.llm import queries, queries_sql, warc
from wearcast.sources import files
from wearcast.validation import InputError

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(body, length=None, extra=b""):
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n%b"
        b"WARC-Date: 2020-01-02T03:04:05Z\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    ) % (extra, len(body) if length is None else length, body)


@pytest.fixture(scope="module")
def dictionary():
    return zstandard.train_dictionary(
        2_000, [record(prose(n, 99).encode()) for n in range(99)]
    )


def make_dictionary_frame(content):
    return struct.pack("<II", 0x184D2A5D, len(content)) + content


def test_decodes_chunked_bodies_with_raw_or_decoded_digest(spark, tmp_path):
    body = b"one\r\n0\r\n, two"
    chunks = b"8;x=y\r\none\r\n0\r\n\r\n5\r\n, two\r\n0\r\n\r\n"
    chunked_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    # Synthetic cases: (HTTP response, digest input, expected payload).
    cases = [
        (chunked_headers + chunks, body, body),
        (chunked_headers + chunks, chunks, body),
        (chunked_headers + body, body, body),
        (chunked_headers + chunks[:12], chunks[:12], chunks[:12]),
        (b"HTTP/1.0 200 OK\n\n" + chunks, chunks, chunks),
        (chunked_headers + chunks, b"another body", None),
    ]
    extra = b"Content-Type: application/http\r\nWARC-Payload-Digest: sha1:%b\r\n"
    records = [
        record(
            response,
            extra=extra % base64.b32encode(hashlib.sha1(digest_input).digest()),
        )
        for response, digest_input, _ in cases
    ]
    (tmp_path / "crawl.warc.zst").write_bytes(
        b"".join(map(zstandard.compress, records))
    )
    actual = (
        warc.read_archives(spark, str(tmp_path), strict=False)
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in actual] == [payload for *_, payload in cases]
    assert [bool(row.error) for row in actual] == [False] * 5 + [True]


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    large_html = prose(1, 300)
    boundary_html = "é" * 50
    small_html = "s" * 99
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        *(prose(n, 200) for n in range(10, 70)),
    ]
    rows = [(100 + n, f"http://a.example/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (n, "http://a.example/ü \r\nWARC-Type: x", large_html)
        for n in (7, -3, -3, None, 9)
    ]
    rows += [
        (1, None, boundary_html),
        (2, "", boundary_html),
        (3, None, small_html),
        (4, None, small_html),
    ]
    output_dir = str(tmp_path / "web archives")
    warc.write_archives(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows).repartition(2)),
        output_dir,
    )

    def build_expected_row(page_id, html):
        original_id = {7: -3, None: -3, 9: -3, 2: 1}.get(page_id)
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        )

    records_df = warc.read_archives(spark, output_dir)
    actual = [row[:5] for row in warc.resolve_revisits(records_df).collect()]
    assert Counter(actual) == Counter(
        build_expected_row(page_id, html) for page_id, _, html in rows
    )
    stored_rows = collect_sorted(records_df, "archive", "offset", "payload")
    assert {row[2] for row in stored_rows} == {
        None,
        *((row[2] or "").encode() for row in rows),
    }
    streamed_df = warc.read_archives(spark, output_dir, stream_above=0)
    assert collect_sorted(streamed_df, "archive", "offset", "payload") == stored_rows


def test_large_partition_is_split_into_self_contained_archives(spark, tmp_path):
    rows = [(n, None, prose(n, 30_000 if n == 77 else 200)) for n in range(300)]
    archive_dir = tmp_path / "archives"
    max_bytes = 50_000
    warc.write_archives(
        create_df(spark, PAGES_SCHEMA, rows).coalesce(1),
        tmp_path,
        max_archive_bytes=max_bytes,
    )

    records = collect_sorted(
        warc.read_archives(spark, str(archive_dir)), "archive", "payload"
    )
    assert Counter(payload for _, payload in records) == Counter(
        row[2].encode() for row in rows
    )
    counts = Counter(archive.rpartition("/")[2] for archive, _ in records)
    assert len(counts) > 3
    assert all(
        (archive_dir / name).stat().st_size <= max_bytes or n == 1
        for name, n in counts.items()
    )


def test_interrupted_or_truncated_output_is_rejected_until_rewritten(
    spark, tmp_path, monkeypatch
):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(n, None, prose(n, 50)) for n in range(250)]
    ).repartition(4)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_json", lambda *_: 1 / 0)
        warc.write_archives(pages_df, str(tmp_path))
    with pytest.raises(InputError, match="incomplete"):
        warc.read_archives(spark, str(tmp_path))

    warc.write_archives(pages_df, str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == 250
    next(tmp_path.glob("archives/pages*")).write_bytes(b"")
    with pytest.raises(InputError, match="incomplete"):
        warc.read_archives(spark, str(tmp_path))
    assert 0 < warc.read_archives(spark, str(tmp_path), strict=False).count() < 250


def test_reads_large_archive_from_hadoop_filesystem(spark, tmp_path):
    bodies = [random.Random(n).randbytes(700_000) for n in range(100)]
    content = b"".join(zstandard.compress(record(body)) for body in bodies)
    assert (tmp_path / "crawl.warc.zst").write_bytes(content) > 64 * 2**20
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.crawls.link./mounted", tmp_path.as_uri())
    records_df = warc.read_archives(session, "viewfs://crawls/mounted")
    actual = collect_sorted(records_df, "offset", "payload_digest")
    assert [digest for _, digest in actual] == [
        hashlib.sha256(x).hexdigest() for x in bodies
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none"))
    assert (
        warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "none"))).count()
        == 0
    )


def test_reads_third_party_archives(spark, tmp_path, dictionary):
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    folded_header_record = record(
        b"body", extra=b"WARC-Block-Digest: sha1:%b\r\nNote: a\r\n\tb\r\n" % digest
    )
    dict_compressed = zstandard.ZstdCompressor(dict_data=dictionary).compress(
        folded_header_record
    )
    archives = {
        "plain": zstandard.ZstdCompressor(write_content_size=False).compress(
            folded_header_record
        ),
        "dictionary": make_dictionary_frame(dictionary.as_bytes()) + dict_compressed,
        "packed": make_dictionary_frame(zstandard.compress(dictionary.as_bytes()))
        + dict_compressed,
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    records_df = warc.read_archives(spark, str(tmp_path))
    assert (
        collect_sorted(records_df, "payload", "headers.note") == [(b"body", "a b")] * 3
    )


def test_corruption_is_reported_without_affecting_other_records(
    spark, tmp_path, dictionary
):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(record(b"good"))
    recoverable = {
        "content-length": compress(record(b"body", length=3)),
        "have its content-length": compress(record(b"body", length=5)),
        "not have its content-length": compress(record(b"two") + record(b"records")),
        "no WARC header": compress(b"HTTP/1.1 200 OK\r\n\r\n"),
        "no warc-date": compress(record(b"body").replace(b"WARC-Date", b"Date")),
        "malformed warc-date": compress(
            record(b"body").replace(b"2020-01", b"January")
        ),
        "without a name": compress(record(b"body", extra=b"stray\r\n")),
        "block does not match": compress(
            record(b"body", extra=b"WARC-Block-Digest: md5:00\r\n")
        ),
        "payload does not match": compress(
            record(b"body", extra=b"WARC-Payload-Digest: md5:00\r\n")
        ),
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        "Dictionary mismatch": zstandard.ZstdCompressor(dict_data=dictionary).compress(
            record(b"")
        ),
    }
    fatal = {
        "ends inside a frame": valid_frame + valid_frame[:-6],
        "no Zstandard frame": valid_frame + b"junk" + valid_frame,
        "after the start": valid_frame
        + make_dictionary_frame(dictionary.as_bytes())
        + valid_frame,
    }
    for error, content in (
        fatal | {k: valid_frame + v + valid_frame for k, v in recoverable.items()}
    ).items():
        (tmp_path / f"{error}.warc.zst").write_bytes(content)

    records = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    for error in [*recoverable, *fatal]:
        archive_rows = [
            row for row in records if row.archive.endswith(f"/{error}.warc.zst")
        ]
        assert [row.payload for row in archive_rows] == [b"good", None, b"good"][
            : 2 + (error in recoverable)
        ]
        assert error in archive_rows[1].error and archive_rows[1].offset == len(
            valid_frame
        )
    with pytest.raises(Exception, match=f"at byte {len(valid_frame)}"):
        warc.read_archives(spark, str(tmp_path)).collect()


@uses_jobs(queries.archive_pages)
def test_archive_pages_matches_sql_and_writes_standard_zstd(runs, database):
    expected = database.sql(queries_sql.ARCHIVE_PAGES).df()
    assert_same_rows(runs[queries.archive_pages], expected)
    n_records = 0
    for path in runs.folder(queries.archive_pages).glob("archives/pages.warc.zst*"):
        content = path.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        decoder = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content[8 : 8 + size])
        )
        decompressed = decoder.stream_reader(content, read_across_frames=True).read()
        assert magic == 0x184D2A5D and decompressed.startswith(b"WARC/1.1\r\n")
        n_records += decompressed.count(b"WARC/1.1\r\nWARC-Type: ")
    assert n_records == len(expected)
