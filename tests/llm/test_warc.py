"""Tests for Zstandard WARC archives, covering round trips and deliberately corrupted records."""

import base64
import hashlib
import random
import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from offerloom.llm.frames import SCHEMAS
from offerloom.llm.warc import archive_records, build_payload_index, read_archives
from offerloom.llm.warc_writer import write_archives
from offerloom.sources.inputs import create_local_frame
from tests.llm.corpus import collect_by_id, generate_words, add_conflicting_columns

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nwarc-date: 2024-05-06T07:08:09Z\r\n"
    b"X-Note: one\r\n two\r\nWARC-Block-Digest: sha1:%b\r\nContent-Length: 9\r\n\r\nab\r\n\r\ncde\r\n\r\n"
) % base64.b32encode(hashlib.sha1(b"ab\r\n\r\ncde").digest())


def skippable(content: bytes, magic: int = 0x184D2A5D) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def parse_archive(archive: bytes, max_record_bytes: int = 1 << 20) -> list[dict]:
    return list(archive_records(pa.BufferReader(archive), max_record_bytes))


@pytest.mark.parametrize("stored", [bytes, zstandard.compress])
def test_reads_dictionary_from_leading_skippable_frame(stored):
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + " ".join(generate_words(n, 20)).encode() for n in range(200)]
    )
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dictionary_frame = skippable(stored(dictionary.as_bytes()))
    first, second = parse_archive(
        dictionary_frame + frame + skippable(b"ignored", 0x184D2A50) + frame
    )
    assert (first["offset"], second["offset"]) == (
        len(dictionary_frame),
        len(dictionary_frame + frame) + 15,
    )
    assert (second["payload"], second["headers"]["x-note"], second["target_uri"]) == (
        b"ab\r\n\r\ncde",
        "one two",
        None,
    )
    assert "ictionary" in parse_archive(frame)[0]["error"]


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (RECORD.replace(b"WARC/1.0", b"HTTP/1.1"), "version"),
        (RECORD.replace(b"WARC-Type: resource\r\n", b""), "warc-type is missing"),
        (RECORD.replace(b"X-Note", b"Content-Length"), "repeated"),
        (RECORD.replace(b"X-Note:", b"X Note"), "malformed"),
        (RECORD.replace(b"2024-05-06T", b"May 6 "), "date"),
        (RECORD.replace(b"Length: 9", b"Length: 8"), "9 bytes follow"),
        (RECORD.replace(b"cde", b"xyz"), "digest"),
        (RECORD[:-2], "line breaks"),
        (RECORD + RECORD, "bytes follow"),
        (RECORD * 10_000, "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_other_records(damaged, complaint):
    records = parse_archive(
        b"".join(map(zstandard.compress, [RECORD, damaged, RECORD]))
    )
    assert ["error" in record for record in records] == [False, True, False]
    assert complaint in records[1]["error"]


def test_reports_invalid_bytes_and_truncated_frames():
    frame = zstandard.compress(RECORD)
    assert [
        "error" in record
        for record in parse_archive(b"junk" * 3000 + frame + frame[:-3])
    ] == [True, False, True]
    assert "skippable" in parse_archive(skippable(b"dictionary")[:-1])[0]["error"]
    assert parse_archive(b"") == []


def test_strict_read_fails_on_corrupt_record(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(
        zstandard.compress(RECORD[:-2]) + zstandard.compress(RECORD)
    )
    assert [
        row.error is None
        for row in read_archives(spark, str(tmp_path), strict=False).collect()
    ] == [False, True]
    with pytest.raises(PythonException, match="a.warc.zst at offset 0"):
        read_archives(spark, str(tmp_path)).collect()


def test_round_trip_preserves_pages(shuffling, tmp_path):
    html_by_id = {
        page_id: f"<p>{' '.join(generate_words(page_id, 60))}</p>\r\n\r\n"
        for page_id in range(10, 400)
    }
    html_by_id |= {
        -1: "é" * 50,
        1: "é" * 50,
        2: "é" * 50,
        3: "x" * 99,
        4: "x" * 99,
        5: None,
        6: "",
    }
    html_by_id[7] = " ".join(generate_words(1, 500_000))
    rows = [
        (
            page_id,
            None if page_id == 5 else f"https://example.org/{page_id} é\r\n",
            html,
        )
        for page_id, html in html_by_id.items()
    ]
    pages_df = add_conflicting_columns(
        create_local_frame(
            shuffling, [*rows, rows[0], (None, "u", "no id")], SCHEMAS["pages"]
        )
    )
    archive_dir = f"{tmp_path}/new archives"
    assert write_archives(pages_df, archive_dir, archive_bytes=40_000) == len(
        html_by_id
    )
    assert any(
        path.read_bytes()[:4] == skippable(b"")[:4]
        for path in tmp_path.rglob("*.warc.zst")
    )

    records = collect_by_id(read_archives(shuffling, archive_dir), "record_id")
    index = collect_by_id(
        build_payload_index(read_archives(shuffling, archive_dir)), "record_id"
    )
    for page_id, html in html_by_id.items():
        payload = (html or "").encode()
        record = records[f"<urn:page:{page_id}>"]
        entry = index[f"<urn:page:{page_id}>"]
        expected = (
            ("revisit", "<urn:page:-1>", b"")
            if page_id in (1, 2)
            else ("response", None, payload)
        )
        assert (
            record["record_type"],
            record["refers_to"],
            record["payload"],
        ) == expected
        assert (entry["payload_bytes"], entry["payload_digest"]) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
    assert (
        records["<urn:page:3>"]["target_uri"] == "https://example.org/3%20%C3%A9%0D%0A"
    )

    assert (
        collect_by_id(read_archives(shuffling, archive_dir, streamed=True), "record_id")
        == records
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_reads_large_archive_from_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./crawl", tmp_path.as_uri()
    )
    pages_df = create_local_frame(
        spark, [(1, "https://example.org/", "<p>small</p>")], SCHEMAS["pages"]
    )
    write_archives(pages_df, "viewfs://archives/crawl/new")

    payload = random.Random(1).randbytes(1 << 20)
    header = RECORD[: RECORD.index(b"X-Note")] + b"Content-Length: %d\r\n\r\n" % len(
        payload
    )
    (tmp_path / "new/large.warc.zst").write_bytes(
        zstandard.compress(header + payload + b"\r\n\r\n") * 100
    )
    digest_counts_df = (
        build_payload_index(read_archives(spark, "viewfs://archives/crawl/new"))
        .groupBy("payload_digest")
        .count()
    )
    expected = {
        hashlib.sha256(payload).hexdigest(): 100,
        hashlib.sha256(b"<p>small</p>").hexdigest(): 1,
    }
    assert dict(digest_counts_df.collect()) == expected


def test_empty_input_yields_no_records(spark, tmp_path):
    assert (
        write_archives(
            create_local_frame(spark, [], SCHEMAS["pages"]), f"{tmp_path}/none"
        )
        == 0
    )
    assert build_payload_index(read_archives(spark, f"{tmp_path}/none")).isEmpty()
