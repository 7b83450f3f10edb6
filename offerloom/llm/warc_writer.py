"""Write pages to Zstandard-compressed WARC archives with payload deduplication."""

import hashlib
import string
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.llm.frames import (
    Batches,
    skew_join,
    deduplicate_by_id,
    map_batches,
    materialize,
)
from offerloom.llm.warc import (
    BLANK_LINE,
    DICTIONARY_MAGIC,
    SKIPPABLE_HEADER,
    SKIPPABLE_MAGICS,
)
from offerloom.session import run_concurrently
from offerloom.sources.folders import Folder

RECORD_ID_TEMPLATE = "<urn:page:{}>"
# Standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_BYTES = 1 << 15
DICTIONARY_SAMPLES = 256
# Spark's text writer passes arbitrary bytes through but appends a separator to each row. Use an empty
# skippable frame as the separator so that readers ignore it.
EMPTY_FRAME = struct.pack(SKIPPABLE_HEADER, SKIPPABLE_MAGICS[0], 0).decode()


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``write_archives``."""
    return F.regexp_extract(
        record_id, RECORD_ID_TEMPLATE.format(r"(-?\d+)"), 1
    ).try_cast("long")


def _serialize_record(page: dict, date: str) -> bytes:
    is_revisit = page["original"] is not None
    payload = page["payload"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": RECORD_ID_TEMPLATE.format(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": RECORD_ID_TEMPLATE.format(page["original"]),
        }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def _compress_records(records: list[bytes]) -> Iterator[bytes]:
    """Yield the compressed frames of one archive, omitting the dictionary if there are too few records to train it."""
    samples = records[:: len(records) // DICTIONARY_SAMPLES + 1]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        yield struct.pack(
            SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed_dict)
        ) + compressed_dict
    yield from map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        records,
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of a page with a lower id, with the lowest such id as ``original``."""
    candidates = pages.filter(F.length("payload") >= min_bytes)
    digests = materialize(
        candidates.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("count")
    )
    duplicates = skew_join(
        digests, materialize(groups.filter("count > 1")), ["digest"], "count"
    )
    return materialize(
        duplicates.filter("page_id > original").select("page_id", "original")
    )


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 16 << 20,
) -> int:
    """Write one record per page to an empty or new directory and return the record count.

    Among pages with identical ``html`` of at least ``min_revisit_bytes``, the lowest id is written as a
    response record and the rest as revisit records. Each archive holds about ``archive_bytes`` of records.
    Spark writes and commits the files, so any supported file system works and task retries add no duplicates.
    Once all files are committed, they are renamed to ``*.warc.zst`` and an ``_ARCHIVED`` marker is written.

    A null ``html`` becomes an empty payload, a null or empty ``url`` becomes ``about:blank``, and long pages
    are not truncated. Ids are handled as in ``deduplicate_by_id``, other columns are ignored, and empty
    input produces no archives.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} isn't empty")
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = deduplicate_by_id(
        pages.select(F.col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )

    def split_into_archives(batches: Batches) -> Iterator[list[bytes]]:
        records, buffered_bytes = [], 0
        for page in (page for batch in batches for page in batch.to_pylist()):
            records.append(_serialize_record(page, date))
            if (buffered_bytes := buffered_bytes + len(records[-1])) >= archive_bytes:
                yield records
                records, buffered_bytes = [], 0
        if records:
            yield records

    def compress_batches(batches: Batches) -> Batches:
        for records in split_into_archives(batches):
            yield pa.record_batch({"archive": [b"".join(_compress_records(records))]})

    sorted_pages = pages.join(
        _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    ).sortWithinPartitions("page_id")
    archives = map_batches(sorted_pages, compress_batches, "archive binary").selectExpr(
        "string(archive)"
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        path, compression="none", lineSep=EMPTY_FRAME
    )
    stems = [
        name.removesuffix(".txt") for name in folder.names() if name.endswith(".txt")
    ]
    run_concurrently(
        pages.sparkSession,
        [partial(folder.rename, f"{stem}.txt", f"{stem}.warc.zst") for stem in stems],
    )
    record_count = pages.count()
    folder.write_note("_ARCHIVED", {"records": record_count})
    return record_count
