"""Read Zstandard-compressed WARC archives.

An archive may start with a skippable frame containing a dictionary. Each subsequent frame holds exactly
one record, so records can be fetched by offset and a corrupt record doesn't affect the others.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.llm.frames import Batches, map_batches, materialize
from offerloom.operators.joins import salted_join

# Magic numbers for Zstandard frames, skippable frames and the dictionary frame.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER = "<II"
SKIPPABLE_HEADER_BYTES = 8
BLANK_LINE = b"\r\n\r\n"
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
HEADER_LINE = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)", re.DOTALL)
DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")

READ_CHUNK_BYTES = 1 << 12
BATCH_BYTES = 1 << 21
RECORD_SCHEMA = """archive string, offset long, error string, record_type string, record_id string, target_uri string,
    refers_to string, headers map<string, string>, http_headers string, payload binary"""


class ArchiveError(ValueError):
    """Raised when an archive or record is malformed."""


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.split(r"\r\n(?![ \t])", raw_headers.decode(errors="replace"))
    if version not in VERSIONS:
        raise ArchiveError("the record doesn't start with a known WARC version")
    headers = {}
    for line in lines:
        if not (match := HEADER_LINE.fullmatch(line)):
            raise ArchiveError("a header line is malformed")
        name = match[1].lower()
        value = " ".join(match[2].split())
        if name in headers and name in MANDATORY_HEADERS:
            raise ArchiveError(f"the header {name} is repeated")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in MANDATORY_HEADERS:
        if not headers.get(name):
            raise ArchiveError(f"the header {name} is missing")
    if not DATE.fullmatch(headers["warc-date"]):
        raise ArchiveError("the header warc-date is no UTC date")
    return headers


def _check_digest(block: bytes, digest_header: str) -> None:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ArchiveError("the block doesn't have its stated digest")


def parse_record(data: bytes) -> dict:
    """Parse a record into its fields, validating its headers, content length and block digest."""
    raw_headers, _, rest = data.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = rest.removesuffix(BLANK_LINE)
    if len(block) == len(rest):
        raise ArchiveError("the record doesn't end with two line breaks")
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise ArchiveError(
            f"the header content-length is {headers['content-length']}, but {len(block)} bytes follow"
        )
    _check_digest(block, headers.get("warc-block-digest", ""))
    http_headers, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(BLANK_LINE)
        http_headers = raw_http_headers.decode("latin-1")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _decode_frame(
    file: pa.NativeFile, offset: int, codec: zstandard.ZstdDecompressor, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    decompressor = codec.decompressobj()
    parts = []
    size = 0
    while not decompressor.eof:
        if not (chunk := file.read_at(READ_CHUNK_BYTES, offset)):
            raise ArchiveError("the archive ends inside a frame")
        parts.append(decompressor.decompress(chunk))
        offset = offset + len(chunk)
        size = size + len(parts[-1])
        if size > max_bytes:
            raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
    return b"".join(parts), offset - len(decompressor.unused_data)


def _find_next_frame(file: pa.NativeFile, offset: int) -> int:
    """Return the offset of the next frame's magic number, or the file size if there is none."""
    while len(chunk := file.read_at(READ_CHUNK_BYTES, offset)) >= len(FRAME_MAGIC):
        if (index := chunk.find(FRAME_MAGIC)) >= 0:
            return offset + index
        offset += len(chunk) - len(FRAME_MAGIC) + 1
    return file.size()


def _load_dictionary_codec(
    file: pa.NativeFile, size: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if size > max_bytes:
        raise ArchiveError(f"the dictionary has more than {max_bytes} bytes")
    dictionary = file.read_at(size, SKIPPABLE_HEADER_BYTES)
    if dictionary.startswith(FRAME_MAGIC):
        dictionary, _ = _decode_frame(
            pa.BufferReader(dictionary), 0, zstandard.ZstdDecompressor(), max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def archive_records(file: pa.NativeFile, max_record_bytes: int) -> Iterator[dict]:
    """Yield the ``offset`` of each record in an archive, with either its parsed fields or an ``error``."""
    codec = zstandard.ZstdDecompressor()
    offset = 0
    file_size = file.size()
    while offset < file_size:
        frame_end = None
        try:
            header = file.read_at(SKIPPABLE_HEADER_BYTES, offset).ljust(
                SKIPPABLE_HEADER_BYTES, b"\0"
            )
            magic, skip_bytes = struct.unpack(SKIPPABLE_HEADER, header)
            if magic not in SKIPPABLE_MAGICS:
                data, frame_end = _decode_frame(file, offset, codec, max_record_bytes)
                yield {"offset": offset, **parse_record(data)}
            elif offset + SKIPPABLE_HEADER_BYTES + skip_bytes > file_size:
                raise ArchiveError("the archive ends inside a skippable frame")
            else:
                frame_end = offset + SKIPPABLE_HEADER_BYTES + skip_bytes
                if offset == 0 and magic == DICTIONARY_MAGIC:
                    codec = _load_dictionary_codec(file, skip_bytes, max_record_bytes)
        except (ArchiveError, zstandard.ZstdError) as error:
            yield {"offset": offset, "error": str(error)}
        offset = frame_end or _find_next_frame(file, offset + 1)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 28,
    streamed: bool = False,
) -> DataFrame:
    """Read the ``*.warc.zst`` files under ``path`` into one row per record. Header names are lowercased.

    If ``strict``, a record that is corrupt or exceeds ``max_record_bytes`` fails the job.
    Otherwise its row has only ``archive``, ``offset`` and ``error``, and reading resumes at the
    next frame. Missing optional headers are null, duplicate records are preserved, empty payloads
    are zero-length binary values, and an empty archive or directory returns no rows.

    By default Spark loads each archive in full, from any supported file system and up to its 2 GB limit, so
    a task needs several times the archive size in memory. If ``streamed``, tasks open the archives through
    PyArrow instead and hold one frame at a time, which requires a file system that PyArrow supports.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    sources = files.selectExpr(
        "_metadata.file_path as archive",
        "binary(null) as content" if streamed else "content",
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def open_archive(uri: str, content: pa.Scalar) -> pa.NativeFile:
        if content.is_valid:
            return pa.BufferReader(content.as_buffer())
        filesystem, file_path = FileSystem.from_uri(uri)
        return filesystem.open_input_file(file_path)

    def parse_batches(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for uri, content in zip(
                batch["archive"].to_pylist(), batch["content"], strict=True
            ):
                with open_archive(uri, content) as file:
                    for record in archive_records(file, max_record_bytes):
                        if strict and "error" in record:
                            raise ArchiveError(
                                f"{uri} at offset {record['offset']}: {record['error']}"
                            )
                        rows.append(record | {"archive": uri})
                        if (
                            buffered_bytes := buffered_bytes
                            + READ_CHUNK_BYTES
                            + len(record.get("payload", b""))
                        ) >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(sources, parse_batches, RECORD_SCHEMA)


def build_payload_index(records: DataFrame) -> DataFrame:
    """Build an index of each record's location, ``payload_bytes`` and SHA-256 ``payload_digest``.

    Revisit records take the size and digest of the record they refer to, or nulls if it isn't in ``records``.
    """
    payload = F.struct(
        F.length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest"),
    )
    cols = ["archive", "offset", "record_type", "record_id", "target_uri", "refers_to"]
    index = materialize(
        records.select(
            *cols, F.when(F.col("record_type") != "revisit", payload).alias("own")
        )
    )
    originals = index.where("own is not null").groupBy(
        F.col("record_id").alias("refers_to")
    )
    resolved = salted_join(
        index,
        originals.agg(F.min("own").alias("original")),
        ["refers_to"],
        "left",
        "record_id",
    )
    metadata = F.coalesce("own", "original")
    return resolved.select(
        *cols,
        metadata["bytes"].alias("payload_bytes"),
        metadata["digest"].alias("payload_digest"),
    )
