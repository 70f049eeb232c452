"""Write web pages as WARC 1.1 archives (ISO 28500) and read them back, tolerating corruption.

By convention, each record is a separate gzip member, which allows random access by offset. Archives whose
names end in .warc are read as uncompressed. Executors access the files through pyarrow.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetally.llm.arrays import slice_batches
from chargetally.llm.corpus import text_or_empty
from chargetally.operators.rows import shuffle_partitions, union_all
from chargetally.tasks.files import open_for_seeking, write_file_atomically
from chargetally.workspace import escape_glob, qualify_path

SUFFIX, PLAIN_SUFFIX = ".warc.gz", ".warc"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BYTES_PER_STEP = 1 << 14


class Record(NamedTuple):
    """A byte range of an archive starting at `offset`. It is `intact` if it decodes to a record that passes validation."""

    offset: int
    length: int
    intact: bool
    headers: dict[str, str]
    block: bytes


def _serialize_record(
    page_id: str | None, url: str | None, html: bytes, date: str
) -> bytes:
    digest = hashlib.sha256(html).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": quote(page_id or ""),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return gzip.compress(
        header_text.encode() + _BLANK_LINE + html + _BLANK_LINE,
        compresslevel=1,
        mtime=0,
    )


def pack_archives(
    pages: DataFrame, date: str, archive_bytes: int = 8 << 20
) -> DataFrame:
    """Return `archive` name and `content` rows, with one record dated `date` per input `page_id`, `url` and `html`.

    Each task builds its own archives, avoiding a shuffle. Null HTML produces an empty record, a null URL
    becomes about:blank, and duplicate rows produce separate records. Other columns are ignored.
    """

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        content = bytearray()
        for batch in slice_batches(batches, "html"):
            for page in zip(*batch.to_pydict().values()):
                content += _serialize_record(*page, date)
                if len(content) >= archive_bytes:
                    yield bytes(content)
                    content.clear()
        if content:
            yield bytes(content)

    def build_named_archives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index, content in enumerate(pack_records(batches)):
            name = f"pages-{TaskContext.get().partitionId():06}-{index:05}{SUFFIX}"
            yield pa.record_batch({"archive": [name], "content": [content]})

    html = text_or_empty("html").cast("binary").alias("html")
    rows = pages.select(
        F.col("page_id").cast("string"), F.make_valid_utf8("url").alias("url"), html
    )
    return rows.mapInArrow(build_named_archives, "archive string, content binary")


def write_archives(archives: DataFrame, folder: str) -> None:
    """Atomically write each `content` to its `archive` path under `folder`. Writes run on the executors."""
    uri = qualify_path(archives.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["archive"], batch["content"]):
                write_file_atomically(uri, name.as_py(), content.as_buffer())
            yield batch.select(["archive"])

    archives.select("archive", "content").mapInArrow(
        write_batches, "archive string"
    ).write.format("noop").mode("append").save()


def _find_next_record(file: pa.NativeFile, archive: str, position: int) -> int:
    """Return the offset of the first intact record at or after `position`, or the file size if there is none."""
    lookahead = _BYTES_PER_STEP
    while position < file.size():
        for record in iter_records(file.read_at(lookahead, position), archive):
            if record.intact:
                return position + record.offset
        if position + lookahead >= file.size():
            break
        lookahead *= 2
    return file.size()


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the `path` column relative to `folder`, stripping the scheme, host and leading directories."""
    depth = urlsplit(qualify_path(spark, folder)).path.rstrip("/").count("/")
    return F.regexp_replace("path", f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", "")


def read_replicas(
    spark: SparkSession, folders: Mapping[str, str], split_bytes: int = 32 << 20
) -> DataFrame:
    """Read the archives in each replica's folder as rows of `replica`, `archive` name, `offset` and `content`.

    Folders are scanned recursively, and an archive's name is its path relative to the replica's folder.
    Files of any size are split across tasks at the first intact record after each multiple of `split_bytes`.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, archive, uri, split_start in zip(*batch.to_pydict().values()):
                with open_for_seeking(uri) as file:
                    start = split_start and _find_next_record(
                        file, archive, split_start
                    )
                    stop = _find_next_record(file, archive, split_start + split_bytes)
                    if start < stop:
                        split_columns = {
                            "offset": [start],
                            "content": [file.read_at(stop - start, start)],
                        }
                        yield pa.record_batch(
                            {
                                "replica": [replica],
                                "archive": [archive],
                                **split_columns,
                            }
                        )

    glob_pattern = f"*{{{SUFFIX},{PLAIN_SUFFIX}}}"
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    splits = union_all(
        reader.load(escape_glob(folder)).select(
            F.lit(replica).alias("replica"),
            _relative_path(spark, folder).alias("archive"),
            "_metadata.file_path",
            F.expr(f"explode(sequence(0L, length, {split_bytes}L)) AS start"),
        )
        for replica, folder in folders.items()
    )
    splits = splits.repartition(shuffle_partitions(spark), "file_path", "start")
    return splits.mapInArrow(
        read_splits, "replica string, archive string, offset long, content binary"
    )


def _decompress_member(content: bytes, offset: int) -> tuple[bytes, int] | None:
    """Return the data and end offset of the gzip member at `offset`, or None if it is corrupt or truncated."""
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    try:
        while not decompressor.eof and offset < len(content):
            chunks.append(
                decompressor.decompress(
                    compressed := content[offset : offset + _BYTES_PER_STEP]
                )
            )
            offset += len(compressed)
    except zlib.error:
        return None
    return (
        (b"".join(chunks), offset - len(decompressor.unused_data))
        if decompressor.eof
        else None
    )


def _is_digest_valid(digest_header: str, block: bytes) -> bool:
    """Verify `block` against its digest. Missing digests and unsupported algorithms are treated as valid."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _parse_header(header_bytes: bytes) -> tuple[str, dict[str, str]]:
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    return version, {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_record(data: bytes) -> tuple[bool, dict[str, str], bytes]:
    header_bytes, _, rest = data.partition(_BLANK_LINE)
    version, headers = _parse_header(header_bytes)
    block = rest.removesuffix(_BLANK_LINE)
    is_complete = len(block) < len(rest) and headers.get("content-length") == str(
        len(block)
    )
    intact = (
        version.startswith("WARC/")
        and is_complete
        and _is_digest_valid(headers.get("warc-block-digest", ""), block)
    )
    return intact, headers, block


def _read_uncompressed_record(content: bytes, offset: int) -> tuple[bytes, int] | None:
    """Return the uncompressed record at `offset` and its end offset, or None if corrupt, as its length may be wrong too."""
    header_end = content.find(_BLANK_LINE, offset)
    length = _parse_header(content[offset : max(offset, header_end)])[1].get(
        "content-length", ""
    )
    if not re.fullmatch("[0-9]{1,18}", length):
        return None
    end = header_end + int(length) + 2 * len(_BLANK_LINE)
    is_terminated = content.startswith(_BLANK_LINE, end - len(_BLANK_LINE))
    return (
        (data, end)
        if is_terminated and _parse_record(data := content[offset:end])[0]
        else None
    )


def iter_records(content: bytes, archive: str = "") -> Iterator[Record]:
    """Yield records that cover every byte exactly once. A corrupt range extends to the next readable record."""
    magic, read_record = (
        (_WARC_MAGIC, _read_uncompressed_record)
        if archive.endswith(PLAIN_SUFFIX)
        else (_GZIP_MAGIC, _decompress_member)
    )
    consumed = offset = 0
    while (offset := content.find(magic, offset)) >= 0:
        if result := read_record(content, offset):
            if consumed < offset:
                yield Record(consumed, offset - consumed, False, {}, b"")
            data, consumed = result
            yield Record(offset, consumed - offset, *_parse_record(data))
        offset = max(consumed, offset + 1)
    if consumed < len(content):
        yield Record(consumed, len(content) - consumed, False, {}, b"")


def read_pages(archives: DataFrame) -> DataFrame:
    """Parse the intact records in `read_replicas` output into `archive`, `offset`, `page_id`, `url` and `html`."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offset, content in zip(*batch.to_pydict().values()):
                pages = [
                    {
                        "archive": name,
                        "offset": offset + record.offset,
                        **get_page_metadata(record),
                        "html": record.block,
                    }
                    for record in iter_records(content, name)
                    if record.intact
                ]
                if pages:
                    yield pa.RecordBatch.from_pylist(pages)

    schema = "archive string, offset long, page_id string, url string, html binary"
    pages = archives.select("archive", "offset", "content").mapInArrow(
        parse_batches, schema
    )
    return pages.withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "html": F.col("html").cast("string"),
        }
    )


def get_page_metadata(record: Record) -> dict[str, str]:
    """Return `page_id` and `url` from the record's headers, defaulting to empty strings."""
    return {
        "page_id": record.headers.get("page-id", ""),
        "url": record.headers.get("warc-target-uri", ""),
    }
