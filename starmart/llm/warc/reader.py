"""Read WARC records directly from ZIP packages, using indexes to fetch only the needed ranges."""

import gzip
import json
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm import files
from starmart.llm.warc import zip_directory as zips
from starmart.llm.warc.records import BLANK_LINE, PAGE_ID_FIELD, REVISIT, Header
from starmart.llm.warc.zip_directory import DamagedArchive, Member
from starmart.llm.workers import prepare_workers, iter_rows
from starmart.operators.joins import lookup, union_all
from starmart.operators.skew import shuffle_partitions
from starmart.tables import BIGINT, BINARY, TEXT, schema

ARCHIVE_NAME_PATTERN = re.compile(r".*\.warc(\.gz)?")
INDEX_NAME_PATTERN = re.compile(r".*\.cdxj?(\.gz)?")
GZIP_MAGIC = b"\x1f\x8b"

# Records are partitioned by the span they start in, so a large package is read by many tasks.
SPAN_BYTES = 2**21
# Byte ranges at most this far apart are coalesced into a single read.
MAX_GAP_BYTES = 2**16
ENTRIES_PER_BATCH, RECORDS_PER_BATCH = 8192, 256

INDEX_ENTRY_SCHEMA = schema(
    package=TEXT, offset=BIGINT, length=BIGINT, url=TEXT, mime=TEXT
)
RECORD_SCHEMA = schema(
    package=TEXT,
    offset=BIGINT,
    record_id=TEXT,
    record_type=TEXT,
    url=TEXT,
    date=TEXT,
    page_id=BIGINT,
    stated_digest=TEXT,
    original_record=TEXT,
    payload=BINARY,
)


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``uri`` of each file matching a glob pattern, such as ``/crawls/*.wacz``."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("_metadata.file_path AS uri")
    )


def read_index(packages: DataFrame) -> DataFrame:
    """List the ``package``, ``offset`` and ``length`` of each record in the packages at ``uri``.

    ``url`` and ``mime`` come from the indexes, so records can be filtered before they are read.
    Only the ZIP directory and index members are fetched. An unindexed archive is scanned for record
    boundaries instead, and its rows have null ``url`` and ``mime``. Duplicate index entries or
    package URIs produce duplicate rows, which ``read_records`` deduplicates. Null URIs are skipped.
    """
    spark = packages.sparkSession
    prepare_workers(spark)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in iter_rows(batches):
            with _open_package(package["uri"]) as file:
                entries = (
                    {"package": package["uri"], **entry} for entry in _entries(file)
                )
                for batch in batched(entries, ENTRIES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(
                        batch, to_arrow_schema(INDEX_ENTRY_SCHEMA)
                    )

    partitioned = (
        packages.select("uri").dropna().repartition(shuffle_partitions(spark), "uri")
    )
    return partitioned.mapInArrow(list_entries, INDEX_ENTRY_SCHEMA)


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch and parse the records for any subset of ``read_index`` rows without extracting to disk.

    ``payload`` is the HTTP body. A revisit has no body; its ``original_record`` references the
    record that does. Missing header fields are null. A corrupt package or record fails the job
    with an error that identifies the package, to prevent silent data loss.
    """
    prepare_workers(entries.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (package, _), span in groupby(
            iter_rows(batches), itemgetter("package", "span")
        ):
            ranges = sorted({(entry["offset"], entry["length"]) for entry in span})
            with _open_package(package) as file:
                records = (
                    _parse_record(package, *chunk)
                    for chunk in _read_ranges(file, ranges)
                )
                for batch in batched(records, RECORDS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(
                        batch, to_arrow_schema(RECORD_SCHEMA)
                    )

    spans = entries.selectExpr(
        "package", "offset", "length", f"offset div {SPAN_BYTES} AS span"
    )
    partitioned = spans.repartition(
        shuffle_partitions(entries.sparkSession), "package", "span"
    )
    return partitioned.sortWithinPartitions("package", "span").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join revisits to their originals for ``inherited_cols`` and the page id, as ``refers_to``.

    These columns are null if the original is not in ``records``, which is read more than once.
    """
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("original_record"),
        F.col("page_id").alias("refers_to"),
        *inherited_cols,
    ).dropDuplicates(["original_record"])
    resolved = lookup(
        revisits.drop(*inherited_cols), originals, "original_record", spread_by="offset"
    )
    return union_all([non_revisits, resolved])


@contextmanager
def _open_package(uri: str) -> Iterator[pa.NativeFile]:
    with files.open_file(uri) as file:
        try:
            yield file
        except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise DamagedArchive(f"{uri}: {error}") from error


def _entries(file: pa.NativeFile) -> Iterator[dict]:
    members = zips.read_members(file)
    archives = [
        member for member in members if ARCHIVE_NAME_PATTERN.fullmatch(member.name)
    ]
    if compressed := [
        member.name for member in archives if member.method != zips.STORED
    ]:
        raise DamagedArchive(
            f"{compressed} are compressed by the ZIP and cannot be read in ranges"
        )
    archives_by_name = {
        name: m for m in archives for name in (m.name.rpartition("/")[2], m.name)
    }

    indexed_archives = set()
    indexes = (
        member for member in members if INDEX_NAME_PATTERN.fullmatch(member.name)
    )
    for entry in chain.from_iterable(
        _iter_index_entries(file, index) for index in indexes
    ):
        archive = archives_by_name.get(entry["filename"])
        offset = int(entry["offset"])
        length = int(entry["length"])
        if archive is None or offset + length > archive.size:
            raise DamagedArchive(f"The index points outside the archives: {entry}")
        indexed_archives.add(archive)
        metadata = {"url": entry.get("url"), "mime": entry.get("mime")}
        yield {"offset": archive.offset + offset, "length": length, **metadata}

    for archive in (member for member in archives if member not in indexed_archives):
        for start, stop in pairwise(
            chain([0], _iter_record_end_offsets(file, archive))
        ):
            yield {"offset": archive.offset + start, "length": stop - start}


def _iter_index_entries(file: pa.NativeFile, index: Member) -> Iterator[dict]:
    """Yield the JSON object that follows the sort key and timestamp on each CDXJ line."""
    blocks, partial_line = zips.stream_member(file, index), b""
    if index.name.endswith(".gz"):
        blocks = (content for content, _ in zips.inflate(blocks, zips.GZIP))
    for block in chain(blocks, [b"\n"]):
        *lines, partial_line = (partial_line + block).split(b"\n")
        parts = (line.split(b" ", 2)[-1] for line in lines if not line.startswith(b"!"))
        yield from (json.loads(part) for part in parts if part.startswith(b"{"))


def _iter_record_end_offsets(file: pa.NativeFile, archive: Member) -> Iterator[int]:
    if archive.name.endswith(".gz"):
        chunks = zips.inflate(zips.stream_member(file, archive), zips.GZIP)
        yield from (end for _, end in chunks if end)
        return
    end = 0
    while end < archive.size:
        head = b""
        while BLANK_LINE not in head and (remaining := archive.size - end - len(head)):
            head += zips.read_range(
                file, archive.offset + end + len(head), min(remaining, 2**12)
            )
        end += Header.parse(head).record_bytes
        yield min(end, archive.size)


def _read_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, bytes]]:
    """Yield each range's offset and bytes, coalescing nearby reads. ``ranges`` must be sorted."""
    groups: list[list[tuple[int, int]]] = []
    for offset, length in ranges:
        if not groups or offset - sum(groups[-1][-1]) > MAX_GAP_BYTES:
            groups.append([])
        groups[-1].append((offset, length))
    for group in groups:
        start = group[0][0]
        content = zips.read_range(file, start, max(map(sum, group)) - start)
        yield from (
            (pos, content[pos - start : pos - start + length]) for pos, length in group
        )


def _parse_record(package: str, offset: int, raw_record: bytes) -> dict:
    content = (
        gzip.decompress(raw_record) if raw_record.startswith(GZIP_MAGIC) else raw_record
    )
    header = Header.parse(content)
    if content[header.block.stop :].strip():
        raise DamagedArchive(f"The range at {offset} holds more than one record")
    page_id = header.fields.get(PAGE_ID_FIELD.lower())
    return {
        "package": package,
        "offset": offset,
        "record_id": header.fields.get("warc-record-id"),
        "record_type": header.fields.get("warc-type"),
        "url": header.fields.get("warc-target-uri"),
        "date": header.fields.get("warc-date"),
        "page_id": None if page_id is None else int(page_id),
        "stated_digest": header.fields.get("warc-payload-digest"),
        "original_record": header.fields.get("warc-refers-to"),
        "payload": header.payload(content),
    }
