"""Write web pages to indexed ZIP packages, deduplicating identical payloads."""

import hashlib
import json
import string
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from posixpath import basename
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import files
from starmart.llm.corpus import utf8
from starmart.llm.warc import records
from starmart.llm.warc.zip_directory import GZIP
from starmart.llm.workers import prepare_workers, iter_rows
from starmart.operators.joins import lookup
from starmart.scratch import materialize

# Roll over to a new package once the archive reaches this many bytes or records.
PACKAGE_BYTES, PACKAGE_RECORDS = 2**30, 2**17
COMPRESSION_LEVEL = 3
ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
DEFAULT_URL = "about:blank"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, dated ``captured_at`` or now.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the
    largest id becomes a response record and the rest become revisits. Null ids sort lowest, ties
    are broken by hash, and exact duplicates of the response row are also written as responses.
    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and invalid
    URL characters are percent-encoded. Other columns are ignored.

    ``output_dir`` must be accessible to all executors and must not already contain a manifest.
    Returns the manifest: each package's ``uri`` and ``records`` count, or no rows for empty input.
    """
    prepare_workers(pages.sparkSession)
    base_uri = files.folder_uri(pages.sparkSession, output_dir)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        for first in rows:
            name = files.unique_file_name(".wacz")
            with files.create_file(f"{base_uri}/{name}") as file:
                num_records = _write_package(
                    file, chain([first], rows), capture_time, package_bytes
                )
            yield pa.record_batch({"file": [name], "records": [num_records]})

    planned = _plan_records(pages, revisit_from_bytes, capture_time)
    return files.commit_manifest(
        planned.mapInArrow(write_partition, "file string, records long"), output_dir
    )


def _plan_records(
    pages: DataFrame, min_bytes: int, capture_time: datetime
) -> DataFrame:
    """Assign each page a record id and, for revisits, a reference to the ``original`` record.

    Only digests are aggregated. Payloads are shuffled only if there are too many duplicate
    digests to broadcast.
    """
    normalized = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.nullif("url", F.lit("")), F.lit(DEFAULT_URL)).alias("url"),
        utf8("html").alias("payload"),
        records.payload_digest(utf8("html")).alias("digest"),
        F.spark_partition_id().alias("origin"),
    ).withColumn("record_id", _record_id(capture_time))
    digests = materialize(
        normalized.filter(F.length("payload") >= min_bytes).drop("payload")
    )
    original = F.max(F.struct("page_id", "record_id", "url")).alias("original")
    digest_counts = digests.groupBy("digest").agg(
        original, F.count("*").alias("copies")
    )
    duplicates = materialize(digest_counts.filter(F.col("copies") > 1).drop("copies"))
    joined = lookup(
        normalized, duplicates, "digest", spread_by="origin", sample_from=digests
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def _record_id(capture_time: datetime) -> Column:
    """Build a deterministic, name-based UUID so record references stay valid on task retry."""
    name_hash = F.md5(
        F.concat_ws(" ", F.lit(capture_time.isoformat()), "page_id", "digest", "url")
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _write_package(
    file: pa.NativeFile, pages: Iterable[dict], capture_time: datetime, max_bytes: int
) -> int:
    """Write pages until the package is full and return the number of records written."""
    index = []
    offset = 0
    archive_hash = hashlib.sha256()
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    with zipfile.ZipFile(file, "w") as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as archive:
            for page in pages:
                member = zlib.compress(_record(page, date), COMPRESSION_LEVEL, GZIP)
                index.append(_format_index_line(page, timestamp, offset, len(member)))
                archive_hash.update(member)
                offset += archive.write(member)
                if offset >= max_bytes or len(index) >= PACKAGE_RECORDS:
                    break
        index_data = "".join(sorted(index)).encode()
        package.writestr(INDEX, index_data, zipfile.ZIP_DEFLATED)
        resources = [
            _build_resource_entry(ARCHIVE, offset, archive_hash.hexdigest()),
            _build_resource_entry(
                INDEX, len(index_data), hashlib.sha256(index_data).hexdigest()
            ),
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(metadata, indent=1))
    return len(index)


def _record(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": records.REVISIT if original else records.RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        records.PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header_prefix = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header = (
        f"{header_prefix}Content-Length: {len(payload)}".encode() + records.BLANK_LINE
    )
    return records.format_record(
        fields, http_header if original else http_header + payload
    )


def _format_index_line(page: dict, timestamp: str, offset: int, length: int) -> str:
    url = _escape_url(page["url"])
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    sort_key = f"{','.join(reversed(host.split('.')))})/{path}"
    entry = {
        "url": url,
        "mime": "warc/revisit" if page["original"] else "text/html",
        "status": 200,
        "digest": f"sha1:{page['digest']}",
        "offset": offset,
        "length": length,
        "filename": basename(ARCHIVE),
    }
    # Lines that begin with "!" are comments.
    return f"{sort_key.lstrip('!')} {timestamp} {json.dumps(entry)}\n"


def _build_resource_entry(path: str, size: int, digest: str) -> dict:
    return {
        "name": basename(path),
        "path": path,
        "bytes": size,
        "hash": f"sha256:{digest}",
    }


def _escape_url(url: str) -> str:
    return quote(url, safe=string.punctuation)
