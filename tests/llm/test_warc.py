"""Tests for ZIP-packaged web archives (WACZ). All pages, URLs and corrupt data are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.warc import reader, records, writer
from starmart.llm.warc.zip_directory import DamagedArchive, read_members, stream_member
from starmart.scratch import materialize
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.llm.samples import CONFLICTING_COLUMNS, LONG_TEXT, create_df, prose

PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (1, "http://example.org/a b\r\nWARC-Type: x", "WARC/1.1\r\n\r\né𝄞\0\r\n\r\n"),
    (2, None, None),
    (3, "", ""),
    (None, "http://example.org/null", ""),
    (4, "!odd", LONG_TEXT),
    (5, "http://example.org/5", "<p>same</p>"),
    (6, "http://example.org/6", "<p>same</p>"),
    (6, "http://example.org/6", "<p>same</p>"),
]


def make_zip(members, comment=b""):
    """Build a ZIP file in memory, storing WARC members as is and deflating all others."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            compression = (
                zipfile.ZIP_STORED if ".warc" in name else zipfile.ZIP_DEFLATED
            )
            package.writestr(name, data, compression)
    return buffer.getvalue()


def make_resource_record(text):
    headers = {"warc-type": "resource", "WARC-Target-URI": f"urn:{text}\r\n\tfolded"}
    return records.format_record(headers, text.encode())


def make_index_line(filename, offset, length):
    return f"key 2020 {json.dumps({'filename': filename, 'offset': str(offset), 'length': length})}"


def read_all_records(spark, directory, content):
    (directory / "a package.wacz").write_bytes(content)
    return reader.read_records(
        reader.read_index(reader.find_packages(spark, f"{directory}/*.wacz"))
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_zip_and_zip64_central_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    members = {
        "a.warc": b"x",
        "größe.txt": LONG_TEXT.encode(),
        "empty": b"",
        "b.warc": b"y" * 99,
    }
    content = make_zip(
        members, comment=b"PK\x05\x06 looks like an end record, but is none"
    )
    assert (b"PK\x06\x06" in content) == zip64
    file = pa.BufferReader(content)
    actual = read_members(file)
    assert {
        member.name: b"".join(stream_member(file, member)) for member in actual
    } == members
    assert [member.size for member in actual] == list(map(len, members.values()))
    assert read_members(pa.BufferReader(make_zip({}))) == []


@pytest.mark.parametrize("kept", [slice(0), slice(-1), slice(10, None)])
def test_rejects_truncated_zip_file(kept):
    with pytest.raises(DamagedArchive):
        read_members(pa.BufferReader(make_zip({"a.warc": b"x"})[kept]))


def test_reads_third_party_packages_with_or_without_index(spark, tmp_path):
    first, second = (
        gzip.compress(make_resource_record(text)) for text in ("one", "two")
    )
    lines = [
        make_index_line("a.warc.gz", 0, len(first)),
        make_index_line("a.warc.gz", 2**17, len(second)),
    ]
    members = {
        # The padding between the two records can only be skipped with byte-range reads.
        "archive/a.warc.gz": first.ljust(2**17, b"?") + second,
        "archive/b.warc.gz": gzip.compress(make_resource_record("three"))
        + gzip.compress(make_resource_record("four")),
        "archive/c.warc": make_resource_record("five") + make_resource_record("six"),
        "indexes/index.cdx.gz": b"".join(
            gzip.compress(f"{line}\n".encode()) for line in lines * 2
        ),
    }
    actual = collect_sorted_rows(
        read_all_records(spark, tmp_path, make_zip(members)), "offset", "url", "payload"
    )
    texts = "one two three four five six".split()
    assert [row[1:] for row in actual] == [
        (f"urn:{text} folded", text.encode()) for text in texts
    ]


@pytest.mark.parametrize(
    "members",
    [
        {"a.warc": make_resource_record("cut short")[:-9]},
        {"a.warc.gz": gzip.compress(make_resource_record("cut short"))[:-9]},
        {
            "a.warc": make_resource_record("x"),
            "i.cdxj": make_index_line("a.warc", 5, 9999),
        },
        {
            "a.warc.gz": gzip.compress(make_resource_record("x")),
            "i.cdxj": make_index_line("a.warc.gz", 0, 30),
        },
    ],
)
def test_corrupt_archive_raises_error_with_package_name(spark, tmp_path, members):
    with pytest.raises(PythonException, match=r"DamagedArchive: .*package\.wacz"):
        read_all_records(spark, tmp_path, make_zip(members)).collect()


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages = create_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).select(
        "*", *(F.lit(0).alias(name) for name in CONFLICTING_COLUMNS)
    )
    packages = writer.write_packages(pages, str(tmp_path / "odd"))
    warc_records = materialize(reader.read_records(reader.read_index(packages)))
    assert collect_sorted_rows(warc_records, "page_id", "record_type", "url") == [
        (None, "revisit", "http://example.org/null"),
        (1, "response", "http://example.org/a%20b%0D%0AWARC-Type:%20x"),
        (2, "revisit", "about:blank"),
        (3, "response", "about:blank"),
        (4, "response", "!odd"),
        (5, "revisit", "http://example.org/5"),
        *[(6, "response", "http://example.org/6")] * 2,
    ]
    expected = collect_sorted_rows(
        pages.select("page_id", F.coalesce("html", F.lit("")).cast("binary"))
    )
    resolved = collect_sorted_rows(
        reader.resolve_revisits(warc_records), "page_id", "payload", "stated_digest"
    )
    assert [row[:2] for row in resolved] == expected
    for _, payload, digest in resolved:
        assert (
            digest
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
    empty_result = writer.write_packages(pages.limit(0), str(tmp_path / "empty"))
    assert reader.read_records(reader.read_index(empty_result)).isEmpty()


def test_deduplicates_frequent_payload_and_writes_valid_packages(large_spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", [prose(0), "tiny", prose(n)][n % 3])
        for n in range(600)
    ]
    pages = materialize(create_df(large_spark, rows, PAGE_SCHEMA))
    packages = writer.write_packages(
        pages, str(tmp_path), revisit_from_bytes=5, package_bytes=50_000
    )
    revisits = reader.read_records(
        reader.read_index(packages).filter("mime = 'warc/revisit'")
    )
    assert collect_sorted_rows(revisits, "page_id", "payload") == [
        (n, b"") for n in range(0, 597, 3)
    ]

    archives = []
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for entry in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(entry["path"])).hexdigest()
                assert entry["hash"] == f"sha256:{digest}"
            archives.append(gzip.decompress(package.read(writer.ARCHIVE)))
    assert len(archives) == packages.count() > 3
    assert b"".join(archives).count(prose(0).encode()) == 1


def test_query_matches_reference_sql(spark, corpus, tmp_path):
    create_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for corpus_dir in (corpus, str(tmp_path)):
        expected = run_sql(corpus_dir, queries.ARCHIVED_PAGES_SQL)
        assert_results_equal(queries.archived_pages(spark, corpus_dir), expected)
