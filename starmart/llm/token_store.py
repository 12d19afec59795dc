"""Write and read a corpus as a folder of token files sorted by document id."""

from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm import files
from starmart.llm.corpus import utf8
from starmart.llm.token_file import TokenFile, TokenFileWriter
from starmart.llm.tokens import Vocabulary
from starmart.llm.workers import bounded_slices, prepare_workers, iter_rows
from starmart.operators.skew import shuffle_partitions
from starmart.tables import BIGINT, INT, TEXT, schema

# Roll over to a new file after this many tokens or documents.
FILE_TOKENS, FILE_DOCUMENTS = 2**28, 2**20
TOKENS_PER_READ = 2**20

# One row per file. Files are ordered by ``part``, then ``sequence``.
MANIFEST_SCHEMA = schema(
    file=TEXT,
    part=INT,
    sequence=INT,
    documents=BIGINT,
    tokens=BIGINT,
    first_id=BIGINT,
    last_id=BIGINT,
)


def write_tokens(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text is encoded as just ``end_id``. Null ids sort first, ties are broken by text
    hash, and duplicate rows are all written. Other columns are ignored. The texts are shuffled
    once, into sorted range partitions that are tokenized and written in parallel.

    ``folder`` must be accessible to all executors and must not already contain a manifest. Returns
    the manifest, which is empty if the input is empty.
    """
    if not 0 <= end_id < 2**32:
        raise ValueError("The end id must be an unsigned 32-bit number")
    prepare_workers(documents.sparkSession)
    base_uri = files.folder_uri(documents.sparkSession, folder)

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        eos = np.array([end_id], np.uint32)
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                token_ids = vocabulary.encoder.encode(
                    batch["text"][row_slice].to_pylist()
                )
                ids_with_eos = (np.concatenate([ids, eos]) for ids in token_ids)
                yield from zip(
                    batch["doc_id"][row_slice].to_pylist(), ids_with_eos, strict=True
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized_docs = tokenize(batches)
        for sequence, first_doc in enumerate(tokenized_docs):
            file_name = files.unique_file_name(".tokens")
            with files.create_file(f"{base_uri}/{file_name}") as file:
                writer = TokenFileWriter(file, max(vocabulary.encoder.size, end_id + 1))
                for document in chain([first_doc], tokenized_docs):
                    writer.add(*document)
                    if (
                        writer.tokens >= file_tokens
                        or writer.documents >= FILE_DOCUMENTS
                    ):
                        break
                writer.finish()
            yield _build_manifest_entry(file_name, sequence, writer)

    sort_cols = ["doc_id", "tie", "origin"]
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(utf8()).alias("tie"),
        F.spark_partition_id().alias("origin"),
        utf8().alias("text"),
    )
    sorted_texts = texts.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return files.commit_manifest(
        sorted_texts.mapInArrow(write_partition, MANIFEST_SCHEMA), folder
    )


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read one row per stored document, optionally filtered to a small set of ``doc_ids``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids``
    as packed little-endian uint32 bytes. With ``doc_ids``, files are pruned by id range, and only
    the remaining files' indexes and the matching documents' token ids are read.
    """
    prepare_workers(spark)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in iter_rows(batches):
            with files.open_file(entry["uri"]) as file:
                reader = TokenFile(file)
                doc_ranges = (
                    reader.runs(TOKENS_PER_READ)
                    if doc_ids is None
                    else map(reader.find, doc_ids)
                )
                yield from (
                    _read_document_batch(reader, r, entry["start"])
                    for r in doc_ranges
                    if r
                )

    # An unpartitioned window is safe here: the manifest has only one row per file.
    preceding_files = Window.orderBy("part", "sequence").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_offset = F.coalesce(F.sum("tokens").over(preceding_files), F.lit(0))
    manifest = files.read_manifest(spark, folder).withColumn("start", file_offset)
    if doc_ids is not None:
        doc_ids = sorted(set(doc_ids))
        requested_ids = F.lit(doc_ids).cast("array<bigint>")
        id_range = F.col("first_id"), F.col("last_id")
        manifest = manifest.where(
            F.exists(requested_ids, lambda doc_id: doc_id.between(*id_range))
        )
    repartitioned = manifest.select("uri", "start").repartition(
        shuffle_partitions(spark)
    )
    return repartitioned.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _build_manifest_entry(
    file_name: str, sequence: int, writer: TokenFileWriter
) -> pa.RecordBatch:
    entry = {
        "file": file_name,
        "part": TaskContext.get().partitionId(),
        "sequence": sequence,
        "documents": writer.documents,
        "tokens": writer.tokens,
        "first_id": min(writer.doc_ids, default=None),
        "last_id": max(writer.doc_ids, default=None),
    }
    return pa.RecordBatch.from_pylist([entry], to_arrow_schema(MANIFEST_SCHEMA))


def _read_document_batch(
    reader: TokenFile, doc_range: range, file_offset: int
) -> pa.RecordBatch:
    offsets, ids = reader.read(doc_range)
    token_arrays = np.split(ids.astype("<u4"), offsets[1:-1] - offsets[0])
    columns = {
        "doc_id": pa.array(reader.doc_ids(doc_range), pa.int64()),
        "start": file_offset + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": pa.array([tokens.tobytes() for tokens in token_arrays], pa.binary()),
    }
    return pa.record_batch(columns)
