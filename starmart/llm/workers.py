"""Helpers for running NumPy code over text on the executors in size-bounded batches."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

import starmart
from starmart.folders import Folder
from starmart.llm.corpus import utf8
from starmart.scratch import create_application_folder

# Both the JVM and Python hold each Arrow batch off-heap. Spark's default limit is 64 MB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20
SLICE_BYTES = 2**20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256
ROWS_PER_CHUNK = 256

_distribution_lock = threading.Lock()
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to all executors and limit the Arrow batch size.

    A batch size already configured on the session is left unchanged.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with _distribution_lock:
        if spark.sparkContext not in _prepared_contexts:
            spark.sparkContext.addPyFile(_zip_library(spark))
            _prepared_contexts.add(spark.sparkContext)


def bounded_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split non-null texts into slices of at most ``size`` bytes, not counting their first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    slice_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)])]


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    return_type: DataType | str,
) -> Column:
    """Apply ``func`` to lists of UTF-8 texts as an Arrow UDF. Only ``text`` is sent to Python."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in bounded_slices(texts):
                yield func(texts[row_slice].to_pylist())

    return F.arrow_udf(process_batches, return_type)(utf8())


def decode_texts(texts: Iterable[bytes]) -> list[str]:
    """Decode texts as UTF-8, replacing invalid byte sequences with U+FFFD."""
    return [text.decode(errors="replace") for text in texts]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting each batch to Python objects in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CHUNK):
            yield from batch.slice(start, ROWS_PER_CHUNK).to_pylist()


def _zip_library(spark: SparkSession) -> str:
    package = Path(starmart.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_application_folder(spark, "library"))
    name = f"starmart-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    return f"{folder.uri}/{name}"
