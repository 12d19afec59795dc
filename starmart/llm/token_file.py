"""Binary file format for token ids, with Elias-Fano encoded document boundaries.

    token ids    all documents concatenated, 2 or 4 bytes per id; a trainer can memory-map them
    boundaries   each document's start offset plus the final end offset, Elias-Fano encoded
    doc ids      ascending, relative to the first, Elias-Fano encoded; null-id documents come first
    trailer      sizes of the three sections, first doc id, bytes per token id, magic bytes

All numbers are little-endian. A boundary takes about ``2 + log2(tokens per document)`` bits.
"""

import struct
from array import array
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa

from starmart.llm.elias_fano import EliasFano

FORMAT_MAGIC = b"STARTOK1"
TRAILER = struct.Struct("<QQQqB8s")


class TokenFileWriter:
    """Streaming writer for one token file. Add documents in ascending id order, nulls first."""

    def __init__(self, file: pa.NativeFile, vocabulary_size: int):
        self._file = file
        self._token_type = np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")
        self._boundaries = array("q", [0])
        self.doc_ids = array("q")

    @property
    def documents(self) -> int:
        return len(self._boundaries) - 1

    @property
    def tokens(self) -> int:
        return self._boundaries[-1]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        if doc_id is not None:
            self.doc_ids.append(doc_id)
        elif self.doc_ids:
            raise ValueError("Documents without an id must come first")
        self._file.write(ids.astype(self._token_type).tobytes())
        self._boundaries.append(self.tokens + len(ids))

    def finish(self) -> None:
        """Write the index and trailer. The file is unreadable without them."""
        first_id = self.doc_ids[0] if self.doc_ids else 0
        # A difference that overflows int64 wraps around to the correct uint64 value.
        relative_ids = (np.array(self.doc_ids, np.int64) - first_id).view(np.uint64)
        sections = [
            EliasFano.encode(values).to_bytes()
            for values in (self._boundaries, relative_ids)
        ]
        width = self._token_type.itemsize
        trailer = TRAILER.pack(
            self.tokens * width, *map(len, sections), first_id, width, FORMAT_MAGIC
        )
        self._file.write(b"".join([*sections, trailer]))


class TokenFile:
    """Reads any document range with one ranged read. Only the encoded index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        trailer = file.read_at(TRAILER.size, max(file.size() - TRAILER.size, 0))
        if len(trailer) < TRAILER.size or not trailer.endswith(FORMAT_MAGIC):
            raise ValueError("Not a complete token file")
        token_bytes, boundary_bytes, id_bytes, self._first_id, width, _ = (
            TRAILER.unpack(trailer)
        )
        index = file.read_at(boundary_bytes + id_bytes, token_bytes)
        self._file = file
        self._token_type = np.dtype(f"<u{width}")
        self.boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self._relative_ids = EliasFano.from_bytes(index[boundary_bytes:])
        self._without_id = len(self) - len(self._relative_ids)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def find(self, doc_id: int) -> range:
        """Return the index range, within this file, of the documents with the given id."""
        bounds = (
            f(self._relative_ids, doc_id - self._first_id)
            for f in (bisect_left, bisect_right)
        )
        return range(*(self._without_id + bound for bound in bounds))

    def runs(self, tokens: int) -> list[range]:
        """Split all documents into contiguous ranges of roughly ``tokens`` tokens.

        Every document starts within ``tokens`` tokens of the start of its range.
        """
        doc_ranges, start = [], 0
        while start < len(self):
            limit = self.boundaries[start] + tokens
            stop = bisect_left(self.boundaries, limit, start + 1, len(self))
            doc_ranges.append(range(start, stop))
            start = stop
        return doc_ranges

    def doc_ids(self, doc_range: range) -> list[int | None]:
        indices = np.arange(doc_range.start, doc_range.stop) - self._without_id
        non_null_ids = (
            self._relative_ids.take(indices[indices >= 0]).view(np.int64)
            + self._first_id
        )
        return [None] * (len(doc_range) - len(non_null_ids)) + non_null_ids.tolist()

    def read(self, doc_range: range) -> tuple[np.ndarray, np.ndarray]:
        """Return a document range's token offsets, including the end offset, and its token ids."""
        offsets = self.boundaries.take(
            np.arange(doc_range.start, doc_range.stop + 1)
        ).astype(np.int64)
        start, stop = (
            int(offset) * self._token_type.itemsize for offset in offsets[[0, -1]]
        )
        return offsets, np.frombuffer(
            self._file.read_at(stop - start, start), self._token_type
        )
