"""Locate the members of a ZIP or ZIP64 file with a few range reads, without extracting them."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = zlib.MAX_WBITS + 16
BLOCK_BYTES = 2**16

# ZIP record signatures and layouts from PKWARE's APPNOTE. Unused fields are skipped.
END_MARK = b"PK\x05\x06"
END = struct.Struct("<4x H 6x I I H")
LOCATOR_MARK = b"PK\x06\x07"
LOCATOR = struct.Struct("<8x Q 4x")
END64_MARK = b"PK\x06\x06"
END64 = struct.Struct("<16x I 20x Q Q")
ENTRY_MARK = b"PK\x01\x02"
ENTRY = struct.Struct("<8x H H 8x I I H H H 8x I")
LOCAL_MARK = b"PK\x03\x04"
LOCAL = struct.Struct("<26x H H")
EXTRA = struct.Struct("<H H")
ZIP64_EXTRA = 0x0001
SEE_ZIP64 = 0xFFFFFFFF
LONGEST_COMMENT = 0xFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 1 << 0, 1 << 11


class DamagedArchive(ValueError):
    """Raised when a package or record is malformed."""


@dataclass(frozen=True)
class Member:
    """A file in a ZIP archive. Its data starts at ``offset`` and is ``stored_bytes`` long."""

    name: str
    method: int
    offset: int
    stored_bytes: int
    size: int


def read_members(file: pa.NativeFile) -> list[Member]:
    """Return the ZIP members in central directory order."""
    directory = read_range(file, *_locate_central_directory(file))
    pos = 0
    members = []
    while pos < len(directory):
        (
            flags,
            method,
            stored_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _unpack(ENTRY, ENTRY_MARK, directory[pos : pos + ENTRY.size])
        name_end = pos + ENTRY.size + name_len
        name = directory[name_end - name_len : name_end]
        name = name.decode("utf-8" if flags & UTF8_FLAG else "cp437")
        if flags & ENCRYPTED_FLAG:
            raise DamagedArchive(f"{name} is encrypted")
        extra = directory[name_end : name_end + extra_len]
        size, stored_size, header_offset = _apply_zip64_extra(
            [size, stored_size, header_offset], extra
        )
        # The local header's name and extra field lengths may differ from the central directory's.
        local_lengths = _unpack(
            LOCAL, LOCAL_MARK, read_range(file, header_offset, LOCAL.size)
        )
        members.append(
            Member(
                name,
                method,
                header_offset + LOCAL.size + sum(local_lengths),
                stored_size,
                size,
            )
        )
        pos = name_end + extra_len + comment_len
    return members


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if not 0 <= offset <= offset + length <= file.size():
        raise DamagedArchive(f"{length} bytes at {offset} lie outside the file")
    return file.read_at(length, offset)


def stream_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member's content in blocks, decompressing it if it is deflated."""
    if member.method not in (STORED, DEFLATED):
        raise DamagedArchive(
            f"{member.name} uses the unknown compression method {member.method}"
        )
    blocks = (
        read_range(
            file, member.offset + pos, min(BLOCK_BYTES, member.stored_bytes - pos)
        )
        for pos in range(0, member.stored_bytes, BLOCK_BYTES)
    )
    return (
        blocks
        if member.method == STORED
        else (data for data, _ in inflate(blocks, RAW_DEFLATE))
    )


def inflate(blocks: Iterable[bytes], wbits: int) -> Iterator[tuple[bytes, int | None]]:
    """Decompress concatenated streams, yielding ``(chunk, end_offset)`` pairs.

    ``end_offset`` is None except on a stream's last chunk, where it marks its end in the input.
    """
    decompressor = zlib.decompressobj(wbits)
    consumed = 0
    last_end = 0
    for block in blocks:
        consumed += len(block)
        while block:
            chunk = decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
                last_end = consumed - len(block)
                yield chunk, last_end
            else:
                yield chunk, None
    if last_end != consumed:
        raise DamagedArchive("Compressed data ends too early")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    tail_len = min(file.size(), LOCATOR.size + END.size + LONGEST_COMMENT)
    tail = read_range(file, file.size() - tail_len, tail_len)
    # The ZIP comment may contain the signature. The real end record's comment ends exactly at EOF.
    eocd_pos = max(len(tail) - END.size + 1, 0)
    while (eocd_pos := tail.rfind(END_MARK, 0, eocd_pos + len(END_MARK) - 1)) >= 0:
        disk, length, offset, comment_len = END.unpack_from(tail, eocd_pos)
        if eocd_pos + END.size + comment_len == len(tail):
            break
    else:
        raise DamagedArchive("There is no end of central directory record")

    locator = tail[max(eocd_pos - LOCATOR.size, 0) : eocd_pos]
    if locator.startswith(LOCATOR_MARK):
        (eocd64_pos,) = _unpack(LOCATOR, LOCATOR_MARK, locator)
        disk, length, offset = _unpack(
            END64, END64_MARK, read_range(file, eocd64_pos, END64.size)
        )
    if disk:
        raise DamagedArchive("The package is split over several files")
    return offset, length


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit fields with their values from the ZIP64 extra field."""
    zip64_values = []
    while len(extra) >= EXTRA.size:
        header_id, length = EXTRA.unpack_from(extra)
        field = extra[EXTRA.size : EXTRA.size + length]
        extra = extra[EXTRA.size + length :]
        if header_id == ZIP64_EXTRA:
            zip64_values = list(struct.unpack_from(f"<{len(field) // 8}Q", field))
    if len(zip64_values) < values.count(SEE_ZIP64):
        raise DamagedArchive("A ZIP64 extra field is missing")
    return [zip64_values.pop(0) if value == SEE_ZIP64 else value for value in values]


def _unpack(layout: struct.Struct, signature: bytes, record: bytes) -> tuple[int, ...]:
    if len(record) != layout.size or not record.startswith(signature):
        raise DamagedArchive(f"A record with the signature {signature!r} is missing")
    return layout.unpack(record)
