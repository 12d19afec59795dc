"""Parse and serialize WARC 1.1 records (ISO 28500) and compute their digests."""

import base64
import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.warc.zip_directory import DamagedArchive

RESPONSE, REVISIT = "response", "revisit"
BLANK_LINE = b"\r\n\r\n"
# Extension field specific to this library, as permitted by the WARC spec.
PAGE_ID_FIELD = "WARC-Page-ID"

# The base32 alphabets of Spark's ``conv`` and RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass(frozen=True)
class Header:
    """A record's header fields, keyed by lowercase name, and its content block's byte range."""

    fields: Mapping[str, str]
    block: slice

    @classmethod
    def parse(cls, content: bytes) -> Self:
        header_end = content.find(BLANK_LINE)
        if header_end < 0 or not content.startswith(b"WARC/"):
            raise DamagedArchive("No WARC record begins here")
        unfolded = re.sub(
            r"\r\n[ \t]+", " ", content[:header_end].decode(errors="replace")
        )
        pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        if not fields.get("content-length", "").isdecimal():
            raise DamagedArchive("A record does not state its length")
        block_start = header_end + len(BLANK_LINE)
        return cls(
            fields, slice(block_start, block_start + int(fields["content-length"]))
        )

    @property
    def record_bytes(self) -> int:
        return self.block.stop + len(BLANK_LINE)

    def payload(self, content: bytes) -> bytes:
        """Return the content block with any HTTP headers stripped. The body is not decoded."""
        if len(content) < self.block.stop:
            raise DamagedArchive("A record is shorter than it states")
        block = content[self.block]
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return block.partition(BLANK_LINE)[2] if is_http else block


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest and omitting None-valued fields."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 of a binary column in uppercase base32, without the ``sha1:`` prefix."""
    # Ten hex digits (40 bits) convert to exactly eight base32 digits.
    parts = (
        F.conv(F.substring(F.sha1(payload), start, 10), 16, 32)
        for start in (1, 11, 21, 31)
    )
    return F.translate(
        F.concat(*(F.lpad(p, 8, "0") for p in parts)), CONV_DIGITS, BASE32_DIGITS
    )
