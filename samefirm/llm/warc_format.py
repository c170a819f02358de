"""Read and write WARC records (ISO 28500), each compressed as a separate gzip member."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Magic bytes at the start of a deflate-compressed gzip member.
GZIP_MAGIC = b"\x1f\x8b\x08"
# Lowercase names of the header fields required in every record.
MANDATORY_FIELDS = {"content-length", "warc-date", "warc-record-id", "warc-type"}
MAX_HEADER_BYTES = 1 << 24

_VERSION_PREFIX = b"WARC/1."
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 13
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 0xFFFF


class Record(NamedTuple):
    """A WARC record and its byte range `[start, end)` in the archive."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class CorruptArchiveError(OSError):
    """Raised when the bytes at a record boundary are not a complete, valid record."""


def compress_record(
    fields: Mapping[str, str | None], block: bytes, level: int = 6
) -> bytes:
    """Serialize a record as a single gzip member, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _read_record_at(archive: BinaryIO, start: int) -> Record | None:
    """Read the record at `start`, or return None if its header, length or checksum is invalid."""
    archive.seek(start)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        try:
            content += decompressor.decompress(data := archive.read(_READ_BYTES))
        except zlib.error:
            return None
        if not data or not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
            return None
    header_end = content.find(_HEADER_TERMINATOR, 0, MAX_HEADER_BYTES)
    fields = _parse_fields(content[: max(header_end, 0)])
    block = bytes(
        content[header_end + len(_HEADER_TERMINATOR) : -len(_HEADER_TERMINATOR)]
    )
    if MANDATORY_FIELDS - fields.keys() or not fields["content-length"].isdecimal():
        return None
    if int(fields["content-length"]) != len(block):
        return None
    return Record(start, archive.tell() - len(decompressor.unused_data), fields, block)


def _find_gzip_offsets(archive: BinaryIO, start: int, end: int) -> Iterator[int]:
    for offset in range(start, end, _READ_BYTES):
        archive.seek(offset)
        data = archive.read(min(_READ_BYTES, end - offset) + len(GZIP_MAGIC) - 1)
        yield from (offset + match.start() for match in re.finditer(GZIP_MAGIC, data))


def _find_first_gap(archive: BinaryIO, start: int, length: int) -> int | None:
    """Return the offset of the first invalid record within one stored block of `start`, if any.

    An archive nested in a payload may be stored uncompressed, so its records also parse as valid.
    However, they cannot span more than one stored block or reach the end of the file.
    """
    position = start
    while position < length and position - start <= _STORED_BLOCK_BYTES:
        if not (record := _read_record_at(archive, position)):
            return position
        position = record.end
    return None


def read_records_in_range(
    archive: BinaryIO, start: int, end: int, length: int
) -> Iterator[Record]:
    """Yield the records that start in `[start, end)` in an archive of `length` bytes.

    The first record is found by scanning for gzip magic bytes; the rest are contiguous. Records are
    read in full even past `end`, so adjacent ranges yield every record exactly once.
    """
    candidates = _find_gzip_offsets(archive, start, end)
    position = start and next(
        (
            offset
            for offset in candidates
            if _find_first_gap(archive, offset, length) is None
        ),
        end,
    )
    if position >= end:
        return
    while position < min(end, length) and (
        record := _read_record_at(archive, position)
    ):
        yield record
        position = record.end
    # Validate past the range too, since the next range would skip records before a corrupt one.
    if (gap := _find_first_gap(archive, position, length)) is not None:
        raise CorruptArchiveError(f"There is no whole record at byte {gap}")
