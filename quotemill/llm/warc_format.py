"""Serialize and parse WARC 1.1 records in Zstandard archives (``.warc.zst``).

An archive may start with a skippable frame containing an optionally compressed dictionary.
Each record is then stored in its own frame, which allows random access by offset.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers for standard frames, skippable frames and the dictionary frame.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_SKIPPABLE_MAGICS = {struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)}
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_RLE_BLOCK_TYPE = 1

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"

_SEARCH_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


def compute_payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1, as written after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores an archive's compression dictionary."""
    compressed = zstandard.compress(dictionary)
    return _DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length`` and omitting headers set to None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join([_VERSIONS[-1], *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate exactly one record and return its headers (with lowercase names) and payload."""
    raw_headers, _, body = record.partition(BLANK_LINE)
    unfolded = raw_headers.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    version, *lines = unfolded.decode(errors="replace").split("\r\n")
    if version not in _VERSIONS:
        raise CorruptArchiveError("the record does not start with a WARC version")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise CorruptArchiveError("a header line has no name")
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")

    payload = body.removesuffix(BLANK_LINE)
    declared_length = headers["content-length"].lstrip("0") or "0"
    if len(payload) == len(body) or declared_length != str(len(payload)):
        raise CorruptArchiveError(
            "the frame does not hold one record of the stated length"
        )
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]

    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    has_full_payload = (
        headers["warc-type"] != "revisit" and "warc-segment-number" not in headers
    )
    if (
        has_full_payload
        and algorithm.lower() == "sha1"
        and digest.upper() != compute_payload_digest(payload)
    ):
        if digest.lower() != hashlib.sha1(payload).hexdigest():
            raise CorruptArchiveError("the payload does not match its digest")
    return headers, payload


def read_records(
    stream: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, dict[str, str] | None, bytes | None, str | None]]:
    """Yield ``(offset, headers, payload, error)`` for each record or corrupt frame.

    After a corrupt frame, reading resumes at the next frame that can be found.
    """
    decompressor = zstandard.ZstdDecompressor()
    while magic := stream.read(4):
        offset, record = stream.tell() - len(magic), None
        try:
            if magic == _FRAME_MAGIC:
                frame = _read_frame(stream, max_record_bytes)
                record = _decompress(decompressor, frame, max_record_bytes)
                yield offset, *parse_record(record), None
            elif magic in _SKIPPABLE_MAGICS:
                size = int.from_bytes(_read_exact(stream, 4), "little")
                content = _read_exact(stream, _check_size_limit(size, max_record_bytes))
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(content, max_record_bytes)
            else:
                raise CorruptArchiveError("no Zstandard frame starts here")
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            yield offset, None, None, str(error)
            if record is None:
                _seek_next_frame(stream, offset + 1)


def _create_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    _check_size_limit(zstandard.frame_content_size(frame), max_bytes)
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _read_frame(stream: BinaryIO, max_bytes: int) -> bytearray:
    """Read the frame whose magic number was just consumed, using block headers to find its end."""
    frame = bytearray(_FRAME_MAGIC + _read_exact(stream, 1))
    frame += _read_exact(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        header = _read_exact(stream, 3)
        bits = int.from_bytes(header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 3
        size = bits >> 3
        frame += header + _read_exact(
            stream, 1 if block_type == _RLE_BLOCK_TYPE else size
        )
        _check_size_limit(len(frame), max_bytes)
    return frame + _read_exact(stream, 4 * has_checksum)


def _seek_next_frame(stream: BinaryIO, offset: int) -> None:
    while True:
        stream.seek(offset)
        chunk = stream.read(_SEARCH_BYTES + len(_FRAME_MAGIC) - 1)
        if _FRAME_MAGIC in chunk:
            stream.seek(offset + chunk.index(_FRAME_MAGIC))
        if _FRAME_MAGIC in chunk or len(chunk) < _SEARCH_BYTES:
            return
        offset += _SEARCH_BYTES


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise CorruptArchiveError("the archive ends inside a frame")
    return data


def _check_size_limit(size: int, max_bytes: int) -> int:
    if size > max_bytes:
        raise CorruptArchiveError(f"the frame holds more than {max_bytes} bytes")
    return size
