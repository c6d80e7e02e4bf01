"""Binary record format. All numbers are little-endian.

A ``.records`` file is a sequence of frames::

    uint64  length of the payload
    uint32  masked CRC-32 of those 8 bytes
    payload: int64 doc_id, uint8 1 if the id is not null, uint8 bytes per token (2 or 4), tokens
    uint32  masked CRC-32 of the payload

Checksums are masked by rotating right by 15 bits and adding a constant, so they remain effective
on data with embedded checksums. The sidecar ``.index`` file has one entry per record and one for
the end of the file. Each entry is two int64 values: the byte offset and the preceding token count.
"""

import struct
import zlib

import numpy as np

INDEX_ENTRY_DTYPE = np.dtype([("offset", "<i8"), ("tokens", "<i8")])

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
_MASK_ADDEND = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a frame does not match its checksums or its index entry."""


def masked_checksum(data: bytes) -> bytes:
    """Return the masked CRC-32 of ``data`` as four bytes."""
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _MASK_ADDEND) & 0xFFFFFFFF
    )


def pack_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a sequence as a frame, using two bytes per token if all ids fit and four otherwise."""
    token_width = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    header = _HEADER.pack(doc_id or 0, doc_id is not None, token_width)
    payload = header + token_ids.astype(f"<u{token_width}").tobytes()
    length_prefix = _LENGTH.pack(len(payload))
    return b"".join(
        [
            length_prefix,
            masked_checksum(length_prefix),
            payload,
            masked_checksum(payload),
        ]
    )


def unpack_record(frame: bytes) -> tuple[int | None, np.ndarray]:
    """Validate and deserialize exactly one frame, returning its document id and token ids."""
    payload_start = _LENGTH.size + _CHECKSUM.size
    length_prefix = frame[: _LENGTH.size]
    payload = frame[payload_start : -_CHECKSUM.size]
    if frame[_LENGTH.size : payload_start] != masked_checksum(length_prefix):
        raise CorruptRecordError("a record's length fails its checksum")
    if length_prefix != _LENGTH.pack(len(payload)):
        raise CorruptRecordError(
            "a record is cut short, or the index belongs to another file"
        )
    if frame[-_CHECKSUM.size :] != masked_checksum(payload):
        raise CorruptRecordError("a record's content fails its checksum")
    doc_id, has_id, token_width = _HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{token_width}", offset=_HEADER.size
    )
