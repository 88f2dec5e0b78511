"""Read and write WARC records, each compressed as a separate gzip member (ISO 28500, annex D)."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from ballotlink.llm.files import CorruptFileError

BLANK_LINE = b"\r\n\r\n"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**15
_MAX_HEADER_BYTES = 2**24


class WarcRecord(NamedTuple):
    """A validated record, or a corrupt region described by ``problem``. Field names are lowercase."""

    position: int
    fields: Mapping[str, str] = {}
    http_fields: Mapping[str, str] = {}
    payload: bytes | None = None
    problem: str | None = None


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block's length and digest to the header."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, wbits=_GZIP_FORMAT
    )


class _GzipMemberReader:
    """Decompresses a file's gzip members sequentially, inflating only the requested bytes."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._input = b""
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def begin(self) -> int | None:
        """Start reading the next member and return its byte offset, or ``None`` at EOF."""
        self._input = self._input or self._file.read(_READ_BYTES)
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)
        return self._file.tell() - len(self._input) if self._input else None

    def read(self, size: int) -> bytes:
        """Read ``size`` bytes, returning fewer only at the end of the member, after its CRC check."""
        chunks, inflater = [], self._inflater
        while size > 0 and not inflater.eof:
            self._input = self._input or self._file.read(_READ_BYTES)
            chunks.append(inflater.decompress(self._input, min(size, 2**30)))
            if not (self._input or chunks[-1] or inflater.eof):
                raise CorruptFileError("the file ends inside a gzip member")
            self._input = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)

    def search_from(self, position: int) -> None:
        """Scan from ``position`` to the next gzip magic bytes, which may mark the start of a member."""
        self._file.seek(position)
        window, self._input = b"", b""
        while chunk := self._file.read(_READ_BYTES):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
            if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
                self._input = window[magic_index:]
                return


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    if name not in fields:
        return
    algorithm, _, expected = fields[name].partition(":")
    digest = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    if expected.upper().rstrip("=") not in encoded_digests:
        raise CorruptFileError(f"the content does not match its {name}")


def _read_record(reader: _GzipMemberReader, position: int) -> WarcRecord:
    buffer = reader.read(_READ_BYTES)
    if not buffer.startswith(b"WARC/"):
        raise CorruptFileError("the member is no WARC record")
    while BLANK_LINE not in buffer:
        if len(buffer) > _MAX_HEADER_BYTES or not (chunk := reader.read(len(buffer))):
            raise CorruptFileError("the header does not end")
        buffer += chunk
    header, _, body = buffer.partition(BLANK_LINE)
    fields = _parse_header_fields(header)
    if not fields.get("content-length", "").isdecimal():
        raise CorruptFileError("the header has no valid Content-Length")
    length = int(fields["content-length"])
    # Request one extra byte to verify that the member ends where the record does.
    body += reader.read(length + len(BLANK_LINE) + 1 - len(body))
    if body[length:] != BLANK_LINE:
        raise CorruptFileError("the member does not end where its Content-Length says")
    payload, http_fields = body[:length], {}
    _verify_digest(fields, "warc-block-digest", payload)
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
        http_fields = _parse_header_fields(http_header)
    # Skip revisit and segmented records: their digest covers a payload they do not fully contain.
    if fields.get("warc-type") != "revisit" and "warc-segment-number" not in fields:
        _verify_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(position, fields, http_fields, payload)


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an archive in order, holding one in memory at a time.

    Each corrupt region yields a single record with ``problem`` set, and reading resumes at the next
    valid member.
    """
    reader = _GzipMemberReader(file)
    in_corrupt_region = False
    while (position := reader.begin()) is not None:
        try:
            record, in_corrupt_region = _read_record(reader, position), False
        except (CorruptFileError, zlib.error, ValueError) as error:
            reader.search_from(position + 1)
            if in_corrupt_region:
                continue
            record, in_corrupt_region = WarcRecord(position, problem=str(error)), True
        yield record
