"""Read multi-member gzip files, recovering the members that follow a corrupt one."""

import io
import zlib

# The start of a gzip member header: the two magic bytes and the compression method (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_FEED_BYTES = 16 * 1024
# Corruption may only be detected past the end of a member, so up to this much input is rescanned.
_LOOK_BACK_BYTES = 1024 * 1024


class CorruptMemberError(OSError):
    """Raised when a member is corrupt or truncated. The next read resumes at the next member."""


class MemberReader(io.RawIOBase):
    """Stream the decompressed content of all members, in bounded memory and without seeking.

    After corruption, reading resumes at the next member whose content starts with ``prefix``.
    """

    def __init__(self, file: io.BufferedIOBase, prefix: bytes) -> None:
        self._file, self._opening = file, prefix
        self._input, self._position = bytearray(), 0
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            while self._member or self._begin_member():
                if content := self._inflate(len(buffer)):
                    buffer[: len(content)] = content
                    return len(content)
        except (EOFError, zlib.error) as error:
            self._skip_damage()
            raise CorruptMemberError(str(error)) from error
        return 0

    def _begin_member(self) -> bool:
        """Skip zero padding and start the next member. Return False at EOF."""
        while chunk := self._ahead():
            unpadded = chunk.lstrip(b"\0")
            self._position += len(chunk) - len(unpadded)
            if unpadded:
                self._forget(self._position)
                self._member = zlib.decompressobj(_GZIP_FORMAT)
                return True
        return False

    def _inflate(self, max_length: int) -> bytes:
        decompressor, chunk = self._member, self._ahead()
        content = decompressor.decompress(chunk, max_length)
        unconsumed = (
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
        self._position += len(chunk) - len(unconsumed)
        if decompressor.eof:
            self._member = None
        elif not (chunk or content):
            raise EOFError("The file ends within a member.")
        return content

    def _skip_damage(self) -> None:
        self._member, self._position = None, 1
        while chunk := self._ahead():
            if chunk.startswith(GZIP_MAGIC) and self._opens_rightly(chunk):
                return
            offset = chunk.find(GZIP_MAGIC, 1)
            self._position += (
                offset if offset > 0 else max(len(chunk) - len(GZIP_MAGIC), 1)
            )

    def _opens_rightly(self, chunk: bytearray) -> bool:
        try:
            prefix = zlib.decompressobj(_GZIP_FORMAT).decompress(
                chunk, len(self._opening)
            )
        except zlib.error:
            return False
        return prefix == self._opening

    def _ahead(self) -> bytearray:
        """Peek at the next chunk of input, which is empty at EOF."""
        self._forget(max(self._position - _LOOK_BACK_BYTES, 0))
        if len(self._input) < self._position + _FEED_BYTES:
            self._input += self._file.read(_FEED_BYTES)
        return self._input[self._position : self._position + _FEED_BYTES]

    def _forget(self, n_bytes: int) -> None:
        del self._input[:n_bytes]
        self._position -= n_bytes
