"""Seekable access to a gzip member of any size, up to the point where it is corrupt or truncated."""

import io
import zlib
from functools import lru_cache
from typing import BinaryIO

BLOCK_BYTES = 2**24
_CHUNK_BYTES = 2**12


class GzipMember:
    """The gzip member at offset `start`, decompressed once to find its `size`, `end` offset and any `damage`.

    Only the last block stays in memory. The others are restored from decompressor checkpoints of about 40 kB each.
    """

    def __init__(self, file: BinaryIO, start: int):
        self._file, self._states = file, []
        self.size, self.end, self.damage = 0, start, None
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        while self.size == len(self._states) * BLOCK_BYTES:
            self._states.append((self.end, decompressor.copy()))
            self._last_block, self.end = self._inflate(
                self.end, decompressor, BLOCK_BYTES
            )
            self.size += len(self._last_block)

    def content(self) -> BinaryIO:
        """Return the decompressed content as a seekable stream."""
        return (
            io.BytesIO(self._last_block)
            if len(self._states) == 1
            else io.BufferedReader(_BlockReader(self))
        )

    def block(self, block_index: int) -> bytes:
        """Decompress one block from its checkpoint."""
        position, decompressor = self._states[block_index]
        return self._inflate(position, decompressor.copy(), BLOCK_BYTES)[0]

    def end_of(self, size: int) -> int:
        """Return the file offset reached after decompressing the first `size` bytes of content."""
        position, decompressor = self._states[size // BLOCK_BYTES]
        return self._inflate(position, decompressor.copy(), size % BLOCK_BYTES)[1]

    def _inflate(
        self, position: int, decompressor, remaining_bytes: int
    ) -> tuple[bytes, int]:
        parts = []
        while remaining_bytes and not decompressor.eof:
            self._file.seek(position)
            chunk = self._file.read(_CHUNK_BYTES)
            try:
                parts.append(decompressor.decompress(chunk, remaining_bytes))
            except zlib.error:
                self.damage = "gzip member is corrupt"
                break
            if not (chunk or parts[-1]):
                self.damage = "gzip member is cut off"
                break
            position += len(chunk) - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            remaining_bytes -= len(parts[-1])
        return b"".join(parts), position


class _BlockReader(io.RawIOBase):
    def __init__(self, member: GzipMember):
        # Cache two blocks, because validating a record that spans a block boundary alternates between them.
        self._block = lru_cache(2)(member.block)
        self._size = member.size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        block_index, offset = divmod(min(self._position, self._size), BLOCK_BYTES)
        data = self._block(block_index)[offset : offset + len(buffer)]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
