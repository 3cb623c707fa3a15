"""Executor-side writes and range reads of multi-member gzip files, on any file system that PyArrow supports."""

import hashlib
import uuid
import zlib

from pyarrow.fs import FileSystem

GZIP_WBITS = 31


class GzipMemberWriter:
    """Writes gzip members to a temporary file, then publishes it under a content-addressed name.

    Task retries are therefore idempotent, and a lost task leaves only a hidden temporary file.
    """

    def __init__(self, folder_uri: str, suffix: str):
        self._files, self._folder = FileSystem.from_uri(folder_uri)
        self._files.create_dir(self._folder)
        self._suffix, self._draft = suffix, f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(self._draft, buffer_size=1 << 20)
        self._digest = hashlib.sha256()
        self.n_bytes = 0

    def add(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as a separate gzip member and return the member's offset and length."""
        member = zlib.compress(content, wbits=GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.n_bytes += len(member)
        return self.n_bytes - len(member), len(member)

    def finish(self) -> str:
        """Publish the file and return its name."""
        self._stream.close()
        file_name = self._digest.hexdigest()[:32] + self._suffix
        self._files.move(self._draft, f"{self._folder}/{file_name}")
        return file_name


class GzipMemberReader:
    """Reads individual gzip members from a folder's files, keeping the last file open and caching the last member."""

    def __init__(self, folder_uri: str):
        self._files, self._folder = FileSystem.from_uri(folder_uri)
        self._name = self._file = self._offset = self._content = None

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        if file_name != self._name:
            self.close()
            self._name, self._file, self._offset = (
                file_name,
                self._files.open_input_file(f"{self._folder}/{file_name}"),
                None,
            )
        if offset != self._offset:
            self._offset, self._content = offset, zlib.decompress(
                self._file.read_at(length, offset), wbits=GZIP_WBITS
            )
        return self._content

    def close(self) -> None:
        if self._file:
            self._file.close()
