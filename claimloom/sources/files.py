"""I/O for small metadata files on any file system Spark is configured for (local, HDFS, object stores)."""

from __future__ import annotations

import copy
import hashlib
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Not used to load or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def child(self, name: str) -> Folder:
        """Return a subdirectory, which need not exist yet."""
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._files.globStatus(self._at(pattern)))

    def _entries(self):
        return self._files.listStatus(self._at("")) if self.has("") else ()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def _data_entries(self):
        """List the data files at this directory or file path, skipping hidden files as Spark's readers do."""
        visible = (
            entry
            for entry in self._entries()
            if not entry.getPath().getName().startswith(("_", "."))
        )
        return [entry for entry in visible if entry.isFile()]

    def data_files(self) -> list[str]:
        """Return the sorted full paths of the data files."""
        return sorted(entry.getPath().toString() for entry in self._data_entries())

    def fingerprint(self) -> str:
        """Hash the data files' paths, sizes and modification times to detect added or rewritten files."""
        file_stats = [
            (f.getPath().toString(), f.getLen(), f.getModificationTime())
            for f in self._data_entries()
        ]
        return hashlib.sha256(repr(sorted(file_stats)).encode()).hexdigest()

    def first_bytes(self, file_path: str, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` of a data file, decompressing it if its extension matches a codec."""
        path = self._hadoop_path(file_path)
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._files.getConf()).getCodec(path)
        raw_stream = self._files.open(path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, name: str, chunks: Iterable[bytes]) -> None:
        """Create a file atomically. Never overwrites an existing file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._at(temp_name), False)) as stream:
            for chunk in chunks:
                stream.write(bytearray(chunk))
        self.rename(temp_name, name)

    def publish_text(self, name: str, chunks: Iterable[str]) -> None:
        self.publish(name, (chunk.encode(errors="replace") for chunk in chunks))

    def rename(self, name: str, new_name: str) -> None:
        """Move an entry within the directory. Never overwrites an existing entry."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")
