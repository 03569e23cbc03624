"""Single files in any file system that Spark can reach, such as the entries of a table's log."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

from pyspark.sql import SparkSession


class Folder:
    """One folder; it needn't exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._at(path).getFileSystem(self._conf)
        self.path = path.rstrip("/")

    def _at(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    @property
    def mounted(self) -> bool:
        """Whether the folder is an ordinary one, which any program can open."""
        return self._fs.getUri().getScheme() == "file"

    def local(self, name: str) -> str:
        """The path of a file in a mounted folder, for programs other than Spark."""
        return self._fs.makeQualified(self._at(f"{self.path}/{name}")).toUri().getPath()

    def names(self) -> dict[str, int]:
        """The names in the folder, with the milliseconds of their last change."""
        folder = self._at(self.path)
        if not self._fs.exists(folder):
            return {}
        return {s.getPath().getName(): s.getModificationTime() for s in self._fs.listStatus(folder)}

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(f"{self.path}/{name}"))

    def read(self, name: str) -> str:
        stream = self._fs.open(self._at(f"{self.path}/{name}"))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Adds a file that readers see whole or not at all. The name must be new."""
        draft = self._at(f"{self.path}/_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.write(text.encode())
        stream.close()
        if not self._fs.rename(draft, self._at(f"{self.path}/{name}")):
            raise OSError(f"can't write {self.path}/{name}")

    def move(self, name: str, to: str) -> None:
        if not self._fs.rename(self._at(f"{self.path}/{name}"), self._at(f"{self.path}/{to}")):
            raise OSError(f"can't move {self.path}/{name}")

    def delete(self, name: str) -> None:
        self._fs.delete(self._at(f"{self.path}/{name}"), True)


def first_lines(spark: SparkSession, files: list[str], at_once: int = 32) -> list[str | None]:
    """The first line of each file, compressed ones included; None for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first(file: str) -> str | None:
        path = jvm.org.apache.hadoop.fs.Path(file)
        stream, codec = path.getFileSystem(conf).open(path), codecs.getCodec(path)
        stream = stream if codec is None else codec.createInputStream(stream)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            return reader.readLine()
        finally:
            reader.close()
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(first, files))


def join_files(spark: SparkSession, files: list[str], target: str, slice_bytes: int = 128 * 1024**2) -> None:
    """Writes the contents of mounted files one after another into a new one. Each task copies one slice of it."""
    sizes = [os.path.getsize(f) for f in files]
    placed = list(zip(files, accumulate(sizes, initial=0), sizes))

    def copy(start: int) -> None:
        with open(target, "r+b") as out:
            out.seek(start)
            for file, begin, size in placed:
                at, end = max(start, begin), min(start + slice_bytes, begin + size)
                if at < end:
                    with open(file, "rb") as piece:
                        piece.seek(at - begin)
                        while at < end:
                            block = piece.read(min(end - at, 1024**2))
                            if not block:
                                raise OSError(f"{file} is shorter than before")
                            at += out.write(block)
    open(target, "xb").close()
    slices = range(0, sum(sizes), slice_bytes)
    if slices:
        spark.sparkContext.parallelize(slices, len(slices)).foreach(copy)
