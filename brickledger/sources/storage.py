"""Path utilities for small metadata files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class StoragePath:
    """A ``pathlib``-like wrapper around a Hadoop path, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_path = self._hadoop("fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(self._settings)
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "StoragePath":
        """Resolve ``child`` against this path. An absolute ``child`` is used as is."""
        return StoragePath(
            self._spark, self._hadoop("fs.Path")(self._path, child).toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names in this folder, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def hidden_files(self) -> list[str]:
        """Recursively list the files Spark treats as hidden, including those in hidden folders.

        Glob matching is delegated to the file system, so no other names are fetched.
        """
        level_patterns = self._levels(escape_glob(str(self)))
        hidden_patterns = (
            pattern
            for prefix in level_patterns
            for pattern in self._levels(f"{prefix}/[_.]*")
        )
        statuses = (
            status for pattern in hidden_patterns for status in self._matches(pattern)
        )
        return sorted(
            {status.getPath().toString() for status in statuses if status.isFile()}
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove_at_exit(self) -> None:
        """Schedule this path for recursive deletion when the application exits."""
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller has just created."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def move_to(self, target: "StoragePath") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, data: bytes, part_files: Sequence["StoragePath"] = ()) -> None:
        """Write ``data`` to this file, followed by the contents of ``part_files``.

        Writes to a hidden temporary file and renames it, so readers never see a partial write.
        """
        temp_path = self._hadoop("fs.Path")(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        copy_bytes = self._hadoop("io.IOUtils").copyBytes
        with closing(self._system.create(temp_path, False)) as output_stream:
            output_stream.write(data)
            for part_file in part_files:
                with closing(part_file._system.open(part_file._path)) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)
        if not self.exists() and self._system.rename(temp_path, self._path):
            return
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("fs.FileContext").getFileContext(
            self._path.toUri(), self._settings
        )
        file_context.rename(temp_path, self._path, options)

    def _levels(self, pattern: str) -> Iterator[str]:
        """Yield ``pattern`` and a glob for each deeper level, stopping when nothing matches."""
        while self._matches(pattern):
            yield pattern
            pattern += "/*"

    def _matches(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._hadoop("fs.Path")(pattern)) or ()

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.{class_name}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def require_path(spark: SparkSession, path: str) -> StoragePath:
    """Return an input's path, raising ``FileNotFoundError`` if it does not exist."""
    source_path = StoragePath(spark, path)
    if not source_path.exists():
        raise FileNotFoundError(f"The source {path} does not exist")
    return source_path
