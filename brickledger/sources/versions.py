"""Atomic overwrites, so that readers never see a missing or partially written output.

Spark's overwrite mode deletes the target first, so a failed job loses the data. Here each write
goes to a new subfolder and is committed by a small marker file, which is written last::

    houses/
        _published/0000000000      lists the folders of version 0
        _published/0000000001      the highest number is the current version
        v0-3f2a9c1d/part-*
        v1-77b0e4aa/part-*
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from brickledger.sources.storage import StoragePath

_VERSION_FOLDER = re.compile(r"v(\d+)-[0-9a-f]{12}")


@dataclass
class DraftVersion:
    """An uncommitted version: its output path and the data folders it will reference."""

    path: str
    folders: list[str]


class VersionedFolder:
    """An output folder with numbered versions. Concurrent writers are not supported.

    If ``keep`` is set, an instance retains that many of the latest versions it wrote and deletes
    its older ones.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self._root = StoragePath(spark, path)
        self._markers = self._root / "_published"
        self._keep = keep
        self._own_numbers: set[int] = set()
        self._own_folders: dict[StoragePath, int] = {}

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        return [int(name) for name in self._markers.names()]

    def folders(self, version: int | None = None) -> list[str]:
        """Return the data folders of the current or given version."""
        if version is None:
            version = max(self.numbers(), default=None)
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self._root}")
        root = str(self._root)
        lines = self._marker(version).read_text().splitlines()
        return [root + line[1:] if line.startswith("./") else line for line in lines]

    def folders_or_itself(self) -> list[str]:
        """Return the current version's folders, or the root path for an unversioned input."""
        return self.folders() if self._markers.exists() else [str(self._root)]

    def publish(self, folders: Sequence[str], version: int | None = None) -> None:
        """Commit fully written folders as ``version``, which defaults to the next version."""
        prefix = f"{self._root}/"
        lines = [
            "./" + folder.removeprefix(prefix) if folder.startswith(prefix) else folder
            for folder in folders
        ]
        self._marker(self._or_next(version)).write("\n".join(lines).encode())

    @contextmanager
    def draft(self, version: int | None = None) -> Iterator[DraftVersion]:
        """Yield a draft with a new output folder, and publish it if the block succeeds."""
        version = self._or_next(version)
        # Create this first so readers can tell an uncommitted first version from unversioned data.
        self._markers.make_folder()
        draft_path = self._root / f"v{version}-{uuid.uuid4().hex[:12]}"
        draft = DraftVersion(str(draft_path), [str(draft_path)])
        try:
            yield draft
        except Exception:
            draft_path.remove()
            raise
        self.publish(draft.folders, version)
        if self._keep:
            self._own_numbers.add(version)
            self._own_folders[draft_path] = version
            self._remove_own_versions(
                before=min(sorted(self._own_numbers)[-self._keep :])
            )

    def superseded(self) -> list[str]:
        """List the subfolders of older versions that the current version does not reference.

        Data from other runs is never deleted here, as readers may still be using it. This list is
        intended for the storage retention policy and excludes any version still being written.
        """
        current_version = max(self.numbers(), default=None)
        referenced_folders = self.folders(current_version)
        matches = filter(None, map(_VERSION_FOLDER.fullmatch, self._root.names()))
        older_folders = [
            f"{self._root}/{match[0]}"
            for match in matches
            if int(match[1]) < current_version
        ]
        return [
            folder
            for folder in older_folders
            if not _is_referenced(folder, referenced_folders)
        ]

    def _remove_own_versions(self, before: int) -> None:
        expired = {version for version in self._own_numbers if version < before}
        if not expired:
            return
        for version in expired:
            self._marker(version).remove()
        self._own_numbers -= expired
        # A version can only inherit folders from its predecessor, so checking the oldest suffices.
        referenced_folders = self.folders(min(self._own_numbers))
        for folder, version in list(self._own_folders.items()):
            if version < before and not _is_referenced(str(folder), referenced_folders):
                folder.remove()
                del self._own_folders[folder]

    def _marker(self, version: int) -> StoragePath:
        return self._markers / f"{version:010d}"

    def _or_next(self, version: int | None) -> int:
        current_version = max(self.numbers(), default=-1)
        if version is not None and version < current_version:
            raise ValueError(
                f"{self._root} is already at version {current_version}, past {version}"
            )
        return current_version + 1 if version is None else version


def _is_referenced(folder: str, referenced_folders: Sequence[str]) -> bool:
    return any(path.startswith(folder) for path in referenced_folders)
