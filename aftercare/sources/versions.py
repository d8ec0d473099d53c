"""Detect whether a source table has changed since a downstream build, and which of its files are new."""

from __future__ import annotations

from collections.abc import Sequence

from aftercare.sources.files import DataFile

# File count, total size in bytes, and latest modification time.
Version = list[int]


def compute_version(files: Sequence[DataFile]) -> Version:
    return [
        len(files),
        sum(file.size for file in files),
        max((file.modified for file in files), default=0),
    ]


def get_files_added_since(
    version: Version, files: Sequence[DataFile]
) -> list[DataFile] | None:
    """Return the ``files`` added since ``version``, or None if the changes were not append-only."""
    last_modified = version[-1]
    if (
        compute_version([file for file in files if file.modified <= last_modified])
        != version
    ):
        return None
    return [file for file in files if file.modified > last_modified]
