"""Playlist view definitions, stored with a warehouse so that they persist across sessions."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tracklake.model import SCHEMAS
from tracklake.sources.folders import Folder, generate_unique_name


class SavedViewStore:
    """Versioned view definitions, with one folder per view.

    The latest file holds the view's SQL, or a tombstone if it was dropped. Saving writes one file
    atomically and independently of table commits, so it is safe during an import.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._root = Folder(spark, location)

    def save(self, name: str, sql_text: str) -> None:
        self._add_version(name, sql_text)

    def drop(self, name: str) -> bool:
        """Soft-delete a view until it is saved again, and return whether it existed."""
        exists = bool(self.texts([name]))
        if exists:
            self._add_version(name, None)
        return exists

    def texts(self, names: Iterable[str] | None = None) -> dict[str, str]:
        """Return the latest SQL of each existing view in ``names``, or of all views by default."""
        latest_versions = []
        for folder in map(
            self._folder, self._root if names is None else map(_folder_name, names)
        ):
            if versions := [name for name in folder if name.endswith(".json")]:
                latest_versions.append(json.loads(folder.read_text(max(versions))))
        return dict(
            sorted((name, sql) for name, sql in latest_versions if sql is not None)
        )

    def definitions(self) -> DataFrame:
        """Return the ``view_name`` and ``sql_text`` of every view."""
        return self._spark.createDataFrame(
            self.texts().items(), SCHEMAS["view_definitions"]
        )

    def copy_to(self, target: SavedViewStore) -> None:
        for name, sql_text in self.texts().items():
            target.save(name, sql_text)

    def _add_version(self, name: str, sql_text: str | None) -> None:
        folder = self._folder(_folder_name(name))
        folder.create_text(
            f"{generate_unique_name()}.json", json.dumps([name, sql_text])
        )

    def _folder(self, name: str) -> Folder:
        return Folder(self._spark, f"{self._root.uri}/{name}")


def _folder_name(view_name: str) -> str:
    return hashlib.sha256(view_name.encode()).hexdigest()
