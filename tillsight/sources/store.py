"""Crash-safe, versioned storage for job results.

Every write goes to a new numbered directory, ``<name>/v000001``, and is committed once its marker file
exists. Readers use the latest committed version. A partially written version is therefore never
read, and nothing is ever overwritten or deleted.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.session import PARQUET_CODEC, ensure_checkpoint_dir
from tillsight.sources import files

_COMMIT_MARKER = "_FINISHED.json"
_VERSION_NAME_PATTERN = re.compile(r"v\d+")


@dataclass(frozen=True)
class Version:
    """A committed write and its commit metadata (``notes``)."""

    path: str
    notes: Mapping[str, Any]

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[1]

    @property
    def number(self) -> int:
        return int(self.name[1:])


class VersionedFolder:
    """A directory of immutable versions. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._highest_seen = 0

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in range(self._highest_number(), 0, -1):
            if files.exists(
                self.spark, f"{self._version_path(number)}/{_COMMIT_MARKER}"
            ):
                yield self.version(f"v{number:06d}")

    def version(self, name: str) -> Version:
        """Return the committed version with the given name."""
        return Version(
            f"{self.path}/{name}",
            json.loads(
                files.read_text(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}")
            ),
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, if there is one."""
        return next(self.newest_first(), None)

    def require(self, artifact_name: str) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` mentioning ``artifact_name``."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"No finished {artifact_name} is stored in {self.path}"
            )
        return version

    def is_current(self, made_with: Any = None) -> bool:
        """Check whether a committed version exists and the latest one was written with these settings."""
        version = self.latest()
        expected_settings = json.loads(json.dumps(made_with, default=str))
        return (
            version is not None and version.notes.get("made_with") == expected_settings
        )

    def add(
        self, write_fn: Callable[[str], None], metadata: Mapping[str, Any] | None = None
    ) -> Version:
        """Call ``write_fn`` with the path of a new version, then commit that version."""
        path = self._version_path(self._highest_number() + 1)
        metadata_json = json.dumps(metadata or {}, default=str)
        write_fn(path)
        files.write_text_atomic(self.spark, f"{path}/{_COMMIT_MARKER}", metadata_json)
        return Version(path, json.loads(metadata_json))

    def _highest_number(self) -> int:
        """Return the highest version number, committed or not.

        A stream adds thousands of versions a day, so they are listed only once.
        """
        highest = self._highest_seen
        if not highest:
            names = filter(
                _VERSION_NAME_PATTERN.fullmatch, files.children(self.spark, self.path)
            )
            highest = max((int(name[1:]) for name in names), default=0)
        while files.exists(self.spark, self._version_path(highest + 1)):
            highest += 1
        self._highest_seen = highest
        return highest

    def _version_path(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"


class StoredTable(VersionedFolder):
    """A versioned Parquet table in which each write is a full snapshot."""

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        made_with: Any = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version with the given Parquet ``options``, and read it back from storage."""
        writer = df.write.partitionBy(*partition_by).options(
            **{"compression": PARQUET_CODEC, **(options or {})}
        )
        metadata = {"schema": df.schema.jsonValue(), "made_with": made_with}
        return self._read(self.add(writer.parquet, metadata))

    def read(self) -> DataFrame:
        return self._read(self.require("table"))

    def ensure(
        self,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        made_with: Any = None,
    ) -> DataFrame:
        """Return the stored table, building it first if it is missing, uncommitted or written with other settings."""
        if self.is_current(made_with):
            return self.read()
        return self.write(build_fn(), partition_by, made_with)

    def _read(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        return (
            self.spark.read.schema(schema).parquet(version.path).select(*schema.names)
        )


class Workspace:
    """The root directory for a job's persisted data.

    If ``path`` is omitted, it defaults to a new directory under the session's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path)
            if path
            else f"{ensure_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
        )

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def child(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.folder(name))

    def versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.folder(name))

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.folder(name))
