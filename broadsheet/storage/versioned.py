"""A versioned Parquet table that a job can read from and atomically overwrite."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from broadsheet.operators.rows import empty_frame
from broadsheet.storage import files

_MANIFEST = "_manifest.json"

# Parquet readers skip names with a leading underscore, so they cannot read multiple versions as one table.
_VERSIONS = "_versions"

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot that maps each top-level partition ('' if unpartitioned) to the version storing it."""

    version: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


def _version_folder(path: str, version: int) -> str:
    return f"{path}/{_VERSIONS}/version={version:010d}"


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name.removeprefix("version="))
        for name in files.list_visible_names(spark, f"{path}/{_VERSIONS}")
    ]


def _read_current_manifest(spark: SparkSession, path: str) -> _Manifest:
    versions = _list_versions(spark, path)
    if not versions:
        if any(
            name.startswith("version=")
            for name in files.list_visible_names(spark, path)
        ):
            raise ValueError(
                f"{path} has an older layout; move its version folders into {path}/{_VERSIONS}"
            )
        return _Manifest()
    return _Manifest(
        **json.loads(
            files.read_text(spark, f"{_version_folder(path, versions[-1])}/{_MANIFEST}")
        )
    )


def _parse_partition_value(part: str) -> str | None:
    value = unquote(part.partition("=")[2])
    return None if value == _NULL_PARTITION else value


def list_unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the version and partition folders that the current manifest no longer references, for cleanup."""
    manifest = _read_current_manifest(spark, path)
    unused = []
    for version in _list_versions(spark, path):
        folder = _version_folder(path, version)
        if version < manifest.version and version not in manifest.parts.values():
            unused.append(folder)
        elif version < manifest.version:
            parts = files.list_visible_names(spark, folder)
            unused += [
                f"{folder}/{part}"
                for part in parts
                if manifest.parts.get(part) != version
            ]
    return unused


class VersionedTable:
    """A table that commits each write to a new ``_versions/version=N`` folder. The highest version is current.

    An interrupted write leaves the previous version current. ``notes`` holds JSON metadata committed with
    the data, such as the last merged batch. Data written by this instance is deleted once it is two
    versions out of date; versions from earlier runs are never touched.

    Partitions are identified by the string value of the first partition column. With ``rebalance``, small
    partitions are coalesced into one file each and large ones are split across multiple files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self._spark = spark
        self._rebalance = rebalance and bool(partition_by)
        self._empty = empty_frame(spark, schema)
        self._partition_by = list(partition_by)
        self._own_writes: dict[int, files.StagingFolder] = {}
        self.path = path
        self._current = self._previous = _read_current_manifest(spark, path)

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table has never been written."""
        return self._current.version

    @property
    def notes(self) -> Mapping:
        """The metadata of the latest commit."""
        return self._current.notes

    @property
    def partitions(self) -> list[str | None]:
        """The values of the non-empty partitions."""
        return list(map(_parse_partition_value, self._current.parts))

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read the current version, pruning the scan to the folders of ``partitions`` if given."""
        folders = [
            f"{_version_folder(self.path, version)}/{part}"
            for part, version in self._current.parts.items()
            if partitions is None or _parse_partition_value(part) in partitions
        ]
        return (
            self._scan(f"{self.path}/{_VERSIONS}", folders) if folders else self._empty
        )

    def replace(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with ``df``. ``check`` validates the staged data and may raise to abort the commit."""
        self._commit(df, {}, notes, check)

    def replace_partitions(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        dropping: Collection[str | None] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, drop those in ``dropping``, and keep the rest."""
        retained_parts = {
            part: version
            for part, version in self._current.parts.items()
            if _parse_partition_value(part) not in dropping
        }
        self._commit(df, retained_parts, notes, None)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        idempotency_key: str | None = None,
    ) -> None:
        """Rewrite the partitions present in ``df`` by applying ``merge_fn`` to their existing and new rows.

        ``df`` is evaluated twice. Other partitions are neither read nor written. The merge is a no-op if the
        latest commit used the same ``idempotency_key``.
        """
        if idempotency_key is not None and self.notes.get("merged") == idempotency_key:
            return
        affected_partitions = None
        if self._partition_by and self._current.parts:
            affected_partitions = {
                None,
                *df.agg(collect_set(col(self._partition_by[0]).cast("string"))).first()[
                    0
                ],
            }
        existing = self.read(affected_partitions)
        self.replace_partitions(
            merge_fn(existing.unionByName(df.select(*existing.columns))),
            {"merged": idempotency_key},
        )

    def vacuum(self) -> None:
        """Immediately delete superseded data written by this instance, invalidating DataFrames that reference it."""
        self._withdraw_outdated(self._previous, self._current)
        self._previous = self._current

    def _scan(self, base_path: str, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", base_path
        )
        return reader.parquet(*folders).select(*self._empty.columns)

    def _commit(
        self,
        df: DataFrame,
        retained_parts: Mapping[str, int],
        notes: Mapping | None,
        check,
    ) -> None:
        version = self.version + 1
        df = df.select(*self._empty.columns)
        if self._rebalance:
            df = df.hint("rebalance", *self._partition_by)
        with files.StagingFolder(self._spark, self.path) as staging:
            df.write.partitionBy(*self._partition_by).parquet(
                staging.path, compression="zstd"
            )
            if check is not None:
                check(self._scan(staging.path, [staging.path]))
            written_parts = (
                files.list_visible_names(self._spark, staging.path)
                if self._partition_by
                else [""]
            )
            manifest = _Manifest(
                version,
                {**retained_parts, **dict.fromkeys(written_parts, version)},
                dict(notes or {}),
            )
            files.write_text(
                self._spark, f"{staging.path}/{_MANIFEST}", json.dumps(asdict(manifest))
            )
            staging.publish(_version_folder(self.path, version))
        self._own_writes[version] = staging
        self.vacuum()
        self._current = manifest

    def _withdraw_outdated(
        self, old_manifest: _Manifest, new_manifest: _Manifest
    ) -> None:
        for part, version in old_manifest.parts.items() - new_manifest.parts.items():
            if version not in self._own_writes:
                continue
            if version in new_manifest.parts.values():
                self._own_writes[version].withdraw(part)
            else:
                self._own_writes.pop(version).withdraw()
