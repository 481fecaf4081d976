"""Versioned Parquet tables with atomic commits.

Plain Parquet can't replace rows safely: an interrupted overwrite loses data. Each write here is
therefore an ordinary Spark write to a new folder, followed by a small manifest file that lists
the folders in the new table version:

    data/<version>-<random>/<partition>=<value>/*.parquet
    versions/<version>.json

A job that fails before writing the manifest leaves the table unchanged. Concurrent writers are
not supported.
"""

import json
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.columns import quote_identifier
from tickloom.operators.lookup import broadcast_if_small
from tickloom.operators.placement import cached
from tickloom.sources import files

# Maps partition column names to SQL expressions, whose values must be plain folder names.
PartitionSpec = Mapping[str, str]

# Spark's folder name for a null or empty partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_DATA_FILE_PATTERN = re.compile(r"part-\d+-.*\.parquet")
# Readers need a manifest only briefly, and retaining fewer manifests keeps listing fast.
_VERSION_GRACE_S = 10


def partition_by_date(column: str) -> PartitionSpec:
    """Return a spec that partitions by the UTC date of a timestamp column."""
    return {"trade_date": f"CAST({column} AS DATE)"}


class Batch(NamedTuple):
    """A writer id and batch number, used to make retried writes idempotent."""

    writer: str
    number: int = 0


class TableVersion(NamedTuple):
    """A table snapshot: its schema, its segments, and the last committed batch per writer.

    A segment is the relative folder that holds one write's files for one partition. Once one of
    those files has been replaced, each remaining file is tracked as its own segment.
    """

    number: int
    columns: str | None
    segments: Sequence[str]
    batches: Mapping[str, int]

    def has(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.writer, -1) >= batch.number

    def segments_of(self, partitions: Collection[str] | None) -> list[str]:
        """Return the segments whose first partition value is in `partitions`, or all if None."""
        if partitions is None:
            return list(self.segments)
        return [
            segment
            for segment in self.segments
            if get_partition_value(segment) in partitions
        ]

    def recent_partitions(self, num_versions: int) -> set[str]:
        """Return the partitions written in the last `num_versions` versions."""
        min_version = _format_version(max(self.number - num_versions + 1, 0))
        return {
            get_partition_value(segment)
            for segment in self.segments
            if segment >= min_version
        }

    def outdated(self, paths: Iterable[str]) -> list[str]:
        """Return the data folders, segments or manifests unused by this and later versions."""
        live_paths = {_version_file_name(self.number), *self.segments}
        referenced = {
            prefix
            for live_path in live_paths
            for prefix in _path_and_parents(live_path)
        }
        unreferenced = (
            path
            for path in paths
            if path not in referenced and live_paths.isdisjoint(_path_and_parents(path))
        )
        return [
            path for path in unreferenced if path < _format_version(self.number + 1)
        ]


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table at `location`, empty until the first write.

    `key` is the primary key and sort order. `stripe` is a low-cardinality SQL expression used as
    a salt to spread a skewed partition across multiple write tasks.
    """

    spark: SparkSession
    location: str
    schema: StructType
    key: Sequence[str] = ()
    layout: PartitionSpec = field(default_factory=dict)
    stripe: str | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, without listing files outside `partitions`."""
        return self.scan(self.version().segments_of(partitions))

    def partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the distinct partition values in `df`, or None if the table is unpartitioned."""
        if not self.layout:
            return None
        return {
            value for (value,) in df.select(self.partition_value()).distinct().collect()
        }

    def partition_value(self) -> Column:
        """Return the first partition column, formatted as it appears in folder names."""
        partition_expr = next(iter(self.layout.values()))
        return F.expr(
            f"coalesce(nullif(string({partition_expr}), ''), '{_NULL_PARTITION_VALUE}')"
        )

    def append(
        self, df: DataFrame, batch: Batch | None = None, write_size: int | None = None
    ) -> None:
        """Append `df`, matching columns by name, with at most `write_size` rows per file."""
        base = self.version()
        if not base.has(batch):
            added = self.write(base, self._clustered(df), write_size)
            if added or batch:
                self.commit(base, added, (), batch)

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows of `df` missing from the table, counting duplicates (EXCEPT ALL)."""
        missing = df.select(*self.schema.names)
        if segments := self.version().segments:
            missing = missing.exceptAll(self.scan(segments))
        if not missing.isEmpty():
            self.append(missing)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire table contents with `df`."""
        base = self.version()
        self.commit(base, self.write(base, self._clustered(df)), base.segments)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing those with the same key. A key must not move between partitions.

        Only files containing a matching key are rewritten, so pure inserts rewrite none.
        """
        base, key_columns = self.version(), list(self.key)
        with cached(df.select(*self.schema.names)) as changes:
            changed_keys = broadcast_if_small(changes.select(*key_columns))
            existing = self._with_files(base.segments_of(self.partitions_of(changes)))
            matched_files = _collect_file_paths(
                existing.join(changed_keys, key_columns, "left_semi")
            )
            self.replace(
                base,
                matched_files,
                self.scan(matched_files)
                .join(changed_keys, key_columns, "anti")
                .unionByName(changes),
            )

    def delete(self, condition: Column, batch: Batch | None = None) -> None:
        """Delete rows where `condition` is true, rewriting only the files that contain them."""
        base = self.version()
        matched_files = _collect_file_paths(
            self._with_files(base.segments).filter(condition)
        )
        self.replace(
            base,
            matched_files,
            self.scan(matched_files).filter(~condition.eqNullSafe(True)),
            batch,
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite only the partitions affected by `changes`, as `merge_fn(existing, changes)`."""
        base = self.version()
        if base.has(batch):
            return

        def rewrite_segments(segments: Sequence[str], changes: DataFrame) -> None:
            self.replace(base, segments, merge_fn(self.scan(segments), changes), batch)

        changes = changes.select(*self.schema.names)
        if base.segments:
            with cached(changes):
                rewrite_segments(base.segments_of(self.partitions_of(changes)), changes)
        else:
            rewrite_segments((), changes)

    def replace(
        self,
        base: TableVersion,
        old_paths: Sequence[str],
        df: DataFrame,
        batch: Batch | None = None,
    ) -> None:
        """Atomically replace the given segments, or individual files within them, with `df`."""
        partial_folders = (
            {*map(get_segment_folder, old_paths)}
            .intersection(base.segments)
            .difference(old_paths)
        )
        files_by_folder = {folder: self._files_in(folder) for folder in partial_folders}
        for folder, paths in files_by_folder.items():
            files.register_owned_paths(self.folder(folder), map(self.folder, paths))
        retained_files = {
            path for paths in files_by_folder.values() for path in paths
        }.difference(old_paths)
        new_segments = self.write(base, self._clustered(df))
        self.commit(
            base,
            [*new_segments, *retained_files],
            [*old_paths, *files_by_folder],
            batch,
        )

    def clear(self) -> None:
        """Truncate the table, leaving its data files in place for active readers."""
        base = self.version()
        self.commit(base, (), base.segments)

    def reset(self) -> Self:
        """Drop the table if it exists and recreate it empty with the declared schema."""
        base = self.version()
        self.commit(base._replace(batches={}), (), base.segments)
        self.vacuum()
        return self

    def vacuum(self, grace_s: float = 0) -> None:
        """Delete files written by this process that have been unreferenced for `grace_s` seconds.

        Readers are pinned to the version they started on, so they must finish within that time.
        """
        current = self.version()
        for subfolder, retention_s in (
            ("versions", min(grace_s, _VERSION_GRACE_S)),
            ("data", grace_s),
        ):
            folder = f"{self.location}/{subfolder}"
            for path in current.outdated(files.list_owned_paths(folder)):
                files.delete_owned_path(self.spark, f"{folder}/{path}", retention_s)

    def unused_files(self) -> list[str]:
        """List unreferenced paths from any run, safe to delete once active readers finish."""
        current = self.version()
        versions_folder = f"{self.location}/versions"
        old_versions = current.outdated(files.list_folder(self.spark, versions_folder))
        data_folders = files.list_folder(self.spark, f"{self.location}/data")
        unused = current.outdated(data_folders)
        segment_folders = self._segments_in(sorted({*data_folders} - {*unused}))
        unused += current.outdated(segment_folders)
        for folder in sorted({*segment_folders} - {*unused, *current.segments}):
            unused += current.outdated(self._files_in(folder))
        return [
            *(f"{versions_folder}/{name}" for name in old_versions),
            *map(self.folder, unused),
        ]

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        manifest_names = files.list_folder(self.spark, f"{self.location}/versions")
        if not manifest_names:
            return TableVersion(0, None, (), {})
        manifest_json = files.read_text(
            self.spark, f"{self.location}/versions/{manifest_names[-1]}"
        )
        return TableVersion(**json.loads(manifest_json))

    def folder(self, segment: str) -> str:
        """Return the full path of a segment."""
        return f"{self.location}/data/{segment}"

    def scan(self, segments: Sequence[str]) -> DataFrame:
        """Read the given segments, whether or not they are committed."""
        df = self.spark.read.schema(self.schema).parquet(*map(self.folder, segments))
        # limit(0) marks the relation as empty, so the optimizer can prune joins and unions with it.
        return df if segments else df.limit(0)

    def placed(self, df: DataFrame) -> DataFrame:
        """Select and cast columns by name to match the schema, then add the partition columns."""
        cast_exprs = (
            f"CAST({quote_identifier(f.name)} AS {f.dataType.simpleString()})"
            for f in self.schema
        )
        partition_exprs = (
            f"{expression} AS {name}" for name, expression in self.layout.items()
        )
        return df.selectExpr(*cast_exprs).selectExpr("*", *partition_exprs)

    def write(
        self, base: TableVersion, df: DataFrame, write_size: int | None = None
    ) -> list[str]:
        """Stage `df`, prepared by `placed`, as new segments that are invisible until committed."""
        folder = files.allocate_path(
            f"{self.location}/data", _format_version(base.number + 1)
        )
        options = {
            "maxRecordsPerFile": write_size or 0,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        df.write.options(**options).partitionBy(*self.layout).parquet(folder)
        segments = self._segments_in([folder.rpartition("/")[2]])
        files.register_owned_paths(folder, map(self.folder, segments))
        return segments

    def commit(
        self,
        base: TableVersion,
        added: Iterable[str],
        removed: Iterable[str],
        batch: Batch | None = None,
    ) -> None:
        """Commit the version after `base`. Raise FileExistsError if another writer already has."""
        versions_folder = f"{self.location}/versions"
        if any(
            name > _version_file_name(base.number)
            for name in files.list_folder(self.spark, versions_folder)
        ):
            raise FileExistsError(
                f"another writer has changed {self.location} in the meantime"
            )
        retained_segments = set(base.segments).difference(removed)
        schema_string = self.schema.simpleString()
        if retained_segments and base.columns != schema_string:
            raise ValueError(
                f"{self.location} holds {base.columns}, not {schema_string}"
            )
        batches = (
            {**base.batches, batch.writer: batch.number} if batch else base.batches
        )
        version = TableVersion(
            base.number + 1,
            schema_string,
            sorted({*retained_segments, *added}),
            batches,
        )
        name = _version_file_name(version.number)
        manifest_json = json.dumps(version._asdict())
        files.write_text_atomically(self.spark, versions_folder, name, manifest_json)

    def _with_files(self, segments: Sequence[str]) -> DataFrame:
        """Read the given segments, adding each row's relative file path as `_file`."""
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(self.layout) - 2
        )
        return self.scan(segments).withColumn(
            "_file", relative_path if segments else F.lit("")
        )

    def _files_in(self, folder: str) -> list[str]:
        names = files.list_folder(self.spark, self.folder(folder))
        return [
            f"{folder}/{name}" for name in names if _DATA_FILE_PATTERN.fullmatch(name)
        ]

    def _segments_in(self, data_folders: list[str]) -> list[str]:
        """List the leaf partition folders under the given data folders."""
        paths = data_folders
        for _ in self.layout:
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in files.list_folder(self.spark, self.folder(parent))
            ]
        return paths

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows to write few, sorted files. Spark splits oversized partitions."""
        salt_columns = {"_stripe": F.expr(self.stripe)} if self.stripe else {}
        salted = self.placed(df).withColumns(salt_columns)
        rebalanced = salted.hint("rebalance", *self.layout, *salt_columns).drop(
            "_stripe"
        )
        sort_columns = [*self.layout, *self.key]
        return (
            rebalanced.sortWithinPartitions(*sort_columns)
            if sort_columns
            else rebalanced
        )


def get_partition_value(segment: str, column: str = "") -> str:
    """Return a segment's value for a partition column (default: the first), or "" if absent."""
    return segment.partition(f"{column}=")[2].partition("/")[0]


def get_segment_folder(segment: str) -> str:
    """Return the parent folder if the segment is a data file, otherwise the segment itself."""
    parent, _, name = segment.rpartition("/")
    return parent if _DATA_FILE_PATTERN.fullmatch(name) else segment


def _collect_file_paths(df: DataFrame) -> list[str]:
    return [path for (path,) in df.select("_file").distinct().collect()]


def _path_and_parents(path: str) -> Iterable[str]:
    """Return a relative path and all of its parent folders."""
    return accumulate(path.split("/"), "{}/{}".format)


def _version_file_name(number: int) -> str:
    return f"{_format_version(number)}.json"


def _format_version(number: int) -> str:
    """Zero-pad a version number so that it sorts lexicographically."""
    return f"{number:012d}"
