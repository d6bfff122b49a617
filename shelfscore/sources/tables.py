"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place is not atomic: a job that fails midway leaves the table in an
inconsistent state. Instead, each load is written to its own folder and then committed by writing
a numbered manifest that lists the folders in the table:

    <table>/_loads/load=v7-<id>/global_entity_id=KB_XA/partition_month=2026-03-31/part-....parquet
    <table>/_published/00000007.json

Readers use the latest manifest. Reading the table folder as plain Parquet would include superseded
loads, so a guard file makes such reads fail; use `export` to write a plain Parquet copy. Files are
never deleted here, and `unused_folders` lists those that a retention policy can remove. Concurrent
writers are not supported.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscore.columns import MARKET_COL
from shelfscore.sources.compact import (
    get_metric_parquet_options,
    write_with_compact_decimals,
)
from shelfscore.sources.folders import Folder
from shelfscore.sources.keys import may_have_duplicate_keys
from shelfscore.sources.raw import SchemaMismatchError

Watermarks = Mapping[str, str | None]

# Called with a partition's values as strings, one argument per partition column.
PartitionPredicate = Callable[..., bool]

# Parquet stores min/max statistics per page and row group. In a sorted file, a filter on the sort
# column therefore reads at most this many extra rows at either end of its range.
SORTED_PAGE_ROWS = 1000

# Pages are compressed individually, so small pages are slow for large tables read by period.
PERIOD_PAGE_ROWS = 5000

# Deliberately invalid Parquet, so reading the folder directly fails with this name in the error.
_GUARD_FILE_NAME = "READ-WITH-StoredTable-OR-EXPORT-FIRST.parquet"

# The partition value that Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DuplicateKeyError(ValueError):
    """Raised when a load contains duplicate keys. The load is not published."""


@dataclass(frozen=True)
class StagedLoad:
    """A written but unpublished load. `figures` holds the metrics observed during the write."""

    schema: dict
    folders: Sequence[str]
    figures: Mapping[str, int]

    def revisions(self) -> dict[str, str]:
        """Return `StoredTable.revisions` as it would be for partitions this load overwrites."""
        return _compute_revision_hashes(self.folders)


@dataclass(frozen=True)
class _Manifest:
    version: int
    schema: dict
    partition_by: list[str]
    folders: dict[str, int]
    marks: dict[str, str]


def everything(*values: str) -> bool:
    """Match every partition."""
    return True


class StoredTable:
    """A versioned table called `name` under the output folder `root`.

    Only writers need to specify the layout: the `partition_by` columns, which must not be null, and
    the `sort_by` columns, the first of which is also used to cluster rows into files. A table
    partitioned only by market has few partitions, so each task sorts and writes its own rows without
    a shuffle; set `in_order` on such a table to skip sorting presorted input. If `key` is given, loads
    with duplicate keys are rejected. Sorted files have `page_rows` rows per page.

    Every write can set `marks`: key-value metadata, such as a run ID, committed atomically with the
    rows so that a restarted job can detect completed work. Setting a mark to None removes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        partition_by: str | Sequence[str] = (),
        key: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = f"{str(root).rstrip('/')}/{name}"
        self.partition_by = (
            [partition_by] if isinstance(partition_by, str) else [*partition_by]
        )
        self.key = key
        self.sort_by = sort_by
        self.page_rows = SORTED_PAGE_ROWS
        self.in_order = False
        self._loads = Folder(spark, f"{self.path}/_loads")
        self._records = Folder(spark, f"{self.path}/_published")
        self._known = _Manifest(0, {}, [], {}, {})

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table does not exist yet."""
        return self._latest().version

    def marks(self) -> dict[str, str]:
        """Return the current value of every mark."""
        return dict(self._latest().marks)

    def mark(self, name: str) -> str | None:
        """Return the current value of the mark `name`, or None if it is not set."""
        return self._latest().marks.get(name)

    def partitions(self, added_after: int = 0) -> set[str]:
        """Return the last partition column's values for rows added after version `added_after`."""
        folders = self._latest().folders
        return {
            _values(folder)[-1]
            for folder, version in folders.items()
            if version > added_after
        }

    def revisions(self) -> dict[str, str]:
        """Map each value of the first partition column to a hash that changes when its rows do."""
        return _compute_revision_hashes(self._latest().folders)

    def read(
        self, partitions: PartitionPredicate = everything, added_after: int = 0
    ) -> DataFrame:
        """Read the published rows, optionally filtered by partition or by the version they were added in."""
        manifest = self._latest()
        if not manifest.version:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        folders = [
            folder
            for folder, version in manifest.folders.items()
            if version > added_after and partitions(*_values(folder))
        ]
        return self._scan(folders, manifest.schema)

    def export(self, path: str) -> None:
        """Export the published rows as plain Parquet to `path`, which must not exist yet."""
        self.read().write.parquet(str(path), partitionBy=self._latest().partition_by)

    def replace(self, rows: DataFrame, marks: Watermarks | None = None) -> None:
        """Overwrite the table with `rows` and clear the existing marks."""
        self.publish(
            self.write(rows),
            everything,
            {**dict.fromkeys(self.marks()), **(marks or {})},
        )

    def append(self, rows: DataFrame, marks: Watermarks | None = None) -> None:
        """Append `rows` without rewriting existing files."""
        self.replace_partitions(rows, lambda *values: False, marks)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: PartitionPredicate,
        marks: Watermarks | None = None,
    ) -> None:
        """Atomically replace the partitions that match the predicate with `rows`."""
        self.publish(self.write(rows), partitions, marks or {})

    def drop_partitions(self, partitions: PartitionPredicate) -> None:
        """Drop the partitions that match the predicate."""
        manifest = self._latest()
        self._commit(
            manifest.schema,
            manifest.partition_by,
            _exclude_partitions(manifest, partitions),
            {},
        )

    def write(
        self,
        rows: DataFrame,
        metrics: Mapping[str, str] | None = None,
        read_as: StructType | None = None,
    ) -> StagedLoad:
        """Stage and validate `rows` for `publish`, observing the SQL aggregates in `metrics`.

        Monetary columns are stored in a compact type where they fit and widened again on read. If
        `rows` already uses compact types, pass the schema that readers should see as `read_as`.
        """
        schema = (read_as or rows.schema).jsonValue()
        return write_with_compact_decimals(
            rows, lambda compact_df: self._write_measured(compact_df, schema, metrics)
        )

    def _write_measured(
        self, rows: DataFrame, schema: dict, metrics: Mapping[str, str] | None
    ) -> StagedLoad:
        cluster_cols = [*self.partition_by, *self.sort_by[:1]]
        if cluster_cols and self.partition_by != [MARKET_COL]:
            # There are many periods: rebalancing writes one file per small period and splits large ones.
            rows = rows.hint("rebalance", *cluster_cols)
        if not metrics:
            return self._write_files(rows, schema)
        # Observe after the last shuffle so that each row is counted once even if its task is retried.
        observation = Observation()
        metric_exprs = (F.expr(expr).alias(name) for name, expr in metrics.items())
        load = self._write_files(rows.observe(observation, *metric_exprs), schema)
        return StagedLoad(load.schema, load.folders, observation.get)

    def rows_of(self, load: StagedLoad) -> DataFrame:
        """Read the rows of a load, whether or not it has been published."""
        return self._scan(load.folders, load.schema)

    def publish(
        self, load: StagedLoad, should_replace: PartitionPredicate, marks: Watermarks
    ) -> None:
        """Commit `load`, replacing the matching partitions. Retained rows must have the same schema."""
        manifest = self._latest()
        if manifest.folders and should_replace is not everything:
            existing = (
                StructType.fromJson(manifest.schema).simpleString(),
                manifest.partition_by,
            )
            incoming = (
                StructType.fromJson(load.schema).simpleString(),
                self.partition_by,
            )
            if existing != incoming and (
                existing[1] != incoming[1]
                or _exclude_partitions(manifest, should_replace)
            ):
                raise SchemaMismatchError(
                    f"{self.path} holds {existing}, but the load is {incoming}"
                )
        folders = _exclude_partitions(manifest, should_replace) | dict.fromkeys(
            load.folders, manifest.version + 1
        )
        self._commit(load.schema, self.partition_by, folders, marks)

    def compact(self, max_folders: int) -> None:
        """Compact the small folders of each partition that has more than `max_folders` folders.

        The rewritten rows are assigned the latest version among the compacted folders.
        """
        manifest = self._latest()
        folders_to_compact = [
            folder
            for folders in _group_folders(manifest.folders, _values).values()
            if len(folders) > max_folders
            for folder in _select_compaction_candidates(
                {f: self._loads.size_of(f) for f in folders}
            )
        ]
        if not folders_to_compact:
            return
        df = self._scan(folders_to_compact, manifest.schema)
        if self.sort_by:
            # Range partitioning gives the files disjoint ranges, so a point lookup reads only one.
            repartitioned_df = df.repartitionByRange(*self.partition_by, *self.sort_by)
            load = self._write_files(repartitioned_df, manifest.schema)
        else:
            load = self.write(df)
        retained_folders = {
            f: version
            for f, version in manifest.folders.items()
            if f not in folders_to_compact
        }
        folders = retained_folders | dict.fromkeys(
            load.folders, max(manifest.folders[f] for f in folders_to_compact)
        )
        self._commit(manifest.schema, manifest.partition_by, folders, {})

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or abandoned loads. Do not call while a load is running."""
        manifest = self._latest()
        active_loads = {folder.partition("/")[0] for folder in manifest.folders}
        unused = []
        for load_name in self._loads.names():
            folders = (
                self._folders_of(load_name, manifest.partition_by)
                if load_name in active_loads
                else [load_name]
            )
            unused += [folder for folder in folders if folder not in manifest.folders]
        return [f"{self._loads.path}/{folder}" for folder in unused]

    def _latest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a listing."""
        version, step = self._known.version, 1
        while self._records.has(_get_manifest_filename(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            if self._records.has(_get_manifest_filename(version + step)):
                version += step
        if version != self._known.version:
            self._known = _Manifest(
                **json.loads(self._records.read_text(_get_manifest_filename(version)))
            )
        return self._known

    def _scan(self, folders: Sequence[str], schema: dict) -> DataFrame:
        read_schema = StructType.fromJson(schema)
        base_path = self._loads.path
        reader = self.spark.read.schema(read_schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        segments = (
            segment.partition("=")
            for folder in folders
            for segment in folder.split("/")
        )
        empty_string_cols = sorted(
            {
                column
                for column, _, value in segments
                if value == _HIVE_DEFAULT_PARTITION
            }
        )
        return (
            df.fillna("", empty_string_cols) if empty_string_cols else df
        ).selectExpr(*read_schema.names)

    def _write_files(self, rows: DataFrame, schema: dict) -> StagedLoad:
        load_name = f"load=v{self.version() + 1}-{uuid.uuid4().hex[:12]}"
        options = get_metric_parquet_options(rows)
        if self.sort_by:
            if not self.in_order:
                rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
            options["parquet.page.row.count.limit"] = self.page_rows
        writer = rows.write.options(**options)
        writer.parquet(f"{self._loads.path}/{load_name}", partitionBy=self.partition_by)
        load = StagedLoad(schema, self._folders_of(load_name, self.partition_by), {})
        if self.key:
            self._check_key(self._scan(load.folders, load.schema))
        return load

    def _commit(
        self,
        schema: dict,
        partition_by: list[str],
        folders: dict[str, int],
        marks: Watermarks,
    ) -> None:
        previous = self._known
        if not previous.version and not (
            table_folder := Folder(self.spark, self.path)
        ).has(_GUARD_FILE_NAME):
            table_folder.add_text(
                _GUARD_FILE_NAME,
                "This folder also holds superseded rows. See the README.\n",
            )
        merged_marks = {
            name: value for name, value in {**previous.marks, **marks}.items() if value
        }
        manifest = _Manifest(
            previous.version + 1, schema, partition_by, folders, merged_marks
        )
        self._records.add_text(
            _get_manifest_filename(manifest.version), json.dumps(asdict(manifest))
        )
        self._known = manifest

    def _check_key(self, rows: DataFrame) -> None:
        """Raise on duplicate keys. Hashes are compared first, so full keys are shuffled only on a match."""
        if not may_have_duplicate_keys(rows, self.key):
            return
        if (
            duplicate_count := rows.groupBy(*self.key)
            .count()
            .filter("count > 1")
            .count()
        ):
            raise DuplicateKeyError(
                f"{self.path}: {duplicate_count} values of {tuple(self.key)} are repeated"
            )

    def _folders_of(self, load_name: str, partition_by: Sequence[str]) -> list[str]:
        folders = [load_name]
        for column in partition_by:
            children = (
                (folder, name)
                for folder in folders
                for name in self._loads.names(folder)
            )
            folders = [
                f"{f}/{name}" for f, name in children if name.startswith(f"{column}=")
            ]
        return folders


def _get_manifest_filename(version: int) -> str:
    return f"{version:08d}.json"


def _exclude_partitions(
    manifest: _Manifest, partitions: PartitionPredicate
) -> dict[str, int]:
    return {
        f: version
        for f, version in manifest.folders.items()
        if not partitions(*_values(f))
    }


def _values(folder: str) -> tuple[str, ...]:
    values = (segment.partition("=")[2] for segment in folder.split("/")[1:])
    return tuple(
        "" if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )


def _group_folders[K](
    folders: Iterable[str], key: Callable[[str], K]
) -> dict[K, list[str]]:
    groups = defaultdict(list)
    for folder in sorted(folders):
        groups[key(folder)].append(folder)
    return groups


def _compute_revision_hashes(folders: Iterable[str]) -> dict[str, str]:
    groups = _group_folders(folders, lambda folder: _values(folder)[0])
    return {
        v: hashlib.sha256(" ".join(group).encode()).hexdigest()[:16]
        for v, group in groups.items()
    }


def _select_compaction_candidates(sizes: Mapping[str, int]) -> list[str]:
    """Select at least two of the smallest folders for size-tiered compaction.

    Folders are taken in ascending size, up to the last one no larger than all before it combined.
    A large folder is thus only rewritten once it would double, which limits write amplification.
    """
    folders = sorted(sizes, key=sizes.get)
    prefix_sums = accumulate((sizes[folder] for folder in folders), initial=0)
    eligible_indices = [
        i for i, (f, total) in enumerate(zip(folders, prefix_sums)) if sizes[f] <= total
    ]
    return folders[: 1 + max([1, *eligible_indices])]
