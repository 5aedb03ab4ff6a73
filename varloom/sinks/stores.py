"""Output stores with full or per-partition replacement and crash recovery.

A store's root contains only its current files, so any reader can load it directly. Everything else
is kept alongside it in ``_history/<name>/``. Version N is staged in ``N/written`` and is committed
once the commit record ``N.json`` exists. Only then are its files moved into the root, and the files
they replace archived in ``N/replaced``. If these moves are interrupted, the next job to use the
store completes them.

Files are never overwritten or deleted; ``superseded`` lists the folders that are safe to clean up.
A store supports only one writer at a time.

A *stamp* is any JSON value that identifies the inputs of a result. Jobs compare stamps to decide
what to recompute on a rerun.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import reduce
from typing import Any, Literal, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varloom.errors import InputError
from varloom.files import FileSystemClient, literal_path
from varloom.functions.values import quoted

_log = logging.getLogger(__name__)

# Spark's folder name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Number of batch log folders that are compacted into one.
MERGED_BATCHES = 32

OutputStatus = Literal["missing", "outdated", "damaged", "current"]


class PartMetadata(NamedTuple):
    """Version, folder name, size in bytes and stamp of a current table or partition.

    ``name`` is None for an empty partition.
    """

    version: str
    name: str | None
    size: int
    stamp: Any


class _StorageFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        parent, separator, name = self.root.rpartition("/")
        self.history = f"{parent}{separator}_history/{name}"
        self._files = FileSystemClient(spark)

    def _nothing(self, schema: StructType | str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)


class _BaseStore(_StorageFolder):
    def __init__(
        self, spark: SparkSession, root: str, format: str = "parquet", **options: Any
    ):
        super().__init__(spark, root)
        self._format = format
        self._options = options
        self._parts: dict[str, PartMetadata] = {}
        self._schemas: dict[str, str] = {}
        self._exchanges: dict[str, bool] = {}
        self.stamp: Any = None
        if commits := [
            name for name in self._files.names(self.history) if name.endswith(".json")
        ]:
            self._adopt(
                json.loads(self._files.read_text(f"{self.history}/{commits[-1]}"))
            )

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return bool(self._schemas)

    def versions(self) -> dict[str, str]:
        """Return the current version of each partition. Unpartitioned tables use the empty key."""
        return {key: part.version for key, part in self._parts.items()}

    def condition(self, stamp: Any, key: str = "") -> OutputStatus:
        """Return the status of the table, or of partition ``key``, given the expected ``stamp``."""
        self.settle()
        part = self._parts.get(key)
        if part is None:
            return "missing"
        if part.stamp != stamp:
            return "outdated"
        is_intact = (
            part.name is None
            or self._files.total_bytes(self._folder(part)) == part.size
        )
        return "current" if is_intact else "damaged"

    def next_folder(self) -> str:
        """Return the staging folder for the next write."""
        return f"{self.history}/{self._next_version()}/written"

    def superseded(self) -> list[str]:
        """List obsolete folders left by replaced results and uncommitted writes."""
        self.settle()
        names = self._files.names(self.history)
        folders = (
            f"{self.history}/{name}/{'replaced' if f'{name}.json' in names else 'written'}"
            for name in names
            if name.isdigit()
        )
        return [folder for folder in folders if self._files.exists(folder)]

    def settle(self) -> None:
        """Complete any pending file moves for the latest commit."""
        if not self._exchanges:
            return
        fs = self._files
        version_path = f"{self.history}/{max(self._schemas)}"
        if not fs.exists(f"{version_path}.settled"):
            for name, has_new_data in self._exchanges.items():
                staging_path, current_path, archive_path = (
                    f"{folder}/{name}".rstrip("/")
                    for folder in (
                        f"{version_path}/written",
                        self.root,
                        f"{version_path}/replaced",
                    )
                )
                if has_new_data and not fs.exists(staging_path):
                    continue
                if fs.exists(current_path):
                    fs.move(current_path, archive_path)
                if has_new_data:
                    fs.move(staging_path, current_path)
            fs.publish_text(f"{version_path}.settled", "")
        self._exchanges = {}

    def _next_version(self) -> str:
        stems = (name.partition(".")[0] for name in self._files.names(self.history))
        return f"{max((int(n) for n in stems if n.isdigit()), default=0) + 1:08d}"

    def _adopt(self, commit: dict[str, Any]) -> None:
        self._parts = {
            key: PartMetadata(*part) for key, part in commit["parts"].items()
        }
        self._schemas, self._exchanges = commit["schemas"], commit["exchanges"]
        self.stamp = commit["stamp"]

    def _save(self, rows: DataFrame, *partition_by: str) -> tuple[str, str]:
        """Write ``rows`` to a staging folder and return the new version and that folder."""
        self.settle()
        if not self.exists and self._files.names(self.root):
            raise InputError(
                f"{self.root} holds files that no job of this library wrote"
            )
        version = self._next_version()
        folder = self.next_folder()
        writer = rows.write.format(self._format).options(**self._options)
        writer.partitionBy(*partition_by).save(folder)
        return version, folder

    def _record(
        self,
        version: str,
        schema: StructType,
        parts: dict[str, PartMetadata],
        stamp: Any,
    ) -> None:
        active_versions = {part.version for part in parts.values()}
        schemas = {
            name: text
            for name, text in self._schemas.items()
            if name in active_versions
        }
        # Map each affected folder name to whether new data is staged for it.
        swaps = {"": bool(schema.names)}
        if schemas:
            removed = (
                old.name for key, old in self._parts.items() if parts.get(key) != old
            )
            added = (new.name for new in parts.values() if new.version == version)
            swaps = dict.fromkeys(removed, False) | dict.fromkeys(added, True)
            swaps.pop(None, None)
        schemas[version] = schema.json()
        commit = {
            "stamp": stamp,
            "parts": parts,
            "schemas": schemas,
            "exchanges": swaps,
        }
        self._files.publish_text(f"{self.history}/{version}.json", json.dumps(commit))
        self._adopt(commit)
        self.settle()
        _log.info("completed %s", self.root)

    def _folder(self, part: PartMetadata) -> str:
        return f"{self.root}/{part.name}".rstrip("/")

    def _newest_schema(self) -> StructType:
        if not self.exists:
            raise InputError(f"nothing has been written to {self.root}")
        return StructType.fromJson(json.loads(self._schemas[max(self._schemas)]))


class TableStore(_BaseStore):
    """An unpartitioned output that is fully replaced on each write."""

    @property
    def folder(self) -> str:
        """The store's root folder. Raises ``InputError`` if there is no current output."""
        if not self._parts:
            raise InputError(f"there is no current output in {self.root}")
        return self.root

    def is_current(self, stamp: Any) -> bool:
        """Return whether the output is committed, is intact and matches ``stamp``."""
        return self.condition(stamp) == "current"

    def write(self, rows: DataFrame, stamp: Any = None) -> TableStore:
        version, folder = self._save(rows)
        metadata = PartMetadata(version, "", self._files.total_bytes(folder), stamp)
        self._record(version, rows.schema, {"": metadata}, stamp)
        return self

    def refresh(self, stamp: Any, build: Callable[[], DataFrame]) -> TableStore:
        """Build and write the output unless it is already up to date."""
        return self if self.is_current(stamp) else self.write(build(), stamp)

    def withdraw(self) -> None:
        """Soft-delete the current output, leaving its files in the history as superseded."""
        self.settle()
        if self._parts:
            self._record(self._next_version(), StructType(), {}, None)

    def read(self) -> DataFrame:
        return self.spark.read.load(
            literal_path(self.folder), self._format, self._newest_schema()
        )


class PartitionedStore(_BaseStore):
    """An output partitioned by a string column, with independently replaceable partitions."""

    def __init__(
        self, spark: SparkSession, root: str, key: str = "block_id", **options: Any
    ):
        super().__init__(spark, root, **options)
        self.key = key

    def stamps(self) -> dict[str, Any]:
        """Return the stamp of each committed partition."""
        return {key: part.stamp for key, part in self._parts.items()}

    def outdated(self, stamps: Mapping[str, Any]) -> dict[str, Any]:
        """Return the entries of ``stamps`` whose partition is missing, damaged or outdated."""
        self.settle()
        stale = {
            key: s for key, s in stamps.items() if self.condition(s, key) != "current"
        }
        _log.info(
            "%d of %d partitions of %s are to be written",
            len(stale),
            len(stamps),
            self.root,
        )
        return stale

    def folders(self, keys: Iterable[str] | None = None) -> dict[str, str]:
        """Return the folder of each non-empty partition, optionally limited to ``keys``."""
        selected = (
            self._parts if keys is None else (key for key in keys if key in self._parts)
        )
        return {
            key: self._folder(self._parts[key])
            for key in selected
            if self._parts[key].name
        }

    def write(self, rows: DataFrame) -> PartitionedStore:
        """Replace the entire output."""
        return self._replace(rows, {}, {}, None)

    def replace(
        self,
        rows: DataFrame,
        stamps: Mapping[str, Any],
        stamp: Any = None,
        dropping: Collection[str] = (),
    ) -> PartitionedStore:
        """Replace the partitions listed in ``stamps``, including those with no data in ``rows``."""
        retained_parts = {
            key: part for key, part in self._parts.items() if key not in dropping
        }
        return self._replace(rows, retained_parts, stamps, stamp)

    def read(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Read all current partitions, or only ``keys``, and union them by column name."""
        folders_by_schema = defaultdict(list)
        for key, folder in self.folders(keys).items():
            folders_by_schema[self._schemas[self._parts[key].version]].append(folder)
        if not folders_by_schema:
            return self._nothing(self._newest_schema())
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            (
                self._scan(schema, folders)
                for schema, folders in folders_by_schema.items()
            ),
        )

    def _replace(
        self,
        rows: DataFrame,
        kept: Mapping[str, PartMetadata],
        stamps: Mapping[str, Any],
        stamp: Any,
    ) -> PartitionedStore:
        version, folder = self._save(rows, self.key)
        parts = {
            **kept,
            **{key: PartMetadata(version, None, 0, stamps[key]) for key in stamps},
        }
        for name, size in self._files.sizes(folder).items():
            if name.startswith(f"{self.key}="):
                key = parse_partition_value(name)
                parts[key] = PartMetadata(version, name, size, stamps.get(key))
        self._record(version, rows.schema, parts, stamp)
        return self

    def _scan(self, schema_json: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        reader = (
            self.spark.read.schema(schema)
            .format(self._format)
            .option("basePath", self.root)
        )
        df = reader.load([literal_path(folder) for folder in folders])
        df = df.withColumn(self.key, F.coalesce(self.key, F.lit("")))
        return df.selectExpr(*map(quoted, schema.names))


class BatchLog(_StorageFolder):
    """A Parquet table that appends a ``batch=N`` folder for each streaming micro-batch.

    With ``sharded``, rows have an integer ``shard``, and each shard has its own batch folders.

    Compaction is tiered: every ``MERGED_BATCHES`` batches are merged into the last batch's folder,
    and every ``MERGED_BATCHES`` compacted folders are merged in turn. The folder count and the
    number of rewrites per row therefore grow logarithmically with the number of batches.
    ``combine`` can aggregate the rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        sharded: bool = False,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, root)
        self._schema = StructType.fromDDL(schema)
        self._shard = ["shard"] if sharded else []
        self._combine = combine or (lambda rows: rows)
        self._merges = f"{self.history}/merges"
        for batch_id in self._recorded_merges()[-1:]:
            self._settle(batch_id)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, keeping any folders published by an earlier attempt."""
        self._publish(self._draft(rows, f"batch-{batch_id}"), batch_id)
        # Only the latest batch can be replayed, so earlier batches are safe to compact.
        if batch_id and batch_id % MERGED_BATCHES == 0:
            self._merge_before(batch_id)

    def superseded(self) -> list[str]:
        """List obsolete folders whose batches have already been compacted."""
        folders = (f"{self._merges}/{batch_id}" for batch_id in self._recorded_merges())
        return list(filter(self._files.exists, folders))

    def read(self, shards: Iterable[int] | None = None) -> DataFrame:
        """Read all batches. If ``shards`` is given, other shards are pruned before file listing."""
        folders = (
            [self.root]
            if shards is None
            else [f"{self.root}/shard={n}" for n in shards]
        )
        folders = [
            literal_path(folder) for folder in folders if self._files.exists(folder)
        ]
        if not folders:
            return self._nothing(self._schema)
        return self.spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _draft(self, rows: DataFrame, prefix: str) -> str:
        """Write ``rows`` to a staging folder under the history folder and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        rows = rows.select(*self._schema.names, *self._shard)
        rows.write.parquet(f"{self.history}/{name}", partitionBy=self._shard)
        return name

    def _publish(self, draft: str, batch_id: int) -> None:
        for shard in self._shards_of(f"{self.history}/{draft}"):
            if not self._files.exists(
                target_path := f"{self.root}{shard}/batch={batch_id}"
            ):
                self._files.move(f"{self.history}/{draft}{shard}", target_path)

    def _shards_of(self, folder: str) -> list[str]:
        """Return the path suffix of each shard in ``folder``, or one empty suffix if unsharded."""
        if not self._shard:
            return [""]
        return [
            f"/{name}"
            for name in self._files.names(folder)
            if name.startswith("shard=")
        ]

    def _recorded_merges(self) -> list[int]:
        names = self._files.names(self._merges)
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def _merge_before(self, batch_id: int) -> None:
        if self._files.exists(plan_path := f"{self._merges}/{batch_id}.json"):
            return
        span = MERGED_BATCHES
        while batch_id % (span * MERGED_BATCHES) == 0:
            span *= MERGED_BATCHES
        source_folders = []
        for shard in self._shards_of(self.root):
            names = (
                n
                for n in self._files.names(self.root + shard)
                if n.startswith("batch=")
            )
            eligible = [
                n
                for n in names
                if batch_id - span <= int(parse_partition_value(n)) < batch_id
            ]
            if len(eligible) > 1:
                source_folders += [f"{shard}/{name}" for name in eligible]
        if not source_folders:
            return
        paths = (literal_path(self.root + folder) for folder in source_folders)
        df = (
            self.spark.read.schema(self._schema)
            .option("basePath", self.root)
            .parquet(*paths)
        )
        df = self._combine(df.drop("batch")).hint("rebalance", *self._shard)
        plan = {"draft": self._draft(df, f"merge-{batch_id}"), "merged": source_folders}
        self._files.publish_text(plan_path, json.dumps(plan))
        self._settle(batch_id)

    def _settle(self, batch_id: int) -> None:
        """Complete any pending folder moves for a committed compaction."""
        fs = self._files
        merge_path = f"{self._merges}/{batch_id}"
        if fs.exists(f"{merge_path}.settled"):
            return
        plan = json.loads(fs.read_text(f"{merge_path}.json"))
        for folder in plan["merged"]:
            if not fs.exists(merge_path + folder):
                fs.move(self.root + folder, merge_path + folder)
        self._publish(plan["draft"], batch_id - 1)
        fs.publish_text(f"{merge_path}.settled", "")


def parse_partition_value(folder_name: str) -> str:
    """Decode the partition value from a Spark ``column=value`` folder name."""
    value = folder_name.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
