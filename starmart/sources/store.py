"""A Parquet table store with atomic multi-table commits.

Parquet cannot be updated in place, and a load must never expose facts without their dimensions.
Every write therefore goes to a new folder, and a small commit manifest, written last, lists the
folders that make up each table. Uncommitted writes are invisible, so a retry simply starts over.
This module never deletes files; ``upkeep.obsolete_files`` lists those that are safe to delete.

    <root>/_commits/0000000007.json
    <root>/<table>/write=v7-<id>/accepted=true/[<partition column>=<value>/]*.parquet

Keyed tables are merge-on-read: the first folder is the base, each later folder is a delta with the
rows changed by one upsert, and readers take the latest row per key. Writers use optimistic
concurrency control: if two transactions overlap, the second commit fails.

Amounts that arrive with 18-digit precision are stored at that precision, in folders whose id ends
in ``_short``. Readers always get the declared types.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.folders import Folder
from starmart.operators.amounts import (
    SHORT_AMOUNT,
    has_short_amounts,
    with_short_amounts,
)
from starmart.operators.conform import conform_to_schema
from starmart.operators.joins import null_safe_join_condition, union_all
from starmart.scratch import COMPRESSION
from starmart.tables import BIGINT, BOOLEAN, INT, Table

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SHORT_MARK = "_short"
# Beyond this many upserts, the delta folders are compacted into one. The base is not rewritten.
MOST_UPSERTS = 32
COMMIT_ATTEMPTS = 20
# Each row group is read by one task, so small row groups split a large file evenly across tasks.
ROW_GROUP_BYTES = 2**24


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this transaction began."""


class Snapshot:
    """A view of all tables as of one commit, isolated from later commits."""

    def __init__(self, store: "TableStore", manifest: dict):
        self.store = store
        self.spark = store.spark
        self.version: int = manifest.get("version", 0)
        self.properties: dict[str, str] = manifest.get("properties", {})
        self._folders: dict[str, list[str]] = manifest.get("tables", {})
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def folders(self, table: Table) -> list[str]:
        return self._folders.get(table.name, [])

    def paths(self) -> list[str]:
        """Return the folders of all tables, relative to the store's root."""
        return [
            f"{name}/{folder}"
            for name, folders in self._folders.items()
            for folder in folders
        ]

    def read(self, table: Table) -> DataFrame:
        """Read a table. If truncated or never written, return an empty DataFrame with its schema."""
        folders = self.folders(table)
        if not table.key or len(folders) < 2:
            return self.read_folders(table, folders)
        base, deltas = (
            self.read_folders(table, part) for part in (folders[:1], folders[1:])
        )
        unchanged = base.join(
            deltas, null_safe_join_condition(base, deltas, table.key), "left_anti"
        )
        changed = self._newest_changes(table).filter(~F.col("_removed"))
        return unchanged.unionByName(changed.select(table.columns))

    def read_unmerged(self, table: Table) -> DataFrame:
        """Read all stored rows, including those superseded by upserts. Avoids a join."""
        return self.read_folders(table, self.folders(table))

    def register_views(self, *tables: Table) -> None:
        """Register each table as a temporary view for ``spark.sql``."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def appended_since(self, table: Table, earlier: "Snapshot") -> DataFrame | None:
        """Return rows appended since an earlier snapshot, or None if any were replaced or removed."""
        before = set(earlier.folders(table))
        after = set(self.folders(table))
        return (
            self.read_folders(table, sorted(after - before))
            if before <= after
            else None
        )

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given folders. They are immutable, so file listings are cached per snapshot."""
        cache_key = (table.name, table.schema.simpleString(), *folders)
        if cache_key not in self._scans:
            short_folders = [folder for folder in folders if _is_short(folder)]
            other_folders = [folder for folder in folders if not _is_short(folder)]
            dfs = (
                [self._scan(table, other_folders)]
                if other_folders or not short_folders
                else []
            )
            if short_folders:
                dfs.append(
                    self._scan(with_short_amounts(table), short_folders).to(
                        table.schema
                    )
                )
            self._scans[cache_key] = union_all(dfs)
        return self._scans[cache_key]

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        base_path = f"{self.store.root.path}/{table.name}"
        paths = [f"{base_path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(table.schema)
        if not paths:
            return reader.parquet().limit(0)
        if table.partition_by:
            return (
                reader.option("basePath", base_path)
                .parquet(*paths)
                .select(table.columns)
            )
        return reader.parquet(*paths)

    def _newest_changes(self, table: Table) -> DataFrame:
        """Return the latest delta row for each key. Keys are unique within a folder."""
        delta_folders = self.folders(table)[1:]
        changes = self.read_folders(_with_change_markers(table), delta_folders)
        if len(delta_folders) == 1:
            return changes
        row_num = F.row_number().over(
            Window.partitionBy(*table.key).orderBy(F.desc("_upsert"))
        )
        return changes.withColumn("_age", row_num).filter(F.col("_age") == 1)


class Transaction(Snapshot):
    """Changes to multiple tables that become visible atomically on ``commit``.

    A transaction reads its own writes, and different tables may be written from different
    threads. Used as a context manager, it commits unless the block raises.
    """

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it. Return the written rows."""
        return self._store(table, df, kept=[])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._store(table, df, kept=self.folders(table))

    def upsert(
        self, table: Table, df: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and delete the keys in ``removed``.

        Writes only these changes, and no data file if there are none. Returns ``df`` as stored.
        """
        change_table = _with_change_markers(table)
        if len(self.folders(table)) > MOST_UPSERTS:
            compacted = self._newest_changes(table).withColumn("_upsert", F.lit(1))
            self._store(change_table, compacted, kept=self.folders(table)[:1])
        folder_count = len(self.folders(table))
        changes = conform_to_schema(df, table).withColumn("_removed", F.lit(False))
        if removed is not None and folder_count:
            tombstones = removed.select(*table.key, F.lit(True).alias("_removed"))
            changes = union_all([changes, tombstones])
        sequenced = changes.withColumn("_upsert", F.lit(folder_count))
        written, _ = self.append_where(change_table, sequenced, F.lit(True))
        return written.filter(~F.col("_removed")).select(table.columns)

    def replace_folders(
        self, table: Table, df: DataFrame, folders: Collection[str]
    ) -> DataFrame:
        """Replace the given folders with ``df``, leaving other files unchanged."""
        return self._store(
            table, df, [name for name in self.folders(table) if name not in folders]
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Iterable[Sequence[int | None]]
    ) -> DataFrame:
        """Overwrite the given partitions with ``df``, leaving other files unchanged."""
        partition_paths = tuple(_partition_path(table, values) for values in partitions)
        kept = [
            folder
            for folder in self.folders(table)
            if not folder.endswith(partition_paths)
        ]
        return self._store(table, df, kept)

    def append_where(
        self, table: Table, df: DataFrame, condition: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` on ``condition`` in a single pass and append the matching rows.

        Returns the appended rows and the rejected rows. Rejected rows keep all input columns.
        """
        dtypes = {field.name: field.dataType for field in df.schema}
        wide_table = table.with_columns(
            **{c: t for c, t in dtypes.items() if c not in table.columns}
        )
        folder, conformed = self._prepare(wide_table, df)
        flagged = conformed.withColumn("accepted", condition.eqNullSafe(True))
        self._write(table, flagged, folder, ("accepted", *table.partition_by))
        accepted = self._leaves(table, f"{folder}/accepted=true")
        rejected = self._leaves(table, f"{folder}/accepted=false")
        self._folders[table.name] = self.folders(table) + accepted
        return self.read_folders(table, accepted), self.read_folders(
            wide_table, rejected
        )

    def truncate(self, *tables: Table) -> None:
        for table in tables:
            self._folders[table.name] = []

    def commit(self) -> None:
        version = self.version + 1
        manifest = {
            "version": version,
            "properties": self.properties,
            "tables": self._folders,
        }
        try:
            self.store.root.publish_text(
                _commit_name(version), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Version {version} was written by someone else"
            ) from error

    def _store(self, table: Table, df: DataFrame, kept: list[str]) -> DataFrame:
        parent, conformed = self._prepare(table, df)
        folder = f"{parent}/accepted=true"
        self._write(table, conformed, folder, table.partition_by)
        new_folders = self._leaves(table, folder)
        self._folders[table.name] = kept + new_folders
        return self.read_folders(table, new_folders)

    def _prepare(self, table: Table, df: DataFrame) -> tuple[str, DataFrame]:
        """Return a new folder name and ``df`` conformed to the storage schema."""
        folder = f"write=v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        if has_short_amounts(df, table):
            return folder + SHORT_MARK, conform_to_schema(df, with_short_amounts(table))
        return folder, conform_to_schema(df, table)

    def _write(
        self, table: Table, df: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> None:
        path = f"{self.store.root.path}/{table.name}/{folder}"
        writer = df.write.options(**_get_parquet_options(df))
        writer.partitionBy(*partition_by).parquet(path, compression=COMPRESSION)

    def _leaves(self, table: Table, folder: str) -> list[str]:
        pattern = "/".join(
            [table.name, folder, *(f"{c}=*" for c in table.partition_by)]
        )
        return [
            name.removeprefix(f"{table.name}/")
            for name in self.store.root.names(pattern)
        ]


class TableStore:
    """A versioned collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest by default (0 is the empty store)."""
        return Snapshot(self, self._record(version))

    def transaction(self) -> Transaction:
        return Transaction(self, self._record())

    def transact(self, operation: Callable[[Transaction], object]) -> None:
        """Run ``operation`` in a transaction and commit, retrying on write conflicts."""
        for attempts_left in reversed(range(COMMIT_ATTEMPTS)):
            try:
                with self.transaction() as txn:
                    operation(txn)
                return
            except ConcurrentWriteError:
                if not attempts_left:
                    raise

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def _record(self, version: int | None = None) -> dict:
        if version == 0:
            return {}
        name = (
            _commit_name(version) if version else self.root.last_name("_commits/*.json")
        )
        return json.loads(self.root.read_text(name)) if name else {}


def _get_parquet_options(df: DataFrame) -> dict[str, int | bool]:
    """Return writer options. High-cardinality ids and amounts compress better plain-encoded."""
    plain_columns = (
        field.name for field in df.schema if field.dataType in (BIGINT, SHORT_AMOUNT)
    )
    return {f"parquet.enable.dictionary#{name}": False for name in plain_columns} | {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.compression.codec.zstd.level": 1,
    }


def _is_short(folder: str) -> bool:
    return folder.partition("/")[0].endswith(SHORT_MARK)


def _with_change_markers(table: Table) -> Table:
    return table.with_columns(_removed=BOOLEAN, _upsert=INT)


def _commit_name(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _partition_path(table: Table, values: Sequence[int | None]) -> str:
    pairs = zip(table.partition_by, values, strict=True)
    return "".join(
        f"/{name}={NULL_PARTITION if value is None else value}" for name, value in pairs
    )
