"""Table store maintenance: compacting small files and listing unreferenced files."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import estimate_memory_bytes
from starmart.sources.store import Snapshot, TableStore, Transaction
from starmart.tables import Table

FILE_BYTES = 2**28
# Each output file is sorted by a single task, so its in-memory size is capped as well.
SORT_BYTES = 2**28


def get_file_sizes(tables: Snapshot, table: Table) -> dict[str, list[int]]:
    """Return the sizes of a table's data files, grouped by folder."""
    root = tables.store.root
    return {
        name: root.sizes(f"{table.name}/{name}/*.parquet")
        for name in tables.folders(table)
    }


def compact_table(
    change: Transaction, table: Table, file_bytes: int = FILE_BYTES
) -> None:
    """Compact a table's small files if that reduces the file count. The data is unchanged.

    Folders whose average file size is at least half of ``file_bytes`` are skipped, unless the table
    has upserts to merge. Output files are sorted by the table's first column to enable data
    skipping for id range scans. For highly compressible tables, ``file_bytes`` is lowered to the
    size of a file that decodes to ``SORT_BYTES`` in memory.
    """
    folder_sizes = get_file_sizes(change, table)
    if sum(map(len, folder_sizes.values())) < 2:
        return
    num_sort_tasks = ceil(
        estimate_memory_bytes(change.read_unmerged(table)) / SORT_BYTES
    )
    if num_sort_tasks > 1:
        file_bytes = min(
            file_bytes, ceil(sum(map(sum, folder_sizes.values())) / num_sort_tasks)
        )
    has_upserts = bool(table.key) and len(folder_sizes) > 1
    if not has_upserts:
        folder_sizes = {
            name: sizes
            for name, sizes in folder_sizes.items()
            if 2 * sum(sizes) < file_bytes * len(sizes)
        }
    file_sizes = [size for sizes in folder_sizes.values() for size in sizes]
    num_ranges = min(ceil(sum(file_sizes) / file_bytes), len(file_sizes))
    partitions = {tuple(name.split("/")[2:]) for name in folder_sizes}
    # A range that spans two table partitions writes one file to each.
    if has_upserts or file_sizes and num_ranges + len(partitions) - 1 < len(file_sizes):
        sort_columns = [*table.partition_by, table.id_column]
        df = (
            change.read(table)
            if has_upserts
            else change.read_folders(table, list(folder_sizes))
        )
        repartitioned = df.repartitionByRange(
            num_ranges, *sort_columns, F.xxhash64(*table.columns)
        )
        change.replace_folders(
            table, repartitioned.sortWithinPartitions(*sort_columns), folder_sizes
        )


def obsolete_files(store: TableStore, keep_versions: int = 1) -> DataFrame:
    """List the ``table_name``, ``path`` and ``bytes`` of data files no retained version references.

    A retention job can safely delete these files. Files from transactions that may still be in
    progress are excluded. Data files are listed without being opened.
    """
    latest = store.snapshot().version
    retained = map(
        store.snapshot, range(latest, max(latest - max(keep_versions, 1), 0), -1)
    )
    referenced_folders = store.spark.createDataFrame(
        [(path,) for snapshot in retained for path in snapshot.paths()], "folder string"
    )
    reader = store.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    pattern = r"(([^/]+)/write=v(\d+)-\w+/accepted=\w+(?:/[^/]+=[^/]*)*)/[^/]+$"
    folder, table_name, version = (
        F.regexp_extract("path", pattern, group) for group in (1, 2, 3)
    )
    return (
        reader.load(store.root.path)
        .filter(version.try_cast("long") <= latest)
        .join(referenced_folders, folder == F.col("folder"), "left_anti")
        .select(table_name.alias("table_name"), "path", F.col("length").alias("bytes"))
    )
