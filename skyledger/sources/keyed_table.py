"""Incremental, crash-safe upserts into partitioned Parquet tables.

Incoming rows are written to new files, clustered by the first key column. An existing file is
rewritten only if it contains a replaced row, which is dropped from it. Frequently updated rows
therefore end up in their own small files, and most of the table is never rewritten. Files are
swapped through ``staging``, and the table stays a plain Parquet directory. Assumes a single writer.
"""

import datetime as dt
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.operators.keys import get_latest_per_key
from skyledger.operators.sizing import spread
from skyledger.operators.skew import BROADCAST_ROWS
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import checkpoint, checkpoint_with_metrics
from skyledger.sources.staging import recover_pending_swaps, staged, list_pending_swaps

log = logging.getLogger(__name__)

# Maps partition columns, outermost first, to integer expressions that are constant for a given key.
Partitioning = Mapping[str, Column]
# The min and max value of each key column.
ColumnRanges = Mapping[str, Sequence]
# Receives a merge's incoming rows, with the matching existing row (or null) in ``before``.
ValidationCallback = Callable[[DataFrame], object]

# Limits write amplification: updating one row rewrites at most this many rows.
ROWS_PER_FILE = 4_000_000
RECENT_DAYS = 31

_RECENT_PARTITION_COLUMN = "p_recent"
_SMALL_FILE_BYTES = 8 << 20
# Write tasks sort only once, so they take this multiple of the usual rows to produce larger files.
_WRITE_FACTOR = 4


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A Parquet table with one row per key.

    On a key conflict, the row with the greater ``newest_by`` value is kept, with nulls ordered
    as oldest. On a tie, the incoming row replaces all columns of the existing row.

    If ``dated_by`` names a date column, the last ``RECENT_DAYS`` of each write go to a separate
    subpartition. Corrections target those days, so this avoids rewriting older data.
    """

    folder: Folder
    schema: str
    key: tuple[str, ...]
    partitioning: Partitioning
    newest_by: tuple[str, ...]
    after_write: Callable[[], None]
    dated_by: str | None = None
    broadcast_rows: int = BROADCAST_ROWS

    @property
    def name(self) -> str:
        return self.folder.name

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _levels(self) -> list[str]:
        return (
            [*self.partitioning, _RECENT_PARTITION_COLUMN]
            if self.dated_by
            else list(self.partitioning)
        )

    @property
    def _version(self) -> Column:
        return struct(*self.newest_by or [lit(0)])

    @property
    def stale_path(self) -> str:
        """Quarantine path for incoming rows that are older than the existing row for their key."""
        return f"{self.folder.parent.path}/stale/{self.name}"

    def read(self) -> DataFrame:
        """Read the full table. The result is valid until the next write.

        A missing table reads as empty. Raises ``RuntimeError`` if a file swap is pending.
        """
        if list_pending_swaps(self.folder):
            raise RuntimeError(
                f"{self.name} is in the middle of a write; if its job has stopped, run that again"
            )
        self.folder.create()
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def read_near(self, df: DataFrame, levels: int | None = None) -> DataFrame:
        """Read the partitions that ``df`` maps to, using the first ``levels`` partition columns."""
        partition_exprs = dict(list(self.partitioning.items())[:levels])
        partitions_df = df.select(_partition_path(partition_exprs)).distinct()
        return self._scan([name for (name,) in partitions_df.collect()]).select(
            *self.columns
        )

    def declare(self) -> None:
        """Write a zero-row file if the table is empty, so that any reader can infer its schema."""
        if not self._outer_partitions():
            placeholder_partition = "/".join(f"{column}=0" for column in self._levels)
            self.read().write.parquet((self.folder / placeholder_partition).path)

    def recover(self) -> None:
        """Complete any file swaps left pending by an interrupted writer."""
        recover_pending_swaps(self.folder)

    def upsert(self, df: DataFrame) -> int:
        """Insert new keys and replace existing ones. Return the number of stale incoming rows."""
        return self.merge(
            get_latest_per_key(df, self.key, self.newest_by or self.columns)
        )

    def merge(self, df: DataFrame, validate: ValidationCallback | None = None) -> int:
        """Like ``upsert``, but for rows already deduplicated by key, which saves a shuffle.

        ``validate`` runs before the table is modified and also receives columns outside its schema.
        """
        self.recover()
        df = df if validate else df.select(*self.columns)
        stale_count = 0
        if validate or self._outer_partitions():
            stale_count = self._merge_into_stored(df, validate)
        else:
            self._replace([], self._clustered(df))
        self.after_write()
        return stale_count

    def insert_new(self, df: DataFrame) -> None:
        """Append rows with new keys, without rewriting any files. Intended for immutable rows."""
        self.recover()
        new_df, metrics = self._surveyed(df.select(*self.columns).distinct())
        row_count = metrics["count"]
        key_ranges = metrics["spans"].asDict()
        if self._outer_partitions():
            existing_keys = (
                self._scan(metrics["partitions"])
                .filter(_range_filter(key_ranges))
                .select(*self.key)
            )
            total_rows = row_count + existing_keys.count()
            new_df = spread(new_df, total_rows, *self.key)
            existing_keys = spread(existing_keys, total_rows, *self.key)
            new_df = new_df.join(
                existing_keys.hint("merge"), list(self.key), "left_anti"
            )
        clustered_df = self._clustered(new_df, row_count, self._newest(key_ranges))
        self._writer(clustered_df).mode("append").parquet(self.folder.path)
        self.after_write()

    def compact(self) -> int:
        """Compact the small files in each partition. Return the number of files replaced."""
        self.recover()
        small_files_df = self._scan(self._outer_partitions()).filter(
            col("bytes") < _SMALL_FILE_BYTES
        )
        file_groups = small_files_df.groupBy(*self._levels).agg(
            collect_set("file").alias("files")
        )
        files = [
            file
            for row in file_groups.filter("size(files) > 1").collect()
            for file in row.files
        ]
        if files:
            df = small_files_df.filter(_file_pruning_filter(files)).select(
                *self.columns, *self._levels
            )
            self._replace(files, df.repartitionByRange(*self._levels, *self.key))
            self.after_write()
        return len(files)

    def _surveyed(self, df: DataFrame) -> tuple[DataFrame, dict]:
        """Checkpoint ``df`` and collect its ``count``, ``partitions`` and key ranges (``spans``)."""
        min_max_exprs = (
            array(F.min(column), F.max(column)).alias(column) for column in self.key
        )
        return checkpoint_with_metrics(
            df,
            count=count("*"),
            partitions=collect_set(_partition_path(self.partitioning)),
            spans=struct(*min_max_exprs),
        )

    def _merge_into_stored(
        self, source_df: DataFrame, validate: ValidationCallback | None
    ) -> int:
        source_df, metrics = self._surveyed(source_df)
        row_count = metrics["count"]
        key_ranges = metrics["spans"].asDict()
        target_df = self._scan(metrics["partitions"])
        merge_fn = (
            self._merge_few if row_count <= self.broadcast_rows else self._merge_many
        )
        return merge_fn(source_df, row_count, key_ranges, target_df, validate)

    def _merge_few(
        self,
        source_df: DataFrame,
        row_count: int,
        key_ranges: ColumnRanges,
        target_df: DataFrame,
        validate: ValidationCallback | None,
    ) -> int:
        """Merge a small batch, broadcasting its keys to avoid shuffling the target rows."""
        join_keys = list(self.key)
        # Scan only the source key ranges to find the files that need rewriting.
        matched_df = (
            target_df.filter(_range_filter(key_ranges))
            .join(
                broadcast(source_df.select(*join_keys, self._version.alias("offered"))),
                join_keys,
            )
            .withColumn("is_stale", col("offered") < self._version)
        )
        if validate:
            before_df = matched_df.select(
                *join_keys, struct(*self.columns).alias("before")
            )
            validate(source_df.join(before_df, join_keys, "left"))
        match_counts = (
            matched_df.groupBy("file", "is_stale")
            .agg(count("*").alias("rows"))
            .collect()
        )
        affected_files = [row.file for row in match_counts if not row.is_stale]
        stale_count = sum(row.rows for row in match_counts if row.is_stale)
        if stale_count:
            stale_keys = broadcast(
                checkpoint(matched_df.filter("is_stale").select(*join_keys))
            )
            self._set_aside(
                source_df.join(stale_keys, join_keys, "left_semi"), stale_count
            )
            source_df = source_df.join(stale_keys, join_keys, "left_anti")

        output_df = self._clustered(
            source_df.select(*self.columns), row_count, self._newest(key_ranges)
        )
        if affected_files:
            source_keys = broadcast(source_df.select(*join_keys))
            unchanged_df = target_df.filter(_file_pruning_filter(affected_files)).join(
                source_keys, join_keys, "left_anti"
            )
            output_df = output_df.unionByName(unchanged_df.select(*output_df.columns))
        self._replace(affected_files, output_df)
        return stale_count

    def _merge_many(
        self,
        source_df: DataFrame,
        row_count: int,
        key_ranges: ColumnRanges,
        target_df: DataFrame,
        validate: ValidationCallback | None,
    ) -> int:
        """Merge a large batch with the target files in its key ranges, using a single shuffle.

        The shuffle both co-locates equal keys and range-partitions the rows for writing.
        """
        candidate_files = [
            row.file
            for row in target_df.filter(_range_filter(key_ranges))[["file"]]
            .distinct()
            .collect()
        ]
        output_columns = [*self.columns, *self._levels]
        existing_df = target_df.filter(_file_pruning_filter(candidate_files)).select(
            *output_columns, col("file.id").alias("file_id")
        )
        combined_df = self._placed(source_df, self._newest(key_ranges)).unionByName(
            existing_df, allowMissingColumns=True
        )

        shuffle_keys = [*self.partitioning, *self.key]
        key_window = Window.partitionBy(*shuffle_keys)
        is_source = isnull("file_id")
        # Follow join semantics: a key containing a null never matches.
        has_key = reduce(and_, map(isnotnull, self.key))
        source_version = F.max(when(has_key & is_source, self._version)).over(
            key_window
        )
        target_version = F.max(when(has_key & ~is_source, self._version)).over(
            key_window
        )
        is_superseded = when(is_source, self._version < target_version).otherwise(
            self._version <= source_version
        )
        merge_columns = {"loses": is_superseded.eqNullSafe(True)}
        if validate:
            target_row = when(has_key & ~is_source, struct(*self.columns))
            merge_columns["before"] = when(
                is_source, first(target_row, ignorenulls=True).over(key_window)
            )
        flagged_df = _repartition_by_range(
            combined_df, row_count + existing_df.count(), *shuffle_keys
        ).withColumns(merge_columns)

        is_stale = is_source & col("loses")
        is_replaced = ~is_source & col("loses")
        flagged_df, metrics = checkpoint_with_metrics(
            flagged_df,
            keeping=~is_replaced,
            stale=count_if(is_stale),
            touched=collect_set(when(is_replaced, col("file_id"))),
        )
        if validate:
            validate(flagged_df.filter(is_source).select(*source_df.columns, "before"))
        if metrics["stale"]:
            self._set_aside(flagged_df.filter(is_stale), metrics["stale"])
        affected_file_ids = set(metrics["touched"])
        affected_files = [
            file for file in candidate_files if file.id in affected_file_ids
        ]
        upserts_df = flagged_df.filter(is_source & ~is_stale)
        unchanged_df = flagged_df.filter(
            _file_pruning_filter(affected_files, "file_id")
        )
        self._replace(
            affected_files, upserts_df.unionByName(unchanged_df).select(*output_columns)
        )
        return metrics["stale"]

    def _set_aside(self, stale_df: DataFrame, row_count: int) -> None:
        stale_df.select(*self.columns).write.mode("append").parquet(self.stale_path)
        log.warning(
            "%d rows were older than the stored ones; see %s",
            row_count,
            self.stale_path,
        )

    def _newest(self, key_ranges: ColumnRanges) -> dt.date | None:
        return key_ranges[self.dated_by][1] if self.dated_by else None

    def _clustered(
        self, df: DataFrame, row_count: int = 0, max_date: dt.date | None = None
    ) -> DataFrame:
        """Range-partition by the partition and key columns, so each file contains few series."""
        if self.dated_by and not max_date:
            row_count, max_date = df.agg(count("*"), F.max(self.dated_by)).first()
        return _repartition_by_range(
            self._placed(df, max_date), row_count, *self._levels, *self.key
        )

    def _placed(self, df: DataFrame, max_date: dt.date | None) -> DataFrame:
        """Add the partition columns to ``df``."""
        result_df = df.withColumns(dict(self.partitioning))
        if self.dated_by:
            is_recent = datediff(lit(max_date), self.dated_by) < RECENT_DAYS
            result_df = result_df.withColumn(
                _RECENT_PARTITION_COLUMN, is_recent.cast("int")
            )
        return result_df

    def _replace(self, files: Sequence[Row], df: DataFrame) -> None:
        relative_paths = [
            "/".join(file.path.split("/")[-len(self._levels) - 1 :]) for file in files
        ]
        with staged(self.folder, relative_paths) as staging_dir:
            self._writer(df).parquet(staging_dir.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.sortWithinPartitions(*self._levels, *self.key).write
        return writer.partitionBy(*self._levels).option(
            "maxRecordsPerFile", ROWS_PER_FILE
        )

    def _outer_partitions(self) -> set[str]:
        prefix = f"{next(iter(self.partitioning))}="
        return {name for name in self.folder.names() if name.startswith(prefix)}

    def _scan(self, partitions: Collection[str]) -> DataFrame:
        """Read partitions of the same depth, adding the ``file`` and ``bytes`` metadata columns."""
        self.folder.create()
        outer_partitions = {
            name.partition("/")[0] for name in partitions
        } & self._outer_partitions()
        schema = ", ".join(
            [self.schema, *(f"{column} BIGINT" for column in self._levels)]
        )
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(
            *(f"{self.folder.path}/{name}" for name in sorted(outer_partitions))
        )
        if subpartitions_sql := ", ".join(
            f"'{name}'" for name in partitions if "/" in name
        ):
            partition_path = _partition_path(
                {name: col(name) for name in self.partitioning}
            )
            df = df.withColumn("stored_in", partition_path).filter(
                f"stored_in IN ({subpartitions_sql})"
            )
        file_path = col("_metadata.file_path")
        file_info = struct(xxhash64(file_path).alias("id"), file_path.alias("path"))
        return df.withColumns({"file": file_info, "bytes": col("_metadata.file_size")})


def _repartition_by_range(df: DataFrame, row_count: int, *columns: str) -> DataFrame:
    """Range-partition roughly ``row_count`` rows into partitions sized for one write task each."""
    return spread(df, row_count // _WRITE_FACTOR, *columns, in_ranges=True)


def _partition_path(levels: Partitioning) -> Column:
    """Build the relative partition path from the given partition values."""
    return concat_ws(
        "/", *(concat(lit(f"{name}="), value) for name, value in levels.items())
    )


def _range_filter(key_ranges: ColumnRanges) -> Column:
    """Build a predicate that restricts each key column to its min/max range.

    Timestamps are skipped: Python receives them as local times, which DST can make ambiguous.
    """
    safe_ranges = {
        name: bounds
        for name, bounds in key_ranges.items()
        if not isinstance(bounds[0], dt.datetime)
    }
    return reduce(
        and_,
        (col(name).between(*bounds) for name, bounds in safe_ranges.items()),
        lit(True),
    )


def _file_pruning_filter(files: Sequence[Row], id_column: str = "file.id") -> str:
    """Build a SQL predicate for ``files`` that lets Spark prune other files without opening them."""
    return (
        f"{id_column} IN ({', '.join(f'{file.id}L' for file in files)})"
        if files
        else "false"
    )
