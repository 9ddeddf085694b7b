"""The warehouse directory, where jobs store tables, reports and streaming checkpoints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, month, pmod, year

from skyledger import schemas
from skyledger.functions.dates import calendar_day, utc_date
from skyledger.sources.folders import Folder
from skyledger.sources.keyed_table import KeyedTable, Partitioning
from skyledger.sources.scratch import new_scratch_path
from skyledger.sources.staging import staged

# Supported partition grains, each mapping a date to an integer partition value.
GRAINS = {
    "year": year,
    "month": lambda date: year(date) * 100 + month(date),
    "day": lambda date: year(date) * 10_000 + calendar_day(date),
}
GRAIN = "year"
# IDs that increment by 1, 2, 10 or 100 all distribute evenly across this many buckets.
LOCATION_BUCKETS = 9

_LAYOUT_MARKER = "_layout_"
_REPORTS = "reports"


class Warehouse:
    """A directory managed by this package. Jobs never overwrite data outside it.

    A non-empty directory that is not a warehouse is rejected. Daily data is partitioned by
    ``grain`` and into ``buckets`` location buckets. An existing warehouse keeps its original layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: str = GRAIN,
        buckets: int = LOCATION_BUCKETS,
    ):
        if grain not in GRAINS or buckets < 1:
            raise ValueError(f"there is no layout by {grain} with {buckets} buckets")
        self.spark = spark
        self.root = Folder(spark, root)
        self._views: set[str] = set()
        entries = self.root.names()
        saved_layouts = [
            name.removeprefix(_LAYOUT_MARKER)
            for name in entries
            if name.startswith(_LAYOUT_MARKER)
        ]
        if saved_layouts:
            grain, buckets = saved_layouts[0].split("_")
        elif entries:
            raise ValueError(f"{root} is neither empty nor a warehouse")
        else:
            self.root.mark(f"{_LAYOUT_MARKER}{grain}_{buckets}")
        self.grain, self.buckets = grain, int(buckets)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        return f"{self.root.path}/{name}"

    def by_period(
        self, date_column: Column | str, grain: str | None = None
    ) -> Partitioning:
        """Partition by a date column at ``grain``, which defaults to the warehouse's grain."""
        grain = grain or self.grain
        return {f"p_{grain}": GRAINS[grain](date_column)}

    def by_location(self, id_column: str) -> Partitioning:
        """Partition by location ID modulo the number of buckets."""
        return {"p_bucket": pmod(id_column, self.buckets)}

    def table(
        self,
        name: str,
        schema: str,
        key: tuple[str, ...],
        partitioning: Partitioning,
        newest_by: tuple[str, ...] = (),
        dated_by: str | None = None,
    ) -> KeyedTable:
        folder = self.root / name
        return KeyedTable(
            folder, schema, key, partitioning, newest_by, self.refresh, dated_by
        )

    def day_table(
        self,
        name: str,
        schema: str = schemas.STORED_DAYS,
        newest_by: tuple[str, ...] = schemas.READING_ORDER,
    ) -> KeyedTable:
        """Return a table keyed by location and date that keeps the latest reading by default."""
        partitioning = {**self.by_period("date"), **self.by_location("location_id")}
        return self.table(
            name, schema, schemas.DAY_KEY, partitioning, newest_by, dated_by="date"
        )

    def month_table(self, name: str, schema: str) -> KeyedTable:
        """Return a table keyed by location and month."""
        return self.table(name, schema, schemas.MONTH_KEY, {"p_year": col("year")})

    @property
    def daily(self) -> KeyedTable:
        return self.day_table("daily_weather")

    @property
    def locations(self) -> KeyedTable:
        return self.table(
            "locations", schemas.LOCATIONS, ("id",), self.by_location("id")
        )

    @property
    def runs(self) -> KeyedTable:
        partitioning = self.by_period(utc_date("started_at"), "year")
        return self.table("load_runs", schemas.PLANNED_RUNS, ("run_id",), partitioning)

    @property
    def load_status(self) -> KeyedTable:
        partitioning = self.by_period(utc_date("started_at"))
        return self.table(
            "load_status", schemas.LOAD_STATUS, ("location_id", "run_id"), partitioning
        )

    def report_path(self, name: str) -> str:
        return self.path(f"{_REPORTS}/{name}")

    def write_report(
        self, name: str, df: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``reports/<name>`` and read it back.

        The previous version stays readable until the new one is fully written.
        """
        with staged(self.root / _REPORTS, [name]) as staging_dir:
            df.write.parquet((staging_dir / name).path, partitionBy=list(split_by))
        return self._read_report(name, df)

    def write_report_once(
        self, name: str, df: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``write_report``, but return an existing report instead of overwriting it."""
        if name in (self.root / _REPORTS).names():
            return self._read_report(name, df)
        return self.write_report(name, df, split_by)

    def expose(self, name: str, df: DataFrame) -> None:
        """Create or replace a temp view that is refreshed when this warehouse writes a table."""
        df.createOrReplaceTempView(name)
        self._views.add(name)

    def refresh(self) -> None:
        """Refresh the file listings of registered views. Call after another process writes."""
        for name in self._views:
            if self.spark.catalog.tableExists(name):
                self.spark.catalog.refreshTable(name)

    def _read_report(self, name: str, template_df: DataFrame) -> DataFrame:
        return self.spark.read.schema(template_df.schema).parquet(
            self.report_path(name)
        )
