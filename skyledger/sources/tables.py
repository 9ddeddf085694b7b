"""Readers for the input tables, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.folders import Folder

_TEXT_FORMATS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
    "json": {},
}


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in measure columns, as operators treat only null as missing."""
    measure_columns = [name for name in df.columns if name in schemas.MEASURES]
    return df.withColumns({name: nanvl(name, lit(None)) for name in measure_columns})


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file or directory as CSV or JSON Lines based on its extension, otherwise as Parquet.

    Only the columns in ``schema`` are returned; any other partition columns are dropped.
    """
    expected_schema = StructType.fromDDL(schema)
    reader = spark.read.schema(expected_schema)
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    if suffix in _TEXT_FORMATS:
        df = reader.load(path, format=suffix, mode="FAILFAST", **_TEXT_FORMATS[suffix])
    else:
        df = reader.parquet(path)
    return replace_nan_with_null(df.to(expected_schema))


@dataclass(frozen=True)
class Tables:
    """A directory of input tables, each stored as ``<name>.parquet`` or, warehouse-style, ``<name>``.

    Only the tables that a query reads need to exist.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        table_dir = Folder(self.spark, f"{self.folder}/{name}")
        return table_dir.path if table_dir.exists() else f"{table_dir.path}.parquet"

    @property
    def locations(self) -> DataFrame:
        """The location dimension table, with the name of each series; ``id`` is unique."""
        return read_table(self.spark, self.path("locations"), schemas.LOCATIONS)

    @property
    def location_config(self) -> DataFrame:
        """Change log of the loader's location list; a higher ``entry_id`` is newer."""
        return read_table(
            self.spark, self.path("location_config"), schemas.LOCATION_CONFIG
        )

    @property
    def daily(self) -> DataFrame:
        """One row per location and date."""
        return read_table(self.spark, self.path("daily_weather"), schemas.DAILY_WEATHER)

    @property
    def runs(self) -> DataFrame:
        """One row per backfill or refresh run."""
        return read_table(self.spark, self.path("load_runs"), schemas.LOAD_RUNS)

    @property
    def responses(self) -> DataFrame:
        """Raw archive API responses; the same fetch may appear more than once."""
        return read_table(self.spark, self.path("responses"), schemas.RESPONSES)

    @property
    def batches(self) -> DataFrame:
        """Daily readings to upsert, before deduplication; most days appear several times."""
        return read_table(
            self.spark, self.path("weather_batches"), schemas.WEATHER_BATCHES
        )
