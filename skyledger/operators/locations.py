"""Reconcile the loader's location config, the location dimension and the stored series."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    struct,
    trim,
    when,
    zeroifnull,
)

from skyledger.functions.sphere import has_valid_coordinates
from skyledger.operators.keys import get_latest_per_key

_CONFIG_COLUMNS = ("name", "lat", "lon")


def find_invalid_entries(config: DataFrame) -> DataFrame:
    """Return the config entries that fail validation, with the reason in ``fault``."""
    return config.withColumn("fault", _entry_validation_error()).where(
        isnotnull("fault")
    )


def merge_config(config: DataFrame, locations: DataFrame) -> DataFrame:
    """Upsert the latest valid entry per id into the dimension, with the outcome in ``change``.

    An entry sets the name and coordinates. The config has no country, so existing values are kept.
    """
    entries = _get_latest_entries(config.where(_entry_validation_error().isNull()))
    change_type = (
        when(isnull("listed"), "insert")
        .when(
            isnull("entry") | equal_null("entry", struct(*_CONFIG_COLUMNS)), "unchanged"
        )
        .otherwise("update")
    )
    name, lat, lon = (
        coalesce(f"entry.{column}", column).alias(column) for column in _CONFIG_COLUMNS
    )
    joined = locations.withColumn("listed", lit(True)).join(entries, "id", "full")
    return joined.select("id", name, "country", lat, lon, change_type.alias("change"))


def audit(config: DataFrame, locations: DataFrame, daily: DataFrame) -> DataFrame:
    """Report which inputs contain each location id and whether names and coordinates match.

    ``hidden_days`` counts stored days excluded from all views because the dimension lacks the id.
    """
    entries = _get_latest_entries(config.where(isnotnull("id")))
    day_counts = daily.groupBy(col("location_id").alias("id")).agg(
        count("*").alias("days")
    )
    all_locations = (
        locations.withColumn("in_dimension", lit(True))
        .join(entries, "id", "full")
        .join(day_counts, "id", "full")
    )
    in_config = isnotnull("entry")
    in_dimension = isnotnull("in_dimension")
    stored_days = zeroifnull("days")
    coordinates_match = equal_null("entry.lat", "lat") & equal_null("entry.lon", "lon")
    return all_locations.select(
        col("id").alias("location_id"),
        in_config.alias("configured"),
        in_dimension.alias("listed"),
        stored_days.alias("stored_days"),
        when(in_dimension, 0).otherwise(stored_days).alias("hidden_days"),
        _classify_name_match(col("entry.name"), col("name")).alias("name_match"),
        when(in_config & in_dimension, coordinates_match).alias("coordinates_match"),
    )


def _entry_validation_error() -> Column:
    return (
        when(isnull("id"), "no id")
        .when(isnull("name") | (trim("name") == ""), "no name")
        .when(~has_valid_coordinates(), "coordinates missing or out of range")
    )


def _get_latest_entries(config: DataFrame) -> DataFrame:
    return get_latest_per_key(config, ["id"], ["entry_id"]).select(
        "id", struct(*_CONFIG_COLUMNS).alias("entry")
    )


def _classify_name_match(left: Column, right: Column) -> Column:
    # Spark has no built-in Unicode decomposition. Only names that differ are sent to the UDF.
    normalize_udf = pandas_udf(_normalize_names, "string")
    names_differ = left != right
    return (
        when(left == right, "same")
        .when(
            normalize_udf(when(names_differ, left))
            == normalize_udf(when(names_differ, right)),
            "variant",
        )
        .when(names_differ, "different")
    )


def _normalize_names(names: pd.Series) -> pd.Series:
    """Lowercase names and strip accents and surrounding spaces."""

    def normalize(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        base_chars = (
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        return "".join(base_chars).lower().strip(" ")

    return names.map(normalize, na_action="ignore")
