"""DataFrame-to-DataFrame transformations.

``daily`` always has one row per location and date, with missing measures as null (see
``sources.tables.replace_nan_with_null``). A location has at most 366 rows per year, so
per-location windows and arrays stay small regardless of table size. Any other grouping may be
skewed: fetches per location, locations per country and locations at the same coordinates are
all pre-aggregated or split before they reach a single task.
"""
