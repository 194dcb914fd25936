"""Column expressions that normalise the messy raw values.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and Catalyst can push the ones used in filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid star ratings: 0.5 to 5.0 in steps of 0.5.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# The eighteen catalog genres, in catalog order and canonical spelling.
CATALOG_GENRES = ["Action", "Comedy", "Drama", "Romance", "Thriller", "Horror", "Sci-Fi",
                  "Fantasy", "Animation", "Documentary", "Crime", "Mystery", "Family", "War",
                  "Musical", "Western", "Sports", "History"]

MAX_WATCH_SECONDS = 86_400


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_lower(c: Column | str) -> Column:
    return F.lower(F.trim(col(c)))


def trim_upper(c: Column | str) -> Column:
    return F.upper(F.trim(col(c)))


def valid_rating(c: Column | str = "rating") -> Column:
    """True for a rating on the half-star scale; null ratings are not valid."""
    return col(c).isin(VALID_RATINGS)


def valid_watch_seconds(c: Column | str = "watch_seconds") -> Column:
    """True for a watch time between 0 and a day (null is not valid)."""
    return col(c).between(0, MAX_WATCH_SECONDS)


def paid_cny(status: Column | str = "status", currency: Column | str = "currency") -> Column:
    """A completed payment in yuan (status and currency trimmed, case ignored)."""
    return (trim_lower(status) == "paid") & (trim_upper(currency) == "CNY")


def normalized_genres(genres: Column | str = "genres") -> Column:
    """Genre names trimmed and lower-cased, each once; null or empty gives []."""
    g = F.coalesce(col(genres), F.array().cast("array<string>"))
    return F.array_distinct(F.filter(F.transform(g, lambda x: F.lower(F.trim(x))),
                                     lambda x: x.isNotNull() & (x != "")))


def genre_column_name(genre: str) -> str:
    """Column name used for a catalog genre in wide tables (``Sci-Fi`` -> ``sci_fi``)."""
    return genre.lower().replace("-", "_")
