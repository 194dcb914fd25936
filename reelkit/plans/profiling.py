"""Data profiling of the raw tables: value frequencies, numeric summaries, nulls, correlations.

Each profile is a single scan per table: several columns are profiled in one
aggregation (``stack`` turns the columns into rows, so one grouped aggregate
serves all of them), and only the small per-column results are combined.
"""

from __future__ import annotations

import re
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clean import valid_rating
from ..operators.quantiles import exact_quantiles
from ..operators.member_features import paid_spend, play_activity, with_aggregates
from ..operators.topk import top_k_per_group
from ..sources.tables import RAW_TABLES, SCHEMAS, read_table

# Categorical columns profiled by top_values_categorical, as delivered.
CATEGORICAL_COLUMNS = {
    "members": ["gender", "city", "plan"],
    "plays": ["device"],
    "impressions": ["slot", "device"],
    "payments": ["currency", "status"],
    "member_updates": ["op"],
}

# Numeric columns profiled by profile_numeric_columns.
NUMERIC_COLUMNS = {
    "plays": ["watch_seconds"],
    "impressions": ["bid_price", "position"],
    "ratings": ["rating"],
    "payments": ["amount"],
    "members": ["birth_year"],
    "movies": ["release_year", "runtime_min"],
}


def _melt(df: DataFrame, cols: list[str], value_type: str) -> DataFrame:
    """(column_name, value) rows for ``cols`` of ``df`` (one scan, many columns)."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS {value_type})" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")


def top_values_categorical(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Most frequent raw values of categorical columns, with counts and shares."""
    parts = []
    for table, cols in CATEGORICAL_COLUMNS.items():
        df = read_table(spark, data_dir, table).select(*cols)
        counts = _melt(df, cols, "STRING").groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("n"))
        parts.append(counts.withColumn("column_name",
                                       F.concat(F.lit(f"{table}."), "column_name")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    # Every row holds one value of each column, so a column's counts add up
    # to the rows of its table.
    counts = counts.withColumn("rows", F.sum("n").over(Window.partitionBy("column_name")))
    order = [F.desc("n"), F.col("value").asc_nulls_last()]
    ranked = top_k_per_group(counts, "column_name", order, top)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "n",
                         (F.col("n") / F.col("rows")).alias("share"))


TOP_VALUES_CATEGORICAL_SQL = """
WITH v AS (
  SELECT 'members.' || c AS column_name, value FROM members
    UNPIVOT INCLUDE NULLS (value FOR c IN (gender, city, plan))
  UNION ALL SELECT 'plays.device', device FROM plays
  UNION ALL SELECT 'impressions.' || c, value FROM impressions
    UNPIVOT INCLUDE NULLS (value FOR c IN (slot, device))
  UNION ALL SELECT 'payments.' || c, value FROM payments
    UNPIVOT INCLUDE NULLS (value FOR c IN (currency, status))
  UNION ALL SELECT 'member_updates.op', op FROM member_updates
), counts AS (
  SELECT column_name, value, COUNT(*) AS n FROM v GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS rank,
         SUM(n) OVER (PARTITION BY column_name) AS n_rows
  FROM counts
)
SELECT column_name, rank::INT AS rank, value, n, n / n_rows AS share FROM ranked WHERE rank <= 20
"""


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, nulls, distinct values, moments, extremes and exact median per column."""
    parts, melted_parts = [], []
    for table, cols in NUMERIC_COLUMNS.items():
        df = read_table(spark, data_dir, table).select(*cols)
        melted = _melt(df, cols, "DOUBLE")
        parts.append(melted.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
            F.countDistinct("value").alias("n_distinct"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        ).withColumn("table_name", F.lit(table)))
        melted_parts.append(melted.select(F.concat(F.lit(f"{table}."), "column_name").alias("key"),
                                          "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    values = melted_parts[0]
    for p in melted_parts[1:]:
        values = values.unionByName(p)
    medians = exact_quantiles(values, "value", [0.5], by="key")
    pairs = [x for k, (m,) in medians.items() for x in (F.lit(k), F.lit(float(m)))]
    p50 = (F.element_at(F.create_map(*pairs), F.concat_ws(".", "table_name", "column_name"))
           if pairs else F.lit(None)).cast("double")
    return out.select("table_name", "column_name", "n_rows", "n_null", "n_distinct", "mean",
                      "stddev", "min", "max", p50.alias("p50"))


PROFILE_NUMERIC_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS n_rows, "
    f"COUNT(*) - COUNT({c}) AS n_null, COUNT(DISTINCT {c}) AS n_distinct, "
    f"AVG({c}::DOUBLE) AS mean, STDDEV_SAMP({c}::DOUBLE) AS stddev, MIN({c})::DOUBLE AS min, "
    f"MAX({c})::DOUBLE AS max, QUANTILE_CONT({c}::DOUBLE, 0.5) AS p50 FROM {t}"
    for t, cols in NUMERIC_COLUMNS.items() for c in cols)


# A text value is blank when it is empty or Unicode white space only.
BLANK_TEXT = r"(?U)^\s*\z"


def _column_kinds(ddl: str) -> list[tuple[str, str]]:
    """(column, kind) of a fixed schema: kind is 'text', 'list' or 'other'."""
    fields = re.findall(r"(\w+) (STRING|ARRAY<[^>]*>|STRUCT<[^>]*>|[A-Z]+(?:\(\d+,\d+\))?)", ddl)
    return [(n, "text" if t == "STRING" else "list" if t.startswith("ARRAY") else "other")
            for n, t in fields]


def _null_rate_sql() -> str:
    blank = {"text": "regexp_full_match({c}, '\\s*')", "list": "len({c}) = 0", "other": "false"}
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS n_rows, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*) AS null_fraction, "
        f"COUNT(*) FILTER (WHERE {blank[k].format(c=c)}) AS n_blank FROM {t}"
        for t in RAW_TABLES for c, k in _column_kinds(SCHEMAS[t])]
    return "\nUNION ALL\n".join(parts)


NULL_RATE_REPORT_SQL = _null_rate_sql()


def null_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and blanks per column of every raw table (one aggregation per table)."""
    parts = []
    for table in RAW_TABLES:
        df = read_table(spark, data_dir, table)
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__null"))
            if isinstance(f.dataType, T.StringType):
                blank = F.count(F.when(c.rlike(BLANK_TEXT), 1))
            elif isinstance(f.dataType, T.ArrayType):
                blank = F.count(F.when(F.size(c) == 0, 1))
            else:
                blank = F.lit(0).cast("bigint")
            aggs.append(blank.alias(f"{f.name}__blank"))
        wide = df.agg(*aggs)
        names = [f.name for f in df.schema.fields]
        pairs = ", ".join(f"'{n}', `{n}__null`, `{n}__blank`" for n in names)
        long = wide.selectExpr("__rows AS n_rows",
                               f"stack({len(names)}, {pairs}) AS (column_name, n_null, n_blank)")
        parts.append(long.withColumn("table_name", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "n_rows", "n_null",
                      F.try_divide("n_null", "n_rows").alias("null_fraction"),
                      F.col("n_blank").cast("bigint"))


def correlation_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between member activity, spend, ratings and birth year."""
    members = read_table(spark, data_dir, "members")
    ratings = read_table(spark, data_dir, "ratings")
    rated = (ratings.where(valid_rating("rating")).groupBy("member_id")
             .agg(F.countDistinct("movie_id").alias("n_ratings")))
    base = members.select("member_id", F.when(F.col("birth_year").between(1930, 2010),
                                              F.col("birth_year")).cast("double").alias("birth_year"))
    table = with_aggregates(
        base, [play_activity(read_table(spark, data_dir, "plays")).drop("n_titles"),
               paid_spend(read_table(spark, data_dir, "payments")), rated],
        ["n_plays", "watch_hours", "spend", "n_ratings"])
    names = sorted(["n_plays", "watch_hours", "spend", "n_ratings", "birth_year"])
    table = table.select(*[F.col(n).cast("double").alias(n) for n in names])
    aggs = []
    for a, b in combinations(names, 2):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(F.count(F.when(both, 1)).alias(f"{a}__{b}__n"))
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        # Null, not an error, where a feature is constant.
        aggs.append(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
                    .alias(f"{a}__{b}__c"))
    wide = table.agg(*aggs)
    pairs = ", ".join(f"'{a}', '{b}', `{a}__{b}__n`, `{a}__{b}__c`"
                      for a, b in combinations(names, 2))
    return wide.selectExpr(
        f"stack({len(names) * (len(names) - 1) // 2}, {pairs}) AS (feature_a, feature_b, n_pairs, corr)"
    ).select("feature_a", "feature_b", "n_pairs",
             F.when(F.isnan("corr"), None).otherwise(F.col("corr")).alias("corr"))
