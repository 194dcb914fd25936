"""Erasing everything held about deleted members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clean import trim_lower
from ..session import work_dir
from ..sources.sinks import latest_version, materialize, write_table
from ..sources.tables import read_table
from .ingest import latest_member_changes

# All tables that name a member.
MEMBER_TABLES = ("members", "member_updates", "plays", "ratings", "impressions", "reviews", "payments",
                 "churn_labels", "watchlists")
REPORT_SCHEMA = "table_name STRING, rows_erased BIGINT, rows_kept BIGINT"


def _root(spark: SparkSession, data_dir: str) -> str:
    return work_dir(spark, data_dir, "tables", "erased")


def erased_tables_dir(spark: SparkSession, data_dir: str) -> str | None:
    """Folder of the latest complete set of tables without erased members, in the layout of the raw tables."""
    version = latest_version(spark, _root(spark, data_dir), marker="report/_SUCCESS")
    return f"{_root(spark, data_dir)}/v={version}" if version else None


def erase_deleted_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tables without the rows of deleted members, and report the rows erased and kept.

    A member is deleted if their latest change is a delete.  Their deletes stay in ``member_updates`` as the
    record of the request.  The tables go to a new version folder, whose report is written last.  Readers
    only see versions with a report, so they get all nine new tables or all nine old ones,
    and a run that failed half-way changes nothing.
    """
    root = _root(spark, data_dir)
    # A folder without a report is left from a run that failed; its tables are written again.
    folder = f"{root}/v={latest_version(spark, root, marker='report/_SUCCESS') + 1}"
    changes = latest_member_changes(read_table(spark, data_dir, "member_updates"))
    gone = materialize(changes.where("is_delete = 1").select(F.col("member_id").alias("gone")), f"{folder}/erased")
    report = []
    for name in MEMBER_TABLES:
        rows = read_table(spark, data_dir, name)
        erased = F.col("member_id") == F.col("gone")
        if name == "member_updates":
            erased &= F.coalesce(trim_lower("op"), F.lit("")) != "delete"
        path = f"{folder}/{name}.parquet"
        write_table(rows.join(gone, erased, "left_anti"), path)
        # Both counts come from the footers of the files.
        kept = read_table(spark, folder, name).count()
        report.append((name, rows.count() - kept, kept))
    return materialize(spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1), f"{folder}/report")


ERASE_DELETED_MEMBERS_SQL = """
WITH u AS (
  SELECT member_id, lower(trim(op)) AS op, changed_at FROM member_updates
  WHERE lower(trim(op)) IN ('upsert', 'delete')
), gone AS (
  SELECT member_id FROM u JOIN (SELECT member_id, MAX(changed_at) AS changed_at FROM u GROUP BY member_id)
    USING (member_id, changed_at)
  GROUP BY member_id HAVING bool_or(op = 'delete')
), all_rows AS (
  SELECT 'member_updates' AS table_name, member_id, COALESCE(lower(trim(op)), '') = 'delete' AS stays
  FROM member_updates
""" + "".join(f"  UNION ALL SELECT '{name}', member_id, FALSE FROM {name}\n"
              for name in MEMBER_TABLES if name != "member_updates") + """
)
SELECT table_name, COUNT(*) FILTER (gone.member_id IS NOT NULL AND NOT stays) AS rows_erased,
       COUNT(*) - rows_erased AS rows_kept
FROM all_rows LEFT JOIN gone USING (member_id) GROUP BY table_name
"""
