"""Drop-folder ingest jobs: each takes a folder of drop files and the table location(s)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import parcels
from riskframe.sources import dropfiles

MILESTONE_KEY = ("order_id", "type")


def scan_folder_append(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    return dropfiles.append_folder(spark, folder, table_path)


def scan_folder_upsert(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    return dropfiles.upsert_folder(spark, folder, table_path)


def scan_isolated_file_load(spark: SparkSession, folder: str, table_path: str, reject_path: str) -> DataFrame:
    return dropfiles.isolated_load(spark, folder, table_path, reject_path)


def scan_load_report(spark: SparkSession, folder: str) -> DataFrame:
    return dropfiles.load_report(spark, folder)


def scan_daily_rerun(spark: SparkSession, day_folders: list[str], table_path: str) -> DataFrame:
    """Load each day's folder, then each of them again.  Every load replaces its own
    day's partition, so nothing doubles and no other day is touched."""
    for _ in range(2):
        for folder in day_folders:
            dropfiles.reload_day(spark, folder, table_path)
    return dropfiles.read_scan_table(spark, table_path)


def scan_null_policy_export(spark: SparkSession, folder: str, policy: str = "text") -> DataFrame:
    return dropfiles.apply_null_policy(dropfiles.read_drop_lines(spark, folder), policy)


def scan_default_if_empty(spark: SparkSession, folder: str) -> DataFrame:
    return dropfiles.default_if_empty(dropfiles.read_drop_lines(spark, folder))


def scan_unquoted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Drop files without quoting: quotes are text, every comma ends a field, empty station and type become -1."""
    return dropfiles.default_if_empty(dropfiles.read_drop_lines(spark, folder, quoted=False))


def parcel_milestone_upsert(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Each parcel's latest scan of every type.  Scans without a type are no milestones;
    lines whose time does not parse are kept apart as rejects."""
    lines = dropfiles.read_drop_lines(spark, folder)
    lines = lines.where(F.col("type").isNotNull() | dropfiles.parse_time("time").isNull())
    merged = dropfiles.upsert_lines(spark, lines, table_path, MILESTONE_KEY)
    return merged.select("order_id", "type", "time", "info", "stationName")


def station_leg_times(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Time from each station to the next over all parcels of the upserted drop files."""
    return parcels.station_leg_times(dropfiles.upsert_folder(spark, folder, table_path))


def parcel_latest_scan(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    return dropfiles.latest_scan_per_parcel(dropfiles.upsert_folder(spark, folder, table_path))
