"""The project tables, stored as one Parquet folder or file per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_RECORDS = "landing_records"
LANDING_FILES = "landing_files"
USER_PROFILES = "user_profiles"
CRM_RECORDS = "crm_records"
CRM_CONTACTS = "crm_contacts"
ACCOUNT_CHANGES = "account_changes"
JOB_EVENTS = "job_events"
METRIC_POINTS = "metric_points"
ALARM_SPECS = "alarm_specs"
QUALITY_RULES = "quality_rules"
LANDING_TEXTS = "landing_texts"
CONTACT_CHANGES = "contact_changes"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; Parquet keeps filter push-down and column pruning."""
    return spark.read.parquet(table_path(root, name))
