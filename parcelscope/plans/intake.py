"""Queries that ingest raw files and validate the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.measures import cast_money_to_double
from parcelscope.jobs.ingest import IngestTables, ingest_uploads, validate_timelines
from parcelscope.jobs.shops import ShopTables, load_shop_uploads
from parcelscope.operators.joins import union_by_name
from parcelscope.reports import audits
from parcelscope.sources.csv_files import export_raw_tables, read_raw_tables
from parcelscope.sources.scratch import create_scratch_folder
from parcelscope.sources.tables import read_tables
from parcelscope.sources.uploads import validate_upload_folders


def csv_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column after round-tripping the eight tables through raw CSV."""
    raw_dir = create_scratch_folder(spark, "raw")
    export_raw_tables(read_tables(spark, data_dir), raw_dir)
    return audits.profile_columns(read_raw_tables(spark, raw_dir))


def _ingest_uploads(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    ingest_tables = IngestTables.at(spark, create_scratch_folder(spark, role))
    ingest_uploads(read_tables(spark, data_dir).uploads, role, ingest_tables)
    return union_by_name([ingest_tables.clean.read(), ingest_tables.quarantine.read()])


def orders_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded order files as typed rows, with a rejection reason for each quarantined row."""
    return _ingest_uploads(spark, data_dir, "orders")


def reviews_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded review files as typed rows, with a rejection reason for each quarantined row."""
    return _ingest_uploads(spark, data_dir, "reviews")


def items_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded item files as typed rows, with a rejection reason for each quarantined row."""
    return _ingest_uploads(spark, data_dir, "items")


def payments_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded payment files as typed rows, with a rejection reason for each quarantined row."""
    return _ingest_uploads(spark, data_dir, "payments")


def raw_drop_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload folder has the eight required tables with their required columns."""
    return validate_upload_folders(read_tables(spark, data_dir).uploads)


def shop_uploads_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order mart for each complete upload folder, using only its valid records."""
    shop_tables = ShopTables.at(spark, create_scratch_folder(spark, "shops"))
    load_shop_uploads(read_tables(spark, data_dir).uploads, shop_tables)
    return cast_money_to_double(shop_tables.mart.read())


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each foreign key relationship for null keys, orphans, unreferenced parents and duplicate rows."""
    return audits.audit_referential_integrity(read_tables(spark, data_dir))


def order_timeline_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quarantined order and violated timeline rule."""
    ingest_tables = IngestTables.at(spark, create_scratch_folder(spark, "timelines"))
    validate_timelines(read_tables(spark, data_dir).orders, ingest_tables)
    return ingest_tables.quarantine.read().select("order_id", F.inline("broken_rules"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments differ from their item prices plus freight."""
    return audits.payment_reconciliation(read_tables(spark, data_dir))
