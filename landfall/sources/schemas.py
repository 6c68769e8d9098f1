"""Declared schemas of the tables the library works with.

A database read returns the types the source declares; file copies of those
tables are read with the same declared schema so types never depend on
inference (timestamps stay TIMESTAMP_NTZ with microseconds, money stays
DECIMAL(12,2)).
"""

from __future__ import annotations

from pyspark.sql.types import (ByteType, DataType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


# Source database tables.
SRC_MEMBER = _schema(
    ("member_id", LongType()),
    ("member_no", StringType()),
    ("nick_name", StringType()),
    ("phone", StringType()),
    ("area_code", StringType()),
    ("member_level", IntegerType()),
    ("balance", DecimalType(12, 2)),
    ("status", StringType()),
    ("create_time", TimestampNTZType()),
    ("update_time", TimestampNTZType()))

SRC_TRADE = _schema(
    ("trade_id", LongType()),
    ("trade_no", StringType()),
    ("member_id", LongType()),
    ("area_code", StringType()),
    ("amount", DecimalType(12, 2)),
    ("pay_channel", StringType()),
    ("status", StringType()),
    ("create_time", TimestampNTZType()),
    ("remark", StringType()))

# Warehouse landing table of the member source.
ODS_MEMBER = _schema(
    ("member_id", LongType()),
    ("member_no", StringType()),
    ("nick_name", StringType()),
    ("phone", StringType()),
    ("area_code", StringType()),
    ("member_level", IntegerType()),
    ("balance", DecimalType(12, 2)),
    ("status", StringType()),
    ("create_time", TimestampNTZType()),
    ("update_time", TimestampNTZType()),
    ("ods_date", StringType()))

# Export targets, with their own column spelling.
TGT_MEMBER_PK = _schema(
    ("MEMBER_ID", LongType()),
    ("Nick_Name", StringType()),
    ("AREA_CODE", StringType()),
    ("BALANCE", DecimalType(12, 2)),
    ("Member_Level", IntegerType()),
    ("UPDATE_TIME", TimestampNTZType()),
    ("SYNC_NOTE", StringType()))

TGT_MEMBER_ANY = _schema(
    ("Member_Id", LongType()),
    ("NICK_NAME", StringType()),
    ("area_code", StringType()),
    ("Balance", DecimalType(12, 2)),
    ("STATUS", StringType()),
    ("UPDATE_TIME", TimestampNTZType()),
    ("NOTE", StringType()))

# Task registry.
INGEST_TASK = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("datasource_id", LongType()),
    ("source_db", StringType()),
    ("source_table", StringType()),
    ("mode", StringType()),
    ("sink_db", StringType()),
    ("sink_table", StringType()),
    ("time_column", StringType()))

EXPORT_TASK = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("source_db", StringType()),
    ("source_table", StringType()),
    ("mode", StringType()),
    ("datasource_id", LongType()),
    ("sink_db", StringType()),
    ("sink_table", StringType()),
    ("where_exp", StringType()),
    ("day_offset", IntegerType()),
    ("pks", StringType()))

# Catalog inventory.
COLUMN_META = _schema(
    ("task_id", LongType()),
    ("side", StringType()),
    ("db_name", StringType()),
    ("table_name", StringType()),
    ("ordinal", IntegerType()),
    ("column_name", StringType()),
    ("type_code", IntegerType()),
    ("type_name", StringType()),
    ("comment", StringType()))

KEY_CONSTRAINT = _schema(
    ("db_name", StringType()),
    ("table_name", StringType()),
    ("constraint_name", StringType()),
    ("constraint_type", StringType()),
    ("column_name", StringType()),
    ("position", IntegerType()))

# Data files of the warehouse: of a landing table's day, or of an exported table's version.
STORAGE_FILE = _schema(
    ("file_id", LongType()),
    ("db_name", StringType()),
    ("table_name", StringType()),
    ("ods_date", StringType()),
    ("version", LongType()),
    ("size_bytes", LongType()),
    ("modified", TimestampNTZType()))

# Run records.
RUN_LOG = _schema(
    ("id", LongType()),
    ("task_id", LongType()),
    ("task_kind", StringType()),
    ("state", StringType()),
    ("content", StringType()),
    ("ts", TimestampNTZType()))

RUN_METRIC = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("submission_time", TimestampNTZType()),
    ("completion_time", TimestampNTZType()),
    ("elapsed_seconds", LongType()),
    ("input_rows", LongType()),
    ("input_data", LongType()),
    ("output_rows", LongType()),
    ("output_data", LongType()))

ALERT = _schema(
    ("id", LongType()),
    ("level", ByteType()),
    ("type", StringType()),
    ("batch_task_id", LongType()),
    ("msg", StringType()))

# The ledger row one ingest run appends (run_metric without its surrogate id).
RUN_METRIC_ROW = _schema(
    ("name", StringType()),
    ("submission_time", TimestampNTZType()),
    ("completion_time", TimestampNTZType()),
    ("elapsed_seconds", LongType()),
    ("input_rows", LongType()),
    ("input_data", LongType()),
    ("output_rows", LongType()),
    ("output_data", LongType()))

DECLARED = {
    "src_member": SRC_MEMBER,
    "src_trade": SRC_TRADE,
    "ods_member": ODS_MEMBER,
    "tgt_member_pk": TGT_MEMBER_PK,
    "tgt_member_any": TGT_MEMBER_ANY,
    "ingest_task": INGEST_TASK,
    "export_task": EXPORT_TASK,
    "sync_ingest_task": INGEST_TASK,
    "sync_export_task": EXPORT_TASK,
    "column_meta": COLUMN_META,
    "target_column": COLUMN_META,
    "storage_file": STORAGE_FILE,
    "key_constraint": KEY_CONSTRAINT,
    "run_log": RUN_LOG,
    "run_metric": RUN_METRIC,
    "alert": ALERT,
}
