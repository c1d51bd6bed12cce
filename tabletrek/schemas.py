"""Declared schemas of the ledger and of the inputs the jobs read.

Ledger tables are always read with these schemas, never inferred, so a
malformed export fails at the scan instead of leaking odd types downstream.
"""

from pyspark.sql import types as T

# The nine Y/N progress flags of a status row, in ledger order.
FLAGS = ("dumping", "dumped", "compressing", "compressed", "uploading",
         "uploaded", "importing", "imported", "error")

# Flags that mean "work on this table is running now".
IN_PROGRESS_FLAGS = ("dumping", "compressing", "uploading", "importing")

# Event categories: run-level ones carry a blank table name.
RUN_CATEGORIES = ("DUMP", "UPLOAD", "IMPORT")
TABLE_CATEGORIES = ("DUMP_COUNT", "DUMP_DATA", "DUMP_COMPRESS", "UPLOAD_DATA",
                    "IMPORT_DATA")
ALL_CATEGORIES = RUN_CATEGORIES + TABLE_CATEGORIES
STAGE_CATEGORIES = ("DUMP_DATA", "UPLOAD_DATA", "IMPORT_DATA")
ACTIONS = ("START", "END")

KEY = ("schema_name", "table_name")
EVENT_KEY = ("schema_name", "table_name", "category")

STATUS = T.StructType(
    [T.StructField("id", T.LongType()),
     T.StructField("schema_name", T.StringType()),
     T.StructField("table_name", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in FLAGS]
    + [T.StructField("rows", T.LongType())])

STATUS_COLUMNS = tuple(f.name for f in STATUS.fields)

EVENT_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created", T.TimestampNTZType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("message", T.StringType()),
])

EVENT_LOG_COLUMNS = tuple(f.name for f in EVENT_LOG.fields)

STATUS_PATCHES = T.StructType(
    [T.StructField("seq", T.LongType()),
     T.StructField("written_at", T.TimestampNTZType()),
     T.StructField("schema_name", T.StringType()),
     T.StructField("table_name", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in FLAGS]
    + [T.StructField("rows", T.LongType())])

COLUMN_SPEC = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
]))

DUMP_MANIFESTS = T.StructType([
    T.StructField("manifest_id", T.LongType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("dump_path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("codec", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("byte_count", T.LongType()),
    T.StructField("columns", COLUMN_SPEC),
    T.StructField("written_at", T.TimestampNTZType()),
])

DUMP_LINES = T.StructType([
    T.StructField("dump_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STAGED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampNTZType()),
])

TARGET_TABLES = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SOURCE_CATALOG = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("table_type", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("table_rows", T.LongType()),
    T.StructField("data_length", T.LongType()),
    T.StructField("create_time", T.TimestampNTZType()),
    T.StructField("table_collation", T.StringType()),
])

DURATIONS = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("seconds_taken", T.LongType()),
    T.StructField("time_taken", T.StringType()),
])

LEDGER_SCHEMAS = {
    "event_log": EVENT_LOG,
    "table_status": STATUS,
    "status_patches": STATUS_PATCHES,
    "dump_manifests": DUMP_MANIFESTS,
    "dump_lines": DUMP_LINES,
    "staged_files": STAGED_FILES,
    "target_tables": TARGET_TABLES,
    "source_catalog": SOURCE_CATALOG,
}
