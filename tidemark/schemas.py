"""Declared schemas.  Every table is read with one of these, never inferred."""

from pyspark.sql import types as T

SHARE_ROOTS = T.StructType([
    T.StructField("root", T.StringType(), False),
    T.StructField("sync_mode", T.StringType(), False),
    T.StructField("description", T.StringType(), True),
])

SNAPSHOT_MARKERS = T.StructType([
    T.StructField("snapshot_id", T.LongType(), False),
    T.StructField("root", T.StringType(), False),
    T.StructField("run_ts", T.TimestampNTZType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), False),
])

DIR_ENTRIES = T.StructType([
    T.StructField("snapshot_id", T.LongType(), False),
    T.StructField("root", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("is_file", T.BooleanType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("mtime", T.TimestampNTZType(), True),
])

IMAGE_CATALOG = T.StructType([
    T.StructField("root", T.StringType(), False),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("ext", T.StringType(), True),
    T.StructField("updated_at", T.TimestampNTZType(), True),
])

TOUCH_CATALOG = T.StructType([
    T.StructField("root", T.StringType(), False),
    T.StructField("stem", T.StringType(), False),
    T.StructField("ext", T.StringType(), True),
    T.StructField("updated_at", T.TimestampNTZType(), False),
])

# A scanned directory: one row per direct child of a root.
LISTING = T.StructType([
    T.StructField("root", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("is_file", T.BooleanType(), False),
    T.StructField("mtime", T.TimestampNTZType(), True),
])

PURGE_OUTCOMES = T.StructType([
    T.StructField("root", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("error", T.StringType(), True),
])

TABLES = {
    "share_roots": SHARE_ROOTS,
    "snapshot_markers": SNAPSHOT_MARKERS,
    "dir_entries": DIR_ENTRIES,
    "image_catalog": IMAGE_CATALOG,
    "touch_catalog": TOUCH_CATALOG,
}
