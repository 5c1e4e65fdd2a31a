"""Declared schemas of the stored tables and a reader that applies them.

Reading with a declared schema avoids a schema-inference pass over the data
and makes a changed file layout fail loudly instead of silently retyping
columns. Every table is one Parquet dataset named ``<name>.parquet`` under a
base folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "located_events": (
        "record_id BIGINT, source_file STRING, x INT, y INT, vkpv STRING, municipality STRING, "
        "place_text STRING, event_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "point_csv_lines": "file_name STRING, line_no INT, line STRING",
    "xy_csv_lines": "file_name STRING, line_no INT, line STRING",
    "gps_reports": (
        "report_id BIGINT, device STRING, lat DOUBLE, lon DOUBLE, label STRING, reported_at TIMESTAMP_NTZ"
    ),
    "tile_requests": "request_id BIGINT, tile STRING, anchor STRING, requested_at TIMESTAMP_NTZ",
    "centre_sets": (
        "run_id BIGINT, run_kind STRING, k INT, cluster INT, x DOUBLE, y DOUBLE, day INT, "
        "created_at TIMESTAMP_NTZ"
    ),
    "municipalities": "code STRING, name STRING, name_sv STRING, centre_x INT, centre_y INT",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``base_dir`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
