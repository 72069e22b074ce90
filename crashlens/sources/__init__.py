"""Sources and sinks: raw tables in, CSV exports out."""

from crashlens.sources.readers import (
    load_code_labels,
    load_raw_tables,
    read_text_table,
    scan_accidents,
    scan_locations,
    scan_persons,
    scan_results,
    scan_vehicles,
    table_path,
)
from crashlens.sources.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema

__all__ = [
    "RAW_COLUMNS", "RAW_TABLES", "load_code_labels", "load_raw_tables", "raw_schema",
    "read_text_table", "scan_accidents", "scan_locations", "scan_persons", "scan_results",
    "scan_vehicles",
    "table_path",
]
