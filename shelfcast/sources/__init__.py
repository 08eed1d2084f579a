"""Reading the retail extracts and writing the job outputs."""

from shelfcast.sources.tables import (
    SCHEMAS,
    TABLES,
    extract_version,
    read_table,
)
from shelfcast.sources.csv_extracts import load_csv_extracts, read_csv_extract
from shelfcast.sources.outputs import (
    read_record,
    read_result,
    save_model,
    write_record,
    write_table,
)

__all__ = [
    "SCHEMAS",
    "TABLES",
    "extract_version",
    "load_csv_extracts",
    "read_csv_extract",
    "read_record",
    "read_result",
    "read_table",
    "save_model",
    "write_record",
    "write_table",
]
