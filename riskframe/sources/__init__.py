from riskframe.sources.tables import (
    CREDIT_TABLES,
    SOURCE_TABLES,
    list_tables,
    read_csv_table,
    read_table,
    read_tables,
    write_csv,
    write_parquet,
)

__all__ = [
    "CREDIT_TABLES",
    "SOURCE_TABLES",
    "list_tables",
    "read_csv_table",
    "read_table",
    "read_tables",
    "write_csv",
    "write_parquet",
]
