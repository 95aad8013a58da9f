"""Sources (Parquet extracts, JDBC) and sinks (run-dated stored tables)."""

from monthcast.sources.schemas import SCHEMAS
from monthcast.sources.sinks import read_run_table, run_path, write_run_table
from monthcast.sources.storage import scratch_dir, shared_dir, store_root
from monthcast.sources.tables import JdbcTables, TableSource, Tables, open_tables, read_jdbc, read_table, table_path

__all__ = [
    "JdbcTables",
    "SCHEMAS",
    "TableSource",
    "Tables",
    "open_tables",
    "read_jdbc",
    "read_run_table",
    "read_table",
    "run_path",
    "scratch_dir",
    "shared_dir",
    "store_root",
    "table_path",
    "write_run_table",
]
