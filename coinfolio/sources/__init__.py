"""Readers for the ledger tables and writers for report tables."""

from .sinks import (
    cut_lineage,
    drop_session_table,
    committed_folders,
    new_run_id,
    new_work_dir,
    read_latest,
    session_table,
    shared_dir,
    write_table,
)
from .tables import (
    MEMBERS_SCHEMA,
    PRICES_SCHEMA,
    SCHEMAS,
    TRADES_SCHEMA,
    Ledger,
    SchemaMismatch,
    check_schema,
    load_ledger,
    read_members,
    read_prices,
    read_table,
    read_trades,
    table_path,
)

__all__ = [
    "MEMBERS_SCHEMA", "PRICES_SCHEMA", "SCHEMAS", "TRADES_SCHEMA", "Ledger", "SchemaMismatch",
    "check_schema", "cut_lineage", "drop_session_table", "committed_folders", "new_run_id", "load_ledger", "new_work_dir", "read_members", "read_prices",
    "read_latest", "read_table", "read_trades", "session_table", "shared_dir", "table_path", "write_table",
]
