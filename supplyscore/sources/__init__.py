"""Sources and sinks: stored tables, assessment feeds and evidence files."""

from supplyscore.sources.store import (
    Store,
    load_store,
    read_evidence,
    read_feed_table,
    read_table,
    table_path,
)

__all__ = ["Store", "load_store", "read_evidence", "read_feed_table", "read_table", "table_path"]
