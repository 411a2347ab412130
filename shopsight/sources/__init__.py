"""Sources and sinks: landed tables, topics, and stored tables with keyed merge."""

from shopsight.sources.storage import (insert_if_absent, keyed_merge, keyed_upsert, read_stored,
                                       scan_day, table_exists)
from shopsight.sources.tables import read_table, table_path, unique_messages

__all__ = ["insert_if_absent", "keyed_merge", "keyed_upsert", "read_stored",
           "read_table", "scan_day", "table_exists", "table_path", "unique_messages",
           ]
