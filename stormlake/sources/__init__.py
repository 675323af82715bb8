"""Readers and writers at the edges of the pipeline."""

from stormlake.sources.feed import landed_rows, read_landing_csv, read_feed
from stormlake.sources.bronze import (
    read_bronze, append_bronze, append_quarantine, bronze_layer,
)
from stormlake.sources.tables import (
    conform, overwrite_table, read_table, write_layer, read_layer,
)

__all__ = [
    "landed_rows", "read_landing_csv", "read_feed",
    "read_bronze", "append_bronze", "append_quarantine", "bronze_layer",
    "conform", "overwrite_table", "read_table", "write_layer", "read_layer",
]
