"""Readers of the input tables and the bar store, and the store writers."""

from pricebars.sources.store import (
    overwrite_portfolios,
    read_store,
    rewrite_store,
    write_store,
)
from pricebars.sources.tables import (
    read_bars,
    read_portfolios,
    read_responses,
    read_universe,
    read_universe_csv,
    table_path,
)
from pricebars.sources.workspace import checkpoint_root, new_work_dir, stage

__all__ = [
    "checkpoint_root",
    "new_work_dir",
    "overwrite_portfolios",
    "read_bars",
    "read_portfolios",
    "read_responses",
    "read_store",
    "read_universe",
    "read_universe_csv",
    "rewrite_store",
    "stage",
    "table_path",
    "write_store",
]
