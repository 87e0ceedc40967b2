"""Readers for the landed sales feed, the menu file and the serving table."""

from tillroll.sources.feed import FEED_SCHEMA, read_feed, read_sales_stream
from tillroll.sources.menu import read_catalog, read_menu_lines
from tillroll.sources.store import STORE_SCHEMA, read_opening_totals, read_store

__all__ = [
    "FEED_SCHEMA",
    "STORE_SCHEMA",
    "read_catalog",
    "read_feed",
    "read_menu_lines",
    "read_opening_totals",
    "read_sales_stream",
    "read_store",
]
