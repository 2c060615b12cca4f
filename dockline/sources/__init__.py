"""Sources: the feed tables, mart CSV text, message streams and the feed fetcher."""

from dockline.sources.tables import read_table

__all__ = ["read_table"]
