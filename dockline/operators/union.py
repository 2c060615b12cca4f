"""Stacking station-record feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.schemas import RECORD_COLUMNS, STATION_RECORD


def union_feeds(feeds: list[DataFrame], columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """Union all of ``feeds`` aligned by column name; duplicates kept, no column added."""
    return reduce(DataFrame.unionByName, [f.select(*columns) for f in feeds])


def union_tagged(
    feeds: dict[str, DataFrame] | list[tuple[str | None, DataFrame]],
    columns: list[str] = RECORD_COLUMNS,
    feed_col: str = "feed",
) -> DataFrame:
    """Union all of ``feeds`` with a first ``feed`` column naming where each row came from.

    A feed given with a None name must already carry ``feed_col`` (for example a decoder
    output that kept its topic).
    """
    items = feeds.items() if isinstance(feeds, dict) else feeds
    parts = []
    for name, df in items:
        tag = F.col(feed_col) if name is None else F.lit(name)
        parts.append(df.select(tag.alias(feed_col), *columns))
    return reduce(DataFrame.unionByName, parts)


def conform(df: DataFrame, schema=STATION_RECORD) -> DataFrame:
    """``df`` bound by column name to ``schema``: columns reordered, types widened.

    Missing nullable columns become NULL; a column that cannot be cast safely fails the
    query, as does an extra column.
    """
    return df.to(schema)
