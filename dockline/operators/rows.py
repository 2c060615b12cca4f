"""Row selection that stays above an expensive projection.

The optimizer pushes a filter below the projection that computes the columns it tests,
substituting the projection's expressions into the condition. For a condition on a parsed
JSON column that means parsing every message again inside the filter. Keeping the rows
through a generator instead leaves the condition where it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` for which ``condition`` is true, evaluated on ``df``'s output."""
    kept = F.explode(F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns]))))
    return df.select(kept.alias("_kept")).select("_kept.*")
