"""Latest record per key.

Re-delivered feeds carry several versions of a record. Picking the newest one is an aggregate, not a
window: ``max_by(record, ordering)`` combines map-side, so a key that holds a large share of all rows is
reduced inside each input partition before anything is shuffled, and the shuffle carries one row per key
and partition. A ``row_number`` window would instead send every version of a hot key to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame, key: str | list[str], order: list[Column | str], keep: list[Column | str] | None = None
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple (compared left to right).

    Rows tied on the whole ordering must be identical copies, as the feeds promise for their ordering
    columns; which copy wins is then irrelevant. Returns the input's columns, or the key and the ``keep``
    columns. Those are computed before rows are compared, so nothing else is read or shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = keep or [c for c in df.columns if c not in keys]
    rows = df.select(*keys, F.struct(*kept).alias("_kept"), F.struct(*order).alias("_order"))
    latest = rows.groupBy(*keys).agg(F.max_by("_kept", "_order").alias("_latest")).select(*keys, "_latest.*")
    return latest if keep else latest.select(*df.columns)
