"""Row liveness: replication tombstones and application soft deletes.

Two tombstone rules exist because the tables treat a NULL tombstone differently:
the *strict* rule treats it as dead, the *lenient* rule as live. Both are
written as plain comparisons so that they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOMBSTONE = "_fivetran_deleted"


def strictly_live(flag: str = TOMBSTONE) -> Column:
    """Tombstone is false; NULL counts as dead."""
    return F.col(flag) == F.lit(False)


def leniently_live(flag: str = TOMBSTONE) -> Column:
    """Tombstone is false or NULL."""
    return F.col(flag).isNull() | (F.col(flag) == F.lit(False))


def not_soft_deleted(column: str = "deleted_at") -> Column:
    return F.col(column).isNull()


def live_strict(df: DataFrame, flag: str = TOMBSTONE) -> DataFrame:
    return df.where(strictly_live(flag))


def live_lenient(df: DataFrame, flag: str = TOMBSTONE) -> DataFrame:
    return df.where(leniently_live(flag))


def live_business(df: DataFrame, null_columns: tuple[str, ...] = ("deleted_at",), false_columns: tuple[str, ...] = ()) -> DataFrame:
    """Leniently live rows whose soft-delete columns are NULL and whose removal flags are false.

    A NULL removal flag drops the row.
    """
    cond = leniently_live()
    for c in null_columns:
        cond = cond & F.col(c).isNull()
    for c in false_columns:
        cond = cond & (F.col(c) == F.lit(False))
    return df.where(cond)


def dead_keys(df: DataFrame, key: str = "id", soft_delete: str | None = None) -> DataFrame:
    """Keys whose source row is tombstoned (or soft-deleted, when ``soft_delete`` is named)."""
    cond = F.col(TOMBSTONE) == F.lit(True)
    if soft_delete is not None:
        cond = cond | F.col(soft_delete).isNotNull()
    return df.where(cond).select(key)
