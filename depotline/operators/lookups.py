"""Lookup enrichment: decoding codes into labels and attaching related rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_label(
    df: DataFrame,
    code: Column,
    lookup: DataFrame,
    label: str,
    value: str = "name",
    key: str = "id",
) -> DataFrame:
    """Left-join ``lookup`` on ``code == lookup.key`` and add ``lookup.value`` as ``label``.

    Unknown or NULL codes give NULL. Lookup keys are unique, so rows never multiply.
    """
    k = f"__{label}__key"
    side = lookup.select(F.col(key).alias(k), F.col(value).alias(label))
    return df.join(side, code == F.col(k), "left").drop(k)


def code_text(c: Column | str) -> Column:
    """A numeric code as decimal text, the form lookup ids are stored in."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")
