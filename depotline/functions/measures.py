"""Unit handling for item and package measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotline.functions.text import col_of, strip_ws

# Pounds per kilogram, as the marts use it.
LB_PER_KG = 2.20462
# Grams are multiplied by this factor before the kilogram rules apply (the established rule).
GRAM_FACTOR = 1000


def item_weights(value: Column | str, unit: Column | str) -> tuple[Column, Column]:
    """(weight_lb, weight_kg) of an item weight given in ``lb``, ``kg`` or ``g``.

    The unit is lower-cased but not trimmed. A NULL or zero weight, or any other
    unit, gives NULL for both.
    """
    w = col_of(value)
    u = F.lower(col_of(unit))
    known = w.isNotNull() & (w != F.lit(0.0))
    factor = F.lit(LB_PER_KG)
    grams = w * F.lit(GRAM_FACTOR)
    lb = (
        F.when(known & (u == "lb"), w)
        .when(known & (u == "kg"), w * factor)
        .when(known & (u == "g"), grams * factor)
    )
    kg = (
        F.when(known & (u == "lb"), F.try_divide(w, factor))
        .when(known & (u == "kg"), w)
        .when(known & (u == "g"), grams)
    )
    return lb, kg


def item_measure_in(value: Column | str, unit: Column | str, wanted: str) -> Column:
    """The value when non-zero and its lower-cased, untrimmed unit equals ``wanted``."""
    v = col_of(value)
    return F.when((v != F.lit(0.0)) & (F.lower(col_of(unit)) == F.lit(wanted)), v)


def package_measure_in(value: Column | str, unit: Column | str, wanted: str) -> Column:
    """The value (zero kept) when its stripped, lower-cased unit equals ``wanted``."""
    return F.when(F.lower(strip_ws(unit)) == F.lit(wanted), col_of(value))
