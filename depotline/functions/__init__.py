"""Column expressions: text cleaning, measures and times."""

from depotline.functions.measures import item_measure_in, item_weights, package_measure_in
from depotline.functions.text import (
    blank_to_null,
    carrier_service_label,
    classify_location,
    humanize_code,
    normalize_email,
    split_part,
    strip_ws,
    tag_id_text,
    text_after_marker,
    title_case,
)
from depotline.functions.times import created_since, month_of, synced_since, utc_instant

__all__ = [
    "blank_to_null",
    "carrier_service_label",
    "classify_location",
    "created_since",
    "humanize_code",
    "item_measure_in",
    "item_weights",
    "month_of",
    "normalize_email",
    "package_measure_in",
    "split_part",
    "strip_ws",
    "synced_since",
    "tag_id_text",
    "text_after_marker",
    "title_case",
    "utc_instant",
]
