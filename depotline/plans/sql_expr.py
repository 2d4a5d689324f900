"""Building blocks of the reference SQL (DuckDB dialect) that restates each query's rules.

The reference SQL is written the plain way (OR joins, DISTINCT over window
values, per-character title-casing) so that comparing it with the Spark jobs
checks their rewrites.
"""

from __future__ import annotations

from depotline.functions.text import CARRIER_LABEL_FIXES, TITLE_CASE_PUNCTUATION, WHITESPACE_CLASS

LENIENT = "(_fivetran_deleted IS NULL OR NOT _fivetran_deleted)"
STRICT = "(_fivetran_deleted = false)"


def lenient(alias: str) -> str:
    return f"({alias}._fivetran_deleted IS NULL OR NOT {alias}._fivetran_deleted)"


def strict(alias: str) -> str:
    return f"({alias}._fivetran_deleted = false)"


def codes(list_name: str) -> str:
    return f"(SELECT id, name, parent_id FROM reference_codes WHERE list_name = '{list_name}')"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$', '', 'g')"


def title(x: str) -> str:
    low = f"lower({x})"
    boundary = f"^[{WHITESPACE_CLASS}{TITLE_CASE_PUNCTUATION}]$"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(generate_series(1, length({low})), "
        f"lambda p_: CASE WHEN p_ = 1 OR regexp_matches(substring({low}, p_ - 1, 1), '{boundary}') "
        f"THEN upper(substring({low}, p_, 1)) ELSE substring({low}, p_, 1) END), '') END)"
    )


def blank_to_null(x: str) -> str:
    return f"(CASE WHEN {strip(x)} <> '' THEN {x} END)"


def normalize_email(x: str) -> str:
    return f"nullif(lower({strip(x)}), '')"


def humanize(x: str) -> str:
    return title(f"replace({x}, '_', ' ')")


def carrier_label(x: str) -> str:
    out = humanize(strip(x))
    for old, new in CARRIER_LABEL_FIXES:
        out = f"replace({out}, '{old}', '{new}')"
    return out


def classify(x: str) -> str:
    return f"(CASE WHEN ends_with({x}, 'STO') THEN 'Store' WHEN ends_with({x}, 'CDC') THEN 'CDC' END)"


def tag_ids(x: str) -> str:
    return f"try(json_transform_strict(replace({x}, '\"', ''), '[\"VARCHAR\"]'))"


def after_marker(x: str) -> str:
    mark = "chr(10) || 'Order ID: '"
    return (
        f"(CASE WHEN strpos({x}, {mark}) > 0 THEN "
        f"split_part(substring({x}, strpos({x}, {mark}) + 11), chr(10), 1) END)"
    )


def part(x: str, index: int) -> str:
    return f"string_split({x}, '___')[{index + 1}]"


def item_in(value: str, unit: str) -> str:
    return f"(CASE WHEN {value} <> 0 AND lower({unit}) = 'in' THEN {value} END)"


def package_in(value: str, unit: str, wanted: str) -> str:
    return f"(CASE WHEN lower({strip(unit)}) = '{wanted}' THEN {value} END)"


def weight_lb(w: str, u: str) -> str:
    return (
        f"(CASE WHEN {w} IS NULL OR {w} = 0 THEN NULL WHEN lower({u}) = 'lb' THEN {w} "
        f"WHEN lower({u}) = 'kg' THEN {w} * 2.20462::DOUBLE WHEN lower({u}) = 'g' THEN {w} * 1000 * 2.20462::DOUBLE END)"
    )


def weight_kg(w: str, u: str) -> str:
    return (
        f"(CASE WHEN {w} IS NULL OR {w} = 0 THEN NULL WHEN lower({u}) = 'lb' THEN {w} / 2.20462::DOUBLE "
        f"WHEN lower({u}) = 'kg' THEN {w} WHEN lower({u}) = 'g' THEN {w} * 1000 END)"
    )


def since(column: str, as_of: str = "2025-01-01") -> str:
    return f"(CAST(timezone('UTC', {column}) AS DATE) >= DATE '{as_of}' - INTERVAL 1 DAY)"


def utc(column: str) -> str:
    """A TIMESTAMPTZ column as a UTC wall-clock TIMESTAMP."""
    return f"timezone('UTC', {column})"


def province_joins(country: str, province: str, alias: str = "r") -> str:
    """LEFT JOINs resolving (country, province) text; exposes {alias}_iso, _pname, _ciso, _cname."""
    return f"""
    LEFT JOIN (SELECT DISTINCT k, cid FROM (
        SELECT lower(id) AS k, id AS cid FROM reference_codes WHERE list_name = 'countries'
        UNION ALL SELECT lower(name), id FROM reference_codes WHERE list_name = 'countries') WHERE k IS NOT NULL
    ) {alias}_ck ON lower({strip(country)}) = {alias}_ck.k
    LEFT JOIN {codes('province_aliases')} {alias}_al
        ON {alias}_al.parent_id = {alias}_ck.cid AND {alias}_al.id = lower({strip(province)})
    LEFT JOIN {codes('provinces')} {alias}_pv ON {alias}_pv.id = {alias}_al.name
    LEFT JOIN {codes('countries')} {alias}_cn ON {alias}_cn.id = {alias}_pv.parent_id
    """
