"""Address cleaning: province and country resolution and case normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.text import WHITESPACE_CLASS, classify_location, strip_ws, title_case
from depotline.sources.tables import SourceTables, open_sources


def _country_keys(src: SourceTables) -> DataFrame:
    """Each country once under its lower-cased id and once under its lower-cased name (once when equal)."""
    return src.codes("countries").select(
        F.explode(F.array_distinct(F.array(F.lower(F.col("id")), F.lower(F.col("name"))))).alias("__ckey"),
        F.col("id").alias("__cid"),
    ).where(F.col("__ckey").isNotNull())


def resolve_province(df: DataFrame, src: SourceTables, country: Column, province: Column, prefix: str = "") -> DataFrame:
    """Add ``province_iso``, ``province_name``, ``country_iso`` and ``country_name`` (with ``prefix``).

    The country text resolves to the ``countries`` row whose id or name equals it
    after stripping white space, ignoring case. The province text resolves to the
    ``province_aliases`` row of that country whose id equals it stripped and
    lower-cased; the alias's name is the province ISO code. The code's
    ``provinces`` row gives the province name and its parent country code, whose
    ``countries`` row gives the country name. Unresolved parts are NULL. Every
    lookup is a small broadcast list, so rows stay where they are.
    """
    country_keys = _country_keys(src)
    aliases = src.codes("province_aliases").select(
        F.col("id").alias("__akey"), F.col("parent_id").alias("__acountry"), F.col("name").alias("__aiso")
    )
    provinces = src.codes("provinces").select(
        F.col("id").alias("__piso"), F.col("name").alias("__pname"), F.col("parent_id").alias("__pcountry")
    )
    names = src.codes("countries").select(F.col("id").alias("__nid"), F.col("name").alias("__nname"))

    out = df.withColumn("__ctext", F.lower(strip_ws(country))).withColumn("__ptext", F.lower(strip_ws(province)))
    out = out.join(country_keys, F.col("__ctext") == F.col("__ckey"), "left")
    out = out.join(
        aliases,
        (F.col("__cid") == F.col("__acountry")) & (F.col("__ptext") == F.col("__akey")),
        "left",
    )
    out = out.join(provinces, F.col("__aiso") == F.col("__piso"), "left")
    out = out.join(names, F.col("__pcountry") == F.col("__nid"), "left")
    return out.select(
        *[c for c in df.columns],
        F.col("__aiso").alias(prefix + "province_iso"),
        F.col("__pname").alias(prefix + "province_name"),
        F.col("__pcountry").alias(prefix + "country_iso"),
        F.col("__nname").alias(prefix + "country_name"),
    )


def province_resolution(src: SourceTables) -> DataFrame:
    """Province and country ISO codes and names of every address row."""
    a = src.addresses.select("id", "country", "province")
    out = resolve_province(a, src, F.col("country"), F.col("province"))
    return out.select("id", "province_iso", "province_name", "country_iso", "country_name")


def address_province_from_postal_code(src: SourceTables) -> DataFrame:
    """The likely province of addresses that name their country but no known province.

    It is the most frequent province among addresses of the same country whose
    postal code begins like this one; the longest beginning that any of them
    shares counts. Known codes are counted per beginning once, and each distinct
    open code is looked up once, so neither a large town nor a common code is gathered.
    """
    code = F.regexp_replace(F.upper("postal_code"), f"[{WHITESPACE_CLASS}]+", "")
    a = src.addresses.select("id", "country", "province", code.alias("code"))
    a = resolve_province(a, src, F.col("country"), F.col("province")).withColumn("__ctext", F.lower(strip_ws("country")))
    a = a.join(_country_keys(src), F.col("__ctext") == F.col("__ckey"), "left").select("id", "code", "province_iso", F.col("__cid").alias("of"))

    beginnings = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("code")), lambda size: F.substring("code", F.lit(1), size))).alias("prefix")
    coded = F.col("code") != ""
    counts = a.where(coded & F.col("province_iso").isNotNull()).groupBy("of", "code", "province_iso").count()
    counts = counts.select("of", "province_iso", "count", beginnings).groupBy("of", "prefix", "province_iso").agg(F.sum("count").alias("n"))
    # The smallest of (-n, code): the most frequent province, ties in text order.
    known = counts.groupBy("of", "prefix").agg(F.sum("n").alias("known"), F.min(F.struct((-F.col("n")).alias("less"), "province_iso")).alias("best"))

    missing = a.where(F.col("province_iso").isNull() & F.col("of").isNotNull()).select("id", "of", "code")
    codes = missing.where(coded).select("of", "code").distinct().select("of", "code", beginnings).join(known, ["of", "prefix"])
    found = codes.groupBy("of", "code").agg(F.max(F.struct(F.char_length("prefix").alias("size"), "prefix", "known", "best")).alias("hit"))
    return missing.join(found, ["of", "code"], "left").select(
        "id",
        F.col("hit.prefix").alias("postal_prefix"),
        F.coalesce("hit.known", F.lit(0)).cast("long").alias("known_addresses"),
        F.col("hit.best.province_iso").alias("province_iso"),
        (-F.col("hit.best.less") / F.col("hit.known")).alias("share"),
    )


def address_title_case(src: SourceTables) -> DataFrame:
    """City, province and country title-cased and postal code upper-cased, for every address row."""
    a = src.addresses
    return a.select(
        "id",
        title_case("city").alias("city"),
        title_case("province").alias("province"),
        title_case("country").alias("country"),
        F.upper("postal_code").alias("postal_code"),
    )


def location_type_classify(src: SourceTables) -> DataFrame:
    """Location names classified by suffix into Store or CDC."""
    names = src.addresses.select("external_id").where(F.col("external_id").isNotNull()).distinct()
    return names.select("external_id", classify_location("external_id").alias("location_type"))


def province_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_resolution(open_sources(spark, data_dir))


def address_province_from_postal_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_province_from_postal_code(open_sources(spark, data_dir))


def address_title_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_title_case(open_sources(spark, data_dir))


def location_type_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_type_classify(open_sources(spark, data_dir))
