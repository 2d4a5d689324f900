"""Jobs over the text tables of a data folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm import byte_bpe, embeddings, html_text, language_id, lm_scoring, quality, resampling, sharding, simhash, token_files
from depotline.llm.decontamination import find_contamination
from depotline.llm.exact_dedup import exact_duplicates
from depotline.llm.vocabulary import BYTE_BPE_JSON, MULTILINGUAL_RANKS, read_ranks, tokenizer_file
from depotline.session import fresh_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SHARDS = [f"shard-{number:03d}" for number in range(64)]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{data_dir}/documents.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("item_id long, text string").parquet(f"{data_dir}/benchmark.parquet")


def multilingual_ranks() -> dict[bytes, int]:
    return read_ranks(tokenizer_file(MULTILINGUAL_RANKS))


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` equal parts by its id; documents without an id don't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is good, from its text, its source and the source's language section."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    labels = spark.read.schema("doc_id long, quality long, toxic long").parquet(f"{data_dir}/labels.parquet")
    return quality.score_quality(docs, labels)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a subword model of the documents that aren't held out."""
    docs = documents(spark, data_dir).withColumn("held_out", in_fold(7, 2))
    return lm_scoring.score_documents(docs, multilingual_ranks())


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.schema("page_id long, url string, html string").parquet(f"{data_dir}/pages.parquet")
    text = html_text.main_text(pages, F.col("html"), html_text.learn_from_pages(pages))
    return pages.withColumn("text", text).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def site_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page of many sites, whatever their layouts; NULL where a page wasn't fetched."""
    pages = spark.read.schema("page_id long, url string, html string").parquet(f"{data_dir}/site_pages.parquet")
    text = html_text.main_text(pages, F.col("html"), html_text.learn_from_pages(pages))
    return pages.select("page_id", F.when(F.col("html").isNotNull(), text).alias("text"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that aren't held out."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", in_fold(5, 0).alias("held_out"))
    models = language_id.learn_languages(docs.where("not held_out"), multilingual_ranks())
    return language_id.with_language(docs, models).select("doc_id", "held_out", "lang_pred", "score")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each document's text."""
    return exact_duplicates(documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.with_shard(documents(spark, data_dir).select("doc_id"), "doc_id", SHARDS)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 4-word shingles are linked by at most 4 bits."""
    return simhash.near_duplicate_groups(documents(spark, data_dir), shingle_words=4, max_bits=4)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return token_digests(documents(spark, data_dir).select("doc_id", "text"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by n_tokens, ids_sha256 and decoded_sha256."""
    found = docs.withColumn("_found", byte_bpe.encode_and_decode(docs.sparkSession, F.col("text"), multilingual_ranks())).drop("text")
    digests = {
        "n_tokens": (F.octet_length("_found.ids") / 4).cast("long"),
        "ids_sha256": F.sha2("_found.ids", 256),
        "decoded_sha256": F.sha2("_found.decoded", 256),
    }
    return found.withColumns(digests).drop("_found")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as a token table in the shared folder and digest what is read back from it."""
    path = fresh_path(spark, "tokens")
    with open(tokenizer_file(BYTE_BPE_JSON), encoding="utf-8") as definition:
        token_files.write_token_files(documents(spark, data_dir), path, definition.read(), end_id=2)
    rows = token_files.read_token_files(spark, path)
    return rows.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in a 10-word window of a benchmark item."""
    found = find_contamination(documents(spark, data_dir).select("doc_id", "text"), benchmark(spark, data_dir), width=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "longest_match",
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the 5 % of the documents of 20 words or more that resemble the benchmark most."""
    return resampling.resample(documents(spark, data_dir).select("doc_id", "text"), benchmark(spark, data_dir))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are linked by a cosine of 0.98 or more."""
    vectors = spark.read.schema("vec_id long, embedding array<float>, label int").parquet(f"{data_dir}/embeddings.parquet")
    return embeddings.near_duplicate_vectors(vectors, min_cosine=0.98)
