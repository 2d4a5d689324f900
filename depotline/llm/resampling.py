"""Importance resampling: draw the documents whose word runs look most like a target text collection.

Runs of one to three words fall into buckets by the CRC-32 of their bytes. A
document weighs the more, the more frequent its buckets are in the target than in
the documents. Gumbel noise on the weights turns the highest scores into a
weighted draw without replacement.

No run of words is ever put together. Each stretch of text is scanned once, and
the running CRC is kept at every word. Two of these give the CRC of whatever
stands between them: the earlier one, shifted over the bytes that follow it,
cancels out of the later one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.llm.decontamination import words_of
from depotline.session import fresh_path

BUCKETS = 10_000
LONGEST_RUN = 3
# Text that is scanned as one stretch; a longer document is a stretch of its own.
STRETCH_BYTES = 1_000_000

# Shift tables take six bits of a length at a time: level i moves a CRC over up to 63 * 64**i bytes.
_LEVEL_BITS = 6
_POLYNOMIAL = 0xEDB88320


def _after_zero_byte(crcs: np.ndarray) -> np.ndarray:
    for _ in range(8):
        crcs = crcs >> 1 ^ np.where(crcs & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    return crcs


def _look_up(table: np.ndarray, digits: np.ndarray | int, crcs: np.ndarray) -> np.ndarray:
    first, second, third, fourth = (crcs >> bits & 255 for bits in (0, 8, 16, 24))
    return table[digits, 0, first] ^ table[digits, 1, second] ^ table[digits, 2, third] ^ table[digits, 3, fourth]


def _shift_tables(levels: int) -> np.ndarray:
    """[level, digit, byte of the CRC, value of that byte]: what the byte turns into; a CRC's bytes are shifted alone."""
    digits = 1 << _LEVEL_BITS
    tables = np.empty((levels, digits, 4, 256), dtype=np.uint32)
    unmoved = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    one_more = _after_zero_byte
    for table in tables:
        table[0] = unmoved
        for digit in range(1, digits):
            table[digit] = one_more(table[digit - 1])
        one_more = partial(_look_up, one_more(table[-1])[None], 0)
    return tables


_SHIFTS = _shift_tables(6)


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC adds to the CRC of a text in which ``lengths`` more bytes follow."""
    for table in _SHIFTS:
        crcs = _look_up(table, lengths & (1 << _LEVEL_BITS) - 1, crcs)
        lengths = lengths >> _LEVEL_BITS
        if not lengths.any():
            break
    return crcs


def run_crcs(words: list[bytes], longest: int = LONGEST_RUN) -> list[np.ndarray]:
    """For each length up to ``longest``, the CRC-32 of every run of so many words, joined by single spaces."""
    ends = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), dtype=np.uint32, count=len(words) + 1)
    at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)])
    starts = shift(ends, np.ones(len(ends), dtype=np.int64)) ^ np.uint32(crc32(b" "))
    return [ends[n:] ^ shift(starts[:-n], at[n:] - at[:-n] - 1) for n in range(1, longest + 1)]


def _stretches(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or b"")
        if size > STRETCH_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _scan(texts: list[bytes | None]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and for each run length the buckets of all runs beside whether a run stays within one text."""
    words = [words_of(text) for text in texts]
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    joined = [word for found in words for word in found]
    room = np.repeat(np.cumsum(counts), counts) - np.arange(len(joined))  # words from here to the end of the text
    return counts, [(crcs % BUCKETS, room[: len(crcs)] > n) for n, crcs in enumerate(run_crcs(joined))]


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for texts in _stretches(batch["text"].to_pylist()):
            for buckets, whole in _scan(texts)[1]:
                total += np.bincount(buckets[whole], minlength=BUCKETS)
    found = np.nonzero(total)[0]
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "runs"])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many word runs of all texts of ``docs`` (text) fall into each bucket."""
    text = docs.select(F.col("text").cast("binary").alias("text"))
    counted = text.mapInArrow(_count_buckets, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    total = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, runs in counted.collect():  # one row per bucket
        total[bucket] = runs
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the documents, one run added to each bucket."""
    of_documents, of_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * of_documents / ((s + 1.0) * of_target) for s, t in zip(documents.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def _weigh(text: Column, gains: np.ndarray) -> Column:
    """(n_words, n_features, weight) of each text."""

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        found = []
        for stretch in _stretches(texts.to_pylist()):
            counts, runs = _scan(stretch)
            at_word = np.zeros(counts.sum() + 1, dtype=np.int64)
            for buckets, whole in runs:
                at_word[1 : len(buckets) + 1] += np.where(whole, gains[buckets], 0)
            until = np.cumsum(at_word)
            ends = np.cumsum(counts)
            features = sum(np.maximum(counts - n, 0) for n in range(LONGEST_RUN))
            found.append(np.stack([counts, features, until[ends] - until[ends - counts]]))
        columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
        return pa.StructArray.from_arrays([pa.array(column) for column in columns], ["n_words", "n_features", "weight"])

    return weigh(text.cast("binary"))


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on nothing but the id and ``seed``; rows without an id share theirs."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 2.0**32))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank, n_words) for every row of ``docs`` (doc_id, text).

    Of the documents with ``min_words`` or more, ``percent`` per cent are drawn,
    rounded down: those with the highest scores, ties going to smaller ids and
    rows without an id last. ``rank`` numbers them from 1 and is NULL for all
    others. NULL texts have no words. Rows that share an id are documents of
    their own. ``target`` (text) may be empty; every bucket then has the same share in it.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", _weigh(F.col("text"), gains).alias("_of")).select("doc_id", "_of.*")
    path = fresh_path(spark, "weights")
    weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).write.parquet(path)
    scored = spark.read.schema("doc_id long, n_words long, n_features long, weight long, score long").parquet(path)

    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = _ranked(scored.where(eligible)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def _ranked(scored: DataFrame) -> DataFrame:
    """Number all rows by score without a task that sees them all: ranges are sorted apart, then moved up by those before."""
    spark = scored.sparkSession
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    path = fresh_path(spark, "ranked")
    # The id holds the range's number above 33 bits and the row's place in the range below.
    scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.schema(f"{_ddl(scored)}, _at long").parquet(path).withColumn("_range", F.shiftright("_at", 33))
    sizes = placed.groupBy("_range").count()
    before = sizes.select("_range", (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(before, "_range").select(*scored.columns, (F.col("_before") + place + 1).alias("rank"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
