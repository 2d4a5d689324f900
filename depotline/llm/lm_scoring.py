"""Corpus-trained language-model scores: subword-lattice likelihood beside a word-count baseline.

A text is its ASCII-lower-cased words followed by one end token. The model gives
every piece of an existing vocabulary a probability and scores a text by the sum
over all ways of cutting its words into pieces. A word seen in training counts as
one more piece, weighted against the others by how often training met new words.
The baseline is an add-one unigram model over whole words.

The corpus is read once: documents are stored as word numbers in blocks of
bounded size, each with its own word list. Counts and probabilities are then
worked out once per distinct word of the corpus and sent back to the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.lattice import PieceLattice
from depotline.llm.vocabulary import SPLIT_PATTERN, word_pieces
from depotline.session import fresh_path

# A block of documents is closed beyond this many tokens or distinct words.
BLOCK_TOKENS = 3_000_000
BLOCK_WORDS = 400_000

# The end of a text; no word is empty, so it can't be mistaken for one.
_END = b""
_BLOCKS = "block string, doc_id long, held_out boolean, tokens binary, word binary, number int, trained long"


def score_documents(docs: DataFrame, ranks: dict[bytes, int], smoothing: float = 0.1) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, held_out); a NULL text is empty.

    Everything is learned from the rows whose ``held_out`` is false or NULL. Per
    row: doc_id, held_out, n_tokens (with the end), n_known (tokens seen in
    training), train_tokens, base_score and score (log10 probabilities).
    Repeated rows are scored each. Without training rows the pieces are equally
    likely.
    """
    spark = docs.sparkSession
    blocks_path = fresh_path(spark, "word-blocks")
    columns = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    columns.mapInArrow(_number_words, _BLOCKS).write.option("compression", "zstd").parquet(blocks_path)
    blocks = spark.read.schema(_BLOCKS).parquet(blocks_path)

    path = fresh_path(spark, "word-counts")
    words = blocks.where("word is not null").groupBy("word").agg(F.sum("trained").alias("trained"))
    words.write.option("compression", "zstd").parquet(path)
    words = spark.read.schema("word binary, trained long").parquet(path)
    size = words.agg(F.sum("trained"), F.count_if(F.col("trained") > 0)).first()
    train_tokens, train_words = size[0] or 0, size[1]

    scored = _score_words(words, train_tokens, train_words, ranks, smoothing)
    back = blocks.where("word is not null").select("block", "number", "word").join(scored, "word").drop("word")
    texts = spark.read.schema(_BLOCKS).parquet(blocks_path).where("word is null").select("block", "doc_id", "held_out", "tokens")

    def add_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        number = words["number"].to_numpy()
        trained, score = np.zeros(len(number), dtype=np.int64), np.zeros(len(number))
        trained[number], score[number] = words["trained"].to_numpy(), words["score"].to_numpy()
        base = np.log10((trained + 1) / (train_tokens + train_words + 1))
        rows = [np.frombuffer(tokens, dtype=np.int32) for tokens in texts["tokens"].to_pylist()]
        added = {
            "n_tokens": pa.array(map(len, rows), pa.int64()),
            "n_known": pa.array([int(np.count_nonzero(trained[row])) for row in rows], pa.int64()),
            "train_tokens": pa.array([train_tokens] * len(rows), pa.int64()),
            "base_score": pa.array([float(base[row].sum()) for row in rows], pa.float64()),
            "score": pa.array([float(score[row].sum()) for row in rows], pa.float64()),
        }
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"], **added})

    return texts.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(
        add_up,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents (``tokens`` set) and of words (``word`` set), block by block."""
    task, block = TaskContext.get().partitionId(), 0
    numbers, trained, tokens = _Numbers(), np.zeros(0, dtype=np.int64), 0
    for batch in batches:
        rows = []
        for text, held_out in zip(batch["text"].to_pylist(), batch["held_out"].to_pylist(), strict=True):
            words = (text or b"").lower().split()
            row = np.fromiter(map(numbers.__getitem__, [*words, _END]), dtype=np.int32, count=len(words) + 1)
            rows.append(row.tobytes())
            tokens += len(row)
            if not held_out:
                if len(numbers) > len(trained):
                    trained = np.concatenate([trained, np.zeros(len(numbers), dtype=np.int64)])
                np.add.at(trained, row, 1)
        yield _block_rows(f"{task}-{block}", len(rows), doc_id=batch["doc_id"], held_out=batch["held_out"], tokens=pa.array(rows, pa.binary()))
        if tokens > BLOCK_TOKENS or len(numbers) > BLOCK_WORDS:
            yield from _word_rows(f"{task}-{block}", numbers, trained)
            numbers, trained, tokens, block = _Numbers(), trained[:0], 0, block + 1
    yield from _word_rows(f"{task}-{block}", numbers, trained)


def _word_rows(block: str, numbers: dict[bytes, int], trained: np.ndarray) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(numbers), dtype=np.int64)
    counts[: len(trained)] = trained[: len(numbers)]
    yield _block_rows(block, len(numbers), word=pa.array(numbers, pa.binary()), number=pa.array(numbers.values(), pa.int32()), trained=pa.array(counts))


def _block_rows(block: str, rows: int, **columns: pa.Array) -> pa.RecordBatch:
    types = {
        "block": pa.string(), "doc_id": pa.int64(), "held_out": pa.bool_(), "tokens": pa.binary(),
        "word": pa.binary(), "number": pa.int32(), "trained": pa.int64(),
    }
    columns["block"] = pa.array([block] * rows, pa.string())
    return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(rows, kind)) for name, kind in types.items()], list(types))


def _score_words(words: DataFrame, train_tokens: int, train_words: int, ranks: dict[bytes, int], smoothing: float) -> DataFrame:
    """Add to each distinct word its log10 probability under piece probabilities learned from all of them."""
    sent = words.sparkSession.sparkContext.broadcast(ranks)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=sent.value, special_tokens={})
        totals = np.zeros(max(sent.value.values()) + 1, dtype=np.int64)
        for batch in batches:
            for word, n in zip(batch["word"].to_pylist(), batch["trained"].to_pylist(), strict=True):
                if word:
                    for piece in encoding.encode_ordinary(" " + word.decode()):
                        totals[piece] += n
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[used])], ["piece", "n"])

    # One count per vocabulary piece reaches the driver.
    counted = words.where("trained > 0").mapInArrow(count_pieces, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = {row["piece"]: row["n"] for row in counted.collect()}
    pieces = word_pieces(ranks)
    ends = words.where(F.col("word") == F.lit(_END)).agg(F.sum("trained")).first()[0] or 0
    weights = np.array([counts.get(rank, 0) + smoothing for rank in pieces.values()])
    end = math.log((ends + smoothing) / (train_tokens + 2 * smoothing))
    model = words.sparkSession.sparkContext.broadcast((list(pieces), np.log(weights / (weights.sum() + ends))))
    # The share of training tokens that were new words goes to the lattice, the rest to whole words.
    new_words = max(1, train_words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(*model.value)
        for batch in batches:
            spelled = batch["word"].to_pylist()
            pieced = lattice.scores([b" " + word for word in spelled])[:, 0]
            pieced[[i for i, word in enumerate(spelled) if word == _END]] = end
            with np.errstate(divide="ignore"):
                whole = np.log(batch["trained"].to_numpy())
            scores = (np.logaddexp(whole, pieced + math.log(new_words)) - math.log(train_tokens + new_words)) / math.log(10)
            yield pa.RecordBatch.from_arrays([batch["word"], batch["trained"], pa.array(scores)], ["word", "trained", "score"])

    return words.mapInArrow(score, "word binary, trained long, score double")
