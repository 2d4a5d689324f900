"""Language identification by segmentation-marginalised unigram models.

Each language has a probability for every piece of one fixed public vocabulary.
A word's probability in a language sums over all its segmentations into pieces;
a text's is the product over its words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.lattice import PieceLattice
from depotline.llm.pretokens import release_memory
from depotline.llm.vocabulary import SPLIT_PATTERN, word_pieces

NO_LANGUAGE = "und"
_WORD = re.compile(r"[^\W\d_]+")
# Words whose scores a task keeps; it starts afresh beyond that.
_CACHED_WORDS = 300_000


@dataclass(frozen=True)
class LanguageModels:
    """Log probability of each piece (rows) in each language (columns)."""

    languages: list[str]
    pieces: list[bytes]
    log_probs: np.ndarray


def learn_languages(labelled: DataFrame, ranks: dict[bytes, int], smoothing: float = 0.1) -> LanguageModels:
    """Estimate piece probabilities per language from every row of ``labelled`` (text, lang).

    Rows without text or language teach nothing. What reaches the driver is one
    count per (language, piece), which the vocabulary bounds.
    """
    pieces = word_pieces(ranks)
    sent = labelled.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                words[lang].update(_WORD.findall(text.lower()))
            if sum(map(len, words.values())) > _CACHED_WORDS:
                yield from _piece_counts(words, sent.value)
                words.clear()
        yield from _piece_counts(words, sent.value)
        words.clear()
        release_memory()

    counts = (
        labelled.select("text", "lang")
        .where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .mapInArrow(count, "lang string, piece int, n long")
        .groupBy("lang", "piece")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(counts["lang"].to_pylist()))
    row = {rank: i for i, rank in enumerate(pieces.values())}
    table = np.zeros((len(pieces), len(languages)))
    for lang, piece, n in zip(*(counts[c].to_pylist() for c in ("lang", "piece", "n")), strict=True):
        if piece in row:
            table[row[piece], languages.index(lang)] = n
    return LanguageModels(languages, list(pieces), np.log((table + smoothing) / (table + smoothing).sum(axis=0)))


def _piece_counts(words: dict[str, Counter], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    encoding = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for lang, counter in words.items():
        totals = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for word, n in counter.items():
            for piece in encoding.encode_ordinary(" " + word):
                totals[piece] += n
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(totals[used])],
            ["lang", "piece", "n"],
        )


def with_language(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, in place of columns of those names.

    ``score`` is the posterior probability of the predicted language, all
    learned languages being equally likely beforehand. Ties go to the language
    that sorts first. A text that is NULL or has no letter, and every text when
    nothing was learned, gets ``und`` and 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _WordScorer(sent.value)
        for column in columns:
            found = scorer.identify(column.to_pylist())
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["lang_pred", "score"],
            )
        del scorer
        release_memory()

    found = docs.drop("lang_pred", "score").withColumn("_found", identify(F.col(text)))
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")


class _Numbers(dict):
    """Numbers words in the order they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class _WordScorer:
    """Scores texts batch by batch, keeping the scores of words seen before."""

    def __init__(self, models: LanguageModels):
        self.languages = models.languages
        self.lattice = PieceLattice(models.pieces, models.log_probs)
        self.numbers = _Numbers()
        self.scores = np.zeros((0, len(models.languages)))

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        if len(self.numbers) > _CACHED_WORDS:
            self.numbers.clear()
            self.scores = self.scores[:0]
        numbered = [self._words(text) for text in texts]
        new = [b" " + word.encode() for word in islice(self.numbers, len(self.scores), None)]
        self.scores = np.concatenate([self.scores, self.lattice.scores(new)])
        return [(NO_LANGUAGE, 0.0) if words is None else self._best(self.scores[words]) for words in numbered]

    def _words(self, text: str | None) -> np.ndarray | None:
        words = _WORD.findall((text or "").lower())
        if not self.languages or not any(any(map(str.isalpha, word)) for word in words):
            return None
        return np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int32, count=len(words))

    def _best(self, scores: np.ndarray) -> tuple[str, float]:
        total = scores.sum(axis=0)
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())
