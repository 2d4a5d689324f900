import math
import os
from itertools import product

import numpy as np
import pytest

from depotline.llm import language_id, lm_scoring, quality
from depotline.llm.lattice import PieceLattice
from depotline.llm.vocabulary import MULTILINGUAL_RANKS, read_ranks, tokenizer_file

RANKS = read_ranks(tokenizer_file(MULTILINGUAL_RANKS))


def every_segmentation(word: bytes, chance: dict[bytes, float]) -> float:
    total = 0.0
    for cuts in product([False, True], repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        pieces = [word[a:b] for a, b in zip([0, *ends], ends)]
        total += math.prod(chance.get(piece, 0.0) for piece in pieces)
    return total


def test_lattice_sums_over_every_segmentation():
    chance = {b"a": 0.2, b"b": 0.1, b"ab": 0.3, b"aba": 0.05, b"ba": 0.15, b" ": 0.1, b" a": 0.1}
    lattice = PieceLattice(list(chance), np.log(list(chance.values())))
    words = [b"a", b"abab", b" abba", b"ababababab", b"c", b"", b"abab", b"ab" * 60]
    scores = np.exp(lattice.scores(words)[:, 0])
    for word, score in zip(words[:5], scores):
        assert score == pytest.approx(every_segmentation(word, chance))
    assert scores[5] == 1 and scores[6] == scores[1]
    assert lattice.scores(words[-1:])[0, 0] == pytest.approx(lattice._score_same_length(np.frombuffer(words[-1], np.uint8)[None])[0, 0])


def test_documents_are_scored_against_training_counts(spark):
    texts = [(1, "The cat, the cat", False), (2, "the dog", False), (3, "THE\tbird \x0b", True), (4, None, None), (5, "", True), (3, "THE\tbird \x0b", True), (None, "the", False)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")
    rows = lm_scoring.score_documents(docs, RANKS).collect()
    assert len(rows) == len(texts)
    trained = [w for _, text, out in texts if not out for w in [*(text or "").lower().split(), "<end>"]]
    for row in rows:
        text = next(t for i, t, _ in texts if i == row.doc_id)
        tokens = [*(text or "").lower().split(), "<end>"]
        base = sum(math.log10((trained.count(t) + 1) / (len(trained) + len(set(trained)) + 1)) for t in tokens)
        assert row.train_tokens == len(trained) and row.n_tokens == len(tokens)
        assert row.n_known == sum(t in trained for t in tokens)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
    assert lm_scoring.score_documents(docs.limit(0), RANKS).collect() == []


def test_held_out_text_is_likelier_than_its_shuffled_letters(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet").selectExpr("doc_id", "text", "doc_id % 7 = 2 as held_out")
    shuffled = docs.where("held_out").selectExpr("-doc_id - 1", "array_join(transform(split(text, ' '), w -> reverse(w)), ' ')", "held_out")
    held = lm_scoring.score_documents(docs.union(shuffled), RANKS).where("held_out")
    pairs = held.selectExpr("if(doc_id < 0, -doc_id - 1, doc_id) as id", "doc_id < 0 as shuffled", "score").groupBy("id").pivot("shuffled", [True, False]).sum("score")
    right, total = pairs.selectExpr("sum(int(`false` > `true`))", "count(*)").first()
    assert right >= 0.97 * total


def test_word_probabilities_add_up_to_at_most_one(spark):
    docs = spark.createDataFrame([(1, "a b a", False), (2, "b", False)], "doc_id long, text string, held_out boolean")
    words = spark.createDataFrame([(100 + i, chr(33 + i), True) for i in range(90) if not chr(33 + i).isupper()], "doc_id long, text string, held_out boolean")
    rows = lm_scoring.score_documents(docs.union(words).union(spark.createDataFrame([(99, "", True)], docs.schema)), RANKS).where("held_out").collect()
    end = next(row.score for row in rows if row.doc_id == 99)
    total = 10**end + sum(10 ** (row.score - end) for row in rows if row.doc_id >= 100)
    assert 0.7 < total <= 1


def test_language_is_found_for_held_out_documents(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet")
    models = language_id.learn_languages(docs.where("doc_id % 5 != 0"), RANKS)
    found = language_id.with_language(docs.where("doc_id % 5 = 0"), models)
    right, total = found.selectExpr("sum(int(lang_pred = lang))", "count(*)").first()
    assert right >= 0.97 * total


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("le chat", None)], "text string, lang string")
    models = language_id.learn_languages(labelled, RANKS)
    assert models.languages == ["de", "en"]
    docs = spark.createDataFrame([("the dog", 1), (None, 2), ("", 3), ("12 $ ²", 4), ("und die " * 50_000, 5), ("the dog", 1)], "text string, score int")
    found = {row.text: (row.lang_pred, row.score) for row in language_id.with_language(docs, models).collect()}
    assert found["the dog"][0] == "en" and found["und die " * 50_000][0] == "de"
    assert found[None] == found[""] == found["12 $ ²"] == ("und", 0.0)
    nothing = language_id.learn_languages(labelled.limit(0), RANKS)
    assert {row.lang_pred for row in language_id.with_language(docs, nothing).collect()} == {"und"}


def test_sparse_sites_shrink_towards_the_whole(spark):
    rows = [(i, "good words here and there", "big", "a") for i in range(60)] + [(100 + i, "|| || || ||", "bad", "b") for i in range(60)]
    rows += [(200, "good words here", "new", "a"), (201, None, None, None), (202, "", "new", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(100 + i, 0, 0) for i in range(40)] + [(None, 1, 0), (5, 1, 0)], "doc_id long, quality long, toxic long")
    found = {row.doc_id: row for row in quality.score_quality(docs, labels).collect()}
    assert len(found) == len(rows)
    assert found[50].keep and not found[150].keep
    assert found[150].host_rate < found[200].host_rate < found[50].host_rate
    unlabelled = quality.score_quality(docs, labels.limit(0)).collect()
    assert {row.evidence for row in unlabelled} == {0.5}
    assert quality.score_quality(docs.limit(0), labels).collect() == []


def test_quality_is_learned_from_labelled_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "text", "source as host", "lang as path")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.score_quality(docs, labels.where("doc_id % 3 != 0"))
    judged = found.join(labels.where("doc_id % 3 = 0").selectExpr("doc_id", "quality as label"), "doc_id")
    right, total = judged.selectExpr("sum(int(keep = (label = 1)))", "count(*)").first()
    assert right >= 0.97 * total


def test_quality_equals_rates_of_the_other_documents(spark):
    # Texts made up for the test; very long, repeated and missing ones among them.
    hosts = ["a", "a", "a", "b", "b", None, "c"]
    rows = [(i, [None, "", "Fine words, well put. " * (i % 5 + 1), "BUY!!! $$$ " * 3, "word " * 40_000][i % 5], hosts[i % 7], ["x", "y", None][i % 3]) for i in range(60)]
    rows += rows[:3]
    labelled = {i: i % 5 == 2 for i in range(0, 60, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(good)) for i, good in labelled.items()], "doc_id long, quality long")
    found = quality.score_quality(docs, labels).collect()
    assert sorted(row.doc_id for row in found) == sorted(row[0] for row in rows)

    evidence = {row.doc_id: row.evidence for row in found}
    own = {i: float(labelled[i]) if i in labelled else evidence[i] for i in evidence}

    def weight(groups, centre):
        """How many documents a group's expected rate counts for, by the method of moments."""
        n = sum(map(len, groups))
        spread = sum(len(group) * (sum(group) / len(group) - at) ** 2 for group, at in zip(groups, centre, strict=True))
        between = (spread - (len(groups) - 1) * overall * (1 - overall)) / max(1.0, n - sum(len(group) ** 2 for group in groups) / n)
        return min(1e4, max(1.0, overall * (1 - overall) / max(between, 1e-9) - 1))

    overall = (sum(own[row[0]] for row in rows) + 0.5) / (len(rows) + 1)
    by_host = {host: [own[r[0]] for r in rows if r[2] == host] for host in {r[2] for r in rows}}
    by_path = {key: [own[r[0]] for r in rows if r[2:] == key] for key in {r[2:] for r in rows}}
    host_weight = weight(list(by_host.values()), [overall] * len(by_host))
    path_weight = weight(list(by_path.values()), [sum(by_host[host]) / len(by_host[host]) for host, _ in by_path])
    odds = lambda chance: math.log(chance / (1 - chance))
    places = {row[0]: row[2:] for row in rows}
    for row in found:
        host, section = by_host[places[row.doc_id][0]], by_path[places[row.doc_id]]
        host_rate = (sum(host) - own[row.doc_id] + overall * host_weight) / (len(host) - 1 + host_weight)
        path_rate = (sum(section) - own[row.doc_id] + host_rate * path_weight) / (len(section) - 1 + path_weight)
        assert (row.host_rate, row.path_rate) == pytest.approx((host_rate, path_rate))
        assert odds(row.quality) == pytest.approx(odds(min(max(row.evidence, 1e-6), 1 - 1e-6)) + odds(path_rate) - odds(overall), abs=1e-6)
