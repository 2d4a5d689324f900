import hashlib
import math
import re
import zlib

import numpy as np

from depotline.llm import resampling


def runs(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(run):
    return zlib.crc32(run.encode()) % 10_000


def test_crcs_of_runs_come_from_running_ones():
    words = [b"a", b"bc" * 40, "é".encode() * 3000, b"d" * 300_000, b"e"]
    for n, found in enumerate(resampling.run_crcs(words), 1):
        assert found.tolist() == [zlib.crc32(b" ".join(words[i : i + n])) for i in range(len(words) - n + 1)]
    assert [found.tolist() for found in resampling.run_crcs([])] == [[], [], []]


def expected(docs, target, percent, min_words):
    s, t = np.zeros(10_000), np.zeros(10_000)
    for counts, texts in ((s, [text for _, text in docs]), (t, target)):
        for text in texts:
            for run in runs(text)[1]:
                counts[bucket(run)] += 1
    gains = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10_000) / ((a + 1) * (t.sum() + 10_000)))) for a, b in zip(s, t)]
    rows, long_enough = [], []
    for doc_id, text in docs:
        words, found = runs(text)
        number = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[bucket(run)] for run in found)
        score = weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, len(words)])
        if len(words) >= min_words:
            long_enough.append(rows[-1])
    long_enough.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(long_enough[: len(long_enough) * percent // 100], 1):
        row[4] = rank
    return rows


def test_draw_matches_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(resampling, "STRETCH_BYTES", 500)
    chance = np.random.default_rng(5)
    vocabulary = ["La", "casa", "BLANCA", "éa", "x1", "to-do", "¿qué?", "straße", "naïve word"]
    docs = [(i, " ".join(chance.choice(vocabulary, chance.integers(1, 60)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, " .,\n"), (None, "casa " * 30), (None, "casa " * 30), (3, docs[3][1]), (203, "word " * 50_000)]
    target = ["casa blanca", None, "x1 x1 x1"]
    frame = spark.createDataFrame([(*row, 7, 7) for row in docs], "doc_id long, text string, rank int, score int").repartition(5)
    found = resampling.resample(frame, spark.createDataFrame([(text,) for text in target], "text string"), percent=20, min_words=20)
    assert sorted(map(str, map(list, found.collect()))) == sorted(map(str, expected(docs, target, 20, 20)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert resampling.resample(none, some).collect() == []
    assert [row["rank"] for row in resampling.resample(some, none, percent=100).collect()] == [1]
