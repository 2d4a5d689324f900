import math

import numpy as np

from depotline.llm import embeddings


def brute_force(rows, min_cosine):
    def sound(label, vector):
        return label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector) and any(vector)

    links = [set() for _ in rows]
    for i, (_, label, vector) in enumerate(rows):
        for j, (_, other_label, other) in enumerate(rows[:i]):
            if sound(label, vector) and sound(other_label, other) and label == other_label and len(vector) == len(other):
                a, b = np.array(vector), np.array(other)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= min_cosine:
                    links[i].add(j)
                    links[j].add(i)
    found = []
    for i, (vec_id, *_) in enumerate(rows):
        seen, stack = {i}, [i]
        while stack:
            for j in links[stack.pop()] - seen:
                seen.add(j)
                stack.append(j)
        smallest = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        found.append((vec_id, len(links[i]), smallest, vec_id == smallest))
    return found


def test_links_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "GROUP_ROWS", 10)  # so that large groups are cut
    chance = np.random.default_rng(2)
    centres = chance.standard_normal((40, 16))
    rows = []
    for vec_id in range(400):
        near = centres[vec_id % (40 if vec_id < 250 else 2)] + chance.normal(0, 0.1, 16)
        rows.append((vec_id * 3, vec_id % 3 if vec_id < 250 else 1, np.float32(near * chance.uniform(0.1, 9)).tolist()))
    rows += [(5000 + i, 1, rows[4][2]) for i in range(60)]
    unit = [1.0] + [0.0] * 15
    rows += [
        (1, None, unit), (2, 1, None), (4, 1, []), (5, 1, [0.0] * 16), (7, 1, [math.nan] + unit[1:]), (8, 1, [math.inf] + unit[1:]),
        (10, 1, [None] + unit[1:]), (11, 7, unit), (11, 7, unit), (13, 7, [1.0]), (14, 7, [2.0]), (None, 8, unit), (None, None, unit), (None, 7, unit),
    ]
    frame = spark.createDataFrame([(*row, "clash", 1) for row in rows], "vec_id long, label int, embedding array<float>, node string, copies int")
    found = embeddings.near_duplicate_vectors(frame, 0.98).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, brute_force(rows, 0.98)))


def test_empty_table(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).collect() == []
