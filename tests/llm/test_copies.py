import hashlib
import random
import tracemalloc

import numpy as np
import xxhash

from depotline.llm import exact_dedup, sharding, simhash
from depotline.llm.components import connected_components
from depotline.llm.decontamination import Windows, find_contamination, without_contaminated

SCHEMA = "doc_id long, text string, kept string"


def squeezed(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\f\r")


def test_longest_original_of_equal_texts_stays(spark):
    rows = [(5, "a b"), (3, "a  b"), (2, "ab"), (4, "ab\n\n"), (9, None), (8, ""), (7, " "), (None, "x"), (1, "x"), (6, "a b"), (2, "ab"), (11, "y"), (11, "y"), (None, "z" * 100_000)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        text = next(t for i, t in rows if i == row.doc_id and hashlib.sha256(squeezed(t).encode()).hexdigest() == row.text_sha256)
        group = [(i, t or "") for i, t in rows if squeezed(t) == squeezed(text)]
        best = min(group, key=lambda x: (-len(x[1]), x[0] is None, x[0] or 0))
        assert (row.keep_id, row.group_size, row.kept) == (best[0], len(group), row.doc_id == best[0])
    stay = exact_dedup.without_copies(docs)
    assert stay.columns == docs.columns
    assert sorted(squeezed(row.text) for row in stay.collect()) == sorted({squeezed(t) for _, t in rows})
    assert exact_dedup.exact_duplicates(docs.limit(0)).collect() == []


def test_trie_holds_every_string_with_its_best_owner():
    chance = random.Random(1)
    keys = ["".join(chance.choices("ab", k=chance.randint(0, 9))).encode() for _ in range(500)]
    trie = exact_dedup.RadixTrie()
    for i, key in enumerate(keys):
        trie.insert(key, exact_dedup.Owner(500 - i, 1, 1, 1, ""))
    kept = keys[-1]
    found = dict(trie.release(kept))
    assert kept not in found
    found |= dict(trie.release())
    assert {key: (owner.doc_id, owner.rows) for key, owner in found.items()} == {
        key: (min(500 - i for i, k in enumerate(keys) if k == key), keys.count(key)) for key in set(keys)
    }


def test_finished_subtrees_leave_a_full_trie(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 10)
    rows = [(f"{i:03d}" * 3).encode() for i in range(50) for _ in range(2)]
    columns = [(len(t), hashlib.sha256(t).hexdigest(), t, i, 9, 1, 1) for i, t in enumerate(rows)]
    found = [row for batch in exact_dedup._own_sorted(iter([exact_dedup._batch(columns)])) for row in batch.to_pylist()]
    assert sorted((row["body"], row["keep_id"], row["group_size"]) for row in found) == [(t, 2 * i, 2) for i, t in enumerate(rows[::2])]


def slow_fingerprint(text, size):
    words = (text or "").lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(links: dict[int, set[int]]) -> dict[int, int]:
    found: dict[int, int] = {}
    for start in sorted(links):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = start
                stack.extend(links[node])
    return found


def test_near_copies_match_comparing_all_pairs(spark):
    chance = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(40):
        base = chance.choices(words, k=120)
        for _ in range(4):
            changed = base[:]
            for _ in range(chance.randint(0, 2)):
                changed[chance.randrange(120)] = "NEW"
            texts.append(" ".join(changed))
    rows = [*enumerate([*texts, "", None, " \n", "One two", "one TWO"], start=10), (10, texts[0])]
    found = simhash.near_duplicate_groups(spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, print string")).collect()
    prints = {i: slow_fingerprint(text, 4) for i, text in rows}
    links = {a: {b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4} for a in prints}
    expected = smallest_reachable(links)
    assert len(found) == len(rows) and len(set(expected.values())) > 20
    assert {(row.doc_id, row.fingerprint, row.component_id) for row in found} == {(i, f"{prints[i]:016x}", expected[i]) for i in prints}
    stay = simhash.without_near_copies(spark.createDataFrame([*rows, (None, "x")], "doc_id long, text string"))
    assert {row.doc_id for row in stay.collect()} == set(expected.values()) | {None}


def test_large_buckets_are_shared_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 7)
    chance = random.Random(5)
    centre = chance.getrandbits(62)
    prints = {centre ^ sum(1 << bit for bit in chance.sample(range(62), chance.randint(0, 8))) for _ in range(150)}
    links = {a: {b for b in prints if (a ^ b).bit_count() <= 4} for a in prints}
    found = connected_components(simhash._links(spark.createDataFrame([(p,) for p in prints], "print long"), 4, 1)).collect()
    roots = {row.node: row.root for row in found}
    assert {p: roots.get(p, p) for p in prints} == smallest_reachable(links)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(1000, i) for i in range(1001, 1100)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (3, 2)], "a long, b long")
    found = {row.node: row.root for row in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 1000 for i in range(1001, 1100)}
    assert connected_components(edges.limit(0)).collect() == []


def test_slots_are_shared_evenly_and_move_little():
    names = [f"s{i}" for i in range(10)]
    slots = sharding.fill_slots(names, 1009)
    counts = np.bincount(slots, minlength=10)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.fill_slots(names[:-1], 1009)
    assert np.mean((slots != fewer)[slots != 9]) < 0.25


def test_equal_keys_share_a_shard(spark):
    rows = spark.createDataFrame([(i % 50, "own") for i in range(200)] + [(None, None)], "doc_id long, shard string")
    found = sharding.with_shard(rows, "doc_id", ["a", "b", "c"], 101).collect()
    assert len(found) == 201 and {row.shard for row in found} == {"a", "b", "c"}
    assert len({(row.doc_id, row.shard) for row in found}) == 51


def slow_contamination(text, items, width):
    def words(t):
        return "".join(c.lower() if "A" <= c <= "Z" else c if c.isdigit() and c < "\x7f" or "a" <= c <= "z" or c > "\x7f" else " " for c in t or "").split(" ")

    doc, hit, found, matches = [w for w in words(text) if w], set(), set(), set()
    for item, other in items:
        other = [w for w in words(other) if w]
        shared = set()
        for i in range(max(1, len(other) - width + 1) if other else 0):
            window = other[i : i + width]
            for j in range(len(doc) - len(window) + 1):
                if doc[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(str(item))
                    end = next(k for k in range(len(window), len(doc) + 1) if doc[j : j + k + 1] != other[i : i + k + 1] or j + k == len(doc) or i + k == len(other))
                    shared.add((j, j + end))
        matches |= {(str(item), a, b - a) for a, b in shared if not any((c, d) != (a, b) and c <= a and b <= d for c, d in shared)}
    return len(doc), len(hit), sorted(found), sorted(matches)


def test_contamination_matches_trying_every_place(spark, monkeypatch):
    from depotline.llm import decontamination

    chance = random.Random(7)
    words = ["a", "B", "c", "é", "1"]
    make = lambda low, high: "  ".join(chance.choices(words, k=chance.randint(low, high)))
    items = [(i, make(0, 9)) for i in range(30)] + [(3, make(3, 6)), (40, None), (41, ""), (42, "a B c"), (42, "a B c"), (43, "zz zz zz zz"), (44, "p q r s t u"), (45, "v w x y z")]
    rows = [(i, make(0, 60), "clash") for i in range(80)] + [(90, None, None), (91, "", None), (92, "zz " * 40, None), (92, "zz " * 40, None), (93, "o p q r s t u v w x y z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: slow_contamination(text, items, 4) for i, text, _ in rows}
    for size in (1_000_000, 40):  # the second takes many passes
        monkeypatch.setattr(decontamination, "BENCHMARK_WORDS", size)
        monkeypatch.setattr(decontamination, "SHARD_WORDS", size)
        found = find_contamination(docs, benchmark, width=4).collect()
        assert len(found) == len(rows)
        for row in found:
            assert (row.n_words, row.n_hit, row["items"], [tuple(match) for match in row.matches]) == expected[row.doc_id]
            assert row.contaminated == (row.n_hit > 0) and row.longest_match == max((match.length for match in row.matches), default=0)
        longest = {row.doc_id: row.longest_match for row in found}
        assert (longest[92], longest[93]) == (4, 6)  # repeats and neighbours of other items don't add up
    clean = without_contaminated(docs, benchmark, width=4)
    assert clean.columns == docs.columns
    assert {row.doc_id for row in clean.collect()} == {i for i, found in expected.items() if not found[1]}
    assert find_contamination(docs, benchmark.limit(0)).where("contaminated").isEmpty()
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
    assert len(Windows.of([], 4).sizes) == 0


def test_benchmark_windows_take_little_memory():
    chance = random.Random(8)
    text = " ".join(chance.choices([f"w{i}" for i in range(1_000)], k=100_000)).encode()
    tracemalloc.start()
    windows = Windows.of([(1, text)], 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(windows.sizes) == 100_000 - 9 and peak < 250 * len(windows.sizes)
