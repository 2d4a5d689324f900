import hashlib
import random
from itertools import groupby

from depotline.llm import conversations
from depotline.llm.edit_paths import cheapest_edits

WHITE = " \t\n\x0b\f\r"


def md5_of(role, text):
    return hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()


def slow_report(rows):
    """The report of one conversation's rows (turn, role, text)."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, md5_of(*row[1:])))
    counts, symbols, seen = dict.fromkeys(("blank", "duplicate", "truncated"), 0), "", set()
    for _, role, text in rows:
        stripped = text.strip(WHITE)
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        if fault:
            counts[fault] += 1
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, edits = cheapest_edits([symbols])[0]
    repaired, left = [], iter(rows)
    for edit in edits:
        following = "assistant" if repaired and repaired[-1][0][0] == "u" else "user"
        role, text = (following, "") if edit == "I" else next(left)[1:]
        if edit != "D":
            repaired.append((following if edit == "R" else role, text))
    lines = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (gaps, *counts.values(), illegal, cost, edits, hashlib.sha256(lines.encode()).hexdigest()), repaired


def test_report_and_repaired_turns_match_a_plain_version(spark):
    chance = random.Random(8)
    # Chat turns made up for the test, many of them damaged on purpose.
    texts = ["Hi.", "Hi", "", " \n", None, "What now?", "Go on!\n", "été. ", "a:b", "1"]
    roles = ["user", "assistant", "system", "user", "assistant", None, "", "tool"]
    rows = [(chance.choice([None, *range(30)]), chance.choice([None, *range(9)]), chance.choice(roles), chance.choice(texts)) for _ in range(250)]
    rows += [(100, turn, ("user", "assistant")[turn % 2], f"{turn} {'word ' * 200}.") for turn in range(2_000)]
    rows += rows[:40]
    turns = spark.createDataFrame([(*row, "clash", 1) for row in rows], "conv_id long, turn long, role string, text string, audit string, part int")
    ids = spark.createDataFrame([(i,) for i in (None, 100, 777, *range(30))], "conv_id long")
    found = {row[0]: tuple(row)[1:] for row in conversations.repair_report(turns.repartition(7), ids).collect()}

    order = lambda row: (row[0] is not None, row[0] or 0)
    expected = {conv: slow_report([row[1:] for row in group]) for conv, group in groupby(sorted(rows, key=order), key=lambda row: row[0])}
    assert found.pop(777) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {conv: report for conv, (report, _) in expected.items()}

    repaired = {}
    for row in sorted(conversations.repaired_turns(turns, conversations.plan_repairs(turns)).collect(), key=lambda row: row.position):
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    assert repaired == {conv: kept for conv, (_, kept) in expected.items() if kept}


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(none, none.select("conv_id")).collect() == []
    assert conversations.repaired_turns(none, conversations.plan_repairs(none)).collect() == []
