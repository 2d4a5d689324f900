"""Finds and repairs faults in conversations, so that user and assistant take turns.

Turns travel twice: first as a few bytes each, from which every conversation's
cheapest edits are planned, then whole, in order, to be edited one after the
other. No step holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.edit_paths import GONE, cheapest_edits, symbol_of
from depotline.session import fresh_path

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"
# Turns whose conversations are planned together and share a grammar, and rows that are handed back at once.
TURNS_AT_ONCE = 100_000
ROWS_AT_ONCE = 1_000

_FINE, _BLANK, _DUPLICATE, _TRUNCATED = range(4)
_LEGAL = {"su", "ua", "au"}
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_NUMBERS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row for each conversation of ``conv_ids`` (distinct conv_id): its faults, edits and repaired text's hash.

    Columns are those of ``plan_repairs`` and repaired_sha256, the hash of the
    repaired turns as ``role:text`` lines. A conversation without turns has
    zeros, no edits and the hash of nothing.
    """
    path = fresh_path(turns.sparkSession, "repair-plans")
    plan_repairs(turns).write.parquet(path)
    plans = turns.sparkSession.read.schema(f"conv_id long, {_REPORT}").parquet(path)
    found = plans.join(repaired_digests(turns, plans).withColumnRenamed("conv_id", "_of"), F.col("conv_id").eqNullSafe(F.col("_of"))).drop("_of")
    found = conv_ids.select(F.col("conv_id").alias("_of")).join(found, F.col("conv_id").eqNullSafe(F.col("_of")), "left")
    missing = {**dict.fromkeys(_NUMBERS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return found.select(F.col("_of").alias("conv_id"), *(F.coalesce(name, F.lit(value)).alias(name) for name, value in missing.items()))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation of ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, NULLs first; equal ones by role and text
    in a fixed order. A turn is blank, or repeats an earlier turn's role and text,
    or is truncated, that is, doesn't end a sentence; its first fault counts.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not
    follow each other, and ``audit`` names the edits (see ``cheapest_edits``).
    A NULL role or text counts as one space, and turns without conv_id form
    a conversation.
    """
    last = F.right(F.rtrim(_text(), F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", _BLANK).when(~last.isin(*SENTENCE_ENDS), _TRUNCATED).otherwise(_FINE)
    rows = turns.select("conv_id", "turn", F.left(_role(), F.lit(1)).alias("initial"), _same().alias("same"), fault.alias("fault"))

    # Where a text that occurs several times first stood. Copies are counted before anything moves, so no group is gathered.
    first = F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn"))
    path = fresh_path(turns.sparkSession, "repeated-turns")
    repeated = rows.where(F.col("fault") != _BLANK).groupBy(F.col("conv_id").alias("_of"), F.col("same").alias("_same"))
    repeated.agg(first.alias("first"), F.count("*").alias("_n")).where("_n > 1").select("_of", "_same", "first.turn").toDF("_of", "_same", "_first").write.parquet(path)
    repeated = turns.sparkSession.read.parquet(path)
    rows = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("_of")) & (F.col("same") == F.col("_same")), "left")
    later = F.col("_same").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first"))
    rows = rows.select("conv_id", "turn", "initial", "same", F.when(later, _DUPLICATE).otherwise(F.col("fault")).alias("fault"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "same")
    return rows.mapInArrow(_plan, f"conv_id long, {_REPORT}")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of the repaired conversations, by the plans that ``plan_repairs`` made of the same turns."""
    return _in_order(turns, plans).mapInArrow(_edit, "conv_id long, position long, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the hash of each repaired conversation's ``role:text`` lines, without the turns themselves."""
    return _in_order(turns, plans).mapInArrow(_digest, "conv_id long, repaired_sha256 string")


def _role() -> Column:
    return F.coalesce("role", F.lit(" "))


def _text() -> Column:
    return F.coalesce("text", F.lit(" "))


def _same() -> Column:
    """Equal for equal roles and texts only."""
    return F.unhex(F.md5(F.concat(F.char_length(_role()).cast("string"), F.lit(":"), _role(), _text()).cast("binary")))


def _in_order(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's edits, followed by its turns."""
    rows = turns.select("conv_id", F.lit(1).alias("part"), "turn", _same().alias("same"), _role().alias("role"), _text().alias("text"))
    heads = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).alias("turn"), F.lit(None).alias("same"), F.lit(None).alias("role"), F.col("audit").alias("text"))
    rows = heads.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "same")
    return rows.select("conv_id", "role", "text", "part")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns, symbols = [], 0, []
    for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
        report, text = _faults(rows)
        held.append((conv_id, *report))
        symbols.append(text)
        turns += len(text)
        if turns > TURNS_AT_ONCE:
            yield _planned(held, symbols)
            held, turns, symbols = [], 0, []
    if held:
        yield _planned(held, symbols)


def _planned(held: list[tuple], symbols: list[str]) -> pa.RecordBatch:
    return _batch([(*row, *edits) for row, edits in zip(held, cheapest_edits(symbols), strict=True)], ["conv_id", *_NUMBERS, "audit"])


def _faults(rows: Iterator[tuple]) -> tuple[tuple[int, int, int, int, int], str]:
    """Gaps, blank, duplicate, truncated and illegal turns of one conversation, and its symbols."""
    faults, illegal, symbols = [0] * 4, 0, []
    lowest = highest = None
    numbers = 0
    before = last_turn = last_same = None
    for _, turn, initial, same, fault in rows:
        if symbols:
            illegal += before + initial not in _LEGAL
            if fault != _BLANK and turn == last_turn and same == last_same:
                fault = _DUPLICATE
        if turn is not None and turn != highest:
            lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
        faults[fault] += 1
        symbols.append(GONE if fault in (_BLANK, _DUPLICATE) else symbol_of(initial, fault == _TRUNCATED))
        before, last_turn, last_same = initial, turn, same
    gaps = highest - lowest + 1 - numbers if numbers else 0
    return (gaps, *faults[1:], illegal), "".join(symbols)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[str, str]]]]:
    """Each conversation's id and its repaired turns, which have to be read before the next conversation is."""
    for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
        yield conv_id, _edited(rows)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    edits = iter(next(rows)[2])
    other = {"u": "assistant"}
    state = ""
    for _, role, text, _ in rows:
        while (edit := next(edits)) == "I":
            role_added = other.get(state, "user")
            state = role_added[0]
            yield role_added, ""
        if edit == "R":
            role = other.get(state, "user")
        if edit != "D":
            state = role[0]
            yield role, text
    for _ in edits:
        role = other.get(state, "user")
        state = role[0]
        yield role, ""


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = []
    for conv_id, turns in _repaired(batches):
        for position, turn in enumerate(turns):
            held.append((conv_id, position, *turn))
            if len(held) == ROWS_AT_ONCE:
                yield _batch(held, ["conv_id", "position", "role", "text"])
                held = []
    if held:
        yield _batch(held, ["conv_id", "position", "role", "text"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = []
    for conv_id, turns in _repaired(batches):
        digest, parting = hashlib.sha256(), ""
        for role, text in turns:
            digest.update(f"{parting}{role}:{text}".encode())
            parting = "\n"
        held.append((conv_id, digest.hexdigest()))
        if len(held) == ROWS_AT_ONCE:
            yield _batch(held, ["conv_id", "repaired_sha256"])
            held = []
    if held:
        yield _batch(held, ["conv_id", "repaired_sha256"])


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    conv_ids, *columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(conv_ids, pa.int64()), *map(pa.array, columns)], names)
