"""Tokenised corpora in compact files with random access to single documents.

A token table has two parts under one folder. ``blocks`` holds the documents in
ascending order of their ids. Each row is a block of documents: their ids, the
end of each one's frame in ``frames``, and the hash of the dictionary. A frame is
one document's token ids, compressed on their own with a zstandard dictionary
that all documents share. ``dictionary`` holds that dictionary beside its hash.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotline.llm.pretokens import TextEncoder

# The dictionary learns from this many documents.
SAMPLE_DOCS = 1_000
DICTIONARY_BYTES = 112_640
# A block is closed beyond this many compressed bytes.
BLOCK_BYTES = 2_000_000

# Byte-level vocabularies spell visible Latin-1 characters as themselves and the other bytes from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(byte for byte in range(256) if byte not in _VISIBLE)}

_BLOCKS = (
    "part int, block int, first_id long, last_id long, dictionary_sha256 string, n_tokens long, "
    "doc_ids array<long>, frame_ends array<long>, frames binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id`` and write the token table ``path``.

    ``tokenizer_json`` defines a byte-level BPE tokenizer that splits text by the usual pattern. Names of special tokens in
    a text are ordinary text. A NULL text is empty. Rows without doc_id come
    first; repeated ids stay side by side.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json)
    dictionary = _learn_dictionary(docs, tokenizer_json)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared.value), write_dict_id=False).compress
        end = np.array([end_id], dtype="<u4").tobytes()
        ids, frames, tokens, held, block = [], [], 0, 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                row = encoder(text) + end
                ids.append(doc_id)
                frames.append(compress(row))
                tokens += len(row) // 4
                held += len(frames[-1])
                if held > BLOCK_BYTES:
                    yield _block(block, digest, tokens, ids, frames)
                    ids, frames, tokens, held, block = [], [], 0, 0, block + 1
        if ids:
            yield _block(block, digest, tokens, ids, frames)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


@lru_cache(maxsize=1)  # lasts as long as the worker, so that its tasks share what they have encoded
def _encoder(tokenizer_json: str) -> TextEncoder:
    merge = Tokenizer.from_str(tokenizer_json).model.tokenize
    space = chr(_BYTE_CHARACTERS[ord(" ")])

    def encode(piece: str) -> bytes:
        if piece.isascii() and piece[1:].isalpha() and piece[0] == " ":
            spelt = space + piece[1:]
        else:
            spelt = piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array("I", [token.id for token in merge(spelt)]).tobytes()

    return TextEncoder(encode, cached=250_000)


def _learn_dictionary(docs: DataFrame, tokenizer_json: str) -> bytes:
    """A dictionary trained on the documents whose ids hash lowest, or their plain ids if they are too few to train on."""
    # The sample is chosen by ids alone, so that texts needn't be sorted.
    chosen = F.xxhash64("doc_id")
    last = docs.select(chosen.alias("hash")).orderBy("hash").limit(SAMPLE_DOCS).agg(F.max("hash")).first()[0]
    encode = _encoder(tokenizer_json)
    texts = docs.where(chosen <= F.lit(last)).where("text != ''").select("text").orderBy("text").limit(SAMPLE_DOCS)
    rows = [encode(row["text"]) for row in texts.toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, rows).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(rows)[:DICTIONARY_BYTES].ljust(8, b"\0")


def _block(block: int, digest: str, tokens: int, ids: list[int | None], frames: list[bytes]) -> pa.RecordBatch:
    known = [doc_id for doc_id in ids if doc_id is not None]
    row = {
        "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
        "block": pa.array([block], pa.int32()),
        "first_id": pa.array([min(known, default=None)], pa.int64()),
        "last_id": pa.array([max(known, default=None)], pa.int64()),
        "dictionary_sha256": pa.array([digest]),
        "n_tokens": pa.array([tokens], pa.int64()),
        "doc_ids": pa.array([ids], pa.list_(pa.int64())),
        "frame_ends": pa.array([np.cumsum([len(frame) for frame in frames])], pa.list_(pa.int64())),
        "frames": pa.array([b"".join(frames)], pa.binary()),
    }
    return pa.RecordBatch.from_arrays(list(row.values()), list(row))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the token table ``path``: doc_id, start (tokens of all documents before it), ids.

    ``ids`` are little-endian unsigned 32-bit integers. With ``doc_ids``, only
    blocks that can hold those documents are read, and only their frames
    decompressed.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    stored = spark.read.schema("sha256 string, dictionary binary").parquet(f"{path}/dictionary").first()
    if hashlib.sha256(stored["dictionary"]).hexdigest() != stored["sha256"]:
        raise ValueError(f"the dictionary of {path} is damaged")
    shared = spark.sparkContext.broadcast((stored["sha256"], bytes(stored["dictionary"])))

    # Parts are the ranges that the writing tasks were dealt: one row for each is summed in order.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", (F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = blocks.select("part", "block", within.alias("within")).join(parts, "part")
    starts = starts.select("part", "block", (F.col("before") + F.col("within")).alias("start"))
    wanted = blocks
    if doc_ids is not None:
        wanted = blocks.where(" or ".join(f"{int(i)} between first_id and last_id" for i in doc_ids) or "false")
    only = None if doc_ids is None else frozenset(doc_ids)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, dictionary = shared.value
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != digest:
                    raise ValueError("a block was written with another dictionary")
                begin, start, found = 0, row["start"], []
                for doc_id, end in zip(row["doc_ids"], row["frame_ends"], strict=True):
                    frame = row["frames"][begin:end]
                    if only is None or doc_id in only:
                        found.append((doc_id, start, decompress(frame)))
                    start += zstandard.frame_content_size(frame) // 4
                    begin = end
                if found:
                    columns = zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in columns], ["doc_id", "start", "ids"])

    columns = ["dictionary_sha256", "start", "doc_ids", "frame_ends", "frames"]
    return wanted.join(starts, ["part", "block"]).select(*columns).mapInArrow(unpack, "doc_id long, start long, ids binary")
