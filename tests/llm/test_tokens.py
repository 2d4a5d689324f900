import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotline.llm import byte_bpe, token_files
from depotline.llm.pretokens import TextEncoder
from depotline.llm.vocabulary import BYTE_BPE_JSON, MULTILINGUAL_RANKS, SPLIT_PATTERN, read_ranks, tokenizer_file

RANKS = read_ranks(tokenizer_file(MULTILINGUAL_RANKS))
LIBRARY = tiktoken.Encoding("check", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
BPE = byte_bpe.ByteBpe(RANKS)
ENCODE = TextEncoder(lambda piece: np.array(BPE.encode(piece.encode()), dtype="<u4").tobytes())
ODD = [
    "", " ", "  a", "a  b", "a \n b", "\n\na b\n", "x  y", "x  y", "it's we'll", " 's", "½ ² 3", "a\x1c b", "\x1f \x1f", "日本語 テスト", "नमस्ते दुनिया", "éa",
    "<|endoftext|> end", "🙂🙂 x", "aaaa" * 50, "word " * 300 + " ", "\x85 a\x85 b", "a_b __ c",
]


def ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, dtype="<u4").tolist()


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_encode_as_the_library_does(text):
    assert ids(ENCODE(text)) == LIBRARY.encode_ordinary(text)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(alphabet="abehinst '\n.,1é", max_size=80)))
def test_any_text_encodes_as_the_library_does(text):
    assert ids(ENCODE(text)) == LIBRARY.encode_ordinary(text)


def test_documents_encode_as_the_library_does_and_decode_again(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet").select("text").limit(300)
    docs = docs.union(spark.createDataFrame([(text,) for text in [*ODD, None]], "text string"))
    encoded = docs.withColumn("ids", byte_bpe.encode(spark, F.col("text"), RANKS))
    encoded = encoded.withColumn("both", byte_bpe.encode_and_decode(spark, F.col("text"), RANKS))
    for row in encoded.withColumn("decoded", byte_bpe.decode(spark, F.col("ids"), RANKS)).collect():
        assert (row["both"]["ids"], row["both"]["decoded"]) == (row["ids"], row["decoded"])
        assert ids(row["ids"]) == LIBRARY.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


@pytest.mark.parametrize("count", [3, 400])
def test_token_files_hold_every_document_in_order(spark, tmp_path, monkeypatch, count):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 2_000)
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet"
    rows = [(row.doc_id, row.text) for row in spark.read.parquet(folder).limit(count).collect()]
    rows += [(10_000 + i, text) for i, text in enumerate([*ODD, None])] + [(10_000, "")]
    random.Random(0).shuffle(rows)
    with open(tokenizer_file(BYTE_BPE_JSON), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    expected = {i: library.encode(text or "", add_special_tokens=False).ids + [2] for i, text in rows}
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, start int").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "t"), definition, end_id=2)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda row: (row.doc_id, row.start))
    start = 0
    for row, doc_id in zip(found, sorted(i for i, _ in rows), strict=True):
        assert (row.doc_id, row.start, ids(row.ids)) == (doc_id, start, expected[doc_id])
        start += len(expected[doc_id])
    some = token_files.read_token_files(spark, str(tmp_path / "t"), [10_003, rows[0][0], -5]).collect()
    assert {row.doc_id: row.start for row in some} == {row.doc_id: row.start for row in found if row.doc_id in (10_003, rows[0][0])}
    assert zlib.crc32(found[0].ids) == token_files.read_token_files(spark, str(tmp_path / "t")).where(f"doc_id = {found[0].doc_id}").select(F.crc32("ids")).first()[0]


def test_an_empty_table_makes_empty_token_files(spark, tmp_path):
    with open(tokenizer_file(BYTE_BPE_JSON), encoding="utf-8") as file:
        token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), file.read(), end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "t")).collect() == []
