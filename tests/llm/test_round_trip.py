"""Ids decoded in the encoding pass give back every text."""

from __future__ import annotations

import os

from equitas.llm.byte_bpe import RANKS_FILE, decode_ids, encode_texts, read_ranks


def test_ids_decode_in_the_same_pass(spark):
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    texts = [None, "", " ", "It's 2024,  naïve 字\n\n", "a" * 5000, "one two one two"]
    rows = spark.createDataFrame(list(enumerate(texts)), "number long, text string")
    both = encode_texts(rows, ranks, decoded="bytes")
    again = decode_ids(both, ranks, decoded="later").collect()
    assert {r.number: bytes(r.bytes).decode() for r in again} == {i: text or "" for i, text in enumerate(texts)}
    assert all(r.bytes == r.later for r in again)
