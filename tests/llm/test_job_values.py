"""Whole jobs on small tables written here, against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from hashlib import sha256

import tiktoken
from pyspark.sql import functions as F

from equitas.llm import byte_bpe, nearest, repeated_passages


def test_token_digests(spark, tmp_path):
    values = [None, "", "Hello, wörld!  It's 12 o'clock\n", "x" * 200 + " end"]
    spark.createDataFrame(list(enumerate(values)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    wanted = []
    for doc, text in enumerate(values):
        ids = encoding.encode_ordinary(text or "")
        digests = (sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or ""))
        wanted.append((doc, len(ids), *digests))
    assert [tuple(row) for row in byte_bpe.token_digests(spark, str(tmp_path)).orderBy("doc_id").collect()] == wanted


def test_deduplicated_passages(spark, tmp_path):
    draw = random.Random(8)
    passages = ["".join(draw.choices("abcdé ", k=draw.randrange(40, 90))) for _ in range(6)]
    rows = [(i, "".join(draw.choice(passages) + draw.choice(("", "-", str(i))) for _ in range(draw.randrange(5)))) for i in range(40)]
    rows += [(100, None), (101, rows[5][1])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    seen, wanted = set(), []
    for doc, text in rows:
        data = (text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        removed = {j for i, part in enumerate(own) if part in seen for j in range(i, i + 50)}
        spans = sum(i - 1 not in removed for i in removed)
        kept = bytes(x for i, x in enumerate(data) if i not in removed)
        wanted.append((doc, len(data), len(removed), spans, sha256(kept).hexdigest()))
        seen.update(own)
    found = repeated_passages.deduplicated_passages(spark, str(tmp_path)).orderBy("doc_id")
    assert [tuple(row)[:5] for row in found.collect()] == wanted


def test_nearest_vectors(spark, tmp_path):
    draw = random.Random(9)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(4)]) for i in range(90)]
    odd = [(100, None), (120, [1.0, None, 0.0, 0.0]), (140, [float("nan")] * 4), (160, [float("inf")] * 4)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = {row.vec_id: [math.floor(64 * x) for x in row.embedding] for row in table.where("vec_id < 90").collect()}
    wanted = []
    for query in range(0, 90, 20):
        scores = sorted((-sum(a * b for a, b in zip(steps[query], x, strict=True)), i) for i, x in steps.items() if i != query)
        wanted += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:20])]
    found = nearest.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", F.col("rank"))
    assert [tuple(row) for row in found.collect()] == wanted
