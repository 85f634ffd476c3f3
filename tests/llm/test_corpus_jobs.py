"""Operators that compare documents, against brute force. All rows here are made up for the tests."""

from __future__ import annotations

import random
import re
import time
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

import corpus_pipeline
from equitas.llm import components, jaccard, mixture, nearest, quotations, repeated_passages, suffix_sort


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


def groups_of(nodes, links):
    group = {x: x for x in nodes}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {x: new if g == old else g for x, g in group.items()}
    return group


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    wanted = groups_of({x for link in links for x in link}, links)
    assert {row.node: row.component for row in found.collect()} == {x: g for x, g in wanted.items() if x != g}


def test_similar_groups_against_brute_force(spark):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = [(1000, None), (1001, ""), (1002, " \t"), (1003, "Two words"), (1004, "two  WORDS"), (1005, "x " * 5000)]
    for family in range(12):
        base = draw.choices(words, k=draw.randrange(8, 250))
        for member in range(8):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((family * 10 + member, " ".join(copy)))
    sets = {}
    for doc, text in rows:
        found = (text or "").lower().split()
        sets[doc] = {tuple(found[i : i + 4]) for i in range(len(found) - 3)} or ({tuple(found)} if found else set())
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    result = {row.doc_id: row for row in jaccard.similar_groups(documents(spark, rows), 4, 85).collect()}
    assert {doc: row.n_shingles for doc, row in result.items()} == {doc: len(x) for doc, x in sets.items()}
    assert {doc: row.component_id for doc, row in result.items()} == groups_of(sets, links)


def test_copies_stay_out_of_the_similarity_join(spark, monkeypatch):
    joined, join = [], GroupedData.applyInArrow

    def counted(self, *args):
        joined.append(self._df.count())
        return join(self, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", counted)
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(i, text.upper() if i % 2 else text) for i in range(300)] + [(300, text + " more"), (300, text + " more"), (301, "apart")]
    found = {row.doc_id: row.component_id for row in jaccard.similar_groups(documents(spark, rows)).collect()}
    assert found == dict.fromkeys(range(301), 0) | {301: 301}
    assert len(joined) == 1 and joined[0] <= 3


def test_sorted_suffixes_against_plain_sorting():
    draw = random.Random(1)
    for _ in range(300):
        size, depth = draw.randrange(1, 50), draw.choice((3, 9, 50))
        text = np.array([*(draw.randrange(1, draw.choice((2, 3, 6))) for _ in range(size)), 0], np.uint8)
        parts = list(suffix_sort.sorted_suffixes(text, depth, limit=draw.choice((4, 10**6))))[::-1]
        begins = [text.tobytes()[i : i + depth] for part, _ in parts for i in part.tolist()]
        assert len(begins) == size and begins == sorted(begins)


def without_repeats(rows):
    seen, kept = set(), {}
    for doc, text in rows:
        raw = (text or "").encode()
        strings = [raw[i : i + 50] for i in range(len(raw) - 49)]
        gone = {j for i, x in enumerate(strings) if x in seen for j in range(i, i + 50)}
        kept[doc] = bytes(x for i, x in enumerate(raw) if i not in gone)
        seen.update(strings)
    return kept


@pytest.mark.parametrize("key_documents", [repeated_passages.KEY_DOCUMENTS, 4])
def test_repeated_passages_against_brute_force(spark, monkeypatch, key_documents):
    monkeypatch.setattr(repeated_passages, "KEY_DOCUMENTS", key_documents)
    draw = random.Random(5)
    pool = ["".join(draw.choices("ab é", k=draw.randrange(30, 200))) for _ in range(8)]
    rows = [(0, None), (1, ""), (2, "a" * 400), (3, "a" * 300), (4, "short"), (5, "short")]
    rows += [(i, "".join(draw.choice(pool)[draw.randrange(20) :] for _ in range(draw.randrange(4)))) for i in range(6, 120)]
    found = repeated_passages.remove_repeated_passages(documents(spark, rows).withColumn("kept", F.lit(1)))
    assert {row.doc_id: bytes(row.kept) for row in found.collect()} == without_repeats(rows)


def test_a_widely_shared_passage_is_dealt_over_several_sorts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "KEY_DOCUMENTS", 50)
    sorted_, sort = [], repeated_passages._repeated_spans

    def counted(pieces, *args):
        sorted_.append(pieces.where("piece is not null").groupBy("key").count().agg(F.max("count")).first()[0])
        return sort(pieces, *args)

    monkeypatch.setattr(repeated_passages, "_repeated_spans", counted)
    draw = random.Random(6)
    own = [["".join(draw.choices("abcdefgh ", k=90)) for _ in range(2)] for _ in range(600)]
    passage = "".join(draw.choices("abcdefgh ", k=100))
    rows = [(i, f"{a}|{passage}|{b}") for i, (a, b) in enumerate(own)]
    found = repeated_passages.remove_repeated_passages(documents(spark, rows))
    assert {row.doc_id: bytes(row.kept) for row in found.collect()} == without_repeats(rows)
    assert sorted_[0] < 150


@pytest.mark.parametrize("shard_rows, batch_rows", [(nearest.SHARD_ROWS, nearest.BATCH_ROWS), (90, 11), (5, 40)])
def test_top_scores_against_brute_force(spark, monkeypatch, shard_rows, batch_rows):
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(nearest, "BATCH_ROWS", batch_rows)
    draw = random.Random(3)
    rows = [(i, [draw.randrange(-9, 9) for _ in range(6)]) for i in range(500)] + [(600 + i, [3] * 6) for i in range(100)]
    found = nearest.top_scores(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, 7).collect()
    for query, vector in rows:
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, x, strict=True)), i) for i, x in rows if i != query)[:7]
            assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == scores


def test_top_scores_of_few_odd_and_no_vectors(spark):
    rows = [(0, [1, 2]), (1, []), (2, [-3]), (20, [5, 5, 5])]
    found = nearest.top_scores(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, 5)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 20, 15), (0, 2, 1, 0), (0, 3, 2, -3), (20, 1, 0, 15), (20, 2, 1, 0), (20, 3, 2, -15)]
    assert nearest.top_scores(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)).count() == 0


def test_mixture_shares_and_shortages(spark):
    rows = [(i, "crawl" if i < 600 else "books", "en" if i % 3 else "de", f"s{i % 2}", 10) for i in range(700)]
    sized = spark.createDataFrame(rows, "doc_id long, domain string, language string, source string, tokens long")
    plan = mixture.plan_mixture(sized, F.lit(4000), {("crawl",): 1.0, ("books",): 1.0}, max_epochs=2)
    taken = mixture.take_copies(sized, plan).groupBy("domain").agg(F.sum(F.col("copies") * 10)).collect()
    shares = {domain: tokens for domain, tokens in taken}
    # The books can fill 2 passes of 1,000 tokens; the crawl gets what is left.
    assert shares["books"] == 2000 and 1900 <= shares["crawl"] <= 2000
    short = mixture.plan_mixture(sized, F.lit(9000), {}, max_epochs=2)
    assert {d: t for d, t in mixture.take_copies(sized, short).groupBy("domain").agg(F.sum(F.col("copies") * 10)).collect()}["books"] == 2000


def test_mixture_gives_what_weight_zero_leaves_to_others(spark):
    rows = [(i, "crawl" if i % 2 else "books", "en" if i % 4 < 2 else "de", "s", 10) for i in range(400)]
    sized = spark.createDataFrame(rows, "doc_id long, domain string, language string, source string, tokens long")
    plan = mixture.plan_mixture(sized, F.lit(3000), {("crawl", "de"): 0.0}, max_epochs=1)
    taken = mixture.take_copies(sized, plan).groupBy("domain", "language").agg(F.sum(F.col("copies") * 10)).collect()
    assert {(domain, language): tokens for domain, language, tokens in taken} == {("crawl", "en"): 1000, ("books", "en"): 1000, ("books", "de"): 1000}


def test_long_attributions_go_with_their_quotation(spark):
    rows = [(1, 0, "user", "How do I sort a list?"), (1, 1, "user", "On Monday, " + "long name " * 60 + "wrote:\n> How do I sort a list?\nCall sorted.")]
    found = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert [row.content for row in found.orderBy("turn").collect()] == ["How do I sort a list?", "Call sorted."]


def test_quotation_linking(spark):
    rows = [
        (1, 0, "user", "How do I sort a list?\nIt is long."),
        (1, 1, "assistant", "On Monday X wrote:\n> how do I  sort a list?\nCall sorted."),
        (1, 2, "user", "Thanks."),
        (1, 3, "user", "> > How do I sort a list?\n> Call sorted.\nIs it stable?"),
        (1, 4, None, "> never said\n> > neither"),
        (2, 0, "user", None),
        (2, None, "user", "> Call sorted."),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): r for r in quotations.link_quotations(messages.withColumn("thread", F.lit("x"))).collect()}
    assert {k: r.reply_to for k, r in found.items() if r.reply_to is not None} == {(1, 1): 0, (1, 3): 1}
    assert [found[1, t].thread for t in range(5)] == [0, 0, 2, 0, 4]
    assert [found[1, t].content for t in (1, 3, 4)] == ["Call sorted.", "Is it stable?", "> never said\n> > neither"] and len(found) == len(rows)
    assert found[1, 3].formatted == "<|user|>\nIs it stable?\n"


def linked(spark, texts):
    messages = spark.createDataFrame([(1, i, "user", x) for i, x in enumerate(texts)], "conv_id long, turn long, role string, text string")
    return quotations.link_quotations(messages).orderBy("turn").collect()


@pytest.mark.parametrize("stretch", [quotations.STRETCH, 2])
def test_repeated_lines_do_not_mislead_quotations(spark, monkeypatch, stretch):
    monkeypatch.setattr(quotations, "STRETCH", stretch)
    # Made-up messages with the same greeting and signature.
    said = ["Hi,\nfirst\nBest,\nAnn", "Hi,\nfirst\nsecond\nBest,\nAnn", "Hi,\nthird\nBest,\nAnn"]
    rows = linked(spark, said + ["> " + x.replace("\n", "\n> ") + f"\nanswer {i}" for i, x in enumerate(said)])
    assert [row.reply_to for row in rows] == [None, None, None, 0, 1, 2]
    assert [row.content for row in rows[3:]] == ["answer 0", "answer 1", "answer 2"]


def test_only_quotes_of_earlier_messages_are_removed(spark):
    # Made-up messages.
    own = "Here is the function I wrote:\n\n>>> import os\n> A proverb from elsewhere."
    rows = linked(spark, [own, "Ann wrote:\n\n> >>> import os\n>\nUse pathlib.\n\nAs I wrote:\nno.", ">>> print(1)\nAnd this?"])
    assert [row.content for row in rows] == [own, "Use pathlib.\n\nAs I wrote:\nno.", ">>> print(1)\nAnd this?"]


def test_documents_without_any_label_are_kept(spark):
    docs = documents(spark, [(1, "One two three."), (2, "12 !?"), (3, None), (4, "é")]).withColumn("lang", F.lit(None).cast("string"))
    assert {row.doc_id for row in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (2, "12", "en", "a", 2), (3, "One two three.", None, None, 14), (3, "One two three.", None, None, 14)]])
def test_pipeline_stages_keep_the_columns(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({"tokens": F.lit("own"), "copies": F.lit("own")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        docs = out.checkpoint()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").where("not exact").count() == 0


def test_only_sets_that_can_have_a_partner_are_compared(spark):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(5000)]
    shared = draw.choices(words, k=60)  # a passage that many unrelated texts hold
    rows = [(i, " ".join(draw.choices(words, k=90) + shared)) for i in range(200)]
    rows += [(1000 + i, rows[i][1] + " end") for i in range(3)]
    docs = documents(spark, rows)
    sets = jaccard._sizes(docs, 5).selectExpr("digest", "size", "doc_id AS first").checkpoint()
    likely = jaccard.with_possible_partners(docs, sets, 5, 80)
    assert {row.doc_id for row in likely.collect()} == {0, 1, 2, 1000, 1001, 1002}
    assert {x.doc_id for x in jaccard.similar_groups(docs).collect() if x.doc_id != x.component_id} == {1000, 1001, 1002}


def test_passages_shuffle_the_texts_once(spark):
    passage = " ".join(f"word{i}" for i in range(30))
    rows = [(i, f"{'begin' * i} {passage} end{i}", "web") for i in range(1, 6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated_passages.remove_repeated_passages(documents)
        assert [row.n_spans for row in sorted(found.collect())] == [0, 1, 1, 1, 1]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#\d+, source#\d+", plan)
    assert "LeftAnti" not in plan


def test_finished_steps_of_the_passage_search_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        names = (files.apply(i).getName() for i in range(files.size()))
        return {name for name in names if name.startswith("shuffle_")}

    passage = " ".join(f"word{i}" for i in range(30))
    rows = documents(spark, [(i, f"{passage} end{i // 2}") for i in range(20)])
    before = shuffled()
    found = repeated_passages.remove_repeated_passages(rows)
    until = time.monotonic() + 10
    while (left := shuffled() - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert found.where("n_spans > 0").count() == 19


def test_sorting_and_hashing_take_little_memory():
    text = np.append(np.random.default_rng(1).integers(97, 120, 1_000_000).astype(np.uint8), np.uint8(0))
    peaks = []
    for work in (
        lambda: sum(len(at) for at, _ in suffix_sort.sorted_suffixes(text, 50)),
        lambda: len(repeated_passages.keyed_runs(text, np.array([0, len(text)]), 50)[0]),
    ):
        tracemalloc.start()
        assert work()
        peaks.append(tracemalloc.get_traced_memory()[1] / len(text))
        tracemalloc.stop()
    assert max(peaks) < 25  # bytes for each byte of text
