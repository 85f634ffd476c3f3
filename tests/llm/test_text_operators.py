"""Operators that look at one text or page at a time. All texts here are made up for the tests."""

from __future__ import annotations

import base64
import itertools
import os
import random

import numpy as np
import pytest
import tiktoken

from equitas.llm import byte_bpe, language, main_text, repetition, url_rules


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


def texts(spark, values, extra="token_ids string"):
    return spark.createDataFrame([(i, x, "x") for i, x in enumerate(values)], f"doc_id long, text string, {extra}")


def test_bpe_equals_tiktoken_and_decodes(spark, ranks):
    draw = random.Random(4)
    values = [None, "", " ", "a" * 3000, "é" * 700, "  x \n\n y ", "x\x1cy z", "<|endoftext|>", "it's 12½"]
    values += ["".join(draw.choices("abceinßñ 'é1,\n", k=draw.randrange(1, 300))) for _ in range(60)] + ["same", "same"]
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(texts(spark, values), ranks), ranks).orderBy("doc_id").collect()
    assert [row.token_ids for row in rows] == [encoding.encode_ordinary(x or "") for x in values]
    assert [bytes(row.decoded) for row in rows] == [(x or "").encode() for x in values]
    assert byte_bpe.encode_texts(texts(spark, []), ranks).count() == 0


def test_bpe_with_any_order_of_ranks():
    """In made-up vocabularies a merge often makes a pair of lower rank."""
    for seed in range(60):
        draw = random.Random(seed)
        tokens = sorted({bytes([b]) for b in range(256)} | {"".join(draw.choices("abc", k=draw.randrange(2, 6))).encode() for _ in range(25)})
        draw.shuffle(tokens)
        own = {token: rank for rank, token in enumerate(tokens)}
        encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=own, special_tokens={})
        values = ["".join(draw.choices("abc", k=draw.randrange(1, 400))) for _ in range(10)]
        found = [np.frombuffer(ids, np.int32).tolist() for ids in byte_bpe.Encoder(own).encode(values)]
        assert found == [encoding.encode_ordinary(x) for x in values]


def test_ranks_are_those_of_the_file(ranks):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE), "rb") as file:
        assert ranks == {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


def test_longest_repeats_against_brute_force():
    draw = random.Random(2)
    for _ in range(200):
        rows = [[draw.randrange(3) for _ in range(draw.randrange(14))] for _ in range(3)]
        first = np.cumsum([0, *map(len, rows)])
        wanted = [
            max([0, *(next((k for k in range(len(x)) if max(i, j) + k >= len(x) or x[i + k] != x[j + k]), 0) for j in range(len(x)) if j != i)])
            for x in rows
            for i in range(len(x))
        ]
        assert repetition.longest_repeats(np.array(sum(rows, []), np.uint64), first).tolist() == wanted


def test_repetition_rules(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    values = [None, "", " \n\t ", "too short", clean, "one two three four five six seven eight nine\n" * 9, clean + " " + clean, clean]
    rows = repetition.judge_repetition(repetition.text_measures(texts(spark, values, "n_words string"))).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [False, False, False, False, True, False, False, True]
    assert [row.n_words for row in rows] == [0, 0, 0, 2, 60, 81, 120, 60]
    assert rows[5].n_dup_lines == 8 and rows[5].n_repeat_words == 81 and rows[6].longest_repeat == 60
    assert repetition.text_measures(texts(spark, [])).count() == 0


def test_language_model_on_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).join(documents.select("doc_id", "lang"), "doc_id").where("held_out")
    right, total = found.where("lang = lang_pred").count(), found.count()
    assert total > 100 and right / total > 0.97


def test_language_odd_rows(spark):
    labelled = spark.createDataFrame([(1, "aaa bbb", "xx"), (2, None, "xx"), (3, "abc", None)], "doc_id long, text string, lang string")
    odd = texts(spark, [None, "", "12 !?", "aaa", "b" * 100_000], "lang_pred string")
    only = language.identify_language(odd, language.fit_language_model(labelled)).orderBy("doc_id").collect()
    assert [row.lang_pred for row in only] == ["und", "und", "und", "xx", "xx"]
    assert all(0 <= row.score <= 1 for row in only) and only[0].score == 0
    none = language.fit_language_model(labelled.where("lang = 'zz'"))
    assert {row.lang_pred for row in language.identify_language(odd, none).collect()} == {"und"}


def test_language_machines_are_fitted_in_tasks(spark, monkeypatch):
    driver, fit = os.getpid(), language.fit_machine

    def in_a_task(*args):
        assert os.getpid() != driver
        return fit(*args)

    monkeypatch.setattr(language, "fit_machine", in_a_task)
    words = {"en": "the cat sat here", "de": "die katze sitzt hier", "fr": "le chat est assis", "zz": "qqq xxx vvv"}
    rows = [(10 * i + k, text, lang) for i, (lang, text) in enumerate(words.items()) for k in range(3)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(labelled)
    assert model.families.classes == ("Germanic", "Romance", "zz") and model.languages["Germanic"].classes == ("de", "en")
    assert language.identify_language(labelled, model).where("lang_pred != lang").count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu, one, two, three</a></ul></nav><div id="cookie-notice">We use cookies, of course.</div>
<div class="sidebar"><p>Side, text, with, many, commas, in, it, really, many</div><div class="wrap"><h1>Title</h1>
<div><p>First &amp; <b>bold</b>,\n  with   space.<p>Second</div><div><p>Tiny.</p><ul><li>one<li>two</ul></div>
<form><p>Search, here</p></form><div class="comments"><p>Great, post, mate, really, really</p></div></div><footer>&copy; me</footer></body></html>"""


def test_main_text():
    assert main_text.main_text(PAGE) == "Title\nFirst & bold, with space.\nSecond\nTiny.\none\ntwo"
    assert [main_text.main_text(x) for x in (None, "", "<nav>x</nav>", "plain &lt; text")] == ["", "", "", "plain < text"]
    assert main_text.main_text("<article>" + "<b>" * 3000 + "deep" + "<p>x</p>") == "deep\nx"


def test_main_text_without_an_article_element():
    long = "".join(f"<p>Part {i}, of a long, long section, {'with many words ' * 12}</p>" for i in range(20))
    page = f"""<body><h1><a href="/own">Headline</a></h1><div><a href="/">Home</a> | <a href="/b">Blog</a></div><div><h2>By me</h2>Bare <b>text</b>
    <div>{long}</div><p>Short.</p><div><p>Short section.</p></div><ul><li><a href="/x">Another page</a></ul></div><p>The end.</p></body>"""
    found = main_text.main_text(page).split("\n")
    assert found[:3] == ["Headline", "By me", "Bare text"] and found[-3:] == ["Short.", "Short section.", "The end."] and len(found) == 26


def test_main_text_with_broken_markup():
    """Marked sections that no browser shows, some of them malformed."""
    assert main_text.main_text("<p>a</p><![foo[bar]]><p>b</p><![ x ]><p>c</p>") == "a\nb\nc"
    assert main_text.main_text("<p>a</p><![endif]--><p>b</p><![CDATA[x]]><![if !IE]>c<![endif]>") == "a\nb\nc"
    assert main_text.main_text("<p>a</p><![never closed") == "a"


@pytest.mark.parametrize("name", ["content with-sidebar", "site has-header", "sidebar-left", "header"])
def test_main_text_keeps_an_article_in_any_wrapper(name):
    body = "<p>First, of all.</p><p>Second</p>"
    assert main_text.main_text(f'<div class="{name}"><nav>Menu</nav><article>{body}</article></div>') == "First, of all.\nSecond"


def test_main_text_of_an_article_alone():
    around = "<div>Words, many words, around, the article, that go on and on</div>"
    teaser = '<div class="related"><article><p>Read this, too</p></article></div>'
    page = f"<body>{around}<article><h1>Title</h1><p>Text, short.</p><article><p>Nice!</p></article></article>{around}{teaser}</body>"
    assert main_text.main_text(page) == "Title\nText, short."


def test_main_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x", 7), (2, None, None, None)], "page_id long, html string, text string, n_chars int")
    assert [tuple(row) for row in main_text.extract_main_text(pages).orderBy("page_id").collect()] == [(1, 7, "a"), (2, None, "")]
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


def test_main_text_of_articles(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    texts_ = main_text.page_texts(spark, sf001)
    assert texts_.count() == pages.count() and texts_.where("n_chars = 0 or text like '%©%'").count() == 0


def test_url_policy_and_mined_rules(spark):
    urls = ["http://a.net/x", "https://x.example.net/en/1", "http://Example.COM/de/1?q=1", "ftp://b.org/fr/", "http://b.org/fr", "http://a.net", None, "nothing"]
    urls += [f"http://bad{i % 3}.shop.biz/win/{i}" for i in range(30)] + [f"http://good{i % 3}.shop.biz/read/{i}" for i in range(30)]
    pages = url_rules.with_host_and_path(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string"))
    pages = pages.withColumn("tokens", url_rules.url_tokens(pages.url, pages.host, pages.path))
    labelled = pages.where("page_id >= 8").withColumn("unwanted", pages.url.contains("/win/"))
    rows = url_rules.judge_urls(pages, url_rules.mine_rules(labelled)).orderBy("page_id").collect()
    assert [row.rule for row in rows[:8]] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [row.verdict for row in rows[:8]] == ["block", "allow", "block", "allow", "allow", "allow", "allow", "allow"]
    assert {row.verdict for row in rows[8:38]} == {"block"} and {row.verdict for row in rows[38:]} == {"allow"}
    assert (rows[6].host, rows[6].path, rows[7].host) == ("", "", "")
    assert url_rules.mine_rules(labelled.limit(0)) is None


def test_url_rules_need_the_same_evidence_in_any_table(spark):
    def mined(rows):
        rules = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, unwanted boolean"))
        return [row.rule for row in rules.collect()]

    bad = [(["host=bad"], True)] * 12
    assert mined(bad + [(["host=good"], False)] * 20_000) == [[["host=bad"]]]
    # Two URLs are no evidence, and neither is a share that all URLs have.
    assert mined([(["host=rare"], True)] * 2 + [(["host=good"], False)] * 300) == []
    assert mined([(["host=any"], i % 4 > 0) for i in range(400)]) == []


def test_url_rules_against_all_combinations(spark):
    """Every combination of tokens is tried: a URL is blocked if it holds one with enough evidence."""
    draw = random.Random(7)
    rows = []
    for _ in range(400):
        held = {x for x in "abcdef" if draw.random() < 0.5}
        held |= {"all"} | ({"a2", "a3"} if "a" in held else set())
        rows.append((sorted(held), draw.random() < (0.95 if {"a", "b"} <= held or {"c", "d", "e"} <= held else 0.1)))
    share = sum(bad for _, bad in rows) / len(rows)
    wanted, tokens = [], sorted({x for held, _ in rows for x in held})
    for size in range(1, len(tokens) + 1):
        for rule in map(set, itertools.combinations(tokens, size)):
            hits = [bad for held, bad in rows if rule <= set(held)]
            if sum(hits) >= 10 and sum(hits) / len(hits) >= 0.6 and sum(hits) / len(hits) - share > 3 * (share * (1 - share) / len(hits)) ** 0.5:
                wanted.append(rule)
    table = spark.createDataFrame(rows, "tokens array<string>, unwanted boolean")
    new = [(["a3", "b"],), (["a2"],), ([],), (["c", "d", "e", "x"],), (["all", "b"],)]
    urls = table.select("tokens").union(spark.createDataFrame(new, "tokens array<string>"))
    found = {tuple(row.tokens) for row in url_rules.match_rules(urls, url_rules.mine_rules(table)).collect()}
    assert found == {tuple(x) for x in [held for held, _ in rows] + [x for x, in new] if any(rule <= set(x) for rule in wanted)}
    assert 0 < len(found) < len({tuple(held) for held, _ in rows})


def test_url_rules_with_many_tokens_of_the_same_urls(spark):
    shared = [f"path=part{i:02}" for i in range(30)]
    rows = [([*shared, f"host=h{i}"], True) for i in range(12)] + [(["host=good"], False)] * 100
    rules = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, unwanted boolean"))
    assert [row.rule for row in rules.collect()] == [[shared]]
