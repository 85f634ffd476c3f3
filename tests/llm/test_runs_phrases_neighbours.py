"""Periodic runs, phrases and nearest neighbours against brute force. All rows here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np

from equitas.llm import collocations, periodic_runs, permutation_index


def all_runs(words, least=6, periods=4):
    n, found = len(words), []
    for q in range(1, n // periods + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            run = words[i : j + q]
            smallest = not any(q % d == 0 and run[d:] == run[:-d] for d in range(1, q))
            if smallest and len(run) >= max(least, periods * q):
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def repeating_text(draw, size):
    words = []
    while len(words) < size:
        unit = draw.choices("ab" if draw.random() < 0.5 else "abcdefgh", k=draw.randrange(1, 30))
        words += unit * draw.randrange(1, 9) + unit[: draw.randrange(len(unit) + 1)]
    return words


def test_runs_against_brute_force(spark):
    draw = random.Random(3)
    texts = {i: repeating_text(draw, draw.randrange(1, 300)) for i in range(120)}
    texts |= {200: ["x"] * 5000, 201: ["x"] * 5, 202: ["x"] * 6, 203: list("abc") * 4, 204: (list("abc") * 4)[:-1]}
    rows = [(i, draw.choice((" ", "  ", "\n\t")).join(words), "more") for i, words in texts.items()]
    rows += [(300, None, None), (301, "", ""), (302, " \n ", "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {row.doc_id: row for row in periodic_runs.collapse_runs(documents).collect()}
    digests = {row.doc_id: row for row in periodic_runs.run_digests(documents).collect()}
    assert len(found) == len(digests) == len(rows)
    for doc, text, _ in rows:
        words = (text or "").split()
        runs = all_runs(words)
        assert [tuple(x) for x in found[doc].runs] == runs
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        kept = " ".join(x for i, x in enumerate(words) if i not in dropped)
        assert found[doc].collapsed == kept
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        exponent = 1000 * best[1] // best[2] if runs else None
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        wanted = (doc, len(runs), *best, exponent, sha256(listed.encode()).hexdigest(), sha256(kept.encode()).hexdigest())
        assert tuple(digests[doc]) == wanted


def test_runs_of_an_empty_table(spark):
    assert periodic_runs.run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def plain_collocations(rows, support, top):
    counts, totals = Counter(), Counter()
    for _, lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate({i: i + 32 for i in range(65, 91)})):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < support:
            continue
        longer = [counts[lang, *x] for x in {p[1:] for p in counts if p[0] == lang and len(p) == 4} if list(x[:2]) == words or list(x[1:]) == words]
        if len(words) == 2 and any(x >= support and 100 * x >= 50 * a for x in longer):
            continue
        cuts = [(10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    ranked = []
    for lang in totals:
        best = sorted(x for x in out if x[0] == lang)[:top]
        ranked += [(lang, i + 1, x[3].decode(), -x[2], x[4], x[5], totals[lang], -x[1]) for i, x in enumerate(best)]
    return sorted(ranked)


def test_collocations_against_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(12)] + ["Élan", "the", "THE", "end.", "x,y", "stop!\n", "a\tb", "日本"]
    rows = [(i, draw.choice(("en", "en", "fr", None)), " ".join(draw.choices(words, k=draw.randrange(120)))) for i in range(150)]
    rows += [(1000, "en", None), (1001, "en", ""), (1002, "xx", " .,"), (1003, "fr", "New York City " * 40), (1003, "fr", "New York City " * 40)]
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, lang string, text string, n int").repartition(4)
    for top in (7, 2000):
        found = sorted(tuple(row) for row in collocations.collocations(documents, top=top).collect())
        assert found == plain_collocations(rows, 10, top)
    # A table of candidates without any free bit only costs time.
    full = collocations.candidate_bits(documents.select("doc_id", "lang", "text"), 10, 3, bits=64)
    assert len(full) == 1 and full[0]


def test_scores_beyond_64_bits(spark):
    a, l, r = 10**13 + 7, 10**14 + 9, 10**13 + 8
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert row.select(collocations.score_column()).first()[0] == 10**6 * a * a // (l * r)


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).collect() == []


def embeddings(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return permutation_index.nearest_embeddings(spark, str(folder)).collect()


def exact_neighbours(rows, top=10):
    vectors = {i: np.array(x, np.float32).astype(float) for i, x, _ in rows if x and all(y is not None and np.isfinite(y) for y in x) and any(x)}
    names, table = np.array(list(vectors)), np.array(list(vectors.values()))
    out = {}
    for query in (x for x in vectors if x % 100 == 0):
        distance = np.sqrt(((table - vectors[query]) ** 2).sum(axis=1))
        out[query] = [(int(names[i]), distance[i]) for i in np.lexsort((names, distance)) if names[i] != query][:top]
    return out


def test_neighbours_of_a_small_table_are_exact(spark, tmp_path):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=8).tolist(), "x") for i in range(220)]
    rows += [(1000 + i, rows[100][1], None) for i in range(60)]  # copies of a query's vector
    rows += [(i, x, None) for i, x in ((2000, None), (2100, [0.0] * 8), (2200, [1.0, None] * 4), (2300, [float("nan")] * 8), (2400, [float("inf")] * 8))]
    rows += [rows[0], rows[7]]
    found = embeddings(spark, tmp_path, rows)
    wanted = exact_neighbours(rows)
    assert {(x.query_id, x.rank): x.vec_id for x in found} == {(q, i + 1): x for q, hits in wanted.items() for i, (x, _) in enumerate(hits)}
    assert all(abs(x.score - wanted[x.query_id][x.rank - 1][1]) < 1e-12 for x in found)


def test_neighbours_of_few_or_no_vectors(spark, tmp_path):
    assert embeddings(spark, tmp_path / "none", []) == []
    assert [tuple(x)[:3] for x in embeddings(spark, tmp_path / "two", [(0, [1.0], None), (1, [2.0], None)])] == [(0, 1, 1)]


def test_recall_without_clusters(spark, tmp_path):
    """Directions drawn evenly are the hardest case; with several shards as well."""
    draw = np.random.default_rng(4)
    rows = [(i, x.tolist(), None) for i, x in enumerate(draw.normal(size=(9000, 32)))]
    found = {(x.query_id, x.vec_id) for x in embeddings(spark, tmp_path, rows)}
    wanted = {(q, x) for q, hits in exact_neighbours(rows).items() for x, _ in hits}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)
