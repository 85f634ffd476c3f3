"""Language identification in two steps: the language family first, then the language within it.

Every step is a set of one-versus-one linear support vector machines over
hashed letter trigrams of the lower-cased text.  They are trained on a bounded
sample of labelled documents (``PER_LANGUAGE`` of each language); prediction
reads every whole text and nothing else.

A null text, or one without any letter, is ``und`` with score 0.  A training
set without labels makes every text ``und``; one with a single language gives
that language to every text with a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitas.llm.texts import text_bytes, text_slices
from equitas.sources.sinks import checkpoint_dir

UNKNOWN = "und"
DIMENSIONS = 1 << 12
#: Most labelled documents used of each language.
PER_LANGUAGE = 400

#: Closely related languages by family; a language not named here is a family of its own.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Uralic": ("et", "fi", "hu"),
    "Indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}

#: Letters of any script keep their bytes; other ASCII signs become a space.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def trigram_profiles(column: pa.Array) -> np.ndarray:
    """One row per lower-cased text: square roots of the shares of its hashed letter trigrams."""
    data, offsets = text_bytes(column)
    rows = len(column)
    letters = _FOLD[data].astype(np.uint32)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    before[offsets[:-1][offsets[:-1] < len(data)]] = 32
    after[offsets[1:][offsets[1:] > 0] - 1] = 32
    cell = (before * np.uint32(0x9E3779B1) + letters * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    used = (letters != 32) | (before != 32)
    counts = np.bincount(row[used] * DIMENSIONS + cell[used], minlength=rows * DIMENSIONS).reshape(rows, DIMENSIONS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


@dataclass(frozen=True)
class Machines:
    """One-versus-one machines between classes: a positive margin of column ``i`` speaks for ``pairs[i][0]``."""

    classes: tuple[str, ...]
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class number and score in 0..1 of each row: the mean probability over the machines of the class."""
        support = np.zeros((len(profiles), len(self.classes)))
        if not self.pairs:
            return np.zeros(len(profiles), np.int64), np.ones(len(profiles))
        chance = 1 / (1 + np.exp(-3 * (profiles @ self.weights + self.bias)))
        for k, (a, b) in enumerate(self.pairs):
            support[:, a] += chance[:, k]
            support[:, b] += 1 - chance[:, k]
        best = support.argmax(axis=1)
        return best, support[np.arange(len(best)), best] / (len(self.classes) - 1)


def fit_machine(profiles: np.ndarray, sign: np.ndarray, penalty: float = 1e-3, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with squared hinge loss.

    Both classes weigh the same however many rows they have.
    """
    weight = np.where(sign > 0, 0.5 / (sign > 0).sum(), 0.5 / (sign < 0).sum())
    x = np.ones((len(profiles), profiles.shape[1] + 1))
    x[:, :-1] = profiles
    w, look, pace = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 1 / (4 + penalty)
    for k in range(rounds):
        slack = np.maximum(0, 1 - sign * (x @ look))
        step = look - pace * (penalty * look - 2 * x.T @ (weight * sign * slack))
        look, w = step + k / (k + 3) * (step - w), step
    return w[:-1], float(w[-1])


def machines_between(classes: tuple[str, ...], fitted: dict[tuple[str, str], tuple[np.ndarray, float]]) -> Machines:
    """The machines between ``classes`` (in ascending order), from the weights and bias ``fitted`` for each pair of them."""
    pairs = tuple(combinations(range(len(classes)), 2))
    weights, bias = np.zeros((DIMENSIONS, len(pairs)), np.float32), np.zeros(len(pairs), np.float32)
    for k, (a, b) in enumerate(pairs):
        weights[:, k], bias[k] = fitted[classes[a], classes[b]]
    return Machines(classes, pairs, weights, bias)


@dataclass(frozen=True)
class LanguageModel:
    families: Machines
    languages: dict[str, Machines]

    def predict(self, profiles: np.ndarray) -> tuple[list[str], np.ndarray]:
        family, score = self.families.predict(profiles)
        out, scores = np.full(len(profiles), UNKNOWN, object), score.astype(float)
        for k, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == k)
            language, within = self.languages[name].predict(profiles[rows])
            out[rows] = np.array(self.languages[name].classes, object)[language]
            scores[rows] *= within
        return out.tolist(), scores


def fit_language_model(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit on at most ``per_language`` rows of each ``lang``; ``labelled`` has ``doc_id``, ``text`` and ``lang``.

    The documents with the smallest hashes of their ids are taken, so they are
    the same whatever the partitioning.  Only ids whose hash lies in the lowest
    part of its range, about twice as many as needed, are put in order.  A
    repeated id counts once.  Each machine is fitted in a task of its own; only
    their weights reach the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    ids = usable.select("doc_id", "lang").distinct()
    share = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(2.0**53)
    low = ids.join(ids.groupBy("lang").agg(F.count("*").alias("rows")), "lang").where(share * F.col("rows") < 2 * per_language + 100)
    order = Window.partitionBy("lang").orderBy(share, "doc_id")
    chosen = low.withColumn("at", F.row_number().over(order)).where(F.col("at") <= per_language).select("doc_id", "lang")
    # The ids sent to all tasks are few and small.
    sample = usable.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min(F.lower("text")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, rows=256):
            profiles = trigram_profiles(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"), pa.array([x.tobytes() for x in profiles], pa.binary())],
                names=["doc_id", "lang", "profile"],
            )

    spark, kind = labelled.sparkSession, dict(labelled.dtypes)["doc_id"]
    checkpoint_dir(spark)
    rows = sample.select("doc_id", "lang", "text").mapInArrow(run, f"doc_id {kind}, lang string, profile binary").checkpoint()
    languages = sorted(row["lang"] for row in rows.select("lang").distinct().collect())
    if not languages:
        return None
    members: dict[str, list[str]] = {}
    for language in languages:
        members.setdefault(FAMILY_OF.get(language, language), []).append(language)
    # A machine tells two families apart, or two languages of one family.
    machines: list[tuple[str | None, str, str]] = [(None, *pair) for pair in combinations(sorted(members), 2)]
    machines += [(family, *pair) for family, names in members.items() for pair in combinations(names, 2)]
    sides = [
        (number, language, sign)
        for number, (family, *pair) in enumerate(machines)
        for name, sign in zip(pair, (1.0, -1.0), strict=True)
        for language in (members[name] if family is None else [name])
    ]

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
        profiles = text_bytes(table["profile"].combine_chunks())[0].view(np.float32).reshape(-1, DIMENSIONS)
        weights, bias = fit_machine(profiles, table["sign"].to_numpy())
        return pa.table({"machine": table["machine"][:1], "weights": pa.array([weights.tobytes()], pa.binary()), "bias": pa.array([bias])})

    fitted: dict[str | None, dict[tuple[str, str], tuple[np.ndarray, float]]] = {}
    if machines:
        dealt = rows.join(F.broadcast(spark.createDataFrame(sides, "machine int, lang string, sign double")), "lang")
        for row in dealt.groupBy("machine").applyInArrow(fit, "machine int, weights binary, bias double").collect():
            family, one, other = machines[row["machine"]]
            fitted.setdefault(family, {})[one, other] = np.frombuffer(row["weights"]), row["bias"]
    within = {family: machines_between(tuple(names), fitted.get(family, {})) for family, names in members.items()}
    return LanguageModel(machines_between(tuple(sorted(members)), fitted.get(None, {})), within)


def identify_language(df: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (columns of these names are replaced).

    The text travels to the tasks in a lower-cased copy; ``df``'s own columns stay as they are.
    """
    rest = df.drop("lang_pred", "score")
    copy = "_lower_case_text"
    schema = rest.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    for field in schema.fields[-2:]:
        field.nullable = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, copy, rows=256):
            known = part.column(copy).is_valid().to_numpy(zero_copy_only=False)
            names, scores = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            if model is not None and known.any():
                found, score = model.predict(trigram_profiles(part.column(copy).filter(pa.array(known))))
                names[known], scores[known] = found, score
            kept = [part.column(name) for name in part.schema.names if name != copy]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(names.tolist(), pa.string()), pa.array(scores)],
                names=[*(name for name in part.schema.names if name != copy), "lang_pred", "score"],
            )

    with_letters = F.when(F.col(text).rlike(r"\p{L}"), F.lower(F.col(text)))
    return rest.withColumn(copy, with_letters).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by id, never used for training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labels of four fifths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(documents.where(~held_out()).select("doc_id", "text", "lang"))
    found = identify_language(documents.select("doc_id", F.col("text")).withColumn("held_out", held_out()), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
