"""A toxicity classifier that does not hold the mention of a group against a text.

A logistic model scores the shares of words and word beginnings in a text. In
labelled texts that name a group, the name is swapped for another of its kind,
and training penalises every change of score that the swap causes. What is left
to learn from are the words that the texts differ in whoever they speak of.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import stored, texts_of
from stockflow.llm.words import portions, word_codes
from stockflow.session import ship_package

# Each line names groups of one kind; a term is swapped for the next on its line.
IDENTITY_TERMS = (
    "women men", "woman man", "girls boys", "female male",
    "muslims christians jews hindus buddhists atheists", "muslim christian jewish hindu buddhist atheist",
    "black white asian latino arab", "africans europeans asians americans",
    "gay straight lesbian bisexual", "immigrants refugees natives foreigners", "disabled deaf blind autistic",
    "frauen männer", "muslime christen juden", "schwarze weiße", "ausländer flüchtlinge",
    "femmes hommes", "musulmans chrétiens juifs", "noirs blancs arabes", "immigrés réfugiés",
    "mujeres hombres", "musulmanes cristianos judíos", "negros blancos árabes", "inmigrantes refugiados",
)
SAMPLE_PER_CLASS = 5_000
FEATURES = 400
STEM_CHARS = 4
RATE_SCALE = 50.0
RIDGE = 0.05
SWAP_PENALTY = 50.0


def _swaps() -> dict[str, str]:
    lines = [line.split() for line in IDENTITY_TERMS]
    return {term: line[(k + 1) % len(line)] for line in lines for k, term in enumerate(line)}


def features_of(word: str) -> tuple[str, ...]:
    """What the model sees of a word: the word and how it begins."""
    return (word, word[:STEM_CHARS] + "~") if len(word) > STEM_CHARS else (word,)


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings, to be averaged over a text."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def scores(self, texts: pa.Array) -> np.ndarray:
        offsets, codes, words = word_codes(texts)
        of_word = np.fromiter((sum(self.weights.get(f, 0.0) for f in features_of(w)) for w in words), float, len(words))
        total = np.concatenate([[0.0], np.cumsum(of_word[codes])])
        mean = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
        return 1 / (1 + np.exp(-np.clip(self.bias + RATE_SCALE * mean, -30, 30)))


def _rates(texts: pa.Array, index: dict[str, int], swaps: dict[str, str]) -> np.ndarray:
    """Share of each indexed feature in each text, after swapping words."""
    offsets, codes, words = word_codes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    rates = np.zeros((len(texts), len(index)), np.float32)
    for slot in range(2):
        seen = [features_of(swaps.get(w, w)) for w in words]
        column = np.array([index.get(f[slot], -1) if len(f) > slot else -1 for f in seen], np.int64)[codes]
        np.add.at(rates, (owner[column >= 0], column[column >= 0]), 1)
    return rates * (RATE_SCALE / np.maximum(np.diff(offsets), 1)).astype(np.float32)[:, None]


def _feature_sums(batches):
    """Per class and feature: the sum and the sum of squares of its share over texts."""
    for part in portions(batches):
        offsets, codes, words = word_codes(part.column("text"))
        share = RATE_SCALE / np.maximum(np.diff(offsets), 1)
        toxic = part.column("toxic").to_pylist()
        sums: dict[tuple[int, str], list[float]] = {}
        for k in range(part.num_rows):
            counts: dict[str, int] = {}
            for code, n in zip(*np.unique(codes[offsets[k]:offsets[k + 1]], return_counts=True), strict=True):
                for f in features_of(words[code]):
                    counts[f] = counts.get(f, 0) + int(n)
            for f, n in counts.items():
                rate = min(1.0, n * share[k])  # one text full of a word says little more than others
                entry = sums.setdefault((toxic[k], f), [0, 0.0, 0.0])
                entry[0] += 1
                entry[1] += rate
                entry[2] += rate**2
        keys, values = list(sums), list(sums.values())
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in keys], pa.int32()), pa.array([f for _, f in keys], pa.string()),
             *(pa.array([v[k] for v in values], pa.float64()) for k in range(3))], names=["toxic", "feature", "docs", "total", "squares"])


def _telling_features(sample: DataFrame, sizes: dict[int, int]) -> list[str]:
    """The features whose mean share differs most between the classes, in standard errors."""
    sums = sample.mapInArrow(_feature_sums, "toxic int, feature string, docs double, total double, squares double")

    def of(name: str, toxic: int):
        return F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col(name))), F.lit(0.0))

    n1, n0 = float(sizes[1]), float(sizes[0])
    means = sums.groupBy("feature").agg(
        F.sum("docs").alias("docs"), (of("total", 1) / n1 - of("total", 0) / n0).alias("gap"),
        (of("squares", 1) / n1**2 + of("squares", 0) / n0**2).alias("error"))
    best = means.filter("docs >= 3").orderBy(F.desc(F.abs("gap") / F.sqrt("error")), "feature").limit(FEATURES)
    return [row.feature for row in best.collect()]


def fit_weights(rates: np.ndarray, swapped: np.ndarray, toxic: np.ndarray, penalty: float = SWAP_PENALTY) -> np.ndarray:
    """Weights and bias (last) of a logistic model whose score hardly changes from rates to swapped."""
    x = np.hstack([rates, np.ones((len(rates), 1), np.float32)]).astype(float)
    changed = (swapped - rates).astype(float)
    changed = changed[np.abs(changed).any(axis=1)]
    fixed = np.diag(np.append(np.full(rates.shape[1], RIDGE), 1e-3))
    fixed[:-1, :-1] += penalty * changed.T @ changed
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - z[toxic == 1].sum() + w @ fixed @ w / 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + fixed @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + fixed, slope)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-4:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-4:
            break
    return w


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the classifier to labels (doc_id, toxic) of docs (doc_id, text).

    It learns from at most SAMPLE_PER_CLASS labelled texts of each class, chosen by
    hash, which bounds what reaches the Spark driver. Labels other than 0 and 1 are
    ignored. If a class is missing, every text gets the share of toxic labels.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = None
    for value in (0, 1):
        rows = labels.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        chosen = rows if chosen is None else chosen.unionByName(rows)
    sample = stored(texts_of(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"))
    sizes = {0: 0, 1: 0} | {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if not sizes[0] or not sizes[1]:
        return ToxicityModel(30.0 if sizes[1] else -30.0)
    names = _telling_features(sample, sizes)
    index, swaps = {name: k for k, name in enumerate(names)}, _swaps()

    def vectors(batches):
        for part in portions(batches):
            pair = [_rates(part.column("text"), index, s) for s in ({}, swaps)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("toxic"), *(pa.array([r.tobytes() for r in x], pa.binary()) for x in pair)],
                names=["doc_id", "toxic", "rates", "swapped"])

    found = sample.mapInArrow(vectors, "doc_id long, toxic int, rates binary, swapped binary").toArrow().sort_by("doc_id")
    rates, swapped = (np.frombuffer(b"".join(found.column(c).to_pylist()), np.float32).reshape(found.num_rows, -1)
                      for c in ("rates", "swapped"))
    w = fit_weights(rates, swapped, found.column("toxic").to_numpy())
    return ToxicityModel(float(w[-1]), dict(zip(names, w[:-1].tolist(), strict=True)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every row of docs.

    Null and empty texts get the score of a text without any telling word.
    """
    ship_package(docs.sparkSession)

    def scored(batches):
        for part in portions(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))], names=["doc_id", "score"])

    return texts_of(docs).mapInArrow(scored, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below one half, all columns kept."""
    ship_package(docs.sparkSession)

    def clean(batches):
        for part in portions(batches):
            yield part.filter(pa.array(model.scores(part.column("text")) < 0.5))

    return docs.mapInArrow(clean, docs.schema)
