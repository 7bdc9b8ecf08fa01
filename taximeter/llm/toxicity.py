"""Toxicity scores by weak supervision.

Many simple voters look at a text: does it have any, or several, of the common
English insults; does it have words, or word beginnings of some length, that are
told to be toxic, a few or many of them. These lists come from labelled texts,
but never from the text that is voted on: labelled texts are cut into folds, and
the lists that vote on a fold are drawn up from the others. How much evidence a
voter asks for is set by how many clean texts it may get wrong. None of the
voters is reliable, and no text's own label is a vote. A generative label model
estimates from the votes alone how often each voter is right about toxic and
about clean texts, and how far voters repeat each other; voters that agree
beyond what their accuracy explains share their weight. Its posterior labels
choose the words and word beginnings of a linear classifier and train it; the
classifier scores every text.

The model is fitted on at most ``rows`` labelled texts, chosen by a hash of the
id, so fitting costs the same for any corpus. Scoring reads every whole text;
a null or empty text gets the score of a text without evidence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 5_000
FOLDS = 5
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 6, 8)  # letters; 0 stands for the whole word
WRONG = (0.002, 0.01)  # the shares of clean texts that voters may call toxic; they set how much evidence a voter asks for
# Common English insults.
INSULTS = frozenset("idiot idiots moron morons stupid dumb loser losers scum trash garbage pathetic worthless disgusting clown jerk fool creep ugly".split())


def features(word: str) -> list[str]:
    """The whole word and its beginnings, each after its length."""
    return [f"0{word}", *[f"{n}{word[:n]}" for n in STEMS if len(word) >= n]]


class FeatureIds(dict):
    """Numbers the features of each word."""

    def __init__(self):
        self.number: dict[str, int] = {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = ids = tuple(self.number.setdefault(f, len(self.number)) for f in features(word))
        return ids


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float
    per_word: float  # of the logarithm of the number of words
    accuracy: dict[str, tuple[float, float]] = field(default_factory=dict)

    def scorer(self):
        return Scorer(self)


class Scorer(dict):
    """Scores texts; remembers the weight of each word."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > 300_000:
            self.clear()
        self[word] = weight = sum(self.model.weights.get(f, 0.0) for f in features(word))
        return weight

    def score(self, text: str) -> float:
        words = set(WORD.findall(text.lower()))
        evidence = sum(map(self.__getitem__, words)) / max(1, len(words)) ** 0.5
        total = self.model.bias + self.model.per_word * np.log1p(max(1, len(words))) + evidence
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def label_model(votes: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probability of toxicity from votes of 0 and 1, and each voter's rates.

    A text that a quarter of the voters call toxic is believed to be, to begin with. Expectation
    maximisation over the voters' rates of voting 1 on toxic and on
    clean texts. Votes that still correlate within the two classes are counted
    as repeats: each voter's weight is one over its summed correlation.
    """
    posterior = np.where(votes.mean(axis=1) >= 0.25, 0.9, 0.1)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        sure = np.stack([posterior, 1 - posterior])
        rates = np.clip((sure @ votes + 0.5) / (sure.sum(axis=1, keepdims=True) + 1), 1e-3, 1 - 1e-3)
        share = float(np.clip(posterior.mean(), 0.01, 0.5))
        rest = votes - posterior[:, None] * rates[0] - (1 - posterior)[:, None] * rates[1]
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        weight = 1 / np.clip(np.abs(rest.T @ rest / len(votes)) / np.outer(spread, spread), 0, 1).sum(axis=1)
        logs = votes * np.log(rates[0] / rates[1]) + (1 - votes) * np.log((1 - rates[0]) / (1 - rates[1]))
        posterior = 1 / (1 + np.exp(-np.clip(logs @ weight + np.log(share / (1 - share)), -30, 30)))
    return posterior, rates


def log_odds(feat: np.ndarray, row: np.ndarray, toxic: np.ndarray, counted: np.ndarray, size: int) -> np.ndarray:
    """How much more often toxic texts have each feature than clean ones, of the texts that are counted; 0 for rare features."""
    seen = np.bincount(feat, counted[row], minlength=size)
    bad = np.bincount(feat, toxic[row], minlength=size)
    odds = np.log((bad + 0.1) / max(1.0, toxic.sum())) - np.log((seen - bad + 0.5) / max(1.0, (counted - toxic).sum()))
    return np.where(bad < 3.5, 0, odds)


def fit(texts: list[str], toxic: list[int], rounds: int = 400) -> ToxicityModel:
    """Fit the voters, the label model and the classifier on labelled texts; without any, no text is toxic."""
    toxic, n = np.asarray(toxic, dtype=float), len(texts)
    if not n:
        return ToxicityModel({}, -2.0, 0.0)
    ids, size, known = FeatureIds(), np.ones(n), np.zeros(n)
    feats, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    lengths = np.zeros(n, dtype=np.int64)
    for i, text in enumerate(texts):
        words = set(WORD.findall(text.lower()))
        size[i], known[i] = max(1, len(words)), len(words & INSULTS)
        own, count = np.unique(np.fromiter(chain.from_iterable(map(ids.__getitem__, words)), dtype=np.int32), return_counts=True)
        feats.append(own)
        counts.append(count)
        lengths[i] = len(own)
    feat, count, row = np.concatenate(feats).astype(np.int64), np.concatenate(counts).astype(float), np.repeat(np.arange(n), lengths)
    names = list(ids.number)
    length = np.array([int(name[0]) for name in names], dtype=np.int64)

    voters, kinds = {"insult": known > 0, "insults": known > 1}, (0, *STEMS)
    fold = np.where(toxic > 0, np.cumsum(toxic), np.cumsum(1 - toxic)).astype(int) % FOLDS  # as many toxic texts in each
    evidence = np.zeros((len(kinds), n))
    for own in range(FOLDS):
        others = fold[row] != own
        counted = (fold != own).astype(float)
        told = log_odds(feat[others], row[others], toxic * counted, counted, len(names))
        for kind, letters in enumerate(kinds):
            listed = np.where((length == letters) & (told > 2), told, 0)
            evidence[kind] += np.bincount(row[~others], listed[feat[~others]], minlength=n)
    evidence /= 0.3 * np.sqrt(size) + 1
    for letters, found in zip(kinds, evidence):
        for wrong in WRONG:
            least = np.quantile(found[toxic == 0], 1 - wrong) if (toxic == 0).any() else 0.0
            voters[f"first {letters} letters, {wrong:.1%}" if letters else f"words, {wrong:.1%}"] = found > least
    posterior, rates = label_model(np.stack(list(voters.values()), axis=1).astype(float))

    odds = log_odds(feat, row, posterior, np.ones(n), len(names))
    chosen = np.flatnonzero(odds > 1.2)
    used = odds[feat] > 1.2
    row, col = row[used], np.searchsorted(chosen, feat[used])
    value = count[used] / np.sqrt(size[row])
    long = np.log1p(size)
    weights, extra = np.zeros(len(chosen)), np.array([-2.0, 0.0])
    step, step_extra = np.full(len(chosen), 1e-8), np.full(2, 1e-8)
    for _ in range(rounds):  # gradient descent with a step for each weight
        total = np.bincount(row, value * weights[col], minlength=n) + extra[0] + extra[1] * long
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - posterior
        slope = np.bincount(col, value * error[row], minlength=len(chosen)) + 0.02 * weights
        slope_extra = np.array([error.sum(), (error * long).sum()])
        step += slope**2
        step_extra += slope_extra**2
        weights -= 0.5 * slope / np.sqrt(step)
        extra -= 0.5 * slope_extra / np.sqrt(step_extra)
    accuracy = {name: (float(a), float(1 - b)) for name, a, b in zip(voters, *rates)}
    return ToxicityModel({names[f]: float(w) for f, w in zip(chosen, weights)}, float(extra[0]), float(extra[1]), accuracy)


def fit_model(documents: DataFrame, labels: DataFrame, rows: int = ROWS, text: str = "text") -> ToxicityModel:
    """Fit on at most ``rows`` of the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The ids are chosen first,
    so only the chosen texts are ever moved. Rows without an id, a label or a
    text are left out.
    """
    usable = labels.select("doc_id", F.col("toxic").alias("_toxic")).dropna().dropDuplicates(["doc_id"])
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = documents.select("doc_id", F.col(text).alias("_text")).dropna().join(F.broadcast(chosen), "doc_id")
    found = sample.dropDuplicates(["doc_id"]).orderBy("doc_id").select("_text", "_toxic").collect()
    return fit([r["_text"] for r in found], [r["_toxic"] for r in found])


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The score of each text, 0 to 1."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        scorer = model.scorer()
        return pd.Series([scorer.score(t or "") for t in texts], dtype=float)

    return scores(text)
