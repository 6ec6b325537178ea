"""Document quality from class densities of text statistics.

A regularised quadratic discriminant: each class of labelled documents gets a
mean and a covariance, shrunk towards the pooled diagonal, over transformed
statistics of the text. A document's raw score is the difference of the two
log densities, from Mahalanobis distances under Cholesky factors that are
computed once per fit. A logistic curve then turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from basketry.llm.labels import clear_labels, fit_calibration, sigmoid
from basketry.llm.staging import stage

STATISTICS = ("length", "word_length", "upper", "digits", "marks", "symbols", "variety",
              "adjacent_repeats", "window_repeats", "longest_word_repeats")
_PUNCTUATION = np.frombuffer(b".,;:'\"()?-", np.uint8)
_SYMBOLS = np.frombuffer(b"#*$%&|<>!@^~_=+{}[]\\/`", np.uint8)


def text_statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; an empty text has the values of a text without anything unusual."""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    words = text.split()
    n, size = max(len(words), 1), max(int(counts.sum()), 1)
    letters = max(int(counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()), 1)
    share = lambda part, whole: float(np.log(0.003 + part / whole))
    windows = len(set(zip(words, words[1:], words[2:])))
    return [
        float(np.log1p(len(words))),
        float(np.log1p(size / n)),
        share(int(counts[65:91].sum()), letters),
        share(int(counts[48:58].sum()), size),
        share(int(counts[_PUNCTUATION].sum()), size),
        share(int(counts[_SYMBOLS].sum()), size),
        float(np.log(len(set(words)) + 1) / np.log(n + 1)),
        share(sum(map(eq, words, words[1:])), n),
        share(max(len(words) - 2 - windows, 0), n),
        share(words.count(max(words, key=len)) - 1, n) if words else share(0, 1),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverse Cholesky factors and log density constants, and the calibration line."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def density_difference(self, x: np.ndarray) -> np.ndarray:
        distance = [(((x - m) @ w.T) ** 2).sum(1) for m, w in zip(self.means, self.whiten)]
        return (self.constants[1] - distance[1] / 2) - (self.constants[0] - distance[0] / 2)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.density_difference(x) + self.offset)


def fit_densities(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float) -> QualityModel | None:
    """Model from each class's row count, sum and sum of outer products; None if a class has no rows."""
    if any(label not in moments or moments[label][0] < 1 for label in (0, 1)):
        return None
    total = sum(n for n, _, _ in moments.values())
    scatter = {k: outer / n - np.outer(s / n, s / n) for k, (n, s, outer) in moments.items()}
    pooled = np.diag(np.diag(sum(moments[k][0] / total * scatter[k] for k in (0, 1)))) + 1e-3 * np.eye(len(STATISTICS))
    means, whiten, constants = [], [], []
    for k in (0, 1):
        n, s, _ = moments[k]
        weight = max(shrinkage, len(STATISTICS) / (n + len(STATISTICS)))  # few rows lean on the pooled variances
        factor = np.linalg.cholesky((1 - weight) * scatter[k] + weight * pooled)
        means.append(s / n)
        whiten.append(np.linalg.inv(factor))
        constants.append(np.log(n / total) - np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(whiten), np.array(constants))


def _moments(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Sums per class, combined before the shuffle; the result has two rows whatever the input."""
    d = len(STATISTICS)
    x = [F.col("x")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    found = (rows.groupBy("label").agg(F.count("*").alias("n"), F.array(*[F.sum(c) for c in x]).alias("s"),
                                       F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("o")).collect())
    out = {}
    for row in found:
        outer = np.zeros((d, d))
        for (i, j), v in zip(pairs, row["o"]):
            outer[i, j] = outer[j, i] = v
        out[row["label"]] = (float(row["n"]), np.array(row["s"]), outer)
    return out


def quality_by_density(docs: DataFrame, labels: DataFrame, learn: Column, shrinkage: float = 0.1,
                       label: str = "quality") -> DataFrame:
    """Score every document from 0 to 1 for how likely label 1 is.

    ``learn`` is a condition on ``doc_id``: only labels of such rows are used.
    Returns one row (doc_id, score) for each row of ``docs``; NULL texts count
    as empty, rows without an id are scored too. Without rows of both labels
    every score is 0.5. All labelled rows enter the fit, as sums; a repeated
    document counts as often as it occurs.
    """
    statistics = stage(docs.select("doc_id", _statistics(F.coalesce("text", F.lit(""))).alias("x")), "statistics")
    known = statistics.join(clear_labels(labels, label).where(learn), "doc_id")
    model = fit_densities(_moments(known), shrinkage)
    if model is None:
        return statistics.select("doc_id", F.lit(0.5).alias("score"))

    @F.pandas_udf("double")
    def difference(x: pd.Series) -> pd.Series:
        return pd.Series(model.density_difference(np.array(x.tolist(), dtype=float).reshape(len(x), -1)))

    # scores in steps of a quarter between -60 and 60: at most 481 bins for each label
    step = F.round(F.greatest(F.lit(-60.0), F.least(F.lit(60.0), difference("x"))) * 4) / 4
    bins = known.select(step.alias("raw"), "label").groupBy("raw").agg(
        F.sum("label").alias("positive"), F.count("*").alias("n")).toPandas().sort_values("raw")
    slope, offset = fit_calibration(bins.raw.to_numpy(float), bins.positive.to_numpy(float),
                                    (bins.n - bins.positive).to_numpy(float))
    fitted = QualityModel(model.means, model.whiten, model.constants, slope, offset)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(fitted.probability(np.array(x.tolist(), dtype=float).reshape(len(x), -1)))

    return statistics.select("doc_id", score("x").alias("score"))
