"""Fixed quality rules: counts over a text and a calibrated n-gram classifier.

The counts follow plain definitions (see ``text_counts``). The classifier is a
logistic regression over hashed words and byte trigrams, trained with numpy on
a bounded sample of labelled documents and calibrated on rows it did not see.
Texts are scored in Arrow batches; a document stays if its counts and its
probability both clear fixed thresholds.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.labels import fit_calibration, labelled_sample, sigmoid

BUCKETS = 2048  # for words, and as many for byte trigrams
SYMBOLS = "#*$%&|<>"
_RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "probability double")


@dataclass(frozen=True)
class Thresholds:
    """A document stays with ``min_words`` words, at most this share of repeated words, and this probability."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.3


def text_counts(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Counts of a text whose ``words`` are split at ASCII white space.

    In order: words; code points in words; symbols; lines with a word that
    equal an earlier line; words inside any three-word window that occurs at
    least twice in the text.
    """
    white = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        end = 0
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 3 - max(end, i)
                end = i + 3
    return len(words), len(text) - white, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def ngram_profile(raw: bytes, words: list[bytes]) -> np.ndarray:
    """Square roots of the shares of hashed words, then of hashed byte trigrams; zeros where there are none."""
    out = np.zeros(2 * BUCKETS, np.float32)
    if words:
        hashed = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % BUCKETS
        out[:BUCKETS] = np.sqrt(np.bincount(hashed, minlength=BUCKETS) / len(words))
    if len(raw) > 2:
        b = np.frombuffer(raw, np.uint8).astype(np.uint32)
        mixed = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA6B) ^ b[2:] * np.uint32(0xC2B2AE35)) >> 21
        out[BUCKETS:] = np.sqrt(np.bincount(mixed, minlength=BUCKETS) / len(mixed))
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 250) -> tuple[np.ndarray, float]:
    """Weights and offset by full-batch gradient steps (Adam)."""
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    m, v = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    for t in range(1, steps + 1):
        error = (sigmoid(x @ w + np.float32(b)) - y).astype(np.float32)
        g = np.append(x.T @ error / len(y) + penalty * w, error.mean())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        step = 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
        w, b = (w - step[:-1]).astype(np.float32), b - step[-1]
    return w, float(b)


def train_quality_ngrams(docs: DataFrame, labels: DataFrame, learn: Column, max_rows: int = 4000,
                         label: str = "quality") -> tuple[np.ndarray, float]:
    """Calibrated weights and offset from at most about ``max_rows`` labelled documents.

    Without labelled rows of both kinds the weights are zero and every probability is 1 / 2.
    """
    def encode(batches):
        for pdf in batches:
            raw = [t.encode("utf-8", "replace") for t in pdf.text]
            yield pd.DataFrame({"doc_id": pdf.doc_id, "label": pdf.label,
                                "x": [ngram_profile(r, r.split()).astype(np.float16).tobytes() for r in raw]})

    rows = labelled_sample(docs, labels, label, learn, max_rows).mapInPandas(
        encode, "doc_id long, label int, x binary").toPandas().sort_values("doc_id", ignore_index=True)
    y = rows.label.to_numpy(float)
    if len(set(y)) < 2:
        return np.zeros(2 * BUCKETS, np.float32), 0.0
    x = np.frombuffer(b"".join(rows.x), np.float16).reshape(len(rows), -1).astype(np.float32)
    held = np.arange(len(rows)) % 5 == 4
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held = np.zeros(len(rows), bool)
    w, b = fit_logistic(x[~held], y[~held])
    part = held if held.any() else ~held
    slope, offset = fit_calibration(x[part] @ w + b, y[part], 1 - y[part])
    return (w * slope).astype(np.float32), b * slope + offset


def apply_quality_rules(docs: DataFrame, model: tuple[np.ndarray, float], thresholds: Thresholds = Thresholds()) -> DataFrame:
    """``docs`` with a column ``quality`` of counts, ``probability``, ``base_failed`` and ``kept``.

    All rows and columns stay as they are, but for an earlier column
    ``quality``, which is replaced. A NULL or empty text has no words and fails.
    """
    weights, offset = model

    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            raw = text.encode("utf-8", "replace")
            words = raw.split()
            rows.append((*text_counts(text, words), float(sigmoid(ngram_profile(raw, words) @ weights + offset))))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in _RESULT.split(", ")])

    measured = docs.withColumn("quality", F.pandas_udf(measure, _RESULT)(F.coalesce("text", F.lit(""))))
    failed = ((F.col("quality.n_words") < thresholds.min_words)
              | (100 * F.col("quality.n_repeat_words") > thresholds.max_repeat_percent * F.col("quality.n_words")))
    return measured.withColumn("quality", F.col("quality").withField("base_failed", failed).withField(
        "kept", ~failed & (F.col("quality.probability") >= thresholds.min_probability)))
