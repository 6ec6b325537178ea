"""Toxicity of texts by a small convolutional network.

Words are hashed into an embedding table. Filters of several widths slide over
the embedded words, their largest response over the whole text goes to a
logistic layer, and everything is trained with numpy on a bounded sample.
Because a filter's response is a sum of one table look-up for each word it
spans, scoring needs no matrix products per text. Cut-offs differ by language,
which is guessed from a text's own function words.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.labels import labelled_sample, sigmoid

#: frequent function words by which a text's language is guessed
FUNCTION_WORDS = {
    "de": ("der", "die", "und", "den", "das", "mit", "ist", "nicht", "ein", "von"),
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "was"),
    "es": ("de", "la", "que", "el", "los", "del", "las", "por", "con", "para"),
    "fr": ("de", "la", "le", "et", "les", "des", "est", "dans", "une", "pour"),
}
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Shape:
    """Size of the network and of its training sample."""

    buckets: int = 1 << 17
    dimensions: int = 6
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    min_documents: int = 4
    epochs: int = 6
    max_rows: int = 8_000


@dataclass
class TextNetwork:
    """Trained tables and cut-offs by language.

    ``rows`` maps a word's bucket to its row of ``table``, in which the
    columns for every width and word position stand side by side, so that a
    word costs one look-up; row 0 serves all words that training did not keep.
    """

    rows: np.ndarray
    table: np.ndarray
    bias: dict[int, np.ndarray]
    output: np.ndarray
    offset: float
    cutoffs: dict[str, float] = field(default_factory=dict)

    def logit(self, ids: np.ndarray) -> float:
        found, pooled, column = self.table[self.rows[ids]], [], 0
        for width, bias in self.bias.items():
            edge = np.zeros((max(width - 1, 1 - len(ids)), self.table.shape[1]), np.float32)
            padded = np.concatenate([edge, found, edge]) if width > 1 or not len(ids) else found
            places, total = len(padded) - width + 1, 0
            for j in range(width):
                total = total + padded[j:j + places, column:column + len(bias)]
                column += len(bias)
            pooled.append(total.max(0) + bias)
        return float(np.maximum(np.concatenate(pooled), 0) @ self.output + self.offset)


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters."""
    return _WORD.findall(text.lower())


def word_buckets(words: list[str], buckets: int, known: dict[str, int]) -> np.ndarray:
    """Bucket numbers from 1 on; ``known`` remembers words between calls."""
    for w in set(words).difference(known):
        known[w] = zlib.crc32(w.encode("utf-8", "replace")) % buckets + 1
    return np.fromiter(map(known.__getitem__, words), np.int32, len(words))


def guess_languages(documents: list[np.ndarray], buckets: int) -> list[str]:
    """For each text the language whose function words are most frequent; ties and texts without any go to the first by name."""
    codes = sorted(FUNCTION_WORDS)
    votes = np.zeros((buckets + 1, len(codes)), np.int32)
    for k, code in enumerate(codes):
        votes[word_buckets(list(FUNCTION_WORDS[code]), buckets, {}), k] = 1
    return [codes[int(votes[ids].sum(0).argmax())] for ids in documents]


def train(documents: list[np.ndarray], target: np.ndarray, shape: Shape, seed: int = 7) -> TextNetwork:
    """Fit by stochastic gradient steps (Adam); the gradient of a pooled filter reaches only the words at its maximum.

    Buckets seen in fewer than ``min_documents`` documents stay zero, so a
    word that occurs once cannot be learned by heart. The first embedding
    dimension starts from each bucket's smoothed log odds.
    """
    rng = np.random.default_rng(seed)
    dims, count, widths = shape.dimensions, shape.filters, shape.widths
    seen, positive = np.zeros(shape.buckets + 1), np.zeros(shape.buckets + 1)
    for ids, y in zip(documents, target):
        u = np.unique(ids)
        seen[u] += 1
        positive[u] += y
    usable = (seen >= shape.min_documents).astype(np.float32)
    usable[0] = 0
    rate = min(max(target.mean(), 0.01), 0.99)
    odds = np.log((positive + 2 * rate) / (seen - positive + 2 * (1 - rate))) - np.log(rate / (1 - rate))
    embedding = rng.normal(0, 0.05, (shape.buckets + 1, dims)).astype(np.float32)
    embedding[:, 0] = odds
    embedding *= usable[:, None]
    params = {"e": embedding, "v": np.full(count * len(widths), 0.5, np.float32), "c": np.array([-2.0], np.float32)}
    for w in widths:
        kernel = rng.normal(0, 0.1, (w, dims, count)).astype(np.float32)
        kernel[:, 0, :] += 0.5
        params[f"k{w}"], params[f"b{w}"] = kernel, np.zeros(count, np.float32)
    first = {k: np.zeros_like(p) for k, p in params.items() if k != "e"}
    second = {k: np.zeros_like(p) for k, p in params.items() if k != "e"}
    squares = np.full((shape.buckets + 1, 1), 1e-6, np.float32)
    step, batch = 0, 64
    for _ in range(shape.epochs):
        order = rng.permutation(len(documents))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            grads = {k: np.zeros_like(p) for k, p in params.items() if k != "e"}
            touched, changes = [], []
            for d in chosen:
                ids = documents[d]
                vectors = params["e"][ids]
                pooled, spots = [], []
                for w in widths:
                    padded = np.zeros((len(ids) + 2 * (w - 1) + (not len(ids)), dims), np.float32)
                    padded[w - 1:w - 1 + len(ids)] = vectors
                    places = len(padded) - w + 1
                    reply = sum(padded[j:j + places] @ params[f"k{w}"][j] for j in range(w)) + params[f"b{w}"]
                    at = reply.argmax(0)
                    pooled.append(reply[at, np.arange(count)])
                    spots.append((w, at, padded))
                h = np.concatenate(pooled)
                error = sigmoid(float(np.maximum(h, 0) @ params["v"] + params["c"][0])) - target[d]
                grads["v"] += error * np.maximum(h, 0)
                grads["c"] += error
                back = (error * params["v"] * (h > 0)).reshape(len(widths), count)
                for g, (w, at, padded) in zip(back, spots):
                    grads[f"b{w}"] += g
                    for j in range(w):
                        grads[f"k{w}"][j] += padded[at + j].T * g
                        place = at + j - (w - 1)
                        inside = (place >= 0) & (place < len(ids)) & (g != 0)
                        if inside.any():
                            touched.append(ids[place[inside]])
                            changes.append((params[f"k{w}"][j][:, inside] * g[inside]).T)
            step += 1
            for k, g in grads.items():
                g = g / len(chosen) + 1e-4 * params[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                params[k] -= 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
            if touched:
                rows, where = np.unique(np.concatenate(touched), return_inverse=True)
                change = np.zeros((len(rows), dims), np.float32)
                np.add.at(change, where, np.concatenate(changes) / len(chosen))
                squares[rows] += (change**2).mean(1, keepdims=True)
                params["e"][rows] -= 0.03 * usable[rows, None] * change / np.sqrt(squares[rows])
    kept = np.concatenate([[0], np.flatnonzero(usable)])
    rows = np.zeros(shape.buckets + 1, np.int32)
    rows[kept] = np.arange(len(kept))
    table = np.concatenate([params["e"][kept] @ params[f"k{w}"][j] for w in widths for j in range(w)], axis=1)
    return TextNetwork(rows, table, {w: params[f"b{w}"] for w in widths}, params["v"], float(params["c"][0]))


def calibrate(logits: np.ndarray, target: np.ndarray, languages: np.ndarray) -> dict[str, float]:
    """For each language the logit that separates its labels with the fewest errors, midway between the next two scores.

    A language with under 20 documents of either label takes the cut-off of all languages together.
    """
    def best(x, y):
        order = np.argsort(x, kind="stable")
        x, y = x[order], y[order]
        errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
        least = np.flatnonzero(errors == errors.min())
        k = least[len(least) // 2]
        ends = np.concatenate([[x[0] - 1], x, [x[-1] + 1]])
        return float((ends[k] + ends[k + 1]) / 2)

    common = best(logits, target)
    out = {}
    for code in sorted(FUNCTION_WORDS):
        own = languages == code
        enough = min(target[own].sum(), (1 - target[own]).sum()) >= 20
        out[code] = best(logits[own], target[own]) if enough else common
    return out


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, cutoff: float = 0.7,
                    shape: Shape = Shape(), label: str = "toxic") -> DataFrame:
    """Score every document from 0 to 1 for how likely it is toxic; ``cutoff`` is where a text counts as toxic.

    ``learn`` is a condition on ``doc_id``: only labels of such rows are used,
    of which at most about ``shape.max_rows`` documents train the network (a
    fifth of them sets the cut-offs). Returns one row (doc_id, score) for each
    row of ``docs``. NULL and empty texts have no word and get the score of an
    empty text. Without labelled rows of both kinds every score is 0.
    """
    sample = labelled_sample(docs, labels, label, learn, shape.max_rows)
    buckets = shape.buckets

    def encode(batches):
        known: dict[str, int] = {}
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf.doc_id, "label": pdf.label,
                                "ids": [word_buckets(words_of(t), buckets, known).tobytes() for t in pdf.text]})

    rows = sample.mapInPandas(encode, "doc_id long, label int, ids binary").toPandas()
    rows = rows.sort_values("doc_id", ignore_index=True)
    target = rows.label.to_numpy(float)
    if len(set(target)) < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    documents = [np.frombuffer(b, np.int32) for b in rows.ids]
    held = np.arange(len(rows)) % 5 == 4
    network = train([d for d, h in zip(documents, held) if not h], target[~held], shape)
    part = held if len(set(target[held])) == 2 else np.ones(len(rows), bool)
    logits = np.array([network.logit(d) for d, h in zip(documents, part) if h])
    languages = np.array(guess_languages(documents, buckets))
    network.cutoffs = calibrate(logits, target[part], languages[part])
    shift = float(np.log(cutoff / (1 - cutoff)))
    shared = docs.sparkSession.sparkContext.broadcast(network)  # a few MB, fixed by ``shape``

    def score(batches):
        known: dict[str, int] = {}
        model = shared.value
        for texts in batches:
            ids = [word_buckets(words_of(text), buckets, known) for text in texts]
            cut = [model.cutoffs[code] for code in guess_languages(ids, buckets)]
            yield pd.Series(sigmoid(np.array([model.logit(i) for i in ids]) - np.array(cut) + shift), dtype=float)
            if len(known) > 1_000_000:
                known.clear()

    scored = F.pandas_udf(score, "double", F.PandasUDFType.SCALAR_ITER)
    return docs.select("doc_id", scored(F.coalesce("text", F.lit(""))).alias("score"))
