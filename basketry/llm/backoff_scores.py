"""How well the rest of the corpus predicts each document: stupid-backoff scores of word pairs.

A word after another one scores count(pair) / count(first word); a pair that no
other document has backs off to ``discount`` times the second word's share of
all words. All pairs of the corpus are dealt by their first word, so a pair's
count, its context's count and every place it occurs at meet in one shard.
Very frequent first words, of which there can only be a bounded number, are
dealt by the whole pair instead, and their counts are known everywhere. So are
those of very frequent pairs, which are summed per document before they travel
and then dealt by document too. No shard grows with a word's or pair's share of
the corpus. Word pairs travel packed, many documents to a row.

Words are told apart by 32 bits of a hash, and pairs by both words' numbers:
among ten million distinct words about one in 400 shares its number, and so its
count, with another.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_END, _START = 0, 1  # stand for what follows the last word and precedes the first
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PACKED = "shard int, kind int, docs binary, counts binary, first binary, second binary"


def word_numbers(text: str) -> np.ndarray:
    """A 32-bit number from 2 on for every word of a text, split at ASCII white space."""
    words = text.encode("utf-8", "replace").split()
    return (np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(32)).astype(np.uint32).clip(2)


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value its place in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(32) | second


@dataclass(frozen=True)
class Frequent:
    """Sorted numbers of frequent words and pairs with their counts, and the number of all words."""

    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    total: int


def frequent_parts(docs: DataFrame, share: float) -> Frequent:
    """Exact counts of the words and pairs that make up at least about ``share`` of the corpus.

    What is that frequent has at least that share of some batch of texts, so
    batches name candidates, which are then counted everywhere.
    """
    def count(chosen: np.ndarray | None):
        def run(batches):
            for texts in batches:
                numbers = [w for w in map(word_numbers, texts.text) if len(w)]
                words = np.concatenate([np.zeros(0, np.uint32), *numbers])
                least = share * len(words)
                wanted = lambda found, n: n >= least if chosen is None else _find(chosen, found)[1]
                found, n = np.unique(words, return_counts=True)
                keep = wanted(found.astype(np.uint64), n)
                often = _find(found[keep], words)[1]
                both = often[:-1] & often[1:]
                both[np.cumsum([len(w) for w in numbers], dtype=np.int64)[:-1] - 1] = False  # across two texts
                pair, m = np.unique(_pairs(words[:-1][both], words[1:][both]), return_counts=True)
                kept = wanted(pair, m)
                yield pd.DataFrame({"part": np.concatenate([found[keep].astype(np.uint64), pair[kept], np.zeros(1, np.uint64)]).view(np.int64),
                                    "n": np.concatenate([n[keep], m[kept], [len(words)]])})
        rows = docs.select("text").mapInPandas(run, "part long, n long").groupBy("part").agg(F.sum("n").alias("n")).collect()
        return {r["part"] & 2**64 - 1: r["n"] for r in rows}

    named = count(None)
    total = named.pop(0, 0)
    # a batch's share can be high in a small batch only: drop what cannot matter to bound the list
    exact = count(np.array(sorted(w for w, n in named.items() if n >= share * total / 4), np.uint64))
    exact.pop(0, None)
    parts = np.array(sorted(exact), np.uint64)
    counts = np.array([exact[int(w)] for w in parts], np.int64)
    single = int(np.searchsorted(parts, np.uint64(2**32)))
    return Frequent(parts[:single].astype(np.uint32), counts[:single], parts[single:], counts[single:], total)


def _pack(shard: np.ndarray, doc: np.ndarray, first: np.ndarray, second: np.ndarray | None, ids: np.ndarray,
          kind: int) -> pd.DataFrame:
    """One row for each shard; its entries lie document by document."""
    order = np.argsort(shard, kind="stable")
    edges = np.flatnonzero(np.diff(shard[order], prepend=-1))
    rows = []
    for part in np.split(order, edges[1:]) if len(order) else []:
        change = np.flatnonzero(np.diff(doc[part], prepend=-1))
        rows.append((int(shard[part[0]]), kind, ids[doc[part[change]]].astype(np.int64).tobytes(),
                     np.diff(np.append(change, len(part))).astype(np.int32).tobytes(),
                     first[part].tobytes(), b"" if second is None else second[part].tobytes()))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _PACKED.split(", ")])


def _unpack(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(number of the entry's document, first, second, ids of the numbered documents)."""
    ids, doc = np.unique(np.frombuffer(b"".join(pdf.docs), np.int64), return_inverse=True)
    counts = np.frombuffer(b"".join(pdf.counts), np.int32)
    return (np.repeat(doc, counts), np.frombuffer(b"".join(pdf["first"]), np.uint32),
            np.frombuffer(b"".join(pdf.second), np.uint32), ids)


def _totals(keys: np.ndarray) -> np.ndarray:
    """For every entry how often its key occurs."""
    _, where, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[where]


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys ^ keys >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)


def _pack_frequent(pair: np.ndarray, ids: np.ndarray, shards: int) -> pd.DataFrame:
    """One row for each shard, with the pairs of every document and how often each occurs there."""
    pairs, pair = np.unique(pair, return_inverse=True)
    docs, doc = np.unique(ids, return_inverse=True)
    found, n = np.unique(doc * len(pairs) + pair, return_counts=True)
    doc, pair = docs[found // max(len(pairs), 1)], pairs[found % max(len(pairs), 1)]
    shard = _shard((pair ^ doc.astype(np.uint64) * _MIX) * _MIX, shards)
    order = np.argsort(shard, kind="stable")
    edges = np.flatnonzero(np.diff(shard[order], prepend=-1))
    rows = [(int(shard[part[0]]), 3, doc[part].tobytes(), n[part].astype(np.int32).tobytes(), pair[part].tobytes(), b"")
            for part in (np.split(order, edges[1:]) if len(order) else [])]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _PACKED.split(", ")])


def dealt_pairs(docs: DataFrame, common: Frequent, shards: int) -> DataFrame:
    """All word pairs of the documents, packed, in the shard where each is to be scored."""
    def split(batches):
        for pdf in (batch[k:k + 2000] for batch in batches for k in range(0, len(batch), 2000)):
            words = [word_numbers(t) for t in pdf.text]
            sizes = np.array([len(w) + 1 if len(w) else 0 for w in words])
            first = np.concatenate([np.zeros(0, np.uint32), *[np.append(np.uint32(_START), w) for w in words if len(w)]])
            second = np.concatenate([np.zeros(0, np.uint32), *[np.append(w, np.uint32(_END)) for w in words if len(w)]])
            doc, ids = np.repeat(np.arange(len(words)), sizes), pdf.doc_id.to_numpy(np.int64)
            known, pair = _find(common.words, first)[1], _pairs(first, second)
            often = _find(common.pairs, pair)[1] | (first == _START) & _find(common.words, second)[1]
            yield _pack_frequent(pair[often], ids[doc[often]], shards)
            rest = ~often & ~(known & (second == _END))  # the last word counts for nothing but its own number
            first, second, doc, by_pair = first[rest], second[rest], doc[rest], (known | (first == _START))[rest]
            mixed = first.astype(np.uint64) + np.where(by_pair, second, 0).astype(np.uint64) * _MIX
            yield _pack(_shard(mixed, shards), doc, first, second, ids, 0)

    return docs.mapInPandas(split, _PACKED)


def backoff_scores(docs: DataFrame, discount: float = 0.4, frequent: float = 0.001, shard_words: int = 1_500_000) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for each id, natural logarithms.

    A document's own pairs do not count as evidence for it. NULL and empty
    texts have no words, a sum of 0 and a NULL mean. Rows that share an id are
    one document; rows without an id are scored together, as one row with a
    NULL id.
    """
    # the smallest number stands for a missing id, as packed ids cannot be NULL
    missing = -2**63
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(missing)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1  # a word takes two bytes at least
    common = frequent_parts(docs, min(frequent, 2 * shard_words / size))
    total, shards = common.total, 1 + common.total // shard_words
    backed_off = lambda place: np.log(discount * common.word_counts[place] / total)

    def score_frequent(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        ids, pair = np.frombuffer(b"".join(pdf.docs), np.int64), np.frombuffer(b"".join(pdf["first"]), np.uint64)
        order = np.lexsort((pair, ids))
        ids, pair = ids[order], pair[order]
        new = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (pair[1:] != pair[:-1])))
        own = np.add.reduceat(np.frombuffer(b"".join(pdf.counts), np.int32)[order].astype(np.int64), new)
        ids, pair = ids[new], pair[new]
        score = backed_off(_find(common.words, (pair & np.uint64(2**32 - 1)).astype(np.uint32))[0])
        place, counted = _find(common.pairs, pair)  # the others are first words of a document
        at = np.flatnonzero(counted)
        others = common.pair_counts[place[at]] - own[at]
        at, others = at[others > 0], others[others > 0]
        context = common.word_counts[_find(common.words, (pair[at] >> np.uint64(32)).astype(np.uint32))[0]]
        score[at] = np.log(others / np.maximum(context, others))
        return ids, own * score

    def score_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
        number, often = int(pdf["shard"].iloc[0]), pdf[pdf.kind == 3]
        doc, first, second, ids = _unpack(pdf[pdf.kind == 0])
        _, pair = np.unique(_pairs(first, second), return_inverse=True)
        others = np.bincount(pair)[pair] - _totals(pair.astype(np.int64) * len(ids) + doc)
        place, is_known = _find(common.words, first)
        context = _totals(first)
        context[is_known] = common.word_counts[place[is_known]]
        scored = (others > 0) & (second != _END) & (first != _START)
        sums = np.bincount(doc[scored], np.log(others[scored] / np.maximum(context, others)[scored]), len(ids))
        again = (second != _END) & ~scored
        place, here = _find(common.words, second)
        here &= again
        sums += np.bincount(doc[here], backed_off(place[here]), len(ids))
        again &= ~here
        # counts of the words that are known only here follow them to the shard that asks for them
        alone, n = np.unique(first[~is_known & (first != _START)], return_counts=True)
        to = lambda w: _shard(w.astype(np.uint64), shards)
        scores = [(ids, sums)] + ([score_frequent(often)] if len(often) else [])
        sent = pd.DataFrame([(number, 2, i.tobytes(), b"", x.tobytes(), b"") for i, x in scores],
                            columns=[c.split()[0] for c in _PACKED.split(", ")])
        table = _pack(to(alone), np.zeros(len(alone), int), alone, n.astype(np.uint32), np.zeros(1), 1)
        asked = _pack(to(second[again]), doc[again], second[again], None, ids, 0)
        return pd.concat([sent, table, asked])

    def score_words(pdf: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"doc_id": np.frombuffer(a, np.int64), "log_score": np.frombuffer(b, float)})
               for a, b in zip(pdf.docs[pdf.kind == 2], pdf["first"][pdf.kind == 2])]
        table, asked = pdf[pdf.kind == 1], pdf[pdf.kind == 0]
        words = np.frombuffer(b"".join(table["first"]), np.uint32)
        counts = np.frombuffer(b"".join(table.second), np.uint32)
        order = np.argsort(words)
        words, counts = words[order], counts[order]
        if len(asked):
            ids, doc = np.unique(np.frombuffer(b"".join(asked.docs), np.int64), return_inverse=True)
            doc = np.repeat(doc, np.frombuffer(b"".join(asked.counts), np.int32))
            word = np.frombuffer(b"".join(asked["first"]), np.uint32)
            found = counts[np.searchsorted(words, word)]
            out.append(pd.DataFrame({"doc_id": ids, "log_score": np.bincount(doc, np.log(discount * found / total), len(ids))}))
        # a shard holds a part of nearly every document, so parts travel packed, many documents to a row
        result = pd.concat(out).groupby("doc_id").log_score.sum() if out else pd.Series(np.zeros(0), np.zeros(0, np.int64))
        ids, scores = result.index.to_numpy(np.int64), result.to_numpy()
        part = _shard(ids.astype(np.uint64) * _MIX, shards)
        order = np.argsort(part, kind="stable")
        return pd.DataFrame([(int(part[k[0]]), ids[k].tobytes(), scores[k].tobytes())
                             for k in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(k)], columns=["part", "ids", "scores"])

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({"doc_id": np.frombuffer(b"".join(pdf.ids), np.int64), "log_score": np.frombuffer(b"".join(pdf.scores), float)})
        return found.groupby("doc_id", as_index=False).log_score.sum()

    sums = (dealt_pairs(docs, common, shards).groupBy("shard").applyInPandas(score_pairs, _PACKED)
            .groupBy("shard").applyInPandas(score_words, "part int, ids binary, scores binary")
            .groupBy("part").applyInPandas(add, "doc_id long, log_score double"))
    sizes = docs.groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast("long").alias("n_words"))
    return sizes.join(sums, "doc_id", "left").select(
        F.nullif("doc_id", F.lit(missing)).alias("doc_id"), "n_words", F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
        F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
