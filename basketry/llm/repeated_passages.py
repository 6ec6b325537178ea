"""Removal of byte strings that occur earlier in the corpus, by suffix arrays over shards.

Two equal strings of ``length`` bytes hold the same short grams, so they agree
on the gram with the smallest hash, their anchor. Every document is cut into
stretches of strings with one anchor; stretches with equal anchors meet in one
shard, whatever documents they come from. A stretch that repeats an earlier one
byte for byte is settled by its hash, which also keeps very common passages
small. The other stretches whose anchor occurs more than once go, as text, to
the shard's suffix array, where neighbours with common prefixes of ``length``
bytes or more show what occurs earlier.

A phrase that stands in many documents with different text around it can be the
anchor of more stretches than a shard should hold. Such anchors are dealt by
their stretches' hashes, and their strings are compared one by one, by hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import stage
from basketry.llm.suffix_arrays import permuted_common_prefixes, suffix_array

_STRETCH = "doc_id long, start long, strings int"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@dataclass(frozen=True)
class Passages:
    """Length in bytes of the strings to compare and of anchor grams; sizes of shards in stretches and in bytes."""

    length: int = 100
    gram: int = 24
    shard_rows: int = 400_000
    shard_bytes: int = 3_000_000


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class _Hashes:
    """Hashes of all byte ranges of a text, from sums that wrap at 64 bits."""

    _up, _down = _powers(_MULTIPLIER, 1 << 16), _powers(_INVERSE, 1 << 16)
    _bytes = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)

    def __init__(self, raw: np.ndarray):
        if len(raw) > len(_Hashes._up):
            _Hashes._up, _Hashes._down = _powers(_MULTIPLIER, 2 * len(raw)), _powers(_INVERSE, 2 * len(raw))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self._bytes[raw] * self._up[:len(raw)])])

    def of(self, starts, ends) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self._down[starts]
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ x >> np.uint64(29)


def stretches(raw: np.ndarray, how: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, number of strings, anchor hash, content hash) of the stretches of a text, in order.

    A stretch covers the strings that start at ``start`` and at the next
    places, up to their number; all share the anchor at one place.
    """
    count = len(raw) - how.length + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes = _Hashes(raw)
    grams = hashes.of(slice(0, len(raw) - how.gram + 1), slice(how.gram, len(raw) + 1))
    # high half of the hash, then the place: the smallest is the anchor, and the first of equal ones
    least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    span, width = how.length - how.gram + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:-(span - width)], least[span - width:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    strings = np.diff(np.append(start, count))
    return start, strings, grams[anchor[start]], hashes.of(start, start + strings + how.length - 1)


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value stands in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _settle(pdf: pd.DataFrame, crowded: np.ndarray) -> pd.DataFrame:
    """Of one shard's stretches, those with something earlier: ``seen`` whole, or to be compared as text.

    Other stretches of ``crowded`` anchors lie in other shards, so all of these are compared.
    """
    order = np.lexsort((pdf.start, pdf.doc_id, pdf.content, pdf.anchor))
    anchor, content, seen = pdf.anchor.to_numpy()[order], pdf.content.to_numpy()[order], pdf.seen.to_numpy()[order]
    again = np.append(False, (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])) | seen
    new_anchor = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] - 1))
    different = np.add.reduceat((~again).astype(int), new_anchor) if len(anchor) else np.zeros(0, int)
    compare = ~again & (np.repeat(different, np.diff(np.append(new_anchor, len(anchor)))) > 1) | ~again & _among(anchor, crowded)
    chosen = order[again | compare]
    return pdf.iloc[chosen][["doc_id", "start", "strings", "anchor"]].assign(seen=again[again | compare])


def earlier_strings(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text the places whose next ``length`` bytes also start earlier: in an earlier text or further left."""
    sizes = np.array([len(t) for t in texts])
    joined = np.zeros(int(sizes.sum()) + len(texts), np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    for t, s in zip(texts, starts):
        joined[s:s + len(t)] = np.frombuffer(t, np.uint8).astype(np.int64) + 1  # 0 ends a text
    order = suffix_array(joined, 257, length)
    room = np.repeat(starts[1:] - 1, sizes + 1) - np.arange(len(joined)) >= length
    order = order[room[order]]  # strings of the full length; equal ones are neighbours
    prefixes = permuted_common_prefixes(joined, order, length)
    fresh = np.flatnonzero(np.append(True, prefixes[order[1:]] < length)) if len(order) else np.zeros(0, int)
    first = np.zeros(len(joined), bool)
    if len(order):
        first[np.minimum.reduceat(order, fresh)] = True
    again = room & ~first
    return [np.flatnonzero(again[s:s + n]) for s, n in zip(starts, sizes)]


def crowded_anchors(docs: DataFrame, how: Passages) -> np.ndarray:
    """Sorted hashes of anchors with more stretches than a shard should hold, and of some with half as many.

    A sample of documents shows them: about 100 of its stretches have an anchor that would fill a shard.
    """
    share = min(1.0, 100 / how.shard_rows)

    def anchors(batches):
        for pdf in batches:
            found = [stretches(np.frombuffer(t.encode("utf-8", "replace"), np.uint8), how)[2] for t in pdf.text]
            anchor, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64), return_counts=True)
            yield pd.DataFrame({"anchor": anchor, "n": n})

    found = (docs.sample(share, 7) if share < 1 else docs).select("text").mapInPandas(anchors, "anchor long, n long")
    return np.array(sorted(r["anchor"] for r in found.groupBy("anchor").agg(F.sum("n").alias("n")).where(
        F.col("n") >= share * how.shard_rows / 2).collect()), np.int64)


def deal_pieces(pieces: DataFrame, how: Passages) -> tuple[DataFrame, DataFrame | None]:
    """Pieces to be compared as text, with their ``shard``, and those whose anchor has too much text for one."""
    size = F.sum(F.col("strings") + F.lit(how.length - 1))
    by_anchor = pieces.groupBy("anchor").agg(size.alias("n"))
    amount = pieces.agg(size).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(1 + int(amount / how.shard_bytes)))
    large = [r["anchor"] for r in by_anchor.where(F.col("n") > how.shard_bytes).collect()] if amount > how.shard_bytes else []
    if not large:
        return pieces.withColumn("shard", shard), None
    return pieces.where(~F.col("anchor").isin(large)).withColumn("shard", shard), pieces.where(F.col("anchor").isin(large))


def earlier_by_hash(pieces: DataFrame, how: Passages) -> DataFrame:
    """(doc_id, start, strings) of the strings in ``pieces`` that also start earlier, each string dealt by its own hash."""
    shards = 1 + (pieces.agg(F.sum("strings")).first()[0] or 0) // how.shard_rows

    def repeated(doc, start, content):
        order = np.lexsort((start, doc, content))
        again = np.zeros(len(order), bool)
        again[order[1:]] = content[order[1:]] == content[order[:-1]]
        return again

    def cut(batches):
        for pdf in (batch[k:k + 2000] for batch in batches for k in range(0, len(batch), 2000)):
            strings, sizes = pdf.strings.to_numpy(np.int64), np.array([len(b) for b in pdf.bytes])
            inside = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
            at = np.repeat(np.cumsum(sizes) - sizes, strings) + inside
            content = _Hashes(np.frombuffer(b"".join(pdf.bytes), np.uint8)).of(at, at + how.length)
            doc, start = np.repeat(pdf.doc_id.to_numpy(np.int64), strings), np.repeat(pdf.start.to_numpy(np.int64), strings) + inside
            seen = repeated(doc, start, content)  # a very common string leaves a batch once
            shard = np.where(seen, doc.astype(np.uint64) * _MULTIPLIER >> np.uint64(20), content >> np.uint64(20)) % np.uint64(shards)
            yield pd.DataFrame({"shard": shard.astype(np.int32), "doc_id": doc, "start": start, "content": content.view(np.int64), "seen": seen})

    def settle(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf.seen | repeated(pdf.doc_id, pdf.start, pdf.content.to_numpy())].sort_values(["doc_id", "start"])
        doc, start = pdf.doc_id.to_numpy(), pdf.start.to_numpy()
        runs = np.flatnonzero((np.diff(doc, prepend=doc[:1] - 1) != 0) | (np.diff(start, prepend=-2) != 1))
        return pd.DataFrame({"doc_id": doc[runs], "start": start[runs], "strings": np.diff(np.append(runs, len(doc)))})

    dealt = pieces.select("doc_id", "start", "strings", "bytes").mapInPandas(cut, "shard int, doc_id long, start long, content long, seen boolean")
    return dealt.groupBy("shard").applyInPandas(settle, _STRETCH)


def repeated_ranges(docs: DataFrame, how: Passages = Passages()) -> DataFrame:
    """(doc_id, ranges) of the bytes covered by strings that also start earlier in the corpus.

    ``ranges`` is an array of (start, strings), unordered and overlapping: the
    strings of ``how.length`` bytes that start there and at the next places.
    Earlier means a smaller ``doc_id``, or the same document and an earlier
    start. Documents without an id take no part.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + int(size / (how.length - how.gram) * 2 / how.shard_rows)
    crowded = crowded_anchors(docs, how) if shards > 1 else np.zeros(0, np.int64)

    def cut(batches):
        for pdf in batches:
            parts = [stretches(np.frombuffer(t.encode("utf-8", "replace"), np.uint8), how) for t in pdf.text]
            counts = [len(p[0]) for p in parts]
            if not sum(counts):
                continue
            start, strings, anchor, content = (np.concatenate(c) for c in zip(*parts))
            ids = np.repeat(pdf.doc_id.to_numpy(), counts)
            # what a batch repeats within itself needs no meeting with other documents
            order = np.lexsort((start, ids, content, anchor))
            again = np.zeros(len(ids), bool)
            again[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
            meet = np.where(_among(anchor.view(np.int64), crowded), content, anchor)
            shard = np.where(again, ids.astype(np.uint64) * _MULTIPLIER >> np.uint64(20), meet >> np.uint64(20)) % np.uint64(shards)
            yield pd.DataFrame({"shard": shard.astype(np.int32), "doc_id": ids, "start": start, "strings": strings,
                                "anchor": anchor.view(np.int64), "content": content.view(np.int64), "seen": again})

    cut_up = docs.mapInPandas(cut, f"shard int, {_STRETCH}, anchor long, content long, seen boolean")
    settled = stage(cut_up.groupBy("shard").applyInPandas(lambda pdf: _settle(pdf, crowded), f"{_STRETCH}, anchor long, seen boolean"), "stretches")

    wanted = settled.where("not seen").groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings", "anchor")).alias("parts"))

    def extract(batches):
        for pdf in batches:
            rows = []
            for doc, text, parts in zip(pdf.doc_id, pdf.text, pdf.parts):
                raw = text.encode("utf-8", "replace")
                rows += [(doc, p["start"], p["strings"], p["anchor"], raw[p["start"]:p["start"] + p["strings"] + how.length - 1])
                         for p in parts]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "strings", "anchor", "bytes"])

    pieces = stage(docs.join(wanted, "doc_id").mapInPandas(extract, f"{_STRETCH}, anchor long, bytes binary"), "pieces")
    as_text, by_hash = deal_pieces(pieces, how)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "start"], ignore_index=True)
        rows = []
        for doc, start, at in zip(pdf.doc_id, pdf.start, earlier_strings(list(pdf.bytes), how.length)):
            if len(at):
                breaks = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                rows += [(doc, start + at[b], n) for b, n in zip(breaks, np.diff(np.append(breaks, len(at))))]
        return pd.DataFrame(rows, columns=["doc_id", "start", "strings"])

    partial = as_text.groupBy("shard").applyInPandas(compare, _STRETCH)
    if by_hash is not None:
        partial = partial.union(earlier_by_hash(by_hash, how))
    return (settled.where("seen").select("doc_id", "start", "strings").union(partial)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("ranges")))


def _merged(ranges, length: int) -> list[tuple[int, int]]:
    """Disjoint byte ranges (start, end) in order."""
    out: list[list[int]] = []
    for start, strings in sorted((r["start"], r["strings"]) for r in ranges):
        end = start + strings + length - 1
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(r) for r in out]


def remove_repeats(docs: DataFrame, how: Passages = Passages()) -> DataFrame:
    """(doc_id, kept, n_bytes, removed) for each row of ``docs``.

    ``kept`` holds the bytes that no repeated string covers and ``removed``
    the ranges (start, end) taken out. NULL texts count as empty. Ids should
    be unique: rows that share one each lose the ranges found in any of them.
    Rows without an id stay whole.
    """
    def rebuild(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, found):
            raw = text.encode("utf-8", "replace")
            gone = _merged(ranges if ranges is not None else (), how.length)
            edges = [0, *(x for r in gone for x in r), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept, len(raw), [{"start": a, "end": b} for a, b in gone]))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "removed"])

    result = F.pandas_udf(rebuild, "kept binary, n_bytes long, removed array<struct<start:long,end:long>>")
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(repeated_ranges(docs, how), "doc_id", "left")
            .select("doc_id", result("text", "ranges").alias("r")).select("doc_id", "r.*"))
