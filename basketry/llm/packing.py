"""Packing tokenised documents into sequences of fixed length by best-two-fit.

A bin is filled greedily with the largest pieces that fit. If a gap remains,
its smallest piece gives way to two waiting pieces that fill the widened gap
more tightly. Only lengths matter for this, so the plan is made once from the
number of pieces of each length, with each filling repeated as often as the
counts allow; its size depends on the sequence length, not on the corpus.
"""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.running import running_total
from basketry.llm.staging import stage

#: how the byte-level vocabulary splits a text before merging bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: stands for one token wherever a text contains it
END_OF_TEXT = "<|endoftext|>"


def load_tokenizer(path: str):
    """Byte-level tokenizer from a file with one base64 token and its rank a line; the end-of-text marker follows the last rank."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def _widest_pair(counts: np.ndarray, room: int) -> tuple[int, int]:
    """Two waiting lengths with the largest sum up to ``room``; (0, 0) if there are none."""
    lengths = np.flatnonzero(counts[:room + 1])
    if not len(lengths):
        return 0, 0
    below = np.zeros(room + 1, np.int64)  # largest waiting length up to each value
    below[lengths] = lengths
    below = np.maximum.accumulate(below)
    partner = below[room - lengths]
    alone = (partner == lengths) & (counts[lengths] < 2)
    partner[alone] = below[np.minimum(room - lengths[alone], lengths[alone] - 1)]
    sums = np.where(partner > 0, lengths + partner, 0)
    best = int(sums.argmax())
    return (int(lengths[best]), int(partner[best])) if sums[best] else (0, 0)


def plan_bins(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Fillings (number of bins, lengths in each) that use up ``counts`` pieces of every length from 1 to ``capacity``."""
    counts, plan = counts.astype(np.int64).copy(), []
    while counts.any():
        rest, filling, gap = counts.copy(), [], capacity
        while gap and (waiting := np.flatnonzero(rest[:gap + 1])).size:
            filling.append(int(waiting[-1]))
            rest[waiting[-1]] -= 1
            gap -= int(waiting[-1])
        if gap and len(filling) > 1:
            smallest = filling[-1]
            a, b = _widest_pair(rest, gap + smallest)
            if a + b > smallest:
                filling[-1:] = [a, b]
        lengths, uses = np.unique(filling, return_counts=True)
        times = int((counts[lengths] // uses).min())
        counts[lengths] -= times * uses
        plan.append((times, filling))
    return plan


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_token: int = 0, keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document's token ids followed by ``end_token``.

    Only documents longer than ``capacity`` are cut, into pieces of that
    length of which the first may be shorter.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def encode(batches):
        tokenizer = load_tokenizer(vocabulary)
        for pdf in batches:
            rows = []
            for doc, text in zip(pdf.doc_id, pdf.text):
                ids = np.array([*tokenizer.encode(text, allowed_special="all"), end_token], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    raw = ids[a:b].tobytes()
                    rows.append((doc, piece, a, b - a, zlib.crc32(raw), ids[a:b])[:len(columns)])
            out = pd.DataFrame(rows, columns=columns)
            yield out.assign(doc_id=out.doc_id.astype("Int64"))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * keep_ids
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(encode, schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Place every document's token pieces into as few sequences of ``capacity`` tokens as best-two-fit finds.

    ``vocabulary`` is a rank file; by default ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names. Returns the columns of
    ``tokenised_pieces`` with ``sequence_id`` and ``offset``. NULL and empty
    texts are one end token; repeated rows are packed as often as they occur.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stage(tokenised_pieces(docs, vocabulary, capacity, keep_ids=keep_ids), "pieces")
    found = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for row in found:
        counts[row["length"]] = row["count"]
    used, sequence, slots = np.zeros(capacity + 1, np.int64), 0, []
    for times, filling in plan_bins(counts, capacity):
        offset = 0
        for length in filling:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    slots.sort()
    length, first, base, offsets = np.array(slots, np.int64).reshape(-1, 4).T
    edges = length << 44 | first

    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(edges, lengths.to_numpy() << 44 | ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": base[at] + ranks.to_numpy() - first[at], "offset": offsets[at]})

    ranked = running_total(pieces.withColumn("_one", F.lit(1)), "length", ["doc_id", "piece", "ids_crc32"], "_one", "_rank",
                           int(counts.sum()))
    placed = ranked.withColumn("_at", F.pandas_udf(place, "sequence_id long, offset long")("length", "_rank"))
    return placed.select(*pieces.columns, "_at.*")
