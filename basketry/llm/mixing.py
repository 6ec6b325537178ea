"""Mixing sources to target weights.

The words of every source lie end to end and are cut into blocks of fixed
length. Each output shard draws from a multinomial how many blocks it takes
from each source, and the n-th block taken from a source is found by a
pseudorandom permutation of its block numbers: every pass over a source takes
each block once, in another order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.running import running_total
from basketry.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """Weights repeat over the sources in their order; no source is taken more than ``most`` times over."""

    weights: tuple[float, ...] = (1, 2, 3)
    most: int = 3
    block_words: int = 32
    shards: int = 64
    seed: int = 11


def target_sizes(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Shares of the total size by weight; what a source cannot take at ``most`` times its size goes to the others."""
    target, open_, left = np.zeros(len(sizes)), sizes > 0, float(sizes.sum())
    while open_.any():
        share = np.where(open_, left * weights / weights[open_].sum(), 0)
        over = open_ & (share > most * sizes)
        if not over.any():
            target[open_] = share[open_]
            break
        target[over] = most * sizes[over]
        left -= target[over].sum()
        open_ &= ~over
    return target


def draw_shards(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks that each shard takes from each source: multinomial by what is left, so that the sums are ``blocks``."""
    draw, left = np.random.default_rng(seed), blocks.astype(np.int64).copy()
    out = np.zeros((shards, len(blocks)), np.int64)
    for k in range(shards):
        slots = int(left.sum()) // (shards - k)
        if slots:
            took = np.minimum(draw.multinomial(slots, left / left.sum()), left)
            for s in np.argsort(took - left, kind="stable"):  # what a nearly empty source could not give
                more = min(slots - int(took.sum()), int(left[s] - took[s]))
                took[s] += more
            out[k], left = took, left - took
    return out


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The place of each ``index`` in the pseudorandom permutation of 0 to ``size`` - 1 that ``key`` names.

    A four-round Feistel network permutes a range of up to four times the
    size; values outside are permuted again until they fall inside.
    """
    half = np.maximum(np.ceil(np.log2(np.maximum(size, 2)) / 2), 1).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    x, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        a, b = x[todo] >> half[todo], x[todo] & mask[todo]
        for r in range(4):
            h = (b + key[todo].astype(np.uint64) + np.uint64(r * 0x9E3779B9)) * np.uint64(0xD6E8FEB86659FD93)
            h = (h ^ h >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
            a, b = b, a ^ h >> np.uint64(40) & mask[todo]
        x[todo] = a << half[todo] | b
        todo &= x >= size.astype(np.uint64)
    return x.astype(np.int64)


def plan_mix(docs: DataFrame, mix: Mix = Mix(), keys: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` with their place in the mix, and the blocks taken.

    The first has (doc_id, source, size, source_size, target, source_no,
    start) and ``keys``, the second (source_no, block, pass, shard). Sources are ordered by
    code point, NULL last; their number must suit one list on the driver.
    """
    sized = stage(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"), *keys), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["size"] for r in totals], np.int64)
    weights = np.resize(np.array(mix.weights, float), len(totals)) if totals else np.zeros(0)
    targets = target_sizes(sizes, weights, mix.most)
    spark = docs.sparkSession
    sources = spark.createDataFrame([(r["source"], k, int(r["size"]), float(t)) for k, (r, t) in enumerate(zip(totals, targets))],
                                    "_source string, source_no int, source_size long, target double")
    known = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = running_total(known, "source_no", ["doc_id", "size", *keys], "size", "start", sum(r["n"] for r in totals))

    have = -(-sizes // mix.block_words)
    taken = np.minimum(np.round(targets / np.maximum(sizes, 1) * have), mix.most * have).astype(np.int64)
    counts = draw_shards(taken, mix.shards, mix.seed)
    begin = np.cumsum(counts, 0) - counts
    draws = spark.createDataFrame([(int(k), int(s), int(begin[k, s]), int(counts[k, s]), int(have[s]))
                                   for k, s in zip(*np.nonzero(counts))], "shard int, source_no int, begin long, n long, blocks long")

    def locate(slot: pd.Series, blocks: pd.Series, source: pd.Series) -> pd.Series:
        slot, blocks = slot.to_numpy(), blocks.to_numpy()
        key = (source.to_numpy().astype(np.int64) * 1_000_003 + slot // blocks) * 7_919 + mix.seed
        return pd.Series(permuted(slot % blocks, blocks, key))

    step = 100_000  # slots are listed in runs of bounded length, so that many tasks share a large draw
    runs = draws.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(step).cast("long")))).repartition(
        max(int(taken.sum()) // step, 1), "shard", "source_no", "run")
    slots = runs.select("shard", "source_no", "blocks", F.explode(F.sequence(
        F.col("begin") + F.col("run"), F.col("begin") + F.least(F.col("run") + step, F.col("n")) - 1)).alias("slot"))
    blocks = slots.select("source_no", F.pandas_udf(locate, "long")("slot", "blocks", "source_no").alias("block"),
                          F.floor(F.col("slot") / F.col("blocks")).cast("int").alias("pass"), "shard")
    return placed, blocks


def _pieces(placed: DataFrame, mix: Mix, keys: tuple[str, ...] = ()) -> DataFrame:
    """A row for each block that a document reaches into: its words ``from`` to ``to`` lie there."""
    size = mix.block_words
    return (placed.where("size > 0").select(
        "doc_id", "source_no", "start", "size", *keys,
        F.explode(F.sequence(F.floor(F.col("start") / size), F.floor((F.col("start") + F.col("size") - 1) / size))).alias("block"))
        .withColumn("from", F.greatest(F.col("block") * size - F.col("start"), F.lit(0)))
        .withColumn("to", F.least((F.col("block") + 1) * size - F.col("start"), F.col("size"))))


def mixed_amounts(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for each document, sizes in words.

    Texts without words, NULL ones included, have size 0 and give nothing.
    Repeated ids share what all their rows give.
    """
    placed, blocks = plan_mix(docs, mix)
    placed = stage(placed, "placed")
    times = blocks.groupBy("source_no", "block").agg(F.count("*").alias("times"))
    taken = (_pieces(placed, mix).join(times, ["source_no", "block"])
             .groupBy("source_no", "start", "size").agg(F.sum((F.col("to") - F.col("from")) * F.col("times")).alias("taken")))
    return placed.join(taken, ["source_no", "start", "size"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row for each document and pass that takes any of its blocks.

    ``text`` holds the words taken in that pass, in their order and with the
    white space between them; a document taken whole keeps its text as it is.
    NULL texts and texts without words are never taken. Ids may repeat or be
    missing: every row has its own place in the mix, and rows that agree in all
    columns stand for one another. Other columns may have any name and type.
    """
    # maps cannot be hashed or compared, their JSON text can
    plain = [F.to_json(F.struct(c)) if "map<" in kind else F.col(c) for c, kind in docs.dtypes]
    keyed = docs.select(F.xxhash64(*plain).alias("_row"), F.col("doc_id").alias("_id"), F.struct(*docs.columns).alias("_doc"))
    placed, blocks = plan_mix(keyed.select("_doc.doc_id", "_doc.source", "_doc.text", "_row"), mix, ("_row",))
    placed = stage(placed, "placed")
    key = ["doc_id", "source", "_row"]
    if not placed.groupBy(*key).count().where("count > 1").isEmpty():
        keyed = keyed.dropDuplicates(["_row", "_id"])  # each copy's place in the mix gives its own rows
    # both sides grow with the corpus, though blocks are listed from a few draws: merge them, never broadcast one
    ranges = (_pieces(placed, mix, ("source", "_row")).join(stage(blocks, "blocks").hint("merge"), ["source_no", "block"])
              .groupBy(*key, "start", "size", "pass").agg(
                  F.collect_list(F.struct("from", "to")).alias("_ranges"), F.sum(F.col("to") - F.col("from")).alias("_words"))
              .select(F.col("_row").alias("_key"), F.col("doc_id").alias("_from"), "_ranges", (F.col("_words") == F.col("size")).alias("_whole")))

    def cut(texts: pd.Series, found: pd.Series, whole: pd.Series) -> pd.Series:
        out = []
        for text, ranges, all_ in zip(texts, found, whole):
            if not all_:
                spans = [m.span() for m in re.finditer(WORD, text)]
                joined: list[list[int]] = []
                for a, b in sorted((r["from"], r["to"]) for r in ranges):
                    if joined and joined[-1][1] == a:
                        joined[-1][1] = b
                    else:
                        joined.append([a, b])
                text = "\n".join(text[spans[a][0]:spans[b - 1][1]] for a, b in joined)
            out.append(text)
        return pd.Series(out, dtype=object)

    joined = keyed.join(ranges.hint("merge"), (F.col("_row") == F.col("_key")) & F.col("_id").eqNullSafe(F.col("_from")))
    text = F.pandas_udf(cut, "string")("_doc.text", "_ranges", "_whole")
    return joined.select(*[(text if c == "text" else F.col("_doc").getField(c)).alias(c) for c in docs.columns])
