"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct word shingles. A sketch keeps, for each
register, the minimum over the set of exponentially distributed hash values on
a logarithmic scale, cut to whole steps and to a fixed range; the sketch of a
union is the register-wise maximum. Registers of similar sets agree often, so
bands of them propose pairs. A maximum-likelihood estimate over both sketches
and set sizes drops pairs that are far from similar, and the full sets decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from basketry.llm.blocks import block_pairs
from basketry.llm.components import connected_components
from basketry.llm.staging import stage

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@dataclass(frozen=True)
class Sketching:
    """Shingle length, similarity in percent, and the sketch: ``bands`` times ``rows`` registers of base ``base``."""

    words: int = 5
    percent: int = 80
    bands: int = 48
    rows: int = 8
    base: float = 1.02
    doubt: float = 8.0  # a pair is dropped unverified if the data are e^-doubt times less likely at the threshold

    @property
    def registers(self) -> int:
        return self.bands * self.rows


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingle_set(text: str, length: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``length`` words, letters A to Z in lower case.

    Fewer words form one run; without words the set is empty.
    """
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(length, len(words))
    total = np.zeros(len(words) - length + 1, np.uint64)
    for j in range(length):
        total = _mix(total + hashed[j:j + len(total)])
    return np.unique(total)


def sketch(hashes: np.ndarray, how: Sketching) -> np.ndarray:
    """Registers of a set of 64-bit hashes: how many steps its smallest exponential value lies below 1."""
    draw = np.random.default_rng(20_011)
    factors = draw.integers(0, 2**31, how.registers, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 2**32, how.registers, dtype=np.uint32)[:, None]
    least, short = np.full(how.registers, 2**32 - 1, np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 512):  # small enough for a processor's cache
        np.minimum(least, (short[None, start:start + 512] * factors + shifts).min(1), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(how.base)), 0, 65_535).astype(np.uint16)


def could_be_similar(above: np.ndarray, below: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
                     how: Sketching) -> np.ndarray:
    """Whether the similarity may reach the threshold, by the joint likelihood of two sketches.

    ``above`` and ``below`` count registers in which the first sketch is larger
    or smaller. The likelihood at the threshold is compared with the best one
    over all similarities that the set sizes allow.
    """
    size_a, size_b = size_a.astype(float), size_b.astype(float)
    u, v, threshold = size_a / (size_a + size_b), size_b / (size_a + size_b), how.percent / 100
    equal = how.registers - above - below
    step = lambda x: -np.log1p(-np.clip(x, 0, 1) * (how.base - 1) / how.base) / np.log(how.base)

    def likelihood(j):
        up, down = np.clip(step(u - v * j), 1e-9, 1), np.clip(step(v - u * j), 1e-9, 1)
        return above * np.log(up) + below * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-9, 1))

    highest = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    at_threshold = likelihood(np.minimum(threshold, highest))
    best = np.max([likelihood(highest * f) for f in np.linspace(0, 1, 26)], axis=0)
    estimate_above = likelihood(np.minimum(highest, threshold + 0.02)) >= at_threshold
    return (highest >= threshold - 1e-12) & (estimate_above | (best - at_threshold <= how.doubt))


def document_sketches(docs: DataFrame, how: Sketching) -> DataFrame:
    """(doc_id, fingerprint, n_shingles, registers), one row for each id; equal sets have equal fingerprints.

    Of several rows with one id, that with the smallest fingerprint stands for all.
    """
    def summarise(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingle_set(text, how.words)
            rows.append((xxh3_128_digest(hashes.tobytes()), len(hashes), sketch(hashes, how).tobytes()))
        return pd.DataFrame(rows, columns=["fingerprint", "n_shingles", "registers"])

    summary = F.pandas_udf(summarise, "fingerprint binary, n_shingles long, registers binary")
    return (docs.select("doc_id", summary(F.coalesce("text", F.lit(""))).alias("s"))
            .groupBy("doc_id").agg(F.min("s").alias("s")).select("doc_id", "s.*"))


def _few(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``ids`` marked for broadcast if they are at most ``most`` rows."""
    return F.broadcast(ids) if ids.count() <= most else ids


def _full_sets(docs: DataFrame, ids: DataFrame, how: Sketching) -> DataFrame:
    """(id, hashes): the whole shingle sets of the documents named in ``ids``."""
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, how.words).tobytes() for t in texts], dtype=object)

    named = docs.select(F.col("doc_id").alias("id"), "text").join(_few(ids), "id", "left_semi")
    return stage(named.select("id", F.pandas_udf(encode, "binary")(F.coalesce("text", F.lit(""))).alias("hashes")), "shingles")


def _similar(x: np.ndarray, y: np.ndarray, how: Sketching) -> bool:
    both = np.sort(np.concatenate([x, y]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= how.percent * (len(both) - common)


def _verified(pairs: DataFrame, full: DataFrame, how: Sketching) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets reach the threshold."""
    def similar(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), how) for x, y in zip(xs, ys)], dtype=bool)

    side = lambda c: full.select(F.col("id").alias(c), F.col("hashes").alias(f"h{c}"))
    found = (stage(pairs, "pairs").join(side("a"), "a").join(side("b"), "b")
             .where(F.pandas_udf(similar, "boolean")("ha", "hb")).select("a", "b").distinct())
    return stage(found, "verified")


def _candidates(pdf: pd.DataFrame, how: Sketching):
    """Places (i, j) in ``pdf`` of the pairs of a piece whose components differ and whose sketches allow a link; third, in how many registers each differs.

    A pair comes up in the first band only that it shares.
    """
    edges = np.flatnonzero((pdf[["key", "left", "right"]].diff() != 0).any(axis=1).to_numpy())
    registers = np.frombuffer(b"".join(pdf.registers), np.uint16).reshape(-1, how.registers)
    components, sizes, block = (pdf[c].to_numpy() for c in ("component", "n_shingles", "block"))
    left, right, band = pdf.left.to_numpy(), pdf.right.to_numpy(), pdf.band.to_numpy()
    by_band = registers.reshape(-1, how.bands, how.rows)

    def pairs():
        for start, end in zip(edges, [*edges[1:], len(pdf)]):
            if left[start] == right[start]:
                i, j = np.triu_indices(end - start, 1)
                yield i + start, j + start
            else:
                rows = np.arange(start, end)
                i, j = rows[block[rows] == left[start]], rows[block[rows] == right[start]]
                yield np.repeat(i, len(j)), np.tile(j, len(i))

    def judge(i: np.ndarray, j: np.ndarray):
        fits = (components[i] != components[j]) & (
            100 * np.minimum(sizes[i], sizes[j]) >= how.percent * np.maximum(sizes[i], sizes[j]))
        i, j = i[fits], j[fits]
        above = np.concatenate([(registers[i[k:k + 65536]] > registers[j[k:k + 65536]]).sum(1) for k in range(0, len(i) + 1, 65536)])
        below = np.concatenate([(registers[i[k:k + 65536]] < registers[j[k:k + 65536]]).sum(1) for k in range(0, len(i) + 1, 65536)])
        fits = could_be_similar(above, below, sizes[i], sizes[j], how)
        i, j, apart = i[fits], j[fits], (above + below)[fits]
        here = np.concatenate([(by_band[i[k:k + 65536]] == by_band[j[k:k + 65536]]).all(2).argmax(1) for k in range(0, len(i) + 1, 65536)]) == band[i]
        return i[here], j[here], apart[here]

    waiting, count = [], 0
    for i, j in pairs():
        waiting.append((i, j))
        count += len(i)
        if count > 500_000:
            yield judge(*map(np.concatenate, zip(*waiting)))
            waiting, count = [], 0
    if waiting:
        yield judge(*map(np.concatenate, zip(*waiting)))


def _compared(members: DataFrame, work, schema: str, task_rows: int = 8192) -> DataFrame:
    """What ``work`` makes of the members of every band, laid out so that any two of different components meet.

    ``members`` has (key, band, id, component, n_shingles, registers), maybe more.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n_members"), F.min("component").alias("x"),
                                       F.max("component").alias("y")).where("x != y")
    sizes = stage(sizes.select("key", "n_members"), "bands")
    total = sizes.agg(F.sum("n_members")).first()[0] or 0
    ordered = lambda pdf: work(pdf.sort_values(["key", "left", "right"], kind="stable", ignore_index=True))
    return block_pairs(members, sizes, "key", "id", 1024, task_rows, total).groupBy("task").applyInPandas(ordered, schema).distinct()


def _nearest_pairs(members: DataFrame, how: Sketching) -> DataFrame:
    """The most similar pair (a, b) of each component in each block of a band."""
    def nearest(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, components, found = pdf.id.to_numpy(), pdf.component.to_numpy(), [np.zeros((0, 2), np.int64)]
        for i, j, apart in _candidates(pdf, how):
            for own in (components[i], components[j]):
                order = np.lexsort((apart, own))
                best = order[np.diff(own[order], prepend=-1) != 0]
                found.append(np.stack([np.minimum(ids[i], ids[j])[best], np.maximum(ids[i], ids[j])[best]], 1))
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    return _compared(members, nearest, "a long, b long")


def _remaining_links(members: DataFrame, full: DataFrame, how: Sketching) -> DataFrame:
    """Links (a, b) that join all components which any pair in a common band links.

    Members with a possible partner are found by their sketches; only those are
    compared by their full sets, which each block gets once. Of links between
    the same components one is enough.
    """
    def with_partner(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = np.unique(np.concatenate([np.zeros(0, np.int64), *[x for i, j, _ in _candidates(pdf, how) for x in (i, j)]]))
        return pdf.loc[rows, ["key", "id"]]

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(h, np.uint64) for h in pdf.hashes]
        ids, components, found = pdf.id.to_numpy(), pdf.component.to_numpy(), []
        above: dict[int, int] = {}

        def top(c: int) -> int:
            while c in above:
                c = above[c]
            return c

        for i, j, apart in _candidates(pdf, how):
            for k in np.argsort(apart, kind="stable"):
                x, y = i[k], j[k]
                one, other = top(components[x]), top(components[y])
                if one != other and _similar(sets[x], sets[y], how):
                    above[one] = other
                    found.append((min(ids[x], ids[y]), max(ids[x], ids[y])))
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    some = stage(_compared(members, with_partner, "key long, id long"), "possible")
    return stage(_compared(members.join(some, ["key", "id"]).join(full, "id"), link, "a long, b long", task_rows=1024), "verified")


def near_duplicates(docs: DataFrame, how: Sketching = Sketching()) -> DataFrame:
    """Groups of documents joined by links of at least ``how.percent`` per cent shared shingles.

    Returns one row (doc_id, n_shingles, component_id, kept) for each id;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    that document. Texts that are NULL or without words link with nothing.
    Documents without an id cannot be told apart: they form one row with a NULL
    component, kept. Equal sets count once, however many documents share them.

    Every set is first held against one other only: of the smallest members of
    its bands, the one it shares most bands with. So a group of copies costs as
    many pairs as it has members. Where members of a band still lie in different
    components, the most similar of them are compared next, and then all that
    could still be linked.
    """
    sketches = stage(document_sketches(docs, how), "sketches")
    known = sketches.where("doc_id is not null and n_shingles > 0")
    first = known.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    members = stage(known.select("doc_id", "fingerprint").join(first, "fingerprint").select("doc_id", "id"), "members")
    sets = stage(known.join(members.where("doc_id = id").select("doc_id"), "doc_id", "left_semi")
                 .select(F.col("doc_id").alias("id"), "n_shingles", "registers"), "sets")
    width = 2 * how.rows
    keys = F.array(*[F.xxhash64(F.lit(b), F.substring("registers", b * width + 1, width)) for b in range(how.bands)])
    banded = sets.select("id", F.posexplode(keys).alias("band", "key"))
    smallest = banded.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stage(banded.join(smallest, "key"), "shared")
    full = _full_sets(docs, stage(shared.select("id").distinct(), "shared-ids"), how)
    nearest = (shared.where("id != a").groupBy(F.col("id").alias("b"), "a").count()
               .groupBy("b").agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a")).select("a", "b"))
    links = _verified(nearest, full, how)
    groups = connected_components(links)
    for finish in (False, True):
        placed = sets.join(groups.select(F.col("node").alias("id"), "component"), "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        placed = shared.select("key", "band", "id").join(placed, "id")
        more = _remaining_links(placed, full, how) if finish else _verified(_nearest_pairs(placed, how), full, how)
        if not more.isEmpty():
            links = links.union(more)
            groups = connected_components(links)
    component = (members.join(groups, F.col("id") == F.col("node"), "left")
                 .select("doc_id", F.coalesce("component", "id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles").join(component, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
