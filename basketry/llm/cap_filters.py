"""Near-duplicate vectors by spherical-cap filters.

A filter is a random direction; a vector belongs to it if their inner product
exceeds a bound. Directions come from product codes: every half of the space
has its own random code words, and each pair of them is one direction, so all
directions that a vector exceeds are found from two short lists. Each code
turns the space at random first, so that every pair of vectors at one angle has
the same chance to share a filter, whatever the data look like. Codes are added
until that chance is as high as asked for. Vectors that share a filter are
compared exactly, in double precision.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from basketry.llm.blocks import block_pairs
from basketry.llm.components import connected_components
from basketry.llm.staging import stage


#: shorter vectors are filled up with zeros, which changes no angle
_LEAST_DIMENSIONS = 16


@dataclass(frozen=True)
class Caps:
    """``codes`` product codes with ``words`` code words for either half.

    A unit vector belongs to a filter if their inner product is at least
    ``bound``. Without codes there is one filter, which all vectors share.
    """

    codes: int
    words: int = 0
    bound: float = 0.0


def _cap_shares(dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Heights on the unit sphere, the share of its surface at each of them, and the share from there up."""
    heights = np.linspace(-1, 1, 40_001)
    at = np.maximum(1 - heights**2, 0) ** ((dimensions - 3) / 2)
    at /= at.sum()
    return heights, at, np.cumsum(at[::-1])[::-1] - at / 2


def caps_for(rows: int, dimensions: int, cosine: float, missed: float = 1e-4, bucket: int = 200, shared: float = 1.0) -> Caps:
    """Filters of which a random one takes about ``bucket`` of ``rows`` vectors.

    At most a share of ``missed`` of the pairs at ``cosine`` has no filter in
    common; closer pairs are missed less often. A pair shares ``shared``
    filters of a code on average, but those have words in common, so it can
    miss them all together. How often it does is found by trying random pairs,
    and sets the number of codes. The number of filters grows with the data, so
    the buckets do not.
    """
    if cosine >= 1:
        cosine = 1 - 1e-9
    dimensions = max(dimensions, _LEAST_DIMENSIONS)
    heights, at, above = _cap_shares(dimensions)
    first = int(np.searchsorted(-above, -bucket / max(rows, bucket + 1)))
    bound, x = float(heights[first]), heights[first:-1]
    rest, _, beyond = _cap_shares(dimensions - 1)
    needed = (bound - cosine * x) / np.sqrt((1 - cosine**2) * (1 - x**2))
    both = float((at[first:-1] * np.interp(needed, rest, beyond)).sum())
    caps = Caps(1, math.ceil(math.sqrt(shared / both)), bound)

    draw, alone, tries = np.random.default_rng(0), 0, 4000
    for code in code_words(dimensions, Caps(8, caps.words, bound), seed=1):
        a, b = (_units(draw.normal(size=(tries // 8, dimensions))) for _ in range(2))
        b = cosine * a + math.sqrt(1 - cosine**2) * _units(b - (a * b).sum(1, keepdims=True) * a)
        alone += sum(not np.intersect1d(f, g, assume_unique=True).size for f, g in zip(
            exceeded_filters(a, [code], caps), exceeded_filters(b, [code], caps)))
    share = (alone + 2 * math.sqrt(alone) + 1) / tries  # on the safe side of what chance may have hidden
    return Caps(math.ceil(math.log(missed) / math.log(min(share, 0.99))), caps.words, bound)


def code_words(dimensions: int, caps: Caps, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each code the signs that turn the space and the unit code words of the two halves."""
    dimensions = max(dimensions, _LEAST_DIMENSIONS)
    draw = np.random.default_rng([dimensions, seed])
    halves = dimensions - dimensions // 2, dimensions // 2
    return [(draw.choice([-1.0, 1.0], (3, dimensions)), *(_units(draw.normal(size=(caps.words, d))) for d in halves))
            for _ in range(caps.codes)]


def _turned(units: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows turned by changes of sign and Hartley transforms in alternation, which come close to a random rotation."""
    for s in signs:
        waves = np.fft.fft(units * s, norm="ortho")
        units = waves.real - waves.imag
    return units


def exceeded_filters(units: np.ndarray, codes: list[tuple[np.ndarray, np.ndarray, np.ndarray]], caps: Caps) -> list[np.ndarray]:
    """For each unit vector the sorted numbers of all filters whose bound it reaches; the best one of a code in which it reaches none."""
    if not codes:
        return [np.zeros(1, np.int64)] * len(units)
    if len(units) > 256:
        return [f for k in range(0, len(units), 256) for f in exceeded_filters(units[k:k + 256], codes, caps)]
    units = np.pad(units, ((0, 0), (0, max(_LEAST_DIMENSIONS - units.shape[1], 0))))
    bound, rows, found = caps.bound * math.sqrt(2), [], []
    for k, (signs, left, right) in enumerate(codes):
        turned = _turned(units, signs)
        first, second = turned[:, :left.shape[1]] @ left.T, turned[:, left.shape[1]:] @ right.T
        best = second.max(1)
        row, i = np.nonzero(first + best[:, None] >= np.minimum(bound, first.max(1) + best)[:, None])
        hit, j = np.nonzero(first[row, i][:, None] + second[row] >= np.minimum(bound, first.max(1) + best)[row, None])
        rows.append(row[hit])
        found.append((k * caps.words + i[hit]) * caps.words + j)
    row, filters = np.concatenate(rows), np.concatenate(found)
    order = np.argsort(row, kind="stable")
    return np.split(filters[order], np.cumsum(np.bincount(row, minlength=len(units)))[:-1])


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision; first to a largest part of 1, so that no square overflows."""
    x = vectors.astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links_in_piece(x: np.ndarray, across: np.ndarray | None, filters: list[np.ndarray], current: int, cosine: float):
    """Linked row pairs whose first common filter is ``current``; with ``across`` only pairs of different blocks."""
    i, j = np.nonzero(np.triu(x @ x.T >= cosine, 1))
    if across is not None:
        keep = across[i] != across[j]
        i, j = i[keep], j[keep]
    if not len(i):
        return i, j
    rows, place = np.unique(np.concatenate([i, j]), return_inverse=True)
    earlier = [f[f < current] for f in (filters[r] for r in rows)]
    names, column = np.unique(np.concatenate(earlier), return_inverse=True)
    if len(names):
        member = np.zeros((len(rows), len(names)), np.float32)
        member[np.repeat(np.arange(len(rows)), [len(e) for e in earlier]), column] = 1
        fresh = (member @ member.T)[place[:len(i)], place[len(i):]] == 0
        i, j = i[fresh], j[fresh]
    return i, j


def _trees(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row it is connected with."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def near_vectors(vectors: DataFrame, cosine: float = 0.9, block_rows: int = 1024, missed: float = 1e-4) -> DataFrame:
    """Groups of vectors joined by links of at least ``cosine``.

    ``vectors`` has (vec_id, embedding). Returns one row (vec_id, n_links,
    component_id, kept) for each id; of several rows with one id the smallest
    embedding counts. Vectors that are NULL, zero or hold NULL or non-finite
    parts link with nothing, nor do vectors of different length; rows without
    an id form one row with a NULL component. Equal vectors are compared once,
    and only counts and spanning trees leave a comparison, not its pairs.

    Up to ``block_rows`` distinct vectors are all compared with each other. Of
    more, a pair at exactly ``cosine`` is missed with a probability of at most
    ``missed``, at any number of rows.
    """
    all_ids = stage(vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    kind = vectors.schema["embedding"].dataType.elementType
    usable = (F.col("vec_id").isNotNull() & F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
              & F.exists("embedding", lambda v: v != 0))
    valid = all_ids.where(usable).withColumn("embedding", F.transform("embedding", lambda v: v + F.lit(0).cast(kind)))  # no -0.0
    sets = stage(valid.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct")
    lengths = sets.groupBy(F.size("embedding").alias("d")).count().collect()
    caps = {r["d"]: caps_for(r["count"], r["d"], cosine, missed) if r["count"] > block_rows else Caps(0) for r in lengths}

    exact = np.float32 if isinstance(kind, FloatType) else float
    packed = np.min_scalar_type(max((c.codes * c.words**2 for c in caps.values()), default=0))
    codes = {}

    def decode(embeddings: pd.Series) -> pd.DataFrame:
        vectors = [np.asarray(v, exact) for v in embeddings]
        lengths, rows = np.array([len(v) for v in vectors]), [None] * len(vectors)
        for d in map(int, np.unique(lengths)):
            if d not in codes:
                codes[d] = code_words(d, caps[d])
            at = np.flatnonzero(lengths == d)
            for k, found in zip(at, exceeded_filters(_units(np.stack([vectors[k] for k in at])), codes[d], caps[d])):
                rows[k] = (d << 40 | found, found.astype(packed).tobytes(), vectors[k].tobytes())
        return pd.DataFrame(rows, columns=["filter", "filters", "vector"])

    decoded = stage(sets.select("id", "copies", F.pandas_udf(decode, "filter array<long>, filters binary, vector binary")(
        "embedding").alias("d")).select("id", "copies", "d.*"), "filters")
    listed = decoded.withColumn("filter", F.explode("filter"))
    sizes = stage(listed.groupBy("filter").agg(F.count("*").alias("n_members")).where("n_members > 1"), "filter-sizes")
    total = sizes.agg(F.sum("n_members")).first()[0] or 0

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (name, left, right), piece in pdf.groupby(["filter", "left", "right"], sort=False):
            x = _units(np.frombuffer(b"".join(piece.vector), exact).reshape(len(piece), -1))
            filters = [np.frombuffer(f, packed) for f in piece.filters]
            i, j = _links_in_piece(x, piece.block.to_numpy() if left != right else None, filters, name & (1 << 40) - 1, cosine)
            if len(i):
                ids, copies = piece.id.to_numpy(), piece.copies.to_numpy()
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                linked = np.flatnonzero(links)
                out.append(pd.DataFrame({"a": ids[linked], "b": ids[_trees(len(ids), i, j)[linked]],
                                         "links": links[linked].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "links": []}, dtype=np.int64)

    laid = block_pairs(listed, sizes, "filter", "id", block_rows, 8 * block_rows, total)
    found = stage(laid.groupBy("task").applyInPandas(compare, "a long, b long, links long"), "links")
    groups = connected_components(found)
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    result = (sets.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    linked = valid.join(result, "embedding").select("vec_id", "n_links", "component_id")
    return (all_ids.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
