"""How much the vocabulary of each source departs from its language and from the other sources.

Terms are counted where the texts lie. A term of up to 8 bytes becomes one
64-bit word and one of up to 16 bytes two, so that sorting them is a radix sort
of numbers and counting them is finding runs; longer terms are sorted as bytes,
those of each length by themselves. Spark sums the counts of all tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.staging import stage

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order that sorts by ``keys``, most significant first, 16 bits at a time."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, key.dtype.itemsize * 8, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to 8 bytes from each start as a number that sorts like them; ``data`` has 8 spare bytes at its end."""
    windows = np.lib.stride_tricks.sliding_window_view(data, 8)[starts].view(">u8")[:, 0].astype(np.uint64)
    unused = ((8 - np.minimum(lengths, 8)) * 8).astype(np.uint64)
    return windows >> unused << unused


def _sorted_buckets(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, place: np.ndarray):
    """For each bucket of terms: their places in order of term, the terms as bytes, and where a new term begins."""
    short = np.flatnonzero(lengths <= 8)
    if len(short):
        words = _words(data, starts[short], lengths[short])
        order = _radix_order([words, place[short]])
        words = words[order]
        yield place[short[order]], words.astype(">u8").view("S8"), np.append(True, words[1:] != words[:-1])
    middle = np.flatnonzero((lengths > 8) & (lengths <= 16))
    if len(middle):
        high = _words(data, starts[middle], lengths[middle])
        low = _words(data, starts[middle] + 8, lengths[middle] - 8)
        order = _radix_order([high, low, place[middle]])
        both = np.stack([high[order], low[order]], 1)
        yield place[middle[order]], both.astype(">u8").view("S16")[:, 0], np.append(True, (both[1:] != both[:-1]).any(1))
    long = np.flatnonzero(lengths > 16)
    long = long[np.lexsort((place[long], lengths[long]))]
    for rows in np.split(long, np.flatnonzero(np.diff(lengths[long])) + 1) if len(long) else []:
        size = int(lengths[rows[0]])
        terms = np.stack([data[s:s + size] for s in starts[rows]]).view(f"S{size}")[:, 0]
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        yield place[rows[order]], terms, np.append(True, terms[1:] != terms[:-1])


def _count(langs: pa.Array, sources: pa.Array, offsets: np.ndarray, data: np.ndarray):
    """Counts of every (language, source, term) in some texts, which lie end to end in ``data``."""
    group = langs.dictionary_encode().indices.to_numpy().astype(np.int64) * len(langs) + sources.dictionary_encode().indices.to_numpy()
    _, example, group = np.unique(group, return_index=True, return_inverse=True)
    place_of = np.empty(len(group), np.uint32)  # documents in order of their groups
    place_of[np.argsort(group, kind="stable")] = np.arange(len(group))
    group_at = np.sort(group)

    def rows(groups, terms, n, docs):
        at = pa.array(example[groups])
        return pa.RecordBatch.from_arrays([langs.take(at), sources.take(at), terms, pa.array(n), pa.array(docs)], schema=_COUNTS)

    none = np.zeros(len(example), np.int64)
    yield rows(np.arange(len(example)), pa.array([""] * len(example)), none, none)  # groups without terms count too
    letter, edge = _LETTER[data], np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    joined = letter[1:] & letter[:-1] & ~edge[1:-1]
    starts = np.flatnonzero(letter & ~np.append(False, joined)[:len(letter)])
    if not len(starts):
        return
    lengths = np.flatnonzero(letter & ~np.append(joined, False)) + 1 - starts
    place = np.repeat(place_of, np.diff(np.searchsorted(starts, offsets)))
    padded = np.append(_LOWER[data], np.zeros(8, np.uint8))
    for doc, terms, new_term in _sorted_buckets(padded, starts, lengths, place):
        groups = group_at[doc]
        first = np.flatnonzero(new_term | np.append(True, groups[1:] != groups[:-1]))
        new_doc = new_term | np.append(True, doc[1:] != doc[:-1])
        names = pa.array(terms[first].tolist(), pa.binary()).view(pa.string())
        yield rows(groups[first], names, np.diff(np.append(first, len(doc))), np.add.reduceat(new_doc.astype(np.int64), first))


def term_counts(docs: DataFrame, slice_bytes: int = 16_000_000) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and the documents that hold it.

    A term is a run of letters A to Z, lower-cased, and of characters beyond
    ASCII. Each (lang, source) also has a row for the empty term. Texts,
    languages and sources that are NULL count as empty; repeated rows count
    each time.
    """
    def run(batches):
        for batch in batches:
            text = batch.column(0).cast(pa.large_binary())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
            start = 0
            while start < len(text):  # as many texts as fit, one at least
                end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1)
                yield from _count(batch.column(1)[start:end], batch.column(2)[start:end], offsets[start:end + 1] - offsets[start],
                                  data[offsets[start]:offsets[end]])
                start = end

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return (filled.mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, in whole numbers of any size."""
    return F.expr(f"1 + coalesce((1000000000BD * (cast({count} as decimal(20)) + 2)) div nullif({total} + 2 * {terms}, 0), 0)")


def _distances(shares: np.ndarray) -> np.ndarray:
    """For each pair of columns (upper triangle) the distance summed over all rows."""
    sums = []
    for k in range(shares.shape[1] - 1):
        one, others = shares[:, k:k + 1], shares[:, k + 1:]
        sums.append(((one - others) ** 2 // (one + others)).sum(0))
    return np.concatenate(sums) if sums else np.zeros(0, np.int64)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, task_rows: int = 50_000) -> DataFrame:
    """(lang, source, part, item, value, rank): where the words of a source come from elsewhere than expected.

    Only terms in at least ``min_docs`` documents of a language count. A term's
    share p in a group is smoothed and held in billionths; the distance of two
    shares is (p - q)^2 / (p + q), rounded down. ``part`` 'pair' ranks the
    other sources of the language by their distance over all terms, 'term' the
    ``top`` terms that the source uses more than its language does. Ranks fall
    with the value; ties go to the smaller item in byte order. A group without
    terms is compared like any other; an empty table gives no rows.
    """
    counts = stage(term_counts(docs), "term-counts")
    found = counts.where("term != ''")
    kept = stage(found.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                 .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    used = stage(found.drop("docs").join(kept, ["lang", "term"]), "used-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = stage(counts.where("term = ''").select("lang", "source")
                   .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                   .join(langs, "lang", "left").na.fill(0), "groups")
    rated = used.join(groups, ["lang", "source"]).select("lang", "source", "term", _share("n", "total", "terms").alias("p"),
                                                         _share("lang_n", "lang_total", "terms").alias("q"))

    buckets = 1 + used.count() // task_rows
    absent = groups.select("lang", "source", _share("0", "total", "terms").alias("p"),
                           F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    dealt = rated.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int").alias("bucket"))

    def compare(present: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source", ignore_index=True)
        row, terms = pd.factorize(present.term)
        column = pd.Index(sources.source).get_indexer(present.source)
        order = np.argsort(row, kind="stable")
        row, column, p = row[order], column[order], present.p.to_numpy()[order]
        i, j = np.triu_indices(len(sources), 1)
        total, step = np.zeros(len(i), np.int64), max(1, 2_000_000 // len(sources))
        for start in range(0, len(terms), step):  # a bounded number of terms against all sources
            a, b = np.searchsorted(row, [start, start + step])
            shares = np.tile(sources.p.to_numpy(), (min(step, len(terms) - start), 1))
            shares[row[a:b] - start, column[a:b]] = p[a:b]
            total += _distances(shares)
        names = sources.source.to_numpy()
        return pd.DataFrame({"lang": sources.lang.iloc[0] if len(sources) else "", "source": names[i], "item": names[j], "value": total})

    half = (dealt.groupBy("lang", "bucket").cogroup(absent.groupBy("lang", "bucket"))
            .applyInPandas(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    half = stage(half, "source-pairs")
    pairs = half.union(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    leading = rated.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                          F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return (pairs.select("*", rank).select(*columns("pair"))
            .union(leading.select("*", rank).where(F.col("rank") <= top).select(*columns("term"))))
