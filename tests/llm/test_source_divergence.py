"""Distances of source vocabularies against a plain count in Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from basketry.llm.source_divergence import source_divergence, term_counts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, min_docs, top):
    """The report from nested dictionaries, for (text, lang, source) rows."""
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").translate(LOWER))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = sum((counts[lang, s] for s in names), Counter())

        def shares(found):
            total = sum(found[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (found[t] + 2) // total for t in kept}

        of, q = {s: shares(counts[lang, s]) for s in names}, shares(whole)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in names:
            pairs = sorted((-sum(f(of[s][t], of[o][t]) for t in kept), o.encode()) for o in names if o != s)
            terms = sorted((-f(of[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and of[s][t] > q[t])
            out += [(lang, s, "pair", o.decode(), -v, k + 1) for k, (v, o) in enumerate(pairs)]
            out += [(lang, s, "term", t.decode(), -v, k + 1) for k, (v, t) in enumerate(terms[:top])]
    return sorted(out)


def test_equals_a_plain_count(spark):
    """Made-up texts: terms of 1 to 60 bytes, ties, NULLs, a source without terms, repeated rows."""
    words = ["a", "Pear", "straßen", "ÄPFEL", "eightchr", "ninechars", "sixteencharsword", "seventeencharword",
             "x" * 60, "x" * 59 + "y", "日本語テキスト", "Été", "pear", "quince"]
    rows = []
    for i in range(240):
        text = " ".join(words[(i * k + k * k) % len(words)] for k in range(1, 4 + i % 9)) + f"  7pear{i % 3}-{words[i % 14]}\n"
        rows.append((text, ["en", "fr", None][i % 3], ["s0", "s1", "s2", None][i % 4 if i % 5 else 0]))
    rows += [("", "en", "bare"), (None, "en", "bare"), ("123 _ []", "xx", "one"), ("rare", "xx", "two"), ("alone", "yy", "only")]
    table = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    for task_rows in (7, 50_000):
        found = source_divergence(table, min_docs=10, top=3, task_rows=task_rows)
        assert sorted(map(tuple, found.collect())) == plain(rows, 10, 3)
    slices = term_counts(table, slice_bytes=200).where("term = 'pear'").agg({"n": "sum"}).first()[0]
    assert slices == sum(TERM.findall(t.translate(LOWER)).count("pear") for t, *_ in rows if t)


def test_empty_table(spark):
    table = spark.createDataFrame([], "text string, lang string, source string, term string, n map<string,int>")
    assert source_divergence(table).collect() == []


def test_equals_a_plain_count_on_a_dirty_table(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    rows = [tuple(r) for r in table.select("text", "lang", "source").collect()]
    assert sorted(map(tuple, source_divergence(table).collect())) == plain(rows, 10, 10)
