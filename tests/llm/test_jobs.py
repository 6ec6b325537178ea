"""Corpus jobs on a folder of small made-up tables: every column against a plain computation."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from basketry.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = ["river", "stone", "apple", "cloud", "green", "träume", "#tag", "a&b", "<x>", "50%", "😀"]

# Made-up contact data, with near misses of each kind; card numbers are published test numbers or altered ones.
CONTACTS = [
    "a.b@mail.example.org, x@y, @z.w, p%q@a-b.c.d.", "10.0.0.1 1.2.3.4.5 300.1.1.1 001.02.3.255 1.2.3", "é 4111 1111 1111 1111 / 4111-1111-1111-1112",
    "+1 (555) 010-9999 +12 345 +1234567890123456 ++49 30 1234567", "5500005555555559 12345678901234567890 +5500005555555559", "😀 u@v.example 😀 8.8.8.8",
    "1.2.3.4@5.6.7.8", "call 555-010-9999 now", None, "", " \n"]


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[zlib.crc32(f"{seed} {i}".encode()) % len(WORDS)] + str(zlib.crc32(f"{i} {seed}".encode()) % 50) for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, scratch):
    texts = CONTACTS + [prose(i, 40 + i) + "\n" * (i % 3) for i in range(60)]
    texts += [prose(1, 41), prose(2, 42) + " end", "same line\n\nsame line \nsame line\n \n" * 20, "one", "one two", "ONE two", prose(9, 8000)]
    rows = [(7 * i + 3, t, "en", None if i % 9 == 0 else f"s{i % 4}") for i, t in enumerate(texts)]
    path = f"{scratch}/corpus_tables"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], r[0] % 2, int(r[0] % 3 == 0)) for r in rows[11:60]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, {r[0]: r for r in rows}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def common_spans(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m)]


def test_personal_data_of_every_document(spark, folder):
    path, docs = folder
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, path).collect()}
    assert set(found) == set(docs)
    for doc_id, row in found.items():
        spans = common_spans(docs[doc_id][1] or "")
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert {k: row[f"n_{k}"] for k in ("email", "ip", "card", "phone")} == {
            k: sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")}, docs[doc_id][1]
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert not spans or set(written.split(",")) <= set(row.spans.split(","))
    assert sum(len(common_spans(t or "")) for t in CONTACTS) > 8


def test_quality_counts_of_every_document(spark, folder):
    path, docs = folder
    found = {r.doc_id: r for r in jobs.quality_rule_verdicts(spark, path).collect()}
    assert set(found) == set(docs)
    for doc_id, row in found.items():
        text = docs[doc_id][1] or ""
        words, seen, repeats, inside = WORD.findall(text), set(), 0, set()
        for line in text.split("\n"):
            repeats += bool(WORD.search(line)) and line in seen
            seen.add(line)
        often = Counter(zip(words, words[1:], words[2:]))
        for i in range(len(words) - 2):
            if often[tuple(words[i:i + 3])] > 1:
                inside |= {i, i + 1, i + 2}
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside), failed)
        assert not (failed and row.kept)


def test_near_duplicates_share_word_pairs(spark, folder):
    path, docs = folder
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc_id, row in docs.items():
        words = WORD.findall((row[1] or "").translate(lower))
        sets[doc_id] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicate_documents(spark, path).collect()}
    assert found == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert len(set(component.values())) <= len(docs) - 3


def test_passage_removal_digests(spark, folder):
    path, docs = folder
    found = {r.doc_id: r for r in jobs.repeated_passage_removal(spark, path).collect()}
    seen = set()
    for doc_id in sorted(docs):
        raw = (docs[doc_id][1] or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        row = found.pop(doc_id)
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (
            len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert not found


def test_mix_targets_and_amounts(spark, folder):
    path, docs = folder
    sizes, by_source = {i: len(WORD.findall(r[1] or "")) for i, r in docs.items()}, Counter()
    for i, row in docs.items():
        by_source[row[3]] += sizes[i]
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weight, left, target, todo = {s: 1 + k % 3 for k, s in enumerate(order)}, sum(by_source.values()), {}, set(order)
    while todo:
        share = {s: left * weight[s] / sum(weight[t] for t in todo) for s in todo}
        full = {s for s in todo if share[s] > 3 * by_source[s]}
        target |= {s: 3 * by_source[s] for s in full} if full else share
        left -= sum(3 * by_source[s] for s in full)
        todo = todo - full if full else set()
    rows, taken = jobs.source_mix(spark, path).collect(), Counter()
    assert {r.doc_id: r["size"] for r in rows} == sizes
    for r in rows:
        source = docs[r.doc_id][3]
        assert r.source_size == by_source[source] and r.target == pytest.approx(target[source]) and 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 64 for s in order)
    assert sorted(rows) == sorted(jobs.source_mix(spark, path).collect())


@pytest.mark.parametrize("job, parts, part, cutoff", [
    (jobs.density_quality_scores, 5, 0, 0.3), (jobs.convolution_toxicity, 3, 1, 0.7)])
def test_scores_hold_out_rows_by_id(spark, folder, job, parts, part, cutoff):
    path, docs = folder
    rows = job(spark, path).collect()
    assert {r.doc_id for r in rows} == set(docs) and len(rows) == len(docs)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == part)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= cutoff)
