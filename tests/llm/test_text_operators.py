"""Corpus operators on small made-up rows, against plain definitions or exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import (backoff_scores, cap_filters, components, mixing, near_documents, packing, personal_data,
                          quality_density, quality_rules, repeated_passages, suffix_arrays, toxicity)
from basketry.llm.labels import fold

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["river", "stone", "apple", "cloud", "green", "march", "paper", "light", "seven", "house", "träume", "été"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, a near copy, a shared passage, NULL, empty, blank and one very long text."""
    base, passage = prose(1, 120), prose(2, 40)
    texts = [base, base, base.replace("river", "delta", 1), prose(3, 80) + " " + passage, passage + "\n" + prose(4, 60),
             None, "", " \t\n", "word", prose(5, 9000), "again " * 300, passage]
    rows = [(i * 3 + 1, t, "en", None if i % 4 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up labelled texts: symbols mark bad quality, the word "vilething" marks toxicity."""
    rows, labels = [], []
    for i in range(400):
        bad, toxic = i % 4 == 0, i % 5 == 0
        words = prose(1000 + i, 70).split()
        if bad:
            words = [w + "&&&" for w in words]
        if toxic:
            words[i % 60] = "vilething"
        rows.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, int(not bad), int(toxic)))
    labels += [(0, 0, 1), (900, None, None), (None, 1, 1)]  # a repeated row, no label, no id
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scores, labels, column, cutoff):
    joined = scores.join(labels.where(f"{column} is not null").distinct(), "doc_id").where(fold("doc_id", 5) == 0)
    return joined.agg(F.avg(((F.col("score") >= cutoff) == (F.col(column) == 1)).cast("int"))).first()[0]


def test_density_quality_on_held_out_rows(labelled, docs):
    texts, labels = labelled
    scores = quality_density.quality_by_density(texts, labels, fold("doc_id", 5) != 0)
    assert accuracy(scores, labels, "quality", 0.3) > 0.95
    odd = quality_density.quality_by_density(docs, labels.limit(0), F.lit(True)).collect()
    assert len(odd) == 12 and {r.score for r in odd} == {0.5}


def test_toxicity_on_held_out_rows(labelled, docs):
    texts, labels = labelled
    shape = toxicity.Shape(buckets=1 << 14, epochs=10)
    scores = toxicity.toxicity_scores(texts.union(docs.withColumn("doc_id", F.col("doc_id") + 10_000)), labels,
                                      fold("doc_id", 5) != 0, shape=shape)
    assert scores.count() == 412 and scores.where("score < 0 or score > 1 or score is null").isEmpty()
    assert accuracy(scores, labels, "toxic", 0.7) > 0.9


def test_quality_rules_count_and_keep(labelled, docs):
    texts, labels = labelled
    model = quality_rules.train_quality_ngrams(texts, labels, F.lit(True))
    kept = {r.doc_id for r in quality_rules.apply_quality_rules(texts, model).where("quality.kept").collect()}
    assert len(kept ^ {i for i in range(400) if i % 4}) < 10
    for row in quality_rules.apply_quality_rules(docs, model).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        often, inside = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if often[tuple(words[i:i + 3])] > 1:
                inside |= {i, i + 1, i + 2}
        assert (row.quality.n_words, row.quality.word_chars, row.quality.n_repeat_words) == (
            len(words), sum(map(len, words)), len(inside))


def test_results_replace_a_column_of_their_name(docs):
    model = np.zeros(2 * quality_rules.BUCKETS, np.float32), 0.0
    named = docs.withColumn("quality", F.lit("old")).withColumn("spans", F.lit("old")).withColumn("probability", F.lit("own"))
    scored = quality_rules.apply_quality_rules(named, model)
    found = personal_data.find_personal_data(scored)
    assert found.columns == named.columns
    rows = found.select("quality.n_words", "spans", "probability").collect()
    assert len(rows) == 12 and all(r.spans == [] and r.n_words >= 0 and r.probability == "own" for r in rows)


def test_suffix_array_sorts_suffixes():
    draw = np.random.default_rng(3)
    for n in range(1, 60):
        text = np.tile(draw.integers(0, 4, n), 1 + n % 3).astype(np.int64)
        order = sorted(range(len(text)), key=lambda i: tuple(text[i:]))
        assert suffix_arrays.suffix_array(text, 4).tolist() == order


def check_passages(docs, how):
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs, how).collect()}
    seen = set()
    for row in sorted(docs.collect()):
        raw = (row.text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(raw[i:i + 100])
        assert bytes(got[row.doc_id].kept) == bytes(np.frombuffer(raw, np.uint8)[~gone])


def test_repeated_passages_against_all_strings(docs):
    check_passages(docs, repeated_passages.Passages(shard_rows=50, shard_bytes=3000))


def test_a_phrase_in_most_documents_does_not_fill_one_shard(spark):
    how, phrase = repeated_passages.Passages(shard_rows=100, shard_bytes=5000), "all rights reserved by the authors of this made-up licence line, "
    texts = [prose(i, 12) + phrase * (1 + i % 3) + prose(i // 2 * 2 + 900, 12) for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert len(repeated_passages.crowded_anchors(docs, how))
    pieces = spark.createDataFrame([(i, 0, 10, i % 20 and 7, b"") for i in range(400)], "doc_id long, start long, strings int, anchor long, bytes binary")
    as_text, by_hash = repeated_passages.deal_pieces(pieces, how)
    assert as_text.groupBy("anchor").agg(F.sum("strings") + 99 * F.count("*")).first()[1] <= how.shard_bytes and by_hash.count() == 380
    check_passages(docs, how)


def test_large_group_of_similar_texts_against_all_pairs(spark):
    """Made-up texts that differ from one base in up to a third of their words: many similar pairs, most without a link."""
    draw, base, texts = random.Random(3), prose(77, 150).split(), []
    for i in range(260):
        words = list(base)
        for k in draw.sample(range(150), draw.choice([2, 9, 14, 20, 30, 50]) if i else 0):
            words[k] = f"new{i}x{k}"
        texts.append(" ".join(words))
    sets = [{*zip(t.split(), t.split()[1:])} for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((component[i], component[j]))
                component = [x if c == y else c for c in component]
    assert len(set(component)) > 50
    found = near_documents.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4),
                                           near_documents.Sketching(words=2)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(component))


def test_near_duplicates_against_all_pairs(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_documents.near_duplicates(docs).collect()}
    sets = {}
    for row in docs.collect():
        words = (row.text or "").split()
        n = min(5, len(words))
        sets[row.doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root = {k: min(root[a], root[b]) if v in (root[a], root[b]) else v for k, v in root.items()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91), (50, 90)], "a long, b long")
    assert {r.node: r.component for r in components.connected_components(links).collect()} == {
        **{i: 0 for i in range(41)}, 50: 50, 90: 50, 91: 50}


def test_near_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(12, 16))
    vectors = [*base, *(base[0] + draw.normal(size=(8, 16)) * 0.15), base[3], base[3] * 2]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 16), (102, [None] * 16), (103, [float("nan")] * 16), (104, [1.0])]  # made-up faults
    got = {r.vec_id: (r.n_links, r.component_id) for r in cap_filters.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    i, j = np.nonzero(linked)
    roots = cap_filters._trees(len(x), i, j)
    assert got == {**{k: (int(linked[k].sum()) - 1, int(roots[k])) for k in range(len(x))}, **{k: (0, k) for k, _ in odd}}


def made_up_pairs(n: int, dimensions: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(4)
    a, b = (cap_filters._units(draw.normal(size=(n, dimensions))) for _ in range(2))
    return a, cosine * a + np.sqrt(1 - cosine**2) * cap_filters._units(b - (a * b).sum(1, keepdims=True) * a)


@pytest.mark.parametrize("rows", [100_000, 10_000_000])
def test_vector_filters_miss_few_pairs_at_any_size(rows):
    caps = cap_filters.caps_for(rows, 64, 0.9)
    codes = cap_filters.code_words(64, caps)
    a, b = (cap_filters.exceeded_filters(x, codes, caps) for x in made_up_pairs(10_000, 64, 0.9))
    assert sum(not set(f) & set(g) for f, g in zip(a, b)) <= 5


def test_filtered_vectors_against_all_pairs(spark):
    x = np.concatenate([*made_up_pairs(700, 24, 0.91), np.eye(24), np.eye(24) + np.eye(24, k=1) * 0.4]).astype(np.float32)
    got = {r.vec_id: r.n_links for r in cap_filters.near_vectors(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>"), block_rows=100).collect()}
    x = cap_filters._units(x)
    assert got == dict(enumerate((x @ x.T >= 0.9).sum(1) - 1))


def test_backoff_scores_against_counts(docs):
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    pairs, single = Counter(), Counter()
    for w in texts.values():
        pairs.update(zip(w, w[1:]))
        single.update(w)
    total = sum(single.values())
    for row in backoff_scores.backoff_scores(docs, shard_words=700, frequent=0.02).collect():
        words, want = texts[row.doc_id], 0.0
        own = Counter(zip(words, words[1:]))
        for i, w in enumerate(words):
            others = pairs[words[i - 1], w] - own[words[i - 1], w] if i else 0
            want += log(others / single[words[i - 1]]) if others else log(0.4 * single[w] / total)
        assert row.log_score == pytest.approx(want) and row.n_words == len(words)


def test_a_pair_that_fills_the_corpus_is_dealt_to_many_shards(spark):
    texts = {i: "same line " * 60 + f"word{i} word{i % 7}" for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    common = backoff_scores.frequent_parts(docs, 0.02)
    dealt = backoff_scores.dealt_pairs(docs, common, 20).groupBy("shard").agg(F.sum(F.octet_length("first")).alias("n"))
    sizes = [r.n for r in dealt.collect()]
    assert len(sizes) == 20 and max(sizes) < 4 * sum(sizes) / 20 and sum(sizes) < 300 * 60

    pairs, single = Counter(), Counter()
    split = {i: t.split() for i, t in texts.items()}
    split[None] = split.pop(0) + split.pop(1)  # rows without an id are one document, and no pair spans two rows
    inside = {i: [(a, b) for a, b in zip(w, w[1:])] for i, w in split.items()}
    inside[None].remove(("word0", "same"))
    for i in split:
        pairs.update(inside[i])
        single.update(split[i])
    total = sum(single.values())
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") > 1, F.col("doc_id")))
    for row in backoff_scores.backoff_scores(odd, shard_words=2000, frequent=0.02).collect():
        own, want = Counter(inside[row.doc_id]), (2 if row.doc_id is None else 1) * log(0.4 * single["same"] / total)
        for a, b in inside[row.doc_id]:
            others = pairs[a, b] - own[a, b]
            want += log(others / single[a]) if others else log(0.4 * single[b] / total)
        assert row.log_score == pytest.approx(want)


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, capacity=256, keep_ids=True).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    for doc in docs.collect():
        own = sorted((r.piece, r.ids) for r in rows if r.doc_id == doc.doc_id)
        assert [t for _, ids in own for t in ids] == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]


def test_end_of_text_marker_is_one_token(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # made-up texts with the marker in odd places
    texts = ["end <|endoftext|> start", "<|endoftext|>", "a<|endoftext|><|endoftext|>\n b", "<|endoftext| >", "x  <|endoftext|>  y"]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), keep_ids=True).collect()
    assert {r.doc_id: r.ids for r in rows} == {
        i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_best_two_fit_replaces_the_smallest():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert packing.plan_bins(counts, 10)[0] == (1, [6, 2, 2])


def test_mix_meets_targets(docs):
    rows = mixing.mixed_amounts(docs).collect()
    assert len(rows) == 12 and all(0 <= r.taken <= 3 * r.size for r in rows)
    by = {}
    for r in rows:
        by.setdefault(r.target, []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 64 for target, taken in by.items())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_mix_of_rows_without_unique_ids(spark):
    # made-up rows of equal length: most without an id, one id in three sources, and exact copies
    rows = [(7 if i % 4 == 0 else None, prose(i // 4, 50), "en", "abc"[i % 3], 0) for i in range(120)]
    rows += rows[:30]
    got = Counter()
    for row in mixing.mixed_documents(spark.createDataFrame(rows, DOCS)).collect():
        got[row.source] += len(row.text.split())
    for source, weight in zip("abc", (1, 2, 3)):
        assert abs(got[source] - 50 * len(rows) * weight / 6) <= 64


def test_mix_keeps_any_other_column(spark):
    # made-up rows with a map column and names like those of working columns
    rows = [(i, prose(i, 20), "s", {"k": i}, i, "x") for i in range(30)]
    mixed = mixing.mixed_documents(spark.createDataFrame(
        rows, "doc_id int, text string, source string, tags map<string,int>, _source int, _row string")).collect()
    assert sum(len(r.text.split()) for r in mixed) == 600
    assert all(r.tags == {"k": r.doc_id} and r["_source"] == r.doc_id and r["_row"] == "x" for r in mixed)


def test_permutation_takes_every_index_once():
    for n in (1, 2, 7, 100, 1000):
        x = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 5))
        assert sorted(x) == list(range(n))


def test_personal_data_spans_and_redaction(spark):
    # Made-up contact data; the card and account numbers are published test numbers.
    texts = ["write to a.b@mail.example.org or 10.0.0.1", "4111 1111 1111 1111 and 4111 1111 1111 1112", "é +1 (555) 010-9999",
             "GB82 WEST 1234 5698 7654 32", "token = " + hashlib.md5(b"x").hexdigest(), hashlib.md5(b"x").hexdigest(), None, "", "1" * 20000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("spans", F.lit(1))
    clean = personal_data.redact_personal_data(df)
    assert clean.columns == df.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [
        "write to [EMAIL] or [IP]", "[CARD] and 4111 1111 1111 1112", "é [PHONE]", "[IBAN]", "token = [SECRET]", texts[5], None, "", texts[8]]


def test_pipeline_ends_in_sequences(labelled, docs, tmp_path):
    texts, labels = labelled
    texts.union(docs).dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(texts.sparkSession, str(tmp_path))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty() and packed.count() > 100


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (near_documents.near_duplicates(none), repeated_passages.remove_repeats(none), packing.pack_documents(none),
                   mixing.mixed_amounts(none), mixing.mixed_documents(none), backoff_scores.backoff_scores(none),
                   personal_data.find_personal_data(none)):
        assert result.isEmpty()
