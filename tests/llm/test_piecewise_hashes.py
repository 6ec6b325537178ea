"""Piecewise fingerprints: edits change few chunks, and distances equal the textbook ones."""

from __future__ import annotations

import random

from basketry.llm.piecewise_hashes import _alike, fingerprint, fingerprint_of, likeness, likeness_of


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghilmnoprstuü") for _ in range(draw.randint(2, 9))) for _ in range(n))


def edits(a, b):
    """Least number of inserted and deleted chunks, by the full table of distances."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(last[j - 1] if x == y else 1 + min(last[j], row[j - 1]))
    return row[-1]


def test_likeness_is_the_edit_distance():
    draw = random.Random(5)
    for _ in range(300):
        a, b = (["".join(draw.choices("AB", k=2)) for _ in range(draw.randint(1, 70))] for _ in range(2))
        assert abs(_alike("".join(a), "".join(b)) - (1 - edits(a, b) / (len(a) + len(b)))) < 1e-12


def test_edits_leave_most_of_a_fingerprint():
    for seed, n in enumerate([40, 300, 2500, 60_000]):
        text, other = prose(seed, n), prose(900 + seed, n)
        middle = len(text) // 2
        assert likeness(fingerprint(text), fingerprint(text)) == 1
        assert likeness(fingerprint(text), fingerprint(text[:middle] + "INSERTED" + text[middle:])) > 0.75
        assert likeness(fingerprint(text), fingerprint("a new first line\n" + text)) > 0.75
        assert likeness(fingerprint(text), fingerprint(text[:middle] + other[:middle])) > 0.3
        assert likeness(fingerprint(text), fingerprint(other)) < 0.15


def test_odd_texts():
    assert fingerprint(None) == fingerprint("")
    assert likeness(fingerprint(""), fingerprint("word")) == 0 and likeness(None, fingerprint("word")) == 0
    repeated = "again and again " * 40_000  # text that repeats has few chunks and can still be compared
    assert len(fingerprint(repeated)) < 300
    assert likeness(fingerprint(repeated), fingerprint(repeated[:-9] + "the end.")) > 0.5
    assert len(fingerprint(prose(3, 300_000))) < 300


def test_columns(spark):
    rows = [(1, "some text"), (2, None), (3, "")]
    found = (spark.createDataFrame(rows, "id int, text string").withColumn("f", fingerprint_of("text"))
             .withColumn("same", likeness_of("f", "f")).orderBy("id").collect())
    assert [(r.f, r.same) for r in found] == [(fingerprint(t), 1.0) for _, t in rows]
