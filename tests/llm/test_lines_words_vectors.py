"""Line removal, spelling variants and hard negatives against plain versions, over small tables made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from messis.llm import hard_negatives as mining
from messis.llm.hard_negatives import hard_negatives, score_bounds
from messis.llm.line_dedup import keep_bitmaps, without_repeated_lines
from messis.llm.spelling import near_words, spelling_variants

SPACE = " \t\n\x0b\f\r"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def documents() -> list[tuple[int | None, str | None]]:
    """Made-up documents with shared lines, some in other case or indented, and odd rows."""
    rng = random.Random(11)
    shared = [f"Shared line number {i} ÉÀ" for i in range(40)] + ["short", "", "  ten or more  "]
    rows: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, "\n\n"), (None, "Shared line number 1 ÉÀ\nof nobody")]
    for i in range(3, 60):
        lines = [rng.choice(shared) if rng.random() < 0.5 else f"own line {i} {rng.random()}" for _ in range(rng.choice([1, 5, 70, 300]))]
        rows.append((i, "\n".join(rng.choice(["", " ", "\t"]) + (line.upper() if rng.random() < 0.2 and line.isascii() else line) + rng.choice(["", "\r"]) for line in lines)))
    rows.append((60, "\n".join(["the same long line"] * 5000)))
    return [*rows, rows[10], (12, "another text under a used id\n" + shared[0])]


def test_lines_stay_in_the_first_document_only(spark, documents):
    table = spark.createDataFrame([(d, t, "x", 7) for d, t in documents], "doc_id long, text string, bits string, n_dropped int").repartition(5)
    got = sorted((r.doc_id is None, r.doc_id or 0, r.text, r.n_lines, r.n_dropped, r.bits) for r in without_repeated_lines(table).collect())
    owner: dict[str, int] = {}
    key = lambda line: lower(line.strip(SPACE))
    for d, t in documents:
        for line in (t or "").split("\n"):
            if d is not None:
                owner[key(line)] = min(d, owner.get(key(line), d))
    want = []
    for d, t in documents:
        lines = (t or "").split("\n")
        kept = [x for x in lines if d is None or len(key(x)) < 10 or owner[key(x)] == d]
        want.append((d is None, d or 0, "\n".join(kept), len(lines), len(lines) - len(kept), "x"))
    assert got == sorted(want)


def test_bitmaps_name_only_blocks_that_lose_lines(spark):
    head = "\n".join(f"line of its own {i}" for i in range(200))
    table = spark.createDataFrame([(1, "a line that repeats"), (2, head + "\nA line that repeats ")], "doc_id long, text string")
    (row,) = keep_bitmaps(table).collect()
    assert (row.doc_id, row.n_dropped, [x.block for x in row.keep]) == (2, 1, [200 // 64])
    assert ~row.keep[0].bits == 1 << 200 % 64
    assert without_repeated_lines(table.limit(0)).count() == 0


def edits_apart(a: str, b: str) -> int:
    """Plain edit distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_words_are_all_found(spark):
    """Made-up words over few letters, so that many are one edit apart and letters repeat."""
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abzé", k=rng.randint(6, 8))) for _ in range(300)} | {"a" * 6, "a" * 7, "b" * 6})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    want = {(a, b) for a in words for b in words if edits_apart(a, b) == 1}
    assert len(want) > 100
    got = [(r.word, r.near) for r in near_words(table).collect()]
    assert len(got) == len(want) and set(got) == want


def test_variants_follow_to_the_most_frequent_word(spark):
    """A made-up chain of misspellings, a tie, a word that is too rare, and odd texts."""
    texts = ["garden " * 700, "Gardem×gardem " * 60, "Gardemm " * 10 + "gardemm", "wanders wonders " * 30, "winders " * 5, "Gardens " * 4, None, "", "1 2 3 ümlaut" * 5]
    table = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(table).collect()}
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t or "")))
    assert counts["gardem×gardem"] == 60
    assert got["garden"] == (None, "garden", 700, 0, None)
    assert got["winders"] == ("wanders", "wanders", 5, 2, 30)
    assert got["wanders"] == (None, "wanders", 30, 2, None)
    assert got["ümlaut"] == (None, "ümlaut", 5, 0, None)
    assert "gardens" not in got
    chain = spark.createDataFrame([("abcdef " * 5,), ("abcdeg " * 25,), ("abcdhg " * 125,), ("abcihg " * 625,)], "text string")
    assert {r.root for r in spelling_variants(chain).collect()} == {"abcihg"}
    assert spelling_variants(table.limit(0)).count() == 0


def plain_negatives(rows, every: int) -> set[tuple[int, int, int, int, int, int]]:
    """Hard negatives by scoring every pair."""
    usable = {}
    for i, x, label in rows:
        if None not in (i, x, label) and all(v is not None and math.isfinite(v) for v in x):
            usable[i] = min(usable.get(i, (label, x)), (label, x))
    whole = {i: (label, np.floor(256 * np.array(x, float)).astype(int)) for i, (label, x) in usable.items()}
    out = set()
    for a, (label, x) in whole.items():
        if a % every:
            continue
        scored = sorted((-int(x @ y), i, other) for i, (other, y) in whole.items() if i != a and len(y) == len(x))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out |= {(a, positive, k, n, -p, -s) for k, (s, n, _) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("block", [100, 10_000])
def test_hard_negatives_equal_those_of_all_pairs(spark, monkeypatch, block):
    """Made-up vectors around a few centres with many copies, ties, odd rows and two lengths; in one block and in many."""
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    rows = [(i, [float(v) for v in centres[i % 6] + rng.normal(size=12) * rng.choice([0, 0.3, 1])], int(rng.integers(3))) for i in range(900)]
    rows += [(900 + i, [0.5, 0.25, -1.0], i % 2) for i in range(30)]
    rows += [(1000, None, 1), (1001, [1.0] * 12, None), (None, [1.0] * 12, 1), (1010, [math.nan] * 12, 1), (1020, [math.inf] * 12, 1), (1030, [None] * 12, 1), (1040, [], 1), (1050, [0.0] * 12, 1)]
    rows += rows[:20]
    table = spark.createDataFrame([(*r, 3) for r in rows], "vec_id long, embedding array<float>, label int, windows int")
    stored = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = plain_negatives(stored, 10)
    assert len(want) > 500
    assert len(got) == len(want) and set(got) == want
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold_for_every_row_of_a_tile():
    rng = np.random.default_rng(4)
    references = np.linalg.qr(rng.normal(size=(5, 5)))[0][:3]
    around = rng.normal(size=5)
    tile, anchors = np.floor(100 * (around + 0.1 * rng.normal(size=(50, 5)))), np.floor(100 * rng.normal(size=(40, 5)))
    norms = [np.linalg.norm(x, axis=1) for x in (anchors, tile)]
    angles = [np.arccos(x @ references.T / n[:, None]) for x, n in zip((anchors, tile), norms, strict=True)]
    least, greatest = score_bounds(norms[0], angles[0], norms[1], angles[1])
    scores = anchors @ tile.T
    assert (least <= scores.min(axis=1)).all() and (scores.max(axis=1) <= greatest).all()
    assert (greatest < norms[0] * norms[1].max()).mean() > 0.5
