"""Text operators against plain versions over small tables that the tests make up, odd rows included."""

from __future__ import annotations

import base64
import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from messis.llm import decontaminate, ngram_join
from messis.llm.arrays import prefix_hashes, span_hashes
from messis.llm.components import connected_components
from messis.llm.language_model import text_probabilities
from messis.llm.mixing import mix_sources
from messis.llm.quality import quality_scores
from messis.llm.repeated_text import remove_repeats, without_repeats
from messis.llm.suffix_sort import deep_shallow_sort
from messis.llm.token_counts import Unigram, count_tokens, pre_tokens
from messis.llm.toxicity import toxicity_scores, without_toxic

SPACE = "[^\x20\x09-\x0d]+"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: random words, near copies, a shared passage, repeats within a text, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=120))
    out: list[tuple[int | None, str | None]] = []
    for i in range(60):
        own = rng.choices(words, k=rng.choice([1, 3, 4, 30, 150, 300]))
        out.append((i * 3, " ".join(own)))
        if i % 5 == 0:
            for copy in range(3):
                near = list(own)
                for _ in range(rng.randint(0, 2)):
                    near[rng.randrange(len(near))] = "Changed"
                out.append((1000 + i * 10 + copy, " ".join(near)))
        if i % 7 == 0:
            out.append((2000 + i, f"{' '.join(own[:40])}\n{passage} {' '.join(own[40:60])}"))
    out += [(5000, None), (5001, ""), (5002, " \n\t "), (5003, "word " * 300), (5004, "x" * 1500), (0, out[0][1]), (None, passage), (5005, "ÄÖ" * 30_000)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with extra columns whose names operators use themselves."""
    rows = [(i, t, "en", f"s{n % 3}" if n % 9 else None, len(t or ""), 1, "x") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int, row_key string")


def groups(links, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201), (139, 300)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long"), "a", "b").collect()}
    want = groups(links, {i for pair in links for i in pair})
    assert found == want
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 85, 1 << 20), (5, 80, 300)])
def test_similar_groups_match_all_pairs(docs, texts, words, percent, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    sets: dict[int, set] = {}
    for i, text in texts:
        w = re.findall(SPACE, lower(text or ""))
        if i is not None:
            sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = groups(links, sets)
    found = ngram_join.similar_groups(docs, words, percent).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert len(set(want.values())) < len(sets)


def test_repeats_match_every_window(docs, texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    starts = Counter(t[j : j + 400] for _, t in data for j in range(len(t) - 399))
    want = Counter()
    for i, t in data:
        marks = bytearray(len(t))
        for j in range(len(t) - 399):
            if starts[t[j : j + 400]] > 1:
                marks[j : j + 400] = b"\x01" * 400
        want[i, tuple(m.span() for m in re.finditer(b"\x01+", marks)), bytes(b for b, m in zip(t, marks, strict=True) if not m)] += 1
    found = remove_repeats(docs).collect()
    assert Counter((r.row.doc_id, tuple((x.start, x.end) for x in r.removed), bytes(r.kept)) for r in found) == want
    assert any(spans for _, spans, _ in want)
    clean = without_repeats(docs)
    assert clean.columns == docs.columns
    assert all(r.n_chars == len(r.text) and "�" not in r.text for r in clean.collect())


def test_repeated_passages_are_long_by_words_or_bytes(spark):
    rng = random.Random(5)
    word = lambda size: "".join(rng.choices("abcdefgh", k=size))
    own = lambda: " ".join(word(6) for _ in range(80))
    passages = {"over 50 short words": " ".join(word(1) for _ in range(51)), "over 50 words": " ".join(word(5) for _ in range(52)), "few words": " ".join(word(7) for _ in range(30)), "one long word": word(450)}
    rows = [(2 * i + copy, f"{own()}\n{passage}\n{own()}") for i, passage in enumerate(passages.values()) for copy in (0, 1)]
    clean = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    left = {name for i, (name, passage) in enumerate(passages.items()) for copy in (0, 1) if passage in clean[2 * i + copy]}
    assert left == {"few words"}
    assert all(len(clean[i].split()) >= 159 for i, _ in rows)  # the words on both sides of a cut may join


@pytest.mark.parametrize("length", [101, 250])
def test_repeats_of_other_lengths_match_every_window(docs, texts, length):
    data = [(i, (t or "").encode()) for i, t in texts]
    starts = Counter(t[j : j + length] for _, t in data for j in range(len(t) - length + 1))
    want = Counter()
    for i, t in data:
        marks = bytearray(len(t))
        for j in range(len(t) - length + 1):
            if starts[t[j : j + length]] > 1:
                marks[j : j + length] = b"\x01" * length
        want[i, tuple(m.span() for m in re.finditer(b"\x01+", marks))] += 1
    found = remove_repeats(docs, length).collect()
    assert Counter((r.row.doc_id, tuple((x.start, x.end) for x in r.removed)) for r in found) == want


def test_finished_steps_leave_no_shuffle_files(spark, docs):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    before = files()
    found = remove_repeats(docs)
    until = time.monotonic() + 20
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
    assert found.count() == docs.count()


def test_deep_shallow_sort():
    rng = random.Random(1)
    strings = list({bytes(rng.choices(b"\x00ab", k=rng.randint(0, 60))) for _ in range(400)} | {b"a" * n for n in range(40)})
    order, shared = deep_shallow_sort(strings)
    ordered = [strings[i] for i in order]
    assert ordered == sorted(strings)
    for a, b, n in zip(ordered, ordered[1:], shared[1:], strict=False):
        assert a[:n] == b[:n] and a[: n + 1] != b[: n + 1]


@pytest.mark.parametrize("block", [10**6, 40])
def test_benchmark_passages_match_all_windows(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK", block)
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    longest = max((t or "" for _, t in texts if t and " " in t), key=len).split()
    items = [(1, " ".join(longest[20:45])), (2, "nothing of this occurs in any of the documents made up above"), (3, " ".join(longest[60:64])), (4, None), (5, ""), (10, "; ".join(longest[20:30]).upper().replace("ß".upper(), "ß"))]
    windows = []
    for item, text in items:
        w = re.findall(pattern, lower(text or ""))
        windows += [(str(item), w[j : j + 10]) for j in range(max(1, len(w) - 9))] if w else []
    want = Counter()
    for i, text in texts:
        w, hit, found = re.findall(pattern, lower(text or "")), set(), set()
        at = {}
        for j, x in enumerate(w):
            at.setdefault(x, []).append(j)
        for item, window in windows:
            for j in at.get(window[0], []):
                if w[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(item)
        want[i, len(w), len(hit), tuple(sorted(found))] += 1
    rows = decontaminate.benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_words, sum(x.last - x.first for x in r.hits), tuple(r["items"])) for r in rows) == want
    assert any(hits for _, _, hits, _ in want)


def test_token_counts_match_plain_segmentation(docs, texts, tmp_path):
    ranks = {bytes([b]): b for b in range(256)} | {p.encode(): 256 + n for n, p in enumerate(["ab", "cd", " a", "abc", "de", "bcd", " é", "é", "aa", "word", " word"])}
    file = tmp_path / "ranks"
    file.write_text("\n".join(f"{base64.b64encode(p).decode()} {r}" for p, r in ranks.items()))
    unigram = Unigram(ranks)
    score = {p: float(unigram.look_up(h)[1][0]) for p in ranks for h in [unigram_hash(p)]}

    def count(part: bytes) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(part) + 1):
            best.append(max(((best[s][0] + score[part[s:end]], best[s][1] + 1) for s in range(end) if part[s:end] in score), key=lambda x: round(x[0], 3)))
        return best[-1][1]

    found = {r.doc_id: r.n_tokens for r in count_tokens(docs, str(file)).collect()}
    for i, text in texts:
        raw = (text or "").encode()
        if i is None or len(raw) > 3000:
            continue
        starts, ends = pre_tokens(np.array([0, len(raw)]), np.frombuffer(raw, np.uint8))
        assert b"".join(raw[a:b] for a, b in zip(starts, ends, strict=True)) == raw
        assert found[i] == sum(count(raw[a:b]) for a, b in zip(starts, ends, strict=True))


def unigram_hash(piece: bytes) -> np.ndarray:
    return span_hashes(prefix_hashes(np.frombuffer(piece, np.uint8)), np.array([0]), np.array([len(piece)]))


def test_text_probabilities_count_all_words(docs, texts):
    split = [(i, [*re.findall(SPACE, lower(t or "")), ""]) for i, t in texts]
    counts = Counter(w for _, words in split for w in words)
    total = sum(counts.values())
    want = Counter((i, len(w), len(w), total, round(sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w), 6)) for i, w in split)
    found = text_probabilities(docs).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)


def test_mixing_reaches_target_shares(spark):
    rows = [(i, f"t{i}", "big" if i % 10 else None if i % 20 else "small") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, flatten=0.0)
    shares = {r.source: r["count"] / 20_000 for r in mixed.groupBy("source").count().collect()}
    assert all(abs(share - 1 / 3) < 0.03 for share in shares.values()) and len(shares) == 3
    assert mixed.exceptAll(mix_sources(docs, flatten=0.0)).count() == 0
    named = mix_sources(docs, weights={"small": 1.0})
    assert {r.source for r in named.select("source").distinct().collect()} == {"small"} and abs(named.count() - 20_000) < 1000


def test_empty_tables_and_missing_labels(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (ngram_join.similar_groups(none), ngram_join.without_near_duplicates(none), remove_repeats(none), decontaminate.without_benchmark_passages(none, benchmark), mix_sources(none), text_probabilities(none), toxicity_scores(none, labels), quality_scores(none, labels)):
        assert result.count() == 0
    assert without_toxic(docs, labels).count() == docs.count()
    assert decontaminate.without_benchmark_passages(docs, benchmark).count() == docs.count()

