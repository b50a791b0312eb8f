"""Held-out accuracy of the classifiers and of the language model, and laws that its probabilities keep."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from messis.llm.arrays import LOWER, NOT_SPACE, find_words, text_pieces
from messis.llm.attention import CONTINUATIONS, STARTS, AttentionModel, Learner
from messis.llm.chat import format_conversations, parse, read_back, render
from messis.llm.embedding_dedup import near_duplicate_vectors
from messis.llm.language_model import END, Subwords, text_probabilities
from messis.llm.quality import LatentNeighbours, document_quality
from messis.llm.toxicity import document_toxicity
from messis.llm.vocabulary import vocabulary_path
from messis.sources.tables import read_table


def _accuracy(spark, data_dir, scores, label):
    rows = scores.join(read_table(spark, data_dir, "labels"), "doc_id").where("held_out").select("score", label).collect()
    good, bad = ([r.score for r in rows if r[label] == value] for value in (1, 0))
    assert good and bad and 0 <= min(good + bad) and max(good + bad) <= 1
    return np.mean([[(a > b) + 0.5 * (a == b) for b in bad] for a in good])


def test_held_out_labels_are_ranked(spark, sf001):
    assert _accuracy(spark, sf001, document_quality(spark, sf001), "quality") > 0.95
    assert _accuracy(spark, sf001, document_toxicity(spark, sf001), "toxic") > 0.8


def test_text_without_terms_scores_the_share_of_good_ones():
    """Made-up labelled texts, in two orders."""
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("ab Z9"), 60)) for _ in range(60)]
    labels = np.arange(60) % 3 // 2
    for order in (np.arange(60), rng.permutation(60)):
        model = LatentNeighbours([texts[i] for i in order], labels[order], 0.3)
        assert np.allclose(model.scores(pa.array(["", None, "a"])), 0.3)


def test_attention_probabilities_add_up_and_use_the_past():
    rng = np.random.default_rng(0)
    ids = np.concatenate([np.append(np.tile(rng.integers(0, 5) * 2 + np.array([0, 1]), 20), 10) for _ in range(200)])
    begins = np.arange(11) % 2 == 0
    model = AttentionModel(ids, np.full(200, 41), begins, 10, rounds=200)
    past = np.tile([4, 5], 6)
    scores = np.array([model.score(np.append(past, i), np.array([13]))[0][-1] for i in range(11)])
    assert STARTS + CONTINUATIONS > 2 and 0.98 < np.exp(scores).sum() <= 1.001
    assert np.argmax(scores) == 4
    both, _ = model.score(np.concatenate([past, past]), np.array([12, 12]))
    assert np.allclose(both[:12], both[12:], atol=1e-4)


def test_each_distinct_word_is_looked_up_once():
    # Made-up texts, the second of them empty.
    (_, offsets, data), = text_pieces(pa.array(["the house, the Water", "", "water the the"]))
    words = find_words(offsets, data, NOT_SPACE)
    ids, sizes, names, which = Subwords(vocabulary_path()).sequence(words, LOWER[data].tobytes())
    assert len(names) == len(set(names.tolist())) == 4
    assert names[which].tolist() == [*words.hashes[:4], END, END, *words.hashes[4:], END]
    assert len(ids) == sizes.sum() and len(sizes) == len(which)


def test_learning_follows_the_slope_of_the_probability():
    rng = np.random.default_rng(3)
    ids, sizes = rng.integers(0, 40, 300) ** 2 // 40, np.array([0, 1, 8, 9, 282])
    model = AttentionModel.untrained(np.bincount(ids, minlength=41), np.arange(41) % 2 == 0, 40)
    learner = Learner(model.copy())
    learner.learn(ids, sizes, 0.01)
    for i, (mean, _) in enumerate(learner.moments):
        slope, ends = 10 * mean, []
        for way in (0.01, -0.01):
            moved = model.copy()
            moved.weights[i] += np.float32(way / np.linalg.norm(slope)) * slope
            ends.append(-moved.score(ids, sizes)[0].astype(np.float64).mean())
        assert np.isclose((ends[0] - ends[1]) / 0.02, np.linalg.norm(slope), rtol=0.02)


def test_language_model_learns_from_all_documents(spark):
    # Made-up corpus: most documents repeat common words. The few that a sample by hashed id takes last hold word pairs of their own.
    rng = np.random.default_rng(4)
    common, rare = ["the", "house", "stands", "near", "water"], [("green", "river"), ("seven", "stone"), ("winter", "light")]
    ids = [r.id for r in spark.range(6000).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, " ".join(rng.choice(common, 12))) for i in ids[:-60]]
    rows += [(i, " ".join(" ".join(rare[j]) for j in rng.integers(0, 3, 12))) for i in ids[-60:]]
    tests = [(-1, "green river seven stone winter light " * 3), (-2, "green stone seven light winter river " * 3)]
    docs = spark.createDataFrame(rows + tests, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in text_probabilities(docs, F.col("doc_id") >= 0).where("doc_id < 0").collect()}
    assert abs(found[-1].base_score - found[-2].base_score) < 1e-6
    assert found[-1].score > found[-2].score + 3


def test_conversations_come_back_whole(spark):
    # Made-up turns that contain the template's own marks, escapes, nulls and a repeated row.
    said = ["<|end|>", "<\\|text|><|", "plain", "", None, "a<\\\\|b", "<|turn|>user<|text|>hi<|end|>", "é\n<|"]
    rows = [(c, t, role, said[(c + t) % len(said)]) for c in range(8) for t, role in enumerate(["system", "user", "assistant", "assistant"])]
    rows += [(0, 1, "user", said[1]), (None, 0, None, "x"), (9, None, "<|end|>", "y")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in formatted.collect()}
    for conv in found:
        own = sorted((r[1:] for r in rows if r[0] == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
        assert [x[:2] for x in parse(found[conv].formatted)] == [(r[1] or "", r[2] or "") for r in own]
    assert read_back(formatted).count() == 10
    assert render([("user", "hi")]) == "<|turn|>user<|text|>hi<|end|>"


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 24))
    vectors = [centres[i % 60] + rng.normal(size=24) * rng.choice([0.05, 0.2, 0.4]) for i in range(600)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(600 + i, rows[i][1], rows[i][2]) for i in range(30)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 24, 1), (903, [1.0, None], 1), (904, [float("nan")] * 24, 1), (905, rows[0][1], None), (906, [1.0, 2.0], 1), (None, rows[0][1], 0)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    found = near_duplicate_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == len(rows) + len(odd)
    counts = {r.vec_id: r.n_links for r in found}
    assert all(counts[r[0]] == 0 for r in odd)
    assert all(counts[i] <= n for i, n in enumerate(links.sum(1)))
    assert sum(counts.values()) >= 0.95 * links.sum() > 0
    assert all(r.kept == (r.vec_id is not None and r.vec_id == r.component_id) for r in found)
