"""Group spelling variants of words through partition-and-enumerate signatures.

One inserted, deleted or replaced letter changes a word's multiset of letters in at most two places. The alphabet is
dealt into PARTS parts, so two such words agree in all but two of them. Every choice of parts to leave out gives a
signature: the word's sorted letters without those parts. Words that are near each other share at least one signature
exactly, so an equi-join finds every pair, and the edit distance confirms it.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from messis.session import cut_lineage

PARTS = 8
#: Letters of words: A-Z, a-z and U+00C0 to U+00FF, which Latin-1 stores as one byte each.
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)])
#: Letters in lower case (A-Z only), and spaces for all other bytes.
FOLD = bytes(c + 32 if c in range(65, 91) else c if c in LETTERS else 32 for c in range(256))
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000


def folded(text: str) -> bytes:
    """One byte per code point: the lower-cased letter, or a space for what belongs to no word."""
    return text.encode("latin-1", "replace").translate(FOLD)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.record_batch([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            counts.update(folded(text.as_py() or "").split())
            if len(counts) > HELD_WORDS:
                yield flush()
                counts.clear()
    yield flush()


def word_counts(docs: DataFrame) -> DataFrame:
    """Return (word, n): how often each run of letters occurs in the texts, A-Z in lower case. Null texts have none."""
    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def signatures(words: DataFrame) -> DataFrame:
    """``words`` with a row for each (choice, signature) of the column ``word``."""
    letters = sorted(set(FOLD.decode("latin-1")) - {" "})
    parts = ["".join(letters[i::PARTS]) for i in range(PARTS)]
    ordered = F.array_join(F.array_sort(F.split("word", "")), "")
    left_out = [a + b for a, b in itertools.combinations(parts, 2)]
    each = F.array(*[F.translate("ordered", out, "") for out in left_out])
    return words.withColumn("ordered", ordered).select(*words.columns, F.posexplode(each).alias("choice", "signature"))


def near_words(words: DataFrame) -> DataFrame:
    """Return (word, n, near, near_n) for all words of ``words`` (word, n) one edit apart, in both directions."""
    signed = signatures(words)
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "choice", "signature")
    # words of the same signature that differ in length by more than one never reach the edit distance
    close = (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = signed.join(other, ["choice", "signature"]).where(close).select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def _roots(forms: DataFrame, ratio: int) -> DataFrame:
    """Follow ``forms`` (word, form, form_n) to their ends and return (word, root)."""
    most = forms.agg(F.max("form_n")).first()[0] or 1
    # each form is at least ``ratio`` times as frequent as the word before it, which bounds the chain
    longest = math.ceil(math.log(most, ratio)) + 1
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for the words of ``docs`` (text).

    Words are runs of letters A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case that have at least ``shortest`` letters and
    occur at least ``least`` times. Two words are near when one inserted, deleted or replaced letter tells them apart.
    A word's ``form`` is its most frequent near word (of several the first in code-point order), if that is at least
    ``ratio`` times as frequent (``ratio`` is at least 2), else null. ``root`` is where following the forms ends, or the word itself. ``n_near``
    counts near words. Null and empty texts have no words, repeated rows count again, and other columns are ignored.
    """
    words = cut_lineage(word_counts(docs).where((F.length("word") >= shortest) & (F.col("n") >= least)))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    around = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = F.col("best.form_n") >= F.col("n") * ratio
    around = cut_lineage(around.select("word", "n_near", F.when(enough, F.col("best.form")).alias("form"), F.when(enough, F.col("best.form_n")).alias("form_n")))
    roots = _roots(around.where("form IS NOT NULL"), ratio)
    return (
        words.join(around, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
