"""Toxicity of texts from two character language models, one of toxic and one of ordinary documents.

Toxic expressions come in many inflected forms, so the models predict each letter of a word
from the letters before it. Both are Kneser-Ney models: a fixed discount is taken from every count and
handed to a shorter context whose counts the classes share. Expressions seen too rarely are then as likely
under either model. A word's score is the difference of its log-likelihoods by letter; a
text's score comes from its two most toxic words, so it doesn't depend on the text's length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tieout.llm.storage import stored
from tieout.llm.words import MAX_KEPT, byte_texts

ORDER = 5
DISCOUNT = 2
SAMPLE_PER_CLASS = 1_500
WORST_WORDS = 2
RAW = "toxicity_raw"


def letters(word: bytes) -> str:
    return "".join(filter(str.isalpha, word.decode("utf-8", "replace").lower()))


def grams(word: str) -> list[str]:
    """Each letter of a word and its end, with up to ``ORDER`` - 1 letters before it."""
    marked = f"^{word}$"
    return [marked[max(0, at - ORDER + 1) : at + 1] for at in range(1, len(marked))]


class WordScores(dict):
    """How much likelier each word is in toxic text, per letter, as a natural logarithm."""

    def __init__(self, counts: dict[str, tuple[int, int]]):
        """``counts``: toxic and ordinary documents' counts of each gram."""
        super().__init__()
        seen, kept = [Counter(), Counter()], [Counter(), Counter()]
        shorter, contexts = Counter(), Counter()
        for gram, both in counts.items():
            shorter[gram[1:]] += 1
            contexts[gram[1:-1]] += 1
            for own, count in enumerate(both):
                seen[own][gram[:-1]] += count
                kept[own][gram[:-1]] += min(DISCOUNT, count)
        self.contexts = {
            c: math.log((kept[0][c] + 1) * (seen[1][c] + 1) / ((kept[1][c] + 1) * (seen[0][c] + 1)))
            for c in seen[0] | seen[1]
        }
        self.grams = {}
        for gram, both in counts.items():
            if max(both) > DISCOUNT:
                context, shared = gram[:-1], shorter[gram[1:]] / (contexts[gram[1:-1]] + 1)
                likely = [
                    (max(n - DISCOUNT, 0) + (k[context] + 1) * shared) / (s[context] + 1)
                    for n, k, s in zip(both, kept, seen, strict=True)
                ]
                self.grams[gram] = math.log(likely[0] / likely[1])

    def __missing__(self, word: bytes) -> float:
        if len(self) >= MAX_KEPT:
            self.clear()
        plain = letters(word)
        total = sum(self.grams.get(g, self.contexts.get(g[:-1], 0.0)) for g in grams(plain)) if plain else 0.0
        value = self[word] = total / (len(plain) + 1)
        return value

    def of(self, text: bytes | None) -> float:
        """The mean score of the most toxic words; missing words count 0."""
        words = (text or b"").split()
        scores = np.fromiter(map(self.__getitem__, words), dtype=np.float64, count=len(words))
        scores = np.concatenate([scores, np.zeros(WORST_WORDS)])
        return float(np.partition(scores, -WORST_WORDS)[-WORST_WORDS:].mean())


def calibrate(scores: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through weighted examples."""
    x = np.column_stack([scores, np.ones(len(scores))])
    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (weights * (toxic - p)) - np.array([1e-3, 0]) * found
        curve = (x * (weights * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag([1e-3, 1e-6])
        step = np.linalg.solve(curve, slope)
        found += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


def chosen_labels(labelled: DataFrame, per_class: int) -> DataFrame:
    """Up to ``per_class`` rows of each class by a hash of the id; every partition sends only its first ones."""
    toxic, ordinary = (
        labelled.where(F.col("toxic") == own).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for own in (1, 0)
    )
    return toxic.union(ordinary)


def toxicity(
    docs: DataFrame, corpus: DataFrame, labels: DataFrame, threshold: float = 0.3, per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) for the column ``text``.

    All other columns stay, but for those two, which are replaced.
    The models learn from up to ``per_class`` toxic and as many ordinary rows of ``labels`` (doc_id, toxic), chosen by
    a hash of the id, and their texts in ``corpus`` (doc_id, text). Null labels and ids are ignored. If a class has no rows, every score is the
    share of toxic rows. Null and empty texts are scored like any text without toxic words.
    """
    spark = docs.sparkSession
    labelled = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic IN (0, 1) AND doc_id IS NOT NULL")
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    rate = totals.get(1, 0) / max(1, sum(totals.values()))
    known = spark.sparkContext.broadcast(None)
    slope = intercept = 0.0
    if len(totals) == 2:
        chosen = chosen_labels(labelled, per_class)
        texts = corpus.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        sample = stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = [Counter(), Counter()]
            for batch in batches:
                for text, toxic in zip(byte_texts(batch), batch.column(1).to_pylist(), strict=True):
                    for word in {letters(w) for w in set(text.split())} - {""}:
                        counts[1 - toxic].update(grams(word))
            found = list(counts[0] | counts[1])
            columns = [found, [counts[0][g] for g in found], [counts[1][g] for g in found]]
            kinds = (pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["gram", "toxic", "ordinary"]
            )

        counted = sample.select("text", "toxic").mapInArrow(count, "gram string, toxic bigint, ordinary bigint")
        summed = counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        known = spark.sparkContext.broadcast({r[0]: (r[1], r[2]) for r in summed.collect()})
        examples = _scored(sample.select("toxic", "text"), known).select("toxic", RAW).toPandas()
        toxic = examples["toxic"].to_numpy()
        shares = np.where(toxic == 1, rate / max(1, toxic.sum()), (1 - rate) / max(1, (1 - toxic).sum()))
        slope, intercept = calibrate(examples[RAW].to_numpy(), toxic, shares * len(toxic))
    score = F.lit(rate) if known.value is None else 1 / (1 + F.exp(-(F.col(RAW) * slope + intercept)))
    scored = _scored(docs.drop("score", "predicted"), known).withColumn("score", score).drop(RAW)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _scored(docs: DataFrame, known: Broadcast[dict | None]) -> DataFrame:
    """``docs`` with each text's raw score under the shared gram counts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(known.value or {})
        for batch in batches:
            raw = pa.array([words.of(text) for text in byte_texts(batch)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, raw], names=[*batch.schema.names, RAW])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(RAW, T.DoubleType())]))
