"""A hidden Markov language model that learns from a whole corpus.

Latent states emit symbols: each frequent word is one, all rarer words count by how they
end. A rarer word's probability is that of its symbol times its share of the symbol's
words. Baum-Welch begins on a bounded sample, to find distinct states, and goes on with growing shares of a large corpus, which
bring the model close to its end at little cost. At last it goes over all training
documents until their likelihood settles: in each round every partition sends the expected counts of the symbols that it has, they are
summed by symbol, and the next model is made from them. Forward recursion gives each text's exact probability.

Texts are worked on step by step, all first tokens of a group together, then all second ones. Longer texts are cut into
pieces. What a piece does to each state is computed first; so every piece knows the states before and after it, and the result is that
of the whole text.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.storage import stored
from tieout.llm.words import MAX_KEPT, byte_texts

STATES = 8
ENDINGS = 256
#: This many of the most frequent words have a symbol each, and so has every word seen ``SYMBOL_COUNT`` times, as long as there
#: are at most ``MAX_SYMBOLS``: 13 MB of probabilities, sent to every executor in each round.
LEAST_SYMBOLS = 30_000
SYMBOL_COUNT = 20
MAX_SYMBOLS = 400_000
SAMPLE_DOCS = 1_000
SAMPLE_CHARS = 5_000_000
SAMPLE_ROUNDS = 20
#: Sixteenths of the training documents that the model learns from in turn. Shares with fewer than ``SHARE_TOKENS`` tokens are left out, but for
#: the last, which has all documents.
SHARES = (1, 4, 16)
SHARE_TOKENS = 1_000_000
GROUP_TOKENS = 1_000_000
WAITING_TOKENS = 5_000_000
PIECE_TOKENS = 2048
SCALED_STEPS = 4
TASKS_PER_CORE = 2
BLOCK_SYMBOLS = 1 << 14
COUNTS = "block int, symbols binary, totals binary, shares binary"


def word_key(word: bytes) -> int:
    """55 bits of the word's hash and 8 bits for how it ends."""
    return (xxhash.xxh64_intdigest(word) >> 9 << 8) | (zlib.crc32(word[-2:]) % ENDINGS)


class Vocabulary(dict):
    """Numbers for words: a symbol of its own for each frequent word, or the complement of the word's key."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, sizes: np.ndarray):
        """``keys`` of the frequent words, ascending, and their counts.

        ``sizes`` has each ending's tokens and different words beyond those, plus one.
        """
        super().__init__()
        self.listed, self.symbols, self.end = keys.tolist(), len(keys), len(keys) + ENDINGS
        self.weight, self.sizes = np.log10(counts + 1.0), np.log10(sizes)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KEPT:
            self.clear()
        key = word_key(word)
        place = bisect_left(self.listed, key)
        value = self[word] = place if place < self.symbols and self.listed[place] == key else ~key
        return value

    def numbers(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))

    def emitted(self, numbers: np.ndarray) -> np.ndarray:
        """Each word's symbol, and the end's."""
        return np.append(np.where(numbers >= 0, numbers, self.symbols + ~numbers % ENDINGS), self.end)


class Steps:
    """Pieces of texts laid out step by step, the longest first in each step."""

    def __init__(self, pieces: list[np.ndarray]):
        lengths = np.array([len(p) for p in pieces], np.int64)
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        self.active = np.searchsorted(-lengths, -np.arange(lengths[0]))
        self.starts = np.cumsum(self.active) - self.active
        self.last = self.starts[lengths - 1] + np.arange(len(pieces))
        self.symbols = np.empty(lengths.sum(), np.int64)
        for place, (piece, length) in enumerate(zip(self.order.tolist(), lengths.tolist(), strict=True)):
            self.symbols[self.starts[:length] + place] = pieces[piece]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """The sum of each piece's values, in the order of ``order``."""
        sums = np.zeros(len(self.order))
        for own, active in self:
            sums[:active] += values[own]
        return sums

    def __iter__(self) -> Iterator[tuple[slice, int]]:
        """Each step's tokens, and how many pieces go on to it."""
        for start, active in zip(self.starts.tolist(), self.active.tolist(), strict=True):
            yield slice(start, start + active), active


class Model:
    """Start, transition and emission probabilities, and forward and backward recursion over many texts."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        overall = (emits.sum(axis=1) + 0.5) / (emits.sum() + 0.5 * len(emits))
        self.ones = np.ones(len(start), np.float32)
        self.start = ((start + 1) / (start.sum() + len(start))).astype(np.float32)
        self.moves = ((moves + 1) / (moves.sum(axis=1, keepdims=True) + len(start))).astype(np.float32)
        self.emits = ((emits + 20 * overall[:, None]) / (emits.sum(axis=0) + 20)).astype(np.float32)

    def _effects(self, pieces: list[np.ndarray]) -> np.ndarray:
        """For each piece, how likely it is from each state before it to each state after it, up to a factor."""
        steps = Steps(pieces)
        emits = self.emits.take(steps.symbols, 0)
        emits /= (emits @ self.ones)[:, None]
        now = np.repeat(np.eye(len(self.start), dtype=np.float32)[None], len(pieces), axis=0)
        for at, (own, active) in enumerate(steps):
            part = now[:active]
            if at:
                part[:] = (part.reshape(-1, len(self.start)) @ self.moves).reshape(part.shape)
            part *= emits[own][:, None, :]
            if at % SCALED_STEPS == 0:
                part /= part.max(axis=(1, 2), keepdims=True)
        effects = np.empty_like(now)
        effects[steps.order] = now
        return effects

    def pieces(self, texts: list[np.ndarray], size: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts in pieces of at most ``size`` tokens: pieces, their texts, and the states expected at each one's first token, before it and after it.

        The states before a text's first piece are zero.
        """
        parts = [[t[i : i + size] for i in range(0, len(t), size)] for t in texts]
        texts_of = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        begin = np.tile(self.start, (len(texts_of), 1))
        before, after = np.zeros_like(begin), np.ones_like(begin)
        several = [piece for own in parts if len(own) > 1 for piece in own]
        every = iter(self._effects(several) if several else ())
        first = 0
        for own in parts:
            if len(own) > 1:
                effects = list(islice(every, len(own)))
                for at, effect in enumerate(effects[:-1], first + 1):
                    state = begin[at - 1] @ effect
                    before[at] = state / state.sum()
                    begin[at] = before[at] @ self.moves
                for at in range(first + len(own) - 2, first - 1, -1):
                    later = self.moves @ (effects[at - first + 1] @ after[at + 1])
                    after[at] = later / (before[at + 1] @ later)
            first += len(own)
        return [piece for own in parts for piece in own], texts_of, begin, before, after

    def forward(self, steps: Steps, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled state probabilities and scales at each token; ``begin`` in the order of ``steps``."""
        states, scales = self.emits.take(steps.symbols, 0), np.empty(len(steps.symbols), np.float32)
        before = None
        for own, active in steps:
            now = states[own]
            now *= begin if before is None else before[:active] @ self.moves
            scales[own] = total = now @ self.ones
            now /= total[:, None]
            before = now
        return states, scales

    def likelihoods(self, texts: list[np.ndarray], size: int = PIECE_TOKENS) -> np.ndarray:
        """Each text's log10 probability."""
        pieces, texts_of, begin, _, _ = self.pieces(texts, size)
        steps = Steps(pieces)
        scales = self.forward(steps, begin[steps.order])[1]
        return np.bincount(texts_of[steps.order], steps.totals(np.log10(scales, dtype=np.float64)), len(texts))

    def expected(self, texts: list[np.ndarray], size: int = PIECE_TOKENS) -> tuple[np.ndarray, ...]:
        """Expected counts of starts, moves and emissions, and the texts' log-likelihood."""
        pieces, texts_of, begin, before, after_last = self.pieces(texts, size)
        steps = Steps(pieces)
        begin, before, after_last = (x[steps.order] for x in (begin, before, after_last))
        states, scales = self.forward(steps, begin)
        ahead = self.emits.take(steps.symbols, 0)
        ahead /= scales[:, None]
        moves, later = np.zeros_like(self.moves, np.float64), None
        for own, active in reversed(list(steps)):
            going_on = 0 if later is None else len(later)
            after = np.empty((active, len(self.start)), np.float32)
            after[going_on:] = after_last[going_on:active]
            if going_on:
                after[:going_on] = later @ self.moves.T
                moves += states[own][:going_on].T @ later
            later = ahead[own]
            later *= after
            states[own] *= after
        moves += before.T @ later
        first = np.flatnonzero(before.sum(axis=1) == 0)
        emits = np.stack([np.bincount(steps.symbols, share, len(self.emits)) for share in np.ascontiguousarray(states.T, np.float64)], axis=1)
        return states[first].sum(axis=0), self.moves * moves, emits, np.log(scales, dtype=np.float64).sum(keepdims=True)


def _groups(sequences: Iterable[np.ndarray]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Texts of like length in groups of about ``GROUP_TOKENS``, with their places."""

    def by_length(waiting: list[tuple[int, np.ndarray]]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
        group, size = [], 0
        for item in sorted(waiting, key=lambda item: len(item[1])):
            group.append(item)
            size += len(item[1])
            if size >= GROUP_TOKENS:
                yield tuple(map(list, zip(*group, strict=True)))
                group, size = [], 0
        if group:
            yield tuple(map(list, zip(*group, strict=True)))

    waiting, total = [], 0
    for item in enumerate(sequences):
        waiting.append(item)
        total += len(item[1])
        if total >= WAITING_TOKENS:
            yield from by_length(waiting)
            waiting, total = [], 0
    yield from by_length(waiting)


def first_model(sequences: list[np.ndarray], symbols: int) -> Model:
    """Baum-Welch on a sample, begun with states that differ at random and seldom change."""
    rng = np.random.default_rng(0)
    seen = np.bincount(np.concatenate([*sequences, np.zeros(0, np.int64)]), minlength=symbols)[:, None]
    model = Model(np.ones(STATES), 1e4 * np.eye(STATES) + 50, seen * rng.uniform(0.5, 1.5, (symbols, STATES)))
    for _ in range(SAMPLE_ROUNDS if sequences else 0):
        counts = [model.expected(group) for _, group in _groups(sequences)]
        model = Model(*[sum(part) for part in zip(*counts, strict=True)][:3])
    return model


def _counted(start: np.ndarray, moves: np.ndarray, emits: np.ndarray, likelihood: np.ndarray) -> pa.RecordBatch:
    """Expected counts as rows: block -1 has all but the emissions, the others those of their symbols that occurred."""
    rows = [(-1, b"", np.concatenate([start, moves.ravel(), likelihood]).astype(np.float64).tobytes(), b"")]
    totals = emits.sum(axis=1)
    for low in range(0, len(emits), BLOCK_SYMBOLS):
        found = low + np.flatnonzero(totals[low : low + BLOCK_SYMBOLS])
        shares = (emits[found] / totals[found, None]).astype(np.float16)
        rows.append((low // BLOCK_SYMBOLS, (found - low).astype(np.uint16).tobytes(), totals[found].astype(np.float32).tobytes(), shares.tobytes()))
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["block", "symbols", "totals", "shares"])


def _add_counts(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of one block of ``_counted``."""
    block = key[0].as_py()
    total = np.zeros(STATES + STATES**2 + 1) if block < 0 else np.zeros((BLOCK_SYMBOLS, STATES), np.float64)
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(name)).to_pylist() for name in ("symbols", "totals", "shares")]
        for symbols, totals, shares in zip(*columns, strict=True):
            if block < 0:
                total += np.frombuffer(totals)
            else:
                own = np.frombuffer(shares, np.float16).reshape(-1, STATES).astype(np.float32)
                total[np.frombuffer(symbols, np.uint16)] += own * np.frombuffer(totals, np.float32)[:, None]
    data = (total if block < 0 else total.astype(np.float32)).tobytes()
    yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([data], pa.binary())], names=["block", "counts"])


def _next_model(model: Model, texts: DataFrame) -> tuple[Model, float]:
    """The model made from what ``model`` expects in ``texts`` (symbols), and their log-likelihood under ``model``."""
    latest = texts.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sums = latest.value, None
        for _, group in _groups(np.frombuffer(t, np.int32) for batch in batches for t in batch.column(0).to_pylist()):
            counts = model.expected(group)
            sums = counts if sums is None else [part + more for part, more in zip(sums, counts, strict=True)]
        if sums is not None:
            yield _counted(*sums)

    added = texts.mapInArrow(expect, COUNTS).groupBy("block").applyInArrow(_add_counts, "block int, counts binary").collect()
    latest.destroy()
    by_block = {row["block"]: row["counts"] for row in added}
    start, moves, likelihood = np.split(np.frombuffer(by_block.pop(-1)), [STATES, STATES + STATES**2])
    emits = np.concatenate([np.frombuffer(by_block[block], np.float32) for block in sorted(by_block)]).reshape(-1, STATES)
    return Model(start, moves.reshape(STATES, STATES), emits[: len(model.emits)]), float(likelihood[0])


def _trained(model: Model, texts: DataFrame, least_gain: float) -> Model:
    """The model after as many rounds over ``texts`` as add ``least_gain`` to their log-likelihood, and one more."""
    likelihood, gain = -np.inf, np.inf
    while gain >= least_gain:
        model, now = _next_model(model, texts)
        gain, likelihood = now - likelihood, now
    return model


def score_texts(docs: DataFrame, is_training: Column, settled: float = 1e-3) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) by a model of those rows for which ``is_training`` holds.

    Words end at ASCII white space, A-Z count as a-z, and every text ends with an end token. A null text is empty. Returns
    doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability by word counts alone, plus one
    each) and score (the model's log10 probability). Words are told apart by 63 bits. Without
    training rows every count is zero. Training starts from a model of up to ``SAMPLE_DOCS`` different texts with ``SAMPLE_CHARS``
    characters in all, then takes growing ``SHARES`` of the rows, and at last all rows in each round. It leaves a share, and ends, once a round adds less
    than ``settled`` to the mean log-likelihood of a token.
    """
    spark = docs.sparkSession
    chosen = F.coalesce(is_training, F.lit(False)).alias("is_training")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), chosen)
    training = docs.where("is_training").select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in byte_texts(batch):
                counts.update((text or b"").lower().split())
            keys = pa.array(map(word_key, counts), pa.int64())
            yield pa.RecordBatch.from_arrays([keys, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counted = training.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counted, "word-counts")
    by_count = sorted(((r["n"], r["count"]) for r in counts.groupBy("n").count().collect()), reverse=True)
    ends = training.count()
    total = sum(n * words for n, words in by_count) + ends
    different = sum(words for _, words in by_count) + bool(ends)
    reached = np.cumsum([0] + [words for _, words in by_count])
    wanted = min(MAX_SYMBOLS, max(LEAST_SYMBOLS, sum(words for n, words in by_count if n >= SYMBOL_COUNT)))
    least = min((n for (n, _), r in zip(by_count, reached[1:], strict=True) if r <= wanted), default=1 << 62)
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values("word")
    keys, seen = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    sizes = np.ones(ENDINGS)
    rarer = counts.where(F.col("n") < least).groupBy((F.col("word") % ENDINGS).alias("ending"))
    for row in rarer.agg((F.sum("n") + F.count("*")).alias("size")).collect():
        sizes[row["ending"]] += row["size"]
    words = spark.sparkContext.broadcast((keys, seen, sizes))
    kept: dict[str, Vocabulary] = {}

    def vocabulary() -> Vocabulary:
        if not kept:
            kept["words"] = Vocabulary(*words.value)
        return kept["words"]

    begun = training.where("text IS NOT NULL").withColumn("hash", F.xxhash64("text"))
    chosen = begun.groupBy("hash").agg(F.max(F.length("text")).alias("chars")).orderBy("hash").limit(SAMPLE_DOCS).collect()
    fitting = [row["hash"] for row, chars in zip(chosen, accumulate(row["chars"] for row in chosen), strict=True) if chars <= SAMPLE_CHARS]
    sample = begun.where(F.col("hash").isin(fitting)).dropDuplicates(["hash"]).orderBy("hash").collect()
    known = Vocabulary(keys, seen, sizes)
    model = first_model([known.emitted(known.numbers(r["text"].encode())) for r in sample], known.end + 1)
    del known

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, row = vocabulary(), TaskContext.get().partitionId() << 40
        for batch in batches:
            symbols, rare = [], []
            for text in byte_texts(batch):
                numbers = own.numbers(text)
                symbols.append(own.emitted(numbers).astype(np.int32).tobytes())
                rare.append(~numbers[numbers < 0])
            rows = pa.array(np.arange(row, row + len(symbols)))
            row += len(symbols)
            columns = [rows, batch.column(0), batch.column(2), pa.array(symbols, pa.binary()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "is_training", "symbols", "rare"])

    texts = stored(docs.mapInArrow(encode, "row bigint, doc_id bigint, is_training boolean, symbols binary, rare array<bigint>"), "text-symbols")
    # Every task of a round sends counts for all its symbols, so there are as many as the cluster keeps busy, however large the corpus.
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    encoded = texts.where("is_training").select("doc_id", "symbols").coalesce(tasks)

    for share in SHARES[:-1]:
        if total * share // SHARES[-1] >= SHARE_TOKENS:
            own = encoded.where(F.pmod(F.xxhash64("doc_id"), F.lit(SHARES[-1])) < share).select("symbols")
            part = stored(own, "text-share").coalesce(tasks)
            tokens = (part.agg(F.sum(F.length("symbols"))).first()[0] or 0) // 4
            if tokens:
                model = _trained(model, part, settled * tokens)
    if ends:
        model = _trained(model, encoded.select("symbols"), settled * total)
    final = spark.sparkContext.broadcast(model)
    unit = float(np.log10(total + different + 1))
    end_weight = float(np.log10(ends + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, model = vocabulary(), final.value
        weights = np.concatenate([own.weight, np.zeros(ENDINGS), [end_weight]])
        shares = np.concatenate([np.zeros(own.symbols), own.sizes, [0.0]])
        for batch in batches:
            emitted = [np.frombuffer(text, np.int32) for text in batch.column(2).to_pylist()]
            scores = np.zeros(len(emitted))
            for places, group in _groups(emitted):
                scores[places] = model.likelihoods(group)
            columns = [
                pa.array([len(e) for e in emitted], pa.int64()),
                pa.array([int((e < own.symbols).sum()) + (ends > 0) for e in emitted], pa.int64()),
                pa.array([weights[e].sum() for e in emitted], pa.float64()),
                pa.array([score - shares[e].sum() for score, e in zip(scores, emitted, strict=True)], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["row", "doc_id", "n_tokens", "n_known", "base", "score"])

    columns = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, score double"
    scored = texts.select("row", "doc_id", "symbols").mapInArrow(score, columns)
    rare = texts.select("row", F.explode("rare").alias("word")).join(counts, "word")
    more = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("weight"))
    weight = F.coalesce("weight", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + weight - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("score") + weight).alias("score"),
    )
