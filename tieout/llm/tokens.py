"""Token ids of whole texts by a public tokenizer file."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MAX_KEPT = 1_200_000
PUNCTUATION = ".,;:!?"
GROUP_BYTES = 2_000_000
_PROBE = "Ab, cd. one, Two; three! four? x7 it's"
_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts, looking each different word up only once.

    Tokenizers that drop white space encode a text as the ids of its words in a
    row. They also cut trailing punctuation off a word of letters, and
    many ignore case. Where a probe text shows this, ids are kept per word; else whole
    texts are encoded. The ids are the same either way.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.kept: dict[str, bytes] = {}
        self.reserved = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        whole = self._ids(_PROBE)
        self.by_word = whole == b"".join(map(self._ids, _PROBE.split()))
        self.by_letters = self.by_word and whole == b"".join(
            self._ids(part) for word in _PROBE.split() for part in self._parts(word) if part
        )
        self.ignores_case = self.by_word and self._ids(_PROBE) == self._ids(_PROBE.lower()) == self._ids(_PROBE.upper())

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        letters = word.rstrip(PUNCTUATION)
        return (letters, word[len(letters) :]) if letters.isalpha() else (word, "")

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of ``words``; those of their parts are kept for later texts while there is room."""
        joined = b"\n".join(words)
        lowered = joined.lower()
        if self.ignores_case and not any(token in lowered for token in self.reserved):
            joined = lowered
        texts = joined.decode("utf-8").split("\n") if words else []
        tails = [""] * len(texts)
        if self.by_letters:
            for at, text in enumerate(texts):
                if text[-1] in PUNCTUATION:
                    texts[at], tails[at] = self._parts(text)
        new = list(set(texts).union(tails).difference(self.kept))
        found: dict[str, bytes] = {}
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            encoded = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4").tobytes()
            ends = (4 * np.searchsorted(np.array(encoded.word_ids, dtype=np.int64), np.arange(len(some) + 1))).tolist()
            found.update((word, ids[start:end]) for word, start, end in zip(some, ends, ends[1:], strict=False))
        if len(self.kept) + len(found) <= MAX_KEPT:
            self.kept.update(found)
            found = self.kept
        else:
            found = ChainMap(found, self.kept)
        return {
            word: found[text] + found[tail] if tail else found[text]
            for word, text, tail in zip(words, texts, tails, strict=True)
        }

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        if not self.by_word:
            yield from (self._ids((text or b"").decode("utf-8")) for text in texts)
            return
        known: dict[bytes, bytes] = {}
        for group in _grouped(texts):
            split = [text.split() for text in group]
            missing = set(chain.from_iterable(split)).difference(known)
            if len(known) + len(missing) > MAX_KEPT // 4:
                known, missing = {}, set(chain.from_iterable(split))
            known.update(self._learn(missing))
            for words in split:
                yield b"".join(map(known.__getitem__, words))


def _grouped(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """Consecutive texts in groups of about ``GROUP_BYTES``."""
    group, size = [], 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    yield group


def shared_definition(spark: SparkSession, path: str) -> Broadcast[str]:
    """The tokenizer file's contents, sent once to every executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition, kept between tasks of a Python worker."""
    key = xxhash.xxh64_intdigest(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]
