"""Token counts of whole texts from a tokenizer compiled to a finite-state transducer.

The last token of an encoded prefix, together with the tokens before every open
start of a longer token, decides how the encoding goes on.  These form the
states; a transition reads one byte and carries the change in the number of
tokens.  States are built when a text first reaches them.  A text is cut into
chunks that run side by side.  A chunk that contains the start of a word leaves
in the same state whatever it was entered in, so the chunks' state maps compose
in a scan: each chunk's head is run from the state its predecessor leaves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rarebird.llm.batches import parts_by_size, record_batch
from rarebird.llm.tokenizing import ByteSigns

OTHER, LETTER, NUMBER, SPACE = range(4)
START, UNKNOWN = 0, 1
CHUNK = 1024
#: Transitions that a worker keeps; beyond, it starts afresh.  The table has four places for each.
MOST_TRANSITIONS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


class TokenCounter:
    """Counts tokens as a byte-level BPE tokenizer file gives them, special tokens in texts included."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.merge = tokenizer.model.tokenize
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.tokens = {t for t in tokenizer.get_vocab(with_added_tokens=False) if len(t) == 1 or len(self.merge(t)) == 1}
        self.opens = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.follows: dict[tuple[str, str], bool] = {}
        signs = ByteSigns()
        #: Characters whose UTF-8 forms use every byte there is.
        every = [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x10000, 0x400), *range(0x10000, 0x110000, 0x10000)]
        self.sign = {b: s for c in every for b, s in zip(chr(c).encode(), signs[c])}
        self.classes = np.full(0x110000, -1, dtype=np.int8)
        self._forget()

    def _forget(self) -> None:
        self.states = [(("", None, 0),), ()]
        self.numbers = {self.states[0]: START}
        self.known = 0
        self.table = np.full(4 * MOST_TRANSITIONS, -1, dtype=np.int64)
        self.shift = np.uint64(64 - int(np.log2(len(self.table))))
        for byte in range(256):
            self._store(UNKNOWN * 256 + byte, UNKNOWN, 0)

    def _store(self, key: int, state: int, change: int) -> None:
        place = (key * int(_MIX) & 0xFFFFFFFFFFFFFFFF) >> int(self.shift)
        while self.table[place] >= 0:
            place = (place + 1) % len(self.table)
        self.table[place] = key << 32 | state << 8 | change + 128
        self.known += 1

    def _follows(self, before: str | None, token: str) -> bool:
        """Whether the encoding of the two tokens' text is these two tokens."""
        if before is None:
            return True
        if (before, token) not in self.follows:
            found = self.merge(before + token)
            self.follows[before, token] = len(found) == 2 and found[0].value == before
        return self.follows[before, token]

    def _learn(self, key: int) -> None:
        """Build the transition of one state on one byte.

        A state lists the open starts of tokens that end here, longest first,
        each with the token before it and the tokens up to there, relative to here.
        """
        sign = self.sign[key % 256]
        live = self.states[key // 256]
        token, change = next((s + sign, n + 1) for s, u, n in live if s + sign in self.tokens and self._follows(u, s + sign))
        state = (*((s + sign, u, n - change) for s, u, n in live if s + sign in self.opens), ("", token, 0))
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        self._store(key, number, change)

    def _step(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = state * 256 + byte
        place = ((key.astype(np.uint64) * _MIX) >> self.shift).astype(np.int64)
        entry = self.table[place]
        wrong = np.flatnonzero(entry >> 32 != key)
        while len(wrong):
            missing = wrong[entry[wrong] < 0]
            if len(missing):
                for k in np.unique(key[missing]).tolist():
                    self._learn(k)
                place[missing] = ((key[missing].astype(np.uint64) * _MIX) >> self.shift).astype(np.int64)
                ahead = np.setdiff1d(wrong, missing, assume_unique=True)
            else:
                ahead = wrong
            place[ahead] = (place[ahead] + 1) % len(self.table)
            entry[wrong] = self.table[place[wrong]]
            wrong = wrong[entry[wrong] >> 32 != key[wrong]]
        return entry >> 8 & 0xFFFFFF, (entry & 0xFF) - 128

    def _class_of(self, chars: np.ndarray) -> np.ndarray:
        found = self.classes[chars]
        if found.min(initial=0) < 0:
            for c in np.unique(chars[found < 0]).tolist():
                joins = lambda other: len(self.split(other + chr(c))) == 1
                self.classes[c] = LETTER if joins("a") else NUMBER if joins("1") else OTHER if joins("!") else SPACE
            found = self.classes[chars]
        return found

    def word_starts(self, chars: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where the tokenizer's words begin, as flags; ``first`` flags the first character of each text."""
        n, kind = len(chars), self._class_of(chars)
        last = np.append(first[1:], True)
        space = kind == SPACE
        ends_space = space & ~last & ~np.append(space[1:], False)  # white space right before a word
        joined = ends_space & (chars == 32)  # ... which a single blank belongs to
        after = lambda x: np.concatenate([[False], x[:-1]])
        changed = np.concatenate([[True], kind[1:] != kind[:-1]]) | first
        start = (changed | ends_space) & ~(after(joined) & ~first)
        # an apostrophe that begins a word takes certain endings with it
        for k in np.flatnonzero((chars == 39) & start & ~last).tolist():
            ahead = "".join(map(chr, chars[k + 1:k + 3]))
            for ending in ENDINGS:
                end = k + 1 + len(ending)
                if ahead.startswith(ending) and not first[k + 1:end].any():
                    start[k + 1:end] = False
                    if end < n:
                        start[end] |= kind[end] == LETTER
                    break
        return start

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        if self.known > MOST_TRANSITIONS:
            self._forget()
        total = np.zeros(len(texts), dtype=np.int64)
        parts, owner = texts, np.arange(len(texts))
        if self.special:
            split = [self.special.split(t) for t in texts]
            total += [len(s) - 1 for s in split]
            parts, owner = [p for s in split for p in s], np.repeat(owner, [len(s) for s in split])
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        owner, sizes = owner[sizes > 0], sizes[sizes > 0]
        if not len(sizes):
            return total
        whole = "".join(parts)
        chars = np.frombuffer(whole.encode("utf-32-le"), dtype="<u4")
        first = np.zeros(len(chars), dtype=bool)
        begins = np.cumsum(sizes) - sizes
        first[begins] = True
        data = np.frombuffer(whole.encode(), dtype=np.uint8)
        width = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        byte_of = np.cumsum(width) - width
        starts = np.zeros(len(data), dtype=bool)
        starts[byte_of[self.word_starts(chars, first)]] = True
        np.add.at(total, owner, np.add.reduceat(self._changes(data, starts), byte_of[begins]))
        return total

    def _changes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The change in the number of tokens at every byte."""
        chunks = -(-len(data) // CHUNK)
        pad = chunks * CHUNK - len(data)
        byte = np.ascontiguousarray(np.pad(data, (0, pad)).reshape(chunks, CHUNK).T).astype(np.int64)
        fresh = np.ascontiguousarray(np.pad(starts, (0, pad), constant_values=True).reshape(chunks, CHUNK).T)
        change = np.zeros((CHUNK, chunks), dtype=np.int64)
        state = np.full(chunks, UNKNOWN, dtype=np.int64)
        for t in range(CHUNK):
            state[fresh[t]] = START
            state, change[t] = self._step(state, byte[t])
        # scan: heads start in the state that the chunk before leaves, once that is known
        head = np.where(fresh.any(axis=0), fresh.argmax(axis=0), CHUNK)
        todo = np.flatnonzero(head > 0)
        while len(todo):
            ready = todo[state[todo - 1] != UNKNOWN]
            now = state[ready - 1]
            for t in range(int(head[ready].max())):
                on = head[ready] > t
                now[on], change[t, ready[on]] = self._step(now[on], byte[t, ready[on]])
            passed = head[ready] == CHUNK
            state[ready[passed]] = now[passed]
            todo = np.setdiff1d(todo, ready, assume_unique=True)
        return change.T.reshape(-1)[:len(data)]


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """One transducer per worker process and file."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document's whole text.

    n_tokens is the number of ids the tokenizers library gives without added
    begin or end tokens; special tokens written in a text count as one.  A null
    text counts as empty: 0 bytes and 0 tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), [t or "" for t in batch["text"].to_pylist()]
            ids = iter(ids)
            for part in parts_by_size(texts):
                rows = [(next(ids), len(t.encode()), n) for t, n in zip(part, counter(tokenizer).count(part).tolist())]
                yield record_batch(rows, doc_id=pa.int64(), n_bytes=pa.int64(), n_tokens=pa.int64())

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
