"""Fast encoding of whole texts with a tokenizer file, inside Spark tasks.

Both kinds of tokenizer used here split a text at white space before they
merge, so a piece between two such cuts always gives the same ids.  Pieces
repeat far more often than texts: each worker encodes a piece once with the
tokenizers library and looks it up afterwards.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Pieces that a worker remembers; it starts afresh when they are more.
CACHE_SIZE = 1_200_000


#: ASCII marks, digits and letters with the letters of Latin-1: every tokenizer
#: library agrees on their classes, and composing them changes nothing.
LETTER = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff\u0152\u0153"
COMMON = re.compile(f" ?[!-~{LETTER}]+").fullmatch
#: White space other than blanks and line ends, as Python sees it.
OTHER_SPACE = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]
#: Marks the first piece of a text, which has no space before it; no other piece begins so.
FIRST = "\r"
#: Marks that often follow a word.
ENDS = (".", ",")
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"


class ByteSigns(dict):
    """The signs that stand for a character's bytes in a byte-level vocabulary."""

    bytes_of = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, char: int) -> str:
        self[char] = self.bytes_of.pre_tokenize_str(chr(char))[0][0]
        return self[char]


class PieceEncoder(dict):
    """ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    The dictionary numbers the pieces met so far; the ids of piece k are those
    in ``pool`` from ``edges[k]`` to ``edges[k + 1]``.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # With word ends white space is dropped; otherwise one space belongs to the word after it.
        self.drops_space = self.tokenizer.encode("a b").ids == [
            i for part in ("a", "b") for i in self.tokenizer.encode(part).ids
        ]
        digits, space = ("[0-9]", "") if self.drops_space else (" ?[0-9]+", " ?")
        self.parts = re.compile(f"{ENDINGS}|{space}[{LETTER}]+|{digits}|{space}[^ 0-9{LETTER}]+").findall
        self.merge = self.tokenizer.model.tokenize
        self.signs = ByteSigns()
        self.end_ids = {c: self.tokenizer.encode(c).ids for c in (*ENDS, "\n")}
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.pool = array("I")
        self.edges = array("q", [0])

    def __missing__(self, key: str) -> int:
        if self.drops_space:
            piece = key
        else:
            piece = key[1:] if key[:1] == FIRST else key if key[:1] == "\n" else " " + key
        # a mark after a plain letter is a word of its own, and so is a line end before a word
        if piece[:1] == "\n" and COMMON(piece[1:]):
            self.pool.extend(self.end_ids["\n"])
            piece = piece[1:]
        stem = self.get(key[:-1]) if key[-1:] in ENDS and "a" <= key[-2:-1] <= "z" else None
        if stem is not None:
            # the ids of the piece without its mark, with those of a line end if it has one
            del self.pool[self.edges[-1]:]
            self.pool.extend(self.pool[self.edges[stem]:self.edges[stem + 1]])
            self.pool.extend(self.end_ids[key[-1]])
        elif COMMON(piece):
            text = piece.lower() if self.drops_space else piece
            parts = (text,) if text.isalpha() else self.parts(text)
            self.pool.extend([t.id for part in parts for t in self.merge(part.translate(self.signs))])
        else:
            self.pool.extend(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        self.edges.append(len(self.pool))
        k = self[key] = len(self)
        return k

    def _keys(self, text: str) -> list[str]:
        """The pieces of a text without the space before them; the first is marked."""
        odd = any(c in text for c in OTHER_SPACE)
        if self.drops_space:
            # split() also cuts at control characters that are no white space to the tokenizer
            return re.split("[ \t\n\r]+", text) if odd else text.split()
        if odd or "  " in text or "\n\n" in text or " \n" in text or "\n " in text:
            keys = re.split(r"(?<=\S) (?=\S)", text)
        else:  # single line ends are cuts too; they stay with the word after them
            keys = text.replace("\n", " \n").split(" ")
        keys[0] = FIRST + keys[0]
        return keys

    def encode(self, text: str | None) -> np.ndarray:
        """ids of one text; none for null."""
        if not text:
            return np.empty(0, dtype=np.uint32)
        if any(s in text for s in self.special):
            return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        if len(self) > CACHE_SIZE:
            self._forget()
        keys = self._keys(text)
        which = np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))
        edges = np.frombuffer(self.edges, dtype=np.int64)
        begin, length = edges[which], edges[which + 1] - edges[which]
        ends = np.cumsum(length)
        if not len(ends):
            return np.empty(0, dtype=np.uint32)
        places = np.arange(ends[-1]) + np.repeat(begin - ends + length, length)
        return np.frombuffer(self.pool, dtype=np.uint32)[places]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and file."""
    return PieceEncoder(path)
