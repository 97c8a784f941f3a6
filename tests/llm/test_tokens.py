"""Token ids, counts, files and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from rarebird.llm.packing import complete_bins, pack_documents
from rarebird.llm.token_counts import TokenCounter, count_tokens
from rarebird.llm.token_files import read_documents, token_file_index, write_token_files
from rarebird.llm.tokenizing import PieceEncoder

PIECES = ["a", "B", "'s", " ", "  ", "\n", "é", "́", "1", "22", ".", "!?", "\t", "\xa0", "\x1c", "ß", "'", "re", "İ", "<|endoftext|>", "日", "😀", "ll"]


def made_up_texts(n=4000):
    rng = random.Random(5)
    return ["", "x" * 3000, "ab" * 2000 + " c", *("".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(n))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    library, encoder = Tokenizer.from_file(path), PieceEncoder(path)
    for text in made_up_texts():
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_transducer_counts_as_the_library_does(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = made_up_texts()
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(path).count(texts).tolist() == expected


def test_counts_of_odd_rows(odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    expected = {i: (len(t.encode()), n := len(library.encode(t).ids), n > 1024) for i, t in texts.items()}
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(odd_docs, path).collect()}
    assert got == expected and count_tokens(no_docs, path).count() == 0


def test_files_hold_every_document_in_order(odd_docs, no_docs, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = sorted(((r["doc_id"], r["text"] or "") for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0]))
    ids = [(i, np.array(library.encode(t, add_special_tokens=False).ids + [2], dtype="<u4")) for i, t in rows]
    expected, start = {}, 0
    for doc_id, x in ids:
        expected[doc_id] = (start, len(x), zlib.crc32(x.tobytes()))
        start += len(x)
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_file_index(odd_docs, path).collect()}
    assert got == expected and token_file_index(no_docs, path).count() == 0

    files = write_token_files(odd_docs, path, 2, str(tmp_path / "tokens"), documents_per_file=20).orderBy("file").collect()
    assert len(files) == 4
    back = [(i, x.tolist()) for f in files for i, _, x in read_documents(f["path"])]
    assert back == [(i, x.tolist()) for i, x in ids]
    some = [(i, x is not None) for f in files for i, _, x in read_documents(f["path"], wanted={3, 30})]
    assert [i for i, read in some if read] == [3, 30] and len(some) == len(ids)
    damaged = tmp_path / "damaged"
    data = bytearray(open(files[0]["path"], "rb").read())
    data[-23] ^= 1  # made-up damage to a checksum in the seek table
    damaged.write_bytes(bytes(data))
    with pytest.raises(ValueError):
        list(read_documents(str(damaged)))


@pytest.mark.parametrize("seed", range(6))
def test_bins_hold_every_piece_and_few_are_needed(seed):
    rng = random.Random(seed)
    capacity = rng.choice([12, 30, 100])
    counts = {x: rng.randint(1, 9) for x in rng.sample(range(1, capacity), min(capacity - 1, 15))}
    bins = complete_bins(counts, capacity)
    used = dict.fromkeys(counts, 0)
    for filling, times in bins:
        assert sum(x * k for x, k in filling.items()) <= capacity and times > 0
        for x, k in filling.items():
            used[x] += k * times
    assert used == counts
    room: list[int] = []  # first fit, largest first
    for x in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        k = next((k for k, r in enumerate(room) if r >= x), None)
        room = room + [capacity - x] if k is None else [*room[:k], room[k] - x, *room[k + 1:]]
    assert sum(times for _, times in bins) <= len(room)


def _fewest_sequences(pieces, capacity):
    """Every way to place the pieces, one after another, into used sequences or a new one."""
    best = len(pieces)

    def place(k, room):
        nonlocal best
        if len(room) >= best:
            return
        if k == len(pieces):
            best = len(room)
            return
        for i in {r: i for i, r in enumerate(room) if r >= pieces[k]}.values():
            place(k + 1, [*room[:i], room[i] - pieces[k], *room[i + 1:]])
        place(k + 1, [*room, capacity - pieces[k]])

    place(0, [])
    return best


def test_small_cases_need_as_few_sequences_as_an_exhaustive_search():
    rng = random.Random(6)
    for _ in range(150):
        capacity = rng.choice([10, 24, 60])
        pieces = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 9))), reverse=True)
        bins = complete_bins(dict(Counter(pieces)), capacity)
        assert sum(times for _, times in bins) == _fewest_sequences(pieces, capacity), (capacity, pieces)


@pytest.mark.parametrize("n", [1, 1000])
def test_a_less_full_sequence_can_save_others(n):
    """614 + 399 leaves 11 free, and only then do the other pieces fit in two sequences."""
    counts = {614: n, 450: n, 440: n, 399: n, 379: n, 369: n, 205: 2 * n}
    assert sum(times for _, times in complete_bins(counts, 1024)) == 3 * n


def test_packing_of_odd_rows(odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {r["doc_id"]: np.array(library.encode(r["text"] or "").ids + [2], dtype="<u4") for r in odd_docs.collect()}
    rows = sorted(pack_documents(odd_docs, path).collect(), key=lambda r: (r["doc_id"] or -1, r["piece"]))
    pieces: dict = {}
    for r in rows:
        at = pieces.setdefault(r["doc_id"], [])
        assert r["piece"] == len(at) and r["start"] == sum(at)
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes())
        at.append(r["length"])
    assert {i: sum(x) for i, x in pieces.items()} == {i: len(x) for i, x in ids.items()}
    assert all(set(x[1:]) <= {1024} for x in pieces.values())
    sequences: dict = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 1024) + 1
    assert pack_documents(no_docs, path).count() == 0
