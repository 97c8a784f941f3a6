"""Toxic spans and scores from a linear-chain conditional random field.

Every line of a text is a chain of words, each toxic or not.  Word features are
the whole word and its beginnings, so inflected forms count together.  Labels
exist for documents only; words whose features occur in toxic documents alone,
more often than chance allows, become the toxic words to learn from.  In a new
text, forward-backward marginals give each word's probability, from which the
document's score and the offending spans follow.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.llm.batches import parts_by_size
from rarebird.llm.columns import keeps_extra_columns
from rarebird.llm.training import held_out, training_sample
from rarebird.llm.words import lowered_bytes, mix, shingle_set, span_hashes, word_spans

#: Features are hashed to this many weights.
PLACES = 1 << 18
BEGINNINGS = (4, 5, 6, 8)
RESULT = ["held_out", "score", "predicted", "spans"]
#: ASCII bytes that are neither letters nor digits part words; every other byte belongs to one.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
NEWLINE = 10


@dataclass
class Words:
    """The words of several texts: byte spans, features, and which text and line each belongs to."""

    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    text: np.ndarray
    line: np.ndarray


def read_words(texts: list[str]) -> Words:
    """All words of the texts; spans count from the beginning of each text's bytes."""
    each = [lowered_bytes(t) for t in texts]
    sizes = np.array([len(x) + 1 for x in each], dtype=np.int64)
    data = np.full(int(sizes.sum()), NEWLINE, dtype=np.uint8)
    begins = np.cumsum(sizes) - sizes
    for x, b in zip(each, begins):
        data[b:b + len(x)] = x
    start, end = word_spans(data, BETWEEN)
    features = np.empty((len(start), 1 + len(BEGINNINGS)), dtype=np.uint64)
    features[:, 0] = span_hashes(data, start, end)
    code = np.zeros(len(start), dtype=np.uint64)
    for k in range(max(BEGINNINGS)):
        inside = start + k < end
        code = code * np.uint64(257) + np.where(inside, data[np.minimum(start + k, len(data) - 1)], 0) + np.uint64(1)
        if k + 1 in BEGINNINGS:
            features[:, 1 + BEGINNINGS.index(k + 1)] = mix(code)
    text = np.searchsorted(begins, start, side="right") - 1
    lines = np.cumsum(data == NEWLINE)
    return Words(start - begins[text], end - begins[text], (features % np.uint64(PLACES)).astype(np.int64), text, lines[start])


class Chains:
    """Words dealt out so that the k-th words of all lines lie together, longest line first."""

    def __init__(self, line: np.ndarray):
        _, first, size = np.unique(line, return_index=True, return_counts=True)
        by_size = np.argsort(-size, kind="stable")
        first, size = first[by_size], size[by_size]
        #: How many lines have a k-th word.
        self.width = len(size) - np.searchsorted(size[::-1], np.arange(size[0] if len(size) else 0), side="right")
        self.edge = np.concatenate([[0], np.cumsum(self.width)])
        place = np.arange(self.edge[-1]) - np.repeat(self.edge[:-1], self.width)
        self.order = first[place] + np.repeat(np.arange(len(self.width)), self.width)

    def odds(self, emission: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward odds (toxic to clean, own word included) and backward odds of each word, dealt out.

        ``emission`` are odds too; ``step[i, j]`` is the weight of going from i to j.
        """
        forward, backward = emission.copy(), np.ones_like(emission)
        for k in range(1, len(self.width)):
            a, b, w = self.edge[k - 1], self.edge[k], self.width[k]
            r = forward[a:a + w]
            forward[b:b + w] = np.minimum(emission[b:b + w] * (step[0, 1] + r * step[1, 1]) / (step[0, 0] + r * step[1, 0]), 1e30)
        for k in range(len(self.width) - 1, 0, -1):
            a, b, w = self.edge[k - 1], self.edge[k], self.width[k]
            r = emission[b:b + w] * backward[b:b + w]
            backward[a:a + w] = np.minimum((step[1, 0] + r * step[1, 1]) / (step[0, 0] + r * step[0, 1]), 1e30)
        return forward, backward


@dataclass
class ToxicityModel:
    weights: np.ndarray = field(default_factory=lambda: np.zeros(PLACES))
    bias: float = -12.0
    step: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def marginals(self, words: Words) -> np.ndarray:
        """Probability of being toxic for each word."""
        chains = Chains(words.line)
        emission = np.exp(np.clip(self.bias + self.weights[words.features].sum(axis=1), -30, 30))[chains.order]
        forward, backward = chains.odds(emission, np.exp(self.step))
        odds = forward * backward
        result = np.empty(len(odds))
        result[chains.order] = odds / (1 + odds)
        return result

    def score(self, texts: list[str]) -> list[tuple[float, list[tuple[int, int]]]]:
        """(score, spans) of each text: the chance that it is toxic, and the character spans of toxic words."""
        words = read_words(texts)
        chance = self.marginals(words)
        # squares, so that the doubtful words of a long text add up to little; one word of even odds gives 0.5
        evidence = np.bincount(words.text, chance**2, len(texts))
        score = evidence / (evidence + 0.25)
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for k in np.flatnonzero(chance >= 0.5).tolist():
            data = texts[words.text[k]].encode("utf-8", "surrogatepass")
            begin = len(data[:words.start[k]].decode("utf-8", "surrogatepass"))
            spans[words.text[k]].append((begin, begin + len(data[words.start[k]:words.end[k]].decode("utf-8", "surrogatepass"))))
        return list(zip(score.tolist(), spans))


def toxic_words(words: Words, toxic: np.ndarray, chance: float = 1e-3) -> np.ndarray:
    """Flags of the words to learn as toxic, from the labels of their texts.

    Only features that no clean text has can be toxic.  They are taken in order
    of how many toxic texts they explain that no feature before them did, as
    long as that many would share a harmless feature in fewer than ``chance``
    cases.  So a harmless word is not blamed for texts with known toxic words,
    and a rare toxic word is found once the other texts are explained.
    """
    n = len(toxic)
    pairs = np.unique((words.features * n + words.text[:, None]).ravel())
    feature, text = pairs // n, pairs % n
    free = np.bincount(feature[~toxic[text]], minlength=PLACES) == 0
    feature, text = (x[free[feature] & toxic[text]] for x in (feature, text))
    bad = np.zeros(PLACES, dtype=bool)
    open_texts, odds = toxic.copy(), np.log(chance / max(1, len(np.unique(feature))))
    count = np.bincount(feature, minlength=PLACES)
    # beyond doubt by itself, whatever else explains its texts
    bad |= count * np.log(max(toxic.mean(), 1e-9)) < 2 * odds
    open_texts[text[bad[feature]]] = False
    while open_texts.any():
        count = np.bincount(feature[open_texts[text]], minlength=PLACES)
        top = int(count.argmax())
        if count[top] < 3 or count[top] * np.log(open_texts.sum() / n) > odds:
            break
        bad[top] = True
        open_texts[text[feature == top]] = False
    return bad[words.features].any(axis=1)


def without_copies(examples: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """One of each group of near copies, whose words would count as often as they were copied."""
    kept, seen = [], set()
    for text, label in examples:
        signs = shingle_set(text)[:4].tolist()
        if not signs or seen.isdisjoint(signs):
            kept.append((text, label))
        seen.update(signs)
    return kept


def fit_toxicity_model(examples: list[tuple[str, int]], rounds: int = 50, decay: float = 1e-4) -> ToxicityModel:
    """Fit on (text, 0 or 1) examples by gradient ascent on the likelihood of the words' labels."""
    model = ToxicityModel()
    examples = without_copies(examples)
    toxic = np.array([bool(label) for _, label in examples])
    if not toxic.any() or toxic.all():
        return model
    words = read_words([t for t, _ in examples])
    truth = toxic_words(words, toxic)
    # lines without a toxic word teach little each: keep those of clean texts and of the others all that have one
    keep = np.isin(words.line, np.unique(words.line[truth])) | ~toxic[words.text]
    words = Words(*(x[keep] for x in (words.start, words.end, words.features, words.text, words.line)))
    truth = truth[keep].astype(float)
    chains = Chains(words.line)
    features, goal = words.features[chains.order], truth[chains.order]
    model.bias, squares = -4.0, np.full(PLACES, 1e-8)
    inner = [(chains.edge[k - 1], chains.edge[k], chains.width[k]) for k in range(1, len(chains.width))]
    left = np.concatenate([np.arange(a, a + w) for a, _, w in inner]) if inner else np.empty(0, int)
    right = np.concatenate([np.arange(b, b + w) for _, b, w in inner]) if inner else np.empty(0, int)
    seen = np.array([[((goal[left] == i) & (goal[right] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    for _ in range(rounds):
        emission = np.exp(np.clip(model.bias + model.weights[features].sum(axis=1), -30, 30))
        step = np.exp(model.step)
        forward, backward = chains.odds(emission, step)
        odds = forward * backward
        error = goal - odds / (1 + odds)
        slope = np.bincount(features.ravel(), np.repeat(error, features.shape[1]), PLACES) - decay * model.weights
        squares += slope**2
        model.weights += 0.5 * slope / np.sqrt(squares)
        model.bias += float(np.clip(error.sum() / (1 + goal.sum()), -0.3, 0.3))
        r, s = forward[left], emission[right] * backward[right]
        pair = np.array([[np.full(len(r), step[0, 0]), step[0, 1] * s], [step[1, 0] * r, step[1, 1] * r * s]])
        expected = (pair / pair.sum(axis=(0, 1))).sum(axis=2)
        model.step += np.clip((seen - expected) / (10 + goal.sum()), -0.1, 0.1)
    return model


@keeps_extra_columns
def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1200) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with held_out, score, predicted and spans.

    ``labels`` has doc_id and toxic (0, 1 or null).  The model is fitted on about
    ``per_label`` documents of either label at most, never on held-out ones, and
    reads nothing but the whole text.  score is 0 to 1 and predicted 1 from 0.5
    on; spans are the [start, end) character offsets of toxic words.  Null and
    empty texts have score 0 and no spans, as has everything when the labels
    hold one class only.  Of several labels of one doc_id the highest counts.
    """
    one_each = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    model = fit_toxicity_model(training_sample(docs, "_toxic", per_label, labels=one_each))
    docs = docs.drop(*RESULT)

    @F.pandas_udf("struct<score double, spans array<struct<start int, end int>>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [x for part in parts_by_size(t or "" for t in texts) for x in model.score(part)]
        return pd.DataFrame({
            "score": [s for s, _ in found], "spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in found]
        })

    return (
        docs.withColumn("_found", score("text")).withColumn("held_out", held_out(F.col("doc_id")))
        .select("*", "_found.score", "_found.spans")
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .select(*docs.columns, *RESULT)
    )
