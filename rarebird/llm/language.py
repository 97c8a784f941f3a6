"""Language identification with a string kernel.

Two texts are as alike as the n-grams of one to three bytes that both contain:
the blended-spectrum presence kernel, normalised by the number of n-grams of
each.  Kernel values against a few landmark texts (Nyström's method) feed one
ridge regression per language, so scoring is two matrix products per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.llm.columns import keeps_extra_columns
from rarebird.llm.training import held_out, training_sample
from rarebird.llm.words import lowered_bytes

#: N-grams are hashed to this many places.
PLACES = 1 << 16
UNDETERMINED = "und"
RESULT = ["held_out", "lang_pred", "score"]


def grams(text: str) -> np.ndarray:
    """Flags of the places of all n-grams of one, two and three bytes of a text."""
    data = lowered_bytes(text).astype(np.uint32)
    found = np.zeros(PLACES, dtype=bool)
    for n in (1, 2, 3):
        code = np.full(max(0, len(data) - n + 1), n, dtype=np.uint32)
        for k in range(n):
            code = code * np.uint32(256) + data[k:len(data) - n + 1 + k]
        found[code * np.uint32(0x9E3779B1) >> np.uint32(16)] = True
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    columns: np.ndarray  # places of the n-grams that some landmark contains
    landmarks: np.ndarray  # n-grams x landmarks, normalised
    weights: np.ndarray  # landmarks x languages

    def kernel(self, texts: list[str]) -> np.ndarray:
        """Kernel values of texts against the landmarks."""
        present = np.empty((len(texts), len(self.columns)), dtype=np.float32)
        size = np.empty((len(texts), 1), dtype=np.float32)
        for row, text in enumerate(texts):
            found = grams(text)
            present[row], size[row] = found[self.columns], max(1, found.sum())
        return present @ self.landmarks / np.sqrt(size)

    def predict(self, texts: list[str]) -> list[tuple[str | None, float]]:
        """(language, score) of each text; the score is the regression's output brought from -1..1 to 0..1."""
        if not self.languages:
            return [(None if any(map(str.isalpha, t)) else UNDETERMINED, 0.0) for t in texts]
        output = self.kernel(texts) @ self.weights
        best = output.argmax(axis=1)
        score = np.clip((output[np.arange(len(texts)), best] + 1) / 2, 0, 1)
        return [
            (self.languages[k], float(s)) if any(map(str.isalpha, t)) else (UNDETERMINED, 0.0)
            for t, k, s in zip(texts, best, score)
        ]


def fit_language_model(examples: list[tuple[str, str]], n_landmarks: int = 160, ridge: float = 1e-3) -> LanguageModel:
    """Fit on (text, language) examples; landmarks are spread evenly over the languages."""
    examples = [(t, lang) for t, lang in examples if any(map(str.isalpha, t))]
    languages = sorted({lang for _, lang in examples})
    if not languages:
        return LanguageModel([], np.empty(0, int), np.empty((0, 0)), np.empty((0, 0)))
    each = -(-n_landmarks // len(languages))
    chosen = [t for one in languages for t in [t for t, lang in examples if lang == one][:each]]
    present = np.array([grams(t) for t in chosen])
    columns = np.flatnonzero(present.any(axis=0))
    marks = (present[:, columns] / np.sqrt(present.sum(axis=1, keepdims=True))).T.astype(np.float32)
    model = LanguageModel(languages, columns, marks, np.empty(0))
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(np.float64))
    values = np.maximum(values, 1e-6)
    to_features = vectors / np.sqrt(values) @ vectors.T
    kernel = np.concatenate([model.kernel([t for t, _ in examples[k:k + 256]]) for k in range(0, len(examples), 256)])
    features = kernel @ to_features
    target = np.array([[1.0 if lang == one else -1.0 for one in languages] for _, lang in examples])
    count = (target > 0).sum(axis=0)
    weight = (1 / count[target.argmax(axis=1)])[:, None]  # every language counts the same
    solved = np.linalg.solve(features.T @ (features * weight) + ridge * np.eye(len(values)), features.T @ (target * weight))
    model.weights = (to_features @ solved).astype(np.float32)
    return model


@keeps_extra_columns
def identify_language(docs: DataFrame, per_language: int = 500) -> DataFrame:
    """``docs`` (doc_id, text, lang and any other columns) with held_out, lang_pred and score.

    The model is fitted on about ``per_language`` documents of each language at
    most, never on held-out ones; it reads nothing but the whole text.
    lang_pred is one of the languages learned, or ``und`` with score 0 for a
    null text or one without letters.  When no language could be learned, texts
    with letters have a null lang_pred and score 0.  Input columns named like
    results are replaced.  An empty table gives an empty result.
    """
    model = fit_language_model(training_sample(docs, "lang", per_language))
    docs = docs.drop(*RESULT)
    return with_predictions(docs, model).withColumn("held_out", held_out(F.col("doc_id"))).select(*docs.columns, *RESULT)


def with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score of each text."""

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        values = [t or "" for t in texts]
        found = [p for k in range(0, len(values), 256) for p in model.predict(values[k:k + 256])]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return docs.withColumn("_found", predict("text")).select("*", "_found.lang_pred", "_found.score").drop("_found")
