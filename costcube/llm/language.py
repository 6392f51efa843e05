"""Language identification with a string kernel.

Texts are compared by the character n-grams (one to three letters) that both
hold, divided by the root of their counts. Kernel values against a few landmark
texts (Nyström) are the features of a ridge regression, one for each language
against the rest. Scoring is a product of matrices for each batch of texts. These scores
only rank the languages; whether a text is in the best one at all shows in the share of its
n-grams that labelled texts of that language hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costcube.llm.text import read_table

#: Most labelled texts of a language to learn from, and most landmarks among them.
TEXTS_PER_LANGUAGE = 200
LANDMARKS_PER_LANGUAGE = 32
RIDGE = 1e-3
#: A text may have a share of familiar n-grams this much lower than nearly all labelled texts have.
MARGIN = 0.1
#: Familiar n-grams that every text is granted, so that one odd name does not decide on a short text.
GRANTED = 3
UNKNOWN = "und"
_GRAMS = 1 << 14
_ROWS = 256


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  #: n-grams by landmark, each column of length 1
    weights: np.ndarray  #: landmarks (and a constant) by language
    familiar: np.ndarray  #: n-grams by language, 1 for those that a labelled text holds
    least: np.ndarray  #: least share of familiar n-grams for each language


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point in lower case, and a blank for all that are no letters."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], np.uint32)


def presence(texts: list[str | None]) -> np.ndarray:
    """For each text a row that marks its n-grams; a row of zeros if it has no letter."""
    marks = np.zeros((len(texts), _GRAMS), np.float32)
    for row, text in zip(marks, texts, strict=True):
        codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
        if (codes != 32).any():
            grams = codes * np.uint32(0x9E3779B1)
            row[grams >> np.uint32(18)] = 1
            for _ in range(2):
                codes = codes[:-1]
                grams = (grams[1:] ^ (grams[1:] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes * np.uint32(0xC2B2AE35)
                row[grams >> np.uint32(18)] = 1
    return marks


def _unit(marks: np.ndarray) -> np.ndarray:
    return marks / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))


def _share(familiar: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (familiar + GRANTED) / (counts + GRANTED)


def _familiar(marks: np.ndarray) -> tuple[np.ndarray, float]:
    """The n-grams of a language's texts, and the least share of them that a text of it has.

    Each text is judged by the others: those of its n-grams count that a second text holds.
    """
    holders = marks.sum(axis=0)
    shares = _share(marks @ (holders > 1).astype(np.float32), marks.sum(axis=1))
    return (holders > 0).astype(np.float32), float(np.quantile(shares, 0.01)) - MARGIN


def resembles(model: Model, marks: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Whether each text is in its best language, or in a mixture of that and another one."""
    others = marks * (1 - model.familiar.T[best])
    counts = marks.sum(axis=1)
    return _share(counts - others.sum(axis=1) + (others @ model.familiar).max(axis=1), counts) >= model.least[best]


def fit(marks: np.ndarray, labels: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE) -> Model:
    """Kernel ridge regression on the span of the first ``landmarks`` rows of each language."""
    languages, of = np.unique(labels, return_inverse=True)
    rows, unit = np.concatenate([np.flatnonzero(of == i)[:landmarks] for i in range(len(languages))]), _unit(marks)
    chosen = unit[rows].T
    values, vectors = np.linalg.eigh((chosen.T @ chosen).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = np.column_stack([unit @ chosen @ root, np.ones(len(unit))])
    weight = 1 / np.bincount(of)[of]
    wanted = np.where(of[:, None] == np.arange(len(languages)), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ (features * weight[:, None]) + RIDGE * np.eye(features.shape[1]), features.T @ (wanted * weight[:, None]))
    familiar, least = zip(*(_familiar(marks[of == i]) for i in range(len(languages))), strict=True)
    return Model(languages.tolist(), chosen, np.vstack([root @ solved[:-1], solved[-1:]]).astype(np.float32), np.column_stack(familiar), np.array(least))


def train(documents: DataFrame) -> Model | None:
    """Learns from at most ``TEXTS_PER_LANGUAGE`` documents of each ``lang``, chosen by a hash of the id.

    Their n-gram marks, not their texts, reach the driver. Null languages and texts
    without a letter are left out; None if nothing is left.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = documents.where("lang is not null and text is not null").select("doc_id", "lang").withColumn("nth", F.row_number().over(first))
    chosen = F.broadcast(ids.where(F.col("nth") <= TEXTS_PER_LANGUAGE).select("doc_id").distinct())

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = presence(list(batch.text)).astype(bool)
            yield pd.DataFrame({"doc_id": batch.doc_id, "lang": batch.lang, "marks": [m.tobytes() for m in np.packbits(marks, axis=1)]})[marks.any(axis=1)]

    texts = documents.where("lang is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text").join(chosen, "doc_id", "left_semi")
    rows = sorted(texts.mapInPandas(marked, "doc_id long, lang string, marks binary").collect())
    if not rows:
        return None
    return fit(np.unpackbits(np.frombuffer(b"".join(r.marks for r in rows), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32), [r.lang for r in rows])


def predicted_language(model: Model | None, text: Column) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``familiar``, whether the text resembles that language.

    ``und``, 0 and false for a text that is null or has no letter.
    """

    @F.pandas_udf("lang_pred string, score double, familiar boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores, familiar = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch)), np.zeros(len(batch), bool)
            for start in range(0, len(batch) if model else 0, _ROWS):
                marks = presence(list(batch.iloc[start : start + _ROWS]))
                counts = marks.sum(axis=1)
                decided = (marks @ model.landmarks) / np.sqrt(np.maximum(counts, 1))[:, None] @ model.weights[:-1] + model.weights[-1]
                known = np.flatnonzero(counts)
                best = decided.argmax(axis=1)[known]
                names[start + known] = np.array(model.languages, object)[best]
                familiar[start + known] = resembles(model, marks[known], best)
                scores[start + known] = np.clip((decided.max(axis=1)[known] + 1) / 2, 0, 1)
            yield pd.DataFrame({"lang_pred": names, "score": scores, "familiar": familiar})

    return predict.asNondeterministic()(text)


def predict_languages(documents: DataFrame) -> DataFrame:
    """The language of every document, by a model of the two thirds that are not held out.

    Held out are the documents whose ``crc32(doc_id)`` leaves 1 when divided by 3.
    Rows with the same id get a result each.
    """
    docs = documents.select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"))
    model = train(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", predicted_language(model, F.col("text")).alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")


def documents_of_known_language(documents: DataFrame) -> DataFrame:
    """Drops documents without a letter and those that resemble no language of the table."""
    model = train(documents)
    found = documents.select(F.struct("*").alias("row"), predicted_language(model, F.col("text")).alias("found"))
    return found.where("found.familiar").select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return predict_languages(read_table(spark, folder, "documents"))
