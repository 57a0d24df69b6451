"""Language identification in two steps: the family, then the language in it.

Texts become hashed counts of their 1 to 3 byte sequences. One linear support
vector machine per family decides the family; within it, one machine for every
two languages votes, which separates close relatives better than one machine
against all others. Training takes a bounded sample; prediction reads every
text whole, in Python workers that hold only the small model.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

BUCKETS = 1 << 12
#: Texts per language that a model is fitted on, at most.
SAMPLE = 800
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Families by ISO 639-1 codes; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
    "indo-aryan": "hi bn ur pa gu mr ne si",
    "turkic": "tr az kk uz ky tk",
    "uralic": "fi et hu",
    "semitic": "ar he am mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def features(text: str) -> np.ndarray:
    """Unit vector of the square roots of a text's hashed byte sequence counts."""
    b = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    pairs = b[:-1] * 257 + b[1:]
    triples = pairs[:-1] * 257 + b[2:]
    count = sum(np.bincount((x * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS) for x in (b + 1, pairs + 7, triples + 13))
    x = np.sqrt(count.astype(np.float32))
    return x / max(float(np.linalg.norm(x)), 1e-9)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (the last one is the bias) of a linear machine with squared hinge
    loss, for labels -1 and 1 that weigh the same in total; found by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = np.float32(1 / (4 + penalty))
    for k in range(steps):
        slack = np.maximum(np.float32(0), 1 - y * (x @ ahead))
        new = ahead - rate * (np.float32(penalty) * ahead - 2 * (share * y * slack) @ x)
        ahead, w = new + np.float32(k / (k + 3)) * (new - w), new
    return w


class LanguageModel:
    """``families``: family -> (weights, languages); ``pairs``: (a, b) -> weights, positive for a."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        family = np.array([FAMILY_OF.get(code, code) for code in langs], object)
        self.families = {f: (fit_svm(x, np.where(family == f, 1, -1)), sorted(set(langs[family == f]))) for f in sorted(set(family))}
        self.pairs = {}
        for _, members in self.families.values():
            for a, b in combinations(members, 2):
                both = (langs == a) | (langs == b)
                self.pairs[a, b] = fit_svm(x[both], np.where(langs[both] == a, 1, -1))

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); ``und`` and 0 for null, a text without
        a letter, or a model that has learned no language."""
        if text is None or not self.families or not LETTER.search(text):
            return UNDETERMINED, 0.0
        x = np.append(features(text), np.float32(1))
        margins = {f: float(w @ x) for f, (w, _) in self.families.items()}
        family = max(margins, key=margins.get)
        members = self.families[family][1]
        votes, closest = dict.fromkeys(members, 0.0), np.inf
        for a, b in combinations(members, 2):
            margin = float(self.pairs[a, b] @ x)
            votes[a if margin > 0 else b] += 1 + min(abs(margin), 10) / 1000
            closest = min(closest, abs(margin))
        sure = min(margins[family] if len(margins) > 1 else np.inf, closest)
        return max(votes, key=votes.get), float(1 / (1 + np.exp(-4 * np.clip(sure, -10, 10))))


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model from the columns text and lang. About ``sample`` different texts of
    each language are used, those with the smallest hashes; rows with a null, or
    without a letter, teach nothing."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    digest = F.xxhash64("text")
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct(digest).alias("texts"))
    share = F.pmod(digest, F.lit(1 << 30)) / float(1 << 30)
    # One row per language, and the model holds several vectors for each, so these are few.
    drawn = labelled.join(F.broadcast(counts), "lang").where(share * F.col("texts") < sample).select("text", "lang").distinct()

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, features(text).astype(np.float16).tobytes()) for text, lang in zip(*(c.to_pylist() for c in batch.columns)) if LETTER.search(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["lang", "x"])

    rows = sorted(drawn.mapInArrow(featurise, "lang string, x binary").collect())
    x = np.frombuffer(b"".join(bytes(r["x"]) for r in rows), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return LanguageModel(x, np.array([r["lang"] for r in rows], object))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (columns of these names are replaced),
    judged by the column text alone."""
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predict, schema)


def in_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the model knows, with a
    score of at least ``least``: at 0.5, the text's family and language claim it
    rather than not. Null texts and those without a letter go. A model that has
    learned no language rejects no other text."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            if model.families:
                yield batch.filter(pa.array([model.predict(text)[1] >= least for text in texts], pa.bool_()))
            else:
                yield batch.filter(pa.array([bool(text and LETTER.search(text)) for text in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
