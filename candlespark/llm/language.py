"""The language of a text: first its family, then the language within the family.

Closely related languages are told apart by linear support vector machines that
know only two of them each, and that need not know any other family. Texts are
seen as how often each three bytes in a row occur, hashed to a fixed number of
features, over their whole length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F, types as T

from candlespark.session import stage

FEATURES = 2048
#: Languages by family. One that is missing here is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}


def features(text: str) -> np.ndarray:
    """Square roots of the shares of each hashed triple of bytes, a vector of length 1."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    triples = (b[:-2] * np.uint32(65536) + b[1:-1] * np.uint32(256) + b[2:]) * np.uint32(2654435761)
    counts = np.bincount(triples >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(counts / max(1, len(triples)))


@dataclass
class Discriminator:
    """Linear machines, one for each pair of classes."""

    classes: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, FEATURES + 1)))

    def best(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most wins, and how sure its least sure win is (0 to 1)."""
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        sure = {c: [] for c in range(len(self.classes))}
        for (a, b), m in zip(self.pairs, margins):
            p = 1 / (1 + np.exp(-2 * np.clip(m, -30, 30)))
            sure[a].append(p)
            sure[b].append(1 - p)
        won = max(sure, key=lambda c: (sum(p > 0.5 for p in sure[c]), sum(sure[c])))
        return self.classes[won], float(min(sure[won], default=1.0))


def trained(samples: DataFrame, column: str, classes: list[str]) -> Discriminator:
    """Machines for all pairs of ``classes``, from samples with ``features`` and a class in ``column``."""
    pairs, weights = list(combinations(range(len(classes)), 2)), []
    for a, b in pairs:
        two = samples.where(F.col(column).isin(classes[a], classes[b]))
        two = two.select(array_to_vector("features").alias("features"), (F.col(column) == classes[a]).cast("double").alias("label"))
        fit = LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(two)
        weights.append([*fit.coefficients.toArray(), fit.intercept])
    return Discriminator(classes, pairs, np.reshape(weights, (len(pairs), FEATURES + 1)))


@dataclass
class LanguageModel:
    families: Discriminator
    languages: Mapping[str, Discriminator]

    def predict(self, text: str) -> tuple[str, float]:
        x = features(text)
        family, sure = self.families.best(x)
        language, surer = self.languages[family].best(x)
        return language, sure * surer


def learn_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel | None:
    """A model from ``labelled`` (key, text, lang), or None without any labelled text.

    About ``per_language`` texts of each language are used (all, if it has
    fewer), chosen by a hash of ``key``, so their number doesn't grow with the table. NULL languages and texts are left out.
    """
    family_of = {lang: family for family, langs in FAMILIES.items() for lang in langs}
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("key", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, 1_000_000 * per_language // n)))
    chosen = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share[F.col("lang")])
    family = F.create_map(*(F.lit(x) for lang in counts for x in (lang, family_of.get(lang, lang))))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).tolist() for t in batch.column("text")]
            yield batch.select(["lang", "family"]).append_column("features", pa.array(found, pa.list_(pa.float64())))

    samples = chosen.select("text", "lang", family[F.col("lang")].alias("family"))
    samples = stage(samples.mapInArrow(vectors, "lang string, family string, features array<double>"), labelled.sparkSession, "language-samples")
    seen = {r["lang"]: r["family"] for r in samples.select("lang", "family").distinct().collect()}
    if not seen:
        return None
    members = {f: sorted(lang for lang in seen if seen[lang] == f) for f in sorted(set(seen.values()))}
    return LanguageModel(trained(samples, "family", list(members)), {f: trained(samples, "lang", langs) for f, langs in members.items()})


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) in place of ``text``, the only column that is looked at.

    A NULL text, one without a letter, or a missing model gives ``und`` with
    score 0. Columns named lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score").withColumn("text", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [("und", 0.0) if model is None or not t.is_valid else model.predict(t.as_py()) for t in batch.column("text")]
            rest = batch.select([c for c in batch.schema.names if c != "text"])
            rest = rest.append_column("lang_pred", pa.array([x for x, _ in found], pa.string()))
            yield rest.append_column("score", pa.array([x for _, x in found], pa.float64()))

    rest = docs.drop("text").schema
    return docs.mapInArrow(predicted, T.StructType([*rest, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
