"""Text quality by a factorisation machine.

A document is described by its hashed words and by structure statistics in
coarse steps. The machine scores single features and, through a short vector
per feature, every pair of them. The pairwise part needs no loop over pairs:
it is half the square of the summed vectors less the sum of their squares.
Features are made by built-in expressions, and scoring works on whole batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.quality_rules import measure, ratios
from tagloom.llm.text import SPACE, whole_text

WORD_SLOTS = 1 << 14
STEPS = 64                 # coarse steps of each structure statistic
TRAINING_DOCUMENTS = 8_000  # most labelled documents that the model is fitted on


def features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and ``slots``: the different feature numbers of each whole text.

    Statistics are cut into steps of a quarter of their size, so each value is
    one feature. Words are lower-cased.
    """
    word = F.array_distinct(F.transform(F.split(F.lower("_whole"), SPACE), lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_SLOTS)).cast("int")))
    packed = docs.select(F.struct(*keep).alias("_kept"), whole_text().alias("text")).withColumn("_whole", F.col("text"))
    measured = measure(packed, ["_kept", "_whole"]).select("_kept", word.alias("_words"), "n_words", *[
        v.alias(k) for k, v in ratios().items()])
    stats = {"n_words": F.col("n_words") + F.lit(1.0), **{k: F.col(k) + F.lit(0.01) for k in ratios()}}
    steps = [F.greatest(F.lit(0), F.least(F.lit(STEPS - 1), F.floor(F.log(v) / F.log(F.lit(1.25))) + 21)).cast("int")
             + WORD_SLOTS + i * STEPS for i, v in enumerate(stats.values())]
    return measured.select("_kept.*", F.concat("_words", F.array(*steps)).alias("slots"))


N_FEATURES = WORD_SLOTS + 5 * STEPS


@dataclass
class FactorisationMachine:
    """Weights of a binary classifier; every document's features share a total weight of 1 for words, 1 each for statistics."""

    bias: float
    weight: np.ndarray   # one per feature
    factor: np.ndarray   # one short vector per feature

    @staticmethod
    def flat(slots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(features end to end, where each document begins, value of each feature)."""
        sizes = np.fromiter(map(len, slots), np.int64, len(slots))
        index = np.concatenate(slots).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        value = np.where(index < WORD_SLOTS, np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes), 1.0)
        return index, starts, value.astype(np.float32)

    def _sums(self, index: np.ndarray, starts: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.factor[index] * value[:, None]
        total = np.add.reduceat(vectors, starts)
        pairs = 0.5 * (total ** 2 - np.add.reduceat(vectors ** 2, starts)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weight[index] * value, starts) + pairs, total

    def score(self, slots: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1; every document has at least its statistics as features."""
        return 1 / (1 + np.exp(-np.clip(self._sums(*self.flat(slots))[0].astype(np.float64), -30, 30)))

    @classmethod
    def fit(cls, slots: list[np.ndarray], labels: np.ndarray, rank: int = 8, epochs: int = 8, batch: int = 128,
            rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
        """Logistic loss, step sizes by the running sum of squared gradients."""
        rng = np.random.default_rng(seed)
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        model = cls(float(np.log(share / (1 - share))), np.zeros(N_FEATURES, np.float32),
                    rng.normal(0, 0.01, (N_FEATURES, rank)).astype(np.float32))
        seen_weight, seen_factor = np.full(N_FEATURES, 1e-6, np.float32), np.full((N_FEATURES, rank), 1e-6, np.float32)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                index, starts, value = cls.flat([slots[i] for i in chosen])
                raw, total = model._sums(index, starts, value)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]).astype(np.float32) / len(chosen)
                sizes = np.diff(np.append(starts, len(index)))
                each = np.repeat(error, sizes) * value
                used, place = np.unique(index, return_inverse=True)
                by_feature = np.argsort(place, kind="stable")
                firsts = np.searchsorted(place[by_feature], np.arange(len(used)))
                step = np.add.reduceat(each[by_feature], firsts) + decay * model.weight[used]
                pull = each[:, None] * (np.repeat(total, sizes, axis=0) - model.factor[index] * value[:, None])
                turn = np.add.reduceat(pull[by_feature], firsts) + decay * model.factor[used]
                seen_weight[used] += step ** 2
                seen_factor[used] += turn ** 2
                model.weight[used] -= rate * step / np.sqrt(seen_weight[used])
                model.factor[used] -= rate * turn / np.sqrt(seen_factor[used])
                model.bias -= rate * float(error.sum())
        return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality",
          most_documents: int = TRAINING_DOCUMENTS) -> FactorisationMachine:
    """Fits a model on at most ``most_documents`` labelled documents, drawn evenly by the hash of their id.

    Documents without a label, and labels without a document, don't count.
    Without any labelled document every score is a half.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents))
    rows = features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ["doc_id", "label"]) \
        .select("doc_id", "label", "slots").toPandas().sort_values("doc_id", kind="stable")
    return FactorisationMachine.fit([np.asarray(x) for x in rows["slots"]], rows["label"].to_numpy(np.float32))


def score(docs: DataFrame, model: FactorisationMachine, keep: list[str]) -> DataFrame:
    """``keep`` and ``score``, from 0 to 1.

    Null and empty texts are scored by their statistics. Repeated rows give
    repeated results, an empty table an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(slots: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.score(list(slots[at:at + 1000]))
                                         for at in range(0, len(slots), 1000)]) if len(slots) else [], dtype="float64")
    return features(docs, keep).select(*keep, of("slots").alias("score"))
