"""Toxicity scores from two class-conditional Kneser-Ney models.

One word model is learnt from toxic documents and one from ordinary ones. Both
back off to the same word counts: a word's share in a class is its discounted
count there, plus what the discounts leave, spread by how many documents of
either class use the word. A document's score compares its log-likelihoods
under the two models per word, turned into a probability on labelled documents
that the models were not learnt from.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmill.llm.idbitmap import rows_of_ids
from sigmill.llm.textbatch import text_slices, word_hashes
from sigmill.session import materialize


FOLDS = 4
TOXIC_SHARE = 0.3


def word_counts(texts: DataFrame) -> DataFrame:
    """Per word, how many texts (toxic, fold, text) use it, by class and fold: columns t0.., o0...

    Words are hashes without case and punctuation after them.
    """
    def listed(batches):
        for batch in batches:
            words, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for first, offsets, data in text_slices(batch.column(2)):
                found, rows = word_hashes(offsets, data, letters=True)
                words.append(found)
                owners.append(np.repeat(np.arange(first, first + len(rows) - 1), np.diff(rows)))
            pairs = pa.table({"word": np.concatenate(words).view(np.int64), "doc": np.concatenate(owners)})
            pairs = pairs.group_by(["doc", "word"]).aggregate([]).combine_chunks()
            doc = pairs["doc"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pairs["word"].combine_chunks(), batch.column(0).take(pa.array(doc)), batch.column(1).take(pa.array(doc))],
                ["word", "toxic", "fold"])

    rows = texts.select("toxic", "fold", "text").mapInArrow(listed, "word long, toxic boolean, fold int")
    return rows.groupBy("word").agg(*[
        F.count_if((F.col("toxic") == toxic) & (F.col("fold") == fold)).alias(f"{name}{fold}")
        for name, toxic in (("t", True), ("o", False)) for fold in range(FOLDS)])


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratio of toxic to ordinary likelihood for known words, and the curve from mean ratio to probability."""

    words: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray

    def mean_ratios(self, column: pa.Array) -> np.ndarray:
        """(mean ratio, log of the number of words) of each text; a text without words has zeros."""
        out = [np.zeros((0, 2))]
        for _, offsets, data in text_slices(column):
            words, rows = word_hashes(offsets, data, letters=True)
            if len(self.words):
                at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
                ratio = np.where(self.words[at] == words, self.ratios[at], 0.0)
            else:
                ratio = np.zeros(len(words))
            total = np.concatenate([[0.0], np.cumsum(ratio)])
            n = np.diff(rows)
            out.append(np.stack([(total[rows[1:]] - total[rows[:-1]]) / np.maximum(n, 1), np.log1p(n)], axis=1))
        return np.concatenate(out)

    def scores(self, column: pa.Array) -> np.ndarray:
        return _logistic(_curve_inputs(self.mean_ratios(column)) @ self.weights)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _curve_inputs(values: np.ndarray) -> np.ndarray:
    """Intercept, evidence summed over the text (damped by its length), and length."""
    mean, size = values[:, 0], values[:, 1]
    n = np.expm1(size)
    return np.stack([np.ones(len(mean)), mean * np.sqrt(n), mean * n, size], axis=1)


def told_words(counts: DataFrame, folds: list[int], discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Words that the two models of ``folds`` tell apart, and their log ratios.

    What a class holds of a word beyond (or short of) the shared counts'
    expectation is discounted by ``discount`` standard deviations of it. A word
    whose surplus this uses up is as likely in both classes and is not listed.
    Ordinary counts are scaled until ``TOXIC_SHARE`` of all is toxic, so the
    discount is the same however many labels of each class there are. Without
    both classes no word is listed.
    """
    used = [sum((F.col(f"{name}{k}") for k in folds), F.lit(0)) for name in ("o", "t")]
    counts = counts.select("word", used[0].alias("o"), used[1].alias("t"))
    sums = counts.agg(F.sum("o"), F.sum("t")).first()
    if not all(sums):
        return np.zeros(0, np.uint64), np.zeros(0)
    totals = [sums[1] * (1 / TOXIC_SHARE - 1), float(sums[1])]
    counts = counts.withColumn("o", F.col("o") * (totals[0] / sums[0]))
    shared = (F.col("o") + F.col("t")) / sum(totals)
    shares = []
    for name, total in zip(("o", "t"), totals):
        beyond = F.col(name) - shared * total
        kept = F.signum(beyond) * F.greatest(F.abs(beyond) - discount * F.sqrt(shared * total), F.lit(0.0))
        shares.append(F.greatest(shared + kept / total, shared / 1000))
    rows = (counts.where("o + t > 0").select("word", F.log(shares[1] / shares[0]).alias("ratio"))
            .where(F.abs("ratio") > 1e-9).toPandas())
    words = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], rows["ratio"].to_numpy(float)[order]


def fit_curve(values: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a slight pull towards zero."""
    x = _curve_inputs(values)
    scale = np.maximum(np.abs(x).max(axis=0), 1e-9)
    x, weights = x / scale, np.zeros(x.shape[1])
    for _ in range(25):
        p = _logistic(x @ weights)
        slope = x.T @ (toxic - p) - 0.01 * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1]), slope)
    return weights / scale


def _map_texts(rows: DataFrame, outputs, schema: str) -> DataFrame:
    """Replace the last column (a text) by columns that ``outputs`` makes of it."""
    def mapped(batches):
        for batch in batches:
            made = outputs(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(x) for x in made)],
                                             [f"c{i}" for i in range(batch.num_columns - 1 + len(made))])

    return rows.mapInArrow(mapped, schema)


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, discount: float = 3.0) -> ToxicityModel:
    """Fit the models and the curve on docs (id, text) with labels (id, toxic).

    Words are counted over all labelled documents. The curve is fitted on at
    most ``most_rows`` of them in each class, picked by a hash of the id: on the
    scores of each fold under the models of the other folds. Without both classes every score is the
    share of toxic labels.
    """
    labels = labels.where("id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
    labels = materialize(labels, "labels")
    fold = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(FOLDS)).cast("int").alias("fold")
    of_class = lambda toxic: labels.where(F.col("toxic") == toxic).select("id")
    labelled = reduce(DataFrame.union, [rows_of_ids(docs, of_class(toxic)).select(
        F.lit(toxic).alias("toxic"), fold, "text") for toxic in (True, False)])
    counts = materialize(word_counts(labelled), "words")
    models = [ToxicityModel(*told_words(counts, [k for k in range(FOLDS) if k != fold], discount), np.zeros(4))
              for fold in range(FOLDS)]

    def compared(batch):
        fold = np.asarray(batch.column(1))
        values = np.stack([m.mean_ratios(batch.column(2)) for m in models])[fold, np.arange(len(fold))]
        return values[:, 0], values[:, 1]

    picked = [of_class(toxic).orderBy(F.xxhash64("id"), "id").limit(most_rows).withColumn("toxic", F.lit(toxic))
              for toxic in (True, False)]
    sample = docs.join(F.broadcast(picked[0].union(picked[1])), "id").select("toxic", fold, "text")
    seen = _map_texts(sample, compared, "toxic boolean, fold int, mean double, size double").toPandas()
    toxic = seen["toxic"].to_numpy(float)
    weights = fit_curve(seen[["mean", "size"]].to_numpy(float), toxic) if len(seen) else np.zeros(4)
    return ToxicityModel(*told_words(counts, list(range(FOLDS)), discount), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Return ``id_column`` and score (0 to 1, higher: more likely toxic) for every row of ``docs``.

    Only the text is looked at. A null text counts as empty; an empty text gets
    the score of a text without any telling word. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return _map_texts(rows, lambda batch: [model.scores(batch.column(1))], f"`{id_column}` long, score double")
