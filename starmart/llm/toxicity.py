"""Severity of toxic language, by cumulative-link ordinal regression.

A text's features are its distinct words, hashed. One weight per feature gives
a score, and ordered thresholds cut the score into grades 0, 1, ..., K - 1:
``P(grade > k) = sigmoid(score - threshold[k])``. All thresholds share the
weights, so a rare grade learns from its neighbours. The expected severity is
the sum of those probabilities.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import textblocks as tb

FEATURE_BITS = 20
MAX_EXAMPLES = 20_000  # labelled texts that a model is fitted on
MIN_TEXTS = 3  # texts of the sample that a word must occur in
MIN_SIGNAL = 4.0  # standard errors by which the grades of those texts must differ from the rest


class SeverityModel(NamedTuple):
    weights: np.ndarray  # one for each feature
    thresholds: np.ndarray  # ascending, one less than there are grades


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: their numbers, and the row each belongs to."""
    numbers, rows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for block in tb.blocks(pc.utf8_lower(column)):
        spans = tb.words(block, tb.ASCII_SIGNS)
        h = tb.SpanHasher(block.data)(spans.start, spans.end)
        key = np.unique(spans.row << FEATURE_BITS | (h >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        numbers.append(key & ((1 << FEATURE_BITS) - 1))
        rows.append((key >> FEATURE_BITS) + block.first)
    return np.concatenate(numbers), np.concatenate(rows)


def fit(texts: list[str | None], grades: list[int], **settings) -> SeverityModel:
    """Fit on texts and their grades, which start at 0."""
    number, row = features(pa.array(texts, pa.large_string()))
    return fit_features(number, row, np.asarray(grades), **settings)


def fit_features(number: np.ndarray, row: np.ndarray, grade: np.ndarray, rounds: int = 300, rate: float = 0.05, penalty: float = 1e-5) -> SeverityModel:
    """Fit weights and thresholds by Adam on the mean log-likelihood of each row's grade."""
    count = np.bincount(number, minlength=1 << FEATURE_BITS)
    excess = np.bincount(number, (grade - grade.mean())[row], minlength=1 << FEATURE_BITS) if len(grade) else np.zeros(1 << FEATURE_BITS)
    common = (count >= MIN_TEXTS) & (np.abs(excess) > MIN_SIGNAL * np.sqrt(count * grade.var() if len(grade) else count))
    column_of = np.cumsum(common) - 1
    row, column = row[common[number]], column_of[number[common[number]]]
    cuts = int(grade.max(initial=0))
    above = np.array([(grade > k).mean() for k in range(cuts)])
    # A threshold is the first one plus positive steps, so that they stay in order.
    first = -np.log(above / (1 - above)) if cuts else np.empty(0)
    steps = np.log(np.maximum(np.diff(first), 1e-3))
    value = np.concatenate([np.zeros(int(common.sum())), first[:1], steps])
    n_weights = int(common.sum())
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    index = np.arange(len(grade))
    for t in range(1, rounds + 1 if cuts else 1):
        weights, head, gaps = value[:n_weights], value[n_weights], np.exp(value[n_weights + 1:])
        threshold = head + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, weights[column], minlength=len(grade))
        p = 1 / (1 + np.exp(np.clip(threshold - score[:, None], -30, 30)))  # P(grade > k)
        p = np.concatenate([np.ones((len(grade), 1)), p, np.zeros((len(grade), 1))], axis=1)
        slope = p * (1 - p)
        chance = np.maximum(p[index, grade] - p[index, grade + 1], 1e-9)
        d_score = -(slope[index, grade] - slope[index, grade + 1]) / chance / len(grade)
        d_threshold = np.zeros(cuts + 2)
        np.add.at(d_threshold, grade, slope[index, grade] / chance / len(grade))
        np.add.at(d_threshold, grade + 1, -slope[index, grade + 1] / chance / len(grade))
        tail = np.cumsum(d_threshold[1:-1][::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, d_score[row], minlength=n_weights) + penalty * weights, tail[:1], tail[1:] * gaps])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        value = value - rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(spread / (1 - 0.99 ** t)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[common] = value[:n_weights]
    threshold = value[n_weights] + np.concatenate([[0.0], np.cumsum(np.exp(value[n_weights + 1:]))]) if cuts else np.empty(0)
    return SeverityModel(weights, threshold)


def fit_on_labels(docs: DataFrame, labels: DataFrame, grade_col: str, id_col: str = "doc_id", text_col: str = "text",
                  max_examples: int = MAX_EXAMPLES) -> SeverityModel:
    """Fit on at most ``max_examples`` labelled texts, chosen by a hash of their ids.

    Rows without an id, a text or a grade don't count, and copies of a text count once,
    with their highest grade. Without any labelled text the model has no thresholds and
    finds every text harmless. Only features and grades of the chosen texts are collected.
    """
    @F.arrow_udf("array<int>")
    def feature_list(column: pa.Array) -> pa.Array:
        number, row = features(column)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(column) + 1)).astype(np.int32)), pa.array(number.astype(np.int32)))

    chosen = (labels.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade"))
              .where("id is not null and grade >= 0").orderBy(F.xxhash64("id"), "id", "grade").limit(max_examples))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(chosen), "id")
            .select("grade", F.xxhash64("text").alias("digest"), feature_list(F.col("text")).alias("features")).toArrow())
    grade, digest = (rows[name].to_numpy() for name in ("grade", "digest"))
    order = np.lexsort((-grade, digest))
    once = order[np.r_[True, np.diff(digest[order]) != 0]] if len(order) else order
    lists = rows["features"].combine_chunks().take(pa.array(once))
    size = np.asarray(lists.value_lengths())
    return fit_features(np.asarray(lists.flatten()), np.repeat(np.arange(len(once)), size), grade[once])


def expected_severity(text: Column, model: SeverityModel) -> Column:
    """Expected grade of whole texts, 0 to K - 1. A null or empty text has severity 0."""
    @F.arrow_udf("double")
    def severity(column: pa.Array) -> pa.Array:
        number, row = features(column)
        score = np.bincount(row, model.weights[number], minlength=len(column))
        expected = (1 / (1 + np.exp(np.clip(model.thresholds - score[:, None], -30, 30)))).sum(axis=1)
        return pa.array(np.where(np.bincount(row, minlength=len(column)) > 0, expected, 0.0))

    return severity(text)
