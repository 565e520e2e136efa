"""Toxicity scores from confirmed toxic examples and unlabelled text.

Texts without a label are a mixture: most are harmless, a share (the class
prior) is toxic. A linear model over words is trained on the positives and on
that mixture. Its risk is put together from the two: the loss of positives on
both sides, weighted with the prior, corrects the loss of the unlabelled texts
taken as harmless. Where that corrected part would fall below zero, which only
happens by fitting the examples too closely, it is pushed back up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.decontaminate import words
from tripcast.llm.tables import crc_remainder, id_and_text, saved

# Bytes of a word that count as its beginning.
PREFIX = 6
STEPS, RATE, DECAY = 300, 0.05, 1e-3


def features(text: str) -> set[bytes]:
    """The text's words, and beginnings that several of its longer words share: two of them, and four.

    Inflected and joined forms of a word are recognised by their beginning,
    but in a long text one such word may stand there by chance.
    """
    held = set(words(text))
    shared = Counter(w[:PREFIX] for w in held if len(w) > PREFIX)
    return held | {b"%d^%s" % (n, w) for n in (2, 4) for w, m in shared.items() if m >= n}


def train(rows: list[np.ndarray], positive: np.ndarray, features: int, prior: float) -> np.ndarray:
    """Weights per feature, the last one for the constant, of a logistic model of the positive class.

    ``rows`` holds each text's feature numbers. Full-batch gradient steps with
    adaptive rates, the same on every run.
    """
    member = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate(rows) if rows else np.zeros(0, int)
    n_positive, n_other = max(positive.sum(), 1), max((~positive).sum(), 1)
    weight = np.zeros(features + 1)
    weight[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, STEPS + 1):
        score = np.bincount(member, weight[column], len(rows)) + weight[-1]
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_harmless = np.logaddexp(0, score)
        harmless = as_harmless[~positive].sum() / n_other - prior * as_harmless[positive].sum() / n_positive
        corrected = np.where(positive, -prior * p / n_positive, p / n_other)
        push = np.where(positive, -prior * (1 - p) / n_positive, 0.0)
        slope = push + corrected if harmless >= 0 else -corrected
        gradient = np.append(np.bincount(column, slope[member], features), slope.sum())
        gradient[:-1] += DECAY * weight[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        weight -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weight


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per word, among the positives and among the others."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, positive in zip(batch["text"], batch["positive"]):
            counts[not positive].update(features(text))
    toxic, other = counts
    every = list(toxic | other)
    yield pd.DataFrame({"word": every, "toxic": [toxic[w] for w in every], "other": [other[w] for w in every]})


def fit(examples: DataFrame, prior: float, deviations: float = 4.0) -> tuple[dict[bytes, float], float]:
    """Weight by word, and the constant, from ``examples`` (text, positive), whose number the caller bounds.

    Features are the words and beginnings that toxic examples hold more often than the others
    do, by at least ``deviations`` standard deviations of what chance gives.
    """
    examples = saved(examples, "toxicity-examples")
    positives, others = examples.agg(F.count_if("positive"), F.count_if(~F.col("positive"))).first()
    expected = F.col("other") * positives / max(others, 1)
    clear = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    chosen = (examples.mapInPandas(_word_counts, "word binary, toxic long, other long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .withColumn("clear", clear).filter(F.col("clear") >= deviations)
              .orderBy(F.desc("clear"), "word").collect())
    number = {bytes(r["word"]): k for k, r in enumerate(chosen)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [sorted(number[w] for w in features(t) if w in number) for t in batch["text"]]
            yield pd.DataFrame({"positive": batch["positive"], "held": held})

    encoded = examples.mapInPandas(encode, "positive boolean, held array<int>").toPandas()
    weight = train([np.asarray(h, np.int64) for h in encoded["held"]], encoded["positive"].to_numpy(bool), len(number), prior)
    return {w: float(weight[k]) for w, k in number.items()}, float(weight[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, threshold: float = 0.3,
                   positives: int = 5_000, unlabelled: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, ``score`` (probability of being toxic) and ``predicted``.

    Only labels outside the held-out fold are read: the toxic ones are the
    positives, and the share of toxic ones among them is the class prior. The
    model is fitted on at most ``positives`` toxic and ``unlabelled`` other
    documents, chosen by hash, repeated ids once; every document is scored over its whole text.
    Null and empty texts get the score of a text without any known word.
    Without toxic examples every score is 0.
    """
    known = labels.select(F.col(id_col).alias("id"), "toxic").dropna().filter(crc_remainder("id", folds) != held_out)
    toxic, labelled = known.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    texts = id_and_text(docs, id_col, text_col)
    if toxic:
        pick = F.xxhash64(F.lit(3), "id")
        shown = known.filter("toxic = 1").select("id").distinct().orderBy(pick, "id").limit(positives).withColumn("positive", F.lit(True))
        mixed = texts.select("id").filter(crc_remainder("id", folds) != held_out).distinct().orderBy(pick, "id").limit(unlabelled) \
            .withColumn("positive", F.lit(False))
        examples = texts.join(F.broadcast(shown.unionByName(mixed)), "id").groupBy("id", "positive").agg(F.min("text").alias("text")).drop("id")
        weights, constant = fit(examples, min(toxic / labelled, 0.99))
    else:
        weights, constant = {}, -np.inf
    model = docs.sparkSession.sparkContext.broadcast((weights, constant))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, constant = model.value
        for part in batches:
            total = np.array([constant + sum(weights[w] for w in weights.keys() & features(t)) for t in part], float)
            yield pd.Series(np.exp(-np.logaddexp(0, -total)))

    scored = texts.select("id", (crc_remainder("id", folds) == held_out).alias("held_out"), F.pandas_udf(score, "double")("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int")).withColumnRenamed("id", id_col)
