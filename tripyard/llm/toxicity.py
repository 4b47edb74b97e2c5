"""Toxic passages as maximum-scoring segments of token log-odds.

Training compares how often each word, and each word beginning, occurs in toxic and in clean
documents. Its weight is the log-odds ratio under a Dirichlet prior; forms whose weight does not
clearly exceed 0 count as harmless. An unseen inflection takes the weight of its longest known
beginning.

Scoring walks a text once. Toxic words add their weight, every other word costs ``GAP_COST``, and
the maximal segments of that walk are the toxic passages. Their scores are calibrated as extreme
values: among clean texts the number of chance passages scoring at least S in n words is about
K n exp(-decay S). A document's tail probability follows from its best r passages together and is
turned into the probability that the document is toxic by Bayes' rule.

NULL and empty texts hold no passage and score the lowest probability. Training data without both
classes gives a model that finds nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import saved

WORD = re.compile(r"[^\W\d_]+")
#: Word beginnings of these lengths are counted besides whole words.
BEGINNINGS = range(3, 9)
#: Ends a whole word in the lexicon, which tells it from a beginning.
END = "$"
#: The Dirichlet prior adds this much to every form's count in either class.
PRIOR_COUNT = 0.5
GAP_COST = 0.1
#: A weight counts as toxic when it lies this many standard errors above 0 ...
STANDARD_ERRORS = 1.64
#: ... and rests on at least this many toxic occurrences.
MIN_OCCURRENCES = 3
MIN_WEIGHT = 2.5
#: Words remembered per task before the cache starts afresh.
CACHE_WORDS = 50_000


@dataclass(frozen=True)
class Passage:
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    prior: float
    decay: float
    chance: float

    def weight(self, word: str) -> float:
        """Log-odds of the longest known form of ``word``; 0 if none is known."""
        known = self.weights.get(word + END)
        for size in range(min(len(word), BEGINNINGS[-1]), BEGINNINGS[0] - 1, -1):
            if known is not None:
                break
            known = self.weights.get(word[:size])
        return known or 0.0

    def probability(self, scores: list[float], n_words: int) -> float:
        """Probability that a text of ``n_words`` with these passage scores is toxic."""
        log_tail = 0.0
        for r, score in enumerate(sorted(scores, reverse=True), 1):
            log_expected = math.log(self.chance * max(n_words, 1)) - self.decay * score
            log_tail = min(log_tail, r * log_expected - math.lgamma(r + 1))
        return self.prior / (self.prior + (1 - self.prior) * math.exp(log_tail))


def maximal_segments(hits: list[tuple[int, float]], gap_cost: float) -> list[Passage]:
    """All maximal scoring segments of a word sequence, in linear time.

    ``hits`` are the (position, positive score) pairs in order; every other position scores
    ``-gap_cost``. Maximal segments begin and end at hits, so the gaps between need no walk.
    Each segment is kept with the cumulative score before it and at its end; a new one merges
    backwards with the nearest segment that began lower, if that one also ended lower.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for position, score in hits:
        before = total - gap_cost * (position - last - 1)
        total, last = before + score, position
        start, low, high = position, before, total
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                found.append((start, position + 1, low, high, lower))
                break
            start, low, lower = found[lower][0], found[lower][2], found[lower][4]
            while found and found[-1][0] >= start:
                found.pop()
    return [Passage(a, b, high - low) for a, b, low, high, _ in found]


def scan(model: ToxicityModel, text: str, cache: dict[str, float]) -> tuple[list[Passage], int]:
    """The toxic passages of one text (as word positions) and its number of words."""
    words = WORD.findall(text.lower())
    hits = []
    for position, word in enumerate(words):
        weight = cache.get(word)
        if weight is None:
            if len(cache) >= CACHE_WORDS:
                cache.clear()
            weight = cache[word] = model.weight(word)
        if weight > 0:
            hits.append((position, weight))
    return maximal_segments(hits, GAP_COST), len(words)


def word_counts(training: DataFrame) -> DataFrame:
    """(form, toxic, clean): documents' uses of each word and each word beginning, by label."""
    words = (
        training.select("label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    forms = F.concat(
        F.array(F.concat("word", F.lit(END))),
        F.transform(
            F.filter(F.array(*map(F.lit, BEGINNINGS)), lambda n: n <= F.length("word")),
            lambda n: F.substring("word", F.lit(1), n),
        ),
    )
    return (
        words.select(F.explode(forms).alias("form"), "toxic", "clean")
        .groupBy("form")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def log_odds(counts: DataFrame, toxic_total: int, clean_total: int) -> DataFrame:
    """``counts`` with each form's log-odds weight and its standard error."""
    toxic, clean = F.col("toxic") + PRIOR_COUNT, F.col("clean") + PRIOR_COUNT
    return counts.withColumn("weight", F.log(toxic / toxic_total) - F.log(clean / clean_total)).withColumn(
        "error", F.sqrt(1 / toxic + 1 / clean)
    )


def fit(training: DataFrame) -> ToxicityModel:
    """Learn from ``training`` (text, label 0 or 1), a bounded table.

    Spark counts the forms. The driver receives the toxic ones and, so that a clean word
    sharing a toxic beginning keeps its own weight, the frequent forms that begin like them.
    """
    training = training.dropDuplicates(["text"])
    counts = saved(word_counts(training), "toxicity-counts")
    totals = counts.where(F.col("form").endswith(END)).agg(F.sum("toxic"), F.sum("clean")).first()
    documents = training.agg(F.count("*"), F.sum("label")).first()
    if not totals[0] or not totals[1]:
        return ToxicityModel({}, 0.01, 1.0, 1e-3)
    weighted = log_odds(counts, int(totals[0]), int(totals[1]))
    toxic = weighted.where(
        (F.col("toxic") >= MIN_OCCURRENCES) & (F.col("weight") - STANDARD_ERRORS * F.col("error") >= MIN_WEIGHT)
    )
    stem = F.substring("form", 1, BEGINNINGS[0])
    alike = weighted.where("clean > 0").withColumn("stem", stem).join(
        toxic.select(stem.alias("stem")).distinct(), "stem", "left_semi"
    )
    weights = {r.form: 0.0 for r in alike.select("form").toLocalIterator()}
    weights |= {r.form: r.weight for r in toxic.select("form", "weight").collect()}
    prior = (documents[1] + 1) / (documents[0] + 2)
    return calibrated(ToxicityModel(weights, prior, 1.0, 1.0), training.where("label = 0"))


def calibrated(model: ToxicityModel, clean: DataFrame) -> ToxicityModel:
    """Fit the extreme-value law to the best passages of clean training texts.

    With log-odds scores the decay rate is 1 by construction. The chance rate is the
    maximum-likelihood estimate given each text's best score and number of words.
    """

    def exposures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, float] = {}
        for batch in batches:
            rows = [scan(model, text, cache) for text in batch["text"]]
            yield pd.DataFrame(
                {"exposure": [n * math.exp(-model.decay * max((p.score for p in found), default=0.0)) for found, n in rows]}
            )

    fitted = clean.select("text").mapInPandas(exposures, "exposure double").agg(F.count("*"), F.sum("exposure")).first()
    chance = max(fitted[0], 1) / max(fitted[1] or 0.0, 1.0)
    return ToxicityModel(model.weights, model.prior, model.decay, min(chance, 1.0))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Struct (score, passages) per text; each passage has its first word, end and score."""

    @F.pandas_udf("score double, passages array<struct<start:int,end:int,score:double>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cache: dict[str, float] = {}
        for texts in batches:
            rows = [scan(model, value or "", cache) for value in texts]
            yield pd.DataFrame(
                {
                    "score": [model.probability([p.score for p in found], n) for found, n in rows],
                    "passages": [[{"start": p.start, "end": p.end, "score": p.score} for p in found] for found, _ in rows],
                }
            )

    return scored(text)
