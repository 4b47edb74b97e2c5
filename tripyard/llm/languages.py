"""Language identification that weighs a text against what its page and host say.

Three kinds of evidence are combined by Bayes' rule: the text's likelihood under each language's letter
sequences, the language the markup declares, and how common each language is on the host. Host priors are
shrunk towards their domain's, those towards the address suffix's, and those towards the whole corpus, so that a
host with few pages leans on its relatives. All priors are grouped sums of the pages' text evidence, and a
page's own text is left out of those it meets, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import carried, saved, spread_join, whole_text

CODES = 1 << 16
#: Neighbouring letter sequences overlap and say less than independent ones; each counts this much.
SEQUENCE_WEIGHT = 0.2
#: Pages that a host's, domain's or group's prior is worth before it has any of its own.
PRIOR_PAGES = 10.0
#: Text inside these elements is not read, nor are tags and comments.
HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
MARKUP_LANGUAGE = r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})"""


def letter_codes(text: str) -> np.ndarray:
    """A 16-bit hash of every three bytes of the lower-cased text."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    return (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> np.uint32(16)


def language_tables(training: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``training`` (text, label) and the log-probability of each code in each.

    Every code counts once more than seen. Rows without a language are left out.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("label")["text"]:
                counts = sum(np.bincount(letter_codes(text or ""), minlength=CODES) for text in texts)
                seen = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "code": seen, "n": counts[seen]})

    counts = (
        training.where("label is not null").select("label", "text").mapInPandas(counted, "lang string, code int, n long")
        .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.ones((CODES, len(languages)))
    for i, lang in enumerate(languages):
        rows = counts[counts["lang"] == lang]
        table[rows["code"], i] += rows["n"]
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def text_evidence(table: np.ndarray, text: Column) -> Column:
    """Array of P(text | language), scaled to sum to 1; even for texts too short to tell."""

    @F.pandas_udf("array<double>")
    def likelihood(texts: pd.Series) -> pd.Series:
        def one(text: str) -> np.ndarray:
            codes = letter_codes(text)
            total = SEQUENCE_WEIGHT * table[codes].sum(axis=0, dtype=np.float64)
            share = np.exp(total - total.max())
            return share / share.sum()

        return pd.Series([one(text or "") for text in texts])

    return likelihood(text)


def _scaled(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    return F.transform(values, lambda v: v / total)


def _shares(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Summed text evidence per group of ``keys``, as an array with one sum per language."""
    sums = F.array(*(F.sum(F.get("evidence", F.lit(i))) for i in range(size)))
    return rows.groupBy(*keys).agg(sums.alias("sums"))


def _with_prior(sums: Column, prior: Column) -> Column:
    """Group sums with the prior worth ``PRIOR_PAGES`` pages."""
    return F.zip_with(sums, prior, lambda n, p: n + PRIOR_PAGES * p)


def identified(pages: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """``pages`` (text, host, declared) without ``text``, and with ``lang`` and ``probability``.

    ``host`` and ``declared`` may be NULL and then say nothing. Empty texts are judged by the
    other evidence. Without any known language both results are NULL. Repeated rows count each.
    All other columns stay as they are.
    """
    kept = carried(pages, "text", "lang", "probability")
    size = len(languages)
    if not size:
        return pages.select(*kept, F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    host = F.coalesce("host", F.lit(""))
    rows = saved(
        pages.select(
            F.struct(*kept).alias("page"),
            host.alias("host"),
            F.substring_index(host, ".", -2).alias("domain"),
            F.substring_index(host, ".", -1).alias("suffix"),
            F.lower(F.coalesce("declared", F.lit(""))).alias("declared"),
            text_evidence(table, whole_text()).alias("evidence"),
        ),
        "language-evidence",
    )
    total = _shares(rows, [], size).first()["sums"]
    if not total or total[0] is None:
        return rows.select("page.*", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    corpus = F.array(*(F.lit(x / sum(total)) for x in total))
    hosts = _shares(rows.where("host <> ''"), ["host", "domain", "suffix"], size)
    summed = F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(size)))
    domains = hosts.groupBy("domain").agg(summed.alias("domain_sums"))
    suffixes = hosts.groupBy("suffix").agg(summed.alias("suffix_sums"))
    relatives = spread_join(spread_join(hosts, domains, ["domain"], F.col("host")), suffixes, ["suffix"], F.col("host"))
    priors = relatives.select("host", F.col("sums").alias("host_sums"), "domain_sums", "suffix_sums")
    declared = _shares(rows.where("declared <> ''"), ["declared"], size).withColumnRenamed("sums", "declared_sums")
    joined = rows
    for found, key in ((priors, "host"), (declared, "declared")):
        joined = joined.join(saved(found, f"language-{key}"), key, "left")
    # Sums of others: rounding must not leave less than nothing.
    others = lambda sums: F.zip_with(sums, "evidence", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    # One column a step, so that Spark computes each once.
    prior = corpus
    for level in ("suffix_sums", "domain_sums", "host_sums"):
        joined = joined.withColumn(level, _with_prior(others(F.col(level)), prior)).withColumn(level, _scaled(F.col(level)))
        prior = F.col(level)
    joined = joined.withColumn("declared_sums", _with_prior(others(F.col("declared_sums")), corpus)).withColumn("declared_sums", _scaled(F.col("declared_sums")))
    # How much likelier the declared language is on pages of each language than overall.
    lift = F.zip_with("declared_sums", corpus, lambda share, p: share / p)
    product = F.zip_with("evidence", F.coalesce(prior, corpus), lambda a, b: a * b)
    product = F.zip_with(product, F.coalesce(lift, F.array(*[F.lit(1.0)] * size)), lambda a, b: a * b)
    return joined.select("page", product.alias("posterior")).select("page", _scaled(F.col("posterior")).alias("posterior")).select(
        "page.*",
        F.element_at(F.array(*map(F.lit, languages)), F.array_position("posterior", F.array_max("posterior")).cast("int")).alias("lang"),
        F.array_max("posterior").alias("probability"),
    )


def page_text(html: Column) -> Column:
    """The readable text of a page."""
    return F.regexp_replace(html, HIDDEN, " ")


def declared_language(html: Column) -> Column:
    """The language the page's root element names, NULL if it names none."""
    found = F.regexp_extract(html, MARKUP_LANGUAGE, 1)
    return F.when(found != "", F.lower(found))
