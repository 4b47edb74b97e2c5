"""Quality rules over words and lines, with Spark SQL functions alone.

The main rule works across documents: a line that many documents of one source repeat is boilerplate.
Lines are normalised and hashed, and the documents holding each line are counted per source. Lines
above the limits are removed, and a document that loses most of its text is rejected. Further rules
reject documents that are short or repeat themselves.

A line is boilerplate above a share of its source's documents or above a fixed number of them, whichever
is less, so that a large source hides no line that thousands of documents repeat. Documents meet the
boilerplate lines in a join, line by line, so a source may have any number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.privacy import let
from tripyard.llm.tables import carried, saved, whole_text

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Words in a window that counts as repeated when it occurs twice.
WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE, -1), "")


def repeated_words(found: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash. Sorting them brings equal ones together, so the time
    is n log n in the words. A word covered by several repeated windows counts once.
    """

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            same = lambda row, k: F.coalesce(F.get(rows, k)["h"] == row["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(rows, lambda row, k: same(row, k - 1) | same(row, k + 1)), lambda row: row["i"]))

        state = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            let(ranked, starts),
            state,
            lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n")),
            lambda s: s["n"],
        )

    windows = F.transform(
        F.slice(found, 1, F.greatest(F.size(found) - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2)),
    )
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def text_measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words(text),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(found).cast("long").alias("n_repeat_words"),
        ),
    )


def _lines(text: Column) -> Column:
    """(hash, chars, line) of each line with text; case and white space don't matter to the hash."""
    return F.filter(
        F.transform(
            F.split(text, "\n", -1),
            lambda line: let(
                F.trim(F.regexp_replace(F.lower(line), SPACE, " ")),
                lambda plain: F.struct(F.xxhash64(plain).alias("hash"), F.length(plain).alias("chars"), line.alias("line")),
            ),
        ),
        lambda line: line["chars"] > 0,
    )


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _line_hashes() -> Column:
    return F.transform(_lines(whole_text()), lambda line: line["hash"])


def frequent_lines(documents: DataFrame, max_share: float, min_documents: int, max_documents: int) -> DataFrame:
    """(key, hash) of the lines that too many documents of a source hold.

    A pseudo line 0 in every document counts the documents themselves.
    """
    counts = saved(
        documents.select(_source_key(F.col("source")).alias("key"), F.explode(F.array_distinct(F.concat(F.array(F.lit(0)), _line_hashes()))).alias("hash"))
        .groupBy("key", "hash")
        .agg(F.count("*").alias("documents"))
        .where(f"documents >= {int(min_documents)} or hash = 0"),
        "line-counts",
    )
    sizes = counts.where("hash = 0").select("key", F.col("documents").alias("all"))
    return (
        counts.where("hash <> 0").join(sizes, "key")
        .where(F.col("documents") > F.least(max_share * F.col("all"), F.lit(max_documents)))
        .select("key", "hash")
    )


def judged(
    documents: DataFrame, max_share: float = 0.01, min_documents: int = 20, min_kept: float = 0.5, max_documents: int = 1000
) -> DataFrame:
    """``documents`` (text, source, ...) with a struct ``_rules`` of measures and the verdict, and ``_kept_text``.

    ``_kept_text`` is the text without lines that over ``max_share`` of the source's documents or over
    ``max_documents``, and at least ``min_documents``, hold. ``_rules`` holds the fields of ``text_measures``,
    ``base_failed`` (too short or repetitive) and ``kept``: false if ``base_failed`` or if under
    ``min_kept`` of the text is left. Texts are shuffled only where ``_kept_text`` or the text is asked for.
    NULL texts count as empty and fail, a NULL source is a source of its own, and repeated rows count as
    documents of their own. All other columns stay as they are.
    """
    frequent = saved(frequent_lines(documents, max_share, min_documents, max_documents), "frequent-lines")
    key, text_hash = _source_key(F.col("source")), F.xxhash64(whole_text())
    lines = documents.select(key.alias("key"), text_hash.alias("_text_hash"), F.explode(F.array_distinct(_line_hashes())).alias("hash"))
    held = saved(
        lines.join(frequent, ["key", "hash"])
        .groupBy(F.col("key").alias("_key"), "_text_hash")
        .agg(F.collect_set("hash").alias("_frequent")),
        "boilerplate",
    )
    # Measured before the join, so that the texts themselves only move if they are asked for.
    measured = documents.withColumns({
        "_key": key,
        "_text_hash": text_hash,
        "_measures": text_measures(whole_text()),
        "_sizes": F.transform(_lines(whole_text()), lambda line: F.struct(line["hash"].alias("hash"), line["chars"].alias("chars"))),
    })
    joined = measured.join(held, ["_key", "_text_hash"], "left")
    chars = lambda lines: F.aggregate(lines, F.lit(0), lambda n, line: n + line["chars"])

    def without(lines: Column) -> Column:
        return F.when(F.col("_frequent").isNull(), lines).otherwise(F.filter(lines, lambda line: ~F.array_contains("_frequent", line["hash"])))

    measures, sizes = F.col("_measures"), F.col("_sizes")
    failed = (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * measures["n_words"])
    rules = F.struct(
        *(measures[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & (chars(without(sizes)) >= min_kept * chars(sizes))).alias("kept"),
    )
    kept_text = F.array_join(F.transform(without(_lines(whole_text())), lambda line: line["line"]), "\n")
    return joined.select(*carried(documents, "_rules", "_kept_text"), rules.alias("_rules"), kept_text.alias("_kept_text"))


def cleaned(documents: DataFrame, **limits: float) -> DataFrame:
    """The documents that pass, without their boilerplate lines.

    Columns ``_rules`` and ``_kept_text`` of the documents are replaced by those of ``judged``.
    """
    passed = judged(documents, **limits).where("_rules.kept")
    return passed.withColumn("text", F.col("_kept_text")).select(carried(documents))
