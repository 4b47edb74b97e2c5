"""Personal data, and the words that would give it away, found with Spark SQL functions alone.

Four kinds of personal data are matched by pattern and checked (address parts, card checksum,
number of digits). Removing a value may not be enough: a word that occurs with one protected value
and hardly elsewhere still reveals it. So all words of the documents that hold a value are weighed by
what they disclose,

    disclosure(word, value) = support * PMI(word, value) / information(value),

where PMI and information come from document counts over the whole corpus: their ratio is 1 when the
word alone identifies the value. ``support`` tells habit from chance. It grows towards 1 with the documents
that hold both, and a rare value borrows support from the documents that hold the word with other values
of its family: the addresses of its email domain or network, or else all values of its kind. Every mention of a
word from ``generalise_from`` on is replaced by a general term and from ``remove_from`` on removed,
in the documents that hold the value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import saved, spread_join, whole_text

KINDS = ("email", "ip", "card", "phone", "term")
GENERAL_TERMS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", "term": "<WORD>"}
#: The patterns start only where a run of their first characters starts, or where the last match
#: ended, and never give characters back. They match the same spans as plain greedy patterns, in
#: time linear in the text. Card runs of under 14 digits cannot pass and are left out at once.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?+[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this character or pattern holds no match.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
WORD = r"\p{L}{3,}+"
MATCH_FIELDS = ("start", "end", "value")
MATCH_TYPE = "start:int,end:int,value:string"
TERM_TYPE = "kind:string,start:int,end:int,remove:boolean"
#: Documents without an association that every pair of word and value is taken to have besides its own.
PRIOR_DOCUMENTS = 0.5
#: Long texts are cut up in blocks of this many code points, so that taking a piece reads few of them.
BLOCK = 4096


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _checked(kind: str, value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return digits.between(14, 19) & let(F.reverse(F.regexp_replace(value, "[^0-9]", "")), _passes_luhn)
    if kind == "phone":
        return digits.between(10, 15)
    return F.lit(True)


def _passes_luhn(reversed_digits: Column) -> Column:
    def step(total: Column, i: Column) -> Column:
        doubled = F.substring(reversed_digits, i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(reversed_digits)), F.lit(0), step) % 10 == 0


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column]) -> Column:
    """Array of (start, end, value) for the matches of ``pattern`` that are ``wanted``, left to right.

    Positions count code points from 0, end exclusive. They add up the lengths of the matches and
    of the text between them.
    """

    def located(found: Column, between: Column) -> Column:
        rows = F.transform(
            found,
            lambda value, i: F.struct(value.alias("value"), F.length(F.element_at(between, i + 1)).alias("gap")),
        )

        def step(state: Column, row: Column) -> Column:
            start = state["at"] + row["gap"]
            end = start + F.length(row["value"])
            match = F.struct(start.alias("start"), end.alias("end"), row["value"].alias("value"))
            found = F.when(wanted(row["value"]), F.concat(state["found"], F.array(match))).otherwise(state["found"])
            return F.struct(end.alias("at"), found.alias("found"))

        start = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.aggregate(rows, start, step, lambda state: state["found"])

    none = F.array().cast(f"array<struct<{MATCH_TYPE}>>")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, none).otherwise(
            let(F.split(text, pattern, -1), lambda between: located(found, between))
        ),
    )


def _personal_data_of(kind: str, text: Column) -> Column:
    checked = matches(text, PATTERNS[kind], lambda value: _checked(kind, value))
    named = F.transform(checked, lambda m: F.struct(F.lit(kind).alias("kind"), *(m[x].alias(x) for x in MATCH_FIELDS)))
    if not NEEDED[kind]:
        return named
    return F.when(F.contains(text, F.lit(NEEDED[kind])), named).otherwise(F.array().cast(f"array<struct<kind:string,{MATCH_TYPE}>>"))


def personal_data(text: Column) -> Column:
    """Array of (kind, start, end, value): all personal data in a text, kind by kind."""
    return F.concat(*(_personal_data_of(kind, text) for kind in PATTERNS))


def ordered(spans: Column) -> Column:
    """Spans sorted by start, then by kind in the order of ``KINDS``, then by end."""
    rank = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind)
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), rank(s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), s["remove"].alias("remove"))
    )
    return F.sort_array(keyed)


def span_text(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def _base_spans(found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lit(False).alias("remove")))


def _entity(match: Column) -> Column:
    return F.concat_ws(":", match["kind"], F.lower(match["value"]))


def _family(entity: Column) -> Column:
    """The email domain or the network of an address, or else the kind of the value."""
    return (
        F.when(entity.startswith("email:"), F.regexp_extract(entity, "@.*", 0))
        .when(entity.startswith("ip:"), F.regexp_extract(entity, r"^(.*)\.", 1))
        .otherwise(F.substring_index(entity, ":", 1))
    )


def revealing_words(documents: DataFrame, found: DataFrame, generalise_from: float, remove_from: float) -> DataFrame:
    """(doc_id, text_key, terms): every mention of the words that give a document's values away."""
    total = found.count()
    values = saved(
        found.select(F.explode(F.array_distinct(F.transform("found", _entity))).alias("entity")).groupBy("entity").agg(F.count("*").alias("with_value")),
        "privacy-values",
    )
    most = values.agg(F.max("with_value")).first()[0]
    if most is None:
        return found.select("doc_id", "text_key", F.array().cast(f"array<struct<{TERM_TYPE}>>").alias("terms")).limit(0)
    # A word discloses most if it is always with the most frequent value. What falls short even then, and
    # a word of a single document if one is too little support, need not be paired with the values.
    words = (
        documents.select(F.explode(_words(whole_text())).alias("word"))
        .groupBy("word").agg(F.count("*").alias("with_word"))
        .where(F.log(total / F.col("with_word")) >= generalise_from * F.log(F.lit(total / most)) - 1e-9)
        .where((F.col("with_word") > 1) | F.lit(1 / (1 + PRIOR_DOCUMENTS) >= generalise_from))
    )
    held = found.where(F.size("found") > 0).select(
        "doc_id", "text_key", F.array_distinct(F.transform("found", _entity)).alias("entities"), F.explode("words").alias("word")
    )
    held = saved(spread_join(held, words, ["word"], F.col("text_key"), "inner"), "privacy-words")
    pairs = held.select("doc_id", "text_key", "word", "with_word", F.explode("entities").alias("entity"))
    families = held.select("word", F.explode(F.array_distinct(F.transform("entities", _family))).alias("family"))
    with_family = families.groupBy("family", "word").agg(F.count("*").alias("with_family"))
    together = pairs.groupBy("entity", "word", "with_word").agg(F.count("*").alias("together"))
    information = F.log(total / F.col("with_value"))
    identified = F.log(total * F.col("together") / (F.col("with_value") * F.col("with_word"))) / information
    others = F.col("with_family") - F.col("together")
    support = (F.col("together") + PRIOR_DOCUMENTS * others / (others + PRIOR_DOCUMENTS)) / (F.col("together") + PRIOR_DOCUMENTS)
    revealing = (
        spread_join(together, values, ["entity"], F.col("word"), "inner")
        .where(information > 0)
        .withColumn("identified", identified)
        .where(F.col("identified") >= generalise_from)
        .withColumn("family", _family(F.col("entity")))
        .join(with_family, ["family", "word"])
        .select("entity", "word", (F.col("identified") * support).alias("disclosure"))
        .where(F.col("disclosure") >= generalise_from)
    )
    by_document = saved(
        spread_join(pairs, revealing, ["entity", "word"], F.col("doc_id"), "inner")
        .groupBy("doc_id", "text_key", "word").agg(F.max("disclosure").alias("disclosure"))
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_list("word").alias("revealing"),
            F.collect_list(F.when(F.col("disclosure") >= remove_from, F.col("word"))).alias("removed"),
        ),
        "privacy-revealing",
    )
    mentions = matches(whole_text(), WORD, lambda word: F.array_contains("revealing", F.lower(word)))
    terms = F.transform(
        mentions,
        lambda w: F.struct(
            F.lit("term").alias("kind"), w["start"].alias("start"), w["end"].alias("end"), F.array_contains("removed", F.lower(w["value"])).alias("remove")
        ),
    )
    return (
        found.where(F.size("found") > 0)
        .join(by_document, ["doc_id", "text_key"])
        .select("doc_id", "text_key", terms.alias("terms"))
        .dropDuplicates(["doc_id", "text_key"])
    )


def private_spans(documents: DataFrame, generalise_from: float = 0.75, remove_from: float = 0.95) -> DataFrame:
    """(doc_id, text_key, base, spans) for every row of ``documents`` (doc_id, text).

    ``base`` holds the personal data found by pattern and ``spans`` also the revealing words;
    both are arrays of (start, rank, end, kind, remove) in text order. ``text_key`` is a hash of
    the text that tells rows repeating a doc_id apart. A NULL text is empty and holds no spans.
    Rows with a NULL doc_id get their base spans only. Other columns are ignored.
    """
    text = whole_text()
    matched = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"), personal_data(text).alias("found"))
    # Only texts that hold a value are needed again. Words are those outside the values, which a blank parts from their neighbours.
    outside = rewritten(F.col("text"), ordered(_base_spans(F.col("found"))), dict.fromkeys(KINDS, " "))
    found = saved(
        matched.select("doc_id", "text_key", "found", *(F.when(F.size("found") > 0, x).alias(name) for x, name in ((_words(outside), "words"), (F.col("text"), "text")))),
        "privacy-found",
    )
    terms = revealing_words(documents, found, generalise_from, remove_from)
    base = _base_spans(F.col("found"))
    apart = F.filter(
        F.coalesce("terms", F.array().cast(f"array<struct<{TERM_TYPE}>>")),
        lambda w: ~F.exists("found", lambda m: (w["start"] < m["end"]) & (m["start"] < w["end"])),
    )
    return found.join(terms, ["doc_id", "text_key"], "left").select(
        "doc_id", "text_key", ordered(base).alias("base"), ordered(F.concat(base, apart)).alias("spans")
    )


def rewritten(text: Column, spans: Column, terms: dict[str, str] = GENERAL_TERMS) -> Column:
    """``text`` with its ordered ``spans`` replaced by the general ``terms`` of their kinds or removed.

    Overlapping spans are replaced as one, under the name of the first.
    """

    def merge(state: Column, s: Column) -> Column:
        last = F.element_at(state, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["put"].alias("put"))
        general = F.create_map(*(F.lit(x) for pair in terms.items() for x in pair))
        put = F.when(s["remove"], "").otherwise(F.element_at(general, s["kind"]))
        fresh = F.struct(s["start"].alias("start"), s["end"].alias("end"), put.alias("put"))
        return F.when((F.size(state) > 0) & (s["start"] < F.try_element_at(state, F.lit(-1))["end"]), F.concat(F.slice(state, 1, F.greatest(F.size(state) - 1, F.lit(0))), F.array(joined))).otherwise(
            F.concat(state, F.array(fresh))
        )

    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        count = F.greatest(F.ceil(end / BLOCK).cast("int") - first, F.lit(0))
        cut = F.transform(
            F.slice(blocks, first + 1, count),
            lambda block, i: let(
                F.greatest(start - (first + i) * BLOCK, F.lit(0)),
                lambda skip: F.substring(block, skip + 1, F.least(end - (first + i) * BLOCK, F.lit(BLOCK)) - skip),
            ),
        )
        return F.when(end > start, F.array_join(cut, "")).otherwise("")

    def assembled(merged: Column, blocks: Column) -> Column:
        pieces = F.transform(
            merged,
            lambda s, i: F.concat(piece(blocks, F.when(i > 0, F.try_element_at(merged, i)["end"]).otherwise(0), s["start"]), s["put"]),
        )
        return F.concat(F.array_join(pieces, ""), piece(blocks, F.element_at(merged, -1)["end"], F.length(text)))

    none = F.array().cast("array<struct<start:int,end:int,put:string>>")
    return F.when(F.size(spans) == 0, text).otherwise(
        let(
            F.aggregate(spans, none, merge),
            lambda merged: let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), lambda blocks: assembled(merged, blocks)),
        )
    )


def sanitised(documents: DataFrame, **thresholds: float) -> DataFrame:
    """``documents`` with personal data and revealing words replaced in ``text``; all else is kept.

    NULL texts stay NULL, and rows with a NULL doc_id lose their personal data like others.
    """
    spans = private_spans(documents, **thresholds).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans")
    ).dropDuplicates(["_id", "_key"])
    joined = documents.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(whole_text()) == F.col("_key")), "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(rewritten(F.col("text"), F.col("_spans")))
    return joined.select(*(text.alias("text") if name == "text" else F.col(f"`{name}`") for name in documents.columns))
