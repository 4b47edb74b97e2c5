"""Temperature mixing of document sources, with Spark SQL functions alone.

Sources are weighted by their token share raised to an exponent between 0 (all alike) and 1 (as
they come). The exponent is found by bisection: the one nearest 1 that reaches a target entropy,
raised if need be until no source is repeated more than ``max_repetition`` times as often as the
largest one. The largest source is passed over once and the others as often as their weight asks,
so every document stays in the mixture.

The mixture is a series of blocks, each with every source's budget of tokens. Each pass over a source
permutes its documents anew by hash and deals them over the blocks by an exact running total of tokens, so a
source misses its budget in a block by one document at most. The total is kept per range of hashes, with
more ranges the more documents a source has: each range adds up its own, starting from the sum of those before it.
Only ids and token counts are sorted for this. Texts meet the hashes at which each block begins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import carried, saved, whole_text

WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose tokens one task adds up in order.
RANGE_DOCUMENTS = 5_000
#: Exponents tried at once; each round narrows the interval this many times.
BRANCHES = 16
ROUNDS = 5


def token_count(text: Column) -> Column:
    """Words parted by ASCII white space, at least 1, so that an empty text takes a place too."""
    return F.greatest(F.regexp_count(text, F.lit(WORD)), F.lit(1)).cast("long")


def _source_key(source: Column) -> Column:
    """The source as text, with NULL as a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _draw(doc_id: Column, turn: Column, key: Column) -> Column:
    """An even number in [0, 1) that orders a document within one pass."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, turn, key), 11) / float(1 << 53)


def _measured(documents: DataFrame) -> DataFrame:
    """(key, doc_id, text_key, tokens) of every document."""
    return documents.select(
        _source_key(F.col("source")).alias("key"), "doc_id", F.xxhash64(whole_text()).alias("text_key"), token_count(whole_text()).alias("tokens")
    )


def _sizes(measured: DataFrame) -> DataFrame:
    return measured.groupBy("key").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))


def source_sizes(documents: DataFrame) -> DataFrame:
    """(key, tokens, documents) of every source."""
    return _sizes(_measured(documents))


def _drawn(rows: DataFrame, doc_id: str, text_key: str, plan: DataFrame) -> DataFrame:
    """Rows of (_key, ...) once per pass over their source, with ``_turn``, ``_draw`` and the range of hashes it falls into."""
    draws = F.transform(F.sequence(F.lit(0), F.ceil(F.col("_plan.turns")).cast("int") - 1), lambda i: _draw(F.col(doc_id), i, F.col(text_key)))
    return (
        rows.join(plan, "_key")
        .select("*", F.posexplode(draws).alias("_turn", "_draw"))
        .withColumn("_range", F.floor(F.col("_draw") * F.col("_plan.ranges")).cast("long"))
    )


def block_starts(measured: DataFrame, plan: DataFrame, blocks: int) -> DataFrame:
    """(_key, _turn, _range, starts): the draws at which blocks begin within each range, with the blocks' numbers."""
    place = ["_key", "_turn", "_range"]
    drawn = _drawn(measured.withColumnRenamed("key", "_key"), "doc_id", "text_key", plan)
    sums = drawn.groupBy(*place).agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("_key", "_turn").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*place, F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    # Equal draws belong to repeated rows, which are placed alike.
    within = Window.partitionBy(*place).orderBy("_draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy(*place, "_draw")
    before = F.sum("tokens").over(within) - F.sum("tokens").over(same)
    passed = F.col("_turn") * F.col("_plan.tokens") + F.col("offset") + F.col("before")
    block = F.floor(passed * blocks / (F.col("_plan.turns") * F.col("_plan.tokens"))).cast("long")
    return (
        drawn.withColumn("before", before)
        .join(offsets, place)
        .groupBy(*place, block.alias("block"))
        .agg(F.min("_draw").alias("draw"))
        .groupBy(*place)
        .agg(F.sort_array(F.collect_list(F.struct("draw", "block"))).alias("starts"))
    )


def _bisected(sizes: DataFrame, measure: Callable[[Column], Column], meets: Callable[[float], bool], low_meets: bool) -> float:
    """The exponent in [0, 1] where a measure of the mixture begins or ends to meet its target.

    ``measure`` aggregates over the sources for the exponents in column ``x``. With ``low_meets``
    the answer is the greatest exponent that meets the target, else the smallest.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / BRANCHES
        tried = sizes.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(BRANCHES)))).withColumn("x", F.lit(low) + F.col("i") * step)
        met = {r.i: meets(r.m) for r in tried.groupBy("i", "x").agg(measure(F.col("x")).alias("m")).collect()}
        if low_meets:
            at = max((i for i, ok in met.items() if ok), default=0)
            low, high = low + at * step, min(low + (at + 1) * step, high)
        else:
            at = min((i for i, ok in met.items() if ok), default=BRANCHES)
            low, high = max(low + (at - 1) * step, low), low + at * step
    return low if low_meets else high


def exponent(sizes: DataFrame, target_entropy: float | None, max_repetition: float | None) -> float:
    """The mixing exponent for sources with these ``tokens``.

    ``target_entropy`` is a share of the greatest possible entropy, that of equal weights.
    """
    found = 1.0 if target_entropy is not None or max_repetition is None else 0.0
    if target_entropy is not None:
        weight = lambda x: F.pow(F.col("tokens").cast("double"), x)
        entropy = lambda x: (
            F.log(F.sum(weight(x))) - F.sum(weight(x) * x * F.log("tokens")) / F.sum(weight(x))
        ) / F.greatest(F.log(F.count("*")), F.lit(1e-9))
        found = _bisected(sizes, entropy, lambda value: value >= target_entropy - 1e-12, low_meets=True)
    if max_repetition is not None:
        repetition = lambda x: F.pow(F.max("tokens") / F.min("tokens"), 1 - F.max(x))
        found = max(found, _bisected(sizes, repetition, lambda value: value <= max_repetition + 1e-9, low_meets=False))
    return found


def mixed(
    documents: DataFrame,
    target_entropy: float | None = None,
    max_repetition: float | None = 2.0,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """``documents`` (doc_id, text, source, ...) repeated to the mixture's weights, with a ``_place``.

    ``_place`` holds turn (the pass over the source, from 0), block, draw (the order within the
    block), tokens and weight (the source's share of the mixture). Every document occurs once or
    more. A NULL source is a source of its own, NULL and empty texts count one token, and rows
    repeating a doc_id and text are placed alike. All other columns stay as
    they are. No documents give no rows.
    """
    measured = saved(_measured(documents), "mixture-documents")
    sizes = saved(_sizes(measured), "mixture-sources")
    largest = sizes.agg(F.max("tokens")).first()[0]
    if largest is None:
        empty = "cast(null as struct<turn:int,block:long,draw:double,tokens:long,weight:double>)"
        return documents.withColumn("_place", F.expr(empty))
    power = exponent(sizes, target_entropy, max_repetition)
    turns = F.pow(F.col("tokens") / F.lit(largest), F.lit(power - 1))
    total = sizes.agg(F.sum(turns * F.col("tokens"))).first()[0]
    weight, ranges = turns * F.col("tokens") / total, F.ceil(F.col("documents") / RANGE_DOCUMENTS)
    plan = sizes.select(F.col("key").alias("_key"), F.struct("tokens", turns.alias("turns"), weight.alias("weight"), ranges.alias("ranges")).alias("_plan"))
    blocks = max(round(total / block_tokens), 1)
    starts = saved(block_starts(measured, plan, blocks), "mixture-blocks")
    rows = documents.select(
        F.struct(*carried(documents, "_place")).alias("_row"),
        _source_key(F.col("source")).alias("_key"),
        F.xxhash64(whole_text()).alias("_text_key"),
        token_count(whole_text()).alias("_tokens"),
    )
    begun = F.filter("starts", lambda start: start["draw"] <= F.col("_draw"))
    place = F.struct(
        F.col("_turn").alias("turn"),
        F.element_at(begun, -1)["block"].alias("block"),
        _draw(F.col("_row.doc_id"), F.col("_turn"), F.lit(1)).alias("draw"),
        F.col("_tokens").alias("tokens"),
        F.col("_plan.weight").alias("weight"),
    )
    placed = _drawn(rows, "_row.doc_id", "_text_key", plan).join(starts, ["_key", "_turn", "_range"]).select("_row", place.alias("_place"))
    return placed.where(F.col("_place.block") < blocks).select("_row.*", "_place")
