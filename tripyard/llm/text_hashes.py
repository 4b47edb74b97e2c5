"""Text fingerprints from modular prefix arrays of polynomial hashes.

The prefix array of a text holds, for every position, the hash of all code points before it, modulo two
primes. The difference of two entries is the hash of the span between them, so any two spans, of one
text or of two, are compared in constant time. Binary search over prefix lengths then finds the
longest common extension of two positions.

A text's fingerprint is drawn from the hashes of all its spans of ``SPAN`` code points: the hash range is cut
into slots, and each slot keeps its smallest hash. The share of slots on which two texts agree
estimates how many of their spans they have in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import saved, whole_text

#: Below 2^31, so that products of two residues fit in 64 bits.
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
SPAN = 12
SLOTS = 64
#: Hex digits kept of each slot's hash.
DIGITS = 4
EMPTY = "-" * DIGITS
#: Text that one task compares, and the least number of tasks.
RANGE_BYTES = 64 * 1024 * 1024
QUANTILES = 64


class PrefixHashes:
    """Prefix arrays of one text; spans of other texts under the same bases are comparable."""

    _powers = [np.ones(1, dtype=np.uint64) for _ in PRIMES]

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(points)
        self.prefix = []
        for k, prime in enumerate(PRIMES):
            # Terms stay below 2^31, so sums of up to 2^33 of them fit in 64 bits before the modulo.
            terms = points * self.powers(k, self.size)[: self.size] % np.uint64(prime)
            self.prefix.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(prime)]))

    @classmethod
    def powers(cls, k: int, size: int) -> np.ndarray:
        """The powers of base ``k`` from 0 on, at least ``size``; each doubling takes one product."""
        prime = PRIMES[k]
        while len(cls._powers[k]) < size:
            known = cls._powers[k]
            step = np.uint64(pow(BASES[k], len(known), prime))
            cls._powers[k] = np.concatenate([known, known * step % np.uint64(prime)])
        return cls._powers[k]

    def span(self, start: int, length: int, k: int) -> int:
        """Span hash times base^start: comparable to another span once both are shifted alike."""
        return (int(self.prefix[k][start + length]) - int(self.prefix[k][start])) % PRIMES[k]

    def equal(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether two spans of this length are equal."""
        return all(
            self.span(start, length, k) * pow(BASES[k], other_start, prime) % prime
            == other.span(other_start, length, k) * pow(BASES[k], start, prime) % prime
            for k, prime in enumerate(PRIMES)
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from the two positions on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.equal(start, other, other_start, middle) else (low, middle - 1)
        return low

    def span_hashes(self, length: int) -> np.ndarray:
        """The hashes of all spans of this length, freed of their positions."""
        count = self.size - length + 1
        mixed = np.zeros(count, dtype=np.uint64)
        for k, prime in enumerate(PRIMES):
            p = np.uint64(prime)
            difference = (self.prefix[k][length:] + p - self.prefix[k][:count]) % p
            # Multiplying by base^(last - start) gives every span the factor base^last.
            shifted = difference * self.powers(k, self.size)[:count][::-1] % p
            unshift = np.uint64(pow(pow(BASES[k], count - 1, prime), -1, prime))
            mixed = mixed << np.uint64(32) | shifted * unshift % p
        return mixed


def fingerprint(text: PrefixHashes) -> str:
    """``SLOTS`` groups of hex digits; texts shorter than ``SPAN`` are one span, empty ones have none."""
    smallest = np.full(SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    if text.size:
        values = text.span_hashes(min(SPAN, text.size))
        # A multiplicative scramble spreads the polynomial hashes evenly over 64 bits.
        values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        values ^= values >> np.uint64(32)
        np.minimum.at(smallest, (values % np.uint64(SLOTS)).astype(np.int64), values >> np.uint64(6))
    free = np.iinfo(np.uint64).max
    return "".join(EMPTY if value == free else f"{int(value) % 16**DIGITS:0{DIGITS}x}" for value in smallest)


def likeness(a: str, b: str) -> float:
    """The estimated share of two texts' spans that they have in common, from 0 to 1.

    Slots that neither text fills say nothing. Equal fingerprints, also two empty ones, give 1.
    """
    if a == b:
        return 1.0
    slots = [(a[i : i + DIGITS], b[i : i + DIGITS]) for i in range(0, len(a), DIGITS)]
    filled = [x == y for x, y in slots if x != EMPTY or y != EMPTY]
    overlap = sum(filled) / len(filled)
    return 2 * overlap / (1 + overlap)


def next_to(documents: DataFrame, range_bytes: int) -> DataFrame:
    """The documents (doc_id, text) dealt to tasks by range of doc_id, each range with its successor.

    The ranges grow in number with the texts, for about ``range_bytes`` in each: quantiles cut the ids into
    ``QUANTILES`` parts, and each part is cut evenly. Every range also receives the first document of the next one,
    and the last range that of the first, marked ``borrowed``. So each task sees all its neighbours and texts move once.
    """
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    size = ids.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cuts = math.ceil(size / range_bytes / QUANTILES) or 1
    bounds = sorted(set(ids.approxQuantile("doc_id", [i / QUANTILES for i in range(QUANTILES + 1)], 0.2 / QUANTILES)))
    bounds = bounds if len(bounds) > 1 else [0.0, 1.0]
    parts = len(bounds) - 1
    part = F.aggregate(F.array(*map(F.lit, bounds)), F.lit(-1), lambda n, bound: n + (F.col("doc_id") >= bound).cast("int"))
    lowest = F.array(*map(F.lit, bounds[:-1]))
    width = F.array(*(F.lit(high - low) for low, high in zip(bounds, bounds[1:])))

    def numbered(part: Column) -> Column:
        along = F.floor((F.col("doc_id") - F.get(lowest, part)) / F.get(width, part) * cuts)
        return part * cuts + F.greatest(F.least(along, F.lit(cuts - 1)), F.lit(0)).cast("int")

    # A NULL id is in the first range.
    within = F.greatest(F.least(part, F.lit(parts - 1)), F.lit(0))
    number = F.when(F.col("doc_id").isNull(), 0).otherwise(F.element_at(F.transform(F.array(within), numbered), 1))
    dealt = ids.withColumn("range", number).withColumn("borrowed", F.lit(False))
    heads = saved(dealt.groupBy("range").agg(F.min_by(F.struct("doc_id", "text"), F.struct(F.col("doc_id").isNotNull(), "doc_id", F.xxhash64("text"))).alias("head")), "text-heads")
    # One number per range; the texts stay out of the window.
    in_order = Window.orderBy("range")
    last = F.max("range").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = heads.select("range", F.coalesce(F.lag("range").over(in_order), last).alias("to"))
    lent = heads.join(before, "range").select("head.doc_id", "head.text", F.col("to").alias("range"), F.lit(True).alias("borrowed"))
    return (
        dealt.unionByName(lent)
        .repartitionById(parts * cuts, "range")
        .sortWithinPartitions("borrowed", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    )


EDITED_SCHEMA = (
    "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, shared_start long"
)


def edited_copies(documents: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Each text against a copy whose second half comes from the next document (by doc_id).

    Returns the edited text, both fingerprints, their likeness, the likeness to the next document
    and ``shared_start``, the longest common extension of the text and its edited copy. The last
    document is followed by the first. A NULL text is empty, a NULL doc_id comes first, and rows
    repeating a doc_id follow each other in the order of a hash of their text.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in EDITED_SCHEMA.split(", ")]
        last = None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = PrefixHashes(text)
                now = (None if pd.isna(doc_id) else int(doc_id), text, hashes, fingerprint(hashes))
                if last:
                    rows.append(_edited(last, now))
                last = now
            yield pd.DataFrame(rows, columns=columns)

    return next_to(documents, range_bytes).select("doc_id", "text").mapInPandas(compare, EDITED_SCHEMA)


def _edited(document: tuple, following: tuple) -> tuple:
    doc_id, text, hashes, own = document
    half = len(text) // 2
    edited_text = text[: len(text) - half] + following[1][:half]
    edited_hashes = PrefixHashes(edited_text)
    edited = fingerprint(edited_hashes)
    shared = hashes.common_extension(0, edited_hashes, 0)
    return doc_id, len(text), edited_text, own, edited, likeness(own, edited), likeness(own, following[3]), shared
