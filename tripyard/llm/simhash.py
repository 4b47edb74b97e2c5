"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

A fingerprint sums up a text's word shingles in 64 bits, and similar texts differ in few bits. To
find all pairs within ``max_bits`` without comparing all, the words of a perfect Hamming code over
the first 63 bits (with the last bit free) serve as anchors: every 64-bit word lies within the
covering radius, 1 bit, of one anchor. Two fingerprints within ``max_bits`` have a word halfway,
and that word's anchor lies within the radius plus half the threshold of both. So each fingerprint
is copied to every anchor that close (about 33 for 2 bits), and comparisons stay within an anchor.

Copies of a text share one fingerprint and are compared once. An anchor then holds a bounded number
of fingerprints, as only so many words lie that close to it (under 2,100 for 2 bits), however large
a group of near copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.tables import carried, saved, spread_join

SEED = 42
BITS = 64
#: Shingle hashes summed at a time, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of one text: bit i is set if it is set in over half the shingle hashes.

    A-Z count as lower case, words are parted by ASCII white space and repeated shingles count
    each time. A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(b" ".join(shingle), SEED) for shingle in zip(*(words[i:] for i in range(size)))),
        dtype="<u8",
        count=len(words) - size + 1,
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint column, as a signed 64-bit integer with the same bits."""

    @F.pandas_udf("long")
    def computed(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(value or "", shingle_words) for value in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return computed(text)


@cache
def _flips(bits: int) -> np.ndarray:
    """Every 64-bit word with at most ``bits`` bits set."""
    return np.array(
        [sum(1 << i for i in chosen) for n in range(bits + 1) for chosen in combinations(range(BITS), n)], dtype=np.uint64
    )


def nearest_anchor(words: np.ndarray) -> np.ndarray:
    """The code word within one bit of each word.

    The positions (1 to 63) of the set bits among the first 63, XORed, name the one bit to flip;
    0 means the word is an anchor itself.
    """
    syndrome = np.zeros(words.shape, dtype=np.uint64)
    for k in range(6):
        # Bit k of the syndrome is the parity of the bits whose position has bit k set.
        mask = np.uint64(sum(1 << (position - 1) for position in range(1, BITS) if position >> k & 1))
        syndrome |= (np.bitwise_count(words & mask).astype(np.uint64) & np.uint64(1)) << np.uint64(k)
    flip = np.where(syndrome > 0, np.uint64(1) << (np.maximum(syndrome, 1).astype(np.uint64) - np.uint64(1)), np.uint64(0))
    return words ^ flip


def anchors(words: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """For each word, every anchor it shares with some word within ``max_bits``."""
    near = nearest_anchor(words[:, None] ^ _flips((max_bits + 1) // 2)[None, :])
    return [np.unique(row) for row in near]


def close_links(words: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between the words of one anchor that join all within ``max_bits`` of each other.

    Grows each linked group from its first word, so a group of n words gives n - 1 links
    rather than one for every pair.
    """
    left, links = np.ones(len(words), dtype=bool), []
    for first in range(len(words)):
        if not left[first]:
            continue
        left[first] = False
        reached = [first]
        while reached:
            at = reached.pop()
            near = np.flatnonzero(left & (np.bitwise_count(words ^ words[at]) <= max_bits))
            left[near] = False
            links += [(int(words[at]), int(words[i])) for i in near]
            reached += near.tolist()
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links that connect all distinct ``fingerprint`` values within ``max_bits``."""

    def replicated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                words = batch["fingerprint"].to_numpy(dtype=np.int64)[at : at + 2000].view(np.uint64)
                found = anchors(words, max_bits)
                yield pd.DataFrame(
                    {
                        "anchor": np.concatenate(found).view(np.int64),
                        "fingerprint": np.repeat(words, [len(x) for x in found]).view(np.int64),
                    }
                )

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def compared(groups: pd.Series) -> pd.Series:
        signed = lambda value: value - (1 << BITS) if value >> (BITS - 1) else value
        return pd.Series(
            [[{"a": signed(a), "b": signed(b)} for a, b in close_links(np.array(group, dtype=np.int64).view(np.uint64), max_bits)] for group in groups]
        )

    return (
        fingerprints.select("fingerprint")
        .mapInPandas(replicated, "anchor long, fingerprint long")
        .groupBy("anchor")
        .agg(F.collect_list("fingerprint").alias("near"))
        .where(F.size("near") > 1)
        .select(F.explode(compared("near")).alias("link"))
        .select("link.*")
        .distinct()
    )


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links. NULL and empty texts share
    fingerprint 0 and are linked like any others. Rows repeating a doc_id fall into one
    component if their texts do; a NULL doc_id is never the smallest. Other columns are ignored.
    """
    hashed = saved(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    distinct = saved(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "simhash-distinct")
    linked = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    # Per component of linked fingerprints, the smallest doc_id; unlinked ones only matter if they have copies.
    known = distinct.join(linked, "fingerprint", "left").where("component is not null or copies > 1")
    known = known.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = spread_join(known.select("fingerprint", "component"), smallest, ["component"], F.col("fingerprint"), "inner")
    return spread_join(hashed, members.select("fingerprint", "component_id"), ["fingerprint"], F.col("doc_id")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def deduplicated(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, that of the smallest doc_id.

    Rows repeating a doc_id count as one document: they stay or go together.
    """
    groups = near_duplicates(documents, shingle_words, max_bits)
    surplus = saved(groups.where("doc_id <> component_id").select("doc_id").distinct(), "simhash-surplus")
    return documents.join(surplus, "doc_id", "left_anti").select(carried(documents))
