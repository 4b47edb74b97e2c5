"""Removes passages that occur more than once in a corpus, found through suffix order.

A passage is any run of ``min_bytes`` bytes, called a window below. The work is split so that equal
windows always meet, without moving every suffix of the corpus:

1. Every window is named by its anchor, the short byte sequence within it whose hash is smallest. Equal windows
   have equal anchors at equal places. Consecutive windows of one anchor form a segment.
2. Only segments whose anchor occurs again can hold a repeated window. Equal segments are told by
   their hash, and one of each goes on, with the number of its copies.
3. Tasks put the windows of each anchor's segments in suffix order. The nearest smaller positions before and after
   a window in that order hold its longest previous factor: the longest match that starts earlier in the corpus.
   Where it covers the window, the window is a later copy, and the match it came from is the first one.
4. An anchor with more differing segments than one task should hold is dealt out by more of the text around it: by
   what some neighbouring windows have in common, and, only where texts differ beyond that, by single windows.

"Earlier" means a smaller doc_id, then a smaller hash of doc_id and text, then a smaller offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import carried, saved, whole_text

#: Window starts handled at once in a long text.
BLOCK = 1 << 20
#: Bytes of differing segments of one anchor that a suffix array takes; beyond it, windows are dealt out singly.
ANCHOR_BYTES = 1 << 18
#: Bytes of whole anchors gathered for one suffix array.
ARRAY_BYTES = 1 << 20
#: A position and two ranks share one 64-bit sort key.
RANK_BITS = 21
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
SEGMENTS = "_id long, _hash long, start long, windows int, anchor_at int, anchor long, segment long"
SPANS = "array<struct<from:long,to:long>>"
MATCHED = {
    "anchor": "long",
    "segment": "long",
    "copies": "long",
    "_id": "long",
    "_hash": "long",
    "start": "long",
    "later": SPANS,
    "copied": SPANS,
    "parts": "array<struct<common:struct<high:long,low:long>,whole:long,from:long,windows:array<struct<high:long,low:long>>>>",
}


def anchor_length(min_bytes: int) -> int:
    return 1 << max(0, (min_bytes // 4).bit_length() - 1)


def anchors(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Segments of a text of at least ``min_bytes``: first window, window after the last, anchor's place and hash."""
    length = anchor_length(min_bytes)
    hashes = (data.astype(np.uint64) + np.uint64(1)) * MIX[0]
    covered = 1
    while covered < length:
        hashes = hashes[:-covered] * MIX[1] + hashes[covered:]
        hashes ^= hashes >> np.uint64(31)
        covered *= 2
    # The position in the low bits makes the minimum say where it lies, the first of equal ones.
    low = np.uint64((1 << 24) - 1)
    smallest = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    span, covered = min_bytes - length + 1, 1
    while covered * 2 <= span:
        smallest = np.minimum(smallest[:-covered], smallest[covered:])
        covered *= 2
    windows = len(data) - min_bytes + 1
    smallest = np.minimum(smallest[:windows], smallest[span - covered : span - covered + windows])
    places = (smallest & low).astype(np.int64)
    first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    return first, np.r_[first[1:], windows], places[first], hashes[places[first]].view(np.int64)


def _segments_of(text: bytes, min_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    for block in range(0, len(text) - min_bytes + 1, BLOCK):
        part = text[block : block + BLOCK + min_bytes - 1]
        first, after, place, anchor = anchors(np.frombuffer(part, dtype=np.uint8), min_bytes)
        hashes = [xxhash.xxh3_64_intdigest(part[i:j]) for i, j in zip(first.tolist(), (after + min_bytes - 1).tolist())]
        yield first + block, after - first, place - first, anchor, np.array(hashes, dtype=np.uint64).view(np.int64)


def longest_previous_factors(data: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ascending starts, the longest match from an earlier start: its length, and which start it is.

    ``data`` holds symbols from 0 to 256; every start has ``least`` of them left. Shorter matches count as none (length 0,
    start -1). Suffixes are ordered by twice the greatest power of two up to ``least``, and no length exceeds that.
    """
    bits, low = np.uint64(RANK_BITS), np.uint64((1 << RANK_BITS) - 1)
    size, beyond = len(data), np.zeros(3 * least, np.uint64)
    symbols = np.append(data.astype(np.uint64) + np.uint64(1), beyond)
    ranks, reach = {1: symbols}, 1
    while reach * 2 <= least:
        rank = ranks[reach]
        if reach == 1:
            joined = rank[:size] * np.uint64(258) + rank[1 : size + 1]
        else:
            keys = np.sort((rank[:size] << bits | rank[reach : reach + size]) << bits | np.arange(size, dtype=np.uint64))
            pairs = keys >> bits
            joined = np.empty(size, np.uint64)
            joined[(keys & low).astype(np.int64)] = np.cumsum(np.r_[True, pairs[1:] != pairs[:-1]])
        reach *= 2
        ranks[reach] = np.append(joined, beyond)
    rank = ranks[reach]
    keys = np.sort((rank[starts] << bits | rank[starts + reach]) << bits | np.arange(len(starts), dtype=np.uint64))
    order = (keys & low).astype(np.int64)
    common = np.zeros(len(order), dtype=np.int64)
    before, after, same = starts[order[:-1]], starts[order[1:]], common[1:]
    for step in (reach, *(reach >> k for k in range(reach.bit_length()))):
        same += step * (ranks[step][before + same] == ranks[step][after + same])
    np.minimum(common, 2 * reach, out=common)
    common[common < least] = 0
    length, source = np.zeros(len(order), np.int64), np.full(len(order), -1, dtype=np.int64)
    for suffixes, shared in ((order, common), (order[::-1], np.r_[common[:1] * 0, common[:0:-1]])):
        earlier, match = _nearest_smaller(suffixes, shared)
        better = match > length[suffixes]
        length[suffixes[better]], source[suffixes[better]] = match[better], earlier[better]
    return length, source


def _nearest_smaller(order: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest smaller value before each place of ``order``, and the least of ``common`` on the way there.

    ``common[i]`` is what places i - 1 and i share; a 0 ends the way. All places jump at once, each
    over what the place it stands on has already passed.
    """
    at, match = np.arange(len(order)) - 1, common.copy()
    moving = np.flatnonzero(match)
    while len(moving := moving[(match[moving] > 0) & (order[at[moving]] > order[moving])]):
        over = at[moving]
        match[moving] = np.minimum(match[moving], match[over])
        at[moving] = at[over]
    return order[at], match


def _spans(marked: np.ndarray, owner: np.ndarray, first: np.ndarray) -> dict[int, list[dict]]:
    """Runs of marked windows by owning segment, counted from the segment's first window."""
    edge = np.r_[True, owner[1:] != owner[:-1]]
    begins = np.flatnonzero(marked & (edge | ~np.r_[False, marked[:-1]]))
    ends = np.flatnonzero(marked & np.r_[edge[1:] | ~marked[1:], True]) + 1
    spans: dict[int, list[dict]] = {}
    for segment, begin, end in zip(owner[begins].tolist(), begins.tolist(), ends.tolist()):
        spans.setdefault(segment, []).append({"from": begin - int(first[segment]), "to": end - int(first[segment])})
    return spans


def _matched(rows: pd.DataFrame, min_bytes: int) -> pd.DataFrame:
    """The later copies and the copied windows among the segments of whole anchors."""
    data = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8).astype(np.uint16) + np.uint16(1)
    sizes = rows["bytes"].str.len().to_numpy()
    data = np.insert(data, np.cumsum(sizes), 0)
    counts = sizes - min_bytes + 1
    owner = np.repeat(np.arange(len(rows)), counts)
    first = np.cumsum(counts) - counts
    starts = np.arange(len(owner)) - first[owner] + (np.cumsum(sizes + 1) - sizes - 1)[owner]
    length, source = longest_previous_factors(data, starts, min_bytes)
    copied = np.zeros(len(starts), dtype=bool)
    copied[source[length > 0]] = True
    found = rows.drop(columns="bytes")
    for name, marked in (("later", length > 0), ("copied", copied)):
        spans = _spans(marked, owner, first)
        found[name] = [spans.get(i, []) for i in range(len(rows))]
    found["parts"] = None
    return found[(found["copies"] > 1) | (found["later"].str.len() > 0) | (found["copied"].str.len() > 0)]


def _hash_128(data: bytes, seed: int = 0) -> dict:
    digest = xxhash.xxh3_128_digest(data, seed)
    return {"high": int.from_bytes(digest[:8], "big", signed=True), "low": int.from_bytes(digest[8:], "big", signed=True)}


def _parts(data: bytes, anchor_at: int, min_bytes: int) -> list[dict]:
    """A segment's windows in parts, by their distance to the anchor: equal windows fall into the same part.

    ``common`` names the bytes that all windows at the part's distances share, ``whole`` all bytes of the part.
    """
    width = isqrt(min_bytes - anchor_length(min_bytes)) + 1
    parts, start, windows = [], 0, len(data) - min_bytes + 1
    while start < windows:
        part = (anchor_at - start) // width
        after = min(windows, anchor_at - part * width + 1)
        common = data[anchor_at - part * width : anchor_at - (part + 1) * width + 1 + min_bytes]
        parts.append({
            "common": _hash_128(common, part),
            "whole": xxhash.xxh3_64_intdigest(data[start : after + min_bytes - 1], anchor_at - start) - (1 << 63),
            "from": start,
            "windows": [_hash_128(data[i : i + min_bytes]) for i in range(start, after)],
        })
        start = after
    return parts


def _dealt_parts(rows: pd.DataFrame, min_bytes: int) -> pd.DataFrame:
    parts = [_parts(data, at, min_bytes) for data, at in zip(rows["bytes"], rows["anchor_at"].tolist())]
    return rows.assign(later=None, copied=None, parts=parts)


def _matches(batches: Iterator[pd.DataFrame], min_bytes: int) -> Iterator[pd.DataFrame]:
    """Match segments that arrive in order of their anchors, some whole anchors at a time."""
    columns = list(MATCHED)
    held: list[pd.DataFrame] = []
    size, last_place = 0, None
    for batch in batches:
        # Rows repeating doc_id and text bring the same segments again, right behind each other.
        places = batch[["anchor", "_id", "_hash", "start"]]
        repeated = places.duplicated() | (places == last_place).all(axis=1) if last_place is not None else places.duplicated()
        last_place = places.iloc[-1]
        batch = batch[~repeated]
        spread = batch["spread"] > 0
        if spread.any():
            yield _dealt_parts(batch[spread], min_bytes)[columns]
            batch = batch[~spread]
        # An anchor's segments take ANCHOR_BYTES at most, so cutting at every such size keeps arrays in bounds.
        filled = (batch["bytes"].str.len().cumsum() // ANCHOR_BYTES).to_numpy()
        for _, part in batch.groupby(filled):
            last = part["anchor"] == part["anchor"].iat[-1]
            held.append(part[~last])
            size += int(part["bytes"].str.len().sum())
            if size >= ARRAY_BYTES and not last.all():
                yield from _whole(held, min_bytes, columns)
                held, size = [], int(part.loc[last, "bytes"].str.len().sum())
            held.append(part[last])
    yield from _whole(held, min_bytes, columns)


def _whole(held: list[pd.DataFrame], min_bytes: int, columns: list[str]) -> Iterator[pd.DataFrame]:
    rows = pd.concat(held, ignore_index=True) if held else pd.DataFrame()
    if len(rows):
        yield _matched(rows, min_bytes)[columns]


def _segments(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Every segment of every text: where it starts, how many windows it has, its anchor and its own hash."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in SEGMENTS.split(", ")]
        for batch in batches:
            parts, owners = [], []
            for row, text in enumerate(batch["text"]):
                for part in _segments_of(text.encode(), min_bytes):
                    parts.append(part)
                    owners.append(np.full(len(part[0]), row))
            if parts:
                owner = np.concatenate(owners)
                found = [batch["_id"].to_numpy()[owner], batch["_hash"].to_numpy()[owner], *map(np.concatenate, zip(*parts))]
                yield pd.DataFrame(dict(zip(columns, found)))

    return documents.where(F.octet_length("text") >= min_bytes).mapInPandas(cut, SEGMENTS)


def _repeated_segments(documents: DataFrame, min_bytes: int) -> DataFrame:
    """The segments whose anchor occurs elsewhere too."""
    segments = _segments(documents, min_bytes)
    # Saved, so that the join deals out an anchor of many segments by its measured size.
    again = saved(segments.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeat-anchors")
    return saved(segments.join(again, "anchor"), "repeat-segments")


def _matched_segments(documents: DataFrame, segments: DataFrame, min_bytes: int) -> DataFrame:
    """One of each group of equal segments, with the windows that recur in other segments."""
    place = F.struct("_id", "_hash", "start")
    distinct = saved(
        segments.groupBy("anchor", "segment", "windows", "anchor_at").agg(F.count("*").alias("copies"), F.min(place).alias("place")), "repeat-distinct"
    )
    crowded = distinct.groupBy("anchor").agg(F.sum(F.col("windows") + min_bytes).alias("bytes")).where(F.col("bytes") > ANCHOR_BYTES)
    wanted = (
        distinct.join(crowded.select("anchor", F.lit(True).alias("crowded")), "anchor", "left")
        .groupBy("place._id", "place._hash")
        .agg(F.collect_list(F.struct("place.start", "windows", "anchor_at", "anchor", "segment", "copies", "crowded")).alias("wanted"))
    )
    cut = F.expr(f"substring(cast(text as binary), cast(wanted.start + 1 as int), wanted.windows + {min_bytes - 1})")
    texts = (
        documents.join(wanted.hint("shuffle_hash"), ["_id", "_hash"])
        .select("_id", "_hash", "text", F.explode("wanted").alias("wanted"))
        .select("_id", "_hash", "wanted.*", cut.alias("bytes"))
        .withColumn("spread", F.when(F.col("crowded"), F.pmod("segment", F.lit(1 << 20)) + 1).otherwise(0))
        .drop("crowded", "windows")
    )
    dealt = texts.repartition("anchor", "spread").sortWithinPartitions("anchor", "_id", "_hash", "start")
    schema = ", ".join(f"{name} {kind}" for name, kind in MATCHED.items())
    return saved(dealt.mapInPandas(lambda batches: _matches(batches, min_bytes), schema), "repeat-matches")


def _crowded_matches(matched: DataFrame) -> DataFrame:
    """Later and copied windows of segments that were dealt out in parts.

    Equal parts are told by their hash and the first of them goes on alone, so windows are compared one by one only
    where parts with common bytes differ, and once for each differing content.
    """
    segments = matched.where("parts is not null").dropDuplicates(["anchor", "segment"])
    place = F.struct("_id", "_hash", (F.col("start") + F.col("part.from")).alias("start"))
    parts = segments.select("anchor", "segment", "_id", "_hash", "start", F.explode("parts").alias("part")).select(
        "part.common", "part.whole", F.struct(place.alias("place"), "anchor", "segment", "part.from", "part.windows").alias("at")
    )
    contents = parts.groupBy("common", "whole").agg(F.count("*").alias("copies"), F.min("at").alias("at"))
    shared = contents.groupBy("common").agg(F.count("*").alias("kinds"), F.sum("copies").alias("n")).where("n > 1").drop("n")
    firsts = saved(contents.join(shared, "common"), "repeat-parts")

    first_place = firsts.where("copies > 1").select("common", "whole", F.col("at.place").alias("first"))
    copies = parts.join(first_place, ["common", "whole"]).where("at.place > first").select("at.*", "first")
    alone = firsts.where("kinds = 1").select("at.*", F.col("at.place").alias("first"))
    alike = copies.unionByName(alone).select("anchor", "segment", "place", "first", "from", F.size("windows").alias("size"))

    windows = firsts.where("kinds > 1").select("copies", "at.*").select("*", F.posexplode("windows").alias("nth", "window")).select(
        "anchor",
        "segment",
        "window",
        "copies",
        F.struct("place._id", "place._hash", (F.col("place.start") + F.col("nth")).alias("start")).alias("place"),
        (F.col("from") + F.col("nth")).alias("from"),
    )
    again = windows.groupBy("window").agg(F.sum("copies").alias("n"), F.min("place").alias("first")).where("n > 1").drop("n")
    found = alike.unionByName(windows.join(again, "window").drop("window", "copies").withColumn("size", F.lit(1)))
    span, later = F.struct("from", (F.col("from") + F.col("size")).alias("to")), F.col("first") < F.col("place")
    return found.groupBy("anchor", "segment").agg(
        F.collect_list(F.when(later, span)).alias("later"), F.collect_list(F.when(~later, span)).alias("copied")
    )


def _repeated_spans(documents: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """(_id, _hash, spans): the windows to remove from each text that has any."""
    segments = _repeated_segments(documents, min_bytes)
    matched = _matched_segments(documents, segments, min_bytes)
    crowded = _crowded_matches(matched).withColumnsRenamed({"later": "more_later", "copied": "more_copied"})
    none = F.array().cast(SPANS)
    found = matched.join(crowded, ["anchor", "segment"], "left").select(
        "anchor",
        "segment",
        "copies",
        F.struct("_id", "_hash", "start").alias("first"),
        F.coalesce("more_later", "later", none).alias("later"),
        F.coalesce("more_copied", "copied", none).alias("copied"),
    )
    # Saved, so that the join below splits a segment that very many texts share.
    verdicts = saved(found, "repeat-verdicts")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("windows").cast("long").alias("to")))
    if keep_first:
        windows = F.when(F.struct("_id", "_hash", "start") == F.col("first"), F.col("later")).otherwise(whole)
    else:
        windows = F.when(F.col("copies") > 1, whole).otherwise(F.concat("later", "copied"))
    return (
        segments.join(verdicts, ["anchor", "segment"])
        .select("_id", "_hash", "start", F.explode(windows).alias("span"))
        .groupBy("_id", "_hash")
        .agg(F.collect_list(F.col("start") + F.col("span.from")).alias("begins"), F.collect_list(F.col("start") + F.col("span.to")).alias("ends"))
    )


def _remover(min_bytes: int):
    @F.pandas_udf(f"spans {SPANS}, kept binary")
    def removed(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begin, end in zip(texts, begins, ends):
            data, spans = text.encode(), []
            for start, stop in sorted(zip(begin.tolist(), end.tolist())) if begin is not None else ():
                if spans and start <= spans[-1]["to"]:
                    spans[-1]["to"] = max(spans[-1]["to"], stop + min_bytes - 1)
                else:
                    spans.append({"from": start, "to": stop + min_bytes - 1})
            edges = [0, *(edge for span in spans for edge in (span["from"], span["to"])), len(data)]
            rows.append((spans, b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(rows, columns=["spans", "kept"])

    return removed


def without_repeats(documents: DataFrame, min_bytes: int = 200, keep_first: bool = True) -> DataFrame:
    """The documents with ``_repeats``: the byte spans that repeat other text, and the bytes kept without them.

    A byte is removed when it lies in a run of ``min_bytes`` bytes (UTF-8) that also starts earlier in the corpus, the
    same text included; with ``keep_first=False`` the first copy goes too. Runs are judged on the texts as
    given. Spans are maximal, in order, end exclusive. ``kept`` is binary, as a span may cut a character.

    A NULL or short text keeps everything. A NULL doc_id comes first. Rows repeating both doc_id and text are
    copies of each other, and under ``keep_first`` each of them keeps what the first would. Other columns stay.
    """
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_id"), F.xxhash64("doc_id", whole_text()).alias("_hash")]
    spans = _repeated_spans(documents.select(*key, whole_text().alias("text")), min_bytes, keep_first)
    rows = documents.select(*key, F.struct(*carried(documents, "_repeats")).alias("row"))
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    return rows.join(spans.hint("shuffle_hash"), ["_id", "_hash"], "left").select("row.*", _remover(min_bytes)(text, "begins", "ends").alias("_repeats"))
