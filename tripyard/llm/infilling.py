"""Turns documents into fill-in-the-middle examples.

A text is cut twice between its units, a unit being a word of letters A-Z or any other single
character, and its parts are put in an order that asks a model to write the middle last.

Finding a cut means counting units. Texts of a corpus share much of their content, so it is
counted by chunk: a rolling hash cuts texts where their content says so, and equal passages fall into equal
chunks wherever they stand. A cache, looked up by the chunk's content itself, keeps each chunk's summary: its
number of units, and whether it begins or ends within a word. Summed over a text they tell which
chunk holds a cut, and only that chunk is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import carried, whole_text

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
LETTER = re.compile("[A-Za-z]")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters the rolling hash sees at once.
HASHED_CHARS = 16
#: A chunk ends where the hash is 0 modulo this, and after LONGEST_CHUNK characters at the latest.
CHUNK_CHARS = 1024
LONGEST_CHUNK = 8192
CACHED_CHUNKS = 4096
#: Shares of a hundred documents: those that stay plain, and of the others those with the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


class Summary(NamedTuple):
    units: int
    begins_in_word: bool
    ends_in_word: bool


@lru_cache(CACHED_CHUNKS)
def summary(chunk: str) -> Summary:
    """What counting needs to know of a chunk; equal content is counted once while it stays in the cache."""
    return Summary(len(UNIT.findall(chunk)), bool(LETTER.match(chunk)), bool(LETTER.match(chunk[-1])))


def chunks(text: str) -> Iterator[str]:
    """The text cut where the hash of the last ``HASHED_CHARS`` characters says so."""
    hashes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4") * np.uint32(0x9E3779B1)
    covered = 1
    while covered < HASHED_CHARS:
        hashes = hashes[:-covered] * np.uint32(0x85EBCA6B) + hashes[covered:]
        hashes ^= hashes >> np.uint32(15)
        covered *= 2
    start = 0
    for end in [*(np.flatnonzero(hashes % np.uint32(CHUNK_CHARS) == 0) + HASHED_CHARS).tolist(), len(text)]:
        for at in range(start, end, LONGEST_CHUNK):
            yield text[at : min(at + LONGEST_CHUNK, end)]
        start = end


class UnitIndex:
    """Places of a text's units, from the summaries of its chunks."""

    def __init__(self, text: str):
        self.chunks = list(chunks(text))
        #: Units and characters before each chunk; a word running on into a chunk counts where it began.
        self.units, self.chars, self.joined = [0], [0], []
        in_word = False
        for chunk in self.chunks:
            found = summary(chunk)
            self.joined.append(in_word and found.begins_in_word)
            self.units.append(self.units[-1] + found.units - self.joined[-1])
            self.chars.append(self.chars[-1] + len(chunk))
            in_word = found.ends_in_word

    def __len__(self) -> int:
        return self.units[-1]

    def chars_before(self, unit: int) -> int:
        """Where the unit of this number (from 0) begins; the text's length if there is none."""
        if unit >= len(self):
            return self.chars[-1]
        at = int(np.searchsorted(self.units, unit, side="right")) - 1
        begun = islice(UNIT.finditer(self.chunks[at]), unit - self.units[at] + self.joined[at], None)
        return self.chars[at] + next(begun).start()


def _cuts(text: Column, one: Column, other: Column) -> Column:
    """The number of units, and the characters before the lower and the higher of the two drawn cuts."""

    @F.pandas_udf("units long, first long, second long")
    def cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *draws in zip(texts, one.tolist(), other.tolist()):
            index = UnitIndex(text)
            rows.append((len(index), *(index.chars_before(cut) for cut in sorted(draw % (len(index) + 1) for draw in draws))))
        return pd.DataFrame(rows, columns=["units", "first", "second"])

    return cuts(text, one, other)


def infilled(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The documents with ``_infill``: the number of units, the form, the prefix's and middle's characters, and the new text.

    Forms: ``psm`` has the prefix, the suffix, then the middle, each behind its mark; ``spm`` has the suffix first;
    ``plain`` is the text as it was. Empty texts and texts that hold a mark themselves stay plain. Cuts and forms
    are drawn from a hash of ``seed`` and doc_id, so rows repeating a doc_id draw alike, and a NULL doc_id
    draws as an empty one. A NULL text is empty. Other columns stay.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = whole_text()
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | marked | (draws[2] % 100 >= 100 - PLAIN_PERCENT), "plain")
        .when(draws[3] % 100 < SUFFIX_FIRST_PERCENT, "spm")
        .otherwise("psm")
    )
    first, second = F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    whole = (
        F.when(F.col("_form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("_form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text)
    )
    cut = F.col("_form") != "plain"
    rows = documents.select(F.struct(*carried(documents, "_infill")).alias("_row"), text.alias("text"), form.alias("_form"), _cuts(text, *draws[:2]).alias("_cut"))
    return rows.select(
        "_row.*",
        F.struct(
            F.col("_cut.units").alias("units"),
            F.col("_form").alias("form"),
            F.when(cut, first.cast("long")).alias("prefix_chars"),
            F.when(cut, (second - first).cast("long")).alias("middle_chars"),
            whole.alias("text"),
        ).alias("_infill"),
    )


def restored(text: Column, form: Column) -> Column:
    """The text that ``infilled`` made ``text`` of: its parts back in their first order."""
    part = F.split(text, "<[PSM]>", -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(text)
