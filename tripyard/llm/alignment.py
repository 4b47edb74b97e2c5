"""Aligns the tokens of two tokenizers over the same texts.

Both token streams cover the same bytes, so they are merged by where tokens end: the side that is
behind moves on, and where both end together a link joins the two tokens and a cut closes a group. One
NumPy state vector holds such a pair of pointers for every document of a batch, and each step moves all of them.
Long documents take several pointer pairs, each for a stretch of their tokens. Finished ones leave the vector.

Two tokens can only end together where the shorter's bytes end the longer's. The two vocabularies therefore fix
which pairs can ever be linked, fewer than the summed bytes of their tokens, and a table of counts
over all pairs is small enough to keep whole, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripyard.llm.tables import carried, whole_text
from tripyard.llm.tokens import byte_level_ranks, encoder, in_groups, piece_bytes

#: Tokens of one pointer pair's stretch.
STRETCH = 512
#: What follows a token in the text form of groups: another one of its side, the other side, the next group.
MORE, OTHER_SIDE, NEXT_GROUP = ",", "|", ";"
ALIGNED = "struct<n_a:long,n_b:long,groups:string,links:binary>"


def linked(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For every token of A, the token of B that ends with it, or -1.

    Ends are ascending over all documents, whose texts lie one behind the other; ``firsts`` are the first A
    tokens of the documents.
    """
    partner = np.full(len(ends_a), -1, dtype=np.int64)
    starts = np.unique(np.concatenate([firsts, np.arange(0, len(ends_a), STRETCH)]))
    a, a_stop = starts, np.append(starts[1:], len(ends_a))
    b_stop = np.searchsorted(ends_b, ends_a[a_stop - 1], side="right")
    b = np.append(0, b_stop[:-1])
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        partner[a[together]] = b[together]
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = (a < a_stop) & (b < b_stop)
        if not going.all():
            a, b, a_stop, b_stop = a[going], b[going], a_stop[going], b_stop[going]
    return partner


class TokenPair:
    """Two tokenizers with the pairs of their tokens that can end together, numbered from 0."""

    def __init__(self, definition: str, model: bytes):
        self.encode_a = encoder(definition, special=False)
        ranks = byte_level_ranks(definition)
        if ranks is None:
            raise ValueError("the first tokenizer must be plain byte-level BPE")
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = piece_bytes(self.pieces)

    @cached_property
    def pairs(self) -> np.ndarray:
        """Codes (id of A times B's vocabulary, plus id of B) of all pairs one of whose tokens ends the other, ascending."""
        codes: set[int] = set()
        for longer, shorter, code in (
            (self.bytes_a, self.bytes_b, lambda i, j: i * len(self.bytes_b) + j),
            (self.bytes_b, self.bytes_a, lambda i, j: j * len(self.bytes_b) + i),
        ):
            ids: dict[bytes, list[int]] = {}
            for j, token in enumerate(shorter):
                ids.setdefault(token, []).append(j)
            for i, token in enumerate(longer):
                codes.update(code(i, j) for at in range(len(token)) for j in ids.get(token[at:], ()))
        return np.array(sorted(codes), dtype=np.int64)

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array([len(t) for t in self.bytes_a]), np.array([len(t) for t in self.bytes_b])

    @cached_property
    def names(self) -> np.ndarray:
        """Every id in decimal, followed by each of the three marks."""
        count = max(len(self.bytes_a), len(self.bytes_b))
        return np.array([f"{i}{mark}" for i in range(count) for mark in (MORE, OTHER_SIDE, NEXT_GROUP)], dtype=object)

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, str, bytes]]:
        """Tokens of A and B, groups and links (as numbers of ``pairs``) of each text."""
        ids_a = self.encode_a([" " + text for text in texts])
        ids_b = self.pieces.encode(texts, num_threads=1)
        whole = [self._covers(text, a, b) for text, a, b in zip(texts, ids_a, ids_b)]
        ids_a, ids_b = ([ids if covered else [] for ids, covered in zip(side, whole)] for side in (ids_a, ids_b))
        stop_a, stop_b = (np.cumsum([0, *map(len, side)]) for side in (ids_a, ids_b))
        a, b = (np.fromiter((i for ids in side for i in ids), dtype=np.int64, count=int(stop[-1])) for side, stop in ((ids_a, stop_a), (ids_b, stop_b)))
        if not len(a):
            yield from ((0, 0, "", b"") for _ in texts)
            return
        partner = linked(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]), stop_a[:-1][np.diff(stop_a) > 0])
        last_a = np.flatnonzero(partner >= 0)
        last_b = partner[last_a]
        numbers = np.searchsorted(self.pairs, a[last_a] * len(self.bytes_b) + b[last_b]).astype("<u4")
        groups = self._group_names(a, b, last_a, last_b)
        first = np.searchsorted(last_a, stop_a)
        for i in range(len(texts)):
            tokens = groups[stop_a[i] + stop_b[i] : stop_a[i + 1] + stop_b[i + 1]]
            yield len(ids_a[i]), len(ids_b[i]), "".join(tokens)[:-1], numbers[first[i] : first[i + 1]].tobytes()

    def _covers(self, text: str, ids_a: list[int], ids_b: list[int]) -> bool:
        """Whether both sides' tokens spell the text behind a space."""
        spelt = b" " + text.encode()
        return bool(text) and b"".join([self.bytes_a[i] for i in ids_a]) == spelt and b"".join([self.bytes_b[i] for i in ids_b]) == spelt

    def _group_names(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """All tokens as text, each group's A tokens before its B tokens."""
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        place_a = np.arange(len(a)) + np.repeat(np.append(0, last_b[:-1] + 1), sizes_a)
        place_b = np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)
        tokens = np.empty(len(a) + len(b), dtype=np.int64)
        tokens[place_a], tokens[place_b] = 3 * a, 3 * b
        tokens[place_a[last_a]] += 1
        tokens[place_b[last_b]] += 2
        return self.names[tokens].tolist()


@cache
def _token_pair(definition: str, model: bytes) -> TokenPair:
    return TokenPair(definition, model)


class Aligner:
    """Alignment of a byte-level BPE file (A) with a piece model (B), given by their paths."""

    def __init__(self, byte_level_file: str, piece_file: str):
        with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
            self.files = a.read(), b.read()

    def aligned(self, documents: DataFrame) -> DataFrame:
        """The documents with ``_aligned``: their numbers of tokens, token groups and links.

        A is given the text behind a space, which B puts there itself; strings of special tokens are plain text. Groups
        read ``a1,a2|b1;a3|b2,b3``: ids in order, A before B, cut wherever tokens of both end. There is one link for each
        cut, between the tokens ending there: ``links`` holds its pair's number, unsigned 32-bit little-endian. NULL
        and empty texts have no tokens, nor have those that either tokenizer does not spell back exactly.
        """
        files = self.files

        @F.pandas_udf(ALIGNED)
        def align(texts: pd.Series) -> pd.DataFrame:
            pair, texts = _token_pair(*files), texts.tolist()
            return pd.DataFrame([row for group in in_groups(texts) for row in pair.align(texts[group])], columns=["n_a", "n_b", "groups", "links"])

        return documents.select(*carried(documents, "_aligned"), align(whole_text()).alias("_aligned"))

    def link_counts(self, links: DataFrame) -> LinkCounts:
        """How often each pair is linked over all rows of ``links``, a binary column of that name."""
        size = len(_token_pair(*self.files).pairs)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = np.zeros(size, dtype=np.int64)
            for batch in batches:
                for found in batch["links"]:
                    np.add.at(counts, np.frombuffer(found, dtype="<u4"), 1)
            pairs = np.flatnonzero(counts)
            yield pd.DataFrame({"pair": pairs, "n": counts[pairs]})

        # One row a pair at most, so as many as the vocabularies allow.
        totals = links.select("links").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(size, dtype=np.int64)
        counts[totals["pair"].to_numpy()] = totals["n"].to_numpy()
        return LinkCounts(counts, _token_pair(*self.files).pairs % len(_token_pair(*self.files).bytes_b))


class LinkCounts:
    """Corpus-wide counts of linked pairs, and which pairs are the most frequent of their B token."""

    def __init__(self, counts: np.ndarray, ids_b: np.ndarray):
        most = np.zeros(ids_b.max(initial=-1) + 1, dtype=np.int64)
        np.maximum.at(most, ids_b, counts)
        self.counts, self.best = counts, (counts == most[ids_b]) & (counts > 0)

    def of(self, links: Column) -> Column:
        """A text's links whose pair is its B token's most frequent one (``n_best``), and the sum of all their counts."""
        counts, best = self.counts, self.best

        @F.pandas_udf("n_best long, count_sum long")
        def looked_up(column: pd.Series) -> pd.DataFrame:
            pairs = [np.frombuffer(found, dtype="<u4") for found in column]
            return pd.DataFrame({"n_best": [int(best[p].sum()) for p in pairs], "count_sum": [int(counts[p].sum()) for p in pairs]})

        return looked_up(links)
