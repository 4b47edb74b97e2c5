"""Packs tokenised documents into training sequences of even attention cost.

A document's cost in a sequence is linear in its tokens plus quadratic, as its tokens attend to each
other. Documents longer than a sequence fill whole ones first. What remains is taken in descending
order, and each piece goes to the sequence of lowest cost that has room for it. A piece that fits
nowhere whole is cut to fill the gaps. Packing works on one group of ``GROUP_TOKENS`` tokens at a
time within a task, so it shuffles nothing and pads less than one sequence per group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripyard.llm.tables import whole_text
from tripyard.llm.tokens import Encoder, encoder, in_groups

LINEAR_COST = 1.0
#: Attention work per pair of tokens, relative to the work per token.
QUADRATIC_COST = 1 / 4096
GROUP_TOKENS = 1 << 20
ID_BYTES = 4
SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int, int, np.ndarray, int]


def balanced(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place pieces of these lengths: yields (piece, start in the piece, length, sequence, offset).

    Uses as few sequences as the tokens need. Ties go to the earlier piece and sequence.
    """
    sequences = -(-sum(lengths) // capacity)
    cost, used = np.zeros(sequences), np.zeros(sequences, dtype=np.int64)
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start, left = 0, lengths[piece]
        while left:
            fits = capacity - used >= left
            at = int(np.argmin(np.where(fits if fits.any() else used < capacity, cost, np.inf)))
            taken = min(left, capacity - int(used[at]))
            yield piece, start, taken, at, int(used[at])
            used[at] += taken
            cost[at] += LINEAR_COST * taken + QUADRATIC_COST * taken * taken
            start, left = start + taken, left - taken


def packed_group(documents: list[tuple[int, np.ndarray]], capacity: int, first: int) -> tuple[list[tuple], int]:
    """Rows of ``SCHEMA`` for one group of (doc_id, ids), and the next free sequence number."""
    rows, rest = [], []
    for doc_id, ids in documents:
        whole = len(ids) // capacity * capacity
        for start in range(0, whole, capacity):
            rows.append((doc_id, start, ids[start : start + capacity].tobytes(), len(ids), first, 0))
            first += 1
        if whole < len(ids):
            rest.append((doc_id, whole, ids))
    used = 0
    for piece, start, length, sequence, offset in balanced([len(ids) - at for _, at, ids in rest], capacity):
        doc_id, at, ids = rest[piece]
        rows.append((doc_id, at + start, ids[at + start : at + start + length].tobytes(), len(ids), first + sequence, offset))
        used = max(used, sequence + 1)
    return rows, first + used


def _encoded(texts: list[str], encode: Encoder, end_id: int) -> Iterator[np.ndarray]:
    for group in in_groups(texts):
        for ids in encode(texts[group]):
            yield np.array([*ids, end_id], dtype="<u4")


def packed(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    ``ids`` are little-endian unsigned 32-bit integers, as ``numpy.frombuffer(ids, "<u4")`` reads them.
    Every document's ids end with ``end_id``, so a NULL or empty text is that one id. ``start``
    counts the document's ids before the piece. A sequence's pieces lie without gaps from offset
    0. Rows repeating a doc_id are packed as documents of their own. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Spark runs one task per core; threads of the tokenizer's own would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = encoder(definition)
        group: list[tuple[int, np.ndarray]] = []
        size, sequence = 0, TaskContext.get().partitionId() << 32
        columns = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], _encoded(batch["text"].tolist(), encode, end_id)):
                group.append((None if pd.isna(doc_id) else int(doc_id), ids))
                size += len(ids)
                if size >= GROUP_TOKENS:
                    rows, sequence = packed_group(group, capacity, sequence)
                    yield pd.DataFrame(rows, columns=columns)
                    group, size = [], 0
        if group:
            yield pd.DataFrame(packed_group(group, capacity, sequence)[0], columns=columns)

    return documents.select("doc_id", whole_text().alias("text")).mapInPandas(pack, SCHEMA)
