"""Token alignment, fill-in-the-middle examples and repeated passages against plain Python.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripyard.llm import infilling, packing, repeats, tokens
from tripyard.llm.alignment import Aligner

SCHEMA = "doc_id long, text string, _row string, _infill string, _aligned string, _repeats string, `a.b` string"
BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
STRINGS = ["<|endoftext|>", "<s>", "<P>", "<0x41>", "▁", "'s", "'ll", " ", "  ", "\n", "\t", "　", "é", "ß", "漢", "🙂", "\x00", "1", "½", "The", "ing", " and", "_"]


def documents(spark, rows):
    """Rows of (doc_id, text), with extra columns whose names the operators use too."""
    return spark.createDataFrame([(*row, *["extra"] * 5) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    draw = random.Random(11)
    texts = ["".join(draw.choices(STRINGS, k=draw.randint(0, 40))) for _ in range(60)]
    prose = " ".join(draw.choices(["river", "The", "stone", "walked", "über", "on,", "12\n"], k=3000))
    texts += [None, "", " ", "a", prose, prose, prose[:9000] + "!" + prose[9000:], "x" * 30_000, "<P>marked<M>"]
    return [(None if i % 23 == 7 else i, text) for i, text in enumerate(texts)] + [(4, texts[4]), (4, prose)]


def test_byte_level_ids_match_the_tokenizer_file(odd_rows):
    definition = open(BYTE_LEVEL, encoding="utf-8").read()
    assert tokens.byte_level_ranks(definition)
    texts = [text or "" for _, text in odd_rows]
    for special in (True, False):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = not special
        expected = [found.ids for found in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert tokens.encoder(definition, special)(texts) == expected


def plain_alignment(text, a, spelt_a, b, spelt_b):
    """(n_a, n_b, groups, linked id pairs) by a walk over all byte offsets."""
    whole = b" " + (text or "").encode()
    if not text or b"".join(spelt_a) != whole or b"".join(spelt_b) != whole:
        return 0, 0, "", []
    ends = [dict(zip(np.cumsum([len(t) for t in spelt]).tolist(), range(len(spelt)))) for spelt in (spelt_a, spelt_b)]
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        k, n = ends[0][end], ends[1][end]
        groups.append(f"{','.join(map(str, a[i : k + 1]))}|{','.join(map(str, b[j : n + 1]))}")
        links.append((a[k], b[n]))
        i, j = k + 1, n + 1
    return len(a), len(b), ";".join(groups), links


def test_alignment_matches_a_walk_over_offsets(spark, odd_rows):
    first, second = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    alphabet, pieces = tokens.byte_level_alphabet(), tokens.piece_bytes(second)
    expected = []
    for _, text in odd_rows:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        spelt = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        expected.append(plain_alignment(text, a, spelt, b, [pieces[i] for i in b]))
    counts = Counter(link for *_, links in expected for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)

    aligner = Aligner(BYTE_LEVEL, PIECES)
    aligned = aligner.aligned(documents(spark, odd_rows))
    assert [c for c in aligned.columns if c != "_aligned"] == [c for c in SCHEMA.replace(" long", "").replace(" string", "").replace("`", "").split(", ") if c != "_aligned"]
    flat = aligned.select("doc_id", "_aligned.*")
    got = flat.select("*", aligner.link_counts(flat).of(F.col("links")).alias("usual")).collect()
    result = Counter((r.doc_id, r.n_a, r.n_b, r.groups, len(r.links) // 4, r.usual.n_best, r.usual.count_sum) for r in got)
    assert result == Counter(
        (doc_id, n_a, n_b, groups, len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links))
        for (doc_id, _), (n_a, n_b, groups, links) in zip(odd_rows, expected)
    )
    assert any(r.n_a for r in got) and any(r.text is None for r in aligned.where("text is null").collect())


def test_infilling_matches_plain_cuts_and_comes_back(spark, odd_rows):
    def plain(doc_id, text):
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        i, j = sorted(draw % (len(units) + 1) for draw in draws[:2])
        prefix, middle, suffix = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
            return doc_id, len(units), "plain", None, None, text, text
        spm = draws[3] % 100 < 20
        new = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
        return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), new, text

    back = infilling.restored(F.col("_infill.text"), F.col("_infill.form"))
    rows = infilling.infilled(documents(spark, odd_rows)).select("doc_id", "_infill.*", back).collect()
    assert Counter(map(tuple, rows)) == Counter(plain(*row) for row in odd_rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_chunks_are_shared_wherever_a_passage_stands():
    draw = random.Random(2)
    passage = "".join(draw.choices("abcdefg hij", k=20_000))
    alone, within = list(infilling.chunks(passage)), list(infilling.chunks("Some other start. " + passage))
    assert "".join(alone) == passage and len(set(alone) & set(within)) >= len(alone) - 2


def test_longest_previous_factors_match_all_pairs():
    draw = random.Random(5)
    for _ in range(150):
        least = draw.choice([4, 5, 8, 11])
        text = "".join(draw.choices("aab", k=draw.randint(least, 90)))
        text += text[: draw.randint(0, len(text))]
        data = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint16)
        longest = 2 << (least.bit_length() - 1)
        lengths, sources = repeats.longest_previous_factors(data, np.arange(len(text) - least + 1), least)
        for i, (length, source) in enumerate(zip(lengths.tolist(), sources.tolist())):
            matches = [len(os.path.commonprefix([text[i:], text[j:]])) for j in range(i)]
            best = min(max(matches, default=0), longest)
            assert length == (best if best >= least else 0)
            assert text[source : source + length] == text[i : i + length] and source < i if length else source == -1


@pytest.mark.parametrize("anchor_bytes", [repeats.ANCHOR_BYTES, 200])
def test_repeated_passages_match_all_windows(spark, monkeypatch, anchor_bytes):
    """With a small limit, nearly every anchor is dealt out in parts."""
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", anchor_bytes)
    draw, size = random.Random(7), 16
    pieces = ["".join(draw.choices("abcdé", k=draw.randint(5, 60))) for _ in range(12)]
    piece = lambda: draw.choice(pieces) if draw.random() < 0.5 else "".join(draw.choices("abcdefgh", k=20))
    rows = [(None if i % 17 == 3 else i, "".join(piece() for _ in range(draw.randint(0, 6)))) for i in range(60)]
    rows += [rows[5], rows[5], (100, rows[6][1]), (101, rows[6][1]), (102, "a" * 300), (103, None), (104, "")]
    frame = documents(spark, rows)

    def kept(text, gone):
        data = (text or "").encode()
        marks = [any(gone(data[j : j + size]) for j in range(max(0, i - size + 1), min(i, len(data) - size) + 1)) for i in range(len(data))]
        return bytes(b for b, mark in zip(data, marks) if not mark)

    counts = Counter(data[i : i + size] for _, text in rows for data in [(text or "").encode()] for i in range(len(data) - size + 1))
    result = repeats.without_repeats(frame, size, keep_first=False)
    assert result.columns == [c for c in frame.columns if c != "_repeats"] + ["_repeats"]
    got = Counter((r.doc_id, r.text, bytes(r._repeats.kept)) for r in result.collect())
    assert got == Counter((doc_id, text, kept(text, lambda w: counts[w] > 1)) for doc_id, text in rows)

    hashed = frame.select("doc_id", "text", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("h")).distinct().collect()
    seen, first = set(), {}
    for row in sorted(hashed, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.h)):
        data, marks = (row.text or "").encode(), set()
        for i in range(len(data) - size + 1):
            if data[i : i + size] in seen:
                marks.update(range(i, i + size))
            seen.add(data[i : i + size])
        first[row.doc_id, row.text] = bytes(b for i, b in enumerate(data) if i not in marks)
    for row in repeats.without_repeats(frame, size).collect():
        assert bytes(row._repeats.kept) == first[row.doc_id, row.text]
        edges = [edge for span in row._repeats.spans for edge in span]
        assert edges == sorted(set(edges))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    aligner = Aligner(BYTE_LEVEL, PIECES)
    flat = aligner.aligned(empty).select("_aligned.*")
    assert flat.select(aligner.link_counts(flat).of(F.col("links"))).count() == 0
    assert infilling.infilled(empty).count() == repeats.without_repeats(empty).count() == 0
    assert packing.packed(empty, BYTE_LEVEL, 1).count() == 0
