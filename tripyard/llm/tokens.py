"""Token ids and token bytes of tokenizer files."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text into words before merging bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters handed to a tokenizer at once.
ENCODED_CHARS = 1 << 17

Encoder = Callable[[list[str]], list[list[int]]]


def byte_level_alphabet() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def byte_level_ranks(definition: str) -> dict[bytes, int] | None:
    """Token bytes to ids of a tokenizer file, where it is plain byte-level BPE with ids in merge order; else None."""
    file = json.loads(definition)
    model, words = file["model"], file.get("pre_tokenizer") or {}
    plain = model["type"] == "BPE" and words.get("type") == "ByteLevel" and words.get("use_regex", True)
    if not plain or words["add_prefix_space"] or file.get("normalizer") or model.get("continuing_subword_prefix"):
        return None
    merged = [model["vocab"]["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in model["merges"]]
    if merged != sorted(merged):
        return None
    alphabet, special = byte_level_alphabet(), {token["content"] for token in file["added_tokens"]}
    return {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


@cache
def encoder(definition: str, special: bool = True) -> Encoder:
    """Ids of texts under a tokenizer file's definition, without the tokens that mark a text's ends.

    ``special`` says whether strings of special tokens within texts become those tokens. Plain byte-level BPE
    runs in tiktoken, which gives the same ids in a quarter of the time; any other file runs in tokenizers.
    """
    ranks = byte_level_ranks(definition)
    if ranks is None:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = not special
        return lambda texts: [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    added = {token["content"]: token["id"] for token in json.loads(definition)["added_tokens"]} if special else {}
    words = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=added)
    return lambda texts: [words.encode(text, allowed_special="all", disallowed_special=()) for text in texts]


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes each id of a piece model stands for; the word mark U+2581 is a space."""
    names = (pieces.id_to_piece(i) for i in range(pieces.get_piece_size()))
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]


def in_groups(texts: list[str]) -> Iterator[slice]:
    """Slices of ``texts`` of about ``ENCODED_CHARS`` characters, one text at least."""
    at = 0
    while at < len(texts):
        upto, chars = at, 0
        while upto < len(texts) and (upto == at or chars + len(texts[upto]) <= ENCODED_CHARS):
            chars += len(texts[upto])
            upto += 1
        yield slice(at, upto)
        at = upto
