"""Encoding pieces of text with a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cache

import numpy as np

# How the vocabulary's text splits into words before any merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split needs room for every character of a run of white space.
LONG_BLANK = re.compile(r"\s{50000}")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [value for value in range(256) if value not in visible]
    return {chr(value): value for value in visible} | {chr(256 + i): value for i, value in enumerate(hidden)}


def byte_encoder(definition: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the ids of many pieces in one array, and where
    each piece's ids end.  ``definition`` is a tokenizers JSON file.

    The ids equal those of the tokenizers library.  They come from tiktoken,
    which needs a fifth of the time; pieces with a very long run of white
    space go to tokenizers."""
    import tiktoken
    from tokenizers import Tokenizer

    content, alphabet = json.loads(definition), byte_alphabet()
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    vocabulary = {word: number for word, number in content["model"]["vocab"].items() if word not in special}
    merged = [vocabulary["".join(pair)] for pair in content["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError("the vocabulary isn't in the order of its merges")
    ranks = {bytes(map(alphabet.__getitem__, word)): number for word, number in vocabulary.items()}
    fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    # Rarely needed, and large.
    exact = cache(lambda: Tokenizer.from_str(definition))

    def ids(piece: str) -> list[int]:
        if len(piece) >= 50_000 and LONG_BLANK.search(piece):
            return exact().encode(piece, add_special_tokens=False).ids
        return fast.encode(piece, allowed_special="all")

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = list(map(ids, pieces))
        return np.array([i for own in found for i in own], np.uint32), np.cumsum(list(map(len, found)))
    return encode
