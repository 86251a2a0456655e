"""Byte-level BPE from a ``tokenizer.json`` vocabulary, encoded with tiktoken.

The vocabulary file is the one of the ``tokenizers`` library.  Its ids follow
the order of its merges, so the same file serves as tiktoken's ranks and gives
the same ids several times faster.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Printable bytes stand for themselves; the others follow from U+0100 in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """The encoder of a ``tokenizer.json`` file; loaded once per process."""
    with open(vocabulary, encoding="utf-8") as f:
        model = json.load(f)
    special = {token["content"] for token in model["added_tokens"]}
    of = _byte_of_character()
    ranks = {bytes(of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


@cache
def _patient_encoder(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode(vocabulary: str, text: str) -> np.ndarray:
    """Token ids of a whole text as unsigned 32-bit integers, without special tokens."""
    try:
        return encoder(vocabulary).encode_to_numpy(text, disallowed_special=())
    except ValueError:
        # tiktoken's patterns give up on a million white-space characters in a row.
        return np.array(_patient_encoder(vocabulary).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
