"""Byte-level BPE token ids of a ``tokenizers`` file, fast enough for whole corpora."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def load(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level BPE ``tokenizers`` JSON file as an encoding with the same ids.

    Each Python worker reads the file once; ``path`` must exist on all machines.
    """
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    pre, model, added = parts["pre_tokenizer"], parts["model"], parts["added_tokens"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    vocab = model["vocab"]
    plain = parts["normalizer"] is None and pre["type"] == "ByteLevel" and not pre["add_prefix_space"] and pre.get("use_regex", True)
    if not plain or any(vocab[a + b] != 256 + i for i, (a, b) in enumerate(merges)):
        raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
    # Such files write every byte as one printable character: itself, or one from 256 on.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in added}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def _library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text; special tokens' strings in it give their ids."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # Splitting a run of about a million blanks exceeds the pattern's stack here, not in the slower library.
        return np.array(_library(encoding.name).encode(text, add_special_tokens=False).ids, np.uint32)


def count(encoding: tiktoken.Encoding, text: str) -> int:
    """Number of tokens of a text without special tokens' strings."""
    try:
        return len(encoding.encode_ordinary(text))
    except ValueError:
        return len(encode(encoding, text))
