"""Byte-level BPE by a vocabulary of 50,257 ids.

Texts are encoded from the vocabulary's file of ranks, which takes a fifth of
the time that its tokenizer file takes. Only a run of white space too long for
the pattern of words is left to the latter; both give the same ids.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
import tokenizers

# Where a text has this string, it may stand for the one token.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# The split pattern that belongs to the vocabulary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """Encodes texts with the vocabulary in ``tokenizer_dir``."""

    def __init__(self, tokenizer_dir: str) -> None:
        self.folder = tokenizer_dir
        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self.lengths = np.array([len(token) for token in sorted(ranks, key=ranks.get)])

    @cached_property
    def tokenizer(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))

    def encode(self, text: str, special_tokens: bool = True) -> np.ndarray:
        """Ids of ``text``; without ``special_tokens``, their strings are ordinary text."""
        try:
            allowed = "all" if special_tokens else set()
            return self.encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
        except ValueError:
            self.tokenizer.encode_special_tokens = not special_tokens
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=1)
def load_byte_tokens(tokenizer_dir: str) -> ByteTokens:
    return ByteTokens(tokenizer_dir)
