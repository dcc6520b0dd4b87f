"""Byte-level subword tokens: how a public rank file turns text into ids, and ids into bytes."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's texts are split before byte pairs are merged; part of its format.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space that the pattern would need too much memory for.
LONG = 100_000
LONG_SPACE = re.compile(f"[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{{{LONG},}}")


def ranks_of(file: bytes) -> dict[bytes, int]:
    """Token ids by their bytes, from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


class ByteEncoder:
    """Turns texts into ids of a rank file; the end-of-text mark has the first free id."""

    def __init__(self, file: bytes):
        self._ranks = ranks_of(file)
        self.end_of_text = max(self._ranks.values()) + 1
        self._encoding = self._encoding_of(PATTERN)
        self._one_piece = None

    def _encoding_of(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte_pairs", pat_str=pattern, mergeable_ranks=self._ranks,
                                 special_tokens={END_OF_TEXT: self.end_of_text})

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id up to the end-of-text mark."""
        spelled = {i: token for token, i in self._ranks.items()} | {self.end_of_text: END_OF_TEXT.encode()}
        return [spelled.get(i, b"") for i in range(self.end_of_text + 1)]

    def encode(self, text: str, marks: bool = True) -> np.ndarray:
        """Ids of a text.  Without ``marks``, an end-of-text mark inside is plain text."""
        special = {END_OF_TEXT} if marks else set()
        run = LONG_SPACE.search(text) if len(text) >= LONG else None
        if run is None:
            return self._encoding.encode_to_numpy(text, allowed_special=special, disallowed_special=())
        # The last space of a run goes with the word behind it; the others are one piece.
        end = run.end() if run.end() == len(text) else run.end() - 1
        self._one_piece = self._one_piece or self._encoding_of("(?s).+")
        return np.concatenate((self.encode(text[:run.start()], marks),
                               self._one_piece.encode_to_numpy(text[run.start():end]),
                               self.encode(text[end:], marks)))


@lru_cache(maxsize=2)
def byte_encoder(file: bytes) -> ByteEncoder:
    """The encoder of a rank file, built once in each Python worker."""
    return ByteEncoder(file)
