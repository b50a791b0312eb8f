"""Vocabulary files of public tokenizers, in the format of one base64 piece and its rank per line."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

#: How a text is cut before its pieces are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FILE = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(path: str | None = None) -> str:
    """The given file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte pieces and their ranks, the most common first."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def encoding(path: str):
    """The tokenizer of a vocabulary file, loaded once per process."""
    import tiktoken

    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
