"""Vocabularies of byte-level BPE tokenizers, read from their rank files."""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import cache

#: How these vocabularies part a text; no merge crosses a part's end.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """Each token's bytes and rank, which is its id. The file is read where this runs: every machine
    that encodes needs it at this path."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def reference_encoder(path: str) -> Callable[[str], list[int]]:
    """The encoding function of the tiktoken library for a rank file, special tokens aside."""
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    return encoding.encode_ordinary
