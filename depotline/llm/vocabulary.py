"""Public tokenizer vocabularies, read from files that the caller names."""

from __future__ import annotations

import base64
import os

# Cuts text into the stretches that byte-pair merges never cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_BPE_JSON = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks (which are also their ids) from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def word_pieces(ranks: dict[bytes, int]) -> dict[bytes, int]:
    """The tokens that can be part of one space-led word: a space may only come first."""
    return {token: rank for token, rank in ranks.items() if b" " not in token[1:]}
