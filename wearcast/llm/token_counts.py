"""Fast token counting for budgets that do not need the token ids."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import regex
import tiktoken

from wearcast.llm.bpe import MAX_VOCABULARY_BYTES
from wearcast.validation import InputError

BYTE_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE, written to avoid backtracking within a word.
WORD_PATTERN = (
    r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

# Longer texts are encoded word by word: a long whitespace run overflows tiktoken's regex engine
# when it is inside a text, but not when it is encoded on its own.
MAX_UNSPLIT_CHARS = 100_000


class TokenCounter:
    """Counts the tokens in a full text using a ``tiktoken`` rank file.

    Special token strings are encoded as ordinary text.
    """

    def __init__(self, path: str):
        if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
            raise InputError(f"The vocabulary {path} is too large to broadcast")
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def __call__(self, text: str) -> int:
        encode = self._encoding.encode_ordinary
        if len(text) <= MAX_UNSPLIT_CHARS:
            return len(encode(text))
        return sum(
            len(encode(match[0])) for match in regex.finditer(WORD_PATTERN, text)
        )
