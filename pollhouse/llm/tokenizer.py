"""A byte-level BPE tokenizer loaded from a published merge ranks file."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization regex that these vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PART_CHARS = 16_384
_LAST_WORD_END_PATTERN = re.compile(r".*\S(?=[ \n])", re.DOTALL)


class Tokenizer:
    """BPE tokenizer whose merge ranks are read on the driver and serialized to the executors.

    `ranks_file` defaults to `byte_bpe_50k.tiktoken` in the `TOKENIZER_DIR` directory.
    The end-of-document token id is the highest rank plus one, so no input text can produce it.
    """

    def __init__(
        self, ranks_file: str | None = None, split_pattern: str = SPLIT_PATTERN
    ):
        path = Path(ranks_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        fields = path.read_bytes().split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        self._split_pattern = split_pattern
        self._encoding = None
        self.end_id = max(self._ranks.values()) + 1

    def __getstate__(self) -> dict:
        return {**vars(self), "_encoding": None}

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for `text`, followed by the end-of-document id."""
        encode = self._loaded().encode_to_numpy
        encoded_chunks = [
            encode(chunk, disallowed_special=()) for chunk in _parts(text)
        ]
        return np.concatenate([*encoded_chunks, np.array([self.end_id], np.uint32)])

    def decode(self, token_ids: np.ndarray) -> str:
        return self._loaded().decode(token_ids[token_ids != self.end_id].tolist())

    def _loaded(self) -> tiktoken.Encoding:
        self._encoding = self._encoding or tiktoken.Encoding(
            "ranks",
            pat_str=self._split_pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        return self._encoding


def _parts(text: str) -> Iterator[str]:
    """Split long text into chunks at word ends, which are also pre-tokenization boundaries.

    A chunk with no word end is split at the size limit, since BPE merging takes quadratic time on
    such runs. Token ids at that split may differ from those of the unsplit text, but still decode
    to the same text.
    """
    start = 0
    while len(text) - start > _PART_CHARS:
        match = _LAST_WORD_END_PATTERN.match(text, start, start + _PART_CHARS)
        end = match.end() if match else start + _PART_CHARS
        yield text[start:end]
        start = end
    yield text[start:]
