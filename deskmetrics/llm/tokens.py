"""Exact byte-level BPE token ids from a ``tokenizer.json`` file.

``tokenizers`` defines the ids; ``tiktoken`` computes the same ones from the same
vocabulary several times faster. Texts that contain an added token, such as an
end-of-text marker, go through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The file read when no other is named.
DEFAULT_FILE = "byte_bpe_50k.json"

#: How a byte-level BPE of this family cuts a text before merging.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _byte_of_character() -> dict[str, int]:
    """The byte that each printable character of the vocabulary file stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenIds:
    """Encodes texts to the ids that ``tokenizers`` gives with ``add_special_tokens=False``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        self._whole = Tokenizer.from_file(path)
        self._added = [token["content"] for token in vocabulary["added_tokens"]]
        to_byte = _byte_of_character()
        ranks = {
            bytes(to_byte[c] for c in token): rank
            for token, rank in vocabulary["model"]["vocab"].items()
            if token not in self._added
        }
        self._encode = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __call__(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        if any(token in text for token in self._added):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self._encode(text), dtype="<u4")


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The encoder of a file, made once in each worker process."""
    return TokenIds(path)
