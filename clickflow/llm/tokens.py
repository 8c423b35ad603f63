"""Byte-level tokenizer for whole texts."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies of this family split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """Gives the same ids as the tokenizer file ``byte_bpe_50k.json`` in ``folder``, several times faster.

    Special tokens of the file count as such where they occur in a text; none are added."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, "byte_bpe_50k.json")
        with open(self.path, encoding="utf-8") as file:
            described = json.load(file)
        letters = byte_letters()
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        # Ids rise in the order in which pieces are merged, so they serve as ranks.
        ranks = {bytes(map(letters.__getitem__, k)): v for k, v in described["model"]["vocab"].items() if k not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        """Token ids as 4-byte numbers."""
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # about a million blanks in a row are too much for the fast way
            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, np.uint32)
