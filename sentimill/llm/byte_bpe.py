"""Byte-level BPE ids, encoded by the fast library where it can and by the complete one where it can't."""

from __future__ import annotations

import base64
import json
import os
import re

import tiktoken
from tokenizers import Tokenizer

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# From some hundred thousand white-space characters in a row, tiktoken runs out of stack.
LONG_SPACE = 20_000


class ByteLevelBPE:
    """The tokenizer whose ranks file is at ``ranks_path``, beside its complete description in a ``.json`` of that name.

    With ``special``, the strings of special tokens in a text get their own
    ids, as the tokenizers library does by default; else they are ordinary text.
    """

    def __init__(self, ranks_path: str, special: bool = False):
        self._json = os.path.splitext(ranks_path)[0] + ".json"
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(self._json, encoding="utf-8") as vocabulary:
            added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
        self._special = special
        self._fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self._complete: Tokenizer | None = None
        self.token_bytes = [b""] * self._fast.n_vocab
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        for token, rank in added.items():
            self.token_bytes[rank] = token.encode("utf-8")

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``."""
        if len(text) >= LONG_SPACE and re.search(r"\s{%d}" % LONG_SPACE, text):
            if self._complete is None:
                self._complete = Tokenizer.from_file(self._json)
                self._complete.encode_special_tokens = not self._special
            return self._complete.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all") if self._special else self._fast.encode_ordinary(text)
