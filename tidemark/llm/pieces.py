"""Splitting text for byte-level BPE vocabularies, and remembering each piece's token ids."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex

from tidemark.llm import text as T

#: The split pattern that byte-level vocabularies of this family are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 300_000

#: The letters, numbers and white space among the first 256 code points.
_LETTERS, _NUMBERS, _BLANKS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_split_latin = re.compile(rf" ?[{_LETTERS}]+| ?[{_NUMBERS}]+|'s|'t|'re|'ve|'m|'ll|'d"
                          rf"| ?[^{_BLANKS}{_LETTERS}{_NUMBERS}]+|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+").findall
_split_any = regex.compile(PATTERN).findall


def split(text: str) -> list[str]:
    """The matches of ``PATTERN``; texts within the first 256 code points take an equal, faster pattern."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _split_any(text)
    return _split_latin(text)


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder given, or the one that ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]


class PieceEncoder:
    """Encodes texts piece by piece; ``encode`` turns new pieces into little-endian 32-bit ids."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def texts(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of each text in a column; a null text has none."""
        for block in T.blocks(column):
            parts = [split(x.as_py() or "") for x in column.slice(block.first, block.rows)]
            if len(self.known) > REMEMBERED_PIECES:
                self.known = dict(islice(self.known.items(), REMEMBERED_PIECES // 2, None))
            new = list(set().union(*parts).difference(self.known))
            self.known.update(zip(new, self.encode(new)))
            for own in parts:
                yield b"".join(map(self.known.__getitem__, own))


def ids_array(raw: bytes) -> np.ndarray:
    """Token ids from their little-endian 32-bit form."""
    return np.frombuffer(raw, "<u4")
