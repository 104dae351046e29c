"""Tokenize a batch of texts into word hashes, ignoring case, punctuation and Unicode normal form."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence

import numpy as np
import regex

from wordtide.llm.arrays import RollingHash, lengths_to_offsets


def build_code_point_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask of the code points in a regex character class such as ``[\\p{L}\\p{M}]``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    all_chars = code_points.decode("utf-32-le", "surrogatepass")
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


class Words:
    """The words (runs of ``letters`` characters) in a batch of lowercased, concatenated texts.

    Attributes:
        starts, ends: The bounds of each word. Every word has a separator on both sides, except that
            each character in the ``alone`` mask always forms a single-character word.
        offsets: Offsets into the word arrays that delimit each text.
        hash_of: Rolling hash for arbitrary slices, such as subwords.
        hashes: The hash of each word.
    """

    def __init__(
        self, texts: Sequence[str], letters: np.ndarray, alone: np.ndarray | None = None
    ) -> None:
        normalized = [unicodedata.normalize("NFC", text).lower() for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *normalized, ""]).encode("utf-32-le"), np.uint32
        )
        in_word = letters.take(code_points)
        bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        if alone is not None and (is_standalone := alone.take(code_points)).any():
            splits = (
                np.flatnonzero(
                    (is_standalone[1:] | is_standalone[:-1])
                    & in_word[1:]
                    & in_word[:-1]
                )
                + 1
            )
            bounds = np.sort(np.concatenate([bounds, splits, splits]))
        self.starts, self.ends = bounds[::2], bounds[1::2]
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in normalized])
        )
        self.hash_of = RollingHash(code_points * in_word)
        self.hashes = self.hash_of(self.starts, self.ends)
