"""Pre-tokenization for byte-pair encoding (BPE). Merges never cross pre-token boundaries.

Pre-tokens are the matches of `PATTERN`. Their boundaries depend only on neighbouring characters, so
they are computed for a whole batch with vectorized comparisons, many times faster than a regex.
"""

import sys

import numpy as np
import pyarrow as pa
import regex

from viewcrest.llm.arrays import from_byte_buffer, to_byte_buffer

# The split pattern of the 50k byte-level vocabularies, and the contraction suffixes it matches.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class PreTokenizer:
    """Pre-tokenizer that precomputes character classes so all tasks use one Unicode version."""

    def __init__(self):
        self.classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        all_chars = "".join(map(chr, range(len(self.classes))))
        for class_id, pattern in {
            _LETTER: r"\p{L}+",
            _NUMBER: r"\p{N}+",
            _SPACE: r"\s+",
        }.items():
            for match in regex.finditer(pattern, all_chars):
                self.classes[match.start() : match.end()] = class_id

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts as bytes, and each text's offsets into that array."""
        data, text_offsets = to_byte_buffer(texts)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_text_boundary = np.zeros(len(char_offsets), bool)
        is_text_boundary[np.searchsorted(char_offsets, text_offsets)] = True
        token_offsets = char_offsets[self._cuts(code_points, is_text_boundary)]
        return from_byte_buffer(data, token_offsets), np.searchsorted(
            token_offsets, text_offsets
        )

    def _cuts(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pre-token starts. `is_text_boundary` marks where texts start or end."""
        classes = self.classes[code_points]
        is_token_start = is_text_boundary.copy()
        is_token_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run that precedes non-whitespace. If it is an
        # ASCII space, it becomes the prefix of the next pre-token.
        is_space = classes == _SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        is_token_start[:-2] |= is_last_space
        is_token_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_token_start
