"""Batched text normalisation and word splitting for lowercasing BPE tokenizers."""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from locusmill.llm.spans import Spans, lengths_to_offsets

# The pipeline steps that a tokenizer file must declare to be compatible with this module.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
WORD_PATTERN = CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
TOKENIZER_STEPS = {
    "normalizer": {"type": "Sequence", "normalizers": NORMALIZERS},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": PRE_TOKENIZERS},
}

OTHER, SPACE, LETTER, NUMBER = range(4)
SURROGATES = slice(0xD800, 0xE000)


class WordSplitter:
    """Splits texts into contractions, runs of letters, single digits and runs of other non-whitespace characters.

    Normalisation and character classes come from the ``tokenizers`` library to avoid Unicode version mismatches.
    """

    def __init__(self):
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._contractions = re.compile(CONTRACTIONS.encode())
        self._classes = _character_classes()

    def split(self, texts: Sequence[str]) -> Spans:
        normalized = [
            (
                text.lower() if text.isascii() else self._normalizer.normalize_str(text)
            ).encode()
            for text in texts
        ]
        joined = b" ".join(normalized) + b" "
        data = np.frombuffer(joined, np.uint8)
        classes = self._byte_classes(joined)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[:-1] |= (classes == NUMBER) & (data & 0xC0 != 0x80)
        for contraction in self._contractions.finditer(joined):
            if is_boundary[contraction.start()]:
                is_boundary[contraction.start() + 1], is_boundary[contraction.end()] = (
                    False,
                    True,
                )
        return Spans.between(
            data,
            lengths_to_offsets([len(text) + 1 for text in normalized]),
            is_boundary,
            classes != SPACE,
        )

    def _byte_classes(self, text: bytes) -> np.ndarray:
        """Map each UTF-8 byte to the class of the character it belongs to."""
        data = np.frombuffer(text, np.uint8)
        classes = np.frombuffer(
            text.translate(self._classes[:256].tobytes()), np.uint8
        ).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = np.repeat(
            self._classes[codepoints],
            2 + (codepoints >= 0x800) + (codepoints >= 0x10000),
        )
        return classes


def _character_classes() -> np.ndarray:
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    codepoints[SURROGATES] = 0
    all_chars = codepoints.tobytes().decode("utf-32-le")
    classes = np.full(len(codepoints), OTHER, np.uint8)
    for char_class, pattern in (
        (SPACE, r"\s+"),
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
    ):
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in matcher.pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    return classes
