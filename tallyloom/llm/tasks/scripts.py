"""Word segmentation, where a word is a run of letters from a single Unicode script."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.tasks.batches import sizes_to_offsets, find_run_starts

# Unicode blocks of widely used scripts. Letters outside these ranges are grouped under OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Thaana": [(0x0780, 0x07BF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x2D00, 0x2D2F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Mongolian": [(0x1800, 0x18AF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_SCRIPT, OTHER_SCRIPT = 0, 1
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2


class Words(NamedTuple):
    """Words from a batch of texts, in columnar form. Every field but ``spelling`` has one entry per word."""

    text: np.ndarray
    # Offsets in code points from the start of the containing text.
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    letters: np.ndarray
    # Lowercased code points of all words, each word zero-terminated, and each word's offset into them.
    spelling: np.ndarray
    spelt_from: np.ndarray


class WordSegmenter:
    """Segments text using a code point to script lookup table. A script's combining marks stay in its words."""

    def __init__(self):
        self.is_letter = np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )
        self.script_of = np.where(self.is_letter, OTHER_SCRIPT, NO_SCRIPT).astype(
            np.uint8
        )
        for script, ranges in enumerate(SCRIPT_RANGES.values(), start=OTHER_SCRIPT + 1):
            code_points = np.concatenate(
                [np.arange(first, last + 1) for first, last in ranges]
            )
            non_letters = code_points[~self.is_letter[code_points]]
            self.script_of[code_points[self.is_letter[code_points]]] = script
            self.script_of[
                [cp for cp in non_letters if unicodedata.category(chr(cp))[0] == "M"]
            ] = script

    def cut(self, texts: pa.Array) -> Words:
        """Segment texts into words. The input must not contain nulls."""
        lowercased = pc.utf8_lower(texts).to_pylist()
        text_starts = sizes_to_offsets([len(text) + 1 for text in lowercased])
        code_points = np.frombuffer(
            " ".join([*lowercased, ""]).encode("utf-32-le"), "<u4"
        )
        scripts = self.script_of.take(code_points)
        run_starts = find_run_starts(scripts)
        run_lengths = np.diff(run_starts, append=len(code_points))
        letter_counts = np.add.reduceat(
            self.is_letter.take(code_points), run_starts, dtype=np.int32
        )
        is_word = letter_counts > 0
        starts = run_starts[is_word]
        lengths = run_lengths[is_word]
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        return Words(
            text=text_indices,
            start=starts - text_starts[text_indices],
            end=starts - text_starts[text_indices] + lengths,
            script=scripts[starts],
            letters=letter_counts[is_word],
            spelling=np.insert(
                code_points[np.repeat(is_word, run_lengths)], np.cumsum(lengths), 0
            ),
            spelt_from=sizes_to_offsets(lengths + 1)[:-1],
        )
