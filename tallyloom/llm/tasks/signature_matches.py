"""Signature matching with keyword prefiltering and suppression of overlapping detections."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()


def _should_suppress(accepted: dict, candidate: dict) -> bool:
    contains = (
        accepted["start"] <= candidate["start"] < candidate["end"] <= accepted["end"]
    )
    return contains or accepted["confidence"] > candidate["confidence"]


def suppress_overlaps(detections: list[dict]) -> None:
    """Mark detections as ``suppressed`` if inside a higher-ranked one or overlapping one of higher confidence.

    Detections are ranked by higher confidence, then greater length, then earlier signature. A suppressed
    detection cannot suppress others.
    """
    accepted_at = defaultdict(list)
    for current in sorted(
        detections,
        key=lambda d: (-d["confidence"], d["start"] - d["end"], d["signature"]),
    ):
        span = range(current["start"], current["end"])
        current["suppressed"] = any(
            _should_suppress(other, current)
            for pos in span
            for other in accepted_at[pos]
        )
        if not current["suppressed"]:
            for pos in span:
                accepted_at[pos].append(current)


class SignatureMatcher:
    """Matches ``(label, keywords, pattern, confidence)`` signatures. Patterns are compiled lazily."""

    def __init__(self, signatures: Sequence[tuple[str, str, str, float]]):
        self.signatures = signatures
        self.compiled = {}
        self.gated_by = defaultdict(set)
        for index, (_, keywords, _, _) in enumerate(signatures):
            for keyword in keywords.split("|"):
                self.gated_by[keyword].add(index)

    def detect(self, text: str, keywords: Iterable[str]) -> list[dict]:
        """Return all matches of the signatures triggered by ``keywords``, ordered by position in the text."""
        normalized = b" ".join(
            [b"", *text.encode().translate(NORMALIZATION_TABLE).split(), b""]
        )
        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == 0x20)
        detections = []
        for index in set().union(*(self.gated_by[keyword] for keyword in keywords)):
            label, _, pattern, confidence = self.signatures[index]
            if index not in self.compiled:
                self.compiled[index] = re.compile(f" (?:{pattern})(?= )".encode())
            for match in self.compiled[index].finditer(normalized):
                byte_span = match.span(match.re.groupindex.get("own", 0))
                start, end = (
                    np.searchsorted(space_offsets, byte_span, "right") - 1
                ).tolist()
                detections.append(
                    dict(
                        start=start,
                        end=end,
                        signature=index,
                        label=label,
                        confidence=confidence,
                    )
                )
        suppress_overlaps(detections)
        return sorted(detections, key=lambda d: (d["start"], d["signature"]))


def detect_signatures(
    batches: Iterable[tuple[pa.Array, pa.Array]],
    signatures: Sequence[tuple],
    return_type: pa.DataType,
) -> Iterator[pa.Array]:
    """Yield the detections for each text, given the keywords it contains."""
    matcher = SignatureMatcher(signatures)
    for texts, keywords in batches:
        rows = zip(texts, keywords.to_pylist())
        yield pa.array(
            [matcher.detect(text.as_py(), hits) if hits else [] for text, hits in rows],
            return_type,
        )
