"""Texts of a batch as flat numpy arrays, for vectorised work inside tasks.

Documents are handled in slices of bounded size, so memory does not depend on
how many long texts an Arrow batch holds; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 60_000  # so that a place in a slice fits 16 bits


def slices(texts: Sequence[str | None], limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """UTF-8 texts in order (null as empty), in lists of about ``limit`` bytes."""
    held, size = [], 0
    for text in texts:
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if held and (size + len(data) > limit or len(held) == SLICE_TEXTS):
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held


def flatten(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes, each text followed by a line feed, and where each text begins."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return data, np.concatenate(([0], np.cumsum(lengths)[:-1]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
