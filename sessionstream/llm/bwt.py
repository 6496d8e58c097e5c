"""Burrows-Wheeler transforms of small text collections, and merging them.

A text is read as a circle. Its transform lists, for all its suffixes in sorted order, the two
bytes before each one, and where the suffix that begins with those two stands in the same order.
Transforms are merged from that alone: the suffixes of all of them start side by side, and each
round refines how they interleave by two more bytes, without looking at the texts or sorting
the suffixes anew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEP = 2  # bytes per round


@dataclass
class Transform:
    """``before`` and ``link`` by place in the sorted order, and ``start``, where each suffix begins in the text."""

    before: np.ndarray
    link: np.ndarray
    start: np.ndarray


def _refined(order: np.ndarray, before: np.ndarray, link: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """``order`` after some rounds, and for each place in it whether its suffix differs from the one above it.

    If the order is right for the first n bytes of the suffixes, then taking them by the bytes
    before them gives the order of the suffixes that begin with those, right for n + 2 bytes.
    Two neighbours differ if these bytes do, or if a difference lay between them before.
    """
    runs = np.zeros(len(order), np.int32)
    new = np.zeros(len(order), bool)
    for _ in range(rounds):
        symbols = before[order]
        moved = np.argsort(symbols, kind="stable")
        symbols, runs = symbols[moved], runs[moved]
        new[1:] = (symbols[1:] != symbols[:-1]) | (runs[1:] != runs[:-1])
        runs = np.cumsum(new, dtype=np.int32)
        order = link[order[moved]]
    return order, new


def transform(text: np.ndarray, depth: int) -> Transform:
    """The transform of a text (uint8), with its suffixes sorted by their first ``depth`` bytes."""
    places = np.arange(len(text))
    before = np.roll(text, 2).astype(np.uint16) << np.uint16(8) | np.roll(text, 1)
    order, _ = _refined(places, before, np.roll(places, STEP), -(-depth // STEP))
    place_of = np.empty_like(order)
    place_of[order] = places
    return Transform(before[order], place_of[order - STEP], order)


def repeated(transforms: list[Transform], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms, and number the groups of suffixes that share their first ``depth`` bytes (an even number).

    Returns the suffixes' starts, counted through all texts in turn, in merged order, and
    where in that order each group begins.
    """
    sizes = np.cumsum([0, *(len(t.start) for t in transforms)])[:-1]
    before = np.concatenate([t.before for t in transforms])
    link = np.concatenate([t.link + size for t, size in zip(transforms, sizes, strict=True)])
    start = np.concatenate([t.start + size for t, size in zip(transforms, sizes, strict=True)])
    order, new = _refined(np.arange(len(before)), before, link, depth // STEP)
    new[0] = True
    return start[order], np.flatnonzero(new)
