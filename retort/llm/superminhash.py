"""SuperMinHash signatures of many sets at once.

Every element draws, step by step, a random permutation of the signature's places; at step j it
offers the rank j plus a random fraction to the place drawn. A place keeps the least offer. As
one element never offers two equal ranks, the places are correlated and estimates vary less than
with independent hash functions, and once every place of a set holds a rank below j, later steps
cannot change it: a set of n elements needs about (places x ln places) / n steps.
"""

from __future__ import annotations

import numpy as np

from retort.llm.shingles import mix

_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


def signatures(values: np.ndarray, counts: np.ndarray, places: int) -> np.ndarray:
    """One row of `places` ranks per set; `values` holds the sets' distinct element hashes.

    Ranks are fixed-point numbers (step in the high half, fraction in the low half). The row of
    an empty set holds the largest 64-bit number throughout.
    """
    sets = len(counts)
    ranks = np.full(sets * places, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), counts)
    drawn: list[np.ndarray] = []
    for j in range(places):
        if not len(values):
            break
        u = mix(values + np.uint64((j + 1) * 0xA0761D6478BD642F & 0xFFFFFFFFFFFFFFFF))
        k = j + (((u & _LOW) * np.uint64(places - j)) >> _HALF).astype(np.int64)
        place = k
        for i in range(j - 1, -1, -1):  # what earlier swaps have put at position k
            place = np.where(place == drawn[i], i, place)
        np.minimum.at(ranks, owner * places + place, np.uint64(j << 32) | (u >> _HALF))
        drawn.append(k)
        open_sets = ranks.reshape(sets, places).max(axis=1) >= np.uint64((j + 1) << 32)
        keep = open_sets[owner]
        if not keep.all():
            values, owner, drawn = values[keep], owner[keep], [d[keep] for d in drawn]
    return ranks.reshape(sets, places)


def bands(ranks: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each run of `rows` neighbouring places of a signature."""
    parts = ranks.reshape(len(ranks), -1, rows)
    total = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        total = mix(total * np.uint64(0x2545F4914F6CDD1D) + parts[:, :, i])
    return total.view(np.int64)
