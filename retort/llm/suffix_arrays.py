"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes."""

from __future__ import annotations

import numpy as np


def _deal(order: np.ndarray, found: np.ndarray, letters: np.ndarray, places: np.ndarray, step: int) -> None:
    """Put suffixes into the buckets of their letters one after another, to the right of `places` or to the left."""
    by = np.argsort(letters, kind="stable")
    letters = letters[by]
    first = np.flatnonzero(np.append(True, letters[1:] != letters[:-1]))
    sizes = np.diff(np.append(first, len(letters)))
    at = places[letters] + step * (np.arange(len(letters)) - np.repeat(first, sizes))
    order[at if step > 0 else at - 1] = found[by]
    places[letters[first]] += step * sizes


def _induce_by_bucket(order: np.ndarray, letters: np.ndarray, places: np.ndarray, edges: np.ndarray, rest: np.ndarray, step: int) -> None:
    """Follow the order bucket by bucket; what a bucket adds to itself is followed in the next turn.

    `letters` holds the letter before each suffix, or -1 if it is not to be placed; `rest` says how many
    suffixes of the other kind each bucket has at its far side.
    """
    def follow(batch: np.ndarray) -> None:
        found = letters[batch]
        keep = found >= 0
        if keep.any():
            _deal(order, batch[keep] - 1, found[keep], places, step)

    for c in range(len(edges) - 1)[::step]:
        if edges[c] == edges[c + 1]:
            continue
        done = edges[c] if step > 0 else edges[c + 1]
        while done != places[c]:
            upto = places[c]
            batch = order[done:upto] if step > 0 else order[upto:done][::-1]
            follow(batch.copy())
            done = upto
        if rest[c]:
            follow(order[edges[c + 1] - rest[c]:edges[c + 1]].copy() if step > 0 else order[edges[c]:edges[c] + rest[c]][::-1].copy())


def _induce_one_by_one(order: np.ndarray, letters: np.ndarray, places: np.ndarray, step: int) -> np.ndarray:
    order, letters, places = order.tolist(), letters.tolist(), places.tolist()
    for at in order if step > 0 else reversed(order):  # the list changes ahead of the loop
        c = letters[at]
        if c >= 0:
            if step < 0:
                places[c] -= 1
            order[places[c]] = at - 1
            if step > 0:
                places[c] += 1
    return np.array(order)


def _induce(text: np.ndarray, small: np.ndarray, edges: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the given order of the leftmost small ones: larger ones first, left to right, then small ones back."""
    n, order = len(text), np.zeros(len(text), np.int64)  # an empty place holds 0, which has nothing before it
    tails = edges[1:].copy()
    if len(seeds):
        _deal(order, seeds[::-1], text[seeds[::-1]], tails, -1)
    planted = edges[1:] - tails
    large = np.append(-1, np.where(small, -1, text)[:-1])
    less = np.append(-1, np.where(small, text, -1)[:-1])
    heads, tails = edges[:-1].copy(), edges[1:].copy()
    order[heads[text[-1]]] = n - 1  # the last suffix follows the text's end, the least of all
    heads[text[-1]] += 1
    if n > 64 * len(tails):  # few letters: buckets are worth a vectorised step each
        _induce_by_bucket(order, large, heads, edges, planted, 1)
        _induce_by_bucket(order, less, tails, edges, heads - edges[:-1], -1)
        return order
    return _induce_one_by_one(_induce_one_by_one(order, large, heads, 1), less, tails, -1)


def _equal(text: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether text[a:a + size] equals text[b:b + size], for each pair."""
    same, at, pairs = np.ones(len(a), bool), 0, np.arange(len(a))
    while len(pairs):
        pairs = pairs[sizes[pairs] > at]
        alike = text[a[pairs] + at] == text[b[pairs] + at]
        same[pairs[~alike]] = False
        pairs, at = pairs[alike], at + 1
    return same


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of `text` (integers from 0) in ascending order.

    A suffix is small if the next one is larger. The substrings between the leftmost small
    suffixes of each run are sorted by induction and named; the string of names, at most half as
    long, is sorted in the same way, and from its order all suffixes follow by one more induction.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    text = text.astype(np.int64)
    steps = np.diff(text)
    turns = np.append(np.flatnonzero(steps), n - 1)  # where the next letter differs
    small = np.append(steps, -1)[turns[np.searchsorted(turns, np.arange(n))]] > 0
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    edges = np.append(0, np.cumsum(np.bincount(text)))
    if len(seeds) > 1:
        order = _induce(text, small, edges, seeds)
        leftmost = np.zeros(n, bool)
        leftmost[seeds] = True
        order = order[leftmost[order]]
        sizes = np.zeros(n, np.int64)
        sizes[seeds] = np.append(np.diff(seeds) + 1, 0)  # the last one reaches the text's end and equals no other
        a, b = order[:-1], order[1:]
        alike = (sizes[a] == sizes[b]) & (sizes[a] > 0)
        alike[alike] = _equal(text, a[alike], b[alike], sizes[a[alike]])
        names = np.zeros(n, np.int64)
        names[order] = np.append(0, np.cumsum(~alike))
        seeds = order if not alike.any() else seeds[suffix_array(names[seeds])]
    return _induce(text, small, edges, seeds)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, how much it has in common with the one before it in `order`.

    Where the letters before both are equal, the value is one less than that of the suffix before,
    so only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    new = (before < 1) | (at == 0)
    new[~new] = text[at[~new] - 1] != text[before[~new] - 1]
    a = np.flatnonzero(new & (before >= 0))
    b = before[a]
    words = np.append(text.astype(np.uint8), np.zeros(8, np.uint8))
    words = np.ndarray(n + 1, "<u8", words, strides=(1,))
    room = n - np.maximum(a, b)
    common, pairs = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(pairs):  # eight letters at a time
        differ = words[a[pairs] + common[pairs]] ^ words[b[pairs] + common[pairs]]
        alike = differ == 0
        lowest = differ & (~differ + np.uint64(1))
        common[pairs] += np.where(alike, 8, np.log2(np.where(alike, 1, lowest).astype(np.float64)).astype(np.int64) // 8)
        pairs = pairs[alike & (common[pairs] < room[pairs])]
    values = np.zeros(n, np.int64)
    values[a] = np.minimum(common, room)
    last = np.maximum.accumulate(np.where(new, at, 0))
    return np.where(before < 0, 0, values[last] - (at - last))
