"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import find_runs


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` that begin at ``starts`` by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than the suffix one byte later) are sorted by comparison. The order of the
    remaining, L-type suffixes is induced from them. Starts must be distinct and have at least ``depth`` bytes left.

    Returns:
        The sorted starts, and each one's longest common prefix (LCP) length with the previous one, capped at ``depth``.
    """
    # The ascending sentinel pair gives every run of L-type suffixes an S-type suffix to be induced from.
    text = np.concatenate(
        [data, np.array([0, 255], np.uint8), np.zeros(depth, np.uint8)]
    )
    prefixes = sliding_window_view(text, depth)
    is_requested = np.zeros(len(text), bool)
    is_requested[starts] = True
    is_s_type = _s_type_mask(text)
    is_included = _with_inducers(is_requested, is_s_type)

    s_suffixes = np.flatnonzero(is_included & is_s_type)
    s_suffixes = s_suffixes[np.argsort(prefixes[s_suffixes].view(f"S{depth}").ravel())]
    order = _induced_sort(text, s_suffixes, is_included & ~is_s_type)
    order = order[is_requested[order]]
    return order, _common_prefix_lengths(prefixes[order])


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, where the first byte that differs from the leading byte is larger than it."""
    starts, lengths = find_runs(text)
    return np.repeat(np.append(text[starts[:-1]] < text[starts[1:]], False), lengths)


def _with_inducers(is_requested: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the mask with the successors needed to induce each L-type suffix, through the next S-type suffix."""
    is_included = is_requested.copy()
    frontier = (
        np.flatnonzero(is_requested[:-1] & ~is_s_type[:-1] & ~is_requested[1:]) + 1
    )
    while len(frontier):
        is_included[frontier] = True
        frontier = frontier[~is_s_type[frontier] & ~is_included[frontier + 1]] + 1
    return is_included


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, is_induced: np.ndarray
) -> np.ndarray:
    """Scan first-byte buckets in ascending order, appending each suffix's L-type predecessor to its own bucket.

    Within a bucket, induced suffixes precede the sorted ``s_suffixes``, so each is queued before the scan reaches it.
    """
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = [s_suffixes[:0]]

    def scan(suffixes: np.ndarray) -> None:
        order.append(suffixes)
        predecessors = suffixes[is_induced[suffixes - 1]] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        for start, length in zip(*find_runs(text[predecessors])):
            queues[text[predecessors[start]]].append(
                predecessors[start : start + length]
            )

    bounds = np.searchsorted(text[s_suffixes], np.arange(257))
    for byte in range(256):
        while queues[byte]:
            pending, queues[byte] = np.concatenate(queues[byte]), []
            scan(pending)
        if bounds[byte] < bounds[byte + 1]:
            scan(s_suffixes[bounds[byte] : bounds[byte + 1]])
    return np.concatenate(order)


def _common_prefix_lengths(prefixes: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(prefixes), prefixes.shape[1] + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)
