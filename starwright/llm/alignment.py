"""Longest common subsequence (LCS) in linear space."""

import numpy as np


def lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the elements of ``left`` that form a longest common subsequence with ``right``.

    Uses Hirschberg's algorithm. Elements found on only one side are filtered out first, and common prefixes
    and suffixes are matched directly, so most pages that share a template need no further splitting.
    """
    mask = np.zeros(len(left), bool)
    common = list(set(left.tolist()).intersection(right.tolist()))
    stack = (
        [(np.flatnonzero(np.isin(left, common)), right[np.isin(right, common)])]
        if common
        else []
    )
    while stack:
        indices, segment = stack.pop()
        for _ in range(2):
            prefix_len = _common_prefix_length(left[indices], segment)
            mask[indices[:prefix_len]] = True
            indices = indices[prefix_len:][::-1]
            segment = segment[prefix_len:][::-1]
        if len(indices) == 1:
            mask[indices] = left[indices[0]] in segment
        elif len(indices) and len(segment):
            head, tail = np.array_split(indices, 2)
            split = np.argmax(
                _lcs_lengths(left[head], segment)
                + _lcs_lengths(left[tail][::-1], segment[::-1])[::-1]
            )
            stack += [(head, segment[:split]), (tail, segment[split:])]
    return mask


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:size] != right[:size])
    return mismatches[0] if len(mismatches) else size


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for element in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == element))
        )
    return row
