"""Deep-shallow sorting of suffixes up to a given depth.

Suffixes are first sorted to a shallow depth by multikey quicksort: a
quicksort on eight characters at a time, continued only among suffixes that
are still equal.  What remains are groups with a long common prefix.  Blind
tries order those: a trie node stores only the position where its suffixes
first differ, so the characters in between are skipped rather than sorted.
All groups are worked on at once in flat arrays.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 32


def eight_at(text: np.ndarray) -> np.ndarray:
    """For every position, its byte and the seven after it as one big-endian
    number; the text reads as followed by zeros."""
    padded = np.append(text, np.zeros(16 - len(text) % 8, np.uint8))
    words = np.empty(len(padded) - 8, np.uint64)
    for phase in range(8):
        part = padded[phase:phase + (len(padded) - phase) // 8 * 8].view(">u8")
        words[phase::8] = part[:len(words[phase::8])]
    return words[:len(text)]


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``depth`` bytes.

    ``text`` must hold ``depth`` bytes after every start.  Returns the order
    (places in ``starts``), and for every place in that order the number of
    its group of suffixes equal up to ``depth``."""
    words = np.append(eight_at(text), np.zeros(8, np.uint64))
    shallow = min(SHALLOW, depth // 8 * 8)
    order = np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    new[:1] = True
    for at in range(0, shallow, 8):
        open_ = _in_groups(new)
        if not len(open_):
            break
        rows, group = order[open_], np.cumsum(new)[open_]
        keys = words[starts[rows] + at]
        by_key = np.argsort(keys) if at == 0 else np.lexsort((keys, group))
        order[open_], keys = rows[by_key], keys[by_key]
        new[open_[1:]] |= keys[1:] != keys[:-1]
    _blind_tries(words, starts, order, new, shallow, depth)
    return order, np.cumsum(new) - 1


def _in_groups(new: np.ndarray) -> np.ndarray:
    """Places that lie in groups of two or more."""
    return np.flatnonzero(~(new & np.append(new[1:], True)))


def _blind_tries(words: np.ndarray, starts: np.ndarray, order: np.ndarray, new: np.ndarray,
                 common: int, depth: int) -> None:
    """Finish groups that share ``common`` bytes, one trie level a round: find
    where the members of a group first differ from its first member, and
    branch on the byte at the earliest such position."""
    open_ = _in_groups(new)
    while len(open_):
        rows = order[open_]
        heads = np.flatnonzero(new[open_])
        sizes = np.diff(np.append(heads, len(open_)))
        leader = np.repeat(starts[rows[heads]], sizes)
        own = starts[rows]
        same = np.full(len(rows), depth)
        left = np.arange(len(rows))
        for at in range(common, depth, 8):
            differ = words[own[left] + at] ^ words[leader[left] + at]
            if at + 8 > depth:
                differ &= np.uint64(2**64 - (1 << 8 * (at + 8 - depth)))
            hit = np.flatnonzero(differ)
            octets = differ[hit].astype(">u8").view(np.uint8).reshape(-1, 8)
            same[left[hit]] = at + (octets != 0).argmax(axis=1)
            left = left[differ == 0]
            if not len(left):
                break
        branch = np.repeat(np.minimum.reduceat(same, heads), sizes)
        going = branch < depth
        open_, rows, own, branch = open_[going], rows[going], own[going], branch[going]
        if not len(open_):
            return
        byte = words[own + branch] >> np.uint64(56)
        group = np.cumsum(new[open_])
        by_byte = np.lexsort((byte, group))
        order[open_] = rows[by_byte]
        byte = byte[by_byte]
        split = np.append(False, byte[1:] != byte[:-1])
        new[open_] |= split
        first, last = new[open_], np.append(new[open_][1:], True)
        open_ = open_[~(first & last)]

