"""Deep-shallow suffix sorting.

Suffixes are first ordered by a multikey quicksort whose characters are eight
bytes wide: one pass sorts every group that is still tied by its next eight
bytes.  Groups that still tie at a shallow depth share long prefixes, on which
such passes are wasted; each is ordered by a blind trie, which looks at one bit
per branch and compares whole strings once per insertion.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.buffers import U64

SHALLOW = 64


def trie_order(values: list[int], bits: int) -> tuple[list[int], list[int]]:
    """Order of equally long bit strings and the bits each shares with the one before."""
    root: int | list = 0
    same: dict[int, list[int]] = {0: [0]}
    for i in range(1, len(values)):
        x = values[i]
        node = root
        while type(node) is list:
            node = node[1 + (x >> (bits - 1 - node[0]) & 1)]
        differing = (x ^ values[node]).bit_length()
        if not differing:
            same[node].append(i)
            continue
        at = bits - differing
        above, node = None, root
        while type(node) is list and node[0] < at:
            above, side = node, 1 + (x >> (bits - 1 - node[0]) & 1)
            node = node[side]
        branch = [at, node, i] if x >> (differing - 1) & 1 else [at, i, node]
        same[i] = [i]
        if above is None:
            root = branch
        else:
            above[side] = branch
    order, shared, stack, common = [], [], [(root, 0)], 0
    while stack:
        node, common = stack.pop()
        while type(node) is list:
            stack.append((node[2], node[0]))
            node = node[1]
        members = same[node]
        order += members
        shared.append(common)
        shared += [bits] * (len(members) - 1)
    return order, shared


def suffix_order(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int,
                 shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``length``-byte strings at ``starts`` within their groups.

    Returns the order and, for each string, the number of leading bytes that it
    shares with the one before it in its group.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.zeros(len(data) + 1, dtype=U64)
    for i in range(8):
        words |= padded[i: i + len(words)].astype(U64) << U64(56 - 8 * i)
    order = np.argsort(groups, kind="stable")
    lcp = np.zeros(len(order), dtype=np.int64)
    tied = np.arange(len(order))
    label = groups[order]
    depth = 0
    while True:
        more = np.zeros(len(tied) + 1, dtype=bool)
        more[1:-1] = label[1:] == label[:-1]
        keep = more[1:] | more[:-1]
        tied, label = tied[keep], label[keep]
        if not len(tied) or depth + 8 > min(shallow, length):
            break
        key = words[starts[order[tied]] + depth]
        by_key = np.lexsort((key, label))
        order[tied] = order[tied][by_key]
        key = key[by_key]
        differs = np.ones(len(tied), dtype=bool)
        differs[1:] = (key[1:] != key[:-1]) | (label[1:] != label[:-1])
        split = np.flatnonzero(differs[1:] & (label[1:] == label[:-1])) + 1
        unlike = key[split] ^ key[split - 1]
        lcp[tied[split]] = depth + sum((unlike >> U64(8 * i)) == 0 for i in range(1, 8))
        label = np.cumsum(differs)
        depth += 8
    if len(tied):
        raw, width = data.tobytes(), 8 * (length - depth)
        first = np.append(np.flatnonzero(np.diff(label, prepend=-1)), len(tied)).tolist()
        where = starts[order[tied]].tolist()
        deep, common = np.empty(len(tied), dtype=np.int64), np.empty(len(tied), dtype=np.int64)
        for lo, hi in zip(first[:-1], first[1:]):
            values = [int.from_bytes(raw[s + depth: s + length]) for s in where[lo:hi]]
            own, shared = trie_order(values, width)
            deep[lo:hi], common[lo:hi] = own, shared
            deep[lo:hi] += lo
            common[lo] = -1
        lcp[tied] = np.where(common < 0, lcp[tied], depth + common // 8)
        order[tied] = order[tied[deep]]
    return order, lcp
