"""Deep-shallow sorting of long strings, with the lengths of the prefixes that neighbours share."""

from __future__ import annotations

import numpy as np

#: Bytes that multikey quicksort compares before blind tries take over.
SHALLOW = 16


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class BlindTrie:
    """Branch depths and branching bytes only; a string is compared once, with the leaf its branches lead to.

    A node is [depth, {byte: child}], a leaf the index of its string. A string that ends at a
    branch is under -1, before all bytes.
    """

    def __init__(self, strings: list[bytes], first: int) -> None:
        self.strings, self.root = strings, first

    def add(self, new: int) -> None:
        text, node = self.strings[new], self.root
        while isinstance(node, list):
            depth, children = node
            node = children.get(text[depth] if depth < len(text) else -1)
            if node is None:
                node = next(iter(children.values()))
        other = self.strings[node]
        depth = shared_prefix(text, other)
        own, theirs = (s[depth] if depth < len(s) else -1 for s in (text, other))
        above, node = None, self.root
        while isinstance(node, list) and node[0] < depth:
            above, branch = node, text[node[0]]
            node = node[1][branch]
        if isinstance(node, list) and node[0] == depth:
            node[1][own] = new
            return
        split = [depth, {own: new, theirs: node}]
        if above is None:
            self.root = split
        else:
            above[1][branch] = split

    def in_order(self) -> tuple[list[int], list[int]]:
        """Indices in the order of their strings, and what each shares with the one before (0 for the first)."""
        order, shared, stack = [], [], [(self.root, 0)]
        while stack:
            node, depth = stack.pop()
            if isinstance(node, list):
                children = [node[1][b] for b in sorted(node[1])]
                stack.extend((child, node[0]) for child in children[:0:-1])
                stack.append((children[0], depth))
            else:
                order.append(node)
                shared.append(depth)
        return order, shared


def deep_shallow_sort(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sort distinct strings; return their order and the prefix length each shares with the one before it.

    Multikey quicksort works on eight bytes at a time up to a shallow depth. Strings that agree up to there
    share long prefixes as a rule, and a blind trie orders each such group.
    """
    heads = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), ">u8").reshape(-1, SHALLOW // 8).astype(np.uint64)
    groups: list[np.ndarray] = []
    stack = [(np.arange(len(strings)), 0)]
    while stack:
        rows, word = stack.pop()
        if len(rows) < 2 or word == SHALLOW // 8:
            groups.append(rows)
            continue
        keys = heads[rows, word]
        pivot = keys[len(keys) // 2]
        parts = (rows[keys > pivot], word), (rows[keys == pivot], word + 1), (rows[keys < pivot], word)
        stack.extend(part for part in parts if len(part[0]))
    order, shared = [], []
    for rows in groups:
        trie = BlindTrie(strings, int(rows[0]))
        for row in rows[1:].tolist():
            trie.add(row)
        own, depths = trie.in_order()
        if order:
            depths[0] = shared_prefix(strings[order[-1]], strings[own[0]])
        order += own
        shared += depths
    return np.array(order, np.int64), np.array(shared, np.int64)
