"""Plain Python statements of what the distributed operators compute."""

from __future__ import annotations


def components(ids, links) -> dict:
    """Smallest reachable id of every id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}
