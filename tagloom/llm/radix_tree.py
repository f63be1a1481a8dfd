"""An adaptive radix tree over byte strings.

Each node has the smallest layout that holds its children and grows when they
don't fit: a short list of bytes searched in order for up to 4 or 16 children,
a table of positions for up to 48, one place per byte beyond. Bytes without a
branch are kept with the node below them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

SMALL, MEDIUM, LARGE = (4, 16), 48, 256


class Node:
    """``path``: the bytes that lead here from the parent, the branching one first."""

    __slots__ = ("path", "room", "index", "below", "value")

    def __init__(self, path: bytes, value: object = None):
        self.path, self.value = path, value
        self.room, self.index, self.below = SMALL[0], bytearray(), []

    def child(self, byte: int) -> "Node | None":
        if self.room == LARGE:
            return self.below[byte]
        if self.room == MEDIUM:
            return self.below[self.index[byte] - 1] if self.index[byte] else None
        at = self.index.find(byte)
        return self.below[at] if at >= 0 else None

    def add(self, node: "Node") -> None:
        byte = node.path[0]
        if self.room < LARGE and len(self.below) == self.room:
            self._grow()
        if self.room == LARGE:
            self.below[byte] = node
            return
        self.below.append(node)
        if self.room == MEDIUM:
            self.index[byte] = len(self.below)
        else:
            self.index.append(byte)

    def _grow(self) -> None:
        if self.room == SMALL[0]:
            self.room = SMALL[1]
        elif self.room == SMALL[1]:
            places = bytearray(256)
            for at, byte in enumerate(self.index):
                places[byte] = at + 1
            self.room, self.index = MEDIUM, places
        else:
            self.room, self.below = LARGE, [self.below[at - 1] if at else None for at in self.index]

    def children(self) -> Iterator["Node"]:
        return filter(None, self.below)

    def cut(self, length: int) -> "Node":
        """Puts a node after the first ``length`` bytes of the path; what was here moves below it."""
        lower = Node(self.path[length:], self.value)
        lower.room, lower.index, lower.below = self.room, self.index, self.below
        self.path, self.value = self.path[:length], None
        self.room, self.index, self.below = SMALL[0], bytearray(), []
        self.add(lower)
        return self


def insert(root: Node, key: bytes, value: object) -> None:
    """Adds a key that isn't in the tree yet. The root has an empty path."""
    node, at = root, 0
    while at < len(key):
        following = node.child(key[at])
        if following is None:
            node.add(Node(key[at:], value))
            return
        path = following.path
        if not key.startswith(path, at):
            following.cut(len(os.path.commonprefix((path, key[at:at + len(path)]))))
        node, at = following, at + len(following.path)
    node.value = value
