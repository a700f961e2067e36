"""A balanced search tree (AVL) of shards, ordered by remaining capacity."""

from typing import NamedTuple

Entry = tuple[int, int]


class _Node(NamedTuple):
    left: "_Node | None"
    entry: Entry
    right: "_Node | None"
    height: int


class GapTree:
    """Sorted ``(gap, shard)`` entries, where a gap is remaining capacity. Operations are O(log n)."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    def add(self, gap: int, shard: int) -> None:
        """Insert a shard with its remaining capacity."""
        self._root = _insert(self._root, (gap, shard))

    def pop_tightest(self, size: int) -> Entry | None:
        """Pop the smallest gap of at least ``size``, if any. Ties go to the lowest shard."""
        self._root, entry = _pop(self._root, size)
        return entry

    def pop_widest(self) -> Entry:
        """Pop the largest gap. Ties go to the lowest shard. The tree must not be empty."""
        node = self._root
        while node.right:
            node = node.right
        return self.pop_tightest(node.entry[0])


def _insert(node: _Node | None, entry: Entry) -> _Node:
    if node is None:
        return _make_node(None, entry, None)
    if entry < node.entry:
        return _rebalance(_insert(node.left, entry), node.entry, node.right)
    return _rebalance(node.left, node.entry, _insert(node.right, entry))


def _pop(node: _Node | None, size: int) -> tuple[_Node | None, Entry | None]:
    if node is None:
        return None, None
    if node.entry[0] < size:
        right, entry = _pop(node.right, size)
        return _rebalance(node.left, node.entry, right), entry
    left, entry = _pop(node.left, size)
    if entry:
        return _rebalance(left, node.entry, node.right), entry
    right, successor = _pop(node.right, size)
    return (_rebalance(left, successor, right) if successor else left), node.entry


def _rebalance(left: _Node | None, entry: Entry, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most 2, rotating if the difference is 2."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(inner) > _height(outer):
            outer = _make_node(outer, pivot, inner.left)
            pivot = inner.entry
            inner = inner.right
        return _make_node(outer, pivot, _make_node(inner, entry, right))
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(inner) > _height(outer):
            inner, pivot, outer = (
                inner.left,
                inner.entry,
                _make_node(inner.right, pivot, outer),
            )
        return _make_node(_make_node(left, entry, inner), pivot, outer)
    return _make_node(left, entry, right)


def _make_node(left: _Node | None, entry: Entry, right: _Node | None) -> _Node:
    return _Node(left, entry, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
