"""A radix trie that finds exact duplicate texts by comparing their bytes."""

from collections.abc import Iterator


class Node:
    """A trie node with its incoming edge. Terminal nodes hold a text's ``rows`` and ``lowest_id``."""

    __slots__ = ("edge", "children", "lowest_id", "rows")

    def __init__(self, edge: bytes) -> None:
        self.edge = edge
        self.children: dict[int, Node] = {}
        self.lowest_id: int | None = None
        self.rows: list[int] = []


def _common_prefix_length(edge: bytes, text: bytes, start: int) -> int:
    """Return the common prefix length of ``edge`` and ``text[start:]``, assumed to be at least 1."""
    if text.startswith(edge, start):
        return len(edge)
    low, high = 1, len(edge)
    while high - low > 1:
        probe = min(2 * low, (low + high) // 2)
        if text.startswith(edge[low:probe], start + low):
            low = probe
        else:
            high = probe
    return low


class RadixTrie:
    """A trie that stores common prefixes once, with nodes only where texts branch or end."""

    def __init__(self) -> None:
        self._root = Node(b"")

    def insert(self, text: bytes, doc_id: int, row_index: int) -> None:
        """Insert a text and record its row index on the terminal node."""
        node, depth = self._root, 0
        while depth < len(text):
            child = node.children.get(text[depth]) or Node(text[depth:])
            prefix_length = _common_prefix_length(child.edge, text, depth)
            if prefix_length < len(child.edge):
                split_node = Node(child.edge[:prefix_length])
                split_node.children[child.edge[prefix_length]] = child
                child.edge, child = child.edge[prefix_length:], split_node
            node.children[text[depth]] = child
            node, depth = child, depth + prefix_length
        node.lowest_id = min(node.lowest_id, doc_id) if node.rows else doc_id
        node.rows.append(row_index)

    def terminals(self) -> Iterator[Node]:
        """Yield the terminal node of each distinct text."""
        stack = [self._root]
        while stack:
            node = stack.pop()
            stack += node.children.values()
            if node.rows:
                yield node
