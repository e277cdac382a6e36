"""Radix tries over whole texts: nodes share what texts have in common, terminals hold the smallest id."""

from __future__ import annotations

from bisect import bisect


class Node:
    """The end of an edge with the bytes ``label``; ``least`` is the smallest id of the texts that end here."""

    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes):
        self.label, self.children, self.least = label, {}, None


def _shared(a: bytes, b: bytes, at: int) -> int:
    """Length of the common beginning of ``a`` and of ``b`` from ``at``; compares in doubling, then halving steps."""
    done, step = 0, 8
    while done + step <= min(len(a), len(b) - at) and a[done : done + step] == b[at + done : at + done + step]:
        done, step = done + step, 2 * step
    return done + bisect(
        range(1, min(step, len(a) - done, len(b) - at - done) + 1),
        0,
        key=lambda n: a[done : done + n] != b[at + done : at + done + n],
    )


class TextTrie:
    """A compressed trie of texts as bytes."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, text: bytes, text_id: object) -> Node:
        """Adds a text and returns its terminal, which stays the same when more texts follow.

        A missing id leaves the terminal's smallest id as it is.
        """
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                same = _shared(child.label, text, at)
                fork = node.children[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                fork.children[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
        if text_id is not None and (node.least is None or text_id < node.least):
            node.least = text_id
        return node


def separators(texts: list[bytes], parts: int) -> list[bytes]:
    """At most ``parts`` - 1 prefixes that cut the ordered texts into even ranges.

    Each is the shortest prefix that tells a text from the one before it, so it is as long as the texts
    around it demand. Equal texts always fall into the same range.
    """
    ordered = sorted(texts)
    cuts = []
    for i in range(1, parts):
        at = i * len(ordered) // parts
        if at and ordered[at] != ordered[at - 1]:
            cuts.append(ordered[at][: _shared(ordered[at - 1], ordered[at], 0) + 1])
    return sorted(set(cuts))
