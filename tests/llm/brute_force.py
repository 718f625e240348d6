"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np

Docs = Sequence[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words: Sequence[str], length: int) -> list[tuple[str, ...]]:
    return (
        [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        if length
        else []
    )


def shingles(text: str | None, length: int = 5) -> set:
    words = split_words(ascii_lower(text))
    return set(windows(words, min(length, len(words))))


def links(
    docs: Docs, length: int = 5, threshold_pct: int = 80
) -> list[tuple[int, int, float]]:
    sets = [
        (doc_id, ngrams)
        for doc_id, text in docs
        if doc_id is not None and (ngrams := shingles(text, length))
    ]
    overlaps = (
        (a, b, len(left & right), len(left) + len(right))
        for (a, left), (b, right) in combinations(sets, 2)
    )
    unions = ((a, b, overlap, total - overlap) for a, b, overlap, total in overlaps)
    return [
        (*sorted((a, b)), overlap / union)
        for a, b, overlap, union in unions
        if 100 * overlap >= threshold_pct * union
    ]


def find_connected_components(
    docs: Docs, length: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    components = {doc_id: {doc_id} for doc_id, _ in docs}
    for src, dst, _ in links(docs, length, threshold_pct):
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return [
        (doc_id, len(shingles(text, length)), min(components[doc_id]))
        for doc_id, text in docs
    ]


def remove_duplicate_substrings(
    docs: Docs, window: int = 13
) -> list[tuple[int | None, int, int, str]]:
    """Return each document's ID, word count, removed word count, and remaining words joined by spaces."""
    min_doc_ids = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: -doc[0]
    ):
        min_doc_ids |= dict.fromkeys(windows(split_words(text), window), doc_id)
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        starts = (
            []
            if doc_id is None
            else [
                i
                for i, ngram in enumerate(windows(words, window))
                if min_doc_ids[ngram] < doc_id
            ]
        )
        removed = {start + offset for start in starts for offset in range(window)}
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return rows


def contamination(
    docs: Docs, items: Docs, window: int = 10
) -> list[tuple[int | None, int, list[int], list[str]]]:
    """Return each document's ID, word count, matched word positions, and matched benchmark item IDs."""
    ngram_index = {}
    for item_id, text in items:
        for ngram in windows(
            words := split_normalized_words(text), min(window, len(words))
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    rows, lengths = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return rows


def find_spelling_variants(counts: dict[str, int], min_ratio: int = 5) -> list[tuple]:
    """Find spelling variants by looking up every single-character edit of each word in the vocabulary."""
    alphabet = set("".join(counts))

    def find_neighbours(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            head + char + rest
            for head, tail in splits
            for char in {"", *alphabet}
            for rest in (tail, tail[1:])
        }
        return (edits & counts.keys()) - {word}

    neighbours = {
        word: sorted(find_neighbours(word), key=lambda other: (-counts[other], other))
        for word in counts
    }
    corrections = {
        word: ranked[0]
        for word, ranked in neighbours.items()
        if ranked and counts[ranked[0]] >= min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def find_identifier_spans(text: str) -> list[tuple[str, int, int]]:
    """Find email, IP address, card and phone number spans using simple backtracking regexes."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def luhn_sum(match: str) -> int:
        return sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(match)))
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and luhn_sum(match) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build a dictionary-based trie of the conversations and aggregate node statistics bottom-up."""
    nodes = {}
    for conv_id, turns in sorted(conversations.items()):
        node = None
        for depth, turn in enumerate([("", ""), *turns]):
            new_node = {
                "parent": node,
                "depth": depth,
                "text": turn[1],
                "members": [],
                "ends": [],
                "children": [],
            }
            node = nodes.setdefault((id(node), turn), new_node)
            node["members"].append(conv_id)
        node["ends"].append(str(conv_id))
    rows = []
    for node in reversed(nodes.values()):
        parent, members, children = node["parent"], node["members"], node["children"]
        n_leaves = sum(child[0] for child in children) or 1
        saved_chars = sum(child[1] for child in children) + (len(members) - 1) * len(
            node["text"]
        )
        if parent:
            parent["children"].append((n_leaves, saved_chars))
        terminal_ids_hash = hashlib.sha256(",".join(node["ends"]).encode()).hexdigest()
        position = members[0], node["depth"], parent and parent["members"][0]
        rows.append(
            (
                *position,
                len(members),
                len(children),
                n_leaves,
                saved_chars,
                terminal_ids_hash,
            )
        )
    return sorted(rows)


def to_dense(features) -> np.ndarray:
    """Convert a sparse matrix to a dense array, dropping unused columns."""
    _, columns = np.unique(features.columns, return_inverse=True)
    matrix = np.zeros((len(features.sizes), columns.max() + 1))
    matrix[np.repeat(np.arange(len(matrix)), features.sizes), columns] = features.values
    return matrix


def minimize_newton(loss: Callable[[np.ndarray], float], x0: np.ndarray) -> np.ndarray:
    """Minimize ``loss`` using Newton's method with a finite-difference gradient and Hessian."""
    point, steps = x0, 1e-4 * np.eye(len(x0))

    def gradient(func: Callable, x: np.ndarray) -> np.ndarray:
        return np.array([func(x + step) - func(x - step) for step in steps]) / 2e-4

    for _ in range(10):
        point = point - np.linalg.solve(
            gradient(lambda x: gradient(loss, x), point), gradient(loss, point)
        )
    return point
