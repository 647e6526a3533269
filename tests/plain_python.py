"""Naive pure-Python reference implementations used to verify the more complex Spark operations."""

from collections import defaultdict

from peneira.functions.vocabulary import ENCODING_REPAIRS


def repair(text: str) -> str:
    for old, new in ENCODING_REPAIRS:
        text = text.replace(old, new)
    return text


def _is_word_char(text: str, index: int) -> bool:
    return 0 <= index < len(text) and (text[index].isalnum() or text[index] == "_")


def _replace_where(text: str, old: str, new: str, predicate) -> str:
    """Replace case-insensitive matches of ``old`` from left to right where ``predicate(start, end)`` is true."""
    parts, start = [], 0
    while start < len(text):
        end = start + len(old)
        is_match = text[start:end].lower() == old.lower() and predicate(start, end)
        parts.append(new if is_match else text[start])
        start = end if is_match else start + 1
    return "".join(parts)


def replace_term(text: str, old: str, new: str) -> str:
    def are_word_boundaries(*positions: int) -> bool:
        return all(
            _is_word_char(text, pos - 1) != _is_word_char(text, pos)
            for pos in positions
        )

    return (
        _replace_where(text, old, new, are_word_boundaries)
        if old in text.lower()
        else text
    )


def replace_terms(text: str, terms) -> str:
    for term in terms:
        text = replace_term(text, *term)
    return text


def apply_user_rule(text: str, match_type: str, old: str, new: str) -> str:
    if match_type == "whole":
        return new if text == old else text
    if match_type == "substring":
        return text.replace(old, new)
    return _replace_where(
        text,
        old,
        new,
        lambda start, end: not _is_word_char(text, start - 1)
        and not _is_word_char(text, end),
    )


def to_mojibake(text: str) -> str:
    return "".join(
        bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in text.encode()
    )


def restore(text: str) -> tuple[str, int]:
    try:
        decoded = b"".join(
            char.encode("latin-1" if char <= "\xff" else "cp1252") for char in text
        ).decode()
    except UnicodeError:
        return text, 0
    if decoded == text:
        return text, 0
    restored, n_layers = restore(decoded)
    return restored, n_layers + 1


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def find_connected_components(edges) -> set[frozenset]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        components.add(frozenset(component))
        unvisited -= component
    return components


def area_under_roc(labels_and_scores) -> float:
    pos_scores = [score for label, score in labels_and_scores if label]
    neg_scores = [score for label, score in labels_and_scores if not label]
    return (
        sum((pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores)
        / len(pos_scores)
        / len(neg_scores)
    )
