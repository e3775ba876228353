"""Naive reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, cycle, groupby

Document = tuple[int | None, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def nulls_last(value: object) -> tuple:
    return (value is None, 0 if value is None else value)


def repeated_substrings(documents: Sequence[Document], length: int = 50) -> list[tuple]:
    """Deduplicate substrings; return (id, total bytes, removed bytes, removed spans, remainder digest) per document."""
    seen, result = set(), []
    for doc_id, rows in groupby(
        sorted(documents, key=lambda row: nulls_last(row[0])), key=lambda row: row[0]
    ):
        doc_windows = set()
        for _, text in rows:
            data = (text or "").encode()
            removed = bytearray(len(data))
            for start in range(len(data) - length + 1):
                doc_windows.add(window := data[start : start + length])
                if window in seen:
                    removed[start : start + length] = b"\1" * length
            remaining = bytes(
                byte for byte, is_removed in zip(data, removed) if not is_removed
            )
            result.append(
                (
                    doc_id,
                    len(data),
                    sum(removed),
                    len(re.findall(b"\1+", removed)),
                    sha256(remaining),
                )
            )
        seen |= doc_windows
    return result


def shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: Sequence[frozenset], threshold: str
) -> set[tuple[int, int]]:
    """Return the index pairs of overlapping sets whose Jaccard similarity is at least ``threshold``."""
    postings = defaultdict(list)
    for index, members in enumerate(sets):
        for member in members:
            postings[member].append(index)
    candidates = {
        pair
        for indices in set(map(tuple, postings.values()))
        for pair in combinations(indices, 2)
    }
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in candidates)
    return {
        (a, b)
        for a, b, overlap in overlaps
        if overlap >= Fraction(threshold) * (len(sets[a]) + len(sets[b]) - overlap)
    }


def jaccard_components(
    documents: Sequence[Document], width: int, threshold: str
) -> list[tuple]:
    """Return (id, shingle count, smallest id in the connected component) for each document."""
    documents = sorted(documents, key=lambda row: nulls_last(row[0]))
    sets = [shingles(text, width) for _, text in documents]
    labels = list(range(len(sets)))
    edges = find_similar_pairs(sets, threshold)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [
        (row[0], len(members), documents[label][0])
        for row, members, label in zip(documents, sets, labels)
    ]


def base_statistics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams; flag fixed-rule failure."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    fails_rules = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        fails_rules,
    )


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def mix_targets(
    sizes: dict[str | None, int],
    weights: Iterable[float],
    budget_ratio: float,
    max_epochs: int,
) -> dict:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the remainder."""
    active_weights = dict(zip(sorted(sizes, key=nulls_last), cycle(weights)))
    targets, budget = {}, budget_ratio * sum(sizes.values())
    while active_weights:
        allocations = {
            source: budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        exhausted = [
            source
            for source in allocations
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not exhausted:
            return targets | allocations
        for source in exhausted:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del active_weights[source]
    return targets


def conversation_digests(rows: Iterable[Sequence]) -> list[tuple]:
    """Aggregate (conv_id, turn, role, text) rows by conversation.

    Return (id, turn count, transcript digest, assistant text length, assistant text digest) for each conversation.
    """
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((nulls_last(turn), role or "", text or ""))
    result = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        assistant_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        result.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return result
