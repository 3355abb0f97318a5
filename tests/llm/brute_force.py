"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(text: str | None, n: int = 5) -> set[tuple]:
    lowercase_words = words(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    return (
        set(sliding_windows(lowercase_words, min(n, len(lowercase_words))))
        if lowercase_words
        else set()
    )


def jaccard_join(
    texts: dict[int, str | None], n: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    """Return each document's ID, shingle count, connected component and number of near-duplicates.

    Every pair of documents that shares a shingle is compared.
    """
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    neighbors = {}
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other
            for shingle in doc_shingles
            for other in inverted_index[shingle]
            if other != doc_id
        )
        union_sizes = {
            other: len(doc_shingles) + len(shingle_sets[other]) - overlap
            for other, overlap in overlaps.items()
        }
        neighbors[doc_id] = [
            other
            for other, overlap in overlaps.items()
            if overlap >= threshold * union_sizes[other]
        ]
    components = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


def deduplicate_passages(
    texts: dict[int, str | None], width: int = 50
) -> dict[int, list[str]]:
    """Return each document's words, excluding any ``width``-word passage that occurs in a document with a lower ID."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        doc_words = words(texts[doc_id])
        ngrams = [" ".join(window) for window in sliding_windows(doc_words, width)]
        duplicate_positions = {
            i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(start, start + width)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(doc_words) if i not in duplicate_positions
        ]
        seen.update(ngrams)
    return deduplicated


def compute_quality_metrics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = (text or "").split("\n")
    counts = Counter(sliding_windows(doc_words, 5))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(sliding_windows(doc_words, 5))
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(count - 1 for line, count in Counter(lines).items() if words(line)),
        len(repeated_positions),
        len(doc_words) < 10 or 100 * len(repeated_positions) > 20 * len(doc_words),
    )
