"""Prefix filtering with token combinations: any two similar sets share at least one signature.

A token is a 56-bit hash with its frequency level in the high byte, so that sorting puts rare tokens first. Rare tokens
are indexed individually. Frequent ones would produce many false candidates, so they are indexed in pairs or triples,
and the prefix is extended to compensate (Wang et al., Local Similarity Search for Unstructured Text, 2016).
"""

from fractions import Fraction
from math import ceil

import numpy as np

from legwork.llm.ragged import ranges, runs, hash64

HASH_BITS = 56

# Tokens in over 2 ** 4 documents are indexed in pairs, and those in over 2 ** 8 in triples.
CLASS_LEVELS = (4, 8)


def add_frequency_levels(hashes: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    return hashes | np.ceil(np.log2(frequencies)).astype(np.int64) << HASH_BITS


def _hash_combinations(
    tokens: np.ndarray, widths: np.ndarray, num_groups: int, coverage: int
) -> np.ndarray:
    """Hash every combination of ``width`` tokens from the same group, in the shortest prefix with the given coverage.

    Each frequency class is hash-partitioned into ``num_groups`` groups, which keeps the number of combinations
    proportional to the set size. A set that shares no combination from a group of n tokens is missing at least
    n - width + 1 of them; the coverage of the prefix is the sum of these bounds.
    """
    group_ids = widths * num_groups + tokens % num_groups
    order = np.argsort(group_ids, kind="stable")
    rank_in_group = ranges(0, runs(group_ids[order])[1])
    prefix_end = np.sort(order[rank_in_group >= widths[order] - 1])[coverage - 1]
    prefix_indices = order[order <= prefix_end]
    rank_in_group = rank_in_group[order <= prefix_end]

    token_hashes = hash64(tokens[prefix_indices]).view(np.int64)
    widths = widths[prefix_indices]
    first_idx = np.arange(len(prefix_indices))
    hash_sums = token_hashes
    combination_hashes = []
    for width in range(1, len(CLASS_LEVELS) + 2):
        is_complete = widths[first_idx] == width
        combination_hashes.append(hash_sums[is_complete])
        num_extensions = np.where(is_complete, 0, rank_in_group[first_idx])
        first_idx = ranges(first_idx - num_extensions, num_extensions)
        hash_sums = np.repeat(hash_sums, num_extensions) + token_hashes[first_idx]
    return np.concatenate(combination_hashes)


def signatures(
    shared_tokens: np.ndarray, set_size: int, threshold: Fraction
) -> np.ndarray:
    """Compute the signatures of a set from ``shared_tokens``, its sorted tokens that also occur in other sets.

    Requires at least ``threshold * set_size`` shared tokens. Grouping depends on the set size, rounded down to a power
    of two. Signatures are generated for every size class down to that of the smallest possible match, so a similar
    pair shares a signature in the size class of its smaller set.
    """
    min_overlap = ceil(threshold * set_size)
    coverage = len(shared_tokens) - min_overlap + 1
    widths = 1 + np.searchsorted(CLASS_LEVELS, shared_tokens >> HASH_BITS)
    signature_arrays = []
    for power in range(min_overlap.bit_length() - 1, set_size.bit_length()):
        # One pair group plus one triple group cost three tokens of coverage; this group count leaves enough coverage.
        num_groups = int(threshold * 2**power / 6)
        if num_groups and widths[coverage - 1] > 1:
            signature_arrays.append(
                _hash_combinations(shared_tokens, widths, num_groups, coverage)
            )
        else:
            signature_arrays.append(hash64(shared_tokens[:coverage]).view(np.int64))
    return np.unique(np.concatenate(signature_arrays))


def family(shared_tokens: np.ndarray, set_size: int, threshold: Fraction) -> int:
    """Return a key shared by most near-duplicates: the minimum hash among tokens too frequent to be local edits."""
    levels = shared_tokens >> HASH_BITS
    frequent_tokens = shared_tokens[
        levels >= levels[len(shared_tokens) - ceil(threshold * set_size)]
    ]
    return int((frequent_tokens & (1 << HASH_BITS) - 1).min())
