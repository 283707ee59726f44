"""Non-recursive suffix array construction (GSACA) for symbol sequences that fit in one task.

See Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (2016), and
Kasai et al., "Linear-time longest-common-prefix computation in suffix arrays" (2001).
"""

from collections.abc import Sequence
from itertools import chain


def build_suffix_array(symbols: Sequence[int]) -> list[int]:
    """Return the start positions of all suffixes in lexicographic order.

    Symbols must be small non-negative integers.

    Suffixes in a group are ordered by what follows their common Lyndon prefix. Suffixes are visited
    in sorted order, and those whose Lyndon prefix ends just before the current one are placed in
    their group's next free slot. They are found by following the previous-smaller pointers.
    """
    group_ids, previous_smaller, group_heads = _build_lyndon_groups(symbols)
    suffix_array = [0] * len(symbols)
    is_pending = [True] * len(symbols) + [False]
    for current_suffix in chain([len(symbols)], suffix_array):
        start = current_suffix - 1
        while is_pending[start]:
            is_pending[start] = False
            group_id = group_ids[start]
            suffix_array[group_heads[group_id]] = start
            group_heads[group_id] += 1
            start = previous_smaller[start]
    return suffix_array


def build_permuted_lcp_array(
    symbols: Sequence[int], suffix_array: Sequence[int]
) -> list[int]:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order."""
    predecessors = [len(symbols)] * len(symbols)
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        predecessors[start] = prev_start
    with_sentinel = [*symbols, -1]
    lengths, length = [], 0
    for start, prev_start in enumerate(predecessors):
        while with_sentinel[start + length] == with_sentinel[prev_start + length]:
            length += 1
        lengths.append(length)
        if length:
            length -= 1
    return lengths


def _build_lyndon_groups(
    symbols: Sequence[int],
) -> tuple[list[int], list[int], list[int]]:
    """Return each suffix's group and previous smaller suffix, and each group's suffix-array offset.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order.
    Processing a group extends the prefixes of its members' previous smaller suffixes, which move to
    new groups directly above their old ones. Those extended by more members rank higher. On
    completion, all suffixes in a group have the same longest Lyndon prefix.
    """
    group_ids = list(symbols)
    alphabet_size = max(symbols, default=-1) + 1
    members = [[] for _ in range(alphabet_size)]
    for start, symbol in enumerate(symbols):
        members[symbol].append(start)
    prev_group = list(range(-1, alphabet_size - 1))
    next_group = list(range(1, alphabet_size + 1))
    # The extra entry is a sentinel at index -1 that terminates every leftward traversal.
    previous_smaller = [None] * (len(symbols) + 1)
    group_heads = [0] * (alphabet_size + len(symbols))

    current_group = alphabet_size - 1
    n_remaining = len(symbols)
    while current_group >= 0:
        extension_counts = {}
        for start in members[current_group]:
            if group_ids[start] == current_group:
                smaller = start - 1
                while previous_smaller[smaller] is not None:
                    smaller = previous_smaller[smaller]
                previous_smaller[start] = smaller
                n_remaining -= 1
                if smaller >= 0:
                    extension_counts[smaller] = extension_counts.get(smaller, 0) + 1
        group_heads[current_group], members[current_group] = n_remaining, None

        subgroups = {}
        for start, count in extension_counts.items():
            subgroups.setdefault((-count, group_ids[start]), []).append(start)
        for (_, old_group), starts in sorted(subgroups.items()):
            new_group = len(members)
            successor = next_group[old_group]
            members.append(starts)
            prev_group.append(old_group)
            next_group.append(successor)
            prev_group[successor] = next_group[old_group] = new_group
            for start in starts:
                group_ids[start] = new_group
        current_group = prev_group[current_group]
    return group_ids, previous_smaller, group_heads
