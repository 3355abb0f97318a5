"""A word-level Aho-Corasick automaton for one shard of passages."""

from collections.abc import Iterator, Sequence

import ahocorasick

# Each word is encoded as two symbols from disjoint alphabets. This aligns matches to word boundaries and keeps
# the branching factor low, which matters because the automaton scans a node's children linearly.
_LEADS = 128
_FIRST_LEAD = 0x100
_FIRST_TRAIL = 0x10000
_UNKNOWN_WORD = "??"


class PhraseAutomaton:
    """Finds every occurrence of the given passages. Words are compared exactly, so there are no false positives."""

    def __init__(self, passages: Sequence[bytes], sources: Sequence[int]):
        self._spelling: dict[bytes, str] = {}
        self._automaton = ahocorasick.Automaton()
        for passage, source in zip(passages, sources):
            words = passage.split()
            for word in set(words).difference(self._spelling):
                trail, lead = divmod(len(self._spelling), _LEADS)
                self._spelling[word] = chr(_FIRST_LEAD + lead) + chr(
                    _FIRST_TRAIL + trail
                )
            self._automaton.add_word(self._spell(words), (len(words), source))
        self._automaton.make_automaton()

    def _spell(self, words: list[bytes]) -> str:
        return "".join([self._spelling.get(word, _UNKNOWN_WORD) for word in words])

    def spans(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield matches as ``(start, stop, source)`` using word offsets, merging overlaps from the same source."""
        if not self._spelling:
            return
        open_spans: dict[int, tuple[int, int]] = {}
        for end_index, (length, source) in self._automaton.iter(
            self._spell(text.split())
        ):
            stop = end_index // 2 + 1
            start, previous_stop = open_spans.get(source, (stop, stop))
            if previous_stop < stop - length:
                yield start, previous_stop, source
                start = stop
            open_spans[source] = min(start, stop - length), stop
        yield from (
            (start, stop, source) for source, (start, stop) in open_spans.items()
        )
