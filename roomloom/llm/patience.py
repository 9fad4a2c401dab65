"""Patience alignment of two word sequences."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def _unique_word_positions(
    words: Sequence[str], start: int, stop: int
) -> dict[str, int | None]:
    """Map each word in a range to its position, or to ``None`` if it occurs more than once."""
    positions: dict[str, int | None] = {}
    for pos in range(start, stop):
        positions[words[pos]] = None if words[pos] in positions else pos
    return positions


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def align(text: Sequence[str], template: Sequence[str], seed_pair: Pair) -> list[Pair]:
    """Return the ordered position pairs of matching words, anchored at ``seed_pair``.

    Within a gap, words that occur exactly once on each side are candidate anchors, and their
    longest increasing subsequence is kept. The gaps between anchors are aligned the same way,
    since a word that repeats overall is often unique within a gap. Matches are also extended over
    adjacent equal words.
    """
    pairs = [seed_pair]
    gaps = list(pairwise([(-1, -1), seed_pair, (len(text), len(template))]))
    while gaps:
        (i, j), (i_end, j_end) = gaps.pop()
        while (
            j >= 0
            and i + 1 < i_end
            and j + 1 < j_end
            and text[i + 1] == template[j + 1]
        ):
            i, j = i + 1, j + 1
            pairs.append((i, j))
        while j + 1 < j_end < len(template) and i + 1 < i_end:
            if text[i_end - 1] != template[j_end - 1]:
                break
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        template_positions = _unique_word_positions(template, j + 1, j_end)
        candidates = [
            (pos, template_positions[word])
            for word, pos in _unique_word_positions(text, i + 1, i_end).items()
            if pos is not None and template_positions.get(word) is not None
        ]
        if anchors := longest_increasing_subsequence(candidates):
            pairs += anchors
            gaps += pairwise([(i, j), *anchors, (i_end, j_end)])
    return sorted(pairs)
