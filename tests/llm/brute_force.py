"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def base_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def find_repeated_spans(
    texts: Sequence[str | None], window: int
) -> list[list[tuple[int, int]]]:
    """Return, for each text, the maximal byte ranges covered by windows that occur more than once."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    spans_per_text = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"x" * window
        spans_per_text.append(
            [match.span() for match in re.finditer(b"x+", repeat_mask)]
        )
    return spans_per_text


def get_retained_segments(
    text: str | None, spans: Sequence[tuple[int, int]]
) -> list[bytes]:
    data = (text or "").encode()
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def compute_component_ids(
    texts: Mapping[int, str | None], shingle_size: int
) -> dict[int, int]:
    """Map each id to the lowest id in its connected component.

    Compares all pairs of texts and links those with a Jaccard similarity of at least 0.8.
    """
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    neighbours = defaultdict(list)
    for a, b in combinations(shingles, 2):
        n_common = len(shingles[a] & shingles[b])
        if n_common and 100 * n_common >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_common
        ):
            neighbours[a].append(b)
            neighbours[b].append(a)
    component_ids: dict[int, int] = {}
    for doc_id in sorted(shingles):
        stack = [doc_id]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = doc_id
                stack += neighbours[node]
    return component_ids
