"""Single-process reference implementations of the operators."""

import hashlib
import re
from collections import Counter
from itertools import combinations

from tests.llm.corpus import split_words
from zonelake.llm.jaccard import SimilarityConfig


def find_exact_duplicates(texts: list[str | None]) -> list[dict]:
    normalized = [re.sub(r"[ \t-\r]+", " ", text or "") for text in texts]
    return [
        {
            "doc_id": doc_id,
            "keep_id": normalized.index(text),
            "group_size": normalized.count(text),
            "kept": normalized.index(text) == doc_id,
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in enumerate(normalized)
    ]


def find_repeated_passages(texts: list[str | None], length: int) -> list[dict]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)]
        for text in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    rows = []
    for doc_id, text in enumerate(encoded):
        mask = bytearray(len(text))
        for start, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", mask)
        ]
        retained = bytes(byte for byte, is_removed in zip(text, mask) if not is_removed)
        rows.append(
            {"doc_id": doc_id, "n_bytes": len(text), "removed": spans, "kept": retained}
        )
    return rows


def find_near_duplicates(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[dict]:
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and 100 * len(a & b) >= similarity.percent * len(a | b):
            min_id, max_id = sorted((components[i], components[j]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": components[doc_id],
        }
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def compute_base_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def find_base_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        terms = [
            d * 2 - 9 * (d > 4) if i % 2 else d
            for i, d in enumerate(get_digits(value)[::-1])
        ]
        return 13 <= len(terms) <= 19 and sum(terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
