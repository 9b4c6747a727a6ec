"""Regex detection of definite PII (base spans) and possible PII (candidate spans).

All searches run in time linear in the text length, even on pathological input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "national_id",
    "iban",
    "secret",
    "birth_date",
    "address",
    "person",
)


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and `stop` is exclusive."""

    kind: str
    start: int
    stop: int


_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV4_ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Except for person names, spans only occur on lines containing one of these characters.
_PII_PREFILTER = re.compile(r"[0-9@(\[=:]")
_NAME = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_NAMES = re.compile(f"{_NAME}(?:[ -]{_NAME})+")
_TITLED_NAME = re.compile(rf"[MDPS](?:rs?|s|rof|ra)\. ({_NAME})(?![ -]?[A-ZÀ-ÖØ-Þ]|\w)")
# Deliberately permissive: labelers filter false positives. A capture group, if any, is the span.
_CANDIDATE_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+ ?[(\[]at[)\]] ?[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)+",
    "ip": r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
    "card": r"(?<![0-9])[0-9]{4}[ -]?[0-9]{4,6}[ -]?[0-9]{4,5}(?:[ -]?[0-9]{4})?(?![0-9])",
    "phone": r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,3}",
    "national_id": r"(?<![0-9-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9-])",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "secret": r"""(?:[=:] ?["']?|(?<![\w+/-])(?=[\w+/-]{20}))([\w+/!#$%*-]{8,})""",
    "birth_date": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b",
    "address": rf"\b(?:[0-9]{{1,5}}(?: {_NAME}){{2,4}}|{_NAME}(?: {_NAME})? [0-9]{{1,4}})\b",
}
_CANDIDATE_PATTERNS = {
    kind: re.compile(pattern) for kind, pattern in _CANDIDATE_PATTERNS.items()
}


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the base spans in `text` and the candidate spans that do not overlap them."""
    base_spans = []
    candidates = [Span("person", *match.span()) for match in _NAMES.finditer(text)]
    candidates += [
        Span("person", *match.span(1)) for match in _TITLED_NAME.finditer(text)
    ]
    for start, stop in _find_candidate_lines(text):
        base_spans += _find_base_spans(text, start, stop)
        for kind, pattern in _CANDIDATE_PATTERNS.items():
            matches = pattern.finditer(text, start, stop)
            candidates += [Span(kind, *match.span(pattern.groups)) for match in matches]
    if base_spans and candidates:
        mask = build_span_mask(len(text), base_spans)
        candidates = [
            span for span in candidates if mask.find(1, span.start, span.stop) < 0
        ]
    return base_spans, candidates


def build_span_mask(size: int, spans: list[Span]) -> bytearray:
    """Return a mask with one byte per position: 1 inside any span, 0 elsewhere."""
    mask = bytearray(size)
    for _, start, stop in spans:
        mask[start:stop] = b"\1" * (stop - start)
    return mask


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    stop = 0
    while match := _PII_PREFILTER.search(text, stop):
        stop = text.find("\n", match.end())
        stop = len(text) if stop < 0 else stop
        yield text.rfind("\n", 0, match.start()) + 1, stop


def _find_base_spans(text: str, start: int, stop: int) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per kind, skipping any that fail validation."""
    # Scan outwards from the '@' to avoid attempting a match at every letter.
    lower_bound = start
    for domain in _EMAIL_DOMAIN.finditer(text, start, stop):
        email_start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if email_start < domain.start():
            yield Span("email", email_start, domain.end())
        lower_bound = domain.end() if email_start < domain.start() else domain.start()
    for match in _IPV4_ADDRESS.finditer(text, start, stop):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _DIGIT_GROUPS.finditer(text, start, stop):
        if 13 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _INTERNATIONAL_PHONE.finditer(text, start, stop):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())
