"""Detect secrets in text using known credential patterns and Shannon entropy.

A candidate is a long run of characters commonly used in keys. For each character class, a window
slides over the candidate's runs of that class. The Shannon entropy of a window is
``log2(w) - sum(c * log2(c)) / w`` over its character counts ``c``. Each step changes two counts, so
the sum is updated incrementally and a candidate is scanned in linear time.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.llm.spans import SPANS_SCHEMA, Span, extract_spans
from orbitgauge.llm.tasks import apply_text_udf, with_struct_fields

PATTERN_KINDS = ("assign", "access", "hex")

_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""(?:{_KEYWORD_PATTERN})["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile("[0-9a-f]{24,}")
_KEY_CHARACTERS = "[A-Za-z0-9+/_-]"

# High-entropy false positives: UUIDs, integrity hashes, placeholders and alphabet sequences.
DEFAULT_ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|x{8}",
    r"(?i)abcdefghijkl|0123456789",
)


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags any ``window`` consecutive ``characters`` with an entropy of at least ``bits``."""

    name: str
    characters: str
    window: int
    bits: float

    def looks_random(self, candidate: str) -> bool:
        runs = re.findall(f"{self.characters}{{{self.window},}}", candidate)
        return any(
            entropy >= self.bits
            for run in runs
            for entropy in window_entropies(run, self.window)
        )


# Smaller alphabets have a lower maximum entropy, so each class has its own threshold.
DEFAULT_CLASSES = (
    CharacterClass("hex", "[0-9A-Fa-f]", window=24, bits=3.3),
    CharacterClass("base36", "[A-Z0-9]", window=20, bits=3.8),
    CharacterClass("base64", _KEY_CHARACTERS, window=24, bits=4.2),
)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of ``window`` characters."""
    entropy_terms = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    counts: dict[str, int] = defaultdict(int)
    total = 0.0
    for position, incoming in enumerate(text):
        if position >= window:
            outgoing = text[position - window]
            counts[outgoing] -= 1
            total -= (
                entropy_terms[counts[outgoing] + 1] - entropy_terms[counts[outgoing]]
            )
        counts[incoming] += 1
        total += entropy_terms[counts[incoming]] - entropy_terms[counts[incoming] - 1]
        if position >= window - 1:
            yield math.log2(window) - total / window


@dataclass(frozen=True)
class SecretRules:
    """Rules for secret detection.

    Attributes:
        classes: Character classes, tried in order. The first to flag a candidate determines its span kind.
        allow_list: Regular expressions that exclude matching candidates from entropy detection.
            Known-pattern matches are never suppressed.
    """

    classes: tuple[CharacterClass, ...] = DEFAULT_CLASSES
    allow_list: tuple[str, ...] = DEFAULT_ALLOW_LIST

    @property
    def candidate(self) -> str:
        return f"{_KEY_CHARACTERS}{{{min(char_class.window for char_class in self.classes)},}}={{0,2}}"

    @property
    def clue(self) -> str:
        return "|".join(
            [
                f"(?i:{_KEYWORD_PATTERN})",
                _ACCESS_KEY_PATTERN.pattern,
                _HEX_PATTERN.pattern,
                self.candidate,
            ]
        )

    def find(self, text: str) -> list[Span]:
        return sorted(
            [*_find_pattern_spans(text), *self._entropy_spans(text)],
            key=lambda span: span.start,
        )

    def _entropy_spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.candidate, text):
            class_name = next(
                (
                    char_class.name
                    for char_class in self.classes
                    if char_class.looks_random(match[0])
                ),
                None,
            )
            if class_name and not any(
                re.search(pattern, match[0]) for pattern in self.allow_list
            ):
                yield Span(f"entropy_{class_name}", *match.span())


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield Span("assign", *match.span())
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        for match in pattern.finditer(text):
            yield Span(kind, *match.span())


def find_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), *, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the spans detected in each text, in a single pass with no shuffle.

    Span kinds are ``assign`` (a keyword and its assigned value), ``access``, ``hex`` and
    ``entropy_<class>`` (a whole candidate). Spans are sorted by start offset, then by kind in that
    order; spans of different kinds may overlap. Null or empty texts have no spans, and long texts are
    not truncated. All rows are kept, including duplicates. An existing ``secrets`` column is overwritten.
    """
    secret_spans = apply_text_udf(
        lambda texts: extract_spans(texts, rules.clue, rules.find),
        text_col,
        SPANS_SCHEMA,
    )
    return with_struct_fields(docs, F.struct(secret_spans.alias("secrets")))
