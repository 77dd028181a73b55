"""Labelled text spans, each with a kind and a code point range with an exclusive end."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def prefilter_texts(texts: pa.Array, pattern: str) -> Iterable[tuple[int, str]]:
    """Return ``(index, text)`` for texts matching ``pattern``. Only these are converted to Python strings."""
    indices = np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
    return zip(indices.tolist(), texts.take(indices).to_pylist())


def extract_spans(
    texts: pa.Array, prefilter_pattern: str, find_spans: Callable[[str], list[Span]]
) -> pa.ListArray:
    """Apply ``find_spans`` to a text column. ``prefilter_pattern`` must match every text that contains a span."""
    spans_by_row: list = [()] * len(texts)
    for index, text in prefilter_texts(texts, prefilter_pattern):
        spans_by_row[index] = find_spans(text)
    return pa.array(spans_by_row, SPANS_ARROW_TYPE)


def replace_spans(
    text: str, spans: Iterable[Span], replacement: Callable[[Span], str]
) -> str:
    """Replace each span. Overlapping spans are merged and use the earliest span's replacement (longest on ties)."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement(span)]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def filter_by_kind(spans: str, kinds: Iterable[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: str | Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in Span._fields))
        ),
        ",",
    )
