"""Redact PII from text, along with the terms that could be used to re-identify it.

Redacting an address is of little use if a rare surname next to it occurs with no other address.
Following Sanchez and Batet, *C-sanitized* (2016), the disclosure risk of term t for entity e is

    PMI(e, t) / IC(e)  =  log(p(e | t) / p(e)) / -log(p(e)),

the fraction of the entity's information content that the term reveals. It is 1 if the term never
occurs without the entity. Probabilities are document frequencies divided by the corpus size.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.llm.arrays import slice_by_bytes, offsets_to_segment_ids, run_offsets
from orbitgauge.llm.personal_data import IDENTIFIER_PREFILTER, find_identifiers
from orbitgauge.llm.spans import (
    SPANS_ARROW_TYPE,
    SPANS_SCHEMA,
    Span,
    prefilter_texts,
    replace_spans,
)
from orbitgauge.llm.tasks import (
    SLICE_BYTES,
    nest_source_row,
    checkpoint_to_storage,
    temp_column_name,
    slice_text_batches,
    to_valid_text,
    with_struct_fields,
)
from orbitgauge.llm.words import ALPHANUMERIC, Words, lower_ascii
from orbitgauge.operators.joins import LookupTable

REMOVED, GENERALISED = "removed", "generalised"

_TERM_PATTERN = re.compile(f"{ALPHANUMERIC}+")
_MENTIONS_SCHEMA = pa.schema(
    [("row", pa.int64()), ("entity", pa.string()), ("terms", pa.list_(pa.string()))]
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Defines the entities to protect and the disclosure thresholds for co-occurring terms.

    Attributes:
        protected: Names to protect in addition to identifiers, matched as whole words ignoring ASCII case.
        context_words: Maximum distance, in words, at which a term co-occurs with an entity.
        min_contexts: Minimum number of distinct contexts in which a term and an entity must co-occur.
            Without it, any rare word in a single text or its duplicates would be a false positive.
        generalise_at: Disclosure risk at or above which a term is replaced by a broader one.
        remove_at: Disclosure risk at or above which a term is fully redacted.
        broader: Maps lowercase terms to broader ones. Others become ``[NUMBER]``, ``[NAME]`` or ``[TERM]``.
    """

    protected: tuple[str, ...] = ()
    context_words: int = 25
    min_contexts: int = 3
    generalise_at: float = 0.9
    remove_at: float = 0.99
    broader: Mapping[str, str] = field(default_factory=dict)

    @property
    def clue(self) -> str:
        return "" if self.protected else IDENTIFIER_PREFILTER

    def entities(self, text: str) -> list[Span]:
        spans = find_identifiers(text)
        if self.protected:
            names_pattern = "|".join(
                re.escape(lower_ascii(name))
                for name in sorted(self.protected, key=len, reverse=True)
            )
            matches = re.finditer(
                f"(?<!{ALPHANUMERIC})(?:{names_pattern})(?!{ALPHANUMERIC})",
                lower_ascii(text),
            )
            spans += [Span("protected", *match.span()) for match in matches]
        return spans

    def replacement(self, text: str, span: Span) -> str:
        if span.kind != GENERALISED:
            return f"[{span.kind.upper()}]"
        term = text[span.start : span.end]
        placeholder = (
            "[NUMBER]"
            if term.isdigit()
            else "[NAME]" if term[0].isupper() else "[TERM]"
        )
        return self.broader.get(lower_ascii(term), placeholder)


class DisclosureStats:
    """Entity-term co-occurrence statistics for a corpus.

    Attributes:
        risks: One row per ``entity`` and ``term`` pair that meets ``min_contexts``, with the joint,
            entity and term document frequencies and the ``disclosure`` risk. An entity that occurs
            in every document has no information content, so its disclosure risk is 0.
    """

    def __init__(
        self,
        docs: DataFrame,
        policy: SanitisationPolicy = SanitisationPolicy(),
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        self._docs = docs
        self._policy = policy
        self._text_col = text_col
        self._identity = F.xxhash64(id_col, to_valid_text(text_col))
        texts_df = docs.select(
            self._identity.alias("document"), to_valid_text(text_col).alias("text")
        )

        mentions_df = texts_df.mapInArrow(
            partial(_extract_mentions, policy),
            "document long, entity string, terms array<string>",
        )
        mentions_df = checkpoint_to_storage(mentions_df)
        entity_counts_df = mentions_df.groupBy("entity").agg(
            F.count("*").alias("entity_docs")
        )
        frequent_entities = LookupTable(
            entity_counts_df.filter(F.col("entity_docs") >= policy.min_contexts)
        )
        mentions_df = frequent_entities.join(
            mentions_df, ["entity"], spread_by="document"
        ).withColumn("context", F.xxhash64("terms"))
        self._pairs = mentions_df.withColumn("term", F.explode("terms")).drop("terms")

        cooccurrences_df = checkpoint_to_storage(
            self._pairs.groupBy("entity", "entity_docs", "term")
            .agg(
                F.count("*").alias("both_docs"),
                F.count_distinct("context").alias("contexts"),
            )
            .filter(F.col("contexts") >= policy.min_contexts)
        )
        term_counts_df = (
            texts_df.select("text")
            .mapInArrow(_count_document_frequencies, "term string, term_docs long")
            .groupBy("term")
            .agg(F.sum("term_docs").alias("term_docs"))
            .join(cooccurrences_df.select("term").distinct().hint("merge"), "term")
        )
        information_content = F.log(F.lit(docs.count()) / F.col("entity_docs"))
        pmi = information_content + F.log(F.col("both_docs") / F.col("term_docs"))
        counts_df = LookupTable(checkpoint_to_storage(term_counts_df)).join(
            cooccurrences_df, ["term"], spread_by="entity"
        )
        self.risks = counts_df.withColumn(
            "disclosure", F.coalesce(F.try_divide(pmi, information_content), F.lit(0.0))
        )

    def sanitised(self) -> DataFrame:
        """Return the documents with ``personal_data`` and ``sanitised_text`` columns. See ``sanitise``."""
        policy = self._policy
        join_key = temp_column_name()
        actions_col = temp_column_name()
        action = F.when(F.col("disclosure") >= policy.remove_at, REMOVED).otherwise(
            GENERALISED
        )
        high_risk_df = self.risks.filter(
            F.col("disclosure") >= min(policy.generalise_at, policy.remove_at)
        )
        doc_actions_df = (
            LookupTable(
                high_risk_df.select(
                    "entity", "term", F.concat_ws(":", "term", action).alias("verdict")
                )
            )
            .join(self._pairs, ["entity", "term"], spread_by="document")
            .groupBy(F.col("document").alias(join_key))
            .agg(
                F.array_join(F.sort_array(F.collect_set("verdict")), " ").alias(
                    actions_col
                )
            )
        )
        joined_df = LookupTable(doc_actions_df).join(
            self._docs.withColumn(join_key, self._identity),
            [join_key],
            "left",
            spread_by=join_key,
        )

        @F.arrow_udf(f"struct<personal_data: {SPANS_SCHEMA}, sanitised_text: string>")
        def redact(texts: pa.Array, term_actions: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _redact_texts(policy, texts[rows], term_actions[rows])
                    for rows in slice_by_bytes(texts, SLICE_BYTES)
                ]
            )

        original_col = temp_column_name()
        joined_df = joined_df.withColumn(original_col, F.col(self._text_col))
        redacted_df = with_struct_fields(
            joined_df, redact(to_valid_text(original_col), actions_col)
        )
        text = F.coalesce("sanitised_text", original_col)
        return redacted_df.withColumn("sanitised_text", text).drop(
            join_key, actions_col, original_col
        )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``personal_data`` (the spans to redact) and ``sanitised_text`` (the redacted text).

    The spans cover the entities (``email``, ``ip``, ``card``, ``phone``, ``protected``), then every
    occurrence of a term that discloses a nearby entity (``generalised``, ``removed``). They are sorted
    by kind in that order, then by start offset. Removal takes precedence over generalisation.

    Texts without entities, including null or empty ones, have no spans and are unchanged. Long texts
    are not truncated. Every row is kept and counted in the statistics, including duplicates and rows
    with a null id. Existing columns with either output name are overwritten.
    """
    return DisclosureStats(docs, policy, id_col=id_col, text_col=text_col).sanitised()


def redact_personal_data(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace ``text_col`` with the redacted text from ``sanitise``, leaving all other columns unchanged."""
    sanitised_df = sanitise(nest_source_row(docs, id_col, text_col), policy)
    return sanitised_df.select(
        F.col("row").withField(text_col, F.col("sanitised_text")).alias("row")
    ).select("row.*")


def _find_non_entity_terms(text: str, entities: Iterable[Span]) -> list[re.Match]:
    """Return matches for the lowercased words that do not overlap any entity."""
    entity_mask = bytearray(len(text))
    for span in entities:
        entity_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return [
        match
        for match in _TERM_PATTERN.finditer(lower_ascii(text))
        if entity_mask.find(1, *match.span()) < 0
    ]


def _normalise_entity(text: str, span: Span) -> str:
    """Return an entity's canonical ``kind:value`` key: lowercased, and digits only for cards and phones."""
    value = lower_ascii(text[span.start : span.end])
    return f"{span.kind}:{re.sub('[^0-9]', '', value) if span.kind in ('card', 'phone') else value}"


def _extract_mentions(
    policy: SanitisationPolicy, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and entity, with the distinct terms in the context windows of its mentions."""
    for batch in slice_text_batches(batches):
        rows = []
        for row_index, text in prefilter_texts(batch["text"], policy.clue):
            entities = policy.entities(text)
            terms = _find_non_entity_terms(text, entities) if entities else []
            contexts: dict[str, set[str]] = {}
            for span in entities:
                next_index = bisect_left(terms, span.start, key=re.Match.start)
                context_terms = terms[
                    max(next_index - policy.context_words, 0) : next_index
                    + policy.context_words
                ]
                contexts.setdefault(_normalise_entity(text, span), set()).update(
                    match[0] for match in context_terms
                )
            rows += [
                {"row": row_index, "entity": entity, "terms": sorted(context_terms)}
                for entity, context_terms in contexts.items()
            ]
        mentions = pa.RecordBatch.from_pylist(rows, _MENTIONS_SCHEMA)
        yield mentions.set_column(
            0, "document", batch["document"].take(mentions["row"])
        )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's partial document frequency for each slice of texts."""
    for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
        words = Words.of(batch["text"], ALPHANUMERIC)
        encoded_terms = words.spellings().dictionary_encode()
        term_doc_keys = np.sort(
            encoded_terms.indices.to_numpy() * np.int64(len(batch))
            + offsets_to_segment_ids(words.offsets)
        )
        counts = np.bincount(
            term_doc_keys[run_offsets(term_doc_keys)[:-1]] // len(batch)
        )
        yield pa.record_batch(
            {"term": encoded_terms.dictionary.cast(pa.string()), "term_docs": counts}
        )


def _redact_texts(
    policy: SanitisationPolicy, texts: pa.Array, term_actions: pa.Array
) -> pa.StructArray:
    """Return the spans and redacted text for each input. The redacted text is null if there are no spans."""
    spans_by_row = [()] * len(texts)
    redacted_texts = [None] * len(texts)
    for row_index, text in prefilter_texts(texts, policy.clue):
        spans = policy.entities(text)
        if term_actions[row_index].is_valid:
            # The term:action entries are sorted, so a term's removal overrides its generalisation.
            actions = dict(
                entry.split(":") for entry in term_actions[row_index].as_py().split(" ")
            )
            terms = _find_non_entity_terms(text, spans)
            spans += sorted(
                Span(actions[match[0]], *match.span())
                for match in terms
                if match[0] in actions
            )
        if spans:
            spans_by_row[row_index], redacted_texts[row_index] = spans, replace_spans(
                text, spans, partial(policy.replacement, text)
            )
    columns = [
        pa.array(spans_by_row, SPANS_ARROW_TYPE),
        pa.array(redacted_texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["personal_data", "sanitised_text"])
