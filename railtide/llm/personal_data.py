"""Redact personally identifiable information (PII) and the quasi-identifiers that could reveal it.

Implements information-theoretic sanitisation (Sánchez and Batet, "C-sanitized", 2016). Protected
entities are the e-mail and IP addresses, card and phone numbers and credentials in the corpus, plus
any names supplied by the caller. A term's disclosure risk is PMI(entity, term) / IC(entity): the
pointwise mutual information divided by the entity's information content, both estimated from
corpus-wide document frequencies. A term that reaches the disclosure threshold is generalised to
its prefix, or removed if the prefix also reaches it.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    get,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from railtide.llm.arrays import count_at_most, let
from railtide.llm.documents import join_aggregates, select_texts
from railtide.llm.spans import (
    IDENTIFIER_PATTERNS,
    API_KEY_PATTERN,
    find_credentials,
    find_identifiers,
    find_matches,
    outside,
    replace_spans,
)
from railtide.sources.workspace import stage

_LETTER = r"\p{L}\p{M}"
_TERM = f"[{_LETTER}]+"
_REDACTION_PLACEHOLDER = "[removed]"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class DisclosureLimits:
    """Configuration for protected names and disclosure thresholds.

    A term co-occurs with an entity if it appears anywhere in the same text outside entity mentions.
    They must co-occur in at least ``min_texts`` distinct texts, since one co-occurrence is not
    evidence for a rare word. The term is then redacted if its disclosure risk reaches ``max_share``.
    """

    max_share: float = 0.9
    min_texts: int = 2
    stem_letters: int = 3
    protected_names: tuple[str, ...] = ()


def sanitise(
    docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Find and redact the sensitive spans in each document.

    Returns one row per input row: ``doc_id, spans, sanitised_text, text_hash``. A span has a
    ``kind``, a ``start`` and ``end`` in code points, and a ``replacement``. Spans are ordered by
    kind (email, ip, card, phone, secret, name, term) and then by start. Every occurrence of a term
    is redacted in documents that mention an entity it discloses; documents without a protected
    entity are unchanged.

    Null text is treated as empty and has no spans. Duplicate rows and texts count separately in
    the probabilities but only once towards ``min_texts``. Ids do not affect redaction and may be
    null. Long text is processed in full. Empty input returns no rows, and extra columns are ignored.
    """
    texts_df = select_texts(docs).withColumn("digest", unhex(sha2("text", 256)))
    pii_df = stage(_find_texts_with_entities(texts_df, limits))
    redacted_df = _redact_texts(pii_df, _find_revealing_terms(texts_df, pii_df, limits))
    return join_aggregates(texts_df, redacted_df, "digest", "left").select(
        "doc_id",
        coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans"),
        coalesce("sanitised_text", "text").alias("sanitised_text"),
        "text_hash",
    )


def _find_texts_with_entities(
    texts_df: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return each distinct text that mentions a protected entity, with its number of ``copies``."""
    text = col("text")
    matches_by_kind = {
        kind: find_identifiers(text, kind) for kind in IDENTIFIER_PATTERNS
    }
    matches_by_kind["secret"] = find_credentials(text)
    if names := sorted(filter(None, limits.protected_names), key=len, reverse=True):
        name_pattern = "|".join(map(re.escape, names))
        matches_by_kind["name"] = find_matches(
            text, f"(?iu)(?<![{_LETTER}])(?:{name_pattern})(?![{_LETTER}])"
        )
    mentions = concat(
        *(
            _to_entity_mentions(kind, matches)
            for kind, matches in matches_by_kind.items()
        )
    )
    if not names:
        mentions = when(text.rlike(f"[0-9@]|{API_KEY_PATTERN}"), mentions)
    non_empty_mentions = explode(
        F.filter(array(mentions), lambda doc_mentions: size(doc_mentions) > 0)
    )
    return (
        texts_df.select("digest", "text", non_empty_mentions.alias("mentions"))
        .groupBy("digest")
        .agg(
            any_value("text").alias("text"),
            any_value("mentions").alias("mentions"),
            count("*").alias("copies"),
        )
    )


def _to_entity_mentions(kind: str, matches: Column) -> Column:
    """Convert matches to mentions whose entity key ignores case and card or phone formatting."""

    def to_mention(match: Column) -> Column:
        value = lower(match["value"])
        if kind in ("card", "phone"):
            value = regexp_replace(value, "[^0-9]+", "")
        entity = xxhash64(lit(kind), value).alias("entity")
        bounds = match["start"].alias("start"), match["end"].alias("end")
        return struct(lit(kind).alias("kind"), *bounds, entity)

    return transform(matches, to_mention)


def _find_recurring_entities(pii_df: DataFrame, limits: DisclosureLimits) -> DataFrame:
    """Return ``digest, copies, entity, with_entity`` for entities in at least ``min_texts`` texts.

    Entities that occur in exactly the same texts have identical co-occurrence counts, so they are
    merged into one, keyed by a hash of those texts. This limits join fan-out: the terms of a
    contact list are joined a few times rather than once per contact.
    """
    entity = explode(array_distinct("mentions.entity")).alias("entity")
    mentions_df = pii_df.select("digest", "copies", entity)
    text_set_hash = bit_xor(xxhash64("digest")).alias("same_texts")
    entity_counts_df = (
        mentions_df.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            count("*").alias("texts"),
            text_set_hash,
        )
        .filter(col("texts") >= limits.min_texts)
    )
    output_exprs = ("digest", "copies", "same_texts AS entity", "with_entity")
    return (
        join_aggregates(mentions_df, entity_counts_df, "entity")
        .selectExpr(*output_exprs)
        .distinct()
    )


def _find_cooccurring_terms(pii_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Return distinct ``digest, term`` rows for the texts in ``entities_df``, skipping mentions."""
    unmasked = outside(find_matches(col("text"), _TERM), col("mentions"))
    terms = array_distinct(transform(unmasked, lambda term: lower(term["value"])))
    matched_df = pii_df.join(entities_df, "digest", "left_semi")
    return matched_df.select("digest", explode(terms).alias("term"))


def _find_revealing_terms(
    texts_df: DataFrame, pii_df: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return ``digest, term, replacement`` for terms that disclose an entity in the same text."""
    num_docs = float(texts_df.count())
    stem = substring("term", 1, limits.stem_letters).alias("stem")
    entity_stem_key = struct("entity", stem).alias("family")
    entity_term_key = struct("entity", "term").alias("pair")

    def discloses_entity(joint_count: Column, marginal_count_col: str) -> Column:
        information_content = log(num_docs / col("with_entity"))
        pmi = information_content + log(joint_count / col(marginal_count_col))
        return (pmi > 0) & (pmi >= limits.max_share * information_content)

    distinct_terms = array_distinct(regexp_extract_all(lower("text"), lit(_TERM), 0))
    occurrences_df = texts_df.select(explode(distinct_terms).alias("term"))
    term_counts_df = stage(
        occurrences_df.groupBy("term").agg(count("*").alias("with_term"))
    )
    stem_counts_df = term_counts_df.groupBy(stem).agg(
        F.sum("with_term").alias("with_stem")
    )
    entities_df = stage(_find_recurring_entities(pii_df, limits))
    context_terms_df = stage(_find_cooccurring_terms(pii_df, entities_df))
    # A pair's co-occurrence count is bounded by the smaller of its two marginal counts. Prune pairs
    # that stay below the disclosure threshold even at that bound before aggregating.
    candidates_df = (
        join_aggregates(
            context_terms_df,
            term_counts_df.filter(col("with_term") >= limits.min_texts),
            "term",
        )
        .join(entities_df, "digest")
        .filter(discloses_entity(least("with_entity", "with_term"), "with_term"))
    )
    revealing_pairs_df = stage(
        candidates_df.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("together"), count("*").alias("texts"))
        .filter(
            (col("texts") >= limits.min_texts)
            & discloses_entity(col("together"), "with_term")
        )
        .select("entity", "term", "with_entity", stem)
    )
    # Stem counts include every term with that stem, even those below the disclosure threshold.
    entity_stem_counts_df = (
        context_terms_df.select("*", stem)
        .join(revealing_pairs_df.select("stem").distinct(), "stem", "left_semi")
        .join(
            entities_df.join(
                revealing_pairs_df.select("entity").distinct(), "entity", "left_semi"
            ),
            "digest",
        )
        .groupBy(entity_stem_key)
        .agg(F.sum("copies").alias("together"))
    )
    can_generalise = (col("stem") != col("term")) & ~discloses_entity(
        col("together"), "with_stem"
    )
    replacement = when(can_generalise, concat("stem", lit("…"))).otherwise(
        _REDACTION_PLACEHOLDER
    )
    with_stems_df = join_aggregates(
        revealing_pairs_df.select("*", entity_stem_key), stem_counts_df, "stem"
    )
    replacements_df = stage(
        join_aggregates(with_stems_df, entity_stem_counts_df, "family").select(
            entity_term_key, replacement.alias("replacement")
        )
    )
    revealing_terms_df = join_aggregates(
        candidates_df.select("digest", entity_term_key), replacements_df, "pair"
    )
    return revealing_terms_df.select("digest", "pair.term", "replacement")


def _redact_texts(pii_df: DataFrame, revealing_terms_df: DataFrame) -> DataFrame:
    """Redact entity mentions and revealing terms, returning ``digest, spans, sanitised_text``."""
    # The lookup uses a term's last entry and removals sort last, so a term is removed if any entity
    # in the text requires it.
    is_removed = (col("replacement") == _REDACTION_PLACEHOLDER).alias("removed")
    sorted_entries = sort_array(collect_set(struct("term", is_removed, "replacement")))
    replacements_df = revealing_terms_df.groupBy("digest").agg(
        sorted_entries["term"].alias("terms"),
        sorted_entries["replacement"].alias("replacements"),
    )

    def build_span(kind: Column, match: Column, replacement: Column) -> Column:
        bounds = match["start"].alias("start"), match["end"].alias("end")
        return struct(kind.alias("kind"), *bounds, replacement.alias("replacement"))

    def lookup_replacement(term: Column) -> Column:
        def get_if_matching(index: Column) -> Column:
            return when(get("terms", index) == term, get("replacements", index))

        return let(count_at_most(col("terms"), term) - 1, get_if_matching)

    def term_to_span(term: Column) -> Column:
        return build_span(
            lit("term"), term, let(lower(term["value"]), lookup_replacement)
        )

    def mention_to_span(mention: Column) -> Column:
        return build_span(
            mention["kind"], mention, format_string("[%s]", mention["kind"])
        )

    term_spans = transform(find_matches(col("text"), _TERM), term_to_span)
    revealing_spans = F.filter(term_spans, lambda span: span["replacement"].isNotNull())
    mention_spans = transform("mentions", mention_to_span)
    combined_spans = concat(mention_spans, outside(revealing_spans, col("mentions")))
    spans = (
        when(col("terms").isNull(), mention_spans)
        .otherwise(combined_spans)
        .cast(_SPANS_SCHEMA)
    )
    redacted_text = let(
        col("spans"), lambda doc_spans: replace_spans(col("text"), doc_spans)
    )
    return (
        pii_df.join(replacements_df, "digest", "left")
        .withColumn("spans", spans)
        .select("digest", "spans", redacted_text.alias("sanitised_text"))
    )
