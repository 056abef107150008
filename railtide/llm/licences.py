"""Detect licence notices and SPDX tags in documents and classify their terms.

One Aho-Corasick automaton matches all phrases and tags in a single pass over a text's words. The
matches are combined into one licence expression, which is evaluated to get the document's terms.
No shuffle is required.
"""

import math
import re
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from railtide.llm import licence_expressions as expressions
from railtide.llm.batches import map_slices
from railtide.llm.documents import select_texts
from railtide.llm.licence_expressions import LicenceTerms

# The four most common licence names, mapped to their families.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Spelling variants of the Creative Commons Attribution licence and its additional conditions.
_ATTRIBUTION = ("cc by", "creative commons attribution")
_CONDITIONS = {
    "nc": ("nc", "noncommercial", "non commercial"),
    "nd": (
        "nd",
        "noderivs",
        "no derivs",
        "noderivatives",
        "no derivatives",
        "no derivative works",
    ),
    "sa": ("sa", "sharealike", "share alike"),
}
_CREATIVE_COMMONS = {
    " ".join(spelling): "-".join(["cc-by", *sorted(conditions)])
    for conditions in map(
        str.split, ("", "nc", "nd", "sa", "nc nd", "nd nc", "nc sa", "sa nc")
    )
    for spelling in product(_ATTRIBUTION, *map(_CONDITIONS.get, conditions))
}

# Additional licence names, and phrases from their standard notices.
NOTICES = {
    **COMMON_NOTICES,
    **_CREATIVE_COMMONS,
    "gnu general public licence": "gpl",
    "gnu gpl": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache licence": "apache",
    "apache org licenses": "apache",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "open database license": "odbl",
    "business source license": "busl",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

_SPDX_TAG = "spdx license identifier"
_SPDX_TAG_SEPARATOR = re.compile(r"[ \t:=\"']*")
_WORD = re.compile("[0-9a-z\x80-\xff]+")
_SEPARATORS_TO_SPACES = bytes(
    b if _WORD.match(chr(b)) else ord(" ") for b in range(256)
)
_SENTENCE_END = re.compile(r"[.;!?](?=\s)|\n\s*\n")
_CLAUSE_END = re.compile(rf"{_SENTENCE_END.pattern}|\bbut\b")
_NEGATION = re.compile(
    r"\b(?:not|cannot|never|neither|nor|no longer)\b|n(?:'|\xe2\x80\x99)t\b"
)
# "or" marks alternative licences only when it introduces the next notice rather than a version.
_CHOICE = re.compile(
    r"\bor(?:\W+(?:the|an?|under|terms|of|at|your|option|choice|else))*\W+\Z"
)
_PROPRIETARY_LABEL = "proprietary"

_RESULT_SCHEMA = """doc_id long, n_words long,
    findings array<struct<phrase: string, label: string, word: long>>,
    expression string, terms string, permitted boolean, score double, text_hash long"""

# Start and end offsets of each word in a text.
Spans = list[tuple[int, int]]


class Finding(NamedTuple):
    phrase: str
    label: str
    word: int

    @property
    def end(self) -> int:
        return self.word + self.phrase.count(" ") + 1


def scan_licences(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    strictest_allowed: LicenceTerms = LicenceTerms.PERMISSIVE,
) -> DataFrame:
    """Report each document's licence statements and whether they permit its use.

    Returns one row per input row: ``doc_id, n_words, findings, expression, terms, permitted,
    score, text_hash``. A finding holds the phrase, its licence family and the index of its first
    word. Words are runs of ASCII letters, digits and non-ASCII characters, and ASCII case is
    ignored. ``permitted`` is true if the terms are no more restrictive than ``strictest_allowed``.
    ``score``, from 0 to 1, is the confidence that the document states a licence.

    A text without findings, including a null or empty one, has a null expression and terms, scores
    0 and is permitted. A malformed tag counts as an unknown licence, and a negated notice
    grants nothing. Long texts are not truncated. Duplicate rows and null ids are scanned
    normally, empty input gives empty output, and no other column is read.
    """
    labels = {
        " ".join(_words(_to_lowercase_bytes(phrase))): label
        for phrase, label in notices.items()
    }
    automaton = ahocorasick.Automaton()
    for phrase in (*labels, _SPDX_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan_text(text: str) -> dict:
        lowercase_bytes = _to_lowercase_bytes(text)
        words = _words(lowercase_bytes)
        matches = [
            Finding(p, labels.get(p, ""), index)
            for p, index in _find_phrases(automaton, words)
        ]
        findings = [match for match in matches if match.phrase != _SPDX_TAG]
        decoded = lowercase_bytes.decode("latin-1") if matches else ""
        spans = [word.span() for word in _WORD.finditer(decoded)]
        statements = _parse_notices(findings, decoded, spans)
        for tag, tokens in _parse_spdx_tags(
            [m for m in matches if m.phrase == _SPDX_TAG], decoded, spans
        ):
            families = map(
                expressions.family_of, expressions.extract_licence_ids(tokens)
            )
            findings += [
                tag._replace(label=family) for family in dict.fromkeys(families)
            ]
            statements.append(tokens)
        tokens = _combine_statements(statements) or ["unknown"] * bool(findings)
        terms = expressions.evaluate(tokens) if tokens else None
        return {
            "n_words": len(words),
            "findings": [
                finding._asdict() for finding in sorted(findings, key=lambda f: f.word)
            ],
            "expression": expressions.format_expression(tokens) or None,
            "terms": None if terms is None else terms.name.lower(),
            "permitted": terms is None or terms <= strictest_allowed,
            "score": _confidence_score(findings),
        }

    def scan_batch(batch: pa.RecordBatch) -> list[dict]:
        return [{**row, **scan_text(row["text"])} for row in batch.to_pylist()]

    return map_slices(select_texts(docs), scan_batch, _RESULT_SCHEMA)


def _to_lowercase_bytes(text: str) -> bytes:
    return text.encode().lower()


def _words(lowercase_bytes: bytes) -> list[str]:
    """Split into words, decoding one character per byte, which is sufficient for matching."""
    normalised = lowercase_bytes.translate(_SEPARATORS_TO_SPACES).decode("latin-1")
    return list(filter(None, normalised.split(" ")))


def _find_phrases(
    automaton: ahocorasick.Automaton, words: list[str]
) -> Iterator[tuple[str, int]]:
    """Yield each matched phrase and the index of its first word, including overlapping matches."""
    line = f" {' '.join(words)} "
    position = words_seen = 0
    for end, phrase in automaton.iter(line):
        words_seen += line.count(" ", position, end)
        position = end
        yield phrase, words_seen - phrase.count(" ") - 1


def _parse_notices(findings: list[Finding], text: str, spans: Spans) -> list[list[str]]:
    """Build one expression per non-negated notice, or per sequence of notices joined by "or".

    Overlaps resolve to the longest phrase, so "CC BY-NC" does not grant "CC BY". A negation
    applies until the end of its clause, and alternatives never cross a sentence boundary.
    """
    statements = []
    end = 0
    negated = False
    previous_applies = False
    for notice in sorted(findings, key=lambda notice: (notice.word, -notice.end)):
        if spans[notice.word][0] < end:
            continue
        gap_text = text[end : spans[notice.word][0]]
        end = spans[notice.end - 1][1]
        *earlier_clauses, clause = _CLAUSE_END.split(gap_text)
        negated = bool(_NEGATION.search(clause)) or (negated and not earlier_clauses)
        applies = notice.label == _PROPRIETARY_LABEL or not negated
        is_choice = _CHOICE.search(gap_text) and not _SENTENCE_END.search(gap_text)
        if applies and previous_applies and is_choice:
            statements[-1] += ["or", notice.label]
        elif applies:
            statements.append([notice.label])
        previous_applies = applies
    return statements


def _parse_spdx_tags(
    tags: list[Finding], text: str, spans: Spans
) -> Iterator[tuple[Finding, list[str]]]:
    """Yield each SPDX tag with the tokens of the expression that follows it."""
    for tag in tags:
        start = _SPDX_TAG_SEPARATOR.match(text, spans[tag.end - 1][1]).end()
        tokens = expressions.tokenize_expression(text, start)
        try:
            expressions.evaluate(tokens)
        except ValueError:
            tokens = ["unknown"]
        yield tag, tokens


def _combine_statements(statements: list[list[str]]) -> list[str]:
    """Join distinct statements with "and". Any licence grant overrides "all rights reserved"."""
    distinct = list(dict.fromkeys(map(tuple, statements)))
    applicable = [
        statement for statement in distinct if statement != (_PROPRIETARY_LABEL,)
    ] or distinct
    tokens = []
    for statement in applicable:
        needs_parens = len(statement) > 1 and len(applicable) > 1
        tokens += ["and", "(", *statement, ")"] if needs_parens else ["and", *statement]
    return tokens[1:]


def _confidence_score(findings: list[Finding]) -> float:
    """Return 1 for an SPDX tag, else ``1 - 0.5 ** n`` for n words across the distinct phrases."""
    phrases = {finding.phrase for finding in findings}
    return (
        1.0
        if _SPDX_TAG in phrases
        else 1.0 - math.prod(0.5 ** len(p.split(" ")) for p in phrases)
    )
