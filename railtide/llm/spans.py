"""Column expressions for finding and replacing text spans.

A span has a ``start`` and an exclusive ``end``, both zero-based code point offsets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    concat,
    concat_ws,
    forall,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from railtide.llm.arrays import (
    count_at_most,
    indices,
    let,
    exclusive_prefix_sums,
    total,
)

# PII patterns. The possessive quantifiers and lookbehinds do not affect what matches; they keep
# matching linear-time and prevent stack overflows on very long runs.
IDENTIFIER_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# A credential is a value assigned to a sensitive name, or following "Bearer" in a header. It must
# have at least eight characters, including a digit, to distinguish it from ordinary words.
_CREDENTIAL_NAME = (
    r"""(?i)(?:(?:token|secret|passw(?:or)?d|(?:api|access|secret|private)[ _-]?key)"""
    r"""["']? *+[:=] *+["']?|bearer )"""
)
# A value without a digit is consumed except for a suffix that could hold another credential name.
# Rescanning it from each name it contains would take quadratic time.
_CREDENTIAL_VALUE = "(?:(?={0}*[0-9]){0}{{8,}}+|{0}+(?={0}{{16}}))".format(
    r"""[^\s"',;&]"""
)

# Keys that can be detected in any context by their published formats: AWS access key ids, GitHub
# tokens, Google API keys, JSON web tokens and PEM private keys.
API_KEY_PATTERN = "(?<![A-Za-z0-9_-])(?:{})(?![A-Za-z0-9])".format(
    "|".join(
        (
            r"A[KS]IA[A-Z0-9]{16}",
            r"gh[oprsu]_[A-Za-z0-9]{36,}+",
            r"AIza[A-Za-z0-9_-]{35}",
            r"eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++",
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{11,31}-----",
        )
    )
)

_MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string>>"


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start, end, value`` for leftmost, non-overlapping matches of a non-empty pattern."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = let(
            strides,
            lambda lengths: zip_with(
                exclusive_prefix_sums(lengths), lengths, lambda a, b: a + b
            ),
        )
        return when(size(values) > 0, zip_with(ends, values, make_span)).otherwise(
            _empty_matches()
        )

    def make_span(end: Column, value: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def find_identifiers(text: Column, kind: str) -> Column:
    """Return the matches of ``IDENTIFIER_PATTERNS[kind]`` that pass validation for that kind."""
    prefilter = {"email": "@", "ip": r"\.[0-9]", "card": "[0-9]", "phone": r"\+"}[kind]
    matches = find_matches(text, IDENTIFIER_PATTERNS[kind])
    valid_matches = F.filter(
        matches, lambda match: _is_valid_identifier(kind, match["value"])
    )
    return when(text.rlike(prefilter), valid_matches).otherwise(_empty_matches())


def find_credentials(text: Column) -> Column:
    """Return the spans of passwords, keys and tokens in ``text``, excluding their name prefixes."""

    def strip_name(match: Column) -> Column:
        value = regexp_replace(match["value"], f"^{_CREDENTIAL_NAME}", "")
        return match.withField("start", match["end"] - length(value)).withField(
            "value", value
        )

    def add_api_keys(credentials: Column) -> Column:
        return sort_array(
            concat(
                credentials, outside(find_matches(text, API_KEY_PATTERN), credentials)
            )
        )

    candidates = transform(
        find_matches(text, _CREDENTIAL_NAME + _CREDENTIAL_VALUE), strip_name
    )
    return let(
        F.filter(candidates, lambda match: match["value"].rlike("[0-9]")), add_api_keys
    )


def outside(spans: Column, excluded: Column) -> Column:
    """Return the ``spans`` that do not overlap any span in ``excluded``."""

    def drop_overlapping(bounds: Column) -> Column:
        def is_disjoint(span: Column) -> Column:
            num_started = count_at_most(bounds[0], span["end"] - 1)
            return num_started == count_at_most(bounds[1], span["start"])

        return F.filter(spans, is_disjoint)

    return let(
        array(sort_array(excluded["start"]), sort_array(excluded["end"])),
        drop_overlapping,
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Overlapping spans merge and use the first one's."""

    def apply_replacements(inputs: Column) -> Column:
        characters = inputs["characters"]
        ends = inputs["ends"]

        def render_segment(edit: Column, index: Column) -> Column:
            prev_end = coalesce(get(ends, index - 1), lit(0))
            gap = concat_ws(
                "", F.slice(characters, prev_end + 1, edit["start"] - prev_end)
            )
            return when(edit["start"] >= prev_end, concat(gap, edit["replacement"]))

        def make_edit(start: Column, replacement: Column) -> Column:
            return struct(start.alias("start"), replacement.alias("replacement"))

        edits = sort_array(zip_with(spans["start"], spans["replacement"], make_edit))
        with_sentinel = array_append(edits, make_edit(size(characters), lit("")))
        return concat_ws("", transform(with_sentinel, render_segment))

    characters = split(text, "").alias("characters")
    return let(
        struct(characters, sort_array(spans["end"]).alias("ends")), apply_replacements
    )


def _empty_matches() -> Column:
    return array().cast(_MATCHES_SCHEMA)


def _is_valid_identifier(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)
    if kind == "card":
        return when(length(digits).between(16, 19), let(reverse(digits), _passes_luhn))
    if kind == "phone":
        return length(digits).between(8, 15)
    return lit(True)


def _passes_luhn(reversed_digits: Column) -> Column:
    def weighted_digit(index: Column) -> Column:
        product = substring(reversed_digits, index + 1, 1).cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    return total(transform(indices(length(reversed_digits)), weighted_digit)) % 10 == 0
