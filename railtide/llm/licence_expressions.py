"""Parse SPDX licence expressions with the shunting-yard algorithm and evaluate their terms."""

import re
from collections.abc import Iterable
from enum import IntEnum


class LicenceTerms(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    UNKNOWN = 4
    RESTRICTED = 5
    PROPRIETARY = 6


# Licence families as lowercase SPDX identifiers without versions.
_FAMILIES_BY_TERMS = {
    LicenceTerms.PUBLIC_DOMAIN: "cc0 unlicense 0bsd wtfpl public-domain",
    LicenceTerms.PERMISSIVE: "mit apache bsd isc zlib bsl psf artistic odc-by cc-by",
    LicenceTerms.WEAK_COPYLEFT: "lgpl mpl epl cddl",
    LicenceTerms.COPYLEFT: "gpl agpl gfdl eupl odbl cc-by-sa",
    LicenceTerms.RESTRICTED: "cc-by-nc cc-by-nd cc-by-nc-sa cc-by-nc-nd busl sspl",
    LicenceTerms.PROPRIETARY: "proprietary",
}
_TERMS_BY_FAMILY = {
    family: terms
    for terms, names in _FAMILIES_BY_TERMS.items()
    for family in names.split()
}

# SPDX exceptions that let other works link to a copyleft work without inheriting its licence.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "font-exception",
    "linux-syscall-note",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


def family_of(identifier: str) -> str:
    """Return the licence family by longest prefix match, e.g. "gpl" for "gpl-2.0-only"."""
    matches = (
        name
        for name in _TERMS_BY_FAMILY
        if f"{identifier.rstrip('+')}-".startswith(f"{name}-")
    )
    return max(matches, key=len, default="unknown")


def tokenize_expression(text: str, start: int = 0) -> list[str]:
    """Tokenize the lowercase expression that begins at ``start``.

    Stops at the end of the line, at an invalid character, or where prose follows a complete operand.
    """
    tokens = []
    while match := _TOKEN.match(text, start):
        after_operand = (
            bool(tokens) and tokens[-1] != "(" and tokens[-1] not in _PRECEDENCE
        )
        if after_operand and match[1] != ")" and match[1] not in _PRECEDENCE:
            break
        tokens.append(match[1])
        start = match.end()
    return tokens


def extract_licence_ids(tokens: list[str]) -> list[str]:
    """Return the licence identifiers in an expression, excluding exception identifiers."""
    return [
        token
        for previous, token in zip(["(", *tokens], tokens)
        if previous != "with" and token not in ("(", ")", *_PRECEDENCE)
    ]


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix order. Raises ``ValueError`` for a malformed expression."""
    output, operator_stack, previous = [], ["("], "("
    for token in (*tokens, ")"):
        expects_operand = previous == "(" or previous in _PRECEDENCE
        starts_operand = token != ")" and token not in _PRECEDENCE
        if not operator_stack or expects_operand != starts_operand:
            raise ValueError(f"Unexpected '{token}' in a licence expression")
        if token == "(":
            operator_stack.append(token)
        elif starts_operand:
            output.append(token)
        else:
            while operator_stack[-1] != "(" and _PRECEDENCE[
                operator_stack[-1]
            ] >= _PRECEDENCE.get(token, 0):
                output.append(operator_stack.pop())
            if token == ")":
                operator_stack.pop()
            else:
                operator_stack.append(token)
        previous = token
    if operator_stack:
        raise ValueError("A bracket of a licence expression is not closed")
    return output


def evaluate(tokens: Iterable[str]) -> LicenceTerms:
    """Return the least restrictive terms that the expression allows.

    "or" offers a choice, "and" requires both operands, and "with" adds an exception to one licence.
    Raises ``ValueError`` for a malformed expression.
    """
    stack: list[str | LicenceTerms] = []
    for token in to_postfix(tokens):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(
                    _resolve_terms(left), _resolve_terms(right)
                )
            )
        elif not (isinstance(left, str) and isinstance(right, str)):
            raise ValueError("'with' must stand between a licence and an exception")
        elif _resolve_terms(left) == LicenceTerms.COPYLEFT and right.startswith(
            _LINKING_EXCEPTIONS
        ):
            stack.append(LicenceTerms.WEAK_COPYLEFT)
        else:
            stack.append(_resolve_terms(left))
    return _resolve_terms(stack.pop())


def format_expression(tokens: Iterable[str]) -> str:
    """Format tokens as an expression string with uppercase operators."""
    text = " ".join(
        token.upper() if token in _PRECEDENCE else token for token in tokens
    )
    return text.replace("( ", "(").replace(" )", ")")


def _resolve_terms(operand: str | LicenceTerms) -> LicenceTerms:
    return (
        _TERMS_BY_FAMILY.get(family_of(operand), LicenceTerms.UNKNOWN)
        if isinstance(operand, str)
        else operand
    )
