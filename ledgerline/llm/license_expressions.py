"""Parse and evaluate license expressions such as `(MIT OR GPL-2.0+ WITH an-exception)`."""

import re
from enum import IntEnum
from typing import NamedTuple


class LicenseCategory(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5


# License families by category. Each family is named after the prefix of its SPDX identifiers.
FAMILIES_BY_CATEGORY = {
    LicenseCategory.PUBLIC_DOMAIN: "0bsd cc0 public-domain unlicense",
    LicenseCategory.PERMISSIVE: "apache artistic bsd bsl cc-by isc mit psf zlib",
    LicenseCategory.WEAK_COPYLEFT: "cddl epl lgpl mpl",
    LicenseCategory.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl",
    LicenseCategory.RESTRICTED: "busl cc-by-nc cc-by-nd proprietary sspl",
}
CATEGORY_BY_FAMILY = {
    family: category
    for category, names in FAMILIES_BY_CATEGORY.items()
    for family in names.split()
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


class ParsedLicense(NamedTuple):
    """An evaluated expression: the least restrictive category it allows, its families and its text."""

    terms: LicenseCategory
    families: frozenset[str]
    text: str = ""


def _tokenize(text: str, start: int) -> list[str]:
    """Read tokens from `start` while operands and operators alternate and parentheses match."""
    tokens, expects_operand, depth = [], True, 0
    while match := _TOKEN.match(text, start):
        token = match[1]
        if expects_operand == (token in _PRECEDENCE or token == ")") or (
            token == ")" and not depth
        ):
            break
        tokens.append(token)
        depth += (token == "(") - (token == ")")
        expects_operand = token in _PRECEDENCE or token == "("
        start = match.end()
    if expects_operand or depth:
        raise ValueError("An operand or a closing bracket is missing.")
    return tokens


def to_postfix(tokens: list[str]) -> list[str]:
    """Convert tokens to postfix with the shunting-yard algorithm. Precedence is WITH > AND > OR."""
    output, operator_stack = [], []

    def pop_operators(min_precedence: int) -> None:
        while (
            operator_stack and _PRECEDENCE.get(operator_stack[-1], 0) >= min_precedence
        ):
            output.append(operator_stack.pop())

    for token in tokens:
        if token in _PRECEDENCE:
            pop_operators(_PRECEDENCE[token])
            operator_stack.append(token)
        elif token == "(":
            operator_stack.append(token)
        elif token == ")":
            pop_operators(1)
            operator_stack.pop()
        else:
            output.append(token)
    pop_operators(1)
    return output


def _parse_license(operand: ParsedLicense | str) -> ParsedLicense:
    if isinstance(operand, ParsedLicense):
        return operand
    stem = operand.rstrip("+") + "-"
    matching_families = (
        name for name in CATEGORY_BY_FAMILY if re.match(rf"{name}(-|v\d)", stem)
    )
    family = max(matching_families, key=len, default="unknown")
    return ParsedLicense(
        CATEGORY_BY_FAMILY.get(family, LicenseCategory.UNKNOWN), frozenset([family])
    )


def _combine(
    operator: str, left: ParsedLicense | str, right: ParsedLicense | str
) -> ParsedLicense:
    if operator == "with":
        if not (isinstance(left, str) and isinstance(right, str)):
            raise ValueError("WITH joins one licence and one exception.")
        category, families, _ = _parse_license(left)
        if "exception" in right and category == LicenseCategory.COPYLEFT:
            category = LicenseCategory.WEAK_COPYLEFT
        elif "clause" in right:
            category = max(category, LicenseCategory.RESTRICTED)
        return ParsedLicense(category, families)
    left = _parse_license(left)
    right = _parse_license(right)
    category = (min if operator == "or" else max)(left.terms, right.terms)
    return ParsedLicense(category, left.families | right.families)


def evaluate(text: str, start: int = 0) -> ParsedLicense:
    """Evaluate the lowercase expression at `start`, raising ValueError if it is malformed.

    OR selects the less restrictive category and AND the more restrictive. WITH an exception turns
    copyleft into weak copyleft; WITH an additional clause makes a license restricted. Text after
    the expression is ignored.
    """
    tokens = _tokenize(text, start)
    stack: list[ParsedLicense | str] = []
    for token in to_postfix(tokens):
        if token in _PRECEDENCE:
            right = stack.pop()
            stack.append(_combine(token, stack.pop(), right))
        else:
            stack.append(token)
    normalized = " ".join(
        token.upper() if token in _PRECEDENCE else token for token in tokens
    )
    return _parse_license(stack.pop())._replace(
        text=normalized.replace("( ", "(").replace(" )", ")")
    )
