"""Parse SPDX license expressions and evaluate their usage terms."""

import re
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class LicenseTerms(IntEnum):
    """License categories, ordered from most restrictive to most permissive."""

    RESERVED = 0
    UNKNOWN = 1
    RESTRICTED = 2
    COPYLEFT = 3
    WEAK_COPYLEFT = 4
    PERMISSIVE = 5
    PUBLIC_DOMAIN = 6


# License families, named by SPDX identifier prefix. These names are also used as labels.
LICENSE_FAMILIES = {
    LicenseTerms.RESERVED: ("reserved",),
    LicenseTerms.UNKNOWN: ("unknown",),
    LicenseTerms.RESTRICTED: ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    LicenseTerms.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    LicenseTerms.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    LicenseTerms.PERMISSIVE: (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "psf",
        "zlib",
    ),
    LicenseTerms.PUBLIC_DOMAIN: ("0bsd", "cc0", "unlicense"),
}
TERMS_BY_FAMILY = {
    label: terms for terms, labels in LICENSE_FAMILIES.items() for label in labels
}

# Identifier prefixes of the SPDX exceptions that limit copyleft to the licensed work itself.
LINKING_EXCEPTIONS = (
    "autoconf-",
    "bison-",
    "classpath-",
    "font-",
    "gcc-",
    "linux-syscall-",
)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")


class LicenseVerdict(NamedTuple):
    """The effective terms of an expression and the license families it references."""

    terms: LicenseTerms
    labels: frozenset[str]


def evaluate_expression(line: str) -> LicenseVerdict:
    """Evaluate the SPDX expression at the start of ``line``, raising ValueError if it is malformed.

    ``OR`` takes the more permissive terms and ``AND`` the more restrictive. ``WITH`` a known
    linking exception downgrades copyleft to weak copyleft. Parsing is case-insensitive and ignores
    any text after a complete expression.
    """
    stack: list[str | LicenseVerdict] = []
    for token in _to_postfix(line):
        if token not in PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(_apply_exception(left, right))
        else:
            left = _to_verdict(left)
            right = _to_verdict(right)
            combine = max if token == "or" else min
            stack.append(
                LicenseVerdict(
                    combine(left.terms, right.terms), left.labels | right.labels
                )
            )
    return _to_verdict(stack.pop())


def _to_postfix(line: str) -> Iterator[str]:
    """Yield the expression's tokens in postfix order using the shunting-yard algorithm."""
    operator_stack: list[str] = []
    depth, expects_operand = 0, True
    for token in (match[0] for match in _TOKEN_PATTERN.finditer(line.lower())):
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token[0].isalnum() and token not in PRECEDENCE:
            yield token
            expects_operand = False
        elif not expects_operand and token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            yield from iter(operator_stack.pop, "(")
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("incomplete licence expression")
    yield from reversed(operator_stack)


def _to_verdict(operand: str | LicenseVerdict) -> LicenseVerdict:
    if isinstance(operand, LicenseVerdict):
        return operand
    matches = (
        label
        for label in TERMS_BY_FAMILY
        if f"{operand.rstrip('+')}-".startswith(f"{label}-")
    )
    label = max(matches, key=len, default="unknown")
    return LicenseVerdict(TERMS_BY_FAMILY[label], frozenset([label]))


def _apply_exception(
    identifier: str | LicenseVerdict, exception: str | LicenseVerdict
) -> LicenseVerdict:
    if not (isinstance(identifier, str) and isinstance(exception, str)):
        raise ValueError("WITH joins one licence and one exception")
    verdict = _to_verdict(identifier)
    if verdict.terms == LicenseTerms.COPYLEFT and exception.startswith(
        LINKING_EXCEPTIONS
    ):
        return verdict._replace(terms=LicenseTerms.WEAK_COPYLEFT)
    return verdict
