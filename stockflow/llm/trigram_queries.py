"""Convert a regular expression to a Boolean query over the trigrams that a match requires.

Trigrams are lowercase ASCII. A query may produce false positives, but never false negatives.
"""

from collections.abc import Iterable
from re import _parser as regex_syntax
from typing import NamedTuple

AND, OR = "and", "or"
MAX_EXACT_STRINGS = 8


class Query(NamedTuple):
    """An AND or OR of trigrams and nested queries."""

    operator: str
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(AND, ())

# Analysis result for a subpattern: the exact set of strings it can match, or else a query.
_MatchInfo = frozenset[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a pattern, or return MATCH_ALL if no trigram is required."""
    return _as_query(_analyze_sequence(regex_syntax.parse(pattern)))


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    required, exact_strings = [], frozenset([""])
    for opcode, argument in nodes:
        match_info = _analyze_node(opcode.name, argument)
        if isinstance(match_info, Query):
            required += [_as_query(exact_strings), match_info]
            exact_strings = frozenset([""])
        elif len(exact_strings) * len(match_info) > MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in match_info
            )
    return (
        _combine_queries(AND, [*required, _as_query(exact_strings)])
        if required
        else exact_strings
    )


def _analyze_node(opcode: str, argument: object) -> _MatchInfo:
    match opcode, argument:
        case "LITERAL", code if code < 128:
            return frozenset([chr(code).lower()])
        case "RANGE", (low, high) if high < 128:
            return frozenset(chr(code).lower() for code in range(low, high + 1))
        case "IN", members:
            return _analyze_alternation(
                [_analyze_node(kind.name, value) for kind, value in members]
            )
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case ("SUBPATTERN", (_, _, _, body)) | ("ATOMIC_GROUP", body):
            return _analyze_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            body,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([frozenset([""]), _analyze_sequence(body)])
            required = _analyze_sequence(list(body) * min(min_count, 3))
            return required if min_count == max_count <= 3 else _as_query(required)
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return frozenset([""])
    return MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(branch, Query) for branch in branches):
        return _combine_queries(OR, [_as_query(branch) for branch in branches])
    return frozenset().union(*branches)


def _as_query(match_info: _MatchInfo) -> Query:
    if isinstance(match_info, Query):
        return match_info
    trigram_groups = (
        tuple(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(match_info)
    )
    return _combine_queries(OR, [Query(AND, trigrams) for trigrams in trigram_groups])


def _combine_queries(operator: str, queries: list[Query]) -> Query:
    if operator == OR and MATCH_ALL in queries:
        return MATCH_ALL
    terms = tuple(dict.fromkeys(query for query in queries if query != MATCH_ALL))
    return terms[0] if len(terms) == 1 else Query(operator, terms)
