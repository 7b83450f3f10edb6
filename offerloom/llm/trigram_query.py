"""Convert a regular expression into a boolean query over the trigrams that any match must contain.

A query is a lowercase ASCII trigram, or an ``AllOf`` or ``AnyOf`` of subqueries. It can produce
false positives but never false negatives. See Cox, "Regular Expression Matching with a
Trigram Index" (2012).
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_EXPANSIONS = 32
REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Syntax that Python accepts but interprets differently from Spark: set operations, \v and Unicode case folding.
AMBIGUOUS_SYNTAX_PATTERN = re.compile(
    r"\[\^?\]|\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*u"
)


@dataclass(frozen=True)
class AllOf:
    """Logical AND of the terms. Matches everything if there are no terms."""

    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of the terms."""

    terms: frozenset["Query"]


type Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def _all_of(terms: Iterable[Query]) -> Query:
    flat = frozenset(
        part
        for term in terms
        for part in (term.terms if isinstance(term, AllOf) else [term])
    )
    return next(iter(flat)) if len(flat) == 1 else AllOf(flat)


def _any_of(terms: Iterable[Query]) -> Query:
    flat = frozenset(
        part
        for term in terms
        for part in (term.terms if isinstance(term, AnyOf) else [term])
    )
    if MATCH_ALL in flat:
        return MATCH_ALL
    return next(iter(flat)) if len(flat) == 1 else AnyOf(flat)


def _contains_any_query(strings: set[str]) -> Query:
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in strings
    )


def _concat_expansions(parts: Iterable[set[str] | None]) -> set[str] | None:
    strings = {""}
    for part in parts:
        if part is None or len(strings) * len(part) > MAX_EXPANSIONS:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in part}
    return strings


def _union_expansions(parts: Iterable[set[str] | None]) -> set[str] | None:
    strings = set()
    for part in parts:
        if part is None or len(strings := strings | part) > MAX_EXPANSIONS:
            return None
    return strings


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings that an AST node can match, lowercased, or ``None`` if they can't be enumerated."""
    match node:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high):
            return _union_expansions(
                _expand_node((syntax.LITERAL, code)) for code in range(low, high + 1)
            )
        case syntax.IN, members:
            return _union_expansions(map(_expand_node, members))
        case syntax.BRANCH, (_, branches):
            return _union_expansions(
                _concat_expansions(map(_expand_node, branch)) for branch in branches
            )
        case syntax.SUBPATTERN, (*_, body):
            return _concat_expansions(map(_expand_node, body))
        case opcode, (min_count, max_count, body) if (
            opcode in REPEAT_OPCODES and max_count <= MAX_EXPANSIONS
        ):
            expansions = _concat_expansions(map(_expand_node, body))
            return _union_expansions(
                _concat_expansions([expansions] * n)
                for n in range(min_count, max_count + 1)
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return None


def _build_node_query(node: tuple) -> Query:
    match node:
        case syntax.BRANCH, (_, branches):
            return _any_of(map(_build_sequence_query, branches))
        case syntax.SUBPATTERN, (*_, body):
            return _build_sequence_query(body)
        case opcode, (min_count, _, body) if opcode in REPEAT_OPCODES:
            return _build_sequence_query([*body] * min(min_count, 3))
    return MATCH_ALL


def _build_sequence_query(nodes: Iterable[tuple]) -> Query:
    """Build the query for a node sequence, concatenating adjacent expansions while they remain enumerable."""
    terms, prefixes = [], {""}
    for node in nodes:
        expansions = _expand_node(node)
        if extended := _concat_expansions([prefixes, expansions]):
            prefixes = extended
            continue
        terms.append(_contains_any_query(prefixes))
        if expansions is None:
            terms.append(_build_node_query(node))
        prefixes = (
            _concat_expansions([{prefix[-2:] for prefix in prefixes}, expansions])
            or expansions
            or {""}
        )
    return _all_of([*terms, _contains_any_query(prefixes)])


def build_trigram_query(pattern: str) -> Query:
    """Build a pattern's query, or return ``MATCH_ALL`` if it requires no trigram or uses Spark-specific syntax."""
    if AMBIGUOUS_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def collect_trigrams(query: Query) -> set[str]:
    """Return the trigrams whose posting lists are needed to evaluate a query."""
    return (
        {query}
        if isinstance(query, str)
        else {trigram for term in query.terms for trigram in collect_trigrams(term)}
    )
