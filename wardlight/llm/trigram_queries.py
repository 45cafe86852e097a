"""Boolean queries on byte trigrams that every match of a regular expression satisfies (Cox 2012).

A pattern is expanded into alternative paths. A path lists the bytes allowed at each position, with
gaps where they cannot be enumerated. Any three consecutive positions require one of their trigrams.
"""

import re
import warnings
from functools import reduce
from itertools import product
from math import prod
from re import _parser as syntax

MAX_TRIGRAMS_PER_CLAUSE = 64
MAX_PATHS = 64

# A clause is an OR of trigrams, a term is an AND of clauses, and a query is an OR of terms.
Clause = frozenset[bytes]
Query = list[frozenset[Clause]]

_Path = tuple[frozenset[int] | None, ...]
_GAP: list[_Path] = [(None,)]
# Nested character classes, escapes and flags that Java interprets differently from Python.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|\\v|\\0|\(\?[a-z-]*[ux]")


def trigram_query(pattern: str) -> Query | None:
    """Build the trigram query for a Java regex, or None if no required trigrams can be derived."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return None
    try:
        with warnings.catch_warnings(action="error"):
            parsed = syntax.parse(pattern)
    except (re.error, FutureWarning):
        return None
    terms = {
        _path_clauses(path)
        for path in _sequence_paths(parsed, bool(parsed.state.flags & re.IGNORECASE))
    }
    minimal_terms = [term for term in terms if not any(other < term for other in terms)]
    return minimal_terms if all(minimal_terms) else None


def _path_clauses(path: _Path) -> frozenset[Clause]:
    triples = (triple for triple in zip(path, path[1:], path[2:]) if None not in triple)
    return frozenset(
        frozenset(map(bytes, product(*triple)))
        for triple in triples
        if prod(map(len, triple)) <= MAX_TRIGRAMS_PER_CLAUSE
    )


def _sequence_paths(nodes: syntax.SubPattern, ignore_case: bool) -> list[_Path]:
    return reduce(
        _concat_paths, (_node_paths(*node, ignore_case) for node in nodes), [()]
    )


def _concat_paths(heads: list[_Path], tails: list[_Path]) -> list[_Path]:
    if len(heads) * len(tails) > MAX_PATHS:
        tails = _GAP
    return [head + tail for head in heads for tail in tails]


def _node_paths(opcode: int, argument, ignore_case: bool) -> list[_Path]:
    match opcode:
        case syntax.LITERAL if not 0xD800 <= argument <= 0xDFFF:
            return [
                tuple(_byte_set([byte], ignore_case) for byte in chr(argument).encode())
            ]
        case syntax.IN if codes := _ascii_members(argument):
            return [(_byte_set(codes, ignore_case),)]
        case syntax.SUBPATTERN:
            _, flags_on, flags_off, subpattern = argument
            ignore_case = ignore_case or bool(flags_on & re.IGNORECASE)
            return _sequence_paths(
                subpattern, ignore_case and not flags_off & re.IGNORECASE
            )
        case syntax.BRANCH:
            return [
                path
                for branch in argument[1]
                for path in _sequence_paths(branch, ignore_case)
            ]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, subpattern = argument
            subpaths = _sequence_paths(subpattern, ignore_case)
            if (min_repeats, max_repeats) == (0, 1):
                return [(), *subpaths]
            prefixes = reduce(_concat_paths, [subpaths] * min(min_repeats, 3), [()])
            return (
                prefixes
                if min_repeats == max_repeats <= 3
                else _concat_paths(prefixes, _GAP)
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return [()]
    return _GAP


def _ascii_members(items: list) -> list[int] | None:
    """Return a character class's code points if it has only ASCII literals and ranges, else None."""
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in items):
        return None
    ranges = [(value, value) if isinstance(value, int) else value for _, value in items]
    if any(last > 0x7F for _, last in ranges):
        return None
    return [code for first, last in ranges for code in range(first, last + 1)]


def _byte_set(codes: list[int], ignore_case: bool) -> frozenset[int]:
    encoded = bytes(codes)
    return frozenset(encoded + encoded.swapcase() if ignore_case else encoded)
