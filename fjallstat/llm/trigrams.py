"""Trigrams that a text must hold for a regular expression to match it."""

from __future__ import annotations

import re
from itertools import product

#: Strings kept for one stretch of a pattern; a stretch with more is cut there.
MOST_STRINGS = 64

_ANY = None


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """A Boolean query over trigrams that every match of the pattern fulfils.

    The query is an "or" of sets, each an "and" of its trigrams, in lower
    case.  It is empty if the pattern has no mandatory trigram; then every
    text must be searched.
    """
    stretches = _stretches(re._parser.parse(pattern))
    usable = [s for s in stretches if s and min(map(len, s)) >= 3]
    if not usable:
        return []
    best = max(usable, key=lambda s: (min(map(len, s)), -len(s)))
    queries = {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in best}
    return sorted((q for q in queries if not any(other < q for other in queries)), key=sorted)


def _stretches(items) -> list[set[str]]:
    """Runs of the pattern that can be spelt out, each with all the strings it stands for."""
    done, current = [], {""}
    for kind, value in items:
        strings, inner = _spelt(str(kind), value)
        if strings is _ANY or len(strings) * len(current) > MOST_STRINGS:
            done += [current, *inner]
            current = {""} if strings is _ANY else strings
        else:
            current = {a + b for a, b in product(current, strings)}
    return [*done, current]


def _spelt(kind: str, value) -> tuple[set[str] | None, list[set[str]]]:
    """All strings that one item of a pattern stands for, or else the stretches inside it."""
    if kind == "LITERAL":
        return {chr(value).lower()}, []
    if kind in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}, []
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}, []
    if kind == "SUBPATTERN":
        return _whole(_stretches(value[-1]))
    if kind == "ATOMIC_GROUP":
        return _whole(_stretches(value))
    if kind == "BRANCH":
        branches = [_whole(_stretches(branch)) for branch in value[1]]
        if any(strings is _ANY for strings, _ in branches):
            return _ANY, []
        return set().union(*(strings for strings, _ in branches)), []
    if kind in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        least, most, item = value
        strings, inner = _whole(_stretches(item))
        if strings is not _ANY and most == 1:
            return strings | ({""} if least == 0 else set()), []
        return _ANY, ([strings] if strings is not _ANY else inner) if least else []
    return _ANY, []


def _whole(stretches: list[set[str]]) -> tuple[set[str] | None, list[set[str]]]:
    return (stretches[0], []) if len(stretches) == 1 else (_ANY, stretches)
