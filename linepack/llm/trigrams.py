"""Boolean trigram queries of regular expressions.

A query is a set of alternatives, each a set of lower-case trigrams; a text can
match only if it holds all trigrams of some alternative. An alternative without
trigrams means that every text can match.
"""

from __future__ import annotations

import re

Query = frozenset[frozenset[str]]

ANY: Query = frozenset([frozenset()])
# Most texts that a part of an expression is spelled out into, and most alternatives of a query.
SPELLED, ALTERNATIVES = 64, 64


def _simplest(query: set[frozenset[str]]) -> Query:
    """Drop alternatives that ask for more than another one does."""
    return frozenset(a for a in query if not any(b < a for b in query))


def _of_texts(texts: set[str]) -> Query:
    return _simplest({frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts})


def _both(a: Query, b: Query) -> Query:
    if len(a) * len(b) > ALTERNATIVES:                  # one condition alone is still necessary
        return a if b == ANY else b
    return _simplest({x | y for x in a for y in b})


def _part(op: str, value) -> tuple[set[str] | None, Query]:
    """All texts that a part can match, lower-cased, if they are few; else what it needs."""
    if op == "LITERAL":
        return {chr(value).lower()}, ANY
    if op == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v).lower() for _, v in value}, ANY
    if op == "AT":
        return {""}, ANY
    if op == "SUBPATTERN":
        return _sequence(value[-1])
    if op == "BRANCH":
        parts = [_sequence(branch) for branch in value[1]]
        if all(texts is not None for texts, _ in parts):
            return set().union(*[texts for texts, _ in parts]), ANY
        needs = [query if texts is None else _of_texts(texts) for texts, query in parts]
        return None, _simplest(set().union(*needs))
    if op in ("MAX_REPEAT", "MIN_REPEAT"):
        least, most, inner = value
        texts, query = _sequence(inner)
        if texts is not None and (least, most) == (0, 1):
            return texts | {""}, ANY
        if least == 0:
            return None, ANY
        return None, query if texts is None else _of_texts(texts)
    return None, ANY


def _sequence(parts) -> tuple[set[str] | None, Query]:
    whole, texts, query = True, {""}, ANY
    for op, value in parts:
        more, need = _part(str(op), value)
        if more is not None and len(texts) * len(more) <= SPELLED:
            texts = {a + b for a in texts for b in more}
            continue
        query = _both(_both(query, _of_texts(texts)), need)
        whole, texts = False, more if more is not None else {""}
    return (texts, ANY) if whole else (None, _both(query, _of_texts(texts)))


def trigram_query(pattern: str) -> Query:
    """The trigram query that every match of ``pattern`` satisfies, in any case."""
    texts, query = _sequence(re._parser.parse(pattern))
    return query if texts is None else _of_texts(texts)
