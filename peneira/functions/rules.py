"""Ordered replacement rules, where each rule is applied to the output of the previous one.

Pattern rules are stored in one literal array and applied with ``aggregate``. This keeps the query plan small
regardless of the number of rules, and each pattern runs only on values that contain its search term.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from peneira.functions.expressions import (
    ColumnOrName,
    as_column,
    collection_literal,
    let,
    literal,
)

Replacements = Sequence[tuple[str, str]]

_WORD = r"[\p{L}\p{N}_]"
_BOUNDARY = f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"
_IGNORE_CASE = "(?iu)"
# Normalized text (the "outline" field) is uppercased and space-padded, with each separator run collapsed to a space.
_SEPARATORS = "[^A-Z0-9]+"
_RULE_TYPE = "struct<number:int,trigger:string,pattern:string,template:string>"
_RULES_PER_BLOCK = 10


@dataclass(frozen=True)
class Rule:
    """A replacement rule. Create it with a factory method; the search and replacement strings are treated literally.

    ``trigger`` is a cheap prefilter: ``pattern`` can match only if the normalized text contains it.
    """

    trigger: str
    pattern: str
    template: str

    @classmethod
    def _between(cls, prefix: str, search: str, suffix: str, replacement: str) -> Rule:
        padding = " " if prefix and suffix else ""
        trigger = re.sub(_SEPARATORS, " ", padding + search.lower().upper() + padding)
        return cls(
            trigger,
            prefix + re.escape(search) + suffix,
            re.sub(r"[\\$]", r"\\\g<0>", replacement),
        )

    @classmethod
    def whole(cls, search: str, replacement: str) -> Rule:
        """Replace a value that exactly matches ``search``."""
        return cls._between(r"\A", search, r"\z", replacement)

    @classmethod
    def substring(cls, search: str, replacement: str) -> Rule:
        """Replace every case-sensitive occurrence."""
        return cls._between("", search, "", replacement)

    @classmethod
    def word(cls, search: str, replacement: str) -> Rule:
        """Replace every case-insensitive occurrence that is not adjacent to a letter, number or underscore."""
        return cls._between(
            f"{_IGNORE_CASE}(?<!{_WORD})", search, f"(?!{_WORD})", replacement
        )

    @classmethod
    def term(cls, search: str, replacement: str, ignore_case: bool = False) -> Rule:
        """Replace every occurrence with a word boundary at both ends.

        Unlike with ``word``, a search term that ends in a space or a dot matches only if a word follows it.
        """
        prefix = f"(?<!{_WORD})" if re.match(r"\w", search[0]) else f"(?<={_WORD})"
        suffix = f"(?!{_WORD})" if re.match(r"\w", search[-1]) else f"(?={_WORD})"
        return cls._between(
            (_IGNORE_CASE if ignore_case else "") + prefix, search, suffix, replacement
        )


def _number_rules(rules: Sequence[Rule]) -> list[dict]:
    return [
        {"number": number, **asdict(rule)} for number, rule in enumerate(rules, start=1)
    ]


def rule_array(rules: Sequence[Rule]) -> Column:
    """Return the rules as a literal array of structs, each with a 1-based ``number``."""
    return collection_literal(_number_rules(rules), f"array<{_RULE_TYPE}>")


def apply_rule(text: ColumnOrName, rule: Column) -> Column:
    """Apply one element of ``rule_array``."""
    return F.regexp_replace(as_column(text), rule["pattern"], rule["template"])


def trace_rules(text: ColumnOrName, rules: Sequence[Rule]) -> Column:
    """Apply the rules in order. Return a struct of ``text`` and ``fired``, the numbers of the rules that changed it."""

    def build_state(current: Column, fired: Column) -> Column:
        normalized = F.regexp_replace(
            F.concat(literal(" "), F.upper(F.lower(current)), literal(" ")),
            _SEPARATORS,
            " ",
        )
        return F.struct(
            current.alias("text"), normalized.alias("outline"), fired.alias("fired")
        )

    def may_match(acc: Column, rule: Column) -> Column:
        return F.contains(acc["outline"], rule["trigger"])

    def apply_if_triggered(acc: Column, rule: Column) -> Column:
        def update_state(result: Column) -> Column:
            fired = F.array_append(acc["fired"], rule["number"])
            return F.when(result != acc["text"], build_state(result, fired)).otherwise(
                acc
            )

        return F.when(
            may_match(acc, rule), let(apply_rule(acc["text"], rule), update_state)
        ).otherwise(acc)

    # Spark copies the accumulator at every aggregate step, so skip entire blocks of rules that cannot match.
    def apply_block(acc: Column, block: Column) -> Column:
        has_candidate = F.exists(block, lambda rule: may_match(acc, rule))
        return F.when(
            has_candidate, F.aggregate(block, acc, apply_if_triggered)
        ).otherwise(acc)

    blocks = collection_literal(
        list(itertools.batched(_number_rules(rules), _RULES_PER_BLOCK)),
        f"array<array<{_RULE_TYPE}>>",
    )
    return F.aggregate(
        blocks,
        build_state(as_column(text), collection_literal([], "array<int>")),
        apply_block,
    )


def _build_alternation_pattern(keys: Iterable[str]) -> str:
    """Build a regex matching any of the keys, grouped by first character so most alternatives are skipped."""
    by_initial = itertools.groupby(sorted(keys), key=lambda key: key[0])
    branches = (
        f"{re.escape(first)}(?:{'|'.join(re.escape(key[1:]) for key in group)})"
        for first, group in by_initial
    )
    return f"(?:{'|'.join(branches)})"


def replace_terms(
    text: ColumnOrName, terms: Replacements, ignore_case: bool = True
) -> Column:
    """Replace whole words and phrases, in order. A single regex prefilter skips values with no matching term."""
    rules = [
        Rule.term(search, replacement, ignore_case) for search, replacement in terms
    ]
    prefilter = (
        (_IGNORE_CASE if ignore_case else "")
        + _BOUNDARY
        + _build_alternation_pattern(search for search, _ in terms)
        + _BOUNDARY
    )
    return let(
        text,
        lambda value: F.when(
            value.rlike(prefilter), trace_rules(value, rules)["text"]
        ).otherwise(value),
    )


def replace_substrings(text: ColumnOrName, replacements: Replacements) -> Column:
    """Replace every case-sensitive occurrence of each search string, in order."""
    return reduce(
        lambda acc, pair: F.replace(acc, *map(literal, pair)),
        replacements,
        as_column(text),
    )
