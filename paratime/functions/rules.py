"""Report rules and the column expressions built from them.

Each report (module, household, individual, per_person, question_set) has an
ordered list of rules. A rule's pattern matches a label by exact equality, or
as a case-sensitive regular expression when ``is_regex`` is set. Where several
rules could apply, the lowest ``rule_id`` wins. The rules compile into one
``CASE WHEN`` expression, so matching runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER = "order"
DEFAULT_RANK = "default_rank"
EXCLUDE = "exclude"
KEEP = "keep"
COLLAPSE = "collapse"
SPLIT = "split"
GROUP = "group"

# Report names used in the rule table.
MODULE = "module"
HOUSEHOLD = "household"
INDIVIDUAL = "individual"
PER_PERSON = "per_person"
QUESTION_SET = "question_set"
REPORTS = (MODULE, HOUSEHOLD, INDIVIDUAL, PER_PERSON, QUESTION_SET)

# Fallback label of events outside every split rule's variable list.
CORE = "Core"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    report: str
    kind: str
    pattern: str | None = None
    is_regex: bool = False
    label: str | None = None
    rank: int | None = None
    variables: tuple[str, ...] | None = None

    def matches(self, col: Column) -> Column:
        """Never-null predicate: does this rule's pattern match ``col``?"""
        if self.pattern is None:
            return F.lit(False)
        hit = col.rlike(self.pattern) if self.is_regex else col == F.lit(self.pattern)
        return F.coalesce(hit, F.lit(False))


@dataclass(frozen=True)
class ReportRules:
    """The rules of one report, each list sorted by ``rule_id``."""

    report: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    def of_kind(self, kind: str) -> list[Rule]:
        return sorted((r for r in self.rules if r.kind == kind), key=lambda r: r.rule_id)

    @property
    def default_rank(self) -> int | None:
        ranks = self.of_kind(DEFAULT_RANK)
        return ranks[0].rank if ranks else None

    def rank(self, label: Column) -> Column:
        """Rank of the first matching order rule, else the default rank."""
        return first_match(
            [(r.matches(label), F.lit(r.rank)) for r in self.of_kind(ORDER)],
            F.lit(self.default_rank),
        ).cast("int")

    def keep(self, label: Column) -> Column:
        """Rows to keep: any keep rule matches."""
        return any_of(r.matches(label) for r in self.of_kind(KEEP))

    def exclude(self, label: Column) -> Column:
        """Rows to drop: any exclude rule matches."""
        return any_of(r.matches(label) for r in self.of_kind(EXCLUDE))

    def collapse(self, label: Column) -> Column:
        """Label of the first matching collapse rule, else the label itself."""
        return first_match(
            [(r.matches(label), F.lit(r.label)) for r in self.of_kind(COLLAPSE)], label
        )

    def group(self, label: Column) -> Column:
        """Label of the first matching group rule, else null."""
        return first_match(
            [(r.matches(label), F.lit(r.label)) for r in self.of_kind(GROUP)],
            F.lit(None).cast("string"),
        )

    def split_part(self, section: Column, variable: Column, fallback: str = CORE) -> Column:
        """Label of the first split rule matching the section and listing the variable."""
        branches = []
        for r in self.of_kind(SPLIT):
            members = F.coalesce(variable.isin(list(r.variables or ())), F.lit(False))
            branches.append((r.matches(section) & members, F.lit(r.label)))
        return first_match(branches, F.lit(fallback))

    def labels(self, *kinds: str) -> list[str]:
        """Non-null patterns (order) or labels (collapse) named by the rules."""
        out: list[str] = []
        for kind in kinds:
            for r in self.of_kind(kind):
                text = r.label if kind in (COLLAPSE, SPLIT, GROUP) else r.pattern
                if text is not None and not (kind == ORDER and r.is_regex):
                    out.append(text)
        return out


def any_of(predicates: Iterable[Column]) -> Column:
    preds = list(predicates)
    if not preds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, preds)


def first_match(branches: list[tuple[Column, Column]], default: Column) -> Column:
    """``CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... ELSE default END``."""
    if not branches:
        return default
    expr = F.when(branches[0][0], branches[0][1])
    for cond, value in branches[1:]:
        expr = expr.when(cond, value)
    return expr.otherwise(default)
