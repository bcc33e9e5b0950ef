"""Load report rules from the rule table.

The rule table is configuration (one row per rule, a few hundred at most), so
it is read to the driver once and compiled into column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paratime.functions.rules import ReportRules, Rule

# Guard against pointing the loader at a data table by mistake.
MAX_RULES = 100_000

RULE_COLUMNS = ("rule_id", "report", "kind", "pattern", "is_regex", "label", "rank", "variables")


def load_rules(config: DataFrame) -> dict[str, ReportRules]:
    """All reports' rules, keyed by report name."""
    present = set(config.columns)
    cols = [c for c in RULE_COLUMNS if c in present]
    rows = config.select(*cols).limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"rule table holds more than {MAX_RULES} rows")
    by_report: dict[str, list[Rule]] = {}
    for row in rows:
        d = row.asDict()
        variables = d.get("variables")
        rule = Rule(
            rule_id=int(d["rule_id"]),
            report=d["report"],
            kind=d["kind"],
            pattern=d.get("pattern"),
            is_regex=bool(d.get("is_regex") or False),
            label=d.get("label"),
            rank=d.get("rank"),
            variables=tuple(v for v in variables if v is not None) if variables is not None else None,
        )
        by_report.setdefault(rule.report, []).append(rule)
    return {name: ReportRules(name, tuple(rules)) for name, rules in by_report.items()}


def rules_for(config: DataFrame, report: str) -> ReportRules:
    return load_rules(config).get(report, ReportRules(report))
