"""Load and validate the rule tables used for payload inspection.

Rules are configuration: they are collected once and compiled into Spark expressions, so
payloads are matched within their partitions, without a join or a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from flowloom.functions.patterns import to_java_regex


@dataclass(frozen=True)
class LabelRule:
    """An active rule that labels a flow whose payload matches ``pattern``, a Java regex."""

    rule_no: int
    app_label: int
    rule_name: str
    is_signature: bool
    pattern: str
    ports: frozenset[int]
    proto: int


@dataclass(frozen=True)
class FieldRule:
    """An active rule that extracts capture ``group`` from every match in flows labeled ``app_label``."""

    app_label: int
    elem_name: str
    pattern: str
    group: int
    is_string: bool
    option_group: str | None


@dataclass(frozen=True)
class AppSignature:
    """A signature that assigns ``app_name`` to flows matching all its conditions; those set to None are ignored."""

    app_name: str
    proto: int | None
    ports: frozenset[int] | None
    pattern: str | None


def load_app_signatures(df: DataFrame) -> list[AppSignature]:
    """Load the application signatures, ordered by ``signature_no``."""
    return [
        AppSignature(
            app_name=row.app_name,
            proto=row.proto,
            ports=None if row.ports is None else frozenset(row.ports) - {None},
            pattern=(
                None
                if row.regex is None
                else _compile_pattern(df.sparkSession, row.signature_no, row.regex)[0]
            ),
        )
        for row in sorted(df.collect(), key=lambda row: row.signature_no)
    ]


def load_label_rules(df: DataFrame) -> list[LabelRule]:
    """Load the active signature and regex rules, ordered by ``rule_no``. Each rule's ports include its label."""
    active_df = df.filter(
        "rule_kind IN ('signature', 'regex') AND is_active IS NOT false"
    )
    rules = [
        LabelRule(
            rule_no=row.rule_no,
            app_label=row.app_label,
            rule_name=row.rule_name,
            is_signature=row.rule_kind == "signature",
            pattern=_compile_pattern(df.sparkSession, row.rule_no, row.regex)[0],
            ports=frozenset({row.app_label, *(row.ports or ())} - {None}),
            proto=row.proto or 0,
        )
        for row in sorted(active_df.collect(), key=lambda row: row.rule_no)
    ]
    _validate_labels_and_ports(rules)
    return rules


def load_field_rules(
    df: DataFrame, option_groups: Collection[str] = ()
) -> list[FieldRule]:
    """Load the field rules that are active or belong to one of ``option_groups``, ordered by ``rule_no``."""
    active_df = df.filter(
        expr("is_active IS NOT false") | col("option_group").isin(*option_groups)
    )
    rules = []
    for row in sorted(active_df.collect(), key=lambda row: row.rule_no):
        pattern, group_count = _compile_pattern(df.sparkSession, row.rule_no, row.regex)
        group = min(group_count, 1)
        rules.append(
            FieldRule(
                row.app_label,
                row.elem_name,
                pattern,
                group,
                row.is_string,
                row.option_group,
            )
        )
    return rules


def _compile_pattern(spark: SparkSession, rule_no: int, regex: str) -> tuple[str, int]:
    """Return the Java regex and its capture group count. Invalid patterns fail on the driver, not in a task."""
    pattern = to_java_regex(regex)
    try:
        compiled = getattr(spark.sparkContext._jvm, "java.util.regex.Pattern").compile(
            pattern
        )
    except IllegalArgumentException as error:
        raise ValueError(f"rule {rule_no} has an invalid pattern: {regex}") from error
    return pattern, compiled.matcher("").groupCount()


def _validate_labels_and_ports(rules: Sequence[LabelRule]) -> None:
    rule_by_port: dict[int, LabelRule] = {}
    for rule in rules:
        if not 1 <= rule.app_label <= 65535:
            raise ValueError(
                f"rule {rule.rule_no} has label {rule.app_label}, outside 1-65535"
            )
        for port in () if rule.is_signature else rule.ports:
            first_rule = rule_by_port.setdefault(port, rule)
            # Rules with the same label describe the same application, so they may share ports.
            if first_rule.app_label != rule.app_label:
                raise ValueError(
                    f"port {port} belongs to both rule {first_rule.rule_no} and rule {rule.rule_no}"
                )
