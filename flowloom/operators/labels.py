"""Label flows by payload. Inputs must have proto, sport, dport, spayload and dpayload columns.

All transformations run in a single pass without a shuffle and support streaming DataFrames.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit

from flowloom.functions.binary import decode_latin1
from flowloom.functions.patterns import to_sql_literal
from flowloom.functions.tcp import TCP, UDP
from flowloom.operators.scaling import evaluate_once
from flowloom.sources.rules import LabelRule

PAYLOAD_TEXT_COLUMNS = ("stext", "dtext")
MATCH_STAGES = ("signature", "port", "scan")
CONDITIONS_PER_CHUNK = 1000
IS_TCP_OR_UDP = f"proto IN ({TCP}, {UDP})"


def with_payload_text(payloads: DataFrame) -> DataFrame:
    """Add both payloads as Latin-1 text (one character per byte), with nulls as empty strings."""
    text_exprs = [
        coalesce(decode_latin1(payload_col), lit(""))
        for payload_col in ("spayload", "dpayload")
    ]
    return evaluate_once(payloads, **dict(zip(PAYLOAD_TEXT_COLUMNS, text_exprs)))


def _side_match_sql(pattern: str, text_col: str) -> str:
    return f"({text_col} != '' AND {text_col} RLIKE {to_sql_literal(pattern)})"


def either_side_match_sql(pattern: str) -> str:
    """Return a SQL condition that is true if the pattern matches either of the :data:`PAYLOAD_TEXT_COLUMNS`."""
    return f"({' OR '.join(_side_match_sql(pattern, text_col) for text_col in PAYLOAD_TEXT_COLUMNS)})"


def _rule_match_sql(rule: LabelRule) -> str:
    match_sql = either_side_match_sql(rule.pattern)
    return (
        f"(proto = {rule.proto} AND {match_sql})"
        if rule.proto and not rule.is_signature
        else match_sql
    )


def _iter_match_conditions(rules: Sequence[LabelRule]) -> Iterator[tuple[str, int]]:
    """Yield conditions in priority order, each with its verdict: ``len(MATCH_STAGES) * rule index + stage index``."""
    signature_rules = [
        (index, rule) for index, rule in enumerate(rules) if rule.is_signature
    ]
    other_rules = [
        (index, rule) for index, rule in enumerate(rules) if not rule.is_signature
    ]
    stages = [
        ("signature", signature_rules, ""),
        ("port", other_rules, "dport"),
        ("port", other_rules, "sport"),
        ("scan", other_rules, ""),
    ]
    for stage, stage_rules, port_col in stages:
        for index, rule in stage_rules:
            port_filter = (
                f"{port_col} IN ({', '.join(map(str, sorted(rule.ports)))}) AND "
                if port_col
                else ""
            )
            yield port_filter + _rule_match_sql(rule), len(
                MATCH_STAGES
            ) * index + MATCH_STAGES.index(stage)


def with_first_match(
    df: DataFrame, conditions: Iterable[tuple[str, int]], precondition: str = "true"
) -> DataFrame:
    """Add the ``verdict`` of the first matching SQL condition, or null. Evaluation short-circuits on a match.

    Conditions are evaluated in ordered chunks to keep expression size bounded as the rule table grows.
    """
    cases = [
        f"CASE {' '.join(f'WHEN {condition} THEN {verdict}' for condition, verdict in chunk)} END"
        for chunk in itertools.batched(conditions, CONDITIONS_PER_CHUNK)
    ]
    df = df.withColumn("verdict", expr("int(NULL)"))
    for case in cases:
        previous = df.withColumnRenamed("verdict", "earlier")
        df = evaluate_once(
            previous,
            verdict=expr(f"IF(earlier IS NULL AND {precondition}, {case}, earlier)"),
        )
        df = df.drop("earlier")
    return df


def label_payloads(
    payloads: DataFrame, rules: Sequence[LabelRule], only: Sequence[int] | None = None
) -> DataFrame:
    """Add ``app_label``, ``rule_no``, ``rule_name`` and ``stage`` of the first rule that matches either side.

    Signatures are tried first, then rules that list the destination port, then rules that list
    the source port, then all others. Flows that match nothing, or are neither TCP nor UDP, get
    label 0 and stage ``none``.

    If ``only`` is given, the result is filtered to those labels. Flows that match no rule for
    those labels are dropped before the other rules run.
    """
    decoded = with_payload_text(payloads)
    if only is not None:
        prefilter = " OR ".join(
            _rule_match_sql(rule) for rule in rules if rule.app_label in only
        )
        decoded = decoded.filter(IS_TCP_OR_UDP).filter(prefilter or "false")

    def rule_lookup_sql(values: Iterable[object], data_type: str) -> str:
        return f"get(CAST(array({', '.join(map(str, values))}) AS array<{data_type}>), int(verdict DIV {len(MATCH_STAGES)}))"

    labelled = with_first_match(
        decoded, _iter_match_conditions(rules), IS_TCP_OR_UDP
    ).withColumns(
        {
            "app_label": expr(
                f"coalesce({rule_lookup_sql((rule.app_label for rule in rules), 'int')}, 0)"
            ),
            "rule_no": expr(
                rule_lookup_sql((rule.rule_no for rule in rules), "bigint")
            ),
            "rule_name": expr(
                rule_lookup_sql(
                    (to_sql_literal(rule.rule_name) for rule in rules), "string"
                )
            ),
            "stage": coalesce(
                get(lit(list(MATCH_STAGES)), col("verdict") % len(MATCH_STAGES)),
                lit("none"),
            ),
        }
    )
    labelled = labelled.drop("verdict", *PAYLOAD_TEXT_COLUMNS)
    return labelled if only is None else labelled.filter(col("app_label").isin(*only))


def find_signature_hits(payloads: DataFrame, rules: Sequence[LabelRule]) -> DataFrame:
    """Return one row per matching flow, signature and direction; ``decides`` marks the signature that labels the flow."""
    hit_exprs = ", ".join(
        f"IF({_side_match_sql(rule.pattern, text_col)}, struct({rule.rule_no}L, {direction}, {rule.app_label}, "
        f"regexp_instr({text_col}, {to_sql_literal(rule.pattern)}) - 1, regexp_count({text_col}, {to_sql_literal(rule.pattern)})), NULL)"
        for rule in rules
        if rule.is_signature
        for direction, text_col in enumerate(PAYLOAD_TEXT_COLUMNS)
    )
    hit_type = "struct<rule_no: bigint, direction: int, app_label: int, first_offset: int, match_count: int>"
    hits = expr(f"array_compact(CAST(array({hit_exprs}) AS array<{hit_type}>))")
    with_hits = evaluate_once(
        with_payload_text(payloads.filter(IS_TCP_OR_UDP)), hits=hits
    )
    exploded = with_hits.selectExpr(
        "flow_id", "get(hits, 0).rule_no AS deciding_rule", "inline(hits)"
    )
    return exploded.withColumn("decides", expr("rule_no = deciding_rule")).drop(
        "deciding_rule"
    )
