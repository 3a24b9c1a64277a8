"""Extract values from labelled payloads using field rules, in one pass without a shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline, lower

from flowloom.functions.patterns import extract_required_literal, to_sql_literal
from flowloom.operators.labels import (
    PAYLOAD_TEXT_COLUMNS,
    label_payloads,
    with_payload_text,
)
from flowloom.operators.scaling import evaluate_once
from flowloom.sources.rules import FieldRule, LabelRule

MAX_LIMIT = 65535


@dataclass(frozen=True)
class ExportLimits:
    """Maximum bytes exported per value and per flow. A limit above 65535 falls back to its default."""

    per_value: int = 200
    per_flow: int = 1000

    def __post_init__(self) -> None:
        for field in fields(self):
            if getattr(self, field.name) < 1:
                raise ValueError(f"{field.name} must be positive")
            if getattr(self, field.name) > MAX_LIMIT:
                object.__setattr__(self, field.name, field.default)


@dataclass(frozen=True)
class Inspector:
    """Runs deep payload inspection with the given label rules, field rules and export limits."""

    label_rules: Sequence[LabelRule]
    field_rules: Sequence[FieldRule]
    limits: ExportLimits = ExportLimits()

    def inspect(
        self, payloads: DataFrame, app_labels: Sequence[int] | None = None
    ) -> DataFrame:
        """Label payloads and extract their values, optionally restricted to flows with one of ``app_labels``."""
        rules = [
            rule
            for rule in self.field_rules
            if app_labels is None or rule.app_label in app_labels
        ]
        return extract_fields(
            label_payloads(payloads, self.label_rules, app_labels), rules, self.limits
        )


def extract_fields(
    labelled: DataFrame,
    rules: Sequence[FieldRule],
    limits: ExportLimits = ExportLimits(),
) -> DataFrame:
    """Add ``extracted``, an array of (pos, elem_name, option_group, direction, field_value).

    Only rules for the flow's ``app_label`` are applied. Every non-empty match yields a value, ordered
    by rule, direction and position. Values are truncated to ``limits.per_value``; the first value that
    would exceed ``limits.per_flow`` and all later ones are dropped. Binary elements are hex-encoded.
    """
    searches_by_label = defaultdict(list)
    for rule in rules:
        element_sql = f"{to_sql_literal(rule.elem_name)}, {to_sql_literal(rule.option_group)}, {rule.is_string}"
        for direction, text_column in enumerate(PAYLOAD_TEXT_COLUMNS):
            search_sql = f"regexp_extract_all({text_column}, {to_sql_literal(rule.pattern)}, {rule.group})"
            if required_literal := extract_required_literal(rule.pattern):
                search_sql = f"IF(contains({text_column}_lower, {to_sql_literal(required_literal)}), {search_sql}, array())"
            searches_by_label[rule.app_label].append(
                f"struct(struct({element_sql}, {direction}), {search_sql})"
            )
    when_clauses = " ".join(
        f"WHEN {label} THEN array({', '.join(searches)})"
        for label, searches in searches_by_label.items()
    )
    origin_schema = "struct<elem_name: string, option_group: string, is_string: boolean, direction: int>"
    case_sql = (
        f"CASE app_label {when_clauses} ELSE array() END"
        if searches_by_label
        else "array()"
    )
    matches_sql = f"""
        flatten(transform(
            CAST({case_sql} AS array<struct<origin: {origin_schema}, found: array<string>>>),
            search -> transform(
                array_remove(search.found, ''),
                text -> struct(search.origin AS origin, left(text, {limits.per_value}) AS text))))"""
    count_within_limit_sql = f"""
        aggregate(matches, struct(0L AS bytes, 0 AS kept), (total, match) -> struct(
            total.bytes + length(match.text) AS bytes,
            total.kept + int(total.bytes + length(match.text) <= {limits.per_flow}) AS kept)).kept"""
    extracted_sql = f"""
        transform(slice(matches, 1, {count_within_limit_sql}), (match, index) -> struct(
            index + 1 AS pos,
            match.origin.elem_name AS elem_name,
            match.origin.option_group AS option_group,
            match.origin.direction AS direction,
            IF(match.origin.is_string, match.text, lower(hex(encode(match.text, 'ISO-8859-1')))) AS field_value))"""
    lowercase_columns = {
        f"{text_column}_lower": lower(text_column)
        for text_column in PAYLOAD_TEXT_COLUMNS
    }
    matched = (
        with_payload_text(labelled)
        .withColumns(lowercase_columns)
        .withColumn("matches", expr(matches_sql))
    )
    return evaluate_once(matched, extracted=expr(extracted_sql)).drop(
        "matches", *PAYLOAD_TEXT_COLUMNS, *lowercase_columns
    )


def filter_extracted_by_element(elem_name: str) -> Column:
    """Filter ``extracted`` to the entries for one element, preserving order."""
    return expr(
        f"filter(extracted, entry -> entry.elem_name = {to_sql_literal(elem_name)})"
    )


def values_of(elem_name: str) -> Column:
    """Return an element's extracted values, in order, as an array column aliased to ``elem_name``."""
    return filter_extracted_by_element(elem_name)["field_value"].alias(elem_name)


def explode_extracted_values(inspected: DataFrame) -> DataFrame:
    """Explode ``extracted`` into one row per value, with ``flow_id`` and ``app_label``."""
    return inspected.select("flow_id", "app_label", inline("extracted"))
