"""Parse, validate and serialize flows as JSON lines of the form ``{"flows":{...}}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    from_json,
    get_json_object,
    instr,
    lit,
    lower,
    struct,
    substr,
    substring_index,
    to_json,
    try_parse_json,
    when,
)

from flowloom.functions.patterns import to_sql_literal
from flowloom.functions.times import format_utc_millis, parse_utc_millis
from flowloom.operators.scaling import evaluate_once
from flowloom.schemas import FLOW_RECORD_FIELDS

# Maps each JSON key in the default profile to its flow column, in export order.
JSON_KEY_TO_COLUMN = {
    "flowStartMilliseconds": "stime",
    "flowEndMilliseconds": "ltime",
    "vlanId": "vlan",
    "protocolIdentifier": "proto",
    "sourceIPv4Address": "saddr",
    "sourceIPv6Address": "saddr",
    "sourceTransportPort": "sport",
    "destinationIPv4Address": "daddr",
    "destinationIPv6Address": "daddr",
    "destinationTransportPort": "dport",
    "initialTCPFlags": "sitcp",
    "unionTCPFlags": "sutcp",
    "reverseInitialTCPFlags": "ditcp",
    "reverseUnionTCPFlags": "dutcp",
    "octetTotalCount": "sbytes",
    "reverseOctetTotalCount": "dbytes",
    "packetTotalCount": "spkts",
    "reversePacketTotalCount": "dpkts",
    "flowEndReason": "reason",
    "payloadEntropy": "sentropy",
    "reversePayloadEntropy": "dentropy",
    "averageInterarrivalTime": "siat",
    "reverseAverageInterarrivalTime": "diat",
    "dataByteCount": "sdata",
    "reverseDataByteCount": "ddata",
    "firstEightNonEmptyPacketDirections": "spd",
    "ndpiL7Protocol": "applabel",
    "ndpiL7SubProtocol": "applabel",
}

# JSON key of the numeric label that replaces the protocol and sub-protocol names in the cache profile.
LABEL_KEY = "silkAppLabel"

# Placeholder for a protocol or sub-protocol that the classifier could not identify.
UNKNOWN = "Unknown"

COLUMN_TO_JSON_KEYS = {
    column: [key for key, target in JSON_KEY_TO_COLUMN.items() if target == column]
    for column in JSON_KEY_TO_COLUMN.values()
}
ADDRESS_COLUMNS = ("saddr", "daddr")
EXPORT_PROFILES = {
    "default": list(JSON_KEY_TO_COLUMN),
    "cache": [
        key
        for key, column in JSON_KEY_TO_COLUMN.items()
        if "IPv6" not in key and column != "applabel"
    ]
    + [LABEL_KEY],
}

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Matches arrays, objects, booleans and numbers that from_json coerced to strings; it quotes infinite numbers.
_AMBIGUOUS_TOKEN_PATTERN = (
    r'\A(?:[\[{"]|(?:true|false|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)\z)'
)

# Valid lines with an empty address describe non-IP protocols.
_IS_ACCEPTED = "is_valid AND saddr != '' AND daddr != ''"


def build_application_label(protocol: Column, sub_protocol: Column) -> Column:
    """Combine the protocol and sub-protocol into one lowercase label, such as ``dns`` or ``tls.example``."""
    fallback_label = when(sub_protocol == UNKNOWN, "").otherwise(sub_protocol)
    return lower(
        when(protocol.isin("", UNKNOWN), fallback_label).otherwise(
            concat_ws(".", protocol, sub_protocol)
        )
    )


def parse_flow_lines(lines: DataFrame) -> DataFrame:
    """Parse ``json_line`` and add the flow columns and ``is_valid``. Supports streaming DataFrames.

    Types are strict: ``"5"`` and ``5.0`` are not integers, and ``5`` is not a string. Ranges and
    address syntax are not validated, and extra keys are ignored.
    """
    fields_ddl = ", ".join(f"{key}: {_json_type(key)}" for key in JSON_KEY_TO_COLUMN)
    document = from_json(
        "json_line",
        f"flows struct<{fields_ddl}>, unreadable string",
        STRICT_JSON_OPTIONS,
    )
    typed = evaluate_once(lines, document=document).withColumns(
        {key: _get_typed_value(key) for key in JSON_KEY_TO_COLUMN}
    )
    is_valid = expr(
        f"document.unreadable IS NULL AND NOT ({' OR '.join(_failure_conditions().values())})"
    )
    parsed = typed.withColumns(
        {
            "is_valid": is_valid,
            **{column: _flow_column(column) for column in COLUMN_TO_JSON_KEYS},
        }
    )
    return parsed.drop("document", *JSON_KEY_TO_COLUMN)


def _json_type(key: str) -> str:
    return (
        "BIGINT"
        if FLOW_RECORD_FIELDS[JSON_KEY_TO_COLUMN[key]] == "bigint"
        else "STRING"
    )


def _get_typed_value(key: str) -> Column:
    """Return the key's value as parsed by ``from_json``, or null if it has the wrong type."""
    field_path = f"document.flows.{key}"
    data_type = FLOW_RECORD_FIELDS[JSON_KEY_TO_COLUMN[key]]
    if data_type != "string":
        return (
            parse_utc_millis(col(field_path))
            if data_type == "timestamp"
            else col(field_path)
        )
    # from_json coerces any token to a string, so reparse ambiguous values as variants to check their type.
    variant_sql = _variant_value_sql("try_parse_json(json_line)", key)
    return expr(
        f"IF({field_path} RLIKE {to_sql_literal(_AMBIGUOUS_TOKEN_PATTERN)}, {variant_sql}, {field_path})"
    )


def _variant_value_sql(variant: str, key: str) -> str:
    """Build SQL that reads the key from a line parsed as a variant, or null on a type mismatch. Exact, but slow."""
    data_type = _json_type(key)
    cast_sql = f"IF(schema_of_variant(member) = '{data_type}', CAST(member AS {data_type}), NULL)"
    return f"transform(array(try_variant_get({variant}, '$.flows.{key}')), member -> {cast_sql})[0]"


def _failure_conditions() -> dict[str, str]:
    """Map each required key, in sorted order, to a SQL predicate on the typed values that marks it invalid."""
    conditions = {
        key: f"{key} IS NULL"
        for key, column in JSON_KEY_TO_COLUMN.items()
        if FLOW_RECORD_FIELDS[column] != "string"
    }
    for ipv4_key, ipv6_key in (
        COLUMN_TO_JSON_KEYS[column] for column in ADDRESS_COLUMNS
    ):
        conditions |= {
            ipv4_key: f"{ipv4_key} IS NULL",
            ipv6_key: f"{ipv6_key} IS NULL AND {ipv4_key} = ''",
        }
    return dict(sorted(conditions.items()))


def _flow_column(column: str) -> Column:
    keys = COLUMN_TO_JSON_KEYS[column]
    if column in ADDRESS_COLUMNS:
        return expr("IF({0} = '', {1}, {0})".format(*keys))
    if FLOW_RECORD_FIELDS[column] != "string":
        return col(keys[0])
    values = [coalesce(key, lit("")) for key in keys]
    return build_application_label(*values) if column == "applabel" else values[0]


def _is_valid_json(line: Column) -> Column:
    """Check whether the whole line is a single JSON value.

    The parser stops after the first value, so the trailing fragment of a split line can parse as a
    string or a number. Only a single value is valid both inside an array and as an object's value.
    """
    in_array = try_parse_json(concat(lit("["), line, lit("]")))
    in_object = try_parse_json(concat(lit('{"value":'), line, lit("}")))
    return in_array.isNotNull() & in_object.isNotNull()


def get_accepted_flows(parsed: DataFrame) -> DataFrame:
    """Return the valid IP flow records from parsed lines."""
    return parsed.filter(_IS_ACCEPTED).select(*FLOW_RECORD_FIELDS)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their original columns plus ``bad_keys`` and ``fault``.

    ``fault`` is ``bad_json``, ``no_flow`` (no object under ``flows``) or ``bad_field``, in which case
    ``bad_keys`` lists the invalid keys.
    """
    invalid_lines = parsed.filter("NOT is_valid").drop("is_valid", *COLUMN_TO_JSON_KEYS)
    conditions = _failure_conditions()
    values = {key: expr(_variant_value_sql("document", key)) for key in conditions}
    values |= {
        key: parse_utc_millis(values[key])
        for key in values
        if FLOW_RECORD_FIELDS[JSON_KEY_TO_COLUMN[key]] == "timestamp"
    }
    has_flow = expr(
        "startswith(schema_of_variant(try_variant_get(document, '$.flows')), 'OBJECT')"
    )
    typed = evaluate_once(
        invalid_lines, document=try_parse_json("json_line")
    ).withColumns({"has_flow": has_flow, **values})
    bad_keys_sql = ", ".join(
        f"IF(has_flow AND {condition}, '{key}', NULL)"
        for key, condition in conditions.items()
    )
    fault = (
        when(col("has_flow"), "bad_field")
        .when(_is_valid_json(col("json_line")), "no_flow")
        .otherwise("bad_json")
    )
    return typed.select(
        *invalid_lines.columns,
        expr(f"array_compact(array({bad_keys_sql})) AS bad_keys"),
        fault.alias("fault"),
    )


def count_lines_by_status(parsed: DataFrame) -> DataFrame:
    """Count the total, accepted, non-IP and rejected lines per spool file."""
    return parsed.groupBy("sid", "file_name", "file_path").agg(
        count("*").alias("line_count"),
        expr(f"count_if({_IS_ACCEPTED}) AS accepted"),
        expr(f"count_if(is_valid AND NOT ({_IS_ACCEPTED})) AS non_ip"),
        expr("count_if(NOT is_valid) AS rejected"),
    )


def build_flow_documents(flows: DataFrame, profile: str = "default") -> DataFrame:
    """Convert each flow to ``sid`` and a ``flows`` struct for JSON export. Supports streaming DataFrames.

    The ``default`` profile has 28 keys. The ``cache`` profile has 25: it omits IPv6 addresses and
    uses the numeric ``app_label`` column (0 for null) instead of ``applabel``.
    """
    if profile not in EXPORT_PROFILES:
        raise ValueError(
            f"profile must be one of {sorted(EXPORT_PROFILES)}, not {profile!r}"
        )
    if LABEL_KEY in EXPORT_PROFILES[profile] and "app_label" not in flows.columns:
        raise ValueError(
            f"the {profile} profile needs labels, and so payloads and label rules"
        )
    values = {LABEL_KEY: coalesce("app_label", lit(0))}
    for column, keys in COLUMN_TO_JSON_KEYS.items():
        values.update(zip(keys, _export_values(column)))
    return flows.select(
        "sid",
        struct(*[values[key].alias(key) for key in EXPORT_PROFILES[profile]]).alias(
            "flows"
        ),
    )


def format_flow_lines(flows: DataFrame, profile: str = "default") -> DataFrame:
    """Serialize the output of :func:`build_flow_documents` to rows of ``sid`` and ``json_line``."""
    return build_flow_documents(flows, profile).select(
        "sid", to_json(struct("flows")).alias("json_line")
    )


def extract_line_timestamp(column: str) -> Column:
    """Extract ``stime`` or ``ltime`` from an exported ``json_line`` without parsing the other fields."""
    return parse_utc_millis(
        get_json_object("json_line", f"$.flows.{COLUMN_TO_JSON_KEYS[column][0]}")
    )


def _export_values(column: str) -> list[Column]:
    value = col(column)
    if column in ADDRESS_COLUMNS:
        is_ipv6 = value.contains(":")
        return [when(is_ipv6, "").otherwise(value), when(is_ipv6, value).otherwise("")]
    if column == "applabel":
        dot_position = instr(value, ".")
        return [
            when(dot_position > 0, substring_index(value, ".", 1)).otherwise(UNKNOWN),
            when(value == "", UNKNOWN).otherwise(substr(value, dot_position + 1)),
        ]
    return [
        format_utc_millis(value) if FLOW_RECORD_FIELDS[column] == "timestamp" else value
    ]
