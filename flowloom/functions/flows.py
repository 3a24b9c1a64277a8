"""Per-flow metrics: traffic totals and input features for the anomaly model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from flowloom.functions.tcp import FLAG_LETTERS


def _log1p_sql(amount: str) -> str:
    return f"log1p(greatest({amount}, 0))"


def _flag_count_sql(direction: str) -> str:
    return " + ".join(
        f"int(contains({direction}itcp, '{flag}') OR contains({direction}utcp, '{flag}'))"
        for flag in FLAG_LETTERS
    )


# Model features in input order. Counts and durations span many orders of magnitude, so they are log-scaled.
FEATURES = [
    *map(
        _log1p_sql,
        ["sbytes", "dbytes", "spkts", "dpkts", "sdata", "ddata", "siat", "diat"],
    ),
    "sentropy",
    "dentropy",
    _log1p_sql("(unix_micros(ltime) - unix_micros(stime)) / 1000"),
    "proto",
    "sport",
    "dport",
    _flag_count_sql("s"),
    _flag_count_sql("d"),
]
FEATURE_COUNT = len(FEATURES)


def feature_vector() -> Column:
    """Return the flow's 16 features as finite doubles. Negative counts and durations are clamped to 0."""
    return expr(f"array({', '.join(f'double({feature})' for feature in FEATURES)})")


def flow_bytes() -> Column:
    """Return the total IP bytes in both directions."""
    return expr("sbytes + dbytes")


def flow_packets() -> Column:
    """Return the total packet count in both directions."""
    return expr("spkts + dpkts")


TOTAL_COLUMNS = ("flow_count", "total_bytes", "total_packets")


def traffic_totals() -> list[Column]:
    """Return the ``flow_count``, ``total_bytes`` and ``total_packets`` aggregate expressions for flow records."""
    totals = count("*"), F.sum(flow_bytes()), F.sum(flow_packets())
    return [total.alias(name) for name, total in zip(TOTAL_COLUMNS, totals)]


def sum_traffic_totals() -> list[Column]:
    """Return expressions that roll up pre-aggregated :func:`traffic_totals` columns."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
