"""Test URL rule matching against a reference that checks every rule on every URL. The URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from flowloom.llm import queries
from flowloom.llm.urls import RULE_SCHEMA, apply_url_rules
from tests.llm.support import ascii_lower, table, with_conflicting_columns
from tests.support import assert_same_rows, data_dir, read_table


def brute_force_url_verdicts(pages, rules):
    for page_id, url in pages:
        parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
        matching_rules = [
            (len(domain + prefix), len(domain), action, domain + prefix)
            for action, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        yield dict(page_id=page_id, host=host, path=path, rule=rule, verdict=verdict)


def test_matches_brute_force_on_sample_data(spark):
    pages = [(row["page_id"], row["url"]) for row in read_table(data_dir(), "pages")]
    assert_same_rows(
        queries.url_verdicts(spark, data_dir()),
        brute_force_url_verdicts(pages, queries.URL_RULES),
    )


@pytest.mark.parametrize("ranges", [1, 23])
def test_nested_rules_match_across_range_partitions(spark, configure, ranges):
    configure({"spark.sql.shuffle.partitions": str(ranges)})
    rng = random.Random(ranges)

    def generate_host():
        return ".".join(
            rng.choices(
                ["a", "a-", "a0", "ab", "É", "😀", "\uffee", "!"], k=rng.randint(1, 3)
            )
        )

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 2)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(150)
    ]
    edge_case_urls = [
        None,
        "",
        "a/x",
        "://",
        "h://A.AB?u=x://a/",
        "h://a#/x",
        "h://a:80/x",
        "h://u@a./x\ny",
        "h://" + "a." * 9999,
    ]
    pages = [
        *enumerate(
            edge_case_urls
            + [f"http://{generate_host()}{generate_path()}" for _ in range(1500)]
        ),
        (None, "h://a/"),
        (None, "h://a/"),
    ]
    rules_df = spark.createDataFrame(
        rules + [("block", None, "/"), ("block", "", None)], RULE_SCHEMA
    )
    verdicts_df = apply_url_rules(
        with_conflicting_columns(table(spark, "pages", pages)),
        rules_df,
        bare_hosts=False,
    )
    assert_same_rows(verdicts_df, brute_force_url_verdicts(pages, rules))


def test_ports_userinfo_and_trailing_dots_do_not_bypass_rules(spark):
    urls = [
        "http://bad.test:8080/",
        "http://me:pw@www.bad.test./",
        "http://bad.test@good.test/",
        "http://notbad.test/",
    ]
    rules_df = spark.createDataFrame([("deny", "BAD.test", None)], RULE_SCHEMA)
    rows = (
        apply_url_rules(table(spark, "pages", list(enumerate(urls))), rules_df)
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in rows] == ["block", "block", "allow", "allow"]


def test_skewed_host_is_spread_across_partitions(spark):
    pages_df = spark.range(8000).selectExpr(
        "id AS page_id", "'http://www.example.net/' AS url"
    )
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(list(queries.URL_RULES), RULE_SCHEMA)
    )
    partition_counts = (
        verdicts_df.groupBy(spark_partition_id(), "rule").count().collect()
    )
    assert {row.rule for row in partition_counts} == {"net/"} and max(
        row["count"] for row in partition_counts
    ) < 8000 / 4
