"""Test column expressions on synthetic strings, both valid and deliberately malformed."""

import pytest
from pyspark.sql import functions as F

from samefirm.functions import text, values


def evaluate(spark, column_name, inputs, *expressions, data_type="string"):
    df = spark.range(1).select(
        F.explode(F.array(*[F.lit(value).cast(data_type) for value in inputs])).alias(
            column_name
        )
    )
    results = df.select(*expressions).collect()
    return {
        key: row[0] if len(row) == 1 else tuple(row)
        for key, row in zip(inputs, results)
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_revenue_without_raising(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        "12.3": ("known", 12_300_000),
        " .5 ": ("known", 500_000),
        "5.": ("known", 5_000_000),
        "+1.2E3": ("known", 1_200_000_000),
        "0.0000025": ("known", 3),
        "-0.0000025": ("known", -3),
        "1e-9": ("known", 0),
        "8.9e12": ("known", 8_900_000_000_000_000_000),
        **dict.fromkeys([None, "", "  "], ("missing", None)),
        **dict.fromkeys(["0", "0.0", "-0", "1e-400"], ("zero", None)),
        **dict.fromkeys(["9e12", "-1e30", "1e400"], ("too_large", None)),
        **dict.fromkeys(
            ["NaN", "Infinity", "1,250.5", "2.5d", "."], ("malformed", None)
        ),
        **dict.fromkeys(["1e", "0x10", "7\n", "\t7", "٣"], ("malformed", None)),
    }
    status = values.revenue_status()
    units = values.revenue_units()
    assert evaluate(spark, "actual_revenue", expected, status, units) == expected


def test_formats_revenue_as_exact_millions(spark):
    expected = {
        12_300_000: "12.3",
        100_000_000: "100",
        -1: "-0.000001",
        0: "0",
        None: None,
    }
    formatted = values.format_revenue_millions(F.col("units"))
    assert evaluate(spark, "units", expected, formatted, data_type="bigint") == expected


def test_placeholder_and_empty_logos_become_null(spark):
    expected = {
        "a/logo.png": "a/logo.png",
        " ": " ",
        "a/StAtIc/b": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, "logo_url", expected, values.usable_logo()) == expected


def test_domain_normalisation_steps_apply_in_order(spark):
    expected = {
        " HTTPS://WWW.Acme.Test./about/us ": "acme.test",
        "www.www.acme.test": "www.acme.test",
        "www.http://acme.test": "http:",
        "ÄCME.test..": "Äcme.test",
        "acme.test.\n": "acme.test.\n",
        "http://": "",
    }
    assert (
        evaluate(spark, "domain", expected, text.canonical_domain("domain")) == expected
    )


def test_name_normalisation(spark):
    normalisers = (text.tidy_name, text.alphanumeric_name, text.comparable_name)
    expressions = [normalise("name") for normalise in normalisers]
    expected = {
        " ÉCOLE\t No.1\r\n商事 ": ("École no.1 商事", "coleno1", "Écoleno1商事")
    }
    assert evaluate(spark, "name", expected, *expressions) == expected
