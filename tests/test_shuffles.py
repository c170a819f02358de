"""Tests that operators avoid shuffling rows they do not need. All companies and people are synthetic."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from samefirm.models import resolution
from samefirm.operators import (
    coverage,
    joins,
    propagation,
    quality,
    settlement,
    shortcuts,
    similarity,
    triage,
)
from samefirm.operators.attributes import EMPLOYEE_COUNT, ROW_ATTRIBUTES
from samefirm.plans.quarter import QuarterPipeline
from samefirm.plans.quarterly.jobs import count_output_rows
from samefirm.sources.scratch import materialize
from samefirm.sources.tables import Sources
from tests.awkward import generate_edge_case_rows
from tests.comparing import rows
from tests.tables import codes, contact, make_relation, make_company, make_person

pytestmark = pytest.mark.usefixtures("without_broadcasts")

LARGE_COUNT = 1000


@pytest.fixture
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_filler_companies(employees_abroad=5):
    """Build company rows for LARGE_COUNT domains, each with a US master and a GB sibling."""
    return [
        make_company(
            10 * n + offset,
            country,
            domain=f"d{n}.test",
            name=f"N{n}",
            employee_count=employee_count,
        )
        for n in range(1, LARGE_COUNT + 1)
        for offset, (country, employee_count) in enumerate(
            [("US", 5), ("GB", employees_abroad)]
        )
    ]


def largest(shuffles):
    return max(shuffle.rows for shuffle in shuffles)


@pytest.mark.parametrize("words", [1, 4, joins.SIEVE_WORDS])
def test_sparse_joins_match_regular_joins_even_with_saturated_filter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    left_df = spark.range(300).select(
        F.nullifzero(F.col("id") % 200).alias("key"), "id"
    )
    right_df = left_df.filter("id % 3 = 0").toDF("key", "partner")
    assert rows(joins.sparse_join(left_df, right_df, ["key"])) == rows(
        left_df.join(right_df, "key", "left")
    )
    assert rows(joins.sparse_semi_join(left_df, right_df, ["key"])) == rows(
        left_df.join(right_df, "key", "semi")
    )


def test_results_are_independent_of_skew_threshold(spark, source, monkeypatch):
    records = QuarterPipeline.open(
        spark, source(**generate_edge_case_rows(seed=4))
    ).records(ROW_ATTRIBUTES)
    operators = propagation.offers, propagation.corrections, shortcuts.correction_counts
    results = []
    for threshold in (0, 3, 10_000):
        monkeypatch.setattr(propagation, "LISTED_RECORDS", threshold)
        results.append([rows(operator(*records)) for operator in operators])
    assert all(results[0])
    assert results[0] == results[1] == results[2]


def test_later_cycles_shuffle_only_affected_records(spark, source, shuffles):
    pair = [make_company(1, employee_count=7), make_company(2, "GB")]
    company_df = Sources.from_folder(
        spark, source(company=pair + make_filler_companies())
    ).company
    company_df = company_df.withColumn("naics", F.lit(""))
    master_df = company_df.filter("company_country = 'US'")
    cycle_offsets = []

    def materialize_and_track_cycles(df):
        materialized_df = materialize(df)
        if df.columns == ["target", "value"]:
            cycle_offsets.append(len(shuffles))
        return materialized_df

    result = settlement.propagate_until_stable(
        propagation.siblings(company_df, master_df),
        master_df,
        master_df,
        materialize_and_track_cycles,
    )
    assert result.tallies == [(1, "employee_count", 1)]
    corrected_df = materialize(settlement.settled_company(company_df, result))
    assert rows(corrected_df.filter("employee_count = 7"), "company_id") == [(1,), (2,)]
    assert largest(shuffles[cycle_offsets[0] :]) < 10


def test_distinct_count_shuffles_only_duplicate_rows(spark, shuffles):
    wide_df = spark.range(LARGE_COUNT).select(
        F.repeat(F.sha1(F.hex("id")), 25).alias("a"), F.lit("b")
    )
    hash_collisions_df = spark.createDataFrame(
        [("x", None), (None, "x"), (None, "x")], "a string, b string"
    )
    counts_df = materialize(
        count_output_rows(
            {"wide": wide_df.union(hash_collisions_df), "empty": wide_df.limit(0)}
        )
    )
    assert rows(counts_df) == [
        ("empty", 0, 0),
        ("wide", LARGE_COUNT + 3, LARGE_COUNT + 2),
    ]
    assert sum(shuffle.size for shuffle in shuffles) < LARGE_COUNT * 100


def test_unmatched_contacts_are_not_shuffled_for_masters_or_lookup(
    spark, source, shuffles
):
    unmatched_contacts = [
        contact(n, "GB", domain=f"d{n}.test") for n in range(LARGE_COUNT)
    ]
    folder = source(
        company=[make_company(1, "GB"), make_company(2, "DE")],
        contact=[contact(1, "DE"), *unmatched_contacts],
    )
    pipeline = QuarterPipeline.open(spark, folder)
    assert rows(pipeline.master, "company_id") == [(2,)]
    assert rows(materialize(pipeline.people)) == [(1, 0, 0), (2, 1, 0)]
    assert largest(shuffles) < 10


def test_merge_entities_shuffles_only_rows_of_merged_companies(spark, source, shuffles):
    companies = [
        make_company(1),
        make_company(2),
        make_company(2, "GB", domain="b.test"),
        *make_filler_companies(),
    ]
    persons = [make_person(i, row["company_id"]) for i, row in enumerate(companies)]
    tables = Sources.from_folder(
        spark, source(company=companies, person_position=persons)
    )
    schema = "company_id long, entity_id long, entity_size long"
    entities_df = spark.createDataFrame([(1, 1, 2), (2, 1, 2)], schema)
    merged_tables = resolution.merge_entities(tables, entities_df)
    for name in ("company", "person_position"):
        ids = rows(materialize(merged_tables[name]), "company_id")
        assert ids == [(1,)] * 3 + [
            (row["company_id"],) for row in make_filler_companies()
        ]
    assert largest(shuffles) < 10


def test_only_master_and_sibling_relations_are_shuffled(spark, source, shuffles):
    edges = [make_relation(n, f"d{n}.test") for n in range(LARGE_COUNT)]
    folder = source(
        company=[make_company(1), make_company(2, "GB")], company_relation=edges
    )
    pipeline = QuarterPipeline.open(spark, folder)
    master_relations_df, sibling_relations_df = map(
        materialize, [pipeline.master_relations(), pipeline.sibling_relations()]
    )
    assert rows(master_relations_df) == [("a.test", "GB", "d1.test", "parent", "GB")]
    assert rows(sibling_relations_df) == [("a.test", "GB", "d2.test", "parent", "US")]
    assert largest(shuffles) < 10


def test_review_queue_builds_proposals_only_for_queued_companies(
    spark, source, shuffles
):
    pipeline = QuarterPipeline.open(
        spark, source(company=make_filler_companies(employees_abroad=6))
    )
    people_df = spark.createDataFrame(
        [(21, 3, 1)], "company_id long, hvc long, mvc long"
    )
    queue_df = triage.review_queue(*pipeline.records([EMPLOYEE_COUNT]), people_df, 1)
    shuffles.clear()
    assert rows(materialize(queue_df)) == [("employee_count", "GB", 1, 21, 4, 1)]
    assert largest(shuffles) < 10


def test_correction_counts_shuffles_siblings_once(spark, source, shuffles):
    companies = [
        make_company(0, employee_count=5),
        *[make_company(n + 1, "GB") for n in range(LARGE_COUNT)],
    ]
    records = QuarterPipeline.open(spark, source(company=companies)).records(
        [EMPLOYEE_COUNT]
    )
    shuffles.clear()
    counts_df = materialize(shortcuts.correction_counts(*records))
    assert rows(counts_df, "corrections") == [(1,)] * LARGE_COUNT
    assert sum(shuffle.rows for shuffle in shuffles) < 2 * LARGE_COUNT


def test_similarity_join_skips_singleton_buckets(spark, monkeypatch):
    join_input_counts = []

    def fan_out_join_spy(probe_df, *args, **kwargs):
        join_input_counts.append(probe_df.select("id_b").distinct().count())
        return joins.fan_out_join(probe_df, *args, **kwargs)

    monkeypatch.setattr(similarity, "fan_out_join", fan_out_join_spy)
    names = [
        "abcdefghijk",
        "abcdefghijkl",
        *[letter * 3 for letter in "mnopqrstuvwxyz"],
    ]
    names_df = spark.createDataFrame([(name,) for name in names], "text string")
    assert rows(similarity.trigram_similarity_self_join(names_df, Fraction(4, 5))) == [
        (*names[:2], 0.9)
    ]
    assert join_input_counts == [2]


def test_shared_domain_contacts_are_aggregated_before_company_join(
    spark, source, shuffles
):
    shared_domain = "h" * 1000
    contacts = [contact(n, "US", domain=shared_domain) for n in range(LARGE_COUNT)]
    contacts += [
        contact(0, "US", domain=None),
        contact(1, None),
        contact(-1, "US", domain=None),
    ]
    tables = Sources.from_folder(
        spark, source(company=[make_company(1, domain=shared_domain)], contact=contacts)
    )
    summary_df = quality.summarize_country_attribution(
        coverage.valid_contacts(tables.contact), tables.company
    )
    assert rows(materialize(summary_df)) == [
        ("US", "default", 1, 0, 0.0),
        (
            "US",
            "primary",
            LARGE_COUNT + 1,
            LARGE_COUNT,
            LARGE_COUNT / (LARGE_COUNT + 1),
        ),
    ]
    assert max(shuffle.size for shuffle in shuffles) < LARGE_COUNT * 100


def test_associations_of_non_candidate_companies_are_shuffled_once(
    spark, source, shuffles
):
    companies = [
        make_company(1),
        make_company(2),
        make_company(3, "GB", domain="b.test", name="B"),
    ]
    naics = [*codes(1, "11"), *codes(2, "11"), *codes(3, *map(str, range(LARGE_COUNT)))]
    tables = Sources.from_folder(spark, source(company=companies, company_naics=naics))
    assert rows(resolution.score_pairs(tables), "a", "b", "codes") == [(1, 2, "same")]
    assert sum(shuffle.rows >= LARGE_COUNT for shuffle in shuffles) == 1
