"""Tests for merging corrections into the source tables, in one pass and until convergence."""

from samefirm.operators import ingestion
from samefirm.operators.attributes import ROW_ATTRIBUTES
from samefirm.operators.propagation import VALUE_TARGET_KEYS, format_delivery_rows
from samefirm.plans.ingestion import jobs
from samefirm.plans.quarter import QuarterPipeline
from samefirm.plans.quarterly.jobs import quarterly_consistency_run
from samefirm.sources.schemas import COMPANY_NAICS
from samefirm.sources.tables import Sources
from tests.comparing import column, rows
from tests.tables import codes, make_relation, make_company


def test_merge_values_skips_conflicts_and_is_idempotent(spark, source, store):
    masters = [
        make_company(1, employee_count=5, logo_url="x"),
        make_company(2, employee_count=6, logo_url="x"),
    ]
    sibling = make_company(3, "GB", name=None, employee_count=7, actual_revenue="2")
    folder = source(company=[*masters, sibling])
    merged_df = jobs.company_corrections_merge(spark, folder, store)
    columns = ["company_id", "employee_count", "revenue", "logo_url"]
    assert rows(merged_df.filter("changed"), *columns) == [(3, 7, 2_000_000, "x")]
    assert column(store.load("company_conflicts"), "value") == ["5", "6"]

    delivery_df = format_delivery_rows(
        QuarterPipeline.open(spark, folder).proposals(ROW_ATTRIBUTES)
    )
    remerged_df = ingestion.merge_values(
        merged_df, ingestion.get_unambiguous_values(delivery_df, VALUE_TARGET_KEYS)
    )
    assert rows(remerged_df, *columns, "changed") == [
        (*row, False) for row in rows(merged_df, *columns)
    ]


def test_merge_codes_replaces_full_code_list_and_is_idempotent(spark):
    naics_df = spark.createDataFrame(
        codes(1, "9", None) + codes(2, "", ""), COMPANY_NAICS
    )
    updates_df = spark.createDataFrame(
        [(1, "|11|54"), (3, "11")], "company_id long, value string"
    )
    merged_df = ingestion.merge_codes(naics_df, updates_df)
    expected = [
        (1, "11", True),
        (1, "54", True),
        (2, "", False),
        (2, "", False),
        (3, "11", True),
    ]
    assert (
        rows(merged_df)
        == rows(ingestion.merge_codes(merged_df, updates_df))
        == expected
    )


def test_edge_with_null_is_inserted_once_for_lowest_company_id(spark, source):
    folder = source(
        company=[make_company(1), make_company(2, "GB"), make_company(3, "GB")],
        company_relation=[
            make_relation(1, "p"),
            make_relation(1, "q", None),
            make_relation(3, "p", country="GB"),
        ],
    )
    pipeline = QuarterPipeline.open(spark, folder)
    company_df = pipeline.sources.company
    edges_df = pipeline.sources.company_relation
    delivery_df = pipeline.keep(pipeline.relationship_delivery())
    new_edges_df = pipeline.keep(
        ingestion.find_missing_edges(edges_df, delivery_df, company_df)
    )
    assert rows(new_edges_df) == [(2, "q", None, "GB")]
    merged_df = ingestion.merge_edges(edges_df, new_edges_df)
    assert rows(ingestion.find_missing_edges(merged_df, delivery_df, company_df)) == []


def make_master_sibling_pair(domain, master, sibling, **master_values):
    return [
        make_company(master, domain=domain, **master_values),
        make_company(sibling, "GB", "active", domain),
    ]


def run_until_stable(spark, folder, store):
    """Run to convergence, assert a rerun delivers exactly the held-back corrections, and return per-cycle stats."""
    cycle_stats = jobs.corrections_until_stable(spark, folder, store).collect()
    table_names = ("company", "company_naics", "company_relation")
    converged_tables = {name: store.load(f"settled_{name}") for name in table_names}
    sources = Sources.from_folder(spark, folder).replacing(**converged_tables)
    rerun_df = quarterly_consistency_run(spark, sources)
    held_back_df = store.load("held_back_corrections")
    assert rows(held_back_df, *rerun_df.columns) == rows(rerun_df.distinct())
    assert sum(row.held_back for row in cycle_stats) == held_back_df.count()
    return cycle_stats


def test_propagation_follows_chains_and_reports_all_held_back_corrections(
    spark, source, store
):
    chain = [
        *make_master_sibling_pair("c1", 1, 2, actual_revenue="1.5"),
        *make_master_sibling_pair("c2", 2, 3),
        *make_master_sibling_pair("c3", 3, 4),
    ]
    duplicate_masters = (
        make_master_sibling_pair("rivals", 10, 12, employee_count=5)
        + make_master_sibling_pair("rivals", 11, 12, employee_count=6)[:1]
    )
    cross_domain_conflict = [
        *make_master_sibling_pair("dispute1", 30, 32),
        *make_master_sibling_pair("dispute2", 31, 32),
    ]
    non_converging = [
        *make_master_sibling_pair("blank", 40, 41),
        *make_master_sibling_pair("fraction", 50, 51, actual_revenue="1.0000001"),
    ]
    ring_with_missing_code = [
        *make_master_sibling_pair("gap1", 70, 71),
        *make_master_sibling_pair("gap2", 71, 70),
    ]
    companies = [
        *chain,
        *duplicate_masters,
        *cross_domain_conflict,
        *non_converging,
        *make_master_sibling_pair("null", 60, 61),
        *ring_with_missing_code,
    ]
    code_by_company = {
        1: "a",
        2: "b",
        3: "a",
        30: "m",
        31: "n",
        32: "m",
        40: "k",
        70: "g",
    }
    ring_reasons = {}
    for length in (2, 3, 5, 7):
        for i in range(length):
            member_id = 100 * length + i
            next_id = 100 * length + (i + 1) % length
            companies += make_master_sibling_pair(
                f"ring{member_id}", member_id, next_id
            )
            code_by_company[member_id], ring_reasons[f"ring{member_id}"] = (
                str(member_id),
                "ring",
            )
    folder = source(
        company=companies,
        company_naics=[
            row
            for company_id, code in [*code_by_company.items(), (40, "")]
            for row in codes(company_id, code)
        ],
        company_relation=[make_relation(1, "p"), make_relation(60, "q", None)],
    )
    cycle_stats = run_until_stable(spark, folder, store)

    final_stats = {
        row.attribute: (row.cycle, row.delivered, row.held_back) for row in cycle_stats
    }
    assert final_stats == {
        "employee_count": (2, 0, 1),
        "revenue": (2, 0, 1),
        "logo": (1, 0, 0),
        "naics": (4, 0, 19),
        "relationship": (4, 0, 1),
    }
    naics_df = store.load("settled_company_naics")
    assert column(naics_df.filter("company_id < 5 OR company_id = 71"), "naics") == [
        *"aaaag"
    ]
    assert column(store.load("settled_company_relation"), "company_id") == [
        1,
        2,
        3,
        4,
        60,
        61,
    ]
    assert column(
        store.load("settled_company").filter("company_id = 12"), "employee_count"
    ) == [5]
    assert dict(rows(store.load("held_back_corrections"), "domain", "reason")) == {
        "rivals": "rival_master",
        "dispute2": "dispute",
        "blank": "blank_code",
        "fraction": "rounding",
        "null": "null_edge",
        **ring_reasons,
    }


def test_remaining_sample_corrections_have_reason_after_convergence(
    spark, sample_data, store
):
    cycle_stats = run_until_stable(spark, str(sample_data / "sf0.01"), store)
    assert sum(row.delivered for row in cycle_stats) > 5 * sum(
        row.held_back for row in cycle_stats
    )
