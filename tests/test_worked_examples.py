"""Test reports on small inputs against results computed by hand from the report definitions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from typing import NamedTuple

import pytest

from samefirm.plans.catalogue import discover_jobs
from samefirm.policy import RULE_1, RULE_2, RULE_3
from tests.tables import (
    BASE_TIMESTAMP,
    Rows,
    codes,
    contact,
    make_relation,
    edit,
    make_company,
    make_person,
    write_tables,
)


class Example(NamedTuple):
    tables: dict[str, Rows]
    expected: list[tuple]


def make_example(*expected: tuple, **tables: Rows) -> Example:
    return Example(tables, list(expected))


def listed(company_id, country, domain, **columns):
    return make_company(company_id, country, "whitelist", domain, **columns)


def active(company_id, country, domain, **columns):
    return make_company(company_id, country, "active", domain, **columns)


def timestamp_at_hour(hour):
    return BASE_TIMESTAMP + timedelta(hours=hour)


def make_history_row(update_id, start_hour, end_hour, name):
    validity_interval = timestamp_at_hour(start_hour), (
        None if end_hour is None else timestamp_at_hour(end_hour)
    )
    return (
        update_id,
        1,
        *validity_interval,
        "a.test",
        name,
        "US",
        "whitelist",
        None,
        None,
        None,
    )


def make_code_change(case_id, sibling_codes, master_codes):
    master_id = 10 * case_id
    sibling_id = 10 * case_id + 1
    company_rows = [
        listed(master_id, "US", str(case_id)),
        active(sibling_id, "GB", str(case_id)),
    ]
    return company_rows, codes(sibling_id, *sibling_codes) + codes(
        master_id, *master_codes
    )


CODE_CHANGES = [
    make_code_change(1, ["1"], ["1", ""]),
    make_code_change(2, [None, ""], ["2", "1"]),
    make_code_change(3, ["1"], ["1", "1 "]),
    make_code_change(4, ["1", "2"], ["2"]),
    make_code_change(5, ["1", "2"], ["2", "3"]),
    make_code_change(6, ["1"], ["2"]),
    make_code_change(7, ["1"], ["1", "1", None]),
]

EXAMPLES = {
    "master_all_other_home": make_example(
        (1, None, "A", "GB", "whitelist", *[None] * 6, RULE_1),
        (2, "b", "A", "GB", "active", *[None] * 6, RULE_2),
        (5, "c", "A", "US", "whitelist", *[None] * 6, RULE_3),
        company=[
            *[listed(1, "GB", None), active(2, "GB", "b"), active(3, "US", "b")],
            *[listed(4, "gb", "c"), listed(5, "US", "c")],
        ],
        contact=[
            contact(1, "gb", "c", "mgr"),
            contact(2, "US", "c"),
            contact(3, None, "c"),
        ],
        person_position=[make_person(1, 4, "brd"), make_person(2, 5, source="crawl")],
    ),
    "domain_rule_outcomes": make_example(
        ("", "rule_1", 2, 2),
        ("b", "blocked_by_foreign_whitelist", 3, 3),
        ("c", "rule_2", 2, 2),
        ("d", "us_only", 2, 1),
        ("e", "rule_3", 1, 0),
        ("f", "no_whitelist", 1, 1),
        ("g", "no_live_rows", 0, 0),
        company=[
            *[
                listed(1, "US", None),
                listed(1, "US", ""),
                listed(1, "US", ""),
                active(2, "", ""),
            ],
            *[active(3, "US", "b"), listed(4, "GB", "b"), active(5, "DE", "b")],
            *[active(6, "US", "c"), active(7, "us", "c"), active(8, "US", "d")],
            *[listed(9, None, "d"), listed(9, None, "e"), active(10, "GB", "f")],
            make_company(11, "US", None, "g"),
        ],
    ),
    "home_country_comparison": make_example(
        ("US", 1, 1, 2, 0, 0, 4),
        ("GB", 1, 1, 1, 1, 2, 1),
        company=[
            *[listed(1, "US", "a"), active(2, "GB", "a"), active(3, "US", "b")],
            *[active(4, "GB", "b"), listed(5, None, "c"), listed(6, "GB", "")],
            *[
                listed(7, "GB", None),
                listed(7, "GB", None),
                make_company(8, "DE", "pending", "d"),
            ],
        ],
    ),
    "master_spillover_rows": make_example(
        (1, None, "DE", "whitelist", "no_domain"),
        (1, "taken", "DE", "whitelist", "other_domain"),
        (1, "won", "FR", None, "other_status"),
        (1, "won", "DE", "active", "other_status"),
        company=[
            *[listed(1, "DE", "won"), listed(1, "DE", None), listed(1, "DE", "taken")],
            *[make_company(1, "FR", None, "won")] * 2,
            *[active(1, "DE", "won"), listed(2, "US", "taken")],
        ],
    ),
    "single_master_per_domain": make_example(
        ("", 2, RULE_1, 1, 0, 1),
        ("persons", 4, RULE_1, 0, 1, 1),
        ("tie", 5, RULE_1, 0, 0, 2),
        ("won", 0, RULE_3, 0, 1, 0),
        company=[
            *[listed(1, "US", ""), listed(2, "US", ""), active(2, "GB", "")],
            *[
                listed(3, "US", "persons"),
                listed(4, "US", "persons"),
                listed(6, "US", "tie"),
            ],
            *[listed(5, "US", "tie"), active(0, "DE", "tie"), listed(0, "DE", "won")],
        ],
        contact=[contact(1, "GB", "")],
        person_position=[make_person(1, 1), make_person(2, 4), make_person(3, 0)],
    ),
    "master_gap_fill": make_example(
        ("a", "employee_count", "10", 1, 2),
        ("a", "revenue", "1200000", 2, 2),
        company=[
            listed(
                1, "US", "a", employee_count=0, actual_revenue="n/a", logo_url="own"
            ),
            *[
                active(
                    2, "GB", "a", employee_count=9, actual_revenue="1.2", logo_url="x"
                )
            ]
            * 2,
            active(3, "US", "a", employee_count=10, actual_revenue="1.20"),
            active(4, None, "a", actual_revenue="1"),
            make_company(5, "GB", "inactive", "a", employee_count=9),
            active(6, "GB", "masterless", employee_count=9),
        ],
    ),
    "contact_country_attribution": make_example(
        ("US", "primary", 2, 1, 0.5),
        ("", "personal", 1, 0, 0.0),
        ("US", "default", 1, 1, 1.0),
        company=[
            active(1, "US", "a"),
            active(2, "US", None),
            make_company(3, "", "pending", "a"),
        ],
        contact=[
            *[contact(1, "US", "a"), contact(1, "US", "b"), contact(2, "US", None)],
            *[contact(1, None, "a"), contact(3, None, "a", personal_country="")],
            contact(4, "GB", "a", is_deleted=None),
        ],
    ),
    "unmatched_contact_markets": make_example(
        ("a", "GB", 1, 1, "not_live"),
        ("a", "", 2, 0, "new_country"),
        ("A", "US", 1, 0, "unknown_domain"),
        company=[active(1, "US", "a"), make_company(2, "GB", None, "a")],
        contact=[
            *[
                contact(1, None, "a"),
                contact(2, "GB", "a"),
                contact(2, "GB", "a", "dir"),
            ],
            *[
                contact(3, "", "a", "MGR"),
                contact(4, "", "a", None),
                contact(5, None, "A"),
            ],
            *[
                contact(6, "US", ""),
                contact(7, "US", None),
                contact(8, "DE", is_suspended="1"),
            ],
        ],
    ),
    "heavy_contact_domains": make_example(
        ("big", 3995, 4000),
        ("", 4, 4000),
        contact=[
            *[contact(1, "US", "big", is_deleted="1")] * 3995,
            *[contact(2, "US", "")] * 4,
            *[contact(3, "US", None)] * 50,
            contact(4, "US", "small"),
        ],
    ),
    "relation_two_sided_diff": make_example(
        ("a", "", "elsewhere", "parent", "", "master_only"),
        ("a", "", "elsewhere", "parent", "US", "sibling_only"),
        ("a", "", "vague", None, "", "master_only"),
        ("a", "", "vague", None, "", "sibling_only"),
        company=[listed(1, "US", "a"), active(2, "", "a")],
        company_relation=[
            *[
                make_relation(1, "both"),
                make_relation(1, "elsewhere"),
                make_relation(1, "vague", None),
            ]
            * 2,
            *[
                make_relation(2, "both", country=""),
                make_relation(2, "elsewhere"),
                make_relation(2, "vague", None, ""),
            ],
        ],
    ),
    "relation_reciprocity_gaps": make_example(
        ("a", "b", "affiliate", "affiliate", True),
        ("a", "c", "subsidiary", "parent", False),
        company=[
            listed(1, "US", "a"),
            active(2, "GB", "b"),
            make_company(3, "US", "inactive", "c"),
        ],
        company_relation=[
            *[
                make_relation(1, "b"),
                make_relation(2, "a", "subsidiary", None),
                make_relation(1, "b", "affiliate"),
            ]
            * 2,
            *[
                make_relation(1, "c", "subsidiary"),
                make_relation(3, "a"),
                make_relation(1, "a"),
                make_relation(1, ""),
            ],
            *[make_relation(1, None), make_relation(1, "d", "Parent")],
        ],
    ),
    "correction_impact": make_example(
        ("employee_count", RULE_1, "GB", 2, 1, 1, 3),
        ("employee_count", RULE_1, "DE", 1, 1, 1, 0),
        ("employee_count", RULE_1, None, 3, 2, 1, 3),
        ("employee_count", None, None, 3, 2, 1, 3),
        ("logo", RULE_1, "GB", 1, 1, 1, 3),
        ("logo", RULE_1, None, 1, 1, 1, 3),
        ("logo", None, None, 1, 1, 1, 3),
        (None, None, None, 4, 2, 1, 3),
        company=[
            listed(1, "US", "a", employee_count=5, logo_url="x"),
            listed(2, "US", "a", employee_count=6),
            *[
                active(3, "GB", "a"),
                active(4, "DE", "a", employee_count=6, logo_url="x"),
            ],
        ],
        contact=[contact(1, "GB", "a"), contact(2, "GB", "a")],
        person_position=[make_person(1, 3)],
    ),
    "review_queue": make_example(
        ("employee_count", "", 1, 30, 1, 1),
        *[("employee_count", "", rank, rank + 8, 0, 2) for rank in range(2, 21)],
        company=[
            *[
                listed(1, "US", "a", employee_count=5),
                listed(2, "US", "a", employee_count=6),
            ],
            *[active(company_id, "", "a") for company_id in range(10, 30)],
            active(30, "", "a", employee_count=5),
        ],
        person_position=[make_person(1, 30)],
    ),
    "suspicious_corrections": make_example(
        ("employee_count", 2, "a", 1, 10, 100, 10.0),
        ("employee_count", 5, "a", 1, 1000, 100, 0.1),
        ("employee_count", 9, "a", 1, 2**63 - 1, 100, 100 / 2**63),
        ("revenue", 20, "a", 1, 100_000, 2_000_000, 20.0),
        company=[
            listed(1, "US", "a", employee_count=100, actual_revenue="2"),
            *[
                active(company_id, "GB", "a", employee_count=count)
                for company_id, count in enumerate(
                    [1, 10, 11, 999, 1000, 0, -1, None, 2**63 - 1], 1
                )
            ],
            *[
                active(20, country, "a", actual_revenue=".1")
                for country in ("GB", "DE")
            ],
        ],
    ),
    "naics_code_changes": make_example(
        (11, 10, "", "", "spurious"),
        (21, 20, "1|2", "", "fill"),
        (31, 30, "1 ", "", "extend"),
        (41, 40, "", "1", "shrink"),
        (51, 50, "3", "1", "overlap"),
        (61, 60, "2", "1", "replace"),
        company=[row for rows, _ in CODE_CHANGES for row in rows],
        company_naics=[row for _, rows in CODE_CHANGES for row in rows],
    ),
    "source_integrity_report": make_example(
        ("company", 4, 1, 3, 1, 0, 1),
        ("contact", 4, 1, 1, 2, 2, 2),
        ("person_position", 2, 0, 0, 2, 1, 1),
        ("company_naics", 3, 2, 0, 1, 0, 3),
        ("company_relation", 0, 0, 0, 0, 0, 0),
        company=[
            make_company(1, "US", None, ""),
            *[active(2, None, None)] * 2,
            active(3, "US", None),
        ],
        contact=[
            contact(1, "US", ""),
            contact(2, "US", None),
            *[contact(3, None, "x")] * 2,
        ],
        person_position=[make_person(1, 1), make_person(1, 9)],
        company_naics=codes(2, None, None, None),
    ),
    "domain_spelling_variants": make_example(
        ("a.test", "a.test", 2, 0),
        (" HTTPS://WWW.A.test../x ", "a.test", 0, 1),
        company=[
            make_company(1),
            make_company(1),
            make_company(2),
            make_company(3, domain="www."),
            make_company(4, domain="É.test"),
        ],
        contact=[
            *[contact(1, "US", " HTTPS://WWW.A.test../x ", is_deleted="1")] * 2,
            *[
                contact(2, "US", domain)
                for domain in ("", None, "é.test", "www.www.a.test")
            ],
        ],
    ),
    "shared_logo_placeholders": make_example(
        ("stock", 3, 4, 1),
        (" ", 3, 1, 0),
        company=[
            *[listed(1, "US", "a", logo_url="stock"), active(9, "GB", "a")],
            *[
                make_company(company_id, "DE", None, domain, logo_url="stock")
                for company_id, domain in enumerate(["", "b", None], 2)
            ],
            *[
                active(5, "DE", domain, logo_url=url)
                for domain in "xyz"
                for url in (" ", "", "a/STATIC")
            ],
            *[active(6, "DE", domain, logo_url="two") for domain in ("x", "y", None)],
        ],
    ),
    "domain_consistency_report": make_example(
        ("", 2, 1, 1, 0, 1, True),
        ("b", 2, 0, 0, 2, 0, False),
        company=[
            active(
                1, "US", "", employee_count=5, actual_revenue="1.2", logo_url="static"
            ),
            active(2, "", "", employee_count=0, actual_revenue="1.20", logo_url=""),
            active(3, None, "", employee_count=6),
            *[listed(4, "US", "b", logo_url="x"), active(5, "GB", "b", logo_url="X")],
            *[listed(6, "US", "c"), make_company(7, "GB", "pending", "c")],
        ],
        company_naics=[
            *codes(1, "1", "2", ""),
            *codes(2, "2", "1"),
            *codes(4, None, ""),
        ],
    ),
    "residual_after_merge": make_example(
        ("employee_count", "a", 2, 2),
        ("logo", "a", 2, 0),
        company=[
            listed(1, "US", "a", employee_count=5, logo_url="x"),
            listed(2, "US", "a", employee_count=6),
            *[active(3, "GB", "a"), active(4, "DE", "a", employee_count=5)],
        ],
    ),
    "company_snapshot_diff": make_example(
        (1, "added", None),
        (2, "removed", None),
        (3, "edited", "primary_name|actual_revenue"),
        (5, "edited", "company_country"),
        company=[
            *[
                make_company(1),
                make_company(3, name=None, actual_revenue="1.20"),
                make_company(5),
                make_company(5, "GB"),
            ],
            *[
                make_company(4, "GB", digits=1),
                make_company(4, "US", name="B"),
                make_company(4, "US", name="B"),
            ],
        ],
        company_prior=[
            *[make_company(2), make_company(3, actual_revenue="1.2"), make_company(5)],
            *[make_company(4, "US"), make_company(4, "GB", name="B")],
        ],
    ),
    "master_changes_by_quarter": make_example(
        ("", "gained", None, "1", None, RULE_1),
        ("lost", "lost", "2", None, RULE_3, None),
        ("replaced", "replaced", "9", "9|10", RULE_3, RULE_1),
        ("promoted", "rule_changed", "4", "4", RULE_3, RULE_1),
        company=[
            *[
                listed(1, "US", ""),
                active(2, "DE", "lost"),
                listed(4, "US", "promoted"),
            ],
            *[
                listed(10, "US", "replaced"),
                listed(9, "US", "replaced"),
                listed(5, "US", "same"),
            ],
        ],
        company_prior=[
            *[
                listed(2, "DE", "lost"),
                listed(9, "DE", "replaced"),
                listed(4, "DE", "promoted"),
            ],
            *[listed(5, "US", "same", name="Old")] * 2,
        ],
    ),
    "corrections_by_quarter": make_example(
        ("employee_count", "a", "GB", None, "active", "-1", "new"),
        ("employee_count", "a", "GB", None, "active", "5", "dropped"),
        ("revenue", "a", "GB", None, "active", "1200000", "repeated"),
        company=[
            listed(1, "US", "a", employee_count=-1, actual_revenue="1.20"),
            *[active(company_id, "GB", "a", name=None) for company_id in (2, 3)],
        ],
        company_prior=[
            listed(1, "US", "a", employee_count=5, actual_revenue="1.2"),
            active(2, "GB", "a", name=None),
        ],
    ),
    "company_attribute_history": make_example(
        make_history_row(1, 0, 2, None),
        make_history_row(3, 2, 2, "B"),
        make_history_row(4, 2, 3, None),
        make_history_row(7, 5, None, None),
        company_update=[
            *[
                edit(7, 5, make_company(1, name=None)),
                edit(1, 0, make_company(1, name=None), hours_late=99),
            ]
            * 2,
            *[
                edit(2, 1, make_company(1, name=None)),
                edit(4, 2, make_company(1, name=None)),
            ],
            *[
                edit(3, 2, make_company(1, name="B")),
                edit(5, 3, {"company_id": 1}, "delete"),
            ],
            edit(6, 4, {"company_id": 1}, "delete"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since each uses only one core."""

    def run_job(job_name, source_dir):
        return discover_jobs()[job_name](
            spark, write_tables(source_dir, EXAMPLES[job_name].tables)
        ).toArrow()

    selected_items = [
        item for item in request.session.items if item.path == request.path
    ]
    job_names = [item.callspec.params["name"] for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    actual = [tuple(row.values()) for row in results[name].result().to_pylist()]
    assert sorted(actual, key=str) == sorted(EXAMPLES[name].expected, key=str)
