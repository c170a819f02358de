"""Generate small random tables with a high density of edge cases.

Low-cardinality ids, domains and values produce companies that span domains and countries, duplicate
contacts and tied counts. All strings are synthetic, and many are deliberately malformed.
"""

from random import Random

from tests.tables import Rows, codes, contact, make_relation, edit, make_person

IDS = range(-5, 150)
MALFORMED_DOMAINS = [None, "", "D1.test", "https://www.d2.test./x", "a-b"]
DOMAINS = [*[f"d{n}.test" for n in range(45)], *MALFORMED_DOMAINS]
COUNTRIES = ["US", "GB", "GB", "DE", "DE", "FR", "FR", "NA", "us", "", None]
ATTRIBUTE_VALUES = {
    "primary_domain": DOMAINS,
    "primary_name": [
        *["Acme Ltd", "ACME  ltd", "Acmé Ltd", "Acme\tLtd\n"],
        *['Q "x", \\N', "商事 🏢", "ab", " ", "", None],
    ],
    "company_country": COUNTRIES,
    "company_status": [
        *["whitelist"] * 2,
        *["active"] * 3,
        "blacklist",
        "Active",
        None,
    ],
    "employee_count": [5, 5, 50, 7000, 0, -1, 2**63 - 1, None],
    "actual_revenue": [
        *["1.2", "1.20", " 12 ", "1.2000001", "1.2000002", ".5", "5.", "-3.5e1"],
        *["0.0000025", "1e-9", "8.9e12"],
        *["9e12", "1e999", "0", "-0.0", "", "NaN", "1,250.5", "2.5d", "7\n", None],
    ],
    "logo_url": [
        "https://x.test/a",
        "https://x.test/A",
        "https://x.test/StAtIc/b",
        " ",
        "",
        None,
    ],
}
LEVELS = ["brd", "vp", "mgr", "staff", "staff", "MGR", None]
FLAGS = [*"00000001", None]
PERSON_SOURCES = ["siq", "siq", "crawl", None]
CODES = ["11", "54", "54 ", "11|54", "", None]
RELATIONSHIPS = ["parent", "parent", "subsidiary", "affiliate", "Parent", "", None]
OPERATIONS = ["upsert", "upsert", "upsert", "delete", "DELETE"]


def _random_attributes(rng: Random) -> dict:
    return {name: rng.choice(choices) for name, choices in ATTRIBUTE_VALUES.items()}


def _mutate_attributes(rng: Random, row: dict, rate: float) -> dict:
    """Resample each attribute with probability `rate`, avoiding rows that would disable a rule."""
    row = row | {
        name: value
        for name, value in _random_attributes(rng).items()
        if rng.random() < rate
    }
    may_disable_rule = row["primary_domain"] is None and row["company_country"] == "US"
    return row | {"company_status": "active"} if may_disable_rule else row


def _with_duplicates(rng: Random, rows: Rows) -> Rows:
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_contacts(rng: Random) -> Rows:
    return [
        contact(
            contact_id,
            rng.choice([*COUNTRIES, None, None]),
            (
                employer_domain
                if rng.random() < 0.4
                else rng.choice([*DOMAINS, "unknown.test"])
            ),
            rng.choice(LEVELS),
            personal_country=rng.choice(["DE", None, None]),
            is_suspended=rng.choice(FLAGS),
            is_deleted=rng.choice(FLAGS),
        )
        for contact_id, employer_domain in enumerate(rng.choices(DOMAINS, k=60))
        for _ in range(25)
    ]


def _edits(rng: Random, base_companies: dict[int, dict]) -> Rows:
    return [
        edit(
            update_id,
            rng.choice([0, 0, 23, 24, 50]),
            _mutate_attributes(rng, base_companies[rng.choice(IDS[::4])], 0.1),
            rng.choice(OPERATIONS),
            hours_late=rng.choice([0, 24, 25]),
        )
        for update_id in range(150)
    ]


def generate_edge_case_rows(seed: int) -> dict[str, Rows]:
    """Generate rows for all seven source tables, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    base_companies = {
        company_id: {"company_id": company_id, **_random_attributes(rng)}
        for company_id in IDS
    }
    company_rows = [
        _mutate_attributes(rng, base_companies[company_id], 0.2)
        | {"location_id": choice([1, 2, None]), "digits": choice([7, None])}
        for company_id in IDS[:-10]
        for _ in range(choice([1, 1, 2, 4]))
    ]
    tables = {
        "company": company_rows,
        "company_prior": [
            _mutate_attributes(rng, row, 0.05)
            for row in [*company_rows[12:], base_companies[IDS[-1]]]
        ],
        "contact": _generate_contacts(rng),
        "person_position": [
            make_person(
                rng.randrange(60), choice(IDS), choice(LEVELS), choice(PERSON_SOURCES)
            )
            for _ in range(500)
        ],
        "company_naics": [
            row for _ in range(250) for row in codes(choice(IDS), choice(CODES))
        ],
        "company_relation": [
            make_relation(
                choice(IDS),
                choice(DOMAINS[-9:]),
                choice(RELATIONSHIPS),
                choice(COUNTRIES),
            )
            for _ in range(400)
        ],
        "company_update": _edits(rng, base_companies),
    }
    return {name: _with_duplicates(rng, rows) for name, rows in tables.items()}
