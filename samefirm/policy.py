"""Company table constants and configuration for a consistency run."""

from dataclasses import dataclass

# Statuses of a live company row: manually curated (whitelist) or simply operating (active).
WHITELIST = "whitelist"
ACTIVE = "active"

# Master table labels for the rule that selected a row, in descending order of priority.
RULE_1 = "Rule - 1"
RULE_2 = "Rule - 2"
RULE_3 = "Rule - 3"
RULES = (RULE_1, RULE_2, RULE_3)


@dataclass(frozen=True)
class Policy:
    """Settings that control master record selection and the delivered output.

    Attributes:
        home_country: The country whose records are preferred as masters.
        default_contact_country: The fallback country for contacts that have none.
        senior_levels: The levels that count as manager or above.
        person_source: The only trusted source of person positions.
        ignore_null_domains: By default, a single whitelisted home-country row with a null domain
            disables Rules 2 and 3, because no domain can then be proven to lack a Rule 1 master.
            Set this to let such a row be a master without affecting anything else. It also
            disables the two rarer cases in `masters.get_null_domain_effect`.
        strip_blank_codes: By default, blank industry codes are kept in a master's code list but
            dropped from a sibling's, so identical codes can be delivered as a difference. Set
            this to drop them from both.
    """

    home_country: str = "US"
    default_contact_country: str = "US"
    senior_levels: tuple[str, ...] = ("brd", "chf", "vp", "dir", "mgr")
    person_source: str = "siq"
    ignore_null_domains: bool = False
    strip_blank_codes: bool = False


DEFAULT_POLICY = Policy()
