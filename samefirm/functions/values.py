"""Status predicates and value validation for company records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from samefirm.policy import ACTIVE, WHITELIST

# A logo URL containing this marker (case-insensitive) is treated as a stock image.
STOCK_IMAGE_MARKER = "static"

# Revenue is stored as a string, in millions. The limit prevents bigint overflow in whole units.
UNITS_PER_MILLION = 1_000_000
REVENUE_LIMIT_MILLIONS = 9e12
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_live() -> Column:
    """Return whether the row is whitelisted or active."""
    return F.col("company_status").isin(WHITELIST, ACTIVE)


def is_whitelisted() -> Column:
    """Return whether the row is whitelisted (curated)."""
    return F.col("company_status") == WHITELIST


def is_active() -> Column:
    """Return whether the row is active (live but not curated)."""
    return F.col("company_status") == ACTIVE


def usable_employee_count() -> Column:
    """Return the employee count, converting 0 (unknown) to null."""
    return F.nullifzero("employee_count")


def usable_logo() -> Column:
    """Return the logo URL, or null if it is empty or a stock image."""
    url = F.col("logo_url")
    return F.when((url != "") & ~url.rlike(f"(?i){STOCK_IMAGE_MARKER}"), url)


def _parse_revenue() -> Column:
    # The pattern rejects values that Spark's cast would otherwise accept, such as 'NaN' and '2.5d'.
    raw_revenue = F.col("actual_revenue")
    return F.when(raw_revenue.rlike(DECIMAL_PATTERN), raw_revenue.try_cast("double"))


def revenue_status() -> Column:
    """Classify revenue as 'known' (usable), 'missing', 'malformed', 'zero' or 'too_large'."""
    revenue = _parse_revenue()
    return (
        F.when(F.coalesce(F.trim("actual_revenue"), F.lit("")) == "", "missing")
        .when(revenue.isNull(), "malformed")
        .when(revenue == 0, "zero")
        .when(F.abs(revenue) >= REVENUE_LIMIT_MILLIONS, "too_large")
        .otherwise("known")
    )


def revenue_millions() -> Column:
    """Return unrounded revenue in millions, or null if it is unusable."""
    revenue = _parse_revenue()
    return F.when((revenue != 0) & (F.abs(revenue) < REVENUE_LIMIT_MILLIONS), revenue)


def revenue_units() -> Column:
    """Return revenue in whole units, rounded half away from zero, or null if it is unusable."""
    return F.round(revenue_millions() * UNITS_PER_MILLION).cast("bigint")


def format_revenue_millions(units: Column) -> Column:
    """Format whole units as an exact decimal string in millions, matching the company table."""
    millions = (units.cast("decimal(19, 0)") / UNITS_PER_MILLION).cast("decimal(19, 6)")
    return F.regexp_replace(millions.cast("string"), r"\.?0+\z", "")


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(value > 0, value)
