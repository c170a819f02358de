"""The attributes that masters hand down to their siblings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from samefirm.functions import values


@dataclass(frozen=True)
class Attribute:
    """How one attribute is read from a company row, compared and delivered.

    Attributes:
        name: Its column in the delivery, and its label in reports.
        data_type: The type of that column.
        review_name: What follows `old_` and `new_` in the review table.
        column: The column of a company row that it is read from.
        offered: A master row's value, null unless it is fit to be handed down.
        held: A sibling row's value, as the review table shows it.
        unrounded: The number behind a rounded value. Two rows agree only if it is equal too.
        delivered_per_pair: Whether equal delivery rows are repeated for every pair of master and
            sibling that causes them.
    """

    name: str
    data_type: str
    review_name: str
    column: str
    offered: Callable[[], Column]
    held: Callable[[], Column]
    unrounded: Callable[[], Column] | None = None
    delivered_per_pair: bool = False

    @property
    def review_table(self) -> str:
        """The name under which the review table is saved."""
        return f"{self.name}_qa"

    @property
    def delivery_table(self) -> str:
        """The name under which the delivery is saved."""
        return f"{self.name}_delivery"


EMPLOYEE_COUNT = Attribute(
    name="employee_count",
    data_type="bigint",
    review_name="employee_count",
    column="employee_count",
    offered=values.usable_employee_count,
    held=lambda: F.col("employee_count"),
    delivered_per_pair=True,
)
REVENUE = Attribute(
    name="revenue",
    data_type="bigint",
    review_name="revenue",
    column="actual_revenue",
    offered=values.revenue_units,
    held=values.revenue_units,
    unrounded=values.revenue_millions,
)
LOGO = Attribute(
    name="logo",
    data_type="string",
    review_name="logo_url",
    column="logo_url",
    offered=values.usable_logo,
    held=lambda: F.col("logo_url"),
)
# Read from the column that `industry_codes.fill_code_lists` adds.
NAICS = Attribute(
    name="naics",
    data_type="string",
    review_name="naics",
    column="naics",
    offered=lambda: F.nullif(F.col("naics"), F.lit("")),
    held=lambda: F.coalesce("naics", F.lit("")),
)

ROW_ATTRIBUTES = (EMPLOYEE_COUNT, REVENUE, LOGO)
ALL_ATTRIBUTES = (*ROW_ATTRIBUTES, NAICS)


def _unpivot_attributes(values_read: dict[Attribute, Column]) -> Column:
    entries = [
        F.struct(
            F.lit(attribute.name).alias("attribute"),
            value.cast("string").alias("value"),
            (attribute.unrounded() if attribute.unrounded else F.lit(0.0)).alias(
                "unrounded"
            ),
        )
        for attribute, value in values_read.items()
    ]
    return F.inline(F.array(*entries))


def explode_usable_values(attributes: Sequence[Attribute]) -> Column:
    """Generator: per `attribute`, the row's usable `value` as text or null, and `unrounded`."""
    return _unpivot_attributes(
        {attribute: attribute.offered() for attribute in attributes}
    )


def explode_current_values(attributes: Sequence[Attribute]) -> Column:
    """Generator: per `attribute`, the row's present `value` as text or null, and `unrounded`."""
    return _unpivot_attributes(
        {attribute: attribute.held() for attribute in attributes}
    )
