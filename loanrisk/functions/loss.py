"""Exposure at default (EAD), loss given default (LGD) and expected loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, least, lit

from loanrisk.functions.bands import BandTable
from loanrisk.functions.columns import ColumnOrName, as_column

# LGD as a fraction of exposure, by loan-to-value (LTV) percentage.
LGD_BY_LTV = BandTable(
    {60: 0.20, 80: 0.30, 90: 0.40, 97: 0.50}, 0.60, "right", missing=0.35
)
LGD_METHOD = "Lookup by original loan-to-value, applied to the unpaid balance"

# LGD add-on and cap applied in stress scenarios.
STRESS_LGD_ADD_ON = 0.10
STRESS_LGD_CAP = 0.75


def exposure_at_default() -> Column:
    """Return EAD as the current balance, falling back to the original balance and then to 0."""
    return coalesce("current_actual_upb", "original_upb", lit(0.0))


def loss_given_default(ltv: ColumnOrName = "original_ltv") -> Column:
    """Look up the fraction of exposure lost on default by LTV. Less equity means a higher LGD."""
    return LGD_BY_LTV.band(ltv)


def stressed_lgd(
    lgd: ColumnOrName = "lgd",
    add_on: float = STRESS_LGD_ADD_ON,
    cap: float = STRESS_LGD_CAP,
) -> Column:
    """Return the downturn LGD: ``lgd`` plus ``add_on``, limited to ``cap``."""
    return least(as_column(lgd) + add_on, lit(cap))


def expected_loss(
    pd: ColumnOrName = "pd", lgd: ColumnOrName = "lgd", ead: ColumnOrName = "ead"
) -> Column:
    """Probability of default times loss given default times exposure."""
    return as_column(pd) * as_column(lgd) * as_column(ead)


def build_loss_aggregates(count_alias: str = "loan_count") -> list[Column]:
    """Build aggregates for scored loans: count, mean PD, total EAD and total expected loss."""
    return [
        count("*").alias(count_alias),
        avg("pd").alias("avg_pd"),
        F.sum("ead").alias("total_ead"),
        F.sum("expected_loss").alias("total_expected_loss"),
    ]
