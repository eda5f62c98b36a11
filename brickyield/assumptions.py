"""Financial assumptions used to compute investment metrics."""

from dataclasses import dataclass


@dataclass(frozen=True)
class InvestmentAssumptions:
    """Financing, rental and scoring parameters. The loan always covers the full price.

    Attributes:
        loan_months: Number of equal monthly payments.
        default_rate_pct: Annual loan rate used when no rate is available.
        rent_yield: Annual rent as a fraction of the price.
        monthly_charges: Owner's operating costs, in euros.
        good_yield_pct: Gross yield threshold above which a listing gets the middle score.
        purchase_cost_share: Notary and agency fees as a fraction of the price.
    """

    loan_months: int = 240
    default_rate_pct: float = 4.5
    rent_yield: float = 0.05
    monthly_charges: float = 150.0
    good_yield_pct: float = 6.0
    purchase_cost_share: float = 0.08


DEFAULT_ASSUMPTIONS = InvestmentAssumptions()
