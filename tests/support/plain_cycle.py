"""Pure-Python reference implementation of the daily cycle, processing days sequentially."""

from datetime import date, time
from itertools import accumulate, count
from tests.support.plain_books import days

FIRST_DAY = date(2025, 6, 1)
LAST_DAY = date(2025, 11, 28)

_METRIC_COLUMNS = (
    "invoices_issued billed billed_m3 payments_applied payments_unapplied portal_payments collected credit_used cuts "
    "reconnections"
).split()
# Concept ID -> {source column: tariff field}.
_TARIFF_FIELDS_BY_CONCEPT = {
    1: {
        "min_amount": "water_minimum",
        "included_m3": "water_included_m3",
        "extra_m3_price": "water_extra_m3_price",
    },
    2: {"fixed_amount": "licence_fee", "period_months": "licence_months"},
    3: {"rate": "tax_rate", "period_months": "tax_months"},
    4: {
        "min_amount": "garbage_minimum",
        "included_m2": "garbage_included_m2",
        "step_m2": "garbage_step_m2",
        "fixed_amount": "garbage_step_price",
    },
    5: {"fixed_amount": "parks_fee", "period_months": "parks_months"},
    6: {"fixed_amount": "reconnection_fee"},
    7: {"rate": "monthly_interest_rate"},
}
