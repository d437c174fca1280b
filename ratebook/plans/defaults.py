"""Default dates and billing terms for jobs."""

from datetime import date
from decimal import Decimal

# Historical data range: meter data begins on METERING_START and invoices on BILLING_START.
METERING_START = date(2023, 11, 1)
BILLING_START = date(2024, 11, 1)
HISTORY_END = date(2025, 10, 31)

# As-of date for evaluating debt: the day after the historical data ends.
AS_OF = date(2025, 11, 1)

# Billing is backfilled from this date through HISTORY_END.
EMISSION_START = date(2025, 7, 1)

# Date range of the operations feed.
FEED_START = date(2025, 6, 1)
FEED_END = date(2025, 11, 28)

# Date range of the audit report.
AUDIT_START = date(2025, 6, 1)
AUDIT_END = date(2025, 9, 30)

# Default payment terms.
DUE_DAYS = 15
GRACE_DAYS = 10
MONTHLY_INTEREST_RATE = Decimal("0.04")
RECONNECTION_FEE = Decimal(30000)

# Watchlist of parcels whose arrears administrators monitor individually.
WATCHED_PARCELS = ("F-0007", "F-0013", "F-0021", "F-0034", "F-0048")
