"""Run settings: the business constants every tag family reads.

Everything that a data team may want to change between runs (the run date,
horizons, status lists, labels, thresholds) lives here as plain values, so that
jobs take one ``Settings`` object instead of scattering literals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Car-order statuses that count as a valid sale.
VALID_SALE_STATUSES = ("ordered", "settled", "allocated", "registered", "approved", "delivered")
# Workshop-line status that counts as a paid visit.
SETTLED_LINE_STATUS = "settled"
# Pre-order sheet status that counts as a paid order.
PAID_PREORDER_STATUS = "paid"
# Values that mean "unknown" and never become a tag value.
UNKNOWN_VALUES = ("", "未知")

# Horizon labels, in the order tags are listed.
LATEST = "latest"
H90 = "90d"
H180 = "180d"
H365 = "365d"


@dataclass(frozen=True)
class Settings:
    """Parameters of one tagging run."""

    as_of: dt.date = dt.date(2026, 6, 30)
    brand: str = "AURA"
    # Trailing windows in days, by label; an event counts if 0 <= age <= days.
    spend_windows: tuple = ((H90, 90), (H365, 365))
    contact_windows: tuple = ((H90, 90), (H365, 365))
    campaign_windows: tuple = ((H90, 90), (H180, 180), (H365, 365))
    history_days: int = 365
    # Test drives use a 360-day "year".
    test_drive_days: int = 360
    valid_sale_statuses: tuple = VALID_SALE_STATUSES
    settled_line_status: str = SETTLED_LINE_STATUS
    paid_preorder_status: str = PAID_PREORDER_STATUS
    unknown_values: tuple = UNKNOWN_VALUES
    # Pre-order money per unit, and the reveal-date placeholder of collectibles.
    preorder_unit_price: int = 1000
    reveal_placeholder: dt.date = dt.date(2023, 1, 1)
    # Points at or above this balance count as "has points" (a zero balance counts).
    points_threshold: int = 0
    # Share of weekend contacts above which the habit is "weekend".
    weekend_share: float = 0.6
    # Tag-name separator between group and item.
    separator: str = "."

    def with_as_of(self, as_of: dt.date | str) -> "Settings":
        """A copy of these settings for another run date."""
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        return replace(self, as_of=as_of)


DEFAULT = Settings()

# A published test key (FIPS-197 appendix C.1), used only as the default for
# demonstrations; real runs pass their own key.
EXAMPLE_AES_KEY_HEX = "000102030405060708090a0b0c0d0e0f"
