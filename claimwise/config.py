"""Run parameters of the claims pipeline."""

from __future__ import annotations

import datetime
from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """Parameters shared by the marts and reports.

    ``as_of`` is the date ages are measured at; ``None`` means the session's
    current date, as a scheduled daily refresh would use. Tier bounds and the
    high-cost percentile are the standard defaults. The remaining fields tune
    execution only and never change a result.
    """

    as_of: datetime.date | None = None
    risk_tier_low: float = 0.5
    risk_tier_medium: float = 1.5
    risk_tier_high: float = 3.0
    high_cost_percentile: float = 0.90
    # Decimal places kept when payments are read: 0 rounds to whole units;
    # 2 keeps cents.
    payment_scale: int = 0
    # A lookup is broadcast only when it has at most this many rows; a larger
    # one falls back to a shuffle join that adaptive execution may still
    # convert at run time.
    lookup_broadcast_rows: int = 2_000_000
    # A patient with more claim rows than this is treated as a hot key: its
    # rows are spread over ``salt_buckets`` tasks in patient-keyed joins.
    hot_key_rows: int = 50_000
    salt_buckets: int = 32


DEFAULT = Params()
