"""Business thresholds, kept in one frozen object so every rule reads the same values."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    # Exception rules applied to reorder lines.
    high_demand_units: int = 2000          # HIGH_DEMAND above this many units
    critical_demand_factor: float = 1.5    # ... CRITICAL above this multiple of it
    critical_cover: float = 0.1            # LOW_STOCK CRITICAL below this stock/demand ratio
    low_cover: float = 0.3                 # LOW_STOCK HIGH below this ratio
    high_volume_units: int = 5000          # HIGH_VALUE_ORDER above this many units
    gap_ratio: int = 3                     # DEMAND_STOCK_GAP when net demand exceeds this times stock
    # Purchase order priority by total units.
    po_high_units: int = 5000
    po_medium_units: int = 2000
    default_lead_days: int = 2
    # The documented rule set.
    documented_order_value: str = "10000.00"
    documented_gap_factor: int = 5


DEFAULT = Thresholds()

# Severity order used when listing exceptions.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
# Exception rule types in rule order.
EXCEPTION_TYPES = ("HIGH_DEMAND", "LOW_STOCK", "MISSING_SUPPLIER", "HIGH_VALUE_ORDER", "DEMAND_STOCK_GAP")

PIPELINE_VERSION = "1.0"
GENERATED_BY = "restock"
