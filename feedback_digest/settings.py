"""Defaults of the summarising service, all overridable by callers."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Defaults:
    # Share of each (product, rating) stratum taken by the sample, and the floor per stratum.
    sample_fraction: Decimal = Decimal("0.25")
    stratum_floor: int = 1
    # Fewest sampled reviews a product needs to get a summary.
    minimum_sample: int = 5
    # Separator between comments in a digest.
    comment_separator: str = " | "
    # Request text budget in code points, and the suffix added when text is cut.
    text_budget: int = 2000
    cut_suffix: str = "..."
    # Sample mean above which the overview leads with praise.
    positive_threshold: float = 4.4
    # Generation settings of a model call.
    temperature: float = 0.3
    max_output_tokens: int = 800
    # Dollar prices per million input and output tokens.
    input_price: float = 0.15
    output_price: float = 0.60
    # Documented sampler: look-back window and cap per rating.
    lookback_days: int = 90
    per_rating_cap: int = 40


DEFAULTS = Defaults()
