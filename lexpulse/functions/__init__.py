"""Column-level building blocks: label cleaning, time parsing, safe ratios, intervals."""

from lexpulse.functions.labels import canonical_module, canonical_reason, strip_spaces
from lexpulse.functions.rates import ratio
from lexpulse.functions.timeparse import parse_utc_text

__all__ = [
    "canonical_module",
    "canonical_reason",
    "strip_spaces",
    "ratio",
    "parse_utc_text",
]
