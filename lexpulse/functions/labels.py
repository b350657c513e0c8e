"""Canonical forms of free-typed labels.

Only the ASCII space (U+0020) is stripped: tabs and other white space are part
of the value and must survive, so that an odd label stays visible to checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six legal areas the product answers questions about.
KNOWN_MODULES = ("civile", "penale", "tributario", "lavoro", "amministrativo", "societario")

# Module spellings folded into a canonical area after trimming and lower-casing.
MODULE_SYNONYMS = {"civil": "civile"}

# Reason tags a user can attach to a rating.
KNOWN_REASONS = ("wrong_answer", "hallucination", "incomplete", "slow", "other")

# Reasons that make a rating a critical issue.
CRITICAL_REASONS = ("wrong_answer", "hallucination")


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; null stays null."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" "))


def canonical_module(c: Column | str) -> Column:
    """Trimmed, lower-cased module with known synonyms folded in."""
    base = F.lower(strip_spaces(c))
    out = base
    for raw, canon in MODULE_SYNONYMS.items():
        out = F.when(base == F.lit(raw), F.lit(canon)).otherwise(out)
    return out


def canonical_reason(c: Column | str) -> Column:
    """Trimmed, lower-cased reason tag; blank becomes null, unlisted tags stay."""
    return F.nullif(F.lower(strip_spaces(c)), F.lit(""))


def canonical_lower(c: Column | str) -> Column:
    """Trimmed and lower-cased; null stays null."""
    return F.lower(strip_spaces(c))
