"""Job plans: wiring raw inputs through staging, enrichment and marts."""

from lexpulse.plans.model import QualityModel

__all__ = ["QualityModel"]
