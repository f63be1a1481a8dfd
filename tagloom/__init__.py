"""tagloom: customer tagging on Spark.

From CRM, dealer-system and hand-kept tables it resolves identities, computes
profile, spend, contact and campaign attributes over the latest event and
trailing horizons, grades customers, and publishes one long table of tags.
"""

from tagloom.config import DEFAULT, Settings
from tagloom.sources.tables import Tables

__all__ = ["DEFAULT", "Settings", "Tables"]
