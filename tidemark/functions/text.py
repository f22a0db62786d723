"""Text rules for alerts: the narrative template and keyword classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Urgency levels in priority order; the first one found in the upper-cased text wins.
URGENCY_LEVELS = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]
DEFAULT_URGENCY = "HIGH"
# Threat phrases in priority order, matched in the lower-cased text.
THREAT_PHRASES = ["marine heatwave", "urchin barren formation", "ocean acidification",
                  "low oxygen zone", "salinity shift"]
DEFAULT_THREAT = "Kelp stress anomaly"

# Offline narrative template: three lines, with the zone clause only when a zone is known.
NARRATIVE_HEAD = "Threat: Marine heatwave risk.\nUrgency: HIGH.\nAction: Review this station"
NARRATIVE_TAIL = " and consider dispatching kelp monitoring or urchin response teams."


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def urgency_of(text) -> Column:
    """First urgency level contained in the upper-cased text (list order, not position)."""
    up = F.upper(F.coalesce(_c(text), F.lit("")))
    expr = F.lit(DEFAULT_URGENCY)
    for level in reversed(URGENCY_LEVELS):
        expr = F.when(up.contains(level), F.lit(level)).otherwise(expr)
    return expr


def threat_of(text) -> Column:
    """First threat phrase contained in the lower-cased text, title-cased; else the default."""
    low = F.lower(F.coalesce(_c(text), F.lit("")))
    expr = F.lit(DEFAULT_THREAT)
    for phrase in reversed(THREAT_PHRASES):
        expr = F.when(low.contains(phrase), F.lit(phrase.title())).otherwise(expr)
    return expr


def alert_narrative(zone_key, zone_name) -> Column:
    """The templated three-line narrative, naming the zone when the key is known."""
    zone_clause = F.when(_c(zone_key).isNotNull(),
                         F.concat(F.lit(" in the "), _c(zone_name), F.lit(" zone"))).otherwise(F.lit(""))
    return F.concat(F.lit(NARRATIVE_HEAD), zone_clause, F.lit(NARRATIVE_TAIL))


def spoken_text(narrative) -> Column:
    """Text before the first ``Action:`` (case-sensitive), stripped of surrounding white space."""
    head = F.substring_index(_c(narrative), "Action:", 1)
    return F.regexp_replace(head, r"(?U)^\s+|\s+$", "")
