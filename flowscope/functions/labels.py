"""Label folding as column expressions: raw capture labels to eight families,
connection attack names to five families."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowscope.catalog import CONNECTION_FAMILIES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _folded(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c)))


def label_family(c: Column | str) -> Column:
    """Fold a raw flow label to its family; the first matching test wins.

    Null is BENIGN. Tests on the trimmed, lower-cased text, in order: starts with
    'web attack', contains 'ddos', 'dos', 'scan', 'patator' or 'brute', 'bot',
    'infiltrat', 'heartbleed'; anything else is BENIGN.
    """
    t = _folded(c)
    return (
        F.when(t.isNull(), F.lit("BENIGN"))
        .when(t.startswith("web attack"), F.lit("WebAttack"))
        .when(t.contains("ddos"), F.lit("DDoS"))
        .when(t.contains("dos"), F.lit("DoS"))
        .when(t.contains("scan"), F.lit("PortScan"))
        .when(t.contains("patator") | t.contains("brute"), F.lit("BruteForce"))
        .when(t.contains("bot"), F.lit("Botnet"))
        .when(t.contains("infiltrat"), F.lit("Infiltration"))
        .when(t.contains("heartbleed"), F.lit("DoS"))
        .otherwise(F.lit("BENIGN"))
    )


def label_recognised(c: Column | str) -> Column:
    """True when some folding test hit, or the label is 'benign'; false for null."""
    t = _folded(c)
    hit = (
        t.startswith("web attack") | t.contains("ddos") | t.contains("dos") | t.contains("scan")
        | t.contains("patator") | t.contains("brute") | t.contains("bot") | t.contains("infiltrat")
        | t.contains("heartbleed") | (t == F.lit("benign"))
    )
    return F.coalesce(hit, F.lit(False))


def _connection_map() -> Column:
    pairs = []
    for family, names in CONNECTION_FAMILIES.items():
        for name in names:
            pairs += [F.lit(name), F.lit(family)]
    return F.create_map(*pairs)


def connection_family(c: Column | str) -> Column:
    """Family of a connection attack name (case and padding ignored); unknown or null is Normal."""
    return F.coalesce(F.try_element_at(_connection_map(), _folded(c)), F.lit("Normal"))


def connection_recognised(c: Column | str) -> Column:
    """True when the trimmed, lower-cased name is in the family list."""
    return F.coalesce(F.try_element_at(_connection_map(), _folded(c)).isNotNull(), F.lit(False))
