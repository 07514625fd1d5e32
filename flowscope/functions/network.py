"""Network column expressions: IPv4 numbers and port-to-service naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowscope.catalog import SERVICE_PORTS
from flowscope.functions.numeric import finite

_IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"


def ipv4_number(c: Column | str) -> Column:
    """Dotted IPv4 text as a number a*2^24 + b*2^16 + c*2^8 + d; null unless four parts 0-255."""
    c = F.col(c) if isinstance(c, str) else c
    parts = [F.regexp_extract(c, _IPV4, i).cast("bigint") for i in range(1, 5)]
    ok = c.rlike(_IPV4)
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, value)


def _service_map() -> Column:
    pairs = []
    for port, name in SERVICE_PORTS.items():
        pairs += [F.lit(port).cast("bigint"), F.lit(name)]
    return F.create_map(*pairs)


def port_number(c: Column | str) -> Column:
    """A port value truncated to an integer; null when missing, NaN or infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return finite(c).try_cast("bigint")


def port_service(c: Column | str) -> Column:
    """Service name of a port value: named ports, else Registered/Ephemeral/Reserved (p).

    Missing, NaN or infinite ports are Unknown.
    """
    p = port_number(c)
    label = F.when((p >= 1024) & (p <= 49151), F.lit("Registered")).when(
        (p >= 49152) & (p <= 65535), F.lit("Ephemeral")
    ).otherwise(F.lit("Reserved"))
    ranged = F.concat(label, F.lit(" ("), p.cast("string"), F.lit(")"))
    return F.when(p.isNull(), F.lit("Unknown")).otherwise(
        F.coalesce(F.try_element_at(_service_map(), p), ranged)
    )
