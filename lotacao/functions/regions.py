"""Regions of the federation, from the first digit of a state code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region names by the first digit of the two-digit state code.
REGIONS = {1: "Norte", 2: "Nordeste", 3: "Sudeste", 4: "Sul", 5: "Centro-Oeste"}


def region_of_state(uf_cod: Column) -> Column:
    """Region name for a state code; null for an unknown first digit."""
    pairs = []
    for digit, name in REGIONS.items():
        pairs += [F.lit(digit), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), (uf_cod / 10).cast("int"))
