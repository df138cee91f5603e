"""Fishing gear categorization based on the two-character gear code prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maps each gear category to its code prefixes.
GEAR_CATEGORIES = {
    "Water samplers": (10, 11),
    "Plankton nets": (20, 21),
    "Pumps": (22,),
    "Tow nets": (23,),
    "Scrapes": (24, 44),
    "Grabs": (25,),
    "Bottom trawls": (30, 31, 32, 33),
    "Other trawls": (34,),
    "Pelagic trawls": (35,),
    "Seines": (36, 37),
    "Gillnets": (40, 41),
    "Traps": (42, 43, 53),
    "Hooks": (50, 51, 52),
    "Other": range(60, 91),
}


def categorize_gear(code_col: str) -> Column:
    """Map a four-character gear code to its category, or to its prefix if unmapped; anything else is 'Other'."""
    when_clauses = " ".join(
        f"WHEN {code_col} RLIKE '^({'|'.join(map(str, prefixes))})' THEN '{category}'"
        for category, prefixes in GEAR_CATEGORIES.items()
    )
    return expr(
        f"CASE WHEN NOT length({code_col}) <=> 4 THEN 'Other' {when_clauses} ELSE left({code_col}, 2) END"
    )
