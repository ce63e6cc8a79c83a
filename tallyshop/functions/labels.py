"""Column expressions for categorical labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Maps each canonical gender label to its accepted lower-case spellings.
GENDER_SPELLINGS = {"Male": ("m", "male"), "Female": ("f", "female")}


def fill_unknown(label: Column | str) -> Column:
    """Replace null with ``Unknown``. Empty strings are preserved."""
    return F.coalesce(label, F.lit(UNKNOWN))


def matches_label(label: Column | str, expected: str) -> Column:
    """Check whether the lower-cased, untrimmed label equals ``expected``. False for null."""
    return F.lower(label).eqNullSafe(expected)


def normalize_gender(gender: Column) -> Column:
    """Map known spellings to canonical labels and nulls or blanks to ``Unknown``; keep the rest."""
    label = F.when(gender.isNull() | (F.trim(gender) == ""), UNKNOWN)
    for canonical, spellings in GENDER_SPELLINGS.items():
        label = label.when(F.lower(gender).isin(*spellings), canonical)
    return label.otherwise(gender)
