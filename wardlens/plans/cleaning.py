"""Cleaning recipes for raw admission records.

Every recipe removes repeated rows first (on raw values), then tidies names,
parses the two dates, rounds bills to cents and derives the length of stay.
They differ in how they deduplicate, tidy names, filter and clamp bills:

=========  ===========  ==================  ===============  =============
recipe     dedup        names               admitted since   negative bill
=========  ===========  ==================  ===============  =============
standard   rows         runs of _ -> space  -                set to 0.0
signed     rows         runs of _ -> space  -                kept
recent     rows         each _ -> space     2022-01-01       kept
visits     visit key    runs of _ -> space  -                set to 0.0
display    visit key    unchanged           -                set to 0.0
=========  ===========  ==================  ===============  =============

Rows that become equal only after cleaning all stay, because deduplication
sees the raw values.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions import clamp_min, length_of_stay, normalize_name, parse_mdy_date, round_half_up
from wardlens.operators.dedup import dedup_rows, dedup_visits
from wardlens.schema import DATE_COLUMNS

RECENT_CUTOFF = dt.date(2022, 1, 1)


@dataclass(frozen=True)
class Recipe:
    dedup: str  # "rows" or "visits"
    names: str | None  # "collapse", "each" or None to keep names
    clamp: bool
    cutoff: dt.date | None = None


RECIPES = {
    "standard": Recipe(dedup="rows", names="collapse", clamp=True),
    "signed": Recipe(dedup="rows", names="collapse", clamp=False),
    "recent": Recipe(dedup="rows", names="each", clamp=False, cutoff=RECENT_CUTOFF),
    "visits": Recipe(dedup="visits", names="collapse", clamp=True),
    "display": Recipe(dedup="visits", names=None, clamp=True),
}


def admitted_since(df: DataFrame, cutoff, column: str = "date_of_admission") -> DataFrame:
    """Rows admitted on or after cutoff; rows without a date are dropped."""
    return df.where(F.col(column) >= F.lit(cutoff))


def tidy(df: DataFrame, recipe: Recipe) -> DataFrame:
    """The per-row part of a recipe, after deduplication."""
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    changes = {c: parse_mdy_date(c, dtypes[c]) for c in DATE_COLUMNS}
    if recipe.names is not None:
        changes["name"] = normalize_name("name", collapse=recipe.names == "collapse")
    bill = round_half_up("billing_amount", 2)
    changes["billing_amount"] = clamp_min(bill, 0.0) if recipe.clamp else bill
    out = df.withColumns(changes)
    if recipe.cutoff is not None:
        out = admitted_since(out, recipe.cutoff)
    return out.withColumn("length_of_stay", length_of_stay("date_of_admission", "discharge_date"))


def clean(df: DataFrame, recipe: str | Recipe = "standard") -> DataFrame:
    """Clean raw admissions with a named recipe (see the module table)."""
    r = RECIPES[recipe] if isinstance(recipe, str) else recipe
    deduped = dedup_rows(df) if r.dedup == "rows" else dedup_visits(df)
    return tidy(deduped, r)
