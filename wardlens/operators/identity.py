"""Patients: approximate distinct counts and identity keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.schema import PATIENT_KEY


def patient_token(cols=PATIENT_KEY):
    """A value per patient triple where nulls count as a value of their own
    (plain hashing would let (null, x) and (x, null) collide)."""
    return F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in cols])


def approx_patients(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """(key, admissions, patients): rows and a HyperLogLog++ estimate of
    distinct patients per key; the sketches merge map-side, so a hot key
    costs no more than a cold one."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.approx_count_distinct(patient_token(), rsd).alias("patients"),
    )


# Honorifics dropped from the front of a name, and generational or
# professional suffixes dropped from its end (lower case, without dots).
TITLES = ["mr", "mrs", "ms", "miss", "mx", "dr", "prof"]
SUFFIXES = ["jr", "sr", "ii", "iii", "iv", "md", "dds", "phd"]


def name_key(c="name"):
    """A name reduced to what identifies the person: lower case, underscores
    and dots as spaces, single spaces, no title in front, no suffix at the end."""
    col = F.col(c) if isinstance(c, str) else c
    s = F.lower(F.translate(col, "_.", "  "))
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    s = F.regexp_replace(s, "^(" + "|".join(TITLES) + ") ", "")
    s = F.regexp_replace(s, " (" + "|".join(SUFFIXES) + ")$", "")
    return s


def resolve_patients(df: DataFrame) -> DataFrame:
    """(name, gender, blood_type, name_key, person_id, rows): every spelling of
    a patient with the identity it resolves to.

    Rows whose name, gender and blood type agree after normalisation (name
    case, spacing, titles and suffixes; gender and blood type case and
    spaces) share a person_id. Counting spellings is one aggregation.
    """
    variants = df.where(F.col("name").isNotNull()).groupBy(*PATIENT_KEY).agg(F.count(F.lit(1)).alias("rows"))
    g = F.initcap(F.trim(F.col("gender")))
    b = F.upper(F.trim(F.col("blood_type")))
    key = name_key("name")
    return variants.select(
        *PATIENT_KEY,
        key.alias("name_key"),
        F.xxhash64(key, g, b).alias("person_id"),
        "rows",
    )
