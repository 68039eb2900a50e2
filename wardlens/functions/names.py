"""Name and header tidying."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def capitalize_words(c) -> Column:
    """Upper-case the first character of each space-separated word and
    lower-case the rest; spaces, including runs, are kept.

    Every character maps to one character, whatever stands around it: a
    letter whose upper case is longer (sharp s) stays, a capital sigma always
    becomes the same small one, and a dotted capital I becomes a plain i.
    """
    def capitalized(word: Column) -> Column:
        first = F.substring(word, 1, 1)
        rest = F.lower(F.translate(F.substring(word, 2, 2**31 - 1), "Σİ", "σi"))
        return F.concat(F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(first), rest)

    return F.array_join(F.transform(F.split(_col(c), " ", -1), capitalized), " ")


def normalize_name(c, collapse: bool = True) -> Column:
    """Tidy a patient name.

    With collapse, each run of underscores becomes one space; otherwise every
    single underscore becomes a space. Then words are capitalised, so
    'aNNa__lEE' gives 'Anna Lee' (or 'Anna  Lee' without collapse).
    """
    spaced = F.regexp_replace(_col(c), "_+", " ") if collapse else F.translate(_col(c), "_", " ")
    return capitalize_words(spaced)


def underscore_header(c) -> Column:
    """A raw CSV header as a column name: each space becomes an underscore."""
    return F.translate(_col(c), " ", "_")


def title_header(c) -> Column:
    """A column name as a display header.

    Spaces and underscores become spaces; each letter that starts the text or
    follows a non-letter is upper-cased and every other letter lower-cased
    ('Date_of_Admission' gives 'Date Of Admission').
    """
    spaced = F.translate(_col(c), "_", " ")
    chars = F.split(spaced, "(?!^)")
    return F.array_join(
        F.transform(
            chars,
            lambda ch, i: F.when(i == 0, F.upper(ch))
            .when(~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(ch))
            .otherwise(F.lower(ch)),
        ),
        "",
    )
