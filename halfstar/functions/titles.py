"""Parse a movie's release year and genres from its catalog entry."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def release_year(title: str = "title") -> Column:
    """Extract the first four consecutive digits of the title as a string, or null if there are none.

    This is the year that the models use. It misparses titles such as '2140: Tram (1968)';
    see `suffix_year` for a stricter parser.
    """
    return F.regexp_substr(title, F.lit("[0-9]{4}"))


def suffix_year(title: str = "title") -> Column:
    """Extract the parenthesized year at the end of the title, ignoring trailing spaces; null if there is none."""
    return F.nullif(F.regexp_extract(title, r"\(([0-9]{4})\) *\z", 1), F.lit(""))


def parse_genres(genres: str = "genres") -> Column:
    """Split a '|'-delimited string into distinct, non-empty, trimmed genre names; null for null input."""
    return F.array_distinct(F.array_remove(F.split(F.trim(genres), r" *\| *"), ""))
