"""Feature-name building from category values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters turned into '_' and characters deleted when a value becomes a slug.
SLUG_TO_UNDERSCORE = " /"
SLUG_DELETED = "()-"
# Text a missing value takes in a slug.
MISSING_SLUG = "nan"
# Characters of the column name and of the slug kept in a short feature name.
SHORT_COLUMN_CHARS = 5
SHORT_SLUG_CHARS = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slug(value) -> Column:
    """Value as text (null as 'nan'), ' ' and '/' to '_', '(' ')' '-' removed, lower case."""
    text = F.coalesce(_col(value).cast("string"), F.lit(MISSING_SLUG))
    # Lower-casing whole text would give a capital sigma at the end of a word its final form.
    return F.lower(F.translate(text, SLUG_TO_UNDERSCORE + "\u03a3" + SLUG_DELETED, "_" * len(SLUG_TO_UNDERSCORE) + "\u03c3"))


def short_name(column_name, slug_col) -> Column:
    """First 5 characters of the column name, '_', first 10 of the slug."""
    prefix = F.substring(_col(column_name), 1, SHORT_COLUMN_CHARS)
    return F.concat(prefix, F.lit("_"), F.substring(_col(slug_col), 1, SHORT_SLUG_CHARS))


def full_name(column_name, slug_col) -> Column:
    """Column name, '_', whole slug."""
    return F.concat(_col(column_name), F.lit("_"), _col(slug_col))


def prefixed_short(prefix: str, slug_col) -> Column:
    """A fixed prefix such as 'prima_' followed by 10 slug characters."""
    return F.concat(F.lit(prefix), F.substring(_col(slug_col), 1, SHORT_SLUG_CHARS))
