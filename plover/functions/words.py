"""Word splitting and folding for the text corpus."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: runs of space, tab, line feed and carriage return.
WORD_SEPARATORS = "[ \t\n\r]+"


def words(line: Column) -> Column:
    """The words of a line, in order, with empty strings dropped."""
    return F.filter(F.split(line, WORD_SEPARATORS, -1), lambda w: w != "")


def fold_word(word: Column) -> Column:
    """Remove trailing full stops and commas, then lower-case (Unicode mapping)."""
    return F.lower(F.regexp_replace(word, r"[.,]+\z", ""))
