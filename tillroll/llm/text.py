"""Column expressions on text that several operators share.

A word is a maximal run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_SPACE = "\t\n\x0b\x0c\r"


def text_of(column: str | Column = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order.  Splitting at one plain character avoids a regular expression."""
    spaced = F.translate(text, LINE_SPACE, " " * len(LINE_SPACE))
    return F.array_remove(F.split(spaced, " "), "")


def without_space(text: Column) -> Column:
    """The text with every white-space character removed."""
    return F.translate(text, " " + LINE_SPACE, "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it.

    Inside a higher-order function a plain column expression would be evaluated again
    for every element; binding it as a lambda variable avoids that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
