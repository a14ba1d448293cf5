"""Column functions for questions and raw answer replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shown when a submitted question is missing or empty.
EMPTY_QUESTION_ERROR = "You submitted an empty question. Submit a valid one!"
# Marker printed by the answering tool before its answer, and the section separator.
SUCCESS_MARKER = "SUCCESS:"
SECTION_SEPARATOR = "###"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def question_accepted(question) -> Column:
    """A question is accepted when it has at least one character; blanks count."""
    q = _c(question)
    return F.coalesce(F.length(q) > 0, F.lit(False))


def quoted_prompt(question) -> Column:
    """The accepted question wrapped in double quotes, inner text untouched."""
    q = _c(question)
    return F.when(question_accepted(q), F.concat(F.lit('"'), q, F.lit('"')))


def question_error(question) -> Column:
    return F.when(~question_accepted(question), F.lit(EMPTY_QUESTION_ERROR))


def has_marker(reply, marker: str = SUCCESS_MARKER) -> Column:
    return _c(reply).contains(marker)


def answer_text(reply, marker: str = SUCCESS_MARKER) -> Column:
    """Text after the last ``marker``, untrimmed; the whole reply without one."""
    return F.substring_index(_c(reply), marker, -1)


def split_literal(text, sep: str = SECTION_SEPARATOR) -> Column:
    """Split at every literal ``sep`` from the left, keeping empty pieces."""
    # \Q...\E quotes the separator for the Java pattern the split takes.
    return F.split(_c(text), "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E", -1)
