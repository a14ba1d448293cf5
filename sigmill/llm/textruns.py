"""Cutting runs of words out of texts, to the character."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@F.pandas_udf("array<string>")
def word_runs(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The text under each run of (first_word, words) spans; touching spans are one run.

    Null texts have no runs.
    """
    out = []
    for body, taken in zip(text, spans):
        if body is None:
            out.append(None)
            continue
        runs = []
        for span in taken:
            if runs and runs[-1][1] == span["first_word"]:
                runs[-1][1] += span["words"]
            else:
                runs.append([span["first_word"], span["first_word"] + span["words"]])
        places = [m.span() for m in WORDS.finditer(body)]
        out.append([body[places[first][0]:places[last - 1][1]] for first, last in runs])
    return pd.Series(out)
