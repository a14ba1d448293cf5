"""One person behind the different spellings of a name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmill.operators.components import connected_components

LONG_WORD = 5


def name_form(name) -> Column:
    """A name in lower case with single spaces for white space, commas and full stops."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)[\s,.]+", " "))


def close_forms(forms: DataFrame) -> DataFrame:
    """Links (a, b) between forms of one symbol that differ by one character of one long word.

    No form is compared with all others. Each gives, for each of its long words,
    the texts that are left when the word loses one character. Two words that
    differ in one character lose it to the same text at the same place; a word with
    one character more loses it to the other word itself. Forms that meet in such a
    text are linked to one of them, so a group costs as many links as it has forms.
    """
    words = forms.withColumn("words", F.split("form", " ")).select("symbol", "form", "words", F.posexplode("words").alias("at", "word"))
    words = words.where(F.char_length("word") >= LONG_WORD).withColumn(
        "rest", F.concat_ws(" ", F.transform("words", lambda w, i: F.when(i == F.col("at"), F.lit("*")).otherwise(w)),
                            F.col("at").cast("string")))
    place = F.sequence(F.lit(1), F.char_length("word"))
    shorter = lambda p: F.concat(F.substr("word", F.lit(1), p - 1), F.substr("word", p + 1))
    changed = F.transform(place, lambda p: F.struct(shorter(p).alias("text"), p.alias("place"), F.lit(False).alias("itself")))
    dropped = F.transform(place, lambda p: F.struct(shorter(p).alias("text"), F.lit(0).alias("place"), F.lit(False).alias("itself")))
    itself = F.array(F.struct(F.col("word").alias("text"), F.lit(0).alias("place"), F.lit(True).alias("itself")))
    met = words.select("symbol", "form", "rest", F.explode(F.concat(changed, dropped, itself)).alias("left")).select(
        "symbol", "form", "rest", "left.*").distinct()
    group = Window.partitionBy("symbol", "rest", "text", "place")
    anchor = F.when(F.col("place") > 0, F.min("form").over(group)).otherwise(F.max(F.when(F.col("itself"), F.col("form"))).over(group))
    return met.withColumn("anchor", anchor).where("anchor <> form").select(F.col("form").alias("a"), F.col("anchor").alias("b")).distinct()


def identify_names(trades: DataFrame) -> DataFrame:
    """(name, person, n_trades) for every distinct name, exactly as written.

    Names of equal form are one person in all companies; close forms are one
    person where they trade in the same symbol, and so is everyone such links
    join. ``person`` is the person's first form.
    """
    names = trades.groupBy("symbol", "name").agg(F.count("*").alias("n")).withColumn("form", name_form("name"))
    people = connected_components(close_forms(names.select("symbol", "form").distinct()))
    counted = names.groupBy("name", "form").agg(F.sum("n").alias("n_trades"))
    return counted.join(people, F.col("form") == F.col("node"), "left").select(
        "name", F.coalesce("component", "form").alias("person"), "n_trades")
