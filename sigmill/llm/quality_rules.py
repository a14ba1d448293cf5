"""Quality rules combined by weak supervision.

Each rule looks at one trait of a text and votes good, votes poor or abstains.
How often each rule is right is not known beforehand: expectation-maximisation
estimates it from how the rules agree and disagree over all documents, and
gives every document a posterior probability of being good.

Everything is built from SQL functions. Vote patterns are counted first, so
each round of estimation reads a table of at most 3^rules rows, and only the
estimates reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmill.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])[\p{L}\p{M}'’-]++[.,;:?!]?(?![^\x20\x09-\x0D])"
WINDOW = 8


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count_of(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _words_under(starts: Column) -> Column:
    """Words covered by the windows that start at these places, in order."""
    steps = F.transform(starts, lambda p, i: F.least(F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n)


def _repeated_starts(placed: Column) -> Column:
    """Starts, in order, of windows that equal a neighbour in ``placed``, which is sorted by window."""
    same = lambda x, i: (F.get(placed, i - 1)["window"].eqNullSafe(x["window"])
                         | F.get(placed, i + 1)["window"].eqNullSafe(x["window"]))
    return F.sort_array(F.transform(F.filter(placed, same), lambda x: x["start"]))


def repeated_words(hashes: Column) -> Column:
    """Words in 8-word windows that occur twice or more, given the hashes of all words.

    Most texts have no equal windows, which a set of them shows; only the others
    are sorted and looked at window by window.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    placed = lambda w: F.sort_array(F.transform(
        w, lambda x, i: F.struct(x.alias("window"), i.alias("start"))))
    counted = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
        _let(_let(placed(w), _repeated_starts), _words_under)))
    return F.when(F.size(hashes) < WINDOW, 0).otherwise(counted)


def text_traits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The counts that rules look at, for every row; a null text counts as empty."""
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.char_length(F.translate(line, SPACES, "")) > 0)
    hashes = F.transform(F.filter(F.split(text, SPACE), lambda w: w != ""), lambda w: F.xxhash64(w))
    seen = docs.select(
        "id", F.char_length(F.translate(text, SPACES, "")).alias("word_chars"), _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, CAPITALS).alias("n_capitals"), _count_of(text, ".").alias("n_stops"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        F.regexp_count(text, F.lit("[^\n]*[^\n\\x20\\x09-\\x0D][^\n]*")).alias("n_lines"),
        F.regexp_count(text, F.lit(PLAIN_WORD)).alias("n_plain"),
        _let(hashes, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different"),
                                        repeated_words(x).alias("repeated"))).alias("words"))
    long = [F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines", "n_capitals", "n_stops", "n_lines",
                                               "n_plain")]
    return seen.select("id", F.col("words.n").cast("long").alias("n_words"),
                       F.col("words.repeated").cast("long").alias("n_repeat_words"),
                       F.col("words.different").cast("long").alias("n_different"), *long)


@dataclass(frozen=True)
class Rule:
    """A trait that votes poor from ``poor`` on and, if it can tell, good up to ``good``; else it abstains.

    Most defects say nothing by their absence, so their rules have no ``good``.
    """

    trait: Column
    poor: float
    good: float | None = None

    def vote(self) -> Column:
        """1 for good, -1 for poor, 0 to abstain, which a missing trait does too."""
        vote = F.when(self.trait >= self.poor, -1)
        return (vote if self.good is None else vote.when(self.trait <= self.good, 1)).otherwise(0).cast("int")


def default_rules() -> dict[str, Rule]:
    """Rules on symbols, capitals, odd and long words, sentence ends, repeated lines, passages and words.

    Every common kind of poor text breaks at least two of them, which is what
    lets their agreement show which documents are poor.
    """
    words = F.nullif(F.col("n_words"), F.lit(0))
    characters = F.nullif(F.col("word_chars"), F.lit(0))
    return {
        "symbols": Rule(F.col("n_symbols") / words, 0.2),
        "capitals": Rule(F.col("n_capitals") / characters, 0.3),
        "odd_words": Rule(1 - F.col("n_plain") / words, 0.4),
        "word_length": Rule(F.abs(characters / words - 6), 5.0),
        "sentences": Rule(words / (F.col("n_stops") + 1), 60.0, good=20.0),
        "lines": Rule(F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)), 0.3),
        "passages": Rule(F.col("n_repeat_words") / words, 0.3),
        "vocabulary": Rule(F.when(F.col("n_words") >= 50, 1 - F.col("n_different") / words), 0.8),
    }


@dataclass(frozen=True)
class Estimates:
    """Share of good documents and, per rule, the chance of each vote in good and in poor documents."""

    good: float
    votes: dict[str, dict[int, tuple[float, float]]]

    def posterior(self) -> Column:
        """Probability of being good, from the vote columns."""
        odds = reduce(lambda a, b: a * b, [
            reduce(lambda rest, v: F.when(F.col(name) == v, chances[v][0] / chances[v][1]).otherwise(rest),
                   (1, -1), F.lit(chances[0][0] / chances[0][1])) for name, chances in self.votes.items()],
            F.lit(self.good / (1 - self.good)))
        return odds / (1 + odds)


def estimate(patterns: DataFrame, names: list[str], rounds: int = 20) -> Estimates:
    """Expectation-maximisation over vote patterns (one column a rule, and n).

    It starts from rules that rarely call a good document poor while each sees
    only some kinds of poor ones, so that kinds of defects which never occur
    together still end up on one side. A few imagined documents bear the start
    out: a rule that never votes, or too little data, leaves it as it is.
    """
    start = {1: (0.3, 0.2), -1: (0.002, 0.2), 0: (0.698, 0.6)}
    now, imagined = Estimates(0.8, {name: start for name in names}), 10.0
    for _ in range(rounds):
        weighed = patterns.withColumn("good", F.col("n") * now.posterior())
        sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
        for name in names:
            for v in start:
                for kind, part in (("g", F.col("good")), ("p", F.col("n") - F.col("good"))):
                    sums.append(F.sum(F.when(F.col(name) == v, part).otherwise(0.0)).alias(f"{name}{v}{kind}"))
        row = weighed.agg(*sums).first()
        n, good = row["n"] or 0, row["good"] or 0.0
        after = Estimates((good + 0.8 * imagined) / (n + imagined), {name: {v: (
            (row[f"{name}{v}g"] or 0.0) / (good + imagined) + start[v][0] * imagined / (good + imagined),
            (row[f"{name}{v}p"] or 0.0) / (n - good + imagined) + start[v][1] * imagined / (n - good + imagined))
            for v in start} for name in names})
        settled = abs(after.good - now.good) < 1e-5
        now = after
        if settled:
            break
    return now


def judge(docs: DataFrame, rules: dict[str, Rule] | None = None, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Return id, the traits, a vote_<rule> column for each rule and good, the posterior.

    Every row comes back, repeated ones each. A null or blank text has no words;
    rules on shares abstain on it. Other columns are ignored.
    """
    rules = rules or default_rules()
    votes = {f"vote_{name}": rule.vote() for name, rule in rules.items()}
    judged = materialize(text_traits(docs, id_column, text_column).withColumns(votes), "traits")
    patterns = materialize(judged.groupBy(*votes).agg(F.count("*").alias("n")).coalesce(1), "patterns")
    found = estimate(patterns, list(votes))
    return judged.withColumn("good", found.posterior()).withColumnRenamed("id", id_column)
