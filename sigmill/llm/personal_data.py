"""Personal data: generous candidates, judged by boosted trees.

Patterns propose spans, which may overlap: e-mail addresses, IPv4 addresses,
card and telephone numbers, and also any other long number and any long token
of letters and digits. The first four are certain when their own rules hold
(checksum, ranges, number of digits). The others are judged by gradient-boosted
trees on their format and on the characters around them, with a threshold per
kind that is calibrated to a wanted precision.

The trees learn from the candidates themselves: a checksum or a preceding name
such as ``token =`` says which are personal, and the trees do not see these.

Everything is built from SQL functions and MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmill.session import materialize

LOCAL = "[A-Za-z0-9._%+-]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![A-Za-z0-9])[0-9]++(?:[\x20()./-]{1,2}[0-9]++)*+",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+",
}
KINDS = list(PATTERNS)
BASE = KINDS[:4]
NAMED = r"(?i)(?:token|secret|passw(?:or)?d|api.?key|access.?key|credential)[^A-Za-z0-9]{1,5}$"
FEATURES = ["is_secret", "length", "digits", "digit_share", "capital_share", "hex_share", "marks", "distinct",
            "after_sign", "after_quote", "after_word", "before_quote"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _certain(kind: str, value: Column) -> Column:
    """Whether a match of a base kind obeys that kind's own rules."""
    size = F.char_length(_digits(value))
    return {"email": F.lit(True), "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
            "card": size.between(14, 19) & F.call_function("luhn_check", _digits(value)), "phone": size.between(10, 15)}[kind]


def _matches(text: Column, kind: str) -> Column:
    """Every match in order, with the text between it and the last one cut to its length and its end."""
    pattern = PATTERNS[kind]
    between = F.transform(F.split(text, pattern), lambda p: F.struct(
        F.char_length(p).alias("length"), F.right(p, F.lit(24)).alias("end"), F.left(p, F.lit(1)).alias("start")))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), F.transform(F.arrays_zip(found.alias("value"), between.alias("gap")),
                                                   lambda x: x))


def candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows (row, id) of docs (id, text), and every candidate span of theirs.

    Spans have row, kind, start and end (characters, end exclusive), value, the
    text before and the character after. Rows are numbered when written.
    """
    has = {"email": F.col("text").contains("@")}
    some_digit = F.col("text").rlike("[0-9]")
    marked = docs.withColumn("row", F.monotonically_increasing_id()).select("row", "id", *[
        F.when(has.get(kind, some_digit), _matches(F.col("text"), kind)).alias(kind) for kind in KINDS])
    marked = materialize(marked, "marked")
    spans = None
    for kind in KINDS:
        one = marked.where(F.col(kind).isNotNull()).select("row", F.posexplode(kind).alias("nth", "m"))
        one = one.where(F.col("m.value").isNotNull() | F.col("m.gap").isNotNull()).select(
            "row", F.lit(kind).alias("kind"), "nth", F.col("m.value").alias("value"), F.col("m.gap").alias("gap"))
        spans = one if spans is None else spans.union(one)
    order = Window.partitionBy("row", "kind").orderBy("nth")
    passed = F.sum(F.col("gap.length") + F.coalesce(F.char_length("value"), F.lit(0))).over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    spans = (spans.withColumn("end", passed).withColumn("after", F.lead("gap.start").over(order))
             .where("value is not null")
             .select("row", "kind", (F.col("end") - F.char_length("value")).alias("start"), "end", "value",
                     F.col("gap.end").alias("before"), "after"))
    return marked.select("row", "id"), spans


def described(spans: DataFrame) -> DataFrame:
    """Add certain, personal (what the trees learn) and the features of format and context."""
    value, size = F.col("value"), F.char_length("value")
    count = lambda pattern: size - F.char_length(F.regexp_replace(value, pattern, ""))
    certain = F.lit(False)
    for kind in BASE:
        certain = F.when(F.col("kind") == kind, _certain(kind, value)).otherwise(certain)
    digits = F.char_length(_digits(value))
    features = {
        "is_secret": F.col("kind") == "secret", "length": size, "digits": digits, "digit_share": digits / size,
        "capital_share": count("[A-Z]") / size, "hex_share": count("[0-9A-Fa-f]") / size, "marks": count("[A-Za-z0-9]") * -1 + size,
        "distinct": F.size(F.array_distinct(F.split(F.left(value, F.lit(64)), ""))),
        "after_sign": F.col("before").rlike(r"[=:#][\s\"']*$"), "after_quote": F.col("before").rlike("[\"']$"),
        "after_word": F.col("before").rlike(r"\p{L}\s$"), "before_quote": F.col("after").isin('"', "'")}
    checked = F.call_function("luhn_check", _digits(value)) & digits.between(14, 19) | value.rlike(r"^\+") & digits.between(10, 15)
    personal = F.when(F.col("kind") == "secret", F.col("before").rlike(NAMED)).otherwise(checked)
    return spans.withColumn("certain", certain).withColumn("personal", personal.cast("double")).withColumns(
        {name: F.coalesce(column.cast("double"), F.lit(0.0)) for name, column in features.items()})


def find_personal_data(docs: DataFrame, precision: float = 0.9, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Return id and spans, an ordered array of (start, kind_no, end, kind, certain), for every row.

    Certain spans are always there; judged ones (kinds number and secret) are
    added where the trees' score reaches the kind's threshold and no certain
    span overlaps. A judged kind without a threshold of ``precision`` on unseen
    candidates, or without examples of both sorts, adds nothing. The trees and
    thresholds learn from every candidate. Null and empty texts have no spans.
    Repeated rows are searched each. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows, spans = candidates(docs)
    judged_kind = F.col("kind").isin("number", "secret")
    spans = spans.where(~judged_kind | (F.col("value").rlike("[0-9]") & (F.char_length(_digits(F.col("value"))) >= F.when(
        F.col("kind") == "number", 7).otherwise(1)) & ((F.col("kind") == "number") | F.col("value").rlike("[A-Za-z]"))))
    spans = materialize(described(spans).where(judged_kind | F.col("certain")), "candidates")
    certain = spans.where("certain").select("row", "start", "end", "kind", "certain")
    chosen = certain.union(_judged(spans.where(judged_kind), certain, precision))
    number = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int")
    listed = chosen.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", number.alias("kind_no"), "end", "kind", "certain"))).alias("spans"))
    none = F.array().cast(listed.schema["spans"].dataType)
    return rows.join(listed, "row", "left").select(F.col("id").alias(id_column), F.coalesce("spans", none).alias("spans"))


def examples(spans: DataFrame) -> DataFrame:
    """Every judged candidate to learn from: candidates with the same features are one row, ``n`` counts them.

    A quarter of the candidates, fold 0, is for the thresholds.
    """
    fold = F.pmod(F.xxhash64("row", "kind", "start"), F.lit(4))
    return spans.groupBy(fold.alias("fold"), "kind", "personal", *FEATURES).agg(F.count("*").cast("double").alias("n"))


def _judged(spans: DataFrame, certain: DataFrame, precision: float) -> DataFrame:
    """Spans that the trees select, without those that overlap certain ones."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    ready = vectors.transform(spans)
    known = vectors.transform(materialize(examples(spans), "examples"))
    none = certain.limit(0)
    if known.where("fold > 0").select("personal").distinct().count() < 2:
        return none
    trees = GBTClassifier(labelCol="personal", weightCol="n", maxIter=10, maxDepth=4, checkpointInterval=-1, seed=5)
    model = trees.fit(known.where("fold > 0"))
    score = vector_to_array("probability")[1]
    unseen = model.transform(known.where("fold = 0")).select(
        "kind", "personal", "n", F.explode(F.array(*[F.lit(x / 20) for x in range(10, 20)])).alias("limit"), score.alias("score"))
    right = F.sum(F.col("personal") * F.col("n")) / F.sum("n")
    limits = (unseen.where("score >= limit").groupBy("kind", "limit").agg(right.alias("right"))
              .where(F.col("right") >= precision).groupBy("kind").agg(F.min("limit").alias("limit")).collect())
    if not limits:
        return none
    enough = F.lit(False)
    for r in limits:
        enough = F.when(F.col("kind") == r["kind"], F.col("score") >= r["limit"]).otherwise(enough)
    chosen = model.transform(ready).withColumn("score", score).where(enough).select("row", "start", "end", "kind", "certain")
    overlap = [F.col("a.row") == F.col("b.row"), F.col("a.start") < F.col("b.end"), F.col("b.start") < F.col("a.end")]
    return chosen.alias("a").join(certain.alias("b"), overlap, "left_anti")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first is shown."""
    step = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")), lambda a, s: F.struct(
        F.when(s["start"] >= a["at"], F.concat(
            a["out"], F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")),
            F.lit("["), s["kind"], F.lit("]"))).otherwise(a["out"]).alias("out"),
        F.greatest(a["at"], s["end"]).alias("at")))
    return F.concat(step["out"], F.substring(text, (step["at"] + 1).cast("int"), F.char_length(text)))
