"""Language identification by fusing text, markup, address and host evidence.

Each document's posterior multiplies four kinds of evidence: the likelihood of
its text under a character trigram model of each language, the language its
markup declares, the suffix of its address, and a prior from its host. Host
priors are smoothed towards the host's domain, and that towards the corpus;
all of them are counts from grouped aggregation. Languages are learnt from the
documents that declare one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmill.llm.textbatch import TRIGRAMS, row_sums, text_slices, trigram_codes
from sigmill.session import materialize


def language_counts(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """Trigram counts of each language (rows) over all documents that declare it."""
    def counted(batches):
        total = np.zeros((len(languages), TRIGRAMS), np.int32)
        for batch in batches:
            spoken = np.array([languages.index(x) if x in languages else -1
                               for x in batch.column(0).to_pylist()], np.int64)
            for first, offsets, data in text_slices(batch.column(1)):
                codes, begin, end = trigram_codes(offsets, data, fold_case=True)
                lang = spoken[first:first + len(begin)]
                of_byte = np.full(len(codes) + 1, -1, np.int8)
                for i in range(len(begin)):
                    of_byte[begin[i]:end[i]] = lang[i]
                for k in range(len(languages)):
                    total[k] += np.bincount(codes[of_byte[:-1] == k], minlength=TRIGRAMS).astype(np.int32)
        lang, code = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(code), pa.array(total[lang, code], pa.int64())],
                                         ["lang", "code", "n"])

    rows = (docs.select("declared", "text").mapInArrow(counted, "lang long, code long, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(languages), TRIGRAMS), np.float64)
    counts[rows["lang"], rows["code"]] = rows["n"]
    return counts


def text_evidence(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Add n_trigrams (null for a null text) and log_likelihoods (mean per trigram, one for each language)."""
    shared = (counts.sum(axis=0) + 0.1) / (counts.sum() + 0.1 * TRIGRAMS)
    model = np.log((counts + 1000 * shared) / (counts.sum(axis=1, keepdims=True) + 1000)).astype(np.float32)

    def scored(batches):
        for batch in batches:
            sizes, sums = [np.zeros(0, np.int64)], [np.zeros((0, len(model)))]
            for _, offsets, data in text_slices(batch.column(batch.num_columns - 1)):
                codes, begin, end = trigram_codes(offsets, data, fold_case=True)
                sizes.append(end - begin)
                sums.append(np.stack([row_sums(row[codes], begin, end) for row in model], axis=1))
            n = np.concatenate(sizes)
            missing = np.asarray(batch.column(batch.num_columns - 1).is_null())
            mean = np.concatenate(sums) / np.maximum(n, 1)[:, None]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(n, pa.int64(), mask=missing), pa.array(list(mean), pa.list_(pa.float64()))],
                [*batch.schema.names[:-1], "n_trigrams", "log_likelihoods"])

    kept = docs.select("id", "declared", "suffix", "host", "text")
    return kept.mapInArrow(scored, "id long, declared string, suffix string, host string, "
                                   "n_trigrams long, log_likelihoods array<double>")


def _smoothed(table: DataFrame, keys: list[str], parent: Column, weight: float, n_languages: int) -> DataFrame:
    """Share of each language among the rows of ``keys``, pulled towards ``parent`` by ``weight`` rows."""
    counts = F.array(*[F.sum(F.when(F.col("best") == i, 1).otherwise(0)) for i in range(n_languages)])
    return table.groupBy(*keys).agg(counts.alias("seen"), F.count("*").alias("total"), F.first(parent).alias("parent")).select(
        *keys, F.zip_with("seen", "parent", lambda s, p: (s + weight * p) / (F.col("total") + weight)).alias("share"))


def identify(docs: DataFrame, declared: Column, suffix: Column, host: Column, least: float = 0.5,
             trust: float = 0.9, evidence: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return id, language, probability and kept for every row of ``docs``.

    ``declared``, ``suffix`` and ``host`` are columns of ``docs``; null means no
    such evidence. A declared language is taken to be right with probability
    ``trust``. Neighbouring trigrams are far from independent, so a text counts
    as at most ``evidence`` of them. A document is kept if its most probable
    language has at least ``least``. Texts without a letter and null texts have
    no language and are not kept; nor has any text where no document declares a
    language. Texts under three bytes are judged by the other evidence alone. Ties go to the first language by code point.
    The list of declared languages goes through the driver. Repeated rows are
    judged each; other columns are ignored.
    """
    has_letter = F.col(text_column).rlike(r"\p{L}")
    named = docs.select(F.col(id_column).cast("long").alias("id"), F.lower(declared).alias("declared"),
                        F.lower(suffix).alias("suffix"), F.lower(host).alias("host"),
                        F.when(has_letter, F.col(text_column)).alias("text"))
    languages = sorted(r[0] for r in named.where("declared is not null and text is not null")
                       .select("declared").distinct().collect())
    if not languages:
        return named.select(F.col("id").alias(id_column), F.lit(None).cast("string").alias("language"),
                            F.lit(0.0).alias("probability"), F.lit(False).alias("kept"))
    n = len(languages)
    scores = text_evidence(named, language_counts(named, languages))
    scores = materialize(scores.withColumn("best", F.when(F.col("n_trigrams") > 0, F.array_position(
        "log_likelihoods", F.array_max("log_likelihoods")) - 1)), "languages")

    known = scores.where("best is not null").withColumn("domain", _domain(F.col("host")))
    even = F.array(*[F.lit(1.0 / n)] * n)
    overall = _smoothed(known.withColumn("all", F.lit(1)), ["all"], even, 1.0, n).select(F.col("share").alias("overall"))
    suffixes = _smoothed(known.where("suffix is not null").join(F.broadcast(overall)), ["suffix"],
                         F.col("overall"), 10.0, n).withColumnRenamed("share", "by_suffix")
    domains = _smoothed(known.where("host is not null").join(F.broadcast(overall)), ["domain"],
                        F.col("overall"), 10.0, n).withColumnRenamed("share", "by_domain")
    hosts = _smoothed(known.where("host is not null").join(domains, "domain"), ["host"],
                      F.col("by_domain"), 10.0, n).withColumnRenamed("share", "by_host")

    joined = (scores.join(hosts, "host", "left").join(suffixes, "suffix", "left").join(F.broadcast(overall)))
    prior = F.coalesce("by_host", "overall")
    counted = F.least("n_trigrams", F.lit(evidence))
    codes = F.array(*[F.lit(x) for x in languages])
    wrong = (1 - trust) / max(n - 1, 1)
    logs = F.transform(codes, lambda code, i: (
        counted * F.get("log_likelihoods", i) + F.log(F.get(prior, i))
        + F.when(F.col("declared").isNull(), 0.0).when(F.col("declared") == code, float(np.log(trust)))
        .otherwise(float(np.log(max(wrong, 1e-9))))
        + F.coalesce(F.log(F.get("by_suffix", i) / F.get("overall", i)), F.lit(0.0))))
    fused = joined.withColumn("logs", logs).withColumn("top", F.array_max("logs"))
    total = F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    fused = fused.withColumn("probability", F.when(F.col("n_trigrams").isNotNull(), 1 / total).otherwise(0.0))
    return fused.select(
        F.col("id").alias(id_column),
        F.when(F.col("n_trigrams").isNotNull(), F.element_at(codes, F.array_position("logs", F.col("top")).cast("int"))).alias("language"),
        "probability", (F.col("probability") >= least).alias("kept"))


def _domain(host: Column) -> Column:
    """The last two parts of a host name; a name without dots is its own domain."""
    return F.substring_index(host, ".", -2)


def page_evidence(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Add declared (the html element's language), host and suffix to a table of web pages."""
    host = F.lower(F.regexp_extract(F.col(url_column), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    lang = F.regexp_extract(F.col(html_column), r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1)
    return (pages.withColumn("declared", F.nullif(F.lower(lang), F.lit(""))).withColumn("host", F.nullif(host, F.lit("")))
            .withColumn("suffix", F.nullif(F.regexp_extract("host", r"\.([^.]+)$", 1), F.lit(""))))
