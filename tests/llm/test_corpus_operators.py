"""The corpus operators on small rows made up here, against plain Python versions of the same work."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sigmill.llm import chat, decontaminate, mixing, sharding
from sigmill.operators.components import connected_components
from sigmill.llm.language import identify, page_evidence
from sigmill.llm.ngram_join import near_copy_components
from sigmill.llm.personal_data import candidates, described, examples, find_personal_data, redact
from sigmill.llm.quality_rules import judge
from sigmill.llm.queries import chat_digest, shard_by_bytes
from sigmill.llm.textbatch import shingle_sets
from sigmill.llm.toxicity import learn, score_toxicity
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, id string"


def some_text(seed: int, words: int = 60) -> str:
    """Made-up words that depend on the seed."""
    pick = np.random.default_rng(seed)
    return " ".join("".join(pick.choice(list("abcdeiou"), 5)) for _ in range(words))


def table(spark, texts, start=0, lang="en"):
    """Documents with two further columns whose names clash with the operators' own."""
    return spark.createDataFrame(
        [(start + i, t, lang, None if i % 5 == 4 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, one-word, repeated, non-ASCII and very long texts."""
    long = some_text(1, 30_000)
    return [None, "", " \n\t ", "word", some_text(2), some_text(2), "Ünï cødé 😀 " * 12, long, long + " more", some_text(3)]


def test_shingles_equal_plain_sets(odd_texts):
    texts = [t for t in odd_texts if t and len(t) < 10_000] + ["A b C d E f", "a B c D e F", "a b c", "A\x0bb\x0cC"]
    sizes = [len(g) for g in shingle_sets(pa.array(texts), 5)]
    for text, size in zip(texts, sizes):
        words = WORD.findall(text.lower())
        plain = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
        assert size == len(plain)
    folded = list(shingle_sets(pa.array(["A b C d E f", "a B c D e F"]), 5))
    assert (folded[0] == folded[1]).all()


def test_components_of_a_path_and_a_loop(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 12)] + [(20, 30), (30, 20), (20, 20)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 13)}, 20: 20, 30: 20}


def test_near_copies_equal_all_pairs(spark, odd_texts):
    pick = np.random.default_rng(4)
    texts = list(odd_texts)
    for base in range(6):
        words = some_text(100 + base, 80).split()
        for _ in range(6):
            words = [w if pick.random() > 0.02 else "changed" for w in words]
            texts.append(" ".join(words))
    docs = table(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_components(docs).collect()}
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert got == {i: (len(sets[i]), root(i)) for i in range(len(texts))}


def test_near_copies_of_an_empty_table(spark):
    assert near_copy_components(table(spark, ["a"]).limit(0)).count() == 0


def test_near_copies_link_after_a_copy_without_id(spark):
    text = some_text(40)
    docs = spark.createDataFrame([(None, text), (5, text), (7, text + " more")], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in near_copy_components(docs).collect()}
    assert got == {None: None, 5: 5, 7: 5}


def test_mix_meets_targets_and_is_repeatable(spark, odd_texts):
    docs = table(spark, odd_texts + [some_text(i, 300) for i in range(40)])
    rows, pieces = mixing.mix_sources(docs, (3, 1, 2), block=64, shard_blocks=8)
    taken = defaultdict(int)
    for r in pieces.collect():
        taken[r.source_no, r.id] += r.words
    sources = defaultdict(int)
    targets = {r.source_no: r.target for r in rows.collect()}
    sizes = {r.id: r.size for r in rows.collect()}
    for (source, doc), words in taken.items():
        sources[source] += words
        assert words <= 2 * sizes[doc]
    assert all(abs(sources[s] - t) <= 0.5 for s, t in targets.items())
    again = mixing.mix_sources(docs, (3, 1, 2), block=64, shard_blocks=8)[1]
    assert sorted(map(tuple, pieces.collect())) == sorted(map(tuple, again.collect()))
    texts = mixing.mixed_texts(docs, pieces)
    assert texts.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in texts.collect()) == sum(taken.values())


def test_mix_tells_repeated_rows_apart(spark):
    docs = table(spark, [some_text(7)]).union(table(spark, [some_text(7)])).union(table(spark, [None, some_text(8)]))
    rows, pieces = mixing.mix_sources(docs, (1,), block=16)
    taken = defaultdict(int)
    for r in pieces.collect():
        taken[r.source_no, r.id, r.copy] += r.words
    assert sorted(r.copy for r in rows.where("id = 0 and size > 0").collect()) == [1, 2]
    assert sum(taken.values()) == 270 and max(taken.values()) <= 120
    assert all(WORD.findall(r.text) for r in mixing.mixed_texts(docs, pieces).collect())


def test_targets_stop_at_the_limit():
    assert mixing.fill_targets([10, 100, 0], [3, 1, 2], 90, 2) == [20, 70, 0]


def test_permutation_covers_its_range():
    for size in (1, 2, 7, 64, 1000):
        n = np.arange(size)
        assert sorted(mixing.permuted(n, np.full(size, size), np.full(size, 5, np.uint64))) == list(range(size))


def test_shards_are_even_and_gapless(spark, odd_texts):
    docs = table(spark, [t for t in odd_texts if not t or len(t) < 9000] + [some_text(i) for i in range(400)])
    rows = shard_by_bytes(docs, 4).collect()
    loads, places = Counter(), defaultdict(list)
    for r in rows:
        loads[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert max(loads.values()) < 1.02 * min(loads.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert next(r for r in rows if r.doc_id == 0)[1:3] == (16, 0)


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(1000)}
    first = sharding.new_map(sizes, 10, 1000)
    assert sharding.rebalanced(first, sizes, 10).shard_of == first.shard_of
    grown = sharding.rebalanced(first, sizes, 11)
    moved = [new for old, new in zip(first.shard_of, grown.shard_of) if old != new]
    assert grown.version == 2 and set(moved) == {10} and len(moved) < 110


def test_chat_strings_read_back(spark):
    """Made-up turns, some of which hold the template's own control strings."""
    turns = [(1, 0, "user", "<|end|> <| <|| <"), (1, 1, "assistant", "fine<|turn|>"), (1, 1, "assistant", None),
             (2, 0, None, ""), (3, 0, "assistant", "é😀\n")]
    messages = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_digest(messages).collect()}
    said = "user\n<|end|> <| <|| <\nassistant\n\nassistant\nfine<|turn|>\n"
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"fine<|turn|>").hexdigest() and got[1].n_turns == 3
    assert got[2].loss_chars == 0 and got[3].loss_chars == 3


def test_chat_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "cat.png", 56, 29, None, None),
             ("audio", None, "hum.wav", None, None, 2.0, None), ("document", None, "a.pdf", None, None, None, 3)]
    messages = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_chats(messages).first()
    assert "see <|image|><|audio|><|document|>" in row.formatted
    assert [(a.part, a.ref, a.tokens) for a in row.attachments] == [(1, "cat.png", 4), (2, "hum.wav", 50), (3, "a.pdf", 2400)]


def test_control_strings_over_two_text_parts_read_back(spark):
    """Made-up parts whose texts only together hold the template's control strings."""
    text = lambda t: ("text", t, None, None, None, None, None)
    parts = [text("x<"), text("|end|> y"), ("image", None, "a.png", 1, 1, None, None), (None, "<", None, None, None, None, None), text("|says|>")]
    messages = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    rows = chat.format_chats(messages)
    turns, loss = rows.select(chat.read_turns(F.col("formatted")), chat.read_loss_text(F.col("formatted"), F.col("loss_spans"))).first()
    assert [t.text for t in turns] == [loss] == ["x<|end|> y<|image|><|says|>"]


def test_quality_counts_and_verdicts(spark, odd_texts):
    good = [". ".join(some_text(1000 + 7 * i + j, 9) for j in range(7)) + "." for i in range(150)]
    junk = [" ".join(w + "%%%" for w in some_text(5000 + i).split()) for i in range(20)]
    rows = {r.doc_id: r for r in judge(table(spark, good + junk + odd_texts)).collect()}
    assert np.mean([rows[i].good > 0.5 for i in range(150)]) > 0.95
    assert np.mean([rows[i].good < 0.5 for i in range(150, 170)]) > 0.95
    assert rows[170].n_words == 0 and len(rows) == 170 + len(odd_texts)


def test_every_candidate_teaches_what_is_personal(spark):
    # Made-up numbers and keys, not real ones.
    text = F.concat(F.lit("order 1000000"), F.col("id") % 7, F.lit(" token = 'abcdefgh12345678'"))
    docs = spark.range(21_000).select("id", text.alias("text"))
    spans = described(candidates(docs)[1]).where(F.col("kind").isin("number", "secret"))
    known = examples(spans)
    assert known.count() < 100
    assert {r["kind"]: r["n"] for r in known.groupBy("kind").agg(F.sum("n").alias("n")).collect()} == {
        "number": 21_000, "secret": 21_000}


def test_personal_data_spans(spark):
    """Addresses and numbers are made up; the card number is a well-known test number."""
    text = "é a@b.com_x@y.org 1.2.3.4.5 999.1.1.1 +1 (555) 010-4477, card 4111-1111-1111-1111"
    docs = table(spark, [text, None, "", "1" * 50])
    rows = find_personal_data(docs)
    got = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in rows.collect()}
    assert got[0] == [("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 010-4477"),
                      ("card", "4111-1111-1111-1111")]
    assert got[1] == got[2] == got[3] == []
    clean = docs.join(rows, "doc_id").where("doc_id = 0").select(redact(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "é [email][email] [ip].5 999.1.1.1 [phone], card [card]"


def test_leaks_with_edits_are_found(spark):
    items = spark.createDataFrame([(7, some_text(70, 30)), (8, some_text(71, 30)), (9, None), (10, "two words")],
                                  "item_id long, text string")
    edited = some_text(70, 30).upper().split()
    edited[5], edited[17] = "other", "words"
    texts = [some_text(80) + " " + " ".join(edited) + ", " + some_text(81), some_text(71, 30), some_text(82), None, ""]
    found = decontaminate.find_leaks(table(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 8)}
    assert decontaminate.alignment_score(np.array([1, 2, 3, 4]), np.array([9, 1, 2, 8, 3, 4])) == 7


def test_leaks_with_many_edits_are_found(spark):
    """Copies with every fifth, or three of ten, words changed; the items and their copies are made up."""
    items = [some_text(700 + i, 30) for i in range(8)]

    def edited(text, changed):
        return " ".join("other" if i % 10 in changed else w for i, w in enumerate(text.split()))

    texts = [edited(t, (4, 9) if i % 2 else (2, 5, 9)) for i, t in enumerate(items)]
    texts = [f"{some_text(800 + i)} {t} {some_text(900 + i)}" for i, t in enumerate(texts)] + [items[0], items[1]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table(spark, texts), benchmark).collect()}
    assert found == {(i, i) for i in range(8)} | {(8, 0), (9, 1)}


def test_languages(spark):
    texts = {"en": "the weather is nice and the people are walking in the park with their dogs",
             "de": "das Wetter ist schön und die Leute gehen mit ihren Hunden durch den Park spazieren"}
    docs = table(spark, [texts["en"]] * 10).union(table(spark, [texts["de"]] * 10 + [None, "12 34"], 10, "de"))
    docs = docs.union(table(spark, ["die Leute gehen in den Park"], 50, None))
    got = {r.doc_id: (r.language, r.kept) for r in
           identify(docs, F.col("lang"), F.lit(None).cast("string"), F.col("source")).collect()}
    assert got[0] == ("en", True) and got[10] == ("de", True) and got[50] == ("de", True)
    assert got[20] == got[21] == (None, False)


def test_page_evidence(spark):
    """The page is made up."""
    page = spark.createDataFrame([("https://www.shop.de:80/a", '<html class="x" lang="DE">'), (None, None)], "url string, html string")
    assert [tuple(r) for r in page_evidence(page).select("declared", "host", "suffix").collect()] == [
        ("de", "www.shop.de", "de"), (None, None, None)]


def test_toxicity_on_held_out_rows(spark):
    """``vile`` is the made-up sign of a toxic text."""
    texts = [some_text(i, 40) + (" vile vile" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    docs = table(spark, texts).select("doc_id", "text", F.col("doc_id").alias("id"))
    labels = spark.range(300).select("id", (F.col("id") % 4 == 0).alias("toxic"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, learn(docs.select("id", "text"), labels)).collect()}
    assert min(scores[i] for i in range(300, 400) if i % 4 == 0) > max(scores[i] for i in range(300, 402) if i % 4)


def test_rare_toxic_words_count_in_all_labelled_rows(spark):
    """``foul`` is the made-up sign of a few toxic texts; both classes are equally large."""
    texts = [some_text(i, 20) + (" vile" if i % 2 else "") + (" foul" if i % 50 == 1 else "") for i in range(600)]
    docs = table(spark, texts).select(F.col("doc_id").alias("id"), "text")
    model = learn(docs, spark.range(600).select("id", (F.col("id") % 2 == 1).alias("toxic")), most_rows=40)
    ratio = model.mean_ratios(pa.array(["foul", "vile", "plain"]))[:, 0]
    assert ratio[0] > 0 and ratio[1] > 0 and ratio[2] == 0


def test_a_very_long_benchmark_item_is_kept_once(spark):
    words = some_text(77, 20_000)
    items = spark.createDataFrame([(1, words), (2, None)], "item_id long, text string")
    told = decontaminate.item_words(items.select(F.col("item_id").alias("item"), "text"), 3).collect()
    assert sorted((r.item, len(r.words), len(r.seeds)) for r in told) == [(1, 20_000, 19_998), (2, 0, 0)]
    part = " ".join(words.split()[500:560])
    found = decontaminate.find_leaks(table(spark, [part, some_text(78)]), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 1)]
