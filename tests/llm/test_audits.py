"""Language, filter and source audits against brute force, over rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from feedhouse.llm.filter_audit import audit_filters
from feedhouse.llm.language import learn_languages, predict_languages
from feedhouse.llm.source_divergence import source_divergence
from feedhouse.llm.steps import pieces

COLUMNS = "doc_id long, text string, lang string, source string, part string, failed int, rank int, lang_pred int"
WORD, TERM = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " ", "\x00", "12 34", "É é", "a" * 70_000, "go On " * 50_000, "\n\t", "日本語 " * 50, "x\x0by\x0cz", "50% | off", "ÀÀ A"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeBÉßñ", k=rng.randint(1, 3))) for _ in range(300)]
    texts = [" ".join(rng.choices(words[: rng.choice([60, 300])], k=rng.randint(5, 320))) for _ in range(160)]
    texts += [t + rng.choice(["", " #", " |"]) for t in texts[:50]] + texts[:20] + ODD + ODD
    rng.shuffle(texts)
    return [(i, t, rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "b", "é", "Z", None]), "x", 1, 2, 3)
            for i, t in enumerate(texts)] + [(9000, "alone", "xx", "a", None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


def test_pieces_join_to_the_text_and_cut_no_word():
    text = b"one two  three " * 40 + b"end"
    cut = list(pieces(text, 50))
    assert b"".join(cut) == text and len(cut) > 5
    assert [w for p in cut for w in p.split()] == text.split()


def test_filter_audit_equals_applying_filters_in_turn(spark, documents, rows):
    labels = [(i, *random.Random(i).choices([0, 1, None], k=2)) for i in range(0, 300, 2)]
    first, failing, part = {}, {}, {}
    for i, text, _, source, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        first.setdefault(text, i)
        part[i] = source or ""
        failing[i] = {f for f, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text), "E": first[text] < i}.items() if fails}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    expected, shapley = {}, Counter()
    for source in set(part.values()):
        for order in permutations("ABCDE"):
            left = {i for i in part if part[i] == source}
            everyone, gone = set(left), set()
            for step, f in enumerate(order, 1):
                lost = {i for i in left if f in failing[i]}
                redundant = {i for i in gone if f in failing[i]}
                left, gone = left - lost, gone | lost
                shapley[source, f] += len(lost)
                expected[source, "".join(order), step] = [len(left), len(lost), len(redundant), sum(failing[i] == {f} for i in everyone),
                                                          len(lost & good), len(lost & toxic)]
    found = audit_filters(documents, spark.createDataFrame(labels + labels[:9], "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(expected)
    for part, order, step, *counts in found:
        assert counts == [*expected[part, order, step], shapley[part, order[step - 1]]]


def test_filter_audit_of_repeated_rows(spark):
    rows = [(1, "same", "a"), (1, "same", "a"), (None, "same", "a"), (None, "other", "b")]
    found = audit_filters(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                          spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    copies = {r.part: r.removed for r in found.filter("filter_order = 'EABCD' and step = 1").collect()}
    assert copies == {"a": 2, "b": 0}


@pytest.mark.parametrize("least, top", [(1, 50), (12, 3), (10_000, 50)])
def test_divergence_equals_brute_force(documents, rows, least, top):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    expected = []
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= least]
        use = {s: c for (g, s), c in counts.items() if g == lang}
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        usual, share = shares(sum(use.values(), Counter())), {s: shares(c) for s, c in use.items()}
        for s in use:
            pairs = [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in use if o != s]
            over = [(share[s][t] - usual[t], t) for t in kept if use[s][t] and share[s][t] > usual[t]]
            for part, items, most in (("pair", pairs, None), ("term", over, top)):
                ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                expected += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)]
    assert sorted(map(tuple, source_divergence(documents, least, top).collect())) == sorted(expected)


def test_languages_of_held_out_texts(spark):
    """The languages are made up: each has syllables of its own, and some that all share."""
    rng = random.Random(1)
    syllables = {"aa": "ka to mi ru en", "bb": "sch ung ße ein en", "cc": "ção lh ão que en"}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(n))
    made = [(i, text(lang, rng.choice([2, 20, 400])), lang, "x") for i, lang in enumerate(list(syllables) * 80)]
    odd = [(1000 + i, t, rng.choice([None, "aa"]), "x") for i, t in enumerate([None, "", "12 %", "日本", "ka" * 90_000])]
    documents = spark.createDataFrame(made + odd, "doc_id long, text string, lang string, score string")
    network = learn_languages(documents.filter("doc_id % 4 <> 2"))
    found = {r.doc_id: r for r in predict_languages(documents, network).collect()}
    held_out = [r for r in made if r[0] % 4 == 2]
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found.values()) and found[1004].lang_pred == "aa"
    assert [(found[i].lang_pred, found[i].score) for i in (1000, 1001, 1002)] == [("und", 0)] * 3


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert audit_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert source_divergence(none).count() == 0
    assert learn_languages(none) is None and predict_languages(none, None).count() == 0
    assert {r.lang_pred for r in predict_languages(documents, None).select("lang_pred").distinct().collect()} == {"und"}
