"""Corpus jobs against brute force on small made-up rows, odd ones included."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages, keep_good_documents, keep_one_of_each, mix_by_weight
from feedhouse.llm import repeated_passages
from feedhouse.llm.line_quality import clean_lines
from feedhouse.llm.linking import linked_groups
from feedhouse.llm.near_duplicates import near_duplicates
from feedhouse.llm.packing import pack_documents
from feedhouse.llm.page_text import extract_main_text, page_lines, shared_lines
from feedhouse.llm.repeated_passages import remove_repeats
from feedhouse.llm.sharding import shard_documents, shuffled_number
from feedhouse.llm.source_mix import mix_sources, mixed_documents, words_taken
from feedhouse.llm.token_counts import count_tokens
from feedhouse.llm.url_rules import judge_urls
from feedhouse.llm.vector_duplicates import near_duplicate_vectors

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: prose, copies with edits, shared passages, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n)) + "."
    made = [prose(rng.randint(5, 150)) for _ in range(60)]
    passage = prose(60)
    for _ in range(25):
        base = rng.choice(made).split(" ")
        base[rng.randrange(len(base))] = "EDIT"
        made += [" ".join(base), prose(30) + "\n" + passage + "\n" + prose(20)]
    odd = [None, "", " ", "\x00", "one", "a  b ", " lead", "x▁y", "<s> </s> <|endoftext|>", "é" * 3000, "go " * 900, "\n\n\t", "日本語" * 50]
    return made + odd + made[:10]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", [None, "b", "a", "B"][i % 4], None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_shards_hold_every_row_once(spark, documents, empty, texts):
    rows = shard_documents(documents, 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert shard_documents(empty, 7).count() == 0
    for n in (1, 2, 3, 50, 997):
        numbers = spark.range(n).select(shuffled_number(F.col("id"), n).alias("p")).collect()
        assert sorted(r.p for r in numbers) == list(range(n))


def test_quality_measures(documents, empty):
    for r in clean_lines(documents).collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r.base_failed and r.kept)
    assert clean_lines(empty).count() == 0


def test_prose_of_all_scripts_is_kept(spark):
    # Made-up words; only the script and its sentence marks matter.
    def prose(letters, mark, gap=" "):
        rng = random.Random(letters)
        return gap.join("".join(rng.choices(letters, k=5)) for _ in range(60)) + mark
    clean = [prose("कखगघचछजझ", "।"), prose("কখগঘচছজঝ", "।"), prose("ابپتٹثج", "۔"), prose("ابتثجحخ", "؟"), prose("աբգդեզէ", "։"),
             prose("አበገደሀወዘ", "።"), prose("กขคงจฉชซ", ""), prose("ཀཁགངཅཆཇ", "།"), prose("abcdefg", ".") + "\nNo!\nR&D"]
    menu = prose("abcdefg", "") + " ไทย"
    rows = clean_lines(spark.createDataFrame(list(enumerate([*clean, menu])), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.kept, r.lost_chars) for r in rows} == {
        **{i: (True, 0) for i in range(len(clean))}, len(clean): (False, len(menu))}


def _groups(n, links):
    group = list(range(n))
    for a, b in links:
        if group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def test_linked_groups(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(300, 360)]
    found = {r.node: r.group for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert [found.get(i, i) for i in range(361)] == _groups(361, links)


def test_near_duplicates(documents, empty, texts):
    def shingles(text):
        words = [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]
        return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    sets = [shingles(t) for t in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _groups(len(sets), links)
    for r in near_duplicates(documents, 2).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)
    assert near_duplicates(empty).count() == 0


def test_repeats_are_removed(documents, empty, texts):
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = set()
        for p in range(len(raw) - 49):
            if seen.setdefault(raw[p:p + 50], i) < i:
                gone.update(range(p, p + 50))
        expected[i] = bytes(b for p, b in enumerate(raw) if p not in gone)
    for most_texts in (10_000, 5, 0):
        for r in remove_repeats(documents, most_texts=most_texts).collect():
            assert bytes(r.kept_bytes) == expected[r.doc_id]
    for r in remove_repeats(documents, whole_characters=True).collect():
        bytes(r.kept_bytes).decode()
    assert remove_repeats(empty).count() == 0


def test_repeats_are_found_across_blocks(monkeypatch):
    rng = random.Random(6)
    phrases = {gram: bytes(rng.choices(letters, k=40)) for gram, letters in enumerate((b"abcdefgh", b"ijklmnop", b"qrstuvwx"))}
    rows = sorted((gram, doc, doc, 0, rng.randbytes(2) + phrase[rng.randrange(20):] + rng.choice([b"", b"x", b"yz"]))
                  for gram, phrase in phrases.items() for doc in rng.sample(range(99), k=40))
    names = ["gram", "doc_id", "version", "start", "cut"]
    batch = pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in list(zip(*rows))[:4]), pa.array([r[4] for r in rows], pa.binary())], names)
    covered = []
    for block in (10_000, 7):
        monkeypatch.setattr(repeated_passages, "BLOCK_ROWS", block)
        found = set()
        for part in repeated_passages._spans(12)(batch.slice(i, 5) for i in range(0, len(batch), 5)):
            for doc, _, begin, end in zip(*(c.to_pylist() for c in part.columns)):
                found.update((doc, at) for at in range(begin, end))
        covered.append(found)
    assert covered[0] == covered[1] and covered[0]


CLASHING = ["kept", "removed", "_slot", "_row", "clean_text", "document", "number", "version", "n_words"]


@pytest.mark.parametrize("stage", [keep_good_documents, keep_one_of_each, cut_repeated_passages, mix_by_weight])
def test_stages_keep_columns_of_any_name(spark, documents, stage):
    named = documents.withColumns({name: F.concat(F.lit(f"{name} of "), "doc_id") for name in CLASHING})
    found = stage(spark, named, "")
    rows = found.collect()
    assert found.columns == named.columns and rows and all(r[name] == f"{name} of {r.doc_id}" for r in rows for name in CLASHING)
    plain = [(r.doc_id, r.text) for r in stage(spark, documents, "").collect()]
    assert sorted(plain, key=str) == sorted(((r.doc_id, r.text) for r in rows), key=str)
    assert stage(spark, named.limit(0), "").count() == 0


def test_pipeline_applies_line_rules_once(spark, documents):
    plan = keep_good_documents(spark, documents, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cookie policy") == 1


def test_pipeline_cuts_passages_of_short_words(spark):
    passage = " ".join(random.Random(4).choices("abcdefgh", k=51))
    rows = [(i, f"{i}{passage}{i}", "en", "a", None, "x") for i in range(2)]
    left = cut_repeated_passages(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert {r.doc_id: r.text for r in left} == {0: f"0{passage}0", 1: "11"}


def test_token_counts(documents, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in count_tokens(documents, path).collect():
        assert r.n_tokens == len(model.encode(texts[r.doc_id] or "")), texts[r.doc_id]


def test_packing_keeps_every_token(documents, empty, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = tokenizers.Tokenizer.from_file(path)
    pieces = pack_documents(documents, path, 256).collect()
    for doc, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = b"".join(bytes(p.ids) for p in own)
        expected = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert ids == b"".join(i.to_bytes(4, "little") for i in expected)
    for window in {p.window for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.window == window), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
    assert pack_documents(empty, path).count() == 0


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("b.net", "/en/", "allow"), ("b.net", "/en/x", "block"), ("org", "/fr/", "allow")]
    urls = [None, "", "no scheme", "http://a.net", "http://a.net/", "HTTP://x.B.net/en/1?q", "http://b.net/en/xy", "http://bb.net/en/",
            "http://net/", "s://org/fr/#", "s://c.org/de/", "http://internet/", "http://a.net:80/", "http://b.net/en/xy"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                      spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: r.rule for r in rows} == dict(enumerate([
        None, None, None, None, "net/", "b.net/en/", "b.net/en/x", "net/", "net/", "org/fr/", None, None, None, "b.net/en/x"]))


def test_vectors(spark):
    up, near, side = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0]
    data = [(5, up, 1), (3, near, 1), (4, up, 1), (6, up, 2), (7, side, 1), (8, None, 1), (9, [0.0] * 3, 1), (10, up, None),
            (11, [float("nan"), 0.0, 0.0], 1), (12, [None, 1.0, 0.0], 1)]
    rows = near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")).collect()
    found = {r.vec_id: (r.n_links, r.component_id) for r in rows}
    assert found == {i: (0, i) for i, *_ in data} | {3: (2, 3), 4: (2, 3), 5: (2, 3)}


def test_vectors_of_a_dense_label_are_all_linked(spark):
    rng = np.random.default_rng(3)
    spread = rng.standard_normal((3000, 64)) * 0.22 / 8
    spread[1500:1600] = spread[:100] + rng.standard_normal((100, 64)) * 0.19 / 8
    x = spread + np.eye(64)[0]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    similarity = 0.98
    linked = unit @ unit.T >= similarity
    np.fill_diagonal(linked, False)
    expected = _groups(len(x), np.argwhere(np.triu(linked)).tolist())
    vectors = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label int")
    for cell_rows in (400, 8192):
        rows = near_duplicate_vectors(vectors, similarity, cell_rows=cell_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == {
            i: (n, expected[i]) for i, n in enumerate(linked.sum(axis=1).tolist())}


def test_mix_reaches_targets(documents, empty, texts):
    rows = words_taken(*mix_sources(documents, (3, 1, 2), 1.5, 2.0, block_words=50)).collect()
    assert len(rows) == len(texts) and all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 1
    mixed = mixed_documents(documents, (3, 1, 2), 1.5, 2.0, block_words=50)
    assert mixed.columns == documents.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert words_taken(*mix_sources(empty)).count() == 0


def test_page_text(spark):
    page = "<nav>Menu</nav><div>Top line</div><p>Story {} &amp; more<br>text</p><div>Bottom line</div><div class='comments'>Hi</div>"
    marked = "<header>Site</header><article><h1>T</h1><p>A  b<p>Same</article><footer>f</footer>"
    data = [(1, "http://a/1", page.format(1)), (2, "http://a/2", page.format(2)), (3, "http://a/3", marked),
            (4, "http://b/", None), (5, None, ""), (6, "http://c/1", marked), (7, "http://c/2", marked)]
    rows = extract_main_text(spark.createDataFrame(data, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {
        1: "Story 1 & more text", 2: "Story 2 & more text", 3: "T\nA b\nSame", 4: "", 5: "", 6: "T\nA b\nSame", 7: "T\nA b\nSame"}


def test_copies_of_a_page_keep_their_text(spark):
    story = lambda k: [f"Story {k} has a line {i}" for i in range(6)]
    page = lambda lines: "".join(f"<div>{x}</div>" for x in ["Top", *lines, "Bottom"])
    marked = lambda lines: "<article>" + "".join(f"<p>{x}</p>" for x in [*lines, "Tell a friend"]) + "</article>"
    texts = [story(0), [*story(0)[:5], "Printed"], *(story(k) for k in range(1, 5))]
    data = [(i, f"http://a/{i}", page(x)) for i, x in enumerate(texts)] + [(i + 10, f"http://b/{i}", marked(x)) for i, x in enumerate(texts)]
    rows = extract_main_text(spark.createDataFrame(data, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i + k: "\n".join(x) for i, x in enumerate(texts) for k in (0, 10)}


def test_class_names_do_not_hide_articles():
    story = "<article class='{}'><p>Story</p></article>"
    for page in (story.format("post tag-search"), story.format("category-social"), story.format("search"),
                 f"<div class='sidebar'>Menu{story.format('')}</div>", "<div class='search'><main>Story</main></div>",
                 "<div class='content has-sidebar'>Story</div><div class='site-footer'>Foot</div>",
                 story.format("") + "<ol class='comment-list'><li><article>Hi</article></li></ol>"):
        assert [text for text, kind in page_lines(page) if kind != "furniture"] == ["Story"], page


def test_shared_lines_are_longest():
    rng = random.Random(2)
    for _ in range(200):
        one, two = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        best = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
        for i, x in enumerate(one):
            for j, y in enumerate(two):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = shared_lines(one, two)
        rest = iter(two)
        assert len(shared) == best[-1][-1] and all(one[i] in rest for i in sorted(shared))
