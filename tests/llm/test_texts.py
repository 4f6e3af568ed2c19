"""Token encoding, benchmark leaks, language identification and main texts of pages."""

import os
import random
import struct

import numpy as np
import pytest

import corpus_pipeline
from sensorlake.llm import bpe, decontaminate, jobs, langid, maintext

from .texts import SCHEMA, odd_documents, sentence


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_tokenizer_on_whole_texts(spark, name):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(file)
    odd = ["it's <|endoftext|> x<|startoftext|>y", "́ é ́", "a b \t c\r\n\r\nd  ", "x" * 3000, "  two  blanks ", "\n\n"]
    rows = [*odd_documents(), *((100 + i, text, 0, None, None) for i, text in enumerate(odd))]
    found = bpe.encode_texts(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", file).collect()
    expected = []
    for row in rows:
        ids = plain.encode(row[1] or "", add_special_tokens=False).ids
        expected.append((row[0], struct.pack(f"<{len(ids)}I", *ids), plain.decode(ids, skip_special_tokens=False)))
    order = lambda x: (x[0] is None, x[0], x[1])
    assert sorted(((r.doc_id, bytes(r.token_ids), r.decoded) for r in found), key=order) == sorted(expected, key=order)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_does_not_depend_on_earlier_texts(name):
    """Random texts with every mix of white space, all through one encoder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        encoder = bpe.ChunkEncoder(file.read())
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a", "the", "7", ".", "'s", " ", " ", "  ", "\n", "\t", "\r", "\u00a0", "\u3000"], k=rng.randrange(40))) for _ in range(6000)]
    for text in texts:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text]) == [(struct.pack(f"<{len(ids)}I", *ids), encoder.tokenizer.decode(ids, skip_special_tokens=False))], repr(text)


ITEMS = [
    (1, "A train leaves Lisbon at 9 and covers 120 km in 2 hours; how fast does the train from Lisbon go on average over 120 km?"),
    (2, "the quiet engineer carried seven boxes of copper wire across the old bridge before the storm reached the harbour wall"),
    (3, "too short"),
    (4, None),
    (5, ""),
]


def test_leaks(spark):
    rng = random.Random(1)
    around = sentence(rng, 60)
    texts = {
        1: f"{around} {ITEMS[0][1]} {around}",
        2: f"{around} " + ITEMS[0][1].replace("Lisbon", "Porto").replace("120", "300").replace("9", "7") + f" {around}",  # asked anew
        3: f"{around} " + ITEMS[0][1].replace("Lisbon", "Porto", 1).replace("120", "300", 1),  # slots filled inconsistently
        4: f"{around}\n{ITEMS[1][1]}",
        5: around,
        6: "too short",
        7: None,
        8: " ".join(ITEMS[1][1].split()[:10]),
    }
    rows = [(i, text, 0, None, None) for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, 1, None, None)], SCHEMA)
    items = spark.createDataFrame([*ITEMS, (9, ITEMS[1][1])], "item_id long, text string")
    args = "doc_id", "text", items, "item_id", "text"
    assert {(r.id, r.item) for r in decontaminate.find_leaks(docs, *args).collect()} == {(1, 1), (2, 1), (4, 2), (6, 3)}
    kept = decontaminate.remove_leaked(docs, *args)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "5", "7", "8", "None"]
    assert decontaminate.find_leaks(docs, "doc_id", "text", items.limit(0), "item_id", "text").collect() == []


def test_leaks_with_names_of_other_lengths(spark):
    item = "Ana Souza packs seven pencils for each pupil of the small village school before Ana Souza walks home"
    capitals = "WHICH RIVER RUNS THROUGH THE OLD TOWN OF THE NORTH"
    texts = {
        1: item.replace("Ana Souza", "Tom"),
        2: "Some Question " + item.replace("Ana Souza", "Tom"),  # capitalised words before the name at the item's start
        3: item.replace("Ana Souza", "Tom", 1).replace("Ana Souza", "Eve"),
        4: f"Question {capitals} Answer",
        5: "WHICH ROAD LEADS OUT OF A NEW CITY IN THE SOUTH",
        6: f"Some Question {item}",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, capitals)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert {(r.id, r.item) for r in found} == {(1, 1), (2, 1), (4, 2), (6, 1)}


def test_language_held_out_accuracy(spark, sf_dir):
    docs = jobs.read_table(spark, sf_dir, "documents")
    profiles = langid.fit_profiles(docs.where("doc_id % 2 = 0"), "text", "lang")
    held_out = docs.where("doc_id % 2 = 1").selectExpr("lang AS label", "text", "CAST(NULL AS string) AS declared", "'h' AS host", "'s' AS suffix")
    right = [r.lang == r.label for r in langid.identify(held_out, profiles).collect()]
    assert np.mean(right) > 0.97


def test_copies_do_not_change_profiles(spark):
    rng = random.Random(4)
    texts = [(sentence(rng, 20), lang) for lang in ("en", "fr") for _ in range(5)]
    once, copied = (spark.createDataFrame(rows, "text string, lang string") for rows in (texts, texts + texts[-1:] * 3000))
    for wanted in (5, 0.001):
        expected, found = (langid.fit_profiles(docs, "text", "lang", wanted) for docs in (once, copied))
        assert list(expected) == list(found) == ["en", "fr"]
        assert all(np.array_equal(expected[lang], found[lang]) for lang in expected)


def test_declared_language_and_host_decide_where_the_text_does_not(spark):
    rng = np.random.default_rng(0)
    profiles = {"aa": np.log(rng.dirichlet(np.ones(langid.BUCKETS))), "bb": np.log(rng.dirichlet(np.ones(langid.BUCKETS)))}
    profiles["bb"] = profiles["aa"].copy()
    profiles["bb"][langid.letter_triples("clear")] += 3
    rows = [("clear clear clear", "b", "host-b", "x")] * 30 + [("other words", "a", "host-a", "x")] * 30
    rows += [("x", "b", "host-b", "x"), (None, "b", "host-b", "x"), ("12 !?", None, None, None)]
    texts = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "n int, text string, declared string, host string, suffix string")
    found = {r.n: r for r in langid.identify(texts, profiles).collect()}
    assert found[0].lang == "bb" and found[60].lang == "bb" and found[60].confidence > 0.9
    assert found[61].lang is None and found[61].confidence == 0 and found[62].lang is None
    assert langid.identify(texts, {}).where("lang IS NULL").count() == len(rows)
    assert langid.identify(texts.limit(0), profiles).collect() == []


def test_filter_keeps_readable_documents(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 30), ["en", "fr"][i % 2], "s", "c") for i in range(20)] + [(20, "1234 --- 99", "en", "s", "c"), (21, None, None, None, None)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, id string")
    kept = langid.keep_identified(docs, "doc_id", "text", "lang", "source")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()}.isdisjoint({20, 21})


PAGE = """<!DOCTYPE html><html lang=en><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<nav><ul><li><a href=/a>Menu</a><li><a href=/b>More</a></ul></nav><div class="cookie-notice"><p>We use cookies to improve this page for you.</p></div>
<article><h1>Bread &amp; butter</h1><p>First <b>para&shy;graph</b>
   with&nbsp;white   space.<p>Second&#33;<aside>Read also: <a href=/c>this</a></aside><script>var x = "<p>no</p>";</script><p>Last.</article>
<section id=comments><p>I do not agree with any of this, and here is a long explanation of why.</p></section><form><label>Mail</label></form>
<footer>&copy; us</footer>"""


def test_main_text(spark):
    expected = "Bread & butter\nFirst para­graph with white space.\nSecond!\nLast."
    rows = [(1, PAGE, "x"), (2, None, None), (3, "", None), (4, "<", "x"), (1, PAGE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = maintext.extract_main_text(pages, "html", "text")
    assert found.columns == ["page_id", "text"]
    assert sorted(tuple(r) for r in found.collect()) == [(1, expected), (1, expected), (2, ""), (3, ""), (4, "")]


ARTICLE = "<h1>River levels</h1><p>The river rose again last night.</p><p>It will fall by noon.</p>"
AROUND = (
    '<nav><a href="/">Home</a> <a href="/n">News</a></nav>', '<div class="ad">Buy lamps</div>',
    '<section id="comments"><article class="comment"><p>I saw it from my window, and it was higher than in all the years before.</p></article></section>',
    "<footer>All rights</footer>",
)


@pytest.mark.parametrize(
    "layout",
    [
        "<article>{}</article>",
        '<div class="page with-sidebar has-header"><article>{}</article></div>',
        '<div class="header-wrapper"><main>{}</main></div>',
        '<article><header class="entry-header">{}</header></article>',
        '<div class="post"><header class="entry-header">{}</header></div>',
        '<div class="ad-free no-comments">{}</div>',
        "<article><svg/>{}</article>",
        '<article><svg viewBox="0"><path/></svg>{}</article>',
        "<div>{}</div>",
    ],
)
def test_article_survives_common_layouts(layout):
    """Made-up pages: what holds the article has names that also occur around articles."""
    menu, advert, comments, footer = AROUND
    body = menu + advert + layout.format(ARTICLE) + comments + footer
    for page in (body, f'<form id="form1">{body}</form>'):
        assert maintext.main_text(f"<html><body>{page}</body></html>") == "River levels\nThe river rose again last night.\nIt will fall by noon."


def test_minimum_cut_equals_all_labellings():
    rng = random.Random(6)
    for _ in range(60):
        n = rng.randrange(1, 8)
        scores = [rng.randrange(-9, 10) for _ in range(n)]
        edges = [(a, b, rng.randrange(1, 6)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(kept, scores=scores, edges=edges):
            wrong = sum(abs(s) for s, k in zip(scores, kept, strict=True) if (s > 0) != k and s)
            return wrong + sum(w for a, b, w in edges if kept[a] != kept[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(maintext.minimum_cut([float(s) for s in scores], edges)) == best


def test_pipeline_keeps_columns_and_one_of_each(spark, sf_dir):
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_dir)
        assert after.columns == docs.columns, name
        ids = {r.doc_id for r in after.select("doc_id").collect()}
        assert 0.8 * docs.count() < len(ids) <= docs.count()
    assert corpus_pipeline.run(spark, sf_dir).where("decoded IS NULL").count() == 0
