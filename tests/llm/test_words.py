"""Collocations, the importance draw and licence finds against plain Python on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from sensorlake.llm import collocations, licenses, resample

from .texts import SCHEMA, odd_documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lowered(text):
    return (text or "").encode().lower().decode()


def phrase_rows(texts, most_words, min_count, top):
    """What ``collocations`` returns, by counting every phrase of ``(lang, text)`` pairs."""
    counts, totals = Counter(), Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < min_count:
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang, *words] = score, a, counts[lang, *words[:k]], counts[lang, *words[k:]]
    inside = {
        (lang, *words[i : i + n])
        for (lang, *words), (_, a, _, _) in found.items()
        for n in range(2, len(words))
        for i in range(len(words) - n + 1)
        if 100 * a >= 50 * found[lang, *words[i : i + n]][1]
    }
    rows = []
    for lang in totals:
        own = [(-score, -a, " ".join(key[1:]).encode(), left, right) for key, (score, a, left, right) in found.items() if key[0] == lang and key not in inside]
        rows += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(own)[:top], 1)]
    return sorted(rows)


def wordy_texts(seed):
    rng = random.Random(seed)
    words = ["Sun", "sea", "über", "a\x00b", "x-y", "of", "the", "É", "é", "😀"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", " ! "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(1, 400))) for _ in range(40)]
    return [(rng.choice(["en", "de", None, "und", ""]), text) for text in [*texts, *texts[:9], None, "", " .,\n", "sea", "of the " * 3000]]


@pytest.mark.parametrize("most_words,min_count,top", [(3, 10, 2000), (4, 3, 7), (2, 1, 50)])
def test_collocations_equal_plain_counts(spark, monkeypatch, most_words, min_count, top):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(collocations, "TEXT_AT_ONCE", 1000)
    texts = wordy_texts(most_words)
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in texts], "lang string, text string, n int").repartition(5)
    got = collocations.collocations(docs, "lang", "text", most_words, min_count, top=top)
    assert sorted(map(tuple, got.collect())) == phrase_rows(texts, most_words, min_count, top)


def test_chunks_hold_every_run_of_words_once():
    text = wordy_texts(3)[-1][1] + "; one two three"
    runs = Counter()
    for chunk, words in collocations.parse(text, 2):
        flat = [word for piece in chunk.replace(b"\r", b" ").split(b"\n") for word in [*piece.split(b" "), None]]
        starts = [i for i, word in enumerate(flat) if word is not None][:words]
        runs.update(tuple(flat[i : i + 3]) for i in starts if None not in flat[i : i + 3] and len(flat[i : i + 3]) == 3)
    pieces = [piece.split() for piece in text.encode().split(b";")]
    assert runs == Counter(tuple(piece[i : i + 3]) for piece in pieces for i in range(len(piece) - 2))


def draw_rows(docs, target, share, min_words, seed=7, buckets=10_000):
    """What ``importance_ranks`` returns for ``(id, text)`` pairs."""

    def features(text):
        words = WORD.findall(lowered(text))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in (1, 2) for i in range(len(words) - n + 1)]

    found = [(key, *features(text)) for key, text in docs]
    source, wanted = Counter(b for _, _, some in found for b in some), Counter(b for text in target for b in features(text)[1])
    s, t = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for key, n_words, some in found:
        weight = sum(gain[b] for b in some) // len(some) if some else 0
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append([key, n_words, len(some), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long = sorted((row for row in rows if row[1] >= min_words), key=lambda row: (-row[4], row[0] is not None, row[0] or 0, row[2]))
    for rank, row in enumerate(long[: share * len(long) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("share,min_words", [(25, 20), (100, 0), (7, 5)])
def test_importance_ranks_equal_plain_ranks(spark, share, min_words):
    docs, target = odd_documents(), ["river stone7 light", None, "", "again and again", "ÉTÉ été"]
    wanted = spark.createDataFrame([(text, 1) for text in target], "question string, id int")
    got = resample.importance_ranks(spark.createDataFrame(docs, SCHEMA), "doc_id", "text", wanted, "question", share, min_words)
    assert sorted(map(tuple, got.collect()), key=str) == draw_rows([row[:2] for row in docs], target, share, min_words)


def test_resampled_keeps_whole_rows_of_drawn_documents(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    ranks = resample.importance_ranks(docs, "doc_id", "text", docs.where("doc_id = 5"), "text", 50, 5)
    kept = resample.resampled(docs, "doc_id", ranks)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in ranks.where("rank IS NOT NULL").collect()} - {None}


#: Made-up sentences and the places of their licence statements in words.
STATEMENTS = {
    "Released under the MIT License": [(3, 5, "mit")],
    "Apache License, Version 2.0 applies": [(0, 5, "apache-2.0")],
    "GNU GPL v3 or later; or the BSD 3-Clause": [(0, 5, "gpl-3.0"), (7, 10, "bsd-3-clause")],
    "SPDX-License-Identifier: MPL-2.0": [(0, 6, "mpl-2.0")],
    "GNU Lesser General Public License version 2.1": [(0, 8, "lgpl-2.1")],
    "Creative Commons Attribution-ShareAlike 4.0 International": [(0, 7, "cc-by-sa-4.0")],
    "a permission to rest, common sense and a mit of sand": [],
    "": [],
}


@pytest.mark.parametrize("text", STATEMENTS)
def test_strongest_license_rule_wins(spark, text):
    row = licenses.find_licenses(spark.createDataFrame([(1, text)], "id int, words string"), "id", "words").first()
    assert [tuple(x) for x in row.statements] == STATEMENTS[text]


def test_base_phrases_equal_plain_search(spark):
    rng = random.Random(4)
    parts = ["MIT", "mit", "License", "license-", "APACHE", "general", "Public", "İ", "K", "\n", "é", "licensé"]
    texts = [None, "", *(" ".join(rng.choice(parts) for _ in range(rng.randrange(400))) for _ in range(60)), "mit license " * 5000]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "id int, text string, found string")
    for row in licenses.find_licenses(docs, "id", "text").collect():
        words = WORD.findall(lowered(texts[row.id]))
        expected = sorted(
            (i, i + len(phrase.split()), label)
            for phrase, label in licenses.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        )
        assert (row.n_words, [tuple(x) for x in row.phrases]) == (len(words), expected)


@pytest.mark.parametrize("job", ["phrases", "ranks", "licenses"])
def test_empty_tables_give_empty_results(spark, job):
    docs = spark.createDataFrame([], SCHEMA)
    got = {
        "phrases": lambda: collocations.collocations(docs, "key", "text"),
        "ranks": lambda: resample.importance_ranks(docs, "doc_id", "text", docs, "text"),
        "licenses": lambda: licenses.find_licenses(docs, "doc_id", "text"),
    }[job]()
    assert got.collect() == []
