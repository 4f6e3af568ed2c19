"""Repeated lines, passages and byte strings against brute force over all windows."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sensorlake.llm import jobs, linededup, passages, rolling, suffixes

from .texts import SCHEMA, odd_documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(4).cache()


def distinct_documents():
    """Rows equal in id and text are one document."""
    return list({(row[0], row[1]): None for row in odd_documents()})


def without_repeats(sequences, window):
    """For each sequence which elements windows that also start elsewhere cover."""
    counts = Counter(tuple(s[i : i + window]) for s in sequences for i in range(len(s) - window + 1))
    masks = []
    for s in sequences:
        gone = np.zeros(len(s), dtype=bool)
        for i in range(len(s) - window + 1):
            if counts[tuple(s[i : i + window])] > 1:
                gone[i : i + window] = True
        masks.append(gone)
    return masks


def test_passages_equal_brute_force(docs):
    keys = distinct_documents()
    words = [(text or "").encode().split() for _, text in keys]
    expected = {}
    for key, own, gone in zip(keys, words, without_repeats(words, 7), strict=True):
        expected[key[0], len(own), int(gone.sum()), b" ".join(w for w, g in zip(own, gone, strict=True) if not g).decode()] = 1
    rows = passages.remove_repeated_passages(docs, "doc_id", "text", window=7).collect()
    assert len(rows) == len(odd_documents())
    assert {tuple(row) for row in rows} == set(expected)


def test_strings_equal_brute_force(docs):
    keys = distinct_documents()
    data = [(text or "").encode() for _, text in keys]
    expected = set()
    for key, own, gone in zip(keys, data, without_repeats(data, 90), strict=True):
        spans = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        expected.add((key[0], len(own), int(gone.sum()), spans, bytes(b for b, g in zip(own, gone, strict=True) if not g)))
    rows = suffixes.remove_repeated_strings(docs, "doc_id", "text", length=90).collect()
    assert len(rows) == len(odd_documents())
    assert {(*row[:4], bytes(row.kept)) for row in rows} == expected


def test_strings_of_documents_go_from_400_bytes_on(spark, scratch):
    """Made-up texts: a passage of 60 words but 399 bytes stays in both documents that hold it, one of 400 bytes goes."""
    words = [hashlib.md5(str(i).encode()).hexdigest() for i in range(400)]
    long, short = (" ".join(w[:6] for w in words[at : at + 60])[:size] for at, size in ((0, 400), (60, 399)))
    assert len(short.split()) > 50
    own = [" ".join(words[at : at + 20]) for at in range(120, 400, 20)]
    texts = [own[0] + "<" + long + ">" + own[1], own[2] + "(" + long + ")" + own[3], own[4] + "<" + short + ">" + own[5], own[6] + "(" + short + ")", own[7], None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    data = [(text or "").encode() for text in texts]
    expected = {}
    for i, (text, gone) in enumerate(zip(data, without_repeats(data, 400), strict=True)):
        spans = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        expected[i] = (len(text), int(gone.sum()), spans, hashlib.sha256(bytes(b for b, g in zip(text, gone, strict=True) if not g)).hexdigest())
    assert [x[1] for x in expected.values()] == [400, 400, 0, 0, 0, 0]
    assert {row[0]: tuple(row[1:]) for row in jobs.deduplicated_strings(spark, scratch).collect()} == expected


def test_matching_statistics_of_repetitive_text():
    text = b"abracadabra" * 5 + b"x" + b"abracadabra" * 3
    found = suffixes.matching_statistics(np.frombuffer(text, dtype=np.uint8)).tolist()

    def longest(i):
        return max(next(n for n in range(len(text) + 1) if text[i : i + n + 1] != text[j : j + n + 1] or j + n >= len(text) or i + n >= len(text))
                   for j in range(len(text)) if j != i)

    assert found == [longest(i) for i in range(len(text))]


def test_line_runs_equal_brute_force(docs):
    run, first, gone = 3, {}, defaultdict(set)
    keys = sorted(distinct_documents(), key=lambda x: (x[0] is not None, x[0]))
    for key in keys:
        lines = (key[1] or "").split("\n")
        solid = [i for i, line in enumerate(lines) if line.strip()]
        for at in range(len(solid) - run + 1):
            place = first.setdefault(tuple(lines[i] for i in solid[at : at + run]), (key, at))
            if place[0] != key or at >= place[1] + run:
                gone[key].update(range(solid[at], solid[at + run - 1] + 1))
    expected = {}
    for key in keys:
        kept = [line for i, line in enumerate((key[1] or "").split("\n")) if i not in gone[key]]
        expected[key] = None if key[1] is None else "\n".join(kept)
    result = linededup.remove_repeated_runs(docs, "doc_id", "text", run)
    assert result.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in result.collect()) == Counter((r[0], expected[r[0], r[1]]) for r in odd_documents())


def test_single_repeated_lines_go(spark):
    texts = {1: "a\n\nb\nc", 2: "new\nb\n\nother", 3: "a\n\nb", 4: "c", 5: "x\n\ny\nx\n", 6: None, 7: "\n\n"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in linededup.remove_repeated_runs(docs, "doc_id", "text").collect()}
    assert kept == {**texts, 2: "new\n\nother", 3: "", 4: "", 5: "x\n\ny\n"}


@pytest.mark.parametrize("remove", [linededup.remove_repeated_runs, passages.remove_repeated_passages, suffixes.remove_repeated_strings])
def test_empty_table(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA), "doc_id", "text").collect() == []


def test_passages_removed_everywhere_from_many_copies(spark):
    """A passage in a third of all documents reaches its bucket from many partitions."""
    passage = " ".join(f"w{i}" for i in range(40))
    texts = [f"{hashlib.md5(str(i).encode()).hexdigest()} {passage if i % 3 == 0 else ''} end{i}" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(16)
    for row in passages.remove_repeated_passages(docs, "doc_id", "text").collect():
        assert row.n_removed == (40 if row.doc_id % 3 == 0 else 0)


def test_half_a_collision_removes_nothing(spark):
    """Two made-up texts share the second half of a window; the hashes of the first halves agree in their first 6 and last 32 bits."""
    vocabulary = [f"w{n}" for n in range(1000)]
    halves = np.random.default_rng(8).integers(0, len(vocabulary), (1_000_000, 18))
    halves[:, 17] = 0
    starts = np.arange(len(halves)) * 18
    hashes = rolling.spans_hashed(passages.word_hashes(" ".join(vocabulary))[halves.ravel()], starts, starts + 18)
    short = hashes >> np.uint64(58) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
    order = np.argsort(short)
    at = np.flatnonzero(np.diff(short[order]) == 0)[0]
    same = " ".join(f"same{n}" for n in range(17))
    texts = [" ".join(vocabulary[n] for n in halves[i]) + f" {same}" for i in order[at : at + 2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.n_removed for r in passages.remove_repeated_passages(docs, "doc_id", "text").collect()] == [0, 0]
