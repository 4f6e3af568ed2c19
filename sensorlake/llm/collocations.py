"""Phrases whose words stand together more often than chance, counted through a dictionary of shared chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.llm.rolling import mixed, spans_hashed
from sensorlake.llm.storage import written

BLANK, PIECE_END, OVERLAP = 32, 10, 13
_GAP = np.isin(np.arange(256), [BLANK, PIECE_END, OVERLAP])
#: ASCII capitals in lower case; a tab is a blank; marks and line ends close a piece.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
#: A fixed random value for each byte, so that phrase hashes differ in all bits.
_BYTE_VALUES = np.random.default_rng(2).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LIKELY = np.uint64((1 << 22) - 1)
#: One word in about this many ends a chunk; which ones depends on the word alone.
WORDS_PER_CHUNK = 32
#: Bytes of text parsed at once, bytes of chunks in a block, and bytes of distinct text for each group of hashes compared in one task.
TEXT_AT_ONCE, BLOCK_BYTES, BYTES_PER_BUCKET = 1 << 22, 6 << 20, 8 << 20


def parse(text: str | None, overlap: int) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text, each with its number of words; one blank between words, a line end between pieces.

    A chunk ends after a word that its own hash selects, so equal passages
    are cut alike wherever they stand. Up to ``overlap`` words of the same
    piece follow after a carriage return and don't count. Every run of up to
    ``overlap + 1`` words thereby starts in exactly one chunk and lies in it
    as a whole.
    """
    plain, at = (text or "").encode().translate(_PLAIN), 0
    while at < len(plain):
        end = plain.find(b"\n", at + TEXT_AT_ONCE)
        end = len(plain) if end < 0 else end
        part = b"\n".join([b" ".join(words) for piece in plain[at:end].split(b"\n") if (words := piece.split())])
        at = end
        if not part:
            continue
        data = np.frombuffer(part, dtype=np.uint8)
        gaps = np.append(np.flatnonzero((data == BLANK) | (data == PIECE_END)), len(data))
        sums = np.cumsum(_BYTE_VALUES[data])[gaps - 1]
        last = np.flatnonzero(mixed(np.diff(sums, prepend=np.uint64(0))) % np.uint64(WORDS_PER_CHUNK) == 0)
        first, begin = 0, 0
        for word in [*last[last < len(gaps) - 1].tolist(), len(gaps) - 1]:
            chunk, after = part[begin : gaps[word]], gaps[word] + 1
            if after < len(part) and data[after - 1] == BLANK:
                chunk += b"\r" + part[after : gaps[min(word + overlap, len(gaps) - 1)]].split(b"\n", 1)[0]
            yield chunk, word + 1 - first
            first, begin = word + 1, after


def _dictionary(docs: DataFrame, overlap: int) -> DataFrame:
    """``lang, chunk, words, copies``: every distinct chunk with how often the texts hold it."""

    def parsed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                some = batch.iloc[i : i + 256]
                found = [(lang, *chunk) for lang, text in zip(some["lang"], some["text"], strict=True) for chunk in parse(text, overlap)]
                yield pd.DataFrame(found, columns=["lang", "chunk", "words"])

    return docs.mapInPandas(parsed, "lang string, chunk binary, words long").groupBy("lang", "chunk", "words").agg(F.count("*").alias("copies"))


def _in_blocks(dictionary: DataFrame) -> DataFrame:
    """The dictionary as blocks of many chunks of one language: ``block, lang, chunks, lengths, copies, words``."""

    def block(number: int, lang: str, rows: list[tuple[bytes, int, int]]) -> dict:
        chunks, words, copies = zip(*rows, strict=True)
        return {
            "block": number, "lang": lang, "chunks": b"\n".join(chunks), "words": sum(w * c for w, c in zip(words, copies, strict=True)),
            "lengths": np.array([len(x) for x in chunks], dtype="<i8").tobytes(), "copies": np.array(copies, dtype="<i8").tobytes(),
        }

    def packed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        number, size, held = TaskContext.get().partitionId() << 32, 0, {}
        for batch in batches:
            for lang, *row in batch[["lang", "chunk", "words", "copies"]].itertuples(index=False, name=None):
                held.setdefault(lang, []).append(row)
                size += len(row[0])
                if size >= BLOCK_BYTES:
                    yield pd.DataFrame([block(number + i, *some) for i, some in enumerate(held.items())])
                    number, size, held = number + len(held), 0, {}
        if held:
            yield pd.DataFrame([block(number + i, *some) for i, some in enumerate(held.items())])

    return dictionary.mapInPandas(packed, "block long, lang string, chunks binary, lengths binary, copies binary, words long")


class _Phrases:
    """Where the phrases of a block start and end, how often the texts hold them, and a hash of each with its language."""

    def __init__(self, lang: str, chunks: bytes, lengths: bytes, copies: bytes, most_words: int):
        self.data = np.frombuffer(chunks, dtype=np.uint8).copy()
        ends = np.append(np.flatnonzero(_GAP[self.data]), len(self.data))
        words, gaps = np.append(0, ends[:-1] + 1), np.append(self.data[ends[:-1]], PIECE_END)
        firsts = np.searchsorted(words, np.cumsum(np.append(0, np.frombuffer(lengths, "<i8") + 1))[:-1])
        chunk = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(words)))
        overlaps = np.append(0, np.cumsum(gaps == OVERLAP)[:-1])
        own = overlaps == overlaps[firsts][chunk]
        piece = np.append(0, np.cumsum(gaps == PIECE_END)[:-1])
        self.data[ends[:-1][gaps[:-1] == OVERLAP]] = BLANK
        runs = [np.flatnonzero(own[: len(words) - n] & (piece[: len(words) - n] == piece[n:])) for n in range(min(most_words, len(words)))]
        first = np.concatenate(runs)
        self.starts, self.ends = words[first], np.concatenate([ends[some + n] for n, some in enumerate(runs)])
        self.copies = np.frombuffer(copies, "<i8")[chunk[first]]
        name = np.frombuffer(lang.encode() + b"\n", dtype=np.uint8)
        salt = spans_hashed(_BYTE_VALUES[name], np.array([0]), np.array([len(name)]))
        self.hashes = mixed(spans_hashed(_BYTE_VALUES[self.data], self.starts, self.ends) ^ salt)

    def summed(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the phrases ``some``, one place for each distinct hash, and the copies of all that have it."""
        order = some[np.argsort(self.hashes[some])]
        new = np.flatnonzero(np.diff(self.hashes[order], prepend=~self.hashes[order[:1]]))
        return order[new], np.add.reduceat(self.copies[order], new) if len(new) else self.copies[:0]


def frequent_phrases(blocks: DataFrame, most_words: int, min_count: int) -> DataFrame:
    """``lang, phrase, n`` for every phrase of up to ``most_words`` words that stands in ``min_count`` places or more.

    Most phrases are rare, so their words never leave the block. A block
    sends the short hash and the count of each distinct phrase, once however
    often it holds it. Hashes that are frequent in all blocks together go
    back to the blocks that sent them. Only those phrases are then spelled
    out and counted by their text, so hashes that fall together cost time
    but change no count.
    """
    size = blocks.agg(F.sum(F.octet_length("chunks"))).first()[0] or 0
    bits = (max(64, -(-size // BYTES_PER_BUCKET)) - 1).bit_length()
    columns = ["lang", "chunks", "lengths", "copies"]
    low = np.uint64(min_count.bit_length())  # the last bits of a hash make room for a count of up to min_count

    def shortened(hashes: np.ndarray) -> np.ndarray:
        """The bucket, which is the first bits of a hash, and 32 more bits."""
        return hashes >> np.uint64(64 - bits) << np.uint64(32) | hashes >> low & np.uint64(0xFFFFFFFF)

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, *row in batch[["block", *columns]].itertuples(index=False, name=None):
                phrases = _Phrases(*row, most_words)
                counted = np.sort(phrases.hashes >> low << low | np.minimum(phrases.copies, min_count).astype(np.uint64))
                new = np.flatnonzero(np.diff(counted >> low, prepend=~counted[:1]))
                few = np.minimum(np.add.reduceat(counted & ((np.uint64(1) << low) - np.uint64(1)), new), np.uint64(min_count)).astype("<u4")
                short = shortened(counted[new])
                buckets = (short >> np.uint64(32)).astype(np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(short)]
                short = short.astype("<u4")
                yield pd.DataFrame(
                    [(buckets[a], number, short[a:b].tobytes(), few[a:b].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)],
                    columns=["bucket", "block", "hashes", "counts"],
                )

    def frequent(group: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([np.frombuffer(x, "<u4") for x in group["hashes"]])
        counts = np.concatenate([np.frombuffer(x, "<u4") for x in group["counts"]]).astype(np.int64)
        sender = np.repeat(group["block"].to_numpy(), [len(x) // 4 for x in group["hashes"]])
        order = np.argsort(hashes, kind="stable")
        new = np.flatnonzero(np.diff(hashes[order].astype(np.int64), prepend=-1))
        often = np.repeat(np.add.reduceat(counts[order], new) >= min_count, np.diff(new, append=len(order)))
        found, sender = hashes[order][often].astype("<u8") | np.uint64(int(group["bucket"].iloc[0]) << 32), sender[order][often]
        back = np.argsort(sender, kind="stable")
        blocks, firsts = np.unique(sender[back], return_index=True)
        return pd.DataFrame({"block": blocks, "hashes": [x.tobytes() for x in np.split(found[back], firsts[1:])][: len(blocks)]})

    def spelled(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found, lang, *row in batch[["found", *columns]].itertuples(index=False, name=None):
                phrases, wanted = _Phrases(lang, *row, most_words), np.sort(np.concatenate([np.frombuffer(x, "<u8") for x in found]))
                short, likely = shortened(phrases.hashes), np.zeros(1 << 22, dtype=bool)
                likely[wanted & _LIKELY] = True  # spares most phrases the search
                some = np.flatnonzero(likely[short & _LIKELY])
                at = np.minimum(np.searchsorted(wanted, short[some]), len(wanted) - 1)
                places, copies = phrases.summed(some[wanted[at] == short[some]])
                text = phrases.data.tobytes()
                spans = zip(phrases.starts[places].tolist(), phrases.ends[places].tolist(), strict=True)
                yield pd.DataFrame({"lang": [lang] * len(places), "phrase": [text[a:b].decode() for a, b in spans], "n": copies})

    by_bucket = blocks.mapInPandas(counted, "bucket int, block long, hashes binary, counts binary").groupBy("bucket")
    returned = written(by_bucket.applyInPandas(frequent, "block long, hashes binary"), "frequent-hashes")
    asked = blocks.join(returned.groupBy("block").agg(F.collect_list("hashes").alias("found")), "block")
    counts = asked.mapInPandas(spelled, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def collocations(
    docs: DataFrame, lang_col: str, text_col: str, most_words: int = 3, min_count: int = 10, inside_percent: int = 50, top: int = 2000
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language that hold together best.

    Texts, with ASCII capitals lower-cased, are cut into pieces at marks and
    line ends, and pieces into words at blanks. A phrase has 2 to
    ``most_words`` words of one piece and stands in ``a >= min_count``
    places. Cut in two, its parts stand in ``l`` and ``r`` places; the cut
    with the lowest ``score``, a million times ``a * a / (l * r)`` rounded
    down, counts. A phrase is left out if a longer one that holds it stands
    in at least ``inside_percent`` percent as many places. ``n`` is the
    number of words of the language. Ties go to the higher ``a``, then to
    the phrase first in byte order. All counts are exact.

    A null language counts as ``und``. Null and empty texts hold nothing.
    Repeated rows count each. Other columns are ignored; an empty table
    gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    blocks = written(_in_blocks(_dictionary(texts, most_words - 1)), "phrase-blocks")
    counts = written(frequent_phrases(blocks, most_words, min_count), "phrases").withColumn("words", F.split("phrase", " "))
    phrases = counts.where("size(words) > 1").withColumnRenamed("n", "a")

    cuts = phrases.selectExpr(
        "lang", "phrase", "a",
        "inline(transform(sequence(1, size(words) - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') AS left, array_join(slice(words, k + 1, size(words)), ' ') AS right)))",
    )
    exact = "CAST({} AS decimal(38, 0))".format
    scored = (
        cuts.join(counts.selectExpr("lang", "phrase AS left", "n AS l"), ["lang", "left"])
        .join(counts.selectExpr("lang", "phrase AS right", "n AS r"), ["lang", "right"])
        .withColumn("score", F.expr(f"{exact(1_000_000)} * {exact('a')} * {exact('a')} DIV ({exact('l')} * {exact('r')})"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inside = phrases.where("size(words) > 2").selectExpr(
        "lang", "a AS longer",
        "explode(flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))) AS phrase",
    )
    kept = (
        scored.join(inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left")
        .where(f"longer IS NULL OR 100 * longer < {inside_percent} * a")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    )
    # The best of each part first, so that no task ranks all phrases of a language.
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(blocks.groupBy("lang").agg(F.sum("words").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
