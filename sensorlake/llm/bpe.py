"""Byte-pair encoding of whole texts that encodes shared content once."""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One chunk in about this many places with white space; the places depend on the text around them only.
WORDS_PER_CHUNK = 64
#: Entries after which a task's memo of chunks or words starts anew, so its memory is bounded.
MOST_CHUNKS, MOST_WORDS = 5_000, 250_000
#: New words are encoded this many to a text, which costs the tokenizer less than one by one.
WORDS_PER_TEXT = 64
_WORD = re.compile(r"\s*\S+|\s+")
_FACTORS = np.array([2654435761, 2246822519, 3266489917, 668265263], dtype=np.uint32)


def chunks(text: str) -> list[str]:
    """Cut ``text`` before blanks and line ends at which a rolling hash of the last four characters says so."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    places = np.flatnonzero((codes == 32) | (codes == 10))
    places = places[places >= len(_FACTORS)]
    rolling = np.zeros(len(places), dtype=np.uint32)
    for back, factor in enumerate(_FACTORS, start=1):
        rolling ^= codes[places - back] * factor
    cuts = places[(rolling >> np.uint32(16)) % WORDS_PER_CHUNK == 0].tolist()
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]


class ChunkEncoder:
    """Encodes and decodes texts with one tokenizer, each distinct chunk once.

    A chunk's token ids are put together from those of its words. Whether
    that is exact at the places where words or chunks meet is tested by
    encoding the two words there together, once for each combination of
    characters that meet, all white space between them included. Where the results disagree, the two sides are
    joined and encoded again as one, until they agree.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, tuple[bytes, str]] = {}
        self.chunks: dict[str, tuple[bytes, str]] = {}
        self.meeting: dict[tuple[str, str], bool] = {}
        pair = self._decode([0, 0])
        single = self._decode([0])
        self.glue = pair[len(single) : len(pair) - len(single)]

    def _decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def _encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [(np.array(x, dtype="<u4").tobytes(), text) for x, text in zip(ids, decoded, strict=True)]

    def _put_together(self, parts: list[tuple[bytes, str]]) -> tuple[bytes, str]:
        return b"".join([ids for ids, _ in parts]), self.glue.join([text for ids, text in parts if ids])

    def agree(self, left: str, right: str) -> bool:
        """Whether encoding two neighbouring words apart gives what encoding them together gives."""
        meets = left[-1:], right[:2]
        if meets[0].isspace() or meets[1][1:].isspace():  # how much white space meets can matter
            meets = left[max(len(left.rstrip()) - 1, 0) :], right[: len(right) - len(right.lstrip()) + 1]
        if meets not in self.meeting:
            a, b, both = self._encode([left, right, left + right])
            self.meeting[meets] = self._put_together([a, b]) == both
        return self.meeting[meets]

    def _repaired(self, parts: list[str]) -> list[str]:
        """``parts`` with neighbours joined wherever encoding them apart isn't exact."""
        out = parts[:1]
        for part in parts[1:]:
            if self.agree(_WORD.findall(out[-1][-200:])[-1], _WORD.match(part).group()):
                out.append(part)
            else:
                out[-1] += part
        return out

    def _learn(self, words: list[str]) -> None:
        """Encode ``words``, each of which starts with white space, many to a text, and take the tokens apart again."""
        groups = [words[i : i + WORDS_PER_TEXT] for i in range(0, len(words), WORDS_PER_TEXT)]
        ids: list[list[int]] = []
        for group, encoded in zip(groups, self.tokenizer.encode_batch(list(map("".join, groups)), add_special_tokens=False), strict=True):
            own, begins, at, end = encoded.ids, [start for start, _ in encoded.offsets], 0, 0
            for word in group:
                end += len(word)
                to = bisect_left(begins, end, at)
                ids.append(own[at:to])
                at = to
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        for word, some, text in zip(words, ids, decoded, strict=True):
            self.words[word] = array("I", some).tobytes(), text

    def _add_chunks(self, new: list[str]) -> None:
        """Encode distinct chunks, as wholes where their words can't be encoded apart."""
        wholes, by_words, unknown = [], {}, {}
        for chunk in new:
            words = _WORD.findall(chunk)
            fresh = [i for i, word in enumerate(words) if word not in self.words]
            if all(self.agree(words[i - 1], words[i]) for i in fresh if i) and all(
                self.agree(words[i], words[i + 1]) for i in fresh if i + 1 < len(words)
            ):
                by_words[chunk] = words
                unknown.update((words[i], None) for i in fresh)
            else:
                wholes.append(chunk)
        joined, alone = [], []
        for word in unknown:
            fits = word[0] in " \n" and (not joined or self.agree(joined[-1], word))
            (joined if fits else alone).append(word)
        if joined:
            self._learn(joined)
        self.words.update(zip(alone, self._encode(alone), strict=True))
        self.chunks.update(zip(wholes, self._encode(wholes), strict=True))
        self.chunks.update((chunk, self._put_together([self.words[word] for word in words])) for chunk, words in by_words.items())

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """For each text its token ids, as little-endian unsigned 32-bit integers, and what they decode to."""
        parts = [self._repaired(chunks(text)) if text else [] for text in texts]
        if len(self.chunks) > MOST_CHUNKS:
            self.chunks.clear()
        if len(self.words) > MOST_WORDS:
            self.words.clear()
        self._add_chunks(list({part: None for own in parts for part in own if part not in self.chunks}))
        return [self._put_together([self.chunks[part] for part in own]) for own in parts]


def encode_texts(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str) -> DataFrame:
    """``id, token_ids, decoded`` for every row: the encoding of the whole text and its decoding.

    ``tokenizer_file`` is a tokenizer description in JSON; it is read here
    and sent along with the tasks. ``token_ids`` holds little-endian unsigned
    32-bit integers and equals what the tokenizer gives for the text as a
    whole, without added special tokens. Null and empty texts give no tokens
    and an empty decoding. Repeated rows and null ids are kept; other columns
    are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ChunkEncoder(tokenizer_json)
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.iloc[start : start + 256]
                encoded = encoder.encode([text or "" for text in some["text"]])
                yield pd.DataFrame({"id": some["id"], "token_ids": [x[0] for x in encoded], "decoded": [x[1] for x in encoded]})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(encode, f"id {kind}, token_ids binary, decoded string").withColumnRenamed("id", id_col)
