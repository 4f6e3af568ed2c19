"""Benchmark questions leaked into documents, verbatim or with other numbers, names and units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import written
from sensorlake.operators.readings import evaluate_once

WINDOW_WORDS = 5
MIN_COVERAGE = 0.8
#: Units of measure and currency that stand after a number, in lower case.
UNITS = (
    "%", "°", "€", "$", "£",
    "mm", "cm", "m", "km", "in", "ft", "yd", "mi", "inch", "inches", "feet", "mile", "miles", "meter", "meters", "metres",
    "mg", "g", "kg", "t", "oz", "lb", "lbs", "gram", "grams", "pound", "pounds",
    "ml", "cl", "l", "liter", "liters", "litres", "gallon", "gallons",
    "s", "sec", "min", "h", "hour", "hours", "minute", "minutes", "second", "seconds", "day", "days", "week", "weeks",
    "dollar", "dollars", "euro", "euros", "cent", "cents", "mph", "kph",
)
#: A word is a number with its separators, a run of letters, or a unit sign.
WORD = r"\d+(?:[.,]\d+)*|[\p{L}\p{M}]+|[%°€$£]"
FILTER_BITS = 1 << 20


def _words(texts: DataFrame) -> DataFrame:
    return evaluate_once(texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).drop("text"))


def _templates(texts: DataFrame) -> DataFrame:
    """``texts`` with its ``words``, the ``codes`` of its places and the word at which each place ``starts``.

    Numbers, names and units after a number get the code of their type, 1 to
    3; any other word gets its hash. Capitalised words, at the start of a
    sentence too, are names. Those that follow each other share one place, so
    a name can change its number of words. Texts without words are left out.
    """
    units = ", ".join(f"'{unit}'" for unit in UNITS)
    kinds = F.expr(
        f"""transform(words, (word, i) -> CASE
            WHEN word >= '0' AND word < ':' THEN 1L
            WHEN i > 0 AND words[i - 1] >= '0' AND words[i - 1] < ':' AND lower(word) IN ({units}) THEN 3L
            WHEN NOT (word >= 'a' AND word < '{{') AND lower(left(word, 1)) != left(word, 1) THEN 2L
            ELSE xxhash64(word) END)"""
    )
    new = "kinds[i] != 2 OR i = 0 OR kinds[i - 1] != 2"
    places = evaluate_once(_words(texts).where("size(words) > 0").withColumn("kinds", kinds)).withColumns(
        {"codes": F.expr(f"filter(kinds, (kind, i) -> {new})"), "starts": F.expr(f"filter(sequence(0, size(kinds) - 1), i -> {new})")}
    )
    return evaluate_once(places.drop("kinds"))


def _word_for_word(texts: DataFrame) -> DataFrame:
    """Like ``_templates``, with every word a place of its own that only the same word fills."""
    return evaluate_once(_words(texts).withColumns({"codes": F.expr("transform(words, word -> xxhash64(word))"), "starts": F.expr("array(0)")}))


def _windows(where: str = "true", slot: str = "words", n: int | str = WINDOW_WORDS) -> str:
    """Explodes every template window of ``n`` places that passes ``where``, with what stands in its slots.

    ``slot`` is SQL for a slot at place ``j`` that holds ``words``.
    """
    words = "array_join(slice(words, starts[j] + 1, if(j + 1 = size(starts), size(words), starts[j + 1]) - starts[j]), ' ')"
    return f"""inline(transform(
        filter(transform(sequence(0, size(codes) - {n}), i -> struct(i AS at, xxhash64(slice(codes, i + 1, {n})) AS window)), w -> {where}),
        w -> struct(w.at AS at, w.window AS window,
            transform(filter(sequence(w.at, w.at + {n} - 1), j -> codes[j] BETWEEN 1 AND 3), j -> {slot.replace("words", words)}) AS slots)))"""


#: A slot of an item. Capitalised words around an item in a document join a name at its ``edge``: 1 at its start, 2 at its end.
ITEM_SLOT = "struct(words AS word, CASE WHEN codes[j] != 2 THEN 0 WHEN j = 0 THEN 1 WHEN j = size(codes) - 1 THEN 2 ELSE 0 END AS edge)"
#: True if equal slots of the item always meet equal words, but for what has joined a name at an edge.
CONSISTENT = """forall(filled, a -> a.item_slots.edge > 0 OR forall(filled, b -> a.item_slots.word != b.item_slots.word OR CASE b.item_slots.edge
    WHEN 0 THEN b.slots = a.slots
    WHEN 1 THEN endswith(concat(' ', b.slots), concat(' ', a.slots))
    ELSE startswith(concat(b.slots, ' '), concat(a.slots, ' ')) END))"""


def _seen_filter(items: DataFrame) -> str:
    """SQL that is true for every window ``w`` of ``items`` and for few others.

    One bit for each of a fixed number of hash values, whatever the number of
    items; it only spares hopeless windows the join that decides.
    """
    bit = F.pmod("window", F.lit(FILTER_BITS))
    words = dict(
        items.select((bit / 64).cast("int").alias("at"), F.expr(f"shiftleft(1L, int(pmod(window, {FILTER_BITS}) % 64))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit"))
        .collect()
    )
    bits = ",".join(str(words.get(i, 0)) for i in range(FILTER_BITS // 64))
    return (
        f"shiftrightunsigned(element_at(from_json('[{bits}]', 'array<bigint>'), int(pmod(w.window, {FILTER_BITS}) DIV 64) + 1),"
        f" int(pmod(w.window, {FILTER_BITS}) % 64)) & 1 = 1"
    )


def find_leaks(docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_col: str, item_text_col: str) -> DataFrame:
    """``id, text_hash, item, coverage`` for every document that holds a benchmark item.

    Texts become templates in which numbers, names and units are typed
    placeholders. A document holds an item when at least 80% of the item's
    five-place template windows occur in it, each occurrence filling the slots
    consistently: within one place in the document, equal slot words of the
    item always meet equal words. A question asked again with other numbers
    or names is found; text that only has a similar shape is not. Items whose
    template has fewer than five places, such as short ones and those all in
    capitals, are sought word for word.

    Items without words, null or empty ones among them, match nothing. Items with equal texts count as the one with the smallest id.
    Null and empty documents hold nothing. Rows equal in id and text are the
    same document. Other columns are ignored.
    """
    texts = items.groupBy(F.col(item_text_col).cast("string").alias("text")).agg(F.min(item_col).alias("item")).withColumn("text_hash", F.xxhash64("text"))
    templates = _templates(texts)
    short = texts.join(templates.where(f"size(codes) < {WINDOW_WORDS}").select("text_hash"), "text_hash", "left_semi")
    literal = _word_for_word(short)
    wanted = templates.where(f"size(codes) >= {WINDOW_WORDS}").unionByName(literal)
    places = f"least({WINDOW_WORDS}, size(codes))"  # an item of fewer words is one window
    wanted = wanted.selectExpr("item", "text_hash", f"size(codes) - {places} + 1 AS total", _windows(slot=ITEM_SLOT, n=places))
    wanted = wanted.selectExpr("struct(item, text_hash) AS item", "total", "at AS item_at", "window", "slots AS item_slots")
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    seen = _seen_filter(wanted)
    found = _templates(rows).where(f"size(codes) >= {WINDOW_WORDS}").selectExpr("id", "text_hash", _windows(seen))
    for (n,) in literal.selectExpr(places).distinct().collect():
        found = found.union(_word_for_word(rows).where(f"size(codes) >= {n}").selectExpr("id", "text_hash", _windows(seen, n=n)))
    # One place of an item in a document: all windows that lie equally far from the item's own.
    places = (
        found.distinct()
        .join(wanted, "window")
        .groupBy("id", "text_hash", "item", "total", (F.col("at") - F.col("item_at")).alias("place"))
        .agg(
            F.collect_set("item_at").alias("matched"),
            F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("filled"),
        )
        .where(CONSISTENT)
    )
    covered = places.groupBy("id", "text_hash", "item", "total").agg(F.array_distinct(F.flatten(F.collect_set("matched"))).alias("matched"))
    return covered.select(
        "id", "text_hash", F.col("item.item").alias("item"), (F.size("matched") / F.col("total")).alias("coverage")
    ).where(F.col("coverage") >= MIN_COVERAGE)


def remove_leaked(docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_col: str, item_text_col: str) -> DataFrame:
    """``docs`` without the documents in which ``find_leaks`` finds an item; all columns are kept."""
    leaked = find_leaks(docs, id_col, text_col, items, item_col, item_text_col).select("id", "text_hash").distinct()
    leaked = written(leaked, "leaked")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(F.col(text_col).cast("string")).alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))
    return rows.join(leaked, same, "left_anti").select("row.*")
