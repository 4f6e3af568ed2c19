"""Language of texts and web pages from the text, the declared language and the host together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import written
from sensorlake.operators.readings import evaluate_once

BUCKETS = 1 << 15
#: Neighbouring letter triples depend on each other, so a text counts as this many independent ones at most.
EVIDENCE_CAP = 50
#: Pseudo-counts with which a host leans on its address suffix, and a suffix on all hosts.
SMOOTHING = 5.0
_LETTER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


def letter_triples(text: str | None) -> np.ndarray:
    """Hashed byte triples around every letter of ``text``, lower-cased, with anything else read as a blank."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode(), dtype=np.uint8)
    data = np.where(_LETTER[data], data, 32).astype(np.uint32)
    triples = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (triples[data[1:-1] != 32] * np.uint32(2654435761)) >> np.uint32(17)


def fit_profiles(labelled: DataFrame, text_col: str, lang_col: str, texts_per_language: int = 300) -> dict[str, np.ndarray]:
    """Log-probabilities of letter triples for every language in ``lang_col``.

    Learnt from about ``texts_per_language`` distinct whole texts of each
    language, at least one, chosen by the hash of the text, so the choice is
    the same in every run and copies, however many, don't change it. Rows
    without text or label are not used.
    """
    texts = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    distinct = texts.select("lang", F.xxhash64("text").alias("text_hash"), draw.alias("draw")).distinct()
    counts = distinct.groupBy("lang").agg(F.count("*"), F.min("draw")).collect()
    if not counts:
        return {}
    most = F.create_map(*[F.lit(x) for lang, n, least in counts for x in (lang, max(int(min(1.0, texts_per_language / n) * (1 << 30)), least + 1))])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        total = sum((np.bincount(letter_triples(text), minlength=BUCKETS) for text in group["text"]), np.zeros(BUCKETS, dtype=np.int64))
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "counts": [total.astype("<i8").tobytes()]})

    sample = texts.where(draw < F.element_at(most, F.col("lang"))).distinct()
    profiles = {}
    for lang, data in sorted(sample.groupBy("lang").applyInPandas(count, "lang string, counts binary").collect()):
        found = np.frombuffer(data, dtype="<i8") + 0.5
        profiles[lang] = np.log(found / found.sum()).astype(np.float32)
    return profiles


def _sum(columns: list[Column]) -> Column:
    return sum(columns[1:], columns[0])


def identify(texts: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``texts`` with ``lang`` and ``confidence``: the most probable language and its probability.

    ``texts`` has ``text`` and the strings ``declared``, ``host`` and
    ``suffix``, each of which may be null; other columns stay, ``text`` goes.
    Three kinds of evidence are multiplied: how likely the text's letter
    triples are in each language, how often pages of each language declare
    what this one declares, and how common each language is on the host. The
    last two are counted over all rows, with the language of the text alone as
    their vote. A host leans on the other hosts with its address suffix, and
    these on all hosts, so a host seen once says little. A row's own vote
    isn't counted towards its own host.

    A text without letters, null or empty ones among them, has no language:
    ``lang`` is null and ``confidence`` 0. Repeated rows count repeatedly.
    """
    langs = list(profiles)
    if not langs:
        return texts.drop("text", "declared", "host", "suffix").withColumns({"lang": F.lit(None).cast("string"), "confidence": F.lit(0.0)})
    table = np.stack([profiles[lang] for lang in langs])

    @F.pandas_udf("array<double>")
    def likelihoods(some: pd.Series) -> pd.Series:
        def one(text: str | None) -> list[float] | None:
            triples = letter_triples(text)
            if not len(triples):
                return None
            mean = np.array([row[triples].mean(dtype=np.float64) for row in table])
            return ((mean - mean.max()) * min(len(triples), EVIDENCE_CAP)).tolist()

        return some.map(one, na_action=None)

    scored = texts.withColumn("scores", likelihoods("text")).drop("text")
    rows = written(scored.withColumn("vote", F.expr("int(array_position(scores, array_max(scores))) - 1")), "language-scores")
    votes = [F.coalesce(F.sum((F.col("vote") == i).cast("double")), F.lit(0.0)) for i in range(len(langs))]

    def counted(key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.array(*votes).alias(f"{key}_votes")).withColumnRenamed(key, f"{key}_key")

    everywhere = rows.agg(*votes).first()
    total = sum(everywhere) + len(langs)
    overall = [(n + 1) / total for n in everywhere]
    for key in ("declared", "suffix", "host"):
        table_of = counted(key)
        rows = rows.join(table_of, F.col(key).eqNullSafe(F.col(f"{key}_key")), "left")

    def prior(votes_of: str, i: int, above: Column) -> Column:
        own = (F.col("vote") == i).cast("double")
        n = _sum([F.element_at(votes_of, k + 1) for k in range(len(langs))]) - 1
        return (F.element_at(votes_of, i + 1) - own + SMOOTHING * above) / (n + SMOOTHING)

    evidence = []
    for i in range(len(langs)):
        host = prior("host_votes", i, prior("suffix_votes", i, F.lit(overall[i])))
        declares = (F.element_at("declared_votes", i + 1) + 1) / (everywhere[i] + len(langs))
        evidence.append(F.element_at("scores", i + 1) + F.log(host) + F.log(declares))
    kept = [c for c in texts.columns if c not in ("text", "declared", "host", "suffix")]
    fused = evaluate_once(rows.select(*kept, F.when(F.col("scores").isNotNull(), F.array(*evidence)).alias("evidence")))
    best = F.array_max("evidence")
    share = F.aggregate("evidence", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    return fused.withColumns(
        {
            "lang": F.when(best.isNotNull(), F.element_at(F.array(*map(F.lit, langs)), F.array_position("evidence", best).cast("int"))),
            "confidence": F.coalesce(1 / share, F.lit(0.0)),
        }
    ).select(*kept, "lang", "confidence")


def page_evidence(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """``row, text, declared, host, suffix`` of web pages; ``row`` is the page's address and its other columns."""
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    host = F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST")))
    return pages.select(
        F.struct(*[c for c in pages.columns if c != html_col]).alias("row"),
        visible.alias("text"),
        F.nullif(F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit("")).alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )


def keep_identified(
    docs: DataFrame, id_col: str, text_col: str, declared_col: str, host_col: str, min_confidence: float = 0.5
) -> DataFrame:
    """``docs`` without the rows whose language can't be told; all columns are kept.

    Rejected are texts without letters and those whose best language has a
    probability under ``min_confidence``. The declared languages serve as
    labels for the letter profiles too. Rows equal in id and text are judged
    alike.
    """
    text = F.col(text_col).cast("string")
    evidence = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"),
        F.col(declared_col).cast("string").alias("declared"), F.col(host_col).cast("string").alias("host"), F.lit(None).cast("string").alias("suffix"),
    )
    judged = identify(evidence, fit_profiles(docs, text_col, declared_col))
    rejected = written(judged.where(F.col("lang").isNull() | (F.col("confidence") < min_confidence)).select("id", "text_hash").distinct(), "rejected")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text).alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))
    return rows.join(rejected, same, "left_anti").select("row.*")
