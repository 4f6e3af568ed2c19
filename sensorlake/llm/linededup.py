"""Removal of lines, alone or in runs, that repeat earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.readings import evaluate_once

LINES = "split(text, '\n', -1)"
#: Indexes of the lines that hold more than white space; blank lines never count towards a run.
SOLID = "filter(transform(lines, (line, i) -> if(line RLIKE '\\\\S', i, NULL)), i -> i IS NOT NULL)"


def _fingerprints(docs: DataFrame, run: int) -> DataFrame:
    """The least line hash of every window of ``run`` lines, with the hashes around it.

    ``around`` starts at line ``start`` and holds every window that has the
    selected line in it.
    """
    lines = evaluate_once(docs.selectExpr("id", "text_hash", f"{LINES} AS lines"))
    hashes = evaluate_once(lines.selectExpr("id", "text_hash", f"transform({SOLID}, i -> xxhash64(lines[i])) AS hashes"))
    chosen = hashes.where(f"size(hashes) >= {run}").selectExpr(
        "*",
        f"""explode(array_distinct(transform(sequence(0, size(hashes) - {run}), i ->
            i + array_position(slice(hashes, i + 1, {run}), array_min(slice(hashes, i + 1, {run}))) - 1))) AS at""",
    )
    return chosen.selectExpr(
        "id", "text_hash", "hashes[int(at)] AS fingerprint", f"int(greatest(at - {run} + 1, 0)) AS start",
        f"slice(hashes, int(greatest(at - {run} + 1, 0)) + 1, int(at - greatest(at - {run} + 1, 0)) + {run}) AS around",
    )


def later_runs(docs: DataFrame, run: int) -> DataFrame:
    """``id, text_hash, starts``: where runs of ``run`` lines start that an earlier place also holds.

    ``docs`` has ``id, text, text_hash``. Equal windows select the same line,
    so only lines selected in at least two places are followed up: around
    those, every window is compared by its hash with the first place that
    holds it. Matches thereby grow in both directions for as long as the
    lines agree, and no pair of places is ever listed. Places are ordered by
    id, text hash and line.
    """
    prints = _fingerprints(docs, run)
    shared = prints.groupBy("fingerprint").agg(F.count("*").alias("places")).where("places > 1").select("fingerprint")
    windows = (
        prints.join(shared, "fingerprint")
        .selectExpr(
            "id", "text_hash",
            f"""inline(transform(sequence(0, size(around) - {run}), i ->
                struct(start + i AS start, xxhash64(slice(around, i + 1, {run})) AS window)))""",
        )
        .distinct()
    )
    first = windows.groupBy("window").agg(F.min(F.struct("id", "text_hash", "start")).alias("first"))
    same_text = "id <=> first.id AND text_hash = first.text_hash"
    later = windows.join(first, "window").where(f"NOT ({same_text}) OR start >= first.start + {run}")
    return later.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("start")).alias("starts"))


def remove_repeated_runs(docs: DataFrame, id_col: str, text_col: str, run: int = 1) -> DataFrame:
    """``docs`` with every run of at least ``run`` lines deleted that an earlier place also holds.

    By default a single line is a run, so every later repeat of a line goes.
    The first place keeps its lines: the one with the smallest id, then the
    first in the text. Within one text a repeat counts only where it does not
    overlap the first one. Blank lines neither count towards a run nor
    interrupt it; those inside a deleted run, or between two that follow each
    other, go too. Rows equal in id and text are the same document and get the
    same result. A null id comes before all others. Null texts stay null;
    texts with fewer than ``run`` lines are unchanged. All columns are kept,
    whatever their names.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    runs = later_runs(rows.select("id", "text", "text_hash"), run).withColumnsRenamed({"id": "run_id", "text_hash": "run_hash"})
    # The pieces between deleted runs: from the line after one run to the first line of the next, if a line with text is left between them.
    kept = f"""CASE WHEN starts IS NULL THEN text ELSE array_join(flatten(transform(sequence(0, size(starts)), i -> slice(lines,
        if(i = 0, 0, solid[starts[i - 1] + {run - 1}] + 1) + 1,
        CASE WHEN i = 0 THEN solid[starts[0]]
            WHEN i = size(starts) THEN size(lines) - solid[starts[i - 1] + {run - 1}] - 1
            WHEN starts[i] <= starts[i - 1] + {run} THEN 0
            ELSE solid[starts[i]] - solid[starts[i - 1] + {run - 1}] - 1 END))), '\n') END"""
    joined = rows.join(runs, rows.id.eqNullSafe(runs.run_id) & (rows.text_hash == runs.run_hash), "left")
    split = evaluate_once(joined.selectExpr("row", "text", "starts", f"if(starts IS NULL, NULL, {LINES}) AS lines"))
    return (
        evaluate_once(split.withColumn("solid", F.expr(SOLID)))
        .withColumn("text", F.expr(kept))
        .select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
    )
