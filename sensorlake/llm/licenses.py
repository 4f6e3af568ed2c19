"""Licence statements in documents, found by ordered signature rules."""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.readings import evaluate_once

#: A word of lower-cased text: digits, ASCII letters and everything outside ASCII. Stated as ranges, not by what is left out: ten times as fast.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
#: Phrases that always count, word for word, whatever the rules make of them.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licences with versions: label, names in running text, versions.
VERSIONED = (
    ("apache", ("apache license", "apache software license", "apache public license"), ("1.0", "1.1", "2.0")),
    ("agpl", ("gnu affero general public license", "affero general public license", "gnu agpl", "agpl"), ("1.0", "3.0")),
    ("lgpl", ("gnu lesser general public license", "gnu library general public license", "lesser general public license", "gnu lgpl", "lgpl"), ("2.0", "2.1", "3.0")),
    ("gpl", ("gnu general public license", "general public license", "gnu gpl", "gpl"), ("1.0", "2.0", "3.0")),
    ("gfdl", ("gnu free documentation license", "free documentation license", "gfdl"), ("1.1", "1.2", "1.3")),
    ("mpl", ("mozilla public license",), ("1.0", "1.1", "2.0")),
    ("epl", ("eclipse public license",), ("1.0", "2.0")),
    ("cpl", ("common public license",), ("1.0",)),
    ("cddl", ("common development and distribution license", "cddl"), ("1.0", "1.1")),
    ("eupl", ("european union public licence", "european union public license", "eupl"), ("1.0", "1.1", "1.2")),
    ("osl", ("open software license",), ("1.0", "1.1", "2.0", "2.1", "3.0")),
    ("afl", ("academic free license",), ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("artistic", ("artistic license",), ("1.0", "2.0")),
    ("bsl", ("boost software license",), ("1.0",)),
    ("cecill", ("cecill",), ("1.0", "1.1", "2.0", "2.1")),
    ("ofl", ("sil open font license", "open font license"), ("1.0", "1.1")),
    ("psf", ("python software foundation license",), ("2.0",)),
    ("zpl", ("zope public license",), ("1.1", "2.0", "2.1")),
    ("php", ("php license",), ("3.0", "3.01")),
    ("ecl", ("educational community license",), ("1.0", "2.0")),
    ("lppl", ("latex project public license", "lppl"), ("1.0", "1.1", "1.2", "1.3")),
    ("odbl", ("open database license", "odbl"), ("1.0",)),
    ("cc-by-nc-sa", ("creative commons attribution noncommercial sharealike", "cc by nc sa"), ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-nd", ("creative commons attribution noncommercial noderivatives", "cc by nc nd"), ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc", ("creative commons attribution noncommercial", "cc by nc"), ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa", ("creative commons attribution sharealike", "cc by sa"), ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd", ("creative commons attribution noderivatives", "cc by nd"), ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by", ("creative commons attribution", "cc by"), ("1.0", "2.0", "2.5", "3.0", "4.0")),
)
#: Licences without versions: label, name.
UNVERSIONED = (
    ("bsd-2-clause", "bsd 2 clause"), ("bsd-2-clause", "simplified bsd license"), ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-3-clause", "modified bsd license"), ("bsd-3-clause", "new bsd license"), ("bsd-4-clause", "bsd 4 clause"), ("bsd", "bsd license"),
    ("mit", "mit license"), ("mit", "mit licence"), ("mit", "expat license"), ("isc", "isc license"), ("zlib", "zlib license"),
    ("cc0", "cc0"), ("cc0", "creative commons zero"), ("unlicense", "unlicense"), ("wtfpl", "wtfpl"), ("postgresql", "postgresql license"),
    ("openssl", "openssl license"), ("x11", "x11 license"), ("ncsa", "ncsa open source license"),
)
#: Sentences that only one licence text has: label, first words. ``\w+`` stands for one word.
GRANTS = (
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", r"neither the name of (?:\w+ ){1,8}nor the names of its contributors may be used"),
    ("zlib", r"permission is granted to anyone to use this software for any purpose"),
    ("unlicense", r"unencumbered software released into the public domain"),
    ("bsl", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("all-rights-reserved", r"rights reserved"),
)
#: No signature is longer.
MOST_WORDS = 24


def signature_rules() -> list[tuple[str, str, str]]:
    """``keyword, pattern, label`` of every rule, the strongest first.

    A pattern starts with its keyword and matches lower-case words joined by
    single blanks. Order: machine-readable identifiers, sentences of licence
    texts, names with a version, names alone.
    """
    tags, named, bare = [], [], []
    for label, names, versions in VERSIONED:
        for version in versions:
            number = version.replace(".", " ")
            spoken = number.removesuffix(" 0") + (r"(?: 0)?(?! [1-9]\b)" if number.endswith(" 0") else "")
            tags.append((f"{label} {number}".replace("-", " "), f"{label}-{version}"))
            named += [(rf"{name}(?: license| licence)?,?(?: version)? ?v? ?{spoken}(?: international)?(?: or(?: any)? later)?", f"{label}-{version}") for name in names]
        bare += [(name, label) for name in names]
    tags += [(label.replace("-", " "), label) for label in dict.fromkeys(label for label, _ in UNVERSIONED)]
    ordered = [
        *((f"spdx license identifier {name}", label) for name, label in sorted(tags, key=lambda tag: -len(tag[0]))),
        *((pattern, label) for label, pattern in GRANTS),
        *named,
        *((name, label) for label, name in UNVERSIONED),
        *bare,
    ]
    return [(re.match(r"\w+", pattern).group(), f"^{pattern}(?= |$)", label) for pattern, label in ordered]


def _rules_sql() -> tuple[str, str]:
    """SQL for the list of keywords, and for a map from each keyword to its rules."""
    by_keyword: dict[str, list[dict]] = {}
    for rank, (keyword, pattern, label) in enumerate(signature_rules()):
        by_keyword.setdefault(keyword, []).append({"pattern": pattern, "label": label, "rank": rank})
    keywords = sorted({*by_keyword, *(phrase.split()[0] for phrase in PHRASES)})
    text = json.dumps(by_keyword).replace("\\", "\\\\")
    return ", ".join(f"'{word}'" for word in keywords), f"from_json('{text}', 'map<string, array<struct<pattern: string, label: string, rank: int>>>')"


def find_licenses(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, n_words, phrases, statements`` for every row of ``docs``.

    ``phrases`` lists every place of a phrase in ``PHRASES``, as
    ``start, end, label`` counted in words from 0, the end excluded.
    ``statements`` does the same for what the signature rules find: only
    words that start a rule are looked at, with the rules they start. A find
    that lies inside the find of an earlier rule is dropped, so a name with
    its version wins over the name alone. Places are in order.

    Null and empty texts have no words and give empty lists. Null ids and
    repeated rows are kept, each with its own result; other columns are
    ignored.
    """
    keywords, rules = _rules_sql()
    text = F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    words = evaluate_once(docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words")))
    hits = "filter(transform(words, (word, i) -> if(word IN ({}), i, NULL)), i -> i IS NOT NULL)".format(keywords)
    hit = evaluate_once(words.withColumn("hits", F.expr(hits)))

    same = " ".join(
        f"WHEN slice(words, i + 1, {len(phrase.split())}) = array({', '.join(repr(w) for w in phrase.split())})"
        f" THEN struct(i AS start, i + {len(phrase.split())} AS end, '{label}' AS label)"
        for phrase, label in PHRASES.items()
    )
    # One list for each hit: what the rules of its keyword match from there on.
    matched = f"regexp_extract(array_join(slice(words, i + 1, {MOST_WORDS}), ' '), rule.pattern, 0)"
    found = f"""transform(hits, i -> filter(
        transform(coalesce({rules}[words[i]], array()), rule -> struct(i AS start, i + size(split({matched}, ' ')) AS end, rule.label AS label, rule.rank AS rank, {matched} != '' AS matches)),
        x -> x.matches))"""
    finds = evaluate_once(
        hit.select(
            "id",
            F.size("words").cast("long").alias("n_words"),
            F.expr(f"filter(transform(hits, i -> CASE {same} END), x -> x IS NOT NULL)").alias("phrases"),
            F.expr(found).alias("found"),
        )
    )
    # A find can only lie inside one that starts at the same hit or a few hits before.
    near = f"flatten(slice(found, greatest(h - {MOST_WORDS} + 2, 1), least(h + 1, {MOST_WORDS})))"
    kept = f"""flatten(transform(found, (own, h) -> transform(
        filter(own, x -> NOT exists({near}, y -> y.rank < x.rank AND y.start <= x.start AND y.end >= x.end)),
        x -> struct(x.start AS start, x.end AS end, x.label AS label))))"""
    return finds.select(F.col("id").alias(id_col), "n_words", "phrases", F.expr(kept).alias("statements"))
