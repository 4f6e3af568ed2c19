"""Small made-up documents with the odd rows that every operator has to take."""

from __future__ import annotations

import random

WORDS = "river stone light market seven garden paper window summer bridge copper signal meadow harbour winter".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def odd_documents(seed: int = 5) -> list[tuple]:
    """``doc_id, text, id, key, row``: nulls, empty and very long texts, copies, repeated rows and names that operators use inside."""
    rng = random.Random(seed)
    shared = "\n".join(sentence(rng, 14) for _ in range(6))
    texts = [None, "", " \n\t ", "one", sentence(rng, 3000), shared, shared + "\n" + sentence(rng, 40), sentence(rng, 40) + "\n" + shared]
    texts += [sentence(rng, rng.randrange(1, 90)) for _ in range(20)]
    texts += ["é ß ñ 😀 " * 60, "again and " * 80, texts[9], texts[9], f"{texts[10]} end"]
    rows = [(i, text, i % 3, "x", None) for i, text in enumerate(texts)]
    return [*rows, rows[5], rows[12], (None, texts[11], 1, None, "y")]


SCHEMA = "doc_id long, text string, id int, key string, row string"
