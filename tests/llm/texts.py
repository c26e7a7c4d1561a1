"""Made-up documents that the tests of this folder share."""

from __future__ import annotations

import random
import re

WORDS = [f"word{i}" for i in range(40)] + ["the", "of", "é", "ñandú"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(seed: int, n: int = 300) -> list[tuple[int, str | None]]:
    """Texts made of random words, shared passages, copies and near copies, and odd rows."""
    rng = random.Random(seed)
    passages = [rng.choices(WORDS, k=rng.choice([25, 40, 80])) for _ in range(6)]
    rows: list[tuple[int, str | None]] = []
    for i in range(n):
        if rows and rng.random() < 0.3:
            copy = words(rng.choice(rows)[1])
            for _ in range(rng.choice([0, 1, 3])):
                if copy:
                    copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            text = " ".join(copy)
        else:
            parts = [rng.choices(WORDS, k=rng.randrange(60)) + rng.choice(passages)[rng.randrange(5) :] for _ in range(rng.randrange(3))]
            text = "\n".join("  ".join(p) for p in parts)
        rows.append((i, text))
    return [*rows, (n, None), (n + 1, ""), (n + 2, " \n\t"), (n + 3, "again " * 3000), (n + 4, "x" * 50_000)]


def frame(spark, rows, schema: str = "doc_id long, text string"):
    return spark.createDataFrame(rows, schema).repartition(4)
