"""Small made-up tables for the text operators, odd rows included."""

import random

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "tu", "so", "ra", "ne") for b in ("n", "rt", "sk", "l", "mp", "d", "st", "g")]
SCHEMA = "doc_id long, text string, source string, id string, size string, word string, _slot string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def documents(spark, texts, sources=("a", "b", None)):
    """Rows (doc_id, text, source) with further columns whose names the operators use themselves."""
    rows = [(k, t, sources[k % len(sources)], "x", None, "y", "z") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


# Null, empty, blank, one word, a very long text, and a repeated one.
ODD = [None, "", " \n", "word", prose(1, 60_000), prose(2, 80), prose(2, 80)]
