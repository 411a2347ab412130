"""Made-up documents for the corpus operators, with the odd rows that real tables have."""

import random

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vo", "pel", "dra", "é", "ñu", "x"]
SCHEMA = "doc_id long, text string, lang string, text_key string, row int, words string, id_key string"


def prose(seed, n_words):
    """Random words with full stops."""
    r = random.Random(seed)
    words = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(n_words)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def table(spark, texts):
    """Documents with ids from 0 on and columns whose names the operators use themselves."""
    rows = [(i if isinstance(i, int) else None, t, "en", "k", 1, "w", "i") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Null, empty and wordless texts, a very long one, repeated rows and missing ids."""
    return [(0, None), (1, ""), (2, "!!! ... %%%"), (3, prose(3, 30_000)), (4, prose(4, 50)), (4, prose(4, 50)),
            ("none", prose(5, 40)), ("none", None), (7, "a"), (8, "\x00﻿ a b")]
