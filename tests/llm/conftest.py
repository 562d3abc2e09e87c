import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, row int"


def prose(seed: int, n: int) -> str:
    """``n`` made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Made-up documents: copies, an edited copy, shared passages, nulls, repeats, and columns named like internal ones."""
    long = prose(1, 300)
    edited = long.replace(long.split()[150], "changed").replace(long.split()[40], "again")
    passage = prose(2, 90)
    texts = [long, long, edited, prose(3, 120) + " " + passage + " " + prose(4, 60), passage + "\n" + prose(5, 100),
             prose(6, 200), "", None, "ab", "é" * 700, "same same same " * 60, prose(7, 4000), " \n\t", prose(8, 80)]
    rows = [(i, t, None if i == 5 else "en", None if i == 6 else f"s{i % 3}", 0, "clash", i) for i, t in enumerate(texts)]
    return rows + [rows[5], (None, prose(9, 100), "en", "s0", 0, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
