"""Near words and usual forms against a comparison of all words with each other."""
import random
from collections import Counter

from playmart.llm.spelling_variants import document_words, near_pairs, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_machine_finds_each_near_pair_once():
    draw = random.Random(4)
    for _ in range(300):
        n = draw.randint(1, 6)
        short, long = (sorted({"".join(draw.choices("abé", k=k)) for _ in range(draw.randint(1, 25))}) for k in (n, n + 1))
        want = [(a, b) for i, a in enumerate(short) for b in short[i + 1:] + long if near(a, b)]
        assert sorted(near_pairs(short, long)) == sorted(want)


def expected(n: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for word in n:
        others = [w for w in n if near(w, word)]
        best = min(others, key=lambda w: (-n[w], w), default=None)
        out[word] = (n[word], len(others), *((best, n[best]) if best and n[best] >= 10 * n[word] else (None, None)))
    for word in n:
        root = word
        while out[root][2]:
            root = out[root][2]
        out[word] += (root,)
    return out


def test_variants_equal_a_comparison_of_all_words(spark):
    """Made-up words over few letters, some very frequent, with a chain of forms, long words and nulls."""
    draw = random.Random(6)
    n = Counter("".join(draw.choices("aé", k=draw.randint(7, 10))) for _ in range(900))
    n.update({"chained": 2, "chainet": 20, "chaintt": 200, "x" * 6000: 3, "x" * 5999 + "y": 30, "x" * 5999: 4, "seldomx": 1, "shorty": 50})
    n.update({w: 300 for w in draw.sample(sorted(n), 20) if len(w) < 11 and n[w] > 1})
    rows = [(w,) for w in n for _ in range(n[w])] + [(None,)] * 3
    found = spelling_variants(spark.createDataFrame(rows, "word string").repartition(5))
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    want = expected({w: k for w, k in n.items() if k >= 2 and len(w) >= 7})
    assert want["chained"][4] == "chaintt"
    assert {r["word"]: tuple(r[1:]) for r in found.collect()} == want


def test_words_of_documents(docs, no_docs, spark):
    rows = [(1, "Über-ÜBER the ROAD2road, naïve\nd'or"), (2, None), (3, ""), (None, "Ok")]
    words = document_words(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["id"] or 0, r["word"]) for r in words) == [
        (0, "ok"), *((1, w) for w in ("d", "naïve", "or", "road", "road", "the", "Über", "Über"))]
    assert spelling_variants(document_words(no_docs)).collect() == []
    assert spelling_variants(document_words(docs)).count() > 100
