"""Quality rules: plain counts, and how well a public tokenizer's vocabulary fits a text.

Text that a vocabulary was made for takes few tokens per character, hardly
falls back to single bytes, and spreads over many different tokens.  Each
language has its own usual values, so the accepted bands are taken from the
corpus itself: around the median of each language, as wide as a multiple of
its interquartile range.  Longer texts spread over more tokens, so entropy is
set against texts of like length.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tables import as_rows, stored, text_digest
from playmart.llm.text import SPACES, WordHasher, mixed, shingles, text_slices

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FIT = ("chars_per_token", "byte_share", "token_entropy")


def _within(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many flags are set within each text."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[at[1:]] - total[at[:-1]]


def repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in three-word windows found at least twice in it."""
    n = np.diff(first)
    covered = np.zeros(len(words) + 2, bool)
    owner = np.repeat(np.arange(len(n)), n)
    s = shingles(words, 3)
    inside = np.flatnonzero(owner[:len(s)] == owner[2:]) if len(s) else np.zeros(0, np.int64)
    s = mixed(s[inside] ^ mixed(owner[inside].astype(np.uint64)))
    in_order = np.sort(s)
    again = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    if len(again):
        begins = inside[np.isin(s, again)]
        for k in range(3):
            covered[begins + k] = True
    return _within(covered[:len(words)], first)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.split()]
    return len(lines) - len(set(lines))


def vocabulary_fit(encode, is_byte: np.ndarray, text: str) -> tuple[float, float, float]:
    """Characters per token, share of single-byte tokens, and entropy of the tokens in bits."""
    ids = np.array(encode(text), np.int64)
    if not len(ids):
        return 0.0, 0.0, 0.0
    count = np.bincount(ids)
    share = count[count > 0] / len(ids)
    return len(text) / len(ids), float(is_byte[ids].mean()), float(-(share * np.log2(share)).sum())


def _measure(model: bytes, least_words: int, most_repeated: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        is_byte = np.array([tokenizer.is_byte(i) for i in range(tokenizer.vocab_size())])
        is_byte[[tokenizer.piece_to_id(f"<0x{b:02X}>") for b in SPACES]] = False  # line breaks are no fallback
        hasher = WordHasher(SPACES)
        blank, symbol = np.zeros(256, bool), np.zeros(256, bool)
        blank[list(SPACES)], symbol[list(SYMBOLS)] = True, True
        for batch in batches:
            for i, j, data, at in text_slices(batch.column("text")):
                words, first = hasher(data, at)
                n = np.diff(first)
                repeats = repeated_words(words, first)
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(at[:-1], at[1:])]
                failed = (n < least_words) | (100 * repeats > most_repeated * n)
                fit = [(None,) * 3 if bad else vocabulary_fit(tokenizer.encode, is_byte, t.decode("utf-8", "replace"))
                       for t, bad in zip(texts, failed)]
                counts = [n, _within(((data & 0xC0) != 0x80) & ~blank[data], at), _within(symbol[data], at),
                          np.array([repeated_lines(t) for t in texts], np.int64), repeats]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(i, j - i) for c in ("id", "node", "lang")),
                     *(pa.array(x.astype(np.int64)) for x in counts), pa.array(failed),
                     *(pa.array(x, pa.float64()) for x in zip(*fit))],
                    names=["id", "node", "lang", *COUNTS, "base_failed", *FIT])
    return run


def quality_verdicts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", least_words: int = 50, most_repeated: int = 50,
                     width: float = 3.5) -> DataFrame:
    """The counts, the vocabulary measures and the verdict (``kept``) of each document.

    ``vocabulary`` is the path of a SentencePiece model with byte fallback.  A
    text of fewer than ``least_words`` words, or with over ``most_repeated``
    percent of them in repeated three-word windows, fails outright (null and
    empty texts do) and isn't tokenised.  Of the others, a text is kept if each measure lies
    within ``width`` interquartile ranges of its language's median, or within
    a twentieth of the median or 0.02, whichever is widest; too few byte tokens or too much
    entropy is no fault.  Entropy has a median for each doubling of the number of words.
    Documents without a language form one group.
    """
    with open(vocabulary, "rb") as f:
        model = f.read()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_digest(text_col).alias("node"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = ", ".join([f"id {kind}", "node binary", "lang string", *(f"{c} bigint" for c in COUNTS), "base_failed boolean",
                        *(f"{c} double" for c in FIT)])
    measured = stored(texts.mapInArrow(_measure(model, least_words, most_repeated), schema), "quality-measures")
    measured = measured.withColumn("doublings", F.floor(F.log2("n_words")))

    def usual(measures: tuple[str, ...], *group: str) -> DataFrame:
        return measured.where("not base_failed").groupBy(*group).agg(
            *(F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(f"usual_{c}") for c in measures))

    bands = usual(FIT[:2], "lang").join(usual(FIT[2:], "lang", "doublings"), "lang")

    def off(c: str):  # above the median: positive
        q = F.col(f"usual_{c}")
        return (F.col(c) - q[1]) / F.greatest(width * (q[2] - q[0]), 0.05 * q[1], F.lit(0.02))

    fits = (F.abs(off("chars_per_token")) <= 1) & (off("byte_share") <= 1) & (off("token_entropy") >= -1)
    return measured.join(bands, ["lang", "doublings"], "left").select(
        "id", "node", "lang", *COUNTS, "base_failed", *FIT,
        (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept"))


def good_documents(docs: DataFrame, vocabulary: str, text_col: str = "text", lang_col: str = "lang",
                   **options) -> DataFrame:
    """``docs`` without the documents that the rules reject."""
    verdicts = quality_verdicts(docs, vocabulary, text_col=text_col, lang_col=lang_col, **options)
    bad = verdicts.where("not kept").select("node", "lang").distinct()
    rows = as_rows(docs, node=text_digest(text_col), lang=F.coalesce(F.col(lang_col).cast("string"), F.lit("")))
    return rows.where("node is not null").join(bad, ["node", "lang"], "left_anti").select("row.*")
