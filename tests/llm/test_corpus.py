"""Each corpus operator against a brute-force version, a round trip or planted cases."""
import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import passage_dedup
from playmart.llm.near_duplicates import (
    edit_similarity,
    near_duplicates,
    one_of_each,
    possible_links,
    word_profiles,
)
from playmart.llm.packing import packed_sequences
from playmart.llm.phrase_index import benchmark_matches, phrase_index, without_benchmark
from playmart.llm.quality_rules import COUNTS, good_documents, quality_verdicts
from playmart.llm.quality_votes import fit, scored
from playmart.llm.repeated_passages import repeated_passages, without_repeats
from playmart.llm.shards import shuffled_shards
from playmart.llm.tables import text_digest
from playmart.llm.token_files import DocumentEncoder, read_tokens, write_tokens
from playmart.llm.url_rules import UrlRule, judged_pages
from playmart.llm.web_archive import capture_history, merge_runs, parse_records, read_archives, write_archives
from tests.llm.conftest import prose


def same_rows(a, b):
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_near_duplicates_find_copies_and_edits_only(docs):
    found = near_duplicates(docs).collect()
    assert len(found) == 16
    classes = {r["id"]: r["class_id"] for r in found}
    assert [classes[i] for i in (0, 1, 2)] == [0, 0, 0]
    assert all(classes[i] == i for i in classes if i not in (1, 2))
    assert sum(r["keeper"] for r in found if r["class_id"] == 0) == 1


def test_near_duplicates_find_every_pair_within_one_group(spark):
    # Made-up texts: all share 60 of 90 words, and so their sketches, but only pairs of them are near copies.
    rng, shared, rows = random.Random(5), [f"shared{i}" for i in range(60)], []
    for i in range(12):
        own = [f"own{i}x{j}" for j in range(30)]
        rows.append((2 * i, " ".join(shared + own)))
        for j in rng.sample(range(30), 3):
            own[j] = f"changed{i}x{j}"
        rows.append((2 * i + 1, " ".join(shared + own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r["id"]: r["class_id"] for r in near_duplicates(docs, shingle=1, sketches=2, picks=1).collect()}
    assert classes == {i: i - i % 2 for i in range(24)}


def test_pairs_that_may_be_links_include_all_links():
    rng = random.Random(6)
    texts = [[rng.randrange(40) for _ in range(rng.choice([0, 1, 9, 10, 12, 600]))] for _ in range(60)]
    texts += [[w if rng.random() > 0.1 else 99 for w in text] for text in texts] + [[7] * 900, [7] * 1000, [8] * 900]
    words = np.array([w for text in texts for w in text], np.uint64)
    first = np.cumsum([0, *map(len, texts)])
    part = np.arange(len(texts)) % 2
    for parts in (0 * part, part):
        i, j = possible_links(word_profiles(words, first), np.diff(first), np.arange(len(texts)), parts, 0.8)
        found = {(min(p), max(p)) for p in zip(i.tolist(), j.tolist())}
        links = {(a, b) for b in range(len(texts)) for a in range(b) if (parts is not part or part[a] != part[b])
                 and texts[a] and edit_similarity(np.array(texts[a]), np.array(texts[b]), 0.8)}
        assert links <= found and (120, 121) in found and (120, 122) not in found
        i, j = possible_links(word_profiles(words, first), np.diff(first), np.arange(len(texts)), parts, 0.8, spanning=True)
        few = {(min(p), max(p)) for p in zip(i.tolist(), j.tolist())}
        assert few <= found and 0 < len(few) < len(texts)


def test_near_duplicates_find_nearly_all_pairs_just_above_the_similarity(spark):
    """Made-up pairs of texts that differ in 18 of 100 words."""
    draw, texts = random.Random(5), []
    for i in range(150):
        a = prose(1000 + i, 100).split()
        b, new = list(a), prose(5000 + i, 18).split()
        for k, word in zip(draw.sample(range(100), 18), new):
            b[k] = word + "x"
        texts += [" ".join(a), " ".join(b)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    classes = {r["id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert sum(classes[i] == classes[i + 1] for i in range(0, 300, 2)) >= 145
    assert all(classes[i] in (i, i - i % 2) for i in classes)


def test_one_of_each_keeps_columns_and_one_row_of_a_class(docs, no_docs):
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    same_rows([r["doc_id"] for r in kept.collect()], [None, 0, *range(3, 14)])
    assert {r["node"] for r in kept.collect()} == {"clash", None}
    assert one_of_each(no_docs).count() == 0


def test_edit_similarity_counts_words_matched_in_order():
    a = np.arange(100, dtype=np.uint64)
    assert edit_similarity(a, a, 0.8) == 1
    assert edit_similarity(a, a[5:], 0.8) == pytest.approx(190 / 195)
    assert edit_similarity(a, a[::-1].copy(), 0.8) == 0
    assert edit_similarity(a, np.r_[a[50:], a[:50]], 0.8) == 0


def repeated_bytes(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        yield int(gone.sum()), hashlib.sha256(bytes(np.frombuffer(d, np.uint8)[~gone])).hexdigest()


@pytest.mark.parametrize("length", [30, 400])
def test_repeated_passages_equal_brute_force(docs, rows, length):
    cut = repeated_passages(docs, length=length)
    joined = docs.withColumn("node", text_digest("text")).join(cut.drop("text"), "node", "left").collect()
    got = [(r["doc_id"], sum(s["to"] - s["from"] for s in r["spans"] or []),
            r["kept_sha256"] or hashlib.sha256((r["text"] or "").encode()).hexdigest()) for r in joined]
    want = [(r[0], *x) for r, x in zip(rows, repeated_bytes([r[1] for r in rows], length))]
    same_rows(got, want)


def test_cut_texts_stay_valid_and_documents_keep_their_columns(docs, no_docs):
    rest = {r["doc_id"]: r for r in without_repeats(docs).collect()}
    assert set(rest) == {None, 2, 3, 4, 6, 7, 8, 11, 12, 13}
    assert len(rest[3]["text"]) < 1100 and rest[3]["node"] == "clash"
    assert without_repeats(no_docs).count() == 0


def test_repeated_runs_of_words_are_cut_however_short_and_spaced(spark):
    """Made-up texts that share 51 words in under 400 bytes, 50 words, or a long string without blanks."""
    shared, fewer, solid = prose(20, 51).split(), prose(21, 50), prose(22, 120).replace(" ", "")
    assert len(" ".join(shared)) < 400 < len(solid)
    a, b, c, d, e, f = (prose(30 + i, 60) for i in range(6))
    texts = [f"{a} {' '.join(shared)} {b}", "\n".join([c, *shared, d]), f"{e} {fewer} Q{solid}", f"{f} {fewer} R{solid}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    want = {0: f"{a} {b}", 1: f"{c} {d}", 2: f"{e} {fewer} Q", 3: f"{f} {fewer} R"}
    rest = {r["doc_id"]: " ".join(r["text"].split()) for r in passage_dedup(spark, docs, "").collect()}
    assert rest == {i: " ".join(t.split()) for i, t in want.items()}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_matches_equal_brute_force(spark, docs, rows, no_docs):
    passage = rows[4][1].split("\n")[0].split()
    items = [(1, " ".join(passage[5:30]).upper()), (10, "Ab"), (2, prose(77, 30)), (3, None), (None, "same, same"),
             (4, " ".join(passage[40:50])), (4, " ".join(passage[40:50]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = benchmark_matches(phrase_index(docs), benchmark).collect()
    windows = {}
    for i, t in items:
        w = WORD.findall((t or "").lower())
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add("" if i is None else str(i))
    want = []
    for r in rows:
        w, names = WORD.findall((r[1] or "").lower()), set()
        hit = [False] * len(w)
        for x, own in windows.items():
            for k in range(len(w) - len(x) + 1):
                if tuple(w[k:k + len(x)]) == x:
                    hit[k:k + len(x)] = [True] * len(x)
                    names |= own
        want.append((r[0], len(w), sum(hit), sorted(names)))
    same_rows([(r["id"], r["n_words"], r["n_hit"], r["items"]) for r in found], want)
    assert {r["doc_id"] for r in without_benchmark(docs, benchmark).collect()} == {r[0] for r in want if not r[2]}
    assert without_benchmark(no_docs, benchmark).count() == 0


def test_a_phrase_with_a_word_added_is_a_near_match(spark, docs, rows):
    words = rows[13][1].split()[20:32]
    benchmark = spark.createDataFrame([(1, " ".join(words[:5] + ["extra"] + words[5:]))], "item_id int, text string")
    found = {r["id"]: r for r in benchmark_matches(phrase_index(docs), benchmark, size=14).collect()}
    assert found[13]["n_hit"] == 0 and all(not r["items"] for r in found.values())
    short = spark.createDataFrame([(1, " ".join(words[:5] + words[6:]))], "item_id int, text string")
    assert {r["id"]: r["near_items"] for r in benchmark_matches(phrase_index(docs), short, size=11).collect()}[13] == ["1"]


def test_quality_counts_equal_brute_force(docs, rows, no_docs, vocabularies):
    model = f"{vocabularies}/piece_bpe_32k.model"
    found = quality_verdicts(docs, model).collect()
    want = []
    for r in rows:
        text = r[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        three = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(three)
        covered = {i + k for i, x in enumerate(three) if often[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        want.append((r[0], len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                     len(lines) - len(set(lines)), len(covered)))
    same_rows([(r["id"], *(r[c] for c in COUNTS)) for r in found], want)
    kept = {r["id"] for r in found if r["kept"]}
    assert {0, 1, 2, 3, 4, 11} <= kept and not kept & {6, 7, 8, 9, 10, 12}
    assert {r["doc_id"] for r in good_documents(docs, model).collect()} == kept
    assert good_documents(no_docs, model).count() == 0


def test_quality_rules_reject_most_junk_and_hardly_any_good_text(spark, data_root, vocabularies):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    found = quality_verdicts(docs, f"{vocabularies}/piece_bpe_32k.model").where("not base_failed")
    kept = {0: [], 1: []}
    for r in found.join(labels, F.col("id") == F.col("doc_id")).select("quality", "kept").collect():
        kept[r["quality"]].append(r["kept"])
    assert np.mean(kept[0]) < 0.4 and np.mean(kept[1]) > 0.97


def test_packing_holds_every_character_and_keeps_sources_apart(docs, rows, no_docs):
    found = packed_sequences(docs, capacity=1500).collect()
    length = Counter()
    held, sources = {}, {r[0]: r[3] for r in rows}
    for r in found:
        length[r["id"]] += r["length"]
        if r["length"]:
            held.setdefault(r["sequence"], []).append((r["offset"], r["length"], sources[r["id"]]))
    want = Counter()
    for r in rows:
        want[r[0]] += len(r[1] or "")
    assert length == want
    for own in held.values():
        own.sort(key=lambda x: x[0])
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(own, own[1:])) and own[-1][0] + own[-1][1] <= 1500
        assert len({s for *_, s in own}) == len(own)
    assert packed_sequences(no_docs).count() == 0


def test_shards_hold_all_rows_in_equal_numbers(docs, rows, no_docs):
    found = shuffled_shards(docs, shards=5, bucket_bytes=2000).collect()
    same_rows([tuple(r["record"]) for r in found], rows)
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(5)}
    assert all(x == list(range(len(x))) for x in slots.values()) and {len(x) for x in slots.values()} == {3, 4}
    assert shuffled_shards(no_docs, shards=5).count() == 0


def test_token_files_give_back_all_ids_in_order(spark, docs, rows, no_docs, vocabularies, scratch):
    name = f"{vocabularies}/byte_bpe_50k.json"
    write_tokens(docs, f"{scratch}/tokens", name, end_id=2, shard_bytes=3000)
    tokenizer, start, want = Tokenizer.from_file(name), 0, []
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((r[0], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    same_rows([tuple(r) for r in read_tokens(spark, f"{scratch}/tokens").collect()], want)
    write_tokens(no_docs, f"{scratch}/none", name, end_id=2)
    assert read_tokens(spark, f"{scratch}/none").count() == 0


def test_archives_round_trip_in_global_order(spark, scratch):
    mark = "WARC/1.1\r\nWARC-Type: response\r\n\r\n"  # made up: a page that quotes an archive
    pages = [(1, "http://b.org/x", "<p>é</p>"), (2, "https://a.b.org/y\r\nz", "<p>é</p>"), (3, None, None), (4, "", ""),
             (5, "http://b.org/x", mark * 3), (None, "u", "n"), (6, "http://b.org/x", "<p>é</p>")]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3), scratch + "/w")
    found = capture_history(read_archives(spark, scratch + "/w"), at_once=2).collect()
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    want = [(i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
             "response" if i in (None, last[h or ""]) else "revisit", None if i in (None, last[h or ""]) else last[h or ""])
            for i, _, h in pages]
    same_rows([(r["id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found], want)
    order = [(r["url_key"], r["id"] or 0) for r in sorted(found, key=lambda r: (r["range"], r["position"]))]
    assert order == sorted(order)


def test_loser_tree_merges_any_number_of_runs():
    for k in range(8):
        runs = [sorted((i * 7919 + j * 104729) % 50 for j in range(i * 3 % 5)) for i in range(k)]
        runs = [[(x,) for x in r] for r in runs]
        assert list(merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_a_mark_inside_a_block_does_not_end_it():
    block = b"a WARC/1.1\r\n b"
    raw = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    parts = [("f", x) for x in (raw * 2).split(b"WARC/1.")]
    assert [b for _, _, b in parse_records(parts)] == [block, block]
    with pytest.raises(ValueError, match="cut off"):
        list(parse_records([*parts[:-1], (parts[-1][0], parts[-1][1][:-9])]))


def test_url_rules_choose_the_longest_that_fits(spark):
    rules = [UrlRule("||org/", "allow", "org/"), UrlRule("||b.org/es/", "block", "b.org/es/"), UrlRule("/ads^", "block"),
             UrlRule("|x.net/a*z|", "block", "x")]
    urls = {"http://B.org/es/1": "b.org/es/", "https://a.b.org/es/": "b.org/es/", "http://cb.org/es/": "org/",
            "http://b.org": None, "http://b.org?x.org/": None, "http://b.com/ads?x": None, "http://x.net/abz": "x",
            "http://x.net/abzz9": None, "no url": None, "": None, None: None}
    pages = spark.createDataFrame([(u, i) for i, u in enumerate(urls)] * 2, "url string, host int")
    found = {r["page"]["url"]: r for r in judged_pages(pages, rules).collect()}
    assert {u: r["rule"] for u, r in found.items()} == urls
    assert found["http://b.com/ads?x"]["verdict"] == "block" and found[None]["verdict"] == "allow"
    assert judged_pages(pages, rules).count() == 22


def test_votes_score_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs, labels, training=F.col("doc_id") % 4 != 0)
    scores = scored(docs, model).where("id % 4 = 0").join(labels, F.col("id") == F.col("doc_id")).collect()
    right = [(r["score"] >= 0.3) == (r["quality"] == 1) for r in scores]
    assert len(right) > 50 and sum(right) / len(right) > 0.95


def test_votes_do_not_depend_on_neighbouring_rows(spark, docs):
    """Made-up texts of which one ends in the word that the next begins with."""
    labels = spark.createDataFrame([(i, i % 2) for i in range(14)], "doc_id bigint, quality int")
    model, texts = fit(docs, labels, training=F.lit(True)), [prose(3, 9) + " the", "the end of it", "of it", "it is"]
    one, other = (spark.createDataFrame([(t,) for t in order], "text string").withColumn("doc_id", F.col("text")).coalesce(1)
                  for order in (texts, texts[::-1]))
    found = [{r["id"]: pytest.approx(r["score"], abs=1e-6) for r in scored(d, model).collect()} for d in (one, other)]
    assert found[0] == {k: v.expected for k, v in found[1].items()}


def test_votes_need_no_text_and_no_labels(docs, spark):
    labels = spark.createDataFrame([(0, 1)], "doc_id bigint, quality int")
    one = {r["id"]: r["score"] for r in scored(docs, fit(docs, labels, training=F.lit(True))).collect()}
    assert one[0] == pytest.approx(1) and one[6] == one[7] == 0
    assert {r["score"] for r in scored(docs, fit(docs, labels, training=F.lit(False))).collect()} == {0}


def test_words_split_as_the_tokenizer_splits_them():
    """Texts made up from the pieces that decide where a word ends."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = DocumentEncoder(f.read(), piece=7)
    draw = random.Random(1)
    parts = ["'s", "'ll", "'", "re", "ve", "t", "d", " ", "  ", "\n", "a", "é", "1", "²", "-", " '", "€", "中", " "]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(5000)]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == want
