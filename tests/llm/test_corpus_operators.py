"""Operators against plain computations on small rows that the tests build."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import time
import tracemalloc
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickledger.llm import (bpe, exact_dedup, fuzzy_hash, language, mixing, personal_data, repeated_passages, simhash,
                             url_filter, web_archive)
from clickledger.llm.components import connected_components
from clickledger.session import new_work_dir


def new_index(spark):
    return exact_dedup.DigestIndex(spark, new_work_dir(spark, "test-index"), f"index_{uuid.uuid4().hex}", buckets=4)


def test_exact_dedup_keeps_the_largest_id_and_remembers(spark, odd_docs):
    index = new_index(spark)
    for _ in range(2):  # adding a batch again changes nothing
        found = {r.doc_id: r for r in exact_dedup.mark_duplicates(odd_docs, index).collect()}
        assert (found[1].keep_id, found[1].kept, found[1].group_size) == (2, False, 2)
        assert found[3].keep_id == 4 and found[4].kept and found[8].kept and found[9].kept
        assert found[1].text_sha256 == hashlib.sha256(b"hello world again").hexdigest()
    later = exact_dedup.mark_duplicates(odd_docs.where("doc_id = 1").selectExpr("99L as doc_id", "text"), index).first()
    assert (later.keep_id, later.kept) == (2, False)


def test_dropping_duplicates_keeps_rows_whole(spark, odd_docs):
    kept = exact_dedup.drop_duplicates(odd_docs, new_index(spark))
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 4, 5, 6, 7, 8, 9, 10, 11]
    assert exact_dedup.drop_duplicates(odd_docs.limit(0), new_index(spark)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(51, 60)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 10 for i in range(10, 31)}, **{i: 50 for i in range(50, 60)}}


@pytest.mark.parametrize("shard_rows", [10_000, 60])
def test_similar_fingerprints_are_linked_as_by_brute_force(spark, shard_rows):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2 ** 63, 150, np.uint64)
    flips = [s ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 3, np.uint64)) for s in seeds for _ in (1, 2)]
    prints = np.unique(np.concatenate([seeds, np.array(flips, np.uint64)]))
    parent = np.arange(len(prints))
    simhash._unite(parent, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3))
    want = simhash._roots(parent, np.arange(len(prints)))
    nodes = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view("i8"))], "fingerprint long, node long")
    links = simhash.similar_links(nodes, 3, shard_rows)
    got = dict(map(tuple, connected_components(links).collect()))
    assert [got.get(i, i) for i in range(len(prints))] == want.tolist()


def test_near_duplicates_handle_odd_rows(odd_docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert found[3].fingerprint == "0" * 16 and found[4].component_id == 3 and found[2].component_id == 1
    assert simhash.drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def first_occurrence_removal(rows):
    """Plain statement of the rule: drop bytes covered by an earlier document's string."""
    first, result = {}, {}
    for doc_id, text in sorted(rows):
        data, covered = text.encode(), bytearray(len(text.encode()))
        for i in range(len(data) - 49):
            if first.get(data[i:i + 50], doc_id) < doc_id:
                covered[i:i + 50] = b"\1" * 50
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc_id)
        result[doc_id] = bytes(c for c, gone in zip(data, covered) if not gone)
    return result


@pytest.mark.parametrize("array_bytes", [10 ** 6, 300])
def test_repeated_passages_match_the_plain_rule(spark, monkeypatch, array_bytes):
    monkeypatch.setattr(repeated_passages.first_documents, "__defaults__", (array_bytes,))
    rng = random.Random(5)
    passages = ["".join(rng.choice("abé \0") for _ in range(rng.randint(20, 160))) for _ in range(25)]
    rows = [(i, "".join(p[rng.randint(0, 9):] for p in rng.choices(passages, k=rng.randint(0, 5)))) for i in range(80)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 2000)
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == first_occurrence_removal(rows)


def test_surroundings_of_a_short_footer_do_not_meet(spark):
    rng = random.Random(2)
    footer = "all rights reserved by the publisher"
    texts = ["".join(rng.choices("abcdefgh ", k=90)) + footer + "".join(rng.choices("abcdefgh ", k=90)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    common = repeated_passages.common_landmarks(docs, sum(map(len, texts)), 3000)
    runs = repeated_passages.Runs([t.encode() for t in texts], 1, common)
    assert np.unique(runs.key, return_counts=True)[1].max() < 40
    found = repeated_passages.remove_repeated_passages(docs, 3000).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == first_occurrence_removal(enumerate(texts))


def test_repeated_passages_handle_odd_rows(odd_docs):
    found = repeated_passages.remove_repeated_passages(odd_docs).collect()
    assert len(found) == 13 and all(r.kept is not None for r in found)
    assert repeated_passages.remove_repeated_passages(odd_docs.limit(0)).count() == 0


def test_tokens_equal_the_tokenizers_library(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for row in bpe.tokenize(odd_docs, path).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_mix_reaches_targets_and_is_repeatable(spark, odd_docs):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 490)], "source string, size long")
    rows = {r.source: r for r in mixing.source_targets(sizes).collect()}
    assert rows["a"].target == 30 and sum(r.target for r in rows.values()) == pytest.approx(2000)
    assert rows["c"].target == pytest.approx(3 * rows[None].target)
    plan = sorted(map(str, mixing.planned_copies(odd_docs).collect()))
    assert plan == sorted(map(str, mixing.planned_copies(odd_docs).collect())) and len(plan) == 13
    even = spark.createDataFrame([(i, "a " * (1 + i % 90), f"s{i % 7}") for i in range(3500)], "doc_id long, text string, source string")
    for row in mixing.planned_copies(even).groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert row.taken % row.target < 0.01 * row.target or row.taken % row.target > 0.99 * row.target
    mixed = mixing.mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == sum(r.copies for r in mixing.planned_copies(odd_docs).collect())
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    found = language.identify_languages(docs.where("doc_id % 3 = 0"), language.learn_profiles(docs.where("doc_id % 3 > 0")))
    right = found.join(docs, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.95


def test_language_of_texts_without_letters(odd_docs):
    found = {r.doc_id: r for r in language.identify_languages(odd_docs, language.learn_profiles(odd_docs)).collect()}
    assert [found[i].lang_pred for i in (3, 4, 5)] == ["und"] * 3 and found[8].lang_pred in ("en", "fr")
    assert language.keep_identified(odd_docs).columns == odd_docs.columns
    assert language.keep_identified(odd_docs.limit(0)).count() == 0


def test_personal_data_spans(odd_docs):
    # Made-up contact data.
    text = "Ünal: a.b@mail.example.com, +1 (202) 555-0143; 10.0.0.300, 10.0.0.30, 4111 1111 1111 1111"
    standard, added = personal_data.find_spans([text, "call 555 0188 now", "in 2015 we sold 300 items"],
                                               personal_data.ShapeField())
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in standard[0]] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (202) 555-0143")]
    assert added[1] == [(3, 5, 13)] and added[2] == []
    assert personal_data.find_personal_data(odd_docs).count() == 13


class AllPhones:
    """Labels every word as part of a phone number."""

    def decode(self, sequences):
        return [[4] * len(words) for words in sequences]


def test_numbers_side_by_side_are_separate_spans():
    # Made-up phone numbers.
    texts = ["+1 202 555 0143, 555 0188", "555 0142; 555 0188.", "555 0142,+1 202 555 0143", "(+1 202 555 0143)x"]
    standard, added = personal_data.find_spans(texts, AllPhones())
    assert [[t[a:b] for _, a, b in s] for t, s in zip(texts, standard)] == [
        ["+1 202 555 0143"], [], ["+1 202 555 0143"], ["+1 202 555 0143"]]
    assert [[t[a:b] for _, a, b in s] for t, s in zip(texts, added)] == [
        ["555 0188"], ["555 0142", "555 0188"], ["555 0142"], []]


def test_long_addresses_are_found():
    address = "office" * 8 + "@server1"  # made up
    _, added = personal_data.find_spans([f"write to {address} about the keys"], personal_data.ShapeField())
    assert added == [[(0, 9, 9 + len(address))]]


def test_archives_return_every_page(spark):
    long = "<p>" + "payload " * 200
    rows = [(1, "http://a.example/x", long), (2, None, long), (3, "http://b.example/é\n", "short"), (4, "", "short"),
            (5, "http://c.example", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = web_archive.write_archives(web_archive.with_references(pages), new_work_dir(spark, "test-archive"))
    found = {r.page_id: r for r in web_archive.read_archives(files).collect()}
    assert (found[1].record_type, found[1].refers_to, found[1].payload_bytes) == ("revisit", 2, len(long))
    assert bytes(found[2].payload).decode() == long and found[1].payload_digest == hashlib.sha1(long.encode()).hexdigest()
    assert [found[i].record_type for i in (3, 4, 5)] == ["response"] * 3 and found[5].payload_bytes == 0
    assert [found[i].url for i in (1, 2, 4)] == ["http://a.example/x", None, ""]
    none = web_archive.write_archives(web_archive.with_references(pages.limit(0)), new_work_dir(spark, "none"))
    assert none.count() == 0 and web_archive.read_archives(none).count() == 0


def test_url_rules_and_model(spark):
    urls = ["https://WWW.Shop.example/ads/x?q", "http://shop.example", "ftp:/none", None,
            "http://casino-bets.example/free/win", "http://citylibrary.example/en/books"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = [("allow", "shop.example/"), ("block", "shop.example/ads/")]
    found = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.train_url_model(spark), rules).collect()}
    assert tuple(found[0])[1:] == ("www.shop.example", "/ads/x", "shop.example/ads/", "block")
    assert (found[1].rule, found[2].host, found[3].path) == (None, "", "")
    assert (found[4].verdict, found[5].verdict) == ("block", "allow")


def test_caches_have_a_ceiling():
    rng = random.Random(9)
    cache = bpe._Remembered(str.encode, limit=100_000)
    texts = ["".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(rng.choice([2, 5, 500]))) for _ in range(5000)]
    assert all(cache[t] == t.encode() for t in texts * 2)
    held = sum(sys.getsizeof(k) + sys.getsizeof(v) + bpe.ENTRY_BYTES for k, v in cache.items())
    assert 90_000 < held < 101_000 and max(map(len, cache)) <= bpe.CACHED_CHARS


def test_texts_that_share_an_id_are_judged_apart(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(1, text), (2, text + " more"), (3, text + " end"), (3, "something else")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted([text, text + " end", "something else"])


def test_documents_without_any_language_stay(odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.keep_identified(unlabelled).count() == 13


def test_digests_in_several_batches(spark, odd_docs):
    found = [sorted(map(str, exact_dedup.mark_duplicates(odd_docs, new_index(spark), n).collect())) for n in (1, 2, 5)]
    assert found[0] == found[1] == found[2]


def test_long_texts_of_numbers_are_read_in_steps():
    field = personal_data.ShapeField()
    rng = random.Random(4)
    numbers = " ".join(str(rng.randint(0, 10 ** 6)) for _ in range(40_000))
    tracemalloc.start()
    _, added = personal_data.find_spans(["call 555 0188 now"] * 511 + [numbers + " call 555 0188 now"], field)  # made up
    assert tracemalloc.get_traced_memory()[1] < 150_000_000
    tracemalloc.stop()
    assert added[:511] == [[(3, 5, 13)]] * 511
    sequence = [numbers.split()[:500], ["call", "555", "0188"], []]
    whole = field.decode(sequence)
    assert [len(w) for w in whole] == [500, 3, 0] and whole[1] == [0, 4, 4]


def test_long_runs_of_digits_take_seconds():
    field, began = personal_data.ShapeField(), time.monotonic()
    for text in ("1" * 10 ** 6, "a" * 10 ** 6 + "@", "1." * 10 ** 5, "a@" * 10 ** 5):
        assert personal_data.find_spans([text], field)[0][0] == [(1, 8 * i, 8 * i + 7) for i in range(25_000) if text[1] == "."]
    assert time.monotonic() - began < 20


def test_the_field_finds_unseen_forms():
    # Made-up contact data in sentences that are not among the training ones.
    told = ["Please phone 555 0123 before Friday", "his office number: (312) 555-0176", "text me at 415-555-0102 please",
            "call 020 7946 0018 for a table", "You may ring 0161 496 0777 at night", "send it to maria@localhost today",
            "questions go to help@mailhost now", "write to k.jones@intranet about it", "the host 192.168.4.20:8080 is slow",
            "our card 4222-2222-2222 was lost", "fax (020) 7946-0991 is off"]
    plain = ["The war of 1870 lasted 10 months", "It has 320 pages and 12 maps", "room 14 opens at 9:30",
             "They sold 4,500 units in 2019", "section 3.2 has 7 tables", "He ran 100 metres in 10.2 seconds",
             "about 60% of 900 people", "bus 24 leaves at 17:45", "build 7.4.1 came on 2021-03-09"]
    standard, added = personal_data.find_spans(told + plain, personal_data.ShapeField())
    found = [bool(a or s) for a, s in zip(added, standard)]
    assert sum(found[:len(told)]) >= 0.8 * len(told) and sum(found[len(told):]) <= 1


def test_fingerprints_find_edited_texts():
    rng = random.Random(1)
    texts = [" ".join(str(rng.getrandbits(30)) for _ in range(300)) for _ in range(20)]
    prints = [fuzzy_hash.fuzzy_hash(t) for t in texts]
    edited = [fuzzy_hash.fuzzy_hash(t[:1000] + "an insertion" + t[1000:]) for t in texts]
    assert fuzzy_hash.fingerprint_likeness(prints, edited).min() > 0.8
    assert fuzzy_hash.fingerprint_likeness(prints, prints[1:] + prints[:1]).max() == 0
    assert fuzzy_hash.fingerprint_likeness(["3::", None], ["3::", "3::"]).tolist() == [1, 0]
