"""Operators for training data on small built tables: odd rows, brute force and round trips."""

import gzip
import hashlib
import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewhouse.llm import (
    exact_dedup, fertility, language_id, mixing, order_minhash, packing, quality_classifier, url_filter, viterbi_count, warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size int, label string"


def words(count, seed, stock=400):
    chance = random.Random(seed)
    return [f"w{chance.randrange(stock)}" for _ in range(count)]


def documents(spark, rows):
    """Documents with extra columns whose names clash with those of results."""
    rows = [(i, text, lang, source, "x", 1, None) for i, text, lang, source in rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs in every column, empty and very long texts, and repeated rows."""
    long_text = " ".join(words(60_000, 1))
    return documents(spark, [
        (1, "Some plain text.", "en", "a"), (1, "Some plain text.", "en", "a"), (2, "some PLAIN text.", "en", None),
        (3, None, None, None), (4, "", "fr", "b"), (5, " \n\t ", "fr", "b"), (None, "No id here", "en", "a"),
        (6, long_text, "en", "c"), (7, long_text + " end", "en", "c"), (8, "É漢🙂 <|endoftext|>", None, "b")])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_match_brute_force(odd, weak):
    """Also with a fingerprint so weak that most blocks share one."""
    fingerprint = (lambda block: F.length(block) % 3) if weak else F.xxhash64
    rows = exact_dedup.exact_copies(odd, fingerprint=fingerprint).collect()
    texts = [(row.doc_id, exact_text(row.text)) for row in odd.collect()]
    assert len(rows) == len(texts)
    for row in rows:
        text = dict(texts)[row.doc_id]
        same = [doc_id for doc_id, other in texts if other == text]
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.group_size == len(same) and row.keep_id == max((i for i in same if i is not None), default=None)
    assert {row.doc_id for row in rows if row.kept} == {None, 2, 4, 5, 6, 7, 8}


def exact_text(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_block_names_of_random_strings(spark):
    chance = random.Random(3)
    texts = ["".join(chance.choices("ab", k=chance.randrange(12))) for _ in range(300)]
    rows = exact_dedup.exact_copies(documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]), block_bytes=2).collect()
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text, []).append(i)
    assert all(row.keep_id == max(groups[texts[row.doc_id]]) and row.group_size == len(groups[texts[row.doc_id]]) for row in rows)


def test_targets_are_capped_and_reshared(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 400), ("c", 300), (None, 200)], "source string, source_size long")
    targets = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    # a is limited to 200; the other 1,300 are shared 2 : 1 : 5, which exceeds NULL's limit of 400; then 2 : 1.
    assert targets == pytest.approx({"a": 200, "b": 600, "c": 300, None: 400})


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(words(20 + i % 30, i)), "en", "abc"[i % 7 % 3]) for i in range(600)]
    docs = documents(spark, rows)
    mix = mixing.mix_sizes(docs).toPandas()
    mix["source"] = mix["doc_id"].map({row[0]: row[3] for row in rows})
    for _, group in mix.groupby("source"):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 50
        assert (group["taken"] <= 2 * group["size"]).all() and group["size"].sum() == group["source_size"].iloc[0]
    again = mixing.mix_sizes(docs.repartition(5)).toPandas()
    assert dict(zip(mix.doc_id, mix.taken)) == dict(zip(again.doc_id, again.taken))
    copies = mixing.mixed(docs).groupBy("doc_id").count().toPandas()
    times = {i: taken // size for i, taken, size in zip(mix.doc_id, mix.taken, mix["size"]) if taken}
    assert dict(zip(copies["doc_id"], copies["count"])) == times


def test_classifier_keeps_good_and_rejects_noise(spark):
    # Invented noise: words with symbols attached.
    rows = [(i, " ".join(w + "$$$" * (i % 10 == 0) for w in words(80, i)), "en", "a") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(0, 600, 3)], "doc_id long, quality int")
    kept = {i: row.kept for i, row in by_id(quality_classifier.resampled(documents(spark, rows), labels)).items()}
    assert not any(kept[i] for i in range(0, 600, 10))
    assert sum(kept[i] for i in range(600) if i % 10) >= 530


def test_near_duplicates_match_brute_force(spark):
    chance, texts = random.Random(5), []
    for base in range(40):
        original = words(120, base, 5000)
        texts.append(original)
        for _ in range(chance.randrange(4)):
            edited = list(original)
            for _ in range(chance.randrange(5)):
                edited[chance.randrange(len(edited))] = "changed"
            texts.append(edited)
    common = words(60, 999, 5000)
    texts += [common + words(60, 2000 + i, 5000) for i in range(30)]
    rows = by_id(order_minhash.near_duplicates(documents(spark, [(i, " ".join(t), "en", "a") for i, t in enumerate(texts)])))
    sets = [set(zip(*(t[k:] for k in range(5)))) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert [rows[i].group_id for i in range(len(texts))] == group
    assert all(row.kept == (row.group_id == i) and row.group_size == group.count(row.group_id) for i, row in rows.items())


def test_a_shared_passage_brings_no_texts_together(spark):
    """Texts that share half their words have no rare shingle in common; those that share nearly all do."""
    common = words(200, 999, 100_000)
    texts = [common + words(200, 2000 + i, 100_000) for i in range(60)] + [common[:150] + words(10, 3000 + i, 100_000) for i in range(2)]
    rows = spark.createDataFrame([(i, " ".join(text), len(text) - 4) for i, text in enumerate(texts)], "number long, text string, size long")
    found = order_minhash.rare_shingles(rows.select("number", "text"), rows.select("number", "size")).toPandas()
    assert set(found["number"]) == {60, 61}
    assert found.groupby("shingle")["number"].nunique().max() == 2


def test_large_batches_of_texts_need_little_memory():
    # 10,000 texts of made-up words, 8 MB in one batch.
    texts = pa.array([" ".join(f"w{(k * n) % 9973}" for n in range(140)) for k in range(10_000)])
    ids, good = pa.array(range(len(texts))), pa.array([False] * len(texts))
    for work, columns in ((quality_classifier._count, [texts, good]), (order_minhash._mark, [ids, texts])):
        batch = pa.RecordBatch.from_arrays(columns, ["first", "second"])
        tracemalloc.start()
        for _ in work(iter([batch])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 40e6


def test_alignment_needs_order():
    a = order_minhash.mixed(np.arange(1, 201, dtype=np.uint64))
    assert order_minhash.similarity(a, a) == 1.0
    assert order_minhash.similarity(a, np.concatenate([a[100:], a[:100]])) == 0.0
    assert order_minhash.similarity(a, np.concatenate([a[10:20], a[:10], a[20:]])) == pytest.approx(190 / 210)
    assert len(set(order_minhash.labelled(np.repeat(a[:2], 3)).tolist())) == 6


def test_alignment_at_the_limit():
    """A fifth of the longer text stands before the rest, which moves every match by as much."""
    a = order_minhash.mixed(np.arange(1, 5001, dtype=np.uint64))
    assert {order_minhash.similarity(a[n // 5:n], a[:n]) for n in range(5, 5001, 5)} == {0.8}


def test_short_near_duplicates_are_all_found(spark):
    """Texts of 4 shingles, and the same with one more word at the end."""
    texts = [" ".join(words(9, seed, 100_000)) for seed in range(400)]
    rows = by_id(order_minhash.near_duplicates(documents(
        spark, [(2 * i + k, text if k else text.rsplit(" ", 1)[0], "en", "a") for i, text in enumerate(texts) for k in (0, 1)])))
    assert [i for i, row in rows.items() if row.group_id != i - i % 2 or row.group_size != 2] == []


def test_copies_of_copies_stay_together(spark):
    """Many texts near one original, each with a copy that is near only to it."""
    chance, original, texts = random.Random(4), words(100, 1, 100_000), []
    for i in range(250):
        edited = list(original)
        for step in range(2):
            # Two changes far apart leave 86 of 106 shingles.
            for place in chance.sample(range(10, 90, 10), 2):
                edited[place + chance.randrange(3)] = f"new{i}-{step}"
            texts.append(" ".join(edited))
    rows = order_minhash.near_duplicates(documents(spark, [(i + 1, t, "en", "a") for i, t in enumerate(texts)]
                                                   + [(0, " ".join(original), "en", "a")])).collect()
    assert [row.doc_id for row in rows if row.group_id != 0] == []


def test_marks_refuse_no_near_duplicate():
    """The bits in which two texts differ never exceed the shingles that they do not share."""
    chance = np.random.default_rng(1)
    for size in (1, 5, 40, 900, 6000):
        a = order_minhash.mixed(chance.integers(1, 1 << 60, size, dtype=np.uint64))
        for lacking in range(0, size, size // 5 + 1):
            differ = order_minhash.marks(a) ^ order_minhash.marks(a[lacking:])
            assert sum(int(bits).bit_count() for bits in differ.view(np.uint64)) <= lacking


def test_odd_rows_near_and_classifier(spark, odd):
    rows = order_minhash.near_duplicates(odd).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0, r.group_size) for r in rows) == [
        (0, 0, 1), (1, 1, 3), (1, 1, 3), (2, 1, 3), (3, 3, 3), (4, 3, 3), (5, 3, 3), (6, 6, 2), (7, 6, 2), (8, 8, 1)]
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    assert all(row.kept for row in quality_classifier.resampled(odd, labels).collect())


def test_packing_round_trip(odd):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    reference = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.packed(odd, os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    for doc in odd.where("doc_id > 1").collect():
        pieces = rows[rows["doc_id"] == doc.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == reference.encode(doc.text or "", add_special_tokens=False).ids + [0]
        assert (pieces["doc_tokens"] == len(ids)).all() and (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        size = sequence["length"].sum()
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert size <= 1024 and size & (size - 1) == 0


def test_word_tokens_equal_whole_text_tokens():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    reference = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        vocabulary = packing.Vocabulary(file.read())
    chance, parts = random.Random(1), [*"ab 1.'\n\t\xa0é!#漢🙂s", "<|endoftext|>", "'s", " the", "\r\n", "   "]
    for _ in range(3000):
        text = "".join(chance.choices(parts, k=chance.randrange(14)))
        assert vocabulary.tokens(text).tolist() == reference.encode(text, add_special_tokens=False).ids + [0]


def test_viterbi_counts_equal_the_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    # Many cuts of these pieces tie.
    vocabulary = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aab", -3.0), ("▁a", -2.0), ("abab", -3.0)]
    rest = [("<unk>", -3.0), *((f"<0x{byte:02X}>", -3.0) for byte in range(256))]
    reference = tokenizers.Tokenizer(tokenizers.models.Unigram(vocabulary + rest, len(vocabulary), True))
    reference.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace()
    counter, chance = viterbi_count.Counter(vocabulary), random.Random(2)
    for _ in range(3000):
        text = "".join(chance.choices("abé ▁\n", k=chance.randrange(14)))
        assert counter.total(text)[1] == len(reference.encode(text).ids)


def test_fertility_measures_match_definitions(odd):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = by_id(fertility.judged(odd, model))
    assert (rows[3].n_words, rows[3].word_chars, rows[3].base_failed, rows[3].kept) == (0, 0, True, False)
    assert (rows[8].n_words, rows[8].word_chars, rows[8].n_symbols) == (2, 16, 4)
    with open(model, "rb") as file:
        pieces = fertility.Pieces(file.read())
    text = "a b c a b c\n \n \nline\nline\nx"
    assert fertility.measures(text, pieces)[:5] == (9, 15, 0, 1, 6)


def test_fertility_bands_reject_noise(spark, sf01):
    """Against labels that the bands never see, among texts that pass the base rules."""
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{name}.parquet")) for name in ("documents", "labels"))
    judged = fertility.judged(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = judged.where("NOT base_failed").join(labels, "doc_id").toPandas()
    kept = rows.groupby("quality")["kept"].mean()
    assert kept[0] < 0.6 and kept[1] > 0.95


def test_language_models(spark, odd, empty):
    alphabets = {"x": "abcde", "y": "vwxyz"}
    rows = [(i, " ".join("".join(random.Random(i * 99 + k).choices(alphabets["xy"[i % 2]], k=5)) for k in range(30)), "xy"[i % 2], "a")
            for i in range(200)]
    rows += [(900, None, "x", "a"), (901, "123 !", "y", "a")]
    found = by_id(language_id.identified(documents(spark, rows), learn=F.col("doc_id") % 5 != 0))
    assert all(found[i].lang_pred == "xy"[i % 2] and 0.5 < found[i].score <= 1 for i in range(200))
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert {r.lang_pred for r in language_id.identified(odd, learn=F.lit(False)).collect()} == {"und"}


def test_letters_above_16_bits_stay_apart(spark, monkeypatch):
    """Deseret letters lie 65,536 above Cyrillic ones.  Also with more teachers than are needed."""
    monkeypatch.setattr(language_id, "DOCUMENTS_PER_LANGUAGE", 40)
    alphabets = {"ru": "абвгдежз", "deseret": "".join(chr(ord(c) + 0x10000) for c in "абвгдежз")}
    rows = [(i, " ".join("".join(random.Random(i * 99 + k).choices(alphabets[lang], k=4)) for k in range(20)), lang, "a")
            for i, lang in enumerate(["ru", "deseret"] * 150)]
    found = by_id(language_id.identified(documents(spark, rows), learn=F.col("doc_id") < 250))
    assert all(found[i].lang_pred == rows[i][2] for i in range(300))


def test_language_probabilities_sum_to_one():
    """The interpolated probabilities of all characters after a context, seen or not."""
    import pandas as pd
    import pyarrow as pa
    letters = language_id.letter_table(np.array([ord(c) for c in "abc"]))
    keys, _, _ = language_id.runs(pa.array(["abac abba cab", "bbb"]), letters)
    run, n = np.unique(keys, return_counts=True)
    model = language_id.fitted(pd.DataFrame({"lang": "x", "run": run.view(np.int64), "n": n}), ["x"])
    for context in ("  a", "aba", "zzz"):
        start = np.uint64(sum(int(letters[ord(c)] or 32) << 16 * (3 - k) for k, c in enumerate(context)))
        assert np.exp(model(start + np.arange(1 << 16, dtype=np.uint64))).sum() == pytest.approx(1, abs=1e-3)


def test_warc_round_trip(spark, tmp_path):
    html = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né</p>"
    pages = spark.createDataFrame([(1, "http://a.org/x?y", html), (2, None, html), (3, "http://b.org\r\nX: 1", None), (4, "bad", "solo"),
                                   (4, "bad", "solo"), (5, "http://a.org", "")], "page_id long, url string, html string")
    warc.write_captures(pages, str(tmp_path / "archive"))
    rows = {r.metadata.fields["page-id"]: r for r in warc.captures(warc.read_records(spark, str(tmp_path / "archive"))).collect()}
    assert sorted(rows) == ["1", "2", "3", "4", "5"] and all(r.request and r.metadata for r in rows.values())
    assert bytes(rows["2"].page.payload).decode() == html and rows["1"].page.refers_to == rows["2"].capture_id
    assert {k: r.page.type for k, r in rows.items()} == {"1": "revisit", "2": "response", "3": "revisit", "4": "response", "5": "response"}
    assert rows["3"].page.target_uri == "http://b.org%0D%0AX: 1" and rows["2"].page.target_uri is None
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert [row[-1] for row in warc.parsed(gzip.compress(record) + gzip.compress(record))] == [b"hi", b"hi"]


def test_url_filter(spark):
    urls = ["http://A.b.net/x", "http://net", "https://w.example.net/en/1", "http://x.org/fr/", "http://www.bad.com/p/?utm_source=f#t",
            "https://bad.com/p", "http://good.com/p", None, "no scheme", "http://bad.com/p?id=2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://bad.com/p",), (None,), *((f"http://l{i}.com/",) for i in range(300))], "url string")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("allow", "org", "/fr/")]
    # One block makes the Bloom filter pass nearly everything; the join must not.
    for blocks in (1, 1 << 10):
        rows = {r.page_id: (r.rule, r.verdict) for r in url_filter.judged(pages, listed, rules, blocks).collect()}
        assert rows == {0: ("net/", "block"), 1: (None, "allow"), 2: ("example.net/en/", "allow"), 3: ("org/fr/", "allow"),
                        4: (None, "block"), 5: (None, "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow")}


def test_bloom_filter_passes_few_others(spark):
    """At any length of the list, as its blocks grow with it."""
    listed = spark.range(40_000).select(F.concat(F.lit("bad.com/"), "id").alias("key"))
    others = spark.range(40_000).select(F.concat(F.lit("good.com/"), "id").alias("key"))
    for count in (40_000, 20_500):
        blocks = url_filter.filter_blocks(count)
        sieve = url_filter.bloom_filter(listed.limit(count), blocks)
        bits = url_filter._bits(F.col("key"))
        met = others.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks))).join(sieve, "block")
        assert met.where(F.col("bits").bitwiseAND(bits) == bits).count() < 0.02 * 40_000


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    folder = os.environ["TOKENIZER_DIR"]
    results = [exact_dedup.exact_copies(empty), mixing.mix_sizes(empty), mixing.mixed(empty), order_minhash.near_duplicates(empty),
               quality_classifier.resampled(empty, labels), packing.packed(empty, os.path.join(folder, "byte_bpe_50k.tiktoken")),
               fertility.judged(empty, os.path.join(folder, "piece_bpe_32k.model")),
               language_id.identified(empty, learn=F.lit(True)), viterbi_count.token_counts(empty, [("a", -1.0)])]
    assert [df.count() for df in results] == [0] * len(results)


def test_odd_rows_mix_and_tokens(odd):
    mix = mixing.mix_sizes(odd).toPandas()
    assert len(mix) == odd.count() and (mix["taken"] <= 2 * mix["size"]).all()
    counts = by_id(viterbi_count.token_counts(odd, [("▁", -1.0), ("o", -1.0)]))
    assert counts[3].n_tokens == counts[4].n_tokens == 0 and math.isfinite(counts[8].score)
