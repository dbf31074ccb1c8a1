"""Byte-pair encoding against the tokenizers library, and importance resampling against a direct computation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlkb.llm import jobs, radix_sort, resampling, trie_encoding

ODD_TEXTS = [
    None,
    "",
    " ",
    "It's  the end.<|endoftext|> They'll go\r\n\tto Köln, 漢字かな 한글 😀👩‍👩‍👧!",
    "a" * 3000,
    "漢" * 3000,
    "ababab" * 500 + " " * 300,
    "x\x1cy\x85z　.​²½ Ǆ ՘",
]


def _pieces_at_random(n, seed=3):
    r = random.Random(seed)
    pool = ["the", " the", "ing", "'s", "....", "  ", "\n", "é", "ß", "字", "0", "12", "A", "=", "<|endoftext|>", *"abcdefgh ,."]
    return ["".join(r.choice(pool) for _ in range(r.randint(1, 40))) for _ in range(n)]


def test_encoding_equals_the_library_and_decodes_back(spark):
    texts = ODD_TEXTS + _pieces_at_random(600)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    found = trie_encoding.encode_documents(docs, decoded="decoded").withColumn("back", trie_encoding.decode_ids(F.col("token_ids"))).collect()
    library = Tokenizer.from_file(trie_encoding.vocabulary_path())
    assert len(found) == len(texts)
    for row in found:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == want, row.text
        assert row.back == row.decoded == library.decode(want, skip_special_tokens=False)


def test_an_empty_table_has_no_ids_and_other_columns_stay(spark):
    docs = spark.createDataFrame([], "token_ids string, text string, tags array<string>")
    assert trie_encoding.encode_documents(docs).columns == ["text", "tags", "token_ids"]
    assert trie_encoding.encode_documents(docs).count() == 0


def test_words_of_random_letters_equal_the_library():
    r = random.Random(11)
    words = sorted({"".join(r.choice(" aeinorstTHé") for _ in range(r.randint(1, 14))) for _ in range(5000)})
    library = Tokenizer.from_file(trie_encoding.vocabulary_path())
    found = trie_encoding.encoder(trie_encoding.vocabulary_path()).encode(words)
    assert [ids.tolist() for ids in found] == [x.ids for x in library.encode_batch(words, add_special_tokens=False)]


def test_shared_beginnings_are_encoded_once():
    merges = trie_encoding.Merges(trie_encoding.vocabulary_path())
    words = ["walking", "walked", "walk", "walks", "x", "walk"]
    trie = trie_encoding.build_trie(words)
    assert set(trie["w"]["a"]["l"]["k"]) == {"", "i", "e", "s"} and trie["x"] == "x"
    assert {word: len(ids) for word, ids in merges.encode_words(words)}.keys() == set(words)


def test_encoded_documents_gives_digests(spark, tmp_path):
    rows = [(2, "Tea for two"), (2, "Tea for two"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.encoded_documents(spark, str(tmp_path)).collect()}
    ids = Tokenizer.from_file(trie_encoding.vocabulary_path()).encode("Tea for two").ids
    assert found[2].n_tokens == len(ids) and found[2].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert found[2].decoded_sha256 == hashlib.sha256(b"Tea for two").hexdigest()
    assert (found[3].n_tokens, found[3].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(run.encode()) % resampling.BUCKETS for run in runs]


@pytest.mark.parametrize("text", [*ODD_TEXTS, "Ab c-d É 9", "q" * 70_000 + " b " + "c" * 300])
def test_buckets_of_word_runs(text):
    n, buckets = resampling.feature_buckets(text)
    assert (n, sorted(buckets)) == (_features(text)[0], sorted(_features(text)[1]))


def test_resampling_equals_a_direct_computation(spark):
    r = random.Random(5)
    texts = {i: " ".join(r.choice(["tea", "Milk", "été", "x1", "sugar,"]) for _ in range(r.randint(0, 60))) for i in range(300)}
    texts |= {300: None, 301: "", 302: texts[1]}
    target = ["tea tea milk", None, "sugar x1 tea"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, rank int").repartition(5)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    corpus, wanted = Counter(b for t in texts.values() for b in _features(t)[1]), Counter(b for t in target for b in _features(t)[1])
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in range(10000)]
    weight = {i: sum(gain[b] for b in _features(text)[1]) for i, text in texts.items()}
    noise = {i: int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) for i in texts}
    score = {i: weight[i] + math.floor(-1000 * math.log(-math.log((noise[i] + 0.5) / 2**32))) for i in texts}
    able = sorted((i for i in texts if _features(texts[i])[0] >= 20), key=lambda i: (-score[i], i))
    rank = {i: n + 1 for n, i in enumerate(able[: len(able) * 20 // 100])}
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == {i: (len(_features(x)[1]), weight[i], score[i], rank.get(i)) for i, x in texts.items()}


def test_nothing_is_drawn_from_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0


def test_radix_ranks_sort_any_integers(spark, monkeypatch):
    monkeypatch.setattr(radix_sort, "BLOCK_BITS", 5)
    r = random.Random(7)
    values = [None, 0, 5, 5, -(2**63), 2**63 - 1, -1] + [r.randint(-(10**6), 10**6) for _ in range(300)]
    rows = [(i, v, r.choice([None, 1, 2, 70_000])) for i, v in enumerate(values)]
    found = radix_sort.radix_ranks(spark.createDataFrame(rows, "row long, a long, b long").repartition(4), "b", "a")
    last = lambda v: (v is None, v or 0)
    want = [row[0] for row in sorted(rows, key=lambda x: (last(x[2]), last(x[1]), x[0]))]
    assert [x.row for x in sorted(found.collect(), key=lambda x: x["rank"])] == want
