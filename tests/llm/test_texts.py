"""Text operators against direct computations on small rows; secrets and toxic words are made up for the test."""

import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlkb.llm import encoding, language, near_text, packing, repeats, secrets, segmentation, token_store, toxicity, workers
from crawlkb.session import run_dir

SCHEMA = "doc_id bigint, text string, piece string"
PROSE = " ".join(f"word{i * 7919 % 1013} and" for i in range(400))
ROWS = [
    (3, PROSE, "a"),
    (1, PROSE.replace("word0 ", "other "), "b"),
    (2, "Short text.", None),
    (2, "Short text.", None),
    (4, None, "c"),
    (5, "", "d"),
    (None, "No id, été 漢字", "e"),
    (6, "again and again " * 3000, "f"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _ids(text):
    found = Tokenizer.from_file(encoding.vocabulary_path()).encode(text or "", add_special_tokens=False).ids
    return np.array([*found, encoding.END_ID], "<u4")


def _key(value):
    return -1 if value is None else value


def test_tokens_come_back_from_their_files_in_order(spark, docs):
    path = run_dir(spark, "test-tokens")
    token_store.write_tokens(docs, path)
    found = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    want = [_ids(t).tobytes() for i, t, _ in sorted(ROWS, key=lambda r: (_key(r[0]), r[1] or ""))]
    assert [bytes(r.ids) for r in found] == want
    every = np.frombuffer(b"".join(want), "<u4")
    assert [r.start for r in found] == [0, *np.cumsum([len(w) // 4 for w in want])[:-1]]
    for place in (0, len(every) // 2, len(every) - 1):
        assert token_store.read_token(spark, path, place) == every[place]


def test_codes_give_any_token():
    ids = np.random.default_rng(0).integers(0, 2**20, 5000).astype(np.uint32)
    at = np.random.default_rng(1).permutation(5000)[:700]
    assert (token_store.tokens_at(at, *token_store.encode_levels(ids)) == ids[at]).all()


@pytest.mark.parametrize("range_rows", [packing.RANGE_ROWS, 100])
def test_packing_places_every_piece_without_gaps(spark, monkeypatch, range_rows):
    monkeypatch.setattr(packing, "RANGE_ROWS", range_rows)
    lengths = [int(x) for x in np.random.default_rng(2).integers(1, 101, 600)] + [100] * 9 + [30] * 200
    pieces = spark.createDataFrame(list(enumerate(lengths)), "piece_id long, length long")
    rows = sorted((r.sequence_id, r.offset, lengths[r.piece_id]) for r in packing.pack(pieces, 100).collect())
    assert len(rows) == len(lengths)
    ends = {}
    for sequence, offset, length in rows:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        gaps.append((min(fits) if fits else 100) - length)
        if fits:
            gaps.remove(min(fits))
    assert max(ends.values()) <= 100 and len(ends) <= 1.05 * len(gaps)
    assert packing.pack(pieces.limit(0), 100).count() == 0


@pytest.mark.parametrize("range_rows", [packing.RANGE_ROWS, 3000])
def test_short_pieces_fill_their_sequences(spark, monkeypatch, range_rows):
    monkeypatch.setattr(packing, "RANGE_ROWS", range_rows)
    lengths = np.random.default_rng(3).integers(5, 56, 12_000).tolist()
    pieces = spark.createDataFrame(list(enumerate(lengths)), "piece_id long, length long")
    found = packing.pack(pieces, 4096).toPandas()
    ends = (found["offset"] + found["piece_id"].map(lengths.__getitem__)).groupby(found["sequence_id"]).max()
    assert found["piece_id"].nunique() == len(found) == len(lengths) and ends.sum() == sum(lengths)
    assert ends.max() <= 4096 and len(ends) <= -(-sum(lengths) // 4096) + 1


def test_near_duplicates_are_grouped(docs):
    found = {(r.doc_id, r.component_id) for r in near_text.near_duplicates(docs).collect()}
    assert found == {(3, 1), (1, 1), (2, 2), (4, 4), (5, 5), (6, 6), (None, None)}
    assert near_text.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_hold_one_byte_for_each_minimum():
    texts = [PROSE, "another text of more than five words", "short"]
    (found,) = near_text._signatures(iter([pd.DataFrame({"doc_id": [1, 2, 3], "text": texts})]))
    assert [len(x) for x in found["minima"]] == [near_text.MINIMA] * 3


def test_copies_beside_texts_without_copies_are_one_group(spark):
    others = [(i, " ".join(f"w{i}x{n}" for n in range(30))) for i in range(10, 40)]
    changed = others[3][1].replace("x29", "y")  # near the original, of which there are copies too
    rows = [*others, (50, others[3][1]), (5, others[3][1]), (7, changed), (60, changed), (60, others[0][1])]
    found = {(r.doc_id, r.component_id) for r in near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    joined = {5: 5, 7: 5, 13: 5, 50: 5, 10: 5, 60: 5}  # 60 holds a copy of both groups
    assert found == {(i, joined.get(i, i)) for i, _ in rows}


def test_repeated_strings_go_from_every_text(spark, docs):
    shared = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))
    more = [(7, f"é before {shared} after", "x"), (8, f"{shared[:399]}", "y"), (9, f"{shared[:420]}!", "z")]
    rows = ROWS + more
    texts = [(t or "").encode() for _, t, _ in rows]
    seen = {}
    for t in texts:
        for i in range(len(t) - 399):
            seen[t[i : i + 400]] = seen.get(t[i : i + 400], 0) + 1
    want = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if seen[t[i : i + 400]] > 1:
                gone[i : i + 400] = True
        want.append((len(t), int(gone.sum()), np.frombuffer(t, np.uint8)[~gone].tobytes()))
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == sorted(want)


@pytest.mark.parametrize("end", ["", "v2x", "v2x-", "--", "Q9z8"])
def test_long_joined_words_are_scanned_in_linear_time(end):
    started = time.process_time()
    secrets.secret_spans("see https://example.org/" + "ab-Cd_" * 10_000 + end)
    assert time.process_time() - started < 2


def test_secrets_are_found_and_masked(spark):
    key = "AKIA" + "Q7W2E9R4T6Y1"
    text = f'x {key} and Password: "hunter2hunter2" id 0f8fad5b-d9cb-469f-a165-70867728950e q9Zr4Tb7Lk2Vx8Nw5Mp1Hd6'
    rows = [(1, text), (2, None), (3, "a plain-text-with-many-joined-words here")]
    found = {r.doc_id: r for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id int, text string"), redact=True).collect()}
    assert [s.kind for s in found[1].secret_spans] == ["access", "assign", "random_base64"]
    assert key not in found[1].text and "hunter2" not in found[1].text and "0f8fad5b" in found[1].text
    assert found[2].secret_spans == found[3].secret_spans == [] and found[3].text == rows[2][1]


@pytest.mark.parametrize("length", [20, 24, 32])
@pytest.mark.parametrize(
    "letters",
    ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"],
)
def test_random_keys_of_every_class_are_found(letters, length):
    rng = np.random.default_rng(5)
    keys = ["".join(rng.choice(list(letters), length)) for _ in range(1000)]  # made up for the test
    for before in ("", "id="):
        assert np.mean([bool(secrets.secret_spans(f"see {before}{key} there")) for key in keys]) > 0.97
    for words in ("getElementsByClassNames", "ten-things-to-do-in-2024-and-later", "/files/2019/03/annual-report"):
        assert not secrets.secret_spans(words)


def test_best_segmentations_equal_an_exhaustive_search():
    known = segmentation.pieces(segmentation.pieces_path())
    text = known.normalize("the cat\n漢.")
    ways = []

    def walk(at, score, ids):
        if at == len(text):
            ways.append((score, ids))
        elif text[at] not in known.arcs:
            own = [known.byte[b] for b in text[at].encode()]
            walk(at + 1, score + len(own) * known.byte_score, ids + own)
        for end in range(at + 1, len(text) + 1):
            if known.arcs.get(text[at:end]):
                piece, more = known.arcs[text[at:end]]
                walk(end, score + more, [*ids, piece])

    walk(0, 0.0, [])
    best = known.segment("the cat\n漢.", 3)
    assert np.allclose([s for s, _ in best], sorted((s for s, _ in ways), reverse=True)[:3])
    assert {known.decode(ids) for _, ids in best} == {"the cat\n漢."}


def test_words_segmented_together_equal_those_segmented_alone():
    rng = np.random.default_rng(7)
    texts = [" ".join("".join(rng.choice(list("aeinrst-',.é漢"), rng.integers(1, 30))) for _ in range(40)) for _ in range(20)]  # made-up words
    known, alone = (segmentation.Pieces(segmentation._model(segmentation.pieces_path())) for _ in range(2))
    assert list(known.segment_all(texts, 3)) == [alone.choose(alone.words(text), 3) for text in texts]


def test_a_worker_that_decodes_keeps_no_words():
    path = segmentation.pieces_path()
    ids = segmentation.pieces(path).segment("the cat", 1)[0][1]
    assert segmentation.piece_texts(path).decode(ids) == "the cat"
    assert list(workers._HELD) == [("piece texts", path)]


def test_segmentations_decode_in_the_worker_that_finds_them(spark):
    docs = spark.createDataFrame([(1, "the cat\n漢."), (2, None), (None, "a cat")], "doc_id long, text string")
    found = segmentation.encode_n_best(docs, decoded="decoded")
    assert {(r.doc_id, r.decoded) for r in found.collect()} == {(1, "the cat\n漢."), (2, ""), (None, "a cat")}
    assert found.where(~segmentation.decode_pieces(F.col("ids")).eqNullSafe(F.col("decoded"))).count() == 0


def test_long_text_without_a_space_is_segmented():
    known = segmentation.pieces(segmentation.pieces_path())
    text = "".join(chr(0x3042 + i * i % 71) for i in range(100_000))  # made-up run of Japanese letters
    best = known.segment(text, 3)
    assert {known.decode(ids) for _, ids in best} == {known.normalize(text).replace("▁", " ").removeprefix(" ")}
    assert max(map(len, known)) < 1000


def test_classifiers_learn_from_a_few_rows(spark, docs):
    rng = np.random.default_rng(4)
    word = lambda letters: "".join(rng.choice(list(letters), 6))
    rows = [(i, " ".join(word("abcdefgh") for _ in range(30)) + (" vermin" if i % 4 == 0 else ""), "one") for i in range(200)]
    rows += [(i, " ".join(word("mnopqrst") for _ in range(30)), "two") for i in range(200, 300)]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 200 and i % 4 == 0)) for i in range(0, 300) if i % 5], "doc_id int, toxic int")
    scored = toxicity.score_toxicity(table, toxicity.train(table, labels)).where("doc_id % 5 = 0").collect()
    assert np.mean([(r.toxicity >= 0.5) == ("vermin" in r.text) for r in scored]) > 0.95
    model = language.train(table.where("doc_id % 3 != 1"))
    found = language.identify_languages(table.where("doc_id % 3 = 1"), model).collect()
    assert all(r.language == r.lang for r in found)
    assert {r.language for r in language.identify_languages(docs.where("text is null or text = ''"), model).collect()} == {"und"}
    nothing = toxicity.score_toxicity(docs, toxicity.train(docs, labels.limit(0))).collect()
    assert {r.toxicity for r in nothing} == {0.5}


def test_usual_entropy_comes_from_all_texts_of_a_language(spark):
    rng = np.random.default_rng(6)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(4))
    rows = [(text("abcdefgh"), "often") for _ in range(6000)] + [(text("mnopqrst"), "rare") for _ in range(3)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    for lang, usual in zip(model.languages, model.usual):
        own = [model.predict(t)[2] for t, of in rows if of == lang]
        assert np.isclose(usual, np.mean(own) + language.REJECT_DEVIATIONS * np.std(own) + 0.1)


def _similar(a, b):
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [t.split()] for i in range(len(w) - 4)}
    x, y = shingles(a), shingles(b)
    return 100 * len(x & y) >= 75 * len(x | y)


def test_large_groups_of_near_copies_are_joined_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK", 20)
    r = np.random.default_rng(4)
    texts = []
    for i in range(240):  # three bases; copies with up to 8 changed words, so that about half of the pairs link
        words = [f"w{i % 3}x{n}" for n in range(120)]
        for at in r.integers(0, 120, r.integers(0, 9)):
            words[at] = f"new{r.integers(10**9)}"
        texts.append(" ".join(words))
    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if root[i] != root[j] and _similar(a, texts[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {x.doc_id: x.component_id for x in near_text.near_duplicates(docs).collect()} == dict(enumerate(root))
