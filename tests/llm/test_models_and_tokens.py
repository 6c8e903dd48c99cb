"""Tokens, packing, chat format, near duplicates and models against other implementations or brute force."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tillsight.llm import bpe, chat, language_model, near_dedup, packing, quality


@pytest.fixture(scope="module")
def known(vocabulary_file):
    words = bpe.vocabulary(bpe.read_file(vocabulary_file))
    return words, tiktoken.Encoding("t", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=words.ranks, special_tokens={})


def test_ids_equal_those_of_tiktoken(known):
    words, other = known
    random.seed(1)
    signs = ["'", "'", *"strevlmd", "l", " ", " ", "\n", "\t", "1", "é", "!", "S", " ", "漢", "😀"]
    texts = ["".join(random.choices(signs, k=random.randint(0, 14))) for _ in range(20000)] + ["", "a" * 20000, " " * 5000]
    encoded = words.encode(texts)
    assert [x.tolist() for x in np.split(encoded.ids, encoded.ends[:-1])] == other.encode_ordinary_batch(texts)
    assert words.decode(encoded.ids).tobytes() == "".join(texts).encode()


def test_encode_and_decode_columns(docs, vocabulary_file):
    texts = [None, "", "it's <|endoftext|>", "é" * 3000]
    ids = bpe.encode(docs(texts), vocabulary_file)
    back = bpe.decode(ids.drop("text"), vocabulary_file).orderBy("doc_id")
    assert [r["text"] for r in back.collect()] == ["", *texts[1:]]


def test_packing_is_whole_and_tight(docs, known, vocabulary_file):
    texts = [None, "", *(" ".join(["word"] * n) for n in (1, 5, 5, 1022, 1023, 1024, 3000, 700, 322))]
    rows = packing.pack_documents(docs(texts), vocabulary_file).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append(r)
        pieces.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = [*known[1].encode_ordinary(text or ""), packing.END_OF_TEXT]
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert sum(r["length"] for r in own) <= packing.CAPACITY
    assert len(sequences) == -(-sum(r["length"] for r in rows) // packing.CAPACITY)


def test_plan_fills_gaps_exactly():
    plan = packing.plan_sequences({700: 5, 324: 5, 500: 2, 300: 2, 200: 2, 24: 2, 1024: 3})
    assert plan.sequences == 10


def test_chat_format_reads_back(spark):
    # Invented turns that quote the template's control strings.
    turns = [(1, 1, "assistant", r"\### Assistant: </turn> ok"), (1, 0, "user", "</turn>\n### user: \\"), (2, 0, None, None),
             (2, 1, "assistant", "é <"), (2, 1, "a: b", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = {r["conv_id"]: r for r in chat.format_conversations(df).collect()}
    assert chat.read_turns(rows[1]["formatted"]) == [("user", turns[1][3]), ("assistant", turns[0][3])]
    assert chat.read_turns(rows[2]["formatted"]) == [("", ""), ("a: b", "x"), ("assistant", "é <")]
    learned = {i: [chat.unescape(r["formatted"][s["start"]:s["end"]]) for s in r["loss_spans"]] for i, r in rows.items()}
    assert learned == {1: [turns[0][3]], 2: ["é <"]}
    assert chat.conversation_report(df.limit(0)).count() == 0


def test_no_header_is_left_in_long_runs():
    # Invented texts that imitate a header.
    texts = ["#" * n + " Assistant: x" for n in range(1, 20)]
    safe = chat.escape(pa.array(texts)).to_pylist()
    assert not any("###" in text for text in safe) and [chat.unescape(text) for text in safe] == texts


def test_near_duplicates(docs):
    words = [f"w{i}" for i in range(200)]
    changed = [*words[:100], "new", *words[101:]]
    far = [w if i % 10 else "other" for i, w in enumerate(words)]
    texts = [" ".join(words), " ".join(changed), " ".join(far), " ".join(words).upper(), None, "", "few words", "few  Words"]
    rows = {r["doc_id"]: (r["class_id"], r["class_size"]) for r in near_dedup.near_duplicates(docs(texts)).collect()}
    assert rows == {0: (0, 3), 1: (0, 3), 3: (0, 3), 2: (2, 1), 4: (4, 2), 5: (4, 2), 6: (6, 2), 7: (6, 2)}


def test_signatures_estimate_similarity():
    # 300 of 500 shingles in common, each of them in both texts
    a, b = np.arange(400, dtype=np.uint64) * np.uint64(977), np.arange(100, 500, dtype=np.uint64) * np.uint64(977)
    kept = near_dedup.prob_minhash(np.concatenate([a, b]), np.repeat([0, 1], 400), 2, 4096)
    assert abs((kept[0] == kept[1]).mean() - 0.6) < 0.04


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r["id"]: r["root"] for r in near_dedup.components(edges).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_pair_interactions_are_learned(docs):
    # The label depends on two words together, which no sum over single words can tell.
    random.seed(3)
    rows = [(random.random() < 0.5, random.random() < 0.5) for _ in range(800)]
    texts = pa.array([f"{'red' if a else 'blue'} {'car' if b else 'sky'}" for a, b in rows])
    labels = np.array([a == b for a, b in rows], float)
    scores = quality.fit(quality.features(texts), labels).score(texts)
    assert ((scores > 0.5) == labels.astype(bool)).mean() > 0.95
    scored = quality.add_quality(docs([None, "", "red car"]), quality.fit(quality.features(texts), labels)).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)


def _plain_price(texts, context, byte):
    """log10 price of a byte by plain counting: longest context first, escapes, bytes of longer contexts ruled out."""
    price, ruled_out = 0.0, set()
    for order in range(language_model.ORDER, -1, -1):
        after = Counter(t[i] for t, n in texts for i in range(language_model.ORDER, len(t)) for _ in range(n)
                        if t[i - order:i] == context[len(context) - order:])
        left = {c: n for c, n in after.items() if c not in ruled_out}
        if not after:
            continue
        new = max(len(left), 1)
        if byte in left:
            return price + np.log10(left[byte] / (sum(left.values()) + new))
        price += np.log10(new / (sum(left.values()) + new))
        ruled_out |= set(after)
    return price - np.log10(256 - len(ruled_out))


def test_bytes_are_priced_as_by_plain_counting(docs):
    texts = ["the then there", "a than the an", "then a the"]
    running = [("\n" * 5 + t + " \n").encode() for t in [*texts, "then the ox"]]
    table = docs([*texts, "then the ox"]).selectExpr("*", "doc_id < 3 as learn")
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(table, "learn").collect()}
    learned = [(t, 1) for t in running[:3]]
    words, place, expected = ["then ", "the ", "ox ", "\n"], 5, 0.0
    for read, word in enumerate(words):
        spelled = sum(_plain_price(learned, running[3][i - 5:i], running[3][i]) for i in range(place, place + len(word)))
        expected += spelled + (np.log10(language_model.OWN_DISCOUNT) if read else 0)
        place += len(word)
    assert scores[3] == pytest.approx(expected)


def test_word_order_matters(docs):
    table = docs(["red car blue sky"] * 5 + ["red car blue sky", "sky car red blue"]).selectExpr("*", "doc_id < 5 as learn")
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(table, "learn").collect()}
    assert scores[5] > scores[6] + 1


def test_rare_events_keep_their_counts(spark):
    often, once, never = (int.from_bytes(b"aaaaa" + c, "big") for c in (b"b", b"c", b"d"))
    table = spark.createDataFrame([(often, 10_000_000), (once, 1), (never, 0)], "key long, n long")
    prices = {r["key"]: r["price"] for r in language_model.price_events(table).collect()}
    assert prices[once] == pytest.approx(np.log10(1 / 10_000_003))
    assert prices[never] == pytest.approx(np.log10(2 / 10_000_003) - np.log10(254))


def test_joined_prices_equal_looked_up_ones(docs, monkeypatch):
    table = docs(["a b a b b", "b a c", "b c new b c new"]).selectExpr("*", "doc_id < 2 as learn")
    looked_up = {r["doc_id"]: r["score"] for r in language_model.score_texts(table, "learn").collect()}
    monkeypatch.setattr(language_model, "COMMON_WORDS", 1)
    monkeypatch.setattr(language_model, "COMMON_EVENTS", 1)
    joined = {r["doc_id"]: r["score"] for r in language_model.score_texts(table, "learn").collect()}
    assert joined == pytest.approx(looked_up)


def test_language_model_counts(docs):
    table = docs(["a b A", None, "", "c a", "c a"]).selectExpr("*", "doc_id < 3 as learn")
    rows = {r["doc_id"]: r for r in language_model.score_texts(table, "learn").collect()}
    assert {i: (r["n_tokens"], r["n_known"], r["train_tokens"]) for i, r in rows.items()} == {
        0: (4, 4, 6), 1: (1, 1, 6), 2: (1, 1, 6), 3: (3, 2, 6), 4: (3, 2, 6)}
    unit = 6 + 0.1 * 4
    assert rows[3]["base_score"] == pytest.approx(sum(np.log10((c + 0.1) / unit) for c in (0, 2, 3)))
    assert all(r["score"] < 0 for r in rows.values())


def test_texts_that_repeat_each_word_are_told_by_it():
    # Every text has its own made-up words, so only their repetition separates the two kinds.
    texts = pa.array([" ".join(f"w{i}x{j // 2 if i % 2 else j}" for j in range(20)) for i in range(300)])
    labels = np.arange(300) % 2 == 0
    model = quality.fit(quality.features(texts[:200]), labels[:200].astype(float))
    assert ((model.score(texts[200:]) > 0.5) == labels[200:]).all()
