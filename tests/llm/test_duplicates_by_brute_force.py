"""Exact, near and line de-duplication against brute force on random texts, with repeated ids and clashing columns."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tillsight.llm import exact_dedup, line_dedup, near_dedup


def test_exact_groups_equal_brute_force(docs):
    random.seed(1)
    texts = ["".join(random.choices(["a", "b", " ", "\n", " ", "\t "], k=random.randint(0, 4))) for _ in range(300)] + [None]
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    groups = defaultdict(list)
    for i, text in enumerate(normal):
        groups[text].append(i)
    expected = {i: (min(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(normal)}
    rows = exact_dedup.duplicate_groups(docs(texts)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows} == expected


def test_an_id_with_two_texts_loses_only_copies(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "same text"), (2, "same text"), (2, "text of its own"), (3, long), (4, long + " end"), (4, "another text"), (4, "another text")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_row", F.lit(0))
    exact = exact_dedup.drop_duplicates(df)
    assert exact.columns == df.columns
    assert sorted((r["doc_id"], r["text"]) for r in exact.collect()) == sorted({*rows} - {(2, "same text")})
    near = near_dedup.drop_near_duplicates(df).collect()
    assert sorted((r["doc_id"], r["text"]) for r in near) == sorted({*rows} - {(2, "same text"), (4, long + " end")})


def _plain_lines(texts):
    """(text, lines, dropped lines) for texts in order of their ids."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in enumerate(texts):
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_repeated_lines_equal_brute_force(spark, monkeypatch):
    random.seed(4)
    pool = ["The Same Line", "the same line ", "short", "", "\tanother long line", "ÄNOTHER LONG LINE", *(f"rare line number {i}" for i in range(40))]
    texts = ["\n".join(random.choices(pool, k=random.randint(1, 8))) for _ in range(200)]
    # text ids, and columns with the names that the operator uses itself
    df = spark.createDataFrame([(f"{i:04}", t, "x", 7) for i, t in enumerate(texts)], "doc_id string, text string, _drop string, n_lines int")
    for common in (line_dedup.COMMON, 20, 0):
        monkeypatch.setattr(line_dedup, "COMMON", common)
        out = line_dedup.dedup_lines(df, counts=True)
        assert out.columns == ["doc_id", "text", "_drop", "n_lines", "n_dropped"]
        assert [(r["text"], r["n_lines"], r["n_dropped"]) for r in out.orderBy("doc_id").collect()] == _plain_lines(texts)


def test_unique_lines_under_a_repeated_id_stay(spark):
    df = spark.createDataFrame([(1, "the first long line"), (2, "the first long line"), (2, "a line of its own"), (None, "the first long line")],
                               "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["text"]) for r in line_dedup.dedup_lines(df).collect())
    assert rows == [(0, "the first long line"), (1, "the first long line"), (2, ""), (2, "a line of its own")]


def _classes(texts):
    """The smallest index of each text's class, by comparing all pairs."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common >= 0.8 * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicate_classes_equal_brute_force(docs):
    random.seed(6)
    texts = []
    for base in range(25):
        words = [f"b{base}w{i}" for i in range(random.choice([6, 40, 120]))]
        for _ in range(6):
            copy = list(words)
            for _ in range(random.choice([0, 1, 2, 5])):
                copy[random.randrange(len(copy))] = f"x{random.random()}"
            texts.append(" ".join(copy))
    # the same distinct shingles, but one text repeats a passage far more often
    single, passage = [f"s{i}" for i in range(100)], [f"p{i}" for i in range(10)]
    texts += [" ".join(single + passage * 2), " ".join(single + passage * 50)]
    rows = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == _classes(texts)
