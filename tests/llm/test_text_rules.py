"""Personal data, exact copies, repeated lines and fingerprints against plain Python."""

import hashlib
import re

import xxhash
from pyspark.sql import functions as F

from tillsight.llm import exact_dedup, fingerprint, line_dedup, pii

# Invented numbers and addresses, made up for the test.
ODD = [None, "", "a@b.c_d@e.f x@y.z.", "1.2.3.4.5.6.7.8 256.1.1.1 0255.1.1.1", "4111 1111 1111 1111", "4111 1111 1111 1112",
       "é +1 (927) 555-7911.. é a@b.example", "1 " * 30000, "9" * 50000, "1.1.1.1 " * 2000, "plain words"]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, hit):
    digits = [int(c) for c in hit if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in hit.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_matches_plain_search(docs):
    rows = {r["doc_id"]: r for r in pii.span_report(docs(ODD)).collect()}
    for i, text in enumerate(ODD):
        found = [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if _valid(k, m[0])]
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(found).encode()).hexdigest(), text


def test_checks_and_context_decide_on_further_kinds(docs):
    texts = ["iban GB82WEST12345698765432", "iban GB83WEST12345698765432", "phone 555-123-4567", "part 555-123-4567"]
    assert [r["spans"] for r in pii.span_report(docs(texts)).orderBy("doc_id").collect()] == ["iban:5:27", "", "local_phone:6:18", ""]
    masked = pii.mask_personal_data(docs([*texts, None, "x@y.zz"])).orderBy("doc_id")
    assert [r["text"] for r in masked.collect()] == ["iban [iban]", texts[1], "phone [local_phone]", texts[3], None, "[email]"]


def test_context_does_not_hide_a_valid_iban(docs):
    # A well-known example number, not a real account.
    table = docs(["invoice GB82WEST12345698765432"])
    assert pii.span_report(table).first()["spans"] == "iban:8:30"
    assert pii.mask_personal_data(table).first()["text"] == "invoice [iban]"


def test_exact_copies(docs):
    texts = ["a  b", "a b", None, "", "a\t\nb", "a b", "c", "a b"]
    rows = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.duplicate_groups(docs(texts)).collect()}
    assert rows == {0: (0, 4, True), 1: (0, 4, False), 4: (0, 4, False), 7: (0, 4, False), 2: (2, 2, True), 3: (2, 2, False),
                    5: (5, 1, True), 6: (6, 1, True)}
    kept = exact_dedup.drop_duplicates(docs(texts))
    assert kept.columns == docs(texts).columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 5, 6]
    assert exact_dedup.duplicate_groups(docs([])).count() == 0


def test_repeated_lines(docs):
    texts = ["First long line\nshort\nfirst LONG line ", "short\n\tFIRST long line\nown long line here", None, "", "own long line here\nend",
             "Älterer langer Text", "älterer langer Text"]
    out = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.dedup_lines(docs(texts), counts=True).collect()}
    assert out == {0: (texts[0], 3, 0), 1: ("short\nown long line here", 3, 1), 2: (None, 1, 0), 3: ("", 1, 0), 4: ("end", 2, 1),
                   5: (texts[5], 1, 0), 6: (texts[6], 1, 0)}
    assert line_dedup.dedup_lines(docs([])).count() == 0


def test_line_runs_are_compacted_and_remember(spark, docs):
    runs = line_dedup.LineRuns(spark, fanout=2)
    for batch in range(5):
        drops = runs.add_batch(docs(["the same long line", f"line of batch {batch}"], 10 * batch))
        assert [(r["_id"], r["_drop"]) for r in drops.collect()] == ([(10 * batch, [0])] if batch else [])
    assert [len(level) for level in runs.levels] == [1, 0, 1]


def test_fingerprints_add_up(spark):
    row = spark.createDataFrame([("one two\nthree four five", "three four five\none two", "one two", "three four five", "six seven")],
                                "a string, b string, c string, d string, e string")
    p = {c: fingerprint.fingerprint(F.col(c)) for c in "abcde"}
    got = row.select((p["a"] == p["b"]).alias("order"), (fingerprint.combine(p["c"], p["d"]) == p["a"]).alias("add"),
                     (fingerprint.combine(p["a"], p["d"], remove=True) == p["c"]).alias("remove"), (p["a"] == p["c"]).alias("part"),
                     fingerprint.likeness(p["a"], p["b"]).alias("same")).first()
    assert tuple(got) == (True, True, True, False, 1.0)


def _fingerprint(text):
    """The fingerprint from a plain reading of the text."""
    def hashed(*parts):
        seed = 42
        for part in parts:
            seed = xxhash.xxh64_intdigest(part, seed)
        return seed

    paragraphs = (text or "").split("\n")
    identity = [sum(hashed(k.to_bytes(4, "little"), p.encode()) for p in paragraphs) % 2**60 for k in range(4)]
    pairs = [hashed(a.encode(), b.encode()) for p in paragraphs for words in [p.split(" ")] for a, b in zip(words, [*words[1:], "\n"])]
    return [*identity, len(pairs), *(sum(h >> k + 20 * i & 1 for h in pairs) for k in range(16) for i in range(3))]


def test_fingerprints_match_plain_counts_across_blocks(docs):
    texts = [None, "", "\n", "a  b \n\n é c", " ".join(map(str, range(5000))), "\n".join(f"line {i % 7}" for i in range(3000)),
             "x" * 100_000, " " * 2048, "w " * 1023 + "w", "w " * 1024 + "w"]
    rows = {r["doc_id"]: r["fingerprint"] for r in fingerprint.add_fingerprints(docs(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == [_fingerprint(t) for t in texts]


def test_fingerprint_of_millions_of_words_has_no_overflow(spark):
    text = F.repeat(F.lit("same words "), 1_500_000)
    got = spark.range(1).select(fingerprint.fingerprint(text).alias("p")).first()["p"]
    assert got[fingerprint.IDENTITY_LANES] == 3_000_001
    assert max(got[fingerprint.IDENTITY_LANES + 1:]) > 1_499_000
