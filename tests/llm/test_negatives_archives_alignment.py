"""Hard negatives, web archives and token alignment against brute force and round trips."""

import gzip
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillsight.llm import hard_negatives, token_alignment, warc


def _plain_negatives(rows, is_anchor):
    """(anchor, positive, rank, negative) by scoring everything against everything."""
    usable = [(i, np.floor(np.array(v, float) * 256), label) for i, v, label in rows
              if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, v, label in usable:
        if not is_anchor(i):
            continue
        scored = sorted((-int(v @ w), j, other) for j, w, other in usable if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [j for s, j, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(i, positive, rank, j) for rank, j in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("labels", [3, 40])
def test_hard_negatives_equal_brute_force(spark, labels):
    # Few distinct values, so scores tie; some labels have fewer rows than positives are wanted.
    random.seed(labels)
    rows = [(i, [random.choice([-0.5, -0.1, 0.0, 0.2, 0.6]) for _ in range(10)], random.randrange(labels)) for i in range(600)]
    rows += [(900, None, 1), (910, [0.1] * 10, None), (920, [0.1, None] * 5, 1), (930, [float("nan")] * 10, 1), (940, [float("inf")] * 10, 1),
             (950, [0.0] * 10, 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, anchor string")
    single = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r)[:4] for r in found.collect()) == _plain_negatives(single, lambda i: i % 50 == 0)
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_index_finds_every_row_above_a_threshold():
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(size=(400, 20)) * np.linspace(60, 1, 20))
    rows = pa.table({"id": np.arange(400), "label": np.zeros(400, int), "vector": pa.array(list(vectors))})
    index = hard_negatives.RowIndex(rows, 20)
    queries = np.pad(vectors[:30], ((0, 0), (0, 4)))[:, index.dimensions]
    norms = np.sqrt((queries ** 2).sum(1))
    for level in (0.7, 0.35, 0.15):
        least = level * index.longest * norms
        query, row, score = index.above(level * index.longest, queries, np.ones(30), np.full(30, -1), least, False)
        exact = vectors[:30] @ vectors.T
        assert set(zip(query, row)) == set(zip(*np.nonzero(exact >= least[:, None]))) and (score == exact[query, row]).all()
        assert sum(len(block[0]) for block in index.index(level * index.longest)[2]) < 400 * 3  # the index leaves dimensions out


# Made-up ARC archives: URLs with spaces, a line that is no header, a record cut short, and no HTTP headers.
PAGE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>WARC/1.1\r\n\r\nh\xe9</p>"
FIRST = (b"filedesc://a.arc 0.0.0.0 20010203 text/plain 76\n1 0 x\nURL IP-address Archive-date Content-type Archive-length\n" + b" " * 14 + b"\n"
         + b"http://a.example/b c 10.0.0.1 20010203040506 text/html %d\n" % len(PAGE) + PAGE + b"\n\nnot a header\n"
         + b"dns:a.example 10.0.0.1 2001 text/dns 5\nhello\n")
SECOND = (b"filedesc://b.arc 0.0.0.0 20010203 text/plain 6\n2 0 x\n\n"
          + b"http://b.example/ 10.0.0.1 20020203040506 text/html 200 - - 0 b.arc %d\n" % len(PAGE) + PAGE + b"\n"
          + b"http://c.example/ 10.0.0.1 99999999999999 text/html 404 - - 0 b.arc 99\nHTTP/1.1 404 No\r\n\r\ngone")


def test_archives_are_converted(spark, tmp_path):
    archives = spark.createDataFrame([("x/a.arc", bytearray(FIRST)), ("x/b.arc.gz", bytearray(gzip.compress(SECOND))), ("x/empty.arc", bytearray())],
                                     "path string, content binary")
    warc.convert(archives, str(tmp_path / "warc"))
    written = spark.read.format("binaryFile").load(str(tmp_path / "warc"))
    rows = {r["url"]: r for r in warc.resolve_revisits(warc.read_warc(written)).collect()}
    assert {url: (r["type"], r["date"]) for url, r in rows.items()} == {
        "http://a.example/b c": ("revisit", "2001-02-03T04:05:06Z"), "dns:a.example": ("resource", "2001-01-01T00:00:00Z"),
        "http://b.example/": ("response", "2002-02-03T04:05:06Z"), "http://c.example/": ("response", "1970-01-01T00:00:00Z")}
    full = rows["http://b.example/"]
    assert bytes(full["payload"]) == PAGE.partition(b"\r\n\r\n")[2] and full["payload_digest"] == warc.digest(bytes(full["payload"]))
    earlier = rows["http://a.example/b c"]
    assert earlier["found"]["url"] == "http://b.example/" and earlier["payload_digest"] == full["payload_digest"] and not earlier["payload"]
    assert bytes(rows["dns:a.example"]["payload"]) == b"hello" and bytes(rows["http://c.example/"]["payload"]) == b"gone"
    again = {r["url"]: r["record_id"] for r in warc.read_arc(archives).collect()}
    assert again == {url: r["record_id"] for url, r in rows.items()}


def _plain_alignment(a, b):
    """Groups and links of two token lists [(id, bytes)] over the same bytes."""
    groups, links, i, j, left, right = [], [], 0, 0, 0, 0
    begin = (0, 0)
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        end_a, end_b = left + len(a[i][1]), right + len(b[j][1])
        i, left = (i + 1, end_a) if end_a <= end_b else (i, left)
        j, right = (j + 1, end_b) if end_b <= end_a else (j, right)
        if end_a == end_b:
            groups.append("|".join(",".join(str(t) for t, _ in part) for part in (a[begin[0]:i], b[begin[1]:j])))
            begin = (i, j)
    return ";".join(groups), links


def test_alignment_equals_plain_walk(docs, vocabulary_file):
    folder = os.path.dirname(vocabulary_file)
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    byte_words = token_alignment.packing.tokenizer(open(files[0], "rb").read())
    pieces = token_alignment.piece_vocabulary(open(files[1], "rb").read())
    random.seed(2)
    texts = [None, "", "a", " ", "two  spaces", "<s> </s> <|endoftext|>", "a▁b", "漢字😀 é", "x" * 3000, "unbelievable tokenizers", "a"]
    texts += ["".join(random.choices(["token", "ization", " ", "é", "12", "\n", "."], k=12)) for _ in range(60)]
    plain, counts = [], Counter()
    for text in texts:
        a = byte_words.encode_ordinary(" " + (text or ""))
        b = pieces.processor.encode(text or "")
        kept = text and b"".join(pieces.bytes[t] for t in b) == (" " + text).encode()
        groups, links = _plain_alignment([(t, byte_words.decode_single_token_bytes(t)) for t in a],
                                         [(t, pieces.bytes[t]) for t in b]) if kept else ("", [])
        counts.update(links)
        plain.append((len(a) if kept else 0, len(b) if kept else 0, groups, links))
    assert not plain[6][0] and plain[4][0]
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    aligned = token_alignment.align_tokens(docs(texts), *files)
    for common in (token_alignment.COMMON_PAIRS, 200, 1):  # looked up, mixed, joined
        token_alignment.COMMON_PAIRS, before = common, token_alignment.COMMON_PAIRS
        rows = token_alignment.add_link_counts(aligned).orderBy("doc_id").collect()
        token_alignment.COMMON_PAIRS = before
        assert [(r["n_a"], r["n_b"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in rows] == [
            (a, b, groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for a, b, groups, links in plain]
