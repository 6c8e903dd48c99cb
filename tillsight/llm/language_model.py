"""Log probabilities of documents under prediction by partial matching (PPM).

Texts are read as running text: words of lower-case A-Z, one blank after each, and an
end mark.  The model predicts each word by

1. words of the text itself so far, which adapt the model to each text;
2. its bytes, one by one, from what precedes them in the training texts.

Step 1 gives up a discount to step 2, which therefore also covers new words.

Step 2 predicts each byte from up to ``ORDER`` bytes before it, across blanks, so the
words before matter too.  It starts with the longest known context.  If the byte has
not been seen there, it pays an escape (as likely as the number of distinct bytes seen
there) and tries the next shorter context, leaving out the bytes that the longer one has
ruled out.  Before a text stand end marks.

A byte with its context is an event.  Its price is the same everywhere, so the texts are
reduced once to a table of distinct events with their counts in training texts, all of
which are kept.  Events that share their last ``SHORT`` + 1 context bytes are priced
together, because they hold every count of their longer contexts; the counts of shorter
contexts, of which no corpus has more than 256 ** (``SHORT`` + 1), go to every task.

Documents add up the prices of their events: common ones are looked up in a table
sent to all tasks, which ``COMMON_EVENTS`` bounds, and all others are joined.  Words are
counted and looked up the same way for the base score.  Where a price is looked up does not change it.

Null and empty texts consist of the end mark only.  Rows that repeat an id are scored
separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm import words as w
from tillsight.llm.common import save_stage, whole_text
from tillsight.session import ship_package

ORDER = 5
# Counts of contexts up to this length are sent to every task.
SHORT = 2
# So many of the most frequent words and events are looked up without a join.
COMMON_WORDS = 1_000_000
COMMON_EVENTS = 2_000_000
TALLY_KEYS = 1 << 20
# Texts are read in blocks of about so many bytes, which bounds the memory of a task.
BLOCK_BYTES = 1 << 20
SMOOTHING = 0.1
# What a count within the text gives up to the training texts.
OWN_DISCOUNT = 0.95
# White space never occurs within a word, so a line feed can stand for the end of a text.
END, END_HASH = ord("\n"), -1


def _inside(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie within the ascending ranges."""
    edges = np.stack([starts, ends], 1).ravel()
    return np.repeat(np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size))


def running_events(words: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the running texts packed with the ``ORDER`` bytes before it, and where each word or end mark begins."""
    texts = np.arange(len(words.upto))
    size = words.ends - words.starts
    upto = np.append(0, np.cumsum(size + 1))
    # ORDER end marks follow each text: its own, and others that set the next text apart
    begin = ORDER + upto[:-1] + ORDER * np.repeat(texts, np.diff(words.upto, prepend=0))
    marks = ORDER + upto[words.upto] + ORDER * texts
    data = np.full(ORDER + upto[-1] + ORDER * len(texts), END, np.uint8)
    data[begin + size] = ord(" ")
    data[_inside(begin, begin + size, len(data))] = words.data[_inside(words.starts, words.ends, len(words.data))]
    data = data.astype(np.int64)
    packed = data.copy()
    for back in range(1, ORDER + 1):
        packed[back:] |= data[:-back] << 8 * back
    first, length = np.insert(begin, words.upto, marks), np.insert(size + 1, words.upto, 1)
    return packed[_inside(first, first + length, len(packed))], np.cumsum(length) - length


class Tally:
    """Counts of keys, added up in sorted arrays of bounded size."""

    def __init__(self):
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take in more keys; gives back all counts once merging them saves too little room."""
        self.keys.append(keys)
        self.counts.append(counts)
        self.size += len(keys)
        if self.size > TALLY_KEYS:
            key, n = self.merged()
            if len(key) > TALLY_KEYS // 2:
                yield key, n
                self.__init__()
            else:
                self.keys, self.counts, self.size = [key], [n], len(key)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.keys:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        keys, place = np.unique(np.concatenate(self.keys), return_inverse=True)
        return keys, np.bincount(place, np.concatenate(self.counts), len(keys)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and events with their count in training texts."""
    def rows(is_event: bool, key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), is_event)), pa.array(key), pa.array(n)], ["is_event", "key", "n"])
    tallies = {False: Tally(), True: Tally()}
    for batch in batches:
        for start, texts in w.blocks(batch.column(0), BLOCK_BYTES):
            learn = batch.column(1).slice(start, len(texts)).to_numpy(zero_copy_only=False)
            for learned in (True, False):
                chosen = texts.filter(pa.array(learn == learned))
                if not len(chosen):
                    continue
                words = w.split(chosen)
                hashes = np.append(words.hashes.view(np.int64), np.full(len(chosen), END_HASH))
                for is_event, found in ((False, hashes), (True, running_events(words)[0])):
                    key, n = np.unique(found, return_counts=True)
                    for full in tallies[is_event].add(key, n * learned):
                        yield rows(is_event, *full)
    for is_event, tally in tallies.items():
        yield rows(is_event, *tally.merged())


@dataclass
class Level:
    """Contexts of one order: their count and distinct bytes, and both for the next shorter context after an escape."""
    contexts: np.ndarray
    total: np.ndarray
    seen: np.ndarray
    shorter_total: np.ndarray
    shorter_seen: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def _find(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted key, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == wanted, at, -1)


def add_levels(levels: list[Level], events: np.ndarray, n: np.ndarray, upto: int) -> list[Level]:
    """``levels`` and those of the next orders, from all events of their contexts that occur in training texts."""
    levels = list(levels)
    for order in range(len(levels), upto + 1):
        keys, place = np.unique(events & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        counts = np.bincount(place, n, len(keys))
        contexts, node, seen = np.unique(keys >> 8, return_inverse=True, return_counts=True)
        shorter_total = shorter_seen = np.zeros(len(contexts))
        if order:
            below, mask = levels[-1], (1 << 8 * order) - 1
            ruled_out = np.bincount(node, below.counts[_find(below.keys, keys & mask)], len(contexts))
            short = _find(below.contexts, contexts & (mask >> 8))
            # where nothing is left, the escape is certain
            shorter_total, shorter_seen = below.total[short] - ruled_out, np.maximum(below.seen[short] - seen, 1)
        levels.append(Level(contexts, np.bincount(node, counts, len(contexts)), seen, shorter_total, shorter_seen, keys, counts))
    return levels


def event_prices(levels: list[Level], events: np.ndarray) -> np.ndarray:
    """log10 probability of each event's byte after its context."""
    price = np.zeros(len(events))
    left, above = np.arange(len(events)), np.full(len(events), -1)
    for order in range(ORDER, -1, -1):
        level = levels[order]
        if not len(level.contexts):
            continue
        key = events[left] & ((1 << 8 * (order + 1)) - 1)
        node = _find(level.contexts, key >> 8)
        total, seen = level.total[node], level.seen[node]
        escaped = above >= 0
        if escaped.any():
            longer = levels[order + 1]
            total = np.where(escaped, longer.shorter_total[above], total)
            seen = np.where(escaped, longer.shorter_seen[above], seen)
        entry = _find(level.keys, key)
        hit = entry >= 0
        share = np.where(hit, level.counts[entry], seen) / (total + seen)
        price[left] += np.where(node >= 0, np.log10(share), 0)
        left, above = left[~hit], node[~hit]
    price[left] -= np.log10(max(256 - len(levels[0].keys), 1))
    return price


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in parts that never divide equal values."""
    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            group = rows.column(0).to_numpy()
            last = int(np.searchsorted(group, group[-1]))
            if last:
                yield rows.slice(0, last)
            held = rows.slice(last)
    if held:
        yield held


def price_events(events: DataFrame) -> DataFrame:
    """Add the price of every event (``key``) to its count in training texts (``n``), which may be 0."""
    short = (events.where("n > 0").groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1)).alias("key"))
             .agg(F.sum("n").alias("n")))
    levels = add_levels([], *_collect(short), SHORT)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            key, n = rows.column(1).to_numpy(), rows.column(2).to_numpy()
            known = add_levels(levels, key[n > 0], n[n > 0], ORDER)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n), pa.array(event_prices(known, key))], ["key", "n", "price"])
    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))
    return (events.select(context.alias("context"), "key", "n").repartition("context").sortWithinPartitions("context")
            .mapInArrow(price, "key long, n long, price double"))


def own_words(value: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each word's own text so far gives it, and the share it leaves to the training texts.

    ``owner`` is the text of each word and must ascend.
    """
    key = w.mix(value.view(np.uint64) ^ w.mix(owner.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])[:len(key)]
    before = np.empty(len(key), np.int64)
    before[order] = np.arange(len(key)) - np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    start = np.searchsorted(owner, owner)
    read = np.arange(len(key)) - start
    distinct = np.append(0, np.cumsum(before == 0))
    distinct = distinct[:-1] - distinct[start]
    some = np.maximum(read, 1)
    return np.maximum(before - OWN_DISCOUNT, 0) / some, np.where(read > 0, OWN_DISCOUNT * distinct / some, 1.0)


def _collect(df: DataFrame) -> list[np.ndarray]:
    return [c.to_numpy() for c in df.toArrow().columns]


def most_frequent(table: DataFrame, most: int) -> DataFrame:
    """Rows with the highest counts ``n`` in order of ``key``, at most ``most`` and cut between classes of similar counts."""
    grade = F.floor(F.log2("n") * 4)
    grades = table.where("n > 0").groupBy(grade.alias("grade")).count().orderBy(F.desc("grade")).collect()
    lowest, taken = None, 0
    for row in grades:
        taken += row["count"]
        if taken > most:
            break
        lowest = row["grade"]
    return table.where(F.lit(False) if lowest is None else (F.col("n") > 0) & (grade >= lowest)).orderBy("key")


def score_texts(df: DataFrame, learn: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a model of those rows for which the column ``learn`` is true.

    Columns: the id, n_tokens (words and the end mark), n_known (those that occur in training texts),
    train_tokens, base_score (a smoothed model of single words) and score (PPM), both log10.
    """
    ship_package(df.sparkSession)
    source = df.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
    counted = save_stage(source.select("text", "learn").mapInArrow(_count, "is_event boolean, key long, n long")
                         .groupBy("is_event", "key").agg(F.sum("n").alias("n")), "counts")
    vocabulary, events = (counted.where(F.col("is_event") == kind).select("key", "n") for kind in (False, True))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    unit = total + SMOOTHING * (distinct + 1)
    priced = save_stage(price_events(events), "prices")
    hashes, times_learned = _collect(most_frequent(vocabulary, COMMON_WORDS))
    base_prices = np.log10((times_learned + SMOOTHING) / unit)
    event_keys, prices = _collect(most_frequent(priced, COMMON_EVENTS).select("key", "price"))
    kind = source.schema["id"].dataType.simpleString()
    columns = {"same": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "ppm": pa.float64(),
               "hash": pa.int64(), "times": pa.int64(),
               "events": pa.list_(pa.int64()), "own": pa.float64(), "left": pa.float64()}

    def rows(ids: pa.Array, **values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, *(pa.array(values[c], t) if c in values else pa.nulls(len(ids), t)
                                                  for c, t in columns.items())], ["id", *columns])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_events = pd.Index(hashes), pd.Index(event_keys)  # hash tables, faster than binary search
        for batch in batches:
            for start, texts in w.blocks(batch.column(1), BLOCK_BYTES):
                words, n = w.split(texts), len(texts)
                ids, same = batch.column(0).slice(start, n), w.sequence_hash(words, 1).view(np.int64)
                # every text ends with one end mark
                value = np.insert(words.hashes.view(np.int64), words.upto, END_HASH)
                owner = np.repeat(np.arange(n), np.diff(words.upto, prepend=0) + 1)
                at = known_words.get_indexer(value)
                found = at >= 0
                base = np.bincount(owner[found], base_prices[at[found]], n)
                own, left = own_words(value, owner)
                events, begin = running_events(words)
                place = known_events.get_indexer(events)
                missing = np.flatnonzero(place < 0)
                spelled = np.append(prices, 0.0)[place]
                spelled = np.add.reduceat(spelled, begin)
                # words with events to be joined are priced after that
                word, first = np.unique(np.searchsorted(begin, missing, "right") - 1, return_index=True)
                whole = np.ones(len(value), bool)
                whole[word] = False
                again = own > 0
                ppm = np.log10(np.where(again, own + left * 10 ** spelled, left)) + np.where(again, 0, spelled)
                yield rows(ids, same=same, n_tokens=np.bincount(owner, minlength=n), n_known=np.bincount(owner[found], minlength=n),
                           base=base, ppm=np.bincount(owner[whole], ppm[whole], n))
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(missing)), pa.int32()), pa.array(events[missing]))
                yield rows(ids.take(pa.array(owner[word])), same=same[owner[word]], ppm=spelled[word], events=lists,
                           own=own[word], left=left[word])
                rare = w.mix(value[~found].view(np.uint64) ^ w.mix(owner[~found].astype(np.uint64)))
                _, first, times = np.unique(rare, return_index=True, return_counts=True)
                of = owner[~found][first]
                yield rows(ids.take(pa.array(of)), same=same[of], hash=value[~found][first], times=times)
    parts = save_stage(source.select("id", "text").mapInArrow(
        add_up, f"id {kind}, same long, n_tokens long, n_known long, base double, ppm double, hash long, times long, "
                "events array<long>, own double, left double").withColumn("row", F.monotonically_increasing_id()), "sums")
    texts = parts.where("n_tokens is not null").select("id", "same", "n_tokens", "n_known", "base", "ppm")
    # Equal texts under one id have added their rare words several times over.
    copies = texts.groupBy("id", "same").agg(F.count(F.lit(1)).alias("copies"))
    rare = (parts.where("hash is not null").select("id", "same", F.col("hash").alias("key"), "times").join(vocabulary, "key")
            .select("id", "same", F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("known"),
                    (F.col("times") * F.log10((F.col("n") + SMOOTHING) / unit)).alias("rare_base"), F.lit(0.0).alias("rare_ppm")))
    spelled = F.col("ppm") + F.col("joined")
    waiting = parts.where("events is not null")
    joined = (waiting.select("row", F.explode("events").alias("key")).join(priced.select("key", "price"), "key")
              .groupBy("row").agg(F.sum("price").alias("joined")))
    late = (waiting.select("row", "id", "same", "ppm", "own", "left").join(joined, "row")
            .select("id", "same", F.lit(0).alias("known"), F.lit(0.0).alias("rare_base"),
                    F.when(F.col("own") > 0, F.log10(F.col("own") + F.col("left") * F.pow(F.lit(10.0), spelled)))
                    .otherwise(F.log10("left") + spelled).alias("rare_ppm")))
    rest = (rare.unionAll(late).groupBy("id", "same").agg(*(F.sum(c).alias(c) for c in ("known", "rare_base", "rare_ppm")))
            .join(copies, ["id", "same"]))

    def whole(common_part: str, rare_part: str):
        return F.col(common_part) + F.coalesce(F.col(rare_part) / F.col("copies"), F.lit(0))
    return texts.join(rest, ["id", "same"], "left").select(
        F.col("id").alias(id_column), "n_tokens", F.round(whole("n_known", "known")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), whole("base", "rare_base").alias("base_score"), whole("ppm", "rare_ppm").alias("score"))
