"""Phrases whose words stand together more often than chance has it.

Each task counts phrases in a HAT-trie: hash containers below a shallow
trie of word ids.  A container that grows too large bursts, into ranges of
first words or, below one frequent word, of second words.  When a task
holds too many phrases it spills whole subtrees as sorted runs.  Runs with
the same prefixes meet in one partition, are merged there, and only
phrases that are frequent in the whole corpus leave it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailcast.llm.staging import in_small_batches, staged
from retailcast.llm.words import Words, find_words, in_parts, mix

ID_BITS = 21
SLICE_WORDS = 1 << 19
MOST_PHRASES = 1 << 20  # in the memory of a task
BURST_PHRASES = 1 << 15
PREFIX_WORDS = 1 << 21  # word occurrences whose phrases are merged at a time

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[[0x20, 0x09]] = True
_STEP = np.uint64(0xD6E8FEB86659FD93)


class PhraseTrie:
    """Counts of phrases, given as numbers that hold the ids of their words from the highest bits down.

    Container i holds the phrases from ``starts[i]`` to the next start.
    """

    def __init__(self, burst: int = BURST_PHRASES):
        self.burst = burst
        self.starts, self.containers = [0], [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def add(self, phrases: np.ndarray) -> None:
        phrases = np.sort(phrases)
        cuts = [*np.searchsorted(phrases, self.starts).tolist(), len(phrases)]
        for i in range(len(self.starts) - 1, -1, -1):  # from the end, as bursting shifts what follows
            if cuts[i] < cuts[i + 1]:
                self.containers[i].update(phrases[cuts[i]:cuts[i + 1]].tolist())
                if len(self.containers[i]) > self.burst:
                    self._burst(i)

    def _burst(self, i: int) -> None:
        """Split a container between two words, of the highest level on which its phrases differ."""
        old = self.containers[i]
        phrases = np.sort(np.fromiter(old, np.int64, len(old)))
        cuts = [c.tolist() for c in np.array_split(phrases, 2)]
        for level in (2, 1, 0):
            start = cuts[1][0] >> level * ID_BITS << level * ID_BITS
            if start > phrases[0]:
                break
        halves = Counter(), Counter()
        for phrase, count in old.items():
            halves[phrase >= start][phrase] = count
        self.starts.insert(i + 1, start)
        self.containers[i:i + 1] = halves

    def spill(self, leave: int) -> tuple[np.ndarray, np.ndarray]:
        """Take the largest subtrees out until at most ``leave`` phrases are left."""
        sizes = np.array([len(c) for c in self.containers])
        order = np.argsort(-sizes, kind="stable")
        taken = order[np.append(sizes.sum(), sizes.sum() - np.cumsum(sizes[order]))[:-1] > leave]
        phrases = [np.fromiter(self.containers[i], np.int64, sizes[i]) for i in taken]
        counts = [np.fromiter(self.containers[i].values(), np.int64, sizes[i]) for i in taken]
        for i in taken:
            self.containers[i] = Counter()
        return np.concatenate([np.zeros(0, np.int64), *phrases]), np.concatenate([np.zeros(0, np.int64), *counts])


class WordIds:
    """Small ids, from 1, for the hashes of the words that a task has seen."""

    def __init__(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        distinct, place = np.unique(hashes, return_inverse=True)
        new = distinct[~np.isin(distinct, self.known, assume_unique=True)]
        at = np.searchsorted(self.known, new)
        self.ids = np.insert(self.ids, at, np.arange(len(new)) + len(self.ids) + 1)
        self.known = np.insert(self.known, at, new)
        return self.ids[np.searchsorted(self.known, distinct)][place]

    def hashes(self) -> np.ndarray:
        """The hash of each id; 0 for id 0, which stands for no word."""
        out = np.zeros(len(self.ids) + 1, np.uint64)
        out[self.ids] = self.known
        return out


def _batches(part: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The words of a batch's texts, language by language."""
    langs = part.column("lang")
    for lang in langs.unique().to_pylist():
        own = part.filter(pc.equal(langs, lang))
        yield lang, find_words(own.column("text"), _SEPARATORS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in in_parts(batches, "text"):
        for lang, words in _batches(part):
            hashes, first, counts = np.unique(words.hash, return_index=True, return_counts=True)
            raw = words.data.tobytes()
            texts = [raw[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(texts), pa.string()), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(hashes.view(np.int64)), pa.array(counts)], ["lang", "word", "id", "n"])


def _count_phrases(prefixes: int, frequent: Broadcast, most: int, burst: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of (first, second, third word, count), one for each language and prefix partition."""
    tries: dict[str, PhraseTrie] = {}
    vocabulary = WordIds()
    known, ways = frequent.value

    def runs(leave: int) -> Iterator[pa.RecordBatch]:
        hashes = vocabulary.hashes()
        for lang, trie in tries.items():
            phrases, counts = trie.spill(leave // len(tries))
            if not len(phrases):
                continue
            one, two, three = (hashes[phrases >> level * ID_BITS & (1 << ID_BITS) - 1] for level in (2, 1, 0))
            # A frequent first word has several prefixes, each with a share of its second words.
            at = np.minimum(np.searchsorted(known, one), len(known) - 1)
            branch = np.where(known[at] == one, two % ways[at], 0)
            prefix = (mix(one + branch * _STEP) % np.uint64(prefixes)).astype(np.int64)
            order = np.lexsort((three, two, one, prefix))
            columns = [x[order] for x in (one, two, three, counts)]
            cuts = np.searchsorted(prefix[order], np.arange(prefixes + 1))
            own = np.flatnonzero(np.diff(cuts))
            rows = [b"".join(c[a:b].tobytes() for c in columns) for a, b in zip(cuts[own].tolist(), cuts[own + 1].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(own), pa.string()), pa.array(own), pa.array(rows, pa.binary())], ["lang", "prefix", "run"])

    for part in in_parts(batches, "text"):
        for lang, words in _batches(part):
            trie = tries.setdefault(lang, PhraseTrie(burst))
            piece, text = np.cumsum(_BREAKS[words.data])[words.start], words.text
            joined = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
            for at in range(0, len(joined), SLICE_WORDS):
                if len(vocabulary.ids) + SLICE_WORDS + 2 >= 1 << ID_BITS:
                    yield from runs(0)
                    vocabulary = WordIds()
                ids, next_joined = vocabulary.of(words.hash[at:at + SLICE_WORDS + 2]), joined[at:at + SLICE_WORDS + 1]
                pairs = (ids[:-1] << 2 * ID_BITS | ids[1:] << ID_BITS)[:SLICE_WORDS]
                triples = pairs[:len(ids) - 2] | ids[2:]
                both = next_joined[:-1] & next_joined[1:]
                trie.add(np.concatenate([pairs[next_joined[:SLICE_WORDS]], triples[both[:SLICE_WORDS]]]))
        if sum(map(len, tries.values())) > most:
            yield from runs(most // 2)
    yield from runs(0)


def _merge_runs(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the runs of each (language, prefix), which come in a row; only phrases with ``least`` occurrences stay."""
    open_key, runs = None, []

    def merged() -> Iterator[pa.RecordBatch]:
        if not runs:
            return
        columns = [np.frombuffer(run, np.uint64).reshape(4, -1) for run in runs]
        one, two, three, counts = (np.concatenate([c[i] for c in columns]) for i in range(4))
        order = np.lexsort((three, two, one))
        one, two, three = one[order], two[order], three[order]
        opens = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]) | (three[1:] != three[:-1]))
        first = np.flatnonzero(opens)
        total = np.add.reduceat(counts[order].astype(np.int64), first)
        first, total = first[total >= least], total[total >= least]
        yield pa.RecordBatch.from_arrays(
            [pa.array([open_key[0]] * len(first), pa.string()), *(pa.array(x[first].view(np.int64)) for x in (one, two, three)), pa.array(total)],
            ["lang", "one", "two", "three", "a"])

    for batch in batches:
        for lang, prefix, run in zip(*(batch.column(c) for c in ("lang", "prefix", "run"))):
            key = lang.as_py(), prefix.as_py()
            if key != open_key:
                yield from merged()
                open_key, runs = key, []
            runs.append(run.as_py())
    yield from merged()


def find_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, top: int = 2000,
    most_phrases: int = MOST_PHRASES, burst_phrases: int = BURST_PHRASES, prefix_words: int = PREFIX_WORDS,
) -> DataFrame:
    """The ``top`` phrases of two or three words in each language, by score.

    Words are separated by blanks and tabs, and no phrase runs across
    ``. , ; : ! ?`` or a line end; A-Z equal a-z.  A phrase with ``a``
    occurrences, ``least`` at least, is cut where its parts, with l and r
    occurrences, explain it best: score is the least floor(10^6 a^2 / (l r)).
    A phrase is left out if a longer one holds it in at least half of its
    places.  Ties go to more occurrences, then to the smaller phrase.  ``n``
    counts the language's words.

    A null language is ``und``.  Null and empty texts have no words.  Every
    row counts, repeated ones too; other columns are ignored.
    ``most_phrases`` and ``burst_phrases`` bound a task's memory and its
    containers, ``prefix_words`` what is merged at a time.  None of them
    changes a result.
    """
    rows = in_small_batches(docs).select(
        F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), docs[text].cast("string").alias("text"))
    words = rows.mapInArrow(_count_words, "lang string, word string, id long, n long")
    words = staged(words.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    occurrences = words.agg(F.sum("n")).first()[0] or 0
    # At most occurrences / prefix_words words are that frequent: 8 MB for 2 * 10^12 words.
    hot = words.groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") > prefix_words).toArrow().sort_by("id")
    known, ways = hot.column("id").to_numpy().view(np.uint64), 2 * hot.column("n").to_numpy() // prefix_words
    order = np.argsort(known)
    frequent = (np.append(known[order], np.uint64(2**64 - 1)), np.append(ways[order], 1).astype(np.uint64))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent)

    runs = rows.mapInArrow(
        partial(_count_phrases, occurrences // prefix_words + 1, frequent, most_phrases, burst_phrases), "lang string, prefix long, run binary")
    runs = runs.repartition("lang", "prefix").sortWithinPartitions("lang", "prefix")
    phrases = staged(runs.mapInArrow(partial(_merge_runs, least), "lang string, one long, two long, three long, a long"))

    pairs, triples = phrases.where("three = 0").drop("three"), phrases.where("three <> 0")
    known = words.where(F.col("n") >= least)

    def word(place: str) -> DataFrame:
        return known.select("lang", F.col("id").alias(place), F.col("word").alias(f"word_{place}"), F.col("n").alias(f"n_{place}"))

    def pair(first: str, second: str) -> DataFrame:
        return pairs.select("lang", F.col("one").alias(first), F.col("two").alias(second), F.col("a").alias(f"n_{first}_{second}"))

    inner = triples.select("lang", "a", F.explode(F.array(F.struct("one", "two"), F.struct(F.col("two").alias("one"), F.col("three").alias("two")))).alias("x"))
    inner = inner.groupBy("lang", "x.one", "x.two").agg(F.max("a").alias("longer"))
    pairs_left = pairs.join(inner, ["lang", "one", "two"], "left").where("longer is null or 100 * longer < 50 * a")
    two_words = pairs_left.join(word("one"), ["lang", "one"]).join(word("two"), ["lang", "two"]).select(
        "lang", F.concat_ws(" ", "word_one", "word_two").alias("phrase"), "a", F.array(F.struct(F.col("n_one").alias("l"), F.col("n_two").alias("r"))).alias("cuts"))
    three_words = triples.join(pair("one", "two"), ["lang", "one", "two"]).join(pair("two", "three"), ["lang", "two", "three"])
    for place in ("one", "two", "three"):
        three_words = three_words.join(word(place), ["lang", place])
    three_words = three_words.select(
        "lang", F.concat_ws(" ", "word_one", "word_two", "word_three").alias("phrase"), "a",
        F.array(F.struct(F.col("n_one").alias("l"), F.col("n_two_three").alias("r")), F.struct(F.col("n_one_two").alias("l"), F.col("n_three").alias("r"))).alias("cuts"))

    # Decimals of 38 digits hold 10^6 a^2 for up to 10^15 occurrences.
    scored = two_words.unionByName(three_words).select("lang", "phrase", "a", F.array_min(F.expr(
        "transform(cuts, (c, k) -> struct("
        "1000000 * cast(a as decimal(15)) * cast(a as decimal(15)) div (cast(c.l as decimal(15)) * cast(c.r as decimal(15))) as score, k, c.l, c.r))"
    )).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
