"""Find benchmark text inside training documents by winnowing.

Every run of ten words holds six grams of five words.  Documents and
benchmark items both keep only the smallest hash of each such six, so a
run that they share always leaves them a hash in common, while most hashes
are never stored or joined.  Documents with a common hash are then searched
for the exact runs.  Items of fewer than ten words are searched for whole:
for them documents keep all grams of up to five words, if there are any
such items.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.llm.staging import staged

SPAN, GRAM = 10, 5
PART = 1024  # runs cut from a document at a time
# Everything in ASCII but digits and small letters, after A-Z are put in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text; null has none."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # ``lower`` is faster, but changes other letters too.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _each(count: Column, make: Callable[[Column], Column], kind: str) -> Column:
    """``make`` of 0, 1, ... up to ``count``, which may be 0 or less."""
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), make)).otherwise(F.array().cast(f"array<{kind}>"))


def _grams(words: Column, size: int) -> Column:
    """A hash of each run of ``size`` words."""
    return _each(F.size(words) - (size - 1), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]), "long")


def _winnowed(grams: Column) -> Column:
    """The smallest hash of the grams in each run of ``SPAN`` words."""
    width = SPAN - GRAM + 1
    return _each(F.size(grams) - (width - 1), lambda i: F.least(*[F.get(grams, i + k) for k in range(width)]), "long")


def _fingerprints(words: Column, short: list[int]) -> Column:
    """Distinct hashes to find ``words`` by, with all grams of the sizes in ``short``."""
    whole = [_grams(words, size) for size in short]
    return F.array_distinct(F.concat(_let(_grams(words, GRAM), _winnowed), *whole))


def _runs(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Every run of each of ``sizes`` words in ``words``: its start, its size and its text."""
    overlap = max(sizes) - 1
    parts = _let(F.col("words"), lambda w: _each(F.ceil(F.size(w) / PART).cast("int"), lambda i: F.slice(w, i * PART + 1, PART + overlap), "array<string>"))
    parts = rows.select(*[c for c in rows.columns if c != "words"], F.posexplode(parts).alias("part", "some"))

    def of_size(size: int) -> Column:
        return _each(
            F.least(F.size("some") - (size - 1), F.lit(PART)),
            lambda i: F.struct(
                (F.col("part") * PART + i).alias("start"), F.lit(size).alias("size"), F.array_join(F.slice("some", i + 1, size), " ").alias("run")),
            "struct<start:int,size:int,run:string>")

    texts = F.concat(*map(of_size, sizes))
    return parts.select("*", F.explode(texts).alias("x")).select(*[c for c in parts.columns if c not in ("part", "some")], "x.*")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item: str = "item_id"
) -> DataFrame:
    """One row per document on the benchmark text it holds.

    A run is ten words in a row of an item, or a whole item of fewer.
    ``n_hit`` counts the document's words inside a run that occurs there,
    ``items`` lists the ids of the items with such runs as sorted text.
    Words are separated by ASCII characters other than letters and digits,
    and A-Z equal a-z.  Null and empty texts have no words.  Items that
    repeat an id count once, those with a null id are found but not listed.
    Documents with equal keys and texts get equal rows; other columns are
    ignored.
    """
    items = staged(benchmark.select(benchmark[item].cast("string").alias("item"), words_of(benchmark[item_text]).alias("words")).where("size(words) > 0"))
    few = sorted(r[0] for r in items.where(F.size("words") < SPAN).select(F.size("words")).distinct().collect())
    short = sorted({min(size, GRAM) for size in few})

    row = F.xxhash64(docs[key], docs[text].cast("string")).alias("row")
    documents = docs.select(docs[key].alias("key"), row, docs[text].alias("text"))
    screened = staged(documents.select("key", "row", _let(words_of(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _fingerprints(w, short).alias("prints"))).alias("x")).select("key", "row", "x.*"))
    begin = F.array(_let(F.slice("words", 1, GRAM), lambda w: F.coalesce(*[F.when(F.size(w) == n, F.get(_grams(w, n), F.lit(0))) for n in range(1, GRAM + 1)])))
    prints = F.when(F.size("words") < SPAN, begin).otherwise(_fingerprints(F.col("words"), []))
    prints = items.select(F.explode(prints).alias("print")).distinct()
    suspects = staged(screened.select("row", F.explode("prints").alias("print")).join(staged(prints), "print", "left_semi").select("row").distinct())

    # Runs of the benchmark.  Those that stand in the same items form a class, so that items are counted once a class.
    runs = items.where(F.size("words") < SPAN).select("item", F.lit(0).alias("start"), F.size("words").alias("size"), F.array_join("words", " ").alias("run"))
    runs = runs.unionByName(_runs(items.where(F.size("words") >= SPAN), [SPAN])).select("item", "run").distinct()
    classes = runs.groupBy("run").agg(F.xxhash64(
        F.count("item"), F.bit_xor(F.xxhash64("item")), F.bit_xor(F.xxhash64(F.lit(1), "item"))).alias("class"))
    classes = staged(classes)
    members = runs.join(classes.groupBy("class").agg(F.min("run").alias("run")), "run").where("item is not null").select("class", "item")

    texts = documents.join(suspects, "row", "left_semi").dropDuplicates(["row"]).select("row", words_of(F.col("text")).alias("words"))
    found = staged(_runs(texts, [*few, SPAN]).join(classes, "run").select("row", "start", "size", "class"))
    before = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    hits = found.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    named = found.select("row", "class").distinct().join(members, "class").groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    result = staged(hits.join(named, "row", "left"))
    return screened.join(result, "row", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
