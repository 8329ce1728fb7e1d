"""Remove multi-line passages that already stand elsewhere in the corpus.

Two steps find them. First a rolling hash runs over the line hashes of each
document: one value for every two neighbouring lines, and one for a single line
that is a passage by itself. A stretch of lines goes on for as long as these values
occur more than once in the corpus, which leaves out most of the text. Short repeats
can stand side by side there, so each stretch is then cut into chunks: the fewest
lines with enough words, counted from every line on and back from every line. A
chunk's boundaries depend on nothing but its own lines, so a shared passage is found
whatever surrounds it. (Boundaries drawn where a hash is divisible by some number
miss most passages of two to five lines, since a chunk then rarely starts and ends
with the passage.) Only a chunk that occurs as a whole in an earlier place goes.

Hashes only nominate. The bytes of the lines in these stretches are then compared,
and a hash that stands for different lines is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.common import read, row_key, saved


def _words(line: Column) -> Column:
    return F.size(F.filter(F.split(line, r"\s+"), lambda w: w != ""))


def _windows(lines: Column, min_words: int) -> Column:
    """Windows of a document: (pos, len) of each pair of lines and each long line."""
    n = F.size(lines)
    pairs = F.when(n > 1, F.transform(F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
                                      lambda i: F.struct(i.alias("pos"), F.lit(2).alias("len"))))
    singles = F.filter(
        F.transform(lines, lambda x, i: F.struct(
            i.alias("pos"), F.when(_words(x) >= min_words, 1).otherwise(0).alias("len"))),
        lambda s: s["len"] == 1)
    return F.concat(F.coalesce(pairs, F.array().cast("array<struct<pos:int,len:int>>")), singles)


def dedup_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``docs`` with repeated passages of ``min_words`` words or more cut out of ``text``.

    Adds ``n_lines`` (before), ``removed_lines`` (int) and ``removed_words``
    (long). A passage is a number of whole lines in a row. Its first occurrence, by
    doc_id and position, stays; every other one goes, in the same document too.
    Shorter repeats (a common heading or notice) stay everywhere, also next to each
    other. Lines without words go if the lines around them do. Needs ``doc_id`` and ``text``; other columns pass through, except that
    columns named like the added ones are replaced.

    NULL text stays NULL with 0 lines; an empty text is one empty line. A NULL
    doc_id sorts last. Rows equal in doc_id and text are one document and get
    the same text. A document that consists of repeated passages alone ends up
    with empty text; its row stays.
    """
    docs = docs.drop("n_lines", "removed_lines", "removed_words").withColumn("_key", row_key("doc_id", "text"))
    clashing: list[int] = []
    while True:
        windows = _repeated_windows(docs.select("_key", "text"), min_words, clashing)
        marked = saved(_with_stretches(docs.join(windows, "_key", "left"), min_words), "marked-documents")
        more = _clashes(marked)
        if not more:
            return _cut(marked, min_words).drop("_key", "_stretches")
        clashing += more


def _repeated_windows(docs: DataFrame, min_words: int, clashing: list[int]) -> DataFrame:
    """Per document, the windows whose rolling hash occurs in more than one place."""
    hashed = (docs.select("_key", F.split("text", "\n").alias("lines"))
              .select("_key", F.transform("lines", lambda x: F.xxhash64(x)).alias("h"),
                      _windows(F.col("lines"), min_words).alias("w")))
    rolled = hashed.select("_key", F.explode(F.transform("w", lambda w: F.struct(
        w["pos"].alias("pos"), w["len"].alias("len"), F.element_at("h", w["pos"] + 1).alias("a"),
        F.element_at("h", w["pos"] + w["len"]).alias("b")))).alias("w")).select("_key", "w.*")
    if clashing:
        rolled = rolled.where(~F.col("a").isin(clashing) & ~F.col("b").isin(clashing))
    rolled = rolled.select("_key", "pos", "len", F.xxhash64("len", "a", "b").alias("roll"))
    often = rolled.groupBy("roll").agg(
        F.min("_key").alias("x"), F.max("_key").alias("y"), F.min("pos").alias("a"), F.max("pos").alias("b")).where(
        "x != y or a != b").select("roll")
    return rolled.join(often, "roll").groupBy("_key").agg(F.collect_set(F.struct("pos", "len")).alias("_windows"))


def _with_stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Replace ``_windows`` by ``_stretches``: (a, b), first and last line, of those that have enough words."""
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform(
        "_windows", lambda w: F.sequence(w["pos"], w["pos"] + w["len"] - 1)))))
    docs = docs.withColumn("_in", covered).withColumn("_lines", F.when(F.col("_in").isNotNull(), F.split("text", "\n")))
    # A stretch starts at each covered line whose predecessor isn't covered, and
    # lasts to the line before the next gap.
    docs = (docs
            .withColumn("_starts", F.filter("_in", lambda p, i: (i == 0) | (F.get("_in", i - 1) != p - 1)))
            .withColumn("_ends", F.filter("_in", lambda p, i: (i == F.size("_in") - 1) | (F.get("_in", i + 1) != p + 1))))
    return docs.withColumn("_stretches", F.filter(
        F.arrays_zip(F.col("_starts").alias("a"), F.col("_ends").alias("b")),
        lambda c: F.aggregate(F.slice("_lines", c["a"] + 1, c["b"] - c["a"] + 1), F.lit(0),
                              lambda n, x: n + _words(x)) >= min_words)).drop("_windows", "_in", "_lines", "_starts", "_ends")


def _stretch_lines(marked: DataFrame) -> DataFrame:
    """One row for each stretch, with the number of its first line and its lines."""
    split = marked.where(F.size("_stretches") > 0).select("doc_id", "_key", "_stretches", F.split("text", "\n").alias("lines"))
    return split.select("doc_id", "_key", F.explode(F.transform("_stretches", lambda c: F.struct(
        c["a"].alias("at"), F.slice("lines", c["a"] + 1, c["b"] - c["a"] + 1).alias("lines")))).alias("s")).select(
        "doc_id", "_key", "s.*")


def _clashes(marked: DataFrame) -> list[int]:
    """Hashes that stand for different lines, found by comparing the bytes of all lines in stretches.

    Even among a million million lines, only a few dozen hashes of 64 bits clash.
    """
    lines = _stretch_lines(marked).select(F.explode("lines").alias("line"))
    distinct = lines.groupBy(F.xxhash64("line").alias("h"), "line").agg(F.lit(1))
    return [r.h for r in distinct.groupBy("h").count().where("count > 1").collect()]


def _spans(lines: str, min_words: int) -> Column:
    """From each of ``lines`` (pos, words) on, the fewest lines with enough words: (pos, own, words, end).

    Each line has a word at least, so ``min_words`` lines are always enough.
    """
    def grown(total: Column, line: Column) -> Column:
        longer = F.struct((total["words"] + line["words"]).alias("words"), line["pos"].alias("end"))
        return F.when(total["words"] >= min_words, total).otherwise(longer)

    none = F.struct(F.lit(0).alias("words"), F.lit(-1).alias("end"))
    spans = F.transform(lines, lambda line, i: F.struct(
        line["pos"].alias("pos"), line["words"].alias("own"),
        F.aggregate(F.slice(lines, i + 1, min_words), none, grown).alias("all")))
    return F.filter(spans, lambda s: s["all"]["words"] >= min_words)


def _repeated_chunks(marked: DataFrame, min_words: int) -> DataFrame:
    """Per document, the chunks (pos, end) that occur as a whole in an earlier place."""
    counted = _stretch_lines(marked).select(
        "doc_id", "_key", "at", F.transform("lines", lambda x: F.xxhash64(x)).alias("h"),
        F.filter(F.transform("lines", lambda x, i: F.struct(i.alias("pos"), _words(x).alias("words"))),
                 lambda x: x["words"] > 0).alias("onward"))
    counted = counted.withColumn("back", F.reverse("onward"))

    def chunk(first: Column, last: Column) -> Column:
        lines = F.slice("h", first + 1, last - first + 1)
        return F.struct((F.col("at") + first).alias("pos"), (F.col("at") + last).alias("end"),
                        F.xxhash64(lines).alias("roll"), F.hash(lines).alias("check"))

    onward = F.transform(_spans("onward", min_words), lambda s: chunk(s["pos"], s["all"]["end"]))
    # Those that are still long enough without their last line aren't among the former.
    other = F.filter(_spans("back", min_words), lambda s: s["all"]["words"] - s["own"] >= min_words)
    back = F.transform(other, lambda s: chunk(s["all"]["end"], s["pos"]))
    chunks = counted.select("doc_id", "_key", F.explode(F.concat(onward, back)).alias("c")).select("doc_id", "_key", "c.*")
    first = chunks.groupBy("roll", "check").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_key", "pos")).alias("first"))
    first = first.select("roll", "check", F.col("first._key").alias("first"), F.col("first.pos").alias("first_pos"))
    return (chunks.join(first, ["roll", "check"]).where("_key != first or pos != first_pos")
            .groupBy("_key").agg(F.collect_set(F.struct("pos", "end")).alias("_chunks")))


def _cut(marked: DataFrame, min_words: int) -> DataFrame:
    """Drop the lines of repeated chunks, and lines without words between those."""
    some = F.coalesce(F.size("_stretches") > 0, F.lit(False))
    cut = marked.where(some).join(_repeated_chunks(marked, min_words), "_key", "left")
    gone = F.array_sort(F.array_distinct(F.flatten(F.transform("_chunks", lambda c: F.sequence(c["pos"], c["end"])))))
    cut = cut.withColumn("_gone", F.coalesce(gone, F.array().cast("array<int>"))).withColumn("_lines", F.split("text", "\n"))

    def with_blanks(p: Column, i: Column) -> Column:
        following = F.coalesce(F.get("_gone", i + 1), p + 1)
        between = F.slice("_lines", p + 2, following - p - 1)
        return F.when(F.forall(between, lambda x: _words(x) == 0), F.sequence(p, following - 1)).otherwise(F.array(p))

    cut = cut.withColumn("_gone", F.flatten(F.transform("_gone", with_blanks)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    gone_words = F.aggregate("_gone", F.lit(0).cast("long"), lambda n, p: n + _words(F.get("_lines", p)).cast("long"))
    cut = (cut.withColumn("n_lines", F.size("_lines")).withColumn("removed_lines", F.size("_gone"))
           .withColumn("removed_words", gone_words)
           .withColumn("text", F.when(F.size("_gone") > 0, F.array_join(
               F.transform(kept, lambda p: F.get("_lines", p)), "\n")).otherwise(F.col("text")))
           .drop("_lines", "_gone", "_chunks"))
    whole = (marked.where(~some)
             .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))))
             .withColumn("removed_lines", F.lit(0)).withColumn("removed_words", F.lit(0).cast("long")))
    return cut.unionByName(whole)


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with passages of 50 words or more left in one place only."""
    return dedup_lines(read(spark, sf_dir, "documents")).select(
        "doc_id", "text", "n_lines", "removed_lines", "removed_words")
