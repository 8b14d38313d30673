"""I-Match fingerprints from terms of middling document frequency, in DataFrame functions only.

A term is the 64-bit hash of a lower-cased word.  Terms inside the chosen band of inverse
document frequency are dealt to randomised lexicon subsets; the sorted distinct terms
of each subset are hashed.  Two texts are alike by the share of subset hashes they share.

The lexicon does not grow with the corpus: if each of its terms is in a thousandth of all
documents at least, it has at most a thousand times as many terms as a document has on
average.  So it is sent to every task, as a table of short lists.

An edit leaves a subset alone only if the text has few terms in it.  The subsets
therefore come in levels: the first takes every term and suits short texts, each
further one takes a quarter as many and suits texts four times as long.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import fresh_location

# Terms are listed by their last SLOT_BITS bits, and hashed by their last TERM_BITS.
SLOT_BITS = 12
TERM_BITS = 52
# Each level has so many subsets, and each of them holds one in LEVELS[i] terms of the lexicon.
LEVEL_SUBSETS = 32
LEVELS = (32, 128, 512, 2048, 8192)
SUBSETS = LEVEL_SUBSETS * len(LEVELS)
# Places for the hash of a whole text, which follow those of the subsets.
WHOLE = 4
SEPARATORS = r"[\x20\x09-\x0D]+"


def terms(text: Column) -> Column:
    """Distinct hashed terms of a text, sorted."""
    words = F.filter(F.split(F.lower(text), SEPARATORS), lambda w: w != "")
    return F.sort_array(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def slot(term: Column) -> Column:
    return term.bitwiseAND(F.lit((1 << SLOT_BITS) - 1)).cast("int")


def lexicon(documents: DataFrame, rarest: float, commonest: float) -> DataFrame:
    """One row: for each slot, the array of its terms whose share of documents is in the band."""
    spark = documents.sparkSession
    counts = documents.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    total = documents.select(F.count("*").alias("total"))
    inside = counts.crossJoin(F.broadcast(total)).where(
        (F.col("n") >= F.greatest(F.lit(2), rarest * F.col("total"))) & (F.col("n") <= commonest * F.col("total")))
    words = inside.groupBy(slot(F.col("term")).alias("at")).agg(F.collect_list("term").alias("own"))
    every = spark.range(1 << SLOT_BITS).select(F.col("id").cast("int").alias("at"))
    rows = every.join(words, "at", "left").select(
        F.struct("at", F.coalesce("own", F.array().cast("array<bigint>")).alias("own")).alias("w"))
    return rows.agg(F.transform(F.array_sort(F.collect_list("w")), lambda w: w["own"]).alias("lexicon"))


def bound(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with the value computed once: a one-element array binds it to a name."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def subset_hashes(text: Column, known_terms: Column) -> Column:
    """Place and 16-bit hash (place << 16 | hash) of every lexicon subset in which the text has a term."""
    def in_lexicon(known: Column) -> Column:
        return F.filter(terms(text), lambda t: F.array_contains(F.get(known, slot(t)), t))

    def dealt(found: Column) -> Column:
        def level(i: int, one_in: int) -> Column:
            def subset(t: Column) -> Column:
                return F.xxhash64(t, F.lit(17 + i)).bitwiseAND(F.lit(one_in - 1))
            own = F.filter(found, lambda t: subset(t) < LEVEL_SUBSETS) if one_in > LEVEL_SUBSETS else found
            return F.transform(own, lambda t: F.shiftleft(subset(t) + i * LEVEL_SUBSETS, TERM_BITS)
                               + t.bitwiseAND(F.lit((1 << TERM_BITS) - 1)))
        return F.sort_array(F.concat(*(level(i, one_in) for i, one_in in enumerate(LEVELS))))

    def hashes(placed: Column) -> Column:
        def place(i: Column) -> Column:
            return F.shiftright(F.get(placed, i), TERM_BITS)

        def one(start: Column, end: Column) -> Column:
            own = F.xxhash64(F.slice(placed, start + 1, end - start)).bitwiseAND(F.lit(0xFFFF))
            return (F.shiftleft(place(start), 16) + own).cast("int")
        edges = F.filter(F.sequence(F.lit(0), F.size(placed)), lambda i: ~place(i).eqNullSafe(place(i - 1)))
        return bound(edges, lambda e: F.transform(
            F.slice(e, F.lit(1), F.greatest(F.size(e) - 1, F.lit(0))), lambda start, i: one(start, F.get(e, i + 1))))

    # A text without any such term is known by its whole hash, so only equal texts look equal.
    whole = F.array(*(((F.shiftrightunsigned(F.xxhash64(text), 16 * i).bitwiseAND(F.lit(0xFFFF))) + ((SUBSETS + i) << 16)).cast("int")
                      for i in range(WHOLE)))
    found = bound(bound(bound(known_terms, in_lexicon), dealt), hashes)
    return bound(found, lambda f: F.when(F.size(f) == 0, whole).otherwise(f))


def fingerprint(hashes: Column) -> Column:
    """Four hex digits for each place, dots where the text has no hash."""
    def digits(h: Column, i: Column) -> Column:
        before = F.coalesce(F.shiftright(F.get(hashes, i - 1), 16), F.lit(-1))
        return F.concat(F.repeat(F.lit("...."), F.shiftright(h, 16) - before - 1),
                        F.lower(F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFF))), 4, "0")))
    return F.rpad(F.array_join(F.transform(hashes, digits), ""), 4 * (SUBSETS + WHOLE), ".")


def likeness(a: Column, b: Column) -> Column:
    """Equal subset hashes over the subsets in which either text has a term; 1 for equal texts."""
    def places(hashes: Column) -> Column:
        return F.transform(hashes, lambda h: F.shiftright(h, 16))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(places(a), places(b)))


def block_of(doc_id: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at most ``doc_id``, by binary search."""
    steps = [2 ** i for i in range(len(bounds).bit_length() - 1, -1, -1)]
    values = F.lit(bounds)
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(values, at + step - 1) <= doc_id, at + step).otherwise(at))


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Each row with ``next_`` columns of the row that follows by doc_id; the last is followed by the first.

    Rows are dealt out once, by ranges of doc_id.  The first row of each range is also
    sent to the range before it, so no task needs its neighbour's rows.
    """
    spark = documents.sparkSession
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = documents.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)])).first()[0]
    placed = documents.withColumn("block", block_of(F.col("doc_id"), sorted(set(cuts or [0]))))
    firsts = placed.select("doc_id", "block").groupBy("block").agg(F.min("doc_id").alias("doc_id")).orderBy("block").collect()
    ghosts = [(r.doc_id, firsts[i - 1].block) for i, r in enumerate(firsts) if r.doc_id is not None]
    ghosts = spark.createDataFrame(ghosts, "doc_id long, earlier int")
    dealt = placed.join(F.broadcast(ghosts), "doc_id", "left").select(
        "doc_id", *columns, F.explode(F.when(F.col("earlier").isNull(), F.array(F.struct(F.lit(False).alias("ghost"), "block")))
                                      .otherwise(F.array(F.struct(F.lit(False).alias("ghost"), "block"),
                                                         F.struct(F.lit(True).alias("ghost"), F.col("earlier").alias("block"))))
                                      ).alias("place"))
    order = Window.partitionBy("place.block").orderBy("place.ghost", "doc_id")
    return dealt.select("doc_id", *columns, "place", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)
                        ).where("not place.ghost").drop("place")


def edited_likeness(documents: DataFrame, rarest: float = 0.001, commonest: float = 0.2) -> DataFrame:
    """Fingerprints of every whole text and of the text with its second half replaced.

    ``documents`` needs doc_id and text; null text counts as empty, and rows without a
    doc_id come before all others.  The last half of a text's
    characters gives way to the first as many of the next document.  Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    ``rarest`` and ``commonest`` bound the share of documents that hold a term; their
    logarithms are the band of inverse document frequency.
    """
    spark = documents.sparkSession
    first = F.lit(-2 ** 63)
    texts = documents.select(F.coalesce("doc_id", first).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    lexicon(texts, rarest, commonest).write.parquet(path := fresh_location(spark, "lexicon"))
    known_terms = F.broadcast(spark.read.parquet(path))
    marked = texts.crossJoin(known_terms).select("doc_id", "text", subset_hashes(F.col("text"), F.col("lexicon")).alias("hashes"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = with_next(marked, ["text", "hashes"]).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "hashes", "next_hashes",
        F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                 F.substring("next_text", F.lit(1), half)).alias("edited"))
    return edited.crossJoin(known_terms).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "hashes", "next_hashes",
        subset_hashes(F.col("edited"), F.col("lexicon")).alias("edited_hashes"),
    ).select(F.nullif("doc_id", first).alias("doc_id"), "n_chars", "edited_sha256", fingerprint(F.col("hashes")).alias("fingerprint"),
             fingerprint(F.col("edited_hashes")).alias("edited_fingerprint"),
             likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
             likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))
