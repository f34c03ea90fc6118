"""Quality rules for documents: counts per text, and divergence from the usual text of its language.

Each text is described by simple counts and by two histograms, one of
character classes and one of common words. The histograms of all documents of a
language, added up, are that language's reference; which words are common in it
is counted first. A document far from its reference (Jensen-Shannon distance) is
boilerplate, symbol noise, shouting or a heap of words rather than prose. All
steps are DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.tables import run_folder

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: Shorter texts have histograms too coarse to judge.
MIN_CHARS_TO_COMPARE = 200
MIN_WORDS_TO_COMPARE = 50
MAX_CHARACTER_DISTANCE = 0.3
#: A text's common words are too unusual beyond the median of its language plus so many times the distance from
#: there to the upper quartile, but never below the second figure.
QUARTILES_FROM_MEDIAN = 8
LEAST_WORD_LIMIT = 0.25

SYMBOLS = r"[#*$%&|<>]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Character classes besides plain small letters, as patterns.
CHARACTER_CLASSES = {
    "capitals": r"[A-Z]",
    "digits": r"[0-9]",
    "white_space": r"[\x20\x09-\x0D]",
    "sentence_marks": r"[.,;:!?'\"()-]",
    "symbols": r"[#*$%&|<>+=@/\\_~^{}\[\]`]",
    "other_scripts_and_accents": r"[^\x00-\x7F]",
}
#: A word is common if it makes up at least one in so many words of its language, so that no language has more of them.
WORDS_PER_COMMON_WORD = 250
#: Languages with less than one in so many words of the corpus are compared with all languages together.
WORDS_PER_OWN_WORD = 1000


def five_word_windows(hashes: Column) -> Column:
    """Hashes of each five consecutive words, from the words' hashes; none for fewer words."""
    last = F.size(hashes) - WINDOW_WORDS
    window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)])
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window)).otherwise(
        F.array().cast("array<bigint>"))


def _covered(places: Column) -> Column:
    """How many words the windows starting at these ascending places cover together."""
    return F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("at")),
        lambda seen, at: F.struct((seen["n"] + F.least(at - seen["at"], F.lit(WINDOW_WORDS))).alias("n"), at.alias("at")),
        lambda seen: seen["n"].cast("long"))


def common_words(docs: DataFrame, folder: str) -> DataFrame:
    """Common words of each language of docs (text, lang): lang, words, reference_word_counts.

    The counts are those of the words in all documents, then that of all other
    words. The row with a null lang is for all documents together. Word counts
    are written below folder, as three steps need them.
    """
    spark = docs.sparkSession
    words = docs.select("lang", F.explode(F.split(F.lower("text"), WHITE_SPACE)).alias("word")).where("word <> ''")
    words.groupBy("lang", "word").agg(F.count("*").alias("n")).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    together = counts.groupBy("word").agg(F.sum("n").alias("n")).select(F.lit(None).cast("string").alias("lang"), "word", "n")
    counts = counts.where("lang is not null").unionByName(together)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    most = totals.agg(F.max("total")).first()[0] or 0
    # At most WORDS_PER_OWN_WORD languages are left, and one row for all.
    totals = totals.where(F.col("total") * WORDS_PER_OWN_WORD >= most).withColumnRenamed("lang", "of")
    common = counts.join(F.broadcast(totals), F.col("lang").eqNullSafe(F.col("of"))).where(F.col("n") * WORDS_PER_COMMON_WORD >= F.col("total"))
    listed = common.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("common"), F.max("total").alias("total"))
    other = F.col("total") - F.aggregate("common.n", F.lit(0).cast("long"), lambda a, b: a + b)
    listed.select("lang", F.col("common.word").alias("words"), F.concat("common.n", F.array(other)).alias("reference_word_counts")
                  ).write.parquet(f"{folder}/common_words")
    return spark.read.parquet(f"{folder}/common_words")


def document_features(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Counts and histograms of every whole text: one row per row of docs (doc_id, text, lang).

    common is the result of common_words; words_of names its row for the text.
    A null text has no words, lines or characters. Repeated windows are found by
    sorting a text's windows with their places, so that equal ones are
    neighbours; a text whose windows all differ is settled without sorting.
    """
    lists = common.select("lang", "words").collect()
    languages = [r.lang for r in lists if r.lang is not None]
    any_common = sorted({word for r in lists for word in r.words})
    texts = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"), F.when(F.col("lang").isin(languages), F.col("lang")).alias("words_of"))
    texts = texts.join(F.broadcast(common.select(F.col("lang").alias("_of"), F.col("words").alias("vocabulary"))),
                       F.col("words_of").eqNullSafe(F.col("_of")), "left")
    split = texts.withColumn("words", F.filter(F.split("text", WHITE_SPACE), lambda w: w != ""))
    full_lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    classes = [F.regexp_count("text", F.lit(pattern)) for pattern in CHARACTER_CLASSES.values()]
    measured = split.select(
        "doc_id", "lang", "words_of", "vocabulary", F.size("words").cast("long").alias("n_words"),
        F.length("text").alias("n_chars"), full_lines.alias("lines"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.array(*classes).alias("classes"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.sort_array(F.filter(F.transform("words", F.lower), lambda w: w.isin(any_common))).alias("common"))
    windowed = measured.withColumn("windows", five_word_windows(F.col("hashes"))).withColumn("backwards", F.reverse("common"))
    # In sorted words the first and last place of one tell how often it occurs, without a copy of the array for each.
    occurrences = lambda v: F.when(F.array_contains("backwards", v), F.size("common") + 2 - F.array_position("common", v)
                                   - F.array_position("backwards", v)).otherwise(0).cast("int")
    placed = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    counted = windowed.select(
        "doc_id", "lang", "words_of", "n_words", "n_chars", "n_symbols", "classes",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("vocabulary", occurrences).alias("common"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).alias("placed"))
    same = lambda x, i, d: F.coalesce(F.get("placed", i + d)["w"] == x["w"], F.lit(False))
    again = F.filter("placed", lambda x, i: F.when(i > 0, same(x, i, -1)).otherwise(False) | same(x, i, 1))
    places = counted.withColumn("places", F.array_sort(F.transform(again, lambda x: x["i"])))
    white = F.get("classes", F.lit(list(CHARACTER_CLASSES).index("white_space")))
    plain = F.col("n_chars") - F.aggregate("classes", F.lit(0), lambda a, b: a + b)
    other = F.col("n_words").cast("int") - F.aggregate("common", F.lit(0), lambda a, b: a + b)
    return places.select(
        "doc_id", "lang", "words_of", "n_words", (F.col("n_chars") - white).cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines", F.coalesce(_covered(F.col("places")), F.lit(0).cast("long")).alias("n_repeat_words"),
        "n_chars", F.concat("classes", F.array(F.greatest(plain, F.lit(0)))).alias("character_counts"),
        F.concat("common", F.array(other)).alias("word_counts"))


def language_references(features: DataFrame) -> DataFrame:
    """Summed character histograms of all documents per language, and under a null language those of all together."""
    sums = F.array(*[F.sum(F.get("character_counts", F.lit(i)).cast("long")) for i in range(len(CHARACTER_CLASSES) + 1)])
    by_language = features.where(F.col("lang").isNotNull()).groupBy("lang").agg(sums.alias("reference_character_counts"))
    together = features.select(F.lit(None).cast("string").alias("lang"), "character_counts").groupBy("lang")
    return by_language.unionByName(together.agg(sums.alias("reference_character_counts")))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Distance from 0 (equal shares) to 1 (nothing in common) of two arrays of counts; null if either is all zero."""
    total = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    part = lambda share, middle: F.when(share > 0, share * F.log2(share / middle)).otherwise(F.lit(0.0))
    n, m = total(left), total(right)
    shares = F.zip_with(left, right, lambda a, b: F.struct((a / n).alias("a"), (b / m).alias("b")))
    divergence = F.aggregate(shares, F.lit(0.0), lambda sum_, x: sum_ + part(x["a"], (x["a"] + x["b"]) / 2) / 2
                             + part(x["b"], (x["a"] + x["b"]) / 2) / 2)
    return F.when((n > 0) & (m > 0), F.sqrt(F.greatest(divergence, F.lit(0.0))))


def beyond_chance(distance: Column, classes: Column, n: Column) -> Column:
    """The part of a Jensen-Shannon distance that drawing n items from the reference does not explain."""
    return F.sqrt(F.greatest(distance * distance - (classes - 1) / (8 * log(2) * n), F.lit(0.0)))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Apply the rules to docs (doc_id, text, lang): one row per row, with its counts and verdict.

    base_failed: fewer than 10 words, or over a fifth of the words in repeated
    five-word windows. kept is false for those, and for texts long enough to
    compare whose histograms lie too far from their language's reference; a text
    without language is compared with all documents together. How far common words
    may lie follows from the quartiles of the language. The features are written
    to the shared folder, so that texts are read twice: for common words and for these.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "quality_rules")
    common = common_words(docs, folder)
    document_features(docs, common).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    references = language_references(features).withColumnRenamed("lang", "reference_lang")
    joined = features.join(references, F.col("lang").eqNullSafe(F.col("reference_lang")), "left")
    word_references = common.select(F.col("lang").alias("_of"), "reference_word_counts")
    with_words = lambda table: table.join(F.broadcast(word_references), F.col("words_of").eqNullSafe(F.col("_of")), "left").withColumn(
        "word_distance", jensen_shannon_distance(F.col("word_counts"), F.col("reference_word_counts")))
    unusual = beyond_chance(F.col("word_distance"), F.size("word_counts"), F.col("n_words"))
    long_enough = F.col("n_words") >= MIN_WORDS_TO_COMPARE
    quartiles = with_words(features.where(long_enough)).groupBy(F.col("words_of").alias("limit_of")).agg(
        F.percentile_approx(unusual, [0.5, 0.75]).alias("q"))
    limit = F.greatest(F.lit(LEAST_WORD_LIMIT), F.col("q")[0] + QUARTILES_FROM_MEDIAN * (F.col("q")[1] - F.col("q")[0]))
    limits = quartiles.select("limit_of", limit.alias("word_limit"))
    scored = with_words(joined).join(F.broadcast(limits), F.col("words_of").eqNullSafe(F.col("limit_of")), "left").withColumn(
        "character_distance", jensen_shannon_distance(F.col("character_counts"), F.col("reference_character_counts")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    too_far = [(F.col("n_chars") >= MIN_CHARS_TO_COMPARE) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE),
               long_enough & (unusual > F.col("word_limit"))]
    verdict = ~failed & ~reduce(lambda a, b: a | b, [F.coalesce(rule, F.lit(False)) for rule in too_far])
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), verdict.alias("kept"), "character_distance", "word_distance",
                         unusual.alias("unusual_words"), "word_limit")
