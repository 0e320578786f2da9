"""Quality rules for documents, with DataFrame functions only.

Beside counts of words, symbols, repeated lines and repeated word windows, two
histograms of a text are held against those of all texts in its language: kinds
of characters, and the common words of the languages beside all other words.  The
measure is the Jensen-Shannon distance, 0 for equal histograms and 1 for disjoint
ones.  Texts of too few words for a histogram aren't judged by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMON_WORDS = (
    "the of and to in a is that for it with as "  # English
    "der die und den von zu das mit sich des auf ist "  # German
    "de la le et les en un du une que est pour "  # French
    "el y los se las por con no su para lo al").split()  # Spanish

CLASSES = ("lower", "blank", "upper", "digit", "mark", "other")
FEW_REPEATS = 16
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.23


def _removed(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def _covered(starts: str) -> Column:
    """Words covered by three-word windows that begin at the sorted positions in ``starts``."""
    return F.aggregate(F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
                       F.lit(0), lambda total, n: total + n)


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds counts and both histograms to ``docs`` and drops the text, which counts as empty if null."""
    steps = docs.withColumn("_text", F.coalesce(text_column, F.lit(""))).drop(text_column)
    steps = steps.withColumn("_words", F.array_remove(F.split(F.translate("_text", "\t\n\x0b\f\r", "     "), " "), ""))
    steps = steps.withColumn("_hashes", F.slice(
        F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
        1, F.greatest(F.size("_words") - 2, F.lit(0))))
    steps = steps.withColumn("_sorted", F.sort_array("_hashes"))
    steps = steps.withColumn("_twice", F.array_distinct(F.filter("_sorted", lambda h, i: h == F.get("_sorted", i - 1))))
    # a few repeated windows are looked for one by one; many are brought together by sorting windows with their places
    few = F.size("_twice") <= FEW_REPEATS
    placed = F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    steps = steps.withColumn("_placed", F.when(~few, F.array_sort(placed)))
    same = lambda x, i: F.coalesce(F.get("_placed", i)["h"] == x["h"], F.lit(False))
    steps = steps.withColumn("_starts", F.when(F.size("_twice") == 0, F.array().cast("array<int>")).when(few, F.filter(
        F.transform("_hashes", lambda h, i: F.when(F.array_contains("_twice", h), i)), lambda i: i.isNotNull())).otherwise(
        F.sort_array(F.transform(F.filter("_placed", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    steps = steps.withColumn("_lines", lines)
    rests = ["_text"]
    for k, pattern in enumerate(("[a-z]+", r"[\x20\x09-\x0D]+", "[A-Z]+", "[0-9]+", "[!-~]+")):
        steps = steps.withColumn(f"_rest{k}", _removed(F.col(rests[-1]), pattern))
        rests.append(f"_rest{k}")
    lengths = [F.char_length(r) for r in rests] + [F.lit(0)]
    steps = steps.withColumn("_common", F.concat(F.lit(" "), F.array_join(
        F.filter("_words", lambda w: w.isin(COMMON_WORDS)), "  "), F.lit(" ")))
    counts = F.array(*[((F.char_length("_common") - F.char_length(F.replace("_common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2))
                       .cast("double") for w in COMMON_WORDS])
    others = F.size("_words") - F.aggregate(counts, F.lit(0.0), lambda s, v: s + v)
    return steps.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.char_length("_text") - (lengths[1] - lengths[2])).cast("long"),
        "n_symbols": (lengths[2] - F.char_length(F.translate(rests[2], "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(_covered("_starts"), F.lit(0)).cast("long"),
        "classes": F.array(*[(a - b).cast("double") for a, b in zip(lengths, lengths[1:])]),
        "common": F.concat(counts, F.array(others)),
    }).drop("_text", "_words", "_hashes", "_sorted", "_twice", "_placed", "_starts", "_lines", "_common", *rests[1:])


def references(measured: DataFrame, language_column: str = "lang") -> DataFrame:
    """Both histograms summed over all texts of each language; null is a language of its own."""
    sums = [F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(size)]).alias(f"{name}_of_language")
            for name, size in (("classes", len(CLASSES)), ("common", len(COMMON_WORDS) + 1))]
    return measured.groupBy(F.col(language_column).alias("_language")).agg(*sums)


def distance(a: str, b: str, total_a: str, total_b: str) -> Column:
    """Jensen-Shannon distance of two histograms with their totals; null if one is empty."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(a, b, lambda x, y: part(x / F.col(total_a), y / F.col(total_b)) + part(y / F.col(total_b), x / F.col(total_a)))
    return F.when((F.col(total_a) > 0) & (F.col(total_b) > 0),
                  F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, v: s + v) / 2)))


def judge(measured: DataFrame, of_languages: DataFrame, language_column: str = "lang") -> DataFrame:
    """Adds both distances, ``base_failed`` and ``kept`` to measured documents."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.join(of_languages, F.col(language_column).eqNullSafe(F.col("_language")), "left")
    histograms = ("classes", "classes_of_language", "common", "common_of_language")
    totals = {f"_{h}": F.aggregate(h, F.lit(0.0), lambda s, v: s + v) for h in histograms}
    judged = judged.withColumns(totals).withColumns({
        "class_distance": F.when(F.col("n_words") >= MIN_WORDS, distance(*histograms[:2], *list(totals)[:2])),
        "word_distance": F.when(F.col("n_words") >= MIN_WORDS, distance(*histograms[2:], *list(totals)[2:])),
        "base_failed": base_failed})
    far = (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) | (F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE)
    return judged.withColumn("kept", ~F.col("base_failed") & ~far).drop("_language", *histograms[1::2], *totals)
