"""Finding secrets, with DataFrame functions only.

Three patterns find assignments to secret names, access keys and long
hexadecimal strings.  Other long tokens are put to a battery of tests against
the hypothesis that they are ordinary words: how evenly the characters of their
encoding are used (the chi-squared sum), how often the kind of character changes
(runs), and how alike neighbours are (serial correlation).  Tokens of letters alone
or digits alone have expected values of their own; their kinds are vowels and
consonants, or low and high digits, and their neighbours are held against the
habits of capitals in words.  The chances are combined, and for each length of token the share of false finds among all finds
is held down by Benjamini and Hochberg's rule over the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

BLOCK = 64
LENGTHS = (20, 32, 48, 96)
FALSE_SHARE = 0.001
STEPS = 10  # classes of p-values for each power of ten
TEXT_COINCIDENCE = 0.066  # chance that two letters of a text are equal
TEXT_CHANGES = 0.15  # share of neighbours in tokens of words that differ in kind
TEXT_CORRELATION = 0.5
#: For joined words and for joined dates: chance that two characters are equal, two terms of the variance of their
#: evenness (fixed and for each character), share of neighbours that differ in kind, and the runs of either kind.
LETTERS = (0.084, 0.08, 0.008, 0.58, "[aeiouy]+|[b-df-hj-np-tv-xz]+")
DIGITS = (0.18, 0.2, 0.02, 0.37, "[0-4]+|[5-9]+")
#: Share of neighbours that are both capitals, or both small if that is less: mean and deviation in joined names of program code.
WORD_CAPITALS = (0.013, 0.043)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, though lambdas inside ``body`` use it again and again."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_starts(steps: Column) -> Column:
    """The sum of all numbers before each block of BLOCK numbers."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / BLOCK).cast("int")),
                         lambda b: F.aggregate(F.slice(steps, b * BLOCK + 1, F.lit(BLOCK)), F.lit(0), lambda total, x: total + x))
    return F.aggregate(blocks, F.array(F.lit(0)), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))


def find(text: str, pattern: str) -> Column:
    """Start, end and content of all matches of a pattern in a column."""
    def place(hits: Column, gaps: Column) -> Column:
        steps = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: gap + F.char_length(hit))

        def placed(steps: Column, before: Column) -> Column:
            start = lambda i: F.get(before, F.floor(i / BLOCK).cast("int")) + F.aggregate(
                F.slice(steps, i - i % BLOCK + 1, i % BLOCK), F.lit(0), lambda total, x: total + x) + F.get(gaps, i)
            starts = F.transform(hits, lambda h, i: start(i))
            return F.zip_with(starts, hits, lambda s, h: F.named_struct(F.lit("start"), s, F.lit("end"), s + F.char_length(h), F.lit("content"), h))

        return bind(steps, lambda steps: bind(running_starts(steps), lambda before: placed(steps, before)))

    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: bind(gaps, lambda gaps: place(hits, gaps)))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end")))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``."""
    high = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z >= 0, high).otherwise(1 - high)


def _of_one_alphabet(content: Column) -> Column:
    """Deviations by which a token of letters alone or digits alone looks more random than words or dates."""
    bare = F.regexp_replace(content, "[^A-Za-z0-9]", "")
    folded = F.lower(bare)
    n = F.char_length(bare).cast("double")
    characters = F.split(folded, "")
    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0),
                          lambda s, c: s + F.pow(n - F.size(F.array_remove(characters, c)), F.lit(2.0)))

    def even_and_runs(equal: float, fixed: float, each: float, changing: float, kinds: str, sign: int) -> Column:
        changes = F.size(F.regexp_extract_all(folded, F.lit(kinds), F.lit(0))) - 1
        return ((1 + (n - 1) * equal - squares / n) / F.sqrt(fixed + each * n)
                + sign * (changes - (n - 1) * changing) / F.sqrt((n - 1) * changing * (1 - changing)))

    alike = F.least(*[n - F.char_length(F.regexp_replace(bare, f"{c}(?={c})", "")) for c in ("[A-Z]", "[a-z]")])
    capitals = (alike / (n - 1) - WORD_CAPITALS[0]) / WORD_CAPITALS[1]
    letters = even_and_runs(*LETTERS, -1)
    return (F.when(n < 2, -5.0).when(bare.rlike("[0-9]"), even_and_runs(*DIGITS, 1) / math.sqrt(2))
            .when(bare.rlike("[A-Z]") & bare.rlike("[a-z]"), (letters + capitals) / math.sqrt(3)).otherwise(letters / math.sqrt(2)))


def _tested(token: Column) -> Column:
    """A token's span with its length and the combined chance to look so random if it is made of words."""
    codes = F.transform(F.split(token["content"], ""), lambda c: F.ascii(c).cast("double"))
    mean = lambda codes: F.aggregate(codes, F.lit(0.0), lambda s, c: s + c) / F.size(codes)
    chance = bind(codes, lambda codes: bind(mean(codes), lambda mean: _chance(token["content"], codes, mean)))
    return F.struct(token["start"].alias("start"), token["end"].alias("end"), F.char_length(token["content"]).alias("length"),
                    F.greatest(chance, F.lit(1e-30)).alias("chance"))


def _chance(content: Column, codes: Column, mean: Column) -> Column:
    """The combined chance of a token, from the codes of its characters and their mean."""
    n = F.size(codes).cast("double")
    letters = F.when(content.rlike("^[0-9A-Fa-f]+$"), 16.0).when(content.rlike("^[A-Z2-7=]+$"), 32.0).otherwise(64.0)
    squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda s, c: s + F.pow(n - F.size(F.array_remove(codes, c)), F.lit(2.0)))
    chi, chi_of_text = letters / n * squares - n, letters * (1 + (n - 1) * TEXT_COINCIDENCE) - n
    even = (chi_of_text - chi) / (letters * F.sqrt(2 * TEXT_COINCIDENCE * (n - 1) / n))
    kind = lambda c: F.when(c >= 97, 3).when(c >= 65, 2).when((c >= 48) & (c <= 57), 1).otherwise(0)
    firsts, seconds = F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes))
    changes = F.size(F.filter(F.zip_with(firsts, seconds, lambda a, b: kind(a) != kind(b)), lambda changed: changed))
    runs = (changes - (n - 1) * TEXT_CHANGES) / F.sqrt((n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES))
    add = lambda s, x: s + x
    spread = F.aggregate(codes, F.lit(0.0), lambda s, c: s + (c - mean) * (c - mean))
    together = F.aggregate(F.zip_with(firsts, seconds, lambda a, b: (a - mean) * (b - mean)), F.lit(0.0), add)
    serial = F.when(spread > 0, (TEXT_CORRELATION - together / spread) * F.sqrt(n)).otherwise(-5.0)
    mixed = content.rlike("[0-9]") & content.rlike("[A-Za-z]")
    return _tail(F.when(mixed, (even + runs + serial) / math.sqrt(3)).otherwise(_of_one_alphabet(content)))


def scan(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds ``spans`` of the patterns and tested ``tokens`` to ``docs`` and drops the text; null has none."""
    steps = docs.withColumn("_text", F.coalesce(text_column, F.lit(""))).drop(text_column)
    steps = steps.withColumns({
        "_assign": F.when(F.col("_text").rlike(ASSIGN), find("_text", ASSIGN)),
        "_access": F.when(F.col("_text").rlike(ACCESS), find("_text", ACCESS)),
        "_hex": F.when(F.col("_text").rlike(HEX), find("_text", HEX)),
        "_token": F.when(F.col("_text").rlike(TOKEN), find("_text", TOKEN))})
    long = F.filter("_assign", lambda s: F.char_length(F.regexp_extract(s["content"], ASSIGN, 2)) >= 12)
    empty = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    spans = [F.coalesce(_spans(c, k), empty) for c, k in ((long, "assign"), (F.col("_access"), "access"), (F.col("_hex"), "hex"))]
    return steps.withColumns({"spans": F.array_sort(F.concat(*spans)), "tokens": F.transform("_token", _tested)}).drop(
        "_text", "_assign", "_access", "_hex", "_token")


def _length_class(length: Column) -> Column:
    return sum(((length >= n).cast("int") for n in LENGTHS[1:]), F.lit(0))


def limits(scanned: DataFrame, false_share: float = FALSE_SHARE) -> list[float]:
    """For each class of lengths the largest chance that counts as random, from counts of all tokens."""
    level = F.floor(-F.log10("t.chance") * STEPS).cast("int")
    counts = (scanned.select(F.explode("tokens").alias("t")).groupBy(_length_class(F.col("t.length")).alias("lengths"), level.alias("level"))
              .count().collect())  # at most 4 times 301 rows
    found = [0.0] * len(LENGTHS)
    for k in range(len(LENGTHS)):
        levels = sorted(((r["level"], r["count"]) for r in counts if r["lengths"] == k), reverse=True)
        total, below = sum(n for _, n in levels), 0
        for step, n in levels:
            below += n
            if 10 ** (-step / STEPS) <= false_share * below / total:
                found[k] = 10 ** (-step / STEPS)
    return found


def add_random(scanned: DataFrame, largest: list[float]) -> DataFrame:
    """Adds random tokens to ``spans`` and drops ``tokens``."""
    chosen = F.filter("tokens", lambda t: t["chance"] <= F.get(F.array(*map(F.lit, largest)), _length_class(t["length"])))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return scanned.withColumn("spans", F.array_sort(F.concat("spans", F.coalesce(_spans(chosen, "random"), empty)))).drop("tokens")


def join_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
