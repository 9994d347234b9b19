"""Quality rules: plain counts and the divergence of a text from its language.

A text's shares of character classes and of its language's most common words are compared
with typical text of that language by Jensen-Shannon distance. Word lists, shouting and
text full of symbols lie far from it, also where they are common: what is typical follows
from medians. Everything is a native column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.scratch import saved, text_of

#: The most common words of each language that has a word reference.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it was on are with as by be this from or",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec",
}

#: Character classes beside white space, as parts of regular expressions; the rest is one more class.
CHARACTER_CLASSES = [r"\p{Lu}", r"\p{Nd}", r".,;:?'\"()\-", r"!#-&*+/<->@\[-`{-~"]

_SPACES = "\t\n\x0b\x0c\r"
_WINDOW = 5

#: Distances at which a text is unlike its language: by classes, by common words, and for chance in the latter.
LIMITS = (0.3, 0.12, 1.6)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, characters: str) -> Column:
    """Characters of ``text`` in a class of a regular expression."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def words_in(text: Column) -> Column:
    """Words of a text: runs of characters other than space and \\t to \\r."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), _SPACES, text)
    return F.array_remove(F.split(spaced, " "), "")


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^ {_SPACES}]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _covered_words(windows: Column) -> Column:
    """Words in those windows, one for each start, whose hash occurs more than once."""

    def starts(x: Column) -> Column:
        def repeated(w: Column, i: Column) -> Column:
            return F.when((w["hash"] == F.get(x, i - 1)["hash"]) | (w["hash"] == F.get(x, i + 1)["hash"]), w["at"])

        return F.sort_array(F.filter(F.transform(x, repeated), lambda at: at.isNotNull()))

    in_order = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    return F.aggregate(
        _let(in_order, starts),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, at: F.struct((at + _WINDOW).alias("end"), (seen["words"] + at + _WINDOW - F.greatest(seen["end"], at)).alias("words")),
        lambda seen: seen["words"],
    )


def measure_texts(df: DataFrame, text: str = "text", lang: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """The counts that the quality rules use, with the columns ``keep`` in a struct ``row``.

    Words of five-word windows are compared by 64-bit hash; only texts in which a window
    repeats are sorted. Each step is a projection of its own, as later ones use its columns
    several times.
    """
    language = F.when(F.col(lang).isin(*COMMON_WORDS), F.col(lang)).otherwise("")
    rows = df.select(F.struct(*(keep or df.columns)).alias("row"), language.alias("language"), text_of(text).alias("body"))
    words = rows.select("*", words_in(F.col("body")).alias("words"))
    sized = words.select(
        "row",
        "language",
        "body",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    windows = F.transform(
        F.slice("hashes", 1, F.greatest(F.lit(0), F.size("hashes") - _WINDOW + 1)),
        lambda first, i: F.xxhash64(first, *[F.col("hashes")[i + k] for k in range(1, _WINDOW)]),
    )
    common = reduce(
        lambda other, name: F.when(F.col("language") == name, F.array(*[F.xxhash64(F.lit(w)) for w in COMMON_WORDS[name].split()])).otherwise(other),
        COMMON_WORDS,
        F.lit(None).cast("array<long>"),
    )
    looked_up = sized.select("*", windows.alias("windows"), common.alias("common"), *[_count(F.col("body"), c).alias(f"class_{i}") for i, c in enumerate(CHARACTER_CLASSES)])
    classes = [F.col(f"class_{i}") for i in range(len(CHARACTER_CLASSES))]
    found = [F.size("hashes") - F.size(F.array_remove("hashes", F.col("common")[i])) for i in range(20)]
    return looked_up.select(
        "row",
        "language",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        _count(F.col("body"), "#*$%&|<>").cast("long").alias("n_symbols"),
        duplicate_lines(F.col("body")).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(_covered_words(F.col("windows"))).cast("long").alias("n_repeat_words"),
        F.array(F.length("body") - F.col("word_chars"), *classes, F.col("word_chars") - sum(classes[1:], classes[0])).alias("classes"),
        F.when(F.col("language") != "", F.array(*found)).alias("common"),
    )


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))


def _distributions(measured: DataFrame) -> DataFrame:
    """Measured texts with shares in place of counts; other words are the last share."""
    words = F.concat("common", F.array(F.col("n_words") - F.aggregate("common", F.lit(0), lambda a, b: a + b)))
    return measured.withColumn("common", _shares(words, F.col("n_words"))).withColumn(
        "classes", _shares(F.col("classes"), F.aggregate("classes", F.lit(0), lambda a, b: a + b))
    )


def _base_failed() -> Column:
    """Whether a measured text is too short or repeats itself too much."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _alike(class_distance: Column, common_distance: Column, limits: tuple[float, float, float]) -> Column:
    """Whether both distances are within ``limits``: classes, common words and their allowance for chance. Null is."""
    classes, common, noise = limits
    return F.coalesce(class_distance < classes, F.lit(True)) & F.coalesce(common_distance < common + noise / F.sqrt("n_words"), F.lit(True))


def language_references(measured: DataFrame, least_words: int = 50, limits: tuple[float, float, float] = LIMITS) -> DataFrame:
    """The typical shares of each language over measured texts of ``least_words`` words or more.

    The median of each share, which junk in the minority cannot carry off, is a first
    reference. Three times, the average of the texts within ``limits`` of the reference takes
    its place, which leaves out the junk that had moved the medians; without such texts it
    stays. Texts that fail the base rules do not count. One row for each language with a
    word list, and one (language '') for all other texts.
    """
    texts = _distributions(measured.where((F.col("n_words") >= least_words) & ~_base_failed()))
    sizes = {"classes": len(CHARACTER_CLASSES) + 2, "common": 21}

    def median(name: str) -> Column:
        # Rounded shares have few values, so the exact median takes little memory.
        return F.array(*[F.percentile(F.round(F.col(name)[i], 3), 0.5) for i in range(sizes[name])]).alias(name)

    def whole(name: str) -> Column:
        total = F.aggregate(name, F.lit(0.0), lambda a, b: a + b)
        return F.transform(name, lambda share: share / F.greatest(total, F.lit(0.001))).alias(f"average_{name}")

    def average(name: str) -> Column:
        near = [F.avg(F.when(F.col("near"), F.col(name)[i])) for i in range(sizes[name])]
        return F.array(*[F.coalesce(share, F.first(F.col(f"average_{name}")[i])) for i, share in enumerate(near)]).alias(f"average_{name}")

    references = texts.groupBy("language").agg(*map(median, sizes)).select("language", *map(whole, sizes))
    near = _alike(*[js_distance(F.col(name), F.col(f"average_{name}")) for name in sizes], limits)
    for _ in range(3):
        references = texts.join(F.broadcast(references), "language").withColumn("near", near).groupBy("language").agg(*map(average, sizes))
    return references


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: 0 for equal ones, 1 for disjoint ones, null without one of them."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda x, y: x + y)
    return F.when(total.isNotNull(), F.sqrt(F.greatest(F.lit(0.0), total / 2)))


def judge_quality(
    df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    keep: list[str] | None = None,
    references: DataFrame | None = None,
    class_distance: float = LIMITS[0],
    class_words: int = 20,
    common_distance: float = LIMITS[1],
    common_noise: float = LIMITS[2],
    common_least_words: int = 50,
) -> DataFrame:
    """The columns ``keep`` of every row (default: all) with its counts, distances and verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    class_distance, common_distance and kept, in place of columns of these names. A text
    fails the base rules with fewer than 10 words, or if over a fifth of them lie in
    repeated windows. It fails by its language if its character classes are at least
    ``class_distance`` from the reference, or its common words ``common_distance`` plus
    ``common_noise`` / sqrt(words), an allowance for chance in short texts. Texts below
    ``class_words`` and ``common_least_words`` words are too short to compare. A null text
    counts as empty. Texts in a language without a word list, or null, have no common-word
    distance and share one reference for character classes.

    ``references`` (see ``language_references``) default to those of ``df`` itself. The
    texts are read once; their counts are kept in a table in the shared folder.
    """
    keep = keep or df.columns
    measured = saved(measure_texts(df, text, lang, keep), "measured")
    limits = (class_distance, common_distance, common_noise)
    references = language_references(measured, limits=limits) if references is None else references
    found = _distributions(measured).join(F.broadcast(references), "language", "left")
    added = {
        **{name: F.col(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")},
        "class_distance": F.when(F.col("n_words") >= class_words, js_distance(F.col("classes"), F.col("average_classes"))),
        "common_distance": F.when(F.col("n_words") >= common_least_words, js_distance(F.col("common"), F.col("average_common"))),
        "base_failed": _base_failed(),
    }
    found = found.select(*[F.col("row")[c].alias(c) for c in keep if c not in added and c != "kept"], *[value.alias(name) for name, value in added.items()])
    return found.withColumn("kept", ~F.col("base_failed") & _alike(F.col("class_distance"), F.col("common_distance"), limits))
