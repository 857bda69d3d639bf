"""Quality rules: counts of words, symbols and repeats, and divergence from the language's usual make-up.

Everything here is a DataFrame expression over one row: no shuffle, and no verdict that depends on the other texts.  A document's
histograms of character classes and of common words are compared with its own language's by Jensen-Shannon distance.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
#: Function words of four languages: about how often each occurs in 1,000 words of ordinary prose.
COMMON = {
    "en": {"the": 62, "of": 30, "and": 28, "to": 26, "a": 22, "in": 20, "is": 10, "that": 11, "it": 10, "for": 9, "on": 7, "was": 10,
           "as": 7, "with": 7, "be": 6, "by": 5, "are": 5, "this": 5, "at": 5, "from": 4, "or": 4, "an": 3},
    "de": {"der": 31, "die": 30, "und": 24, "das": 10, "von": 10, "zu": 10, "mit": 9, "den": 12, "sich": 8, "auf": 8, "für": 7, "ist": 8,
           "nicht": 7, "ein": 6, "eine": 6, "im": 7, "dem": 6, "des": 6},
    "fr": {"le": 21, "la": 30, "les": 19, "et": 22, "des": 18, "en": 14, "un": 12, "une": 10, "du": 12, "que": 10, "est": 10, "pour": 9,
           "dans": 8, "par": 7, "sur": 6, "au": 7, "pas": 6, "plus": 5},
    "es": {"el": 28, "los": 17, "las": 12, "y": 27, "del": 12, "que": 29, "una": 9, "por": 10, "con": 10, "para": 8, "se": 12, "su": 8,
           "al": 6, "lo": 5, "como": 6, "más": 5, "pero": 3},
}
#: Usual shares of letters, white space, digits, symbols, other marks and bytes beyond ASCII.
KINDS = {
    "en": [0.7941, 0.1656, 0.0010, 0.0153, 0.0240, 0.0],
    "de": [0.7788, 0.1481, 0.0008, 0.0158, 0.0208, 0.0357],
    "fr": [0.7303, 0.1518, 0.0015, 0.0136, 0.0222, 0.0806],
    "es": [0.7402, 0.1482, 0.0007, 0.0186, 0.0215, 0.0710],
}
#: In texts of fewer words, chance moves the common words as far as poor quality does; only their character classes are compared.
LEAST_WORDS = 80
#: Largest distance (0 to 1) from the text's language, for either histogram.
FARTHEST = 0.3


def measures(text: Column | str = "text") -> list[dict[str, Column]]:
    """Columns to add step by step; each step uses those before it."""
    size = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("long")
    window = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(3)))
    near = lambda x, i: (x["h"] == F.get("windows", i - 1)["h"]) | (x["h"] == F.get("windows", i + 1)["h"])
    without = lambda chars: F.length("marks") - F.length(F.translate("marks", chars, ""))
    return [
        {"text": F.coalesce(F.col(text), F.lit(""))},
        {"words": F.array_remove(F.split("text", SPACES), ""), "lines": F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0),
         "marks": F.regexp_replace("text", r"[A-Za-z\x20\x09-\x0D\x{80}-\x{10FFFF}]+", "")},
        {"n_words": size("words"), "word_chars": F.length(F.array_join("words", "")).cast("long"), "n_symbols": without("#*$%&|<>").cast("long"),
         "n_dup_lines": size("lines") - size(F.array_distinct("lines")),
         "windows": F.when(F.size("words") > 2, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.struct(window(i).alias("h"), i.alias("i")))))},
        {"places": F.sort_array(F.transform(F.filter("windows", near), lambda x: x["i"]))},
        {"n_repeat_words": F.coalesce(F.aggregate(
            "places", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"]), F.lit(0).cast("long"))},
    ]


def of_language(choices: dict[str, Column]) -> Column:
    """The choice for the text's ``lang``; null for other languages."""
    return F.coalesce(*(F.when(F.col("lang") == lang, choice) for lang, choice in choices.items()))


def values(items: Iterable) -> Column:
    return F.array(*map(F.lit, items))


def character_kinds() -> Column:
    """Counts in the order of ``KINDS``."""
    digits = F.length("marks") - F.length(F.translate("marks", "0123456789", ""))
    letters = F.col("word_chars") - F.length("marks")
    return F.array(letters, F.length("text") - F.col("word_chars"), digits, F.col("n_symbols"), F.length("marks") - digits - F.col("n_symbols"), F.octet_length("text") - F.length("text"))


def histograms() -> list[dict[str, Column]]:
    """Columns to add step by step after ``measures``: counts per character class and per common word of the text's language, the last one for all other words."""
    each = F.transform(of_language({lang: values(words) for lang, words in COMMON.items()}), lambda known: F.size(F.filter("hits", lambda w: w == known)).cast("long"))
    return [{"kinds": character_kinds(), "hits": of_language({lang: F.filter("words", lambda w: w.isin(*words)) for lang, words in COMMON.items()})},
            {"common": F.concat(each, F.array(F.col("n_words") - F.size("hits")))}]


def shares(counts: str) -> Column:
    """A histogram as shares of its sum; all 0 where that is 0."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(F.arrays_zip(F.col(counts).alias("x"), F.array_repeat(total, F.size(counts)).alias("of")), lambda c: F.coalesce(F.try_divide(c["x"], c["of"]), F.lit(0.0)))


def distance(own: str, usual: dict[str, list[float]]) -> Column:
    """Jensen-Shannon distance (base 2) between a column of shares and those usual in the text's language; null for other languages."""
    part = lambda x, mean: F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)
    parts = F.zip_with(own, of_language({lang: values(x) for lang, x in usual.items()}), lambda x, r: part(x, (x + r) / 2) + part(r, (x + r) / 2))
    return F.sqrt(F.abs(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)) / 2)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row of ``docs``: the counts, base_failed, both distances and kept.

    A text fails at once with under 50 words, or where over half of its words lie in three-word windows that it repeats.
    Others are kept if their histograms are no farther than ``FARTHEST`` from what is usual in their language; common words count from ``LEAST_WORDS`` words on.
    Where the language is null or not among those known, nothing says what is usual: the distances are null and do not count.
    Null texts count as empty.  Rows that repeat an id each get a row.  Other columns are not read.

    The results leave through a one-row generator, so a filter on them stays above it.  Pushed below, it would repeat each step's expressions
    in those of the next, and planning would never end.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    for step in [*measures(), *histograms(), {"kinds": shares("kinds"), "common": shares("common")}]:
        rows = rows.withColumns(step)
    prose = {lang: [*(n / 1000 for n in words.values()), 1 - sum(words.values()) / 1000] for lang, words in COMMON.items()}
    rows = rows.withColumns({"kinds_distance": distance("kinds", KINDS), "common_distance": distance("common", prose),
                             "base_failed": F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")})
    far = (F.col("kinds_distance") > FARTHEST) | ((F.col("n_words") >= LEAST_WORDS) & (F.col("common_distance") > FARTHEST))
    results = F.struct(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"), "kinds_distance", "common_distance")
    return rows.select(F.explode(F.array(results)).alias("result")).select("result.*")
