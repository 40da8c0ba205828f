"""Quality rules whose limits follow each language and source.

Fixed limits reject whole sources that merely look different, such as code or
tables.  Here the share of symbols, repeated lines and repeated words and the
mean word length of every document go into mergeable quantile sketches, one
per (language, source).  A document fails when a measure lies far outside the
middle half of its own group, which for few documents leans on that of the
whole language.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import WORD_PATTERN, id_column, join_groups, read_documents, written

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

# How many times the distance between the quartiles a measure may lie outside them.
REACH = 3.0
# Least distance from the quartiles that counts as far, per measure; groups of
# near-constant documents would otherwise reject harmless differences.  Repeated
# words stay below MAX_REPEAT_PERCENT, which rejects a document in any group.
MARGINS = {"symbol_share": 0.05, "dup_line_share": 0.35, "repeat_share": 0.2, "mean_word_chars": 3.0}
# With this many documents a group's own quartiles count as much as its language's.
# Their weight grows with the square of the count: a source unlike its language
# would otherwise need hundreds of documents before its limits fit it.
EVEN_GROUP = 10

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each whole text: words, their characters, symbols,
    repeated lines, and words inside 8-word windows that occur more than once.

    Windows are compared by 64-bit hash.  Each step is a projection of its own,
    so arrays are built once per document and not once per element.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    has_word = lambda line: line.rlike(WORD_PATTERN)
    split = docs.select(
        *docs.columns,
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)).alias("_words"),
        F.filter(F.split(text, "\n"), has_word).alias("_lines"),
        _without(text, SPACES).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
    )
    windows = split.select(
        "*",
        F.when(
            F.size("_words") > WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)),
                lambda i: F.xxhash64(F.slice("_words", i, WINDOW)),
            ),
        ).alias("_hashes"),
    )
    placed = windows.select(
        "*",
        F.when(
            F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
            F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("_sorted"),
    )
    same = lambda x, i: F.get("_sorted", i)["h"].eqNullSafe(x["h"])
    repeated = placed.select(
        "*",
        F.sort_array(
            F.transform(F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])
        ).alias("_starts"),
    )
    # A repeated window covers up to the next repeated one, at most its own width.
    covered = F.aggregate(
        F.transform("_starts", lambda s, i: F.least(F.coalesce(F.get("_starts", i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return repeated.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
    )


def _shares(rows: DataFrame) -> DataFrame:
    ratio = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return rows.select(
        "*",
        ratio("n_symbols", "word_chars").alias("symbol_share"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_share"),
        ratio("n_repeat_words", "n_words").alias("repeat_share"),
        ratio("word_chars", "n_words").alias("mean_word_chars"),
        (
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
        ).alias("base_failed"),
    )


def group_limits(shares: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure per (lang, source).

    Sketches are built per group with partial aggregation, so a group holding
    most rows costs no more than others; merged, they also give each
    language's quartiles.  A group's quartiles are a blend of its own and its
    language's, the more its own the more documents it has.
    """
    own = shares.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MARGINS]
    )
    own = written(own, "quality-sketches")
    whole = own.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MARGINS])
    both = join_groups(own, whole, ["lang"])
    squared = F.col("n").cast("double") * F.col("n")
    own_weight = squared / (squared + EVEN_GROUP**2)
    quartile = lambda m, q: F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
    blended = lambda m, q: own_weight * quartile(m, q) + (1 - own_weight) * quartile(f"all_{m}", q)
    quartiles = both.select(
        "lang", "source", *[blended(m, q).alias(f"{m}_{q}") for m in MARGINS for q in (0.25, 0.75)]
    )
    limits = []
    for m, margin in MARGINS.items():
        low, high = F.col(f"`{m}_0.25`"), F.col(f"`{m}_0.75`")
        far = F.greatest((high - low) * REACH, F.lit(margin))
        limits += [(low - far).alias(f"{m}_low"), (high + far).alias(f"{m}_high")]
    return written(quartiles.select("lang", "source", *limits), "quality-limits")


def _verdict(shares: DataFrame, limits: DataFrame) -> DataFrame:
    inside = ~F.col("base_failed")
    for m in MARGINS:
        inside &= F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    return join_groups(shares, limits, ["lang", "source"]).withColumn("kept", F.coalesce(inside, F.lit(False)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document row.

    ``base_failed`` holds for texts under 20 words and for texts with over 30%
    of their words in repeated 8-word windows; ``kept`` is false for those and
    for documents outside their group's limits.  A null text counts as empty.
    Null languages and sources form groups of their own.  Repeated rows are
    judged alike, and no rows give no rows.
    """
    columns = docs.select(id_column(docs), "text", "lang", "source")
    counts = measured(columns).drop("text")
    shares = written(_shares(counts), "quality-measures")
    judged = _verdict(shares, group_limits(shares))
    return judged.select("doc_id", *BASE_COLUMNS, "base_failed", "kept", "lang", "source", *MARGINS)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, all columns unchanged.

    Texts are measured a second time where they are filtered, which is cheaper
    than a shuffle of all texts to join stored verdicts.
    """
    packed = docs.select("text", "lang", "source", F.struct(*docs.columns).alias("_row"))
    limits = group_limits(_shares(measured(packed.select("text", "lang", "source")).drop("text")))
    return _verdict(_shares(measured(packed)), limits).where("kept").select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents judged by the limits of their language and source."""
    return judge_quality(read_documents(spark, tables_dir))
