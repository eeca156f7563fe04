"""Document quality rules with robust outlier rejection, in DataFrame functions only.

Every document gets counts of its words, symbols, repeated lines and repeated
passages. Two fixed rules reject texts that are very short or mostly repeat
themselves. Among the rest, each language and source has its own centre and
covariance of the transformed counts, estimated by the minimum covariance
determinant, so that junk in the sample does not widen what counts as normal.
A document far from its group's centre, by Mahalanobis distance, is rejected.

Nulls and odd rows: a null text counts as empty and fails the length rule; a
null language or source counts as an unnamed one; rows that repeat are judged
alike, each on its own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.operators.joins import broadcast_if_small
from staywise.sources.storage import pin

SPACES = "[\\x20\\x09-\\x0D]+"
NOT_SYMBOLS = "[^#*$%&|<>]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Share of a group's documents that the estimate rests on, and the factor that
# makes the covariance of that nearest share fit normally distributed vectors
# of four values.
CORE_SHARE = 0.75
CORE_FACTOR = 1.49
CONCENTRATION_STEPS = 3
# Quantiles of each value at which the search for the least determinant starts.
STARTS = (0.5, 0.25, 0.75)
# A group's covariance is drawn towards that of all groups by this many documents.
PRIOR_DOCUMENTS = 30
# Differences in each value that are no sign of junk, as standard deviations:
# log mean word length, then symbols, repeated lines and repeated words a word.
TOLERANCES = (0.06, 0.05, 0.02, 0.2)
# Squared distance that one in ten thousand normal documents exceeds.
MAX_DISTANCE_SQUARED = 23.5

DIMS = range(len(TOLERANCES))
PAIRS = [(i, j) for i in DIMS for j in range(i + 1)]
# Columns of a group's centre and of its covariance's Cholesky factor.
ESTIMATE = [f"_m{i}" for i in DIMS] + [f"_l{i}{j}" for i, j in PAIRS]


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A word counts as repeated if it lies in a three-word window that the text
    has twice or more; each word counts once. Windows are found by sorting
    packed (hash, position) numbers of the text, and windows with equal hashes
    are compared word by word.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    has_word = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    staged = docs.select(
        "*",
        F.array_remove(F.split(body, SPACES), "").alias("_words"),
        has_word.alias("_lines"),
        F.length(F.regexp_replace(body, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
    ).select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        # The low bits number the text's words, the others hold a window's hash.
        F.expr("shiftleft(1L, length(bin(size(_words)))) - 1").alias("_low"),
    )
    high = F.bitwise_not("_low")
    packed = F.transform(
        "_words",
        lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))
        .bitwiseAND(F.col("_high")).bitwiseOR(i.cast("long")),
    )
    whole = F.greatest(F.size("_words") - 2, F.lit(0))
    staged = staged.withColumn("_high", high).withColumn("_windows", F.sort_array(F.slice(packed, 1, whole)))

    def same(x: Column, y: Column) -> Column:
        alike = x.bitwiseXOR(y).between(F.lit(0), F.col("_low"))
        for k in range(3):
            at = [F.get("_words", (z.bitwiseAND(F.col("_low")) + k).cast("int")) for z in (x, y)]
            alike = alike & (at[0] == at[1])
        return alike

    before = F.filter("_windows", lambda x, i: same(x, F.get("_windows", i + 1)))
    staged = staged.withColumn("_before", before)
    after = F.when(F.size("_before") > 0, F.filter("_windows", lambda x, i: same(x, F.get("_windows", i - 1))))
    starts = F.sort_array(F.transform(
        F.concat("_before", F.coalesce(after, F.col("_before"))), lambda x: x.bitwiseAND(F.col("_low"))
    ))
    covered = F.aggregate(
        F.transform("_starts", lambda p, i: F.least(F.lit(3), F.coalesce(p - F.get("_starts", i - 1), F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, more: total + more,
    )
    return (
        staged.withColumn("_starts", starts).withColumn("n_repeat_words", covered)
        .drop("_words", "_lines", "_low", "_high", "_windows", "_before", "_starts")
    )


def _vectors(counted: DataFrame, lang_col: str, source_col: str) -> DataFrame:
    words = F.greatest(F.col("n_words"), F.lit(1))
    values = [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words)] + [
        F.log1p(F.col(count) / words) for count in ("n_symbols", "n_dup_lines", "n_repeat_words")
    ]
    return counted.select(
        "*",
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("_lang"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source"),
        *[value.alias(f"_x{i}") for i, value in enumerate(values)],
    )


def _distance_squared() -> Column:
    """Squared Mahalanobis distance by forward substitution in the group's Cholesky factor."""
    solved: list[Column] = []
    for i in DIMS:
        rest = F.col(f"_x{i}") - F.col(f"_m{i}")
        for j in range(i):
            rest = rest - F.col(f"_l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"_l{i}{i}"))
    return sum((y * y for y in solved), F.lit(0.0))


def _with_factor(groups: DataFrame) -> DataFrame:
    """``groups`` with the Cholesky factor (_l) of each covariance (_c) plus the tolerances."""
    for i, j in PAIRS:
        value = F.col(f"_c{i}{j}") + F.lit(TOLERANCES[i] ** 2 if i == j else 0.0)
        for k in range(j):
            value = value - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
        groups = groups.withColumn(f"_l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"_l{j}{j}"))
    return groups.select("_lang", "_source", "_start", *ESTIMATE)


def robust_groups(vectors: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each language and source.

    Starts at the medians and at the quartiles, with the tolerances as spread.
    Each concentration step takes the documents nearest to the present centre
    and estimates both anew, which never raises the covariance's determinant.
    Of the starts, the one that ends with the least determinant counts. All sums
    are aggregated before they are shuffled, so a source of any size is a few
    rows a task.
    """
    keys = ["_lang", "_source"]
    each = [*keys, "_start"]
    zero = [F.lit(0.0).alias(f"_c{i}{j}") for i, j in PAIRS]
    quantiles = vectors.groupBy(*keys).agg(*[F.percentile_approx(f"_x{i}", list(STARTS)).alias(f"_q{i}") for i in DIMS])
    starts = quantiles.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(STARTS) - 1))).alias("_start"))
    groups = pin(_with_factor(starts.select(*each, *[F.get(f"_q{i}", F.col("_start")).alias(f"_m{i}") for i in DIMS], *zero)))
    for _ in range(CONCENTRATION_STEPS):
        measured = vectors.join(broadcast_if_small(groups), keys).withColumn("_d", _distance_squared())
        reach = measured.groupBy(*each).agg(F.percentile_approx("_d", CORE_SHARE).alias("_reach"))
        core = measured.join(broadcast_if_small(pin(reach)), each).filter("_d <= _reach")
        moments = pin(core.groupBy(*each).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.avg(f"_x{i}").alias(f"_m{i}") for i in DIMS],
            *[F.covar_pop(f"_x{i}", f"_x{j}").alias(f"_s{i}{j}") for i, j in PAIRS],
        ))
        overall = moments.groupBy("_start").agg(*[
            (F.sum(F.col("_n") * F.col(f"_s{i}{j}")) / F.sum("_n")).alias(f"_o{i}{j}") for i, j in PAIRS
        ])
        drawn = [
            (CORE_FACTOR * (F.col("_n") * F.col(f"_s{i}{j}") + PRIOR_DOCUMENTS * F.col(f"_o{i}{j}"))
             / (F.col("_n") + PRIOR_DOCUMENTS)).alias(f"_c{i}{j}")
            for i, j in PAIRS
        ]
        with_overall = moments.join(F.broadcast(overall), "_start")
        groups = pin(_with_factor(with_overall.select(*each, *[f"_m{i}" for i in DIMS], *drawn)))
    log_determinant = sum((F.log(f"_l{i}{i}") for i in DIMS), F.lit(0.0))
    best = groups.groupBy(*keys).agg(
        F.min_by(F.struct(*ESTIMATE), F.struct(F.round(log_determinant, 9), "_start")).alias("best"))
    return best.select(*keys, "best.*")


def with_quality_verdict(counted: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Rows of ``with_text_counts`` with base_failed, distance_squared and kept.

    ``counted`` is read several times: pass a stored table. The distance is
    null for documents that fail a fixed rule; they take no part in the
    estimates.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    vectors = _vectors(counted.withColumn("base_failed", failed), lang_col, source_col)
    estimated = vectors.filter(~F.col("base_failed")).select("_lang", "_source", *[f"_x{i}" for i in DIMS])
    groups = broadcast_if_small(robust_groups(estimated))
    judged = vectors.join(groups, ["_lang", "_source"], "left").withColumn(
        "distance_squared", F.when(~F.col("base_failed"), _distance_squared())
    )
    return judged.select(
        *counted.columns, "base_failed", "distance_squared",
        F.coalesce(F.col("distance_squared") <= MAX_DISTANCE_SQUARED, F.lit(False)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with text, lang and source) that pass all rules, columns unchanged."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    counted = pin(with_text_counts(docs.select(row, "text", "lang", "source")).drop("text"))
    return with_quality_verdict(counted).filter("kept").select("row.*")


def document_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, one row each."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    judged = with_quality_verdict(pin(with_text_counts(docs).drop("text")))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "distance_squared")
