"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

Two fixed rules reject texts of under 20 words and texts of which over 30 % of the words
lie in repeated eight-word windows.  Beyond these, each document has a junk score: the
larger of its share of capital letters and four times its share of symbols.
The cutoff on that score is chosen per stratum (language) from a fixed grid: on labelled
good documents, an exact binomial test must show that a cutoff wrongly rejects at most
``MAX_FALSE_REJECTION`` of the stratum.  Cutoffs are tested in a fixed order, from the loosest
to the strictest, up to the first that fails; the last one that passed is used.  An error then
needs the first wrong cutoff to pass, so each test may use the stratum's full level.  With
a Bonferroni correction over the strata, all chosen cutoffs hold together with probability
``1 - ERROR``.  A stratum with too few labels has no cutoff, and only the fixed rules apply there.

Everything is built-in column expressions.  Texts stay where they are read; only counts
per stratum are shuffled.

Null texts have no words.  Null strata form one stratum.  Copies of a labelled text count
once, a text labelled both good and bad counts as good, and labels without a document
are ignored.  Repeated rows are judged alike; other columns of ``docs`` are kept, except
that columns named like a result are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import join_side
from tidewater.session import saved

MAX_FALSE_REJECTION = 0.01
ERROR = 0.05
#: Cutoffs on the junk score that are tested, strictest first.
GRID = [round(0.1 + 0.025 * k, 3) for k in range(36)]
WINDOW = 8


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts and the junk score of each text."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, r"[ \t-\r]+"), "")
    lines = F.filter(F.split(body, "\n"), lambda s: s.rlike(r"[^ \t-\r]"))
    out = docs.withColumns({"_words": words, "_lines": lines}).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.char_length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_capitals": F.char_length(F.regexp_replace(body, r"\P{Lu}+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))),
    }).drop("_words", "_lines")
    # only texts with a repeated window go on; their windows are sorted to find the equal ones
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    equal = lambda s, k: s["h"].eqNullSafe(F.get("_sorted", k)["h"])
    starts = F.filter("_sorted", lambda s, k: equal(s, k - 1) | equal(s, k + 1))
    out = out.withColumn("_starts", F.sort_array(F.transform(starts, lambda s: s["i"]))).drop("_sorted")
    steps = F.transform("_starts", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - p, F.lit(WINDOW))))
    covered = F.aggregate(steps, F.lit(0), lambda a, x: a + x)
    out = out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    counts = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words"]
    # the counts leave through a generator: a later filter on them then cannot compute them again
    out = out.select(*[c for c in out.columns if c not in counts], F.inline(F.array(F.struct(*counts))))
    return out.withColumns({
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        "junk_score": F.least(F.lit(1.0), F.greatest(
            4 * share("n_symbols", "word_chars"), share("n_capitals", "word_chars"))),
    })


def _log_factorial(x: Column) -> Column:
    """Exact up to 20, then Stirling's series, whose error is below 1e-12 there."""
    x = x.cast("double")
    series = (x + 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5)))
    return F.when(x <= 20, F.log(F.factorial(F.least(x, F.lit(20.0)).cast("int")))).otherwise(series)


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """The chance of at most ``k`` hits in ``n`` trials of probability ``p``, for ``k <= n * p``.

    The terms fall from ``k`` down, so the sum stops where the rest is below 1e-20 of it.
    """
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    steps = F.least(k, F.ceil(10 * F.sqrt(n * p) + 50))
    first = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    # term t + 1 over term t is (k - t)(1 - p) / ((n - k + t + 1) p)
    ratio = lambda t: (k - t) * (1 - p) / ((n - k + t + 1) * p)
    step = lambda acc, t: F.struct((acc["term"] * ratio(t)).alias("term"), (acc["sum"] + acc["term"] * ratio(t)).alias("sum"))
    below = F.aggregate(F.sequence(F.lit(0).cast("long"), steps.cast("long") - 1), first, step, lambda acc: acc["sum"])
    return top * F.when(steps > 0, below).otherwise(1.0)


def fit_cutoffs(docs: DataFrame, labels: DataFrame, stratum: str = "lang", doc_id: str = "doc_id",
                text: str = "text", alpha: float = MAX_FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """``stratum, n_good, cutoff``: the strictest certified cutoff per stratum, or null.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).
    """
    good = labels.groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("_good")).where("_good = 1").select("_id")
    known = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(stratum), F.lit("")).alias("stratum"),
                        F.col(text).alias("text"))
    known = measure(join_side(known, good, ["_id"], "inner")).where(~F.col("base_failed"))
    once = known.groupBy("stratum", F.xxhash64("text")).agg(F.first("junk_score").alias("score"))
    lost = [F.count_if(F.col("score") >= c).alias(f"k{i}") for i, c in enumerate(GRID)]
    counts = saved(once.groupBy("stratum").agg(F.count(F.lit(1)).alias("n_good"), *lost), "holdout")
    level = error / max(1, counts.count())
    tests = counts.select("stratum", "n_good", F.posexplode(F.array(*[f"k{i}" for i in range(len(GRID))])).alias("i", "k"))
    few = F.col("k") <= F.col("n_good") * alpha
    tests = tests.withColumn("p", F.when(few, binomial_tail(F.col("n_good"), F.col("k"), alpha)).otherwise(1.0))
    failed = F.coalesce(F.max(F.when(F.col("p") > level, F.col("i"))), F.lit(-1))  # the loosest cutoff that fails
    return tests.groupBy("stratum").agg(F.first("n_good").alias("n_good"), failed.alias("failed")) \
        .select("stratum", "n_good", F.get(F.array(*map(F.lit, GRID)), F.col("failed") + 1).alias("cutoff"))


def judge(docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang", text: str = "text") -> DataFrame:
    """``docs`` with their counts, ``base_failed`` and ``kept``."""
    marked = measure(docs, text).withColumn("_stratum", F.coalesce(F.col(stratum), F.lit("")))
    side = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoff").alias("_cutoff"))
    failed = F.col("base_failed") | F.coalesce(F.col("junk_score") >= F.col("_cutoff"), F.lit(False))
    return join_side(marked, side, ["_stratum"]).withColumn("kept", ~failed).drop("_stratum", "_cutoff")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns only."""
    named = docs.select(F.struct("*").alias("row"), "lang", "text")
    return judge(named, fit_cutoffs(docs, labels)).where("kept").select("row.*")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """The counts and the verdict for every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    cutoffs = fit_cutoffs(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return judge(docs.select("doc_id", "lang", "text"), cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "junk_score")
