"""Quality rules on text statistics: fixed limits, then robust multivariate outliers.

Each text becomes a vector of transformed statistics.  For every language and
source, the minimum-covariance-determinant estimate finds the centre and the
scatter of the three quarters of texts that lie closest together: starting from
medians, each concentration step keeps the closest texts and estimates again,
until the determinant of a group's scatter stops falling.
Texts far from that centre by their Mahalanobis distance are rejected.
Everything is DataFrame expressions: the estimates are small tables of moments,
and the distance is a forward substitution through the Cholesky factor.

A null text counts as empty, and fails the fixed limits like any text of fewer
than ten words.  A null language or source is a group of its own.  Groups of few
texts are judged together, by language if that has enough of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.session import write_shared

SPACES = " \t\n\x0b\f\r"
WINDOW = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
#: Share of a group's texts that the estimate rests on, and how much their scatter falls short of all texts' (five normal variables).
CORE, CORE_SCATTER = 0.75, 1.49
#: A step that makes the log determinant of a group's scatter factor fall by less was the group's last.
LEAST_FALL = 0.001
SMALL_GROUP = 100
#: Squared distance that one in a thousand normal vectors of five components exceeds.
FARTHEST = 20.515
#: The transformed statistics and the least standard deviation that each is credited with.
STATISTICS = {
    "log_words": ("ln(1 + n_words)", 0.8),
    "word_length": ("ln(1 + word_chars / greatest(n_words, 1))", 0.15),
    "symbols": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.06),
    "repeated_lines": ("sqrt(n_dup_lines / greatest(n_lines, 1))", 0.15),
    "repeated_words": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.15),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without the text, with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words."""
    rest = [name for name in docs.columns if name != "text"]
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    split = docs.select(
        *rest,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"),
        (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
    )
    hashed = split.select(
        *rest,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"),
    )
    starts = F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0)))
    windows = F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, WINDOW))))
    counts = [name for name in hashed.columns if name != "_hashes"]
    out = hashed.select(*counts, windows.alias("_windows"))
    # Only texts with a repeated window go on: equal windows become neighbours when sorted ...
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.select(*counts, F.when(repeats, placed).alias("_placed"))
    same = lambda window, other: F.coalesce(window["hash"] == other["hash"], F.lit(False))
    repeated = F.filter("_placed", lambda w, i: same(w, F.get("_placed", i - 1)) | same(w, F.get("_placed", i + 1)))
    out = out.select(*counts, F.sort_array(F.transform(repeated, lambda w: w["place"])).alias("_starts"))
    # ... and each covers the words up to the next one's start, or all of its own.
    reach = F.transform("_starts", lambda at, i: F.coalesce(F.least(F.get("_starts", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(reach, F.lit(0), lambda total, words: total + words)
    return out.select(*counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


# Minimum covariance determinant


def _factor(moments: DataFrame, names: list[str]) -> DataFrame:
    """Cholesky factor l_<i>_<j> of each group's scatter c_<i>_<j>."""
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    return moments.select("part", *(f"m_{i}" for i in range(len(names))), *(f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)))


def _distances(stats: DataFrame, estimates: DataFrame, names: list[str]) -> DataFrame:
    """``stats`` with the squared Mahalanobis distance of each row from its group's centre."""
    out = stats.join(estimates, "part")
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        out = out.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    distance = sum((F.col(f"z_{i}") ** 2 for i in range(1, len(names))), F.col("z_0") ** 2)
    return out.select(*stats.columns, distance.alias("distance"))


def _tighter(estimates: DataFrame, steps: DataFrame, names: list[str], first: bool) -> DataFrame:
    """Each group's estimate after a step, and whether it still falls; a step that gains nothing is not taken."""
    columns = [name for name in steps.columns if name != "part"]
    size = lambda side: sum(F.log(F.col(f"{side}.l_{i}_{i}")) for i in range(len(names)))
    both = estimates.select("part", F.struct(*columns).alias("old")).join(steps.select("part", F.struct(*columns).alias("new")), "part", "left")
    # The medians' scatter is no determinant of a core, so the first step is always taken.
    falls = F.col("new").isNotNull() & (F.lit(first) | (size("new") < size("old") - LEAST_FALL))
    taken = both.withColumn("falls", F.coalesce(falls, F.lit(False)))
    return taken.select("part", F.when(F.col("falls"), F.col("new")).otherwise(F.col("old")).alias("taken"), "falls").select("part", "taken.*", "falls")


def robust_distances(stats: DataFrame, floors: dict[str, float]) -> DataFrame:
    """Rows (part, and a column for each of ``floors``) with their distance by each part's robust estimate."""
    names = list(floors)
    middle = stats.groupBy("part").agg(*(F.percentile_approx(name, 0.5).alias(f"m_{i}") for i, name in enumerate(names)))
    spread = stats.join(middle, "part").groupBy("part").agg(
        *(F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(names))),
        *(F.percentile_approx(F.abs(F.col(name) - F.col(f"m_{i}")), 0.5).alias(f"s_{i}") for i, name in enumerate(names)),
    )
    scatter = [
        (F.greatest(1.4826 * F.col(f"s_{i}"), F.lit(floors[names[i]])) ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
        for i in range(len(names))
        for j in range(i + 1)
    ]
    estimates = write_shared(_factor(spread.select("*", *scatter), names).withColumn("falls", F.lit(True)), "estimates")
    first = True
    while not estimates.where("falls").isEmpty():
        near = _distances(stats, estimates.where("falls"), names)
        limit = near.groupBy("part").agg(F.percentile_approx("distance", CORE).alias("limit"))
        core = near.join(write_shared(limit, "limits"), "part").where("distance <= limit")
        pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
        moments = core.groupBy("part").agg(
            *(F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)),
            *(F.covar_pop(names[i], names[j]).alias(f"v_{i}_{j}") for i, j in pairs),
        )
        scatter = [
            (CORE_SCATTER * F.col(f"v_{i}_{j}") + (floors[names[i]] ** 2 if i == j else 0)).alias(f"c_{i}_{j}") for i, j in pairs
        ]
        steps = _factor(moments.select("*", *scatter), names)
        estimates, first = write_shared(_tighter(estimates, steps, names, first), "estimates"), False
    return _distances(stats, estimates, names)


def _parts(stats: DataFrame) -> DataFrame:
    """``stats`` with part: the language and source, or a wider group where these have few texts."""
    for part, key in (("_source", F.struct("lang", "source")), ("_lang", F.struct("lang"))):
        stats = stats.withColumn(part, F.to_json(key))
    sizes = stats.groupBy("_source", "_lang").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < SMALL_GROUP
    wide = sizes.where(small).groupBy("_lang").agg(F.sum("n").alias("wide"))
    part = F.when(~small, F.col("_source")).when(F.col("wide") >= SMALL_GROUP, F.col("_lang")).otherwise("rest")
    parts = write_shared(sizes.join(wide, "_lang", "left").select("_source", part.alias("part")), "parts")
    return stats.join(parts, "_source").drop("_source", "_lang")


def judge_texts(docs: DataFrame) -> DataFrame:
    """Statistics, base_failed, distance and kept of every row of ``docs`` (doc_id, text, lang, source)."""
    stats = write_shared(text_statistics(docs.select("doc_id", "text", "lang", "source")), "text-statistics")
    stats = stats.select("*", *(F.expr(value).alias(name) for name, (value, _) in STATISTICS.items()))
    judged = robust_distances(write_shared(_parts(stats), "statistics"), {name: floor for name, (_, floor) in STATISTICS.items()})
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("distance") <= FARTHEST))


def documents_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the rules keep it."""
    out = judge_texts(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
