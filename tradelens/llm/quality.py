"""Quality rules: text statistics, fixed limits and robust multivariate outliers.

Documents are compared with others of their language and source.  For each such group a
minimum-covariance-determinant estimate gives the centre and covariance of the bulk of its
documents; a document whose statistics lie too far from that centre, by Mahalanobis
distance, is rejected.  Everything here is DataFrame expressions and aggregates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.corpus import BLANKS, blank_words, fresh, stored

SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Trait:
    """A transformed statistic and the spread it has in ordinary prose.

    The spread regularises the covariance: where nearly all documents of a group share one
    value, their own variance says nothing about how far off another value is.
    """

    name: str
    value: Column
    spread: float


def traits() -> list[Trait]:
    """Rates per word, damped by twenty words so that short texts don't look extreme."""
    damped = F.col("n_words") + 20.0
    return [
        Trait("word_length", (F.col("word_chars") + 100.0) / damped, 0.35),
        Trait("symbol_rate", F.log1p(10.0 * F.col("n_symbols") / damped), 0.15),
        Trait("line_repeats", F.log1p(10.0 * F.col("n_dup_lines") / damped), 0.15),
        Trait("word_repeats", F.log1p(10.0 * F.col("n_repeat_words") / damped), 0.35),
    ]


# Share of a group's documents that the estimate rests on, and the factor that makes the
# covariance of that share (of four normal variables) match the covariance of all.
CORE_SHARE = 0.75
CORE_FACTOR = 1.486
# Documents that the spreads above weigh as much as.
PRIOR_DOCS = 20.0
# Concentration ends when no group's covariance has a determinant smaller by this share than ever before.
LEAST_SHRINKAGE = 0.001
# Mahalanobis distance beyond which a document is rejected.
MAX_DISTANCE = 6.5

GROUP = ["lang", "source"]


def _without(text: Column, chars: str) -> Column:
    for c in chars:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _repeated_words(windows: str, n_words: str) -> str:
    """SQL for the number of words inside windows that occur twice or more.

    ``windows`` holds a hash per start position.  Only texts in which the hashes aren't all
    different are sorted; there, starts of equal windows are found beside each other.
    """
    return f"""
    CASE WHEN {n_words} > {WINDOW} AND size(array_distinct({windows})) <= {n_words} - {WINDOW - 1}
    THEN transform(array(array_sort(transform(slice({windows}, 1, {n_words} - {WINDOW - 1}),
                                              (h, i) -> struct(h, i)))),
      s -> transform(array(array_sort(transform(
             filter(s, (x, i) -> coalesce(x.h = get(s, i - 1).h, false)
                              OR coalesce(x.h = get(s, i + 1).h, false)), x -> x.i))),
        p -> aggregate(transform(p, (x, i) -> least({WINDOW}, coalesce(get(p, i + 1) - x, {WINDOW}))),
                       0L, (a, b) -> a + b))[0])[0]
    ELSE 0L END"""


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns keep of docs with counts over each whole text.

    n_words: words between ASCII white space; word_chars: their code points; n_symbols:
    characters of ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in five-word windows found twice or more in the text (windows are
    compared by a 64-bit hash).  A null or empty text has zeros.
    """
    # Each word's hash is combined with its neighbours' in three steps: 2, 4, then 5 words.
    hashed = (
        docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
        .withColumn("_hash", F.transform(blank_words(F.col("_text")), lambda w: F.xxhash64(w)))
        .withColumn("_pair", F.expr(
            "zip_with(_hash, slice(_hash, 2, size(_hash)), (a, b) -> a ^ shiftleft(b, 1))"))
        .withColumn("_four", F.expr(
            "zip_with(_pair, slice(_pair, 3, size(_hash)), (a, b) -> a ^ shiftleft(b, 2))"))
        .withColumn("_five", F.expr(
            "zip_with(_four, slice(_hash, 5, size(_hash)), (a, b) -> a ^ shiftleft(b, 4))"))
    )
    text, octets = F.col("_text"), F.octet_length("_text")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return hashed.select(
        *keep,
        F.size("_hash").cast("long").alias("n_words"),
        (F.char_length(text) - octets + F.octet_length(_without(text, BLANKS)))
        .cast("long").alias("word_chars"),
        (octets - F.octet_length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
        .cast("long").alias("n_dup_lines"),
        F.expr(_repeated_words("_five", "size(_hash)")).alias("n_repeat_words"),
    )


def _same_group() -> Column:
    return (F.col("s.lang").eqNullSafe(F.col("p.lang"))
            & F.col("s.source").eqNullSafe(F.col("p.source")))


def _with_distance(rows: DataFrame, params: DataFrame, names: list[str]) -> DataFrame:
    """rows with d2, the squared Mahalanobis distance from the parameters of their group.

    Params hold a centre m_i and a lower Cholesky factor l_i_j for each group, so the distance
    is a forward substitution.
    """
    joined = rows.alias("s").join(params.alias("p"), _same_group(), "left").select(
        "s.*", *[f"p.{c}" for c in params.columns if c not in GROUP])
    solved: list[str] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
        solved.append(f"z_{i}")
    d2 = sum((F.col(z) * F.col(z) for z in solved), F.lit(0.0))
    return joined.select(*[F.col(c) for c in rows.columns], d2.alias("d2"))


def _factored(moments: DataFrame, spreads: list[float]) -> DataFrame:
    """Centres and Cholesky factors from means m_i, covariances c_i_j and row counts n."""
    own = F.col("n") / (F.col("n") + PRIOR_DOCS)
    out = moments
    size = len(spreads)
    for i in range(size):
        for j in range(i + 1):
            cell = own * CORE_FACTOR * F.coalesce(F.col(f"c_{i}_{j}"), F.lit(0.0))
            if i == j:
                # At least a quarter of the usual variance stays, however alike a group is.
                cell = cell + F.greatest(1 - own, F.lit(0.25)) * spreads[i] ** 2
            for k in range(j):
                cell = cell - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(cell) if i == j else cell / F.col(f"l_{j}_{j}"))
    return out.select(*GROUP, *[f"m_{i}" for i in range(size)],
                      *[f"l_{i}_{j}" for i in range(size) for j in range(i + 1)])


def core_estimates(points: DataFrame, names: list[str], spreads: list[float]) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group's most central documents.

    Starts from medians and quartile spreads.  Each concentration step keeps the CORE_SHARE
    of documents nearest to the present estimate and estimates again from them, which never
    raises the determinant of their covariance, until no determinant falls any more.  Groups meet only in partial aggregates, so
    a group of any size is spread over all tasks.
    """
    quarters = points.groupBy(*GROUP).agg(*[
        F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q_{i}")
        for i, c in enumerate(names)])
    start = [F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(len(names))]
    for i, spread in enumerate(spreads):
        for j in range(i):
            start.append(F.lit(0.0).alias(f"l_{i}_{j}"))
        quartile = (F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349
        start.append(F.greatest(quartile, F.lit(spread)).alias(f"l_{i}_{i}"))
    params = stored(quarters.select(*GROUP, *start, F.lit(math.inf).alias("least")), "quality-start")
    log_det = 2 * sum((F.log(F.col(f"s.l_{i}_{i}")) for i in range(len(names))), F.lit(0.0))
    while True:
        measured = _with_distance(points, params, names)
        cuts = measured.groupBy(*GROUP).agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("cut"))
        core = measured.alias("s").join(cuts.alias("p"), _same_group()).where("d2 <= cut").select("s.*")
        moments = core.groupBy(*GROUP).agg(
            F.count("*").alias("n"),
            *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}")
              for i in range(len(names)) for j in range(i + 1)])
        params = stored(_factored(moments, spreads).alias("s").join(params.alias("p"), _same_group()).select(
            "s.*", F.least("p.least", log_det).alias("least"),
            (log_det < F.col("p.least") - LEAST_SHRINKAGE).alias("shrunk")), "quality-core")
        if params.where("shrunk").isEmpty():
            return params.drop("least", "shrunk")


def base_failed() -> Column:
    """The fixed rules: under ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def quality_verdicts(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns keep of docs (all by default) with a struct column ``quality``.

    The struct has the statistics, base_failed, distance and kept.  docs needs text, lang and
    source.  Documents that break a fixed rule are rejected and take no part in the estimates;
    the rest are kept unless they lie more than MAX_DISTANCE from the centre of their language
    and source.  Null languages and sources are groups of their own.  Repeated rows are judged
    alike, and an empty table gives an empty result.  If keep has a column ``quality``, the new
    one, always last, gets underscores behind its name.
    """
    columns = docs.columns if keep is None else keep
    ids = [f"_keep_{i}" for i in range(len(columns))]
    flat = docs.select(*[F.col(c).alias(i) for c, i in zip(columns, ids)], *GROUP, "text")
    stats = text_statistics(flat, [*ids, *GROUP]).withColumn("base_failed", base_failed())
    own = traits()
    points = stored(stats.select("*", *[t.value.alias(t.name) for t in own]), "quality-statistics")
    names = [t.name for t in own]
    params = core_estimates(points.where("NOT base_failed").select(*GROUP, *names), names,
                            [t.spread for t in own])
    judged = _with_distance(points, params, names)
    within = F.coalesce("d2", F.lit(0.0)) <= MAX_DISTANCE ** 2
    return judged.select(*[F.col(i).alias(c) for c, i in zip(columns, ids)], F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.sqrt("d2").alias("distance"), (~F.col("base_failed") & within).alias("kept"),
    ).alias(fresh(docs.select(*columns), "quality")))
