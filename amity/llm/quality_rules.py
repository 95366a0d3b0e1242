"""Quality rules: fixed bounds and robust multivariate outliers.

Each text gets a vector of transformed shape statistics. For each language
and source the centre and the covariance of its documents are estimated with
the minimum covariance determinant: the estimate comes from the half of the
documents that lie closest together, so junk does not distort it while it is
the smaller part of its source. Documents far from the centre by Mahalanobis
distance are rejected.

The estimate starts from medians and median deviations. Each concentration
step then takes the documents that lie nearest under the current estimate
and estimates anew from them, which never raises the determinant. Sources
with few documents lean on their language: its estimate counts as
``PRIOR_DOCS`` further documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.staging import row_key, stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

CORE_SHARE = 0.5
# The covariance of a normal distribution with as many dimensions as there are statistics, over that of its core.
CORE_SPREAD = 1.9122
CONCENTRATION_STEPS = 3
PRIOR_DOCS = 50
# Differences of this size in a transformed statistic are never outliers by themselves.
NOISE = {"word_length": 0.08, "symbols": 0.06, "capitals": 0.06, "repeated_words": 0.15, "repeated_lines": 0.15}
DIMENSIONS = list(NOISE)
# The 0.99999 quantile of a chi-square with as many degrees of freedom as there are statistics.
MAX_DISTANCE = 30.86

BLANKS = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _count(text: str, character: str) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(character), F.lit("")))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each document's whole text; a null text counts as empty.

    (doc_key, doc_id, lang, source, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_capitals, n_lines). Words are runs of
    characters other than ASCII white space. ``n_repeat_words`` counts the
    words that lie in a 3-word window found twice or more in the text.
    """
    # Absent columns count as null, so that all documents form one group.
    group = [F.col(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in ("lang", "source")]
    given = docs.select("doc_id", *group, row_key(docs).alias("doc_key"), F.coalesce("text", F.lit("")).alias("text"))
    split = given.select(
        "*",
        F.array_remove(F.split(F.translate("text", BLANKS, " " * len(BLANKS)), " "), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"),
        # One character for each class of characters that is counted.
        F.translate("text", BLANKS + SYMBOLS + CAPITALS, " " * len(BLANKS) + "#" * len(SYMBOLS) + "A" * len(CAPITALS)).alias("classes"),
    )
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    windows = split.withColumn("pairs", pairs).withColumn(
        "windows",
        F.zip_with(
            F.slice("pairs", 1, F.greatest(F.size("words") - 2, F.lit(0))),
            F.slice("words", 3, F.greatest(F.size("words") - 2, F.lit(0))),
            lambda p, w: F.xxhash64(p, w),
        ),
    )
    # Equal windows become neighbours when sorted with their places.
    placed = windows.withColumn("sorted", F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    shifted = F.slice("sorted", 2, F.greatest(F.size("sorted"), F.lit(1)))
    twice = F.zip_with("sorted", shifted, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    repeated = placed.withColumn("twice", F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))
    covered = F.array_distinct(F.flatten(F.transform("twice", lambda i: F.array(i, i + 1, i + 2))))
    return repeated.select(
        "doc_key",
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.replace("classes", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        _count("classes", "#").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        _count("classes", "A").cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def _shape_vector() -> dict[str, Column]:
    """The transformed statistics; square roots even out the spread of rare events."""
    chars = F.greatest("word_chars", F.lit(1))
    return {
        "word_length": F.log(chars / F.greatest("n_words", F.lit(1))),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
    }


PAIRS = [(a, b) for i, a in enumerate(DIMENSIONS) for b in DIMENSIONS[: i + 1]]


def _group_table(groups: DataFrame, name: str) -> DataFrame:
    """A stored table of one row per group, in one file, so that Spark sees how small it is and sends it to the documents."""
    return stage(groups.repartition(1), name)


def _moments(core: DataFrame) -> DataFrame:
    """Count, sums and sums of products of the documents of each language and source."""
    sums = [F.expr(f"sum({d}) AS sum_{d}") for d in DIMENSIONS]
    products = [F.expr(f"sum({a} * {b}) AS sum_{a}_{b}") for a, b in PAIRS]
    return core.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *sums, *products)


def _estimate(core: DataFrame, groups: DataFrame) -> DataFrame:
    """Centres and whitening matrices, for every row of ``groups``.

    The core is less spread out than all good documents; ``CORE_SPREAD``
    makes up for that. For a covariance C = L L', the columns are ``mean_a`` and the ``w_a_b`` of
    the inverse of L.
    """
    own = _group_table(_moments(core), "group-moments")
    sums = [c.removeprefix("sum_") for c in own.columns if c.startswith("sum_")]
    by_lang = own.groupBy("lang").agg(*[F.expr(f"sum(sum_{c}) / sum(n) AS prior_{c}") for c in sums])
    found = (
        groups.join(own, ["lang", "source"], "left")
        .join(by_lang, "lang", "left")
        .na.fill(0)
        .selectExpr("lang", "source", *[f"(sum_{c} + {PRIOR_DOCS} * prior_{c}) / (n + {PRIOR_DOCS}) AS mean_{c}" for c in sums])
        .selectExpr(
            "*",
            *[f"{CORE_SPREAD}D * (mean_{a}_{b} - mean_{a} * mean_{b}) + {NOISE[a] ** 2 if a == b else 0.0}D AS c_{a}_{b}" for a, b in PAIRS],
        )
    )

    def dot(terms: list[str]) -> str:
        return " + ".join(["0D", *terms])

    for i, b in enumerate(DIMENSIONS):
        done, left = DIMENSIONS[:i], DIMENSIONS[i + 1 :]
        least = NOISE[b] ** 2 / 100
        found = found.selectExpr("*", f"sqrt(greatest(c_{b}_{b} - ({dot([f'l_{b}_{k} * l_{b}_{k}' for k in done])}), {least}D)) AS l_{b}_{b}")
        found = found.selectExpr("*", *[f"(c_{a}_{b} - ({dot([f'l_{a}_{k} * l_{b}_{k}' for k in done])})) / l_{b}_{b} AS l_{a}_{b}" for a in left])
    for i, a in enumerate(DIMENSIONS):
        row = [f"-({dot([f'l_{a}_{k} * w_{k}_{b}' for k in DIMENSIONS[j:i]])}) / l_{a}_{a} AS w_{a}_{b}" for j, b in enumerate(DIMENSIONS[:i])]
        found = found.selectExpr("*", *row, f"1 / l_{a}_{a} AS w_{a}_{a}")
    kept = ["lang", "source", *[f"mean_{d}" for d in DIMENSIONS], *[f"w_{a}_{b}" for a, b in PAIRS]]
    return _group_table(found.select(kept), "group-estimates")


def _distances(vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    """``vectors`` with the squared Mahalanobis distance to the centre of their group."""
    whitened = [" + ".join(f"w_{a}_{b} * ({b} - mean_{b})" for b in DIMENSIONS[: i + 1]) for i, a in enumerate(DIMENSIONS)]
    total = " + ".join(f"pow({w}, 2)" for w in whitened)
    return vectors.join(estimate, ["lang", "source"]).selectExpr(*vectors.columns, f"{total} AS distance")


def _nearest(measured: DataFrame) -> DataFrame:
    """The core of each group: the share of its documents with the smallest distances."""
    bound = measured.groupBy("lang", "source").agg(F.percentile_approx("distance", CORE_SHARE, 10000).alias("bound"))
    return measured.join(_group_table(bound, "core-bounds"), ["lang", "source"]).where("distance <= bound")


def outlier_distances(vectors: DataFrame) -> DataFrame:
    """``vectors`` (lang, source and the dimensions) with a robust ``distance`` each.

    Squared Mahalanobis distances under the estimate of the row's group.
    """
    groups = _group_table(vectors.select("lang", "source").distinct(), "groups")
    medians = vectors.groupBy("lang", "source").agg(*[F.percentile_approx(d, 0.5, 10000).alias(f"mid_{d}") for d in DIMENSIONS])
    apart = vectors.join(_group_table(medians, "group-medians"), ["lang", "source"])
    spreads = apart.groupBy("lang", "source").agg(
        *[F.percentile_approx(F.abs(F.col(d) - F.col(f"mid_{d}")), 0.5, 10000).alias(f"mad_{d}") for d in DIMENSIONS]
    )
    scaled = [
        F.pow((F.col(d) - F.col(f"mid_{d}")) / F.greatest(F.col(f"mad_{d}") * 1.4826, F.lit(NOISE[d])), F.lit(2)) for d in DIMENSIONS
    ]
    measured = apart.join(_group_table(spreads, "group-spreads"), ["lang", "source"]).select(
        *vectors.columns, reduce(Column.__add__, scaled).alias("distance")
    )
    for _ in range(CONCENTRATION_STEPS):
        measured = _distances(vectors, _estimate(_nearest(measured), groups))
    return measured


def judge_documents(docs: DataFrame) -> DataFrame:
    """The counts of :func:`text_statistics` with base_failed, distance and kept.

    A document fails the base rules with under ``MIN_WORDS`` words or with
    over ``MAX_REPEATED_PERCENT`` percent of its words in repeated windows;
    such documents take no part in the estimates and have no distance. The
    rest is kept up to a distance of ``MAX_DISTANCE``. Null languages and
    sources are groups like any other. Every input row gives one row.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = stage(text_statistics(docs).withColumn("base_failed", failed), "text-statistics")
    named = [F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(c) for c in ("lang", "source")]
    counts = [c for c in counted.columns if c not in ("lang", "source")]
    vectors = stage(
        counted.where(~F.col("base_failed")).select(*counts, *named, *[c.alias(d) for d, c in _shape_vector().items()]),
        "shape-vectors",
    )
    judged = outlier_distances(vectors).select(*counts, "distance", (F.col("distance") <= MAX_DISTANCE).alias("kept"))
    rest = counted.where("base_failed").select(*counts, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.unionByName(rest)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`judge_documents` rejects; all columns stay."""
    rejected = judge_documents(docs).where(~F.col("kept")).select("doc_key").distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("row"), row_key(docs).alias("doc_key"))
    return keyed.join(stage(rejected, "rejected-documents").hint("merge"), "doc_key", "left_anti").select("row.*")
