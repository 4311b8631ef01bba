"""Quality rules: documents unlike the bulk of their language and source.

Each document is a vector of transformed text statistics. For every language
and source the minimum-covariance-determinant estimate describes the most
compact part of the vectors; documents far from it, by Mahalanobis distance,
are rejected. DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.scratch import stored

WINDOW = 5
#: Groups of fewer documents are described by their language, then by all.
LEAST_GROUP = 200
#: Share of the documents that the estimate rests on.
CORE = 0.75
STEPS = 4
#: Squared distance beyond which a document is rejected.
LIMIT = 120.0
#: Least standard deviation of each statistic: most texts have the same value
#: of some, and the covariance must not vanish.
STATISTICS = {"word_length": 0.08, "symbols": 0.02, "repeated": 0.05, "capitals": 0.05, "lines": 0.1}

BLANK = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows that occur twice or more.

    Sorts the windows' hashes with their places; equal neighbours repeat.
    Their places in order then give the words that they cover together.
    """
    after = lambda h, n: F.slice(h, n, F.greatest(F.size(h) - WINDOW + 1, F.lit(0)))

    def covered(places: Column) -> Column:
        none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            F.array_sort(places),
            none,
            lambda seen, p: F.struct(
                (seen["n"] + F.least(F.lit(WINDOW), p - seen["last"])).alias("n"), p.alias("last")
            ),
            lambda seen: seen["n"],
        )

    def repeated(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = lambda r: F.transform(
            F.filter(
                r_with_place(r),
                lambda x: F.coalesce(F.get(r, x["at"] - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(r, x["at"] + 1)["h"] == x["h"], F.lit(False)),
            ),
            lambda x: x["i"],
        )
        r_with_place = lambda r: F.transform(
            r, lambda x, at: F.struct(x["h"].alias("h"), x["i"].alias("i"), at.alias("at"))
        )
        # most texts repeat no window, and equal hashes are quick to find
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            _let(ranked, lambda r: covered(places(r)))
        )

    def hashed(h: Column) -> Column:
        pair = lambda a, b: F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))
        two = lambda n: pair(after(h, n), after(h, n + 1))
        return pair(pair(two(1), two(3)), after(h, 5))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW + 1, F.lit(0)).otherwise(
        _let(hashes, lambda h: _let(hashed(h), repeated))
    )


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts of every whole text; a null text has no words.

    Returns ``doc_id``, ``lang``, ``source``, ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier one), ``n_repeat_words`` (words in repeated windows
    of five), ``n_lines`` (lines with a word) and ``n_capitals`` (A-Z).
    """
    text = F.coalesce("text", F.lit(""))
    rest = lambda signs: F.length("text") - F.length(F.translate("text", signs, ""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    return (
        documents.select("doc_id", "lang", "source", text.alias("text"))
        .select(
            "doc_id",
            "lang",
            "source",
            _let(
                F.array_remove(F.split("text", BLANK), ""),
                lambda words: F.struct(
                    F.size(words).cast("long").alias("n_words"),
                    F.aggregate(words, F.lit(0), lambda n, w: n + F.length(w)).cast("long").alias("word_chars"),
                    _repeated_words(words).cast("long").alias("n_repeat_words"),
                ),
            ).alias("w"),
            _let(
                lines,
                lambda x: F.struct(
                    F.size(x).cast("long").alias("n_lines"),
                    (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                ),
            ).alias("l"),
            rest(SYMBOLS).cast("long").alias("n_symbols"),
            rest("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        )
        .select("doc_id", "lang", "source", "w.*", "l.*", "n_symbols", "n_capitals")
    )


def _vectors(statistics: DataFrame) -> DataFrame:
    """Transformed statistics, x0, x1 and so on, of texts with words."""
    words, chars = F.col("n_words"), F.col("word_chars")
    values = {
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "repeated": F.sqrt(F.col("n_repeat_words") / words),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
    }
    return statistics.where("n_words > 0").select(
        "doc_id", "lang", "source", *(values[name].alias(f"x{i}") for i, name in enumerate(STATISTICS))
    )


def _grouped(vectors: DataFrame) -> DataFrame:
    """Add the group that describes each document, and those that it describes.

    ``group`` is language and source, the language where those have too few
    documents, or else everything. ``member_of`` lists every group in use that
    the document belongs to: a language is described by all of its documents,
    not just by those of small sources.
    """
    sizes = vectors.groupBy("lang", "source").agg(F.count("*").alias("n"))
    of_language = Window.partitionBy("lang")
    small = F.col("n") < LEAST_GROUP
    levels = sizes.withColumns(
        {"n_lang": F.sum("n").over(of_language), "lang_used": F.max(small).over(of_language)}
    )
    rare = F.col("n_lang") < LEAST_GROUP
    levels = levels.crossJoin(F.broadcast(levels.agg(F.max(rare).alias("all_used"))))
    own, language = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    used = F.array(
        F.when(~small, own), F.when(F.col("lang_used") & ~rare, language), F.when(F.col("all_used"), F.lit("all"))
    )
    levels = levels.select(
        F.struct("lang", "source").alias("key"),
        F.when(~small, own).when(~rare, language).otherwise("all").alias("group"),
        F.array_compact(used).alias("member_of"),
    )
    return vectors.join(levels, F.struct("lang", "source").eqNullSafe(F.col("key"))).drop("key", "lang", "source")


def _with_factors(model: DataFrame, n: int) -> DataFrame:
    """Add the Cholesky factor l00, l10, l11 and so on of covariance c00, c01..."""
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c{j}{i}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            model = model.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return model


def _with_distance(vectors: DataFrame, model: DataFrame, n: int) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's model."""
    rows = vectors.join(_with_factors(model, n), "group")
    for i in range(n):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"y{k}")
        rows = rows.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(n)), F.lit(0.0))
    return rows.select(*vectors.columns, distance.alias("distance"))


def _core_model(vectors: DataFrame, model: DataFrame, n: int) -> DataFrame:
    """Means and covariances of each group's closest documents."""
    rows = _with_distance(vectors, model, n)
    # stored, so that a group with most of the rows can be split in the join
    reach = stored(rows.groupBy("group").agg(F.percentile_approx("distance", CORE, 10_000).alias("reach")), "reach")
    least = [value**2 for value in STATISTICS.values()]
    return (
        rows.join(reach, "group")
        .where("distance <= reach")
        .groupBy("group")
        .agg(
            *(F.avg(f"x{i}").alias(f"m{i}") for i in range(n)),
            *(
                (F.covar_pop(f"x{i}", f"x{j}") + (least[i] if i == j else 0.0)).alias(f"c{i}{j}")
                for i in range(n)
                for j in range(i, n)
            ),
        )
    )


def outlier_distances(vectors: DataFrame, n: int) -> DataFrame:
    """Squared robust distance of every vector x0, x1... from its ``group``.

    Each group is described by all vectors that have it in ``member_of``.
    Starts from each statistic's median and alternates two steps: take the
    ``CORE`` closest documents of each group, and describe them by their mean
    and covariance. Each round lowers the covariance's determinant. Groups
    are summed up in parts, so their size doesn't matter.
    """
    least = [value**2 for value in STATISTICS.values()]
    members = vectors.select(F.explode("member_of").alias("group"), *(f"x{i}" for i in range(n)))
    model = members.groupBy("group").agg(
        *(F.percentile_approx(f"x{i}", 0.5, 10_000).alias(f"m{i}") for i in range(n)),
        *(F.lit(least[i] if i == j else 0.0).alias(f"c{i}{j}") for i in range(n) for j in range(i, n)),
    )
    for _ in range(STEPS):
        model = stored(_core_model(members, model, n), "core")
    return _with_distance(vectors, model, n)


def quality_verdicts(documents: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Judge every document by its text statistics.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``; a null
    language or source is one like any other. Returns the columns of
    ``text_statistics`` with ``rule_failed`` (fewer than 10 words, or more
    than a fifth of them repeated), ``distance`` (null without words) and
    ``kept``: neither failed nor further than ``limit``. Rows that share a
    doc_id should share their text.
    """
    statistics = stored(text_statistics(documents), "statistics")
    vectors = stored(_grouped(_vectors(statistics)), "vectors")
    distances = outlier_distances(vectors, len(STATISTICS)).groupBy(F.col("doc_id").alias("measured_id"))
    distances = distances.agg(F.max("distance").alias("distance"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        statistics.join(distances, F.col("doc_id") == F.col("measured_id"), "left")
        .drop("measured_id")
        .withColumn("rule_failed", failed)
        .withColumn("kept", ~failed & (F.coalesce("distance", F.lit(0.0)) <= limit))
    )
