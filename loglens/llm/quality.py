"""Quality rules whose cutoffs come with a guarantee.

Each document gets fixed measures (words, symbols, repeated lines and phrases)
and a few rates. A rate's cutoff is taken from labelled documents: it must not
reject more than ``false_rejections`` of the good ones in its stratum, shown by
an exact binomial test. Cutoffs of a rule are tested from the most lenient to
the strictest and stop at the first that fails, which needs no correction; the
level is divided by the number of rules and strata (Bonferroni).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.text import SPACES, UPPER, count_chars, let, put_back, set_aside, whole_text, words
from loglens.session import checkpoint_root

PHRASE = 5
SYMBOLS, MARKS = "#*$%&|<>", "!?"
#: Rule: its cutoffs, from lenient to strict. A document above the cutoff is rejected.
CUTOFFS = {
    "symbol_rate": (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05),
    "upper_rate": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
    "mark_rate": (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05),
    "dup_line_rate": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
    "repeat_rate": (0.19, 0.17, 0.15, 0.13, 0.11, 0.09, 0.07, 0.05),
}


def _repeated_words(phrases: Column) -> Column:
    """Words inside phrases that occur twice or more, given each phrase's hash in text order."""
    def covered(order: Column) -> Column:
        same = lambda x, i: F.coalesce(order[i]["h"] == x["h"], F.lit(False))
        repeated = F.filter(order, lambda x, i: ((i > 0) & same(x, F.greatest(i - 1, F.lit(0))))
                            | ((i < F.size(order) - 1) & same(x, F.least(i + 1, F.size(order) - 1))))
        start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
        return F.aggregate(
            F.array_sort(F.transform(repeated, lambda x: x["at"])), start,
            lambda acc, at: F.struct((at + PHRASE).alias("upto"),
                                     (acc["n"] + at + PHRASE - F.greatest(acc["upto"], at)).alias("n")),
            lambda acc: acc["n"])

    placed = F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    return F.when(F.size(F.array_distinct(phrases)) == F.size(phrases), F.lit(0)).otherwise(
        let(F.sort_array(placed), covered)).cast("long")


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the struct ``measures`` to every document; a null text counts as empty."""
    body = whole_text(text)
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    phrase = lambda h: F.when(F.size(h) >= PHRASE, F.transform(
        F.sequence(F.lit(0), F.size(h) - PHRASE), lambda i: F.xxhash64(*(h[i + k] for k in range(PHRASE)))
    )).otherwise(F.array().cast("array<bigint>"))
    of_words = let(words(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        let(F.transform(w, lambda v: F.xxhash64(v)), lambda h: let(phrase(h), _repeated_words)).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    # One pass leaves the few characters that are counted.
    counted = let(F.regexp_replace(body, f"[^{UPPER}{SYMBOLS}{MARKS}]++", ""), lambda left: F.struct(
        count_chars(left, SYMBOLS).alias("n_symbols"), count_chars(left, UPPER).alias("n_upper"),
        count_chars(left, MARKS).alias("n_marks")))
    share = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))

    def named(m: Column) -> Column:
        n_words, n_repeat = m["words"]["n_words"], m["words"]["n_repeat_words"]
        return F.struct(
            n_words.alias("n_words"), m["words"]["word_chars"].alias("word_chars"), m["chars"]["n_symbols"].alias("n_symbols"),
            m["lines"]["n_dup_lines"].alias("n_dup_lines"), n_repeat.alias("n_repeat_words"),
            ((n_words < 10) | (100 * n_repeat > 20 * n_words)).alias("base_failed"),
            share(m["chars"]["n_symbols"], m["words"]["word_chars"]).alias("symbol_rate"),
            share(m["chars"]["n_upper"], m["words"]["word_chars"]).alias("upper_rate"),
            share(m["chars"]["n_marks"], m["words"]["word_chars"]).alias("mark_rate"),
            share(m["lines"]["n_dup_lines"], m["lines"]["n_lines"]).alias("dup_line_rate"),
            share(n_repeat, n_words).alias("repeat_rate"))

    return docs.withColumn("measures", let(F.struct(
        of_words.alias("words"), of_lines.alias("lines"), counted.alias("chars")), named))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exactly summed in logarithms."""
    first = n * F.log1p(F.lit(-p))
    odds = F.log(F.lit(p)) - F.log1p(F.lit(-p))
    add = lambda a, b: F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))

    def step(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(term.alias("term"), add(acc["total"], term).alias("total"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(terms, F.struct(first.alias("term"), first.alias("total")), step, lambda a: a["total"]))


def learn_cutoffs(labelled: DataFrame, stratum: str = "lang", quality: str = "quality",
                  false_rejections: float = 0.05, level: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff for each rule (null: the rule is off there).

    ``labelled`` has ``measures``, the stratum and 1 for a good document, 0 for
    a bad one. All rules of a stratum together reject at most the share
    ``false_rejections`` of its good documents, with probability ``1 - level`` for all
    strata at once: each rule gets an equal part of the share. Of the cutoffs that pass the test, the one that rejects the most
    bad documents for the fewest good ones is taken, the most lenient on a tie.
    """
    m = F.col("measures")
    # Flags, not a filter: a filter would be pushed below the measures and compute them twice.
    good, bad = (~m["base_failed"] & (F.col(quality) == is_good) for is_good in (1, 0))
    above = lambda rule, cut, which: F.coalesce(F.sum((which & (m[rule] > cut)).cast("long")), F.lit(0))
    tried = [F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("step"), F.lit(cut).alias("cutoff"),
                      above(rule, cut, good).alias("good_out"), above(rule, cut, bad).alias("bad_out"))
             for rule, cuts in CUTOFFS.items() for i, cut in enumerate(cuts)]
    counts = (labelled.groupBy(F.col(stratum).alias("stratum"))
              .agg(F.sum(good.cast("long")).alias("n_good"), F.array(*tried).alias("tried")))
    tests = F.count("*").over(Window.partitionBy()) * len(CUTOFFS)
    each = counts.withColumn("tests", tests).select("stratum", "n_good", "tests", F.inline("tried"))
    passed = binomial_tail(F.col("good_out"), F.col("n_good"), false_rejections / len(CUTOFFS)) <= level / F.col("tests")
    so_far = Window.partitionBy("stratum", "rule").orderBy("step")
    gain = F.struct((F.col("bad_out") - F.col("good_out")).alias("gain"), (-F.col("step")).alias("lenient"))
    best = (each.withColumn("passed", F.min(passed).over(so_far)).filter("passed AND bad_out > good_out")
            .groupBy("stratum", "rule").agg(F.max_by("cutoff", gain).alias("cutoff")))
    return best.groupBy("stratum").pivot("rule", list(CUTOFFS)).agg(F.first("cutoff"))


def with_verdict(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Adds ``kept`` to documents with ``measures``."""
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), F.struct(*CUTOFFS).alias("_cutoffs"))
    failed = F.col("measures.base_failed")
    for rule in CUTOFFS:
        failed = failed | F.coalesce(F.col("measures")[rule] > F.col("_cutoffs")[rule], F.lit(False))
    judged = measured.join(limits, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return judged.withColumn("kept", ~failed).drop("_stratum", "_cutoffs")


def _one_label(labels: DataFrame, id_column: str) -> DataFrame:
    """(id, quality): rows without an id are ignored, and of several the best counts."""
    return labels.filter(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.max("quality").alias("quality"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id",
          text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``measures`` and ``kept``.

    ``labels`` has the id and ``quality``; with too few labels only the fixed
    limits decide. A document is kept if it has ten words or more, at most a
    fifth of them in repeated phrases, and no rate above its stratum's cutoff.
    Columns of ``docs`` named ``measures`` or ``kept`` are replaced. Texts are
    measured twice, for the cutoffs and for the verdict, and never shuffled.
    """
    docs, names = set_aside(docs, id_column, stratum, text)
    measured = with_measures(docs, text)
    known = measured.select(id_column, stratum, "measures").join(_one_label(labels, id_column), id_column)
    judged = with_verdict(measured, learn_cutoffs(known, stratum), stratum)
    return judged.select(*put_back(names, "measures", "kept"), "measures", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id",
              text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns only."""
    docs, names = set_aside(docs, id_column, stratum, text)
    return judge(docs, labels, stratum, id_column, text).filter("kept").select(*put_back(names))


def verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id",
             text: str = "text") -> DataFrame:
    """As ``judge``, but only the id, the stratum, ``measures`` and ``kept``: each text is measured once."""
    checkpoint_root(docs.sparkSession)
    measured = with_measures(docs, text).select(id_column, stratum, "measures").checkpoint()
    cutoffs = learn_cutoffs(measured.join(_one_label(labels, id_column), id_column), stratum)
    return with_verdict(measured, cutoffs, stratum)
