"""Spelling variants: rare words that are one edit away from a much more common one.

Two words are near if one letter inserted, deleted or replaced turns one into the
other. Near words agree before and after the place of the edit, so words are
grouped by all their letters outside a window of places. A group is a sorted list.
It is searched for each of its words by dynamic programming: the rows of the edit
matrix that belong to letters shared with the previous word are reused, and when a
prefix is more than one edit away, all words that share it are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.text import ascii_lower, whole_text
from loglens.session import checkpoint_root

#: A word: A-Z, a-z and the letters from U+00C0 to U+00FF. Java finds such runs several times faster than it
#: splits a text at anything else.
WORD = "[A-Za-zÀ-ÿ]++"
#: Groups with more words get narrower windows. In a window of one place, words differ by two letters at most.
MOST_WORDS = 500


def count_words(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) of all texts: runs of letters, A-Z in lower case, that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all(whole_text(text), F.lit(WORD), F.lit(0))).alias("run"))
    # Counted as written first, so that only distinct runs are put in lower case.
    written = runs.filter(F.length("run") >= least_length).groupBy("run").agg(F.count("*").alias("n"))
    words = written.groupBy(ascii_lower("run").alias("word")).agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= least_count)


def near_places(word: str, others: Sequence[str], shared: list[int]) -> list[int]:
    """Places in the sorted list ``others`` of the words one edit away from ``word``.

    ``others`` are as long as ``word`` or one letter longer; ``shared`` is how many
    first letters each has in common with the one before it.
    """
    letters = word + "\0\0"
    # For the first letters of the current word: edits to one letter fewer, as many and one more of ``word``.
    rows = [(2, 0, 1)]
    found, place = [], 0
    while place < len(others):
        other = others[place]
        depth = min(shared[place], len(rows) - 1)
        del rows[depth + 1:]
        fewer, equal, more = rows[depth]
        while depth < len(other):
            letter = other[depth]
            # Each is the least of a replaced letter and of one edit more than its neighbours.
            replaced = fewer + (letter != letters[depth - 1])
            fewer = replaced if replaced <= equal else equal + 1
            replaced, least = equal + (letter != letters[depth]), fewer if fewer < more else more
            equal = replaced if replaced <= least else least + 1
            replaced = more + (letter != letters[depth + 1])
            more = replaced if replaced <= equal else equal + 1
            if fewer > 1 and equal > 1 and more > 1:
                break
            depth += 1
            rows.append((fewer, equal, more))
        else:
            if (equal if len(other) == len(word) else fewer) == 1:
                found.append(place)
            depth = len(other)
        place += 1
        while place < len(others) and shared[place] > depth:
            place += 1
    return found


def _near_in_group(rows: list[tuple]) -> Iterator[tuple[str, int, int, str]]:
    """For each word of a group that has near words there: their number, and count and name of the most common.

    The words have all letters outside their window in common, so only the ``parts`` inside are compared.
    """
    _, parts, words, counts, width, is_last = zip(*rows)
    shared = [0, *(len(commonprefix(pair)) for pair in zip(parts, parts[1:]))]
    near: dict[int, list[int]] = {}
    for place, part in enumerate(parts):
        if len(part) > width[0]:
            continue
        for other in near_places(part, parts, shared):
            # Each pair counts in one group only, by the first letter that differs.
            if is_last[0] or parts[other][:len(part)] != part:
                near.setdefault(place, []).append(other)
                if len(parts[other]) > len(part):
                    near.setdefault(other, []).append(place)
    for place, others in near.items():
        best = min(others, key=lambda other: (-counts[other], words[other]))
        yield words[place], len(others), counts[best], words[best]


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = chain.from_iterable(batch.itertuples(index=False, name=None) for batch in batches)
    found = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        found += _near_in_group(list(group))
        if len(found) > 50_000:
            yield pd.DataFrame(found, columns=["word", "n_near", "near_n", "near"])
            found = []
    yield pd.DataFrame(found, columns=["word", "n_near", "near_n", "near"])


def _grouped(rows: DataFrame, windows: str) -> DataFrame:
    """Each row of ``word``, ``n`` and ``short`` with the windows (start, end), and a key of the letters outside."""
    placed = rows.withColumn("window", F.explode(F.expr(windows))).select("word", "n", "short", "window.*")
    outside = (F.substring("word", F.lit(1), F.col("start")),
               F.when(F.col("end") < F.col("short"), F.expr("right(word, short - end)")))
    return placed.withColumn("key", F.xxhash64("short", "start", "end", *outside))


def near_words(known: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for each word of ``known`` (word, n) that has near ones: the most common of them.

    Ties go to the first word by code points.
    """
    # A word may be the shorter of a pair, or as long, or the longer one.
    lengths = known.withColumn("short", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    rows = _grouped(lengths.filter("short > 0"), "transform(sequence(0, 3), i -> named_struct("
                    "'start', int(i * short div 4), 'end', int((i + 1) * short div 4)))").filter("start < end").checkpoint()
    while True:
        crowded = (rows.filter("end - start > 1").groupBy("key").agg(F.count("*").alias("size"))
                   .filter(F.col("size") > MOST_WORDS).select("key").checkpoint())
        if crowded.isEmpty():
            break
        halves = _grouped(rows.join(crowded, "key", "left_semi").withColumnsRenamed({"start": "from", "end": "to"}),
                          "array(struct(from AS start, (from + to) div 2 AS end), struct((from + to) div 2 AS start, to AS end))")
        rows = rows.join(crowded, "key", "left_anti").unionByName(halves).checkpoint()
    part = F.expr("substring(word, start + 1, length(word) - short + end - start)")
    lists = (rows.select("key", part.alias("part"), "word", "n", (F.col("end") - F.col("start")).alias("width"),
                         (F.col("end") == F.col("short")).alias("is_last"))
             .repartition("key").sortWithinPartitions("key", "part"))
    found = lists.mapInPandas(_near_words, "word string, n_near long, near_n long, near string")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms ends that begins at each word of ``forms`` (word, form).

    Forms become more common with each step, so chains are short and have no loops; each round doubles the steps taken.
    """
    links = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")).checkpoint()
    while not links.filter("open").isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")).checkpoint()
    return links.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word that is long and frequent enough.

    ``n`` counts the word in all texts and ``n_near`` its near words. ``form`` is the
    most common near word, if at least ``ratio`` times as common as the word, else
    null; ``root`` is where following forms ends. Null and empty texts have no
    words; without words the result is empty.
    """
    checkpoint_root(docs.sparkSession)
    known = count_words(docs, text, least_length, least_count).checkpoint()
    is_form = F.col("form_n") >= ratio * F.col("n")
    judged = known.join(near_words(known), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
        F.when(is_form, F.col("form_n")).alias("form_n")).checkpoint()
    roots = _roots(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
