"""Text expressions that the operators share. All run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def whole_text(text: str = "text") -> Column:
    """The text, empty for a null."""
    return F.coalesce(F.col(text), F.lit(""))


def words(text: Column) -> Column:
    """Runs of characters other than blank, tab, line feed, vertical tab, form feed and return."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def ascii_lower(word: str) -> Column:
    """A column of short texts with A-Z in lower case. Only a text that is not in lower case is gone through by letter."""
    return F.when(F.lower(word) == F.col(word), F.col(word)).otherwise(F.translate(word, UPPER, LOWER))


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def text_key(text: str = "text") -> Column:
    """A 128-bit key of the text: equal texts share it, so joins on it need no unique row id."""
    return F.md5(whole_text(text))


def _running(values: Column) -> Column:
    """0, then the sum of the first 1, 2, ... values."""
    return F.aggregate(values, F.array(F.lit(0).cast("long")),
                       lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v)))


def sums_before(values: Column) -> Column:
    """For each value, the sum of those before it.

    Sums are appended block by block: appending to one long array would copy
    it once for each value.
    """
    def joined(blocks: Column) -> Column:
        return let(_running(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda bases: F.flatten(
            F.transform(blocks, lambda b, i: F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda v: v + bases[i]))))

    def summed(x: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(x), F.lit(1)), F.lit(_BLOCK))
        return let(F.transform(first, lambda i: _running(F.slice(x, i, F.lit(_BLOCK)))), joined)

    return let(values, summed)


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches of a regular expression: array of (start, end, value).

    Positions count code points from 0; the end is exclusive. The pattern must
    not match an empty string.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), lambda g: F.length(g).cast("long"))
        steps = F.zip_with(gaps, found, lambda g, v: g + F.coalesce(F.length(v), F.lit(0)))
        return let(F.struct(gaps.alias("gaps"), sums_before(steps).alias("before")), lambda at: F.transform(
            found, lambda v, i: F.struct((at["before"][i] + at["gaps"][i]).alias("start"),
                                         (at["before"][i] + at["gaps"][i] + F.length(v)).alias("end"),
                                         v.alias("value"))))

    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return F.when(F.regexp(text, pattern), let(F.regexp_extract_all(text, pattern, F.lit(0)), placed)).otherwise(none)


def letter_words(text: Column) -> Column:
    """The distinct runs of three letters or more, in lower case."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), lambda w: F.length(w) >= 3)


def document_frequency(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """(term, n_docs): in how many of all the documents each of ``terms`` (column ``term``) is a word.

    Words are counted per task before the shuffle, so it carries vocabularies, not texts.
    """
    spoken = docs.select(F.explode(letter_words(whole_text(text))).alias("term"))
    return spoken.groupBy("term").agg(F.count("*").alias("n_docs")).join(terms.select("term").distinct(), "term", "left_semi")


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with new names for the columns that an operator does not use, and the name of each column now.

    So no column of the caller can clash with one that the operator adds on its way.
    """
    names = {c: c if c in used else f"_aside_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def put_back(names: dict[str, str], *replaced: str) -> list[Column]:
    """The columns that ``set_aside`` was given, under their own names, without those that are ``replaced``."""
    return [F.col(now).alias(own) for own, now in names.items() if own not in replaced]


def broadcast_if_small(df: DataFrame, most_rows: int = 50_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows; beyond that Spark joins by shuffle."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
