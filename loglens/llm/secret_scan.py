"""Secrets in documents: wide candidate search, then a random forest that removes false positives.

A candidate is any value assigned to a secret's name, and any run of 16 or more
key characters with a digit in it. The forest judges it by its length and character make-up, the share of its letters
that are words of the corpus, the document's path and the words before and after it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.text import (LOWER, UPPER, document_frequency, matches, put_back, set_aside, text_key,
                              whole_text)
from loglens.session import checkpoint_root

#: Words that name a secret in an assignment.
SECRET_NAMES = r"(?i)(password|passwd|pwd|secret|token|api_?key|access_?key|private_?key|credential|bearer|auth)"
# The short look behind comes first, as it rules out nearly every place at little cost.
_ASSIGNED = r"(?<=[=:]\s{0,9}%s)(?<=" + SECRET_NAMES.replace("(?i)(", "(?i:") + r"[\"']?\s{0,9}[=:]\s{0,9}%s)"
_QUOTED = "|".join(f"(?<={q}){_ASSIGNED % (q, q)}" + rf"(?:[^{q}\\\r\n]|\\.)++(?={q})" for q in "\"'")
_BARE = r"(?<=[=:\s\"'])" + _ASSIGNED % ("[\"']?", "[\"']?") + r"(?![\s\"'])\S*[^\s\"',;.)}\]]"
_RUN = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}+"
#: A value in quotes reaches to the closing one, any other to the next white space.
CANDIDATE = f"{_QUOTED}|{_BARE}|{_RUN}"
_NAMED = r"[=:](?<=" + SECRET_NAMES.replace("(?i)(", "(?i:") + r"[\"']?\s{0,9}[=:])"
CONTEXT = 32
#: Path parts of material that holds made-up keys.
EXAMPLE_PATHS = r"(?i)(test|example|sample|fixture|mock|demo|docs?)([/._-]|$)"
#: What the forest judges by. The names and signs that lead format labels are left out: it would only repeat them.
FEATURES = ["length", "transition_rate", "digit_share", "upper_share", "hex_share", "word_share", "example_path",
            "known_words_before", "named_after", "known_words_after"]
COMMON = 5


def has_candidate(body: Column) -> Column:
    """Whether ``CANDIDATE`` is found. Assigned values are looked for only in texts that assign to a secret's name."""
    return F.regexp(body, F.lit(_RUN)) | (F.regexp(body, F.lit(_NAMED)) & F.regexp(body, F.lit(f"{_QUOTED}|{_BARE}")))


def candidates(docs: DataFrame, path: str = "source", text: str = "text") -> DataFrame:
    """Distinct candidates: ``text_key``, ``nth`` in the text, ``start``, ``end``, ``value``, ``before``, ``after``
    and ``path``. Documents with the same text share them; the path is then the smallest."""
    body = whole_text(text)
    found = docs.filter(has_candidate(body)).select(
        text_key(text).alias("text_key"), F.col(path).cast("string").alias("path"), body.alias("body"),
        F.posexplode(matches(body, CANDIDATE)).alias("nth", "found"))
    start, end = F.col("found.start"), F.col("found.end")
    before = F.substring(F.col("body"), F.greatest(start - CONTEXT, F.lit(0)).cast("int") + 1,
                         F.least(start, F.lit(CONTEXT)).cast("int"))
    return (found.select("text_key", "nth", "path", start.alias("start"), end.alias("end"), "found.value",
                         before.alias("before"), F.substring(F.col("body"), end.cast("int") + 1, F.lit(CONTEXT)).alias("after"))
            .groupBy("text_key", "nth", "start", "end", "value", "before", "after").agg(F.min("path").alias("path")))


def _letters(value: Column) -> Column:
    return F.filter(F.split(F.lower(value), "[^a-z]+"), lambda w: F.length(w) >= 3)


def with_features(found: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the columns ``FEATURES``. A word is known if it occurs in at least ``COMMON`` of all documents."""
    spoken = lambda part: F.filter(F.split(F.lower(part), r"[^\p{L}]+"), lambda w: F.length(w) >= 3)
    spelled = found.withColumns({"inside": _letters(F.col("value")), "ahead": spoken("before"), "behind": spoken("after")})
    asked = spelled.select(F.explode(F.concat("inside", "ahead", "behind")).alias("term"))
    known = document_frequency(docs, asked, text).filter(F.col("n_docs") >= COMMON).select("term")
    # Word by word, so that no list of known words is needed in one place.
    counted = lambda part: F.transform(part, lambda w: F.struct(
        w.alias("term"), *((F.lit(0) if p != part else F.length(w) if p == "inside" else F.lit(1)).alias(p) for p in parts)))
    parts = ("inside", "ahead", "behind")
    each = (spelled.select("text_key", "nth", F.explode(F.concat(*map(counted, parts))).alias("w"))
            .select("text_key", "nth", "w.*").join(known, "term")
            .groupBy("text_key", "nth").agg(*(F.sum(p).alias(f"_{p}") for p in parts)))
    value = F.col("value")
    length = F.length(value)
    kinds = F.translate(value, LOWER + UPPER + "0123456789", "a" * 26 + "A" * 26 + "0" * 10)
    share = lambda chars: (length - F.length(F.translate(value, chars, ""))) / length
    flag = lambda test: F.coalesce(test, F.lit(False)).cast("double")
    return spelled.join(each, ["text_key", "nth"], "left").select(
        *found.columns, length.cast("double").alias("length"),
        (F.length(F.regexp_replace(kinds, r"(.)\1*+", "$1")) / length).alias("transition_rate"),
        share("0123456789").alias("digit_share"), share(UPPER).alias("upper_share"),
        share("0123456789abcdef").alias("hex_share"), (F.coalesce("_inside", F.lit(0)) / length).alias("word_share"),
        flag(F.regexp(F.col("path"), F.lit(EXAMPLE_PATHS))).alias("example_path"),
        F.coalesce("_ahead", F.lit(0)).cast("double").alias("known_words_before"),
        flag(F.regexp(F.col("after"), F.lit(SECRET_NAMES.replace("_?", "[_ ]?")))).alias("named_after"),
        F.coalesce("_behind", F.lit(0)).cast("double").alias("known_words_after"))


def label_by_format(found: DataFrame) -> DataFrame:
    """``found`` with ``label``: 1 for issued access keys and values assigned to a secret's name, 0 for
    plain numbers, for words with a number attached and for common words after a colon, as in
    "password: required", null where the form doesn't settle it. Needs ``word_share``."""
    value, before = F.col("value"), F.col("before")
    is_key = F.regexp(value, F.lit(r"^(AKIA|ASIA)[A-Z0-9]{16}$")) | F.regexp(
        before, F.lit(SECRET_NAMES + r"[\"']?\s*[=:]\s*[\"']?$"))
    is_other = F.regexp(value, F.lit(r"^[0-9_/+-]+=*$|^[A-Za-z]{8,}[-_/]?[0-9]{1,4}$"))
    is_prose = (F.regexp(value, F.lit(r"^\p{L}\p{Ll}*$")) & F.regexp(before, F.lit(r":\s+$"))
                & ((F.length(value) < 3) | (F.col("word_share") == 1)))
    return found.withColumn("label", F.when(is_prose, 0.0).when(is_key, 1.0).when(is_other, 0.0))


def train(findings: DataFrame, max_rows: int = 20_000) -> PipelineModel | None:
    """A forest fitted to labelled findings with ``FEATURES``: all, or half of ``max_rows`` of either
    label, chosen by hash, so that a rare label is never missed.

    None if they are all of one kind, as nothing can be told apart then.
    """
    checkpoint_root(findings.sparkSession)
    ordered = findings.select("label", *FEATURES, F.xxhash64("text_key", "nth").alias("_order"))
    some = lambda label: ordered.filter(F.col("label") == label).orderBy("_order").limit(max_rows // 2)
    sample = some(0).unionAll(some(1)).drop("_order").checkpoint()
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=20, maxDepth=5, seed=11)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(sample)


def judged_candidates(docs: DataFrame, findings: DataFrame | None = None, path: str = "source", text: str = "text",
                      threshold: float = 0.5) -> DataFrame:
    """All distinct candidates of ``docs`` with ``score`` and ``is_secret``.

    ``findings`` are labelled findings with ``FEATURES``, as from reviewers: the
    forest then judges every candidate. By default it learns from the candidates that
    their format settles and judges the others. If those are all of one kind, the
    others count as no secrets.
    """
    checkpoint_root(docs.sparkSession)
    found = with_features(candidates(docs, path, text).checkpoint(), docs, text).checkpoint()
    settled = label_by_format(found)
    model = train(settled if findings is None else findings)
    scored = settled if model is None else model.transform(settled)
    judged = F.lit(0.0) if model is None else vector_to_array("probability")[1]
    certain = F.col("label") if findings is None or model is None else F.lit(None)
    scored = scored.withColumn("score", F.coalesce(certain, judged))
    return scored.select(*found.columns, "score", (F.col("score") >= threshold).alias("is_secret")).checkpoint()


def _per_text(judged: DataFrame) -> DataFrame:
    every = F.sort_array(F.collect_list(F.struct("nth", "start", "end", "is_secret")))
    return judged.groupBy("text_key").agg(every.alias("_found"))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """(id, n_candidates, n_secrets, secrets) for every row: ``secrets`` lists (start, end) in code points.

    Null and empty texts have none. Equal rows get equal results.
    """
    text = options.get("text", "text")
    per_text = _per_text(judged_candidates(docs, **options))
    rows = docs.select(id_column, text_key(text).alias("text_key")).join(per_text, "text_key", "left")
    spans = F.transform(F.filter("_found", lambda s: s["is_secret"]),
                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return rows.select(id_column, F.coalesce(F.array_size("_found"), F.lit(0)).cast("long").alias("n_candidates"),
                       F.coalesce(spans, none).alias("secrets")).withColumn("n_secrets", F.size("secrets").cast("long"))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", **options) -> DataFrame:
    """All rows and columns of ``docs`` with every secret in the text replaced by ``mask``.

    Only texts with a candidate are shuffled; the others pass straight through.
    """
    text = options.get("text", "text")
    docs, names = set_aside(docs, text, options.get("path", "source"))
    body = whole_text(text)
    touched = has_candidate(body)
    per_text = _per_text(judged_candidates(docs, **options)).withColumnRenamed("text_key", "_key")
    hit = docs.filter(touched).join(per_text, text_key(text) == F.col("_key"), "left")
    # The text between candidates, each followed by the candidate itself or the mask.
    gaps = F.split(body, CANDIDATE)
    values = F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0))
    shown = F.zip_with(values, F.col("_found"), lambda v, s: F.when(s["is_secret"], F.lit(mask)).otherwise(v))
    cleaned = F.array_join(F.flatten(F.zip_with(gaps, shown, lambda g, v: F.array(g, F.coalesce(v, F.lit(""))))), "")
    masked = docs.filter(~touched).unionByName(hit.withColumn(text, cleaned).select(*docs.columns))
    return masked.select(*put_back(names))
