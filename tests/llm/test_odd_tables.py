"""Operators on odd tables: nulls everywhere, repeated rows, columns named like the operators' own, no rows."""

import pytest
from pyspark.sql import functions as F

from loglens.llm import mixing, personal_data, quality, secret_scan, simhash, url_filter

CLASHING = ["_id", "_key", "_n", "_source", "_stratum", "_rows", "_bits", "_found", "_spans", "_hit", "_finish", "bits",
            "body", "copies", "host", "kept", "measures", "size", "slice", "target", "text_key", "value", "weight"]


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up texts, addresses and keys.
    said = "please write to a{0}@b.example about order {0} with token = '04dbebab91ab85687d33eeaaf9ac699e1188f9{0}' today or then"
    rows = [(i, said.format(10 + i), "en", "s") for i in range(8)] + [
        (20, None, None, None), (21, "", None, "s"), (21, "", None, "s"), (None, said.format(9), "en", None),
        (None, None, None, None), (22, "long " * 30_000, "en", "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING))


def whole(out, docs):
    """The columns and, except where an operator may change it, the contents of the caller's table are untouched."""
    assert out.columns == docs.columns
    assert all(row[name] == f"own {name}" for row in out.collect() for name in CLASHING)
    return out.count()


def test_rows_keep_their_own_columns(odd, spark):
    labels = spark.createDataFrame([(0, 1), (None, 0)], "doc_id long, quality int")
    assert whole(quality.keep_good(odd, labels), odd) == 9
    assert whole(simhash.keep_first(odd), odd) < odd.count()
    assert whole(secret_scan.redact_secrets(odd), odd) == odd.count()
    assert whole(personal_data.sanitise(odd), odd) == odd.count()
    assert whole(mixing.mixed_documents(odd), odd) > 0


def test_added_columns_replace_those_of_the_same_name(odd, spark):
    judged = quality.judge(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert judged.count() == 14 and judged.filter("kept").count() == 9 and judged.columns.count("kept") == 1
    mixed = mixing.mix(odd)
    assert mixed.count() == 14 and mixed.filter("text IS NULL AND size <> 0").isEmpty()
    rules = spark.createDataFrame([("b.example", "", "block", True)], "host string, path string, verdict string, is_rule boolean")
    pages = odd.select(F.when(F.col("doc_id") < 4, "http://a.b.example/x").alias("url"), *CLASHING)
    found = url_filter.judge_urls(pages, rules)
    assert found.filter("verdict = 'block' AND host = 'a.b.example'").count() == 4
    assert found.filter("verdict = 'allow' AND host = ''").count() == 10


def test_empty_tables_give_empty_results(odd, spark):
    none, labels = odd.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    for out in (quality.keep_good(none, labels), simhash.keep_first(none), secret_scan.redact_secrets(none),
                personal_data.sanitise(none), mixing.mixed_documents(none)):
        assert out.columns == odd.columns and out.isEmpty()
