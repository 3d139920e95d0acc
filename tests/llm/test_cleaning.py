"""Quality rules, personal data and secrets against plain-Python readings.

All texts, people and credentials here are made up for the tests.
"""

import random
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from loglens.llm import personal_data, quality, secret_scan
from loglens.llm.text import matches, sums_before


@pytest.fixture(scope="module")
def documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")


def texts(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    phrases = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if phrases[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_match_a_plain_count(spark, documents):
    odd = ["", None, " \t\n", "a b c d e " * 4, "x\n\nx\n x\nx", "é # ü\u00a0ß"]
    rows = documents.select("doc_id", "text").unionAll(texts(spark, odd))
    for row in quality.with_measures(rows).collect():
        got = tuple(row.measures[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == measured(row.text or "")


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 10), (10, 10), (2, 500)]
    df = spark.createDataFrame(cases, "k long, n long")
    for k, n, tail in df.select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.03)).collect():
        assert tail == pytest.approx(sum(comb(n, i) * 0.03**i * 0.97 ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_cutoffs_spare_good_documents_and_need_evidence(spark):
    clean, noisy = "one two three four five six seven eight nine ten eleven", "a## b## c## d## e## f## g## h## i## j## k##"
    rows = [(i, clean if i % 4 else noisy, "many", int(i % 4 > 0)) for i in range(2000)]
    rows += [(5000 + i, clean if i % 4 else noisy, "few", int(i % 4 > 0)) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    for judge in (quality.judge, quality.verdicts):
        out = judge(df.drop("quality"), df.select("doc_id", "quality")).groupBy("lang", F.col("doc_id") % 4 == 0).agg(
            F.min("kept"), F.max("kept")).collect()
        assert {(r[0], r[1]): (r[2], r[3]) for r in out} == {
            ("many", True): (False, False), ("many", False): (True, True), ("few", True): (True, True), ("few", False): (True, True)}
    assert quality.judge(df.drop("quality").limit(0), df.select("doc_id", "quality")).count() == 0


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
         ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
         ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(d := re.sub(r"\D", "", s)) <= 19 and luhn(d)),
         ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15)]


def identifiers(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, ok in PLAIN for m in re.finditer(p, text) if ok(m.group()))


def test_identifiers_match_plain_patterns(spark, documents):
    random.seed(5)
    odd = ["a@b.c_d@e.f x@y", "1.2.3.4.5 300.1.1.1 001.02.3.255", "é 4111 1111 1111 1111 4 4111-1111-1111-1111", None, "",
           "+49 170 1234567+1 202 555 0100", "a" * 50_000 + "@b.co " + "a@b.c " * 900]
    odd += ["".join(random.choices("a@.+- 14(", k=60)) for _ in range(300)]
    rows = documents.select("doc_id", "text").unionAll(texts(spark, odd))
    for row in rows.select("text", personal_data.listed(personal_data.identifiers(F.coalesce("text", F.lit("")))).alias("got")).collect():
        assert row.got == identifiers(row.text or "")


def test_words_that_reveal_an_identifier_are_found_and_removed(spark):
    random.seed(1)
    vocabulary = [f"w{a}{b}x" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    say = lambda n: " ".join(random.choices(vocabulary, k=n))
    told = [f"{say(20)} Zarkov writes from z@ark.example {say(20)}" for _ in range(20)]
    copied = ["same words Quimby then q@uim.example follow " + str(i) for i in range(50)]
    rows = texts(spark, told + copied + [say(40) for _ in range(300)] + [f"{say(9)} Zarkov {say(5)}", None])
    found = {r.doc_id: {s.value for s in r.spans} for r in personal_data.find_personal_data(rows).collect()}
    assert len(found) == 372 and "Zarkov" in found[0] and found[370] == {"Zarkov"} and found[371] == set()
    assert found[20] == {"q@uim.example"}, "copies of one passage are no evidence"
    shown = personal_data.sanitise(rows).collect()
    assert len(shown) == 372 and not any("Zarkov" in (r.text or "") or "@" in (r.text or "") for r in shown)


def test_copies_neither_hide_nor_replace_independent_passages(spark):
    random.seed(9)
    vocabulary = [f"v{a}{b}x" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    say = lambda n: " ".join(random.choices(vocabulary, k=n))
    one, other = say(16), say(16)
    told = [f"{say(9)} Zarkov writes from z@ark.example {say(9)}" for _ in range(12)]
    told += [f"{random.choice(vocabulary)} {one} Zarkov writes from z@ark.example" for _ in range(150)]
    told += [f"{one} Zarkov writes from z@ark.example"] * 150
    copied = [f"{random.choice(vocabulary)} {other[:40]} Quimby then q@uim.example" for _ in range(60)]
    rows = texts(spark, told + copied + [say(40) for _ in range(500)])
    found = {r.doc_id: {s.value for s in r.spans} for r in personal_data.find_personal_data(rows).collect()}
    assert all("Zarkov" in found[i] for i in range(312))
    assert all(found[i] == {"q@uim.example"} for i in range(312, 372))


def test_words_that_reveal_rare_identifiers_are_found_by_their_group(spark):
    random.seed(10)
    vocabulary = [f"u{a}{b}x" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    say = lambda n: " ".join(random.choices(vocabulary, k=n))
    told = [f"{say(12)} {who} {say(12)}" for i in range(8) for who in (
        f"Arkwerk m{i}@ark.example", f"Netzhaus 10.77.3.{i}", f"Vorwahl +49 30 555010{i}")]
    many = [f"{say(12)} Postfach p{i}@big.example {say(12)}" for i in range(40)]
    rows = texts(spark, told + many + [f"{say(9)} Arkwerk {say(9)}"] + [say(40) for _ in range(300)])
    found = {r.doc_id: {s.value for s in r.spans} for r in personal_data.find_personal_data(rows).collect()}
    assert found[0] == {"m0@ark.example", "Arkwerk"} and found[64] == {"Arkwerk"}
    assert found[1] == {"10.77.3.0", "Netzhaus"} and found[2] == {"+49 30 5550100", "Vorwahl"}
    assert found[24] == {"p0@big.example"}, "a word near very many identifiers points to none"


def test_places_of_many_matches(spark):
    text = "ab " * 700 + "é ab"
    row = spark.createDataFrame([(text,)], "t string").select(
        matches(F.col("t"), "ab").alias("m"), sums_before(F.sequence(F.lit(1).cast("long"), F.lit(600).cast("long"))).alias("s")).first()
    assert [(m.start, m.end) for m in row.m] == [m.span() for m in re.finditer("ab", text)]
    assert row.s == [i * (i + 1) // 2 for i in range(600)]


def test_secrets_are_told_from_numbers_and_masked(spark):
    random.seed(2)
    hexes = lambda n: "".join(random.choices("0123456789abcdef", k=n))
    keys = ["AKIA" + "".join(random.choices("ABCDEFGHIJ0123456789", k=15)) + "7" for _ in range(60)]
    rows = [f"please use {k} for it" for k in keys] + [f"set password={hexes(18)}1 now" for _ in range(60)]
    rows += [f"order {random.randrange(10**15, 10**16)} was sent" for _ in range(120)] + [None, "", "nothing here"]
    docs = texts(spark, rows).withColumn("source", F.lit("s"))
    found = {r.doc_id: r for r in secret_scan.find_secrets(docs).collect()}
    assert len(found) == 243 and all(found[i].n_secrets == (i < 120) for i in range(243))
    place = found[0].secrets[0]
    assert rows[0][place.start:place.end] == keys[0]
    masked = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert masked[0] == "please use [SECRET] for it" and masked[60] == "set password=[SECRET] now"
    assert all(masked[i] == rows[i] for i in range(120, 243))


def test_numbers_stay_where_keys_are_rare_or_missing(spark):
    random.seed(13)
    numbers = [f"order {random.randrange(10**15, 10**16)} was sent" for _ in range(300)]
    docs = texts(spark, numbers).withColumn("source", F.lit("s"))
    assert secret_scan.find_secrets(docs).filter("n_secrets > 0").count() == 0
    rare = texts(spark, [*numbers, "set password=0a1b2c3d4e5f60718 now"]).withColumn("source", F.lit("s"))
    found = secret_scan.with_features(secret_scan.candidates(rare), rare)
    assert secret_scan.train(secret_scan.label_by_format(found), max_rows=20) is not None


def test_assigned_passwords_of_any_form_are_masked(spark):
    random.seed(14)
    secrets = ['password = "Summer2024"', "pwd: 'two words, and more!'", "api_key=abcdefGHIJKLmnopqrst", "secret=a;b.c!",
               '"token": "x\\"y"', "PASSWD=\u00fcber#1."]
    masked = ['password = "[SECRET]"', "pwd: '[SECRET]'", "api_key=[SECRET]", "secret=[SECRET]", '"token": "[SECRET]"',
              "PASSWD=[SECRET]."]
    plain = [f"order {random.randrange(10**15, 10**16)} was sent" for _ in range(60)] + ["password: required here"] * 9
    rows = [f"set {s} now" for s in secrets] * 5 + plain
    docs = texts(spark, rows).withColumn("source", F.lit("s"))
    shown = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert [shown[i] for i in range(len(rows))] == [f"set {m} now" for m in masked] * 5 + plain


def test_words_after_a_candidate_are_evidence(spark):
    rows = ["0a1b2c3d4e5f60718 is the api key", "0a1b2c3d4e5f60719 was sent today"] * 5
    docs = texts(spark, rows).withColumn("source", F.lit("s"))
    found = secret_scan.with_features(secret_scan.candidates(docs), docs).collect()
    assert {(r.value[-1], r.named_after, r.known_words_after) for r in found} == {("8", 1.0, 3.0), ("9", 0.0, 3.0)}


def test_reviewed_findings_overrule_the_format(spark):
    random.seed(9)
    # Made-up keys, and placeholders that are assigned to the same names.
    key = lambda: "".join(random.choices("0123456789abcdef", k=40))
    holder = lambda: "-".join(random.choices(["your", "value", "goes", "here", "please", "change"], k=7)) + str(random.randrange(9))
    rows = [(i, f"set token = '{key() if i % 2 else holder()}' and then go", "src") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    reviewed, others = docs.filter("doc_id < 200"), docs.filter("doc_id >= 200")
    found = secret_scan.with_features(secret_scan.candidates(reviewed), reviewed)
    assert secret_scan.label_by_format(found).filter("label = 0").isEmpty()
    labelled = found.withColumn("label", F.regexp("value", F.lit("^[0-9a-f]{40}$")).cast("double"))
    judged = secret_scan.find_secrets(others, findings=labelled).collect()
    assert all(r.n_candidates == 1 and r.n_secrets == r.doc_id % 2 for r in judged)
