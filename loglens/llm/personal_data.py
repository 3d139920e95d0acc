"""Personal data: direct identifiers by pattern, and words that give them away.

An identifier found anywhere in the corpus is a protected entity. How strongly
a word reveals it is estimated from co-occurrence: their pointwise mutual
information as a share of the entity's own information content. A word that
reaches ``disclosure`` of it is removed like the identifier itself, wherever it
stands. To be counted, a word must stand near the entity in ``support``
different passages. Near copies of one passage count once, however many there
are; the word in question has no say in what is a copy.
Most identifiers are too rare for that. So the same is estimated for the group
that an identifier belongs to (its mail domain, network, country code or card
issuer), from all passages with any member. A word that reveals the group points
to its members if it stands near fewer than ``share_with`` of them.
Identifiers are generalised to what many of them share (a mail domain, a
network, a country code), or removed if too few do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.text import (broadcast_if_small, document_frequency, let, letter_words, matches, put_back, set_aside,
                              text_key, whole_text)
from loglens.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
# A match starts where the previous one ended or no earlier character could belong to it, which keeps the
# search linear in texts without white space.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
#: Only whole runs of 13 to 19 digits: shorter and longer ones are never cards.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Identifiers written next to other digits, which the plain patterns take for one long number.
CARD_IN_RUN = r"(?<![0-9])[0-9]{13,19}+(?![0-9])"
PHONE_IN_RUN = r"\+[0-9]{1,3}+\x20?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])"
WINDOW = 60
_BANDS, _HASHES = 8, 8
_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _spans(kind: str, text: Column, pattern: str, is_valid) -> Column:
    found = F.filter(matches(text, pattern), lambda m: is_valid(m["value"]))
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                 m["end"].alias("end"), m["value"].alias("value")))


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_ip(value: Column) -> Column:
    small = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|)"
    return F.regexp(value, F.lit(rf"^{small}(?:\.{small}){{3}}$"))


def identifiers(text: Column) -> Column:
    """Emails, IP addresses, card and phone numbers: array of (kind, start, end, value), by kind, then start."""
    return F.concat(_spans("email", text, EMAIL, lambda v: F.lit(True)), _spans("ip", text, IP, _is_ip),
                    _spans("card", text, CARD, _is_card), _spans("phone", text, PHONE, _is_phone)).cast(_SPANS)


def adjoining_identifiers(text: Column, known: Column) -> Column:
    """Cards and phones inside longer runs of digits and blanks, where ``known`` has none."""
    more = F.concat(_spans("card", text, CARD_IN_RUN, _is_card), _spans("phone", text, PHONE_IN_RUN, _is_phone))
    return F.filter(more, lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))


def revealing_words(docs: DataFrame, found: DataFrame, text: str = "text", disclosure: float = 0.8,
                    support: int = 5, share_with: int = 20) -> DataFrame:
    """(term, kind, share): words of ``docs`` that reveal an identifier, with the most revealed kind.

    ``found`` has a row per document with ``spans`` and ``around``, the passage
    around each span. Without supported pairs there is nothing to count, and no rows.
    """
    texts = found.groupBy("text_key").agg(F.first("spans").alias("spans"), F.first("around").alias("around"),
                                          F.count("*").alias("copies"))
    kind, value = F.col("spans.kind"), F.lower("spans.value")
    group = F.coalesce(_general(kind, value), F.substring(_digits(value), 1, 6))
    near = (texts.select("text_key", "copies", F.inline(F.arrays_zip("spans", "around")))
            .select("text_key", "copies", kind.alias("kind"), value.alias("value"), letter_words(F.col("around")).alias("w"),
                    F.explode(F.array(F.concat_ws(":", kind, value), F.concat_ws(" group:", kind, group))).alias("entity"))
            .checkpoint())
    n_entity = (near.select("entity", "text_key", "copies").distinct()
                .groupBy("entity").agg(F.sum("copies").alias("n_entity")))
    pairs = (near.select("entity", "kind", "text_key", "copies", F.explode("w").alias("term"))
             .groupBy("entity", "kind", "term", "text_key", "copies").agg(F.count("*").alias("n"))
             .groupBy("entity", "kind", "term").agg(F.sum("copies").alias("n_both"), F.sum("n").alias("n"))
             .filter(F.col("n") >= support).drop("n").join(n_entity, "entity").checkpoint())
    if pairs.isEmpty():
        return pairs.select("term", "kind", F.lit(0.0).alias("share"))
    total = F.lit(float(max(2, docs.count())))
    # Information in bits: of the pair beyond chance, and of the entity alone.
    mutual = F.log2(total * F.col("n_both") / (F.col("n_entity") * F.col("n_docs")))
    own = F.log2(total / F.col("n_entity"))
    likely = (pairs.join(document_frequency(docs, pairs, text), "term").withColumn("share", F.try_divide(mutual, own))
              .filter(F.col("share") >= disclosure).select("entity", "term", "kind", "share").checkpoint())
    if likely.isEmpty():
        return likely.select("term", "kind", "share")
    passages = (near.select("entity", "value", "w", F.explode("w").alias("term"))
                .join(broadcast_if_small(likely.select("entity", "term")), ["entity", "term"], "left_semi"))
    members = passages.groupBy("entity", "term").agg(F.count_distinct("value").alias("n"))
    pointing = members.filter((F.col("n") == 1) | (F.col("n") < share_with)).drop("n").checkpoint()
    passages = passages.join(broadcast_if_small(pointing), ["entity", "term"], "left_semi")
    return (likely.join(different_passages(passages).filter(F.col("n_passages") >= support), ["entity", "term"])
            .groupBy("term").agg(F.max_by("kind", "share").alias("kind"), F.max("share").alias("share")))


def different_passages(passages: DataFrame) -> DataFrame:
    """(entity, term, n_passages): in how many passages each pair occurs, near copies counted once.

    ``passages`` has a row per pair and passage, with its words ``w``. Passages
    are compared without the term. Two are copies if all ``_HASHES`` least hashes
    of one of ``_BANDS`` signatures agree, or if other copies connect them: so are
    most that share nine words in ten, and hardly any that share a quarter.
    """
    def signatures(hashes: Column) -> Column:
        least = lambda seed: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, seed)))
        return F.transform(F.sequence(F.lit(0), F.lit(_BANDS - 1)), lambda band: F.xxhash64(
            "entity", "term", band, F.transform(F.sequence(F.lit(0), F.lit(_HASHES - 1)),
                                                lambda i: least(band * _HASHES + i))))

    rest = F.array_sort(F.array_remove("w", F.col("term")))
    each = (passages.select("entity", "term", rest.alias("rest")).distinct()
            .withColumn("node", F.xxhash64("entity", "term", "rest")).checkpoint())
    signed = each.select("node", F.explode(let(F.transform("rest", lambda w: F.xxhash64(w)), signatures)).alias("cell"))
    signed = signed.checkpoint()
    hubs = signed.groupBy("cell").agg(F.min("node").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    links = signed.join(hubs, "cell").select("a", F.col("node").alias("b"))
    return (each.join(connected_components(links), "node", "left").groupBy("entity", "term")
            .agg(F.count_distinct(F.coalesce("component", "node")).alias("n_passages")))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **thresholds) -> DataFrame:
    """(id, text_key, identifiers, spans) for every row of ``docs``.

    ``identifiers`` holds the pattern matches; ``spans`` adds adjoining
    identifiers and revealing words (kind ``term``). Null texts count as empty;
    equal texts share their result, so null or repeated ids do no harm.
    """
    checkpoint_root(docs.sparkSession)
    body = whole_text(text)
    own = docs.select(id_column, text_key(text).alias("text_key"), body.alias("_text"), identifiers(body).alias("identifiers"))
    own = own.withColumn("more", F.when(F.regexp("_text", F.lit("[0-9]{4}")), adjoining_identifiers(
        F.col("_text"), F.col("identifiers"))).otherwise(F.array()).cast(_SPANS))
    spans = F.concat("identifiers", "more")
    around = F.transform(spans, lambda s: F.concat_ws(
        " ", F.substring(F.col("_text"), F.greatest(s["start"] - WINDOW, F.lit(0)).cast("int") + 1,
                         F.least(s["start"], F.lit(WINDOW)).cast("int")),
        F.substring(F.col("_text"), s["end"].cast("int") + 1, F.lit(WINDOW))))
    own = own.select(id_column, "text_key", "identifiers", spans.alias("spans"), around.alias("around")).checkpoint()
    terms = revealing_words(docs, own.filter(F.size("spans") > 0), text, **thresholds).checkpoint()
    if terms.isEmpty():
        return own.drop("around")
    spoken = (docs.select(text_key(text).alias("text_key"), F.explode(letter_words(body)).alias("term"))
              .join(broadcast_if_small(terms), "term").groupBy("text_key").agg(F.collect_set("term").alias("terms")))
    hit = docs.select(text_key(text).alias("text_key"), body.alias("_text")).join(spoken, "text_key")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    placed = (hit.withColumn("_pattern", pattern).select("text_key", F.transform(
        matches(F.col("_text"), F.col("_pattern")),
        lambda m: F.struct(F.lit("term").alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                           m["value"].alias("value"))).cast(_SPANS).alias("terms"))
        .groupBy("text_key").agg(F.first("terms").alias("terms")))
    return own.join(placed, "text_key", "left").select(
        id_column, "text_key", "identifiers",
        F.concat("spans", F.coalesce("terms", F.array().cast(_SPANS))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, by kind (terms last), then start."""
    order = F.array(*(F.lit(k) for k in (*KINDS, "term")))
    placed = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _general(kind: Column, value: Column) -> Column:
    return (F.when(kind == "email", F.concat(F.lit("@"), F.substring_index(value, "@", -1)))
            .when(kind == "ip", F.concat(F.substring_index(value, ".", 2), F.lit(".0.0")))
            .when(kind == "phone", F.regexp_extract(value, r"^\+[0-9]{1,3}", 0)))


def sanitise(docs: DataFrame, text: str = "text", share_with: int = 20, **thresholds) -> DataFrame:
    """All rows and columns of ``docs`` with personal data in the text generalised or removed.

    A general form is shown if at least ``share_with`` different identifiers of
    the corpus have it, so that it carries few bits about any of them; otherwise
    the kind in brackets stands in. Of overlapping spans the first counts, and
    the rest of the others is removed with it.
    """
    docs, names = set_aside(docs, text)
    found = find_personal_data(docs.select(F.lit(0).alias("_id"), text), "_id", text, share_with=share_with, **thresholds)
    each = (found.filter(F.size("spans") > 0).select("text_key", "spans").dropDuplicates(["text_key"])
            .select("text_key", F.inline("spans")).withColumn("general", _general(F.col("kind"), F.col("value"))))
    shared = (each.filter("general IS NOT NULL").groupBy("kind", "general")
              .agg(F.count_distinct("value").alias("n")).filter(F.col("n") >= share_with).drop("n")
              .withColumn("shown", F.col("general")))
    shown = F.coalesce("shown", F.concat(F.lit("["), F.upper("kind"), F.lit("]")))
    per_text = (each.join(shared, ["kind", "general"], "left").groupBy(F.col("text_key").alias("_key"))
                .agg(F.sort_array(F.collect_list(F.struct("start", "end", shown.alias("shown")))).alias("_spans")))
    start = F.struct(F.lit(0).cast("bigint").alias("upto"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(F.col(text), acc["upto"].cast("int") + 1, (s["start"] - acc["upto"]).cast("int"))
        parts = F.when(s["start"] >= acc["upto"], F.concat(acc["parts"], F.array(gap, s["shown"]))).otherwise(acc["parts"])
        return F.struct(F.greatest(acc["upto"], s["end"]).alias("upto"), parts.alias("parts"))

    rest = lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(
        F.col(text), acc["upto"].cast("int") + 1, F.length(text)))
    cleaned = F.when(F.col("_spans").isNull(), F.col(text)).otherwise(F.aggregate("_spans", start, step, rest))
    return (docs.join(per_text, text_key(text) == F.col("_key"), "left").withColumn(text, cleaned)
            .select(*put_back(names)))
