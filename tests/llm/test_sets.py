"""Near duplicates, mixing, packing and code search against brute force."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import code_search, mixing, packing, simhash
from loglens.llm.components import connected_components

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def grouped(pairs, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_components_are_named_by_their_smallest_node(spark):
    random.seed(3)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(200)] + [(400 + i, 401 + i) for i in range(40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = grouped(links, {n for link in links for n in link})
    assert found == {n: c for n, c in want.items() if any(n in link and link[0] != link[1] for link in links)}


@pytest.mark.parametrize("shared", [3, 5])
def test_links_connect_all_near_fingerprints(spark, shared):
    random.seed(4)
    bits = [random.getrandbits(64) for _ in range(150)]
    bits += [b ^ sum(1 << i for i in random.sample(range(64), random.randrange(1, 7))) for b in bits for _ in range(4)]
    bits = sorted({b - (1 << 64) if b >> 63 else b for b in bits} | {0, 1, 3, 7, 15, 31, -1})
    near = [(a, b) for i, a in enumerate(bits) for b in bits[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    prints = spark.createDataFrame([(b,) for b in bits], "bits long")
    links = [tuple(r) for r in simhash.fingerprint_links(prints, shared=shared).collect()]
    assert {tuple(sorted(x)) for x in links} <= {tuple(sorted(x)) for x in near}
    assert grouped(links, bits) == grouped(near, bits)


def test_cells_span_more_bands_as_fingerprints_grow():
    spans = [simhash.shared_bands(10 ** n) for n in range(13)]
    assert spans == sorted(spans) and spans[5] == 3 and spans[9] > 3 and simhash.shared_bands(10 ** 9, 12) <= 20


def test_fingerprint_bits_follow_the_majority_of_shingles():
    random.seed(5)
    for n_words in (1, 3, 4, 5, 40):
        tokens = [random.choice(["A", "b", "\u00c9x", "word,"]) for _ in range(n_words)]
        shingles = [" ".join(tokens[i:i + 4]).translate({65: 97}) for i in range(max(1, n_words - 3))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum((2 * sum(h >> i & 1 for h in hashes) > len(hashes)) << i for i in range(64))
        assert simhash.fingerprint_of("\t".join(tokens) + "\n", 4) & (1 << 64) - 1 == bits


def test_fingerprints_and_groups_of_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(1, "A b\tC"), (2, "a B c"), (3, None), (4, " \n"), (5, long), (5, long), (9, long + " end"), (None, "only x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bits", F.lit(7))
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [
        (0, 0), (1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (5, 5), (9, 5)]
    one_shingle = spark.createDataFrame([("a b c",)], "t string").select(F.xxhash64("t")).first()[0]
    assert next(r.bits for r in found if r.doc_id == 1) == one_shingle
    kept = simhash.keep_first(docs)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5] and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_sources_meet_their_targets(spark):
    random.seed(6)
    rows = [(i, "w " * random.randrange(1, 60), "abc"[i % 3]) for i in range(3000)]
    rows += [(9000 + i, "x y", "tiny") for i in range(3)] + [(9100, None, None), (9101, "p q r", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    mixed = mixing.mix(docs).collect()
    assert [(r.doc_id, r.taken) for r in sorted(mixed)] == [(r.doc_id, r.taken) for r in sorted(mixing.mix(docs).collect())]
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert r.taken <= 3 * r.size and r.size == len((r.text or "").split())
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    assert target["tiny"] == 3 * size["tiny"] and target[None] == 3 * size[None]
    assert all(abs(taken[s] - target[s]) <= 60 for s in size)
    assert abs(target["a"] / target["b"] - 2.5) < 1e-9 and abs(target["b"] / target["c"] - 2) < 1e-9
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in mixed)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_packed_sequences_hold_every_token_once(spark, small):
    odd = [(-1, None), (-2, "é" * 5000), (-3, "<|endoftext|> x"), (-3, "<|endoftext|> x"), (None, " ")]
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").unionAll(
        spark.createDataFrame(odd, "doc_id long, text string"))
    packed = packing.pack(packing.pieces(docs, VOCABULARY)).cache()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = sorted(zlib.crc32(np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4").tobytes())
                  for r in docs.collect())
    pieces = defaultdict(list)
    for r in packed.filter("doc_id IS NULL OR doc_id <> -3").collect():
        assert r.length == len(r.ids) <= 2048 and (r.piece == 0 or r.length == 2048)
        pieces[r.doc_id].append((r.piece, r.ids))
    got = [zlib.crc32(np.array(sum((ids for _, ids in sorted(p)), []), "<u4").tobytes()) for p in pieces.values()]
    assert set(got) <= set(want) and len(got) == len(want) - 2
    joined = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    rows = packed.collect()
    assert all(joined[r.sequence_id][r.offset:r.offset + r.length] == r.ids for r in rows)
    total = sum(r.length for r in rows)
    assert sum(map(len, joined.values())) == total and len(joined) <= 1.05 * total / 2048 + 1


def test_added_tokens_keep_their_ids(spark):
    text = "one <|endoftext|> two<|endoftext|><|endoftext|>\n<|endoftext"
    cut = packing.pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), VOCABULARY).first()
    assert cut.ids == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids + [0]
    assert cut.ids[:4] == [505, 220, 50256, 734]


@pytest.mark.parametrize("blank", [" ", "\n", " \n\t"])
def test_long_runs_of_white_space(blank):
    with open(VOCABULARY, "rb") as file:
        encode = packing.text_encoder(file.read())
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for size in (1, 2, 1000, 2_000_000 // len(blank)):
        run = blank * size
        for text in (f"a{run}b", f"{run}b c", f"a{run}", f"a {run} 'll", f"{run}<|endoftext|>{run}x"):
            if size > 1000 and not text.endswith("b"):
                continue
            assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_of_any_length_are_cut_alike(spark):
    texts = ["w" + " x" * 500_000, "", None, "a" + " " * 1_100_000 + "b", "short"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("piece", F.lit("own"))
    rows = packing.pieces(docs, VOCABULARY, with_ids=False).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted(r for r in rows if r.doc_id == i)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length]) for r in own]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 2048 for r in own[1:])


def test_no_documents_give_no_pieces(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.pieces(none, VOCABULARY)).isEmpty()


def test_plan_fills_sequences_without_overlap():
    random.seed(7)
    counts = {size: random.randrange(1, 400) for size in random.sample(range(1, 129), 60)}
    filled, given = defaultdict(list), defaultdict(int)
    runs = sorted(packing.plan_slots(counts, 128))
    for i, (size, rank, each, first, offset) in enumerate(runs):
        last = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == size else counts[size]
        for n in range(last - rank):
            filled[first + n // each].append((offset + n % each * size, size))
            given[size] += 1
    assert given == counts
    for slots in filled.values():
        end = 0
        for offset, size in sorted(slots):
            assert offset == end
            end += size
        assert end <= 128
    room = Counter()  # best-fit decreasing, one item at a time
    for size in sorted(counts, reverse=True):
        for _ in range(counts[size]):
            space = min((s for s, n in room.items() if n and s >= size), default=128)
            room[space] -= room[space] > 0
            room[space - size] += 1
    assert len(filled) == room.total()


def test_nearest_codes_are_exact(spark):
    random.seed(8)
    codes = [random.getrandbits(64) - (1 << 63) for _ in range(400)]
    codes += [c ^ random.getrandbits(10) for c in codes[:100]] + [codes[0]] * 40
    rows = list(enumerate(codes))
    df = spark.createDataFrame([*rows, (None, 5), (999, None)], "id long, code long")
    got = defaultdict(list)
    for r in sorted(code_search.nearest_codes(df, df.filter("id % 20 = 0 OR id IS NULL")).collect()):
        got[r.query_id].append((r.distance, r.neighbour_id))
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert got == {i: sorted((apart(c, x), j) for j, x in rows if j != i)[:10] for i, c in rows if i % 20 == 0}


def test_nearest_codes_of_odd_tables(spark):
    random.seed(9)
    # Ids with several codes, more asking rows than codes, one code in half of the rows, and a clashing column.
    rows = [(i % 70, random.choice([7, random.getrandbits(64) - (1 << 63)]), "x") for i in range(90)]
    df = spark.createDataFrame(rows, "id long, code long, best string")
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    for k, kept in ((3, rows), (200, rows[:12])):
        expected = []
        for asking in {i for i, _, _ in rows}:
            near = {}
            for _, code, _ in (r for r in rows if r[0] == asking):
                for j, other, _ in kept:
                    if j != asking:
                        near[j] = min(near.get(j, 64), apart(code, other))
            ranked = sorted((d, j) for j, d in near.items())[:k]
            expected += [(asking, rank, j, d) for rank, (d, j) in enumerate(ranked, 1)]
        among = spark.createDataFrame(kept, df.schema)
        assert sorted(tuple(r) for r in code_search.nearest_codes(among, df, k).collect()) == sorted(expected)
    none = df.limit(0)
    assert code_search.nearest_codes(none, df).isEmpty() and code_search.nearest_codes(df, none).isEmpty()


def test_codes_of_long_vectors_use_every_element(spark):
    random.seed(12)
    base = [random.gauss(0, 1) for _ in range(256)]
    near, far = [x + random.gauss(0, 0.1) for x in base], base[:64] + [-x for x in base[64:]]
    rows = [(0, base), (1, near), (2, far), (3, base[:64]), (4, None)]
    code = {r.i: r.c for r in spark.createDataFrame(rows, "i int, v array<double>").select(
        "i", code_search.sign_code("v").alias("c")).collect()}
    apart = lambda a, b: ((code[a] ^ code[b]) & (1 << 64) - 1).bit_count()
    assert apart(0, 1) < 10 and apart(0, 2) > 25 and code[4] is None
    assert code[3] & (1 << 64) - 1 == sum((x > 0) << i for i, x in enumerate(base[:64]))


def test_only_a_small_index_of_codes_is_broadcast(spark):
    """Spark's driver would have to hold the whole index."""
    def join_of(n):
        listed = spark.range(n).select(F.col("id").alias("code"), F.array("id").alias("ids"))
        return code_search._index(listed, code_search._segments(n))._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" in join_of(1_000)
    assert "strategy=shuffle_hash" in join_of(100_000)
