"""The corpus operators against brute force, exact round trips and held-out labels.

All texts, vectors and URLs here are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import (
    components, near_duplicates, near_vectors, packing, quality_rules, repeated_passages, repeated_windows, texts, token_records,
    toxicity, trie_bpe, url_filter,
)

DOCS = "doc_id long, text string, lang string, places string, part long"
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed, n):
    r = random.Random(seed)
    return [f"{r.choice('bdfgklmnprst')}{r.choice('aeiou')}{r.choice('lnrst')}{r.randrange(90)}" for _ in range(n)]


PASSAGE = prose(0, 70)
TEXTS = {
    1: " ".join(prose(1, 80) + PASSAGE + prose(2, 40)),
    2: " ".join(prose(3, 30) + PASSAGE + prose(4, 90)),
    3: " ".join(prose(1, 80) + PASSAGE + prose(2, 40)),  # a copy of 1
    4: " ".join(prose(1, 80) + PASSAGE + prose(2, 38)) + " changed end",  # nearly 1
    5: None,
    6: "",
    7: "four words stand here",
    8: "four  words\tstand here",
    9: " ".join(prose(9, 9000)),  # very long
    10: "x <|endoftext|> naïve  ΑΣ 漢字 it's\n\n 12½ \x1f end ",
    11: " ".join(["again and again"] * 40),
}


@pytest.fixture(scope="module")
def docs(spark):
    # Columns that clash with names the operators use themselves.
    return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in TEXTS.items()], DOCS).repartition(3)


def words_of(text):
    return (text or "").encode().split()


def repeated(size, texts=TEXTS):
    """Per document the positions that an earlier window of `size` words covers."""
    seen, found = set(), {}
    for i in sorted(texts):
        words, found[i] = words_of(texts[i]), set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            if window in seen:
                found[i].update(range(k, k + size))
            seen.add(window)
    return found


def test_repeated_windows_match_brute_force(docs):
    gone = repeated(20)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_windows.remove_repeated_windows(docs).collect()}
    for i, text in TEXTS.items():
        words = words_of(text)
        assert got[i] == (len(words), len(gone[i]), b" ".join(w for k, w in enumerate(words) if k not in gone[i]).decode())


@pytest.mark.parametrize("bits", [32, 0])  # without bits all blocks of a bucket look alike
def test_repeats_at_any_offset_go_even_if_hashes_collide(spark, bits):
    r = random.Random(5)
    shared = [prose(f"shared {i}", r.randrange(12, 45)) for i in range(12)]
    found = {}
    for i in range(150):
        parts = [r.choice(shared)[r.randrange(4) :] if r.random() < 0.5 else prose(f"{i} {k}", r.randrange(25)) for k in range(6)]
        found[i] = " ".join(sum(parts, []))
    gone = repeated(20, found)
    assert 1000 < sum(map(len, gone.values()))
    rows = spark.createDataFrame([*found.items(), (7, found[7]), (None, found[8])], "doc_id long, text string").repartition(9)
    got = repeated_windows.remove_repeated_windows(rows, bits).collect()
    assert sorted(x.doc_id for x in got) == sorted([*found, 7])
    for x in got:
        assert x.kept == " ".join(w for k, w in enumerate(found[x.doc_id].split()) if k not in gone[x.doc_id])


def test_repeated_passages_cover_what_brute_force_finds(docs):
    covered = {i: set() for i in TEXTS}
    for r in repeated_passages.repeated_passages(docs).collect():
        covered[r.doc_id].update(range(r.start, r.start + r.length))
    assert covered == repeated(50)


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_repeated_passages_behind_many_that_begin_alike(spark, coalesced):
    # 20 documents share 45 words; the first and the last also share the 7 after them. Twelve such groups.
    texts = {}
    for group in range(12):
        for i in range(20):
            after = prose(f"{group} after", 7) if i in (0, 19) else []
            texts[100 * group + i] = " ".join(prose(f"{group} {i}", 30) + prose(group, 45) + after + prose(f"{group} {i} end", 30))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)  # else documents of a group meet in one task
    try:
        rows = repeated_passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.doc_id, r.start, r.length, r.earlier_doc_id, r.earlier_start) for r in rows) == [
        (100 * group + 19, 30, 52, 100 * group, 30) for group in range(12)
    ]


def test_repeated_passages_of_suffixes_cut_apart():
    # Whatever is held in memory, matches and the first copies of each part together give every repeat once.
    text = prose("common", 30)
    rows = [(" ".join(text[:26]).encode(), b"", " ".join(text[26:] + prose(i % 7, 20)).encode(), i, 0) for i in range(40)]
    batch = repeated_passages._rows(rows)
    for held in (0, 3, 1000):
        out = [r for b in repeated_passages._matches(50, held)(iter([batch[:15], batch[15:]])) for r in b.to_pylist()]
        first, again = {}, {r["doc_id"] for r in out if r["window"] is None}
        for r in out:
            if r["window"] is not None and first.setdefault(r["window"], r["doc_id"]) != r["doc_id"]:
                again.add(r["doc_id"])
        assert again == set(range(7, 40))


def test_cut_repeats_keeps_columns_and_first_copies(docs):
    cut = repeated_passages.cut_repeats(docs)
    assert cut.columns == docs.columns
    got = {r.doc_id: r.text for r in cut.collect()}
    assert got[1] == TEXTS[1] and got[5] is None and got[10] == TEXTS[10] and got[3] == ""
    assert got[2].split() == prose(3, 30) + prose(4, 90)


def test_rows_that_repeat_keep_their_text(spark):
    one, other, shared = " ".join(prose("row", 100)), " ".join(prose("other", 90)), " ".join(prose("shared", 60))
    rows = [(1, one, "a"), (1, one, "b"), (2, shared, "c"), (3, f"{other} {shared}", "d"), (3, f"{other} {shared}", "e")]
    rows += [(4, shared, "f"), (4, other, "g"), (None, shared, "h")]  # two texts under one id, and a text without one
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts string").repartition(4)
    passages = repeated_passages.repeated_passages(docs.where("doc_id < 4")).collect()
    assert [tuple(r) for r in passages] == [(3, 90, 60, 2, 0)]
    got = {r.cuts: r.text.strip() for r in repeated_passages.cut_repeats(docs).collect()}
    assert got == {r[2]: r[1] for r in rows} | {"d": other, "e": other}


def test_near_duplicates(docs):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    groups = {3: 1, 4: 1, 8: 7}
    assert got == {i: (groups.get(i, i), i not in groups) for i in TEXTS}


def test_signatures_estimate_weighted_jaccard():
    r = np.random.default_rng(1)
    counts, agree = r.integers(1, 9, 260), []
    for k in range(40):
        h = texts.mixed(np.arange(260, dtype=np.uint64) + np.uint64(1000 * k))
        a, b = near_duplicates.signatures([(h[:200], counts[:200]), (h[60:], counts[60:])])
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - counts[60:200].sum() / counts.sum()) < 0.03


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 20)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    got = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 10 for i in range(10, 21)} | {i: 100 for i in range(100, 140)}


def test_near_vectors_match_brute_force(spark):
    r = np.random.default_rng(3)
    base = r.standard_normal((30, 16))
    x = np.concatenate([base, base[:20] + 0.05 * r.standard_normal((20, 16)), base[:5], np.repeat(base[:1], 30, 0)])
    rows = [(i, v.tolist(), i % 2 if i < 50 else 0, "x") for i, v in enumerate(x)]
    odd = [(900, None, 1, "x"), (901, [0.0] * 16, 1, "x"), (902, [None] * 16, 1, "x"), (903, [float("nan")] * 16, 0, "x"), (904, x[0].tolist(), None, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, first string")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    links = ((unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])).sum(1) - 1
    got = {r.vec_id: r for r in near_vectors.near_vectors(df).collect()}
    assert {i: r.n_links for i, r in got.items()} == dict(enumerate(links.tolist())) | {o[0]: 0 for o in odd}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    component = np.arange(len(x))
    for _ in x:
        component = np.where(linked, component[None, :], len(x)).min(1)
    assert {i: got[i].component_id for i in range(len(x))} == dict(enumerate(component.tolist()))


def test_a_repeated_vector_row_is_one_vector(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [0.0, 1.0], 1), (3, [0.0, 1.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = sorted(map(tuple, near_vectors.near_vectors(df).collect()))
    assert got == [(1, 1, 1, True)] * 2 + [(2, 1, 1, False)] + [(3, 0, 3, True)] * 2


def test_estimates_are_unbiased_and_within_their_bounds():
    r = np.random.default_rng(7)
    x = r.standard_normal((500, 64))
    x[250:] = x[:250] + r.uniform(0, 1, (250, 1)) * r.standard_normal((250, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    guess, bound = near_vectors.estimates(*near_vectors.encoded(x))
    other = ~np.eye(500, dtype=bool)
    error = (guess - x @ x.T)[other]
    assert abs(error.mean()) < 0.002 and (np.abs(guess - x @ x.T) <= bound)[other].all()


def test_cells_grow_with_the_data():
    shapes = [near_vectors.cell_shape(n, 0.98) for n in (10, 10**4, 10**9)]
    assert [b for b, _ in shapes] == [8, 14, 30] and all(c < 60 for _, c in shapes)


def test_trie_encodes_as_the_library_does(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BYTE_BPE)
    for r in trie_bpe.encode_and_decode(docs, BYTE_BPE).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def library_ids():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORD_BPE)
    return {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in TEXTS.items()}


def test_packed_pieces_hold_every_token_once(docs):
    rows = packing.pack(docs, WORD_BPE).collect()
    for i, ids in library_ids().items():
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == ids
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096


def test_best_fit_takes_the_fullest_window_with_room():
    windows, offsets, n = packing.best_fit_decreasing(np.array([3, 6, 5, 4, 2, 10]), 10)
    assert n == 3 and sorted(zip(windows.tolist(), offsets.tolist())) == [(0, 0), (1, 0), (1, 6), (2, 0), (2, 5), (2, 8)]


def test_token_records_round_trip(spark, docs, scratch_dir):
    token_records.write_records(docs, f"file://{scratch_dir}/records", WORD_BPE)
    before = 0
    rows = sorted(token_records.read_records(spark, f"file://{scratch_dir}/records").collect())
    for (i, ids), r in zip(sorted(library_ids().items()), rows, strict=True):
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (i, before, len(ids), ids)
        before += len(ids)


def test_records_of_no_documents_and_of_repeated_rows(spark, scratch_dir):
    for name, rows in {"none": [], "repeated": [(1, "a b"), (1, "a b"), (2, None)]}.items():
        folder = f"file://{scratch_dir}/{name}"
        token_records.write_records(spark.createDataFrame(rows, "doc_id long, text string"), folder, WORD_BPE)
        assert sorted(r.doc_id for r in token_records.read_records(spark, folder).collect()) == [r[0] for r in rows]
    assert token_records.store_uri("s3a://bucket/a") == "s3://bucket/a" and token_records.store_uri("/a/b") == "/a/b"


def test_a_damaged_record_is_noticed():
    record = token_records.frame(np.array([1, 70_000], np.uint32))
    assert token_records.unframe(record).tolist() == [1, 70_000]
    for at in (0, 9, 15, len(record) - 1):  # a byte changed on purpose
        with pytest.raises(token_records.DamagedRecord):
            token_records.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])


def test_quality_measures_and_policies(docs):
    rows = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    assert rows[1].kept and not rows[5].kept and rows[5].failed == 1
    assert (rows[11].n_repeat_words, rows[11].base_failed, rows[7].word_chars) == (120, True, 18)
    assert quality_rules.measure("a # b\na # b\n\n%é\n".encode())[:4] == (7, 8, 3, 1)
    table = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(quality_rules.ledger(docs), quality_rules.BASE).collect()}
    failed = [r.failed & 3 for r in rows.values()]
    assert table["too_short"] == (sum(f & 1 for f in failed), failed.count(1))
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(5)
    bad = ["vurk", "zolth", "grimp"]  # invented insults
    rows = [(i, " ".join(prose(1000 + i, 60) + ([r.choice(bad), r.choice(bad)] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame([x[:2] for x in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(x[0], x[2]) for x in rows], "doc_id long, toxic int")
    scores = toxicity.held_out_scores(docs, labels)
    joined = scores.join(labels, "doc_id").where("held_out")
    assert joined.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.97
    assert scores.where("doc_id >= 5000 and score between 0 and 1 and predicted = 0").count() == 2


def test_url_rules_and_trees(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    odd = {
        "http://a.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://b.net#top": ("b.net", "", None, None),
        "x.net/en": ("", "", None, None),
        None: ("", "", None, None),
    }
    urls = list(odd) + [f"http://s{i}.net/{i}" for i in range(40)] + [f"http://www{i}.org/fr/page-{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, suffix string")
    got = {r.page_id: r for r in url_filter.judge(pages, rules, trees=2).collect()}
    assert len(got) == len(urls) and {r.verdict for r in got.values()} == {"allow", "block"}
    for i, (host, path, rule, verdict) in enumerate(odd.values()):
        assert tuple(got[i])[1:4] == (host, path, rule) and verdict in (None, got[i].verdict)


def test_copies_of_a_url_do_not_fill_the_sample(spark):
    urls = [f"http://s{i}.net/{i}" for i in range(10)] + [f"http://www{i}.org/fr/page-{i}" for i in range(10)]
    lowest = spark.createDataFrame([(u,) for u in urls], "url string").orderBy(F.xxhash64("url")).first().url
    rows = enumerate(["http://s3.com/3", "http://www3.com/fr/page-3", *urls, *[lowest] * 30])
    pages = spark.createDataFrame(list(rows), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge(pages, {"net/": "block", "org/fr/": "allow"}, max_labelled=20, trees=2).collect()}
    assert len(got) == 52 and (got[0], got[1]) == ("block", "allow")


@pytest.mark.parametrize("operator", [
    quality_rules.judged, quality_rules.keep_good, near_duplicates.near_duplicates, near_duplicates.keep_one_of_each,
    repeated_passages.repeated_passages, repeated_passages.cut_repeats, repeated_windows.remove_repeated_windows,
    lambda d: packing.pack(d, WORD_BPE), lambda d: trie_bpe.digests(d, BYTE_BPE),
    lambda d: url_filter.judge(d.selectExpr("doc_id page_id", "text url"), {"net/": "block"}),
    lambda d: near_vectors.near_vectors(d.selectExpr("doc_id vec_id", "array(1.0D) embedding", "1 label")),
    lambda d: toxicity.held_out_scores(d, d.selectExpr("doc_id", "1 toxic")),
])
def test_no_rows_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_digest_columns(docs):
    row = trie_bpe.digests(docs, BYTE_BPE).where("doc_id = 6").first()
    assert row.ids == row.decoded == hashlib.sha256(b"").hexdigest()


def test_window_lists_round_trip():
    docs, places = np.array([-4, -4, 0, 0, 7, 7, 1 << 40]), np.array([9, 3, 5, 5, 0, 1 << 33, 2])
    for n in range(len(docs) + 1):
        got = repeated_windows.listed_windows(repeated_windows.window_list(docs[:n], places[:n]))
        assert [a.tolist() for a in got] == [docs[:n].tolist(), places[:n].tolist()]


def test_near_duplicate_links_match_brute_force(spark):
    # Groups of texts that drift apart word by word, with repeated words, so that similarities lie around the threshold.
    r, rows = random.Random(8), {}
    for group in range(60):
        words = prose(f"group {group}", r.choice([40, 90, 300]))
        words += words[:10]
        for i in range(5):
            rows[10 * group + i] = " ".join(words)
            for _ in range(r.choice([1, 1, 2, 4])):
                words[r.randrange(len(words))] = prose(f"{group} {i}", 1)[0]
    rows[900] = rows[3]
    found = spark.createDataFrame([*rows.items(), (3, rows[3])], "doc_id long, text string").repartition(5)
    got = {x.doc_id: x.component_id for x in near_duplicates.near_duplicates(found).collect()}

    def shingles(text):
        words = text.split()
        out = {}
        for k in range(len(words) - 4):
            out[tuple(words[k : k + 5])] = out.get(tuple(words[k : k + 5]), 0) + 1
        return out

    bags, part = {i: shingles(t) for i, t in rows.items()}, {i: i for i in rows}
    for a in rows:
        for b in rows:
            if a < b and (a // 10 == b // 10 or b == 900):
                common = sum(min(n, bags[b].get(s, 0)) for s, n in bags[a].items())
                if common >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - common):
                    low, high = sorted((part[a], part[b]))
                    part = {i: low if p == high else p for i, p in part.items()}
    linked = {i for i, p in part.items() if i != p}
    assert all(got[i] == i or part[got[i]] == part[i] for i in rows)  # no false link
    assert sum(got[i] != i for i in linked) >= 0.97 * len(linked) > 50
