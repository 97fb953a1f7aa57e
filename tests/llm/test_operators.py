"""Operators for training text against plain versions, on small rows made up for the tests."""

import base64
import hashlib
import os
import re
import tempfile
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ploidy.llm import archives, byte_bpe, decontaminate, jobs, language, neighbours, personal_data, shards, simhash, token_files, toxicity

WORDS = "the of and river stone light morning window garden paper quiet signal harbour copper thread lantern orbit meadow velvet cinder".split()


def text_of(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


# Nulls, empty and repeated rows, white space, other scripts and a very long text.
ODD = [None, "", " ", "  a  b ", "a\n\n b\t c ", "don't  stop\r\n", "日本語 テキスト　x", "é\x00\x1c ü", "x" * 30_000, "same text", "same text", "🙂🙂 <|endoftext|>", text_of(1, 5_000)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, spans string")


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    path = jobs.tokenizer_file(jobs.RANKS)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, ODD), path), path).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = ODD[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(text) and bytes(r.decoded).decode() == text


@pytest.mark.parametrize("bits", [5, 13, 16, 17, 31])
def test_packed_ids_unpack_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1_001).astype("<u4")
    raw = token_files.pack(ids, bits)
    assert len(raw) == -(-1_001 * bits // 8)
    for start, stop in ((0, 1_001), (0, 0), (7, 8), (333, 999)):
        assert token_files.unpack(raw, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_token_files_hold_all_documents_in_order(spark):
    path, tokenizer = tempfile.mkdtemp() + "/ids", jobs.tokenizer_file(jobs.TOKENIZER)
    token_files.write_ids(documents(spark, ODD), path, tokenizer, 2)
    plain, before = Tokenizer.from_file(tokenizer), 0
    every = []
    for r in sorted(token_files.read_documents(spark, path).collect()):
        ids = [*plain.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before, every = before + len(ids), every + ids
    names = sorted(n for n in os.listdir(path) if n.startswith("part-"))
    files = [token_files.IdFile(open(os.path.join(path, n), "rb").read()) for n in names]
    assert np.concatenate([f.read(0, f.ids) for f in files]).tolist() == every
    assert files[-1].read(1, 3).tolist() == files[-1].read(0, files[-1].ids)[1:3].tolist()


def test_simhash_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 60).astype(np.uint64)
    prints = [int(c) for c in centres]
    for c in centres:
        for _ in range(12):
            prints.append(int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False)))
    prints = np.unique(np.array(prints, np.uint64))
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    links = {(r.a, r.b) for r in simhash.linked_fingerprints(frame, 2).collect()}
    at = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    want = simhash._labels(len(prints), a, b)
    got = simhash._labels(len(prints), np.array([at[x] for x, _ in links]), np.array([at[y] for _, y in links]))
    assert (want == got).all()
    home = np.ones(len(prints), bool)
    size, simhash.PAIRS = simhash.PAIRS, 64 * len(prints)
    try:  # the way for crowded anchors finds the same groups
        a, b = simhash.links_at_anchor(prints, home, 2)
    finally:
        simhash.PAIRS = size
    assert (simhash._labels(len(prints), a, b) == want).all()


def test_near_duplicates_keep_one_of_each(spark):
    texts = [*ODD, text_of(1, 5_000) + " end", text_of(2, 400)]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(spark, texts), 3, 2).collect()}
    assert found[10] == 9 and found[0] == found[1] == found[2] == 0 and found[len(ODD)] == 12 and found[len(ODD) + 1] == len(ODD) + 1
    kept = simhash.keep_one_of_each(documents(spark, texts), 3, 2)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))
    assert simhash.near_duplicates(documents(spark, texts).limit(0), 3, 2).count() == 0


def test_unlike_texts_under_one_key_or_none_all_stay(spark):
    texts = [text_of(i, 60) for i in range(20)]
    rows = [(7 if i % 2 else None, t) for i, t in enumerate(texts)] * 2
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2)
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_leaks_are_found_and_near_misses_are_not(spark):
    item = "Copper lantern orbit under a velvet meadow where no signal came. The answer is cinder thread harbour nine."
    benchmark = spark.createDataFrame([(7, item), (8, "Short one. Yes."), (7, item), (9, None), (None, "x")], "item_id long, text string")
    half = item.split(". ")[0]
    texts = [*ODD, f"{text_of(4, 300)} {item.upper()} {text_of(5, 90)}", f"{text_of(4, 300)} {half}", item]
    found = {r.doc_id: [i.item_id for i in r["items"]] for r in decontaminate.contaminated(documents(spark, texts), benchmark).collect()}
    assert {k for k, v in found.items() if 7 in v} == {len(ODD), len(ODD) + 2}
    assert not any(found[i] for i in range(len(ODD)))
    none = decontaminate.contaminated(documents(spark, texts), benchmark.limit(0))
    assert none.where("size(items) > 0").count() == 0


def test_leaks_with_a_changed_word_are_found(spark):
    question, answer = "Copper lantern orbit under a velvet meadow where no signal came.", "The answer is cinder thread harbour nine."
    ends = [answer.replace("nine", "ten"), f"{text_of(6, 9)}. {answer}", ""]
    df = documents(spark, [f"{text_of(4, 300)} {question} {end} {text_of(5, 90)}" for end in ends])
    whole = spark.createDataFrame([(7, f"{question} {answer}")], "item_id long, text string")
    assert {r.doc_id: len(r["items"]) for r in decontaminate.contaminated(df, whole).collect()} == {0: 1, 1: 1, 2: 0}
    parts = spark.createDataFrame([(7, question, answer)], "item_id long, text string, answer string")
    assert {r.doc_id: len(r["items"]) for r in decontaminate.contaminated(df, parts, answer="answer").collect()} == {0: 0, 1: 1, 2: 0}


def test_identifiers_and_terms_that_reveal_them(spark):
    # All addresses and numbers are made up; 4111 1111 1111 1111 is a well-known test number.
    line = "ask a.b@mail.example.org or 192.0.2.7, 999.1.1.1, card 4111 1111 1111 1111 or 4111 1111 1111 1112, call +44 20 7946 0000"
    assert [(k, line[a:b]) for k, a, b in personal_data.identifiers(line)] == [
        ("email", "a.b@mail.example.org"), ("ip", "192.0.2.7"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0000"),
    ]
    known = [f"{text_of(i, 6)} Zorbulon q@mail.example.org {text_of(50 + i, 6)}" for i in range(6)]
    texts = [*ODD, line, *known, "Zorbulon was here", *(text_of(100 + i, 40) for i in range(30))]
    rows = {r.doc_id: r for r in personal_data.find(documents(spark, texts), clean="text").collect()}
    assert rows[len(ODD)].text.startswith("ask <email> or <ip>, 999.1.1.1, card <card> or 4111")
    assert all("orbulon" not in r.text for r in rows.values() if r.text) and rows[0].text is None
    assert all(rows[i].text == t and not rows[i].spans for i, t in enumerate(ODD))


def test_terms_reveal_in_copied_texts_too(spark):
    # The nickname and the address are made up.
    texts = [f"{text_of(i, 6)} Zorbulon q@mail.example.org {text_of(50 + i, 6)}" for i in range(3)]
    texts += [texts[0]] * 200 + [text_of(100 + i, 40) for i in range(30)]
    found = {r.term: r.bits for r in personal_data.revealing_terms(documents(spark, texts)).collect()}
    assert found["zorbulon"] == 0


def test_long_runs_take_no_quadratic_time():
    for run in ("a" * 300_000, "@" * 300_000, "1" * 300_000, "1." * 150_000, "+1" + " " * 300_000):
        personal_data.identifiers(run)


@pytest.mark.parametrize("often, seldom", [("muslims", "jews"), ("frauen", "männer"), ("réfugiés", "autochtones"), ("mujeres", "hombres")])
def test_identity_terms_carry_no_weight(spark, often, seldom):
    # Made-up labelled sentences: insults are toxic, and one group is mentioned mostly in toxic ones.
    rows = [(i, f"{text_of(i, 8)} {often if i % 10 < 8 else seldom} are vermin", 1) for i in range(150)]
    rows += [(150 + i, f"{text_of(900 + i, 8)} {often if i % 10 < 2 else seldom} met", 0) for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = spark.createDataFrame([(t,) for t in (f"{often} met", f"{seldom} met", "they are vermin", None, "")], "text string")
    scores = {}
    for swap in (0.0, 10.0):
        model = toxicity.train(df.select("doc_id", "text"), df.select("doc_id", "toxic"), swap=swap)
        scores[swap] = [r.score for r in toxicity.score_texts(neutral, model).collect()]
    gap = {k: abs(v[0] - v[1]) for k, v in scores.items()}
    assert gap[10.0] < gap[0.0] / 3 and scores[10.0][0] < 0.5 < scores[10.0][2] and scores[10.0][3] == scores[10.0][4]
    assert toxicity.train(df.select("doc_id", "text"), df.select("doc_id", "toxic").limit(0))[1] == {}


def test_model_is_fitted_on_one_text_for_each_key(spark, monkeypatch):
    # Made-up labelled sentences; many of them share a key.
    rows = [(i if i < 100 else 1, f"{text_of(i, 8)} {'vermin' if i % 2 else 'met'}") for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, toxic int")
    sizes, fit = [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda x, *rest: sizes.append(len(x)) or fit(x, *rest))
    toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"), labels, rows=50)
    toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"), labels.where("doc_id < 40"))
    assert sizes[0] == 50 and sizes[1] <= 40


def test_phrases_equal_a_plain_parse():
    samples = {"a": "abracadabra arcade", "b": "banana bandana cabana"}
    parser = language.Parser(samples)

    def plain(sample, text):
        count, at = 0, 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at : end + 1] in sample:
                end += 1
            count, at = count + 1, end
        return count

    texts = ["abra banana", "zzz", "", "cabana arcade" * 3]
    assert parser.phrases(texts).tolist() == [[plain(samples[k], t) for k in "ab"] for t in texts]


def test_languages_of_odd_texts(spark):
    samples = {"en": "the of and with river stone light " * 20, "fr": "le de et avec fleuve pierre lumière " * 20}
    rows = [r.lang_pred for r in language.identify(documents(spark, [None, "", "123 !", "the light of stone", "avec la lumière"]), samples).collect()]
    assert rows == ["und", "und", "und", "en", "fr"]


def test_scripts_are_told_apart_in_full(spark):
    """Made-up samples in four scripts, with more different characters together than any one alphabet has."""
    rng = np.random.default_rng(8)
    letters = {"el": range(0x3B1, 0x3CA), "ru": range(0x430, 0x450), "ja": range(0x3042, 0x3094), "zh": range(0x4E00, 0x4EC8), "zh-rare": range(0x5200, 0x52C8)}
    words = {k: ["".join(map(chr, rng.choice(list(v), 3))) for _ in range(60)] for k, v in letters.items()}
    samples = {k: " ".join(rng.choice(w, 400)) for k, w in words.items()}
    texts = [" ".join(rng.choice(words[k], 20)) for k in words]
    assert [r.lang_pred for r in language.identify(documents(spark, texts), samples).orderBy("doc_id").collect()] == list(words)


def test_small_samples_stand_their_ground(spark):
    """Made-up words: one language has a fiftieth of the other's sample, a third a single letter."""
    rng = np.random.default_rng(9)
    words = {k: ["".join(rng.choice(list(letters), 5)) for _ in range(80)] for k, letters in {"big": "abcdefghijkl", "small": "ghijklmnopqr"}.items()}
    samples = {"big": " ".join(rng.choice(words["big"], 8_000)), "small": " ".join(rng.choice(words["small"], 160)), "tiny": "a"}
    texts = [" ".join(rng.choice(words[k], 30)) for k in ("big", "small") for _ in range(20)]
    found = [r.lang_pred for r in language.identify(documents(spark, texts), samples).orderBy("doc_id").collect()]
    assert found == ["big"] * 20 + ["small"] * 20


def test_samples_reach_past_a_common_header(spark):
    rows = [(i, "notice " * 100 + "fleuve pierre " * 200, "fr") for i in range(20)]
    sample = language.sample_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["fr"]
    assert sample.count("fleuve") > sample.count("notice")


def test_neighbours_reach_nine_in_ten(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1_500, 16)) * rng.uniform(0.5, 2, (1_500, 1))
    x[700:1_000] = x[700]  # a vector with many copies
    odd = [(2_000, None), (2_001, [0.0] * 16), (2_002, [float("nan")] * 16), (2_003, [None] * 16), (2_004, [1.0, 2.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    index = neighbours.build_index(df, shard_vectors=500)
    found = {}
    for r in neighbours.search(index, df.where("vec_id % 50 = 0"), 10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = []
    for q in range(0, 1_500, 50):
        near = x @ x[q]
        near[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -near))[:10]
        own = sorted(found[q])
        assert [r for r, _, _ in own] == list(range(1, 11)) and all(abs(s - near[v]) < 1e-9 for _, v, s in own)
        hits.append(len({v for _, v, _ in own} & set(best.tolist())) / 10)
    assert np.mean(hits) >= 0.9 and set(found) <= set(range(1_500))


@pytest.mark.parametrize("sigma", [0, 0.5, 1])
def test_neighbours_of_any_length_in_one_shard(spark, sigma):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(4_000, 32))
    x *= (np.exp(sigma * rng.normal(size=len(x))) / np.linalg.norm(x, axis=1))[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.search(neighbours.build_index(df), df.where("vec_id % 40 = 0"), 20).collect()
    near = x[::40] @ x.T
    near[np.arange(100), np.arange(0, 4_000, 40)] = -np.inf
    best = np.argsort(-near, axis=1)[:, :20]
    assert len(found) == 2_000 and sum(r.vec_id in best[r.query_id // 40] for r in found) >= 0.95 * 2_000
    assert neighbours.search(neighbours.build_index(df.where("vec_id < 0")), df, 20).count() == 0


def test_short_items_are_no_items_and_dealing_changes_nothing(spark):
    texts = [text_of(i, 400) for i in range(60)] + ["Yes, the answer is yes.", None]
    items = [(i, " ".join(texts[i].split()[100:140])) for i in range(0, 60, 3)] + [(100, "Yes"), (101, "the answer is"), (102, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = [
        {r.doc_id: [i.item_id for i in r["items"]] for r in decontaminate.contaminated(documents(spark, texts), benchmark, items_at_once=n).collect()}
        for n in (4_096, 5)
    ]
    want = {i: [i] if i < 60 and i % 3 == 0 else [] for i in range(62)}
    assert found == [want, want]


def test_neighbouring_words_are_found_at_any_distance():
    far = "!" * 5_000
    text = f"one{far}two three İstanbul{far}a@b.org{far}four{far}five"
    terms = {term for _, term, _ in personal_data.neighbourhoods(text)}
    assert terms == {"one", "two", "three", "i̇stanbul", "four", "five"}
    assert personal_data.lower_words("Ab İstanbul") == ["i̇stanbul"]
    assert personal_data.words_before("abcdefgh" * 50 + " x" * 10, 400) == ["abcdefgh" * 50]


def test_spans_stand_in_order_after_several_passes(spark):
    # made-up nicknames that stand beside one address only
    names = ["zeta", "alpha", "mira", "boro"]
    texts = [f"{' '.join(names)} a.b@mail.example {text_of(i, 12)}" for i in range(5)]
    once, often = ([r.spans for r in personal_data.find(documents(spark, texts), terms_at_once=n).orderBy("doc_id").collect()] for n in (500_000, 1))
    assert once == often and len(once[0]) >= 5


def test_arc_records_become_warc_records(spark):
    def arc(version, fields, bodies):
        head = f"{version} 0 test\nnames\n"
        out = f"filedesc://x 0.0.0.0 20010101000000 text/plain {len(head)}\n{head}\n".encode()
        for i, (key, page) in enumerate(bodies):
            body = f"HTTP/1.0 200 OK\r\nPage: {key}\r\n\r\n".encode() + page
            out += f"http://x/{key} 192.0.2.1 20010203040506 text/html{fields} {len(body)}\n".encode() + body + b"\n"
        return out

    long = "ä\r\n\r\nWARC/1.1".encode() * 200
    pages = {1: long, 2: b"short", 3: b"", 4: long, 5: b"short", 6: long}
    files = [(arc("1", "", [(k, pages[k]) for k in (1, 2, 3)]),), (arc("2", " 200 - - 0 x.arc", [(k, pages[k]) for k in (4, 5, 6)]),), (None,)]
    path = tempfile.mkdtemp() + "/warc"
    archives.write_warc(archives.read_arc(spark.createDataFrame(files, "content binary"), "Page"), path)
    rows = {r.key: r for r in archives.read_warc(spark, path).collect()}
    assert {k: r.refers_to for k, r in rows.items()} == {1: 6, 2: None, 3: None, 4: 6, 5: None, 6: None}
    assert all(r.payload_digest == hashlib.sha1(pages[k]).hexdigest() and r.payload_bytes == len(pages[k]) for k, r in rows.items())
    assert rows[1].date == "2001-02-03T04:05:06Z" and re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", rows[1].record_id)


def plain_capacity(sizes, shards):
    def runs(capacity):
        count, load = 1, 0
        for s in sizes:
            count, load = (count, load + s) if load + s <= capacity else (count + 1, s)
        return count

    return next(c for c in range(max(sizes), sum(sizes) + 1) if runs(c) <= shards)


def test_shards_are_even_and_keep_copies_together(spark):
    from pyspark.sql import functions as F

    sizes = np.random.default_rng(8).integers(1, 60, 50).tolist()
    row = spark.createDataFrame([(sizes, sum(sizes))], "sizes array<long>, total long")
    assert row.select(shards.smallest_capacity(F.col("sizes"), F.col("total"), 7)).first()[0] == plain_capacity(sizes, 7)
    texts = [*ODD, *(text_of(i % 900, 20 + i % 50) for i in range(2_000))]
    rows = shards.assign(documents(spark, texts), 6).toPandas()
    assert len(rows) == len(texts)
    for _, part in rows.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert (rows.assign(text=[texts[i] or "" for i in rows["doc_id"]]).groupby("text")["shard"].nunique() == 1).all()
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 6 and loads.max() < 1.1 * loads.mean()
    assert shards.assign(documents(spark, texts).limit(0), 6).count() == 0


def test_copies_with_a_third_of_all_bytes_leave_no_shard_empty(spark):
    texts = [text_of(i, 40) for i in range(2_000)]
    texts += [text_of(5_000, 40)] * 1_000
    rows = shards.assign(documents(spark, texts), 12).toPandas()
    loads = rows.groupby("shard")["size"].sum().sort_values()
    assert len(loads) == 12 and rows[rows["doc_id"] >= 2_000]["shard"].nunique() == 1
    assert loads.iloc[:-1].max() < 1.1 * loads.iloc[:-1].mean()


def test_pipeline_takes_odd_tables(spark, odd_dir):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, odd_dir)
    assert 0 < rows.count() < spark.read.parquet(f"{odd_dir}/documents.parquet").count()
