"""The corpus operators against brute force on small texts made up for the test."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from threadlens.llm import bpe, neighbours, ngram_join, packing, pages, pii, quality, substrings, suffixes, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BPE_FILE = os.path.join(TOKENIZERS, "word_bpe_49k.json")
PIECE_FILE = os.path.join(TOKENIZERS, "piece_bpe_32k.model")


def _texts() -> dict[int, str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdehinorstéß") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = prose(60), prose(120).split(" ")
    texts = [None, "", " \n\t", "one", "Two words", "a\x1cb\x85c\xa0d", prose(30), prose(5000), shared,
             f"{prose(20)} {shared}\n{prose(40)}", f"{prose(45)} {shared}", "same line\nsame line\nother " + prose(20),
             "la " * 90, "<|endoftext|> İΣ Σ' don't 中文 ▁▁ x"]
    for at in (3, 50, 110):
        near = list(base)
        near[at] = "changed"
        texts.append(" ".join(near))
    texts += [" ".join(base), " ".join(base).upper(), texts[6], texts[6]]
    return dict(enumerate(texts))


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns clash with names that operators add.
    return spark.createDataFrame([(i, t, "en", "x") for i, t in TEXTS.items()],
                                 "doc_id long, text string, lang string, kept string").repartition(3).select(
                                     "doc_id", "text", "lang", "kept")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _words(text):
    return (text or "").encode().split()


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts(docs, empty):
    found = _by_id(quality.quality_rules(docs))
    for i, t in TEXTS.items():
        words, text = re.findall(r"[^\x20\x09-\x0D]+", t or ""), t or ""
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {k + d for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for d in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)), i
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
    assert quality.quality_rules(empty).isEmpty()


def test_rules_reject_markup_and_keep_prose(spark):
    prose = "The harbour was quiet in the morning and the boats lay still on the water. " * 2 + "It is said that they came for a rest."
    rows = [(1, prose), (2, " ".join(w + "###" for w in prose.split())), (3, "BUY NOW!!! " * 2 + "!!! ".join(prose.upper().split()))]
    kept = {r["doc_id"]: r["kept"] and not r["base_failed"] for r in quality.quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string"), lang=None,
        rules=quality.RULES).withColumn("base_failed", quality.F.lit(False)).withColumn("kept", quality.verdict()).collect()}
    assert kept == {1: True, 2: False, 3: False}


def test_token_counts_are_the_library_s(docs, empty):
    model = SentencePieceProcessor(model_file=PIECE_FILE)
    found = _by_id(token_counts.count_tokens(docs, PIECE_FILE))
    assert {i: (r.n_bytes, r.n_tokens) for i, r in found.items()} == {
        i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in TEXTS.items()}
    assert token_counts.count_tokens(empty, PIECE_FILE).isEmpty()


def test_encoding_and_decoding_are_the_library_s(docs, empty):
    library = Tokenizer.from_file(BPE_FILE)
    found = _by_id(bpe.decode(bpe.encode(docs, BPE_FILE), BPE_FILE))
    for i, t in TEXTS.items():
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.digest(empty, BPE_FILE).isEmpty()


def test_every_entry_of_the_vocabulary_encodes_as_merging_does():
    library = Tokenizer.from_file(BPE_FILE)
    codec = bpe.Codec(open(BPE_FILE).read())
    for token in random.Random(1).sample(sorted(library.get_vocab()), 5000):
        text = token.replace("</w>", "")
        assert codec.encode(text.encode()).tolist() == library.encode(text, add_special_tokens=False).ids, token


def test_packing_tokenises_new_words_in_lines(monkeypatch):
    # Made-up words: plain ones, with punctuation behind, and others.
    texts = [b"pump, Pump hose... it's \xc3\xa9t\xc3\xa9! \xc4\xb0x 20k <|endoftext|> a-b", b"pump hose seal; valve gasket, belt"]
    words = packing._Words(open(BPE_FILE).read())
    sent, encoded = [], words._encoded
    monkeypatch.setattr(words, "_encoded", lambda lines: sent.extend(lines) or encoded(lines))
    plain = words.tokenizer.encode_batch([t.decode() for t in texts[1:]], add_special_tokens=False)
    assert [list(memoryview(ids).cast("I")) for ids in words.encode(texts[1:])] == [p.ids for p in plain]
    assert len(sent) == 2
    whole = words.tokenizer.encode(texts[0].decode(), add_special_tokens=False).ids
    assert [list(memoryview(ids).cast("I")) for ids in words.encode(texts[:1])] == [whole]


def test_packing_fills_sequences_without_gaps(docs, empty):
    library = Tokenizer.from_file(BPE_FILE)
    rows = packing.pack_documents(docs, BPE_FILE).collect()
    lengths = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in TEXTS.items()}
    assert Counter((r.doc_id, r.piece) for r in rows) == Counter(
        (i, k) for i, n in lengths.items() for k in range(math.ceil(n / 2048)))
    at = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= 2048
    assert len(at) <= math.ceil(sum(lengths.values()) / 2048) + 1
    assert packing.pack_documents(empty, BPE_FILE).isEmpty()


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_places_every_item_once(seed):
    rng = np.random.default_rng(seed)
    lengths, counts = np.unique(np.clip(rng.lognormal(6, 1, 3000), 1, 2048).astype(int), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    filled, placed = Counter(), Counter()
    for run in packing.plan_packing(histogram):
        placed[run.length] += run.items
        for i in range(run.items):
            filled[run.sequence + i // run.each] += run.length
    assert placed == histogram and max(filled.values()) <= 2048
    assert len(filled) <= 1.02 * sum(n * c for n, c in histogram.items()) / 2048 + 1


def test_near_duplicate_groups(docs, empty):
    grams = {}
    for i, t in TEXTS.items():
        words = [w.lower() for w in _words(t)]
        grams[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in TEXTS}
    for _ in TEXTS:
        for a in TEXTS:
            for b in TEXTS:
                if grams[a] and 4 * len(grams[a] & grams[b]) >= 3 * len(grams[a] | grams[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = _by_id(ngram_join.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(grams[i]), group[i]) for i in TEXTS}
    assert ngram_join.near_duplicates(empty).isEmpty()


def test_near_copies_that_differ_from_most_of_their_group(spark):
    # Each text drops a word at its front and gets one at its end, so that it is like its neighbours only.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(420)]
    texts = [" ".join(words[k:k + 120]) for k in range(300)] + ["other " + " ".join(words[:40]) + " end"]
    order = rng.sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(order[k], t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs).collect()}
    assert found == dict.fromkeys(order[:300], min(order[:300])) | {order[300]: order[300]}


def _without_repeats(units, size):
    seen = Counter(u[k:k + size] for u in units.values() for k in range(len(u) - size + 1))
    for i, u in units.items():
        gone = {k + d for k in range(len(u) - size + 1) if seen[u[k:k + size]] > 1 for d in range(size)}
        yield i, len(gone), [x for k, x in enumerate(u) if k not in gone]


def test_repeated_word_passages(docs, empty):
    found = _by_id(substrings.remove_repeated_words(docs))
    for i, gone, kept in _without_repeats({i: tuple(_words(t)) for i, t in TEXTS.items()}, 35):
        assert (found[i].n_removed, found[i].kept.encode()) == (gone, b" ".join(kept)), i
    assert found[8].n_removed == 60  # the shared passage itself
    assert substrings.remove_repeated_words(empty).isEmpty()


def test_repeated_bytes(docs, empty):
    found = _by_id(suffixes.remove_repeated_text(docs))
    for i, gone, kept in _without_repeats({i: (t or "").encode() for i, t in TEXTS.items()}, 200):
        assert (found[i].n_removed, bytes(found[i].kept)) == (gone, bytes(kept)), i
    assert suffixes.remove_repeated_text(empty).isEmpty()


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_suffix_order(letters):
    rng = np.random.default_rng(letters)
    for size in (1, 2, 3, 4, 10, 11, 12, 200):
        text = rng.integers(1, letters + 1, size)
        order = sorted(range(size), key=lambda i: text[i:].tolist())
        assert suffixes.suffix_ranks(text)[order].tolist() == list(range(size))


def test_personal_data(spark):
    # Invented addresses and numbers.
    text = ("Write to a.b@mail.example.com, call +1 (555) 010-2345 or see 10.0.0.255, not 10.0.0.256; "
            "4111 1111 1111 1111 is a card and 4111 1111 1111 1112 is none")
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "é " + text)], "doc_id long, text string")
    found = _by_id(pii.find_personal_data(rows))
    named = lambda i, t: [(pii.KINDS[s.kind], t[s.start:s.end]) for s in found[i].base]
    expected = [("email", "a.b@mail.example.com"), ("phone", "+1 (555) 010-2345"), ("ip", "10.0.0.255"),
                ("card", "4111 1111 1111 1111")]
    assert named(1, text) == expected and named(4, "é " + text) == expected
    assert found[2].spans == found[3].spans == []
    hidden = _by_id(pii.redact(pii.find_personal_data(rows)))
    assert hidden[1].text.startswith("Write to [EMAIL], call [PHONE] or see [IP], not")
    assert hidden[2].text is None


def test_personal_data_in_other_forms(spark):
    # Invented addresses, numbers and tokens.
    rng = random.Random(6)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = [f"the boats lay still {'near' * (n % 2)} user{n}.x@mail{n % 7}.example.com and +1 ({digits(3)}) 555-{digits(4)} "
             f"in the harbour, token = \"{digits(9)}ab{digits(3)}\" was set" for n in range(300)]
    hidden = {1000: ("phone", "1 (555) 010-2345"), 1001: ("email", "ann.b [at] mail [dot] example [dot] com"),
              1002: ("email", "bo [at] example dot com"), 1003: ("phone", "44 20 7946 0958")}
    rows = [*enumerate(texts), *((i, f"the boats lay near {m}. Then it rained") for i, (_, m) in hidden.items())]
    found = _by_id(pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    named = {i: [(pii.KINDS[s.kind], t[s.start:s.end]) for s in found[i].spans] for i, t in rows}
    assert {i: named[i] for i in hidden} == {i: [span] for i, span in hidden.items()}
    assert all(found[i].spans == found[i].base for i in range(300))


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32)) * rng.uniform(0.5, 2, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 32), (5040, [float("nan")] + [1.0] * 31), (5060, [None] + [1.0] * 31)]
    df = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = neighbours.nearest(df, df.where("id % 60 = 0")).collect()
    products = vectors @ vectors.T
    hits = 0
    for r in found:
        assert r.vec_id != r.query_id and r.vec_id < 3000 and abs(products[r.query_id, r.vec_id] - r.score) < 1e-9
        others = np.delete(products[r.query_id], r.query_id)
        hits += r.score >= np.sort(others)[-20] - 1e-9
    assert len(found) == 20 * 50 and hits >= 0.9 * len(found)
    assert neighbours.nearest(df.limit(0), df.limit(0)).isEmpty()


def _check_neighbours(spark, vectors, asked):
    """All results are there, and nine in ten are among the 20 best."""
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = neighbours.nearest(df, df.where(f"id % {asked} = 0")).collect()
    k, queries = min(20, len(vectors) - 1), range(0, len(vectors), asked)
    assert Counter(r.query_id for r in found) == {i: k for i in queries}
    best = {i: np.sort(np.delete(vectors @ vectors[i], i))[-k] for i in queries}
    assert sum(r.score >= best[r.query_id] - 1e-9 for r in found) >= 0.9 * len(found)


def test_neighbours_of_a_small_table_are_all_others(spark):
    _check_neighbours(spark, np.random.default_rng(4).normal(size=(10, 32)), 1)


def test_one_long_vector_leaves_the_others_their_neighbours(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 10
    _check_neighbours(spark, vectors, 60)


def test_main_text(spark):
    page = lambda n, body: (n, f"http://news.example.com/{n}", f"""<html><head><title>T</title><style>p{{}}</style></head><body>
        <div id=top>Always the same</div><nav><a href=x>Home</a></nav><div class="cookie-notice">Accept</div>{body}
        <script>var a = "</p>";</script><footer>&copy; us</footer></body></html>""")
    rows = [page(n, f"<article><h1>Title&amp;{n}</h1><p>Some <b>bold</b>\n text {n}<p>More<br>text<div class=comments>Nice!</div></article>")
            for n in range(40)] + [(90, None, None), (91, "", "plain &lt;text&gt;"), (92, "x", "<p>open")]
    found = {r["page_id"]: r["text"] for r in pages.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7] == "Title&7\nSome bold text 7\nMore text"
    assert (found[90], found[91], found[92]) == ("", "plain <text>", "open")


def test_names_of_wrappers_do_not_drop_the_article(spark):
    text = "The harbour was quiet in the morning."
    bodies = [f"<body class='single has-sidebar'><p>{text}</p></body>", f"<div id='content' class='no-sidebar'><p>{text}</p></div>",
              f"<main class='widget-area'><p>{text}</p></main>", f"<article><div class='market-share'>{text}</div></article>",
              f"<form class='widget'><div>Menu</div><article>{text}</article></form><div class='sidebar wide'>Other</div>",
              f"<p>{text}</p><aside><article>Teaser</article></aside>"]
    rows = [(n, f"http://{n}.example.com/", body) for n, body in enumerate(bodies)]
    found = {r["page_id"]: r["text"] for r in pages.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: text if n != 4 else f"Menu\n{text}" for n in range(len(bodies))}


def test_main_text_without_an_article_element(spark):
    # A site where a third of the pages are copies of one; every second page has one more notice before the text.
    story = lambda n: f"Story {n} of the harbour"
    page = lambda n: (f"<body><div>Home News</div>{'<div>We moved</div>' * (n % 2)}<div><p>{story(n)}</p></div>"
                      "<div>All rights reserved</div></body>")
    shown = {n: n if n < 200 else 0 for n in range(300)}
    rows = [(n, f"http://site.example.com/{n}", page(k)) for n, k in shown.items()]
    found = {r["page_id"]: r["text"] for r in pages.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: story(k) for n, k in shown.items()}


def test_digest_of_documents(docs):
    row = _by_id(bpe.digest(docs, BPE_FILE))[1]
    assert (row.n_tokens, row.ids_sha256) == (0, hashlib.sha256(b"").hexdigest())


def test_columns_named_like_inner_ones_stay(spark):
    # Two texts made up for this test share a passage; one row comes twice.
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(1, f"one {passage}", 5, "a", "x"), (2, f"{passage} two", 6, "b", "y"), (3, "alone", 7, "c", "z"), (3, "alone", 7, "c", "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs int, _a string, row string")
    for result, left in ((substrings.remove_repeated_words(table), [b"one", b"two"]), (suffixes.remove_repeated_text(table), None)):
        found = sorted(result.collect(), key=lambda r: r.doc_id)
        assert [(r.doc_id, r.text, r.runs, r._a, r.row) for r in found] == rows
        assert [r.n_removed > 0 for r in found] == [True, True, False, False]
        assert left is None or [r.kept.encode() for r in found[:2]] == left
    page = spark.createDataFrame([("http://a.example/1", "<article><p>Made-up words</p></article>", 1, 2)],
                                 "url string, html string, noise int, host int")
    assert pages.main_text(page).select("text", "noise", "host").first() == ("Made-up words", 1, 2)


def test_long_vectors_at_wide_angles_are_found(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 32)) * rng.lognormal(0, 1.5, (3000, 1))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(df, df.where("id % 60 = 0")).collect()}
    for i in range(0, 3000, 60):
        score = vectors @ vectors[i]
        score[i] = -np.inf
        assert [found[i, n + 1] for n in range(20)] == np.argsort(-score)[:20].tolist()


def test_neighbours_meet_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _check_neighbours(spark, np.random.default_rng(9).normal(size=(1000, 32)), 5)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_personal_data_is_learned_from_all_documents(spark, monkeypatch):
    read, examples = [], pii._examples
    monkeypatch.setattr(pii, "_examples", lambda docs, text: read.append(docs.count()) or examples(docs, text))
    pii.find_personal_data(spark.range(45_000).selectExpr("id AS doc_id", "concat('note ', id) AS text"))
    assert read == [45_000]


def test_the_pipeline_learns_personal_data_from_all_documents(spark, monkeypatch):
    read, examples = [], pii._examples
    monkeypatch.setattr(pii, "_examples", lambda docs, text: read.append(docs.count()) or examples(docs, text))
    docs = spark.range(45_000).selectExpr("id AS doc_id", "concat('note ', id) AS text", "0L AS n_chars")
    assert corpus_pipeline.hide_personal_data(spark, docs, "").columns == docs.columns
    assert read == [45_000]


def test_every_example_trains_the_trees(spark, monkeypatch):
    trained, fit = [], pii.GBTClassifier.fit
    monkeypatch.setattr(pii.GBTClassifier, "fit", lambda trees, rows: trained.append(rows) or fit(trees, rows))
    # Made-up addresses and numbers.
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('write to anna', id, '@example.org or see 5550', 100000 + id) AS text")
    assert pii.train(docs) is not None
    assert trained[0].agg({"n": "sum"}).first()[0] == pii._examples(docs, "text").count()
