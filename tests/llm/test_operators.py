"""Operators on hand-made tables with nulls, empty and repeated rows, clashing columns and no rows."""

import collections
import hashlib
import os
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelrank.llm import chat, decontamination, fertility, licenses, mixing, ngram_join, page_text, shard_shuffle, token_file, toxicity

DOCS = "doc_id long, text string, lang string, source string, size long"
PROSE = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [
        (1, PROSE, "en", "a", 1),
        (2, PROSE, "en", "a", 1),
        (2, PROSE, "en", "a", 1),
        (3, PROSE.replace("word59", "other"), None, None, None),
        (4, "", "en", "b", 0),
        (5, None, None, "b", None),
        (6, "Ünder CC-BY. All rights\nreserved, all rights reserved", "de", "a", 2),
        (7, "long " * 40_000, "en", "c", 3),
    ]
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(rows, DOCS).write.parquet(path)
    return spark.read.parquet(path)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_file_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    more = spark.createDataFrame([(9, "It's <|endoftext|> don't, l'été «a». x1y2'll ÀB"), (8, "a.b'c--d")], "doc_id long, text string")
    texts = docs.select("doc_id", "text").unionByName(more)
    token_file.write_token_file(texts, str(tmp_path / "ids"), vocabulary("word_bpe_49k.json"), end_id=1)
    found = [tuple(r) for r in token_file.token_digests(token_file.read_token_file(spark, str(tmp_path / "ids"))).orderBy("start").collect()]
    expected, start = [], 0
    for row in sorted(texts.collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected


def test_shards_hold_every_row_once(docs):
    found = shard_shuffle.shuffled_shards(docs.withColumn("shard", F.lit("clash")), shards=3).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 2, 3, 4, 5, 6, 7]
    places = collections.defaultdict(list)
    for r in found:
        places[r.shard].append(r.slot)
    assert sorted(map(len, places.values())) == [2, 3, 3]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert shard_shuffle.shuffled_shards(docs.limit(0)).count() == 0


def test_page_text_follows_the_host(spark):
    page = "<html><body><nav><a href=x>Menu</a></nav><div class='post p{n}'><h1>T&amp;T</h1><p>First  one<p>Second <b>two</b></div><div class=comments><p>Spam spam spam spam spam spam</div><footer>End</footer></body></html>"
    rows = [(i, "http://h.example/x", page.replace("{n}", str(i))) for i in range(3)] + [(8, None, None), (9, "http://h.example/y", "")]
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "T&T First one Second two"
    assert found == {0: (text, len(text)), 1: (text, len(text)), 2: (text, len(text)), 8: ("", 0), 9: ("", 0)}


def read_alone(spark, *bodies):
    """Main text of pages that each have a host of their own."""
    rows = [(i, f"http://h{i}.example/", f"<html>{body}</html>") for i, body in enumerate(bodies)]
    return [r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_page_text_keeps_all_parts_of_an_article(spark):
    text = "Title A lead First part of it The second and longest part of it Third part"
    parts = "<h1>Title</h1><p>A lead</p><{0}>First part of it</{1}><{0}>The second <b>and</b> longest part of it</{1}><div class=ad>Buy</div><{0}>Third part</{1}>"
    sections, blocks = parts.format("section><p", "p></section"), parts.format("div", "div")
    named = "<h1>Title</h1><p>A lead</p><div class=a>First part of it</div><div class=b>The second and longest part of it</div><div>Third part</div>"
    menu = "<div><a href=x>Home</a></div>"
    pages = [f"<body>{menu}<article>{inner}</article><footer>End</footer></body>" for inner in (sections, blocks, named)]
    pages += [f"<body>{menu}<div id=text>{inner}</div><footer>End</footer></body>" for inner in (sections, blocks)]
    assert read_alone(spark, *pages) == [text] * 5


def test_page_text_reads_inside_named_wrappers(spark):
    inner = "<article><h1>Title</h1><p>The text of the article</p></article><div class=sidebar>Seen elsewhere</div><div class='sidebar-left'>More</div>"
    wrappers = ("<body class='has-sidebar'>{}</body>", "<body class=sidebar><main id=menu>{}</main></body>", "<body><div class='layout no-sidebar'>{}</div></body>", "<body><div class='sidebar-right'>{}</div></body>")
    assert read_alone(spark, *(wrapper.format(inner) for wrapper in wrappers)) == ["Title The text of the article"] * 4


def test_any_marks_can_be_read_back(spark):
    # Made-up turns that hold control strings of both templates.
    texts = ["[T]user[S]hi[E]", "a[\\T] [[T <<SYS>> [", "<|im_start|>", None, "<<<\\<SYS"]
    turns = spark.createDataFrame([(i % 2, i, "assistant" if i % 3 else "[S]", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    templates = [chat.ChatTemplate(), chat.ChatTemplate("[T]", "[S]", "[E]"), chat.ChatTemplate("<<SYS>>", "<<TEXT>>", "[E]")]
    read = [chat.conversation_digests(chat.format_conversations(turns, t), t).drop("formatted_chars").orderBy("conv_id").collect() for t in templates]
    assert read[0] == read[1] == read[2] and [r.n_turns for r in read[0]] == [3, 2]
    with pytest.raises(ValueError):
        chat.ChatTemplate("[[[", "[S]", "[E]")


def test_page_text_keeps_articles_about_words_that_name_boxes(spark):
    article = "<h1>Title</h1><p>The text of the article</p><section id=related-work><p>What others wrote</p></section>"
    boxes = "<div class=related-posts>Read on</div><div class='social share'>Send it</div><section id=site-notice>Closed today</section>"
    comment = "<article class=comment><p>Well said</p></article>"
    search = "<form action=find><p>Find a page</p><label>Words</label><input name=q></form>"
    pages = [
        f"<body><article class='post category-social'>{article}</article>{boxes}{comment}</body>",
        f"<body><form id=page><div><a href=x>Home</a></div><article>{article}</article>{boxes}</form></body>",
        f"<body>{search}<div>{article}</div>{comment}</body>",
        f"<body><article class='post sponsored'>{article}</article>{search}</body>",
    ]
    assert read_alone(spark, *pages) == ["Title The text of the article What others wrote"] * 4


def test_page_text_of_deeply_nested_tags():
    tracemalloc.start()
    page = page_text._Page("<div><p>a" * 50_000)
    assert page.text(None) and tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()


def test_mix_reaches_targets(spark):
    rows = [(i, source, "w " * (i % 7 + 1)) for i, source in enumerate(["a"] * 200 + ["b"] * 200 + [None] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    words = collections.Counter()
    for r in mixing.mixed(docs).collect():
        words[r.source] += len(r.text.split())
    size = collections.Counter()
    for _, source, text in rows:
        size[source] += len(text.split())
    total, small = sum(size.values()), 3 * size[None]
    targets = {None: min(small, total / 8), "a": 0, "b": 0}
    targets["a"], targets["b"] = (total - targets[None]) * 5 / 7, (total - targets[None]) * 2 / 7
    assert all(abs(words[s] - targets[s]) <= 0.02 * total for s in targets)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_quality_counts_and_verdict(docs):
    kept = fertility.keep_good(docs, vocabulary("piece_bpe_32k.model"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 2, 3]  # the rest is short, or one word over and over
    text = "a b c a b c\n\na | b\na | b"
    row = docs.limit(1).select(fertility.measures(docs.sparkSession, F.lit(text), vocabulary("piece_bpe_32k.model")).alias("m")).first().m
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (12, 12, 2, 1, 12)


def test_quality_rejects_symbols_in_every_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    judged = fertility.document_quality(spark, folder, vocabulary("piece_bpe_32k.model")).where("not base_failed")
    rows = judged.join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").groupBy("lang", "quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    shares = {(r.lang, r.quality): r.kept for r in rows.collect()}
    assert len(shares) == 8
    assert all(share >= 0.99 if quality else share <= 0.1 for (_, quality), share in shares.items())


def test_chat_segments_and_order(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>ok"), (2, 0, "assistant", None), (2, 0, None, "x")]  # made up for the test
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\n<|im_end|>ok\n").hexdigest()
    assert (found[1].loss_chars, found[1].in_order, found[2].n_turns, found[2].in_order) == (12, True, 2, False)


def test_contamination_against_plain_search(spark, docs):
    items = spark.createDataFrame([(1, " ".join(f"Word{i}" for i in range(5, 20))), (2, "rights reserved"), (2, "rights reserved"), (3, None), (4, "not there")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(docs, items).collect()}
    assert found[1] == found[2] == found[3] == (60, 15, ["1"], True)
    assert found[6] == (9, 4, ["2"], True)
    assert found[4] == found[5] == (0, 0, [], False) and found[7] == (40_000, 0, [], False)
    assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, items).collect()) == [4, 5, 7]
    assert decontamination.without_contaminated(docs, items.limit(0)).count() == 8


def test_similar_groups_and_empty_texts(docs):
    found = {r.doc_id: (r.n_grams, r.component_id) for r in ngram_join.similar_groups(docs, n=3, percent=90).collect()}
    assert found == {1: (58, 1), 2: (58, 1), 3: (58, 1), 4: (0, 4), 5: (0, 5), 6: (6, 6), 7: (1, 7)}
    assert ngram_join.similar_groups(docs.limit(0)).count() == 0


def test_large_groups_meet_in_small_tasks(spark, monkeypatch):
    tree_links = ngram_join.tree_links

    def bounded(sizes, sets, percent):
        assert len(sets) <= 60
        return tree_links(sizes, sets, percent)

    monkeypatch.setattr(ngram_join, "GROUP_SETS", 10)
    monkeypatch.setattr(ngram_join, "tree_links", bounded)
    common = [f"word{i}" for i in range(120)]
    copies = [(i, " ".join([*common[: i % 120], f"own{i}", *common[i % 120 + 1 :]])) for i in range(1500)]
    # Each text of the chain is similar to its neighbours only.
    chain = [(2000 + i, " ".join(f"link{k}" for k in range(3 * i, 3 * i + 100))) for i in range(150)]
    found = ngram_join.similar_groups(spark.createDataFrame(copies + chain, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < 2000 else 2000 for i, _ in copies + chain}


def test_licence_places(docs):
    found = {r.doc_id: r for r in licenses.license_labels(docs).collect()}
    row = found[6]
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (9, 3, 1, 6, "cc-by,reserved")
    assert (found[5].n_words, found[5].n_base, found[5].first_word, found[5].labels, found[5].score) == (0, 0, None, "", 0.0)


def test_toxicity_on_held_out_rows(spark):
    root = os.environ["TEST_DATA_DIR"]
    rows = toxicity.document_toxicity(spark, os.path.join(root, "sf0.1")).where("held_out").join(spark.read.parquet(os.path.join(root, "sf0.1", "labels.parquet")), "doc_id").collect()
    toxic = [r for r in rows if r.toxic == 1]
    assert sum(r.predicted for r in toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.02 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_full_of_random_keys_are_rejected(spark):
    # Prose and keys are made up for the test.
    rng = np.random.default_rng(4)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    good = docs.join(labels.where("quality = 1"), "doc_id").where("lang = 'en' AND size(split(text, ' ')) > 60").select("doc_id", "text", "lang").limit(15).collect()
    keys = [(-1 - r.doc_id, r.text + " " + " ".join(rng.bytes(6).hex() + "0" for _ in range(3000)), "en") for r in good]
    judged = fertility.keep_good(docs.select("doc_id", "text", "lang").union(spark.createDataFrame(keys, "doc_id long, text string, lang string")), vocabulary("piece_bpe_32k.model"))
    kept = {r.doc_id for r in judged.select("doc_id").collect()}
    assert not {k[0] for k in keys} & kept
    assert len({r.doc_id for r in good} & kept) >= 14


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_groups_as_by_all_pairs(spark, n, percent):
    rng = np.random.default_rng(n)
    texts = []
    for _ in range(25):  # families of texts that drift apart
        words = rng.integers(0, 4000, rng.integers(8, 150)).tolist()
        for _ in range(8):
            words = [w if rng.random() > 0.02 else int(rng.integers(4000)) for w in words]
            texts.append(" ".join(f"w{w}" for w in words))
    split = [t.split() for t in texts]
    sets = [{tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} for w in split]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = ngram_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), n, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert 1 < len(set(group)) < len(group)
