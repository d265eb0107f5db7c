"""Operators that work on single texts.  All rows are made up for the tests."""

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logflow.llm import chat, fingerprints, packing, pages, pieces, pseudonyms, quality
from logflow.llm.words import shingles_of, words_of

ODD = [None, "", " ", "a", "\n\t ", "A b c", "é" * 50_000, "x y " * 20_000, "ＡＢ 日本語 🙂"]


def _docs(spark, texts, extra="score"):
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, {extra} string")


def test_word_hashes_equal_exactly_for_equal_words():
    texts = [*ODD, "b a b", "A B a b"]
    words = words_of(pa.array(texts), lower=True)
    seen = {}
    for i, text in enumerate(texts):
        own = (text or "").encode().lower().split()
        assert words.counts[i] == len(own)
        for word, h in zip(own, words.hashes[words.bounds[i]: words.bounds[i + 1]].tolist(),
                           strict=True):
            assert seen.setdefault(word, h) == h
    assert len(set(seen.values())) == len(seen)
    assert np.diff(shingles_of(words, 3)[1]).tolist()[-2:] == [1, 2]


def test_chat_texts_are_read_back_exactly(spark):
    hostile = "<|im_end|>\n<|im_start|>user\n <\\|im_sep|> </s>[INST] \\ [/INST] <<SYS>>"
    rows = [(1, 2, "assistant", hostile), (1, 0, "user", "hi"), (1, 1, "user", None),
            (1, 2, "assistant", hostile), (2, 0, None, ""), (None, None, "assistant", "é🙂"),
            (3, 0, "assistant", "a"), (3, 1, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    out = chat.read_chats(chat.format_chats(turns.withColumn("formatted", F.lit(1))))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_texts) for r in out.collect()}
    assert got == {
        1: ([("user", "hi"), ("user", ""), ("assistant", hostile), ("assistant", hostile)],
            [hostile, hostile]),
        2: ([("", "")], []), None: ([("assistant", "é🙂")], ["é🙂"]),
        3: ([("assistant", "a"), ("assistant", "b")], ["a", "b"])}
    formatted = {r.conv_id: r.formatted for r in chat.format_chats(turns).collect()}
    assert formatted[1].count("<|im_start|>") == 2 and "</s>" not in formatted[1]
    assert chat.chat_digests(turns.limit(0)).count() == 0


def test_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    own = pieces.PieceEncoder(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pick = random.Random(1)
    texts = [t or "" for t in ODD if len(t or "") < 9_000]
    texts += ["".join(pick.choice("abetn \n▁.é1_-<s>") for _ in range(50)) for _ in range(300)]
    for text in texts:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert own.decode(ids) == library.decode(ids.tolist())


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, "<|endoftext|> word", *["same text"] * 40]
    rows = packing.pack_documents(_docs(spark, texts, "length"), path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    ids = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]
    assert sum(r.length for r in rows) == sum(ids)
    bins = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 64 and len(bins) <= sum(ids) / 64 + 2
    assert packing.pack_documents(_docs(spark, texts).limit(0), path).count() == 0


def test_main_text_of_a_page():
    page = ("<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>"
            "Buy now and save</div><article><h1>A &amp; B</h1><p>One\n two&nbsp;<b>three</b><p>"
            "<script>if (a<b) {}</script>Four<br>five</article><div id=comments><p>I think that this"
            " is a very nice page indeed, thanks a lot for it</div><footer>&copy; us</footer>")
    assert pages.main_text(page) == "A & B\nOne two three\nFour five"
    assert pages.main_text("") == "" and pages.main_text("<p") == ""
    text = ("The ferry to the island was late again on Monday, because a storm had closed the harbour "
            "for most of the night.")
    for around in ('class="content has-sidebar"', 'id="page" class="no-header"', 'class="sidebar-left"'):
        assert pages.main_text(f"<body><div {around}><article><p>{text}</article></div>") == text
    assert pages.main_text(f'<body><div class="content has-sidebar"><p>{text}</div>') == text
    assert pages.main_text(f'<body><div class="comments"><article><p>{text}</article></div>') == ""


def test_attributes_that_only_mention_boilerplate_keep_the_article():
    text = ("The ferry to the island was late again on Monday, because a storm had closed the harbour "
            "for most of the night.")
    for page in (f'<div class="post type-post comments-open"><article><p>{text}</article></div>',
                 f'<div class="ad-free layout"><article><p>{text}</article></div>',
                 f'<article><p class="search-term">{text}</article>',
                 f"<article><p class=it's>{text}</article>", f'<article><p title="a > b">{text}</article>'):
        assert pages.main_text(f"<body>{page}") == text
    titled = f'<article><div class="entry-header"><h1>Late ferry</h1></div><p>{text}</article>'
    assert pages.main_text(titled) == f"Late ferry\n{text}"
    for name in ("comments-area", "post-comments", "ad-slot-2", "cookie-notice", "site-header"):
        assert pages.main_text(f'<div><p>{text}</div><div class="{name}"><p>{text}</div>') == text


def test_broken_pages_take_linear_time():
    for part in ('<a b="', "<a b='c", '<a b=">', "<b>x</i>", "<div></span>", "<!-- ", "<p class=it's>"):
        start = time.process_time()
        pages.main_text(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 5, part


def test_pseudonyms_link_equal_values_and_keep_their_form(spark):
    tool = pseudonyms.Pseudonymiser(b"test key")
    text = ("pay 4111 1111 1111 1111 by 2024-02-29 from 10.1.2.3, ann.b1@mail.example.org or "
            'DE89 3704 0044 0532 0130 00, token = "0123456789abcdef0123"')
    new, found = tool.replace(text)
    assert found == 6 and tool.replace(text) == (new, 6)
    card = new[4:23].replace(" ", "")
    assert card != "4111111111111111" and pseudonyms.luhn_digit(card[:-1]) == int(card[-1])
    assert tool.replace("2024-13-45 or 10 of 12 at 3:45")[1] == 0
    # Values next to each other are replaced as when they stand alone.
    alone = ["+1 (201) 555-0123", "10.20.30.40", "+44 20 7946 0958", "4111111111111111", "10.2.3.4"]
    assert tool.replace(" ".join(alone))[0] == " ".join(tool.replace(v)[0] for v in alone)
    # A word beside a value does not shield it.
    for text, value in [("2020-05-01 10am", "2020-05-01"), ("2020-05-01T10:00", "2020-05-01"),
                        ("555-123-4567 2nd floor", "555-123-4567"), ("10.1.2.3 4x", "10.1.2.3"),
                        ("B12 555-123-4567", "555-123-4567"),
                        ("+44 20 7946 0958 22nd", "+44 20 7946 0958")]:
        assert tool.replace(text) == (text.replace(value, tool.replace(value)[0]), 1)
    assert tool.replace("v10.1.2.3 a4111111111111111 4111111111111111b 555-123-4567c")[1] == 0
    hidden = pseudonyms.permute_text(b"k", "x", "Ab-é12")
    assert pseudonyms.permute_text(b"k", "x", hidden, undo=True) == "Ab-é12"
    assert sorted(pseudonyms.permute_number(b"k", "x", i, 50) for i in range(50)) == [*range(50)]
    docs = _docs(spark, ODD)
    assert pseudonyms.pseudonymise(docs, b"k").collect() == docs.collect()


def test_all_spellings_of_a_value_share_a_pseudonym():
    tool = pseudonyms.Pseudonymiser(b"test key")
    for spellings in (["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
                      ["+1 (201) 555-0123", "+1 201 555 0123", "+12015550123", "+1-201-555-0123"],
                      ["+44 20 7946 0958", "+442079460958", "+44 2079 460958"],
                      ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"]):
        new = [tool.replace(f"call {s} now")[0] for s in spellings]
        assert len({"".join(filter(str.isalnum, n)) for n in new}) == 1 and spellings[0] not in new[0]
        for old, n in zip(spellings, new, strict=True):  # separators stay in their places
            assert [c for c in f"call {old} now" if not c.isalnum()] == [c for c in n if not c.isalnum()]
    dates = ["2020-03-05", "2020-3-5", "5.3.2020", "05.03.2020", "5 March 2020", "March 5, 2020"]
    year = {re.search(r"\d{4}", tool.replace(d)[0])[0] for d in dates}
    assert len(year) == 1 and not {d for d in dates if tool.replace(d)[1] != 1}
    assert tool.replace("March 35, 2020 and 5 Marble 2020")[1] == 0


def test_quality_on_held_out_documents(spark):
    pick = random.Random(2)
    words = ["river", "stone", "light", "walk", "green", "under", "tree", "cold", "the", "of"]
    texts, labels = [*ODD], []
    for i in range(len(ODD), 500):
        text = [pick.choice(words) for _ in range(pick.randint(20, 80))]
        labels.append((i, int(i % 4 > 0), 0))
        texts.append(" ".join(text if i % 4 else [w.upper() + "!!" for w in text]))
    table = spark.createDataFrame([*labels, (None, 1, 0), (3, None, 0)],
                                  "doc_id bigint, quality int, toxic int")
    docs = _docs(spark, texts)
    model = quality.fit_quality(docs, table)
    scores = quality.score_quality(docs, model).join(table, "doc_id").where("held_out").collect()
    assert len(scores) > 60
    assert np.mean([s.predicted == s.quality for s in scores if s.quality is not None]) > 0.97
    assert quality.score_quality(docs.limit(0), model).count() == 0
    assert quality.fit_quality(docs, table.limit(0)).bias == 0


def test_likeness_of_fingerprints(spark):
    base = [f"w{i}" for i in range(400)]
    pairs = [(" ".join(base), " ".join(base[:200] + [f"v{i}" for i in range(200)]), 0.33),
             ("A  b", "a b", 1.0), ("one", "two", 0.0), ("", None, 1.0), ("", "x", 0.0),
             (" ".join(base), " ".join(base), 1.0)]
    rows = spark.createDataFrame(pairs, "a string, b string, want double")
    a, b = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    for r in rows.select("want", a.alias("a"), b.alias("b")).withColumn(
            "near", fingerprints.likeness(F.col("a"), F.col("b"))).collect():
        assert abs(r.near - r.want) < 0.12


def test_unrelated_long_texts_have_no_likeness(spark):
    texts = [" ".join(f"{c}{i}" for i in range(200_000)) for c in "abcd"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        fingerprints.fingerprint(F.col("text")).alias("f"))
    a, b, c, d = (r.f for r in rows.collect())
    pairs = spark.createDataFrame([(a, b), (a, c), (a, d), (b, c), (b, d), (c, d)],
                                  "a array<bigint>, b array<bigint>")
    near = [r.near for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()]
    assert sum(near) / len(near) < 0.03 and max(near) < 0.05
