"""Every stage of the corpus pipeline on odd documents, which are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Columns that documents may bring along and that operators also use for their own results.
CLASHING = ["kept", "component", "component_id", "node", "signature", "block", "blocks", "n", "a", "b",
            "score", "predicted", "held_out", "quality", "to", "kind", "label", "features", "words"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Odd documents and the folder with their labels."""
    pick = random.Random(9)
    words = [a + b for a in "bcdfglmnprst" for b in ("ara", "elo", "iru", "oma")]

    def prose(n):
        return " ".join(pick.choices(words, k=n))

    passage, copied = prose(60), prose(200)
    rows = [(i, prose(pick.randint(50, 120)), "en", "web", 1) for i in range(100, 160)]
    rows += [(i, f"{prose(150)} {passage} {prose(150)}", "en", None, 1) for i in range(200, 204)]
    rows += [(i, f"{copied} {i}", None, "web", None) for i in (300, 301, 302)]
    rows += [(400, "mail ann.b1@mail.example.org or call +44 20 7946 0958 " + prose(60), "en", "web", 1),
             (401, prose(60_000), "en", "web", 1), (402, prose(80), "en", "web", 1),
             (402, rows[0][1] + " end", "en", "web", 1), (403, None, None, None, None),
             (404, "", "en", "web", 0), (405, " \t\n", "en", "web", 3), (406, "one", "en", "web", 3),
             (None, prose(70), "en", "web", 1), (None, None, None, None, None)]
    rows += [rows[5], rows[-1]]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    docs = docs.select("*", *[F.lit("x").alias(c) for c in CLASHING])
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, 0) for i in range(100, 160)] + [(None, 0, 1), (403, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return docs.checkpoint(), folder, passage


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_and_empty_tables(spark, corpus, name, stage):
    docs, folder, passage = corpus
    out = stage(spark, docs, folder)
    rows = out.collect()
    empty = stage(spark, docs.limit(0), folder)
    assert empty.columns == out.columns and empty.count() == 0
    if name == "packing":
        assert {r.doc_id for r in rows} == {r.doc_id for r in docs.select("doc_id").collect()}
        return
    assert out.columns == docs.columns
    ids = [r.doc_id for r in rows]
    if name == "quality":
        assert set(range(100, 160)) <= set(ids)
    elif name == "near_copies":
        assert len(ids) == len(set(ids)) + 1  # two texts without an id stay
        assert 300 in ids and not {301, 302} & set(ids)
        assert {*range(101, 160), *range(200, 204), *range(400, 407)} <= set(ids)
    else:
        assert len(rows) == docs.count()
        changed = {r.doc_id: r for r in rows}
        assert changed[403].text is None and changed[404].text == ""
        if name == "personal_data":
            assert "ann.b1" not in changed[400].text and "7946" not in changed[400].text
        else:
            assert all(passage not in r.text for i, r in changed.items() if i in range(200, 204))
            assert len(changed[401].text.split()) == 60_000
