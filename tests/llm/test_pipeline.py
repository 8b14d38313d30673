"""Each stage of the corpus pipeline on a few made-up documents, some sharing a doc_id or without one."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _id long"
DRAW = random.Random(6)
LETTERS = {"aa": "aeionrst", "bb": "äöuzkwch"}


def _text(lang="aa", n=80):
    return " ".join("".join(DRAW.choices(LETTERS[lang], k=DRAW.randint(3, 8))) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or ""), 1) for i, t, lang in rows], SCHEMA).repartition(3)


def _texts(frame):
    assert frame.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    return sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in frame.collect())


@pytest.fixture(scope="module")
def usual():
    return [(i, _text("ab"[i % 2] * 2), "ab"[i % 2] * 2) for i in range(80)]


@pytest.fixture()
def labelled(spark, scratch_dir, usual):
    rows = [(i, 1, 0) for i, _, _ in usual]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_only_texts_without_a_language_go(spark, usual):
    odd = [(3, "12 34 !", None), (None, "?!", None), (None, usual[1][1], None), (90, None, None)]
    kept = _texts(pipeline.known_language(spark, _docs(spark, usual + odd), ""))
    assert kept == sorted([(i, t) for i, t, _ in usual] + [(-1, usual[1][1])])


def test_only_bad_texts_go(spark, usual, labelled):
    odd = [(3, "too short", None), (None, "same words here " * 60, None), (None, usual[1][1], None)]
    kept = _texts(pipeline.good_quality(spark, _docs(spark, usual + odd), labelled))
    assert set(kept) <= {(i, t) for i, t, _ in usual} | {(-1, usual[1][1])} and len(kept) >= 70


def test_one_of_each_group_stays(spark, usual):
    texts = [_text(n=60) for _ in range(4)]
    rows = [(7, texts[0], "aa"), (7, texts[1], "aa"), (8, texts[0], "aa"), (9, texts[2], "aa"), (9, texts[2], "aa"),
            (None, texts[3], "aa"), (None, texts[3], "aa"), (None, texts[2], "aa"), (11, texts[3], "aa"), (12, None, "aa")]
    kept = _texts(pipeline.one_of_each(spark, _docs(spark, rows), ""))
    assert sorted(t or "" for _, t in kept) == sorted([*texts, ""])
    assert {i for i, t in kept if t in texts[:1] + texts[3:]} == {8, 11}


def test_later_passages_are_cut_in_rows_of_one_id(spark):
    passage, one, two, three = _text(n=40), _text(n=30), _text(n=30), _text(n=30)
    rows = [(1, f"{passage} {one}", "aa"), (2, f"{two} {passage}", "aa"), (2, f"{three} {passage}", "aa"), (None, f"{passage}", "aa")]
    kept = _texts(pipeline.first_passages(spark, _docs(spark, rows), ""))
    assert sum(t.count(passage[10:-10]) for _, t in kept) == 1 and all(any(p in t for _, t in kept) for p in (one, two, three))


def test_everything_left_is_packed(spark, usual):
    rows = [*usual, (None, "x", "aa"), (3, None, "aa")]
    pieces = pipeline.packed(spark, _docs(spark, rows), "").collect()
    assert sum(r.piece == 0 for r in pieces) == len(rows)
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
