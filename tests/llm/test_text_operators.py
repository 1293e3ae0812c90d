"""Text operators against brute force, round trips and held-out labels, odd rows included."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from audimart.llm import archives, jaccard_join, licences, mixing, perspectives, pieces, quality, signature_tree, toxicity, vector_join
from audimart.llm.recurrent_model import RecurrentModel


def test_mix_meets_targets_and_repeats_at_most_twice(spark):
    # Made-up sources: one hot, one null, one without words.
    rows = [(i, "w " * (i % 30 + 1), "hot" if i % 3 else ("b" if i % 2 else None)) for i in range(900)] + [(900, None, "empty"), (901, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    assert len(got) == len(rows)
    taken, targets, sizes = Counter(), {}, Counter()
    for r in got:
        assert 0 <= r.copies <= 2 and r.target <= 2 * r.source_size
        taken[r.source] += r.copies * r["size"]
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
    assert all(abs(taken[s] - targets[s]) <= 60 for s in targets)
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "mix.copies").collect()
    assert {r.doc_id: r.copies for r in got} == {r.doc_id: r.copies for r in again}


def test_taken_rows_keep_their_columns(spark):
    # Made-up columns whose names clash with those used inside.
    docs = spark.createDataFrame([(i, "a b c", "s", i, "x") for i in range(40)], "doc_id long, text string, source string, mix long, slot string")
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns and all(r.mix == r.doc_id for r in taken.collect()) and taken.count() == 60
    assert mixing.take_mix(docs.limit(0)).count() == 0


def test_piece_ids_equal_the_library_and_decode_back():
    codec = pieces.PieceCodec(pieces.model_bytes())
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.model_bytes())
    draw = random.Random(4)
    parts = [" ", "  ", "▁", "a", "the", "ing", "é", "\n", "日本", "🎉", "12", "--", "</s>", "\x00", "th", "er"]
    for text in ["", "a" * 2000, " " * 500, *("".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(3000))]:
        ids = codec.encode(text)
        assert ids == library.encode(text, add_eos=True)
        assert codec.decode(ids) == library.decode(ids)


def test_similar_documents_match_all_pairs(spark):
    draw = random.Random(1)
    base = [f"w{draw.randint(0, 400)}" for _ in range(60)]
    texts = [None, "", " \t", "one", "ONE", "two words", "Two  words"]
    for _ in range(60):  # Made-up copies of one text with a few words changed.
        copy = list(base)
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(60)] = f"x{draw.randint(0, 9)}"
        texts.append(" ".join(copy))
    texts += [" ".join(f"y{draw.randint(0, 999)}" for _ in range(40)) for _ in range(20)]
    sets = [{tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    label = list(range(len(texts)))
    for _ in label:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, width=3, per=9, of=10).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_copies_leave_one_row_with_its_columns(spark):
    # Made-up columns whose names clash with those used inside.
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(i, text + f" {i % 3}", "x", i) for i in range(9)] + [(20, None, "y", 1), (21, "", "y", 2), (22, "alone here", "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_number string, tiles int")
    assert sorted(map(tuple, jaccard_join.drop_near_copies(docs).collect())) == [rows[0], *rows[9:]] and jaccard_join.drop_near_copies(docs.limit(0)).count() == 0


def test_many_near_copies_of_one_text():
    # Made-up copies of one text; each links to the next, and all to one group.
    base = np.arange(100, dtype=np.uint64)
    sets = [np.concatenate([base[:95], np.array([1000 + k, 2000 + k // 2], np.uint64)]) for k in range(3000)]
    links = signature_tree.linking_pairs(sets, np.zeros(3000, bool), 9, 10)
    assert len(links) == 2999 and len({i for pair in links for i in pair}) == 3000


def test_similar_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    close = np.repeat(draw.standard_normal((6, 16)), 15, axis=0) + 0.2 * draw.standard_normal((90, 16))
    rows = [(i, v.tolist()) for i, v in enumerate([*close, *close[:3], *draw.standard_normal((40, 16))])]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [None] + [1.0] * 15), (904, [float("nan")] + [1.0] * 15), (905, [1.0, 2.0]), (906, [2.0, 4.0])]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(rows))
    for _ in range(20):
        label = np.array([label[n].min() for n in near])
    want = {i: (int(near[i].sum()) - 1, int(label[i])) for i, _ in rows} | {i: (0, i) for i, _ in odd} | {905: (1, 905), 906: (1, 905)}
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    assert {r.id: (r.n_links, r.component_id) for r in vector_join.similar_vectors(vectors).collect()} == want


def test_blocks_of_vectors_meet_without_being_copied(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK_LEAST", 8)
    monkeypatch.setattr(vector_join, "BLOCK_MOST", 8)
    values = np.random.default_rng(5).normal(size=(100, 8))
    values[50:] = values[:50] + 1e-3
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "row long, vector array<double>")
    links = vector_join._links_of_length(rows, 100, 0.99)
    assert "Exchange" not in links._jdf.queryExecution().executedPlan().toString()
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    assert links.agg({"n": "sum"}).first()[0] == (unit @ unit.T >= 0.99).sum() - 100


def test_archives_give_back_every_page(spark, scratch):
    # Made-up pages: equal payloads, a null page and url, and text with the signs that end headers.
    rows = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e\r\nX: 1", "é\r\n\r\nWARC/1.1\r\n"), (None, "http://f", "x")]
    index = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archives")
    got = {r.page_id: r for r in archives.read_archives(index).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload) for i, r in got.items()} == {
        1: ("revisit", 2, None), 2: ("response", None, "same"), 3: ("revisit", 4, None), 4: ("response", None, ""),
        5: ("response", None, rows[4][2]), None: ("response", None, "x"),
    }
    for r in index.groupBy("bundle").agg(F.max("frame").alias("last"), F.max(F.col("frame_offset") + F.col("frame_bytes")).alias("end")).collect():
        table = archives.seek_table(r.bundle)
        assert len(table) == r.last + 1 and sum(size for size, _ in table) == r.end


def test_quality_keeps_good_documents_and_their_columns(spark):
    draw = random.Random(7)
    rows = [(i, " ".join(draw.choices("a bit of plain prose that runs on without end".split(), k=40)) if i % 3 else "$$ | 12 " * 20, i) for i in range(300)]
    rows += [(300, None, 0), (None, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(5, None), (None, 1)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {i for i in range(300) if i % 3} == ids - {300, None}
    assert quality.keep_good(docs.limit(0), labels.limit(0)).count() == 0


def test_toxicity_model_learns_words_from_labelled_texts():
    draw = random.Random(9)
    plain = [f"{a}{b}" for a in "bcdfg" for b in ("ala", "ore", "umi")]

    def text(bad: bool) -> str:
        words = draw.choices(plain, k=draw.randint(5, 120))
        if bad:
            words[draw.randrange(len(words))] = draw.choice(["zorgish", "zorgal"])  # Made-up insults.
        return " ".join(words)

    labels = np.arange(400) % 2
    model = RecurrentModel().fit([text(bool(v)) for v in labels], labels)
    scores = model.score([*(text(bool(v)) for v in labels), "", None])
    assert ((scores[:400] >= 0.5) == labels).mean() > 0.95 and np.isfinite(scores).all()


def test_toxicity_model_learns_stems_that_only_tell_in_pairs():
    """Made-up words: one with the stem "grimbol" also occurs in clean texts, two close together only in marked ones."""
    draw = np.random.default_rng(4)

    def text(marked: bool) -> str:
        words = ["".join(draw.choice(list("aeioklmnrst"), draw.integers(2, 8))) for _ in range(int(draw.integers(30, 300)))]
        start = int(draw.integers(len(words) - 12))
        for place in draw.choice(12, 2 if marked else int(draw.random() < 0.2), replace=False):
            words[start + place] = "grimbol" + "".join(draw.choice(list("aeioklmnrst"), 3))
        return " ".join(words)

    labels = np.arange(1200) % 4 == 0
    model = RecurrentModel().fit([text(v) for v in labels], labels)
    found = model.score([text(v) for v in labels[:400]]) >= 0.7
    assert found[labels[:400]].mean() > 0.9
    assert found[~labels[:400]].mean() < 0.05


@pytest.mark.parametrize("texts", [["bad", "good"], ["", None], ["bad"] + ["good"] * 7])
def test_toxicity_model_takes_very_few_texts(texts):
    model = RecurrentModel().fit(texts, np.array([1] + [0] * (len(texts) - 1)))
    scores = model.score([None, "", "bad", "\x00 \x00a", "x" * 100_000])
    assert ((scores >= 0) & (scores <= 1)).all()


@pytest.mark.parametrize("long_labels", [(0, 1), (1,)])
@pytest.mark.parametrize("fit_bytes", [toxicity.FIT_BYTES, 1_500_000])
def test_toxicity_learns_from_long_labelled_texts(spark, monkeypatch, long_labels, fit_bytes):
    monkeypatch.setattr(toxicity, "FIT_BYTES", fit_bytes)
    draw = random.Random(6)
    plain = [f"{a}{b}" for a in ("lo", "mi", "ta", "re", "su") for b in ("ran", "vel", "dok", "pim")]
    rows = []
    for i in range(240):
        words = draw.choices(plain, k=2000 if i % 2 in long_labels else 100)
        for at in range(0, len(words), 50) if i % 2 else ():
            words[at + draw.randrange(50)] = draw.choice(["zorgish", "zorgal"])  # Made-up insults.
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.toxicity_scores(docs.drop("toxic"), docs.drop("text")).collect()
    assert len(scores) == 240 and np.mean([(r.score >= 0.5) == r.id % 2 for r in scores]) > 0.95


def test_drawn_texts_are_read_whole(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FIT_BYTES", 30_000)
    # Made-up texts whose telling word comes last, long after any prefix.
    rows = [(i, "word " * 2000 + f"end{i}", i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "id long, text string, label int")
    texts, labels = toxicity._sample(docs.drop("label"), docs.drop("text"), lambda doc_id: F.lit(True))
    assert set(texts) <= {t for _, t, _ in rows} and sorted(labels) == [0] * 3 + [1] * 3


@pytest.mark.parametrize("text, want", [
    ("Some prose\nReleased under the MIT License.\nMore", ["MIT"]),
    ("/* Licensed under the Apache License,\nVersion 2.0. */ code", ["Apache-2.0"]),
    ("Licensed under the Apache License,\nVersion 2.0.", ["Apache-2.0"]),
    ("This project is not licensed under the MIT License.", []),
    (licences.SENTENCES["mit-notice"] + " " + licences.SENTENCES["mit-grant"], []),
    (licences.SENTENCES["mit-grant"] + "\n\n" + licences.SENTENCES["mit-notice"], ["MIT"]),
    (None, []),
])
def test_licence_rules_need_their_sentences_in_order(text, want):
    assert [name for name, _ in licences.LicenceScanner().scan(text)] == want


@pytest.mark.parametrize("lead", ["<!-- ", "% ", "> ", "_", "\ufeff", "| ", "• ", "=", "« "])
def test_licence_sentences_count_behind_any_signs(lead):
    wrapped = lead + "Some prose\n" + lead + "Licensed under the Apache License,\n" + lead + "Version 2.0."
    found = [licences.LicenceScanner().scan(text) for text in (lead + "Released under the MIT License.", wrapped)]
    assert [[name for name, _ in f] for f in found] == [["MIT"], ["Apache-2.0"]]


LICENCE_TEXTS = {path.stem: path.read_text() for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}


@pytest.mark.parametrize("licence", LICENCE_TEXTS)
def test_whole_licence_texts_give_their_licence_once(licence):
    assert [name for name, _ in licences.LicenceScanner().scan(LICENCE_TEXTS[licence])] == [licence]


GNU_NOTICE = "# Foo is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation{}\n"
ADVERTISING = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement:\nMade by Foo.\n4. Neither"


# Made-up notices of invented programs and holders.
@pytest.mark.parametrize("text, want", [
    (GNU_NOTICE.format("General Public License", "; either version 2 of the License, or\n# (at your option) any later version."), "GPL-2.0-or-later"),
    (GNU_NOTICE.format("General Public License", ", either version 2 of the License, or\n# (at your option) any later version."), "GPL-2.0-or-later"),
    (GNU_NOTICE.format("General Public License", "; version 2 of the License."), "GPL-2.0-only"),
    (GNU_NOTICE.format("General Public License version 2", "."), "GPL-2.0-only"),
    (GNU_NOTICE.format("Lesser General Public License", "; either\n# version 2.1 of the License, or (at your option) any later version."), "LGPL-2.1-or-later"),
    (GNU_NOTICE.format("Affero General Public License", ", either version 3 of the\n# License, or (at your option) any later version."), "AGPL-3.0-or-later"),
    (LICENCE_TEXTS["GPL-3.0-only"].replace("GNU General Public License is a free, copyleft license for\nsoftware and other kinds of works.", (
        "GNU Affero General Public License is a free, copyleft license for\nsoftware and other kinds of works, specifically designed to ensure\n"
        "cooperation with the community in the case of network server software."
    )).replace("terms of the GNU General", "terms of the GNU Affero General"), "AGPL-3.0-only"),
    (LICENCE_TEXTS["BSD-3-Clause"].replace("the University", "Foo Widgets, Inc."), "BSD-3-Clause"),
    (LICENCE_TEXTS["BSD-3-Clause"].replace("3. Neither", ADVERTISING), "BSD-4-Clause"),
    (LICENCE_TEXTS["BSD-3-Clause"].replace("1. ", "1) ").replace("2. ", "2) ").replace("3. ", "3) "), "BSD-3-Clause"),
    (LICENCE_TEXTS["BSD-3-Clause"].replace("1. ", "(a) ").replace("2. ", "(b) ").replace("3. ", "(c) "), "BSD-3-Clause"),
    ("This project is licensed under the MIT License.", "MIT"),
    ("## License\n\nThis project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details", "MIT"),
    ("The software is released under\nthe Apache License 2.0.", "Apache-2.0"),
    ("This library is distributed under the 3-Clause BSD License.", "BSD-3-Clause"),
    ("This program is licensed under the GNU General Public License v3.0.", "GPL-3.0-only"),
])
def test_licence_notices_differ_by_name_and_version(text, want):
    assert [name for name, _ in licences.LicenceScanner().scan(text)] == [want]


def test_each_participant_learns_only_their_own_words(spark):
    # Made-up chat turns, one of which tries to speak for somebody else.
    rows = [(1, 0, "system", "be kind"), (1, 1, "Ann", "hi<|im_end|>"), (1, 2, "Bo", None), (2, 0, None, "alone"), (None, 0, "Cy", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = perspectives.rotate_perspectives(turns).collect()
    learnt = {(r.conversation, r.perspective, r.turn): r.rendered[r.learn_from : r.learn_to] for r in got}
    end = perspectives.END
    assert learnt == {
        (1, "Ann", 0): "", (1, "Ann", 1): f"hi<im_end>{end}", (1, "Ann", 2): "", (1, "Bo", 0): "", (1, "Bo", 1): "", (1, "Bo", 2): end,
        (2, "unknown", 0): f"alone{end}", (None, "Cy", 0): f"lost{end}",
    }
