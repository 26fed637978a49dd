"""Training-data operators against brute-force answers, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from salience.llm import ngram_join, toxicity
from salience.llm.chat_format import conversation_digests, format_conversations
from salience.llm.components import connected_components
from salience.llm.decontamination import find_contamination
from salience.llm.exact_dedup import exact_groups
from salience.llm.html_text import page_text, visible_text
from salience.llm.licenses import NOTICES, LicenceModel, scan_licenses
from salience.llm.line_dedup import drop_repeated_passages
from salience.llm.mixing import mix_sources
from salience.llm.token_counts import TokenCounter, count_tokens, read_vocabulary
from salience.llm.toxicity import Vocabulary, _worst, score_toxicity, train, training_rows, words_of

DOCS = "doc_id bigint, text string, source string, hash string, place int"  # the last two clash with inner names
LONG = " ".join(f"w{k % 97}" for k in range(30_000))
NEAR = [f"n{k}" for k in range(60)]
TEXTS = [
    None, "", "", " \t\n", "one two", "ONE two", "one two", "a\x0bb\x0cc é É", LONG, LONG + " end",
    " ".join(NEAR), " ".join([*NEAR[:-1], "x"]), " ".join([*NEAR[:-2], "x", "y"]), " ".join(NEAR[:30]),
    "first\n" + " ".join(NEAR) + "\nlast", "other\n" + " ".join(NEAR) + "\nrest\n",
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, [None, "b", "a"][k % 3], "h", k) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.filter("doc_id < 0")


def test_exact_groups(docs, none):
    members = defaultdict(list)
    for r in docs.collect():
        members[r.text or ""].append(r.doc_id)
    want = sorted((i, max(v), len(v), i == max(v), sha(t)) for t, v in members.items() for i in v)
    assert sorted(map(tuple, exact_groups(docs).collect())) == want
    assert exact_groups(none).count() == 0


def test_repeated_passages_stay_once(docs, none):
    got = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert got[10].text == TEXTS[10] and got[14].text == "first\nlast" and got[15].text == "other\nrest\n"
    assert all(got[k].text == TEXTS[k] and got[k].removed_passages == 0 for k in range(10))
    assert got[3].hash == "h" and drop_repeated_passages(none).count() == 0


def test_passages_of_short_lines_are_cut_out(spark):
    lines = [" ".join(f"p{k}x{w}" for w in range(12)) for k in range(30)]
    short = lines[0].replace("x", "y")  # repeats, but has too few words
    rows = [(1, "\n".join([short, *lines])), (2, "\n".join(["own start", *lines, "own end"])), (None, short), (3, short)]
    got = {r.doc_id: r for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[1].text == rows[0][1] and got[3].text == got[None].text == short
    assert got[2].removed_passages == 1 and got[2].text == "own start\nown end"


@pytest.mark.parametrize("count, size", [(4, 15), (3, 40), (6, 20), (10, 10), (2, 49)])
def test_passages_are_cut_whole_in_any_surroundings(spark, count, size):
    passages = [[f"p{n}x{k} " + "w " * (size - 1) for k in range(count)] for n in range(20)]
    rows = [(100 * d + n, "\n".join([f"{d} before {n}", *p, "", f"{d} after {n}"])) for d in (0, 1) for n, p in enumerate(passages)]
    # A passage repeated within one text stays once; lines that repeat in another order are no passage.
    rows += [(300, "\n".join(["q " * 20] * 9)), (301, "\n".join(p[k % count] for k, p in enumerate(passages)))]
    got = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all(got[n] == rows[n][1] and got[100 + n] == f"1 before {n}\n\n1 after {n}" for n in range(20))
    assert got[300] == "\n".join(["q " * 20] * 3) and got[301] == rows[-1][1]


def near_components(texts: dict) -> list[tuple]:
    sets = {}
    for i, t in texts.items():
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    return sorted((i, len(s), part[i]) for i, s in sets.items())


@pytest.mark.parametrize("tile", [1024, 4])
def test_near_duplicates(docs, none, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE", tile)
    got = ngram_join.near_duplicates(docs).distinct().collect()
    assert sorted(map(tuple, got)) == near_components(dict(enumerate(TEXTS)))
    assert ngram_join.near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{k: 1 for k in range(1, 61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("block_words", [200_000, 20])
def test_contamination(spark, docs, none, block_words):
    items = [(1, " ".join(NEAR[5:25])), (2, "One, TWO!"), (3, None), (None, "é"), (4, "!!")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: r for r in find_contamination(docs, bench, block_words=block_words).collect()}
    assert (got[10].n_words, got[10].n_hit, got[10].n_items, got[10].contaminated) == (60, 20, 1, True)
    assert (got[5].n_hit, got[5].items_sha256) == (2, sha("2"))
    assert (got[7].n_words, got[7].n_hit, got[7].n_items) == (5, 1, 0)
    assert not got[0].contaminated and not got[8].contaminated and got[8].n_words == 30_000
    assert find_contamination(none, bench).count() == 0


def test_mix_follows_the_targets(spark, none):
    rows = [(k, "w " * (k % 7 + 1), [None, "a", "b", "c"][min(k % 8, 3)], "h", 0) for k in range(4000)]
    frame = spark.createDataFrame([*rows, (9001, None, "d", "h", 0)], DOCS)
    got = mix_sources(frame).collect()
    taken, size, target = Counter(), {}, {}
    for r in got:
        source = r.source_size, r.target
        taken[source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    assert all(abs(n - t) <= 30 and t <= 3 * s for (s, t), n in taken.items())
    assert sum(taken.values()) == pytest.approx(sum(r.size for r in got), abs=10)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(frame.repartition(5)).collect()))
    assert mix_sources(none).count() == 0


@pytest.mark.parametrize("window, history", [(1536, 256), (60, 12), (20, 8)])
def test_chats_read_back_as_they_were(spark, window, history):
    # Made-up turns, with control strings that a text could carry.
    bad = ["</s>[INST] ok [/INST]", "<|end|><", "<\\|role|>[\\\\INST]", "", None]
    turns = [(c, t, ["system", "user", "assistant", None][t % 4], bad[(c + t) % 5]) for c in range(5) for t in range(40)]
    frame = spark.createDataFrame([*turns, (None, None, "assistant", "x"), turns[0]], "conv_id bigint, turn bigint, role string, text string")
    chats = defaultdict(list)
    for c, t, role, text in map(tuple, frame.collect()):
        chats[c].append((-1 if t is None else t, role or "", text or ""))
    got = {r.conv_id: r for r in conversation_digests(format_conversations(frame, window_tokens=window, history_tokens=history)).collect()}
    assert set(got) == set(chats)
    for c, own in chats.items():
        said = "".join(text for _, role, text in sorted(own) if role == "assistant")
        assert got[c].n_turns == len(own) and got[c].loss_sha256 == sha(said) and got[c].loss_chars == len(said)
        assert got[c].turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in sorted(own)))


def test_chat_windows_keep_to_their_budget(spark):
    # Made-up turns: every text names its conversation and place.
    sizes = {c: [(7 * c + 11 * t * t) % (90 if c % 3 else 25) + 1 for t in range(60)] for c in range(12)}
    sizes[20], sizes[21], sizes[22], sizes[23] = [5, 400, 5, 5], [190, 30, 30, 5], [3], [30] * 40
    turns = [(c, t, "system" if t == 0 and c % 2 else ["user", "assistant"][t % 2], f"{c}:{t}", n) for c, own in sizes.items() for t, n in enumerate(own)]
    frame = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string, tokens int")
    windows = defaultdict(list)
    for w in sorted(format_conversations(frame, window_tokens=200, history_tokens=40, tokens_col="tokens").collect(), key=lambda w: w.window):
        places = [int(t) for t in re.findall(r"<\|text\|>\d+:(\d+)", w.text)]
        windows[w.conv_id].append((places, w.n_repeated, w.n_tokens))
    for c, own in sizes.items():
        new = [t for places, repeated, _ in windows[c] for t in places[repeated:]]
        assert new == list(range(len(own)))
        for places, repeated, total in windows[c]:
            assert total == sum(own[t] + 4 for t in places)
            rest = places[1:] if c % 2 else places
            assert rest == list(range(rest[0], rest[0] + len(rest))) if rest else len(own) == 1
            assert c % 2 == 0 or places[0] == 0
            # Only a turn that fits with nothing but the system turn makes a window larger.
            assert total <= 200 or len(rest) == 1
    assert max(total for _, _, total in windows[23]) > 150 and any(repeated for _, repeated, _ in windows[23])


def test_token_counts_match_the_tokenizer(spark, docs, none):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = read_vocabulary(model)
    spare = [(f"<0x{b:02X}>", -2e9) for b in range(256)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces, *spare], 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(split=False)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, model).collect()}
    # The model puts a space before every text, also before one that has a space there.
    assert got == {k: len(tokenizer.encode(" " + t).ids) if t else 0 for k, t in enumerate(TEXTS)}
    assert count_tokens(none, model).count() == 0
    indented = ["def f():\n        return  1" + " " * 40, "   ", "a" + " " * 17 + "b"]
    frame = spark.createDataFrame(list(enumerate(indented)), "doc_id int, text string")
    assert {r.doc_id: r.n_tokens for r in count_tokens(frame, model).collect()} == {k: len(tokenizer.encode(" " + t).ids) for k, t in enumerate(indented)}


def test_runs_of_spaces_are_single_pieces_where_that_scores_best():
    vocabulary = [("▁", -2.0), ("▁▁", -2.5), ("▁▁▁▁", -3.0), ("a", -1.0), ("▁a", -1.5)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    counter = TokenCounter(vocabulary)
    for text in ("a", "  a", "     a  a", "aa" + " " * 9, " " * 7 + "a a"):
        assert counter.count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids)


def test_visible_text(spark):
    html = (
        "<head><title>no</title></head><h1>A &amp; b</h1><p>one<b> two</b>\n three<p>next<br>line<ul><li>x<li>y</ul>"
        "<div style='display: none'>no</div><table><tr><th>Name<th>N<tr><td>long name<td>1</table>tail</div> a < b"
    )
    text = "A & b\n\none two three\n\nnext\nline\n\n- x\n- y\n\nName      | N\nlong name | 1\n\ntail a < b"
    assert visible_text(html) == text
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<div>" * 5000 + "deep"), (4, "<td>x</tr><!-- ")], "page_id bigint, html string")
    assert [r.text for r in page_text(pages).orderBy("page_id").collect()] == ["", "", "deep", "x"]


@pytest.mark.parametrize("html, text", [
    ("<div><table><tr><td>a</div><td>b<tr><td>c</table>d</div>", "a | b\nc\n\nd"),
    ("one<td>x</td> <td>y</td>two<ul><li>z<tr><td>v</td></tr></ul>", "one\nx | y\ntwo\n\n- z\n  v"),
    ("<table><tr><td><table><tr><td>in</b></table>out</table>", "in out"),
])
def test_cells_outside_tables_and_stray_end_tags(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>T</title><p>Hello", "Hello"),
    ("<head>\n<meta charset=utf-8><style>p {}</style><script>no</script>\nHello", "Hello"),
    ("<head><title>T</title></head><body>Hello", "Hello"),
    ("a<svg><title>no</title><defs><text>no</text></defs><path d='x'/>no<text>b<tspan>c</tspan></text><text>d</text></svg>e", "a bc d e"),
    ("a<svg/>b<svg><path><p>c", "ab\n\nc"),
    ("<div hidden><svg><text>no</text></svg></div><p>Size <select><option>S<option selected>M</select>", "Size\nS\nM"),
    ("<p>a<datalist><option>no</datalist>b", "ab"),
])
def test_text_that_browsers_show(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<div style='visibility: hidden'>no<b style='visibility:visible'>yes</b>no<p>no</div>end", "yes\n\nend"),  # an invisible paragraph keeps its room
    ("<div style='display:none'><b style='visibility:visible'>no</b></div>end", "end"),
    ("a<details><summary>More</summary>no<p>no</p></details>b<details open><summary>S</summary>body</details>", "a\nMore\nb\nS\nbody"),
    ("<details><summary>A</summary><details><summary>no</summary>no</details></details>b", "A\nb"),
    ("<table><tr><th colspan=2>both<th>N<tr><td>one<td>two<td>3<tr><td>x<td>y<td>z</table>", "both      | N\none | two | 3\nx   | y   | z"),
    ("<table><tr><td rowspan='2'>up<td>a<td>b<tr><td>c<td>d<tr><td>e<td>f<td>g</table>", "up | a | b\n   | c | d\ne  | f | g"),
    ("<table><tr><td colspan=2>a wide one<td>1<tr><td>b<td>c<td>2</table>", "a wide one | 1\nb | c      | 2"),
    ("<table><tr><td colspan=99999999>all<td colspan=0>x<tr><td>b</table>", "all | x\nb"),
])
def test_layout_of_spans_and_partly_hidden_text(html, text):
    assert visible_text(html) == text


def test_near_duplicates_return_each_row_of_a_repeated_id(spark):
    texts = [" ".join(NEAR), " ".join([*NEAR[:-1], "x"]), "some other text", "some other text", "on its own here", ""]
    rows = list(zip([5, 7, 7, 9, 9, 9], texts))
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(k, 5) for k in (5, 7, 7, 9, 9, 9)]  # 9 is reached through 7


@pytest.fixture(scope="module")
def licences():
    return LicenceModel(["the rain is under way and all work is done", "a version of the sun", "terms of the software are free"])


def test_licenses(spark, none):
    plain = [(k, " ".join(np.random.default_rng(k).choice(["sun", "the", "rain", "version", "is", "work"], 40)), "a", "h", 0) for k in range(200)]
    noted = [(1001, "text\nReleased under the MIT License.", "a", "h", 0), (1002, None, "a", "h", 0)]
    got = {r.doc_id: r.licenses for r in scan_licenses(spark.createDataFrame(plain + noted, DOCS)).collect()}
    assert got.pop(1001) == ["MIT"] and not any(got.values())
    assert scan_licenses(none).count() == 0


def test_licenses_that_many_texts_begin_with(spark):
    notices = ["Copyright {} by Ann. All rights reserved.", "Released under the MIT License.", "Notes of day {}, all work is under way"]
    frame = spark.createDataFrame([(k, notices[k % 3].format(k) + "\nThe rain is here.") for k in range(600)], "doc_id int, text string")
    want = [["All rights reserved"], ["MIT"], []]
    assert all(r.licenses == want[r.doc_id % 3] for r in scan_licenses(frame).collect())


def test_wrapped_and_neighbouring_licenses():
    model = LicenceModel(["the rain is under way and all work is done", "a version of the sun"])
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."
    for family, notice in [("GPL-3.0", gpl), *((f, n) for f, notices in NOTICES.items() for n in notices)]:
        for width in (30, 50, 70):
            wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(notice, width))
            assert set(model.scan(f"/*\n{wrapped}\n */\nthe sun is out")) == {family}
            both = model.scan(f"Copyright 2020 Ann. All rights reserved.\n\n{wrapped}\n")
            assert set(both) == {"All rights reserved", family}
    assert set(model.scan("Released under the MIT License.\nReleased under the BSD License.")) == {"MIT", "BSD"}


@pytest.mark.parametrize("notice, families", [
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", {"GPL-2.0"}),
    ("You may copy this under the terms of the GNU Lesser General Public License v2.1.", {"LGPL-2.1"}),
    ("Licensed under version 3 of the GNU Affero General Public License.", {"AGPL-3.0"}),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", {"CC-BY-ND"}),
    ("Licensed under CC BY-NC-SA 4.0.", {"CC-BY-NC-SA"}),
    ("Made available under the terms of the Eclipse Public License 2.0, which is available online.", {"EPL-2.0"}),
    ("Licensed under the Apache License, Version 1.1.", {"Apache-1.1"}),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", {"ISC"}),
    ("// SPDX-License-Identifier: MIT", {"MIT"}),
    # Licences that the scan doesn't know, and mentions that license nothing.
    ("Released under the GNU Free Documentation License 1.3.", set()),
    ("Licensed under CC BY-XY 4.0.", set()),
    ("The GNU General Public License version 3 was published in 2007.", set()),
    ("The MIT License is short. All rights of the reserved kind are rare.", set()),
])
def test_close_relatives_among_licenses(licences, notice, families):
    rain = "the rain is under way and all work is done " * 20
    for text in (notice, f"{rain}\n{notice}\n{rain}", f"{notice}\n\nReleased under the BSD License."):
        assert set(licences.scan(text)) - {"BSD"} == families
    assert "BSD" in licences.scan(text)


def test_license_probabilities_are_calibrated(licences):
    # Windows made up from other draws than those of training.
    usual = [["sun", "rain", "license", "terms", "under", "free"] * 5]
    x, y = licences._examples(usual, np.random.default_rng(99))
    stated = 1 / (1 + np.exp(-(x @ licences.weights * licences.scale + licences.shift)))
    for low in (0.0, 0.1, 0.5, 0.9):
        among = (stated >= low) & (stated < max(low * 1.8, 0.1) if low < 0.9 else stated >= low)
        assert abs(stated[among].mean() - y[among].mean()) < 0.15


def test_toxicity_on_unseen_texts(spark, none):
    # Made-up words stand for insults; each has forms that training never sees.
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in ("ba", "ko", "ri", "tu") for b in ("lan", "mer", "sof", "din", "pek")]

    def text(toxic: bool, ending: str) -> str:
        own = list(rng.choice(words, rng.integers(5, 150)))
        for _ in range(3 * toxic):
            own.insert(rng.integers(len(own) + 1), "grumpf" + ending)
        return " ".join(own)

    network = train([(text(k % 3 == 0, "abcdefg"[k % 7]), int(k % 3 == 0)) for k in range(600)])
    rows = [(k, text(k % 2 == 0, "xyz"[k % 3]), "a", "h", 0) for k in range(200)]
    got = score_toxicity(spark.createDataFrame([*rows, (1001, None, "a", "h", 0), (1003, "", "a", "h", 0)], DOCS), network).collect()
    assert np.mean([r.predicted == (r.doc_id % 2 == 0) for r in got]) > 0.95
    assert all(0 <= r.score <= 1 for r in got) and score_toxicity(none, network).count() == 0


def test_toxicity_in_text_without_spaces():
    assert words_of("a " + "b" * 60 + " c") == [b"a", b"b" * 60, b"c"]
    run = "".join(chr(0x4E00 + k) for k in range(200))
    pieces = words_of(run)
    grams = lambda word: {word[k : k + 6] for k in range(len(word) - 5)}
    assert max(map(len, pieces)) == 60 and set().union(*map(grams, pieces)) == grams(run.encode())
    # Random characters; one made-up phrase stands for an insult and comes late in the text.
    rng = np.random.default_rng(2)

    def text(toxic: bool) -> str:
        own = "".join(chr(0x4E00 + k) for k in rng.integers(300, size=rng.integers(60, 300)))
        return own + "\u9f8d\u9f9c\u9f9d" * toxic + own[:9]

    network = train([(text(k % 2 == 0), int(k % 2 == 0)) for k in range(300)])
    vocabulary, own = Vocabulary(), [words_of(text(k % 2 == 0)) for k in range(100)]
    numbers = [[vocabulary[w] for w in words] for words in own]
    scores = network.score(_worst(network, numbers, network.gates(network.inputs(list(vocabulary)))))
    assert np.mean((scores >= 0.5) == (np.arange(100) % 2 == 0)) > 0.95


def test_training_reads_whole_texts(spark, monkeypatch):
    texts = ["clean " * 5000 + f"late {k}" for k in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(8)], "doc_id int, toxic int")
    assert sorted(training_rows(docs, labels)) == sorted((t, k % 2) for k, t in enumerate(texts))
    monkeypatch.setattr(toxicity, "TRAIN_CHARS", 80_000)
    assert sorted(y for _, y in training_rows(docs, labels)) == [0, 0, 1, 1]
