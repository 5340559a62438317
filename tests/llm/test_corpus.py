"""Corpus operators against direct versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from cellar.llm import bpe, chat, language, mixing, quality, records, shingle_join, suffix_dedup, template, topk, vector_dedup
from cellar.llm.components import connected_components

WORDS = "the cat sat on a mat and then it ran off to see what lay beyond old green hills near town".split()


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list:
    """Ids and texts: copies, near copies, a shared passage, a long text, null, empty and blank ones."""
    base, passage = prose(120, 1), prose(60, 2)
    near = base.split()
    near[60] = "changed"
    return [(0, base), (1, base), (2, " ".join(near)), (3, passage + " " + prose(80, 3)), (4, prose(70, 4) + "\n" + passage),
            (5, None), (6, ""), (7, " \n\t"), (8, "Été 日本 🙂 it's"), (9, "one two"), (10, "ONE  two"), (11, prose(20_000, 5)), (12, "ab" * 300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "s", "clash") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, score string")


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def library_ids(texts) -> dict:
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts}


def test_repeated_strings_match_a_count_of_all_windows(docs, texts):
    data = {i: (t or "").encode() for i, t in texts}
    seen: dict[bytes, int] = {}
    for b in data.values():
        for k in range(len(b) - 199):
            seen[b[k:k + 200]] = seen.get(b[k:k + 200], 0) + 1
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(docs).collect()}
    for i, b in data.items():
        gone = np.zeros(len(b), dtype=bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(b), gone.sum(), hashlib.sha256(kept).hexdigest())
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def similar_by_all_pairs(texts):
    """Size of the set and smallest linked id of each text, from comparing all pairs."""
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group, changed = {i: i for i in sets}, True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_texts_match_all_pairs(docs, texts):
    got = {r[0]: (r[1], r[2]) for r in shingle_join.similar_texts(docs).collect()}
    assert got == similar_by_all_pairs(texts)
    assert shingle_join.similar_texts(docs.limit(0)).count() == 0


def test_similar_texts_in_a_large_group_of_variants(spark, monkeypatch):
    """Variants of one text, many of them just above or below the threshold, spread over several blocks."""
    monkeypatch.setattr(shingle_join, "BLOCK_GRAMS", 1000)
    monkeypatch.setattr(shingle_join, "ASKING", 20)
    r, base, texts = random.Random(3), [f"w{n}" for n in range(90)], []
    for i in range(120):
        words = list(base)
        for at in r.sample(range(90), r.randint(1, 4)):
            words[at] = r.choice(["x", "y"])
        texts.append((i, " ".join(words)))
    wanted = similar_by_all_pairs(texts)
    assert 1 < len({group for _, group in wanted.values()}) < 100
    got = {r[0]: (r[1], r[2]) for r in shingle_join.similar_texts(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert got == wanted


def test_divide_skip_counts_occurrences():
    r = random.Random(0)
    lists = [sorted(r.sample(range(60), k)) for k in (3, 40, 8, 50, 5, 30)]
    for least in range(1, 7):
        found, counts = shingle_join.divide_skip([np.array(x, dtype=np.int64) for x in lists], least)
        wanted = {n: c for n in range(60) if (c := sum(n in x for x in lists)) >= least}
        assert dict(zip(found.tolist(), counts.tolist())) == wanted


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


@pytest.fixture(scope="module")
def vectors() -> list:
    r = np.random.default_rng(0)
    points = r.normal(size=(60, 8))
    rows = [(i, int(i % 2), p.tolist()) for i, p in enumerate(points)]
    rows += [(100 + i, int(i % 2), (points[i] + r.normal(size=8) * 0.05).tolist()) for i in range(30)] + [(200, 0, rows[0][2]), (201, 0, rows[0][2])]
    return rows + [(300, None, rows[0][2]), (301, 0, None), (302, 0, [0.0] * 8), (303, 0, [float("nan")] * 8), (304, 0, [None] * 8), (305, 0, [1.0, 2.0]), (306, 0, [])]


@pytest.mark.parametrize("cell", [vector_dedup.CELL, 4])
def test_vector_groups_match_all_pairs(spark, vectors, monkeypatch, cell):
    monkeypatch.setattr(vector_dedup, "CELL", cell)  # a small one gives the labels several cells
    usable = {i: (l, np.array(v)) for i, l, v in vectors if l is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: [j for j, (m, w) in usable.items() if i != j and l == m and len(v) == len(w)
                 and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98] for i, (l, v) in usable.items()}
    group = {i: i for i, _, _ in vectors}
    for _ in group:
        for i, js in links.items():
            for j in js:
                group[i] = group[j] = min(group[i], group[j])
    table = spark.createDataFrame(vectors, "id bigint, label int, vector array<double>")
    got = {r["id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert got == {i: (len(links.get(i, [])), group[i], group[i] == i) for i in group}
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_top_k_matches_all_scores(spark):
    r = np.random.default_rng(1)
    rows = [(i, r.integers(-9, 9, 6).tolist()) for i in range(80)] + [(80, [1] * 6), (81, [1] * 6), (82, None), (83, [None] * 6)]
    table = spark.createDataFrame(rows, "id bigint, weights array<bigint>")
    usable = {i: np.array(w) for i, w in rows[:82]}
    got = topk.top_k(table, table.filter("id % 10 = 0"), 5).collect()
    want = [(q, n + 1, i, s) for q in range(0, 81, 10) for n, (s, i) in enumerate(
        sorted(((int(usable[q] @ w), i) for i, w in usable.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert sorted(map(tuple, got)) == want


def test_encoding_equals_the_library_and_decodes(docs, texts, tokenizer):
    ids = docs.select("doc_id", bpe.encode(docs["text"], tokenizer).alias("ids"))
    got = {r[0]: np.frombuffer(r[1], "<u4").tolist() for r in ids.collect()}
    assert got == library_ids(texts)
    encoder = bpe.encoder_of(tokenizer)
    odd = ["aaaaaaa" * 30, "thththinin", "<|endoftext|>x", "a\x1cb", "it's 'LL ΑΣ İ"]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(odd)] == list(library_ids(enumerate(odd)).values())


def test_records_read_back_in_order(docs, texts, tokenizer):
    index = records.with_starts(records.write_records(docs, tokenizer, 2))
    start = 0
    got = {r["doc_id"]: r for r in records.read_records(index).collect()}
    for i, ids in library_ids(texts).items():
        assert (got[i]["start"], np.frombuffer(got[i]["ids"], "<u4").tolist()) == (start, [*ids, 2])
        start += len(ids) + 1
    assert records.masked_crcs([b"123456789"]) == [((0xE3069283 >> 15 | 0xE3069283 << 17) + 0xA282EAD8) & 0xFFFFFFFF]


def test_mixture_meets_weights_and_moves_shortages_to_siblings(spark):
    rows = [(i, "one two three four five six seven eight nine ten", *k) for i, k in enumerate(
        [("web", "en")] * 300 + [("web", "de")] * 10 + [("books", None)] * 300)] + [(900, None, "web", "en"), (901, " ", "web", "en")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, domain string, lang string")
    got = mixing.mix(table, [table["domain"], table["lang"]], {"web/de": 1.0, "web/en": 1.0}, budget=2000, max_epochs=2)
    copies = {(r[0], r[1]): r[2] for r in got.groupBy("domain", "lang").agg({"copies": "sum"}).collect()}
    assert copies == {("web", "de"): 20, ("web", "en"): 80, ("books", None): 100}
    assert mixing.mix(table.limit(0), [table["domain"]], {}).count() == 0


def test_languages_are_told_apart_within_a_text():
    english, german = "the house and the garden of this town ", "der garten und das haus dieser stadt "
    model = language.fit([english * 5, german * 5] * 20, ["en", "de"] * 20)
    labels, scores = model.predict([english * 3, german * 3, "", "12 !", german])
    assert labels == ["en", "de", "und", "und", "de"] and all(0 <= s <= 1 for s in scores)
    mixed = language.split_words([english + german])
    assert model.word_labels(mixed).argmax(axis=1).tolist() == [1] * 8 + [0] * 7


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_word_labels_depend_on_the_whole_text(monkeypatch, stretch):
    """Probabilities equal those of forward-backward over every text in one piece, word by word."""
    monkeypatch.setattr(language, "STRETCH", stretch)
    texts = ["the house and the garden " * 3, "der garten", "und", "das haus dieser stadt and the town " * 4]
    model = language.fit(texts * 10, ["en", "de", "de", "de"] * 10)
    words = language.split_words(texts)
    scores, move, found = model.word_scores(words), np.exp(model.transitions), model.word_labels(words)
    for text in range(len(texts)):
        local = np.exp(scores[words.text == text])
        ahead, back = [local[0]], [np.ones(2)]
        for x in local[1:]:
            ahead.append((ahead[-1] @ move) * x)
        for x in local[:0:-1]:
            back.insert(0, move @ (x * back[0]))
        both = np.array(ahead) * np.array(back)
        np.testing.assert_allclose(found[words.text == text], both / both.sum(axis=1, keepdims=True), atol=1e-9)


def test_mixing_ignores_blank_texts_and_tells_names_with_slashes_apart(spark):
    rows = [(0, "\n\t\r\n", "a", "b"), (1, "one two", "a/b", "c"), (2, "one two", "a", "b/c"), (3, None, "a", "b"), (4, "", "a", "b")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, domain string, source string")
    got = mixing.mix(table, [table["domain"], table["source"]], {"a%2Fb": 1.0}, max_epochs=1)
    assert sorted((r["doc_id"], r["copies"]) for r in got.collect()) == [(1, 1), (2, 1)]


def test_the_pipeline_keeps_columns_of_any_name(spark):
    names = ["score", "copies", "lang_pred", "given_id", "found"]
    rows = [(i, prose(40 + i, 100 + i), "en", "web", 9, *names) for i in (1, 2, 3, 3)] + [(None, prose(20_000, 7), None, None, None, *names)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns[5:] == names and all(tuple(r)[5:] == tuple(names) for r in docs.collect())
        assert docs.count() > 0 and stage(spark, docs.limit(0), "").count() == 0


def test_languages_of_odd_rows(docs):
    found = language.identify(docs, language.fit_on(docs.select("doc_id", "text", "lang"), docs["doc_id"] >= 0)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] in (1, 5, 6, 7)} == {1: "en", 5: "und", 6: "und", 7: "und"}


def test_documents_without_any_language_label_stay(spark):
    rows = [(0, "the cat"), (1, "12 日本"), (2, None), (3, ""), (4, "12 !")]
    table = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id bigint, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.identify_languages(spark, table, "").collect())) == [(0, "the cat", None), (1, "12 日本", None)]


def test_quality_from_labels(spark):
    rows = [(i, prose(50, i) if i % 2 else "### $$$ | " * 20, "en", "s") for i in range(200)] + [(500, None, None, None), (501, "", None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(81, None)], "doc_id bigint, quality int")
    got = {r["doc_id"]: r["kept"] for r in quality.score_quality(table, labels).collect()}
    assert len(got) == 202 and all(got[i] == bool(i % 2) for i in range(200))
    assert {r["score"] for r in quality.score_quality(table, labels.limit(0)).collect()} == {0.5}


def test_quality_is_told_by_words_alone_on_documents_never_labelled(spark):
    good, bad = "river stone harvest window letter".split(), "casino winner jackpot bonus lottery".split()
    rows = [(i, " ".join(random.Random(i).choices(good if i % 2 else bad, k=60)), "en", "s") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id bigint, quality int")
    got = {r["doc_id"]: r["kept"] for r in quality.score_quality(table, labels).collect()}
    assert sum(got[i] == bool(i % 2) for i in range(100, 400)) >= 295


def test_quality_shuffles_no_views(spark, monkeypatch, capsys):
    table = spark.range(60).selectExpr("id as doc_id", "if(id % 2 = 0, 'river stone harvest', 'casino winner jackpot') as text", "'en' as lang", "'s' as source")
    labels = spark.range(20).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    fetch = type(table).toPandas
    monkeypatch.setattr(type(table), "toPandas", lambda df: (df.explain("formatted"), fetch(df))[1])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more labels than fit into a broadcast
    try:
        assert quality.score_quality(table, labels).count() == 60
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not [columns for columns in shuffled if "content#" in columns]


def test_templates_are_sandboxed_and_fold_constants():
    render = template.compile_template("{% if 1 + 1 == 2 %}a{{ 'b' + 'c' }}{% else %}x{% endif %}{% for i in xs %}{{ i.n }}{% endfor %}")
    assert "".join(t for t, _ in render({"xs": [{"n": 1}, {"n": None}, {}]})) == "abc1"
    for bad in ("{{ f() }}", "{{ [x for x in y] }}", "{% include x %}", "{% for a in b %}"):
        with pytest.raises(template.TemplateError):
            template.compile_template(bad)
    with pytest.raises(template.TemplateError):
        [*template.compile_template("{{ x.__class__ }}")({"x": 1})]


def test_conversations_read_back(spark):
    # Turns made up for the test; they hold control strings on purpose.
    turns = [(1, 1, "assistant", "<|end|>\n&l </s>"), (1, 0, "user", "[INST] hi"), (2, 0, None, None), (2, None, "assistant", "x" * 10)]
    got = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).collect()}
    assert [*chat.read_turns(iter([got[1]["text"]]))] == [("user", "[INST] hi"), ("assistant", "<|end|>\n&l </s>")]
    assert [*chat.read_turns(iter([got[2]["text"]]))] == [("assistant", "x" * 10), ("", "")]
    assert [chat.unescape(got[1]["text"][s["start"]:s["stop"]]) for s in got[1]["learned"]] == ["<|end|>\n&l </s>"]


def prepared(spark, folder, rows) -> list:
    """Ids and token ids of what the whole preparation keeps; every row has a source of its own."""
    rows = [(i, text, "en", f"s{n}", len(text)) for n, (i, text) in enumerate(rows)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    table.write.parquet(f"{folder}/documents.parquet")
    return sorted(((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in corpus_pipeline.run(spark, str(folder)).collect()), key=repr)


def test_preparation_keeps_each_document_once(spark, tmp_path):
    long, short, same_id = (5, prose(80, 20)), (6, prose(12, 21)), (6, prose(70, 22))
    once = [long, short, same_id, (7, prose(75, 23)), (None, prose(72, 24)), (None, prose(15, 25))]
    wanted = [(i, library_ids([(0, text)])[0]) for i, text in once]
    assert prepared(spark, tmp_path, [*once, long, short, (None, long[1])]) == sorted(wanted, key=repr)
