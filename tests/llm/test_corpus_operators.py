"""Corpus operators on small tables against plain restatements of what they compute.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelsmith.llm import language, near_dedup, quality, toxicity
from panelsmith.llm.bpe import vocabulary
from panelsmith.llm.decontamination import find_contamination
from panelsmith.llm.exact_dedup import exact_duplicates, grace_groups
from panelsmith.llm.labelled import labelled_texts
from panelsmith.llm.near_dedup import near_duplicates
from panelsmith.llm.personal_data import disguised_spans, find_personal_data, plain_spans
from panelsmith.llm.sharding import shuffled_shards
from panelsmith.llm.token_counts import count_tokens, read_definition
from panelsmith.llm.tree_encoding import encode_and_decode, encode_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string"
WORDS = "amber birch cedar delta ember fjord grove heath islet jetty kelp lagoon marsh north ocean pine quay reef shore tide".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en" if k % 3 else None, None, None if t is None else len(t), "x") for k, t in enumerate(texts)], DOCS)


ODD = [None, "", " \t\n", "one", "one two three", "\x1c odd \x00 marks!", "é" * 3000, prose(1, 60), prose(1, 60), prose(2, 20000)]


def test_shards_hold_all_rows_evenly_and_repeat(spark):
    docs = table(spark, [*ODD, *(prose(k, 5) for k in range(40))])
    runs = [{(r["doc_id"], r["shard"], r["slot"]) for r in shuffled_shards(d, shards=4, bucket_bytes=2000).collect()} for d in (docs, docs.repartition(3))]
    assert runs[0] == runs[1] and len(runs[0]) == 50
    slots = defaultdict(list)
    for _, shard, slot in runs[0]:
        slots[shard].append(slot)
    assert sorted(map(len, slots.values())) == [12, 12, 13, 13]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_exact_duplicates_keep_the_longest_then_the_first(spark):
    texts = [*ODD, "a b", "ab", "a  b", "A b", "ab"]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in exact_duplicates(table(spark, texts)).collect()}
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), k))
    assert got == {
        k: (min(g)[1], len(g), min(g)[1] == k, hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for _, k in g
    }


def test_grace_groups_spill_and_compare_content():
    rng = random.Random(4)
    records = [(hashlib.sha256(t).digest(), t, (n,)) for n, t in enumerate(b"%d" % rng.randrange(300) * 50 for _ in range(2000))]
    # Equal digests don't make texts equal.
    records += [(b"\0" * 32, b"first", (-1,)), (b"\0" * 32, b"second", (-2,))]
    found = {content: sorted(m[0] for m in members) for _, content, members in grace_groups(iter(records), table_bytes=4000)}
    expected = defaultdict(list)
    for _, content, member in records:
        expected[content].append(member[0])
    assert found == {k: sorted(v) for k, v in expected.items()}


def near_classes(texts):
    """The smallest member of every text's class, from the similarities of all pairs."""
    shingles = []
    for t in texts:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        shingles.append(Counter(tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))) if w else Counter())
    parent, size = list(range(len(texts))), [s.total() for s in shingles]

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(texts)):
        for b in range(a):
            if (shared := (shingles[a] & shingles[b]).total()) and shared >= 0.8 * (size[a] + size[b] - shared):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {k: root(k) for k in range(len(texts))}


def test_near_duplicates_match_all_pairs(spark):
    texts = list(ODD)
    for base in range(12):
        words = prose(100 + base, 90).split()
        texts.append(" ".join(words))
        for change in range(12):
            words[(7 * change + base) % 90] = "changed"
            texts.append(" ".join(words) + "." * change)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(table(spark, texts)).collect()}
    assert got == near_classes(texts)


def test_no_link_is_lost_among_many_alike_texts(spark, monkeypatch):
    """Every text is alike to one other, and almost so to the rest, which shares its buckets."""
    monkeypatch.setattr(near_dedup, "SPLIT_PASSES", 0)
    rng, texts = random.Random(5), []
    for family in range(60):
        words = prose(50, 460).split()
        for place in rng.sample(range(5, 450, 5), 7):
            words[place] = f"new{family}"
        texts += [" ".join(words), " ".join([*words, "end"])]
    expected = near_classes(texts)
    assert len(set(expected.values())) > 40
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates(table(spark, texts)).collect()} == expected


def test_texts_just_under_the_similarity_are_ruled_out_before_their_shingles_are_fetched(spark, monkeypatch):
    """Every text is alike to one other at 0.8 or more and to all the rest at 0.7 to 0.8; only the first are worth a full check."""
    monkeypatch.setattr(near_dedup, "SPLIT_PASSES", 0)
    rng, base, texts = random.Random(6), prose(51, 460).split(), []
    for family in range(60):
        words = list(base)
        for place in rng.sample(range(5, 450, 5), 14):
            words[place] = f"new{family}"
        texts += [" ".join(words), " ".join([*words, "end"])]
    pairs, found = near_dedup._open_pairs, []

    def counted(*tables):
        found.append(pairs(*tables))
        return found[-1]

    monkeypatch.setattr(near_dedup, "_open_pairs", counted)
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates(table(spark, texts)).collect()} == near_classes(texts)
    assert found[0].count() <= 2 * len(texts)


def test_contamination_matches_every_window(spark):
    passage = prose(7, 30).split()
    texts = [*ODD, " ".join(passage[3:13]), "Pre " + ", ".join(passage[3:12]) + " post", prose(8, 40) + " " + " ".join(passage).upper(), "say short item! now", "gone"]
    items = [("a", " ".join(passage)), ("b", " ".join(passage[5:20])), ("c", "Short item"), ("d", None), ("e", "..."), ("c", "gone")]
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in find_contamination(table(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in t or ""))
    for k, t in enumerate(texts):
        words, hit, found = split(t), set(), set()
        for item, text in items:
            own = split(text)
            n = min(10, len(own))
            windows = {tuple(own[a : a + n]) for a in range(len(own) - n + 1)} if n else set()
            for a in range(len(words) - n + 1):
                if tuple(words[a : a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found.add(item)
        assert got[k] == (len(words), len(hit), sorted(found), bool(hit)), t


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_tokens_match_the_tokenizer_library(spark, tokenizer):
    texts = [*ODD, "They'll SAY <|endoftext|>x ΣΑΣ İ", "ab" * 5000, "aaa" * 777, "日本語 😀😀 1234"]
    coded = {r["doc_id"]: r for r in encode_and_decode(table(spark, texts), read_definition()).collect()}
    counted = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(table(spark, texts), read_definition()).collect()}
    for k, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(coded[k]["token_ids"], "<u4").tolist() == ids
        assert coded[k]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
        assert counted[k] == (len((t or "").encode()), len(ids))


def test_joined_halves_equal_one_merge():
    vocab, rng = vocabulary(read_definition()), random.Random(2)
    words = ["".join(rng.choice("theinrandso") for _ in range(n)) for n in (1, 5, 9, 33, 200, 1001)]
    symbols, offsets = vocab.merge(*vocab.symbols(words))
    assert [w.tolist() for w in encode_words(vocab, words, leaf=4)] == [w.tolist() for w in np.split(symbols, offsets[1:-1])]


def test_personal_data_plain_and_disguised(spark):
    # Invented addresses and numbers; the card number is a well-known test number.
    text = "Ask ann.b@mail.example.org, 10.0.0.256, 10.0.0.25, +44 20 7946 0958 or 4111 1111 1111 1111."
    assert [(k, text[a:b]) for k, a, b in plain_spans(text)] == [
        ("email", "ann.b@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958")]
    hidden = "é: bob (at) example [dot] com; jоhn@exаmple.com; carl at example dot org; look at this dot"
    assert [hidden[a:b] for _, a, b in disguised_spans(hidden)] == ["bob (at) example [dot] com", "jоhn@exаmple.com", "carl at example dot org"]
    found = find_personal_data(table(spark, [*ODD, text])).collect()
    assert len(found) == len(ODD) + 1 and [r["n_email"] for r in found if r["doc_id"] == len(ODD)] == [1]
    assert all(r["spans"] == "" for r in found if r["doc_id"] < len(ODD))


def test_personal_data_in_other_alphabets(spark):
    # Invented sentences and addresses; some letters look like Latin ones in one case only.
    texts = ["Привет, как твои дела в Москве?", "Η τιμή του βιβλίου με έκπτωση", "a layer of 5 µm", "Пишите нам: jоhn (at) example.com", "FİVE one: +44 seven nine one one one two three four ſix fİve"]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(table(spark, texts)).collect()}
    cut = lambda k: [texts[k][int(a) : int(b)] for _, a, b in (s.split(":") for s in found[k].split(",") if s)]
    assert [cut(k) for k in range(5)] == [[], [], [], ["jоhn (at) example.com"], ["+44 seven nine one one one two three four ſix fİve"]]


def test_personal_data_disguised_in_part(spark):
    # Invented addresses and numbers: a part of each is a plain identifier already.
    texts = ["bob@mail.example [dot] com", "jоhn@example.com", "+44 7911 1234 five six seven", "ann@mail.example"]
    found = {r["doc_id"]: r for r in find_personal_data(table(spark, texts)).collect()}
    assert [found[k]["plain"] for k in range(4)] == ["email:0:16", "email:2:16", "phone:0:13", "email:0:16"]
    assert [found[k]["spans"] for k in range(4)] == ["email:0:16,email:0:26", "email:0:16,email:2:16", "phone:0:13,phone:0:28", "email:0:16"]


@pytest.mark.parametrize("number", ["+44 7911 1234 five six", "+44 7911 one 2 three 4 five 6", "+44 7911 12345 six-7", "+44 7911 1234 five six seven"])
@pytest.mark.parametrize("after", ["", ".", "\n", " today"])
def test_short_and_mixed_runs_of_spelled_digits(number, after):
    # Invented numbers.
    text = "Ring " + number + after
    assert [text[a:b] for _, a, b in disguised_spans(text)] == [number]


def test_spoken_dots_before_digits():
    # Invented addresses.
    text = "Host 192 dot 168 dot 0 dot 12 runs version 2 dot 5; ask carl at mail dot 3example dot org, not 300 dot 1 dot 1 dot 1"
    assert [(k, text[a:b]) for k, a, b in disguised_spans(text)] == [("ip", "192 dot 168 dot 0 dot 12"), ("email", "carl at mail dot 3example dot org")]


def test_clause_patterns():
    read = lambda text: toxicity.GRAMMAR.read(text.split())
    assert read("target x insult")[-1] == toxicity.AIMED
    assert read("target negation insult")[-1] == toxicity.DENIED
    assert read("report target x insult")[-1] == toxicity.REPORTED
    assert read("threat target")[-1] == toxicity.AIMED_THREAT


def test_toxicity_learns_new_insults(spark):
    # "zorbik" is an invented insult that only the labels reveal.
    rows = [(int(k % 4 == 0), prose(k, 40) + (" zorbikly." if k % 4 == 0 else "")) for k in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "label int, text string"))
    texts = [*ODD, prose(900, 30) + " zorbiked", prose(901, 30), "You are a worthless idiot."]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table(spark, texts), model).collect()}
    assert [scores[len(ODD) + k] >= 0.5 for k in range(3)] == [True, False, True]
    assert all(scores[k] < 0.5 for k in range(len(ODD)))
    assert toxicity.train(spark.createDataFrame([], "label int, text string")).scores(np.zeros((1, 5)))[0] < 0.5


def test_quality_separates_noise_from_prose(spark):
    noise = lambda k: " ".join(w + "%%%" for w in prose(k, 50).split())
    rows = [(k % 2, prose(k, 50) if k % 2 else noise(k)) for k in range(300)]
    machine = quality.train(spark.createDataFrame(rows, "label int, text string"), [])
    texts = [*ODD, *(prose(k, 70) for k in range(900, 910)), *(noise(k) for k in range(920, 930))]
    scores = {r["doc_id"]: r["quality_score"] for r in quality.score_quality(table(spark, texts), machine, []).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    assert all((scores[len(ODD) + k] >= 0.5) == (k < 10) for k in range(20))


def test_pair_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    machine = quality.Machine(np.zeros((0, 11)), 0.3, rng.normal(size=6), rng.normal(size=(6, 4)))
    x = rng.normal(size=6)
    direct = 0.3 + machine.weights @ x + sum(machine.vectors[i] @ machine.vectors[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert np.isclose(machine.margins(np.arange(6), x, np.array([0, 6]))[0][0], direct)


def test_languages_and_unreadable_texts(spark):
    # Invented languages, told apart by their letters.
    make = lambda letters, seed: " ".join("".join(random.Random(seed * 99 + n).choices(letters, k=5)) for n in range(30))
    alphabets = {"xa": "abcde", "xb": "fghij", "xc": "klmno", "xd": "pqrst", "xe": "uvwxy", "xf": "éèàùç"}
    rows = [(k, make(alphabets[name], k), name) for k, name in enumerate(list(alphabets) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    from pyspark.sql import functions as F

    model = language.train(docs, F.col("doc_id") >= 30)
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()}
    assert got == {k: name for k, _, name in rows}
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(table(spark, [None, "", "12 !?", "½ ² ①", "_"]), model).collect()}
    assert set(odd.values()) == {("und", 0.0)}


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    for found in (shuffled_shards(empty), exact_duplicates(empty), near_duplicates(empty), find_contamination(empty, items),
                  find_personal_data(empty), count_tokens(empty, read_definition()), encode_and_decode(empty, read_definition())):
        assert found.count() == 0
    assert find_contamination(table(spark, ODD), items.limit(0)).where("contaminated").count() == 0


def test_candidates_of_a_large_group_that_is_alike_but_not_near_grow_with_its_rows(spark, monkeypatch):
    """Every text shares most of one base text, and no two reach the similarity of near copies but for the planted pairs."""
    rng, base = random.Random(4), prose(9, 400).split()
    texts = []
    for k in range(300):
        words = list(base)
        for at in rng.sample(range(0, 400, 5), 7):
            words[at] = f"own{k}x{at}"
        texts.append(" ".join(words))
    texts += [t + " and a few more words" for t in texts[:20]]
    checked, links = [], near_dedup._links

    def counted(pairs, shingles):
        checked.append(pairs.count())
        return links(pairs, shingles)

    monkeypatch.setattr(near_dedup, "_links", counted)
    found = {r.doc_id: r.class_id for r in near_duplicates(table(spark, texts)).collect()}
    assert found == near_classes(texts)
    assert max(checked) <= 2 * near_dedup.BANDS * len(texts), "each text meets two leaders in every band at the most"


def test_a_long_run_of_spaces_is_read_once():
    line = "а" + " " * 1_000_000 + "x" + " " * 100_000 + "(at)" + "\t" * 100_000
    began = time.perf_counter()
    disguised_spans(line)
    assert time.perf_counter() - began < 5
    # An invented address; brackets follow each other with spaces between them.
    assert disguised_spans("ann   [at]   mail  [dot]  example") == [("email", 0, 33)]


def test_classifiers_read_documents_with_a_column_of_labels(spark):
    docs = table(spark, [prose(k, 20) for k in range(30)]).withColumn("label", F.lit("x")).withColumn("toxic", F.lit(1))
    labels = spark.createDataFrame([(k, k % 2, k % 2) for k in range(30)], "doc_id long, quality int, toxic int")
    sample = labelled_texts(docs, labels, "toxic", F.lit(True), 100, ["text"])
    assert sample.columns == ["label", "text"] and {r.label for r in sample.collect()} == {0, 1}
