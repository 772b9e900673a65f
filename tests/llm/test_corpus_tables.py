"""Token alignment, source mixing and phrase mining against plain restatements of what they compute.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelsmith.llm import phrases, queries
from panelsmith.llm.mixing import mix_sources, shuffled_queues, sized_documents, source_targets
from panelsmith.llm.token_alignment import Rows, load_tokenizers, read_tokenizers

SCHEMA = "doc_id long, text string, lang string, source string, size long, block string, n long, chance string"
WORDS = "amber birch cedar delta ember fjord grove heath".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ".", ",", "\n", " \t"]) for _ in range(words))


ODD = [
    None, "", " ", "\n.,", "one", "One two\tTHREE. one", "x" * 5000, "é日本🎉 naïve\x00 \x1c", "<|endoftext|> <s> </s> <unk> <0x41>", "a▁b",
    " leading", "trailing  ", "²½ Ünd", prose(1, 80), prose(1, 80), prose(2, 30000),
]


@pytest.fixture
def folder(spark, tmp_path):
    """Writes ``documents`` with columns whose names the operators use themselves; rows may repeat."""
    def write(rows):
        table = spark.createDataFrame([(k, text, lang, source, 1, "x", 2, "y") for k, text, lang, source in rows], SCHEMA)
        table.write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)
    return write


def test_sparse_product_equals_the_dense_one():
    rng = np.random.default_rng(3)
    one, other = rng.random((7, 9)) < 0.3, rng.random((9, 5)) < 0.4
    def rows(dense):
        return Rows(np.concatenate([[0], np.cumsum(dense.sum(axis=1))]), np.nonzero(dense)[1], dense.shape[1])
    row, column, value = rows(one).times(rows(other))
    found = np.zeros((7, 5), int)
    found[row, column] = value
    assert (found == one.astype(int) @ other.astype(int)).all()
    assert (rows(one).terms(rows(other)) == found.sum(axis=1)).all()
    assert (rows(one).transposed().columns == np.nonzero(one.T)[1]).all()


def plain_alignment(texts):
    """Overlaps of all pairs of tokens, tried one by one."""
    both, docs, counts = load_tokenizers(*read_tokenizers()), [], Counter()
    for text in texts:
        spans = []
        for (ids,), known in zip(both.tokens([text or ""]), (both.bytes_a, both.bytes_b)):
            ends = np.cumsum([0, *(len(known[k]) for k in ids)]).tolist()
            spans.append(list(zip(ends, ends[1:], ids)))
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        groups, low = [], 0
        for end in sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]}):
            groups.append("|".join(",".join(str(x[2]) for x in side if low <= x[0] < end) for side in spans))
            low = end
        docs.append((len(spans[0]), len(spans[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
        counts.update(links)
    highest = defaultdict(int)
    for (_, second), n in counts.items():
        highest[second] = max(highest[second], n)
    return [(a, b, g, len(x), sum(counts[y] == highest[y[1]] for y in x), sum(counts[y] for y in x), digest) for a, b, g, x, digest in docs]


def test_byte_level_tokens_equal_the_definition_for_every_character():
    definition, pieces = read_tokenizers()
    library, own = Tokenizer.from_str(definition), load_tokenizers(definition, pieces)
    library.encode_special_tokens = True
    texts = [f" a{c}b 1{c}2 !{c}? {c}" for c in map(chr, range(0x110000)) if not "\ud800" <= c < "\ue000"]
    for text in [*texts, *filter(None, ODD)]:
        assert own.encode_a(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_alignment(folder, spark):
    texts = [t if t is None else t[:3000] for t in ODD]
    root = folder([(k // 2 if k > 12 else k, t, None, None) for k, t in enumerate(texts)])
    found = queries.aligned_tokens(spark, root).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    expected = [(k // 2 if k > 12 else k, *row) for k, row in enumerate(plain_alignment(texts))]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert expected[9][1:] == (0, 0, 0, 0, 0, 0, ""), "a text that a tokenizer doesn't spell back has no tokens"


def test_token_alignment_of_long_texts_counts_every_byte(folder, spark):
    row = queries.aligned_tokens(spark, folder([(1, prose(2, 200_000), "en", "a"), (2, "x" * 300_000, "en", "a")])).collect()
    assert all(r.n_links >= max(r.n_a, r.n_b) and r.n_group_links >= r.n_links > 0 for r in row)


def test_mix_serves_every_source_near_its_target(folder, spark):
    rng = random.Random(5)
    rows = [(k, "w " * rng.randrange(60), None, rng.choice(["a", "a", "a", "b", "é", "", None])) for k in range(1500)]
    rows += [(9000, None, None, "a"), (9001, "", None, "no words"), (9002, " \t", None, "no words"), (rows[0][0], "w w w", None, "b")]
    root = folder(rows)
    found = queries.mixed_documents(spark, root).select("doc_id", "size", "source_size", "target", "taken").collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id, r.size) for r in found) == sorted((k, len((t or "").split())) for k, t, *_ in rows)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
    sizes, weight = defaultdict(int), {}
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        weight[source] = (5, 2, 1)[k % 3]
    target, full = {}, set()
    while len(target) < len(sizes):  # fill up the sources that exceed their limit, share the rest again
        left = 1.5 * sum(sizes.values()) - sum(target[s] for s in full)
        share = {s: left * weight[s] / sum(weight[x] for x in sizes if x not in full) for s in sizes if s not in full}
        over = {s for s in share if share[s] > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in over} if over else share
        full |= over
    of = {r["source"]: r["target"] for r in source_targets(sized_documents(spark.read.parquet(f"{root}/documents.parquet"))).collect()}
    assert of == pytest.approx(target)
    taken = defaultdict(int)
    for r in found:
        taken[r.source_size, round(r.target, 3)] += r.taken
    for source, size in sizes.items():
        assert abs(taken[size, round(target[source], 3)] - target[source]) <= 60
    assert sorted(map(tuple, found)) == sorted(map(tuple, queries.mixed_documents(spark, root).select("doc_id", "size", "source_size", "target", "taken").collect()))


def test_mix_is_one_sequence_in_order_of_finish(folder, spark):
    sized = sized_documents(spark.read.parquet(folder([(k, "w " * (k % 7), None, "ab"[k % 2]) for k in range(400)]) + "/documents.parquet"))
    mix = mix_sources(shuffled_queues(sized), source_targets(sized)).orderBy("place").collect()
    place = 0
    for before, row in zip([None, *mix], mix):
        place += row["size"]
        assert row["place"] == place and (before is None or before["finish"] <= row["finish"])


def plain_phrases(rows, most):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[j : j + k]) for j in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        absorbed = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        found = []
        for p in often.keys() - absorbed:
            score, cut = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, k, p.decode(), -a, left, right, n, -score) for k, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("budget", [1_000_000, 40, 3])
def test_phrases(folder, spark, monkeypatch, budget):
    """Small budgets make the trees of frequent words, then those of frequent pairs, spread over several groups."""
    monkeypatch.setattr(phrases.phrase_counts, "__defaults__", (3, 10, budget))
    monkeypatch.setattr(phrases, "PART_BYTES", 2000)
    rows = [(k, prose(k % 40, 90) + " the end of the line", ("en", "de", None)[k % 3], None) for k in range(90)] + [(k, t, None, None) for k, t in enumerate(ODD)]
    found = queries.collocations(spark, folder(rows), 25).collect()
    assert sorted(map(tuple, found)) == plain_phrases([(r[2], r[1]) for r in rows], 25)


def test_divided_prefixes_keep_many_next_words_in_a_row(spark, monkeypatch):
    """A frequent word with many different successors is divided into a few shares, not into a row for each successor."""
    sizes, store = {}, phrases.stored

    def counted(df, name):
        table = store(df, name)
        sizes[name] = table.count()
        return table

    monkeypatch.setattr(phrases, "stored", counted)
    docs = spark.createDataFrame([(". ".join(f"the w{k} end" for k in range(600)), "en")] * 10, "text string, lang string").coalesce(1)
    fragments = store(phrases.suffix_fragments(docs), "fragments")
    found = {r.phrase: r["count"] for r in phrases.phrase_counts(fragments, budget=400).collect()}
    assert found["the"] == 6000 and all(found[f"the w{k}"] == found[f"the w{k} end"] == 10 for k in range(600))
    assert sizes.pop("phrase-counts") == len(found) == 2 + 4 * 600
    assert max(sizes.values()) <= 300, sizes


def test_scores_beyond_64_bits_are_exact(spark):
    a, left, right = 3 * 10**12 + 1, 7 * 10**12, 4 * 10**12 + 3
    counts = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right)], "lang string, phrase string, words int, count long")
    assert phrases.scored_phrases(counts).first()["score"] == 10**6 * a * a // (left * right)


def test_empty_tables(folder, spark):
    root = folder([])
    for job in (queries.aligned_tokens, queries.mixed_documents, queries.collocations):
        assert job(spark, root).collect() == []
