"""The corpus operators against brute force, exact round trips and the tokenizer libraries.

All texts, addresses and passwords here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (jaccard_join, merge_dropout, mixing, near_vectors, quality_rules, repeated_bytes,
                           sharding, surrogates, token_counts)

ODD = [None, "", "  ", "a b", "A  b", "a b", "one two three four five"]
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def table(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def near_copies():
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    out = list(ODD)
    for group in range(12):
        base = r.choices(vocabulary, k=r.choice([5, 8, 30, 80, 200]))
        for _ in range(130 if group < 2 else r.choice([1, 3, 5])):
            words = list(base)
            for _ in range(r.randrange(6)):
                words[r.randrange(len(words))] = r.choice(vocabulary)
            out.append(" ".join(words))
    r.shuffle(out)
    return out


def test_jaccard_components_equal_brute_force(spark):
    texts = near_copies()
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = jaccard_join.components(table(spark, texts).select("doc_id", "text"), jaccard_join.Similarity()).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), find(i)) for i in range(len(texts))}


def test_candidates_grow_with_the_copies_of_a_text_not_with_their_square(spark, monkeypatch):
    r = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(600):  # made-up copies, each with up to five words of its own
        words = list(base)
        for at in r.sample(range(150), r.randrange(6)):
            words[at] = f"x{i}y{at}"
        texts.append(" ".join(words))
    asked, narrowed = [], jaccard_join._narrowed

    def counted(pairs, docs, like):
        asked.append(pairs.count())
        return narrowed(pairs, docs, like)

    monkeypatch.setattr(jaccard_join, "_narrowed", counted)
    got = jaccard_join.components(table(spark, texts).select("doc_id", "text"), jaccard_join.Similarity())
    assert got.count() == 600
    assert sum(asked) < 20 * 600


def test_long_texts_that_share_a_passage_are_not_compared_in_pairs(spark, monkeypatch):
    r = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(100))
    texts = [" ".join(f"w{r.randrange(10**9)}" for _ in range(3000)) + " " + passage for _ in range(150)]  # made-up words
    asked, narrowed = [], jaccard_join._narrowed

    def counted(pairs, docs, like):
        asked.append(pairs.count())
        return narrowed(pairs, docs, like)

    monkeypatch.setattr(jaccard_join, "_narrowed", counted)
    got = jaccard_join.components(table(spark, texts).select("doc_id", "text"), jaccard_join.Similarity())
    assert got.where("component_id = doc_id").count() == 150
    assert sum(asked) < 10 * 150


def test_repeated_bytes_equal_brute_force(spark):
    r = random.Random(5)
    noise = lambda n: "".join(r.choices("abcdefgh é", k=n))
    shared = [noise(n) for n in (150, 190, 200, 230, 260, 900)]
    texts = [*ODD, "x" * 199, "y" * 200, "z" * 201, "ab " * 300, shared[5], shared[5], shared[1], shared[1]]
    texts += ["".join(noise(r.choice([1, 30, 300])) + r.choice([r.choice(shared), ""]) for _ in range(3)) for _ in range(60)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))

    def expected(d):
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        starts = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        return len(d), sum(gone), starts, hashlib.sha256(bytes(c for c, g in zip(d, gone) if not g)).hexdigest()

    got = {r["doc_id"]: tuple(r)[1:5] for r in repeated_bytes.removed_spans(table(spark, texts)).collect()}
    assert got == {i: expected(d) for i, d in enumerate(data)}


def test_token_counts_equal_the_library():
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    r = random.Random(1)
    signs = [chr(i) for i in [*range(0x24F), *range(0x370, 0x4FF), 0x2019, 0x3042, 0x4E2D, 0x1F600]] + list(" '\nstdmrevl") * 40
    texts = ["".join(r.choices(signs, k=r.randrange(30))) for _ in range(5000)] + ["a<|endoftext|>b", ""]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.TokenCounter(path).count(texts) == want


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_merge_dropout_is_lossless_and_equals_the_library_without_dropout(spark):
    from sentencepiece import SentencePieceProcessor

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    texts = [t or "" for t in near_copies()[:80]] + ["Hello  world", " a\tb\n\nc ", "日本語 \x00 😀", "the▁x"]
    library = SentencePieceProcessor(model_file=path)
    ids, ends = merge_dropout.MergeDropout(path, 0).encode(texts, [0] * len(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends[:-2], ends[1:-1])] == library.encode(texts[:-1])
    got = merge_dropout.encode(table(spark, [*texts, None]), path, rate=0.3).orderBy("doc_id").collect()
    assert all(x["lossless"] for x in got) and got[-1]["token_ids"] is None
    assert [x["token_ids"] for x in got[:-1]] != library.encode(texts)


def test_quality_counts_and_binomial_bound(spark):
    text = " ".join(f"w{i}" for i in range(30)) + "\n#x\n#x\n" + " ".join(f"w{i}" for i in range(9))
    rows = quality_rules.measure(table(spark, [text, *ODD])).orderBy("doc_id").collect()
    first = rows[0]
    assert (first["n_words"], first["n_symbols"], first["n_dup_lines"], first["n_repeat_words"]) == (41, 2, 1, 18)
    assert [x["n_words"] for x in rows[1:]] == [0, 0, 0, 2, 2, 2, 5]
    from math import comb
    n, k, p = 2000, 9, 0.01
    got = spark.range(1).select(quality_rules.binomial_tail(F.lit(n), F.lit(k), p)).first()[0]
    assert got == pytest.approx(sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_surrogates_keep_format_and_identity(spark):
    texts = ["Mail lag.25@mail6.example.com, LAG.25@mail6.example.com", "+1 (537) 555-1611 or +1 (537) 555-1612",
             "4246205488406282 4246 2054 8840 6282 at 57.91.67.38", "password=8985f69a7512", "Frau Anna Müller", "In 2024: 3.14", None, ""]
    got = [x["text"] for x in surrogates.replace_personal_data(table(spark, texts), "k").orderBy("doc_id").collect()]
    assert got[5:] == texts[5:]
    a, b = re.findall(r"\S+@[\w.]+", got[0])
    assert a == b and "lag" not in a
    assert len(set(re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[1]))) == 2
    assert re.fullmatch(r"4\d{15} 4\d{3} \d{4} \d{4} \d{4} at (\d{1,3}\.){3}\d{1,3}", got[2])
    assert re.fullmatch(r"password=[a-f0-9]{12}", got[3]) and re.match(r"Frau \w+a \w+a$", got[4])
    assert not any(x in " ".join(g or "" for g in got) for x in ("555-1611", "57.91", "8985f6", "Anna"))


def replaced(spark, texts):
    return [x["text"] for x in surrogates.replace_personal_data(table(spark, texts), "k").orderBy("doc_id").collect()]


def test_names_are_hidden_wherever_their_text_repeats_them(spark):
    # made-up people
    texts = ["Frau Anna Müller came. Anna Müller left; Müller slept. A Müllerin stayed.", "Dr. Jane Smith and John Miller met. Miller paid Jane.",
             "Herr Müller und Frau Weber. Müller, Weber.", "Господин Иванов пришёл. Иванов ушёл.", "Anna Müller"]
    a, b, c, d, e = replaced(spark, texts)
    first, last = re.match(r"Frau (\w+na) (\w+na) came", a).groups()
    assert a == f"Frau {first} {last} came. {first} {last} left; {last} slept. A Müllerin stayed."
    jane, smith, john, miller = re.match(r"Dr\. (\w+) (\w+) and (\w+) (\w+) met", b).groups()
    assert b == f"Dr. {jane} {smith} and {john} {miller} met. {miller} paid {jane}."
    man, woman = re.match(r"Herr (\w+n) und Frau (\w+na)\. ", c).groups()
    assert c.endswith(f". {man}, {woman}.") and man != last
    assert re.fullmatch(r"Господин (\w+н) пришёл\. \1 ушёл\.", d) and "Иванов" not in d
    assert e == "Anna Müller"  # nothing tells that this is a person


def test_only_phone_numbers_change_and_no_other_text_matters(spark):
    # made-up numbers and a made-up password
    plain = ["1914-1918 1939", "10.000.000 marks", "pages 120-135 200", "3 500 000", None, ""]
    phones = ["555-123-4567", "(030) 1234 5678", "030 1234567", "+49 30 123456", "+1 (537) 555-1611"]
    got = replaced(spark, [*plain, *phones, "password=abc123", "Mr Smith"])
    assert got[:6] == plain
    shape = lambda t: re.sub(r"\d", "9", t)
    assert all(a != b and shape(a) == shape(b) for a, b in zip(got[6:11], phones))
    assert replaced(spark, ["password=abc123"]) == got[11:12]


def test_different_names_stay_different(spark):
    # made-up surnames: all capitalised words of three letters over few letters
    names = [f"{title} {a.upper()}{b}{c}" for title in ("Mr", "Mrs", "Dr") for a in "bcdfaeé" for b in "abcdeé" for c in "abcden"]
    assert len(set(replaced(spark, names))) == len(names)


def test_shards_are_even_and_slots_gapless(spark):
    r = random.Random(2)
    texts = ["x" * r.randrange(2000) for _ in range(1500)] + ["copy " * 40] * 1000 + ODD
    rows = sharding.number_slots(sharding.assign(table(spark, texts), 8), 8).toPandas()
    assert len(rows) == len(texts)
    size = rows.groupby("shard")["size"].sum()
    assert len(size) == 8 and size.max() - size.min() < 0.03 * size.mean()
    assert all(sorted(x) == list(range(len(x))) for _, x in rows.groupby("shard")["slot"])


def test_mixing_keeps_all_and_meets_the_repeat_limit(spark):
    texts = [f"{i} word text" for i in range(900)]
    docs = table(spark, texts).withColumn("source", F.when(F.col("doc_id") < 700, "big").when(F.col("doc_id") < 850, "mid"))
    uses = mixing.mix(docs, max_repeats=3.0).groupBy("source", "doc_id").count().toPandas()
    assert len(uses) == 900 and uses["count"].max() == 3
    assert uses[uses.source == "big"]["count"].sum() == 700
    assert uses[uses.source.isna()]["count"].sum() == pytest.approx(150, abs=1)


def test_an_entropy_below_that_of_the_sources_is_refused(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 100)], "source string, tokens long")
    with pytest.raises(ValueError, match="0.3251"):
        mixing.find_exponent(sources, 9.0, 0.2)
    assert 0 < mixing.find_exponent(sources, 9.0, 0.5) < 1
    assert mixing.find_exponent(sources, 9.0, 0.326) > 0.99


def test_near_vectors_equal_brute_force(spark):
    g = np.random.default_rng(1)
    centers = g.standard_normal((60, 16))
    rows = np.concatenate([np.repeat(centers[:1], 40, 0), np.repeat(centers, 3, 0)])
    rows = (rows + 0.05 * g.standard_normal(rows.shape)).astype(np.float32)
    table = [(i, v.tolist()) for i, v in enumerate(rows)]
    table += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    got = near_vectors.link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>")).toPandas().set_index("vec_id").sort_index()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(1) - 1
    assert (got.loc[range(len(rows)), "n_links"].to_numpy() == true).mean() > 0.98
    assert (got.loc[900:, "n_links"] == 0).all() and got.loc[900:, "kept"].all()


def linked(rows):
    """``n_links, component_id`` of each row by comparing all pairs."""
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    component = np.arange(len(rows))
    while (least := np.where(near, component[None, :], len(rows)).min(1)).tolist() != component.tolist():
        component = least
    return list(zip((near.sum(1) - 1).tolist(), component.tolist()))


def test_links_beyond_full_neighbour_lists_are_found(spark):
    g = np.random.default_rng(4)
    turned = lambda x, cosine: cosine * x + np.sqrt(1 - cosine ** 2) * (y := (z := g.standard_normal(x.shape)) - (z @ x) * x) / np.linalg.norm(y)
    start = [x / np.linalg.norm(x) for x in g.standard_normal((44, 32))]
    pairs = [v for x in start[:40] for v in (x, turned(x, 0.97)) for _ in range(12)]
    crowds = [turned(c, 0.9995) for x in start[40:] for c in (x, turned(x, 0.965)) for _ in range(30)]
    rows = np.array(pairs + crowds).astype(np.float32)[g.permutation(len(pairs) + len(crowds))]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    got = near_vectors.link_vectors(table).orderBy("vec_id").collect()
    assert [(x["n_links"], x["component_id"]) for x in got] == linked(rows)


def test_mixed_documents_come_in_training_order(spark):
    docs = table(spark, [f"{i} word text" for i in range(600)]).withColumn("source", F.when(F.col("doc_id") < 300, "a").otherwise("b"))
    got = [x["source"] for x in mixing.mixed_documents(docs).collect()]
    assert len(got) == 600 and all(25 < got[i:i + 100].count("a") < 75 for i in range(0, 600, 100))


def test_mixed_documents_keep_columns_named_like_results(spark):
    docs = table(spark, ["a b", "a b", None, ""]).withColumns({c: F.lit("own") for c in ("pass", "block", "place", "weight", "row")})
    got = mixing.mixed_documents(docs)
    assert got.columns == [*docs.drop("pass").columns, "pass"]
    rows = got.collect()
    assert {x["doc_id"] for x in rows} == {0, 1, 2, 3} and all(x["block"] == x["row"] == "own" and x["pass"] >= 1 for x in rows)


def test_four_hundred_good_labels_certify_a_cutoff(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(25)) for i in range(400)]
    docs = table(spark, texts).withColumn("lang", F.lit("en"))
    cutoffs = quality_rules.fit_cutoffs(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert [tuple(x) for x in cutoffs.collect()] == [("en", 400, 0.1)]
    loud = docs.withColumn("text", F.when(F.col("doc_id") < 20, F.concat("text", F.lit(" " + "#" * 20))).otherwise(F.col("text")))
    cutoff = quality_rules.fit_cutoffs(loud, docs.select("doc_id", F.lit(1).alias("quality"))).first()["cutoff"]
    score = quality_rules.measure(loud).agg(F.max("junk_score")).first()[0]
    assert score < cutoff <= score + 0.025


def test_many_short_secrets_and_two_spellings_of_an_address_stay_apart(spark):
    # made-up passwords and addresses
    texts = [f"password={i:06d}" for i in range(0, 1000000, 200)] + ["password=aB3xyz", "password=aB3xyw", "password=größe1"]
    texts += ["10.0.0.1 and 10.0.0.01"]
    made = surrogates.without_clashes(table(spark, texts), "k")
    assert made.longer == 0
    got = [x[0] for x in table(spark, texts[:-1]).select(made.of(F.col("text"))).collect()]
    assert len(set(got)) == len(texts) - 1 and all(re.fullmatch(r"password=\d{6}", x) for x in got[:5000])
    assert re.fullmatch(r"password=[a-f][A-F]\d[g-z]{3}", got[5000]) and "größe" not in got[5002]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_long_texts_without_blanks(monkeypatch):
    from sentencepiece import SentencePieceProcessor

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    r = random.Random(2)
    texts = ["".join(r.choices("etaoinshrdluETAOIN0123456789+/é日本", k=n)) for n in (127, 128, 129, 500, 3000)] + ["a" * 1000, "aab" * 500, "thequickbrownfox" * 90]
    ids, ends = merge_dropout.MergeDropout(path, 0).encode(texts, [0] * len(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == SentencePieceProcessor(model_file=path).encode(texts)
    # with dropout, both ways of merging give the same pieces
    found = []
    for long in (1, 1 << 40):
        monkeypatch.setattr(merge_dropout, "LONG", long)
        found.append(merge_dropout.MergeDropout(path, 0.3).encode(texts, list(range(len(texts))))[0].tolist())
    assert found[0] == found[1]
    monkeypatch.undo()
    coder, text = merge_dropout.MergeDropout(path), "".join(r.choices("abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789+/", k=1 << 20))
    assert coder.decode(coder.encode([text], [1])[0].tolist()) == text


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_each_occurrence_and_each_pass_has_its_own_dropout(spark):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(1, "international " * 200, p) for p in (1, 2)], "doc_id long, text string, pass long")
    one, two = (x["token_ids"] for x in merge_dropout.encode(docs, path, turn="pass").orderBy("pass").collect())
    assert one != two
    coder = merge_dropout.MergeDropout(path)
    ids, _ = coder.encode(["international " * 200], [7])
    assert len(set(ids.tolist())) > 8
