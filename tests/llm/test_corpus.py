"""Corpus operators against brute force, round trips and held-out labels, on rows built here."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm import bpe_count, decontaminate, licenses, ngram_lm, packing, pii, quality, rules, secrets, simhash

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun") for b in ("ra", "ne", "vo", "pil", "dor", "gat")]
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "one", "É ü  two\n\n three", "a\x1c b", "<|endoftext|> end"]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    """Rows with a column that clashes with result names, and one row repeated."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, score string")


def test_quality_on_held_out_texts(spark):
    good, bad = [prose(i, 80) for i in range(300)], [" ".join(w.upper() + "!!" for w in prose(i, 80).split()) for i in range(100)]
    features = np.array([quality.text_features(t) for t in good + bad])
    model = quality.train(features[:150], features[::2])
    scores = [r[0] for r in table(spark, good[-20:] + bad[-20:] + ODD_TEXTS).select(model.score(F.col("text"))).collect()]
    assert min(scores[:20]) > 0.3 > max(scores[20:40]) and all(0 <= s <= 1 for s in scores)
    assert abs(model.prior - 0.75) < 0.15


def test_license_notices_with_errors(spark):
    texts = [f"{prose(1, 9)} Under the MIT License. {prose(2, 9)}", "released undr the mit licence today", prose(3, 50), *ODD_TEXTS]
    found = [r["m"]["matches"] for r in table(spark, texts).select(licenses.notice_matches(F.col("text")).alias("m")).collect()]
    assert {(m["label"], m["exact"], m["first_word"]) for m in found[0]} == {("mit", True, 9), ("mit", False, 9)}
    assert [(m["label"], m["exact"], m["first_word"], m["errors"]) for m in found[1]] == [("mit", False, 1, 2)]
    assert not any(found[2:])


@pytest.mark.parametrize("text, label", [
    ("under the MPL license", None), ("under the ISC license", None), ("under the PSF license", None), ("under the OSL license", None),
    ("under the MIT-0 license", None), ("Apache License, Version 1.1", None), ("Apache License, Version 1.2", None),
    ("GNU General Public License version 1", None), ("Mozilla Public License, version 1.1", None), ("Creative Commons here", None),
    ("undr the MIT licence", "mit"), ("under teh BSD license", "bsd"), ("under the BSD-3 licence", "bsd"), ("Apache Licence, Verson 2.0", "apache-2"),
    ("Apahce License, Version 2.0", "apache-2"), ("GNU Genral Public Licence version 3", "gpl-3"), ("GNU Lesser Genral Public License", "lgpl"),
    ("Mozila Public License, version 2.0", "mpl-2"), ("under the GPLv3", "gpl-3"),
    ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: MIT-0", None), ("SPDX-Licence-Identifier: Apache-2.0", "apache-2"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software", None),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("The Apache Software License, Version 1.1. Redistribution and use in source and binary forms, with or without modification", None), ("Creative Comons Zero", "cc0"), ("Creative Commons Attribution-Share Alike", "cc-by-sa")])
def test_errors_never_name_another_license(text, label):
    """The misspelt notices are made up for the test."""
    line = b" %s " % b" ".join(f"released {text} today".encode().translate(licenses.WORD_BYTES).split())
    found = licenses.find_fuzzy(line, [(x, licenses.seeds(x), licenses._pattern(x)) for x in licenses.FUZZY_NOTICES])
    assert [m[0] for m in found] == ([label] if label else [])


def test_contamination_against_brute_force(spark):
    items = [prose(100 + i, 30) for i in range(8)] + ["ka lo zz", None, ""]
    docs = [prose(i, 40) + " " + " ".join((items[i % 8]).split()[i:i + 8 + i % 5]) + " " + prose(i + 50, 20) for i in range(12)]
    docs += ["x KA, lo zz! ka lo zz", *ODD_TEXTS]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["n_hit"], tuple(r["item_ids"])) for r in decontaminate.contamination(table(spark, docs), benchmark).collect()}
    split = [re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower()) for t in items]
    for i, text in enumerate(docs):
        words, hit, found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower()), set(), set()
        for k, item in enumerate(split):
            n = min(10, len(item))
            for a in range(len(item) - n + 1) if n else ():
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == item[a:a + n]:
                        hit.update(range(b, b + n))
                        found.add(str(k))
        assert (i, len(hit), tuple(sorted(found))) in got


@pytest.mark.parametrize("block", [4, 4096])
def test_near_fingerprints_are_connected(spark, block):
    """Blocks of four cut every shared key into many pairs of blocks."""
    rng = random.Random(5)
    bases = [rng.getrandbits(64) for _ in range(20)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(5))) for b in bases for _ in range(25)}
    signed = np.array(sorted(prints), np.uint64)
    df = spark.createDataFrame([(int(x),) for x in signed.view(np.int64)], "fp long")

    def groups(pairs):
        root = {int(x): int(x) for x in signed.view(np.int64)}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            root[find(a)] = find(b)
        members = {}
        for x in root:
            members.setdefault(find(x), set()).add(x)
        return sorted(map(sorted, members.values()))

    near = [(int(a), int(b)) for a in signed.view(np.int64) for b in signed.view(np.int64)[
        np.bitwise_count(signed ^ np.array(a).view(np.uint64)) <= 3]]
    assert groups([(r["a"], r["b"]) for r in simhash.fingerprint_links(df, 3, block).collect()]) == groups(near)


def test_near_duplicates_of_odd_rows(spark):
    long = prose(9, 3000)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, [long, long + " end", *ODD_TEXTS])).collect()}
    assert found[1]["component_id"] == 0 and found[2]["fingerprint"] == "0" * 16 and found[4]["component_id"] == 2


def test_texts_that_share_an_id_are_dropped_one_by_one(spark, tmp_path):
    copied, passage, other, last = prose(11, 300), prose(12, 40), prose(13, 300), prose(14, 300)
    rows = [(1, copied), (2, copied), (2, other), (3, passage), (3, last), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    one_each = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert {tuple(r) for r in one_each.collect()} == {*rows} - {(2, copied)}
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert sorted(clean.collect()) == sorted([(1, copied), (2, copied), (2, other), (3, last)])


def test_the_whole_pipeline(spark, tmp_path):
    """Good texts stay, once each and without secrets, whatever other columns there are.  Texts and secrets are made up."""
    passage = prose(900, 40)
    good = [f"{prose(i, 200)} token: abcdef{i}" for i in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in prose(i, 80).split()) for i in range(300, 400)]
    texts = good + bad + [good[5], f"{prose(901, 200)} {passage} {prose(902, 200)}", *ODD_TEXTS]
    rows = [(i, t, "en", "a", 1, i, 2.0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _hash string, n_chars long, text_hash long, _score double, secrets string")
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    for name, df in {"documents": docs, "labels": labels, "benchmark": spark.createDataFrame([(1, passage)], "item_id long, text string")}.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    step = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, str(tmp_path))
        assert step.columns == docs.columns
    kept = {r["doc_id"]: r["text"] for r in step.collect()}
    assert set(range(300)) <= set(kept) and not set(range(300, 402)) & set(kept)
    assert all(kept[i] == f"{prose(i, 200)} [secret]" for i in range(300))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(kept)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").isEmpty()


def test_packing_is_a_round_trip(spark):
    texts = [prose(i, 5 + 37 * i) for i in range(60)] + ODD_TEXTS
    packed = packing.pack_documents(table(spark, texts), VOCABULARY, 256, keep_ids=True).toPandas()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for doc, rows in packed[packed.doc_id < len(texts) - 1].groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows.sort_values("piece").ids), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [2]
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 256
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 256) + 2


def test_crossover_keeps_every_item():
    rng = random.Random(3)
    lengths = [rng.randrange(200, 700) for _ in range(300)]
    one, two = packing.Bins(lengths, 1024), packing.Bins(lengths, 1024)
    one.best_fit(list(range(300)))
    two.best_fit(list(range(150)))
    two.best_fit(list(range(150, 300)))
    child = one.crossover(two, rng)
    assert sorted(i for b in child.bins for i in b) == list(range(300))
    assert all(sum(lengths[i] for i in b) == 1024 - r >= 0 for b, r in zip(child.bins, child.room))


def test_personal_data(spark):
    """The numbers and addresses are made up for the test."""
    texts = ["mail a.b@mail.example.com or 10.2.3.4 now", "card 4111 1111 1111 1111, phone: (310) 555-4510", "call +1 310 555 4510", *ODD_TEXTS]
    docs = table(spark, texts * 3)
    spans = docs.select(pii.personal_spans(F.col("text"), pii.fit_span_model(docs)).alias("s")).collect()
    found = [[(pii.KINDS[s["kind"]], texts[i][s["start"]:s["end"]]) for s in r["s"]] for i, r in enumerate(spans[:3])]
    assert found[0] == [("email", "a.b@mail.example.com"), ("ip", "10.2.3.4")]
    assert found[1][0] == ("card", "4111 1111 1111 1111") and found[2] == [("phone", "+1 310 555 4510")]


@pytest.mark.parametrize("plain", [0, 200, 5000])
@pytest.mark.parametrize("proposed", [1, 50, 2000])
def test_the_word_before_a_number_decides(plain, proposed):
    """However many numbers the corpus holds.  The numbers are made up for the test."""
    texts = {"see +1 310 555 4510 there": plain, "call +1 310 555 4510": plain // 5, "x 310-555-4510": proposed,
             "call 310-555-4510": proposed, "order 310-555-4510": proposed, "order 110-155-4510": proposed}
    counts = Counter()
    for text, n in texts.items():
        counts.update({(k, v): n for k, _, _, _, v in pii.spans_with_votes(text) if n})
    p = {t: pii.train(counts).probability[k, v] for t in texts for k, _, _, sure, v in pii.spans_with_votes(t) if not sure}
    assert p["call 310-555-4510"] > 0.5 > max(p["order 310-555-4510"], p["order 110-155-4510"])


def test_very_long_texts(spark):
    """Millions of blanks, and a hundred thousand matches in one text.  The secrets and addresses are made up for the test."""
    from tokenizers import Tokenizer
    blanks, many = f"a{' ' * 2_000_000}b", "token: abcdef1 a@b.example +1 310 555 4510 under the mit license " * 100_000
    ids = packing.TokenEncoder(VOCABULARY).encode(blanks)
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(VOCABULARY).encode(blanks, add_special_tokens=False).ids
    began = time.perf_counter()
    assert len(pii.spans_with_votes(many)) == 200_000
    line = b" %s " % b" ".join(many.encode().translate(licenses.WORD_BYTES).split())
    assert len(licenses.find_exact(line, licenses.EXACT_NOTICES)) == 100_000
    assert len(licenses.find_fuzzy(line, [(x, licenses.seeds(x), licenses._pattern(x)) for x in licenses.FUZZY_NOTICES])) == 100_000
    found = secrets.with_secrets(spark.createDataFrame([(1, many)], "doc_id long, text string")).select(
        F.size("secrets").alias("n"), F.sha2(secrets.redacted(F.col("text"), F.col("secrets")), 256).alias("clean")).first()
    assert found["n"] == 100_000 and found["clean"] == hashlib.sha256(many.replace("token: abcdef1", "[secret]").encode()).hexdigest()
    assert time.perf_counter() - began < 120


def test_secrets_and_their_removal(spark):
    """The credentials are made up for the test."""
    rng = random.Random(1)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=60))
    texts = [f"é {key} end", 'x password = "hunter22" y', "token: abc", "getUserAccountSettingsFromServerResponse2Handler", prose(4, 90), *ODD_TEXTS]
    found = secrets.with_secrets(table(spark, texts)).withColumn("clean", secrets.redacted(F.coalesce("text", F.lit("")), F.col("secrets"))).collect()
    assert [[(s["kind"], s["start"]) for s in r["secrets"]] for r in found[:5]] == [[("random", 2)], [("assign", 2)], [], [], []]
    assert [r["clean"] for r in found[:3]] == ["é [secret] end", 'x [secret]" y', "token: abc"]


def test_short_random_keys_among_ordinary_runs(spark):
    """The keys are made up for the test; nine in ten runs are names with numbers."""
    rng = random.Random(2)
    capitals, small, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = (digits + "ABCDEF", capitals + "234567", digits + small, capitals + small + digits + "+/")
    keys = [(a, n, "".join(rng.choices(alphabets[a], k=n))) for a in range(4) for n in (20, 24, 32) for _ in range(40)]
    keys = [k for k in keys if re.search("[0-9]", k[2]) and re.search("[A-Za-z]", k[2])]
    names = []
    for i in range(9 * len(keys)):
        words = rng.choices(WORDS, k=4 + i % 4)
        names.append((f"{'-'.join(words)}-{i}", f"{words[0]}{''.join(map(str.title, words[1:]))}{i}", f"{'_'.join(words)}_{i}".upper())[i % 3])
    docs = spark.createDataFrame(list(enumerate([k[2] for k in keys] + names)), "doc_id long, text string")
    found = {r["doc_id"] for r in secrets.with_secrets(docs).where(F.size("secrets") > 0).select("doc_id").collect()}
    tested, passed = Counter(k[:2] for k in keys), Counter(k[:2] for i, k in enumerate(keys) if i in found)
    assert min(passed[x] / tested[x] for x in tested) >= 0.9
    assert sum(i >= len(keys) for i in found) <= 0.01 * len(found)


@pytest.mark.parametrize("stretch_bytes", [1, 1000, 1 << 23])
def test_scores_against_brute_force(spark, stretch_bytes):
    """Some words are common, some not; "in the" stands in most texts, others in one."""
    texts = [f"In the {prose(i, 30)} w{i} w{i % 7} W{i} in the {'x' * i}\0 {'x' * i}" for i in range(60)] + ODD_TEXTS
    docs = table(spark, texts)
    split = [(t or "").lower().encode().split() for t in texts + texts[-1:]]
    words = Counter(w for t in split for w in t)
    pairs = Counter(p for t in split for p in zip(t, t[1:]))
    expected = []
    for i, t in enumerate(split):
        score = 0.0
        for (a, b), n in Counter(zip(t, t[1:])).items():
            others = pairs[a, b] - n
            score += n * math.log(others / (words[a] - n) if others else 0.4 * max(words[b] - n, 1) / words.total())
        expected.append((min(i, len(texts) - 1), len(t), round(score / (len(t) - 1), 9) if len(t) > 1 else None))
    got = [(r["doc_id"], r["n_words"], r["log_score"] and round(r["log_score"], 9)) for r in ngram_lm.score_texts(docs, stretch_bytes=stretch_bytes).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_rule_measures_and_verdicts(spark):
    texts = [prose(1, 400), "a b c d " * 50, " ".join(w + "$$$" for w in prose(2, 90).split()), "x\n\nx\ny\nx", *ODD_TEXTS]
    rows = rules.with_verdict(table(spark, texts)).collect()
    assert [r["kept"] for r in rows] == [True] + [False] * (len(texts))
    assert rows[1]["n_repeat_words"] == 200 and rows[3]["n_dup_lines"] == 2


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    texts = [prose(1, 500), "it's  12\t\n x ", "naïve 😀😀 ..."] + ODD_TEXTS
    tokenizer = Tokenizer.from_file(VOCABULARY)
    got = table(spark, texts).select(bpe_count.token_counts(spark, F.col("text"), VOCABULARY).alias("c")).collect()
    assert [r["c"]["n_tokens"] for r in got[:-1]] == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [decontaminate.contamination(none, items), simhash.near_duplicates(none), packing.pack_documents(none, VOCABULARY),
               secrets.with_secrets(none), ngram_lm.score_texts(none), rules.with_verdict(none)]
    assert all(r.isEmpty() for r in results)
    assert quality.fit_quality_model(none, none.select("doc_id")).prior == 0.5 and not pii.fit_span_model(none).probability
