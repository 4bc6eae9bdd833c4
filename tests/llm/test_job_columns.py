"""The columns of the corpus jobs against brute force over whole tables, odd rows included."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from shopflow.llm import queries

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
NOT_BLANK = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def texts(odd):
    return {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"]).to_pylist()}


def results(job, spark, folder, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in job(spark, folder).select("doc_id", *columns).collect()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def listed(spans) -> str:
    """kind:start:end of (start, rank, end, kind), comma-joined."""
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))


def test_quality_scores(spark, odd, texts):
    got = results(queries.quality_scores, spark, odd, "held_out", "score", "predicted")
    assert {i: h for i, (h, _, _) in got.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(0 <= s <= 1 and p == (s >= 0.3) for _, s, p in got.values())
    labels = [(got[r["doc_id"]], r["quality"]) for r in pq.read_table(f"{odd}/labels.parquet").to_pylist()
              if r["doc_id"] in got and r["quality"] is not None and got[r["doc_id"]][0]]
    assert len(labels) > 20 and np.mean([g[2] == q for g, q in labels]) > 0.9


def test_license_notices(spark, odd, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = {}
    for i, text in texts.items():
        words = WORD.findall(text.translate(LOW))
        found = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        places = [k for k, _ in found] or [None]
        want[i] = (len(words), len(found), min(places), max(places), ",".join(sorted({x for _, x in found})))
    assert results(queries.license_notices, spark, odd, "n_words", "n_base", "first_word", "last_word", "base_labels") == want


def test_benchmark_contamination(spark, odd, texts):
    windows = defaultdict(set)
    for item in pq.read_table(f"{odd}/benchmark.parquet").to_pylist():
        words = WORD.findall((item["text"] or "").translate(LOW))
        n = min(10, len(words))
        for k in range(len(words) - n + 1) if n else ():
            windows[tuple(words[k:k + n])].add(str(item["item_id"]))
    want = {}
    for i, text in texts.items():
        words, hit, items = WORD.findall(text.translate(LOW)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        want[i] = (len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
    assert results(queries.benchmark_contamination, spark, odd, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_near_duplicate_groups(spark, odd, texts):
    prints = {}
    for i, text in texts.items():
        words = NOT_BLANK.findall(text.translate(LOW))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        bits = [2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes) for b in range(64)]
        prints[i] = sum(1 << b for b, x in enumerate(bits) if x)
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    group = np.arange(len(ids))
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    while True:  # the smallest neighbour's group, until nothing changes
        smaller = np.where(near, group, len(ids)).min(axis=1)
        if (smaller == group).all():
            break
        group = smaller
    want = {i: (f"{prints[i]:016x}", ids[g]) for i, g in zip(ids, group)}
    assert results(queries.near_duplicate_groups, spark, odd, "fingerprint", "component_id") == want


def luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, odd, texts):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15)}
    want = {}
    for i, text in texts.items():
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, fits)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text) if fits(m)]
        counts = Counter(s[3] for s in spans)
        want[i] = (*(counts[k] for k in kinds), sha256(listed(spans)))
    assert results(queries.personal_data, spark, odd, *(f"n_{k}" for k in kinds), "base_sha256") == want


def test_secret_spans(spark, odd, texts):
    kinds = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    want = {}
    for i, text in texts.items():
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, fits)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text) if fits(m)]
        counts = Counter(s[3] for s in spans)
        want[i] = (*(counts[k] for k in kinds), sha256(listed(spans)))
    assert results(queries.secret_spans, spark, odd, *(f"n_{k}" for k in kinds), "base_sha256") == want


def test_rule_measures(spark, odd, texts):
    want = {}
    for i, text in texts.items():
        words = NOT_BLANK.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if NOT_BLANK.search(line)]
        want[i] = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
                   len(words) < 50 or 100 * len(again) > 50 * len(words))
    got = results(queries.rule_verdicts, spark, odd, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {i: r[:-1] for i, r in got.items()} == want and not any(r[-1] and r[-2] for r in got.values())


def test_token_totals(spark, odd, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: (len(t.encode()), n := len(tokenizer.encode(t, add_special_tokens=False).ids), n > 512) for i, t in texts.items()}
    assert results(queries.token_totals, spark, odd, "n_bytes", "n_tokens", "over_limit") == want
