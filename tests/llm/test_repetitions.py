"""Periodic runs against a scan of every period, and what is left of repeated texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tidewater.llm import repetitions


def every_run(words, shortest=12):
    """All runs by comparing the words at every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(shortest, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def thue_morse(n):
    return [bin(i).count("1") % 2 for i in range(n)]


def texts():
    r = random.Random(4)
    out = [[], [1], [1] * 11, [1] * 12, [1] * 500, [1, 2] * 6, [1, 2, 3] * 4 + [1], thue_morse(3000), [*range(20)] * 2]
    for size in (2, 3, 40):
        out += [r.choices(range(size), k=r.randrange(300)) for _ in range(150)]
    for _ in range(150):
        part = r.choices(range(50), k=r.randrange(1, 90))
        out.append(r.choices(range(50), k=r.randrange(30)) + (part * 9)[:r.randrange(1, 9 * len(part))] + part[:7])
    fibonacci = ([1], [1, 2])
    for _ in range(13):
        fibonacci = (fibonacci[1], fibonacci[1] + fibonacci[0])
    return [*out, fibonacci[1]]


@pytest.mark.parametrize("shortest", [2, 7, 12, 40])
def test_runs_equal_a_scan_of_every_period(shortest):
    for words in texts():
        if words:
            got = repetitions.periodic_runs(np.array(words, np.uint64), len(words), shortest)
            assert [(a, b - a, q) for a, b, q in zip(*(x.tolist() for x in got))] == every_run(words, shortest), words


def test_reported_runs_and_collapsed_texts(spark, monkeypatch):
    monkeypatch.setattr(repetitions, "SLICE_WORDS", 900)
    rows = [" ".join(f"w{w}" for w in words) for words in texts()]
    rows += [None, "", " \t\n", "\x0bA a b  c\r\nd ", "x " * 12 + "Ä", "ha\n" * 40000]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(rows)], "doc_id long, text string, runs string, period int")
    got = {x["doc_id"]: x for x in repetitions.report_runs(docs).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        words = (text or "").encode().split()
        runs = every_run(words) if len(words) < 30000 else [(0, 40000, 1)]
        keep = [True] * len(words)
        for s, n, q in runs:
            keep[s + q:s + n] = [False] * (n - q)
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        report = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()
        left = b" ".join(w for w, k in zip(words, keep) if k)
        assert tuple(got[i])[1:] == (len(runs), *report, hashlib.sha256(lines).hexdigest(), hashlib.sha256(left).hexdigest())


def test_an_empty_table_gives_an_empty_one(spark):
    assert repetitions.report_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
