"""Secrets by form against Python's own matching, and random tokens among ordinary ones. All secrets are made up for the test."""

import base64
import hashlib
import random
import re

from pyspark.sql import functions as F

from tidemark.llm import secret_scan

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plainly_found(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_known_forms_are_what_the_patterns_match(spark):
    choose = random.Random(2)
    parts = ["password", "PASSWD", "api_key", "ApiKey", "token", "secret", '"', "'", " ", ":", "=", "=", "abcdef0123456789", "AKIA", "ABCD1234EFGH56", "é", "😀", "\n", "hunter2.hunter2", "f", "AKIAAKIA"]
    texts = ["".join(choose.choice(parts) for _ in range(choose.randrange(40))) for _ in range(500)]
    texts += [None, "", "word " * 50_000, "token=" + "a1" * 40_000, "token=secret=abcdefghijklmnop", texts[3]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, secrets string, start int")
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"] if s["kind"] != "random"] for r in secret_scan.find_secrets(docs.repartition(3)).collect()}
    assert got == {i: plainly_found(t or "") for i, t in enumerate(texts)}


def test_random_tokens_are_told_from_ordinary_ones(spark):
    choose = random.Random(4)
    words = ["account", "customer", "Invoice", "update", "handler", "request", "Payment", "report", "2024", "server", "config", "monthly"]
    ordinary = [choose.choice("_-/").join(choose.choice(words) for _ in range(choose.choice([3, 4, 6]))) for _ in range(3000)]
    ordinary += ["0123456789" * 3, "=" * 40, "abcdefghijklmnopqrstuvwxyz", "-" * 25, "AaBbCcDdEeFfGgHhIiJjKkLl"]
    hidden = [base64.b64encode(hashlib.sha512(str(i).encode()).digest())[:48].decode() for i in range(200)]
    docs = spark.createDataFrame([(i, f"see {t}, then") for i, t in enumerate(ordinary + hidden)], "doc_id long, text string")
    found = {r[0] for r in secret_scan.find_secrets(docs).where(F.size("secrets") > 0).select("doc_id").collect()}
    right = {i for i in found if i >= len(ordinary)}
    assert len(right) >= 0.95 * len(hidden)
    assert len(found - right) <= 0.02 * len(found)


def test_an_empty_table_has_no_secrets(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
