"""Secret scans against a plain search of every text. All credentials are made up for the tests."""

import hashlib
import random
import time

import pyarrow as pa

from rental_warehouse.llm import secrets

PARTS = ["password", "PassWord", "token", "api_key", "apikey", " ", "=", ":", '"', "'", "abcdefghijkl", "AKIA", "ABCDEFGHIJKLMNOP",
         "0123456789abcdef", "é", "ſecret", "ToKen", "-----BEGIN RSA PRIVATE KEY-----", "bearer ", "eyJabcabcabcabcabcabc.", "ghp_",
         "https://user:pass@", "host", ".", "\n", ""]


def _plain(text):
    found = []
    for k, (rule, expression) in enumerate(zip(secrets.RULES, secrets.Scanner().expressions)):
        found += [(m.start(), k, m.end()) for m in expression.finditer(text or "") if len(m[rule.group]) >= rule.shortest]
    return [f"{secrets.RULES[k].kind}:{a}:{b}" for a, k, b in sorted(found)]


def test_queries_hold_what_every_match_must():
    assert secrets.trigram_query("[0-9a-f]{16,}") is True
    assert secrets.trigram_query("AKIA[A-Z]+") == ("and", "aki", "kia")
    assert secrets.trigram_query("(?:abc|xyz)+d?") == ("or", "abc", "xyz")
    assert secrets.trigram_query("(?:abc|x*)z") is True
    assert secrets.trigram_query("ab[cd]e") == ("or", ("and", "abc", "bce"), ("and", "abd", "bde"))


def test_all_spans_are_found(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", "word " * 50_000 + "token=abcdefghijkl", "password: token = abcdefghijklmn", "a" * 40, "AKIA" + "B" * 13, "AKIA" + "B" * 14]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a" * 16, None), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, secrets string")
    got = secrets.secret_digests(secrets.find_secrets(docs)).collect()
    want = []
    for i, text, _ in rows:
        spans = _plain(text)
        base = [s for s in spans if s.split(":")[0] in secrets.BASE]
        counts = [sum(s.startswith(kind + ":") for s in spans) for kind in secrets.BASE]
        want.append((i, *counts, hashlib.sha256(",".join(base).encode()).hexdigest(), ",".join(spans)))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_long_passwords_in_urls_and_key_blocks():
    texts = ["https://" + "u" * 65 + ":pass@host", "https://user:" + "pw-" * 500 + "@host", "-----BEGIN PGP PRIVATE KEY BLOCK-----", "-----BEGIN PRIVATE KEY-----"]
    found = secrets.Scanner().scan(pa.array(texts))
    assert [[(a, secrets.RULES[k].kind, b) for a, k, b in spans] for spans in found] == [
        [(0, "url_password", len(texts[0]) - 3)], [(0, "url_password", len(texts[1]) - 3)],
        [(0, "private_key", len(texts[2]))], [(0, "private_key", len(texts[3]))]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert secrets.secret_digests(secrets.find_secrets(docs)).collect() == []


def test_time_grows_with_a_run_of_letters():
    expression = dict(zip([r.kind for r in secrets.RULES], secrets.Scanner().expressions))["url_password"]

    def seconds(n):
        start = time.process_time()
        assert not list(expression.finditer("://" + "a" * n))
        return time.process_time() - start

    assert seconds(400_000) < 8 * max(seconds(100_000), 0.02)
    assert [m.span() for m in expression.finditer("see https://user:pass@host")] == [(4, 23)]
