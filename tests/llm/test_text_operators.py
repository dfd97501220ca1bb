"""Operators on single texts, against brute force or the tokenizers' own libraries.

All texts, personal data and secrets here are made up for the test.
"""

import collections
import os
import random
import re

import pytest
import tiktoken
from tokenizers import Tokenizer

from tidemark.llm import benchmark_leaks, byte_bpe, personal_data, quality_rules, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = "aaab  \n\t'sΩéß²½Ⅷ٣中文字😀_-!.0123\x1c\x85 theingrevelldm<|endoftext|>"


def odd_texts(signs=SIGNS, count=600, longest=60):
    choose = random.Random(5)
    made = ["".join(choose.choice(signs) for _ in range(choose.randrange(longest))) for _ in range(count)]
    return [None, "", " ", "a" * 3000, "ab" * 2000, " " * 3000, "x<|endoftext|>y <|endoftext|>", "中" * 1000, *made, made[0]]


def documents(spark, texts):
    """Texts by id, with columns whose names operators also use."""
    rows = [(i, t, "made up", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_tokens int").repartition(3)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_are_those_of_the_library(spark, vocabularies):
    texts = odd_texts()
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    got = by_id(token_counts.count_tokens(documents(spark, texts), path))
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        want = len(library.encode(text or "", add_special_tokens=False))
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (want, len((text or "").encode()), want > 1024)


def test_encoding_is_that_of_the_library_and_decodes_back(spark, vocabularies):
    # The last ones are pieces of several blocks.
    texts = [*odd_texts(), *odd_texts("theingrvl", 10, 20000), *odd_texts("-=_", 10, 20000)]
    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    with open(path) as f:
        library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(f.read()), special_tokens={})
    got = by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, texts), path), path))
    for i, text in enumerate(texts):
        assert got[i]["ids"] == library.encode_ordinary(text or "")
        assert got[i]["decoded"] == (text or "")


def test_decoding_holds_back_unfinished_characters():
    entries = {0: "é".encode()[:1], 1: "é".encode()[1:], 2: b"a"}
    assert list(byte_bpe.decode_stream([2, 0, 1, 2], entries, at_once=1)) == ["a", "é", "a"]
    assert list(byte_bpe.decode_stream([2, 0], entries, at_once=1)) == ["a", "�"]


def test_basic_personal_data_is_what_the_patterns_match(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == "ip":
            return all(int(p) <= 255 for p in text.split("."))
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    texts = odd_texts("a0011223344..@@++- ()x-é:", 3000)
    got = by_id(personal_data.find_personal_data(documents(spark, texts)))
    for i, text in enumerate(texts):
        want = sorted(
            (m.start(), n, m.end()) for n, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])
        )
        basic = [s for s in got[i]["spans"] if s["kind"] in personal_data.BASE_KINDS]
        assert [(s["start"], personal_data.KINDS.index(s["kind"]), s["end"]) for s in basic] == want


def test_cues_lead_to_accounts_and_secrets():
    text = 'IBAN: GB82 WEST 1234 5698 7654 32, token = "04dbebab91ab85687d33eeaa" at http://ann:pw1@host.org'
    found = [(kind, text[start:end]) for kind, start, end in personal_data.Finder().find(text)]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in found
    assert ("secret", "04dbebab91ab85687d33eeaa") in found
    assert ("login", "ann:pw1") in found
    assert personal_data.Finder().find("The token of my esteem is a secret") == []


@pytest.mark.parametrize(
    ("text", "span"),
    [
        ("IBAN: DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", ("iban", "DE89 3704 0044 0532 0130 00")),
        ("IBAN No.: GB82WEST12345698765432.", ("iban", "GB82WEST12345698765432")),
        ("IBAN NO93 8601 1117 947 SWIFT", ("iban", "NO93 8601 1117 947")),
        ("password: hunter2.", ("secret", "hunter2")),
        ("Password = 'correct horse'", ("secret", "correct horse")),
        ("passwd=p@ss;w0rd! and on", ("secret", "p@ss;w0rd!")),
        ("secret_key = 04dbebab91ab85687d33eeaa", ("secret", "04dbebab91ab85687d33eeaa")),
        ("password: required", None),
        ("IBAN: DE88 3704 0044 0532 0130 00", None),
    ],
)
def test_accounts_and_passwords_end_where_they_should(text, span):
    # Made up for the test, or the published examples of account numbers.
    found = [(kind, text[start:end]) for kind, start, end in personal_data.Finder().find(text) if kind in ("iban", "secret")]
    assert found == ([span] if span else [])


@pytest.mark.parametrize(
    "text, want",
    [
        ("call (555) 010-1234 or +1 (555) 010-1235", [("local_phone", "(555) 010-1234"), ("phone", "+1 (555) 010-1235")]),
        ("no. 123-45-6789, 000-12-3456, 123-45-67890, 9123-45-6789", [("national_id", "123-45-6789")]),
        ("at 2001:db8::ff00:42:8329: yes, 12:30:45, std::vector, a::b", [("ipv6", "2001:db8::ff00:42:8329")]),
        ("http://[fe80::1]:80/ ::ffff:10.0.0.1", [("ipv6", "fe80::1"), ("ipv6", "::ffff:10.0.0.1"), ("ip", "10.0.0.1")]),
        ("Authorization: Bearer abcdef0123456789abcd\nbearer of good news", [("secret", "abcdef0123456789abcd")]),
        ("pwd=hunter2!", [("secret", "hunter2!")]),
        (
            "x -----BEGIN RSA PRIVATE KEY-----\nMIIabc\n-----END RSA PRIVATE KEY----- y -----BEGIN PRIVATE KEY----- z",
            [("secret", "-----BEGIN RSA PRIVATE KEY-----\nMIIabc\n-----END RSA PRIVATE KEY-----")],
        ),
    ],
)
def test_further_kinds_are_told_from_what_looks_like_them(text, want):
    # Numbers, addresses and keys made up for the test.
    assert [(kind, text[start:end]) for kind, start, end in personal_data.Finder().find(text)] == want


def test_quality_measures_and_policies(spark):
    choose = random.Random(6)
    texts = [None, "", "one", "a b\n\na b\n \n a b", "WORD " * 40]
    texts += ["".join(choose.choice(["a", "b", " ", " ", "\n", "#", "é", "\x85"]) for _ in range(choose.randrange(90))) for _ in range(300)]
    ledger = quality_rules.rule_ledger(documents(spark, texts)).cache()
    got = by_id(ledger)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][m] for m in quality_rules.MEASURES[:5]) == want
    kept = ledger.where(quality_rules.passes("standard")).count()
    effects = {r["rule"]: r for r in quality_rules.rule_ablation(ledger, "standard").collect()}
    for rule, effect in effects.items():
        bit = [name for name, _ in quality_rules.RULES].index(rule)
        others = quality_rules.policy_mask("standard") & ~(1 << bit)
        assert effect["failed"] == sum(r["failures"] >> bit & 1 for r in got.values())
        assert effect["without"] == sum(r["failures"] & others == 0 for r in got.values()) - kept


def test_leaks_are_found_up_to_the_budget_of_changes(spark):
    choose = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(choose.choices(words, k=20 + i))) for i in range(12)] + [(90, "too short"), (91, None), (92, "")]
    texts, want = [None, "", "too short"], {}
    for item, text in items[:12]:
        for changes in (0, 3, 9):
            changed = text.split()
            for place in choose.sample(range(len(changed)), changes):
                changed[place] = "other"
            if changes <= int(0.15 * len(changed)):
                want[len(texts)] = (item, changes)
            texts.append(" ".join([*choose.choices(words, k=30), *changed, *choose.choices(words, k=5)]).upper() + "!")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks.find_leaks(documents(spark, texts), benchmark).collect()
    assert {r["doc_id"]: (r["item"], r["edits"]) for r in found} == want
    assert benchmark_leaks.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = [(1, "four words, exactly these"), (2, "what is it"), (3, "春天的花园里有很多美丽的蝴蝶和蜜蜂在飞舞")]
    texts = ["so: Four words exactly these!", "four words exactly those", "what is it", "昨天春天的花园里有很多美丽的蝴蝶和蜂蜜在飞舞。", "春天的花园"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item"]) for r in found} == {(0, 1), (3, 3)}


def test_passage_distance_is_the_edit_distance():
    choose = random.Random(8)
    for _ in range(500):
        item = choose.choices("abc", k=choose.randrange(1, 12))
        passage = choose.choices("abcd", k=choose.randrange(20))
        row, best = list(range(len(item) + 1)), len(item)
        for word in passage:
            new = [0]
            for i, x in enumerate(item, 1):
                new.append(min(row[i - 1] + (x != word), row[i] + 1, new[-1] + 1))
            row, best = new, min(best, new[-1])
        assert benchmark_leaks.passage_distance(item, passage)[0] == best


def test_empty_tables_give_empty_results(spark, vocabularies):
    none = documents(spark, ["x"]).limit(0)
    assert token_counts.count_tokens(none, os.path.join(vocabularies, "byte_bpe_50k.json")).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert quality_rules.rule_ledger(none).count() == 0
