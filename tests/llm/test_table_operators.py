"""Operators that compare rows, against brute force. All rows are made up for the test."""

import base64
import gzip
import hashlib
import random
import textwrap

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import host_reputation, licence_scan, near_duplicates, site_boilerplate, web_archives
from tidemark.llm.linked_groups import linked_groups


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(texts, size, percent):
    """Smallest id reachable over links, by comparing all pairs."""
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return group


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_are_those_of_all_pairs(spark, size, percent, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 7)
    choose = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "a b", "A  b", "b a", "a"]
    for _ in range(6):
        first = choose.choices(words, k=70)
        for _ in range(9):
            changed = list(first)
            for place in choose.sample(range(70), choose.randrange(6)):
                changed[place] = choose.choice(words)
            texts.append(" ".join(changed))
    texts += texts[:12]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, keys string")
    got = {r["doc_id"]: r for r in near_duplicates.group_near_duplicates(documents, shingle_words=size, percent=percent).collect()}
    want = groups(texts, size, percent)
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert [got[i]["kept"] for i in range(len(texts))] == [i == g for i, g in enumerate(want)]
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t, size)) for t in texts]


def test_near_duplicates_read_the_texts_of_large_clusters_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        read.add(1)
        return " ".join(f"w{n}" for n in range(60)) + f" end{i}" if i < 20 else f"another text {i}"

    documents = spark.range(40).select(F.col("id").alias("doc_id"), text.asNondeterministic()("id").alias("text"))
    got = near_duplicates.group_near_duplicates(documents).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: 0 if i < 20 else i for i in range(40)}
    # Once for the signatures, and once to set apart the texts that are compared.
    assert read.value == 2 * 40


def test_near_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates.group_near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in got) == [(0, True), (1, True), (1, True), (2, False)]


def test_chains_and_stars_are_one_group(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["group"] for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


def test_lines_of_many_sites_go(spark):
    rows = [(i, f"own line of {i}\nall rights reserved here\nok\nnine sites have this" if i < 9 else f"own line of {i}\nall rights reserved here\nok", f"site{i % 12}", i) for i in range(40)]
    rows += [(50, None, "site1", 0), (51, "", None, 0), (None, "all rights reserved here", "site2", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, line int")
    got = {r["doc_id"]: r["text"] for r in site_boilerplate.remove_shared_lines(documents).collect()}
    assert len(got) == 43 and got[50] is None and got[51] == "" and got[None] == ""
    assert got[3] == "own line of 3\nok\nnine sites have this" and got[30] == "own line of 30\nok"


def test_short_lines_go_if_more_sites_have_them(spark):
    rows = [(i, f"Home\n\nfirst of {i} own lines\n}}\nRead more\nsecond of {i} own lines" + "\nNext" * (i < 12), f"site{i}") for i in range(20)]
    got = {r["doc_id"]: r["text"] for r in site_boilerplate.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: f"\nfirst of {i} own lines\n}}\nsecond of {i} own lines" + "\nNext" * (i < 12) for i in range(20)}


def test_one_full_copy_of_a_text_on_many_sites_is_kept(spark):
    copied = "\n".join(f"line {i} of a text that many sites have copied" for i in range(9))
    rows = [(i, f"{copied}\nall rights reserved here", f"site{i}") for i in range(14)]
    rows += [(i, " ".join(f"w{i}x{n}" for n in range(30)) + "\nall rights reserved here", f"site{i % 14}") for i in range(14, 42)]
    documents = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, source string, n_chars long")
    cleaned = corpus_pipeline.remove_boilerplate_lines(spark, documents, "")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.keep_one_of_near_duplicates(spark, cleaned, "").collect()}
    assert sorted(kept) == [0, *range(14, 42)]
    assert kept[0] == copied and not [t for t in kept.values() if "rights" in t]


def test_archives_hold_each_payload_once(spark, tmp_path):
    pages = [(3, "http://a.org/1", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "x\r\ny", None), (4, "", ""), (5, "u", "WARC/1.1\r\n"), (None, "n", "z")]
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = web_archives.read_archives(spark, str(tmp_path / "w")).collect()
    got = {r["record_id"]: r for r in rows}
    assert len(rows) == 6 and not [r for r in rows if r["record_type"] == "gap"]
    for key, _, html in pages:
        record = got[f"<urn:page:{'' if key is None else key}>"]
        body = (html or "").encode()
        assert record["payload_bytes"] == len(body)
        assert record["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert record["refers_to"] == {3: "<urn:page:1>", 4: "<urn:page:2>"}.get(key)
        assert record["payload"] == (None if key in (3, 4) else body)


def test_damaged_archives_lose_only_the_damaged_bytes(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 20) for i in range(6)], "page_id long, url string, html string")
    web_archives.write_archives(pages.coalesce(1), str(tmp_path / "w"))
    data = next((tmp_path / "w").glob("part-*")).read_bytes()
    records = [data[r["offset"] : r["offset"] + r["length"]] for r in web_archives.salvage(data)]
    assert b"".join(records) == data
    damaged = records[0] + records[1].replace(b"page 1", b"Page 1", 1) + records[2] + b"noise" + records[3][:50] + records[4]
    found = list(web_archives.salvage(damaged))
    assert [r["record_type"] for r in found] == ["response", "gap", "response", "gap", "response"]
    assert sum(r["length"] for r in found) == len(damaged)
    members = [gzip.compress(r) for r in records]
    found = list(web_archives.salvage(members[0] + members[1][:40] + members[2] + records[3]))
    assert [r.get("record_id") for r in found] == ["<urn:page:0>", None, "<urn:page:2>", "<urn:page:3>"]


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("p/LICENSE", "Released under the MIT License."),
        ("p/a/b/x.py", "code"),
        ("p/q/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("p/q/r/y.py", None),
        ("p/q/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
        ("other/w.py", ""),
        (None, "Released under the MIT License."),
    ]
    got = {r["path"]: (r["licence"], r["origin"]) for r in licence_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["p/a/b/x.py"] == ("MIT", "p")
    assert got["p/q/r/y.py"] == ("GPL-3.0", "p/q")
    assert got["p/q/z.py"] == ("Apache-2.0", None)
    assert got["other/w.py"] == (None, None)
    assert len(got) == len(files)


def test_full_licence_texts_and_identifiers_are_recognised(spark):
    # The texts are real; their line breaks and the holder are made up for the test.
    texts = dict(licence_scan.full_texts())
    files = [(f"{name}/LICENSE", "Copyright (c) 2020 Ann Example\n\n" + textwrap.fill(text, 100)) for name, text in texts.items()]
    files += [(f"{name}/src/a.py", "code") for name in texts]
    files += [("s/a.c", "// SPDX-License-Identifier: MIT\nint a;"), ("s/b.c", "/* SPDX-License-Identifier: GPL-2.0-or-later OR MIT */")]
    files += [("s/c.py", "".join(f"# {line}\n" for line in texts["MIT"].splitlines()) + "\nimport os\n")]
    files += [("s/LICENSE", "The committee spoke of the permission to build a bridge and of the cost of the work. " * 20)]
    got = {r["path"]: r["licence"] for r in licence_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {name: got[f"{name}/src/a.py"] for name in texts} == {name: name for name in texts}
    assert (got["s/a.c"], got["s/b.c"], got["s/c.py"], got["s/LICENSE"]) == ("MIT", "GPL-2.0 OR MIT", "MIT", None)


def test_hosts_with_bad_pages_are_blocked_and_rules_come_first(spark):
    urls = [f"http://good.example.org/{i}" for i in range(30)] + [f"https://BAD.spam.com/{i}?q" for i in range(30)]
    urls += ["http://x.net/a", "http://a.example.net/en/1#f", "https://example.com/de/", "http://bad.spam.com", "no address", None, "http://h.org/fr/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)] + [(3, None), (999, 0)], "page_id long, good int")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in host_reputation.filter_urls(pages, labels).collect()}
    assert len(got) == len(urls)
    assert got[0] == ("good.example.org", "/0", None, "allow") and got[30] == ("bad.spam.com", "/0", None, "block")
    assert got[60][2:] == ("net/", "block") and got[61] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[62][2:] == ("example.com/de/", "block") and got[63] == ("bad.spam.com", "", None, "block")
    assert got[64] == got[65] == ("", "", None, "allow") and got[66][2:] == ("org/fr/", "allow")


def test_hosts_belong_to_their_owners_domain(spark):
    hosts = {
        "a.b.example.com:8080": ("example.com", "com"),
        "shop.example.co.uk": ("example.co.uk", "co.uk"),
        "one.blogspot.com": ("one.blogspot.com", "blogspot.com"),
        "10.1.2.3:80": ("10.1.2.3", "address"),
        "[2001:db8::1]": ("[2001:db8::1]", "address"),
        "me@localhost": ("localhost", "localhost"),
    }
    host = F.col("host")
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    got = table.select("host", host_reputation.domain_of(host), host_reputation.suffix_of(host)).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == hosts


def test_a_page_with_a_very_long_address_is_read_back(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/" + "x" * 100_000, "body")], "page_id long, url string, html string")
    web_archives.write_archives(pages, str(tmp_path / "archives"))
    assert [r["record_type"] for r in web_archives.read_archives(spark, str(tmp_path / "archives")).collect()] == ["response"]
