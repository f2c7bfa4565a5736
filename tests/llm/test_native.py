import os
import random
import re
import time

from pyspark.sql import functions as F

from tidemark.llm.boilerplate import remove_common_lines
from tidemark.llm.licences import SENTENCES, scan_licences
from tidemark.llm.urls import Rule, example_urls, fit_urls, judge_urls
from tidemark.sources.tables import read_table

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]


def test_lines_equal_brute_force(spark):
    rng = random.Random(6)
    lines = [f"line {i}" for i in range(30)] + ["", " ", "é", "  line 3 "]
    rows = [(i, "\n".join(rng.choices(lines, [30 / (k + 1) for k in range(len(lines))], k=rng.randrange(8))), rng.choice([None, *"abcdefgh"])) for i in range(150)]
    rows += [(900, None, "a"), (901, "\n\n", "a"), (None, "line 0", "b"), (3, "line 0\nown", "c")]
    sites = {}
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites.setdefault(line.strip(" "), set()).update([site] if site else [])
    common = {line for line, own in sites.items() if line and len(own) >= 5}
    want = [(i, t and "\n".join(x for x in t.split("\n") if x.strip(" ") not in common)) for i, t, _ in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS line", "'q' AS site")
    got = remove_common_lines(docs, min_sites=5)
    assert sorted([(r.doc_id, r.text) for r in got.collect()], key=str) == sorted(want, key=str)
    assert {r.doc_id: (r.n_lines, r.n_removed) for r in got.collect()}[900] == (0, 0) and 0 < len(common) < len(sites) - 2
    assert remove_common_lines(docs.limit(0)).count() == 0


def test_documents_of_many_common_lines(spark):
    lines = [f"shared {i}" for i in range(40_000)]
    rows = [(i, "\n".join([f"own {i}", *lines, "last"]), f"site {i}") for i in range(12)]
    started = time.monotonic()
    got = remove_common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=10).collect()
    assert time.monotonic() - started < 40
    assert sorted((r.doc_id, r.n_lines, r.n_removed, r.text) for r in got) == [(i, 40_002, 40_001, f"own {i}") for i in range(12)]


def test_licence_sentences_and_rules(spark):
    bsd = [SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    texts = {
        1: "Words.\nReleased under the MIT License.\nMore words",
        2: "no full stop\nLicensed under CC BY-NC 4.0.",
        3: "# " + bsd[0].replace(" are ", "\n# are ") + ":\n# " + ".\n# ".join(bsd[1:]) + ".",
        4: ". ".join([*bsd[:3], SENTENCES["gpl-3-line"][0], "x"]),
        5: "We were released under the mit license of others. Licensed.",
        6: None,
        7: "",
        8: "a. " * 50_000 + "SPDX-License-Identifier: GPL-3.0-or-later",
        9: "Released under the MIT License. Released under the MIT License.",
    }
    got = scan_licences(spark.createDataFrame(list(texts.items()), "doc_id int, text string").withColumn("names", F.lit(1)))
    assert {r.doc_id: r.licences for r in got.collect()} == {
        1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: ["BSD-3-Clause"], 4: ["BSD-2-Clause", "GPL-3.0-only"], 5: [], 6: [], 7: [], 8: ["GPL-3.0-or-later"], 9: ["MIT"]
    }


def licences(spark, texts):
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    return [r.licences for r in sorted(rows, key=lambda r: r.doc_id)]


def test_wrapped_sentences_and_single_lines_of_one_text(spark):
    wrapped = [SENTENCES[k][0].replace(" of ", "\n// of ") for k in ("mit-grant", "mit-notice")]
    text = "// Copyright A\n// " + ":\n//\n// ".join(wrapped) + ".\n\ncode\n# SPDX-License-Identifier: Apache-2.0\ncode"
    assert licences(spark, [text]) == [["MIT", "Apache-2.0"]]


def test_common_licences_are_known(spark):
    named = ["GPL-2.0-only", "GPL-2.0-or-later", "LGPL-2.1-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "MPL-2.0", "ISC", "CC0-1.0", "Unlicense", "BSD-2-Clause", "BSD-3-Clause"]
    free = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    texts = {
        "   Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/\n": "Apache-2.0",
        "  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nterms\n\n" + free.format(3): "GPL-3.0-only",
        free.format(2): "GPL-2.0-or-later",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
        "Licensed under the GNU Lesser General Public License v2.1": "LGPL-2.1-only",
        "Words.\nAll rights reserved.\nWords": "All-Rights-Reserved",
        "Copyright A. All rights reserved.\n\n" + ". ".join(SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary")): "BSD-2-Clause",
    }
    assert licences(spark, [*(f"# SPDX-License-Identifier: {x}\n" for x in named), *texts]) == [[x] for x in [*named, *texts.values()]]


def test_every_occurrence_of_a_licence_is_taken_out(spark):
    three = ". ".join(SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")) + ".\n\n"
    two = ". ".join(SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary")) + ".\n\n"
    assert licences(spark, [three * 2, three * 40, two + three, three + two + three]) == [["BSD-3-Clause"]] * 2 + [["BSD-3-Clause", "BSD-2-Clause"]] * 2


def test_url_rules_and_parts(spark):
    urls = {
        "http://Shop.Example.COM/en/1?x#y": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://example.com/de://b": ("example.com", "/de://b", "com/", "allow"),
        "x://com#/": ("com", "", None, None),
        "http://notexample.org?a/b": ("notexample.org", "", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
        "": ("", "", None, None),
        "a\nb://É\nX/p\nq": ("É\nx", "/p\nq", None, None),
    }
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id int, url string").withColumn("features", F.lit(1))
    got = {r.page_id: r for r in judge_urls(pages, fit_urls(example_urls(spark)), RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        row = got[i]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or ("block" if row.block_score > 0.5 else "allow"))
    assert judge_urls(pages.limit(0), fit_urls(example_urls(spark)), RULES).count() == 0


def test_classifier_on_held_out_addresses(spark):
    pages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "pages")
    judged = judge_urls(pages, fit_urls(example_urls(spark)), []).collect()
    right = [(r.verdict == "block") == bool(re.search("spam|pills", r.host)) for r in judged]
    assert sum(right) / len(right) >= 0.95
