import re

from callflow.llm import jobs, licenses
from support import table_dir


def base(text):
    """Places of the base phrases, word by word."""
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    found = [(i, label) for phrase, label in licenses.BASE.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = sorted(i for i, _ in found)
    return (len(words), len(found), places[0] if places else None, places[-1] if places else None,
            ",".join(sorted({x for _, x in found})))


def test_base_equals_brute_force(spark):
    folder = table_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.license_scan(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.n_base for r in rows)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) | {""}
        assert 0 <= r.score <= 1


def test_the_keyword_filter_skips_no_match():
    scanner = licenses.Scanner()
    for text, label in [("Photo: J. Doe, CC BY-SA 4.0", "cc-by-sa"), ("GNU GPL v3", "gpl-3"), ("the GNU LGPL", "lgpl"),
                        ("Creative Commons Attribution NoDerivs", "cc-by-nd"), ("CC Attribution ShareAlike", "cc-by-sa"),
                        ("CC BY-NC-SA", "cc-by-nc-sa"), ("cc attribution noncommercial nd", "cc-by-nc-nd"),
                        ("Creative Commons BY non-commercial", "cc-by-nc")]:
        joined = " ".join(re.findall("[a-z0-9]+", text.lower()))
        matching = [rule for rule in scanner.rules if rule.pattern.search(joined)]
        assert all(any(k in joined for k in rule.keywords) for rule in matching)
        assert label in {rule.label for rule in matching} and label in scanner.scan(text.encode())[3]


def test_rules_and_suppression():
    scanner = licenses.Scanner()
    assert len(scanner.rules) > 250
    labels = lambda text: scanner.scan(text.encode())[3]
    assert labels("Licensed under the Apache License, Version 2.0 (the \"License\")") == ["apache-2"]
    assert labels("SPDX-License-Identifier: GPL-3.0-or-later") == ["gpl-3"]
    assert labels("under the GNU Lesser General Public License, version 3") == ["lgpl-3"]
    assert labels("Released under the BSD 3-Clause license") == ["bsd-3"]
    assert labels("see https://www.mozilla.org/MPL/2.0/ for terms") == ["mpl-2"]
    assert labels("Permission is hereby granted, free of charge, to any person obtaining a copy") == ["mit"]
    assert labels("CC-BY-NC 4.0") == ["cc-by-nc"]
    assert labels("the permit licenses limits") == []


def test_odd_rows(odd_docs, no_docs):
    rows = licenses.scan_licenses(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.labels == "" for r in rows)
    assert {r.n_words for r in rows if r.doc_id in (0, 1, 2)} == {0}
    assert licenses.scan_licenses(no_docs).count() == 0


def test_short_mentions_and_longer_names():
    """Made-up notices as people write them; a name inside a longer one gives no label of its own."""
    scanner = licenses.Scanner()
    want = {"Licensed under Apache 2.0.": {"apache-2"}, "licensed under the GPLv3": {"gpl-3"}, "released under GPL v2": {"gpl-2"},
            "Photo: CC BY 4.0": {"cc-by"}, "licensed under the BSD license": {"bsd"}, "released under MIT": {"mit"},
            "Creative Commons Attribution-NonCommercial-ShareAlike": {"cc-by-nc-sa"}, "GNU LGPL version 3 or later": {"lgpl-3"},
            "GNU General Public License, version 3": {"gpl-3"}, "An apache helicopter, a summit and 2 gplx": set()}
    assert {text: set(scanner.scan(text.encode())[3]) for text in want} == want
