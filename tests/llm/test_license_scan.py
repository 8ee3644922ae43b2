import re

import pytest

from cohortline.llm import license_rules, license_scan
from tests.llm import corpus

BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Made-up notices and the labels expected for them.
NOTICES = {
    "Released under the MIT License.": "mit", "Licensed under the Apache License, Version 2.0.": "apache-2",
    "Licensed under CC BY-NC 4.0": "cc-by-nc,cc-by-nc-4", "cc/by/nc, CC-by-nc!": "cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "GNU Lesser General Public License v2.1 or later": "lgpl-2.1", "All rights reserved.": "proprietary",
    "the BSD 3-Clause licence": "bsd-3", "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa-4",
    "under the mit licenses, apache license version 20, xcc by nc": "apache", "permit license": "",
    "MIT License": "mit", "Released under Apache 2.0": "apache-2", "Apache-2.0": "apache-2", "Apache License Version 2 under the MIT License, under the mit license": "apache-2,mit",
}


def base_places(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in BASE.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_base_phrases_match_a_plain_search(spark):
    notices = list(NOTICES)
    data = corpus.rows() + [(2000 + i, t, "", "", 0) for i, t in enumerate(notices)]
    data += [(3000 + i, corpus.prose(i, 90) + " " + t + "\n" + corpus.prose(i + 50, 40) + notices[i - 3], "", "", 0)
             for i, t in enumerate(notices)]
    data += [(4000, " ".join(notices * 40), "", "", 0), (4001, "cc by nc by cc by nc cc by nc", "", "", 0)]
    texts = {r[0]: r[1] for r in data}
    got = license_scan.scan(corpus.frame(spark, data)).collect()
    assert len(got) == len(data)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base_places(texts[r.doc_id]), r
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
        if 2000 <= r.doc_id < 3000:
            assert r.labels == NOTICES[texts[r.doc_id]], texts[r.doc_id]


def spellings(pattern):
    """Every text that a rule's pattern matches."""
    if group := re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\]|([^)])\?(?!:)", pattern):
        words, optional, letters, letter = group.groups()
        choices = words.split("|") if words is not None else list(letters or letter)
        for choice in choices + [""] * bool(optional or letter):
            yield from spellings(pattern[:group.start()] + choice + pattern[group.end():])
    else:
        yield pattern


def test_every_rule_passes_the_prefilter():
    rules = license_rules.all_rules()
    assert len(rules) > 200
    prefilter = re.compile(license_scan._prefilter(rules))
    for rule in rules:
        for example in set(spellings(rule.pattern)):
            assert re.fullmatch(rule.pattern, example), (rule, example)
            assert prefilter.search(example), (rule, example)


def test_no_python_runs_in_the_plan(spark, capsys):
    license_scan.scan(corpus.frame(spark)).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("data", [[], [(None, None, None, None, None)] * 2])
def test_tables_without_text(spark, data):
    assert [tuple(r) for r in license_scan.scan(corpus.frame(spark, data)).collect()] == \
        [(None, 0, 0, None, None, "", "", 0.0)] * len(data)
