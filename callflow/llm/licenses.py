"""License scan: ordered signature rules behind a keyword filter.

A rule is a pattern over a text's words (lower case, one space between), keywords of which one must
occur for the pattern to be tried, a priority and a confidence. Detections are resolved in order
of priority: one whose words lie inside those of an earlier one, or of a longer one of its own priority, is suppressed. The base phrases
are always reported, whatever suppresses them.

Null texts count as empty: no words, no labels, score 0. Rows are scanned one by one, so repeated
rows get equal results; other columns are not read.
"""

from __future__ import annotations

import bisect
import itertools
import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from callflow.llm.common import WORD_TABLE, map_texts, texts

#: Phrases that always give their label.
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: License families: label, how texts name it (a pattern over words), its identifier's words, its page's path.
FAMILIES = """
mit | (?:mit|expat)(?: x11)? licen[sc]e | mit | licenses mit
mit-0 | mit no attribution licen[sc]e | mit 0 | licenses mit 0
apache-1 | apache (?:software )?licen[sc]e(?: version)? 1(?: [01])? | apache 1 [01] | licenses license 1 1
apache-2 | apache (?:software )?licen[sc]e(?: version)? 2(?: 0)? | apache 2 0 | licenses license 2 0
bsd-2 | (?:simplified|2 clause|two clause|freebsd) bsd licen[sc]e | bsd 2 clause | licenses bsd 2 clause
bsd-3 | (?:new|modified|revised|3 clause|three clause) bsd licen[sc]e | bsd 3 clause | licenses bsd 3 clause
bsd-4 | (?:original|4 clause|four clause) bsd licen[sc]e | bsd 4 clause | licenses bsd 4 clause
bsd-0 | (?:zero clause|0 clause|0bsd) (?:bsd )?licen[sc]e | 0bsd | licenses 0bsd
isc | isc licen[sc]e | isc | licenses isc
zlib | zlib(?: libpng)? licen[sc]e | zlib | licenses zlib
libpng | libpng licen[sc]e | libpng(?: 2 0)? | licenses libpng
boost-1 | boost software licen[sc]e(?: version 1 0)? | bsl 1 0 | license 1 0 txt
gpl-1 | gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)? version 1 | gpl 1 0(?: only| or later)? | licenses old licenses gpl 1 0
gpl-2 | gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)? version 2 | gpl 2 0(?: only| or later)? | licenses (?:old licenses )?gpl 2 0
gpl-3 | gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)? version 3 | gpl 3 0(?: only| or later)? | licenses gpl 3 0
gpl | gnu (?:gpl|general public licen[sc]e) | gpl | licenses gpl
lgpl-2 | gnu (?:lesser|library) general public licen[sc]e(?: either)? version 2(?: [01])? | lgpl 2 [01](?: only| or later)? | licenses (?:old licenses )?lgpl 2 [01]
lgpl-3 | gnu lesser general public licen[sc]e(?: either)? version 3 | lgpl 3 0(?: only| or later)? | licenses lgpl 3 0
lgpl | gnu (?:lgpl|(?:lesser|library) general public licen[sc]e) | lgpl | licenses lgpl
agpl-3 | gnu affero general public licen[sc]e(?: version 3)? | agpl 3 0(?: only| or later)? | licenses agpl 3 0
gfdl | gnu free documentation licen[sc]e | gfdl 1 [123](?: only| or later)? | licenses fdl
mpl-1 | mozilla public licen[sc]e(?: version)? 1 [01] | mpl 1 [01] | mpl 1 [01]
mpl-2 | mozilla public licen[sc]e(?: version| v)? 2 0 | mpl 2 0 | mpl 2 0
epl-1 | eclipse public licen[sc]e(?: version| v)? 1 0 | epl 1 0 | legal epl v10
epl-2 | eclipse public licen[sc]e(?: version| v)? 2 0 | epl 2 0 | legal epl 2 0
eupl | european union public licen[sc]e | eupl 1 [012] | licenses eupl
cddl | common development and distribution licen[sc]e | cddl 1 [01] | licenses cddl
cpl | common public licen[sc]e | cpl 1 0 | licenses cpl
ibm-pl | ibm public licen[sc]e | ipl 1 0 | licenses ipl
artistic-1 | artistic licen[sc]e(?: version)? 1(?: 0)? | artistic 1 0 | licenses artistic 1 0
artistic-2 | artistic licen[sc]e(?: version)? 2(?: 0)? | artistic 2 0 | licenses artistic 2 0
python | python (?:software foundation )?licen[sc]e | (?:psf|python) 2 0 | licenses python
php | php licen[sc]e | php 3 0?1 | license 3 01 txt
ruby | ruby licen[sc]e | ruby | license txt ruby
postgresql | postgresql licen[sc]e | postgresql | about licence
ncsa | (?:university of illinois )?ncsa (?:open source )?licen[sc]e | ncsa | licenses ncsa
unlicense | the unlicen[sc]e | unlicense | unlicense org
wtfpl | do what the (?:fuck|f) you want to public licen[sc]e | wtfpl | wtfpl net
cc0 | (?:creative commons |cc )?cc0(?: 1 0)?(?: universal)? licen[sc]e | cc0 1 0 | publicdomain zero
cc-by | (?:creative commons|cc) (?:attribution|by)(?: [1-4] [05])? (?:international )?licen[sc]e | cc by [1-4] [05] | licenses by [1-4]
cc-by-sa | (?:creative commons|cc) (?:attribution|by) (?:share ?alike|sa) | cc by sa [1-4] [05] | licenses by sa
cc-by-nd | (?:creative commons|cc) (?:attribution|by) (?:no ?deriv(?:ative)?s?|nd) | cc by nd [1-4] [05] | licenses by nd
cc-by-nc | (?:creative commons|cc) (?:attribution|by) (?:non ?commercial|nc) | cc by nc [1-4] [05] | licenses by nc [1-4]
cc-by-nc-sa | (?:creative commons|cc) (?:attribution|by) (?:non ?commercial|nc) (?:share ?alike|sa) | cc by nc sa [1-4] [05] | licenses by nc sa
cc-by-nc-nd | (?:creative commons|cc) (?:attribution|by) (?:non ?commercial|nc) (?:no ?deriv(?:ative)?s?|nd) | cc by nc nd [1-4] [05] | licenses by nc nd
odbl | open (?:data commons )?(?:open )?database licen[sc]e | odbl 1 0 | licenses odbl
odc-by | open data commons attribution licen[sc]e | odc by 1 0 | licenses by 1 0
pddl | public domain dedication and licen[sc]e | pddl 1 0 | licenses pddl
ofl | sil open font licen[sc]e | ofl 1 [01] | scripts sil org ofl
openssl | openssl licen[sc]e | openssl | source license html
ms-pl | microsoft public licen[sc]e | ms pl | licenses ms pl
ms-rl | microsoft reciprocal licen[sc]e | ms rl | licenses ms rl
osl-3 | open software licen[sc]e | osl 3 0 | licenses osl 3 0
afl-3 | academic free licen[sc]e | afl 3 0 | licenses afl 3 0
cecill | cecill(?: [abc])? (?:free software )?licen[sc]e | cecill(?: [12] [01]| [bc])? | licences cecill
mulan | mulan permissive software licen[sc]e | mulanpsl 2 0 | mulanpsl2
vim | vim licen[sc]e | vim | doc uganda
ijg | independent jpeg group licen[sc]e | ijg | ijg org
curl | curl licen[sc]e | curl | docs copyright html
beerware | beer ?ware licen[sc]e | beerware | wiki beerware
sspl | server side public licen[sc]e | sspl 1 0 | server side public license
busl | business source licen[sc]e | busl 1 1 | bsl11
elastic-2 | elastic licen[sc]e(?: 2 0)? | elastic 2 0 | licensing elastic license
openrail | (?:open ?rail|responsible ai)(?: m)? licen[sc]e | openrail | licenses openrail
llama | llama (?:[234](?: [0-9])? )?community licen[sc]e | llama[234] | llama license
"""

#: Words of which a family's name holds one, where it can do without "licen".
NAME_KEYWORDS = {"gpl": ("gnu",), "lgpl": ("gnu",)} | dict.fromkeys(
    ("cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd"), ("cc by", "cc attribution", "creative commons"))

#: How a family is mentioned: pattern with NAME, ID or PAGE to fill in, keyword, priority (first wins), confidence.
FORMS = (
    (r"spdx license identifier ID", "spdx license", 0, 1.0),
    (r"https? (?:www )?[a-z0-9 ]{0,40}?PAGE", "http", 1, 0.95),
    (r"(?:licen[sc]ed|released|distributed|available|published|covered|provided)(?: to you)? under (?:the )?"
     r"(?:terms (?:and conditions )?of )?(?:the )?(?:NAME|(?:ID|FAMILY) licen[sc]e)", "under", 2, 0.9),
    (r"(?:the )?NAME", "licen", 3, 0.7),
    (r"licen[sc]e (?:is )?(?:ID|FAMILY)", "licen", 4, 0.6),
)

#: Short names that need no "license" beside them: label, pattern, keyword.
SHORT = """
apache-2 | apache(?: version)? ?v?2 0 | apache
gpl-2 | (?:gnu )?gpl(?: version| v|v)? ?2(?: 0)?(?: or later)? | gpl
gpl-3 | (?:gnu )?gpl(?: version| v|v)? ?3(?: 0)?(?: or later)? | gpl
lgpl-2 | (?:gnu )?lgpl(?: version| v|v)? ?2(?: [01])?(?: or later)? | lgpl
lgpl-3 | (?:gnu )?lgpl(?: version| v|v)? ?3(?: 0)?(?: or later)? | lgpl
agpl-3 | (?:gnu )?agpl(?: version| v|v)? ?3(?: 0)?(?: or later)? | agpl
mpl-2 | mpl(?: version| v|v)? ?2(?: 0)? | mpl
epl-2 | epl(?: version| v|v)? ?2 0 | epl
cc-by | cc by [1-4] [05] | cc by
cc-by-sa | cc by sa(?: [1-4] [05])? | cc by
cc-by-nd | cc by nd(?: [1-4] [05])? | cc by
cc-by-nc | cc by nc [1-4] [05] | cc by
cc-by-nc-sa | cc by nc sa(?: [1-4] [05])? | cc by
cc-by-nc-nd | cc by nc nd(?: [1-4] [05])? | cc by
cc0 | cc0(?: 1 0)? | cc0
bsd | bsd(?: style)? licen[sc]e | bsd
gpl | (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?(?:gnu )?gpl(?! (?:version |v ?)?[1-3]) | gpl
mit | (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?mit | under
"""

#: Notices that belong to no family: label, pattern, keyword, priority, confidence.
NOTICES = """
all-rights-reserved | all rights reserved | rights reserved | 5 | 0.5
public-domain | (?:released|placed|dedicated) (?:in|into|to) the public domain | public domain | 5 | 0.8
mit | permission is hereby granted free of charge to any person obtaining a copy | hereby granted | 2 | 0.95
isc | permission to use copy modify and (?:or )?distribute this software for any purpose | permission to use | 2 | 0.9
bsd | redistribution and use in source and binary forms with or without modification | redistribution and use | 2 | 0.9
proprietary | (?:proprietary and confidential|confidential and proprietary) | confidential | 5 | 0.7
non-commercial | (?:for|only for) non ?commercial (?:use|purposes) only | commercial | 5 | 0.6
creative-commons | creative commons licen[sc]e | creative commons | 5 | 0.5
"""


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern
    keywords: tuple[str, ...]  # every match holds one of them
    priority: int
    confidence: float
    base: bool = False


def rules() -> list[Rule]:
    """All signatures, first priority first: the base phrases, each family in each form, the notices."""
    found = [Rule(label, _bounded(phrase), (phrase,), 0, 1.0, True) for phrase, label in BASE.items()]
    for line in FAMILIES.strip().splitlines():
        label, name, identifier, page = _fields(line)
        for form, keyword, priority, confidence in FORMS:
            text = form.replace("NAME", name).replace("FAMILY", label.replace("-", " ")).replace("ID", identifier)
            keywords = NAME_KEYWORDS.get(label, (keyword,)) if form == "(?:the )?NAME" else (keyword,)
            found.append(Rule(label, _bounded(text.replace("PAGE", page)), keywords, priority, confidence))
    for line in SHORT.strip().splitlines():
        label, text, keyword = _fields(line)
        found.append(Rule(label, _bounded(text), (keyword,), 3, 0.7))
    for line in NOTICES.strip().splitlines():
        label, text, keyword, priority, confidence = _fields(line)
        found.append(Rule(label, _bounded(text), (keyword,), int(priority), float(confidence)))
    return sorted(found, key=lambda r: r.priority)


def _fields(line: str) -> list[str]:
    return [x.strip() for x in re.split(r" \| ", line)]


def _bounded(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])")


def _word_numbers(joined: str, places: list[int]) -> list[int]:
    """Numbers of the words that begin at ascending places."""
    spaces = (joined.count(" ", a, b) for a, b in itertools.pairwise([0, *places]))
    return list(itertools.accumulate(spaces))


class Scanner:
    """The rules with one automaton over their keywords."""

    def __init__(self):
        import ahocorasick

        self.rules = rules()
        self.keywords = ahocorasick.Automaton()
        for keyword in {k for r in self.rules for k in r.keywords}:
            self.keywords.add_word(keyword, keyword)
        self.keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[int], list[str], list[str], float]:
        """Number of words, first words of the base phrases' places, base labels, all labels, confidence."""
        words = text.translate(WORD_TABLE).split()
        joined = b" ".join(words).decode("latin-1")  # one character a byte: patterns are ASCII
        present = {keyword for _, keyword in self.keywords.iter(joined)}
        if not present:
            return len(words), [], [], [], 0.0
        kept, places, base = [], [], set()
        starts, reach = [], []  # of the kept spans by start: the starts, and the furthest end so far
        for _, group in itertools.groupby(self.rules, key=lambda rule: rule.priority):
            found = []
            for rule in group:
                if present.isdisjoint(rule.keywords):
                    continue
                spans = [m.span() for m in rule.pattern.finditer(joined)]
                if rule.base and spans:
                    places += _word_numbers(joined, [start for start, _ in spans])
                    base.add(rule.label)
                found += [(a, b, rule.label, rule.confidence) for a, b in spans
                          if (at := bisect.bisect_right(starts, a)) == 0 or reach[at - 1] < b]
            furthest = -1
            for hit in sorted(found, key=lambda hit: (hit[0], -hit[1])):  # stable: of equal spans the first rule's stays
                if hit[1] > furthest:
                    kept.append(hit)
                    furthest = hit[1]
            if found:
                starts, ends = zip(*sorted((a, b) for a, b, _, _ in kept), strict=True)
                reach = list(itertools.accumulate(ends, max))
        labels = base | {label for _, _, label, _ in kept}
        return len(words), sorted(places), sorted(base), sorted(labels), max((c for *_, c in kept), default=0.0)


def scan_licenses(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licenses that each text names.

    Returns the id, ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and ``last_word``
    (smallest and largest start of those, in words from 0), ``base_labels`` and ``labels`` (sorted,
    comma-joined) and ``score``, the confidence of the surest rule that holds.
    """
    def rows(batch, scanner):
        found = [scanner.scan(t) for t in texts(batch)]
        n, places, base, labels, score = zip(*found, strict=True) if found else ((),) * 5
        return {"id": batch.column("id"), "n_words": n, "n_base": list(map(len, places)),
                "first_word": [p[0] if p else None for p in places],
                "last_word": [p[-1] if p else None for p in places],
                "base_labels": list(map(",".join, base)), "labels": list(map(",".join, labels)), "score": score}

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs, {"id": id_column, "text": text_column},
                     f"id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                     "base_labels string, labels string, score double", rows, lambda: (Scanner(),)) \
        .withColumnRenamed("id", id_column)
