"""Tests for license matching and inheritance, checked against reference implementations.

All files, copyright holders and repositories are synthetic.
"""

import math
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import create_df, collect_sorted
from wearcast.llm import licenses
from wearcast.llm.license_texts import PROPRIETARY, TEMPLATES
from wearcast.llm.licenses import UNKNOWN
from wearcast.sources.tables import read_table

FILES_SCHEMA = "doc_id bigint, repo string, path string, text string"
NOTICES = dict(reversed(TEMPLATES))


@pytest.fixture(scope="module")
def stated():
    index = licenses.TemplateIndex()
    return lambda text: index.match(text.encode(), False, licenses.MIN_COSINE)[0]


def test_sparse_cosine_similarity_matches_dense_reference():
    templates = [
        ("a", "red green red blue"),
        ("a", "red fox"),
        ("b", "green blue sky sky"),
    ]
    passage = "red green blue sky and red"

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def tfidf_vector(text):
        counts, weights = count_terms(text), []
        for term in sum(
            (count_terms(body) for _, body in templates), count_terms(passage)
        ):
            doc_freq = len(
                {name for name, body in templates if term in count_terms(body)}
            )
            term_freq = 1 + math.log(counts[term]) if counts[term] else 0
            weights.append(term_freq * (1 + math.log(3 / (1 + doc_freq))))
        return np.array(weights) / np.linalg.norm(weights)

    actual = licenses.TemplateIndex(templates).cosines(passage.encode().split())
    assert actual == pytest.approx(
        [tfidf_vector(text) @ tfidf_vector(passage) for _, text in templates]
    )


@pytest.mark.parametrize("name", NOTICES)
def test_detects_rewrapped_and_reworded_header(stated, name):
    notice = re.sub(r"\s+", " ", NOTICES[name]).replace("This program", "Gadget")
    clauses = "\n\n".join(
        textwrap.fill(part, 60) for part in re.split(r" (?=\d\. )", notice)
    )
    header = f"Copyright 2020 Example Works. All rights reserved.\n\n{clauses}"
    assert (
        stated(textwrap.indent(header, "# ", lambda _: True) + "\n" + prose(1, 300))
        == name
    )


@pytest.mark.parametrize(
    "line, name",
    [
        ("Released under the MIT License.", "MIT"),
        ("This project is licenced under the MIT licence.", "MIT"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Text is available under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("(c) Example Works. All rights reserved.", PROPRIETARY),
        ("A fishing license gives permission to fish under the bridge at MIT.", None),
    ],
)
def test_detects_statement_at_end_of_long_text(stated, line, name):
    assert stated(f"{prose(1, 20_000)}\n{line}") == name


@pytest.mark.parametrize(
    "text, name",
    [
        ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "MIT OR Apache-2.0"),
        (
            "# SPDX-License-Identifier: GPL-2.0+ WITH Some-note",
            "GPL-2.0 WITH Some-note",
        ),
        ("<!-- SPDX-License-Identifier: BSD-3-Clause-Clear -->", "BSD-3-Clause-Clear"),
        (f"SPDX-License-Identifier: MIT OR ISC\n\n{NOTICES['MIT']}", "MIT OR ISC"),
        (
            f"SPDX-License-Identifier: MIT OR ISC\n\n{NOTICES['Zlib']}",
            "(MIT OR ISC) AND Zlib",
        ),
    ],
)
def test_spdx_tag_is_parsed_exactly_and_combined_with_notices(stated, text, name):
    assert stated(text) == name


@pytest.mark.parametrize(
    "text",
    [
        "All rights reserved. Distributed under the terms of the Gadget License.",
        NOTICES["Apache-2.0"].replace("Apache", "Gadget"),
        NOTICES["Apache-2.0"].replace("2.0", "7.5"),
    ],
)
def test_unknown_license_does_not_match_similar_template(stated, text):
    assert stated(text) == UNKNOWN


BSD_4_CLAUSE = NOTICES["BSD-3-Clause"].replace(
    " 3.",
    """\n3. All advertising materials mentioning features or use of this software must display the
    following acknowledgement: This product includes software developed by Example Works and its
    contributors.\n4.""",
)
STATEMENTS = {
    "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0",
    "Licensed under CC BY-NC 2.5.": UNKNOWN,
    "// Licensed under AGPLv3": "AGPL-3.0",
    "Released under GADGET-PL": UNKNOWN,
    "License: Gadget": UNKNOWN,
    "This code is NOT released under the MIT License. All rights reserved.": UNKNOWN,
    "# This code is no longer\n# released under the MIT License": UNKNOWN,
    "All rights reserved. Proprietary.\njQuery is released under the MIT License.": UNKNOWN,
    "Licensed under the MIT License for non-commercial use": UNKNOWN,
    "All rights reserved.\n\nWe thank the authors of the\n\nMIT License": PROPRIETARY,
    "(c) Example Works. All rights reserved.\nLicensed under the MIT License.": "MIT",
    "Copyright 2020 Example Works, released under the ISC License": "ISC",
    "Licensed under the GNU Lesser General Public License, version 2": "LGPL-2.0",
    "Licensed under the GNU Affero General Public License, version 2": UNKNOWN,
    "Released under the MIT License. Licensed under the Gadget terms.": "MIT AND NOASSERTION",
    f"Licensed under GPLv3.\n\n{NOTICES['MIT']}": "GPL-3.0 AND MIT",
    BSD_4_CLAUSE: "BSD-4-Clause",
    "The prisoner was released under guard.": None,
}


@pytest.mark.parametrize("text", STATEMENTS)
def test_grant_resolves_to_its_license_or_noassertion(stated, text):
    assert stated(text) == STATEMENTS[text]


def test_matches_template_without_license_keywords():
    template = "Do as you please, but do not sell it. Blame nobody."
    index = licenses.TemplateIndex([("Gadget", template), *TEMPLATES])
    text = f"{prose(1, 300)}\n\n{template}\n\n{prose(2, 300)}"
    assert index.match(text.encode(), False, licenses.MIN_COSINE) == (
        "Gadget",
        pytest.approx(1),
    )


@pytest.mark.parametrize("min_cosine", [0.5, licenses.MIN_COSINE])
def test_prefilter_does_not_change_matches(min_cosine, monkeypatch):
    rng = random.Random(0)
    index = licenses.TemplateIndex()
    texts = list(STATEMENTS)
    for seed, (_, template) in enumerate(
        [*TEMPLATES[:30], *rng.sample(TEMPLATES, 120)]
    ):
        perturbed = " ".join(word for word in template.split() if rng.random() < 0.85)
        texts.append(f"{prose(seed, 20)}\n\n{perturbed}")
    with_prefilter = [index.match(text.encode(), False, min_cosine) for text in texts]
    assert not index.can_match(prose(1, 5_000).encode().split(), min_cosine)
    monkeypatch.setattr(index, "can_match", lambda *_: True)
    assert [
        index.match(text.encode(), False, min_cosine) for text in texts
    ] == with_prefilter


def test_detects_bundled_notices_and_ignores_mentions_and_partial_matches(stated):
    notices = [
        NOTICES[name] for name in ("BSD-3-Clause", "ISC", "GPL-3.0", "BSD-3-Clause")
    ]
    text = "\n\n".join([*notices, "Mozilla Public License, Version 2.0"]).replace(
        " 3.", "\n\n3."
    )
    assert stated(text) == "BSD-3-Clause AND GPL-3.0 AND ISC"


def test_every_template_matches_its_own_license(stated):
    assert [(stated(template), template) for _, template in TEMPLATES] == list(
        TEMPLATES
    )


def test_files_inherit_from_nearest_license_file(scattered):
    rng = random.Random(0)

    def random_location():
        return rng.choice(["r", "s", None]), tuple(
            rng.choices(["a", "ab"], k=rng.randint(0, 5))
        )

    declared = {
        random_location(): rng.choice(["MIT", "ISC", "GPL-3.0"]) for _ in range(15)
    }
    locations = [random_location() for _ in range(200)]
    rows = [
        (n, repo, "/".join([*dirs, "f.c"]), "int x;")
        for n, (repo, dirs) in enumerate(locations)
    ]
    rows += [
        (-1, r, "/".join([*d, "LICENSE.md"]), NOTICES[x])
        for (r, d), x in declared.items()
    ]

    def find_nearest_license(repo, folder):
        ancestors = (folder[:depth] for depth in range(len(folder), -1, -1))
        matches = (
            (declared[repo, d], "/".join(d)) for d in ancestors if (repo, d) in declared
        )
        return next(matches, (None, None))

    scanned_df = licenses.scan_licenses(
        create_df(scattered, FILES_SCHEMA, rows)
    ).filter("doc_id >= 0")
    expected = [
        (n, *find_nearest_license(*location)) for n, location in enumerate(locations)
    ]
    assert collect_sorted(scanned_df, "doc_id", "license", "license_folder") == expected


def test_scan_handles_edge_case_files(spark):
    cases = [
        ("COPYING", NOTICES["MIT"], "MIT"),
        ("/./own.py", NOTICES["ISC"], "ISC"),
        ("license.py", "x = 1", "MIT"),
        ("dual/LICENSE-APACHE", NOTICES["Apache-2.0"], "Apache-2.0"),
        ("dual/LICENSE-MIT", NOTICES["MIT"], "MIT"),
        (
            "dual/COPYING3",
            f"{NOTICES['MIT']}\n\n{NOTICES['Apache-2.0']}",
            "Apache-2.0 AND MIT",
        ),
        ("named/LICENSE.APACHE", NOTICES["Apache-2.0"], "Apache-2.0"),
        ("named/ISC-LICENSE.txt", NOTICES["ISC"], "ISC"),
        ("named/driving_license.txt", "", "Apache-2.0 AND ISC"),
        ("foreign.c", "// Licensed under the Gadget License.", UNKNOWN),
        *[("dual//deep/twice", None, "Apache-2.0 AND MIT")] * 2,
        ("vendor/licence.txt", "Ask us first.", UNKNOWN),
        ("vendor/file", "", UNKNOWN),
        (None, "no path", None),
        ("", "empty path", "MIT"),
        *[(f"odd/{n}", text, "MIT") for n, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    files = with_conflicting_columns(
        create_df(spark, FILES_SCHEMA, [(None, "r", *case[:2]) for case in cases])
    )
    actual = collect_sorted(licenses.scan_licenses(files), "path", "license")
    assert Counter(actual) == Counter((path, name) for path, _, name in cases)
    assert licenses.scan_licenses(files.limit(0)).count() == 0


def test_detects_licenses_in_sample_documents(spark, data_dir):
    license_by_phrase = {
        "General Public License, version 3": "GPL-3.0",
        "All rights reserved": PROPRIETARY,
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    docs = read_table(spark, str(data_dir), "documents")
    scanned_df = licenses.scan_licenses(
        docs.selectExpr("*", "source AS repo", "'file' AS path")
    )
    assert collect_sorted(scanned_df, "doc_id", "license") == [
        (
            doc_id,
            next(
                (
                    name
                    for phrase, name in license_by_phrase.items()
                    if phrase in (text or "")
                ),
                None,
            ),
        )
        for doc_id, text in collect_sorted(docs, "doc_id", "text")
    ]
