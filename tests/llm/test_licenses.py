"""Tests for license detection by cosine similarity and inheritance by directory. Files and owners are synthetic."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from duecast.llm import queries
from duecast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from duecast.llm.licenses import match_templates, scan_licenses, load_standard_templates
from duecast.sources.metadata import create_small_df
from tests.helpers import get_physical_plan, recorded_plans, collect_sorted, settings
from tests.llm.samples import LARGE_DATA_CONF, prose, read_lake_table, write_lake

APACHE_HEADER = """# Copyright 2021 Example Makers
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at

import os
"""
BSD_CLAUSES = TEMPLATES["BSD-3-Clause"][1].replace(". ", ".\n\n")
BSD_FILE = f"Copyright (c) Example Makers\nAll rights reserved.\n\n{BSD_CLAUSES}"
MIT_FILE = f"MIT License\n\nCopyright (c) Example Makers\n\n{TEMPLATES['MIT'][2]}\n"


def make_files_df(spark, *rows):
    return create_small_df(spark, rows, "doc_id bigint, path string, text string")


def test_sparse_join_matches_dense_cosine_similarity(spark):
    templates = {
        "one": "red red green blue",
        "two": "green yellow",
        "three": "black green 2.0",
    }
    passages = [
        "Red, green; purple purple!",
        "yellow",
        "2.0 black black",
        "nothing shared",
    ]

    def tfidf(text):
        counts = Counter(re.findall(r"[a-z]+|2\.0", text.lower()))
        idf = {
            term: 1
            + math.log(4 / (1 + sum(term in t.split() for t in templates.values())))
            for term in counts
        }
        weights = {term: (1 + math.log(n)) * idf[term] for term, n in counts.items()}
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text):
        cosines = {
            name: sum(w * tfidf(t).get(x, 0) for x, w in tfidf(text).items())
            for name, t in templates.items()
        }
        return max(cosines, key=cosines.get), pytest.approx(
            max(cosines.values()), abs=1e-6
        )

    matches_df = match_templates(
        create_small_df(spark, enumerate(passages), "digest bigint, text string"),
        create_small_df(spark, templates.items(), "license string, text string"),
    )
    assert collect_sorted(matches_df, "digest", "license", "similarity") == [
        (n, *find_best_match(passages[n])) for n in range(3)
    ]


def test_detects_every_template_embedded_in_other_text(spark):
    templates = load_standard_templates(spark).collect()
    rows = [
        (n, f"{n}.txt", f"{prose(n, 400)}\n\n{row.text}\n\n{prose(n + 1)}")
        for n, row in enumerate(templates)
    ]
    assert collect_sorted(
        scan_licenses(make_files_df(spark, *rows)), "doc_id", "license"
    ) == list(enumerate(x.license for x in templates))


@pytest.mark.parametrize("options", [{}, LARGE_DATA_CONF], ids=["small", "as_if_large"])
def test_file_uses_declared_license_or_inherits_from_nearest_directory(spark, options):
    file_tree = {
        "r/LICENSE": (MIT_FILE, "MIT", "license_file", "r/LICENSE"),
        "r/a/b/c/deep.py": ("pass", "MIT", "inherited", "r/LICENSE"),
        "r/a/own.py": (APACHE_HEADER, "Apache-2.0", "header", "r/a/own.py"),
        "r/a/license.py": (
            "The driving licence office gave permission.",
            "MIT",
            "inherited",
            "r/LICENSE",
        ),
        "r/lib/both.c": (
            "// All rights reserved. Licensed under the MIT License.",
            "MIT",
            "header",
            "r/lib/both.c",
        ),
        "r/lib/COPYING.txt": (
            BSD_FILE,
            "BSD-3-Clause",
            "license_file",
            "r/lib/COPYING.txt",
        ),
        "r/lib/x/y.c": ("int y;", "BSD-3-Clause", "inherited", "r/lib/COPYING.txt"),
        "r/lib2/z.c": ("", "MIT", "inherited", "r/LICENSE"),
        "r/odd/Licence.md": (
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "r/odd/Licence.md",
        ),
        "r/odd/w.c": (None, "NOASSERTION", "inherited", "r/odd/Licence.md"),
        "elsewhere/v.c": (prose(1), None, "none", None),
    }
    with settings(spark, options), recorded_plans() as plans:
        licenses_df = scan_licenses(
            make_files_df(
                spark,
                *[(n, path, file_tree[path][0]) for n, path in enumerate(file_tree)],
            )
        )
        actual = collect_sorted(licenses_df, "path", "license", "origin", "stated_in")
    assert actual == sorted(
        (path, *expected[1:]) for path, expected in file_tree.items()
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        " ".join([*plans, get_physical_plan(licenses_df)]),
    )


def test_handles_null_long_and_duplicate_rows_and_conflicting_columns(spark):
    long_text = prose(1, 100_000) + "\nLicensed under CC BY-NC 4.0. " + prose(2)
    rows = [
        (1, None, None),
        (2, None, "Released under the MIT Licence."),
        (None, "a/b", "x"),
        *[(4, "late", long_text)] * 2,
    ]
    docs = make_files_df(
        spark, *rows, (5, "LICENSE", "All rights reserved.")
    ).selectExpr("*", "1 AS license", "2 AS id")
    reserved = "LicenseRef-All-Rights-Reserved"
    expected = [
        (None, reserved),
        (1, None),
        (2, "MIT"),
        (4, "CC-BY-NC-4.0"),
        (5, reserved),
    ]
    assert collect_sorted(scan_licenses(docs), "doc_id", "license") == expected
    assert scan_licenses(docs.limit(0)).count() == 0


def test_template_ties_resolve_to_alphabetically_last_license(spark):
    templates_df = create_small_df(
        spark,
        [("A", "own licence"), ("B", "own licence"), ("C", None)],
        "license string, text string",
    )
    assert collect_sorted(
        scan_licenses(make_files_df(spark, (1, "f", "Own licence")), templates_df),
        "license",
    ) == [("B",)]


def test_detects_notices_without_keywords_and_ignores_incidental_words(spark):
    notices = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Released under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "CC0 1.0 Universal": "CC0-1.0",
        "Released under MIT.": "MIT",
        "\n## License\n\nMIT\n": "MIT",
        "Unlicense": "Unlicense",
        "Mit": "ISC",
    }
    rows = [
        (n, f"r/{n}.txt", f"{prose(n)}\n{notice}\n{prose(n + 1)}")
        for n, notice in enumerate(notices)
    ]
    licenses_df = scan_licenses(make_files_df(spark, (-1, "r/LICENSE", "ISC"), *rows))
    assert collect_sorted(licenses_df, "doc_id", "license") == [
        (-1, "ISC"),
        *enumerate(notices.values()),
    ]


@pytest.mark.parametrize("threshold", [0.4, 0.7])
def test_scan_finds_all_custom_template_matches_above_threshold(spark, threshold):
    template_texts = {
        "one": "red red green blue",
        "two": "green yellow",
        "three": "black",
    }
    templates_df = create_small_df(
        spark, template_texts.items(), "license string, text string"
    )
    rng = random.Random(1)
    vocabulary = "red green blue yellow black ka lo mi ne tu".split()
    docs = make_files_df(
        spark,
        *[
            (n, "f", " ".join(rng.choices(vocabulary, k=rng.randint(1, 9))))
            for n in range(500)
        ],
    )
    matches_df = match_templates(
        docs.withColumnRenamed("doc_id", "digest"), templates_df
    )
    expected = collect_sorted(
        matches_df.where(f"similarity >= {threshold} AND NOT slight"),
        "digest",
        "license",
    )
    licenses_df = scan_licenses(docs, templates_df, min_similarity=threshold).where(
        "license IS NOT NULL"
    )
    assert (
        collect_sorted(licenses_df, "doc_id", "license") == expected
        and len(expected) > 10
    )


def test_other_versions_and_unknown_notices_are_not_misclassified_or_inherited(spark):
    notices = {
        "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0",
        "Licensed under CC BY-NC 2.5.": "NOASSERTION",
        "Licensed under the Apache License, Version 1.1.": "NOASSERTION",
        "// SPDX-License-Identifier: BUSL-1.1": "BUSL-1.1",
        "// SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1",
        "/* SPDX-License-Identifier: GPL-2.0+ */": "GPL-2.0",
        "# SPDX-License-Identifier: BSD-4-Clause": "NOASSERTION",
        "# SPDX-License-Identifier: SSPL-1.0": "NOASSERTION",
        "Copyright (c) 2020 Acme Widgets Corporation, all rights reserved": "NOASSERTION",
        TEMPLATES["LGPL-2.1"][2].replace("2.1", "3"): "LGPL-3.0",
        "Released under the ISC License, 1.4": "ISC",
        "Acme Widgets, released under the Acme Friends License.": "NOASSERTION",
        "This is version 2.5 of the widget.": "MIT",
    }
    rows = [
        (n, f"r/{n}.c", f"{notice}\n{prose(n)}") for n, notice in enumerate(notices)
    ]
    licenses_df = scan_licenses(
        make_files_df(spark, (-1, "r/LICENSE", MIT_FILE), *rows)
    )
    assert collect_sorted(licenses_df, "doc_id", "license") == [
        (-1, "MIT"),
        *enumerate(notices.values()),
    ]


def test_detects_full_license_texts_installed_on_system(spark):
    names = "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1 MPL-2.0".split()
    licenses = {name: name + ".0" * ("." not in name) for name in names}
    licenses |= {"BSD": "BSD-3-Clause", "Artistic": "NOASSERTION"}
    paths = [
        path
        for name in licenses
        if (path := Path("/usr/share/common-licenses", name)).exists()
    ]
    if not paths:
        pytest.skip("This system ships no licence texts")
    licenses_df = scan_licenses(
        make_files_df(
            spark,
            *[(n, f"{n}/LICENSE", path.read_text()) for n, path in enumerate(paths)],
        )
    )
    assert collect_sorted(licenses_df, "doc_id", "license") == [
        (n, licenses[path.name]) for n, path in enumerate(paths)
    ]


def test_query_matches_dense_cosine_reference_with_directory_inheritance(
    spark, medium_dir, tmp_path
):
    def count_terms(text):
        return Counter(re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", text.lower()))

    templates = load_standard_templates(spark).collect()
    doc_freq = Counter(
        term
        for term, _ in {
            (term, name) for name, text in templates for term in count_terms(text)
        }
    )

    def tfidf(text):
        max_idf = 1 + math.log(1 + len(TEMPLATES))
        return {
            term: (1 + math.log(n)) * (max_idf - math.log(1 + doc_freq[term]))
            for term, n in count_terms(text).items()
        }

    template_vectors = [
        (name, tfidf(text), math.hypot(*tfidf(text).values()))
        for name, text in templates
    ]

    def detect_license(html):
        matches = []
        for vector in filter(
            None, map(tfidf, re.split(r"<[^<>]*>|\n|(?<=[.!?])\s(?=\D)", html))
        ):
            shared_terms, sentence_norm = vector.keys() & doc_freq.keys(), math.hypot(
                *vector.values()
            )
            for name, template, template_norm in template_vectors:
                products = [
                    vector[term] * template[term] / sentence_norm
                    for term in shared_terms
                    if term in template
                ]
                if len(products) > 1 and sum(products) >= 0.7 * template_norm:
                    matches.append((name != ALL_RIGHTS_RESERVED, sum(products), name))
        return max(matches, default=[None])[-1]

    pages = [
        (page["page_id"], page["url"], page["html"])
        for page in read_lake_table(medium_dir, "pages")
    ]
    [(host, _)] = Counter(url.split("/")[2] for _, url, _ in pages).most_common(1)
    pages += [
        (-1, f"http://{host}/license", MIT_FILE),
        (-2, f"http://{host}/en/license?x", "<p>CC BY-SA 3.0</p>"),
    ]
    paths = {page_id: re.split("://|[?#]", url)[1] for page_id, url, _ in pages}
    declared = {page_id: detect_license(html) for page_id, _, html in pages}
    dir_licenses = {
        paths[page_id].removesuffix("license"): declared[page_id]
        for page_id in (-2, -1)
    }
    expected = {
        page_id: declared[page_id]
        or next(
            (name for prefix, name in dir_licenses.items() if path.startswith(prefix)),
            None,
        )
        for page_id, path in paths.items()
    }
    lake = write_lake(
        tmp_path,
        pages=create_small_df(spark, pages, "page_id bigint, url string, html string"),
    )
    assert (
        dict(collect_sorted(queries.page_licenses(spark, lake), "page_id", "license"))
        == expected
    )
    assert len(set(expected.values())) > 4
