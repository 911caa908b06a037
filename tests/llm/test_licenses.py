import math
import random
import re
import textwrap
from collections import Counter

import pytest

from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONF,
    get_physical_plan,
    rows,
    make_isolated_session,
)
from tillcast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tillcast.llm.licenses import scan_licenses

FILES_SCHEMA = "doc_id long, repo string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."

# The copyright holder and the program are fictional.
GPL_HEADER = """# Copyright (C) 2020 Example Holder. All rights reserved.
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
print("hello")
"""


def test_detects_license_notices_anywhere_in_file(spark):
    long_text = "\n".join(prose(random.Random(seed), 20) for seed in range(2000))
    cases = [
        (f"{long_text}\n{MIT}\nthe end", "MIT"),
        (f"words\r\n{APACHE.upper()}\r\n", "Apache-2.0"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licenced under CC BY 4.0", "CC-BY-4.0"),
        ("// SPDX-License-Identifier: LGPL-2.1\nint x;", "LGPL-2.1"),
        (GPL_HEADER, "GPL-2.0"),
        ("All rights reserved.", ALL_RIGHTS_RESERVED),
        (f"All rights reserved.\n{MIT}", "MIT"),
        (f"{MIT}\n{APACHE}", "Apache-2.0"),
        ("Licensed under the Imaginary License.", None),
        ("She lost her driving licence and asked permission to visit MIT.", None),
        ("", None),
        (None, None),
    ]
    result = scan_licenses(
        table(
            spark,
            FILES_SCHEMA,
            [(i, "r", f"{i}.txt", text) for i, (text, _) in enumerate(cases)],
        )
    )
    assert rows(result.select("doc_id", "license")) == [
        (i, spdx) for i, (_, spdx) in enumerate(cases)
    ]
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_detects_notices_without_license_keywords(spark):
    files = [
        (1, "a", "LICENSE", "CC BY-NC 4.0"),
        (2, "a", "x.c", "code"),
        (3, "b", "notes.txt", "Some words\nAvailable under CC BY-NC 4.0\nmore words"),
        (4, "b", "y.c", "// CC\n//\n// BY-NC 4.0\nint y;"),
    ]
    result = scan_licenses(table(spark, FILES_SCHEMA, files)).select(
        "doc_id", "license", "found_in"
    )
    locations = ["file", "ancestor", "line", "header"]
    assert rows(result) == [
        (doc_id, "CC-BY-NC-4.0", location)
        for doc_id, location in enumerate(locations, start=1)
    ]


def test_prefilter_keeps_all_passages_meeting_similarity_threshold(spark):
    rng = random.Random(2)

    # These notices are synthetic, generated by deliberately perturbing the templates.
    def perturb_text(text: str) -> str:
        words = text.split()
        return " ".join(
            [
                *rng.choices(words, k=rng.randint(1, 2 * len(words))),
                prose(rng, rng.randrange(len(words))),
            ]
        )

    templates = [
        (spdx, text) for spdx, text in TEMPLATES if spdx != ALL_RIGHTS_RESERVED
    ]
    files = table(
        spark,
        FILES_SCHEMA,
        [
            (i, "r", None, perturb_text(text))
            for i, (_, text) in enumerate(templates * 10)
        ],
    )

    def find_matches(min_similarity: float) -> list[tuple]:
        result = scan_licenses(
            files,
            table(spark, "license string, text string", templates),
            min_similarity,
        )
        return rows(
            result.filter("similarity >= 0.6").select("doc_id", "license", "similarity")
        )

    unfiltered = find_matches(0)
    assert len(unfiltered) > 100 and find_matches(0.6) == unfiltered


def test_files_inherit_license_from_nearest_ancestor_in_repo(spark):
    cases = [
        ((None, "a", "nameless.c", "code"), ("MIT", "LICENSE")),
        ((1, "a", "LICENSE", MIT), ("MIT", "LICENSE")),
        ((2, "a", "src/deep/er/main.c", None), ("MIT", "LICENSE")),
        ((2, "a", "src/deep/er/main.c", None), ("MIT", "LICENSE")),
        ((3, "a", "vendor/COPYING.txt", APACHE), ("Apache-2.0", "vendor/COPYING.txt")),
        ((4, "a", "vendor/LICENSE-MIT", MIT), ("MIT", "vendor/LICENSE-MIT")),
        ((5, "a", "./vendor//lib/x.c", "code"), ("Apache-2.0", "vendor/COPYING.txt")),
        ((6, "a", "vendor/own.c", f"/* {MIT} */"), ("MIT", "vendor/own.c")),
        ((7, "a", "vendored/license.py", "code"), ("MIT", "LICENSE")),
        (
            (8, "a", "odd/LICENSE.md", "Ask us first."),
            ("NOASSERTION", "odd/LICENSE.md"),
        ),
        ((9, "a", "odd/x.c", "code"), ("NOASSERTION", "odd/LICENSE.md")),
        ((10, "a", None, "code"), (None, None)),
        ((11, "b", "vendor/x.c", "code"), (None, None)),
        ((12, None, "/licence", APACHE), ("Apache-2.0", "/licence")),
        ((13, None, "x.c", ""), ("Apache-2.0", "/licence")),
        *[
            ((i, "a", f"hot/{i % 2 * i}/{i}.c", "code"), ("MIT", "LICENSE"))
            for i in range(100, 220)
        ],
    ]
    files = with_conflicting_columns(
        table(
            make_isolated_session(spark, LARGE_DATA_CONF),
            FILES_SCHEMA,
            [file for file, _ in cases],
        )
    )
    result = rows(
        scan_licenses(files).select("doc_id", "license", "license_path", "found_in")
    )
    assert [row[:3] for row in result] == [
        (file[0], *expected) for file, expected in cases
    ]
    assert [row[3] == "ancestor" for row in result] == [
        license_path not in (None, file[2]) for file, (_, license_path) in cases
    ]


def test_distinguishes_full_license_files_by_clause_and_version(spark):
    def format_license_file(spdx: str) -> str:
        full_text = max((text for name, text in TEMPLATES if name == spdx), key=len)
        # The copyright holder is fictional.
        sentences = re.split(
            r"(?<=[.:]) ",
            full_text.replace("the copyright holder nor", "Example Holder nor"),
        )
        return "\n\n".join(
            [
                "Copyright 2020 Example Holder. All rights reserved.",
                *map(textwrap.fill, sentences),
            ]
        )

    cases = {
        "BSD-2-Clause": format_license_file("BSD-2-Clause"),
        "BSD-3-Clause": format_license_file("BSD-3-Clause"),
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose",
        "LGPL-2.0": "  GNU LIBRARY GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nPreamble",
        "MPL-1.1": "  MOZILLA PUBLIC LICENSE\n  Version 1.1\n\n1. Definitions.",
    }
    result = scan_licenses(
        table(
            spark,
            FILES_SCHEMA,
            [(1, spdx, "LICENSE", text) for spdx, text in cases.items()],
        )
    )
    assert rows(result.select("repo", "license", "all_licenses")) == [
        (spdx, spdx, [spdx]) for spdx in cases
    ]


def test_lists_all_licenses_of_file_or_directory(spark):
    dual_licenses = ["Apache-2.0", "MIT"]
    cases = [
        (
            (
                1,
                "a",
                "LICENSE",
                f"All rights reserved.\n\n{MIT}\n\nBundled code:\n\n{GPL_HEADER}",
            ),
            ["GPL-2.0", "MIT"],
        ),
        ((2, "a", "x.c", "code"), ["GPL-2.0", "MIT"]),
        ((3, "a", "dual/LICENSE-APACHE", APACHE), ["Apache-2.0"]),
        ((4, "a", "dual/LICENSE-MIT", MIT), ["MIT"]),
        ((5, "a", "dual/src/x.c", None), dual_licenses),
        ((6, "a", "own.c", f"{MIT}\n{APACHE}\n{MIT}"), dual_licenses),
        ((7, "b", "LICENSE", "Ask us first."), ["NOASSERTION"]),
        ((8, "c", "x.c", "code"), None),
    ]
    result = scan_licenses(table(spark, FILES_SCHEMA, [file for file, _ in cases]))
    assert rows(result.select("doc_id", "all_licenses")) == [
        (file[0], expected) for file, expected in cases
    ]


def test_scores_match_brute_force_cosine_similarity(spark):
    rng = random.Random(1)

    def make_passage() -> str:
        return " ".join(["license", *rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)])

    templates = [(f"L{i // 2}", make_passage()) for i in range(8)]
    texts = [make_passage() for _ in range(30)]
    doc_freq = Counter(
        word
        for _, word in {
            (name, word) for name, text in templates for word in text.split()
        }
    )

    def to_tfidf(text: str) -> dict[str, float]:
        term_freq = Counter(text.split())
        weights = {
            word: (1 + math.log(term_freq[word]))
            * math.log(5 / (doc_freq.get(word, 1) + 0.5))
            for word in term_freq
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    def find_best_match(text: str) -> tuple:
        cosines = [
            (
                sum(
                    w * to_tfidf(template).get(t, 0) for t, w in to_tfidf(text).items()
                ),
                name,
            )
            for name, template in templates
        ]
        return max(cosines)[1], pytest.approx(max(cosines)[0])

    files = table(
        spark, FILES_SCHEMA, [(i, "r", None, text) for i, text in enumerate(texts)]
    )
    result = scan_licenses(
        files, table(spark, "license string, text string", templates), min_similarity=0
    )
    assert rows(result.select("doc_id", "license", "similarity")) == [
        (i, *find_best_match(text)) for i, text in enumerate(texts)
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, FILES_SCHEMA, [])).collect() == []
