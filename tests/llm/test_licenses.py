"""Tests for license detection on a small synthetic file tree."""

import math
import re
import textwrap
from collections import Counter

import pytest

from lodgestar import session
from lodgestar.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    GNU_LICENSES,
    GNU_NOTICE_TEMPLATES,
    LICENSE_TEXTS,
)
from lodgestar.llm.licenses import scan_licenses
from tests.llm.support import (
    create_corpus_df,
    in_order,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, get_query_plan, collect_sorted_rows

FILE_SCHEMA = "doc_id long, path string, text string"
BODY = generate_text("south", 400, 1)


def format_as_comment(text):
    return textwrap.indent(textwrap.fill(" ".join(text.split()), 70), " * ")


def test_detects_license_headers_at_any_position(spark):
    gpl = GNU_NOTICE_TEMPLATES[1].format(*GNU_LICENSES["GPL-2.0"])
    cases = [
        (
            f"/* Copyright 2020 A. Writer. All rights reserved.\n{format_as_comment(LICENSE_TEXTS[name])}\n */\n\n{BODY}",
            name,
        )
        for name in LICENSE_TEXTS
    ] + [
        (
            f"{format_as_comment(gpl.replace('This program', 'Tool'))}\n\n{BODY}",
            "GPL-2.0",
        ),
        (
            f"{generate_text('north', 50_000, 2)}\nReleased under the MIT Licence.",
            "MIT",
        ),
        (f"{BODY}\nLicensed under CC BY-NC 4.0.\n{BODY}", "CC-BY-NC-4.0"),
        (f"{BODY}. Licensed under CC BY 4.0. {BODY}", "CC-BY-4.0"),
        (
            "Distributed under the GNU Lesser General Public License, version 3",
            "LGPL-3.0",
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        (f"// SPDX-License-Identifier: Apache-2.0\n{BODY}", "Apache-2.0"),
        (f"{BODY}\nA driving licence is needed under the law.", None),
        ("Licensed under the Imaginary Proprietary Agreement.", None),
        (BODY, None),
    ]
    files_df = create_corpus_df(
        spark,
        [(doc_id, f"{doc_id}.c", text) for doc_id, (text, _) in enumerate(cases)],
        FILE_SCHEMA,
    )
    actual = dict(scan_licenses(files_df).select("doc_id", "license").collect())
    assert actual == {doc_id: name for doc_id, (_, name) in enumerate(cases)}


def test_matches_multi_paragraph_headers_as_a_whole(spark):
    def format_header(name):
        paragraph_pattern = r" (?=Redistributions |Neither |This software is|The above |The software is|http|Unless )"
        paragraphs = re.split(paragraph_pattern, " ".join(LICENSE_TEXTS[name].split()))
        if name.startswith("BSD"):
            paragraphs[1:-1] = [
                f"{number}. {clause}"
                for number, clause in enumerate(paragraphs[1:-1], 1)
            ]
        return "\n\n".join(
            ["Copyright (c) 2020 A. Writer", *map(textwrap.fill, paragraphs)]
        )

    headers = [
        (format_header(name), name)
        for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC", "Apache-2.0")
    ]
    headers.append(
        (
            format_header("BSD-3-Clause").replace("of the copyright holder", "of Acme"),
            "BSD-3-Clause",
        )
    )
    layouts = ("{0}\n\n{1}", "{1}\n\n{0}\n\n{1}\n\n{1}\n\nA driving licence is needed.")
    cases = [
        (layout.format(header, BODY), name)
        for header, name in headers
        for layout in layouts
    ]
    cases += [(text.replace("\n", "\r\n"), name) for text, name in cases]
    files_df = create_corpus_df(
        spark,
        [(doc_id, f"{doc_id}.c", text) for doc_id, (text, _) in enumerate(cases)],
        FILE_SCHEMA,
    )
    actual = sorted(scan_licenses(files_df).collect())
    assert [row.license for row in actual] == [name for _, name in cases]
    assert min(row.score for row in actual) > 0.9


def test_files_inherit_from_nearest_license_file(spark, at_scale):
    mit = f"Copyright (c) A. Writer. {LICENSE_TEXTS['MIT']}".replace(". ", ".\n\n")
    gpl = f"GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{BODY}"
    tree = {
        "a/LICENSE": (mit, "MIT", "a/LICENSE"),
        "a/COPYRIGHT": ("All rights reserved.", ALL_RIGHTS_RESERVED, "a/COPYRIGHT"),
        "a/main.c": (BODY, "MIT", "a/LICENSE"),
        "/a/./deep//er/empty.c": (None, "MIT", "a/LICENSE"),
        "a/own.c": ("Licensed under the ISC License.", "ISC", "a/own.c"),
        "a/lib/COPYING.txt": (gpl, "GPL-3.0", "a/lib/COPYING.txt"),
        "a/lib/x/y.c": ("", "GPL-3.0", "a/lib/COPYING.txt"),
        "a/vague/LICENSE": (BODY, "MIT", "a/LICENSE"),
        "a/vague/z.c": (BODY, "MIT", "a/LICENSE"),
        "ab/license.py": (LICENSE_TEXTS["ISC"], "ISC", "ab/license.py"),
        "ab/main.c": (BODY, None, None),
        "two/LICENSE-MIT": (LICENSE_TEXTS["MIT"], "MIT", "two/LICENSE-MIT"),
        "two/LICENSE-ISC": (LICENSE_TEXTS["ISC"], "ISC", "two/LICENSE-ISC"),
        None: (BODY, None, None),
    } | {f"two/{i}/f.c": ("", "ISC", "two/LICENSE-ISC") for i in range(60)}
    files_df = create_corpus_df(
        spark, [(None, path, text) for path, (text, *_) in tree.items()], FILE_SCHEMA
    )
    actual = scan_licenses(files_df).select("path", "license", "stated_in").collect()
    assert in_order(actual) == in_order(
        (path, *expected) for path, (_, *expected) in tree.items()
    )


def test_score_is_tf_idf_cosine_similarity_to_custom_templates(spark):
    templates = {
        "A": "share this license freely freely",
        "B": "keep this license secret",
    }
    header = "license to share share freely"

    def compute_tf_idf(text):
        doc_freqs = Counter(
            term for template in templates.values() for term in set(template.split())
        )
        counts = Counter(text.split())
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freqs[term])))
            for term, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tf_idf(templates["A"]).get(term, 0)
        for term, weight in compute_tf_idf(header).items()
    )
    templates_df = create_df(
        spark,
        "license string, text string",
        [*templates.items(), *templates.items(), ("C", None)],
    )
    actual = scan_licenses(
        create_corpus_df(spark, [(1, "f", header)], FILE_SCHEMA),
        templates_df,
        min_cosine=0.1,
    ).first()
    assert (actual.license, actual.score) == ("A", pytest.approx(cosine))


def test_edge_case_rows_inherit_root_license_and_empty_input_returns_no_rows(spark):
    rows = [
        (doc_id, "" if text == "x" else "same/path", text)
        for doc_id, text in make_edge_case_rows()
    ]
    scanned_df = scan_licenses(
        create_corpus_df(
            spark, [*rows, (0, "LICENSE", LICENSE_TEXTS["MIT"])], FILE_SCHEMA
        )
    )
    assert collect_sorted_rows(scanned_df.groupBy("license", "stated_in").count()) == [
        ("MIT", "LICENSE", len(rows) + 1)
    ]
    assert scan_licenses(create_corpus_df(spark, [], FILE_SCHEMA)).isEmpty()


def test_query_plans_have_no_python_udfs_or_cartesian_joins(spark, monkeypatch):
    plans, original_spool = [], session._spool
    monkeypatch.setattr(
        session,
        "_spool",
        lambda created, df: plans.append(get_query_plan(df))
        or original_spool(created, df),
    )
    plans.append(
        get_query_plan(
            scan_licenses(
                spark.sql(
                    "SELECT 1 AS doc_id, 'LICENSE' AS path, 'MIT License' AS text"
                )
            )
        )
    )
    assert len(plans) > 5 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
