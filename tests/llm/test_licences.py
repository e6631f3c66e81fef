import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from emberline.llm.licence_templates import ALL_RIGHTS_RESERVED, TERMS, UNKNOWN
from emberline.llm.licences import scan_licences
from emberline.sources.constants import create_dataframe
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    many_partitions,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, get_executed_plan

# The copyright holder is fictional.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Authors. All rights reserved."


def files(tree):
    rows = [(doc_id, path, text) for doc_id, (path, text) in enumerate(tree)]
    df = create_dataframe(rows, "doc_id long, path string, text string")
    return with_clashing_columns(
        df, ["row", "id", "folder", "licence", "similarity", "notices", "grant"]
    )


def test_identifies_every_licence_in_licence_files_and_wrapped_headers(spark):
    tree = []
    for licence, terms in TERMS.items():
        wrapped = f"{COPYRIGHT_NOTICE}\n\n{textwrap.fill(terms, 60)}"
        tree += [
            (f"{licence}/one/COPYING", wrapped),
            (
                f"{licence}/two/main.py",
                f"{textwrap.indent(wrapped, '# ')}\n{generate_text(1, 500)}",
            ),
            (
                f"{licence}/two/main.c",
                f"/*\n{textwrap.indent(wrapped, ' * ')}\n */\n{generate_text(2, 500)}",
            ),
        ]
    assert_rows(
        scan_licences(files(tree)).select("path", "licence"),
        [(path, path.split("/")[0]) for path, _ in tree],
    )


def test_files_inherit_from_nearest_licence_file(spark):
    mit = ("MIT", "a/LICENSE")
    apache = ("Apache-2.0", "a/vendor/Licence.md")
    long_terms = f"Apache License\nVersion 2.0, January 2004\n\n{generate_text(1, 900)}"
    tree = {
        "a/LICENSE": (TERMS["MIT"], "licence_file", *mit),
        "a/COPYING": ("see the other file", "licence_file", UNKNOWN, "a/COPYING"),
        "a/src/deep/x.py": ("code", "inherited", *mit),
        "/a//./license.py": (None, "inherited", *mit),
        "a/vendor/Licence.md": (long_terms, "licence_file", *apache),
        "a/vendor/lib/y.py": ("", "inherited", *apache),
        "a/vendor2/y.py": ("You need a driving licence.", "inherited", *mit),
        "a/own.py": (
            f"{generate_text(2, 50_000)}\nLicenced under CC BY-NC 4.0. More",
            "notice",
            "CC-BY-NC-4.0",
            "a/own.py",
        ),
        "a/closed.txt": (
            COPYRIGHT_NOTICE,
            "notice",
            ALL_RIGHTS_RESERVED,
            "a/closed.txt",
        ),
        "a/odd/LICENSE": ("Ask me first.", "licence_file", UNKNOWN, "a/odd/LICENSE"),
        "a/odd/z.py": ("code", "inherited", UNKNOWN, "a/odd/LICENSE"),
        "ab/x.py": ("code", "none", None, None),
        None: ("code", "none", None, None),
    }
    with many_partitions(spark):
        result_df = scan_licences(
            files((path, entry[0]) for path, entry in tree.items())
        )
        expected = [(path, *entry[1:]) for path, entry in tree.items()]
        assert_rows(
            result_df.select("path", "basis", "licence", "licence_path"), expected
        )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_similarity_matches_tfidf_cosine(spark):
    templates = [("A", "free license for all all"), ("B", "paid license for some")]
    notice = "free license for cats"

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tfidf(text):
        doc_freq = {
            term: max(
                sum(
                    term in count_terms(template_text) for _, template_text in templates
                ),
                1,
            )
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tfidf(templates[0][1]).get(term, 0)
        for term, weight in compute_tfidf(notice).items()
    )
    result = scan_licences(
        files([("x", notice)]), templates, min_similarity=0.1
    ).first()
    assert (result.licence, result.similarity) == ("A", pytest.approx(cosine))


def test_edge_case_rows_inherit_root_licence_with_ties_broken_by_name(spark):
    docs_df = (
        documents(make_edge_case_rows())
        .withColumn("path", lit("same/path"))
        .select("doc_id", "path", "text")
    )
    root_licences_df = files(
        [("LICENSE-MIT", TERMS["MIT"]), ("LICENSE-ISC", TERMS["ISC"])]
    ).select(docs_df.columns)
    inherited_df = scan_licences(docs_df.union(root_licences_df)).where(
        "basis = 'inherited'"
    )
    assert_rows(
        inherited_df.select("doc_id", "licence"),
        [(doc_id, "ISC") for doc_id, _ in make_edge_case_rows()],
    )


def test_selects_best_notice_per_file_when_notices_are_shared(spark):
    mit = "Licensed under the MIT License"
    isc = "Parts are released under the ISC License"
    cases = {
        COPYRIGHT_NOTICE: ALL_RIGHTS_RESERVED,
        f"{COPYRIGHT_NOTICE}\n{isc}": "ISC",
        f"{isc}\n{mit}\n{mit}\n{COPYRIGHT_NOTICE}": "MIT",
    }
    tree = [
        (f"{licence}/{copy_index}.txt", text)
        for text, licence in cases.items()
        for copy_index in range(200)
    ]
    with many_partitions(spark):
        result_df = scan_licences(files(tree).repartition(5)).select("path", "licence")
        assert_rows(result_df, [(path, path.split("/")[0]) for path, _ in tree])


def test_empty_table(spark):
    assert scan_licences(files([])).isEmpty()
