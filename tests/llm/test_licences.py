import random
import re
from collections import Counter

import pytest

from railtide.llm import jobs
from railtide.llm.licence_expressions import (
    LicenceTerms,
    evaluate,
    tokenize_expression,
    to_postfix,
)
from railtide.llm.licences import COMMON_NOTICES, scan_licences
from tests.llm.corpora import (
    make_edge_case_df,
    make_edge_case_rows,
    collect_by_doc_id,
    make_documents_df,
)


def brute_force(doc_id, text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in COMMON_NOTICES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({m[1] for m in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_job_matches_brute_force_on_common_notices(spark, tmp_path):
    rng = random.Random(0)
    parts = [*"CC by MIT license Apache nc é \x85  ".split(" "), "GNU General\nPublic"]
    texts = [
        "".join(
            word + rng.choice([" ", "-", "_\x1c", ""])
            for word in rng.choices(parts, k=40)
        )
        for _ in range(200)
    ]
    rows = [(i, text, "en", "web") for i, text in enumerate(texts)]
    make_edge_case_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = jobs.licence_scan(spark, str(tmp_path)).collect()
    expected = Counter(brute_force(*row[:2]) for row in rows + make_edge_case_rows())
    assert Counter(row[:6] for row in actual) == expected
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert all((0 < row.score <= 1) == bool(row.labels) for row in actual)


def test_combines_notices_and_spdx_tags_into_evaluated_expression(spark):
    # Synthetic notices and SPDX tags; they do not apply to this repository.
    cases = {
        "Nothing here.": (None, None, True),
        "Licensed under CC BY-NC 4.0.": ("cc-by-nc", "restricted", False),
        "All rights reserved.": ("proprietary", "proprietary", False),
        "All rights reserved. MIT License.": ("mit", "permissive", True),
        "The MIT License or the GNU GPL.": ("mit OR gpl", "permissive", True),
        "GNU GPL 2 or later. Parts: MIT License.": ("gpl AND mit", "copyleft", False),
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0+) AND MPL-2.0 */\nor more": (
            "(mit OR gpl-2.0+) AND mpl-2.0",
            "weak_copyleft",
            False,
        ),
        "SPDX-License-Identifier: Apache-2.0 see the file": (
            "apache-2.0",
            "permissive",
            True,
        ),
        "SPDX-License-Identifier: (MIT OR": ("unknown", "unknown", False),
    }
    actual = collect_by_doc_id(scan_licences(make_documents_df(spark, cases)))
    evaluations = [
        (actual[i].expression, actual[i].terms, actual[i].permitted)
        for i in sorted(actual)
    ]
    assert evaluations == list(cases.values())
    assert [(f.label, f.word) for f in actual[6].findings] == [
        ("mit", 1),
        ("gpl", 1),
        ("mpl", 1),
    ]


def test_modifiers_versions_and_negations_do_not_widen_permissions(spark):
    # Synthetic notices; they do not apply to this repository.
    rejected = {
        "Creative Commons Attribution-NoDerivs 3.0": "cc-by-nd",
        "Creative Commons Attribution-Non-Commercial 4.0": "cc-by-nc",
        "Creative Commons Attribution-Share Alike 3.0": "cc-by-sa",
        "CC BY ShareAlike-NonCommercial": "cc-by-nc-sa",
        "GNU General Public License version 2 or 3. Parts: MIT License.": "gpl AND mit",
        "GNU General Public License version 3 or newer, MIT License": "gpl AND mit",
        "All rights reserved. This is not under the MIT License.": "proprietary",
        "It isn’t under the MIT License or the Apache License.": "unknown",
        "Do not copy, all rights reserved": "proprietary",
    }
    permitted = {
        "GNU GPL, version 2.0, or (at your option) the MIT License": "gpl OR mit",
        "Not the GNU GPL but the MIT License applies.": "mit",
        "It is not finished. MIT License.": "mit",
    }
    actual = collect_by_doc_id(
        scan_licences(make_documents_df(spark, [*rejected, *permitted]))
    )
    assert [(actual[i].expression, actual[i].permitted) for i in sorted(actual)] == [
        (expression, text in permitted)
        for text, expression in (rejected | permitted).items()
    ]


def test_random_expressions_match_recursive_evaluation():
    rng = random.Random(1)
    terms = {
        "cc0-1.0": 0,
        "mit": 1,
        "mpl-2.0": 2,
        "gpl-3.0+": 3,
        "own": 4,
        "cc-by-nc-4.0": 5,
    }
    terms["gpl-2.0 with classpath-exception-2.0"] = 2

    def generate_expression(depth, within_and=False):
        if depth == 0 or rng.random() < 0.2:
            return rng.choice(list(terms.items()))
        operator, combine = rng.choice([(" and ", max), (" or ", min)])
        texts, values = zip(
            *(generate_expression(depth - 1, combine is max) for _ in range(2))
        )
        use_parens = (within_and and combine is min) or rng.random() < 0.2
        return ("({})" if use_parens else "{}").format(operator.join(texts)), combine(
            values
        )

    for text, expected in (generate_expression(5) for _ in range(300)):
        assert evaluate(tokenize_expression(text)) == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(make_documents_df(spark, [])).count() == 0


def test_to_postfix_respects_operator_precedence():
    assert (
        to_postfix(tokenize_expression("a or b and c with d"))
        == "a b c d with and or".split()
    )
    assert to_postfix(tokenize_expression("(a or b) and c")) == "a b or c and".split()


@pytest.mark.parametrize(
    "expression, terms",
    [
        ("mit or gpl-3.0 and busl-1.1", LicenceTerms.PERMISSIVE),
        ("(mit or gpl-3.0) and busl-1.1", LicenceTerms.RESTRICTED),
        ("gpl-2.0-only with classpath-exception-2.0", LicenceTerms.WEAK_COPYLEFT),
        ("gpl-2.0-only with another-exception", LicenceTerms.COPYLEFT),
        ("licenseref-own or cc0-1.0", LicenceTerms.PUBLIC_DOMAIN),
        ("(" * 5000 + "mit" + ")" * 5000, LicenceTerms.PERMISSIVE),
    ],
    ids=range(6),
)
def test_evaluates_expression_to_licence_terms(expression, terms):
    assert evaluate(tokenize_expression(expression)) == terms


@pytest.mark.parametrize(
    "expression", ["", "and mit", "mit or", "(mit", "mit)", "(a or b) with c"]
)
def test_malformed_expressions_raise(expression):
    with pytest.raises(ValueError):
        evaluate(tokenize_expression(expression))
