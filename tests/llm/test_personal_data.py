import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest

from railtide.llm import jobs
from railtide.llm.personal_data import DisclosureLimits, sanitise
from tests.llm.corpora import (
    make_edge_case_df,
    make_edge_case_rows,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

# All names, addresses, numbers and credentials in this file are synthetic test data.
FRAGMENTS = [
    *(
        "ann@example.com",
        "b.c@mail.example.org",
        "a@b",
        "@",
        "_",
        "😀",
        "é",
        "+",
        ".",
        "-",
        " ",
    ),
    *(
        "192.0.2.1",
        "192.0.2.256",
        "0000192.0.2.7",
        "99999999999.0.2.7",
        "1",
        "\n",
        "word",
    ),
    *(
        "4111111111111111",
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (202) 555-0100",
        "+12 3",
    ),
]


def is_valid_card_number(digits):
    checksum = sum(
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda value, digits: is_valid_card_number(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def brute_force(doc_id, text):
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    counts = Counter(kind for kind, _, _ in spans)
    serialised = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *(counts[kind] for kind in PII_RULES),
        sha256(serialised.encode()).hexdigest(),
    )


def test_job_pii_detection_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS + [" "] * 8, k=14)) for _ in range(300)]
    texts += ["1 " * 20_000, "a@b" + ".c" * 20_000]
    texts += [" ".join(f"u{i}@example.com" for i in range(3000))]
    rows = [(i, text, "en", "web") for i, text in enumerate(texts)]
    make_edge_case_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = jobs.personal_data(spark, str(tmp_path)).collect()
    expected = Counter(brute_force(*row[:2]) for row in rows + make_edge_case_rows())
    assert Counter(row[:6] for row in actual) == expected
    for row in actual:
        assert (
            sha256(row.spans.split(",term")[0].encode()).hexdigest() == row.base_sha256
        )


@pytest.fixture(scope="module")
def sanitised(spark):
    texts = [
        "😀 the Harpsichordist of Zwyxford: Ann@example.com",
        "ann@example.com is the harpsichordist in Zwyxford today",
        "the oboist bob@example.com",
        "the oboist bob@example.com",
        "Ask ERIKA Muster on +1 192.0.2.1 555 or Erika Mustermann",
        None,
        *(f"the harbour {generate_text(i, 10)}" for i in range(200)),
    ]
    limits = DisclosureLimits(protected_names=("Erika Muster",))
    return texts, collect_by_doc_id(sanitise(make_documents_df(spark, texts), limits))


def test_disclosing_terms_are_generalised_if_safe_otherwise_removed(sanitised):
    _, actual = sanitised
    assert actual[0].sanitised_text == "😀 the har… of [removed]: [email]"
    assert actual[1].sanitised_text == "[email] is the har… in [removed] today"
    assert [s[:3] for s in actual[0].spans] == [
        ("email", 34, 49),
        ("term", 6, 20),
        ("term", 24, 32),
    ]


def test_removes_term_regardless_of_distance_from_entity(spark):
    body = "the weather " * 50
    texts = [f"Zwyxford {body * (i >= 2)}{'the ' * i}ann@example.com" for i in range(5)]
    texts += [f"Quillby {body * i}bob@example.com" for i in (1, 2)]
    actual = collect_by_doc_id(sanitise(make_documents_df(spark, texts + [body] * 200)))
    for doc_id, text in enumerate(texts):
        expected = " ".join(["[removed]", *text.split()[1:-1], "[email]"])
        assert actual[doc_id].sanitised_text == expected


def test_term_redaction_matches_brute_force_cooccurrence_counts(spark, as_if_large):
    rng = random.Random(0)
    limits = DisclosureLimits(max_share=0.6)
    word_lists = [
        generate_text(i, 60).lower().replace(".", "").split() for i in range(120)
    ]
    docs = [(words, rng.sample(range(50), rng.randint(0, 2))) for words in word_lists]
    docs = [
        (["zwyxford"] * (7 in entities) + words, entities)
        for words, entities in docs + docs[:10]
    ]
    marginal_counts = Counter()
    joint_counts = Counter()
    distinct_text_counts = Counter()
    for doc_id, (words, entities) in enumerate(docs):
        keys = [key for term in set(words) for key in (term, f"{term[:3]}…")]
        pairs = [(entity, key) for entity in entities for key in keys]
        marginal_counts.update(keys + entities)
        joint_counts.update(pairs)
        distinct_text_counts.update(pairs if doc_id < len(word_lists) else [])

    def discloses(entity, key):
        self_information = math.log(len(docs) / marginal_counts[entity])
        pmi = self_information + math.log(
            joint_counts[entity, key] / marginal_counts[key]
        )
        return pmi >= limits.max_share * self_information

    def sanitise_word(term, entities):
        stem = f"{term[:3]}…"
        disclosed = [
            e
            for e in entities
            if distinct_text_counts[e, term] >= 2 and discloses(e, term)
        ]
        if not disclosed:
            return term
        return (
            "[removed]"
            if len(term) <= 3 or any(discloses(e, stem) for e in disclosed)
            else stem
        )

    input_texts = [
        " ".join(words + [f"u{e}@example.com" for e in entities])
        for words, entities in docs
    ]
    expected = [
        [sanitise_word(w, es) for w in words] + ["[email]"] * len(es)
        for words, es in docs
    ]
    actual = collect_by_doc_id(sanitise(make_documents_df(spark, input_texts), limits))
    assert "…" in str(expected) and "[removed]" in str(expected)
    assert [
        actual[doc_id].sanitised_text.split() for doc_id in range(len(docs))
    ] == expected


def test_removes_term_if_stem_discloses_any_entity_in_document(spark):
    texts = [f"harpist {'the ' * i}ann@example.com bob@example.com" for i in (30, 31)]
    texts += [f"harbour {'the ' * i}bob@example.com" for i in range(20)]
    actual = collect_by_doc_id(
        sanitise(make_documents_df(spark, texts + ["the"] * 200))
    )
    assert actual[0].sanitised_text.startswith("[removed] the")


def test_long_near_duplicate_contact_lists_avoid_materialising_all_pairs(spark):
    names = ["zw" + "".join(letters) for letters in product("abcdefghij", repeat=4)]
    contacts = " ".join(f"{name} u{i}@example.com" for i, name in enumerate(names))
    actual = collect_by_doc_id(
        sanitise(make_documents_df(spark, [contacts, f"{contacts} the", *["the"] * 50]))
    )
    for doc_id in (0, 1):
        assert Counter(span.kind for span in actual[doc_id].spans) == {
            "email": 10**4,
            "term": 10**4,
        }


def test_exact_duplicates_do_not_count_as_disclosure_evidence(sanitised):
    assert [sanitised[1][i].sanitised_text for i in (2, 3)] == [
        "the oboist [email]"
    ] * 2


def test_masks_protected_names_and_overlapping_identifiers(sanitised):
    actual = sanitised[1][4]
    assert [span.kind for span in actual.spans] == ["ip", "phone", "name"]
    assert actual.sanitised_text == "Ask [name] on [phone] or Erika Mustermann"


def test_masks_credentials_but_not_prose_mentioning_them(spark):
    masked = {
        '😀 token = "0123456789abcdef" then': '😀 token = "[secret]" then',
        "DB_PASSWORD=hunter2!x;API-Key: k9k9k9k9": "DB_PASSWORD=[secret];API-Key: [secret]",
        '{"secret_key": "aaaa/bbb+1=="}': '{"secret_key": "[secret]"}',
        "Authorization: Bearer abc.def1.ghi": "Authorization: Bearer [secret]",
        f"token={'x' * 70}1 and token={'x' * 50_000}1": "token=[secret] and token=[secret]",
        "secret: the_database_password: hunter222": "secret: the_database_password: [secret]",
    }
    non_secrets = [
        "the secret: everything 1",
        "token = 42",
        "bearer certificates 7",
        "token=" * 9000,
    ]
    actual = collect_by_doc_id(
        sanitise(make_documents_df(spark, [*masked, *non_secrets]))
    )
    assert [actual[i].sanitised_text for i in sorted(actual)] == [
        *masked.values(),
        *non_secrets,
    ]
    assert [span[:3] for span in actual[0].spans] == [("secret", 11, 27)]


def test_documents_without_entities_are_unchanged(sanitised):
    texts, actual = sanitised
    assert all(actual[i][1:3] == ([], texts[i] or "") for i in range(5, len(texts)))


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).count() == 0


def test_masks_known_key_formats_without_keyword_prefix(spark):
    # Synthetic keys, not real credentials.
    keys = [
        "AKIA" + "EXAMPLEX" * 2,
        "ghp_" + "madeUp" * 6,
        "AIza" + "made-up" * 5,
        "eyJmade.eyJup.signature",
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    ]
    non_secrets = [
        "ASIANELEPHANTS",
        "SLOVAKIA" + "EXAMPLEX" * 2,
        "eyJ" * 50_000,
        keys[0] + "X",
    ]
    texts = [f"é {key}. Then token = '{keys[0]}'" for key in keys] + non_secrets
    actual = collect_by_doc_id(
        sanitise(
            make_documents_df(spark, texts), DisclosureLimits(min_texts=len(texts))
        )
    )
    expected = ["é [secret]. Then token = '[secret]'"] * len(keys) + non_secrets
    assert [actual[doc_id].sanitised_text for doc_id in range(len(texts))] == expected
