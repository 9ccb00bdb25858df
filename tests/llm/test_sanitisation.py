"""Test identifier spans against Python regexes, and disclosure detection on a corpus with known co-occurrences.

All addresses, phone numbers and card numbers are synthetic.
"""

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_corpus_df,
    data_dir,
    sort_rows,
    prose,
    uses_python_udf,
    generate_table_rows,
)
from tests.support import create_df, records, collect_sorted
from touchline.llm import queries
from touchline.llm.identifiers import DETECTORS, find_spans, format_spans
from touchline.llm.sanitisation import (
    Policy,
    find_disclosures,
    sanitise,
    sanitise_in_place,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"aZ@@..--+  ()_%😀é\n",
        "0",
        "1",
        "25",
        "255",
        "256",
        "000099",
        "9" * 25,
    ]
    fragments += ["a@b.c", "1.2.3", "4111 1111 1111 1111"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    texts += [
        "",
        "a@b.c+d@e.f_g@h.i",
        "1.2.3.4.5.6.7.8 999.1.1.1.1",
        "+1 (555) 010-0199",
        "😀 x@y.zz 10.0.0.1 " * 300,
    ]
    spans_df = create_df(spark, enumerate(texts), "documents").selectExpr(
        "doc_id", format_spans(find_spans(DETECTORS))
    )
    assert collect_sorted(spans_df) == [
        (doc_id, reference_spans(text)) for doc_id, text in enumerate(texts)
    ]


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 50_000,
        "+1" + "(" * 200_000,
    ]
    spans_df = create_df(spark, enumerate(texts), "documents").selectExpr(
        "doc_id", format_spans(find_spans(DETECTORS))
    )
    assert [spans for _, spans in collect_sorted(spans_df)] == [
        "",
        "",
        "",
        "email:0:100003",
        "",
    ]


def make_cooccurrence_corpus():
    """Build a corpus where "Wren" always co-occurs with one email address and "Larkhill" almost always does.

    "Heron" co-occurs with an address only in duplicates of one page, which is not evidence of disclosure.
    """
    rows = [(doc_id, prose(doc_id, 30)) for doc_id in range(100)]
    rows += [
        (100 + n, f"note{n} of Wren, ana@mail.test, in Larkhill") for n in range(6)
    ]
    rows += [(110 + n, "the same page by Heron: bo@mail.test") for n in range(5)]
    return [
        *rows,
        (120, "Back in LARKHILL."),
        (120, "Back in LARKHILL."),
        (121, "Heron flew."),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_removes_or_generalises_terms_by_disclosure_risk(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    docs = create_corpus_df(spark, make_cooccurrence_corpus())
    result = sanitise(docs, find_disclosures(docs))
    texts = dict(collect_sorted(result, "doc_id", "text"))
    assert texts[100] == "note0 of , [EMAIL], in [NAME]"
    assert (texts[110], texts[120], texts[121]) == (
        "the same page by Heron: [EMAIL]",
        "Back in [NAME].",
        "Heron flew.",
    )
    assert all(texts[doc_id] == prose(doc_id, 30) for doc_id in range(100))
    assert not uses_python_udf(result)


def test_disclosure_uses_document_level_cooccurrence(spark):
    rows = [(doc_id, f"{prose(0, 60)} note{doc_id} to") for doc_id in range(100)]
    rows += [
        (100 + n, f"Wren wrote.\n\n{prose(0, 60)}\n\nnote{n} to ana@mail.test")
        for n in range(4)
    ]
    rows += [(110 + n, "They wrote.") for n in range(4)]
    docs = create_corpus_df(spark, rows)
    redacted_df = (
        sanitise(docs, find_disclosures(docs))
        .filter("size(spans) > 0")
        .select("doc_id", "spans.kind", "text")
    )
    assert collect_sorted(redacted_df) == [
        (100 + n, ["email", "term"], f" wrote.\n\n{prose(0, 60)}\n\nnote{n} to [EMAIL]")
        for n in range(4)
    ]


def test_redacts_protected_entities_and_generalises_safely_with_taxonomy(spark):
    rows = [
        (doc_id, text.replace("ana@mail.test", "ana o'neil (jr.)"))
        for doc_id, text in make_cooccurrence_corpus()
    ]
    docs = create_corpus_df(spark, rows)
    taxonomy = create_df(
        spark,
        [("Larkhill", "Wren"), ("Larkhill", "a town"), (None, None)],
        "term string, broader string",
    )
    disclosures = find_disclosures(
        docs, Policy(protected=["Ana O'Neil (Jr.)", ""]), taxonomy
    )
    assert (
        dict(collect_sorted(sanitise(docs, disclosures), "doc_id", "text"))[100]
        == "note0 of , [ENTITY], in a town"
    )


def test_redaction_preserves_edge_case_rows_and_merges_overlapping_spans(spark):
    expected_redactions = {
        (1, "😀 +10.20.30.40 or 1.2.3.4@x.test."): "😀 [PHONE] or [EMAIL].",
        (None, "4111-1111-1111-1111"): "[CARD]",
        (9004, prose(6, 12_000) + " a@b.test"): prose(6, 12_000) + " [EMAIL]",
    }
    rows = [
        (*row, -1)
        for row in (*EDGE_CASE_DOCS, *expected_redactions, *expected_redactions)
    ]
    docs = create_corpus_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    result = sanitise_in_place(docs, find_disclosures(docs))
    expected = [(*row, -1) for row in EDGE_CASE_DOCS]
    expected += 2 * [
        (doc_id, text, len(text)) for (doc_id, _), text in expected_redactions.items()
    ]
    assert result.dtypes == docs.dtypes
    assert collect_sorted(result, "doc_id", "text", "n_chars") == sort_rows(expected)


def test_empty_input_returns_no_spans(spark):
    docs = create_corpus_df(spark, [])
    assert collect_sorted(sanitise(docs, find_disclosures(docs))) == []


def test_query_hashes_and_counts_match_reference_spans(spark):
    texts = dict(generate_table_rows("documents", "doc_id", "text"))
    rows = records(queries.personal_data_spans(spark, data_dir()))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest() and row[
            "spans"
        ].startswith(spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            spans.count(kind) for kind in REFERENCE_DETECTORS
        ]
