"""Test template matching on synthetic questions, and against a substring search on the generated tables."""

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
from tests.support import create_df, collect_sorted
from touchline.llm import decontamination, queries
from touchline.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the old mill and {} walks {} {} to the river. "
    "How much farther than {} does {} have to walk before the rain?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ana", 3, "km", "Ben", 12, "km", "Ana", "Ben"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "name the longest river on earth"),
    (3, None),
    (4, ""),
    (5, "12 + 30"),
]
BENCHMARK_ITEMS += [(None, prose(77, 40))]

# Maps text to (contaminated, reparameterised). Reparameterised means the template slots have new values.
CASES = {
    ORIGINAL_QUESTION: (True, False),
    ORIGINAL_QUESTION.upper(): (True, False),
    ORIGINAL_QUESTION.lower().replace(" ", " |\n"): (True, False),
    QUESTION_TEMPLATE.format(
        "Zoë", "1,250.5", "miles", "Omar", "seven", "miles", "Zoë", "Omar"
    ): (True, True),
    QUESTION_TEMPLATE.format("Zoë", 1, "miles", "Omar", 2, "kg", "Lea", "Ivo"): (
        False,
        False,
    ),
    "Name the longest river on earth!": (True, False),
    "name the longest river in spain": (False, False),
    "to the old mill and back, 12 + 30": (False, False),
    " ".join(prose(77, 40).split()[5:18]): (True, False),
    " ".join(prose(77, 40).split()[5:17]): (False, False),
    f"{prose(8, 12_000)} {ORIGINAL_QUESTION}": (True, False),
}


@pytest.mark.parametrize("large", [False, True])
def test_flags_only_copies_and_consistent_reparameterisations(
    spark, request, monkeypatch, large
):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(decontamination, "_BROADCAST_WINDOWS", 0)
    rows = [(doc_id, f"zig zag {text} zag zig") for doc_id, text in enumerate(CASES)]
    expected = [(doc_id, *flags) for doc_id, flags in enumerate(CASES.values())]
    docs = create_corpus_df(
        spark,
        [
            *rows,
            *EDGE_CASE_DOCS,
            rows[0],
            (None, ORIGINAL_QUESTION),
            (9004, ORIGINAL_QUESTION),
        ],
    )
    expected += [(doc_id, False, False) for doc_id, _ in EDGE_CASE_DOCS] + [
        (doc_id, True, False) for doc_id in (0, None, 9004)
    ]
    leaks = find_leaks(docs, create_df(spark, BENCHMARK_ITEMS, "benchmark"))
    flagged_df = flag_contaminated(docs, leaks)
    clean_df = drop_contaminated(docs, leaks)
    assert collect_sorted(
        flagged_df, "doc_id", "contaminated", "reparameterised"
    ) == sort_rows(expected)
    assert clean_df.columns == docs.columns and not uses_python_udf(flagged_df)
    assert collect_sorted(clean_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, contaminated, _ in expected if not contaminated
    )


def test_fully_matches_copies_of_items_with_many_numbers_names_and_units(spark):
    # The questions and the people they mention are fictional.
    items = [
        "Convert 15 km to miles, 3 kg to pounds and 20 liters to gallons.",
        "Who directed Paper Lantern? Ilse Varnok, Tomas Quell, Mira Oston or Pavel Dorn Kessary?",
        "What is the mean of 12, 15, 18, 22, 27, 31, 36, 40, 44, 51, 58, 63, 70 and 75?",
        "Add 17, 29 and 46.",
    ]
    copies = [
        (item_id, convert_case(text))
        for item_id, text in enumerate(items)
        for convert_case in (str, str.lower, str.upper)
    ]
    non_matches = [
        "Send 11 kg to Oslo, 4 kg to Lima and 9 tons to Rome.",
        " ".join(map(str, range(99))),
        "Add 1, 2 and 3.",
    ]
    docs = create_corpus_df(
        spark,
        enumerate([*(f"zig zag {text} zag zig" for _, text in copies), *non_matches]),
    )
    leaks = find_leaks(docs, create_df(spark, enumerate(items), "benchmark"))
    expected = [(doc_id, item_id, 1.0, 0) for doc_id, (item_id, _) in enumerate(copies)]
    assert (
        collect_sorted(leaks, "id_key", "item_id", "item_share", "changed_slots")
        == expected
    )


def test_very_short_item_requires_whole_document_match(spark):
    docs = create_corpus_df(
        spark, enumerate(["12 + 30", "12 + 31", "the train leaves at 12:30"])
    )
    assert collect_sorted(
        find_leaks(docs, create_df(spark, BENCHMARK_ITEMS, "benchmark")),
        "id_key",
        "item_id",
    ) == [(0, 5)]


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    docs = create_corpus_df(spark, rows)
    flagged_df = flag_contaminated(
        docs, find_leaks(docs, create_df(spark, items, "benchmark"))
    )
    assert collect_sorted(flagged_df) == [
        (doc_id, False, 0, 0.0, False) for doc_id, _ in rows
    ]


def test_query_flags_documents_with_benchmark_ngram_overlap(spark):
    tokenized_items = [
        text.split() for (text,) in generate_table_rows("benchmark", "text")
    ]
    ngrams = [
        " ".join(words[start : start + 13])
        for words in tokenized_items
        for start in range(len(words) - 12)
    ]
    texts = {
        doc_id: " ".join(text.split())
        for doc_id, text in generate_table_rows("documents", "doc_id", "text")
    }
    expected = sorted(
        (doc_id, any(ngram in text for ngram in ngrams))
        for doc_id, text in texts.items()
    )
    assert any(contaminated for _, contaminated in expected)
    assert (
        collect_sorted(
            queries.benchmark_contamination(spark, data_dir()), "doc_id", "contaminated"
        )
        == expected
    )
