"""Detect benchmark contamination in pure Spark SQL, even when an item's numbers, names and units were changed.

Texts are normalised to templates that replace each such word with a typed placeholder (a slot). Sliding windows
over the templates are joined on their hash, and matches with the same item offset are grouped into an alignment.
An alignment is valid only if its slot values are consistent: a name repeated in the item must map to one name
in the document, and distinct names must stay distinct. This separates a re-parameterised question from unrelated
text with the same structure. A window that is mostly placeholders would match any list of numbers or names, so
it is matched verbatim instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import literal, named_columns, in_literals
from touchline.llm.corpus import DOC_KEY, select_keyed_rows, select_keyed_texts
from touchline.llm.expressions import extract_all_matches, let, index_range
from touchline.operators.sizing import broadcast_if_small
from touchline.sources.scratch import ScratchWorkspace, materialize

# Matches a run of letters, a number with its separators, or a unit symbol. Everything else is a delimiter.
_WORD_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[%°\p{Sc}]"

# English number words; "one" is excluded because it is usually a pronoun.
NUMBER_WORDS = (
    "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen"
).split()
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = (
    "mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeters centimetres "
    "inch inches foot feet ft yard yards mile miles "
    "mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons "
    "ml liter liters litre litres gallon gallons cup cups "
    "seconds minute minutes hour hours day days week weeks month months year years mph kph "
    "$ € £ ¥ dollar dollars euro euros cent cents % percent ° degree degrees"
).split()
# Common first words of English sentences and questions, which are capitalised but are not names.
SENTENCE_STARTERS = (
    "the an this that these those there it he she we you they his her their in on at for from with after "
    "before if and but then each every how what which who when where why is are does do find"
).split()

# Maximum index size to broadcast, in windows of about 50 bytes each. Larger indexes use a shuffle join.
_BROADCAST_WINDOWS = 2_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_literals: int = 4,
    min_words: int = 13,
    min_share: float = 0.6,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (item_id, text).

    Each window spans ``window`` words, or the whole item if it is shorter. Windows with at least
    ``min_literals`` non-placeholder words match by template; the rest match verbatim. An item with fewer than
    ``min_literals`` words in total would match other texts by chance, so it must match the entire document.

    An alignment's consistency is the smaller of the item's and the document's distinct slot value counts,
    divided by the number of distinct value pairs, so a one-to-one mapping scores 1. An item is leaked if
    alignments that reach ``min_consistency`` cover ``min_words`` of its words or a ``min_share`` fraction of
    them. All thresholds are inclusive.

    Returns the ``DOC_KEY`` columns, ``item_id``, ``matched_words``, ``item_share`` and ``changed_slots``.
    Matching ignores punctuation and also detects all-uppercase or all-lowercase copies. Null and empty texts
    never match.
    """
    with ScratchWorkspace(docs.sparkSession, "leaks") as workspace:
        items = workspace.store(
            benchmark.selectExpr(
                "item_id", f"{extract_all_matches('text', _WORD_PATTERN)} AS item_words"
            )
            .filter("size(item_words) > 0")
            .distinct()
            .withColumn("item", F.monotonically_increasing_id())
        )
        index = workspace.store(_build_window_index(items, window, min_literals))
        n_windows, window_types = index.selectExpr(
            "count(*)", "collect_set(struct(width, verbatim))"
        ).first()
        alignments = workspace.store(
            _extract_document_windows(
                select_keyed_texts(docs),
                sorted(window_types) or [(window, False)],
                min(window, min_literals),
            )
            .join(
                F.broadcast(index) if n_windows <= _BROADCAST_WINDOWS else index,
                "digest",
            )
            .groupBy(*DOC_KEY, "item", F.expr("place - item_place AS shift"))
            .agg(
                *named_columns(
                    covered=_union_positions(
                        "sequence(item_place, item_place + width - 1)"
                    )
                )
            )
        )
        candidates = select_keyed_texts(docs).join(
            broadcast_if_small(alignments.select(*DOC_KEY)), DOC_KEY, "left_semi"
        )
        words = candidates.dropDuplicates(DOC_KEY).selectExpr(
            *DOC_KEY, f"{extract_all_matches('text', _WORD_PATTERN)} AS words"
        )
        return materialize(
            alignments.join(words, DOC_KEY)
            .join(broadcast_if_small(items), "item")
            .selectExpr(
                "*",
                "size(item_words) AS size",
                f"inline(array({_slot_consistency_sql()}))",
            )
            .filter(F.col("consistency") >= min_consistency)
            .groupBy(*DOC_KEY, "item", "item_id", "size")
            .agg(
                *named_columns(
                    matched_words=f"size({_union_positions('covered')})",
                    changed_slots="min(changed)",
                )
            )
            .select(
                *DOC_KEY,
                "item_id",
                "matched_words",
                *named_columns(item_share="matched_words / size"),
                "changed_slots",
            )
            .filter(
                (F.col("matched_words") >= min_words)
                | (F.col("item_share") >= min_share)
            )
        )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and leak metrics, given the ``leaks`` found in ``docs``.

    ``n_items`` is the number of leaked items and ``item_share`` is the highest matched fraction of any one item.
    ``reparameterised`` is true if any leaked item has changed slot values. Null ids and duplicate rows are
    treated like any other row, an empty benchmark flags nothing, and empty input returns an empty result.
    """
    leak_stats = leaks.groupBy(*DOC_KEY).agg(
        *named_columns(
            items="count(*)", share="max(item_share)", changed="max(changed_slots)"
        )
    )
    return (
        select_keyed_texts(docs)
        .join(broadcast_if_small(leak_stats), DOC_KEY, "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS n_items",
            "coalesce(share, 0) AS item_share",
            "coalesce(changed > 0, false) AS reparameterised",
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``leaks``, preserving all columns."""
    return (
        select_keyed_rows(docs)
        .join(broadcast_if_small(leaks.select(*DOC_KEY)), DOC_KEY, "left_anti")
        .select("row.*")
    )


def template(words: str) -> str:
    """Return SQL that lowercases ``words`` and substitutes ``<number>``, ``<unit>`` and ``<name>`` placeholders."""
    return f"""zip_with({words}, transform({words}, word -> lower(word)), (word, folded) -> CASE
        WHEN ascii(folded) BETWEEN ascii('0') AND ascii('9') THEN '<number>'
        WHEN {in_literals("folded", NUMBER_WORDS + UNITS)} THEN IF({in_literals("folded", UNITS)}, '<unit>', '<number>')
        WHEN word != folded AND NOT {in_literals("folded", SENTENCE_STARTERS)} AND word RLIKE {literal(r"^\p{Lu}\p{M}*\p{Ll}")}
            THEN '<name>'
        ELSE folded END)"""


def _union_positions(positions: str) -> str:
    """Return a SQL aggregate that unions one item's position arrays. The result is bounded by the item's length."""
    return f"array_distinct(flatten(collect_set({positions})))"


def _hash_windows(tokens: str, width: int | str) -> str:
    return let(
        f"transform({index_range(f'size(hashes) - {width} + 1')}, i -> xxhash64(slice(hashes, i + 1, {width})))",
        hashes=f"transform({tokens}, token -> xxhash64(token))",
    )


def _verbatim_tokens(words: str) -> str:
    """Return SQL that lowercases and prefixes ``words``, so verbatim windows never collide with template windows."""
    return f"transform({words}, word -> '=' || lower(word))"


def _build_window_index(items: DataFrame, window: int, min_literals: int) -> DataFrame:
    """Index each item's windows by hash.

    Also indexes a lowercase variant, since names cannot be detected in a single-case copy, and a variant with
    the first word capitalised, for copies that start a sentence.
    """
    case_variants = """array(item_words, transform(item_words, word -> lower(word)),
        transform(item_words, (word, i) -> IF(i = 0, initcap(word), word)))"""
    digests = f"""zip_with({_hash_windows("tokens", "width")}, {_hash_windows(_verbatim_tokens("words"), "width")},
        (of_template, of_words) -> named_struct('of_template', of_template, 'of_words', of_words))"""
    n_literals = "size(filter(slice(tokens, item_place + 1, width), token -> token NOT LIKE '<%'))"
    return (
        items.selectExpr(
            "item",
            f"least(size(item_words), {window}) AS width",
            f"explode({case_variants}) AS words",
        )
        .selectExpr("*", f"explode(array({template('words')})) AS tokens")
        .selectExpr("*", f"posexplode({digests}) AS (item_place, digests)")
        .selectExpr("*", f"{n_literals} < {min_literals} AS verbatim")
        .withColumn(
            "digest", F.expr("IF(verbatim, digests.of_words, digests.of_template)")
        )
        .select("digest", "item", "item_place", "width", "verbatim")
        .distinct()
    )


def _extract_document_windows(
    texts: DataFrame, window_types: list[tuple[int, bool]], min_width: int
) -> DataFrame:
    """Extract hashed windows for each (width, verbatim) pair in ``window_types``.

    A window shorter than ``min_width`` is emitted only if it spans the whole text.
    """

    def build_digests_sql(width: int, verbatim: bool) -> str:
        windows = _hash_windows(
            _verbatim_tokens("words") if verbatim else "tokens", width
        )
        return (
            windows
            if width >= min_width
            else f"IF(size(words) = {width}, {windows}, array())"
        )

    digests_by_type = let(
        f"array({', '.join(build_digests_sql(*window_type) for window_type in window_types)})",
        words=extract_all_matches("text", _WORD_PATTERN),
        tokens=template("words"),
    )
    return texts.selectExpr(
        *DOC_KEY, f"explode({digests_by_type}) AS digests"
    ).selectExpr(*DOC_KEY, "posexplode(digests) AS (place, digest)")


def _slot_consistency_sql() -> str:
    """Return SQL for an alignment's ``consistency`` and its number of distinct ``changed`` slot values."""
    return let(
        """named_struct(
            'consistency', coalesce(try_divide(
                least(size(array_distinct(fills.given)), size(array_distinct(fills.found))), size(fills)), 1),
            'changed', size(filter(fills, fill -> fill.given != fill.found)))""",
        tokens=template("item_words"),
        fills="""array_distinct(transform(filter(covered, i -> tokens[i] LIKE '<%'),
            i -> named_struct('given', lower(item_words[i]), 'found', lower(words[i + shift]))))""",
    )
