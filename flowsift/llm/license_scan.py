"""Rule-based license detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalized and mapped to the IDs of known license
sentences. Rules then match and consume consecutive IDs, most specific rule first, so that a
three-clause license is not also reported as a two-clause one. The whole scan is a single projection
in the JVM: it needs no shuffle and also works on streaming DataFrames.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from flowsift.llm.documents import sanitize_text
from flowsift.llm.license_rules import CATEGORIES, COMMON_LICENSES, Rulebook

# A sentence ends at a blank line, or at terminal punctuation followed by whitespace (except for the
# abbreviation "v."). A single line break is not a boundary, since notices are usually wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r#*/;-]*+\n"


def scan_licenses(docs: DataFrame, rulebook: Rulebook = COMMON_LICENSES) -> DataFrame:
    """Detect license notices anywhere in each row's text.

    Returns `doc_id`, `license` (the first match in rule order, or null), `licenses` (all distinct
    matches), `category` (see `CATEGORIES`), `sentence_ids` (the known sentences in text order) and
    `unknown_sentences` (the number of unmatched sentences that mention a license). If no rule
    matches, the category is `unknown` when there are sentences of either kind, otherwise `none`.

    Null and empty texts have category `none`. IDs may be null or duplicated; other columns are
    ignored. Texts are never truncated, and empty input returns no rows.
    """
    text = col("text")
    sentences = F.filter(
        split(text, _SENTENCE_END), lambda raw: _contains_keyword(raw, rulebook)
    )
    normalized = when(
        _contains_keyword(text, rulebook), transform(sentences, _normalize_sentence)
    )
    empty_array = array().cast("array<string>")
    ids_per_sentence = transform(
        "sentences", lambda sentence: _match_sentence_ids(sentence, rulebook)
    )
    unknown_sentences = F.filter(
        "sentences",
        lambda sentence, i: sentence.contains("licens") & (size(col("ids")[i]) == 0),
    )
    scanned = (
        docs.select("doc_id", lower(sanitize_text()).alias("text"))
        .withColumn("sentences", normalized.otherwise(empty_array))
        .withColumn("ids", ids_per_sentence)
        .withColumns(
            {
                "sentence_ids": flatten("ids"),
                "unknown_sentences": size(unknown_sentences),
            }
        )
        .withColumn("found", _apply_rules(col("sentence_ids"), rulebook))
    )
    has_no_license_text = size("sentence_ids") + col("unknown_sentences") == 0
    category = coalesce(
        get(array_intersect(lit(list(CATEGORIES)), "found.category"), 0),
        when(has_no_license_text, "none").otherwise("unknown"),
    )
    return scanned.select(
        "doc_id",
        get("found.license", 0).alias("license"),
        coalesce(array_distinct("found.license"), empty_array).alias("licenses"),
        category.alias("category"),
        "sentence_ids",
        "unknown_sentences",
    )


def _contains_keyword(text: Column, rulebook: Rulebook) -> Column:
    return reduce(operator.or_, map(text.contains, rulebook.cues))


def _normalize_sentence(sentence: Column) -> Column:
    us_spelling = replace(sentence, lit("licenc"), lit("licens"))
    return trim(regexp_replace(us_spelling, r"[^\p{L}\p{N}]+", " "))


def _match_sentence_ids(sentence: Column, rulebook: Rulebook) -> Column:
    """Return matching sentence IDs in text order. An unpunctuated notice may match several."""
    matches = [
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("at"),
            lit(sentence_id).alias("identifier"),
        )
        for sentence_id, pattern in rulebook.sentences.items()
    ]
    return sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))[
        "identifier"
    ]


def _apply_rules(sentence_ids: Column, rulebook: Rulebook) -> Column:
    """Return the matching rules, or null if there are no IDs. Each match consumes its IDs."""
    rules = [
        struct(
            lit(rule.license).alias("license"),
            lit(rule.category).alias("category"),
            lit("".join(f"<{name}>" for name in rule.sentences.split())).alias("run"),
        )
        for rule in rulebook.rules
    ]
    id_sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    empty_matches = array().cast(
        "array<struct<license: string, category: string, run: string>>"
    )

    def apply_rule(acc: Column, rule: Column) -> Column:
        updated = struct(
            replace(acc["rest"], rule["run"], lit("-")).alias("rest"),
            array_append(acc["found"], rule).alias("found"),
        )
        return when(acc["rest"].contains(rule["run"]), updated).otherwise(acc)

    initial = struct(id_sequence.alias("rest"), empty_matches.alias("found"))
    return when(
        size(sentence_ids) > 0, aggregate(array(*rules), initial, apply_rule)["found"]
    )
