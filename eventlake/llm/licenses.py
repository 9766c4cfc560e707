"""Rule-based license detection using sentence matching.

Each text is split into sentences. Sentences containing a legal keyword are normalised and mapped to the
identifiers of known license sentences, and the identifier sequence is matched against ordered rules (German,
Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification", 2010).
The scan is a single projection of built-in functions and requires no shuffle.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    col,
    concat,
    flatten,
    from_json,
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
    zip_with,
)

from eventlake.llm.corpus import read_corpus, unique_column_name
from eventlake.llm.license_rules import (
    LEGAL_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

UNKNOWN = "unknown"

# Matches terminal punctuation followed by whitespace (except in "v. 2.0"), or a line with only comment markers.
SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r#*/;-]*+\n"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_words: Sequence[str] = LEGAL_KEYWORDS,
) -> DataFrame:
    """Detect the licenses each text declares, adding ``licenses``, ``terms`` and ``license_sentences`` columns.

    ``licenses`` lists the distinct matches in rule order. ``terms`` is their strictest category; it is
    "proprietary" only if no license grants any rights, since open-source notices also reserve all rights.
    ``license_sentences`` lists sentence identifiers in text order, with "unknown" for unmatched legal sentences.
    Matching ignores case, punctuation, line wrapping and comment markers. "Not licensed under" is not a grant.

    Texts are never truncated. Null and empty texts produce empty arrays and null terms. Rows are scanned
    independently of their ids, so duplicate rows get identical results. Empty input produces empty output.
    Existing columns are preserved unless they share a name with an output column.
    """

    def has_legal_keyword(text: Column) -> Column:
        return reduce(operator.or_, (text.contains(word) for word in legal_words))

    def extract_sentence_ids(text: Column) -> Column:
        legal_sentences = transform(
            F.filter(split(text, SENTENCE_END), has_legal_keyword), _normalise
        )
        return flatten(
            transform(
                legal_sentences, lambda sentence: _match_sentences(sentence, sentences)
            )
        )

    # Most texts contain no legal keyword, so filter them out before splitting into sentences.
    sentence_ids = flatten(
        transform(
            F.filter(array(lower("text")), has_legal_keyword), extract_sentence_ids
        )
    )
    matched_col = unique_column_name(docs, "matched")
    return (
        docs.withColumn("license_sentences", sentence_ids)
        .withColumn(matched_col, _match_rules(col("license_sentences"), rules))
        .withColumns(
            {
                "licenses": array_distinct(col(matched_col).license),
                "terms": _strictest_category(col(matched_col).terms),
            }
        )
        .drop(matched_col)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared by each document in the corpus."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id", "licenses", "terms", "license_sentences"
    )


def _normalise(sentence: Column) -> Column:
    words = trim(regexp_replace(sentence, r"[^\p{L}\p{N}+]+", " "))
    return replace(words, lit("licenc"), lit("licens"))


def _match_sentences(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """Return the ids of matching patterns in text order. Unpunctuated lines run together, so several may match."""
    positions = [
        regexp_instr(sentence, lit(rf"\b(?:{pattern})(?![^ ])"))
        for pattern in sentences.values()
    ]
    pattern_ids = from_json(lit(json.dumps(list(sentences))), "array<string>")
    matches = zip_with(
        array(*positions),
        pattern_ids,
        lambda pos, pattern_id: struct(pos.alias("at"), pattern_id.alias("id")),
    )
    matched_ids = sort_array(F.filter(matches, lambda match: match.at > 0)).id
    return transform(
        array(matched_ids),
        lambda ids: when(size(ids) > 0, ids).otherwise(lit([UNKNOWN])),
    )[0]


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules, ignoring unknown sentences. Each match consumes its sentences."""
    rule_records = [
        {**rule._asdict(), "sentences": f"<{'><'.join(rule.sentences)}>"}
        for rule in rules
    ]
    ordered_rules = from_json(
        lit(json.dumps(rule_records)),
        "array<struct<license:string, terms:string, sentences:string>>",
    )
    no_matches = F.slice(ordered_rules, 1, 0)
    sequence = concat(
        lit("<"), array_join(array_remove(sentence_ids, UNKNOWN), "><"), lit(">")
    )

    def make_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("rest"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        updated = make_state(
            replace(acc.rest, rule.sentences, lit("<>")),
            array_append(acc.matched, rule),
        )
        return when(acc.rest.contains(rule.sentences), updated).otherwise(acc)

    return when(
        size(sentence_ids) > 0,
        aggregate(ordered_rules, make_state(sequence, no_matches), apply_rule).matched,
    ).otherwise(no_matches)


def _strictest_category(categories: Column) -> Column:
    return get(array_intersect(lit(list(LICENSE_CATEGORIES)), categories), 0)
