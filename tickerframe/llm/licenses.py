"""Detect licence notices with a positional inverted index of their rarest words, using only built-in functions.

The first pass computes the document frequency of each template word. Each template's highest-IDF words are then
indexed by position. The second pass looks up each document's words in the index: every posting votes for a
candidate start offset of its template, and candidates with at least two votes are scored and checked for key phrases.

The index grows only with the templates and is embedded in the query plan, so documents are never shuffled.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.llm.frames import (
    nest_input_columns,
    literal_array,
    lower_case_words,
    text_or_empty,
)
from tickerframe.llm.license_templates import TEMPLATES, Template

# A sequence of ASCII digits, lower-case ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATE_SCHEMA = "label string, words array<string>, weights array<long>, weight long, key_phrases array<string>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.7
) -> DataFrame:
    """Add ``n_words`` and ``matches``, an array of all template matches in the full text, ordered by position.

    Each match has the ``template`` index, its ``label``, a zero-based ``start`` word offset, and a ``score``: the
    fraction of the template's IDF weight found at the expected relative positions. Word substitutions are allowed as
    long as the score reaches ``min_score`` and all key phrases are intact. The index never misses such a match.

    Null or empty text has no words and no matches. Matches may overlap, and ties on position follow template order.
    Duplicate rows are scanned independently, and empty input returns an empty result. Existing ``n_words`` and
    ``matches`` columns are overwritten; all other columns are preserved regardless of name.
    """
    tokenized = [tokenize_template(template.text) for template in templates]
    if not tokenized or not all(tokenized) or not 0 < min_score <= 1:
        raise ValueError(
            "A scan needs templates of at least one word, and a min_score above 0 and at most 1"
        )
    words_df = nest_input_columns(
        docs,
        ("n_words", "matches"),
        words=lower_case_words(text_or_empty(), WORD_PATTERN),
    )
    idf = word_weights(
        words_df, sorted({word for words in tokenized for word in words})
    )
    catalog = literal_array(
        (
            _catalog_entry(template, words, idf)
            for template, words in zip(templates, tokenized, strict=True)
        ),
        _TEMPLATE_SCHEMA,
    )

    def verify_candidate(candidate: Column) -> Column:
        template_id = F.pmod(candidate, len(templates)).cast("int")
        start = F.floor(candidate / len(templates)).cast("int")
        return _match(F.get(catalog, template_id), template_id, start, min_score)

    candidates = F.array_distinct(
        F.filter("votes", lambda vote, index: vote == F.get("votes", index + 1))
    )
    return (
        words_df.withColumn(
            "votes",
            _candidate_positions(
                _build_postings(tokenized, idf, min_score), len(templates)
            ),
        )
        .withColumn(
            "matches", F.array_compact(F.transform(candidates, verify_candidate))
        )
        .withColumn("n_words", F.size("words").cast("long"))
        .select("row.*", "n_words", "matches")
    )


def tokenize_template(text: str) -> list[str]:
    """Split a template into words using the same tokenization as documents."""
    return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))


def word_weights(df: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """Compute the smoothed IDF of each vocabulary word over the ``words`` column, scaled by 1000 and rounded."""
    present = F.array_distinct(F.filter("words", lambda word: word.isin(*vocabulary)))
    # Append an empty-string sentinel to every document to get the total document count in the same pass.
    counts = dict(
        df.select(F.explode(F.array_append(present, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = counts.get("", 0)
    return {
        word: round(1000 * (1 + math.log((n_docs + 1) / (counts.get(word, 0) + 1))))
        for word in vocabulary
    }


def _catalog_entry(
    template: Template, words: list[str], idf: Mapping[str, int]
) -> tuple:
    phrases = [
        f" {' '.join(tokenize_template(phrase))} "
        for phrase in template.key_phrases or (template.text,)
    ]
    weights = [idf[word] for word in words]
    return template.label, words, weights, sum(weights), phrases


def _build_postings(
    tokenized: Sequence[list[str]], idf: Mapping[str, int], min_score: float
) -> dict[str, list[int]]:
    """Index enough of each template's rarest words that any text reaching ``min_score`` hits at least two postings.

    A posting is encoded as ``template_id - position * n_templates``. Adding the word's document position times
    ``n_templates`` gives a candidate: one integer that encodes both the template and its start offset in the document.
    """
    postings = defaultdict(list)
    for template_id, words in enumerate(tokenized):
        positions = sorted(
            range(len(words)), key=[-idf[word] for word in words].__getitem__
        )
        weights = [idf[words[position]] for position in positions]
        cutoffs = [
            n
            for n in range(2, len(words) + 1)
            if (weights[0] + sum(weights[n:])) / sum(weights) < min_score
        ]
        # If the rarest word alone reaches min_score, index it twice so that it meets the two-vote threshold.
        for position in (
            positions[: cutoffs[0]] if cutoffs else [positions[0], *positions]
        ):
            postings[words[position]].append(template_id - position * len(tokenized))
    return postings


def _candidate_positions(postings: Mapping[str, list[int]], n_templates: int) -> Column:
    """Return a sorted array of encoded candidates, one per posting hit by the document's ``words``."""
    index = F.from_json(F.lit(json.dumps(postings)), "map<string, array<long>>")

    def lookup_candidates(word: Column, position: Column) -> Column:
        candidates = F.transform(
            index[word], lambda posting: posting + position.cast("long") * n_templates
        )
        return F.when(word.isin(*postings), candidates)

    return F.sort_array(
        F.flatten(F.array_compact(F.transform("words", lookup_candidates)))
    )


def _match(
    template: Column, template_id: Column, start: Column, min_score: float
) -> Column:
    """Return the match struct for a template at ``start``, or null if it does not match. ``start`` may be negative."""
    hit_weights = F.transform(
        template["words"],
        lambda word, i: F.when(
            F.get("words", start + i) == word, F.get(template["weights"], i)
        ).otherwise(0),
    )
    score = (
        F.aggregate(
            hit_weights, F.lit(0).cast("long"), lambda acc, weight: acc + weight
        )
        / template["weight"]
    )
    clamped_start = F.greatest(start, F.lit(0))
    span_words = F.slice(
        "words", clamped_start + 1, start + F.size(template["words"]) - clamped_start
    )
    span_text = F.concat_ws(" ", F.lit(""), span_words, F.lit(""))
    has_key_phrases = F.forall(
        template["key_phrases"], lambda phrase: span_text.contains(phrase)
    )
    fields = {
        "template": template_id,
        "label": template["label"],
        "start": clamped_start.cast("long"),
        "score": score,
    }
    match = F.struct(*[value.alias(name) for name, value in fields.items()])
    return F.when(has_key_phrases & (score >= min_score), match)
