"""Drop lines whose template recurs across documents, such as timestamps, counters and boilerplate.

Lines are grouped with a fixed-depth parse tree, as in log parsing (He et al., 2017). Tokens containing a digit are
masked up front. The first tree level is the token count, and the following levels are the leading tokens. Within a
leaf, the remaining tokens are split into four zones. Lines that match in any two zones share a template, and their
differing tokens become wildcards. Zones of a short line have few or no tokens and can match by chance, so a short
line must match in three zones, and a short sentence in all four.

A log parser would compare each line with the templates seen so far in its leaf. Here each line emits all of its
candidate templates, which are then counted. This is independent of line order and allows map-side aggregation, so
even a skewed leaf with a third of all lines is never collected into one task.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.llm.frames import nest_input_columns, text_or_empty
from tickerframe.session import materialize, new_work_dir
from tickerframe.sources.stored_table import store

WILDCARD = "<*>"

_TOKEN = r"\S+"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*"
_ZONES = 4
# A line is short if it has fewer than this many tokens after the leading tokens.
_SHORT_LINE_TOKENS = 6
_SENTENCE_END = r"""[.!?…。！？]["'”»)]*\z"""
_DOCUMENT_KEY = ["doc_key", "text_key"]


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 2,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines matching a recurring template from ``text``, and add their count as ``n_dropped_lines``.

    A template is recurring if it appears in at least ``min_documents`` documents whose texts are not all identical,
    which leaves exact duplicates to document deduplication. With ``keep_first``, a template's lines are retained in
    the text with its lowest ``doc_id``, so an article with many near-duplicates is not lost from the corpus.

    Text is split on line feeds, and retained lines keep their order and content. Blank lines and null or empty texts
    are unchanged. A document counts once per template and is retained even if all of its lines are dropped.
    Duplicate rows count separately, identical texts get identical results, and ``doc_id`` may be null. Empty input
    returns an empty result, and texts are never truncated. An existing ``n_dropped_lines`` column is overwritten;
    all other columns are preserved regardless of name.
    """
    lines = _parse_lines(docs, leading_tokens)
    dropped_lines = _match_lines_to_templates(
        lines, _find_recurring(lines, min_documents)
    )
    if keep_first:
        dropped_lines = dropped_lines.filter(F.col("text_key") != F.col("keeper"))
    dropped_by_doc = dropped_lines.groupBy(_DOCUMENT_KEY).agg(
        F.collect_set("line").alias("dropped")
    )

    text_lines = F.split("row.text", "\n")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("split") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda line: F.get("split", line)), "\n"
    )
    return (
        nest_input_columns(docs, ("n_dropped_lines",), **_document_keys())
        .join(dropped_by_doc, _DOCUMENT_KEY, "left")
        .withColumn("split", F.when(F.col("dropped").isNotNull(), text_lines))
        .withColumn(
            "row", F.col("row").withField("text", F.coalesce(cleaned_text, "row.text"))
        )
        .select(
            "row.*",
            F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped_lines"),
        )
    )


def find_recurring_templates(
    docs: DataFrame, min_documents: int = 5, leading_tokens: int = 2
) -> DataFrame:
    """Return each ``template`` that :func:`drop_template_lines` removes, rendered as text, with its ``n_lines``.

    A line that matches several templates is assigned to the one with the highest document frequency.
    """
    lines = _parse_lines(docs, leading_tokens)
    frequency_window = Window.partitionBy(*_DOCUMENT_KEY, "line").orderBy(
        F.desc("n_documents"), "template"
    )
    best_matches = (
        _match_lines_to_templates(lines, _find_recurring(lines, min_documents))
        .withColumn("choice", F.row_number().over(frequency_window))
        .filter(F.col("choice") == 1)
    )
    keys = [key.alias(name) for name, key in _document_keys().items()]
    raw_lines = docs.select(
        *keys, F.posexplode(F.split(text_or_empty(), "\n")).alias("line", "content")
    )
    template_token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    ordered_tokens = F.array_sort(F.collect_list(F.struct("position", "field")))[
        "field"
    ]
    return (
        raw_lines.join(best_matches, [*_DOCUMENT_KEY, "line"])
        .select(
            "template",
            F.posexplode(_tokens(F.col("content"))).alias("position", "token"),
        )
        .groupBy("template", "position")
        .agg(template_token.alias("field"), F.count("*").alias("n_lines"))
        .groupBy("template")
        .agg(
            F.array_join(ordered_tokens, " ").alias("spelling"),
            F.max("n_lines").alias("n_lines"),
        )
        .groupBy(F.col("spelling").alias("template"))
        .agg(F.sum("n_lines").alias("n_lines"))
    )


def _document_keys() -> dict[str, Column]:
    return {
        "doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "text_key": F.xxhash64(text_or_empty()),
    }


def _tokens(line: Column) -> Column:
    """Tokenize a line, masking tokens that contain a digit unless that would leave the line with no letters."""
    masked = F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    normalized = F.when(line.rlike(r"\d") & masked.rlike(r"\p{L}"), masked).otherwise(
        line
    )
    return F.regexp_extract_all(normalized, F.lit(_TOKEN), 0)


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Parse each document's non-blank lines into a ``lines`` array.

    Each element has the ``line`` index, ``leaf`` and ``zones`` hashes, and ``agreeing``: how many zones must match.
    """

    def parse_line(tokens: Column, line: Column) -> Column:
        n_tail = F.greatest(F.size(tokens) - leading_tokens, F.lit(0))
        bounds = [
            F.floor(n_tail * zone / _ZONES).cast("int") for zone in range(_ZONES + 1)
        ]
        zones = [
            F.hash(F.slice(tokens, leading_tokens + start + 1, end - start))
            for start, end in pairwise(bounds)
        ]
        is_sentence = F.try_element_at(tokens, F.lit(-1)).rlike(_SENTENCE_END)
        parsed = F.struct(
            line.alias("line"),
            F.xxhash64(F.size(tokens), F.slice(tokens, 1, leading_tokens)).alias(
                "leaf"
            ),
            F.array(*zones).alias("zones"),
            F.when(n_tail >= _SHORT_LINE_TOKENS, 2)
            .when(is_sentence, _ZONES)
            .otherwise(_ZONES - 1)
            .alias("agreeing"),
        )
        return F.when(F.size(tokens) > 0, parsed)

    lines = F.array_compact(
        F.transform(F.transform(F.split(text_or_empty(), "\n"), _tokens), parse_line)
    )
    keys = [key.alias(name) for name, key in _document_keys().items()]
    return store(
        docs.select(*keys, lines.alias("lines")),
        new_work_dir(docs.sparkSession, "parsed-lines"),
    )


def _candidate_templates(line: Column) -> Column:
    """Return the hashes of all candidate templates for a parsed line."""

    def hash_zone_subsets(size: int) -> Column:
        subsets = enumerate(
            combinations([line["zones"][zone] for zone in range(_ZONES)], size)
        )
        return F.array(
            *[
                F.xxhash64(line["leaf"], F.lit(subset_id), *zones)
                for subset_id, zones in subsets
            ]
        )

    return F.coalesce(
        *[
            F.when(line["agreeing"] == size, hash_zone_subsets(size))
            for size in range(2, _ZONES + 1)
        ]
    )


def _find_recurring(lines: DataFrame, min_documents: int) -> DataFrame:
    doc_templates = F.array_distinct(
        F.flatten(F.transform("lines", _candidate_templates))
    )
    recurring = (
        lines.select(*_DOCUMENT_KEY, F.explode(doc_templates).alias("template"))
        .groupBy("template")
        .agg(
            F.count("*").alias("n_documents"),
            F.min_by("text_key", "doc_key").alias("keeper"),
            (F.min("text_key") != F.max("text_key")).alias("texts_differ"),
        )
        .filter((F.col("n_documents") >= min_documents) & F.col("texts_differ"))
    )
    # Materialize first: AQE can split a hot template's skewed partition only if the other join side is not aggregating.
    return materialize(recurring.drop("texts_differ"))


def _match_lines_to_templates(lines: DataFrame, templates: DataFrame) -> DataFrame:
    return (
        lines.select(*_DOCUMENT_KEY, F.explode("lines").alias("parsed"))
        .select(
            *_DOCUMENT_KEY,
            "parsed.line",
            F.explode(_candidate_templates(F.col("parsed"))).alias("template")
        )
        .join(templates, "template")
    )
