"""Detect PII by bootstrapped contextual extraction, using only DataFrame functions.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. Context
patterns are built from the words around each seed and each candidate identifier. Patterns and
identifiers form a bipartite graph whose sides score each other alternately, as in Pantel and
Pennacchiotti, "Espresso" (2006). For example, "call me on" is learned from well-formed numbers and
then finds numbers that no rule matches, which in turn provide evidence for their other contexts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sign,
    split,
    sqrt,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from waybill.llm.batches import column, evaluate_once, text_of, unpack_rows
from waybill.workspace import materialize, release

PII_TYPES = ("email", "ip", "card", "phone")
DOCUMENT_KEYS = ["id", "version"]
CONTEXT_CHARS = 48
# Minimum z-score for a pattern. Set high because thousands of patterns are tested.
SIGNIFICANCE_THRESHOLD = 4.0

# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and stop Java's regex engine from recursing once per digit.
DIGIT_GROUP_PATTERN = r"[0-9](?:[.-]{0,2}[0-9])*+(?![A-Za-z_@])"
IDENTIFIER_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Any other potential identifier: five or more digits with their separators, or a token of six
    # or more characters containing a digit or an at sign. A number ends before a digit group that
    # is followed by a letter; failing the match there would rescan the run from each of its groups.
    "candidate": (
        r"(?<![A-Za-z0-9_@.%+-])(?:[+(]?(?=[0-9](?:[ ().-]{0,2}[0-9]){4})"
        rf"{DIGIT_GROUP_PATTERN}(?:[ ().-]{{1,2}}{DIGIT_GROUP_PATTERN})*+"
        r"|(?=[A-Za-z_.%+-]*+[0-9@])(?=[A-Za-z0-9_@.%+-]{6})"
        r"[A-Za-z0-9_]++(?:[@.%+-][A-Za-z0-9_]++)*+)"
    ),
}
# A text that fails the prefilter cannot match the full pattern, so the search is skipped.
PREFILTER_PATTERNS = dict(
    email="@", ip=r"\.[0-9]", card="[0-9]", phone=r"\+[0-9]", candidate="[0-9@]"
)
OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"


@dataclass(frozen=True)
class PiiDetector:
    """Detect and redact PII using regex seeds and learned context patterns.

    A pattern is trusted for a PII type when at least `min_confidence` of its distinct identifiers
    are known to be of that type, smoothed with `doubt` negative pseudo-counts, and the association
    is statistically significant. Each of the `iterations` scores all patterns, then all
    identifiers. Card numbers that fail the Luhn check and IP addresses with an octet over 255 count
    against patterns and are never reported.

    A null or empty text has no spans, and long texts are searched in full, in linear time. Rows
    with the same id (which may be null) and text are treated as one document. Ties between types
    go to the last in alphabetical order. Other columns are ignored, and empty input produces no
    rows.
    """

    id: str = "doc_id"
    text: str = "text"
    min_confidence: float = 0.7
    doubt: float = 2.0
    iterations: int = 3

    def find(self, docs_df: DataFrame, seeds_df: DataFrame | None = None) -> DataFrame:
        """Return each document's id and `spans`, sorted in `PII_TYPES` order and then by start.

        A span has `kind`, `start` and `end` (code points, end exclusive), `value`, `confidence`,
        and `base`, which is true for well-formed identifiers. Those are the leftmost
        non-overlapping matches of each type. A span found by bootstrapping never overlaps another.
        `seeds_df` may supply extra known identifiers of any type, as rows of `kind` and `value`.
        """
        keyed_df = self._rows(docs_df).drop("row")
        joined_df = _join_spans(
            keyed_df.select(*DOCUMENT_KEYS).distinct(), self._spans(keyed_df, seeds_df)
        )
        return joined_df.select("id", coalesce("spans", array())).toDF(self.id, "spans")

    def redact(
        self, docs_df: DataFrame, seeds_df: DataFrame | None = None
    ) -> DataFrame:
        """Return `docs_df` with each span replaced by its type in brackets, such as `[email]`."""
        keyed_df = self._rows(docs_df)
        keyed_df = _join_spans(keyed_df, self._spans(keyed_df.drop("row"), seeds_df))

        def redact_span(acc: Column, span: Column) -> Column:
            before = substr("text", acc["end"] + 1, span["start"] - acc["end"])
            text = concat(acc["text"], before, lit("["), span["kind"], lit("]"))
            text = when(span["end"] > acc["end"], text).otherwise(acc["text"])
            return struct(
                text.alias("text"), greatest(acc["end"], span["end"]).alias("end")
            )

        redacted = aggregate(
            array_sort(
                "spans", lambda left, right: sign(left.start - right.start).cast("int")
            ),
            struct(lit("").alias("text"), lit(0).cast("bigint").alias("end")),
            redact_span,
            lambda acc: concat(acc["text"], substr("text", acc["end"] + 1)),
        )
        text = when(col("row")[self.text].isNotNull(), coalesce(redacted, "text"))
        return unpack_rows(keyed_df, docs_df.columns, self.text, text)

    def _rows(self, docs_df: DataFrame) -> DataFrame:
        row_struct = struct(*map(column, docs_df.columns))
        keyed_df = docs_df.select(column(self.id), text_of(self.text), row_struct).toDF(
            "id", "text", "row"
        )
        return keyed_df.withColumn("version", xxhash64("text"))

    def _spans(self, keyed_df: DataFrame, seeds_df: DataFrame | None) -> DataFrame:
        mentions_df = materialize(_extract_mentions(keyed_df), "mentions")
        valid_df = mentions_df.filter("valid")
        known_df = valid_df.select("kind", "value")
        if seeds_df is not None:
            known_df = known_df.union(seeds_df.select("kind", "value").dropna())
        invalid_df = mentions_df.filter(~col("valid")).select("value")
        trusted_df = self._bootstrap(mentions_df, known_df, invalid_df)

        candidates_df = mentions_df.filter(col("kind") == "candidate").drop("kind")
        spans_df = valid_df.withColumn("confidence", lit(1.0)).unionByName(
            candidates_df.join(trusted_df, "value")
        )
        spans_df = spans_df.withColumn("base", col("valid").isNotNull())
        asc_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy("start")
        overlaps_prev = F.max(when(col("base"), col("end"))).over(asc_window) > col(
            "start"
        )
        desc_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy(desc("start"))
        overlaps_next = F.min(when(col("base"), col("start"))).over(desc_window) < col(
            "end"
        )
        spans_df = spans_df.withColumn(
            "overlaps", coalesce(overlaps_prev | overlaps_next, lit(False))
        )

        type_rank = nullif(array_position(lit(list(PII_TYPES)), col("kind")), lit(0))
        span = struct("kind", "start", "end", "value", "confidence", "base")
        ranked_span = struct(
            coalesce(type_rank, lit(len(PII_TYPES) + 1)), span.alias("span")
        )
        spans_df = spans_df.filter(col("base") | ~col("overlaps")).groupBy(
            *DOCUMENT_KEYS
        )
        return spans_df.agg(
            array_sort(collect_list(ranked_span))["span"].alias("spans")
        )

    def _bootstrap(
        self, mentions_df: DataFrame, known_df: DataFrame, invalid_df: DataFrame
    ) -> DataFrame:
        """Return `value`, `kind` and `confidence` for the seeds and all discovered identifiers."""
        edges_df = mentions_df.select(
            explode(_build_context_patterns()).alias("pattern"), "value"
        ).distinct()
        edges_df = materialize(edges_df, "pattern-edges")
        counts_df = edges_df.groupBy("pattern").agg(count("*").alias("identifiers"))
        # Prune patterns too small to be trusted even if all of their identifiers were known.
        min_support = self.min_confidence * (col("identifiers") + self.doubt)
        graph_df = edges_df.join(
            counts_df.filter(col("identifiers") >= min_support).hint("rebalance"),
            "pattern",
        )
        graph_df = materialize(graph_df, "pattern-graph")
        values_df = materialize(
            edges_df.select("value", _get_placeholder()).distinct(), "values"
        )
        release(edges_df)

        seeds_df = known_df.withColumn("confidence", lit(1.0))
        trusted_df = materialize(
            _select_most_likely_type(seeds_df), "identifiers"
        ).withColumn("newest", lit(True))
        for _ in range(self.iterations):
            patterns_df = self._trusted_patterns(graph_df, values_df, trusted_df)
            matched_df = graph_df.join(patterns_df.hint("rebalance"), "pattern")
            new_df = matched_df.join(trusted_df, "value", "left_anti").join(
                invalid_df, "value", "left_anti"
            )
            new_df = materialize(_select_most_likely_type(new_df), "new-identifiers")
            if new_df.isEmpty():
                break
            trusted_df = trusted_df.withColumn("newest", lit(False))
            trusted_df = trusted_df.union(new_df.withColumn("newest", lit(True)))
        release(graph_df, values_df)
        return trusted_df.drop("newest")

    def _trusted_patterns(
        self, graph_df: DataFrame, values_df: DataFrame, trusted_df: DataFrame
    ):
        """Return `pattern`, `kind` and `confidence` for each trusted pattern.

        A word like "the" precedes identifiers of every type at their base rates, so it is not
        evidence even when one type dominates. A pattern must therefore also match significantly
        more of the `newest` identifiers than expected from their rate outside the pattern.
        """
        newest_count = count_if("newest")
        type_counts_df = (
            values_df.join(trusted_df, "value")
            .groupBy("slot", "kind")
            .agg(newest_count.alias("all_new"))
        )
        totals_df = type_counts_df.join(
            values_df.groupBy("slot").agg(count("*").alias("all")), "slot"
        )
        patterns_df = graph_df.join(trusted_df, "value").groupBy(
            "pattern", _get_placeholder(), "kind", "identifiers"
        )
        patterns_df = patterns_df.agg(
            F.sum("confidence").alias("known"), newest_count.alias("new")
        )

        num_new, size = col("new"), col("identifiers")
        base_rate = (col("all_new") - num_new + 0.5) / (col("all") - size + 2)
        is_significant = num_new - base_rate * size >= SIGNIFICANCE_THRESHOLD * sqrt(
            size * base_rate * (1 - base_rate)
        )
        confidence = col("known") / (size + self.doubt)
        patterns_df = patterns_df.join(totals_df, ["slot", "kind"])
        patterns_df = patterns_df.filter(
            is_significant & (confidence >= self.min_confidence)
        )
        return patterns_df.select("pattern", "kind", confidence.alias("confidence"))


def _join_spans(keyed_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    spans_df = spans_df.toDF("owner", "owner_version", "spans")
    join_condition = col("id").eqNullSafe(col("owner")) & (
        col("version") == col("owner_version")
    )
    return keyed_df.join(spans_df, join_condition, "left")


def _extract_mentions(keyed_df: DataFrame) -> DataFrame:
    """Extract the matches of every identifier pattern, with their offsets and surrounding text.

    `valid` is true for a well-formed identifier, false for one that has the right format but fails
    validation, and null otherwise.
    """

    def extract_matches(kind: str) -> Column:
        values = regexp_extract_all("text", lit(IDENTIFIER_PATTERNS[kind]), 0)
        matches = evaluate_once(
            split("text", IDENTIFIER_PATTERNS[kind]),
            lambda gaps: transform(
                values,
                lambda value, i: struct(
                    lit(kind).alias("kind"),
                    i.alias("no"),
                    value.alias("value"),
                    length(gaps[i]).alias("gap"),
                    F.right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
                ),
            ),
        )
        return when(col("text").rlike(PREFILTER_PATTERNS[kind]), matches).otherwise(
            array()
        )

    prefiltered_df = keyed_df.filter(col("text").rlike(PREFILTER_PATTERNS["candidate"]))
    matches_df = prefiltered_df.select(
        *DOCUMENT_KEYS, inline(concat(*map(extract_matches, IDENTIFIER_PATTERNS)))
    )
    matches_df = matches_df.dropDuplicates([*DOCUMENT_KEYS, "kind", "no"])
    match_window = Window.partitionBy(*DOCUMENT_KEYS, "kind").orderBy("no")
    matches_df = matches_df.withColumn(
        "end", F.sum(col("gap") + length("value")).over(match_window)
    )
    matches_df = matches_df.withColumns(
        {"start": col("end") - length("value"), "valid": _is_valid_identifier()}
    )
    is_long_enough = col("value").rlike(
        r"^(?:[^0-9]*+[0-9]){5}|[A-Za-z_@%]|.[+]|^[^ ()]{6}"
    )
    is_usable = col("valid").isNotNull() | (
        (col("kind") == "candidate") & is_long_enough
    )
    return matches_df.filter(is_usable).drop("no", "gap")


def _is_valid_identifier() -> Column:
    kind = col("kind")
    digits = regexp_replace("value", "[^0-9]", "")
    return (
        when(kind == "email", True)
        .when(
            kind == "ip",
            col("value").rlike(rf"^{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}$"),
        )
        .when((kind == "card") & length(digits).between(16, 19), _passes_luhn(digits))
        .when((kind == "phone") & length(digits).between(8, 15), True)
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(
        regexp_extract_all(reverse(digits), lit("[0-9]"), 0), weight_digit
    )
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0


def _get_placeholder() -> Column:
    """Return the placeholder that stands for an identifier in a context pattern.

    Numbers and other identifiers get separate patterns, so neither is evidence for the other.
    """
    return (
        when(col("value").rlike("[A-Za-z@]"), " <word>")
        .otherwise(" <number>")
        .alias("slot")
    )


def _build_context_patterns() -> Column:
    """Build a mention's patterns from the one or two preceding words, and one word on each side."""
    words_before = regexp_extract_all(lower("before"), lit(r"\p{L}+"), 0)
    prev_word = try_element_at(words_before, lit(-1))
    second_prev_word = try_element_at(words_before, lit(-2))
    next_word = nullif(regexp_extract(lower("after"), r"\p{L}+", 0), lit(""))
    placeholder = _get_placeholder()
    return array_compact(
        array(
            concat(prev_word, placeholder),
            concat(second_prev_word, lit(" "), prev_word, placeholder),
            concat(prev_word, placeholder, lit(" "), next_word),
        )
    )


def _select_most_likely_type(scored_df: DataFrame) -> DataFrame:
    """Select each value's highest-confidence type; ties go to the last in alphabetical order."""
    best_df = scored_df.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best_df.select("value", "best.kind", "best.confidence")
