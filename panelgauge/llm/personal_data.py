"""Information-theoretic sanitisation (Sánchez and Batet, 2016) using only built-in Spark functions.

The protected entities are addresses and numbers detected by fixed patterns. Masking an entity is
not enough if a co-occurring name or rare word can re-identify it. An entity `c` has information
content `-log p(c)`, of which a term `t` discloses the pointwise mutual information (PMI)
`log(p(c, t) / (p(c) p(t)))`. Probabilities are fractions of the corpus's distinct texts. A term that
discloses too much of any entity is replaced in every text by its most specific safe generalisation,
or removed if it has none.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelgauge.llm.columns import (
    with_struct_fields,
    between,
    bind,
    evaluate_once,
    running,
    unique_column_name,
    normalised_text,
)
from panelgauge.llm.joins import KeyFilter, attach, join_sparse
from panelgauge.llm.spans import (
    SpanPattern,
    find_spans,
    split_around_spans,
    placeholder,
    replace_spans,
    make_span,
)
from panelgauge.runtime import materialize, store

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
GAP_AND_TERM_PATTERN = r"\G[^\p{L}\p{M}\p{N}]*+" + TERM_PATTERN
STEM_LENGTHS = (7, 5, 3)
DIGITS = tuple("0123456789")
GENERALISED, REMOVED = "generalised", "removed"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    def is_octet(part: Column) -> Column:
        return F.coalesce(part.try_cast("int") <= 255, F.lit(False))

    return F.forall(F.split(match, r"\."), is_octet)


def _is_card_number(match: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""), apply_luhn_weight
    )
    luhn_sum = F.aggregate(
        weighted_digits, F.lit(0), lambda total, value: total + value
    )
    return F.length(_extract_digits(match)).between(14, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


# Lookbehinds and possessive quantifiers ensure linear time and constant stack depth on any input.
PII_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues=("@",),
    ),
    SpanPattern(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address, DIGITS
    ),
    SpanPattern("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, DIGITS),
    SpanPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, ("+",)),
)


def stems(term: Column) -> Column:
    """Generalise a term by prefix, without a taxonomy: `smithson` gives `smith*` and `smi*`."""
    prefixes = (
        F.concat(F.substring(term, 1, length), F.lit("*")) for length in STEM_LENGTHS
    )
    return F.array(
        *[F.when(F.length(term) > n + 1, s) for n, s in zip(STEM_LENGTHS, prefixes)]
    )


@dataclass(frozen=True)
class RedactionPolicy:
    """The entity patterns to protect and the maximum disclosure allowed per term.

    Every entity is scored, however rare. A term may co-occur with an entity by chance, so
    co-occurrence counts below `smooth_below` are smoothed: a fraction `discount` (less than 1) of
    one shared text is assumed to contain the entity only at the corpus base rate. Each text that
    contains the term without the entity adds another `discount`, capped at one whole text. This
    keeps a word that co-occurs with an address once, and otherwise appears without it, from being
    treated as an identifier, regardless of corpus size.

    A term and an entity co-occur if they appear in the same text, at any distance.
    `generalise` maps a lower-case term to an array of increasingly general terms, such as its path
    in a taxonomy. Each generalisation is counted wherever any of its descendants occurs.
    """

    patterns: tuple[SpanPattern, ...] = PII_PATTERNS
    max_disclosure: float = 0.8
    smooth_below: int = 3
    discount: float = 0.5
    generalise: Callable[[Column], Column] = stems


def find_disclosing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Find terms that disclose more than `max_disclosure` of an entity, using corpus-wide counts.

    Returns each `term` with its maximum `disclosure` (0 to 1) and its `replacement`, which is null
    if the term must be removed. Duplicate texts count once and null texts are ignored. An entity
    present in every text carries no information. The result does not include the entities. Empty
    input yields an empty result.
    """
    texts, n_texts = _deduplicate_texts(docs)
    scanned = texts.select(
        "text", evaluate_once(find_spans(F.col("text"), policy.patterns)).alias("spans")
    )
    pii_texts = store(
        _extract_entities_and_terms(scanned.filter(F.size("spans") > 0), policy),
        "holders",
    )
    pairs = store(_count_co_occurrences(pii_texts), "co-occurrences")
    all_terms = _extract_entities_and_terms(scanned, policy).select(
        F.explode_outer("terms").alias("term")
    )
    term_counts = KeyFilter(pairs, "term").maybe(all_terms).groupBy("term").count()

    entity_bits = F.log2(n_texts / F.col("entity_texts"))
    capped_discount = F.least(
        policy.discount * (1 + F.col("count") - F.col("together")), F.lit(1.0)
    )
    discount = F.when(
        F.col("together") < policy.smooth_below, capped_discount
    ).otherwise(0)
    smoothed_count = F.col("together") - discount * (
        1 - F.col("entity_texts") / n_texts
    )
    disclosed_bits = entity_bits + F.log2(smoothed_count / F.col("count"))
    unsafe_terms = materialize(
        pairs.join(term_counts, "term")
        .groupBy("term")
        .agg(F.max(F.try_divide(disclosed_bits, entity_bits)).alias("disclosure"))
        .filter(F.col("disclosure") > policy.max_disclosure)
    )
    levels = F.posexplode(F.array_compact(policy.generalise(F.col("term"))))
    replacements = (
        unsafe_terms.select("term", levels.alias("level", "broader"))
        .join(
            unsafe_terms.select(F.col("term").alias("broader")), "broader", "left_anti"
        )
        .groupBy("term")
        .agg(F.min_by("broader", "level").alias("replacement"))
    )
    return materialize(unsafe_terms.join(replacements, "term", "left"))


def sanitise(
    docs: DataFrame, terms: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add the `spans` of entities and disclosing terms, and the `sanitised` text.

    `terms` is the output of `find_disclosing_terms`. Entities and removed terms are replaced by
    their kind in brackets, such as `[EMAIL]`. The span of a generalised term has the replacement as
    its value. Entities of different kinds may overlap, but terms never overlap entities.

    Null text is treated as empty and has no spans. Texts are scanned in full, and identical texts
    produce identical results. Empty input yields an empty result. Only texts that contain a
    disclosing term are shuffled.
    """
    join_key = F.struct(F.xxhash64("text"), F.crc32("text"))
    hits_col = unique_column_name(docs, "_terms")
    annotated = attach(
        docs,
        join_key,
        store(_find_term_hits(docs, join_key, terms, policy), "term-hits"),
        hits_col,
    )

    def get_replacement(span: Column) -> Column:
        return F.when(span.kind == GENERALISED, span.value).otherwise(placeholder(span))

    def build_result(spans: Column) -> Column:
        sanitised = replace_spans(normalised_text(), spans, get_replacement)
        return F.struct(spans.alias("spans"), sanitised.alias("sanitised"))

    # Use intermediate columns because Spark's analyser fails on deeply nested lambdas.
    entities_col, masked_col, spans_col = (
        unique_column_name(annotated, name) for name in ("_found", "_rest", "_spans")
    )
    term_spans = _term_spans(F.col(masked_col), F.col(hits_col), len(policy.patterns))
    temp_columns = {
        entities_col: find_spans(normalised_text(), policy.patterns),
        masked_col: F.when(
            F.isnotnull(hits_col),
            _mask_entities(normalised_text(), F.col(entities_col)),
        ),
        spans_col: F.sort_array(
            F.concat(
                entities_col,
                F.when(F.isnull(hits_col), F.array()).otherwise(term_spans),
            )
        ),
    }
    for name, expr in temp_columns.items():
        annotated = annotated.withColumn(name, evaluate_once(expr))
    return with_struct_fields(annotated, build_result(F.col(spans_col))).drop(
        hits_col, *temp_columns
    )


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def _mask_entities(text: Column, entities: Column) -> Column:
    """Replace entities with spaces, preserving the offsets of the remaining text."""

    def build_masked_text(max_ends: Column) -> Column:
        def append_mask(gap: Column, index: Column) -> Column:
            start = F.greatest(F.get(entities, index).start, F.get(max_ends, index - 1))
            return F.concat_ws(
                "", gap, F.repeat(F.lit(" "), F.get(max_ends, index) - start)
            )

        return F.array_join(
            F.transform(split_around_spans(text, entities), append_mask), ""
        )

    masked_text = bind(running(entities.end, F.greatest), build_masked_text)
    return F.when(F.size(entities) > 0, masked_text).otherwise(text)


def _with_generalisations(terms: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct terms and their generalisations."""

    def add_generalisations(distinct_terms: Column) -> Column:
        generalisations = F.transform(
            distinct_terms, lambda term: policy.generalise(term)
        )
        return F.array_compact(
            F.array_union(distinct_terms, F.flatten(F.array_compact(generalisations)))
        )

    return bind(F.array_distinct(terms), add_generalisations)


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. Only potential duplicates are shuffled."""
    texts = docs.select("text").dropna()
    text_hash = F.xxhash64("text")
    hash_counts = materialize(texts.groupBy(text_hash.alias("code")).count())
    duplicate_filter = KeyFilter(hash_counts.filter(F.col("count") > 1), "code")
    distinct_texts = duplicate_filter.surely_not(texts, text_hash).union(
        duplicate_filter.maybe(texts, text_hash).distinct()
    )
    return distinct_texts.select(normalised_text().alias("text")), hash_counts.count()


def _extract_entities_and_terms(
    scanned: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each text's hash (`code`), distinct `entities` and distinct non-entity `terms`."""

    def hash_entity(mention: Column) -> Column:
        return F.xxhash64(mention.kind, F.translate(F.lower(mention.value), " ()-", ""))

    non_entity_text = F.array_join(
        split_around_spans(F.col("text"), F.col("spans")), " "
    )
    return scanned.select(
        F.xxhash64("text").alias("code"),
        F.array_distinct(F.transform("spans", hash_entity)).alias("entities"),
        _with_generalisations(_terms(F.lower(non_entity_text)), policy).alias("terms"),
    )


def _count_co_occurrences(pii_texts: DataFrame) -> DataFrame:
    """Return the maximum co-occurrence count (`together`) per term and `entity_texts` frequency.

    Avoids the cross product of entities and terms in large texts such as directory pages. Single
    co-occurrences are derived from the distinct frequencies of a text's entities. A term that
    co-occurs more often must also do so outside the entity's largest text, so that text is only
    used for lookups.
    """
    entity = F.explode("entities").alias("entity")
    size = F.size("terms").alias("size")
    mentions = pii_texts.select("code", size, entity)
    terms = pii_texts.select("code", "terms")
    # Entities that occur in exactly the same texts have the same counts, so keep one per group.
    entities = materialize(
        mentions.groupBy("entity")
        .agg(
            F.count("*").alias("entity_texts"),
            F.bit_xor("code").alias("which_texts"),
            F.max(F.struct("size", "code")).code.alias("largest"),
        )
        .groupBy("entity_texts", "which_texts", "largest")
        .agg(F.min("entity").alias("entity"))
    )
    mention_stats = materialize(mentions.join(entities, "entity"))
    term = F.explode("terms").alias("term")
    baseline_pairs = (
        mention_stats.select("code", "entity_texts").distinct().join(terms, "code")
    )
    repeat_mentions = mention_stats.filter(F.col("code") != F.col("largest"))
    largest_texts = terms.toDF("largest", "terms").join(
        repeat_mentions, "largest", "left_semi"
    )
    repeat_pairs = (
        repeat_mentions.join(terms, "code")
        .select("entity", "entity_texts", "largest", term)
        .groupBy("entity", "entity_texts", "largest", "term")
        .count()
        .join(
            largest_texts.select("largest", term, F.lit(1).alias("there")),
            ["largest", "term"],
            "left",
        )
        .selectExpr("term", "entity_texts", "count + coalesce(there, 0) AS together")
    )
    pairs = repeat_pairs.union(baseline_pairs.select(term, "entity_texts", F.lit(1)))
    return pairs.groupBy("term", "entity_texts").agg(
        F.max("together").alias("together")
    )


def _find_term_hits(
    docs: DataFrame, join_key: Column, terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Collect each matching text's disclosing terms outside entities, sorted by position (`place`)."""
    entities = evaluate_once(find_spans(normalised_text(), policy.patterns)).alias(
        "entities"
    )
    masked_text = evaluate_once(
        _mask_entities(normalised_text(), F.col("entities"))
    ).alias("outside")
    words = (
        docs.select(join_key.alias("key"), "text", entities)
        .select("key", masked_text)
        .select("key", F.posexplode(_terms(F.col("outside"))).alias("place", "word"))
        .withColumn("term", F.lower("word"))
    )
    hits = F.sort_array(F.collect_set(F.struct("place", "word", "replacement"))).alias(
        "hits"
    )
    return join_sparse(words, terms, "term").groupBy("key").agg(hits)


def _term_spans(masked_text: Column, hits: Column, rank: int) -> Column:
    """Convert hits from `_find_term_hits` to spans by accumulating the offsets between them."""

    def compute_offset_deltas(segments: Column) -> Column:
        def compute_delta(hit: Column, index: Column) -> Column:
            first_segment = F.coalesce(F.get(hits, index - 1).place + 1, F.lit(0))
            return F.length(
                F.array_join(between(segments, first_segment, hit.place + 1), "")
            )

        return F.transform(hits, compute_delta)

    def hit_to_span(hit: Column, end: Column) -> Column:
        kind = F.when(hit.replacement.isNull(), REMOVED).otherwise(GENERALISED)
        value = F.coalesce(hit.replacement, hit.word)
        return make_span(end - F.length(hit.word), end, kind, rank, value)

    segments = F.regexp_extract_all(masked_text, F.lit(GAP_AND_TERM_PATTERN), 0)
    return F.zip_with(hits, running(bind(segments, compute_offset_deltas)), hit_to_span)
