"""Detect licence notices in documents using only built-in Spark functions.

A logistic regression gives every paragraph a calibrated probability for each licence family and for `unknown`.
A prediction is confirmed only if the paragraph contains most of one of the family's templates, which distinguishes
a licence grant from a mention. The model is embedded in the query plan, so the scan is a single pass over the
texts with no shuffle. The findings are candidates for review, not legal advice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_sort,
    coalesce,
    concat,
    element_at,
    exp,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wardflow.functions.basics import evaluate_once
from wardflow.llm.frames import (
    nested_literal,
    bind_once,
    sample_by_hash,
    sanitized_text,
)
from wardflow.llm.license_model import UNKNOWN, LicenseModel, fit_license_model
from wardflow.llm.license_notices import standard_notices

MAX_BACKGROUND_PARAGRAPHS = 1500
_MAX_BACKGROUND_CHARS = 10_000

# A line break ends a paragraph unless the next line starts with a lowercase letter, ignoring comment markers.
_PARAGRAPH_BREAK_PATTERN = r"(?>\r\n|\r|\n)(?![ \t#*/;>]*+\p{Ll})"
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def train_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] | None = None,
    max_paragraphs: int = MAX_BACKGROUND_PARAGRAPHS,
) -> LicenseModel:
    """Train a classifier on `notices` (the standard notices by default), with background text from `docs`.

    The background is a deterministic random sample of at most `max_paragraphs` paragraphs, and may be empty.
    """
    sampled_docs = sample_by_hash(docs, max_paragraphs, "doc_id", "text")
    paragraphs = sampled_docs.select(
        "doc_id", posexplode(_split_paragraphs()).alias("place", "paragraph")
    )
    candidates = paragraphs.filter(length("paragraph") <= _MAX_BACKGROUND_CHARS)
    sample = candidates.orderBy(xxhash64("doc_id", "place"), "paragraph").limit(
        max_paragraphs
    )
    return fit_license_model(
        notices or standard_notices(), [row.paragraph for row in sample.collect()]
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return `doc_id`, the most likely confirmed `license`, all confirmed `licenses` and the `findings` per row.

    A finding is a `paragraph` (zero-based index) whose predicted `family` reaches `min_probability`. Its
    `similarity` is the fraction of the closest template's bigrams found in the paragraph, taking the lower of the
    boilerplate and licence-specific parts. It is `confirmed` if that is at least `min_similarity`. A document with
    no confirmed finding, such as a null or empty one, is `unknown`. Ties go to the earlier paragraph and family,
    and duplicate rows get the same result.
    """

    def scan_paragraph(paragraph: Column, index: Column) -> Column:
        def build_finding(ngrams: Column, prediction: Column) -> Column:
            finding = bind_once(
                _template_similarity(ngrams, prediction["family"], model),
                lambda similarity: struct(
                    index.alias("paragraph"),
                    prediction["family"].alias("family"),
                    prediction["probability"].alias("probability"),
                    similarity.alias("similarity"),
                    (similarity >= min_similarity).alias("confirmed"),
                ),
            )
            return when(
                (prediction["family"] != UNKNOWN)
                & (prediction["probability"] >= min_probability),
                finding,
            )

        return bind_once(
            _extract_ngrams(paragraph),
            lambda ngrams: bind_once(
                _classify(ngrams, model),
                lambda prediction: build_finding(ngrams, prediction),
            ),
        )

    findings = F.filter(
        transform(_split_paragraphs(), scan_paragraph),
        lambda finding: finding.isNotNull(),
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    ranked = transform(
        confirmed,
        lambda finding: struct(-finding["probability"], finding.alias("found")),
    )
    return docs.select("doc_id", evaluate_once(findings).alias("findings")).select(
        "doc_id",
        coalesce(array_min(ranked)["found"]["family"], lit(UNKNOWN)).alias("license"),
        array_sort(array_distinct(confirmed["family"])).alias("licenses"),
        "findings",
    )


def _split_paragraphs() -> Column:
    return split(sanitized_text(), _PARAGRAPH_BREAK_PATTERN)


def _extract_ngrams(paragraph: Column) -> Column:
    """Extract unigrams and bigrams, tokenising as in `license_model.extract_unigrams_and_bigrams`."""

    def append_bigrams(words: Column) -> Column:
        return concat(
            words,
            transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1))),
        )

    normalized = replace(lower(paragraph), lit("licenc"), lit("licens"))
    return bind_once(
        regexp_extract_all(normalized, lit(_WORD_PATTERN), 0), append_bigrams
    )


def _classify(ngrams: Column, model: LicenseModel) -> Column:
    """Return a struct of the most likely class (`family`) and its `probability`."""
    weights = nested_literal(model.weights, "map<string, array<double>>")
    known_ngrams = array_distinct(
        F.filter(ngrams, lambda ngram: ngram.isin(list(model.weights)))
    )

    def add_weights(logits: Column, ngram: Column) -> Column:
        return zip_with(logits, weights[ngram], lambda logit, weight: logit + weight)

    def build_prediction(logits: Column, max_logit: Column) -> Column:
        family = element_at(
            nested_literal(model.classes, "array<string>"),
            array_position(logits, max_logit).cast("int"),
        )
        sum_exp = aggregate(
            logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
        )
        return struct(family.alias("family"), (1 / sum_exp).alias("probability"))

    intercepts = nested_literal(model.intercepts, "array<double>")
    class_logits = aggregate(known_ngrams, intercepts, add_weights)
    return bind_once(
        class_logits,
        lambda logits: bind_once(
            array_max(logits), lambda max_logit: build_prediction(logits, max_logit)
        ),
    )


def _template_similarity(ngrams: Column, family: Column, model: LicenseModel) -> Column:
    def compute_containment(part: Column) -> Column:
        return size(array_intersect(ngrams, part)) / size(part)

    templates = nested_literal(
        model.templates, "map<string, array<array<array<string>>>>"
    )[family]
    return zeroifnull(
        array_max(
            transform(
                templates,
                lambda parts: array_min(transform(parts, compute_containment)),
            )
        )
    )
