"""Language identification that combines evidence from a row's text, markup, URL and host.

Uses naive Bayes, treating the signals as conditionally independent given the language::

    P(language | row)  ~  P(text | language) P(declared | language) P(TLD | language) P(language | host)

The host prior is the language distribution of the host's *other* rows (leave-one-out), smoothed towards the domain
prior, which is in turn smoothed towards the corpus prior. Long texts outweigh all other signals, while short ones rely
on hints and priors. The input is read twice, for the votes and for the result, and only per-host sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.names import unique_column_name
from offblock.llm.addresses import extract_domain, extract_host, extract_tld
from offblock.llm.batches import (
    fibonacci_hash,
    make_sliced_udf,
    get_padded_utf8,
    byte_trigrams,
    sanitize_text,
)
from offblock.llm.counts import count_features_by_label
from offblock.operators.keyed import join_lookup
from offblock.sources.scratch import materialize

# The ISO 639 code for text that matches none of the known languages.
UNDETERMINED = "und"

# Country-code TLDs, grouped by the predominant language of their pages.
_TLDS_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Patterns for HTML language declarations, in order of precedence.
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)

# Matches comments, scripts and styles (including their content), tags, and character references.
_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[a-z/!?][^<>]*+>|&#?\w++;"

_TRIGRAM_BITS = 16
_MAX_LANGUAGES = 256
_SPACE = ord(" ")

# Maps ASCII letters to lowercase and all other ASCII bytes to a space.
_CASE_FOLD_TABLE = np.uint8(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else _SPACE
        for byte in range(256)
    ]
)

# Smoothing weight: the fraction of a language's trigrams assumed to be noise, such as names and quotations.
_FOREIGN_SHARE = 0.01

# Each byte appears in three trigrams, so divide by this to avoid triple-counting its evidence.
_OVERLAP = 3


@dataclass(frozen=True)
class PriorConfig:
    """The probabilities that a ``declared`` language and a country TLD (``suffix``) are informative, not random.

    ``smoothing`` is the pseudo-count, in rows, given to the domain prior for a host and the corpus prior for a domain.
    """

    declared: float = 0.9
    suffix: float = 0.6
    smoothing: float = 5.0


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log-likelihood ratios of hashed byte trigrams against a uniform baseline.

    The first language, ``UNDETERMINED``, is that baseline, which fits an unseen script better than any profile does.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with shape (texts, languages). A text without letters gets a row of zeros."""
        text_indices, trigrams = _letter_trigrams(texts)
        scores = [
            np.bincount(text_indices, profile[trigrams], len(texts))
            for profile in self.log_ratios
        ]
        return np.column_stack([np.zeros(len(texts)), *scores]) / _OVERLAP

    def hint_log_likelihoods(self, hints: pa.Array, reliability: float) -> np.ndarray:
        """Return log-likelihoods with shape (hints, languages). A null or unknown code gets a row of zeros."""
        language_indices = (
            pc.index_in(hints, pa.array(self.languages)).fill_null(-1).to_numpy()
        )
        odds = 1 + len(self.languages) * reliability / (1 - reliability)
        return (language_indices[:, None] == np.arange(len(self.languages))) * np.log(
            odds
        )


def fit(
    train_df: DataFrame, text_col: str = "text", language_col: str = "lang"
) -> LanguageProfiles:
    """Fit trigram profiles on the full text of each labelled row. With no such rows, every text is undetermined."""
    label = F.when(F.col(language_col) != UNDETERMINED, F.col(language_col))
    num_buckets = 1 << _TRIGRAM_BITS
    counts_by_language = count_features_by_label(
        train_df,
        text_col,
        label,
        lambda texts: _letter_trigrams(texts)[1],
        num_buckets,
        _MAX_LANGUAGES,
    )
    frequencies = {
        lang: counts / counts.sum()
        for lang, counts in counts_by_language.items()
        if counts.any()
    }
    log_ratios = [
        np.log(_FOREIGN_SHARE + (1 - _FOREIGN_SHARE) * num_buckets * freq)
        for freq in frequencies.values()
    ]
    return LanguageProfiles(
        (UNDETERMINED, *frequencies), np.array(log_ratios).reshape(-1, num_buckets)
    )


def extract_declared_language(html_col: Column | str) -> Column:
    """Return the lowercase primary language code declared in the HTML, or null if there is none."""
    matches = [
        F.regexp_extract(sanitize_text(html_col), pattern, 1)
        for pattern in _DECLARATION_PATTERNS
    ]
    return F.lower(F.coalesce(*[F.when(code != "", code) for code in matches]))


def extract_visible_text(html_col: Column | str) -> Column:
    """Strip markup and return all visible text, which is sufficient for language identification."""
    return F.regexp_replace(sanitize_text(html_col), _MARKUP_PATTERN, " ")


def identify_language(
    df: DataFrame,
    profiles: LanguageProfiles,
    text_col: Column | str = "text",
    *,
    address: Column | str | None = None,
    declared: Column | str | None = None,
    prior_config: PriorConfig = PriorConfig(),
    into: str = "identified",
) -> DataFrame:
    """Add a struct column ``into`` with the most likely ``language``, its posterior ``confidence`` and ``has_letters``.

    ``address`` is a URL or other source identifier, and ``declared`` is a language code. Null, empty or unknown
    evidence is ignored, and a row with no evidence of its own is ``UNDETERMINED`` with confidence 0. Ties are broken
    alphabetically. Duplicate rows each contribute a vote and get the same result.
    """
    host = extract_host(F.lit(None) if address is None else address)
    language_by_tld = F.create_map(
        *[
            F.lit(x)
            for lang, tlds in _TLDS_BY_LANGUAGE.items()
            for tld in tlds
            for x in (tld, lang)
        ]
    )
    evidence_cols = (
        sanitize_text(text_col),
        sanitize_text(F.lit(None) if declared is None else declared),
        F.try_element_at(language_by_tld, extract_tld(host)),
    )
    num_languages = len(profiles.languages)

    def compute_row_votes(
        texts: pa.Array, declared_hints: pa.Array, tld_hints: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's posterior under a uniform prior (zeros without evidence) and whether it has letters."""
        text_scores = profiles.log_likelihoods(texts)
        total_scores = text_scores + profiles.hint_log_likelihoods(
            declared_hints, prior_config.declared
        )
        total_scores += profiles.hint_log_likelihoods(tld_hints, prior_config.suffix)
        votes = _shares(np.exp(total_scores - total_scores.max(axis=1, keepdims=True)))
        return votes * total_scores.any(axis=1, keepdims=True), text_scores.any(axis=1)

    def language_votes(*columns: pa.Array) -> pa.Array:
        votes, _ = compute_row_votes(*columns)
        return pa.ListArray.from_arrays(
            np.arange(len(votes) + 1) * num_languages, votes.ravel()
        )

    votes_df = df.select(
        host.alias("host"),
        make_sliced_udf(language_votes, "array<double>")(*evidence_cols).alias("votes"),
    )
    corpus_votes, host_lookup_df = _aggregate_votes(votes_df, num_languages)

    def fuse_evidence(
        texts: pa.Array,
        declared_hints: pa.Array,
        tld_hints: pa.Array,
        *votes_by_level: pa.Array,
    ) -> pa.Array:
        votes, has_letters = compute_row_votes(texts, declared_hints, tld_hints)
        prior = _shares(corpus_votes[None, :] + 1)
        for level_votes in votes_by_level:
            leave_one_out_votes = np.maximum(
                level_votes.flatten().to_numpy().reshape(-1, num_languages) - votes, 0
            )
            prior = _shares(leave_one_out_votes + prior_config.smoothing * prior)
        posterior = _shares(votes * prior)
        fields = [
            pa.array(profiles.languages).take(posterior.argmax(axis=1)),
            posterior.max(axis=1),
            has_letters,
        ]
        return pa.StructArray.from_arrays(
            fields, ["language", "confidence", "has_letters"]
        )

    join_key, domain_votes_col, host_votes_col = (
        unique_column_name(name, df) for name in ("host", "of_domain", "of_host")
    )
    joined_df = join_lookup(
        df.withColumn(join_key, host),
        host_lookup_df.toDF(join_key, domain_votes_col, host_votes_col),
        [join_key],
    )
    vote_cols = [
        F.coalesce(col_name, F.array_repeat(F.lit(0.0), num_languages))
        for col_name in (domain_votes_col, host_votes_col)
    ]
    fuse_udf = make_sliced_udf(
        fuse_evidence, "language string, confidence double, has_letters boolean"
    )
    return joined_df.withColumn(into, fuse_udf(*evidence_cols, *vote_cols)).drop(
        join_key, domain_votes_col, host_votes_col
    )


def filter_by_language(
    df: DataFrame,
    profiles: LanguageProfiles,
    text_col: Column | str = "text",
    *,
    address: Column | str | None = None,
    languages: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep rows that have letters and match one of ``languages`` (default: all known) at ``min_confidence`` or more."""
    result_col = unique_column_name("identified", df)
    prediction = F.col(result_col)
    allowed_languages = list(profiles.languages[1:] if languages is None else languages)
    is_match = (
        prediction["has_letters"]
        & prediction["language"].isin(allowed_languages)
        & (prediction["confidence"] >= min_confidence)
    )
    return (
        identify_language(df, profiles, text_col, address=address, into=result_col)
        .filter(is_match)
        .drop(result_col)
    )


def _aggregate_votes(
    votes_df: DataFrame, num_languages: int
) -> tuple[np.ndarray, DataFrame]:
    """Return the corpus vote totals and a lookup table of domain and host vote totals, keyed by host."""
    vote_totals = F.array(
        *[F.zeroifnull(F.sum(F.col("votes")[idx])) for idx in range(num_languages)]
    )
    host_votes_df = materialize(
        votes_df.groupBy("host").agg(vote_totals.alias("votes")), "host-votes"
    )
    known_hosts_df = host_votes_df.filter("host IS NOT NULL").withColumn(
        "domain", extract_domain(F.col("host"))
    )
    domain_votes_df = known_hosts_df.groupBy("domain").agg(
        vote_totals.alias("of_domain")
    )
    host_lookup_df = join_lookup(known_hosts_df, domain_votes_df, ["domain"]).select(
        "host", "of_domain", "votes"
    )
    return np.array(host_votes_df.agg(vote_totals).first()[0]), host_lookup_df


def _shares(weights: np.ndarray) -> np.ndarray:
    """Normalize each row to sum to 1, leaving all-zero rows unchanged."""
    return weights / np.maximum(
        weights.sum(axis=1, keepdims=True), np.finfo(float).tiny
    )


def _letter_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each trigram whose middle byte is a letter."""
    data, text_indices = get_padded_utf8(texts, b"  ")
    case_folded = _CASE_FOLD_TABLE[data]
    trigram_offsets = np.flatnonzero(case_folded[1:-1] != _SPACE)
    return text_indices[trigram_offsets], fibonacci_hash(
        byte_trigrams(case_folded)[trigram_offsets], _TRIGRAM_BITS
    ).astype(np.int64)
