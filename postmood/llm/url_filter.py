"""Allow or block URLs by rule, falling back to a classifier when no rule matches.

Host names are segmented into words by ``host_words``. Multinomial naive Bayes then scores those
words together with the words of the path.
"""

import re
import zlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.documents import lower_ascii, sanitize_text
from postmood.llm.host_words import Segmenter

ALLOW, BLOCK = "allow", "block"
FEATURES = 1 << 18

# Keywords of gambling, adult, pharma and advertising hosts, for weak labelling of unlabelled data.
SUSPECT_WORDS = (
    "ads adult bets betting casino escort gambling jackpot lottery pills poker porn spam viagra xxx"
).split()

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LETTERS = re.compile(r"[^\W\d_]+")
_HOST_CACHE_SIZE = 100_000


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, with ``path`` as a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlClassifier:
    """Naive Bayes model: prior log odds of ``block`` and a log-likelihood ratio per token hash."""

    prior: float
    evidence: np.ndarray


def tokenize_urls(pages: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``host_words`` and ``path_words`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    A URL that is null or has no ``://`` gets an empty host and path. Rows are processed
    independently, so duplicates and null ids pass through.
    """

    def add_word_columns(batches):
        @lru_cache(_HOST_CACHE_SIZE)
        def segment_host(host: str) -> list[str]:
            return [
                word
                for part in _LETTERS.findall(host)
                for word in segmenter.split(part)
            ]

        for batch in batches:
            host_words = [segment_host(host) for host in batch["host"].to_pylist()]
            path_words = [
                _LETTERS.findall(path.lower()) for path in batch["path"].to_pylist()
            ]
            for name, words in (("host_words", host_words), ("path_words", path_words)):
                batch = batch.append_column(
                    name, pa.array(words, pa.list_(pa.string()))
                )
            yield batch

    return pages.select(
        F.col("page_id").cast("long"),
        lower_ascii(F.regexp_extract(sanitize_text("url"), _URL_PATTERN, 1)).alias(
            "host"
        ),
        F.regexp_extract(sanitize_text("url"), _URL_PATTERN, 2).alias("path"),
    ).mapInArrow(
        add_word_columns,
        """page_id long, host string, path string, host_words array<string>,
        path_words array<string>""",
    )


def has_suspect_host(keywords: Sequence[str] = SUSPECT_WORDS) -> Column:
    """Return a weak label for ``fit_url_classifier``: whether any host word is in ``keywords``."""
    return F.arrays_overlap("host_words", F.lit(list(keywords)))


def fit_url_classifier(
    urls: DataFrame, is_blocked: Column, smoothing: float = 0.1
) -> UrlClassifier:
    """Fit naive Bayes on the ``tokenize_urls`` rows whose ``is_blocked`` label is not null.

    Unseen tokens get zero weight. If either class has no rows, the model allows every URL.
    """
    features = F.transform(
        _tokens(), lambda token: F.crc32(token.cast("binary")) % FEATURES
    )
    # Append a sentinel feature to count the rows in each class.
    labels, feature_ids, counts = (
        urls.filter(is_blocked.isNotNull())
        .select(is_blocked.cast("int").alias("label"), features.alias("features"))
        .select(
            "label", F.explode(F.array_append("features", FEATURES)).alias("feature")
        )
        .groupBy("label", "feature")
        .count()
        .toArrow()
        .columns
    )
    count_matrix = np.zeros((2, FEATURES + 1))
    count_matrix[labels.to_numpy(), feature_ids.to_numpy()] = counts.to_numpy()
    (num_allowed, num_blocked), weights = count_matrix[:, FEATURES], np.zeros(FEATURES)
    if not num_allowed or not num_blocked:
        return UrlClassifier(-log(num_allowed + 2), weights)
    seen_features = np.flatnonzero(count_matrix[:, :FEATURES].any(0))
    smoothed = count_matrix[:, seen_features] + smoothing
    allowed_log_probs, blocked_log_probs = np.log(
        smoothed / smoothed.sum(1, keepdims=True)
    )
    weights[seen_features] = blocked_log_probs - allowed_log_probs
    return UrlClassifier(log(num_blocked / num_allowed), weights)


def classify_urls(
    urls: DataFrame, rules: Iterable[Rule], classifier: UrlClassifier
) -> DataFrame:
    """Add ``rule``, ``block_probability`` and ``verdict`` to the output of ``tokenize_urls``.

    The longest matching rule sets the verdict, and ``rule`` holds its host and path. Block rules
    win ties. If no rule matches, the URL is blocked when its probability exceeds 0.5.
    """
    match_rule = _build_rule_matcher(rules)

    def classify_batches(batches):
        for batch in batches:
            matches = list(
                map(match_rule, batch["host"].to_pylist(), batch["path"].to_pylist())
            )
            log_odds = classifier.prior + np.array(
                [
                    sum(
                        classifier.evidence[zlib.crc32(t.encode()) % FEATURES]
                        for t in tokens
                    )
                    for tokens in batch["tokens"].to_pylist()
                ]
            )
            verdicts = [
                rule.verdict if rule else BLOCK if score > 0 else ALLOW
                for rule, score in zip(matches, log_odds)
            ]
            yield (
                batch.drop_columns("tokens")
                .append_column(
                    "rule", pa.array([r and r.host + r.path for r in matches], "string")
                )
                .append_column(
                    "block_probability", pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))
                )
                .append_column("verdict", pa.array(verdicts, "string"))
            )

    rows = urls.select("page_id", "host", "path", "host_words", "path_words")
    schema = (
        f"{rows.schema.toDDL()}, rule string, block_probability double, verdict string"
    )
    return rows.withColumn("tokens", _tokens()).mapInArrow(classify_batches, schema)


def _tokens() -> Column:
    return F.concat(
        "host_words", F.transform("path_words", lambda w: F.concat(F.lit("/"), w))
    )


def _build_rule_matcher(rules: Iterable[Rule]) -> Callable[[str, str], Rule | None]:
    """Build a matcher that looks rules up by host suffix to avoid scanning them all per URL."""
    rules_by_host = {}
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must allow or block: {rule}.")
        rules_by_host.setdefault(rule.host, []).append(rule)
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)

    def match_rule(host: str, path: str) -> Rule | None:
        labels = host.rsplit(".", max_labels)
        suffixes = (".".join(labels[start:]) for start in range(len(labels)))
        matches = (
            r
            for s in suffixes
            for r in rules_by_host.get(s, ())
            if path.startswith(r.path)
        )
        return max(
            matches,
            key=lambda r: (len(r.host + r.path), r.verdict == BLOCK),
            default=None,
        )

    return match_rule
