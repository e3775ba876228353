"""Incrementally scan all file versions for credentials, deduplicating by content.

A *blob* is a text identified by its SHA-256 hash. The ledger records the rule versions each blob was scanned with and
their findings. A run scans only the (blob, rule version) pairs missing from the ledger, then joins the findings back to
every row with that content. Only built-in DataFrame operations are used.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import null_to_empty
from tillroll.llm.expressions import let, prefix_scan, extract_substrings
from tillroll.llm.steps import (
    is_broadcastable,
    materialize_lookup,
    step_settings,
    materialize,
)
from tillroll.runtime import ensure_min_partitions
from tillroll.sources.tables import read_partitioned

_LEDGER_SCHEMA = "blob binary, scanned array<string>, found array<struct<start: int, rule: string, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret using the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is dropped if its capture ``group`` has fewer than
    ``min_length`` characters. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule. Any edit changes it, which invalidates the rule's cached results in the ledger."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def matches(self, text: Column) -> Column:
        """Return the ``start``, ``rule`` version and ``end`` of each match.

        Offsets are cumulative sums of the match and gap lengths.
        """
        pattern = F.lit(self.pattern)

        def compute_spans(lengths: Column) -> Column:
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(lengths))
            ends = prefix_scan(
                F.zip_with(gaps, lengths, lambda gap, length: F.length(gap) + length),
                operator.add,
            )
            captures = F.regexp_extract_all(text, pattern, self.group)
            candidates = F.arrays_zip(
                lengths.alias("size"), ends.alias("end"), captures.alias("tested")
            )
            valid_matches = F.filter(
                candidates, lambda match: F.length(match["tested"]) >= self.min_length
            )
            return F.when(
                F.size(lengths) > 0, F.transform(valid_matches, to_span)
            ).otherwise(F.array())

        def to_span(match: Column) -> Column:
            start = match["end"] - match["size"]
            return F.struct(
                start.alias("start"),
                F.lit(self.version).alias("rule"),
                match["end"].alias("end"),
            )

        return let(
            F.transform(
                F.regexp_extract_all(text, pattern, 0), lambda match: F.length(match)
            ),
            compute_spans,
        )


# Assignments to credential-like names, access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=12),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Credentials with well-known formats: PEM keys, JSON web tokens, prefixed tokens and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\s\S]{0,16384}?-----END [A-Z ]{0,32}-----)?",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule(
        "service_token",
        r"[gx](?<!\w.)(?:(?<=g)h[pousr]_[A-Za-z0-9]{36,}|(?<=x)ox[abprs]-[A-Za-z0-9-]{10,})",
    ),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


class BlobLedger:
    """An append-only table of per-blob scan results, stored at ``path``.

    Each row holds both the scanned rule versions and their findings, so a failed run leaves no partial records.
    If two runs record the same blob, its findings are deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    ) -> None:
        self._spark = spark
        self._path = path
        self._rules = rules
        self._versions = F.lit([rule.version for rule in rules])

    def read(self) -> DataFrame:
        return read_partitioned(self._spark, self._path, _LEDGER_SCHEMA)

    def update(self, file_versions: DataFrame) -> int:
        """Scan the ``text`` column incrementally and return the number of new (blob, rule) pairs scanned."""
        texts = ensure_min_partitions(file_versions.select("text")).select(
            _content_hash(F.col("text")), null_to_empty("text").alias("text")
        )
        scan_history = (
            self.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("scanned")).alias("seen"))
        )
        pending_rules = F.array_except(
            self._versions, F.coalesce("seen", F.array())
        ).alias("scanned")
        blobs = materialize(
            texts.groupBy("blob")
            .count()
            .join(scan_history, "blob", "left")
            .select("blob", "count", pending_rules)
        )
        (num_pairs,) = blobs.select(F.sum(F.size("scanned"))).first()
        if not num_pairs:
            return 0

        def match_if_pending(rule: SecretRule) -> Column:
            return F.when(
                F.array_contains("scanned", rule.version), rule.matches(F.col("text"))
            ).otherwise(F.array())

        findings = F.concat(*map(match_if_pending, self._rules)).alias("found")
        with step_settings(self._spark):
            self._to_scan(texts, blobs).select("blob", "scanned", findings).write.mode(
                "append"
            ).parquet(self._path)
        return num_pairs

    def scan(self, file_versions: DataFrame, output_col: str = "secrets") -> DataFrame:
        """Update the ledger and add the findings for each row's ``text`` as ``output_col``.

        Findings are an array of ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start and then by
        rule order. The array is empty for null or empty text. An existing ``output_col`` is replaced, and all other
        columns, such as path and commit, pass through unchanged. Duplicate rows each get their findings.
        """
        return self._with_column(file_versions, output_col, F.col("secrets"))

    def redact(self, file_versions: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
        """Like ``scan``, but replace each range of ``text`` covered by findings with ``marker``."""
        text = F.col("row.text")
        secrets = F.col("secrets")
        redacted = F.when(
            F.size(secrets) > 0, _redact_spans(text, secrets, marker)
        ).otherwise(text)
        return self._with_column(file_versions, "text", redacted)

    def _to_scan(self, texts: DataFrame, blobs: DataFrame) -> DataFrame:
        """Return one ``text`` per ``blob`` with pending rule versions, listing those versions in ``scanned``.

        On an initial scan, most blobs are new and unique. They are scanned without a shuffle if the remaining keys can
        be broadcast. On an incremental scan, most blobs are already recorded. They are filtered out before the shuffle
        if the pending keys can be broadcast.
        """

        def deduplicate(df: DataFrame, target_blobs: DataFrame) -> DataFrame:
            # Each task deduplicates its own blobs map-side, before the shuffle.
            return df.dropDuplicates(["blob"]).join(
                target_blobs.drop("count").hint("merge"), "blob"
            )

        def filter_texts(keys: DataFrame, how: str) -> DataFrame:
            return texts.join(F.broadcast(keys.select("blob")), "blob", how)

        is_pending = F.size("scanned") > 0
        duplicate_or_seen = blobs.filter(
            (F.col("count") > 1) | (F.size("scanned") < len(self._rules))
        )
        if is_broadcastable(duplicate_or_seen.select("blob")):
            pending = duplicate_or_seen.filter(is_pending)
            new_unique_texts = filter_texts(duplicate_or_seen, "left_anti")
            deduplicated = deduplicate(filter_texts(pending, "left_semi"), pending)
            return deduplicated.unionByName(
                new_unique_texts.withColumn("scanned", self._versions)
            )
        pending = blobs.filter(is_pending)
        return deduplicate(
            (
                filter_texts(pending, "left_semi")
                if is_broadcastable(pending.select("blob"))
                else texts
            ),
            pending,
        )

    def _with_column(
        self, file_versions: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Update the ledger and set column ``name`` to ``value``, which may reference ``row`` and ``secrets``."""
        self.update(file_versions)
        kinds = F.lit([rule.kind for rule in self._rules])

        def with_rule_index(span: Column) -> Column:
            return span.withField(
                "rule", F.array_position(self._versions, span["rule"]).cast("int")
            )

        def to_finding(span: Column) -> Column:
            kind = kinds[span["rule"] - 1]
            return F.struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        def drop_stale_and_duplicates(spans: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["rule"] > 0)
                & ~span.eqNullSafe(F.get(spans, i - 1)),
            )

        sorted_spans = F.sort_array(
            F.transform(F.flatten(F.collect_list("found")), with_rule_index)
        )
        by_blob = (
            self.read()
            .filter("size(found) > 0")
            .groupBy("blob")
            .agg(sorted_spans.alias("spans"))
        )
        findings = by_blob.select(
            "blob",
            F.transform(
                let(F.col("spans"), drop_stale_and_duplicates), to_finding
            ).alias("secrets"),
        )
        rows = file_versions.select(
            _content_hash(F.col("text")), F.struct("*").alias("row")
        )
        joined = rows.join(materialize_lookup(findings), "blob", "left").withColumn(
            "secrets", F.coalesce("secrets", F.array())
        )
        return joined.select(F.col("row").withField(name, value).alias("row")).select(
            "row.*"
        )


def _content_hash(text: Column) -> Column:
    return F.unhex(F.sha2(null_to_empty(text), 256)).alias("blob")


def _redact_spans(text: Column, secrets: Column, marker: str) -> Column:
    """Replace secret spans with ``marker``, merging spans that overlap.

    The retained gaps extend from the running maximum end offset to the next span's start.
    """
    starts = F.concat(F.lit([0]), prefix_scan(secrets["end"], F.greatest))
    ends = F.concat(secrets["start"], F.array(F.length(text)))
    gaps = F.filter(
        F.arrays_zip(starts.alias("left"), ends.alias("right")),
        lambda gap: gap["left"] <= gap["right"],
    )
    return let(
        gaps,
        lambda ranges: F.array_join(
            extract_substrings(text, ranges["left"], ranges["right"]), marker
        ),
    )
