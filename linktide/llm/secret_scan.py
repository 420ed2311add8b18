"""Detect and redact credentials, scanning each distinct text only once per rule version.

Texts are content-addressed by SHA-256. A scan cache records the rule versions applied to each blob and
the offsets of their findings, but never the secrets themselves. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linktide import filesystem
from linktide.llm.documents import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    sanitize_text,
)
from linktide.plans.skew import salted_join
from linktide.plans.staging import new_folder_path, stage

REDACTED = "[REDACTED]"

_FINDING_TYPE = "struct<rule: bigint, kind: string, start: bigint, end: bigint, secret_from: bigint, secret_to: bigint>"
_CACHE_SCHEMA = f"blob binary, rules array<bigint>, findings array<{_FINDING_TYPE}>"
_BLOB_BYTES = 128
_FINDING_BYTES = 96


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose leftmost, non-overlapping matches are reported as findings.

    ``secret_group`` captures the secret and must end where the match does. Secrets shorter than ``min_length``
    are ignored. ``hint`` is a literal that every match contains, so texts without it are skipped.
    """

    kind: str
    pattern: str
    hint: str = ""
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule definition, so changing a rule invalidates its cached results."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?=-----END)",
        "-----BEGIN",
    ),
    SecretRule(
        "github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{40,}", "_"
    ),
    SecretRule("gitlab_token", r"\bglpat-[\w-]{20,}", "glpat-"),
    SecretRule("slack_token", r"\bxox[abeprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}", "k_live_"),
    SecretRule("google_key", r"\bAIza[\w-]{35}", "AIza"),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"
    ),
    SecretRule(
        "bearer", r"\bBearer\x20++([\w.~+/-]{20,}=*)", "Bearer ", secret_group=1
    ),
    SecretRule(
        "url_password",
        r"://[^\s/:@]++:([^\s/@\[\]]++)(?=@)",
        "://",
        secret_group=1,
        min_length=3,
    ),
)


class BlobScanCache:
    """A folder of Parquet batches with a row per scanned blob: the ``rules`` applied and their ``findings``.

    Only committed batches are read, so a failed scan is safe to retry. Concurrent scans may duplicate
    work, but do not report duplicate findings. If ``folder`` is omitted, a new cache is created in the
    cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self.folder = folder or new_folder_path(spark, "secret-ledger")

    def entries(self) -> DataFrame:
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(*self._batches())

    def record(self, texts: DataFrame, rules: Sequence[SecretRule]) -> None:
        """Scan each ``(blob, text)`` row with the rules not yet applied to it and cache the results."""
        versions = _rule_versions(rules)
        if self._batches():
            scanned = (
                self.entries()
                .groupBy("blob")
                .agg(F.flatten(F.collect_list("rules")).alias("seen"))
            )
            pending = texts.select("blob").distinct().join(scanned, "blob", "left")
            pending = pending.select(
                "blob",
                F.coalesce(F.array_except(versions, "seen"), versions).alias("rules"),
            )
            pending = stage(pending.filter(F.size("rules") > 0))
            if not pending.count:
                return
            estimated_bytes = pending.count * (_BLOB_BYTES + 8 * len(rules))
            if estimated_bytes <= MAX_BROADCAST_BYTES:
                texts = texts.join(F.broadcast(pending.rows), "blob", "left_semi")
            to_scan = texts.dropDuplicates(["blob"]).join(
                broadcast_if_small(pending.rows, estimated_bytes), "blob"
            )
        else:
            to_scan = texts.dropDuplicates(["blob"]).withColumn("rules", versions)
        batch_path = f"{self.folder}/batch-{uuid.uuid4().hex}"
        _scan(to_scan, rules).write.parquet(batch_path)
        filesystem.mark_finished(self._spark, batch_path)

    def findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return ``(blob, findings)`` for blobs with findings for ``rules``, sorted by start and then rule order."""
        exploded = self.entries().select("blob", F.explode("findings").alias("finding"))
        rule_position = F.array_position(_rule_versions(rules), F.col("finding.rule"))
        ordered = F.sort_array(
            F.collect_set(F.struct("finding.start", rule_position, "finding"))
        )
        return (
            exploded.filter(rule_position > 0)
            .groupBy("blob")
            .agg(ordered["finding"].alias("findings"))
        )

    def _batches(self) -> list[str]:
        names = filesystem.list_names(self._spark, self.folder)
        paths = (f"{self.folder}/{name}" for name in names if name.startswith("batch-"))
        return [path for path in paths if filesystem.is_finished(self._spark, path)]


def scan_secrets(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
    ledger: BlobScanCache | None = None,
) -> DataFrame:
    """Return the ``keys`` (such as path and revision) of every row of ``docs``, with the ``findings`` in its text.

    Each finding has a ``kind``, the code point offsets ``start`` and ``end`` of the match, and the byte offsets
    ``secret_from`` and ``secret_to`` of the secret itself. All offsets are zero-based and end-exclusive.

    Null text is treated as empty and has no findings. Keys are passed through, so they may be null or duplicated.
    """
    rows = docs.select(
        F.struct(*keys).alias("row"), sanitize_text(docs["text"]).alias("text")
    )
    empty_findings = F.array().cast(f"array<{_FINDING_TYPE}>")
    scanned = _with_findings(rows, ["row"], rules, ledger)
    return scanned.select(
        "row.*", F.coalesce("findings", empty_findings).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    ledger: BlobScanCache | None = None,
    length: str | None = None,
) -> DataFrame:
    """Return all rows and columns of ``docs``, with each secret in ``text`` replaced by ``[REDACTED]``.

    Overlapping or adjacent secrets are merged into one redaction. If ``length`` names a column, it is set
    to the new character count. Rows without findings, including those with null text, are unchanged.
    """
    rows = docs.select(
        F.struct("*").alias("row"), sanitize_text(docs["text"]).alias("text")
    )
    scanned = _with_findings(rows, ["row"], rules, ledger)
    has_secret = F.col("findings").isNotNull()
    scanned = scanned.withColumn(
        "clean",
        F.when(
            has_secret,
            _redact_text(sanitize_text(F.col("row.text")), F.col("findings")),
        ),
    )
    updates = {"text": F.col("clean")} | ({length: F.length("clean")} if length else {})
    fields = ((field, F.col("row")[field.name]) for field in docs.schema)
    return scanned.select(
        *(
            (
                F.coalesce(updates[field.name], value)
                if field.name in updates
                else value
            ).alias(field.name)
            for field, value in fields
        )
    )


def _with_findings(
    rows: DataFrame,
    columns: Sequence[str],
    rules: Sequence[SecretRule],
    ledger: BlobScanCache | None,
) -> DataFrame:
    """Update the scan cache, then return ``columns`` with the findings in ``text`` (null if there are none)."""
    ledger = ledger or BlobScanCache(rows.sparkSession)
    rows = rows.withColumn("blob", F.unhex(F.sha2("text", 256)))
    ledger.record(rows.select("blob", "text"), rules)
    findings = stage(
        ledger.findings(rules),
        size=F.sum(_BLOB_BYTES + _FINDING_BYTES * F.size("findings").cast("long")),
    )
    if (findings.metrics["size"] or 0) <= MAX_BROADCAST_BYTES:
        return rows.select(*columns, "blob").join(
            F.broadcast(findings.rows), "blob", "left"
        )
    return salted_join(rows.select(*columns, "blob"), findings.rows, "blob", "left")


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build cache entries for ``(blob, text, rules)`` rows, preserving their partitioning by blob.

    Spark does not expose match offsets, so they are computed as running sums of match and gap lengths.
    """
    matches = F.flatten(F.array_compact(F.array(*map(_match_offsets, rules))))
    rows = blobs.select("blob", "rules", F.inline_outer(matches))
    running_window = (
        Window.partitionBy("blob", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_char = F.sum("step_chars").over(running_window)
    end_byte = F.sum("step_bytes").over(running_window)
    finding = F.struct(
        "rule",
        "kind",
        (end_char - F.col("chars")).alias("start"),
        end_char.alias("end"),
        (end_byte - F.col("secret_bytes")).alias("secret_from"),
        end_byte.alias("secret_to"),
    )
    rows = rows.select(
        "blob", "rules", F.when(F.col("long_enough"), finding).alias("finding")
    )
    return rows.groupBy("blob", "rules").agg(
        F.collect_list("finding").alias("findings")
    )


def _match_offsets(rule: SecretRule) -> Column:
    """For a pending rule, return each match's lengths and its end offset relative to the previous match's end."""
    text = F.col("text")
    pattern = F.lit(rule.pattern)
    version = F.lit(rule.version).cast("long")
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.secret_group).alias("secret"),
    )

    def measure_segment(segment: Column, index: Column) -> Column:
        return F.struct(
            version.alias("rule"),
            F.lit(rule.kind).alias("kind"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("step_chars"),
            (F.octet_length(segment["gap"]) + F.octet_length(segment["match"])).alias(
                "step_bytes"
            ),
            F.length(segment["match"]).alias("chars"),
            F.octet_length(segment["secret"]).alias("secret_bytes"),
            (F.length(segment["secret"]) >= rule.min_length).alias("long_enough"),
        )

    rule_applies = (
        F.array_contains("rules", version)
        & text.contains(rule.hint)
        & text.rlike(rule.pattern)
    )
    return F.when(
        rule_applies,
        F.transform(
            F.filter(segments, lambda x: x["match"].isNotNull()), measure_segment
        ),
    )


def _redact_text(text: Column, findings: Column) -> Column:
    """Replace each secret with ``[REDACTED]``, merging overlapping or adjacent ones.

    Start and end offsets are sorted independently, and text is kept wherever an end precedes the next start.
    """

    def split_around_secrets(raw: Column) -> Column:
        starts = F.array_prepend(F.sort_array(findings["secret_to"]), 0)
        ends = F.array_append(F.sort_array(findings["secret_from"]), F.length(raw) + 1)
        gaps = F.arrays_zip(starts.alias("start"), ends.alias("end"))
        gaps = F.filter(
            gaps, lambda gap, index: (index == 0) | (gap["start"] < gap["end"])
        )
        return F.transform(
            gaps,
            lambda gap: raw.substr(gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            ),
        )

    # Wrap the text in a one-element array so it is cast to binary once instead of once per gap.
    return F.array_join(
        F.transform(F.array(text.cast("binary")), split_around_secrets)[0], REDACTED
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.array(*(F.lit(rule.version).cast("long") for rule in rules))
