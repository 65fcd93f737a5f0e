"""Incremental secret scanning over file versions. Each rule scans each distinct text (blob) once.

A ledger keyed by content digest records which rule versions have scanned each blob and their
findings. It stores offsets, never secret values. Only built-in Spark functions are used.
"""

import hashlib
import operator
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.llm.columns import content_digest, evaluate_once, sanitize_text
from churnworks.llm.due_texts import (
    select_pending_texts,
    compute_fingerprint,
    select_representatives,
)
from churnworks.llm.spans import replace_spans, prefix_scan
from churnworks.operators.joins import lookup_join
from churnworks.operators.salting import salted_lookup_join
from churnworks.sources.folders import Folder
from churnworks.sources.scratch import materialize
from churnworks.sources.tables import Table


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is dropped if its `group` is shorter than
    `min_length`. `cues` are a prefilter used only for speed: if set, every match must contain one.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    cues: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        """Hash of all fields. Changing any of them makes this rule rescan all blobs."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Common credential formats.
DEFAULT_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        cues=(":", "="),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", cues=("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,40}-----)?",
        cues=("-----BEGIN ",),
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*", cues=(".eyJ",)
    ),
    SecretRule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", cues=("://",)),
)


def scan_secrets(
    versions: DataFrame,
    ledger_folder: Folder,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Scan `versions` and return (key columns, blob, secrets) for each row.

    Each row is one version of a file or document, identified by `key_cols` (e.g. path and
    revision). `secrets` lists (kind, start, end) in code points, sorted by start and rule order.
    Only (blob, rule version) pairs missing from the ledger are scanned, and the results are
    appended to it atomically. Concurrent writers are not supported.

    Null text is treated as empty, and texts are never truncated. Duplicate rows and rows with null
    keys are preserved, empty input returns no rows, and other columns are dropped.
    """
    ledger = Table(ledger_folder)
    hash_cols = content_digest(text_col).alias("blob"), compute_fingerprint(text_col)
    blob_refs = materialize(
        versions.select(F.struct(*key_cols).alias("key"), *hash_cols)
    )
    _scan_new_blobs(
        blob_refs,
        versions.select(*hash_cols, F.col(text_col).alias("text")),
        ledger,
        rules,
    )
    with_findings = salted_lookup_join(
        blob_refs, _read_findings(ledger, rules), ["blob"], ["key"], "left"
    )
    return with_findings.select(
        "key.*", "blob", F.coalesce("secrets", F.array()).alias("secrets")
    )


def redact_secrets(
    versions: DataFrame,
    scan_results: DataFrame,
    text_col: str = "text",
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret that `scan_secrets` found in `versions` with `marker`.

    All rows and columns are preserved. A `secrets` column is added, replacing any existing one.
    """
    key = F.struct(*scan_results.drop("blob", "secrets").columns).alias("key")
    flagged = (
        scan_results.filter(F.size("secrets") > 0)
        .select(key, "blob", "secrets")
        .distinct()
    )
    blob = content_digest(text_col).alias("blob")
    rows = versions.drop("secrets").select(F.struct("*").alias("row"), key, blob)
    # Usually few rows are flagged. Once Spark knows their size, it can avoid shuffling the texts.
    with_findings = lookup_join(rows, materialize(flagged), ["key", "blob"], "left")
    with_findings = with_findings.select(
        "row.*", F.coalesce("secrets", F.array()).alias("secrets")
    )
    return with_findings.withColumn(
        text_col, replace_spans(F.col(text_col), F.col("secrets"), marker)
    )


def _scan_new_blobs(
    blob_refs: DataFrame, blobs: DataFrame, ledger: Table, rules: Sequence[SecretRule]
) -> None:
    pending = select_representatives(blob_refs, "blob").withColumn(
        "rules", _versions(rules)
    )
    if ledger.exists():
        applied_rules = (
            ledger.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_rules = F.array_except("rules", F.coalesce("seen", F.array()))
        pending = (
            pending.join(applied_rules, "blob", "left")
            .withColumn("rules", pending_rules)
            .drop("seen")
        )
    pending = materialize(pending.filter(F.size("rules") > 0))
    most_common_rules = (
        pending.groupBy("rules").count().agg(F.max_by("rules", "count")).first()[0]
    )
    if ledger.exists() and most_common_rules is None:
        return
    # Default to the most common pending rule set so that those blobs need no join to look it up.
    fallback_rules = F.lit(most_common_rules).cast("array<string>")
    texts = select_pending_texts(
        blobs, blob_refs, pending, "blob", may_stay=F.col("rules") == fallback_rules
    )
    texts = texts.withColumn("rules", F.coalesce("rules", fallback_rules))
    findings = evaluate_once(
        sanitize_text("text"),
        lambda text: F.concat(*(_find_rule_matches(text, r) for r in rules)),
    )
    entries = texts.select("blob", "rules", findings.alias("findings"))
    # Entries are much smaller than their texts; rebalance to avoid one small file per scan task.
    ledger.append(entries.hint("rebalance", "blob"), batch="")


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    """Return (rule, start, end) for each match, or an empty array if the rule isn't pending."""

    def get_lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    def get_group_lengths(group: int) -> Column:
        return get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), group))

    def make_finding(length: Column, end: Column) -> Column:
        version = F.lit(rule.version).alias("rule")
        return F.struct(version, (end - length).alias("start"), end.alias("end"))

    def locate_matches(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split(text, rule.pattern)), 1, F.size(match_lengths)
        )
        ends = prefix_scan(
            F.zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length),
            operator.add,
        )
        return F.zip_with(match_lengths, ends, make_finding)

    valid_matches = F.zip_with(
        evaluate_once(get_group_lengths(0), locate_matches),
        get_group_lengths(rule.group),
        lambda finding, length: F.when(length >= rule.min_length, finding),
    )
    has_cue = reduce(operator.or_, (text.contains(cue) for cue in rule.cues or [""]))
    should_extract = (
        F.array_contains("rules", rule.version) & has_cue & text.rlike(rule.pattern)
    )
    return F.when(should_extract, F.array_compact(valid_matches)).otherwise(F.array())


def _read_findings(ledger: Table, rules: Sequence[SecretRule]) -> DataFrame:
    """Return (blob, secrets) for blobs with findings, omitting findings of other rule versions."""
    kinds = F.lit([rule.kind for rule in rules])

    def with_rule_index(finding: Column) -> Column:
        rule_index = (
            F.array_position(_versions(rules), finding["rule"])
            .cast("int")
            .alias("place")
        )
        return F.struct(
            finding["start"].alias("start"), rule_index, finding["end"].alias("end")
        )

    def with_kind(finding: Column) -> Column:
        kind = F.element_at(kinds, finding["place"]).alias("kind")
        return F.struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    all_findings = F.transform(F.flatten(F.collect_list("findings")), with_rule_index)
    current_findings = F.sort_array(
        F.filter(all_findings, lambda finding: finding["place"] > 0)
    )
    flagged = ledger.read().filter(F.size("findings") > 0)
    return flagged.groupBy("blob").agg(
        F.transform(current_findings, with_kind).alias("secrets")
    )


def _versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules])
