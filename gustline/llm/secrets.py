"""Incremental secret scanning across all versions of a corpus.

Each text is identified by its SHA-256 content hash (`blob`). A ledger records which rules have
scanned which blobs, along with the findings. A run scans only new (blob, rule) pairs, so unchanged
or copied files are only hashed, and adding or editing a rule does not rerun the other rules.
Implemented entirely with DataFrame operations.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.sources.locations import CommitLog, Location
from gustline.sources.workspace import observe_count

_FINDING_SCHEMA = "struct<rule: string, start: long, end: long>"
_SCAN_SCHEMA = (
    f"struct<blob: binary, rules: array<string>, findings: array<{_FINDING_SCHEMA}>>"
)


@dataclass(frozen=True)
class Rule:
    """A Java regex that detects one kind of secret using leftmost, non-overlapping matches.

    A match is reported if its capture `group` has at least `min_length` characters. Shorter
    matches still consume input. The pattern must not match an empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule definition changes."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Credential assignments, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the documented formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("service_token", r"(?:gh[pousr]_|xox[abprs]-)[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,100}+:[^\s/@]{3,100}+@"),
)


class SecretLedger:
    """Scan history persisted in `folder`. Stores hashes and offsets, never secret values.

    Each run commits atomically, so a failed run exposes no partial results. Use a single writer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._states = CommitLog(self.folder / "ledger")

    def scans(self) -> DataFrame:
        """Return one row per run and `blob`, with the `rules` applied and their `findings`."""
        return self._read(self._states.latest().content.get("parts", []))

    def scan(
        self, versions_df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
    ) -> DataFrame:
        """Scan the `text` column of `versions_df` and add the findings as a `secrets` column.

        Other columns, such as path and revision, pass through; an existing `secrets` column is
        replaced. Each finding has a `kind`, `start` and exclusive `end`, with offsets in code
        points. Findings are sorted by start, then rule order, and null or empty text has none.
        Duplicate rows are preserved, and empty input produces empty output.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("a scan needs at least one rule")
        text = F.coalesce("text", F.lit(""))
        content_hash = F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b"")).alias("blob")
        self._record(versions_df.select(content_hash, text.alias("text")), rules)

        rule_versions = F.lit([r.version for r in rules])
        kinds = F.lit([r.kind for r in rules])
        sorted_findings = F.sort_array(F.collect_list(F.struct("start", "rank", "end")))
        secrets = F.transform(
            sorted_findings,
            lambda finding: F.struct(
                F.element_at(kinds, finding["rank"]).alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            ),
        )
        secrets_df = (
            self.scans()
            .select("blob", F.inline("findings"))
            .withColumn(
                "rank", F.array_position(rule_versions, F.col("rule")).cast("int")
            )
            .filter("rank > 0")
            .groupBy("blob")
            .agg(secrets.alias("secrets"))
        )
        passthrough_df = versions_df.drop("secrets")
        temp_columns = [
            f"column_{index}" for index in range(len(passthrough_df.columns))
        ]
        hashed_df = passthrough_df.select("*", content_hash).toDF(*temp_columns, "blob")
        # Rebalancing lets Spark split skewed partitions when many paths share a blob.
        joined_df = hashed_df.join(secrets_df.hint("rebalance"), "blob", "left")
        secrets_or_empty = F.coalesce("secrets", F.array())
        return joined_df.select(*temp_columns, secrets_or_empty).toDF(
            *passthrough_df.columns, "secrets"
        )

    def _read(self, parts: Sequence[str]) -> DataFrame:
        empty_df = self.spark.sql(
            f"SELECT inline(CAST(NULL AS array<{_SCAN_SCHEMA}>)) LIMIT 0"
        )
        paths = [(self.folder / part).path for part in parts]
        return (
            self.spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    def _record(self, blobs_df: DataFrame, rules: Sequence[Rule]) -> None:
        """Scan the (blob, rule) pairs missing from the ledger and commit the results."""
        state = self._states.latest()
        parts = state.content.get("parts", [])
        scanned_df = (
            self._read(parts)
            .groupBy("blob")
            .agg(F.expr("flatten(collect_list(rules)) AS seen"))
        )
        rule_versions = F.lit([rule.version for rule in rules])
        pending_df = (
            blobs_df.dropDuplicates(["blob"])
            .join(scanned_df, "blob", "left")
            .withColumn(
                "rules", F.array_except(rule_versions, F.coalesce("seen", F.array()))
            )
            .filter(F.size("rules") > 0)
        )
        scans_df, get_scan_count = observe_count(_apply_rules(pending_df, rules))
        part = f"scans-{uuid.uuid4().hex}"
        scans_df.write.parquet((self.folder / part).path)
        if get_scan_count():
            self._states.publish({"parts": [*parts, part]}, after=state)
        else:
            (self.folder / part).delete()


def _match_segments(rule: Rule, matches: Column) -> Column:
    """Return each match's length, end offset from the previous match's end, and validity flag."""
    pattern = F.lit(rule.pattern)
    gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
    groups = (
        F.regexp_extract_all("text", pattern, rule.group) if rule.group else matches
    )
    segments = F.transform(
        F.arrays_zip(gaps.alias("gap"), matches.alias("match"), groups.alias("group")),
        lambda segment, index: F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["match"]).alias("length"),
            (F.length(segment["group"]) >= rule.min_length).alias("counts"),
        ),
    )
    return F.when(F.size(matches) > 0, segments).otherwise(F.array())


def _apply_rules(pending_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply each blob's pending `rules` to its `text` and return the ledger rows.

    Spark's regex extraction returns no offsets, so they are computed as cumulative sums of match
    and gap lengths.
    """
    match_columns = {
        f"matches_{index}": F.when(
            F.array_contains("rules", rule.version),
            F.regexp_extract_all("text", F.lit(rule.pattern), 0),
        )
        for index, rule in enumerate(rules)
    }
    segments = F.concat(
        *(
            _match_segments(rule, F.col(name))
            for rule, name in zip(rules, match_columns)
        )
    )
    match_window = Window.partitionBy("blob", "rule").orderBy("number")
    finding = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    return (
        pending_df.withColumns(match_columns)
        .select("blob", "rules", F.inline_outer(segments))
        .withColumn(
            "end",
            F.sum("advance").over(
                match_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("blob", "rules")
        .agg(F.collect_list(F.when(F.col("counts"), finding)).alias("findings"))
    )
