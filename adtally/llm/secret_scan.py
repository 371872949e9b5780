"""Detect credentials and distinguish leaks from examples, using only the DataFrame API.

A key that appears under many owners was likely copied from documentation. One that looks random and
belongs to a single owner is probably real. Regexes find candidates, their values are hashed during
the scan, and distinct repositories and owners are counted per hash across the corpus. Secrets are
never shuffled or stored in plaintext.
"""

from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.texts import text_or_empty
from adtally.operators.joins import join_lookup_table
from adtally.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex whose leftmost, non-overlapping matches are candidates. Spans cover the full match."""

    kind: str
    pattern: str
    value_group: int = 0
    min_value_chars: int = 0


# Always reported, regardless of verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_value_chars=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Prone to false positives, so only reported when the verdict is "live".
OWNED_DETECTORS = (
    Detector("bearer", r"Bearer\x20([A-Za-z0-9+/_.=-]{16,})", value_group=1),
    Detector("url_password", r"://[^\s/:@]+:([^\s/:@]{8,})@", value_group=1),
    Detector(
        "opaque",
        r"(?<![\w+/-])(?=[\w+-]{24})(?=[\w+-]*?[a-z])(?=[\w+-]+?[A-Z])"
        r"(?=(?:[A-Za-z_+-]*+[0-9]){2})[\w+-]++(?![@/])",
    ),
)

DETECTORS = BASE_DETECTORS + OWNED_DETECTORS
BASE_KINDS = [detector.kind for detector in BASE_DETECTORS]

# Placeholder values commonly used in documentation.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your|x{5}|123456|(.)\1{7}"
)

# Minimum number of distinct alphanumeric characters for a value to look randomly generated.
_MIN_DISTINCT_CHARS = 8
_ALPHABET = ascii_letters + digits


def _find_matches(detector: Detector) -> Column:
    """Return the matches in order, each with its length and the gap since the previous match."""
    text = text_or_empty()
    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.split(text, detector.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, detector.value_group).alias("value"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        value = part["value"]
        n_unused_chars = F.length(
            F.call_function("translate", F.lit(_ALPHABET), value, F.lit(""))
        )
        is_diverse = len(_ALPHABET) - n_unused_chars >= _MIN_DISTINCT_CHARS
        return F.struct(
            F.lit(DETECTORS.index(detector)).alias("detector"),
            index.alias("place"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            (F.length(value) >= detector.min_value_chars).alias("long_enough"),
            F.sha2(value, 256).alias("value_sha256"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("placeholder"),
            (is_diverse & value.rlike("[0-9]") & value.rlike("[A-Za-z]")).alias(
                "looks_random"
            ),
        )

    return F.when(
        text.rlike(detector.pattern), F.transform(parts, build_match_struct)
    ).otherwise(F.array())


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """Explode matches into rows, deriving offsets from a running sum of gap and match lengths."""
    running_window = Window.partitionBy("row_no", "detector").orderBy("place")
    return (
        scanned.select("row_no", "repository", "owner", F.inline("matches"))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(running_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("long_enough")
    )


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value, with map-side aggregation at each step."""
    return (
        candidates.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 3,
    min_example_repositories: int = 20,
) -> DataFrame:
    """Scan documents for secrets, returning ``doc_id`` and ``findings`` for each input row.

    Findings are sorted by start, then by detector. Each has ``start`` and ``end`` (code points, end
    exclusive), ``kind``, ``value_sha256``, ``n_repositories``, ``n_owners`` and a ``verdict``:

    - ``example``: an obvious placeholder, or found under at least ``min_example_owners`` owners, or
      under multiple owners in at least ``min_example_repositories`` repositories;
    - ``shared``: found under multiple owners, but below those thresholds;
    - ``live``: found under a single owner and looks random;
    - ``weak``: found under a single owner, but too simple to be randomly generated.

    A null in ``repository_col`` or ``owner_col`` counts as one distinct repository or owner. Null
    and empty texts have no findings. Duplicate rows are each reported but do not increase the owner
    or repository counts. Empty input returns no rows.
    """
    scanned = materialize(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row_no"),
            F.col(repository_col).cast("string").alias("repository"),
            F.col(owner_col).cast("string").alias("owner"),
            F.concat(*map(_find_matches, DETECTORS)).alias("matches"),
        )
    )
    candidates = materialize(_extract_candidates(scanned))
    is_shared = F.col("n_owners") > 1
    is_widespread = (F.col("n_owners") >= min_example_owners) | (
        is_shared & (F.col("n_repositories") >= min_example_repositories)
    )
    verdict = (
        F.when(F.col("placeholder") | is_widespread, "example")
        .when(is_shared, "shared")
        .when(F.col("looks_random"), "live")
        .otherwise("weak")
    )
    kind = F.lit([detector.kind for detector in DETECTORS])[F.col("detector")]
    finding = F.struct(
        "start",
        "end",
        kind.alias("kind"),
        "value_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "detector", finding.alias("finding")))
    )
    findings = (
        join_lookup_table(
            candidates, _count_repositories_and_owners(candidates), "value_sha256"
        )
        .withColumn("verdict", verdict)
        .filter(kind.isin(BASE_KINDS) | (F.col("verdict") == "live"))
        .groupBy("row_no")
        .agg(sorted_findings["finding"].alias("findings"))
    )
    return scanned.join(findings, "row_no", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )
