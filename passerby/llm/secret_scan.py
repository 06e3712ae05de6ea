"""Detect credentials and separate likely live secrets from examples by their owner counts across the corpus.

A value shared by many owners is a placeholder or comes from a tutorial. A value with a single owner is probably
that owner's real secret, however many repositories contain it. This module uses only Spark SQL functions, and
only the SHA-256 digest of a value is shuffled or stored.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from passerby.storage import materialize


class SecretPattern(NamedTuple):
    """A ``lead`` regex followed by a ``value`` regex, which must match at least ``min_length`` characters."""

    kind: str
    lead: str
    value: str
    min_length: int = 1


# Always reported, regardless of owner count.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]+",
        6,
    ),
    SecretPattern("access", "", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "", "[0-9a-f]{24,}"),
)
# Low-confidence patterns, reported only when the value has a single owner.
SUSPECT_PATTERNS = (
    SecretPattern("url_password", r"://[^\s/:@]++:", r"[^\s/@]++(?=@)", 6),
    SecretPattern(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[A-Za-z_+-]*+\d)(?=[\da-z_+-]*+[A-Z])",
        r"[\w+-]++={0,2}",
    ),
)


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, sorted by start offset and then by pattern order.

    Each secret has a ``kind``; the ``start`` and exclusive ``end`` of its value in code points; ``match_start``,
    the offset of the full match including any prefix such as ``token=``; an ``is_base`` flag; the value's
    ``digest``; its ``n_repositories`` and ``n_owners`` across ``docs``; and a ``status``: ``live`` for one
    owner, ``example`` for at least ``example_owners``, otherwise ``shared``.
    Matches of the same kind are leftmost and non-overlapping. Suspect matches that overlap a base match are dropped.

    Null or empty texts have no secrets, and long texts are not truncated. Null owners count as one owner, and an
    owner's null repositories as one repository. Duplicate rows are preserved and do not affect the counts. Other
    columns are ignored. Empty input produces empty output.
    """
    patterns = BASE_PATTERNS + SUSPECT_PATTERNS
    text = coalesce(col("text"), lit(""))
    doc_matches = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        col(owner).alias("owner"),
        col(repository).alias("repository"),
        array(*[_find_matches(text, pattern) for pattern in patterns]).alias("matches"),
    )
    doc_matches = materialize(doc_matches, "secret-matches")
    candidates = materialize(_extract_candidates(doc_matches), "secret-candidates")
    status = when(col("n_owners") == 1, "live").when(
        col("n_owners") < example_owners, "shared"
    )
    # Widely copied values skew the join. Spark splits skewed partitions only if both sides are shuffled.
    classified = candidates.join(
        count_repositories_and_owners(candidates).hint("rebalance"), "digest"
    ).withColumns(
        {
            "status": status.otherwise("example"),
            "kind": lit([p.kind for p in patterns])[col("pattern")],
        }
    )
    secret = struct(
        "start",
        "pattern",
        "end",
        "kind",
        "is_base",
        "digest",
        "n_repositories",
        "n_owners",
        "status",
        "match_start",
    )
    sorted_secrets = transform(
        sort_array(collect_list(secret)), lambda x: x.dropFields("pattern")
    )
    findings = (
        classified.filter("is_base OR status = 'live' AND NOT is_overlapped")
        .groupBy("row")
        .agg(sorted_secrets.alias("found"))
    )
    return doc_matches.join(findings, "row", "left").select(
        "doc_id", coalesce("found", array()).alias("secrets")
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per ``digest``, aggregating in stages to keep each stage small."""
    by_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return by_owner.groupBy("digest").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def _find_matches(text: Column, pattern: SecretPattern) -> Column:
    """Return each match's end offset relative to the previous match's end, width, value length and value digest."""
    regex = lit(f"{pattern.lead}({pattern.value})")

    def summarize_match(match: Column) -> Column:
        length = F.length(match["value"])
        return struct(
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(match["whole"]).alias("width"),
            length.alias("length"),
            when(length >= pattern.min_length, sha2(match["value"], 256)).alias(
                "digest"
            ),
        )

    parts = arrays_zip(
        split(text, regex).alias("gap"),
        regexp_extract_all(text, regex, 0).alias("whole"),
        regexp_extract_all(text, regex, 1).alias("value"),
    )
    return when(regexp_like(text, regex), transform(parts, summarize_match))


def _extract_candidates(doc_matches: DataFrame) -> DataFrame:
    """Return one row per match that meets the minimum length. No window partition spans multiple documents."""
    running_window = Window.partitionBy("row", "pattern").orderBy("place")
    base_start, base_end = (
        when(col("is_base"), col(name)) for name in ("start", "end")
    )
    overlaps_earlier_base = F.max(base_end).over(
        Window.partitionBy("row").orderBy("start")
    ) > col("start")
    overlaps_later_base = F.min(base_start).over(
        Window.partitionBy("row").orderBy(desc("start"))
    ) < col("end")
    return (
        doc_matches.select(
            "row",
            "owner",
            "repository",
            posexplode("matches").alias("pattern", "found"),
        )
        .select(
            "row",
            "owner",
            "repository",
            "pattern",
            posexplode("found").alias("place", "match"),
        )
        .repartition("row")
        .withColumn("end", F.sum("match.advance").over(running_window))
        .withColumns(
            {
                "start": col("end") - col("match.length"),
                "match_start": col("end") - col("match.width"),
                "digest": col("match.digest"),
                "is_base": col("pattern") < len(BASE_PATTERNS),
            }
        )
        .filter("digest IS NOT NULL")
        .withColumn(
            "is_overlapped",
            coalesce(overlaps_earlier_base | overlaps_later_base, lit(False)),
        )
        .drop("place", "match")
    )
