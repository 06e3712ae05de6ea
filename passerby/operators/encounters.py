"""Find members that co-occur on multiple occasions, avoiding a full self-join on skewed cells.

Each input row records that a ``member`` was in a ``cell`` on an ``occasion``. Members in the same cell always
encounter each other. For overlapping sensors, these columns hold a sensor, a timestamp and a device; for
parties, they hold a device, an arrival and departure time, and a date.

Rows in small cells are joined directly, at a bounded cost per row. Results for crowded cells are also exact,
and rely on two observations:

* A pair with encounters on k occasions has at least one outside a member's k - 1 most crowded occasions. Those
  occasions are therefore withheld from candidate generation and only checked for pairs found elsewhere.
* Members that share a combination of k cells are all linked, using a star graph. Each member emits all such
  combinations of its few most crowded cells. The connected components of these stars form groups (``team``),
  whose members need no pairwise comparison.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    every,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from passerby.operators.graph import connected_components
from passerby.operators.windows import min_aggregate, with_group_aggregates
from passerby.storage import materialize

# These thresholds select the join strategy and never affect the result. Cells larger than CROWD_SIZE are crowded.
# Skew handling applies once their total pair count exceeds HARMLESS_PAIRS, roughly what a task joins in a second.
CROWD_SIZE = 8
HARMLESS_PAIRS = 1_000_000

_GROUPS_PER_BUCKET = 64
# Number of occasions beyond min_occasions used to build each member's cell combinations.
_SPARE_OCCASIONS = 5
_OWN_CELL = "array(cell)"
_CELL_KEYS = ["occasion", "cell"]


@dataclass(frozen=True)
class EncounterRule:
    """Criteria for linking two members.

    ``nearby`` is a SQL expression for the array of cells in which a row can match others. ``condition`` is a SQL
    predicate on a row's ``detail`` and the other row's ``other_detail``. Both must be symmetric and must match
    any two rows in the same cell.
    """

    min_occasions: int
    nearby: str = _OWN_CELL
    condition: str = "true"


def find_encounter_links(presences: DataFrame, rule: EncounterRule) -> DataFrame:
    """Return edges (``member``, ``other``) with the same connected components as all pairs that satisfy ``rule``.

    ``presences`` must contain distinct rows of ``member``, ``occasion``, ``cell`` and ``detail``.
    """
    cell_sizes = presences.groupBy(*_CELL_KEYS).agg(count("*").alias("crowd"))
    crowded_cells = materialize(cell_sizes.filter(col("crowd") > CROWD_SIZE), "crowds")
    if (crowded_cells.agg(F.sum(F.pow("crowd", 2))).first()[0] or 0) <= HARMLESS_PAIRS:
        return _filter_pairs_by_count(
            _join_encounters(_explode_nearby_cells(presences, rule), presences, rule),
            rule,
            linked=True,
        )

    uncrowded_rows = presences.join(crowded_cells, _CELL_KEYS, "left_anti")
    crowded_rows = materialize(
        _rank_crowded_occasions(presences.join(crowded_cells, _CELL_KEYS), rule),
        "crowded",
    )
    member_groups = _assign_member_groups(crowded_rows, rule)
    encounters = _join_encounters(
        _explode_nearby_cells(uncrowded_rows, rule), presences, rule
    ).union(_find_cross_group_encounters(crowded_rows, member_groups, rule))
    encounters = materialize(encounters.distinct(), "meetings")
    withheld_encounters = _find_withheld_encounters(
        crowded_rows.filter("withheld"),
        _filter_pairs_by_count(encounters, rule, linked=False),
        rule,
    )
    return _filter_pairs_by_count(
        encounters.union(withheld_encounters), rule, linked=True
    ).union(member_groups)


def _explode_nearby_cells(rows: DataFrame, rule: EncounterRule) -> DataFrame:
    """Explode each row into one row per cell in which it can match others."""
    return rows.withColumn("cell", explode(expr(rule.nearby)))


def _join_encounters(
    probe_rows: DataFrame,
    presences: DataFrame,
    rule: EncounterRule,
    *extra_join_keys: str,
) -> DataFrame:
    """Return the pair and ``occasion`` of each encounter, with the smaller ID as ``member``."""
    other_presences = presences.withColumnsRenamed(
        {"member": "other", "detail": "other_detail"}
    )
    return (
        probe_rows.join(other_presences, [*_CELL_KEYS, *extra_join_keys])
        .filter(f"member <> other AND ({rule.condition})")
        .selectExpr(
            "least(member, other) AS member",
            "greatest(member, other) AS other",
            "occasion",
        )
    )


def _filter_pairs_by_count(
    encounters: DataFrame, rule: EncounterRule, linked: bool
) -> DataFrame:
    """Return pairs with at least ``rule.min_occasions`` distinct occasions if ``linked``, else those with fewer."""
    meets_threshold = count_distinct("occasion") >= rule.min_occasions
    pairs = encounters.groupBy("member", "other").agg(meets_threshold.alias("linked"))
    return pairs.filter(col("linked") == linked).drop("linked")


def _rank_crowded_occasions(crowded_rows: DataFrame, rule: EncounterRule) -> DataFrame:
    """Add the ``withheld`` flag and, for each member's most crowded occasions, the ``largest_cell`` it was in.

    If the rule only matches within a cell and a member's combinations cover all its crowded cells, all of that
    member's crowded rows can be withheld from candidate generation.
    """
    crowd_size_window = Window.partitionBy("member").orderBy(
        desc("company"), "occasion"
    )
    max_rank = rule.min_occasions + _SPARE_OCCASIONS
    all_cells_covered = every((col("rank") <= max_rank) & (col("cells") == 1)).over(
        Window.partitionBy("member")
    )
    top_occasions = (
        crowded_rows.groupBy("member", "occasion")
        .agg(
            F.sum("crowd").alias("company"),
            count("*").alias("cells"),
            F.max(struct("crowd", "cell"))["cell"].alias("largest_cell"),
        )
        .withColumn("rank", row_number().over(crowd_size_window))
        .withColumn(
            "withheld",
            (col("rank") < rule.min_occasions)
            | all_cells_covered & lit(rule.nearby == _OWN_CELL),
        )
        .filter(col("rank") <= max_rank)
        .select("member", "occasion", "largest_cell", "withheld")
    )
    return crowded_rows.join(top_occasions, ["member", "occasion"], "left").fillna(
        {"withheld": False}
    )


def _assign_member_groups(crowded_rows: DataFrame, rule: EncounterRule) -> DataFrame:
    """Map ``member`` to ``team``, the smallest member ID connected to it through shared cell combinations."""
    index_combinations = lit(
        list(
            map(
                list,
                combinations(
                    range(rule.min_occasions + _SPARE_OCCASIONS), rule.min_occasions
                ),
            )
        )
    )
    cell_combinations = (
        crowded_rows.filter("cell = largest_cell")
        .groupBy("member")
        .agg(sort_array(collect_list(struct(*_CELL_KEYS))).alias("places"))
        .withColumn(
            "choice",
            explode(
                F.filter(
                    index_combinations,
                    lambda indices: array_max(indices) < size("places"),
                )
            ),
        )
        .select(
            "member",
            transform("choice", lambda index: col("places")[index]).alias("cells"),
        )
    )
    star_edges = with_group_aggregates(
        cell_combinations, ["cells"], "member", centre=min_aggregate("member")
    ).select("member", "centre")
    member_groups = connected_components(star_edges).toDF("member", "team")
    return member_groups.union(member_groups.select("team", "team").distinct())


def _find_cross_group_encounters(
    crowded_rows: DataFrame, member_groups: DataFrame, rule: EncounterRule
) -> DataFrame:
    """Return encounters between non-withheld rows and members of other groups.

    Each cell's groups are hashed into buckets of bounded size to distribute a large cell across tasks.
    """
    rows_with_group = crowded_rows.join(member_groups, "member", "left").withColumn(
        "team", coalesce("team", "member")
    )
    bucket = pmod(xxhash64("team"), ceil(col("crowd") / _GROUPS_PER_BUCKET))
    cell_groups = rows_with_group.select(
        *_CELL_KEYS, bucket.alias("hand"), "team"
    ).distinct()
    probe_rows = (
        _explode_nearby_cells(rows_with_group.filter("NOT withheld"), rule)
        .withColumnRenamed("team", "own_team")
        .join(
            cell_groups.select(*_CELL_KEYS, "hand").distinct().hint("rebalance"),
            _CELL_KEYS,
        )
        .join(cell_groups, [*_CELL_KEYS, "hand"])
        .filter("team <> own_team")
    )
    return _join_encounters(probe_rows, rows_with_group, rule, "team")


def _find_withheld_encounters(
    withheld: DataFrame, candidate_pairs: DataFrame, rule: EncounterRule
) -> DataFrame:
    """Return encounters for ``candidate_pairs`` on occasions withheld for both members.

    Each pair is probed from the member with fewer withheld rows.
    """
    row_counts = withheld.groupBy("member").count()
    oriented_pairs = (
        candidate_pairs.join(row_counts, "member")
        .join(row_counts.toDF("other", "other_count"), "other")
        .selectExpr(
            "IF(count <= other_count, member, other) AS member",
            "IF(count <= other_count, other, member) AS other",
        )
    )
    return _join_encounters(
        _explode_nearby_cells(withheld.join(oriented_pairs, "member"), rule),
        withheld,
        rule,
        "other",
    )
