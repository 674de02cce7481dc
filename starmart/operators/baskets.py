"""Find members that co-occur in multiple baskets, with exact results for baskets of any size.

Enumerating all pairs is quadratic in the size of the largest basket. Both operators avoid this
without capping basket size. They take distinct ``(basket, member)`` rows with degrees, as returned
by :func:`with_degrees`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import named_columns
from starmart.operators.joins import lookup
from starmart.scratch import materialize

TILE_MEMBERS = 256


def with_degrees(memberships: DataFrame) -> DataFrame:
    """Materialize distinct ``(basket, member)`` rows with ``basket_degree`` and ``member_degree``."""
    edges = result = materialize(memberships)
    for side in ("member", "basket"):
        degrees = edges.groupBy(side).agg(
            *named_columns(**{f"{side}_degree": "count(*)"})
        )
        result = lookup(result, degrees, side)
    return materialize(result)


def _filter_pair_candidates(memberships: DataFrame) -> DataFrame:
    return memberships.filter("basket_degree > 1 AND member_degree > 1")


def find_frequent_pairs(
    memberships: DataFrame, members_per_tile: int = TILE_MEMBERS
) -> DataFrame:
    """Return pairs ``member_a < member_b`` in multiple baskets, with ``shared`` count and degrees.

    Uses prefix filtering (Chaudhuri et al., 2006): each member's largest basket is excluded. A pair
    that shares two baskets still co-occurs in the smaller one, while a huge basket retains only
    members that also belong to a larger one. A final lookup checks the one basket that each pair's
    count may have missed.
    """
    candidates = _filter_pair_candidates(memberships)
    members = materialize(
        candidates.groupBy("member", "member_degree").agg(
            *named_columns(largest="max(struct(basket_degree, basket))")
        )
    )
    prefixes = lookup(candidates.select("basket", "member"), members, "member")
    pairs = _count_cooccurrences(
        prefixes.filter("basket <> largest.basket"), members_per_tile
    )
    for side in ("a", "b"):
        renamed = members.toDF(f"member_{side}", f"degree_{side}", f"largest_{side}")
        pairs = lookup(pairs, renamed, f"member_{side}")
    probes = pairs.selectExpr(
        "* EXCEPT (largest_a, largest_b)",
        "least(largest_a, largest_b).basket AS basket",
        "IF(largest_a < largest_b, member_b, member_a) AS member",
    )
    membership_flags = candidates.selectExpr("basket", "member", "1 AS missed")
    return (
        lookup(probes, membership_flags, ["basket", "member"], "left")
        .selectExpr(
            "member_a",
            "member_b",
            "met + coalesce(missed, 0) AS shared",
            "degree_a",
            "degree_b",
        )
        .filter("shared > 1")
    )


def _count_cooccurrences(prefixes: DataFrame, members_per_tile: int) -> DataFrame:
    """Count shared baskets per pair, salting the self-join to spread large baskets across tasks."""
    memberships = materialize(prefixes.select("basket", "member"))
    sizes = memberships.groupBy("basket").count().filter("count > 1")
    tiled = lookup(memberships, sizes, "basket").selectExpr(
        "*", f"ceil(count / {members_per_tile}) AS tiles"
    )
    salted = tiled.selectExpr(
        "basket", "member AS member_a", "pmod(hash(member), tiles) AS tile"
    )
    replicated = tiled.selectExpr(
        "basket", "member AS member_b", "explode(sequence(0, tiles - 1)) AS tile"
    )
    return (
        salted.join(replicated.hint("merge"), ["basket", "tile"])
        .filter("member_a < member_b")
        .groupBy("member_a", "member_b")
        .agg(*named_columns(met="count(*)"))
    )


def find_spanning_edges(memberships: DataFrame) -> DataFrame:
    """Return sparse edges ``(a, b)`` with the connected components of :func:`find_frequent_pairs`.

    Two members sharing two baskets form a four-cycle, and each four-cycle is found from its
    highest-degree vertex (Chiba and Nishizeki, 1985). If that vertex is a member, it is linked to
    the opposite member. If it is a basket, all members it shares with the opposite basket are
    linked to one hub member rather than pairwise, which yields far fewer edges.
    """
    edges = _filter_pair_candidates(memberships).selectExpr(
        "struct(basket_degree AS degree, 1 AS side, basket AS id) AS basket",
        "struct(member_degree AS degree, 0 AS side, member AS id) AS member",
    )
    member_pairs = (
        _find_wedges(edges, "member", "basket")
        .groupBy("top", "opposite")
        .count()
        .filter("count > 1")
    )
    basket_wedges = materialize(_find_wedges(edges, "basket", "member"))
    hubs = basket_wedges.groupBy("top", "opposite").agg(
        *named_columns(hub="min(middle)", count="count(*)")
    )
    spokes = lookup(
        basket_wedges, hubs.filter("count > 1"), ["top", "opposite"]
    ).filter("middle <> hub")
    return member_pairs.selectExpr("top AS a", "opposite AS b").union(
        spokes.select("hub", "middle")
    )


def _find_wedges(edges: DataFrame, end_col: str, middle_col: str) -> DataFrame:
    """Return two-edge paths ``(top, middle, opposite)`` in which ``top`` ranks highest by degree.

    A high-degree middle vertex has few higher-ranked neighbours, which limits the join fan-out.
    """
    top_edges = edges.filter(f"{end_col} > {middle_col}").selectExpr(
        f"{middle_col}.id AS middle", f"{end_col} AS top"
    )
    opposite_edges = edges.selectExpr(
        f"{middle_col}.id AS middle", f"{end_col} AS opposite"
    )
    paths = lookup(opposite_edges, top_edges, "middle").filter(F.expr("opposite < top"))
    return paths.selectExpr("top.id AS top", "opposite.id AS opposite", "middle")
