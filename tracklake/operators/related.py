"""Related artists: for each artist, those most often played in the same libraries.

Computes exact co-occurrence counts without a self-join on library:

* Artists with the same set of libraries have the same counts, so only one representative is
  processed.
* The few largest libraries are encoded as a bitmask in each artist's code, so the overlap of two
  artists in those libraries is a bit count.
* Every other library is split into lists of artist codes, most popular first. A first pass joins
  each artist to only the first list of each of its libraries to get a top-k threshold. A second
  pass skips the lists in which no artist has enough libraries to reach that threshold.
* Partners are counted and ranked within the task that processes the artist, so the full set of
  pairs is never shuffled or stored. An artist with too many candidates for one task has them
  sharded across several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, floor, lit, log2, when

from tracklake.model import Tables
from tracklake.operators.joins import lookup
from tracklake.operators.links import TRACK_JOIN_KEY, tracks_with_artist
from tracklake.operators.ranking import number_rows, top_rows
from tracklake.session import shuffle_partitions
from tracklake.sources.scratch import ScratchSpace, checkpoint

_LARGE_LIBRARIES = 8
_MASK = (1 << _LARGE_LIBRARIES) - 1

# Number of a library's lists that share a join key. Libraries with more span several tasks.
_LISTS_PER_PART = 16


def artist_neighbours(
    tables: Tables,
    limit: int = 10,
    min_shared: int = 2,
    codes_per_list: int = 128,
    codes_per_task: int = 20_000_000,
) -> DataFrame:
    """Return each artist's top ``limit`` partners by ``shared_libraries``, with Jaccard ``similarity``."""
    # Keep one extra partner, because self-matches are only removed at the end.
    top_k = limit + 1
    with ScratchSpace(tables.play.sparkSession) as scratch:
        listens = scratch.save(
            tracks_with_artist(tables)
            .filter("artist_name <> ''")
            .join(
                tables.play.select(*TRACK_JOIN_KEY).distinct(),
                TRACK_JOIN_KEY,
                "left_semi",
            )
            .select("library_id", "artist_name")
            .distinct()
        )
        artists = scratch.save(_audiences(listens).filter(f"libraries >= {min_shared}"))
        top_artists = scratch.save(
            top_rows(artists, ["audience"], ["artist_name"], top_k)
        )
        representatives = listens.join(
            top_artists.filter("row_number = 1"), "artist_name"
        )
        size_limits = (codes_per_list, codes_per_task)
        related = _related_audiences(
            scratch.save(representatives), top_k, min_shared, *size_limits, scratch
        )

        names = top_artists.selectExpr(
            "audience AS related_audience", "artist_name AS related_name"
        )
        order = [desc("shared_libraries"), "related_name"]
        top_related = top_rows(
            lookup(related, names, "related_audience"), ["audience"], order, top_k
        )
        partners = lookup(artists, top_related, "audience").filter(
            "artist_name <> related_name"
        )
        return checkpoint(
            top_rows(partners, ["artist_name"], order, limit).selectExpr(
                "artist_name",
                "row_number",
                "related_name",
                "shared_libraries",
                "shared_libraries / (libraries + related_libraries - shared_libraries) similarity",
            )
        )


def _audiences(listens: DataFrame) -> DataFrame:
    """Count each artist's ``libraries`` and hash that set into a 128-bit ``audience`` key."""
    hash_fields = (
        "bit_xor(xxhash64(library_id)) AS high, bit_xor(xxhash64(1, library_id)) AS low"
    )
    return listens.groupBy("artist_name").agg(
        expr("count(*) AS libraries"), expr(f"struct({hash_fields}) AS audience")
    )


def _related_audiences(
    listens: DataFrame,
    top_k: int,
    min_shared: int,
    codes_per_list: int,
    codes_per_task: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``top_k`` related audiences for each audience, including self-matches.

    ``listens`` holds the rows of one representative artist per audience.
    """
    with_sizes = lookup(listens, _library_sizes(listens), "library_id")
    artists = scratch.save(_encode_artists(with_sizes, codes_per_task))
    members = with_sizes.filter("bit = 0").select("library_id", "size", "artist_name")
    members = scratch.save(
        members.join(artists, "artist_name").drop("artist_name", "audience")
    )
    lists = scratch.save(_library_lists(members, codes_per_list))
    large_library_lists = scratch.save(_large_library_lists(artists, top_k, min_shared))

    def get_top_partners(df: DataFrame) -> DataFrame:
        df = df.selectExpr("code", "shards", "partners", "1 AS weight").unionByName(
            large_library_lists
        )
        partners = _count_partners(df).filter(f"shared_libraries >= {min_shared}")
        return top_rows(
            partners, ["code"], [desc("shared_libraries"), "partner"], top_k
        )

    # Using only each library's first list can only undercount, so the threshold is a lower bound.
    thresholds = get_top_partners(
        lookup(members, lists.filter("list = 0"), "library_id")
    )
    thresholds = thresholds.filter(f"row_number = {top_k}").selectExpr(
        "code", "struct(-shared_libraries AS fewer, partner AS code) AS bar"
    )
    best_sort_key = (
        "struct(-least(libraries, most_libraries) AS fewer, lowest_code AS code)"
    )
    last_part = f"(size - 1) div {codes_per_list * _LISTS_PER_PART}"
    candidates = (
        lookup(members, scratch.save(thresholds), "code", "left")
        .selectExpr("*", f"explode(sequence(0L, {last_part})) AS part")
        .transform(lookup, lists, ["library_id", "part"])
        .filter(f"bar IS NULL OR {best_sort_key} <= bar")
    )
    partner_details = artists.selectExpr(
        "code AS partner",
        "audience AS related_audience",
        "libraries AS related_libraries",
    )
    top_partners = (
        get_top_partners(candidates)
        .join(artists, "code")
        .join(partner_details, "partner")
    )
    return top_partners.select(
        "audience", "related_audience", "related_libraries", "shared_libraries"
    )


def _library_sizes(listens: DataFrame) -> DataFrame:
    """Return each library's artist count (``size``) and mask ``bit`` (0 unless among the largest)."""
    sizes = listens.groupBy("library_id").agg(expr("count(*) AS size"))
    largest = sizes.orderBy(desc("size"), "library_id").take(_LARGE_LIBRARIES)
    bit = lit(0)
    for position, library in enumerate(largest):
        bit = when(col("library_id") == library.library_id, 1 << position).otherwise(
            bit
        )
    return sizes.withColumn("bit", bit)


def _encode_artists(listens: DataFrame, codes_per_task: int) -> DataFrame:
    """Assign each artist a ``code`` in name order, with its library bitmask in the low bits."""
    return (
        listens.groupBy("artist_name", "audience")
        .agg(
            expr("count(*) AS libraries"),
            expr("bit_or(bit) AS mask"),
            expr(f"sum(if(bit = 0, size, 0)) div {codes_per_task} + 1 AS shards"),
        )
        .orderBy("artist_name")
        .selectExpr(
            "*",
            f"shiftleft(monotonically_increasing_id(), {_LARGE_LIBRARIES}) | mask AS code",
        )
    )


def _library_lists(members: DataFrame, codes_per_list: int) -> DataFrame:
    """Split the libraries outside the bitmask into ``partners`` lists, with bounds for pruning.

    Artists of similar popularity are ordered by name, so lists that could only tie are pruned too.
    """
    popularity = floor(log2("libraries"))
    return (
        number_rows(members, ["library_id"], [popularity.desc(), "code"])
        .groupBy("library_id", expr(f"(row_number - 1) div {codes_per_list} AS list"))
        .agg(
            expr("collect_list(code) AS partners"),
            expr("max(libraries) AS most_libraries"),
            expr("min(code) AS lowest_code"),
        )
        .withColumn("part", expr(f"list div {_LISTS_PER_PART}"))
    )


def _large_library_lists(artists: DataFrame, top_k: int, min_shared: int) -> DataFrame:
    """Return the ``partners`` that could reach each artist's top k through large libraries alone.

    These depend only on the artist's bitmask, so they are computed once per mask.
    """
    eligible = artists.filter(f"bit_count(mask) >= {min_shared}")
    candidates = (
        top_rows(eligible, ["mask"], ["code"], top_k)
        .selectExpr("code", f"explode(sequence(0, {_MASK})) AS mask")
        .withColumn("overlap", expr("bit_count(code & mask)"))
        .filter(f"overlap >= {min_shared}")
    )
    top_candidates = top_rows(candidates, ["mask"], [desc("overlap"), "code"], top_k)
    lists = top_candidates.groupBy("mask").agg(expr("collect_list(code) AS partners"))
    return lookup(eligible, lists, "mask").selectExpr(
        "code", "shards", "partners", "0 AS weight"
    )


def _count_partners(lists: DataFrame) -> DataFrame:
    shard_partners = "filter(partners, code -> pmod(hash(code), shards) = shard)"
    mask_overlap = f"bit_count(code & partner & {_MASK})"
    return (
        lists.selectExpr("*", "explode(sequence(0L, shards - 1)) AS shard")
        .selectExpr(
            "code",
            "shard",
            "weight",
            f"if(shards = 1, partners, {shard_partners}) AS partners",
        )
        .repartition(shuffle_partitions(lists.sparkSession), "code", "shard")
        .selectExpr("code", "shard", "weight", "explode(partners) AS partner")
        .groupBy("code", "shard", "partner")
        .agg(expr(f"sum(weight) + {mask_overlap} AS shared_libraries"))
    )
