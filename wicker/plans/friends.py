"""Friend-list jobs over ``person:friend1,friend2`` lines.

A line is valid when it holds ``:`` with a non-empty person before the first one; its list runs
up to any next ``:`` and splits on ``,``, empty names dropped. Names are exact, case-sensitive
strings. Each edge (person, friend) counts once, and a person on several lines gets the union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicker.operators import graph as G
from wicker.operators.aggregates import collect_sorted
from wicker.operators.communities import communities
from wicker.operators.ordering import top_k_per_group
from wicker.operators.pairs import pair_totals
from wicker.sources.delimited import parse_adjacency, rejected, valid
from wicker.sources.store import VersionedFolder
from wicker.sources.tables import read_lines, read_table

SIMILARITY_THRESHOLD = 0.5

# ---------------------------------------------------------------- check SQL: DuckDB statements of each query's result

_VALID = """
SELECT split_part(value, ':', 1) AS person, string_split(split_part(value, ':', 2), ',') AS friends
FROM friend_lines WHERE contains(value, ':') AND split_part(value, ':', 1) <> ''
"""

_EDGES = f"""
SELECT DISTINCT person, friend FROM (SELECT person, unnest(friends) AS friend FROM ({_VALID})) WHERE friend <> ''
"""

_PERSONS = f"SELECT DISTINCT person FROM ({_VALID})"

SHARED_FRIEND_PAIRS_SQL = f"""
WITH e AS ({_EDGES})
SELECT a.person AS person_a, b.person AS person_b, a.friend
FROM e a JOIN e b ON a.friend = b.friend AND a.person < b.person
"""

COMMON_FRIENDS_SQL = f"""
SELECT person_a, person_b, array_to_string(list_sort(list(friend)), ',') AS friends, count(*)::BIGINT AS n_friends
FROM ({SHARED_FRIEND_PAIRS_SQL}) GROUP BY person_a, person_b
"""

FRIEND_RECOMMENDATIONS_SQL = f"""
WITH e AS ({_EDGES}), pairs AS (
  SELECT person_a AS p, person_b AS q, count(*) AS c FROM ({SHARED_FRIEND_PAIRS_SQL}) GROUP BY ALL
  UNION ALL
  SELECT person_b, person_a, count(*) FROM ({SHARED_FRIEND_PAIRS_SQL}) GROUP BY ALL
)
SELECT p AS person, (row_number() OVER (PARTITION BY p ORDER BY c DESC, q))::INTEGER AS rank, q AS candidate, c::BIGINT AS common
FROM pairs WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.person = pairs.p AND e.friend = pairs.q)
QUALIFY rank <= 5
"""

RECIPROCAL_FRIENDSHIPS_SQL = f"""
WITH e AS ({_EDGES})
SELECT a.person AS person_a, a.friend AS person_b FROM e a JOIN e b ON a.person = b.friend AND a.friend = b.person
WHERE a.person < a.friend
"""

FRIEND_DEGREE_STATS_SQL = f"""
WITH e AS ({_EDGES}), names AS (SELECT person AS name FROM ({_PERSONS}) UNION SELECT friend FROM e)
SELECT name, (SELECT count(*) FROM e WHERE e.person = names.name)::BIGINT AS out_degree,
       (SELECT count(*) FROM e WHERE e.friend = names.name)::BIGINT AS in_degree
FROM names
"""

ADJACENCY_LISTS_SQL = f"""
WITH e AS ({_EDGES})
SELECT p.person, coalesce(array_to_string(list_sort(list(e.friend) FILTER (WHERE e.friend IS NOT NULL)), ','), '') AS friends,
       count(e.friend)::BIGINT AS n_friends
FROM ({_PERSONS}) p LEFT JOIN e ON p.person = e.person GROUP BY p.person
"""

FRIEND_TRIANGLE_COUNT_SQL = f"""
WITH e AS ({_EDGES}), u AS (
  SELECT DISTINCT least(person, friend) AS a, greatest(person, friend) AS b FROM e WHERE person <> friend
), t AS (
  SELECT x.a, x.b, y.b AS c FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN u z ON z.a = x.b AND z.b = y.b
)
SELECT name, count(*)::BIGINT AS triangles FROM (SELECT unnest([a, b, c]) AS name FROM t) GROUP BY name
"""

FRIEND_CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
names AS (SELECT person AS name FROM ({_PERSONS}) UNION SELECT friend FROM e),
adj AS (SELECT person AS s, friend AS d FROM e WHERE person <> friend UNION SELECT friend, person FROM e WHERE person <> friend),
reach(name, r) AS (
  SELECT name, name FROM names
  UNION
  SELECT reach.name, adj.d FROM reach JOIN adj ON reach.r = adj.s
)
SELECT name, min(r) AS component FROM reach GROUP BY name
"""

# ---------------------------------------------------------------- library


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed friend lines of ``friend_lines`` (with ``reason``)."""
    return parse_adjacency(read_table(spark, data_dir, "friend_lines").select("path", "byte_offset", "value"))


def edges_of(parsed: DataFrame) -> DataFrame:
    """Distinct ``(person, friend)`` edges of the valid lines."""
    return valid(parsed).select("person", F.explode("friends").alias("friend")).distinct()


def persons_of(parsed: DataFrame) -> DataFrame:
    """Distinct persons of the valid lines (including those with empty lists)."""
    return valid(parsed).select("person").distinct()


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges_of(adjacency(spark, data_dir))


def names_of(parsed: DataFrame) -> DataFrame:
    """Every vertex: persons of valid lines and every listed friend."""
    e = edges_of(parsed)
    return persons_of(parsed).select(F.col("person").alias("name")).union(e.select(F.col("friend").alias("name"))).distinct()


def shared_friend_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of people with each friend they both list."""
    return G.shared_neighbour_pairs(edges(spark, data_dir))


def common_friends(edge_df: DataFrame) -> DataFrame:
    """Per pair sharing a friend: the sorted, comma-joined shared friends and their number."""
    totals = [collect_sorted("friend").alias("friends"), F.count(F.lit(1)).alias("n_friends")]
    return pair_totals(edge_df.select("person", "friend").distinct(), "friend", "person", totals)


def common_friends_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of people sharing a listed friend, all the friends they share."""
    return common_friends(edges(spark, data_dir))


def run_shared_friend_pairs_job(spark: SparkSession, input_path: str, output_root: str, quarantine_root: str) -> tuple[str, str]:
    """Publish ``a-b<TAB>friend`` lines; lines without a colon or person go to the quarantine."""
    parsed = parse_adjacency(read_lines(spark, input_path))
    bad = VersionedFolder(quarantine_root).publish_parquet(rejected(parsed, "friend_lines"))
    pairs = G.shared_neighbour_pairs(edges_of(parsed))
    out = VersionedFolder(output_root).publish_text(
        pairs.select(F.concat(F.col("person_a"), F.lit("-"), F.col("person_b"), F.lit("\t"), F.col("friend")).alias("value"))
    )
    return out, bad


def run_common_friends_job(spark: SparkSession, input_path: str, output_root: str, quarantine_root: str) -> tuple[str, str]:
    """One plan from friend lines to ``a-b<TAB>f1,f2`` lines; invalid lines are quarantined."""
    parsed = parse_adjacency(read_lines(spark, input_path))
    bad = VersionedFolder(quarantine_root).publish_parquet(rejected(parsed, "friend_lines"))
    pairs = common_friends(edges_of(parsed))
    out = VersionedFolder(output_root).publish_text(
        pairs.select(F.concat(F.col("person_a"), F.lit("-"), F.col("person_b"), F.lit("\t"), F.col("friends")).alias("value"))
    )
    return out, bad


def friend_recommendations_query(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` people each person does not list, ranked by the number of shared friends."""
    e = edges(spark, data_dir)
    counts = pair_totals(e, "friend", "person", [F.count(F.lit(1)).alias("common")])
    both = counts.select(F.col("person_a").alias("person"), F.col("person_b").alias("candidate"), "common").unionByName(
        counts.select(F.col("person_b").alias("person"), F.col("person_a").alias("candidate"), "common")
    )
    listed = e.select(F.col("person"), F.col("friend").alias("candidate"))
    fresh = both.join(listed, ["person", "candidate"], "left_anti")
    ranked = top_k_per_group(fresh, ["person"], [F.col("common").desc(), F.col("candidate").asc()], k)
    return ranked.select("person", F.col("rank").cast("int"), "candidate", "common")


def reciprocal_friendships_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of people who list each other.

    Both directions of a pair meet in one aggregation keyed by the ordered pair; a pair is
    mutual when both directions are present.
    """
    e = edges(spark, data_dir).where(F.col("person") != F.col("friend"))
    return (
        e.groupBy(F.least("person", "friend").alias("person_a"), F.greatest("person", "friend").alias("person_b"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 2)
        .select("person_a", "person_b")
    )


def friend_degree_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: distinct friends it lists and distinct people listing it."""
    parsed = adjacency(spark, data_dir)
    e = edges_of(parsed)
    rows = (
        persons_of(parsed).select(F.col("person").alias("name"), F.lit(0).alias("o"), F.lit(0).alias("i"))
        .unionByName(e.select(F.col("person").alias("name"), F.lit(1).alias("o"), F.lit(0).alias("i")))
        .unionByName(e.select(F.col("friend").alias("name"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    )
    return rows.groupBy("name").agg(F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree"))


def adjacency_lists_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted, duplicate-free friend list per person (empty text for an empty list)."""
    parsed = adjacency(spark, data_dir)
    lists = edges_of(parsed).groupBy("person").agg(
        collect_sorted("friend").alias("friends"), F.count(F.lit(1)).alias("n_friends")
    )
    return persons_of(parsed).join(lists, "person", "left").select(
        "person", F.coalesce("friends", F.lit("")).alias("friends"), F.coalesce("n_friends", F.lit(0)).cast("bigint").alias("n_friends")
    )


def friend_triangle_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of friendship triangles through each name (either direction joins two names)."""
    return G.triangle_counts(edges(spark, data_dir), "person", "friend")


def friend_connected_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name with the smallest name of its connected group."""
    parsed = adjacency(spark, data_dir)
    e = edges_of(parsed).select(F.col("person").alias("src"), F.col("friend").alias("dst"))
    return G.connected_components(names_of(parsed), e)


def friend_communities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name with its community: many friendships inside, few to the outside."""
    parsed = adjacency(spark, data_dir)
    e = edges_of(parsed).select(F.col("person").alias("src"), F.col("friend").alias("dst"))
    return communities(names_of(parsed), e)


def friend_pagerank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over who lists whom (self-edges dropped, damping 0.85)."""
    parsed = adjacency(spark, data_dir)
    e = edges_of(parsed).select(F.col("person").alias("src"), F.col("friend").alias("dst"))
    return G.pagerank(names_of(parsed), e)


def most_listed_name(edge_df: DataFrame) -> str | None:
    """The name listed by the most distinct persons, ties to the smallest name."""
    best = (
        edge_df.groupBy("friend").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("friend").asc())
        .limit(1)
        .first()
    )
    return None if best is None else best["friend"]


def friend_hop_distance_query(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Fewest friend-list steps from ``source`` (default: the most listed name) to each reachable name."""
    e = edges(spark, data_dir)
    source = source if source is not None else most_listed_name(e)
    if source is None:
        return spark.createDataFrame([], "name string, hops int")
    return G.hop_distances(e.select(F.col("person").alias("src"), F.col("friend").alias("dst")), source)


def approx_friend_similarity_query(spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Pairs of people whose friend lists have Jaccard similarity at least ``threshold`` (exact values)."""
    return G.jaccard_pairs(edges(spark, data_dir), threshold)
