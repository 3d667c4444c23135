"""The team-opponent graph, for iterative message-passing algorithms."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.operators.joins import Lookup
from matchcast.session import get_iteration_partitions
from matchcast.sources.scratch import materialize, materialize_measured

_TEAM_JOIN_KEYS = {"team": "team"}
_OPPONENT_JOIN_KEYS = {"team": "opponent"}


class TeamGraph:
    """A graph whose edges are partitioned once, cached for a `with` block, and never reshuffled.

    `edges` has one row per `team` and `opponent`, in both directions; all other columns are
    numeric. Names are replaced by integer IDs, which are much cheaper join keys. `teams` holds each
    `team` ID with its `name` and the sums over its edges.

    If there are few enough teams to broadcast their values for all the expected `steps`, the edges
    are partitioned by team, so aggregation needs no shuffle. Otherwise they are partitioned into a
    square 2D grid by team and opponent. Each value is then replicated to one grid column, each sum
    is aggregated from one grid row, and a hot team's edges are spread along both.
    """

    def __init__(self, edges: DataFrame, steps: int = 1):
        edges, metrics = materialize_measured(edges, rows=F.count("*"))
        num_partitions = get_iteration_partitions(edges.sparkSession, metrics["rows"])
        teams, edges = _with_integer_ids(edges)
        self.teams = teams.table
        if teams.in_loop(steps).fits_broadcast:
            self._width = None
            self._edges = edges.repartition(num_partitions, "team")
        else:
            self._width = max(2, math.ceil(math.sqrt(num_partitions)))
            self._edges = self._in_cells(edges, self._band("team"))

    def __enter__(self) -> "TeamGraph":
        # Query plans can rely on the partitioning only after the cache has been materialized.
        self._edges.persist().count()
        return self

    def __exit__(self, *error) -> None:
        self._edges.unpersist()

    def gather(self, values: DataFrame, agg_expr: Column) -> DataFrame:
        """Join each edge to its opponent's row in `values` and aggregate by team.

        `values` must have a row for every team, with a `team` column and one numeric column.
        """
        if self._width:
            all_buckets = F.explode(F.sequence(F.lit(0), F.lit(self._width - 1)))
            replicated_df = values.withColumnRenamed("team", "opponent").withColumn(
                "band", all_buckets
            )
            partitioned_df = (
                self._in_cells(replicated_df, F.col("band"))
                .drop("band")
                .hint("shuffle_hash")
            )
            joined_df = self._edges.join(partitioned_df, ["cell", "opponent"], "left")
        else:
            joined_df = Lookup(values, fits_broadcast=True).attach(
                self._edges, _OPPONENT_JOIN_KEYS, "team"
            )
        return joined_df.groupBy("team").agg(agg_expr)

    def _band(self, node_col: str) -> Column:
        return F.pmod(F.hash(node_col), F.lit(self._width))

    def _in_cells(self, df: DataFrame, team_bucket: Column) -> DataFrame:
        grid_df = df.withColumn(
            "cell", team_bucket * self._width + self._band("opponent")
        )
        return grid_df.repartitionById(self._width**2, "cell")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `team` with a `group` that identifies its connected component.

    `edges` must list each edge in both directions. Each step contracts every node into the
    neighbour with the smallest hash, which shrinks the graph by a constant factor on average, so
    even a long path takes a logarithmic number of steps (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges = materialize(edges.select("team", "opponent").distinct())
    mappings: list[Lookup] = []
    for step in count():
        mappings.append(Lookup.of(_select_representatives(edges, step)))
        edges, metrics = materialize_measured(
            _contract_edges(edges, mappings[-1]), edges=F.count("*")
        )
        if not metrics["edges"]:
            break

    # Resolve backwards from the last, smallest mapping, so the full team list is joined only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = components.renamed({"group": "final"}).attach(
            mapping.table, {"team": "group"}, "team"
        )
        resolved_df = joined_df.select(
            "team", F.coalesce("final", "group").alias("group")
        )
        components = Lookup(resolved_df, mapping.fits_broadcast)
    return materialize(components.table)


def _with_integer_ids(edges: DataFrame) -> tuple[Lookup, DataFrame]:
    """Return a lookup of team IDs and edge totals, and the edges with names replaced by those IDs."""
    value_cols = edges.drop("team", "opponent").columns
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    team_totals = edges.groupBy(F.col("team").alias("name")).agg(*sum_exprs)
    teams = Lookup.of(team_totals.withColumn("team", F.monotonically_increasing_id()))
    for node_col, other_col in (("team", "opponent"), ("opponent", "team")):
        id_lookup = teams.select("name", F.col("team").alias(f"{node_col}_id"))
        edges = id_lookup.attach(edges, {"name": node_col}, other_col)
    indexed_edges = edges.select("team_id", "opponent_id", *value_cols)
    return teams, indexed_edges.toDF("team", "opponent", *value_cols)


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(step)).alias("draw"),
            F.col(node_col).alias("node"),
        )

    min_hash_node = F.min(F.least(hash_node("team"), hash_node("opponent")))
    return edges.groupBy("team").agg(min_hash_node["node"].alias("group"))


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    edges = mapping.renamed({"group": "from"}).attach(
        edges, _TEAM_JOIN_KEYS, "opponent"
    )
    edges = mapping.renamed({"group": "to"}).attach(edges, _OPPONENT_JOIN_KEYS, "team")
    cross_group_edges = edges.filter(F.col("from") != F.col("to"))
    return cross_group_edges.select(
        F.col("from").alias("team"), F.col("to").alias("opponent")
    ).distinct()
