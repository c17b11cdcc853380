"""Resolve the scope hierarchy: resource groups, subscriptions and nested management groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    regexp_extract,
    struct,
    transform,
)

from costlake.functions.text import ascii_lower, empty_as_null
from costlake.operators.skew import prepare_for_skew_join
from costlake.storage import materialize

# The three scope formats that map to hierarchy nodes, ignoring leading and trailing slashes.
_SUBSCRIPTION_SCOPE = r"\A/*subscriptions/([^/]+)(?:/resourceGroups/([^/]+))?/*\z"
_GROUP_SCOPE = r"\A/*providers/[^/]+/managementGroups/([^/]+)/*\z"


def group_ancestors(groups: DataFrame) -> DataFrame:
    """Return all ``(group_id, ancestor_id)`` pairs with their minimum ``hops``, except self-pairs.

    Computes the transitive closure with self-joins that double the path length, so depth *d* takes
    about log2(*d*) iterations. Stops once no shortest path reaches the current maximum length,
    which guarantees termination even with cycles.
    """
    paths = groups.filter("group_id <> parent_group_id").select(
        "group_id", col("parent_group_id").alias("ancestor_id"), lit(1).alias("hops")
    )
    max_hops = 1
    while not (frontier := paths.filter(col("hops") == max_hops)).isEmpty():
        next_paths = paths.toDF("ancestor_id", "further_id", "further_hops")
        extended_paths = frontier.join(next_paths, "ancestor_id").select(
            "group_id", "further_id", col("hops") + col("further_hops")
        )
        shortest_paths = (
            paths.union(extended_paths)
            .filter("group_id <> ancestor_id")
            .groupBy("group_id", "ancestor_id")
            .agg(F.min("hops").alias("hops"))
        )
        paths = materialize(shortest_paths, "group-paths")
        max_hops *= 2
    return paths


def _group_node(group_id: Column | str) -> Column:
    return concat(lit("group/"), group_id)


def _subscription_node() -> Column:
    return concat(lit("subscription/"), "subscription_id")


def _resource_group_node() -> Column:
    return concat(lit("resource-group/"), "subscription_id", lit("/"), "resource_group")


def resolve_scope_nodes(
    scopes: DataFrame, *, fold_case: bool = False, keep_others: bool = False
) -> DataFrame:
    """Parse ``scope_id`` into its components and a canonical hierarchy node ID, ``place``.

    Equivalent scope IDs map to the same node; ``fold_case`` also ignores resource group case.
    Scopes outside the hierarchy are dropped, or each get their own node if ``keep_others`` is set.
    """

    def extract_segment(pattern: str, index: int) -> Column:
        return empty_as_null(regexp_extract("scope_id", pattern, index))

    components = {
        "group_id": extract_segment(_GROUP_SCOPE, 1),
        "subscription_id": extract_segment(_SUBSCRIPTION_SCOPE, 1),
        "resource_group": extract_segment(_SUBSCRIPTION_SCOPE, 2),
    }
    if fold_case:
        components["resource_group"] = ascii_lower(components["resource_group"])
    node = coalesce(
        _resource_group_node(), _subscription_node(), _group_node("group_id")
    )
    if keep_others:
        node = coalesce(node, concat(lit("other/"), "scope_id"))
    return (
        scopes.withColumns(components)
        .withColumn("place", node)
        .filter("place IS NOT NULL")
    )


def explode_ancestor_nodes(
    df: DataFrame, subscriptions: DataFrame, groups: DataFrame
) -> DataFrame:
    """Explode each row into its own node and every ancestor (``place``), ``hops`` levels up.

    Each row must have either a ``group_id``, or a ``subscription_id`` and optional ``resource_group``.
    """

    def node_struct(node: Column, hops: Column) -> Column:
        return struct(node.alias("place"), hops.alias("hops"))

    subscription_groups = subscriptions.select(
        "subscription_id", col("group_id").alias("home_id")
    )
    # The size of each ancestor list is bounded by the hierarchy depth.
    ancestors = collect_list(struct("ancestor_id", "hops")).alias("ancestors")
    ancestors_by_group = group_ancestors(groups).groupBy("group_id").agg(ancestors)

    hops_to_subscription = col("resource_group").isNotNull().cast("int")
    hops_to_group = hops_to_subscription + col("subscription_id").isNotNull().cast(
        "int"
    )
    base_nodes = array(
        node_struct(_resource_group_node(), lit(0)),
        node_struct(_subscription_node(), hops_to_subscription),
        node_struct(_group_node("group_id"), hops_to_group),
    )
    ancestor_nodes = transform(
        coalesce("ancestors", array()),
        lambda ancestor: node_struct(
            _group_node(ancestor.ancestor_id), hops_to_group + ancestor.hops
        ),
    )
    passthrough_cols = df.drop(
        "group_id", "subscription_id", "resource_group", "place"
    ).columns
    return (
        df.join(subscription_groups, "subscription_id", "left")
        .withColumn("group_id", coalesce("group_id", "home_id"))
        .join(prepare_for_skew_join(ancestors_by_group), "group_id", "left")
        .select(*passthrough_cols, inline(concat(base_nodes, ancestor_nodes)))
        .filter("place IS NOT NULL")
    )


def find_overlapping_scopes(
    requests: DataFrame, subscriptions: DataFrame, groups: DataFrame
) -> DataFrame:
    """Find scope pairs within each resolved run where ``outer_scope`` contains ``inner_scope``.

    Such a run stores the same charge once per scope. ``hop_count`` is the number of levels between
    the two. Equivalent scope IDs have a count of 0 and are listed once, in code point order.

    Each scope is exploded into its own node and its few ancestors, then joined to the run's scopes
    on the node ID, so unrelated scopes are never paired.
    """
    scopes = resolve_scope_nodes(
        requests.select("run_id", explode("scope_ids").alias("scope_id"))
    )
    outer_scopes = scopes.select(
        "run_id", "place", col("scope_id").alias("outer_scope")
    )
    return (
        explode_ancestor_nodes(scopes, subscriptions, groups)
        .withColumnsRenamed({"scope_id": "inner_scope", "hops": "hop_count"})
        .join(outer_scopes, ["run_id", "place"])
        .filter("hop_count > 0 OR outer_scope < inner_scope")
        .select("run_id", "outer_scope", "inner_scope", "hop_count")
    )
