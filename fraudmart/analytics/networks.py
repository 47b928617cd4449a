"""Graph analysis of clients linked by a shared passport or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fraudmart.operators import graph
from fraudmart.operators.rows import union_by_name
from fraudmart.operators.skew import SkewProfile, lookup
from fraudmart.storage.scratch import materialize

# Placeholder for an unknown phone number; ignored when linking clients.
PLACEHOLDER_PHONE = "+0 000 000-00-00"


def find_shared_identifiers(clients: DataFrame) -> DataFrame:
    """Return ``client_id`` and ``identifier`` for passports and phones shared by multiple clients.

    ``first_holder`` is the minimum client ID with that identifier. Linking clients through
    identifiers requires one row per client, whereas linking them directly requires one per pair.
    """
    client_identifiers = clients.selectExpr(
        "client_id",
        "stack(2, 'passport:' || nullif(passport_num, ''),"
        f" 'phone:' || nullif(nullif(phone, ''), '{PLACEHOLDER_PHONE}')) AS identifier",
    ).dropna()
    identifier_stats = client_identifiers.groupBy("identifier").agg(
        F.min("client_id").alias("first_holder"), count("*").alias("holders")
    )
    shared_identifiers = SkewProfile(client_identifiers, "client_id").join(
        client_identifiers, identifier_stats.filter("holders > 1"), "identifier"
    )
    return materialize(shared_identifiers.drop("holders"), "shared-identifiers")


def group_linked_clients(clients: DataFrame) -> DataFrame:
    """Return each client's connected component: its ``group_id`` (minimum client ID) and size."""
    edges = find_shared_identifiers(clients).selectExpr(
        "client_id AS src", "first_holder AS dst"
    )
    non_root_members = graph.connected_components(edges).toDF("client_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = union_by_name(
        [
            SkewProfile(non_root_members, "client_id").join(
                non_root_members, group_sizes, "group_id"
            ),
            group_sizes.selectExpr("group_id AS client_id", "*"),
        ]
    )
    return clients.join(members, "client_id", "left").selectExpr(
        "client_id",
        "coalesce(group_id, client_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def compute_blacklist_distances(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return the nearest blacklisted client and hop count for each client connected to one.

    Ties are broken by the lowest client ID.
    """
    passports = blacklist.select("passport_num").distinct()
    blacklisted_clients = lookup(
        clients, passports, "passport_num", "left_semi", row_id="client_id"
    )
    shared_identifiers = find_shared_identifiers(clients)
    # Nodes are identifiers. A client whose passport and phone are both shared forms an edge.
    edges = shared_identifiers.groupBy("client_id").agg(
        F.min("identifier").alias("src"), F.max("identifier").alias("dst")
    )
    seeds = shared_identifiers.join(blacklisted_clients, "client_id", "left_semi")
    seeds = seeds.selectExpr("identifier AS node", "client_id AS seed")
    identifier_distances = graph.find_nearest_seeds(edges, seeds).selectExpr(
        "node AS identifier", "int(distance + 1) AS distance", "seed AS nearest_listed"
    )
    candidate_paths = union_by_name(
        [
            blacklisted_clients.selectExpr(
                "client_id", "0 AS distance", "client_id AS nearest_listed"
            ),
            lookup(
                shared_identifiers,
                identifier_distances,
                "identifier",
                row_id="client_id",
            ),
        ]
    )
    shortest_paths = candidate_paths.groupBy("client_id").agg(
        expr("min(struct(distance, nearest_listed)) AS way")
    )
    return shortest_paths.select("client_id", "way.*")
