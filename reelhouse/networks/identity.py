"""Identity resolution: group customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelhouse.functions.text import identifying_phone, mailbox
from reelhouse.operators.dedupe import deduplicate_snapshot
from reelhouse.operators.joins import lookup_join
from reelhouse.schema import CUSTOMERS
from reelhouse.storage.scratch import delete_spilled_tables, spill


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `label`, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(col("node").alias(column), col("label").alias("_new"))
    labelled = lookup_join(df, label_lookup, column, "left")
    return labelled.withColumn(column, coalesce("_new", column)).select(df.columns)


def _label_by_min_hash_neighbour(edges: DataFrame, seed: str) -> DataFrame:
    """Label each `node` with the lowest-hash node among itself and its neighbours."""

    def hash_node(node: str) -> Column:
        return xxhash64(node, lit(seed))

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_node.alias("label")
        )
        .groupBy("node")
        .agg(min_by("label", hash_node("label")).alias("label"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component `label` to every `node` in the edge list (`a`, `b`).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the
    lowest-hash node in its neighbourhood. Reseeding the hash on every pass shrinks any graph,
    including long chains, by a constant factor, so the number of passes is logarithmic and each
    is cheaper than the last.
    """
    label_history, edges = [], spill(edges)
    while not (label_history and edges.isEmpty()):
        labels = spill(
            _label_by_min_hash_neighbour(edges, seed=f"pass {len(label_history)}")
        )
        label_history.append(labels)
        contracted = _relabel(_relabel(edges, "a", labels), "b", labels).where("a <> b")
        next_edges = spill(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        delete_spilled_tables(edges)
        edges = next_edges
    for prev_labels in reversed(label_history[:-1]):
        labels = _relabel(prev_labels, "label", labels)
    components = spill(labels)
    delete_spilled_tables(edges, *label_history)
    return components


def identity_groups(customers: DataFrame) -> DataFrame:
    """Map each account to the lowest customer id transitively linked to it by email or phone.

    Accounts that share a contact are linked to the lowest id among them rather than pairwise.
    """
    accounts = spill(
        deduplicate_snapshot(customers, CUSTOMERS).select(
            col("customer_id").alias("node"),
            mailbox(col("email")).alias("mailbox"),
            identifying_phone(col("phone_number")).alias("phone"),
        )
    )
    contacts = accounts.select(
        col("node").alias("a"), explode(array("mailbox", "phone")).alias("contact")
    ).dropna()
    contact_stats = contacts.groupBy("contact").agg(
        F.min("a").alias("b"), count("*").alias("holders")
    )
    edges = lookup_join(contacts, contact_stats.where(col("holders") > 1), "contact")
    components = connected_components(edges.select("a", "b").where("a <> b"))
    identities = components.groupBy("label").agg(
        F.min("node").alias("person_id"), count("*").alias("accounts")
    )
    return accounts.join(
        lookup_join(components, identities, "label"), "node", "left"
    ).select(
        col("node").alias("customer_id"),
        coalesce("person_id", "node").alias("person_id"),
        coalesce("accounts", lit(1)).alias("accounts"),
    )
