"""Graph analysis of the staff mail network, where edges connect mutual contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.operators import graph
from citytally.plans.mail.contacts import STAFF_DOMAIN, find_mutual_contacts
from citytally.sources.scratch import checkpoint


def _build_edges(mails: DataFrame, domain: str) -> DataFrame:
    return find_mutual_contacts(mails, domain).toDF("a", "b")


def trios(mails: DataFrame, domain: str = STAFF_DOMAIN) -> DataFrame:
    """Return the triangles in the mutual contact graph, with names sorted within each row."""
    name_columns = (
        F.get("nodes", index).alias(f"name_{suffix}")
        for index, suffix in enumerate("abc")
    )
    return graph.find_triangles(_build_edges(mails, domain)).select(*name_columns)


def find_contact_components(mails: DataFrame, domain: str = STAFF_DOMAIN) -> DataFrame:
    """Return the connected component of each `person` in the mutual contact graph.

    `circle` identifies the component by its minimum name, and `circle_size` is its node count.
    """
    components = graph.connected_components(_build_edges(mails, domain))
    return components.select("node", "component", "size").toDF(
        "person", "circle", "circle_size"
    )


def compute_distances_from_hub(
    mails: DataFrame, domain: str = STAFF_DOMAIN
) -> DataFrame:
    """Return the shortest-path distance in `hops` from the hub to each reachable `person`.

    The hub is the node with the highest degree. Ties are broken by name, ascending.
    """
    edges = checkpoint(_build_edges(mails, domain))
    hub = graph.compute_degrees(edges).orderBy(F.desc("degree"), "node").limit(1)
    return graph.compute_hop_distances(edges, hub).withColumnRenamed("node", "person")
