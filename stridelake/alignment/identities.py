"""Identity resolution: cluster related accounts that have different emails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count

from stridelake.functions.text import normalize_phone, normalize_key
from stridelake.operators.graphs import connected_components
from stridelake.operators.joins import lookup_join
from stridelake.operators.rows import explode_records, present
from stridelake.plans.zones import has_research_consent
from stridelake.sources.scratch import materialize


def _build_identity_edges(records: DataFrame) -> DataFrame:
    """Link each account to the smallest email with the same normalized email or phone (n - 1 edges per group of n)."""
    identifier_cols = ["kind", "value"]
    normalized_values = {
        "email": normalize_key("email"),
        "phone": normalize_phone("phone"),
    }
    exploded_identifiers = explode_records(
        {"kind": kind, "value": value} for kind, value in normalized_values.items()
    )
    identifiers = records.select("email", exploded_identifiers).filter(present("value"))
    groups = identifiers.groupBy(*identifier_cols).agg(
        F.min("email").alias("least"), F.max("email").alias("greatest")
    )
    shared_identifiers = groups.filter(col("least") != col("greatest")).drop("greatest")
    return (
        lookup_join(identifiers, shared_identifiers, identifier_cols)
        .filter(col("email") != col("least"))
        .select("email", "least")
    )


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by the same normalized email or phone number.

    Each cluster is identified by its smallest email. `mixed_consent` flags clusters with both consenting and
    non-consenting accounts, where one person's data may be both used and withheld.
    """
    records = customers.filter(present("email"))
    components = connected_components(
        materialize(_build_identity_edges(records))
    ).withColumnRenamed("node", "email")
    accounts = materialize(
        records.groupBy("email")
        .agg(bool_or(has_research_consent()).alias("consenting"))
        .join(components, "email", "left")
        .withColumn("component", coalesce("component", "email"))
    )
    clusters = accounts.groupBy("component").agg(
        F.min("email").alias("cluster_email"),
        count("*").alias("cluster_size"),
        (bool_or("consenting") & ~bool_and("consenting")).alias("mixed_consent"),
    )
    return lookup_join(accounts, clusters, ["component"]).drop(
        "component", "consenting"
    )
