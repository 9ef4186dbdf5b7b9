"""Companies connected by the officers they share, directly or through other companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import components, stored


def connected_companies(companies: DataFrame, officers: DataFrame, person: Column) -> DataFrame:
    """``companies`` (``company_number``, ``title``) with the group that shared officers put each one in.

    ``person`` tells which person a row of ``officers`` appoints to ``company_number``. Returns ``group_id``
    (the group's lowest company number), ``group_size`` and ``shared_officers``, the number of the
    company's own officers who also serve another company. Appointments to unregistered companies and
    those without a person link nothing; repeated rows count once.

    A person links each of their companies to the lowest one. That connects the same companies as all
    pairs would, with one row per appointment.
    """
    companies = companies.select("company_number", "title").distinct()
    registered = companies.select("company_number").distinct()
    serving = stored(officers.select("company_number", person.alias("person")).where("person is not null").distinct()
                     .join(registered, "company_number", "left_semi"), "appointments")
    several = (serving.groupBy("person").agg(F.min("company_number").alias("lowest"), F.count("*").alias("companies"))
               .where("companies > 1").select("person", "lowest"))
    shared = stored(serving.join(several, "person"), "shared-officers")
    groups = components(shared.select(F.col("company_number").alias("a"), F.col("lowest").alias("b")))
    sizes = groups.groupBy("component").agg((F.count("*") + 1).alias("group_size"))  # its lowest company is not listed
    own = shared.groupBy("company_number").agg(F.count("*").alias("shared_officers"))
    return (companies.join(groups.withColumnRenamed("node", "company_number"), "company_number", "left")
            .withColumn("component", F.coalesce("component", "company_number")).join(sizes, "component", "left")
            .join(own, "company_number", "left")
            .select("company_number", "title", F.col("component").alias("group_id"),
                    F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                    F.coalesce("shared_officers", F.lit(0)).cast("bigint").alias("shared_officers")))
