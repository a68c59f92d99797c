"""People behind the aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.linkage import linked_groups


def contacts(registrations: DataFrame) -> DataFrame:
    """Every alias with each address and telephone that it registered with, one per row. Case
    doesn't matter in addresses, nor do spaces around either; blank ones are left out."""
    values = {"correo": F.lower(F.trim("correo_electronico")), "telefono": F.trim("telefono")}
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()])
    return (registrations.where("alias != ''").select("alias", F.explode(kinds).alias("contact"))
            .where("contact.value != ''").distinct())


def linked_accounts(registrations: DataFrame, memberships: DataFrame) -> DataFrame:
    """Aliases of people who registered under several: the person's smallest alias, their number
    of aliases and the games where two or more of these hold a seat."""
    people = linked_groups(contacts(registrations), "alias", "contact").withColumnRenamed("leader", "persona")
    several = people.groupBy("persona").agg(F.count("*").alias("n_alias")).where("n_alias > 1")
    seats = memberships.select("alias", "codigo_partida").distinct().join(people, "alias")
    double = (seats.groupBy("persona", "codigo_partida").count().where("count > 1")
              .groupBy("persona").agg(F.count("*").alias("partidas_dobles")))
    return people.join(several, "persona").join(double, "persona", "left").select(
        "alias", "persona", "n_alias", F.coalesce("partidas_dobles", F.lit(0)).cast("long").alias("partidas_dobles"))
