"""Matching typed names against the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.names import normalise_name


def registry_names(registry: DataFrame) -> DataFrame:
    """(district_id, state_key, name_key) for the canonical name and every alias of a district."""
    names = F.array_union(F.array(F.col("district")), F.coalesce(F.col("aliases"), F.array().cast("array<string>")))
    return registry.select("district_id", normalise_name(F.col("state")).alias("state_key"),
                           F.explode(F.array_distinct(F.transform(names, normalise_name))).alias("name_key"))


def registry_name_index(registry: DataFrame) -> DataFrame:
    """(state_key, name_key) -> the smallest and the largest id of the districts known by that name.

    A district is known by its canonical name and every alias.  The two ids
    are all the matching needs (equal ids mean a match, different ones
    ambiguity), so no id list is gathered or counted and a name shared by many
    districts costs no more than any other; the aggregation combines map-side.
    """
    return (registry_names(registry).groupBy("state_key", "name_key")
            .agg(F.min("district_id").alias("first_id"), F.max("district_id").alias("last_id")))


def match_to_registry(rows: DataFrame, registry: DataFrame, state: str = "state",
                      name: str = "district") -> DataFrame:
    """Attach district_id and a status to every row by normalised names.

    status: 'no_state' (state null or blank), 'matched' (exactly one
    district), 'ambiguous' (several) or 'unmatched' (none).  Each input row
    meets at most one index row, so the join never multiplies rows.
    """
    index = registry_name_index(registry)
    keyed = rows.withColumn("state_key", normalise_name(F.col(state))).withColumn(
        "name_key", normalise_name(F.col(name)))
    no_state = F.col("state_key").isNull() | (F.col("state_key") == "")
    # Rows without a state cannot match; keeping them out of the join keeps
    # null keys from piling up in one join partition.
    stated = keyed.where(~no_state).join(index, ["state_key", "name_key"], "left")
    one = F.col("first_id") == F.col("last_id")
    stated = stated.withColumn(
        "status", F.when(one, F.lit("matched")).when(~one, F.lit("ambiguous"))
        .otherwise(F.lit("unmatched"))).withColumn(
        "district_id", F.when(one, F.col("first_id")))
    stateless = (keyed.where(no_state).withColumn("status", F.lit("no_state"))
                 .withColumn("district_id", F.lit(None).cast("long")))
    return stated.drop("first_id", "last_id").unionByName(stateless).drop("state_key", "name_key")


def one_letter_less(name: Column) -> Column:
    """The name itself and every form of it with one character removed."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_union(F.array(name), F.when(F.length(name) > 0, shorter).otherwise(F.array().cast("array<string>")))


def halves(name: Column, length: Column) -> Column:
    """The first half and the second half of a name of ``length`` characters, the other half blanked out."""
    first = F.floor(length / 2).cast("int")
    blank = F.lit("*")
    return F.array(F.rpad(F.left(name, first), length, blank), F.lpad(F.right(name, length - first), length, blank))


def misspelt_matches(keys: DataFrame, registry: DataFrame) -> DataFrame:
    """For distinct (state_key, name_key): how many districts have a name one letter off.

    Two names at most one letter apart share a form with one character removed, so they
    meet in an equality join and no state's names are compared pair by pair.  They also
    share a half, since one letter changes only one of them.  Registry names that share
    no half with a key are dropped first: two halves per name are far fewer than its
    forms.  Returns the keys with ``candidates`` and, when there is exactly one, its
    district_id.
    """
    forms = keys.select("*", F.explode(one_letter_less(F.col("name_key"))).alias("_form"))
    # A key's counterpart may be a letter shorter or longer, which moves its middle.
    lengths = F.explode(F.array(*(F.length("name_key") + more for more in (-1, 0, 1))))
    wanted = keys.select("*", lengths.alias("_length")).select(
        "state_key", F.explode(halves(F.col("name_key"), F.col("_length"))).alias("_half"))
    known = registry_names(registry).withColumnRenamed("name_key", "_known")
    known = (known.select("*", F.explode(halves(F.col("_known"), F.length("_known"))).alias("_half"))
             .join(wanted, ["state_key", "_half"], "left_semi"))
    known = known.select("district_id", "state_key", "_known", F.explode(one_letter_less(F.col("_known"))).alias("_form"))
    close = forms.join(known, ["state_key", "_form"]).where(F.levenshtein("name_key", "_known") == 1)
    count = F.count_distinct("district_id")
    return close.groupBy("state_key", "name_key").agg(
        count.alias("candidates"), F.when(count == 1, F.min("district_id")).alias("district_id"))
