"""Finding person records that describe the same human."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.components import member_components
from starloom.plans.load import replace_table
from starloom.session import scratch_path
from starloom.sources import Sources

_SPACE_RUN = r"(?U)\s+"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalised_name(first: Column, last: Column) -> Column:
    """First and last name with white space trimmed and collapsed, lower-cased;
    accents and scripts are kept."""
    joined = F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
    return F.lower(F.trim(F.regexp_replace(joined, _SPACE_RUN, " ")))


def normalised_email(e: Column) -> Column:
    """An e-mail address without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(e, _EDGE_SPACE, ""))


def named_emails(src: Sources) -> DataFrame:
    """Each person's normalised name with each of their normalised e-mails."""
    return (src.person
            .select("business_entity_id", normalised_name(F.col("first_name"), F.col("last_name")).alias("name"),
                    F.explode("email_addresses").alias("email"))
            .where(F.col("email").isNotNull())
            .select("business_entity_id", "name", normalised_email(F.col("email")).alias("email")))


def build_duplicate_person_candidates(src: Sources) -> DataFrame:
    """Pairs of persons with equal normalised names sharing a normalised e-mail.

    The result is the pairs themselves; blocking on (name, e-mail) keeps the
    join to records that already agree on both.
    """
    keyed = named_emails(src).distinct()
    a = keyed.select(F.col("business_entity_id").alias("person_id_a"), "name", "email")
    b = keyed.select(F.col("business_entity_id").alias("person_id_b"), "name", "email")
    pairs = a.join(b, ["name", "email"]).where(F.col("person_id_a") < F.col("person_id_b"))
    return pairs.groupBy("person_id_a", "person_id_b").agg(F.min("email").alias("matched_email"))


def identity_links(src: Sources) -> DataFrame:
    """(member, token) pairs: a person and each normalised e-mail or phone number."""
    emails = (src.person.select("business_entity_id", F.explode("email_addresses").alias("e"))
              .where(F.col("e").isNotNull())
              .select(F.col("business_entity_id").alias("member"),
                      F.concat(F.lit("e:"), normalised_email(F.col("e"))).alias("token")))
    phones = (src.person.select("business_entity_id", F.explode("phones").alias("p"))
              .where(F.col("p.number").isNotNull())
              .select(F.col("business_entity_id").alias("member"),
                      F.concat(F.lit("p:"), F.col("p.number")).alias("token")))
    return emails.unionByName(phones)


def build_person_identity_clusters(src: Sources) -> DataFrame:
    """Persons in identity clusters of two or more, linked transitively
    through shared e-mails or phone numbers."""
    components = member_components(identity_links(src))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes.where(F.col("cluster_size") >= 2), "component")
            .select(F.col("member").alias("business_entity_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))


def build_person_master_map(src: Sources) -> DataFrame:
    """(business_entity_id, master_id) of every person: the smallest id among the records of the same human.

    Records with equal name and e-mail belong together, and so do chains of them.
    """
    links = named_emails(src).select(F.col("business_entity_id").alias("member"), F.struct("name", "email").alias("token"))
    found = member_components(links).select(F.col("member").alias("business_entity_id"), "component")
    return (src.person.select("business_entity_id").join(found, "business_entity_id", "left")
            .select("business_entity_id", F.coalesce("component", "business_entity_id").alias("master_id")))


def build_person_master(src: Sources, master_map: DataFrame) -> DataFrame:
    """One record per human: all ids, the name entered last, and all distinct e-mails and phone numbers."""
    def entries(column: str, of) -> Column:
        found = F.filter(F.transform(F.coalesce(F.col(column), F.array()), of), lambda x: x.isNotNull())
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(found))))

    latest = F.max_by(F.struct("first_name", "last_name"), F.struct("modified_date", -F.col("business_entity_id")))
    return (src.person.join(master_map, "business_entity_id").groupBy("master_id")
            .agg(F.array_sort(F.collect_list("business_entity_id")).alias("member_ids"), latest.alias("latest"),
                 entries("email_addresses", normalised_email).alias("email_addresses"),
                 entries("phones", lambda phone: phone["number"]).alias("phone_numbers"))
            .select("master_id", "member_ids", "latest.first_name", "latest.last_name", "email_addresses", "phone_numbers"))


def _shortened(name: Column, edits: int, most: int) -> Column:
    """All distinct texts left when up to ``edits`` code points are deleted from the first ``most`` of a name.

    Two names within that many edits have one of them in common.
    """
    head = F.left(name, F.lit(most))

    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(most))))

    found = last = F.array(head)
    for _ in range(edits):
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        found = F.array_union(found, last)
    return found


def build_misspelt_person_candidates(src: Sources, edits: int = 2, head: int = 14) -> DataFrame:
    """Pairs of persons whose normalised names are at most ``edits`` apart and who share a phone number or a postal code.

    Persons meet where they share such a value and what is left of their names' first ``head`` letters after deletions,
    so a postal code with very many people does not bring all of them together.  Whole names are then compared.
    """
    names = src.person.select(F.col("business_entity_id").alias("id"), normalised_name(F.col("first_name"), F.col("last_name")).alias("name"), "phones")
    phones = (names.select("id", "name", F.explode("phones.number").alias("number")).where("number is not null")
              .select("id", "name", F.struct(F.lit("").alias("country"), F.col("number").alias("value")).alias("shared")))
    postal = (src.person_address.where("postal_code is not null and country_code is not null")
              .select(F.col("business_entity_id").alias("id"), F.struct(F.concat(F.lit("in "), "country_code").alias("country"), F.col("postal_code").alias("value")).alias("shared"))
              .join(names.select("id", "name"), "id").select("id", "name", "shared"))
    known = phones.unionByName(postal).distinct()
    several = known.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shared")  # most phone numbers are one person's
    known = known.join(several, "shared")
    keyed = known.withColumn("left_over", F.explode(_shortened(F.col("name"), edits, head))).withColumn("key", F.xxhash64("shared", "left_over")).drop("left_over")
    a, b = (keyed.select(F.col("id").alias(f"person_id_{x}"), F.col("name").alias(f"name_{x}"), F.col("shared").alias(f"shared_{x}"), "key") for x in "ab")
    near = (a.join(b, "key").where("person_id_a < person_id_b and shared_a = shared_b")
            .withColumn("edits", F.levenshtein("name_a", "name_b", edits)).where("edits >= 0"))
    is_phone = F.col("shared_a.country") == ""
    return near.groupBy("person_id_a", "person_id_b").agg(F.min("edits").alias("edits"), F.max(is_phone).alias("same_phone"), F.max(~is_phone).alias("same_postal_code"))


def person_master(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Store one master record per human in person_master and every old id's master in person_master_map."""
    src = Sources.read(spark, root)
    warehouse_root = (warehouse_root or scratch_path(spark, "warehouse")).rstrip("/")
    master_map = replace_table(build_person_master_map(src), f"{warehouse_root}/person_master_map")
    return replace_table(build_person_master(src, master_map), f"{warehouse_root}/person_master")


def duplicate_person_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of person records with equal names sharing an e-mail."""
    return build_duplicate_person_candidates(Sources.read(spark, root))


def person_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Person records grouped transitively through shared e-mails or phones."""
    return build_person_identity_clusters(Sources.read(spark, root))


def misspelt_person_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of persons with nearly equal names who share a phone number or a postal code."""
    return build_misspelt_person_candidates(Sources.read(spark, root))
