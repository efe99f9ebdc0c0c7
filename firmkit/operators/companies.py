"""Company analytics over cleaned, resolved records.

Input is cleaned records: one row per resolved key or key line. They are first
reduced to one row per pib (all rows of a pib carry the same values); the
reduction is a distinct with map-side partial aggregation, so a heavily
repeated key does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmkit.functions import rules as R
from firmkit.operators.extract import FIELDS
from firmkit.operators.components import connected_components
from firmkit.session import materialize


def companies(cleaned_records: DataFrame) -> DataFrame:
    """One row per pib with the typed revenue and employee count."""
    return (
        cleaned_records.select("pib", *FIELDS)
        .distinct()
        .withColumns({
            "prihod_num": R.revenue_number("prihod"),
            "employees_num": R.employee_number("broj_zaposlenih"),
        })
    )


def companies_per_city(comp: DataFrame) -> DataFrame:
    return comp.groupBy("grad").agg(F.count(F.lit(1)).alias("n_companies"))


def companies_per_activity_code(comp: DataFrame) -> DataFrame:
    return comp.groupBy("kd").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count("prihod_num").alias("n_with_revenue"),
        F.sum("prihod_num").cast("decimal(38,2)").alias("total_revenue"),
        F.avg("employees_num").cast("double").alias("avg_employees"),
    )


def revenue_by_city(comp: DataFrame) -> DataFrame:
    return comp.groupBy("grad").agg(
        F.count("prihod_num").alias("n_with_revenue"),
        F.sum("prihod_num").cast("decimal(38,2)").alias("total_revenue"),
        F.avg("prihod_num").cast("double").alias("avg_revenue"),
    )


def top_companies_by_revenue(comp: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue companies per city (a top-k report).

    A row_number filter over a window: Spark inserts a group limit before
    the shuffle, so each input partition sends at most ``k`` rows per city.
    """
    w = Window.partitionBy("grad").orderBy(F.col("prihod_num").desc(), F.col("pib").asc())
    return (
        comp.where(F.col("grad").isNotNull() & F.col("prihod_num").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("grad", F.col("rank").cast("int"), "pib", "naziv", "prihod_num")
    )


def revenue_per_employee_by_code(comp: DataFrame) -> DataFrame:
    return (
        comp.where(F.col("kd").isNotNull() & F.col("prihod_num").isNotNull() & (F.col("employees_num") > 0))
        .groupBy("kd")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            (F.sum("prihod_num").cast("double") / F.sum("employees_num").cast("double")).alias(
                "revenue_per_employee"
            ),
        )
    )


def code_division_city_rollup(comp: DataFrame) -> DataFrame:
    """Counts per (division, city), per division and in total (levels 2, 1, 0)."""
    division = F.when(F.length("kd") >= 2, F.substring("kd", 1, 2))
    rolled = comp.select(division.alias("division"), "grad").rollup("division", "grad").agg(
        F.count(F.lit(1)).alias("n_companies"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "division", "grad", "n_companies")


def email_domains(comp: DataFrame) -> DataFrame:
    return (
        comp.where(F.col("email").isNotNull())
        .select(F.lower(F.substring_index("email", "@", -1)).alias("domain"))
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("n_companies"))
    )


def revenue_quantiles_approx(comp: DataFrame, qs=(0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of revenue per city.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy) and returns values that occur in the data.
    """
    per_city = comp.where(F.col("prihod_num").isNotNull()).groupBy("grad").agg(
        F.percentile_approx("prihod_num", list(qs), accuracy).alias("vals")
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return per_city.select(
        "grad", F.explode(F.arrays_zip(qarr.alias("q"), F.col("vals").alias("value"))).alias("z")
    ).select("grad", F.col("z.q").alias("q"), F.col("z.value").cast("decimal(18,2)").alias("value"))


def name_key(col) -> "F.Column":
    """Name folded, lower-cased, white-space runs made one space, trimmed."""
    folded = F.lower(R.fold_diacritics(col))
    return R.strip_ws(F.regexp_replace(folded, r"(?U)\s+", " "))


def same_name_companies(comp: DataFrame) -> DataFrame:
    pairs = comp.where(F.col("naziv").isNotNull()).select("pib", name_key("naziv").alias("name_key")).distinct()
    return (
        pairs.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("n_pib"), F.array_sort(F.collect_list("pib")).alias("pibs"))
        .where(F.col("n_pib") >= 2)
    )


def contact_edges(comp: DataFrame) -> DataFrame:
    """(pib, contact) edges: lower-cased email, and phone digits with +382 as 0."""
    digits = F.regexp_replace("telefon", r"(?U)\D", "")
    phone = F.when(
        F.col("telefon").startswith("+382"), F.concat(F.lit("0"), F.substring(digits, 4, 1 << 30))
    ).otherwise(digits)
    email = comp.where(F.col("email").isNotNull()).select(
        "pib", F.concat(F.lit("e:"), F.lower("email")).alias("contact")
    )
    tel = comp.where(F.col("telefon").isNotNull()).select("pib", F.concat(F.lit("p:"), phone).alias("contact"))
    return email.unionByName(tel).distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """Connected components of a node-contact graph: (pib, group_id = min pib).

    Each node is linked to the smallest one with the same contact, which joins
    the holders of a contact without all their pairs.
    """
    edges = materialize(edges, "contact_edges")
    firsts = edges.groupBy("contact").agg(F.min("pib").alias("b"))
    links = edges.join(firsts, "contact").select(F.col("pib").alias("a"), "b")
    return connected_components(links).select(F.col("node").alias("pib"), F.col("component").alias("group_id"))


def shared_contact_groups(comp: DataFrame) -> DataFrame:
    """Companies linked, directly or through others, by a shared email or phone."""
    groups = connected_groups(contact_edges(comp))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").where(F.col("group_size") >= 2).select("pib", "group_id", "group_size")
