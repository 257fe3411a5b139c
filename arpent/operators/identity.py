"""Entity resolution: identify keys that refer to the same municipality or dwelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from arpent.frames import broadcast_if_small, aliased_exprs, with_columns
from arpent.functions import text
from arpent.operators import graph, joins
from arpent.sources.scratch import materialise, materialise_unless_small


def resolve_successors(successors_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Resolve each municipality to its current key and total the sales of all keys that resolve to it.

    `successors_df` has every known `id_commune` with its `successor`; `sales_df` has an `id_commune` per sale.
    The outcome is 'current', 'replaced', 'dangling' if the chain ends at an unknown key, or 'loop'.
    """
    edges_df = successors_df.filter("successor IS NOT NULL").selectExpr(
        "id_commune AS node", "successor AS target"
    )
    final_targets_df = graph.resolve_chains(edges_df).withColumnRenamed(
        "node", "id_commune"
    )
    known_keys_df = successors_df.selectExpr("id_commune AS target", "true AS is_known")
    sale_counts_df = sales_df.groupBy("id_commune").agg(count("*").alias("own_sales"))
    outcome_expr = """CASE
        WHEN successor IS NULL THEN 'current'
        WHEN target IS NULL THEN 'loop'
        WHEN is_known THEN 'replaced'
        ELSE 'dangling'
    END"""
    resolved_df = (
        successors_df.join(sale_counts_df, "id_commune", "left")
        .join(broadcast_if_small(final_targets_df), "id_commune", "left")
        .join(broadcast_if_small(known_keys_df), "target", "left")
        .selectExpr(
            "id_commune",
            f"{outcome_expr} AS outcome",
            "nvl2(successor, target, id_commune) AS final_id",
            "nvl2(successor, int(hops), 0) AS hops",
            "coalesce(own_sales, 0) AS own_sales",
        )
    )
    pooled_sales = F.sum("own_sales").over(Window.partitionBy("final_id"))
    return resolved_df.withColumn(
        "pooled_sales", when(col("final_id").isNotNull(), pooled_sales)
    )


def propose_commune_keys(bien_df: DataFrame, commune_df: DataFrame) -> DataFrame:
    """Propose replacements for properties' unknown or null municipality keys, one row per key and postcode.

    `matched_by` is 'form' if trimming, padding and upper-casing give a known key, else 'postcode' if the
    properties of exactly one known municipality have that postcode, else null.
    """
    known_keys_df = commune_df.select("id_commune").distinct()
    locations_df = materialise_unless_small(
        bien_df.groupBy("id_commune", "code_postal").agg(count("*").alias("biens"))
    )
    key_lookup_df = known_keys_df.selectExpr(
        "id_commune AS tidied", "id_commune AS form_id"
    )
    postcode_lookup_df = (
        joins.lookup_join(locations_df, known_keys_df, ["id_commune"], "left_semi")
        .groupBy("code_postal")
        .agg(*aliased_exprs(postcode_id="if(count(*) = 1, min(id_commune), NULL)"))
    )
    orphans_df = joins.lookup_join(
        locations_df, known_keys_df, ["id_commune"], "left_anti"
    )
    orphans_df = with_columns(
        orphans_df,
        tidied=f"upper({text.pad_code('id_commune', text.COMMUNE_KEY_WIDTH)})",
    )
    matched_df = joins.lookup_join(
        joins.lookup_join(orphans_df, key_lookup_df, ["tidied"], "left"),
        postcode_lookup_df,
        ["code_postal"],
        "left",
    )
    return matched_df.selectExpr(
        "id_commune",
        "code_postal",
        "biens",
        "nvl2(form_id, 'form', nvl2(postcode_id, 'postcode', NULL)) AS matched_by",
        "coalesce(form_id, postcode_id) AS proposed_id",
    )


def group_same_properties(bien_df: DataFrame) -> DataFrame:
    """Group property ids that describe the same dwelling, and return each with its group's minimum id and size.

    Rows at the same address match on legal area, or on built area and room count. Matches are transitive.
    Matching rows are linked to their minimum id rather than pairwise.
    """
    match_keys_df = materialise(_dwelling_match_keys(bien_df))
    shared_keys_df = match_keys_df.groupBy("mark").agg(
        *aliased_exprs(first_id="min(id_bien)", last_id="max(id_bien)")
    )
    shared_keys_df = materialise_unless_small(
        shared_keys_df.filter("first_id < last_id").select("mark", "first_id")
    )
    edges_df = joins.lookup_join(match_keys_df, shared_keys_df, ["mark"]).selectExpr(
        "id_bien AS a", "first_id AS b"
    )

    components_df = materialise(graph.connected_components(edges_df))
    groups_df = materialise_unless_small(
        components_df.groupBy("component").agg(
            *aliased_exprs(property_id="min(node)", group_size="count(*)")
        )
    )
    matched_df = joins.lookup_join(
        components_df, groups_df, ["component"]
    ).withColumnRenamed("node", "id_bien")
    return (
        bien_df.select("id_bien")
        .dropna()
        .distinct()
        .join(matched_df, "id_bien", "left")
        .selectExpr(
            "id_bien",
            "coalesce(property_id, id_bien) AS property_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _dwelling_match_keys(bien_df: DataFrame) -> DataFrame:
    """Generate up to two match keys (`mark`) per row. Rows that share one describe the same dwelling."""
    with_address_df = bien_df.dropna(
        subset=["id_bien", "id_commune", "numero_voie", "code_type_local"]
    )
    with_address_df = with_columns(
        with_address_df.filter(text.has_text("voie")),
        street=text.normalize_name("voie"),
    )
    address_columns = ["id_commune", "street", "numero_voie", "btq", "code_type_local"]
    legal_area_key = text.fingerprint([*address_columns, "surface_carrez"])
    built_area_key = text.fingerprint(
        [*address_columns, "surface_reelle_bati", "nombre_pieces_principales"]
    )
    match_keys_expr = f"""array(
        if(surface_carrez > 0, {legal_area_key}, NULL),
        if(surface_reelle_bati > 0 AND nombre_pieces_principales IS NOT NULL, {built_area_key}, NULL)
    )"""
    return with_address_df.selectExpr(
        "id_bien", f"explode({match_keys_expr}) AS mark"
    ).filter("mark IS NOT NULL")
