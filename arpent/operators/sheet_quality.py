"""Data quality checks on the raw sales sheet for data that preparation would lose, double-count or leak."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, upper

from arpent.frames import (
    broadcast_if_small,
    aliased_exprs,
    create_small_df,
    repartition_if_needed,
    with_columns,
)
from arpent.functions import dates, ratios, text
from arpent.model import BIEN, VENTE
from arpent.operators import cleaning, normalise
from arpent.sheets import BUYER_CELL, SALES
from arpent.sources.scratch import materialise

# Grouping key shared by all rows of the same deed.
DEED_KEY = ("id_commune", "date_mutation", "numero_disposition", "valeur_fonciere")


def coercion_losses(sales: DataFrame) -> DataFrame:
    """Count missing, converted and unparseable values per numeric or date column, with the most frequent failure."""
    conversions = normalise.CONVERSIONS
    # Replace converted values with an empty string so that only unparseable text is shuffled.
    outcome_exprs = {
        column: f"if({expr} IS NOT NULL, '', {text.clean_text(column)})"
        for column, expr in conversions.items()
    }
    outcome_counts = (
        cleaning.drop_blank_rows(repartition_if_needed(sales, "src_row"))
        .select(*aliased_exprs(**outcome_exprs))
        .unpivot([], list(outcome_exprs), "column_name", "lost")
        .groupBy("column_name", "lost")
        .agg(count("*").alias("cells"))
    )
    losses = outcome_counts.groupBy("column_name").agg(
        *aliased_exprs(
            missing_cells="sum(cells) FILTER (WHERE lost IS NULL)",
            converted_cells="sum(cells) FILTER (WHERE lost = '')",
            lost_cells="sum(cells) FILTER (WHERE lost <> '')",
            distinct_lost="count_if(lost <> '')",
            commonest_lost="min_by(lost, struct(-cells, lost)) FILTER (WHERE lost <> '')",
        )
    )
    all_columns = create_small_df(
        sales.sparkSession, [(column,) for column in conversions], "column_name string"
    )
    return all_columns.join(losses, "column_name", "left").fillna(0)


def settle_ambiguous_dates(sales: DataFrame) -> DataFrame:
    """Resolve dates with an ambiguous day/month order by arrival delay, returning one row per affected sale.

    Unambiguous dates give the distribution of weeks between sale and arrival. Each interpretation's `support` is
    the number of those rows with the same delay. Month-first is used unless day-first has strictly more support.
    """

    def weeks_since(date_col: str) -> str:
        return f"floor(datediff(date(received_at), {date_col}) / 7)"

    parsed = with_columns(
        sales,
        ambiguous=dates.is_ambiguous_date("date_mutation"),
        month_first=dates.to_date("date_mutation"),
        day_first=dates.to_date("date_mutation", (dates.DAY_FIRST,)),
    )
    delay_counts = materialise(
        parsed.groupBy(
            *aliased_exprs(weeks=f"if(ambiguous, NULL, {weeks_since('month_first')})")
        ).count()
    )
    ambiguous = parsed.filter("ambiguous")
    for date_order in ("month_first", "day_first"):
        support = broadcast_if_small(
            delay_counts.toDF("weeks", f"{date_order}_support")
        )
        ambiguous = with_columns(ambiguous, weeks=weeks_since(date_order)).join(
            support, "weeks", "left"
        )
    support_cols = ["month_first_support", "day_first_support"]
    return ambiguous.fillna(0, support_cols).selectExpr(
        "src_row",
        "month_first",
        "day_first",
        *support_cols,
        "if(day_first_support > month_first_support, day_first, month_first) AS date_mutation",
    )


def with_fingerprint(sales: DataFrame) -> DataFrame:
    """Add a `fingerprint` of the required columns' cleaned text, for duplicate detection.

    The fingerprint is null if all the cleaned values are null, and never depends on the buyer.
    """
    clean_exprs = {
        f"cleaned_{column}": text.clean_text(column) for column in SALES.cells
    }
    fingerprint = f"if(coalesce({', '.join(clean_exprs)}) IS NULL, NULL, {text.fingerprint(clean_exprs)})"
    return with_columns(
        with_columns(sales, **clean_exprs), fingerprint=fingerprint
    ).drop(*clean_exprs)


def repeated_rows(sales: DataFrame) -> DataFrame:
    """Return one summary row per group of duplicate rows."""
    groups = with_fingerprint(repartition_if_needed(sales, "src_row")).groupBy(
        "fingerprint"
    )
    group_stats = groups.agg(
        *aliased_exprs(
            first_src_row="min(src_row)",
            last_src_row="max(src_row)",
            copies="count(fingerprint)",
            files="count(DISTINCT src_file)",
            days_between="datediff(date(max(received_at)), date(min(received_at)))",
        )
    )
    return group_stats.filter("copies > 1").drop("fingerprint")


def find_buyer_leaks(sales: DataFrame) -> DataFrame:
    """Return one row per exported text cell that contains its row's buyer name, without exposing either value."""
    text_cols = (BUYER_CELL, *normalise.TEXT_CELLS)
    cleaned = cleaning.clean_text(
        repartition_if_needed(sales, "src_row").filter(f"{BUYER_CELL} IS NOT NULL"),
        text_cols,
    )
    normalised = with_columns(
        cleaned, **{column: text.normalize_name(column) for column in text_cols}
    )
    leak_exprs = ", ".join(
        f"if(contains({column}, {BUYER_CELL}), '{column}', NULL)"
        for column in normalise.TEXT_CELLS
    )
    exploded = normalised.selectExpr(
        "src_row", f"explode(array({leak_exprs})) AS column_name", "src_file"
    )
    return exploded.filter("column_name IS NOT NULL")


def propose_communes(sales: DataFrame, commune: DataFrame) -> DataFrame:
    """Suggest a municipality for each rejected row, matching by overseas key and then by name (null if no match).

    Overseas sales repeat the department's last digit in the local code, so 971 and 101 map to 97101. A
    name matches only if it is unique within the row's department.
    """
    rejected = normalise.route_sales(cleaning.drop_blank_rows(sales), commune).filter(
        "NOT kept"
    )
    match_keys = rejected.select(
        "src_row",
        _normalise_name("nom_commune").alias("name"),
        *aliased_exprs(
            rejected_key="id_commune",
            department=f"upper({text.pad_code('code_departement', text.DEPARTMENT_WIDTH)})",
            short_key="if(id_commune LIKE '97____', concat('97', right(id_commune, 3)), NULL)",
        ),
    )
    key_lookup = commune.selectExpr(
        "id_commune AS short_key", "id_commune AS overseas_id"
    )
    name_lookup = commune.select(
        "id_commune",
        upper("code_departement").alias("department"),
        _normalise_name("nom_commune").alias("name"),
    )
    name_lookup = name_lookup.groupBy("department", "name").agg(
        *aliased_exprs(
            named_id="if(count(*) = 1 AND name <> '', min(id_commune), NULL)"
        )
    )
    return (
        match_keys.join(broadcast_if_small(key_lookup), "short_key", "left")
        .join(broadcast_if_small(name_lookup), ["department", "name"], "left")
        .selectExpr(
            "src_row",
            "rejected_key",
            "nvl2(overseas_id, 'overseas', nvl2(named_id, 'name', NULL)) AS matched_by",
            "coalesce(overseas_id, named_id) AS proposed_id",
        )
    )


def consolidate_deeds(sales_with_ids: DataFrame) -> DataFrame:
    """Aggregate sales to one row per deed, counting its price once against the total area of its properties.

    Rows are deduplicated first. Rows without a date or a price are excluded.
    """
    properties = sales_with_ids.groupBy(
        *(
            name
            for name in BIEN.columns + VENTE.columns
            if name not in (BIEN.key, VENTE.key)
        )
    ).agg(F.min("id_vente").alias("id_vente"))
    deeds = properties.groupBy(*DEED_KEY).agg(
        *aliased_exprs(
            first_id_vente="min(id_vente)",
            properties="count(date_mutation, valeur_fonciere)",
            surface_totale="sum(surface_reelle_bati) FILTER (WHERE surface_reelle_bati > 0)",
        )
    )
    return deeds.filter("properties > 0").select(
        "first_id_vente",
        "id_commune",
        "date_mutation",
        "valeur_fonciere",
        "properties",
        "surface_totale",
        *aliased_exprs(prix_m2=ratios.safe_divide("valeur_fonciere", "surface_totale")),
    )


def _normalise_name(column: str) -> Column:
    """Upper-case a name and strip accents and non-alphanumerics. Uses a UDF as Spark lacks Unicode decomposition."""

    @arrow_udf("string")
    def to_alphanumeric(names: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(names, "NFD"), r"[^\p{L}\p{N}]+", ""
        )

    return to_alphanumeric(upper(column))
