"""Standardise street names within each municipality.

Rules normalise case and spacing and strip annotations such as '; BÂT "A"'. Spellings that differ only in accents,
hyphens, apostrophes or spaces are merged. Typo correction relies on frequency, because distinct streets often differ
by one letter too. A name is corrected only if it differs by one word from a better-supported street in the same
municipality, and that word is rare nationwide. Shorter words require more evidence.

Fuzzy matching runs on the vocabulary rather than on property rows, by joining on each word's single-edit variants.
This avoids pairwise comparison of streets or words, so the cost per row does not grow with municipality size.
"""

from unicodedata import normalize

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from arpent.frames import aliased_exprs, union_all, with_columns
from arpent.functions import text
from arpent.operators import joins
from arpent.sources.scratch import materialise

# An annotation starts at one of these delimiters, or is a trailing building, staircase or apartment reference.
_ANNOTATION = (
    r"(?siuU)[;,(\\\r\n].*"
    r'|(\s-)?\s(B[AÂ]T|B[AÂ]TIMENT|ESC|ESCALIER|APPT|APPARTEMENT)\.?\s+"?(\p{L}|\p{L}?[0-9]+)"?\z'
)
# Maps accented upper-case Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if letter.isupper() and normalize("NFD", letter) != letter
}
# Words shorter than this need more evidence, as a single edit more often gives another valid word (DE vs DU).
_MIN_DISTINCTIVE_LENGTH = 5
_STREET_KEY = ["id_commune", "letters"]


def build_standard_names(bien: DataFrame, min_support_ratio: int = 3) -> DataFrame:
    """Map each municipality and raw street name to its `standard_voie`, `change` type and property count (`biens`).

    `change` is 'none', 'tidied' (case or spacing), 'annotation' or 'spelling'. A correction needs at least
    `min_support_ratio` times the support of the name it replaces.
    """
    with_street = bien.filter(f"id_commune IS NOT NULL AND {text.has_text('voie')}")
    variants = _strip_annotations(
        with_street.groupBy("id_commune", "voie").agg(*aliased_exprs(biens="count(*)"))
    )
    variants = materialise(
        with_columns(variants, letters=_match_key(_tokenise("spelling")))
    )

    spellings = variants.groupBy(*_STREET_KEY, "spelling").agg(
        *aliased_exprs(biens="sum(biens)")
    )
    most_frequent = "max_by(spelling, struct(biens, length(spelling), spelling))"
    streets = materialise(
        spellings.groupBy(*_STREET_KEY).agg(
            *aliased_exprs(name=most_frequent, biens="sum(biens)")
        )
    )
    names = streets.join(
        _find_corrections(streets, min_support_ratio), _STREET_KEY, "left"
    )
    names = names.select(
        *_STREET_KEY, *aliased_exprs(standard_voie="coalesce(correction, name)")
    )
    change_expr = """CASE
        WHEN standard_voie <> spelling THEN 'spelling'
        WHEN spelling <> tidied THEN 'annotation'
        WHEN tidied <> voie THEN 'tidied'
        ELSE 'none'
    END"""
    standardised = joins.lookup_join(variants, materialise(names), _STREET_KEY)
    return standardised.select(
        "id_commune",
        "voie",
        "standard_voie",
        *aliased_exprs(change=change_expr),
        "biens",
    )


def apply_standard_names(bien: DataFrame, standard_names: DataFrame) -> DataFrame:
    """Replace each property's street name with its standard spelling. No rows are added or dropped."""
    changed = standard_names.filter("change <> 'none'").select(
        "id_commune", "voie", "standard_voie"
    )
    joined = joins.lookup_join(bien, changed, ["id_commune", "voie"], "left")
    return with_columns(joined, voie="coalesce(standard_voie, voie)").select(
        *bien.columns
    )


def _strip_annotations(variants: DataFrame) -> DataFrame:
    """Add `tidied` (the normalised name) and `spelling` (the normalised name without its annotation).

    A suffix after ' - ' may be part of the name, so it is removed only if the prefix alone is at least as frequent.
    """
    stripped = text.normalize_name(
        f"regexp_replace({text.trim('voie')}, {text.literal(_ANNOTATION)}, '')"
    )
    variants = with_columns(variants, tidied=text.normalize_name("voie"))
    variants = materialise(
        with_columns(variants, spelling=f"coalesce(nullif({stripped}, ''), tidied)")
    )
    prefix_counts = variants.groupBy("id_commune", *aliased_exprs(head="spelling")).agg(
        *aliased_exprs(head_biens="sum(biens)")
    )
    with_prefix = with_columns(variants, head="substring_index(spelling, ' - ', 1)")
    joined = joins.lookup_join(
        with_prefix, prefix_counts, ["id_commune", "head"], "left"
    )
    return with_columns(
        joined, spelling="if(head_biens >= biens, head, spelling)"
    ).select(*variants.columns)


def _tokenise(spelling: str) -> str:
    """Build a SQL expression that strips accents and splits on spaces, hyphens and apostrophes."""
    unaccented = f"translate({spelling}, '{''.join(_UNACCENTED_LETTERS)}', '{''.join(_UNACCENTED_LETTERS.values())}')"
    return rf"split(regexp_replace({unaccented}, r'\p{{M}}', ''), r'[ \x27’-]+')"


def _match_key(tokens: str) -> str:
    """Build a street's match key by concatenating its tokens, keeping a space only between adjacent numbers."""
    return f"regexp_replace(array_join({tokens}, ' '), '(?<![0-9]) | (?![0-9])', '')"


def _find_corrections(streets: DataFrame, min_support_ratio: int) -> DataFrame:
    """Return each misspelt street with the best-supported `correction` in its municipality."""
    words = with_columns(streets, words=_tokenise("name")).selectExpr(
        "*", "posexplode_outer(words) AS (place, word)"
    )
    vocabulary = words.groupBy("word").agg(
        *aliased_exprs(communes="count(DISTINCT id_commune)", uses="sum(biens)")
    )
    typos = materialise(_find_likely_typos(materialise(vocabulary), min_support_ratio))

    join_keys = ["id_commune", "meant"]
    corrected_key = _match_key(
        "transform(words, (old, at) -> if(at = place, intended, old))"
    )
    candidates = with_columns(
        joins.lookup_join(words, typos, ["word"]), meant=corrected_key
    )
    matched = candidates.join(
        streets.toDF(*join_keys, "correction", "intended_biens"), join_keys
    )
    short_word_penalty = (
        f"pow(greatest({_MIN_DISTINCTIVE_LENGTH} / length(intended), 1), 3)"
    )
    corrections = materialise(
        with_columns(matched, evidence="intended_biens * intended_communes")
        .filter(f"evidence >= {min_support_ratio:d} * biens * communes")
        # Substitutions need more support, as they produce another valid name far more often than other edits.
        .filter(
            f"intended_biens >= biens * if(wrong_letter, {min_support_ratio:d}, 1) * {short_word_penalty}"
        )
        .groupBy(*_STREET_KEY)
        .agg(*aliased_exprs(best="max(struct(evidence, correction, meant))"))
        .select(*_STREET_KEY, "best.correction", "best.meant")
    )
    # Drop corrections whose target street is itself corrected.
    return corrections.join(
        corrections.select(*_STREET_KEY).toDF(*join_keys), join_keys, "left_anti"
    )


def _find_likely_typos(vocabulary: DataFrame, min_support_ratio: int) -> DataFrame:
    """Pair each rare `word` with the `intended` words one deletion, insertion, transposition or substitution away.

    A substitution (`wrong_letter`) maps only to the most frequent word that differs at that position. Every join
    has one side that is unique on the join key, so the output grows linearly with the vocabulary. Words with digits
    are excluded because they distinguish streets, as in 8 MAI and 9 MAI.
    """
    words = vocabulary.filter(text.matches("word", r"\p{L}++"))

    def generate_variants(suffix_expr: str) -> DataFrame:
        hashes = f"transform(sequence(1, length(word)), at -> xxhash64(concat(left(word, at - 1), {suffix_expr})))"
        return words.selectExpr("*", f"explode(array_distinct({hashes})) AS form")

    def match_variants(
        observed: DataFrame, intended: DataFrame, is_substitution: bool = False
    ) -> DataFrame:
        intended = intended.selectExpr(
            "word AS intended", "communes AS intended_communes", "form"
        )
        return (
            observed.join(intended, "form")
            .drop("form", "uses")
            .withColumn("wrong_letter", lit(is_substitution))
        )

    originals = words.selectExpr("*", "xxhash64(word) AS form")
    deletions = generate_variants("substr(word, at + 1)")
    transpositions = generate_variants(
        "reverse(substr(word, at, 2)), substr(word, at + 2)"
    )
    masked = generate_variants("'?', substr(word, at + 1)")
    most_frequent = masked.groupBy("form").agg(
        *aliased_exprs(best="max(struct(communes, uses, word))")
    )
    typo_dfs = [
        match_variants(originals, deletions),
        match_variants(deletions.unionByName(transpositions), originals),
        match_variants(
            masked, most_frequent.select("best.*", "form"), is_substitution=True
        ),
    ]
    is_rare = f"communes = 1 OR intended_communes >= {min_support_ratio:d} * communes"
    return union_all(typo_dfs).filter(f"word <> intended AND ({is_rare})")
