"""Rule-based quality filtering: remove non-prose lines, then reject documents with too much text removed.

All rules are evaluated per row with built-in Spark functions, so no shuffle is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from arpent.functions.text import literal, trim
from arpent.llm.columns import (
    TEXT,
    PassthroughColumns,
    bind,
    matched_length,
    split_on_whitespace,
    struct_sql,
    total,
    with_column_once,
)

# Navigation labels matched against whole lines, in English, French, German and Spanish.
MENU_LABELS = (
    *(
        "home",
        "menu",
        "search",
        "log in",
        "login",
        "sign in",
        "sign up",
        "register",
        "contact us",
        "about us",
    ),
    *(
        "next",
        "previous",
        "next page",
        "previous page",
        "read more",
        "share",
        "back to top",
        "skip to content",
    ),
    *("accueil", "connexion", "lire la suite", "page suivante", "retour en haut"),
    *("startseite", "anmelden", "weiterlesen", "nächste seite", "nach oben"),
    *("inicio", "iniciar sesión", "leer más", "página siguiente", "volver arriba"),
)
# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    *(
        "all rights reserved",
        "privacy policy",
        "cookie policy",
        "uses cookies",
        "use cookies",
        "use of cookies",
    ),
    *(
        "terms of use",
        "terms of service",
        "enable javascript",
        "javascript is disabled",
        "lorem ipsum",
    ),
    *("subscribe to our newsletter", "follow us on", "©"),
    *(
        "tous droits réservés",
        "mentions légales",
        "politique de confidentialité",
        "utilise des cookies",
    ),
    *("alle rechte vorbehalten", "datenschutzerklärung", "verwendet cookies"),
    *("todos los derechos reservados", "política de privacidad", "utiliza cookies"),
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>{}=_~^\\]|[!?]{2,}"
_MENU_SEPARATOR = r"[|>»›•·]"
# Prefilter for the two patterns above: most lines have none of their characters, and this check is much cheaper.
_HAS_SPECIAL_CHARS = r"(line RLIKE r'[#*$%&|<>{}=_~^\\!?»·]' OR contains(line, '›') OR contains(line, '•'))"
# Matches through the end of the last complete sentence, including closing quotes and brackets.
_COMPLETE_SENTENCES = (
    r"(?s)\A.*(?:[.!?…؟।][\x22\x27”’»)\]]{0,3}(?!\S)|[。！？][」』”]?)"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and phrase lists. Shares are fractions of characters; list entries must be lowercase."""

    min_finished_share: float = 0.5
    max_noise_share: float = 0.1
    max_menu_entry_words: int = 3
    menu_labels: Sequence[str] = MENU_LABELS
    max_boilerplate_length: int = 200
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4
    min_words: int = 10
    max_repeated_percent: int = 20


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each `text` line by line and evaluate document quality. A line is removed by the first matching rule:

    - navigation: it is a menu label, or three or more short entries between separators;
    - boilerplate: it is short and contains a footer or banner phrase;
    - punctuation: too little of it is in complete sentences, or too much is symbols and repeated punctuation.

    Adds `clean_text`, the number of lines removed per rule (`n_navigation`, `n_boilerplate`, `n_punctuation`) and
    the fraction of text removed (`lost_share`). Also adds metrics on the original text: `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in any
    repeated 5-gram). `base_failed` flags too few words or too much repetition. `kept` is true unless that flag is
    set or too much text was removed.

    Null text is treated as empty: all counts are 0 and `kept` is false. Blank lines are preserved. Duplicate rows
    get identical results.
    """
    passthrough = PassthroughColumns(docs, "text")
    metrics_df = with_column_once(
        with_column_once(passthrough.rows, "measures", _quality_metrics_sql()),
        "cleaned",
        _clean_text_sql(rules),
    )
    output_columns = metrics_df.select("measures.*", "cleaned.*").columns
    fails_base_checks = f"(n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeated_percent} * n_words)"
    passes_all_checks = f"NOT {fails_base_checks} AND n_words > 0 AND lost_share <= {rules.max_lost_share}"
    return passthrough.restore(
        metrics_df.select("*", "measures.*", "cleaned.*"),
        *output_columns,
        base_failed=fails_base_checks,
        kept=passes_all_checks,
    )


def _build_line_conditions(rules: QualityRules) -> dict[str, str]:
    """Build the SQL line-removal predicate for each rule, in evaluation order.

    The predicates reference the trimmed `line`, its length `size` and the special-character flag `has_marks`.
    """
    labels, phrases = (
        f"array({', '.join(map(literal, terms))})::array<string>"
        for terms in (rules.menu_labels, rules.boilerplate_phrases)
    )
    is_short = f"size <= {rules.max_boilerplate_length}"
    is_menu = bind(
        f"entries >= 3 AND regexp_count(line, r'[\\p{{L}}\\p{{N}}]+') <= {rules.max_menu_entry_words} * entries",
        entries=f"regexp_count(line, r'{_MENU_SEPARATOR}') + 1",
    )
    sentence_chars = f"length(regexp_extract(line, r'{_COMPLETE_SENTENCES}', 0))"
    return {
        "navigation": f"{is_short} AND array_contains({labels}, btrim(lower(line), ' .!…:»«›‹<>'))"
        f" OR has_marks AND {is_menu}",
        "boilerplate": f"{is_short} AND "
        + bind(f"exists({phrases}, it -> contains(low, it))", low="lower(line)"),
        "punctuation": f"NOT endswith(line, '.') AND {sentence_chars} < double({rules.min_finished_share}) * size"
        f" OR has_marks AND {matched_length('line', _NOISE)} > double({rules.max_noise_share}) * size",
    }


def _clean_text_sql(rules: QualityRules) -> str:
    conditions = _build_line_conditions(rules)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    classified_line = bind(
        struct_sql(
            raw="raw",
            size="size",
            broken=f"CASE WHEN size = 0 THEN NULL {when_clauses} END",
        ),
        line=f"if(ascii(raw) BETWEEN 33 AND 126 AND endswith(raw, '.'), raw, {trim('raw')})",
        size="length(line)",
        has_marks=_HAS_SPECIAL_CHARS,
    )
    result = struct_sql(
        clean_text="array_join(filter(lines, it -> it.broken IS NULL).raw, '\\n')",
        **{
            f"n_{name}": f"bigint(size(filter(lost, it -> it.broken = '{name}')))"
            for name in conditions
        },
        lost_share=f"{total('lost.size')} / greatest({total('lines.size')}, 1)",
    )
    return bind(
        result,
        lines=f"transform(split({TEXT}, '\\n'), raw -> {classified_line})",
        lost="filter(lines, it -> it.broken IS NOT NULL)",
    )


def _quality_metrics_sql() -> str:
    result = struct_sql(
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols=matched_length(TEXT, _SYMBOL),
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=_repeated_word_count_sql(),
    )
    return bind(
        result,
        words=split_on_whitespace(TEXT),
        lines=f"filter(split({TEXT}, '\\n'), line -> line RLIKE r'\\S')",
    )


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the `words` covered by a repeated 5-gram. Sorting makes duplicate 5-grams adjacent.

    Each 5-gram is identified by a 64-bit hash, built incrementally from 2-gram and 4-gram hashes.
    """

    def extend_ngrams(prefixes: str, offset: int, suffixes: str) -> str:
        return f"zip_with({prefixes}, slice({suffixes}, {offset + 1}, size(words)), (a, b) -> xxhash64(a, b))"

    is_duplicate = (
        "it.phrase = get(sorted, i - 1).phrase OR it.phrase = get(sorted, i + 1).phrase"
    )
    covered_word_count = bind(
        total("transform(starts, (start, i) -> least(5, get(starts, i + 1) - start))"),
        sorted=f"sort_array(transform(phrases, (phrase, i) -> {struct_sql(phrase='phrase', start='i')}))",
        starts=f"sort_array(filter(sorted, (it, i) -> {is_duplicate}).start)",
    )
    return bind(
        f"if(size(array_distinct(phrases)) = size(phrases), 0L, {covered_word_count})",
        pairs=extend_ngrams("words", 1, "words"),
        phrases=f"slice({extend_ngrams(extend_ngrams('pairs', 2, 'pairs'), 4, 'words')}, 1, greatest(size(words) - 4, 0))",
    )
