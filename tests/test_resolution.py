import random

from arpent.frames import create_small_df
from arpent.operators import graph
from arpent.plans import resolution
from arpent.sources.tables import Warehouse
from tests.support import home, raw_sale, rows, write_sheets, write_warehouse


def test_resolve_chains_matches_sequential_traversal(spark):
    rng = random.Random(1)
    links = {node: node + 1 for node in range(700)}
    links |= {node: rng.randint(1000, 1210) for node in range(1000, 1200)}
    links |= {2000: 2001, 2001: 2000, 2002: 2000, 2003: 2003}

    def traverse(node):
        for hops in range(len(links) + 1):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    actual = graph.resolve_chains(
        create_small_df(spark, links.items(), "node bigint, target bigint")
    )
    assert rows(actual) == [(node, *traverse(node)) for node in sorted(links)]


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, node) for node in range(1001, 1300)
    ]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(180)] + [
        (1, 0),
        (0, 1),
    ]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected.update(dict.fromkeys(merged, merged))

    labels = rows(
        graph.connected_components(
            create_small_df(spark, [*edges, (5000, 5000)], "a bigint, b bigint")
        )
    )
    actual = {
        frozenset(node for node, label in labels if label == component)
        for _, component in labels
    }
    assert len(labels) == len(expected)
    assert actual == set(expected.values())


def test_sales_are_aggregated_by_successor_commune(spark, data):
    links = {
        "1001": "1002",
        "1002": "01003",
        "1003": "1003",
        "1004": "99999",
        "1005": "1006",
        "1006": "1005",
    }
    directory = [
        (row, "84", "R", "1", "D", key, "C", successor)
        for row, (key, successor) in enumerate(links.items())
    ]
    sales = [
        raw_sale(row, code_departement="1", code_commune=code)
        for row, code in enumerate("11345")
    ]
    assert rows(
        resolution.resolve_commune_successors(
            spark, write_sheets(data, sales, directory)
        )
    ) == [
        ("01001", "replaced", "01003", 2, 2, 3),
        ("01002", "replaced", "01003", 1, 0, 3),
        ("01003", "current", "01003", 0, 1, 3),
        ("01004", "dangling", "99999", 1, 1, 1),
        ("01005", "loop", None, None, 1, None),
        ("01006", "loop", None, None, 0, None),
    ]


def test_properties_match_transitively_on_either_area_column(spark, data):
    address = {"numero_voie": 3, "voie": "DES LILAS"}
    bien = [
        home(1, area=40, surface_carrez=38, **address),
        home(2, area=41, surface_carrez=38, numero_voie=3, voie=" des\tlilas "),
        home(3, area=41, **address),
        home(4, area=41, rooms=3, **address),
        home(5, area=41, btq="B", **address),
        home(6, area=0, **address),
        home(7, area=0, **address),
        home(None, area=41, rooms=3, surface_carrez=38, **address),
    ]
    groups = resolution.resolve_same_property(spark, write_warehouse(data, bien=bien))
    assert rows(groups) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]


def test_merges_street_name_variants_but_not_similar_distinct_streets(spark, data, out):
    # The misspellings are synthetic.
    expected = {
        ("75101", "DES PEUPLIERS"): ("DES PEUPLIERS", "none", 9),
        ("75101", " Des  Peupliers"): ("DES PEUPLIERS", "tidied", 1),
        ("75101", 'DES PEUPLIERS; BÂT "A"'): ("DES PEUPLIERS", "annotation", 1),
        ("75101", "DES PEUPLIERS\nFOND DE COUR"): ("DES PEUPLIERS", "annotation", 1),
        ("75101", "des peupliers bât. 2"): ("DES PEUPLIERS", "annotation", 1),
        ("75101", "DES PEUPLERS"): ("DES PEUPLIERS", "spelling", 1),
        ("75101", "DES PEUPLEIRS"): ("DES PEUPLIERS", "spelling", 1),
        ("75101", "DES PEUPPLIERS"): ("DES PEUPLIERS", "spelling", 1),
        ("75101", "DES PEUPLYERS"): ("DES PEUPLIERS", "spelling", 1),
        ("75101", "DU PEUPLIERS"): ("DU PEUPLIERS", "none", 1),
        ("06088", "DES PEUPLIRS"): ("DES PEUPLIRS", "none", 1),
        ("75101", "DU 8 MAI"): ("DU 8 MAI", "none", 9),
        ("75101", "DU 9 MAI"): ("DU 9 MAI", "none", 1),
        ("75101", "DES MARINS"): ("DES MARINS", "none", 9),
        **{
            (commune, "DES MATINS"): ("DES MATINS", "none", 1)
            for commune in ("75101", "06088", "06029")
        },
        ("06029", "LONGUE " * 600 + "VOIE"): ("LONGUE " * 600 + "VOIE", "none", 1),
    }
    bien = [
        home(1, commune, voie=voie)
        for (commune, voie), (_, _, count) in expected.items()
        for _ in range(count)
    ]
    write_warehouse(
        data,
        bien=[
            *bien,
            home(2, voie=None),
            home(3, voie=" "),
            home(4, None, voie="DES PEUPLERS"),
        ],
    )

    names = resolution.standardise_street_names(spark, data, out)
    assert {row[:2]: row[2:] for row in rows(names)} == expected
    standardised = Warehouse(spark, out)["bien"]
    assert rows(standardised, "count(*)", "count_if(voie = 'DES PEUPLIERS')") == [
        (len(bien) + 3, 17)
    ]


def test_merges_short_joined_and_accented_variants_but_not_distinct_dashed_names(
    spark, data
):
    # The misspellings are synthetic.
    expected = {
        "SAINT-EXUPRY": "SAINT-EXUPERY",
        "DE L'EGLSE": "DE L'EGLISE",
        "DES LILS": "DES LILAS",
        "DESPEUPLIERS": "DES PEUPLIERS",
        "DU GÉNÉRAL LECLERC": "DU GENERAL LECLERC",
        "DES ORMES - FOND DE COUR": "DES ORMES",
        "AB" * 40: "AB" * 40 + "C",
    }
    unchanged = ["ZAC - LES PINS", "ZAC - DU PORT", "VOIE B", "DE GENERAL LECLERC"]
    streets = [*expected, *unchanged, *[*expected.values(), "VOIE A"] * 20]
    names = resolution.standardise_street_names(
        spark, write_warehouse(data, bien=[home(1, voie=s) for s in streets])
    )
    assert (
        dict(rows(names.filter("change <> 'none'"), "voie", "standard_voie"))
        == expected
    )


def test_orphan_properties_are_recovered_by_normalised_key_or_unique_postcode(
    spark, data
):
    matched = [("06088", "06000"), ("06029", "06400"), ("75101", "06400")]
    orphans = {
        (" 6088", "06400"): ("form", "06088"),
        ("99001", "06000"): ("postcode", "06088"),
        (None, "06000"): ("postcode", "06088"),
        ("99001", "06400"): (None, None),
        ("99001", None): (None, None),
    }
    write_warehouse(
        data,
        bien=[
            home(1, key, code_postal=postcode) for key, postcode in [*matched, *orphans]
        ],
    )
    assert {
        row[:2]: row[3:]
        for row in rows(resolution.recover_orphan_properties(spark, data))
    } == orphans
