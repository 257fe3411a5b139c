"""DataFrame-to-DataFrame transformations, independent of input and output paths.

Building blocks:  joins, numbering, quantiles, graph, profile
Source sheets:    cleaning, normalise, sheet_quality
Delivered files:  deliveries, verification, admission, merge
Warehouse:        keys, checks, constraints, quarantine, key_changes, identity, streets
Market:           market, report, trends, prices, sketches, disclosure
Fitted models:    indexes, valuation, classification, segments

A result described as *materialised* is computed eagerly and written to the shared scratch directory.
"""
