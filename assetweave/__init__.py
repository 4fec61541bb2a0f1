"""assetweave: Spark jobs for a road-infrastructure asset register.

The register arrives as landed JSON-LD feeds (assets, asset relations, party
relations) plus typed dimension listings.  The package turns those feeds into
vertex and edge tables, derives typed relationship sets, mines recurring
installation hierarchies and produces inspection-compliance reports, all as
DataFrame-in / DataFrame-out operators that Catalyst can plan end to end.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
