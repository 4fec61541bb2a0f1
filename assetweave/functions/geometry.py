"""WKT handling and the inverse Belgian Lambert 2008 projection as Column maths.

EPSG:3812 is a Lambert conformal conic with two standard parallels on the
GRS80 ellipsoid.  The inverse (Snyder 1987, eqs. 15-5, 14-4, 7-9) needs an
iteration for the latitude; it runs as a SQL ``aggregate`` loop so the whole
projection stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# EPSG:3812 parameters: GRS80 ellipsoid, standard parallels, origin, false
# easting and northing (metres).
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
LAT_1 = 49.8333333333333
LAT_2 = 51.1666666666667
LAT_0 = 50.797815
LON_0 = 4.35921583333333
FALSE_EASTING = 649328.0
FALSE_NORTHING = 665262.0

_F = 1.0 / GRS80_INV_F
_E2 = 2 * _F - _F * _F
_E = math.sqrt(_E2)


def _m(phi: float) -> float:
    return math.cos(phi) / math.sqrt(1 - _E2 * math.sin(phi) ** 2)


def _t(phi: float) -> float:
    s = math.sin(phi)
    return math.tan(math.pi / 4 - phi / 2) / ((1 - _E * s) / (1 + _E * s)) ** (_E / 2)


_P1, _P2, _P0 = (math.radians(v) for v in (LAT_1, LAT_2, LAT_0))
_N = (math.log(_m(_P1)) - math.log(_m(_P2))) / (math.log(_t(_P1)) - math.log(_t(_P2)))
_FF = _m(_P1) / (_N * _t(_P1) ** _N)
_RHO0 = GRS80_A * _FF * _t(_P0) ** _N
_ITERATIONS = 12


def _latitude(t: Column) -> Column:
    start = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)

    def step(phi, _i):
        s = F.sin(phi)
        return F.lit(math.pi / 2) - F.lit(2.0) * F.atan(
            t * F.pow((F.lit(1.0) - F.lit(_E) * s) / (F.lit(1.0) + F.lit(_E) * s), F.lit(_E / 2)))

    return F.degrees(F.aggregate(F.sequence(F.lit(1), F.lit(_ITERATIONS)), start, step))


def lambert2008_to_wgs84(x: Column, y: Column) -> tuple[Column, Column]:
    """Inverse projection of (cheap) coordinate expressions; returns (longitude, latitude) in degrees.

    Use on column references or array elements; for computed inputs prefer
    ``with_wgs84``, which stages the maths so no subtree is repeated.
    """
    dx = x - F.lit(FALSE_EASTING)
    dy = F.lit(_RHO0) - (y - F.lit(FALSE_NORTHING))
    t = F.pow(F.sqrt(dx * dx + dy * dy) / F.lit(GRS80_A * _FF), F.lit(1.0 / _N))
    lon = F.degrees(F.atan2(dx, dy) / F.lit(_N)) + F.lit(LON_0)
    return lon, _latitude(t)


def with_wgs84(df: DataFrame, x: str, y: str, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Add longitude / latitude columns from EPSG:3812 columns ``x`` and ``y``.

    Each intermediate is its own projection, so Catalyst keeps one copy of
    every subexpression instead of inlining it at each use.
    """
    staged = df.withColumns({
        "_lam_dx": F.col(x) - F.lit(FALSE_EASTING),
        "_lam_dy": F.lit(_RHO0) - (F.col(y) - F.lit(FALSE_NORTHING)),
    })
    staged = staged.withColumns({
        "_lam_t": F.pow(F.sqrt(F.col("_lam_dx") * F.col("_lam_dx") + F.col("_lam_dy") * F.col("_lam_dy"))
                        / F.lit(GRS80_A * _FF), F.lit(1.0 / _N)),
        lon: F.degrees(F.atan2(F.col("_lam_dx"), F.col("_lam_dy")) / F.lit(_N)) + F.lit(LON_0),
    })
    return staged.withColumn(lat, _latitude(F.col("_lam_t"))).drop("_lam_dx", "_lam_dy", "_lam_t")


_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def strip_srid(wkt: Column) -> Column:
    """Drop a leading ``SRID=n;``."""
    return F.regexp_replace(wkt, r"^\s*SRID=\d+;", "")


POINT_PATTERN = rf"^(?:\s*SRID=\d+;)?(?i)\s*POINT\s*Z?\s*\(\s*({_NUM})\s+({_NUM})(?:\s+({_NUM}))?\s*\)\s*$"


def point_xyz(wkt: Column) -> tuple[Column, Column, Column]:
    """x, y, z of a ``POINT`` / ``POINT Z`` text, with or without ``SRID=n;`` (nulls when not a point).

    Pass a column reference: the text is used several times.
    """
    x, y, z = (F.nullif(F.regexp_extract(wkt, POINT_PATTERN, i), F.lit("")).cast("double") for i in (1, 2, 3))
    return x, y, z


def linestring_vertices(wkt: Column) -> tuple[Column, Column]:
    """(is_linestring, array of vertex coordinate arrays) of a LINESTRING text."""
    body = strip_srid(wkt)
    pattern = r"(?i)^\s*LINESTRING\s*Z?\s*\((.*)\)\s*$"
    is_line = body.rlike(pattern)
    inner = F.regexp_extract(body, pattern, 1)
    vertices = F.transform(F.split(inner, ","),
                           lambda v: F.transform(F.split(F.trim(v), r"\s+"), lambda c: c.cast("double")))
    return is_line, F.when(is_line, vertices)


def with_projected_vertices(df: DataFrame, vertices: str, out: str) -> DataFrame:
    """Project an ``array<array<double>>`` column of [x, y(, z)] vertices to [lon, lat(, z)].

    Staged like ``with_wgs84``: each step is its own ``transform`` over
    struct fields, so no vertex expression is repeated.
    """
    def offsets(v):
        return F.struct(v.alias("v"), (v[0] - F.lit(FALSE_EASTING)).alias("dx"),
                        (F.lit(_RHO0) - (v[1] - F.lit(FALSE_NORTHING))).alias("dy"))

    def radius(p):
        return F.struct(p["v"].alias("v"), p["dx"].alias("dx"), p["dy"].alias("dy"),
                        F.pow(F.sqrt(p["dx"] * p["dx"] + p["dy"] * p["dy"]) / F.lit(GRS80_A * _FF),
                              F.lit(1.0 / _N)).alias("t"))

    def lonlat(p):
        lon = F.degrees(F.atan2(p["dx"], p["dy"]) / F.lit(_N)) + F.lit(LON_0)
        return F.when(p.isNotNull(), F.concat(F.array(lon, _latitude(p["t"])), F.slice(p["v"], 3, 1)))

    staged = df.withColumn("_pv1", F.transform(F.col(vertices), lambda v: F.when(v.isNotNull(), offsets(v))))
    staged = staged.withColumn("_pv2", F.transform("_pv1", lambda p: F.when(p.isNotNull(), radius(p))))
    return staged.withColumn(out, F.transform("_pv2", lonlat)).drop("_pv1", "_pv2")


_GEOJSON_TYPES = {
    "POINT": "Point", "LINESTRING": "LineString", "POLYGON": "Polygon",
    "MULTIPOINT": "MultiPoint", "MULTILINESTRING": "MultiLineString", "MULTIPOLYGON": "MultiPolygon",
}
_SHAPE = r"(?i)^\s*(MULTIPOLYGON|MULTILINESTRING|MULTIPOINT|POLYGON|LINESTRING|POINT)\s*(?:Z|M|ZM)?\s*(\(.*\))\s*$"
_VERTEX = r"[-+0-9.eE]+(?:\s+[-+0-9.eE]+)+"


def with_geojson(df: DataFrame, wkt: str, out: str) -> DataFrame:
    """Add GeoJSON text of a WKT geometry column in EPSG:3812, projected to WGS84.

    Points, line strings, polygons and their multi-forms: the nesting of the
    WKT parentheses is kept and every 'x y [z]' vertex becomes [lon, lat(, z)].
    Other text gives null.
    """
    body = strip_srid(F.col(wkt))
    staged = df.withColumns({"_gj_kind": F.upper(F.regexp_extract(body, _SHAPE, 1)),
                             "_gj_coords": F.regexp_extract(body, _SHAPE, 2)})
    # MULTIPOINT may wrap each point in its own parentheses: GeoJSON lists bare positions
    coords = F.when(F.col("_gj_kind") == "MULTIPOINT",
                    F.regexp_replace("_gj_coords", r"\(\s*([^(),]+?)\s*\)", "$1")).otherwise(F.col("_gj_coords"))
    tokens = F.regexp_extract_all(coords, F.lit(rf"({_VERTEX}|\(|\)|,)"), 1)
    staged = staged.withColumn("_gj_tokens", tokens)
    staged = staged.withColumn("_gj_xyz", F.transform("_gj_tokens", lambda t: F.when(
        ~t.isin("(", ")", ","), F.transform(F.split(F.trim(t), r"\s+"), lambda c: c.cast("double")))))
    staged = with_projected_vertices(staged, "_gj_xyz", "_gj_lonlat")
    pieces = F.transform(F.arrays_zip(F.col("_gj_tokens").alias("t"), F.col("_gj_lonlat").alias("p")), lambda z: (
        F.when(z["t"] == "(", F.lit("[")).when(z["t"] == ")", F.lit("]")).when(z["t"] == ",", F.lit(","))
        .otherwise(F.to_json(z["p"]))))
    text = F.array_join(pieces, "")
    kind = F.col("_gj_kind")
    # a WKT POINT keeps one pair of parentheses that GeoJSON does not have
    inner = F.when(kind == "POINT", F.regexp_replace(text, r"^\[(.*)\]$", "$1")).otherwise(text)
    type_name = F.coalesce(*[F.when(kind == k, F.lit(v)) for k, v in _GEOJSON_TYPES.items()])
    geo = F.when(type_name.isNotNull(), F.concat(F.lit('{"type":"'), type_name, F.lit('","coordinates":'), inner,
                                                 F.lit("}")))
    return staged.withColumn(out, geo).drop("_gj_kind", "_gj_coords", "_gj_tokens", "_gj_xyz", "_gj_lonlat")
