"""Asset vertices: from landed feed versions to one merged, typed row per asset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetweave.functions.documents import merge_versions, normalize_json
from assetweave.functions.geometry import point_xyz, with_wgs84
from assetweave.functions.uris import prefix_key, uri_key, uri_tail
from assetweave.operators.joins import feed_order, guarded_broadcast, spread

ASSET_KEY_LENGTH = 36
INSPECTION_TYPE = "onderdeel#ElektrischeKeuring"
BOARD_TYPE = "onderdeel#Laagspanningsbord"

HEAD_FIELDS = "struct<`@id`: string, `@type`: string>"

# The normalised-document fields the typed asset columns come from.
_COORD = "struct<{p}_xcoordinaat: string, {p}_ycoordinaat: string, {p}_zcoordinaat: string>"
DOC_FIELDS = (
    "struct<`@id`: string, `@type`: string, AIMDBStatus_isActief: boolean, AIMToestand_toestand: string,"
    " AIMNaamObject_naam: string, NaampadObject_naampad: string,"
    " KeuringObject_keuringsdatum: string, ElektrischeKeuring_resultaat: string,"
    " tz: struct<Toezicht_toezichtgroep: struct<DtcToezichtGroep_id: string, DtcToezichtGroep_naam: string>,"
    "   Toezicht_toezichter: struct<DtcToezichter_id: string>,"
    "   Schadebeheerder_schadebeheerder: struct<DtcBeheerder_referentie: string>>,"
    " loc: struct<Locatie_geometrie: string, Locatie_puntlocatie: struct<`3Dpunt_puntgeometrie`:"
    f"   struct<DtcCoord_lambert72: {_COORD.format(p='DtcCoordLambert72')},"
    f"          DtcCoord_lambert2008: {_COORD.format(p='DtcCoordLambert2008')}>>>,"
    " geo: struct<Geometrie_log: array<struct<DtcLog_geometrie: string>>>,"
    " bs: struct<Bestek_bestekkoppeling: array<struct<DtcBestekkoppeling_status: string,"
    "   DtcBestekkoppeling_bestekId: struct<DtcIdentificator_identificator: string>>>>>"
)


# Columns of the asset table, and those stored with it so that reports needn't read the documents.
VERTEX_COLUMNS = ("asset_key", "assettype_key", "is_active", "toestand", "naam", "naampad", "naampad_parts", "naampad_parent",
                  "toezichtgroep_key", "toezichter_key", "beheerder_key", "longitude", "latitude", "doc")
REPORT_COLUMNS = ("keuringsdatum", "resultaat_uri", "contract_links")


def with_parsed(df: DataFrame, text: str, fields: str, options: dict | None = None) -> DataFrame:
    """Add the parsed JSON column ``text`` as ``d``.

    It comes from a generator of one row, so that a later filter or join on
    one of its fields doesn't make Spark parse the text again.
    """
    parsed = F.struct(F.from_json(F.col(text), fields, options).alias("d"))
    return df.select("*", F.inline(F.array(parsed)))


def feed_heads(records: DataFrame, strict: bool = False) -> DataFrame:
    """Feed rows with their document key and type URI (one JVM parse).

    ``strict`` makes a malformed body fail the job instead of yielding nulls.
    """
    heads = with_parsed(records, "body", HEAD_FIELDS, {"mode": "FAILFAST"} if strict else None)
    head = F.col("d")
    return heads.select(
        "page_no", "position", "fetched_at", "body",
        uri_key(head.getField("@id"), ASSET_KEY_LENGTH).alias("asset_key"),
        head.getField("@type").alias("type_uri"))


def known_type_versions(records: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Asset versions whose type URI is in the type listing; a malformed body fails the load."""
    uris = guarded_broadcast(asset_types.select(F.col("uri").alias("type_uri")).distinct())
    return feed_heads(spread(records), strict=True).join(uris, "type_uri", "left_semi")


def merged_documents(records: DataFrame, asset_types: DataFrame) -> DataFrame:
    """One merged, key-normalised document per asset (latest attribute wins)."""
    versions = known_type_versions(records, asset_types)
    return merge_versions(versions, "asset_key", feed_order())


def pick_geometry(doc_fields: Column) -> tuple[Column, Column]:
    """(wkt, source) of a parsed document: log, location, Lambert 72, Lambert 2008."""
    log = doc_fields.getField("geo").getField("Geometrie_log")
    first_log = F.get(log, 0).getField("DtcLog_geometrie")
    # first value of the first log's geometry object, in document order
    log_value = F.when(F.size(log) > 0, F.get(F.map_values(F.from_json(first_log, "map<string,string>")), 0))
    location = doc_fields.getField("loc").getField("Locatie_geometrie")
    location = F.when(location != "", location)
    point = doc_fields.getField("loc").getField("Locatie_puntlocatie").getField("3Dpunt_puntgeometrie")

    def lambert(name: str, prefix: str) -> Column:
        c = point.getField(name)
        return F.when(c.isNotNull(), F.concat(
            F.lit("POINT Z ("), c.getField(f"{prefix}_xcoordinaat"), F.lit(" "),
            c.getField(f"{prefix}_ycoordinaat"), F.lit(" "), c.getField(f"{prefix}_zcoordinaat"), F.lit(")")))

    l72 = lambert("DtcCoord_lambert72", "DtcCoordLambert72")
    l08 = lambert("DtcCoord_lambert2008", "DtcCoordLambert2008")
    wkt = F.coalesce(log_value, location, l72, l08)
    source = (F.when(log_value.isNotNull(), F.lit("log")).when(location.isNotNull(), F.lit("location"))
              .when(l72.isNotNull(), F.lit("lambert72")).when(l08.isNotNull(), F.lit("lambert2008")))
    return wkt, source


def with_wgs84_point(df: DataFrame, wkt: str = "wkt") -> DataFrame:
    """Add longitude / latitude of a point WKT column read as EPSG:3812 (nulls otherwise)."""
    x, y, _ = point_xyz(F.col(wkt))
    staged = df.withColumns({"_pt_x": x, "_pt_y": y})
    return with_wgs84(staged, "_pt_x", "_pt_y").drop("_pt_x", "_pt_y")


def manager_refs(managers: DataFrame) -> DataFrame:
    """One manager key per reference (the greatest uuid when a reference repeats)."""
    return (managers.groupBy(F.col("referentie").alias("beheer_ref"))
            .agg(prefix_key(F.max("uuid"), 8).alias("beheerder_key")))


def load_assets(records: DataFrame, asset_types: DataFrame, managers: DataFrame) -> DataFrame:
    """Current asset vertices, one row per asset key.

    Versions of unknown type are skipped; the rest merge attribute-wise in
    feed order; typed columns are read from the merged normalised document.
    """
    docs = merged_documents(records, asset_types)
    return assets_from_documents(docs, asset_types, managers)


def assets_from_documents(docs: DataFrame, asset_types: DataFrame, managers: DataFrame) -> DataFrame:
    """Typed asset columns from merged documents (asset_key, doc)."""
    parsed = with_parsed(docs.select("asset_key", "doc"), "doc", DOC_FIELDS)
    d = F.col("d")
    tz = d.getField("tz")
    naampad = d.getField("NaampadObject_naampad")
    wkt, wkt_source = pick_geometry(d)
    typed = parsed.select(
        "asset_key",
        d.getField("@type").alias("type_uri"),
        d.getField("AIMDBStatus_isActief").alias("is_active"),
        uri_tail(d.getField("AIMToestand_toestand")).alias("toestand"),
        d.getField("AIMNaamObject_naam").alias("naam"),
        naampad.alias("naampad"),
        F.split(naampad, "/").alias("naampad_parts"),
        prefix_key(tz.getField("Toezicht_toezichtgroep").getField("DtcToezichtGroep_id"), 8).alias("toezichtgroep_key"),
        prefix_key(tz.getField("Toezicht_toezichter").getField("DtcToezichter_id"), 8).alias("toezichter_key"),
        tz.getField("Schadebeheerder_schadebeheerder").getField("DtcBeheerder_referentie").alias("beheer_ref"),
        wkt.alias("wkt"), wkt_source.alias("wkt_source"), *_report_columns(d), "doc")
    parts = F.col("naampad_parts")
    typed = typed.withColumn("naampad_parent", F.when(F.size(parts) >= 2, F.array_join(
        F.slice(parts, 1, F.size(parts) - 1), "/")))
    typed = with_wgs84_point(typed, "wkt")
    types = guarded_broadcast(asset_types.select(F.col("uri").alias("type_uri"),
                                                 prefix_key(F.col("uuid"), 8).alias("assettype_key")))
    refs = guarded_broadcast(manager_refs(managers))
    return (typed.join(types, "type_uri", "inner")
            .join(refs, "beheer_ref", "left")
            .select(*VERTEX_COLUMNS, "wkt", "wkt_source", *REPORT_COLUMNS))


# Columns of the stored asset table that a document may leave out, with the attribute each comes from.
OPTIONAL_COLUMNS = {"is_active": "AIMDBStatus_isActief", "toestand": "AIMToestand_toestand", "naam": "AIMNaamObject_naam",
                    "naampad": "NaampadObject_naampad"}


def asset_batch(assets: DataFrame) -> DataFrame:
    """Current assets as a batch for the stored table; ``supplied`` lists the columns that each document holds, even as null."""
    held = F.json_object_keys("doc")
    supplied = [F.when(F.array_contains(held, attribute), F.lit(column)) for column, attribute in OPTIONAL_COLUMNS.items()]
    return assets.select("asset_key", "assettype_key", *OPTIONAL_COLUMNS,
                         F.array_compact(F.array(F.lit("assettype_key"), *supplied)).alias("supplied"))


def with_type_names(assets: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Add ``short_uri`` / ``type_uri`` of each asset's type (broadcast dimension)."""
    types = guarded_broadcast(asset_types.select(
        prefix_key(F.col("uuid"), 8).alias("assettype_key"), F.col("korteUri").alias("short_uri"),
        F.col("uri").alias("type_uri_full"), F.col("kenmerken")))
    return assets.join(types, "assettype_key", "left")


def assets_of_types(assets: DataFrame, asset_types: DataFrame, types: list[str]) -> DataFrame:
    """Assets whose type's short URI or URI is one of ``types``."""
    wanted = guarded_broadcast(asset_types.filter(F.col("korteUri").isin(types) | F.col("uri").isin(types))
                               .select(prefix_key(F.col("uuid"), 8).alias("assettype_key")).distinct())
    return assets.join(wanted, "assettype_key", "left_semi")


def active(assets: DataFrame) -> DataFrame:
    """Assets whose active flag is true (null is not true)."""
    return assets.filter(F.col("is_active") == F.lit(True))


def normalized_feed(records: DataFrame) -> DataFrame:
    """Every feed row with its key-normalised document."""
    return records.select("page_no", "position", normalize_json(F.col("body")).alias("doc"))


def _report_columns(d: Column) -> tuple[Column, ...]:
    """What reports need of a parsed document: inspection date and result, and the links to contracts."""
    links = F.transform(d.getField("bs").getField("Bestek_bestekkoppeling"), lambda link: F.struct(
        prefix_key(link["DtcBestekkoppeling_bestekId"]["DtcIdentificator_identificator"], 8).alias("contract_key"),
        link["DtcBestekkoppeling_status"].alias("status_uri")))
    return (d.getField("KeuringObject_keuringsdatum").alias("keuringsdatum"),
            d.getField("ElektrischeKeuring_resultaat").alias("resultaat_uri"), links.alias("contract_links"))


def with_report_columns(assets: DataFrame) -> DataFrame:
    """``assets`` with the report columns, which loaded assets already hold; others have them read from their document."""
    if set(REPORT_COLUMNS) <= set(assets.columns):
        return assets
    return assets.withColumn("_d", F.from_json(F.col("doc"), DOC_FIELDS)).select("*", *_report_columns(F.col("_d"))).drop("_d")


def inspection_fields(assets: DataFrame) -> DataFrame:
    """Inspection date text and result URI of assets."""
    return with_report_columns(assets).select("asset_key", "keuringsdatum", "resultaat_uri")


def contract_links(assets: DataFrame) -> DataFrame:
    """One edge per embedded contract link, in list order.

    Columns: link_key, asset_key, ordinal, contract_key, status, status_uri.
    """
    links = with_report_columns(assets).select("asset_key", F.posexplode("contract_links").alias("ordinal", "l"))
    return links.select(
        F.concat_ws("#", F.col("asset_key"), F.col("ordinal").cast("string")).alias("link_key"),
        "asset_key", F.col("ordinal").cast("int").alias("ordinal"), "l.contract_key",
        uri_tail(F.col("l.status_uri")).alias("status"), "l.status_uri")
