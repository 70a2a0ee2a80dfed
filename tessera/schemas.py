"""Declared contracts of the four published map tables.

Each ``TableSpec`` holds the table's source theme and type, a description,
and its ordered columns with types and descriptions.  Columns whose values
come from a fixed documented set carry that set in ``allowed``; the
description of such a column lists it as well, so the catalog carries it.
The specs are plain data: the ingest, contract, documentation and audit jobs
all read them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SRID = 4326

# Region the published tables cover by default: x -10..30, y 35..65 (degrees).
DEFAULT_REGION = (-10.0, 35.0, 30.0, 65.0)
# Window used by the documented range and skipping examples.
DEFAULT_WINDOW = (0.0, 45.0, 10.0, 55.0)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_STR = T.StringType()
_STRS = T.ArrayType(_STR)

NAMES = _s(
    ("primary", _STR),
    ("common", T.MapType(_STR, _STR)),
    (
        "rules",
        T.ArrayType(
            _s(
                ("variant", _STR),
                ("language", _STR),
                ("perspectives", _s(("mode", _STR), ("countries", _STRS))),
                ("value", _STR),
                ("between", T.ArrayType(T.DoubleType())),
                ("side", _STR),
            )
        ),
    ),
)

SOURCES = T.ArrayType(
    _s(
        ("property", _STR),
        ("dataset", _STR),
        ("license", _STR),
        ("record_id", _STR),
        ("update_time", _STR),
        ("confidence", T.DoubleType()),
        ("between", T.ArrayType(T.DoubleType())),
    )
)


@dataclass(frozen=True)
class Column:
    name: str
    type: T.DataType
    comment: str
    allowed: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    name: str
    theme: str
    type: str
    description: str
    columns: tuple[Column, ...] = field(default_factory=tuple)

    def schema(self) -> T.StructType:
        """Declared schema with each description in the field's ``comment``."""
        return T.StructType(
            [T.StructField(c.name, c.type, True, {"comment": c.comment}) for c in self.columns]
        )

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)

    def enumerated(self) -> dict[str, tuple[str, ...]]:
        return {c.name: c.allowed for c in self.columns if c.allowed}


def _enum(text: str, values: tuple[str, ...]) -> str:
    return f"{text}\n\nAllowed values: {', '.join(values)}"


def _col(name, dtype, comment, allowed=()):
    allowed = tuple(allowed)
    return Column(name, dtype, _enum(comment, allowed) if allowed else comment, allowed)


_ID = "Feature identifier, stable across releases for the same real-world entity."
_NAMES = "Names of the feature: `primary` is the usual name, `common` maps language codes to names, `rules` holds alternate and disputed names."
_SOURCES = "Datasets the feature was assembled from, with their licenses, record ids and update times."
_VERSION = "Revision number of the feature record."


def _spatial(geometry_comment: str) -> list[Column]:
    return [
        _col("geometry", T.GeometryType(SRID), geometry_comment + " WGS-84 longitude/latitude (SRID 4326)."),
        _col("xmin", T.DoubleType(), "Least x (longitude) of the feature's bounding box, copied from the source box."),
        _col("ymin", T.DoubleType(), "Least y (latitude) of the feature's bounding box."),
        _col("xmax", T.DoubleType(), "Greatest x (longitude) of the feature's bounding box."),
        _col("ymax", T.DoubleType(), "Greatest y (latitude) of the feature's bounding box."),
    ]


# Documented value sets, as the source schema documentation lists them.
PLACE_OPERATING_STATUS = ("open", "temporarily_closed", "permanently_closed")
BUILDING_SUBTYPES = (
    "agricultural", "civic", "commercial", "education", "entertainment", "industrial",
    "medical", "military", "outbuilding", "religious", "residential", "service",
    "transportation",
)
BUILDING_CLASSES = (
    "agricultural", "allotment_house", "apartments", "barn", "beach_hut", "boathouse",
    "bridge_structure", "bungalow", "bunker", "cabin", "carport", "cathedral", "chapel",
    "church", "civic", "college", "commercial", "cowshed", "detached", "digester",
    "dormitory", "dwelling_house", "factory", "farm", "farm_auxiliary", "fire_station",
    "garage", "garages", "ger", "glasshouse", "government", "grandstand", "greenhouse",
    "guardhouse", "hangar", "hospital", "hotel", "house", "houseboat", "hut", "industrial",
    "kindergarten", "kiosk", "library", "manufacture", "military", "monastery", "mosque",
    "office", "outbuilding", "parking", "pavilion", "post_office", "presbytery", "public",
    "religious", "residential", "retail", "roof", "school", "semi", "semidetached_house",
    "service", "shed", "shrine", "silo", "slurry_tank", "sports_centre", "sports_hall",
    "stable", "stadium", "static_caravan", "stilt_house", "storage_tank", "sty",
    "supermarket", "synagogue", "temple", "terrace", "toilets", "train_station",
    "transformer_tower", "transportation", "trullo", "university", "warehouse",
    "wayside_shrine",
)
FACADE_MATERIALS = (
    "brick", "cement_block", "clay", "concrete", "glass", "metal", "plaster", "plastic",
    "stone", "timber_framing", "wood",
)
ROOF_MATERIALS = (
    "concrete", "copper", "eternit", "glass", "grass", "gravel", "metal", "plastic",
    "roof_tiles", "slate", "solar_panels", "tar_paper", "thatch", "wood",
)
ROOF_SHAPES = (
    "dome", "flat", "gabled", "gambrel", "half_hipped", "hipped", "mansard", "onion",
    "pyramidal", "round", "saltbox", "sawtooth", "skillion", "spherical",
)
ROOF_ORIENTATIONS = ("across", "along")
WATER_SUBTYPES = (
    "canal", "human_made", "lake", "ocean", "physical", "pond", "reservoir", "river",
    "spring", "stream", "wastewater", "water",
)
WATER_CLASSES = (
    "basin", "bay", "blowhole", "canal", "cape", "ditch", "dock", "drain", "fairway",
    "fish_pass", "fishpond", "geyser", "hot_spring", "lagoon", "lake", "moat", "ocean",
    "oxbow", "pond", "reflecting_pool", "reservoir", "river", "salt_pond", "sea", "sewage",
    "shoal", "spring", "strait", "stream", "swimming_pool", "tidal_channel", "wastewater",
    "water", "water_storage", "waterfall",
)
# Division subtypes, broadest first.
DIVISION_SUBTYPES = (
    "country", "dependency", "macroregion", "region", "macrocounty", "county", "localadmin",
    "locality", "borough", "macrohood", "neighborhood", "microhood",
)
DIVISION_CLASSES = ("land", "maritime")

PLACES = TableSpec(
    "places",
    "places",
    "place",
    "Points of interest (businesses, services, amenities) whose box overlaps the published "
    "region. Files are clustered by box so that spatial filters open few files; a manifest "
    "records each file's extent.",
    tuple(
        [
            _col("id", _STR, _ID),
            _col("categories", _s(("primary", _STR), ("alternate", _STRS)),
                 "Category of the place: `primary` is the main one, `alternate` lists further categories that apply."),
            _col("confidence", T.DoubleType(),
                 "Confidence that the place exists, from 0 to 1; 0 means it is known to be gone and goes with permanently_closed."),
            _col("websites", _STRS, "Web sites of the place; at least one entry, no repeats."),
            _col("emails", _STRS, "E-mail addresses of the place; at least one entry, no repeats."),
            _col("socials", _STRS, "Social media links of the place; at least one entry, no repeats."),
            _col("phones", _STRS, "Phone numbers of the place; at least one entry, no repeats."),
            _col("brand", _s(("wikidata", _STR), ("names", NAMES)),
                 "Brand of the place, with a wikidata reference and the brand's names."),
            _col("addresses",
                 T.ArrayType(_s(("freeform", _STR), ("locality", _STR), ("postcode", _STR),
                                ("region", _STR), ("country", _STR))),
                 "Postal addresses of the place; at least one entry."),
            _col("names", NAMES, _NAMES),
            _col("sources", SOURCES, _SOURCES),
            _col("operating_status", _STR, "Whether the place operates, pauses or has closed for good.",
                 PLACE_OPERATING_STATUS),
            _col("basic_category", _STR,
                 "The primary category generalised to an everyday level; empty when categories.primary is empty."),
            _col("taxonomy", _s(("primary", _STR), ("hierarchy", _STRS), ("alternates", _STRS)),
                 "Category as a taxonomy path: `hierarchy` runs from general to specific, `primary` is its leaf."),
            _col("version", T.IntegerType(), _VERSION),
        ]
        + _spatial("Location of the place as a point.")
    ),
)

BUILDINGS = TableSpec(
    "buildings",
    "buildings",
    "building",
    "Building footprints whose box overlaps the published region, with height, floors, use "
    "and roof and facade attributes. Files are clustered by box; a manifest records each "
    "file's extent.",
    tuple(
        [
            _col("id", _STR, _ID),
            _col("names", NAMES, _NAMES),
            _col("sources", SOURCES, _SOURCES),
            _col("level", T.IntegerType(), "Drawing order of the feature; 0 is ground level."),
            _col("height", T.DoubleType(), "Height from the lowest to the highest point, in metres."),
            _col("min_height", T.DoubleType(), "Height above ground where the building starts, in metres."),
            _col("is_underground", T.BooleanType(), "True when the whole building lies below ground."),
            _col("num_floors", T.IntegerType(), "Floors above ground."),
            _col("num_floors_underground", T.IntegerType(), "Floors below ground."),
            _col("min_floor", T.IntegerType(), "Lowest floor of a raised building or part."),
            _col("subtype", _STR, "Broad current use of the building.", BUILDING_SUBTYPES),
            _col("class", _STR, "Specific current use of the building.", BUILDING_CLASSES),
            _col("facade_color", _STR, "Facade colour as #rgb or #rrggbb."),
            _col("facade_material", _STR, "Outer material of the facade.", FACADE_MATERIALS),
            _col("roof_material", _STR, "Outer material of the roof.", ROOF_MATERIALS),
            _col("roof_shape", _STR, "Shape of the roof.", ROOF_SHAPES),
            _col("roof_direction", T.DoubleType(), "Bearing of the roof ridge, in degrees."),
            _col("roof_orientation", _STR, "Roof ridge relative to the footprint's long side.",
                 ROOF_ORIENTATIONS),
            _col("roof_color", _STR, "Roof colour as #rgb or #rrggbb."),
            _col("roof_height", T.DoubleType(), "Height of the roof from its base to its top, in metres."),
            _col("has_parts", T.BooleanType(), "True when separate building-part features describe the building."),
            _col("version", T.IntegerType(), _VERSION),
        ]
        + _spatial("Footprint (or roof outline) of the building as a polygon or multipolygon.")
    ),
)

WATER = TableSpec(
    "water",
    "base",
    "water",
    "Oceans, seas, lakes, rivers, canals, springs and other water whose box overlaps the "
    "published region; points, lines and polygons mixed. Files are clustered by box; a "
    "manifest records each file's extent.",
    tuple(
        [
            _col("id", _STR, _ID),
            _col("names", NAMES, _NAMES),
            _col("subtype", _STR, "Broad kind of water body.", WATER_SUBTYPES),
            _col("class", _STR, "Specific kind of water body.", WATER_CLASSES),
            _col("sources", SOURCES, _SOURCES),
            _col("source_tags", T.MapType(_STR, _STR), "Raw key/value tags of the source record, unchanged."),
            _col("level", T.IntegerType(), "Drawing order of the feature; 0 is ground level."),
            _col("wikidata", _STR, "Wikidata identifier of the water body."),
            _col("is_intermittent", T.BooleanType(), "True when the water is present only part of the time."),
            _col("is_salt", T.BooleanType(), "True for salt water."),
            _col("version", T.IntegerType(), _VERSION),
        ]
        + _spatial("Shape of the water: point, line, polygon or multipolygon.")
    ),
)

DIVISION_AREAS = TableSpec(
    "division_areas",
    "divisions",
    "division_area",
    "Land and maritime areas of administrative divisions (countries down to localities) "
    "whose box overlaps the published region. Areas are large, so file extents overlap "
    "more than for points or footprints.",
    tuple(
        [
            _col("id", _STR, _ID),
            _col("country", _STR, "ISO 3166-1 alpha-2 code of the country the area belongs to."),
            _col("sources", SOURCES, _SOURCES),
            _col("subtype", _STR, "Rank of the division, broadest first.", DIVISION_SUBTYPES),
            _col("admin_level", T.IntegerType(),
                 "Position in the country's administrative hierarchy: 0 for countries, 1 for regions, higher below; "
                 "required from country down to county."),
            _col("class", _STR, "land: clipped to the coastline; maritime: extends over territorial waters.",
                 DIVISION_CLASSES),
            _col("names", NAMES, _NAMES),
            _col("is_land", T.BooleanType(), "True when the geometry is the land-clipped boundary."),
            _col("is_territorial", T.BooleanType(), "True when the geometry includes territorial waters."),
            _col("region", _STR, "ISO 3166-2 code of the principal subdivision the area belongs to."),
            _col("division_id", _STR, "Identifier of the division; land and maritime areas of one division share it."),
            _col("version", T.IntegerType(), _VERSION),
            _col("theme", _STR, "Source theme, always 'divisions'."),
            _col("type", _STR, "Source type, always 'division_area'."),
        ]
        + _spatial("Area of the division as a polygon or multipolygon.")
    ),
)

SPECS = {s.name: s for s in (PLACES, BUILDINGS, WATER, DIVISION_AREAS)}
TABLES = tuple(SPECS)
