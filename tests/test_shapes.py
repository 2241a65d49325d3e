import json
import struct

import pyarrow.parquet as pq
import pyarrow as pa
from hypothesis import strategies as st

from docklake.jobs import maps
from docklake.queries.districts import geometry_normalise
from docklake.sources import schemas, shapes
from docklake.sources.datasets import GEOMETRY_EXPORTS
from tests.support import assert_same_rows, make_dataframe, collect_records

TRIANGLE = [[0.1, 0.0], [180.0, 0.0], [2.123456789012345, -90.0], [0.1, 0.0]]
VALID_GEOMETRIES = [
    ("Point", [2.5, 48.0]),
    ("Polygon", [TRIANGLE, TRIANGLE[::-1]]),
    ("MultiPolygon", [[TRIANGLE]] * 2),
]
_WKB_TYPE_CODES = {"Point": 1, "LineString": 2, "Polygon": 3, "MultiPolygon": 6}


def to_wkb(geometry_type, coordinates, byte_order="<"):
    def encode_sequence(items, encode):
        return struct.pack(f"{byte_order}I", len(items)) + b"".join(map(encode, items))

    def encode_position(position):
        return struct.pack(f"{byte_order}dd", *position)

    encoders = {
        "Point": lambda: encode_position(coordinates),
        "LineString": lambda: encode_sequence(coordinates, encode_position),
        "Polygon": lambda: encode_sequence(
            coordinates, lambda ring: encode_sequence(ring, encode_position)
        ),
        "MultiPolygon": lambda: encode_sequence(
            coordinates, lambda rings: to_wkb("Polygon", rings, byte_order)
        ),
    }
    return (
        struct.pack(
            f"{byte_order}BI", byte_order == "<", _WKB_TYPE_CODES[geometry_type]
        )
        + encoders[geometry_type]()
    )


def to_geojson(geometry_type, coordinates):
    return json.dumps(
        {"coordinates": coordinates, "note": {"type": "x"}, "type": geometry_type}
    )


def to_multipolygon_coordinates(geometry_type, coordinates):
    return {
        "Point": [[[coordinates]]],
        "Polygon": [coordinates],
        "MultiPolygon": coordinates,
    }[geometry_type]


def make_geometry_exports(spark, encodings):
    rows = [
        (shape_id, "district", *encoding) for shape_id, encoding in enumerate(encodings)
    ]
    return make_dataframe(spark, rows, schemas.GEOMETRY_EXPORTS)


def test_wkb_and_geojson_decode_to_same_vertices(spark, warehouse):
    encodings, expected = [], []
    for geometry_type, coordinates in VALID_GEOMETRIES:
        little_endian = to_wkb(geometry_type, coordinates)
        big_endian = to_wkb(geometry_type, coordinates, ">")
        for encoding in [
            (little_endian, None),
            (big_endian, "ignored"),
            (None, to_geojson(geometry_type, coordinates)),
        ]:
            expected += [
                (
                    len(encodings),
                    polygon_index,
                    ring_index,
                    vertex_index,
                    geometry_type,
                    *position,
                )
                for polygon_index, rings in enumerate(
                    to_multipolygon_coordinates(geometry_type, coordinates)
                )
                for ring_index, ring in enumerate(rings)
                for vertex_index, position in enumerate(ring)
            ]
            encodings.append(encoding)
    maps.load_shapes(warehouse, make_geometry_exports(spark, encodings))
    assert_same_rows(
        shapes.explode_vertices(
            warehouse[maps.SHAPE_POINTS].read(), warehouse[maps.SHAPE_RINGS].read()
        ),
        expected,
    )
    assert warehouse[maps.QUARANTINED_SHAPES].read().count() == 0


def test_invalid_geometries_are_quarantined_with_reason(spark, warehouse):
    # Deliberately invalid geometries, each tested as both WKB and GeoJSON.
    invalid_geometries = [
        ("unsupported_type", "LineString", TRIANGLE),
        ("empty", "Polygon", []),
        ("empty", "MultiPolygon", []),
        ("empty", "MultiPolygon", [[TRIANGLE], []]),
        ("short_ring", "Polygon", [TRIANGLE, []]),
        ("short_ring", "Polygon", [[[0, 0], [1, 1], [0, 0]]]),
        ("open_ring", "Polygon", [[*TRIANGLE[:3], [1, 1]]]),
        ("out_of_range", "Point", [0, 90.5]),
    ]
    point_wkb = to_wkb(*VALID_GEOMETRIES[0])
    point_json = to_geojson(*VALID_GEOMETRIES[0])
    cases = [(reason, to_wkb(*shape), None) for reason, *shape in invalid_geometries]
    cases += [
        (reason, None, to_geojson(*shape)) for reason, *shape in invalid_geometries
    ]
    malformed_wkb = [
        b"",
        point_wkb[:-1],
        point_wkb + b"\0",
        struct.pack("<BII", 1, 3, 2**32 - 1),
    ]
    malformed_json = [
        "",
        "null",
        point_json[:-1],
        point_json + "x",
        point_json + "]",
        f"{point_json},{point_json}",
        f"[{point_json}]",
        '{"type":"Point"}',
    ]
    cases += [("undecodable", wkb, point_json) for wkb in malformed_wkb]
    cases += [("undecodable", None, geojson) for geojson in malformed_json]
    cases += [
        ("undecodable", None, to_geojson("Point", value))
        for value in ([1, None], ["1", "2"], [[1, 2]], "[1,2]")
    ]
    cases += [
        ("undecodable", None, json.dumps({"coordinates": [[TRIANGLE]]})),
        ("no_geometry", None, None),
        ("not_two_dimensional", None, to_geojson("Point", [1, 2, 3])),
        ("out_of_range", to_wkb("Point", [float("nan")] * 2), None),
    ]
    maps.load_shapes(
        warehouse, make_geometry_exports(spark, [case[1:] for case in cases])
    )
    assert_same_rows(
        warehouse[maps.QUARANTINED_SHAPES].read().select("reason", "wkb", "geojson"),
        cases,
    )


_POSITIONS = st.lists(
    st.tuples(st.floats(allow_nan=False), st.floats(allow_nan=False)), max_size=4
)


def test_sample_geometries_round_trip(spark, larger_sample_dir):
    decoded, geometry_types = {}, {}
    vertices_df = geometry_normalise(spark, larger_sample_dir)
    for row in collect_records(
        vertices_df.orderBy("polygon_index", "ring_index", "vertex_index")
    ):
        rings = decoded.setdefault(row["shape_id"], {}).setdefault(
            row["polygon_index"], {}
        )
        rings.setdefault(row["ring_index"], []).append([row["lon"], row["lat"]])
        geometry_types[row["shape_id"]] = row["geometry_type"]
    exported = {
        row["shape_id"]: row
        for row in pq.read_table(GEOMETRY_EXPORTS.path(larger_sample_dir)).to_pylist()
    }
    assert len(exported) > len(decoded) > len(exported) / 2
    for shape_id, geometry_type in geometry_types.items():
        polygons = [list(rings.values()) for rings in decoded[shape_id].values()]
        coordinates = {
            "Point": polygons[0][0][0],
            "Polygon": polygons[0],
            "MultiPolygon": polygons,
        }[geometry_type]
        if wkb := exported[shape_id]["wkb"]:
            assert to_wkb(geometry_type, coordinates, "><"[wkb[0]]) == wkb
        else:
            assert (
                json.loads(exported[shape_id]["geojson"])["coordinates"] == coordinates
            )
