"""Distances and bearings on the WGS-84 ellipsoid, as built-in Spark expressions.

Coordinates are passed as column names, with values in degrees. Distances are in kilometres.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    expr,
    least,
    lit,
    radians,
    sin,
    when,
)

from railtide.functions.numbers import snap_to_zero

# The WGS-84 ellipsoid.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)

_MIN_CURVATURE_RADIUS_KM = POLAR_RADIUS_KM**2 / EQUATORIAL_RADIUS_KM
_MAX_CURVATURE_RADIUS_KM = EQUATORIAL_RADIUS_KM**2 / POLAR_RADIUS_KM
_MAX_GEODESIC_KM = 20004.0
_MILLIMETRE = 1e-6


def geodesic_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute the geodesic distance between any two points, accurate to a millimetre.

    Uses Vincenty's inverse method (1975), which solves for the longitude difference
    ``omega`` on an auxiliary sphere. The standard iteration fails to converge near the
    antipode, so distant points use bisection. The final longitude residual is corrected
    with Clairaut's relation, so two iterations are enough for all other points.
    """
    min_lat = f"IF({lat1} < {lat2}, {lat1}, {lat2})"
    max_lat = f"IF({lat1} < {lat2}, {lat2}, {lat1})"
    delta_lon = f"abs({lon2} - {lon1}) % 360D"
    angles = {
        "beta1": _reduced_latitude(min_lat),
        "beta2": _reduced_latitude(max_lat),
        "span": f"radians(least({delta_lon}, 360D - {delta_lon}))",
    }
    endpoints = {
        "sin1": "sin(_angle.beta1)",
        "cos1": "cos(_angle.beta1)",
        "sin2": "sin(_angle.beta2)",
        "cos2": "cos(_angle.beta2)",
        "span": "_angle.span",
        "room": f"least(pi(), _angle.span / {1 - FLATTENING}D) - _angle.span",
        "far": """sin(_angle.beta1) * sin(_angle.beta2)
                  + cos(_angle.beta1) * cos(_angle.beta2) * cos(_angle.span) < -0.5D""",
    }
    step_sql = (
        "IF(_ends.far, sign(_miss.angle) * _ends.room / pow(2D, _step), _miss.angle)"
    )
    update_sql = _bind_arc_sql(
        _let("_miss", {"angle": _LONGITUDE_RESIDUAL_SQL}, f"_omega + {step_sql}")
    )
    solver_sql = f"""aggregate(sequence(1, IF(_ends.far, 46, 2)), _ends.span,
                          (_omega, _step) -> {update_sql}, _omega -> {_bind_arc_sql(_geodesic_length_sql())})"""
    return expr(_let("_angle", angles, _let("_ends", endpoints, solver_sql)))


def bearing(lat1: str, lon1: str, lat2: str, lon2: str) -> dict[str, Column]:
    """Return the sine and cosine of the initial great-circle bearing; north for identical points."""
    phi1 = radians(lat1)
    phi2 = radians(lat2)
    delta_lon = radians(col(lon2) - col(lon1))
    east = sin(delta_lon) * cos(phi2)
    north = cos(phi1) * sin(phi2) - sin(phi1) * cos(phi2) * cos(delta_lon)
    angle = atan2(east, north)
    return {
        "bearing_sin": snap_to_zero(sin(angle)),
        "bearing_cos": snap_to_zero(cos(angle)),
    }


def to_ecef(lat: str, lon: str) -> dict[str, Column]:
    """Convert a surface point to ECEF ``x, y, z``, continuous at the poles and the antimeridian."""
    beta = expr(_reduced_latitude(lat))
    lon_rad = radians(lon)
    return {
        "x": cos(beta) * cos(lon_rad) * EQUATORIAL_RADIUS_KM,
        "y": cos(beta) * sin(lon_rad) * EQUATORIAL_RADIUS_KM,
        "z": sin(beta) * POLAR_RADIUS_KM,
    }


def geodesic_lower_bound(chord: Column) -> Column:
    """Return a lower bound on the geodesic distance for a given ``chord`` length."""
    return _chord_to_arc_length(chord, _MAX_CURVATURE_RADIUS_KM) - _MILLIMETRE


def geodesic_upper_bound(chord: Column) -> Column:
    """Return an upper bound on the geodesic distance for a given ``chord`` length."""
    arc = _chord_to_arc_length(chord, _MIN_CURVATURE_RADIUS_KM) + _MILLIMETRE
    return when(chord < 1.999 * _MIN_CURVATURE_RADIUS_KM, arc).otherwise(
        _MAX_GEODESIC_KM
    )


def _chord_to_arc_length(chord: Column, radius: float) -> Column:
    return asin(least(chord / (2 * radius), lit(1.0))) * (2 * radius)


def _reduced_latitude(lat_deg: str) -> str:
    return (
        f"atan2({1 - FLATTENING}D * sin(radians({lat_deg})), cos(radians({lat_deg})))"
    )


def _let(name: str, bindings: dict[str, str], body: str) -> str:
    """Build SQL that evaluates ``bindings`` once and exposes them to ``body`` as ``name.field``."""
    fields = ", ".join(f"'{field}', {value}" for field, value in bindings.items())
    return f"transform(array(named_struct({fields})), {name} -> {body})[0]"


def _bind_arc_sql(body: str) -> str:
    """Wrap ``body`` with bindings for the great-circle arc at longitude difference ``_omega``."""
    # The lower bound on the north component keeps the azimuth defined at the exact antipode.
    arc = {
        "sin": """hypot(_ends.cos2 * sin(_omega), greatest(
                      abs(_ends.cos1 * _ends.sin2 - _ends.sin1 * _ends.cos2 * cos(_omega)),
                      IF(_ends.far, 1e-10D, 0D)))""",
        "cos": "_ends.sin1 * _ends.sin2 + _ends.cos1 * _ends.cos2 * cos(_omega)",
        "east": "_ends.cos1 * _ends.cos2 * sin(_omega)",
    }
    sin_alpha = "IF(_arc.sin = 0D, 0D, _arc.east / _arc.sin)"
    cos2_alpha = f"(1D - pow({sin_alpha}, 2D))"
    path = {
        "sigma": "atan2(_arc.sin, _arc.cos)",
        "sin_alpha": sin_alpha,
        "cos2_alpha": cos2_alpha,
        "mid": f"IF({cos2_alpha} > 0D, _arc.cos - 2D * _ends.sin1 * _ends.sin2 / {cos2_alpha}, 0D)",
        "c": f"{FLATTENING / 16}D * {cos2_alpha} * (4D + {FLATTENING}D * (4D - 3D * {cos2_alpha}))",
    }
    return _let("_arc", arc, _let("_path", path, body))


# The target longitude difference minus the one spanned by the current arc's geodesic.
_LONGITUDE_RESIDUAL_SQL = f"""(_ends.span - _omega + (1D - _path.c) * {FLATTENING}D * _path.sin_alpha * (
    _path.sigma + _path.c * _arc.sin * (
        _path.mid + _path.c * _arc.cos * (2D * _path.mid * _path.mid - 1D))))"""


def _geodesic_length_sql() -> str:
    """Build SQL for the current arc's geodesic length, corrected for the longitude residual."""
    u2 = f"(_path.cos2_alpha * {(EQUATORIAL_RADIUS_KM / POLAR_RADIUS_KM) ** 2 - 1}D)"
    series = {
        "a": f"1D + {u2} / 16384D * (4096D + {u2} * (-768D + {u2} * (320D - 175D * {u2})))",
        "b": f"{u2} / 1024D * (256D + {u2} * (-128D + {u2} * (74D - 47D * {u2})))",
        "mid2": "_path.mid * _path.mid",
    }
    delta_sigma = """_series.b * _arc.sin * (_path.mid + _series.b / 4D * (
        _arc.cos * (2D * _series.mid2 - 1D)
        - _series.b / 6D * _path.mid * (4D * pow(_arc.sin, 2D) - 3D) * (4D * _series.mid2 - 3D)))"""
    length_sql = f"""{POLAR_RADIUS_KM}D * _series.a * (_path.sigma - {delta_sigma})
                 + {EQUATORIAL_RADIUS_KM}D * _path.sin_alpha * {_LONGITUDE_RESIDUAL_SQL}"""
    return _let("_series", series, length_sql)
