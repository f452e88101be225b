"""Convert projected coordinates in metres to latitude and longitude using column expressions.

Implements the inverse transverse Mercator projection with the sixth-order Krüger series, following
C. F. F. Karney, "Transverse Mercator with an accuracy of a few nanometers", Journal of Geodesy 85
(2011), and "On auxiliary latitudes" (2023). No datum shift is applied.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions import quote

# The GRS80 ellipsoid.
_SEMI_MAJOR_AXIS = 6378137.0
_FLATTENING = 1 / 298.257222101
_THIRD_FLATTENING = _FLATTENING / (2 - _FLATTENING)

# Row j gives the coefficient of the j-th harmonic in powers j to 6 of the third flattening.
_GRID_TO_SPHERE = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360, -81 / 512, 96199 / 604800),
    (1 / 48, 1 / 15, -437 / 1440, 46 / 105, -1118711 / 3870720),
    (17 / 480, -37 / 840, -209 / 4480, 5569 / 90720),
    (4397 / 161280, -11 / 504, -830251 / 7257600),
    (4583 / 161280, -108847 / 3991680),
    (20648693 / 638668800,),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45, -2854 / 675),
    (7 / 3, -8 / 5, -227 / 45, 2704 / 315, 2323 / 945),
    (56 / 15, -136 / 35, -1262 / 105, 73814 / 2835),
    (4279 / 630, -332 / 35, -399572 / 14175),
    (4174 / 315, -144838 / 6237),
    (601676 / 22275,),
)


@dataclass(frozen=True)
class TransverseMercatorGrid:
    """A transverse Mercator grid on GRS80."""

    central_meridian: float
    scale: float
    false_easting: float
    false_northing: float = 0.0


EPSG_3006 = TransverseMercatorGrid(
    central_meridian=15.0, scale=0.9996, false_easting=500000.0
)
EPSG_3011 = TransverseMercatorGrid(
    central_meridian=18.0, scale=1.0, false_easting=150000.0
)


def _evaluate_polynomial(coefficients: Sequence[float], lowest_power: int) -> float:
    return sum(
        coeff * _THIRD_FLATTENING**power
        for power, coeff in enumerate(coefficients, lowest_power)
    )


def _harmonic_sum_sql(coefficients: Sequence[Sequence[float]], template: str) -> str:
    """Build SQL that sums all harmonics; ``{k}`` in ``template`` is twice the harmonic's index."""
    terms = (
        f"{_evaluate_polynomial(row, j)!r}D * {template.format(k=2 * j)}"
        for j, row in enumerate(coefficients, 1)
    )
    return "(" + " + ".join(terms) + ")"


def add_lat_lon(
    df: DataFrame,
    easting: str = "e",
    northing: str = "n",
    grid: TransverseMercatorGrid = EPSG_3006,
) -> DataFrame:
    """Add ``latitude`` and ``longitude``; both are null unless both coordinates are finite.

    Intermediate results are stored in temporary columns so that each is computed only once.
    """
    meridian_factor = _evaluate_polynomial((1, 0, 1 / 4, 0, 1 / 64, 0, 1 / 256), 0) / (
        1 + _THIRD_FLATTENING
    )
    radius = grid.scale * _SEMI_MAJOR_AXIS * meridian_factor

    def angle_sql(name: str, origin: float) -> str:
        metres = quote(name)
        return f"IF(abs({metres}) < double('inf'), ({metres} - {origin!r}D) / {radius!r}D, NULL)"

    steps = (
        {
            "_xi": angle_sql(northing, grid.false_northing),
            "_eta": angle_sql(easting, grid.false_easting),
        },
        {
            "_north": "_xi - "
            + _harmonic_sum_sql(_GRID_TO_SPHERE, "sin({k} * _xi) * cosh({k} * _eta)"),
            "_east": "_eta - "
            + _harmonic_sum_sql(_GRID_TO_SPHERE, "cos({k} * _xi) * sinh({k} * _eta)"),
        },
        {"_chi": "asin(sin(_north) / cosh(_east))"},
        {
            "latitude": f"degrees(_chi + {_harmonic_sum_sql(_CONFORMAL_TO_GEODETIC, 'sin({k} * _chi)')})",
            "longitude": f"{grid.central_meridian!r}D + degrees(atan2(sinh(_east), cos(_north)))",
        },
    )
    for step in steps:
        df = df.withColumns({name: F.expr(formula) for name, formula in step.items()})
    return df.drop("_xi", "_eta", "_north", "_east", "_chi")
