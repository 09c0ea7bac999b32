"""Convert bearings in degrees to compass directions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()

# Dashboard sector bounds in degrees: lower inclusive, upper exclusive.
DASHBOARD_SECTORS = {
    "NNE": (12, 33),
    "NE": (34, 56),
    "ENE": (57, 78),
    "E": (79, 101),
    "ESE": (102, 123),
    "SE": (124, 146),
    "SSE": (147, 168),
    "S": (169, 191),
    "SSW": (192, 213),
    "SW": (214, 236),
    "WSW": (237, 258),
    "W": (259, 281),
    "WNW": (282, 303),
    "NW": (304, 326),
    "NNW": (327, 348),
}
DASHBOARD_FALLBACK = "S"


def dashboard_direction(bearing: Column) -> Column:
    """Map a bearing to its dashboard sector. North, sector gaps and invalid values default to S."""
    matches = [
        F.when((bearing >= lower) & (bearing < upper), direction)
        for direction, (lower, upper) in DASHBOARD_SECTORS.items()
    ]
    return F.coalesce(*matches, F.lit(DASHBOARD_FALLBACK))


def compass_point(bearing: Column) -> Column:
    """Map a bearing to the nearest of the 16 compass points, or null outside [0, 360]."""
    width = 360 / len(COMPASS_POINTS)
    sector_labels = F.lit([*COMPASS_POINTS, COMPASS_POINTS[0]])
    sector = F.floor((bearing.cast("double") + width / 2) / width).cast("int")
    return F.when(bearing.between(0, 360), F.get(sector_labels, sector))
